"""Structured Streaming jobs that keep the audit results up to date as log files arrive.

Log records can be duplicated or arrive weeks late, and a single dropped record can make a used
table look unused. The jobs therefore use no watermarks, so results are independent of arrival
order, batch size and restarts.
"""
