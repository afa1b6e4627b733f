"""Prebuilt analyses. Each takes a SparkSession and a metadata folder and returns a DataFrame.

Analyses that compute ages accept ``as_of``. Those that write tables accept ``output``, which
defaults to a new directory in the cluster's shared folder that lasts for the application's
lifetime.
"""
