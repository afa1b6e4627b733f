"""Shared column expressions for table names, dates, pricing and text parsing."""
