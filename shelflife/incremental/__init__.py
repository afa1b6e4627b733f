"""Persisted tables with idempotent incremental updates that are safe to rerun or interrupt."""
