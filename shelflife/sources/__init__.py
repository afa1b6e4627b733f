"""Readers for warehouse metadata and writers for reports and intermediate results."""
