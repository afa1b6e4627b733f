"""Shelflife finds unused tables and columns in a data warehouse and estimates their cost."""

from shelflife.audit import Audit, audit_tables, read_report
from shelflife.session import build_session
from shelflife.sources.warehouse import Warehouse

__all__ = ["Audit", "Warehouse", "audit_tables", "build_session", "read_report"]
