"""Severity classification for unused tables and columns."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelflife.functions.dates import HALF_YEAR, MONTH, QUARTER, age_days

# Table severity labels shown in reports.
NEVER_USED = "never used"
SIX_MONTHS_UNUSED = "6 months unused"
THREE_MONTHS_UNUSED = "3 months unused"

# Column severity labels shown in reports.
COLUMN_NO_RECORDED_USE = "more than 6"
COLUMN_STALE = "bet.3 and 6 m"
COLUMN_IN_USE = "used in last 3 m"

# Sentinel date shown in the table report for tables with no logged access.
NEVER_CALLED_DATE = date(1980, 1, 11)


def table_severity(
    last_access_date: Column, created_date: Column, as_of: date | Column
) -> Column:
    """Classify a table by its last access and creation dates; null if it is not flagged.

    A table last accessed more than 180 days ago, other than on its creation date, is not flagged
    because the rules assume six months of log retention. The table inventory does include it.
    """
    idle_days = age_days(last_access_date, as_of)
    is_old_enough = age_days(created_date, as_of) >= HALF_YEAR.days
    return (
        F.when(
            (last_access_date == created_date) & (idle_days > MONTH.days), NEVER_USED
        )
        .when(last_access_date.isNull() & is_old_enough, SIX_MONTHS_UNUSED)
        .when(idle_days.between(QUARTER.days + 1, HALF_YEAR.days), THREE_MONTHS_UNUSED)
    )


def column_severity(has_usage: Column, last_used_date: Column, as_of: date) -> Column:
    """Classify a column by whether it has any logged usage and when it was last used."""
    return (
        F.when(~has_usage, COLUMN_NO_RECORDED_USE)
        .when(last_used_date < as_of - QUARTER, COLUMN_STALE)
        .otherwise(COLUMN_IN_USE)
    )
