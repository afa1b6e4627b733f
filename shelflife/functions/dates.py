"""Date arithmetic. All calculations use UTC, regardless of the session time zone."""

from datetime import date, datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

# Lookback periods used by the audit: one, three and six months.
MONTH = timedelta(days=30)
QUARTER = timedelta(days=90)
HALF_YEAR = timedelta(days=180)

MILLIS_PER_DAY = 86_400_000


def utc_today() -> date:
    """Return the current UTC date."""
    return datetime.now(timezone.utc).date()


def month_start(day: date, month_offset: int = 0) -> date:
    """Return the first day of the month containing ``day``, shifted by ``month_offset`` months."""
    year, month = divmod(day.year * 12 + day.month - 1 + month_offset, 12)
    return date(year, month + 1, 1)


def creation_date(epoch_millis: str = "creation_time") -> Column:
    """Convert epoch milliseconds to a date."""
    return F.date_from_unix_date(
        F.floor(F.col(epoch_millis) / MILLIS_PER_DAY).cast("int")
    )


def epoch_micros(time_col: str) -> Column:
    """Convert a date or ``timestamp_ntz`` column to microseconds since the Unix epoch."""
    epoch = F.lit("1970-01-01").cast("timestamp_ntz")
    return F.timestamp_diff("MICROSECOND", epoch, F.col(time_col).cast("timestamp_ntz"))


def age_days(start_date: Column | str, as_of: date | Column) -> Column:
    """Return the number of whole days from ``start_date`` to ``as_of``."""
    return F.datediff(F.lit(as_of), start_date)
