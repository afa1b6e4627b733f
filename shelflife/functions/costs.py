"""Storage cost calculations."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Storage is billed per decimal gigabyte per month.
BYTES_PER_GB = 1e9
PRICE_PER_GB_MONTH = 0.02
MONTHS_PER_YEAR = 12


def parse_discount(discount: float | str) -> float:
    """Parse a discount as a fraction (0.05 is five percent); raise unless it is from 0 to 1."""
    try:
        fraction = float(discount)
    except (TypeError, ValueError):
        fraction = None
    if fraction is None or not 0 <= fraction <= 1:
        raise ValueError(f"the discount must be a number from 0 to 1, not {discount!r}")
    return fraction


def bytes_to_gb(size_bytes: str = "size_bytes") -> Column:
    """Convert bytes to decimal gigabytes."""
    return F.col(size_bytes) / BYTES_PER_GB


def monthly_cost(size_bytes: str = "size_bytes", discount: float = 0.0) -> Column:
    """Return the unrounded monthly storage cost, or null if the size is unknown."""
    return bytes_to_gb(size_bytes) * (1 - discount) * PRICE_PER_GB_MONTH


def annual_cost(size_bytes: str = "size_bytes") -> Column:
    """Return the unrounded annual storage cost, or null if the size is unknown."""
    return monthly_cost(size_bytes) * MONTHS_PER_YEAR


def billed_annual_cost(size_bytes: str = "size_bytes", discount: float = 0.0) -> Column:
    """Round the discounted monthly cost to a whole number, then multiply by twelve."""
    return F.round(monthly_cost(size_bytes, discount)) * MONTHS_PER_YEAR
