"""Aggregates with map-side partial aggregation, so a hot key shuffles only one row per task."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelflife.functions.dates import epoch_micros


def total(values: Column | str) -> Column:
    """Sum ``values``, returning 0 for empty or all-null input."""
    return F.zeroifnull(F.sum(values))


def first_by(value: Column | str, *order_by: Column | str) -> Column:
    """Return ``value``, even if null, from the group's first row when sorted by ``order_by``."""
    return F.min_by(value, F.struct(*order_by))


def key_hash(key_cols: list[str]) -> Column:
    """Hash long string keys, for use as the leading grouping column with ``first_by``.

    ``first_by`` uses sort-based aggregation, and strings with a common prefix are slow to compare.
    """
    return F.xxhash64(*key_cols).alias("key_hash")


def nulls_last_key(value: Column) -> Column:
    """Build an ascending, nulls-last sort key for ``first_by``."""
    return F.struct(value.isNull(), value)


def latest_first_key(time_col: str) -> Column:
    """Build a descending, nulls-last sort key for ``first_by`` from a date or timestamp."""
    return nulls_last_key(-epoch_micros(time_col))


def set_fingerprint(*columns: Column | str) -> Column:
    """Compute an order-independent 128-bit fingerprint of distinct rows without collecting them."""
    hashes = (F.bit_xor(F.xxhash64(F.lit(seed), *columns)) for seed in (1, 2))
    return F.array(F.count("*"), *hashes)
