"""Usage and retention analysis for date-sharded and date-partitioned tables."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelflife.functions.aggregates import total
from shelflife.functions.costs import monthly_cost
from shelflife.functions.dates import HALF_YEAR, MONTH, QUARTER, age_days
from shelflife.functions.names import (
    DATASET_KEY,
    TABLE_KEY,
    is_wildcard,
    shard_date,
    shard_base_name,
)
from shelflife.functions.sql_filters import PARTITION_COLUMN, SHARD_COLUMN
from shelflife.operators import range_reads
from shelflife.operators.layout import prepare_for_skew_join, union_all
from shelflife.operators.wildcards import with_reference_names
from shelflife.sources.scratch import checkpoint

FAMILY_KEY = [*DATASET_KEY, "family"]
# The column catalog lists this pseudo-column for ingestion-time partitioned tables.
PARTITION_MARKER = "_PARTITIONTIME"
RANGES_PER_SLICE = 100_000
_MAX_UNICODE_CHAR = chr(0x10FFFF)


def get_daily_shards(tables: DataFrame) -> DataFrame:
    """Return ``<family>_YYYYMMDD`` tables. With at most one per day, a family fits in one task."""
    shards = tables.select(
        *TABLE_KEY,
        shard_base_name("table_id").alias("family"),
        shard_date("table_id").alias("shard_date"),
        "size_bytes",
    )
    return shards.filter("shard_date IS NOT NULL")


def summarize_shard_families(tables: DataFrame, as_of: date) -> DataFrame:
    """Return each family's date range, missing days, cost and savings from a 180-day retention."""
    day = F.col("shard_date")
    gap = (
        F.datediff(day, F.lag(day).over(Window.partitionBy(FAMILY_KEY).orderBy(day)))
        - 1
    )
    is_expired = day < as_of - HALF_YEAR
    return (
        get_daily_shards(tables)
        .withColumn("gap", F.zeroifnull(gap))
        .groupBy(FAMILY_KEY)
        .agg(
            F.count("*").alias("shard_count"),
            F.min(day).alias("first_shard"),
            F.max(day).alias("last_shard"),
            F.sum("gap").cast("int").alias("missing_days"),
            F.max("gap").alias("longest_gap"),
            total(monthly_cost()).alias("monthly_cost"),
            F.count_if(is_expired).alias("expired_shards"),
            total(F.when(is_expired, monthly_cost())).alias("expired_monthly_cost"),
        )
    )


def _get_suffix_ranges(readers: DataFrame) -> DataFrame:
    """Return the distinct suffix ranges read for each wildcard or shard name."""
    reads = range_reads.get_table_reads(readers)
    wildcard_reads = range_reads.with_bounds(
        reads.filter(is_wildcard()), readers, SHARD_COLUMN
    )
    direct_reads = reads.filter(shard_date("table_id").isNotNull())
    reads_by_range = union_all([wildcard_reads, direct_reads]).groupBy(
        *TABLE_KEY,
        F.coalesce("low", F.lit("")).alias("suffix"),
        F.coalesce("high", F.lit(_MAX_UNICODE_CHAR)).alias("last_suffix"),
        (is_wildcard() & F.col("low").isNull()).alias("unbounded"),
    )
    return reads_by_range.agg(
        F.sum("reads").alias("reads"), F.max("access_date").alias("access_date")
    )


def _assign_slices(shards: DataFrame, ranges: DataFrame) -> DataFrame:
    """Hash each range to one ``slice`` per candidate family and replicate shards to all slices."""
    join_key = [*DATASET_KEY, "called_as"]
    slice_counts = ranges.groupBy(join_key).agg(
        F.ceil(F.count("*") / RANGES_PER_SLICE).alias("slices")
    )
    shards = checkpoint(
        shards.join(prepare_for_skew_join(slice_counts), join_key, "left").fillna(
            1, ["slices"]
        )
    )
    families = prepare_for_skew_join(
        shards.select(*join_key, "family", "slices").distinct()
    )
    slice_id = F.pmod(F.xxhash64("suffix", "last_suffix"), F.col("slices"))
    return union_all(
        [
            shards.withColumn("slice", F.expr("explode(sequence(0, slices - 1))")),
            ranges.join(families, join_key).withColumn("slice", slice_id),
        ]
    )


def _build_shard_timeline(
    readers: DataFrame, tables: DataFrame, as_of: date
) -> DataFrame:
    """Return shard rows flagged with ``is_read`` and range rows with the ``oldest_day`` they cover.

    Sweeps over shards and ranges sorted together by suffix to avoid a range join. The ranges for
    each referenced name are salted into slices, and each shard is replicated to every slice.
    """
    ranges = checkpoint(_get_suffix_ranges(readers))
    suffix = F.when(
        is_wildcard("called_as"), F.substr("table_id", F.length("called_as"))
    )
    shard_refs = with_reference_names(get_daily_shards(tables), ranges)
    shards = shard_refs.withColumn("suffix", suffix.otherwise(""))
    is_shard = F.col("shard_date").isNotNull()
    slice_window = Window.partitionBy(*FAMILY_KEY, "called_as", "slice")
    asc_window = slice_window.orderBy("suffix", is_shard)
    desc_window = slice_window.orderBy(F.desc("suffix"), is_shard.desc())
    next_shard = F.min(F.when(is_shard, F.struct("suffix", "shard_date"))).over(
        desc_window
    )
    in_range = next_shard["suffix"] <= F.col("last_suffix")

    def is_covered(range_filter: Column) -> Column:
        max_range_end = F.max(F.when(range_filter, F.col("last_suffix"))).over(
            asc_window
        )
        return is_shard & (max_range_end >= F.col("suffix")).eqNullSafe(True)

    return _assign_slices(
        shards, ranges.withColumnRenamed("table_id", "called_as")
    ).withColumns(
        {
            "is_read": is_covered(F.lit(True)),
            "is_read_lately": is_covered(F.col("access_date") >= as_of - QUARTER),
            "oldest_day": F.when(~is_shard & in_range, next_shard["shard_date"]),
        }
    )


def _get_partition_reads(
    readers: DataFrame, partitioned_tables: DataFrame
) -> DataFrame:
    """Return reads of partitioned tables with the ``oldest_day`` that their filters allow."""
    reads = range_reads.get_table_reads(readers)
    table_refs = with_reference_names(partitioned_tables, reads)
    table_refs = checkpoint(
        table_refs.selectExpr(*DATASET_KEY, "called_as AS table_id", "table_id AS own")
    )
    return (
        range_reads.with_bounds(
            reads.join(table_refs, TABLE_KEY, "semi"), readers, PARTITION_COLUMN
        )
        .join(table_refs, TABLE_KEY)
        .withColumns(
            {"table_id": F.col("own"), "oldest_day": F.col("low").try_cast("date")}
        )
        .withColumn("unbounded", F.col("oldest_day").isNull())
    )


def _compute_retention(reads: DataFrame, key: list[str], min_days: int) -> DataFrame:
    unbounded_reads = total(F.when(F.col("unbounded"), F.col("reads")))
    lookback_days = F.max(
        F.when(~F.col("unbounded"), F.datediff("access_date", "oldest_day"))
    )
    is_bounded = (unbounded_reads == 0) & lookback_days.isNotNull()
    retention = F.when(is_bounded, F.greatest(lookback_days, F.lit(min_days)))
    return reads.groupBy(key).agg(
        total("reads").alias("read_count"),
        unbounded_reads.alias("unbounded_reads"),
        F.min("oldest_day").alias("oldest_day_read"),
        lookback_days.alias("look_back_days"),
        retention.alias("retention_days"),
    )


def compute_range_usage(
    jobs: DataFrame,
    tables: DataFrame,
    columns: DataFrame,
    views: DataFrame,
    as_of: date,
    min_retention_days: int = MONTH.days,
) -> DataFrame:
    """Compute the query lookback and a safe retention for each shard family and partitioned table.

    ``look_back_days`` is the maximum age of a shard or partition when it was queried by name or
    range. ``unbounded_reads`` counts full scans, which have no usable lower bound.
    ``retention_days`` is null if there are any unbounded reads, or no reads at all. Jobs without
    query text are included, and each view that is read counts once.

    Shard families also report the number of shards in total, ever read and expired by the
    retention, and the monthly cost of the expired shards. Shards read in the last 90 days never
    expire. These four columns are null for partitioned tables.
    """
    readers = range_reads.build_readers(jobs, views)
    timeline = checkpoint(_build_shard_timeline(readers, tables, as_of))
    family_usage = _compute_retention(timeline, FAMILY_KEY, min_retention_days)
    shards = (
        timeline.filter("shard_date IS NOT NULL")
        .groupBy(*FAMILY_KEY, "shard_date", "size_bytes")
        .agg(*(F.bool_or(name).alias(name) for name in ("is_read", "is_read_lately")))
    )
    # A shard can age past the retention after its last read, so never expire recently read shards.
    is_idle = ~F.col("is_read_lately")
    is_expired = (age_days("shard_date", as_of) > F.col("retention_days")) & is_idle
    families = (
        shards.join(family_usage, FAMILY_KEY)
        .groupBy(family_usage.columns)
        .agg(
            F.count("*").alias("shard_count"),
            F.count_if("is_read").alias("shards_read"),
            F.count_if(is_expired).alias("expired_shards"),
            total(F.when(is_expired, monthly_cost())).alias("expired_monthly_cost"),
        )
    )

    partition_columns = columns.filter(F.col("column_name") == PARTITION_MARKER)
    partitioned_tables = checkpoint(
        tables.select(TABLE_KEY).join(partition_columns, TABLE_KEY, "semi")
    )
    partition_reads = union_all(
        [partitioned_tables, _get_partition_reads(readers, partitioned_tables)]
    )
    partition_usage = _compute_retention(partition_reads, TABLE_KEY, min_retention_days)

    combined_usage = union_all(
        [
            families.selectExpr(
                "*", "family || '_*' AS table_id", "'shards' AS layout"
            ),
            partition_usage.selectExpr("*", "'partitions' AS layout"),
        ]
    )
    return combined_usage.select(
        *TABLE_KEY, "layout", *families.drop(*FAMILY_KEY).columns
    )
