"""Approximate aggregations based on compact, mergeable sketches.

Distinct counts use theta sketches, which are exact for small sets and depend only on the set of
values. Duplicate rows, row order and merging the same sketch twice do not affect the result.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelflife.functions.names import TABLE, TABLE_KEY, ascii_lower
from shelflife.operators.accesses import get_raw_accesses
from shelflife.operators.used_columns import extract_job_mentions
from shelflife.sources.scratch import checkpoint

# A sketch retains up to 2^13 hashes (64 KB). Above that cardinality, the standard error is 1.1%.
SKETCH_BITS = 13
# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000


def estimate_table_users(jobs: DataFrame) -> DataFrame:
    """Return the last access date and approximate distinct user count of each accessed table."""
    email = F.col("user_email")
    user_hash = F.when(email.isNotNull(), F.xxhash64(ascii_lower(email))).alias("user")
    return (
        get_raw_accesses(jobs, user_hash)
        .groupBy(TABLE_KEY)
        .agg(
            F.max("access_date").alias("last_access_date"),
            F.theta_sketch_estimate(F.theta_sketch_agg("user", SKETCH_BITS)).alias(
                "user_estimate"
            ),
        )
    )


def build_daily_table_sketches(jobs: DataFrame) -> DataFrame:
    """Build a bounded-size theta sketch of the accessed ``tables`` for each project and day."""
    sketch = F.theta_sketch_agg(F.xxhash64("dataset_id", "table_id"), SKETCH_BITS)
    return (
        get_raw_accesses(jobs)
        .groupBy("project_id", "access_date")
        .agg(sketch.alias("tables"))
    )


def estimate_active_tables(sketches: DataFrame) -> DataFrame:
    """Merge daily sketches to estimate active tables per project, monthly and over ``all`` days."""
    periods = F.array(F.col("access_date").cast("string").substr(1, 7), F.lit("all"))
    merged_sketch = F.theta_union_agg("tables", SKETCH_BITS)
    return (
        sketches.withColumn("period", F.explode(periods))
        .groupBy("project_id", "period")
        .agg(
            F.size(F.collect_set("access_date")).cast("long").alias("active_days"),
            F.theta_sketch_estimate(merged_sketch).alias("table_estimate"),
        )
    )


def estimate_size_quantiles(
    tables: DataFrame, percents: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Compute approximate size percentiles of each project's stored tables."""
    fractions = [percent / 100 for percent in percents]
    sizes = F.percentile_approx("size_bytes", fractions, QUANTILE_ACCURACY)
    size_by_percentile = F.map_from_arrays(F.lit(list(percents)), "sizes")
    return (
        tables.filter(f"type = {TABLE} AND size_bytes IS NOT NULL")
        .groupBy("project_id")
        .agg(F.count("*").alias("table_count"), sizes.alias("sizes"))
        .select("*", F.explode(size_by_percentile).alias("pct", "size_estimate"))
        .select("project_id", "pct", "table_count", "size_estimate")
    )


def find_heavy_hitter_columns(jobs: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Return the column names mentioned by at least ``min_share`` of all queries.

    Counts are exact, since they benefit from map-side aggregation just as a sketch would.
    """
    # Append a null sentinel to each job's mentions, so its count is the total number of jobs.
    names = F.explode(F.array_append("mentions", F.lit(None).cast("string"))).alias(
        "column_name"
    )
    counts = checkpoint(
        extract_job_mentions(jobs).select(names).groupBy("column_name").count()
    )
    job_count = counts.filter("column_name IS NULL").select("count").scalar()
    return (
        counts.filter("column_name IS NOT NULL")
        .select(
            "column_name",
            F.col("count").alias("job_estimate"),
            job_count.alias("query_jobs"),
        )
        .filter(F.expr("job_estimate / query_jobs") >= min_share)
    )
