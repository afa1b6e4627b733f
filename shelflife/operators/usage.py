"""Table usage metrics over time, by user and by query shape."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelflife.functions.aggregates import first_by, key_hash, total
from shelflife.functions.dates import HALF_YEAR, MONTH, QUARTER
from shelflife.functions.names import JOB_KEY, TABLE_KEY, ascii_lower
from shelflife.functions.sql_text import query_shape
from shelflife.operators.accesses import (
    get_access_dates,
    get_distinct_accesses,
    filter_dated_queries,
    get_raw_accesses,
    start_date,
    filter_started_since,
)
from shelflife.operators.layout import split_content_by_digest, union_all
from shelflife.sources.scratch import checkpoint

# To flag a trend, the higher monthly access count must be at least TREND_MIN_ACCESSES and at
# least TREND_FACTOR times the lower one.
TREND_MIN_ACCESSES = 5
TREND_FACTOR = 3


def _next_access_date() -> Column:
    return F.lead("access_date").over(
        Window.partitionBy(TABLE_KEY).orderBy("access_date")
    )


def build_usage_profile(jobs: DataFrame, as_of: date) -> DataFrame:
    """Compute total, recent and cross-project access counts and user stats per accessed table."""
    day = F.col("access_date")
    user = F.col("user")
    count = F.col("count")
    # Grouping sets aggregate each table by day and by user in one pass; the other key is null.
    subtotals = (
        get_distinct_accesses(jobs, "user_email")
        .withColumn("user", ascii_lower("user_email"))
        .withColumn("outside", F.expr("job_project != project_id"))
        .groupingSets([[*TABLE_KEY, day], [*TABLE_KEY, user]], *TABLE_KEY, day, user)
        .agg(F.count("*").alias("count"), F.count_if("outside").alias("outside"))
    )
    return subtotals.groupBy(TABLE_KEY).agg(
        total(F.when(day.isNotNull(), count)).alias("access_count"),
        F.count(day).alias("active_days"),
        *(
            total(F.when(day >= as_of - period, count)).alias(
                f"accesses_{period.days}d"
            )
            for period in (MONTH, QUARTER, HALF_YEAR)
        ),
        total(F.when(day.isNotNull(), F.col("outside"))).alias("outside_accesses"),
        F.count(user).alias("user_count"),
        first_by(user, user.isNull(), -count, user).alias("top_user"),
    )


def rolling_active_tables(
    jobs: DataFrame, windows: Sequence[int] = (1, 30, 90)
) -> DataFrame:
    """Count the distinct tables accessed in each trailing window, per project and calendar day.

    Each access opens an interval that ends when the window expires or at the table's next access.
    A table's intervals never overlap, so a running sum of starts minus ends is the distinct count.
    """
    accesses = checkpoint(
        get_access_dates(jobs).withColumn("next_date", _next_access_date())
    )
    min_date, max_date = accesses.agg(
        F.min("access_date"), F.max("access_date")
    ).first()
    dates = F.sequence(F.lit(min_date).cast("date"), F.lit(max_date).cast("date"))

    def make_event(event_date: Column, ended_window: int) -> Column:
        return F.struct(
            event_date.alias("report_date"), F.lit(ended_window).alias("ended_window")
        )

    start_event = make_event(F.col("access_date"), 0)
    end_events = [
        make_event(F.least("next_date", F.date_add("access_date", n)), n)
        for n in windows
    ]
    events = accesses.select("project_id", F.inline(F.array(start_event, *end_events)))
    date_spine = (
        accesses.select("project_id")
        .distinct()
        .withColumn("report_date", F.explode(dates))
    )

    def count_active(window_days: int) -> Column:
        ended_window = F.col("ended_window")
        delta = F.count_if(ended_window == 0) - F.count_if(ended_window == window_days)
        return F.sum(delta).over(
            Window.partitionBy("project_id").orderBy("report_date")
        )

    return (
        union_all([events.filter(F.col("report_date") <= max_date), date_spine])
        .groupBy("project_id", "report_date")
        .agg(*(count_active(window).alias(f"tables_{window}d") for window in windows))
    )


def find_reactivations(jobs: DataFrame, idle_days: int = QUARTER.days) -> DataFrame:
    """Return each table access that follows a gap of more than ``idle_days``, with its user."""
    previous_date = F.lag("reused_on").over(
        Window.partitionBy(TABLE_KEY).orderBy("reused_on")
    )
    return (
        get_raw_accesses(jobs, *JOB_KEY, "start_time", "user_email")
        .groupBy(
            key_hash(TABLE_KEY), *TABLE_KEY, F.col("access_date").alias("reused_on")
        )
        .agg(first_by("user_email", "start_time", *JOB_KEY).alias("reused_by"))
        .withColumn("idle_since", previous_date)
        .withColumn("gap_days", F.datediff("reused_on", "idle_since"))
        .filter(F.col("gap_days") > idle_days)
        .select(*TABLE_KEY, "reused_on", "idle_since", "gap_days", "reused_by")
    )


def estimate_reuse_survival(jobs: DataFrame, as_of: date) -> DataFrame:
    """Compute the Kaplan-Meier probability that a table stays idle beyond each number of days.

    Each access date starts an idle interval that ends at the next access. A table's last interval
    is right-censored at ``as_of``.
    """
    duration = F.datediff(F.coalesce("next_date", F.lit(as_of)), "access_date")
    counts_by_duration = (
        get_access_dates(jobs.filter(F.col("start_time") < as_of))
        .withColumn("next_date", _next_access_date())
        .groupBy(duration.alias("idle_days"))
        .agg(F.count("*").alias("spells"), F.count("next_date").alias("reused"))
    )
    # Unpartitioned windows are safe here: the row count is bounded by the days in the log.
    at_risk = F.sum("spells").over(Window.orderBy(F.desc("idle_days")))
    survival = F.product(F.expr("1 - reused / at_risk")).over(
        Window.orderBy("idle_days")
    )
    return counts_by_duration.withColumn("at_risk", at_risk).select(
        "idle_days",
        "at_risk",
        "reused",
        F.expr("spells - reused").alias("still_open"),
        survival.alias("survival"),
    )


def find_recurring_query_shapes(jobs: DataFrame, min_days: int = 3) -> DataFrame:
    """Return job count, user count and date range per query shape run on ``min_days``+ dates."""
    run = F.struct(*JOB_KEY, "user_email", start_date("day"))
    daily_user_counts = (
        split_content_by_digest(
            filter_dated_queries(jobs), F.struct(query_shape().alias("shape")), run
        )
        .groupBy("digest", "content.shape", "run.day", "run.user_email")
        .agg(F.count("run").alias("jobs"))
    )
    return (
        daily_user_counts.groupBy("digest")
        .agg(
            F.max("shape").alias("shape"),
            F.sum("jobs").alias("job_count"),
            F.count_distinct("day").alias("active_days"),
            F.count_distinct("user_email").alias("user_count"),
            F.min("day").alias("first_date"),
            F.max("day").alias("last_date"),
        )
        .filter(F.col("active_days") >= min_days)
        .drop("digest")
    )


def _join_sizes_as_of(access_dates: DataFrame, snapshots: DataFrame) -> DataFrame:
    """As-of join each table's access dates to its latest snapshot size, returned as ``weight``."""
    event_date = F.coalesce("access_date", "snapshot_date")
    window = Window.partitionBy(TABLE_KEY).orderBy(
        event_date, F.col("snapshot_date").isNull()
    )
    size = F.greatest(F.max_by("size_bytes", "snapshot_date").over(window), F.lit(0))
    return (
        union_all([snapshots, access_dates])
        .select(*TABLE_KEY, "access_date", size.cast("double").alias("weight"))
        .filter("access_date IS NOT NULL")
    )


def compute_scan_volume(jobs: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Compute bytes scanned per table and month.

    A job's bytes are allocated to its tables in proportion to their sizes on the access date.
    """
    accesses = get_distinct_accesses(jobs, "total_bytes_processed")
    join_keys = [*TABLE_KEY, "access_date"]
    by_job = Window.partitionBy(JOB_KEY)
    size_share = F.try_divide("weight", F.sum("weight").over(by_job))
    equal_share = 1 / F.count("*").over(by_job)
    return (
        accesses.join(_join_sizes_as_of(get_access_dates(jobs), snapshots), join_keys)
        .withColumn(
            "scanned",
            F.col("total_bytes_processed") * F.coalesce(size_share, equal_share),
        )
        .groupBy(*TABLE_KEY, F.trunc("access_date", "month").alias("month_start"))
        .agg(
            F.count("*").alias("access_count"), total("scanned").alias("scanned_bytes")
        )
    )


def detect_usage_anomalies(jobs: DataFrame, as_of: date) -> DataFrame:
    """Flag tables whose usage dropped or spiked in the last 30 days versus the prior 150 days."""
    period_jobs = filter_started_since(jobs, as_of - HALF_YEAR).filter(
        F.col("start_time") < as_of
    )
    is_recent = F.col("access_date") >= as_of - MONTH
    recent = F.col("recent_accesses")
    expected = F.col("expected_accesses")

    def far_exceeds(high: Column, low: Column) -> Column:
        return (high >= TREND_MIN_ACCESSES) & (high >= low * TREND_FACTOR)

    trend = F.when(far_exceeds(expected, recent), "collapsed").when(
        far_exceeds(recent, expected), "surged"
    )
    return (
        get_distinct_accesses(period_jobs)
        .groupBy(TABLE_KEY)
        .agg(
            F.count_if(is_recent).alias("recent_accesses"),
            F.count_if(~is_recent).alias("earlier_accesses"),
        )
        .withColumn(
            "expected_accesses",
            F.col("earlier_accesses") / ((HALF_YEAR - MONTH) / MONTH),
        )
        .withColumn("trend", trend)
        .filter("trend IS NOT NULL")
    )
