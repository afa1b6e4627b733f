"""Streaming alerts based on event time. Late records retract any alerts that they invalidate."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelflife.functions.dates import QUARTER, epoch_micros
from shelflife.functions.names import JOB_KEY, TABLE_KEY
from shelflife.operators.accesses import (
    get_raw_accesses,
    get_source_references,
    filter_started_since,
    get_distinct_writes,
)
from shelflife.sources.saved_table import SavedTable
from shelflife.sources.scratch import cached
from shelflife.streaming.base import StreamingJob

# Maximum time between a write and its first read before the write counts as unread.
READ_WINDOW = timedelta(hours=168)
_WINDOW_MICROS = READ_WINDOW // timedelta(microseconds=1)
_WEEK_KEY = [*TABLE_KEY, "week"]
# Saved rows are partitioned by time, so a micro-batch reads only the partitions that it affects.
WEEKS_PER_PARTITION = 4


def _week_index(micros: Column) -> Column:
    return ((micros - F.pmod(micros, _WINDOW_MICROS)) / _WINDOW_MICROS).cast("long")


def _week_partition(week: Column) -> Column:
    return F.floor(week / WEEKS_PER_PARTITION)


class IdleAlertStream(StreamingJob):
    """Raises an alert each time a table goes more than 90 days without access, up to ``as_of``.

    The state is each table's set of access dates, which is bounded to one entry per day. Each
    micro-batch recomputes the alerts of the affected tables, which raises, clears and retracts
    them in one step. The alert following a table's latest access is saved in advance, so it
    appears under a later ``as_of`` even if no new records arrive.
    """

    key = TABLE_KEY

    def __init__(self, spark: SparkSession, output: str, as_of: date):
        super().__init__(spark, output)
        self.as_of = as_of

    def changes(self, stream_df: DataFrame) -> DataFrame:
        access_dates = F.sort_array(F.collect_set("access_date")).alias("dates")
        return (
            get_raw_accesses(stream_df)
            .groupBy(TABLE_KEY)
            .agg(access_dates)
            .select("*", F.posexplode("dates").alias("index", "last_access_date"))
            .select(
                *TABLE_KEY,
                "last_access_date",
                F.date_add("last_access_date", QUARTER.days + 1).alias("alert_date"),
                F.get("dates", F.col("index") + 1).alias("cleared_on"),
            )
            .filter("cleared_on IS NULL OR cleared_on >= alert_date")
        )

    def result(self) -> DataFrame:
        return self.table.read().filter(F.col("alert_date") <= self.as_of)


class FlaggedTableAlertStream(StreamingJob):
    """Raises an alert for each access since ``audited_on`` to a table in an ``unused_tables`` report.

    New alerts are deduplicated against the saved ones. Because the query is stateless, the join
    with the report uses adaptive query execution, which splits skewed keys across tasks.
    """

    key = [*JOB_KEY, *TABLE_KEY, "start_time"]

    def __init__(
        self, spark: SparkSession, output: str, report: DataFrame, audited_on: date
    ):
        super().__init__(
            spark, output, _week_partition(_week_index(epoch_micros("start_time")))
        )
        self.flagged = report.select(*TABLE_KEY, "severity_groups")
        self.audited_on = audited_on

    def changes(self, stream_df: DataFrame) -> DataFrame:
        post_audit_df = filter_started_since(stream_df, self.audited_on)
        return get_raw_accesses(post_audit_df, *JOB_KEY, "start_time", "user_email")

    def save(self, batch_df: DataFrame) -> None:
        with cached(batch_df.distinct().join(self.flagged, TABLE_KEY)) as alerts_df:
            if self.table.exists():
                alerts_df = alerts_df.join(
                    self.table.matching(alerts_df, self.key), self.key, "anti"
                )
            self.table.merge(
                alerts_df.select(*self.key, "user_email", "severity_groups")
            )


def _get_boundary_reads(jobs_df: DataFrame) -> DataFrame:
    """Return ``read_at`` for each table's last read in a week and first read in the next week.

    For rows with the same key, the lower ``priority`` marks the later last read or the earlier
    first read.
    """
    priority = F.min(F.expr("if(own_week, -at, at)")).alias("priority")
    return (
        get_source_references(jobs_df, epoch_micros("start_time").alias("at"))
        .withColumn("n", _week_index(F.col("at")))
        .selectExpr(
            *TABLE_KEY, "at", "stack(2, n, true, n - 1, false) AS (week, own_week)"
        )
        .groupBy(*_WEEK_KEY, "own_week")
        .agg(priority)
        .withColumn("read_at", F.expr("if(own_week, -priority, priority)"))
    )


def _join_writes_to_reads(
    writes_df: DataFrame, reads_df: DataFrame, how: str
) -> DataFrame:
    """Return the writes with (semi) or without (anti) a later read within ``READ_WINDOW``."""
    key_conditions = [F.col(f"w.{name}") == F.col(f"r.{name}") for name in _WEEK_KEY]
    within_window = (F.col("read_at") - epoch_micros("written_at")).between(
        1, _WINDOW_MICROS
    )
    return writes_df.alias("w").join(
        reads_df.alias("r"), [*key_conditions, within_window], how
    )


class UnreadWriteStream(StreamingJob):
    """Tracks writes that no other job read within a week.

    Writes from the week before ``as_of`` are still pending and are left out of the result.

    Individual reads are never stored or joined to writes. Time is bucketed into weeks, and a write
    counts as read if and only if it precedes the last read of its own week, or the first read of
    the next week falls within ``READ_WINDOW``. Two timestamps per table and week are therefore
    enough to classify every write, however often the table is accessed.
    """

    key = [*JOB_KEY, *_WEEK_KEY]

    def __init__(self, spark: SparkSession, output: str, as_of: date):
        partition_expr = _week_partition(F.col("week"))
        read_key = [*_WEEK_KEY, "own_week"]
        super().__init__(spark, output, partition_expr)
        self.as_of = as_of
        self.reads = SavedTable(
            spark, f"{output}/reads", read_key, ["priority"], partition_expr
        )

    def changes(self, stream_df: DataFrame) -> DataFrame:
        queried_tables = F.when(F.col("query").isNotNull(), F.col("referenced_tables"))
        job_columns = ["user_email", "start_time", "destination_table", "error_reason"]
        started_jobs_df = stream_df.filter("start_time IS NOT NULL")
        return started_jobs_df.select(
            *JOB_KEY, *job_columns, queried_tables.alias("referenced_tables")
        )

    def save(self, batch_df: DataFrame) -> None:
        week = _week_index(epoch_micros("start_time")).alias("week")
        with cached(batch_df), cached(_get_boundary_reads(batch_df)) as new_reads_df:
            self.reads.merge(new_reads_df)
            writes_df = get_distinct_writes(
                batch_df, F.col("start_time").alias("written_at"), "user_email", week
            )
            unread_df = _join_writes_to_reads(
                writes_df, self.reads.matching(writes_df, _WEEK_KEY), "anti"
            )
            retracted_df = None
            if self.table.exists():
                retracted_df = _join_writes_to_reads(
                    self.table.matching(new_reads_df, _WEEK_KEY), new_reads_df, "semi"
                )
            self.table.merge(unread_df, clear=retracted_df)

    def result(self) -> DataFrame:
        is_window_closed = F.col("written_at") < self.as_of - READ_WINDOW
        return self.table.read().filter(is_window_closed).drop("week")
