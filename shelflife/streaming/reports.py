"""Streaming reports on the job log. Lookups use Spark's state store; only changes are written."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelflife.functions.costs import parse_discount
from shelflife.functions.names import COLUMN_KEY, JOB_KEY, TABLE_KEY
from shelflife.operators.accesses import filter_dated_queries, start_date
from shelflife.operators.last_calls import CALL_KEY, get_last_calls, total_logs
from shelflife.operators.layout import deduplicate_stream
from shelflife.operators.unused_tables import unused_tables
from shelflife.operators.used_columns import column_last_use
from shelflife.sources.saved_table import SavedTable, key_bucket
from shelflife.sources.schemas import REPORT_SCHEMAS, conform_to_schema
from shelflife.streaming.base import StreamingJob


class TotalLogsStream(StreamingJob):
    """Tracks the latest query per job project and table. The state is one row per key."""

    key = CALL_KEY

    def changes(self, stream_df: DataFrame) -> DataFrame:
        return total_logs(stream_df)


class UsedColumnsStream(StreamingJob):
    """Tracks when each column was last used by any query. The state is one date per column."""

    key = COLUMN_KEY

    def changes(self, stream_df: DataFrame) -> DataFrame:
        return column_last_use(stream_df)


class DailyAccessStream(StreamingJob):
    """Counts each table's daily accesses: total, failed, and logged over 24 hours late.

    The state retains every job key, so duplicates are dropped however late they arrive.
    """

    key = ["access_date", *TABLE_KEY]

    def changes(self, stream_df: DataFrame) -> DataFrame:
        is_failed = F.expr("error_reason IS NOT NULL AS failed")
        is_late = F.expr("logged_at > start_time + INTERVAL 24 HOURS AS late")
        job_columns = [
            start_date("access_date"),
            is_failed,
            is_late,
            "referenced_tables",
        ]
        return (
            deduplicate_stream(
                filter_dated_queries(stream_df).select(*JOB_KEY, *job_columns), JOB_KEY
            )
            .select("*", F.inline(F.array_distinct("referenced_tables")))
            .dropna(subset=TABLE_KEY)
            .groupBy(self.key)
            .agg(
                F.count("*").alias("access_count"),
                F.count_if("failed").alias("failed_count"),
                F.count_if("late").alias("late_count"),
            )
        )


class UnusedTablesStream(StreamingJob):
    """Maintains the ``unused_tables`` report for a fixed catalog, audit date and discount.

    The first micro-batch evaluates the whole catalog; later ones recompute only the tables that
    their jobs reference.
    """

    key = TABLE_KEY

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        tables_df: DataFrame,
        as_of: date,
        discount: float | str = 0.0,
    ):
        super().__init__(spark, output, key_bucket(TABLE_KEY))
        self.tables = tables_df
        self.as_of = as_of
        self.discount = parse_discount(discount)
        self.calls = SavedTable(
            spark, f"{output}/last_calls", CALL_KEY, part=key_bucket(TABLE_KEY)
        )

    def changes(self, stream_df: DataFrame) -> DataFrame:
        return get_last_calls(stream_df)

    def save(self, batch_df: DataFrame) -> None:
        self.calls.merge(batch_df)
        if not self.table.exists():
            self.table.replace(self._graded(self.tables, self.calls.read()))
            return
        updated_keys_df = self.calls.recent_keys()
        tables_df = self.tables.join(updated_keys_df, TABLE_KEY, "semi")
        calls_df, stale_df = (
            table.matching(updated_keys_df, TABLE_KEY)
            for table in (self.calls, self.table)
        )
        self.table.merge(self._graded(tables_df, calls_df), clear=stale_df)

    def _graded(self, tables_df: DataFrame, calls_df: DataFrame) -> DataFrame:
        report_df = unused_tables(tables_df, calls_df, self.as_of, self.discount)
        return conform_to_schema(report_df, REPORT_SCHEMAS["unused_tables"])
