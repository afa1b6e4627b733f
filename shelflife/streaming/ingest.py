"""Streaming ingestion of job export lines."""

from pyspark.sql import DataFrame, SparkSession

from shelflife.functions.names import JOB_KEY
from shelflife.operators.job_exports import (
    QUARANTINE_COLUMNS,
    deduplicate_jobs,
    parse_lines,
    reference_count,
)
from shelflife.sources.saved_table import SavedTable
from shelflife.sources.scratch import cached
from shelflife.streaming.base import StreamingJob


class ExportIngestStream(StreamingJob):
    """Loads valid jobs, with nested references, into ``table`` and invalid lines into ``quarantine``.

    The table deduplicates jobs by keeping the lowest ``line_id``, regardless of arrival order. The
    stream is therefore stateless, and a micro-batch never reads previously saved jobs.
    """

    input_name = "job_export_lines"
    key = JOB_KEY
    prefer = ["line_id"]

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output)
        self.quarantine = SavedTable(spark, f"{output}/quarantine", ["line_id"])

    def changes(self, stream_df: DataFrame) -> DataFrame:
        return parse_lines(stream_df)

    def save(self, batch_df: DataFrame) -> None:
        with cached(batch_df):
            invalid_df = batch_df.filter("status IS NOT NULL").select(
                QUARANTINE_COLUMNS
            )
            self.quarantine.merge(invalid_df.distinct())
            self.table.merge(deduplicate_jobs(batch_df))

    def result(self) -> DataFrame:
        return (
            self.table.read().select("*", reference_count()).drop("referenced_tables")
        )
