"""Base class for streaming jobs, covering the file source, checkpointing and execution."""

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from shelflife.sources.saved_table import SavedTable
from shelflife.sources.schemas import INPUT_SCHEMAS, create_empty_df


class StreamingJob(ABC):
    """Streams a folder of Parquet files and keeps the saved tables under ``output`` up to date.

    Spark replays an interrupted micro-batch from its checkpoint, also under ``output``. Every job
    upserts the new values of the affected keys, never increments, so replays are idempotent.
    """

    input_name = "job_log"
    key: Sequence[str]
    prefer: Sequence[str] = ()

    def __init__(self, spark: SparkSession, output: str, part: Column | None = None):
        self.spark, self.output = spark, output
        self.table = SavedTable(spark, f"{output}/result", self.key, self.prefer, part)

    @abstractmethod
    def changes(self, stream_df: DataFrame) -> DataFrame:
        """Transform the input stream into changed rows. Runs in update output mode."""

    def save(self, batch_df: DataFrame) -> None:
        """Upsert one micro-batch of ``changes`` into the saved tables."""
        self.table.merge(batch_df)

    def result(self) -> DataFrame:
        """Return the job's result for all rows processed so far."""
        return self.table.read()

    def start(
        self,
        source: str,
        interval: str | None = None,
        files_per_batch: int | None = None,
    ) -> StreamingQuery:
        """Start or resume the query, triggering every ``interval`` or, if unset, until caught up."""
        reader = self.spark.readStream.schema(INPUT_SCHEMAS[self.input_name])
        if files_per_batch is not None:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return (
            self.changes(reader.parquet(source))
            .writeStream.outputMode("update")
            .foreachBatch(lambda batch_df, _batch_id: self.save(batch_df))
            .option("checkpointLocation", f"{self.output}/_checkpoint")
            .trigger(**trigger)
            .start()
        )

    def catch_up(self, source: str, files_per_batch: int | None = None) -> DataFrame:
        """Process the files that have arrived since the last run, stop, and return the result."""
        self.start(source, files_per_batch=files_per_batch).awaitTermination()
        if not self.table.exists():
            self.save(
                self.changes(
                    create_empty_df(self.spark, INPUT_SCHEMAS[self.input_name])
                )
            )
        return self.result()
