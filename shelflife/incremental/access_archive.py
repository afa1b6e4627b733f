"""A flat archive of table accesses, kept beyond the log's retention period."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelflife.functions.names import JOB_KEY, TABLE_KEY
from shelflife.sources import files
from shelflife.sources.schemas import create_empty_df

ARCHIVE_SCHEMA = (
    "access_date date, job_project string, job_id string, project_id string, dataset_id string, "
    "table_id string, user_email string, access_month date"
)


class AccessArchive:
    """An archive at ``path``, partitioned by access month, in plain Parquet any tool can read."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path

    def add(self, batch_df: DataFrame) -> None:
        """Append the rows of a ``build_access_batch`` result that are not yet archived.

        Only partitions for the months in which the batch's jobs started are compared. Existing data
        is never rewritten, and re-adding a batch after a full or partial load appends only the
        missing rows.
        """
        with_month_df = batch_df.withColumn(
            "access_month", F.trunc("access_date", "month")
        )
        months = with_month_df.agg(F.collect_set("access_month")).first()[0]
        existing_df = self._saved().filter(F.col("access_month").isin(months))
        new_df = with_month_df.join(existing_df, [*JOB_KEY, *TABLE_KEY], "anti").select(
            existing_df.columns
        )
        new_df.write.partitionBy("access_month").mode("append").parquet(self.path)

    def read(self) -> DataFrame:
        """Return all archived accesses."""
        return self._saved().drop("access_month")

    def _saved(self) -> DataFrame:
        if not files.exists(self.spark, self.path):
            return create_empty_df(self.spark, ARCHIVE_SCHEMA)
        return self.spark.read.schema(ARCHIVE_SCHEMA).parquet(self.path)
