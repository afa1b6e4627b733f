"""Track each table's first and last access incrementally, without rescanning the old log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelflife.functions.aggregates import first_by, key_hash, latest_first_key
from shelflife.functions.names import JOB_KEY, TABLE_KEY
from shelflife.operators.layout import union_all
from shelflife.sources.saved_table import SavedTable, key_bucket
from shelflife.sources.schemas import create_empty_df
from shelflife.sources.scratch import checkpoint_to_parquet

LAST_ACCESS_SCHEMA = (
    "project_id string, dataset_id string, table_id string, first_access timestamp_ntz, "
    "last_access timestamp_ntz, access_count long, last_called_by string"
)


def _merge_summaries(summaries_df: DataFrame) -> DataFrame:
    """Aggregate access summaries into one row per table."""
    aggregated_df = summaries_df.groupBy(key_hash(TABLE_KEY), *TABLE_KEY).agg(
        F.min("first_access").alias("first_access"),
        F.max("last_access").alias("last_access"),
        F.sum("access_count").alias("access_count"),
        first_by("last_job", latest_first_key("last_access"), "last_job").alias(
            "last_job"
        ),
    )
    return aggregated_df.drop("key_hash")


class LastAccessTable:
    """Stores one row per accessed table, updated by merging named batches of the log."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = SavedTable(spark, path, TABLE_KEY, part=key_bucket(TABLE_KEY))

    def merge(self, batch_name: str, batch: DataFrame) -> bool:
        """Merge the jobs of a ``build_access_batch`` result not yet seen under ``batch_name``.

        Returns False if a replayed batch has no new jobs. Batches may arrive in any order, and may
        be replayed after they have grown or partly expired. All duplicates of a job must arrive
        under the same batch name.
        """
        merged_names = self.table.merged_batches()
        if batch_name in merged_names:
            merged_job_dfs = (
                self._jobs_of(i).read()
                for i, name in enumerate(merged_names)
                if name == batch_name
            )
            batch = checkpoint_to_parquet(
                batch.join(union_all(merged_job_dfs), JOB_KEY, "anti")
            )
            if batch.isEmpty():
                return False
        self._jobs_of(len(merged_names)).replace(batch.select(JOB_KEY))
        summaries_df = batch.select(
            *TABLE_KEY,
            F.col("start_time").alias("first_access"),
            F.col("start_time").alias("last_access"),
            F.lit(1).alias("access_count"),
            F.struct(*JOB_KEY, "user_email").alias("last_job"),
        )
        if merged_names:
            summaries_df = summaries_df.unionByName(
                self.table.matching(batch, TABLE_KEY)
            )
        self.table.merge(_merge_summaries(summaries_df), batch=batch_name)
        return True

    def _jobs_of(self, merge_index: int) -> SavedTable:
        """Return the table of one merge's job keys, valid only once that merge is committed."""
        return SavedTable(self.table.spark, f"{self.table.path}/jobs/{merge_index}")

    def read(self) -> DataFrame:
        """Return each table's first and last access, access count and last caller."""
        if not self.table.exists():
            return create_empty_df(self.table.spark, LAST_ACCESS_SCHEMA)
        last_caller = F.col("last_job.user_email")
        return (
            self.table.read().withColumn("last_called_by", last_caller).drop("last_job")
        )
