"""Build the batches of accesses that the incremental tables ingest."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelflife.functions.names import JOB_KEY
from shelflife.operators.accesses import get_raw_accesses
from shelflife.sources.scratch import create_scratch_folder
from shelflife.sources.tolerant_scan import list_sources

_JOB_COLUMNS = [*JOB_KEY, "start_time", "user_email"]


def build_access_batch(jobs_df: DataFrame) -> DataFrame:
    """Return the deduplicated accesses in a slice of the log, with start time and user."""
    return get_raw_accesses(jobs_df, *_JOB_COLUMNS).distinct()


def split_into_monthly_batches(jobs_df: DataFrame) -> dict[str, DataFrame]:
    """Split a log into one batch per ``logged_at`` month, oldest first, keyed like ``2024-03``.

    The log is scanned once and written partitioned by month, so each batch reads only its own rows.
    Duplicates of a job share the same ``logged_at``, so no job appears in two batches.
    """
    spark = jobs_df.sparkSession
    staging_path = f"{create_scratch_folder(spark, 'batches')}/accesses"
    logged_month = (
        F.col("logged_at").cast("date").cast("string").substr(1, 7).alias("month")
    )
    accesses_df = get_raw_accesses(jobs_df, *_JOB_COLUMNS, logged_month)
    accesses_df.write.partitionBy("month").parquet(staging_path)
    reader = spark.read.schema(accesses_df.drop("month").schema)
    partition_paths = list_sources(spark, staging_path, ["month"])
    return {
        month: reader.parquet(path).distinct()
        for (month,), path in partition_paths.items()
    }
