"""Extract table reads and writes from the job log.

An *access* is one job reading one fully qualified table, where the job has query text and a start
time. Failed jobs are included, and wildcard names are not expanded. The log contains duplicate rows
and references. These only affect counts, so only ``get_distinct_accesses`` incurs the shuffle to
deduplicate accesses.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelflife.functions.names import JOB_KEY, TABLE_KEY, is_fully_qualified


def start_date(alias: str) -> Column:
    """Return the job's start date as a column named ``alias``."""
    return F.col("start_time").cast("date").alias(alias)


def filter_started_since(jobs: DataFrame, since: date) -> DataFrame:
    """Keep jobs that started on or after ``since``."""
    return jobs.filter(F.col("start_time") >= since)


def filter_dated_queries(jobs: DataFrame) -> DataFrame:
    """Keep jobs that have query text and a start time."""
    return jobs.filter("query IS NOT NULL AND start_time IS NOT NULL")


def explode_references(jobs: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Return ``extra_cols`` and the table key for each ``referenced_tables`` entry, as logged."""
    per_job = jobs.select(*extra_cols, "referenced_tables")
    return per_job.select("*", F.inline("referenced_tables")).drop("referenced_tables")


def get_raw_accesses(jobs: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Return ``extra_cols``, ``access_date`` and the table key per access, keeping duplicates."""
    references = explode_references(
        filter_dated_queries(jobs), *extra_cols, start_date("access_date")
    )
    return references.dropna(subset=TABLE_KEY)


def get_distinct_accesses(jobs: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Like ``get_raw_accesses``, but deduplicated and including the job key."""
    return get_raw_accesses(jobs, *JOB_KEY, *extra_cols).distinct()


def get_access_dates(jobs: DataFrame) -> DataFrame:
    """Return the distinct access dates of each table.

    Even a hot table has at most one row per day, so windows partitioned by table are safe from skew.
    """
    return get_raw_accesses(jobs).distinct()


def get_last_access_dates(
    jobs: DataFrame, alias: str = "last_access_date"
) -> DataFrame:
    """Return each accessed table with its latest access date in a column named ``alias``."""
    return (
        get_raw_accesses(jobs).groupBy(TABLE_KEY).agg(F.max("access_date").alias(alias))
    )


def filter_write_jobs(jobs: DataFrame) -> DataFrame:
    """Keep log rows of jobs that started and successfully wrote to a fully qualified table."""
    succeeded = jobs.filter("error_reason IS NULL AND start_time IS NOT NULL")
    return succeeded.filter(is_fully_qualified(F.col("destination_table")))


def get_distinct_writes(jobs: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Return deduplicated writes with the job key, destination table key and ``extra_cols``."""
    destination_cols = [f"destination_table.{field}" for field in TABLE_KEY]
    return (
        filter_write_jobs(jobs)
        .select(*JOB_KEY, *destination_cols, *extra_cols)
        .distinct()
    )


def get_source_references(jobs: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Like ``explode_references``, but only fully qualified tables other than the destination."""
    references = explode_references(jobs, *extra_cols, "destination_table").dropna(
        subset=TABLE_KEY
    )
    is_destination = F.col("destination_table").eqNullSafe(F.struct(*TABLE_KEY))
    return references.filter(~is_destination).drop("destination_table")
