"""Find the latest query that referenced each table (its "last call")."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelflife.functions.aggregates import (
    first_by,
    key_hash,
    latest_first_key,
    nulls_last_key,
)
from shelflife.functions.names import TABLE_KEY
from shelflife.operators.accesses import explode_references, start_date

CALL_KEY = ["job_project", *TABLE_KEY]


def get_last_calls(
    jobs: DataFrame, extra_columns: Sequence[str] = ("user_email",)
) -> DataFrame:
    """Return the latest job's ``last_run_date`` and ``extra_columns`` per job project and table.

    Jobs without query text are ignored. Jobs that never started rank last, and ties are broken by
    the smallest job ID. Null key parts compare equal. ``jobs`` may be a streaming DataFrame.
    """
    calls = explode_references(
        jobs.filter("query IS NOT NULL"),
        "job_project",
        "job_id",
        latest_first_key("start_time").alias("recency"),
        F.struct(*extra_columns, start_date("last_run_date")).alias("call"),
    )
    latest_call = first_by("call", "recency", "job_id").alias("call")
    return (
        calls.groupBy(key_hash(CALL_KEY), *CALL_KEY)
        .agg(latest_call)
        .select(*CALL_KEY, "call.*")
    )


def get_last_calls_split_at(jobs: DataFrame, split_date: date) -> DataFrame:
    """Return the last calls of jobs before ``split_date`` and of all other jobs, in a single pass.

    Combined, they give the same last call per table as ``get_last_calls`` on the whole log.
    """
    split_key = F.struct(
        "job_project", (F.col("start_time") < split_date).alias("earlier")
    )
    return get_last_calls(jobs.withColumn("job_project", split_key)).drop("job_project")


def total_logs(jobs: DataFrame) -> DataFrame:
    """Build the ``total_logs`` report rows, with the source ``job_project`` as the first column."""
    return get_last_calls(jobs, ("user_email", "job_type", "query")).select(
        "job_project",
        "user_email",
        "job_type",
        "last_run_date",
        *TABLE_KEY,
        "query",
        F.lit(1).cast("long").alias("last_call"),
    )


def get_last_call_per_table(calls: DataFrame) -> DataFrame:
    """Return each table's ``last_run_date`` and ``last_called_by`` across all job projects.

    Ties on the same date are broken by the smallest email address.
    """
    call = F.struct("last_run_date", F.col("user_email").alias("last_called_by"))
    latest_call = first_by(
        call, latest_first_key("last_run_date"), nulls_last_key(F.col("user_email"))
    )
    return (
        calls.groupBy(TABLE_KEY)
        .agg(latest_call.alias("call"))
        .select(*TABLE_KEY, "call.*")
    )
