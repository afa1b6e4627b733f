"""Extract column mentions from logged queries and attribute them to tables.

A mention is attributed to every table that its query references, which can overcount usage.
``column_resolution`` resolves each column to its actual source table.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelflife.functions.aggregates import total
from shelflife.functions.names import (
    COLUMN_KEY,
    JOB_KEY,
    TABLE_KEY,
    is_fully_qualified,
    normalize_log_name,
)
from shelflife.functions.sql_text import is_star_query, mentioned_names
from shelflife.operators.accesses import (
    get_distinct_accesses,
    filter_dated_queries,
    start_date,
)
from shelflife.operators.layout import unnest


def extract_job_mentions(jobs: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Return one row per job with a query: its key, ``extra_cols`` and a ``mentions`` array.

    Names are extracted before deduplication so that the query text is never shuffled.
    """
    queries = jobs.filter("query IS NOT NULL")
    return queries.select(
        *JOB_KEY, *extra_cols, mentioned_names().alias("mentions")
    ).distinct()


def column_mentions(jobs: DataFrame) -> DataFrame:
    """Return one row per job and column name mentioned in its query."""
    return unnest(extract_job_mentions(jobs), "mentions", "column_name").drop(
        "mentions"
    )


def used_columns(total_logs: DataFrame) -> DataFrame:
    """Return each column's last mention date in ``total_logs``, with shard names normalized."""
    mentions = total_logs.dropna(subset=TABLE_KEY).select(
        "dataset_id",
        "project_id",
        normalize_log_name("table_id").alias("table_id"),
        F.explode(mentioned_names()).alias("column_name"),
        "last_run_date",
    )
    grouped = mentions.groupBy("dataset_id", "project_id", "table_id", "column_name")
    return grouped.agg(F.max("last_run_date").alias("last_run_date"))


def _normalized_tables() -> Column:
    qualified = F.filter("referenced_tables", lambda table: is_fully_qualified(table))
    normalized = F.transform(
        qualified, lambda t: t.withField("table_id", normalize_log_name(t["table_id"]))
    )
    return F.array_distinct(normalized).alias("tables")


def _attribute_mentions_to_tables(queries: DataFrame) -> DataFrame:
    per_table = queries.select("access_date", "mentions", F.inline_outer("tables"))
    return unnest(per_table.filter("table_id IS NOT NULL"), "mentions", "column_name")


def column_use_history(jobs: DataFrame) -> DataFrame:
    """Return each column's job count and first and last mention dates across the full log."""
    queries = extract_job_mentions(
        filter_dated_queries(jobs), start_date("access_date"), _normalized_tables()
    )
    return (
        _attribute_mentions_to_tables(queries)
        .groupBy(COLUMN_KEY)
        .agg(
            F.count("*").alias("job_count"),
            F.min("access_date").alias("first_run_date"),
            F.max("access_date").alias("last_run_date"),
        )
    )


def column_last_use(jobs: DataFrame) -> DataFrame:
    """Return each column's last mention date across the full log. Supports streaming ``jobs``."""
    queries = filter_dated_queries(jobs).select(
        start_date("access_date"),
        _normalized_tables(),
        mentioned_names().alias("mentions"),
    )
    grouped = _attribute_mentions_to_tables(queries).groupBy(COLUMN_KEY)
    return grouped.agg(F.max("access_date").alias("last_run_date"))


def compute_mention_coverage(jobs: DataFrame, columns: DataFrame) -> DataFrame:
    """Count queries, mentions and mentions that match a catalog column, per project log."""
    # Recurring jobs share the same tables and mentions, so look up one representative per group.
    job_groups = (
        extract_job_mentions(jobs, "referenced_tables")
        .groupBy("job_project", "referenced_tables", "mentions")
        .agg(F.min("job_id").alias("job_id"), F.count("*").alias("jobs"))
    )
    mention_key = [*JOB_KEY, "jobs", "position", "column_name"]
    flagged_mentions = (
        job_groups.select(
            "*", F.posexplode_outer("mentions").alias("position", "column_name")
        )
        .select(*mention_key, F.inline_outer("referenced_tables"))
        .join(columns.selectExpr(*COLUMN_KEY, "true AS known"), COLUMN_KEY, "left")
        .groupBy(mention_key)
        .agg(F.bool_or("known").alias("known"))
    )

    def sum_jobs_if(condition: str) -> Column:
        return total(F.when(F.expr(condition), F.col("jobs")))

    return flagged_mentions.groupBy("job_project").agg(
        sum_jobs_if("position IS NULL OR position = 0").alias("query_jobs"),
        sum_jobs_if("position IS NULL").alias("jobs_without_mentions"),
        sum_jobs_if("position IS NOT NULL").alias("mention_count"),
        sum_jobs_if("known").alias("known_mentions"),
    )


def compute_star_exposure(jobs: DataFrame) -> DataFrame:
    """Return the tables read with ``SELECT *``, with their ``SELECT *`` and total access counts."""
    is_star = F.col("star")
    return (
        get_distinct_accesses(jobs, is_star_query().alias("star"))
        .groupBy(TABLE_KEY)
        .agg(
            F.count("*").alias("access_count"),
            F.count_if(is_star).alias("star_accesses"),
            F.max(F.when(is_star, F.col("access_date"))).alias("last_star_date"),
        )
        .filter("star_accesses > 0")
    )
