"""Detect catalog columns that no recent query mentions."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelflife.functions.costs import MONTHS_PER_YEAR, monthly_cost
from shelflife.functions.dates import HALF_YEAR, QUARTER
from shelflife.functions.names import (
    COLUMN_KEY,
    DATASET_KEY,
    TABLE_KEY,
    ascii_lower,
    normalize_catalog_name,
    full_name,
    normalize_log_name,
)
from shelflife.functions.severity import (
    COLUMN_IN_USE,
    COLUMN_STALE,
    COLUMN_NO_RECORDED_USE,
    column_severity,
)
from shelflife.functions.sql_text import mentioned_names
from shelflife.operators.accesses import get_raw_accesses, explode_references
from shelflife.operators.layout import prepare_for_skew_join, unnest
from shelflife.operators.wildcards import with_reference_names
from shelflife.sources.scratch import checkpoint

# Join keys between usage records and catalog columns, by match mode. ``family`` is the
# shard-normalized table name. In "name" mode, a table with that name in any dataset matches.
MATCH_KEYS = {
    "name": ["family", "column_name"],
    "full": [*DATASET_KEY, "family", "column_name"],
}


def _join_usage_summary(
    columns: DataFrame, usage: DataFrame, as_of: date, match: str
) -> DataFrame:
    """Left-join aggregated ``usage`` onto ``columns``, which must have a ``family`` column.

    Usage is aggregated before the join to avoid fan-out on common names.
    """
    run_date = F.col("last_run_date")
    is_stale = run_date < as_of - QUARTER
    summary = (
        usage.withColumnRenamed("table_id", "family")
        .groupBy(MATCH_KEYS[match])
        .agg(
            F.count("*").alias("match_count"),
            F.count_if(is_stale).alias("old_matches"),
            F.max(run_date).alias("last_run_date"),
            F.max(F.when(is_stale, run_date)).alias("last_old_date"),
        )
    )
    joined = columns.join(prepare_for_skew_join(summary), MATCH_KEYS[match], "left")
    return joined.fillna(0, ["match_count", "old_matches"])


def unused_columns(
    columns: DataFrame, usage: DataFrame, as_of: date, match: str = "name"
) -> DataFrame:
    """Build the ``unused_columns`` report from the catalog and the ``used_columns`` report.

    A column is reported if it has no matching usage record, or if any match is over 90 days old,
    even when a same-named table elsewhere has a recent one. ``match="full"`` avoids this by
    also joining on project and dataset.
    """
    normalized = (
        columns.withColumn("family", normalize_catalog_name("table_id"))
        .select(
            normalize_catalog_name(full_name()).alias("table_name"), *MATCH_KEYS[match]
        )
        .distinct()
    )
    severity = column_severity(F.col("match_count") > 0, F.col("last_old_date"), as_of)
    return (
        _join_usage_summary(normalized, usage, as_of, match)
        .filter(severity != COLUMN_IN_USE)
        .groupBy("table_name", "column_name")
        .agg(F.max("last_old_date").alias("last_run_date"))
        .withColumn(
            "severity_group",
            F.nvl2("last_run_date", F.lit(COLUMN_STALE), F.lit(COLUMN_NO_RECORDED_USE)),
        )
    )


def build_column_evidence(
    columns: DataFrame, usage: DataFrame, as_of: date
) -> DataFrame:
    """Summarize name-matched usage per catalog column, including matches from other datasets."""
    usage = checkpoint(usage)
    catalog = (
        columns.select(COLUMN_KEY)
        .distinct()
        .withColumn("family", normalize_catalog_name("table_id"))
    )
    own_usage = usage.selectExpr(
        *DATASET_KEY, "table_id AS family", "column_name", "1 AS own"
    )
    match_count = F.col("match_count")
    return (
        _join_usage_summary(catalog, usage, as_of, "name")
        .join(own_usage, MATCH_KEYS["full"], "left")
        .select(
            *COLUMN_KEY,
            match_count,
            (match_count - F.zeroifnull("own")).alias("foreign_matches"),
            "old_matches",
            "last_run_date",
            column_severity(match_count > 0, F.col("last_run_date"), as_of).alias(
                "severity_group"
            ),
        )
    )


def find_strictly_unused_columns(
    jobs: DataFrame, columns: DataFrame, as_of: date
) -> DataFrame:
    """Return columns that no recent query on their exact table mentions (case-insensitive).

    Unlike ``unused_columns``, this reads every query, resolves wildcards and treats each
    shard as a separate table.
    """
    mentions = unnest(
        get_raw_accesses(jobs, mentioned_names().alias("names")), "names", "name"
    )
    usage = checkpoint(
        mentions.groupBy(*TABLE_KEY, ascii_lower("name").alias("name")).agg(
            F.max("access_date").alias("access_date")
        )
    )
    catalog = columns.select(*COLUMN_KEY, ascii_lower("column_name").alias("name"))
    run_date = F.col("last_run_date")
    severity = F.when(
        run_date.isNull() | (run_date < as_of - HALF_YEAR), COLUMN_NO_RECORDED_USE
    ).when(run_date < as_of - QUARTER, COLUMN_STALE)
    usage_by_reference = usage.withColumnRenamed("table_id", "called_as")
    return (
        with_reference_names(catalog, usage)
        .join(usage_by_reference, [*DATASET_KEY, "called_as", "name"], "left")
        .groupBy(COLUMN_KEY)
        .agg(F.max("access_date").alias("last_run_date"))
        .withColumn("severity_group", severity)
        .filter("severity_group IS NOT NULL")
    )


def estimate_unused_column_cost(
    columns: DataFrame, usage: DataFrame, tables: DataFrame, as_of: date
) -> DataFrame:
    """Estimate the per-table cost of ``unused_columns`` results, assuming equal column sizes."""
    catalog = (
        columns.select(COLUMN_KEY)
        .distinct()
        .withColumn("family", normalize_catalog_name("table_id"))
    )
    is_unused = F.expr("match_count = 0 OR old_matches > 0")
    counts = (
        _join_usage_summary(catalog, usage, as_of, "name")
        .groupBy(TABLE_KEY)
        .agg(
            F.count("*").alias("column_count"),
            F.count_if(is_unused).alias("unused_count"),
        )
        .filter("unused_count > 0")
    )
    cost = monthly_cost() * F.col("unused_count") / F.col("column_count")
    return counts.join(tables, TABLE_KEY).select(
        *counts.columns,
        cost.alias("monthly_cost"),
        (cost * MONTHS_PER_YEAR).alias("annual_cost"),
    )


def compare_normalized_shard_names(jobs: DataFrame, columns: DataFrame) -> DataFrame:
    """Compare the log and catalog normalizations of each table name.

    A table's columns only match their usage records if both normalized names are equal.
    """
    log_refs = explode_references(jobs).selectExpr("table_id", "true AS logged")
    names = log_refs.union(columns.selectExpr("table_id", "false")).filter(
        "table_id IS NOT NULL"
    )
    log_name = normalize_log_name("table_id")
    catalog_name = normalize_catalog_name("table_id")
    return names.groupBy("table_id").agg(
        log_name.alias("log_form"),
        catalog_name.alias("catalog_form"),
        (log_name == catalog_name).alias("forms_agree"),
        F.bool_or("logged").alias("in_log"),
        F.bool_or(~F.col("logged")).alias("in_catalog"),
    )
