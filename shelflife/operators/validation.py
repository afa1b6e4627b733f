"""Data quality checks for metadata that the audit would skip, misinterpret or fail to load."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelflife.functions.aggregates import total
from shelflife.functions.names import (
    COLUMN_KEY,
    DATASET_KEY,
    JOB_KEY,
    TABLE_KEY,
    TYPE_LABELS,
    VIEW,
    is_fully_qualified,
)
from shelflife.operators.accesses import explode_references
from shelflife.operators.layout import labels_where, union_all
from shelflife.sources.schemas import create_literal_df
from shelflife.sources.tolerant_scan import Scan


def find_job_problems(jobs: DataFrame) -> DataFrame:
    """Return one row per job and data quality problem, with the job's log row count."""
    has_partial_ref = F.exists(
        "referenced_tables", lambda table: ~is_fully_qualified(table)
    )
    problems = labels_where(
        {
            "no_start": F.expr("start_time IS NULL"),
            "ends_before_start": F.expr("end_time < start_time"),
            "no_user": F.expr("user_email IS NULL OR user_email = ''"),
            "no_query": F.expr("job_type = 'QUERY' AND query IS NULL"),
            "partial_reference": has_partial_ref,
        }
    )
    dup_label = labels_where({"repeated": F.col("copies") > 1})
    return (
        jobs.groupBy(*JOB_KEY, problems.alias("problems"))
        .agg(F.count("*").alias("copies"))
        .select(
            *JOB_KEY,
            F.explode(F.concat(dup_label, "problems")).alias("problem"),
            "copies",
        )
    )


def find_catalog_problems(
    tables: DataFrame, columns: DataFrame, views: DataFrame
) -> DataFrame:
    """Return one row per table and inconsistency or invalid value across the three catalogs."""
    combined = union_all(
        [
            tables.selectExpr(*TABLE_KEY, "true AS listed", "type", "size_bytes"),
            columns.selectExpr(*TABLE_KEY, "true AS has_columns"),
            views.selectExpr(*TABLE_KEY, "view_definition IS NOT NULL AS defined"),
        ]
    )
    agg_exprs = [
        F.max(name).alias(name) for name in combined.columns if name not in TABLE_KEY
    ]
    problems = labels_where(
        {
            "no_columns": F.col("has_columns").isNull(),
            "unknown_type": F.col("type").isNull() | ~F.col("type").isin(*TYPE_LABELS),
            "bad_size": F.expr("size_bytes IS NULL OR size_bytes < 0"),
            "no_definition": F.expr(f"type = {VIEW} AND defined IS NOT TRUE"),
        }
    )
    problems = F.when(F.col("listed"), problems).otherwise(
        F.lit(["not_in_table_catalog"])
    )
    per_table = combined.groupBy(TABLE_KEY).agg(*agg_exprs)
    return per_table.select(*TABLE_KEY, F.explode(problems).alias("problem"))


def compute_dataset_coverage(
    projects: DataFrame, datasets: DataFrame, tables: DataFrame, columns: DataFrame
) -> DataFrame:
    """Report table and column catalog coverage for each dataset in the listing or a catalog."""
    listed_projects = projects.selectExpr("project_id", "true AS listed")
    combined = union_all(
        [
            datasets.select(DATASET_KEY).join(listed_projects, "project_id", "left"),
            tables.select(TABLE_KEY),
            columns.select(COLUMN_KEY).distinct().drop("table_id"),
        ]
    )
    table_count = F.count("table_id")
    column_count = F.count("column_name")
    status = (
        F.when(F.count("listed") == 0, "unlisted")
        .when(table_count + column_count == 0, "empty")
        .when(table_count == 0, "tables missing")
        .when(column_count == 0, "columns missing")
        .otherwise("loaded")
    )
    return combined.groupBy(DATASET_KEY).agg(
        status.alias("status"),
        table_count.alias("table_count"),
        column_count.alias("column_count"),
    )


def compute_log_coverage(projects: DataFrame, scan: Scan) -> DataFrame:
    """Report whether ``scan`` loaded each listed project's log, with log and report row counts."""
    reasons = [(project, reason) for (project,), reason in scan.skipped.items()]
    skipped = create_literal_df(
        projects.sparkSession, "job_project string, reason string", reasons
    )
    table_refs = explode_references(
        scan.rows.filter("query IS NOT NULL"), "job_project"
    ).distinct()
    combined = union_all(
        [
            projects.selectExpr("project_id AS job_project"),
            scan.rows.groupBy("job_project").agg(F.count("*").alias("log_rows")),
            table_refs.groupBy("job_project").agg(F.count("*").alias("report_rows")),
            skipped,
        ]
    )
    return combined.groupBy(F.col("job_project").alias("project_id")).agg(
        F.nvl2(F.max("reason"), F.lit("skipped"), F.lit("loaded")).alias("status"),
        total("log_rows").alias("log_rows"),
        total("report_rows").alias("report_rows"),
        F.max("reason").alias("reason"),
    )
