"""Plans that analyse column usage in more detail than the standard report."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from shelflife.functions.dates import QUARTER
from shelflife.operators import co_access, column_flow, unused_columns, used_columns
from shelflife.operators.accesses import filter_started_since
from shelflife.operators.last_calls import total_logs
from shelflife.plans.common import AUDIT_DATE, load_repartitioned_jobs
from shelflife.sources.warehouse import Warehouse


def column_mentions(spark: SparkSession, folder: str) -> DataFrame:
    """List the column names that each logged query mentions."""
    return used_columns.column_mentions(
        load_repartitioned_jobs(Warehouse(spark, folder))
    )


def column_usage_status(
    spark: SparkSession, folder: str, as_of: date = AUDIT_DATE
) -> DataFrame:
    """Show the evidence for each column's usage status, including matches on same-named tables."""
    warehouse = Warehouse(spark, folder)
    used_df = used_columns.used_columns(total_logs(warehouse.jobs()))
    return unused_columns.build_column_evidence(warehouse.columns(), used_df, as_of)


def used_columns_full_history(spark: SparkSession, folder: str) -> DataFrame:
    """Compute column usage from every logged query, not just the latest one per table."""
    return used_columns.column_use_history(
        load_repartitioned_jobs(Warehouse(spark, folder))
    )


def unused_columns_strict(
    spark: SparkSession, folder: str, as_of: date = AUDIT_DATE
) -> DataFrame:
    """Find unused columns using all queries and exact table matching, to avoid name collisions."""
    warehouse = Warehouse(spark, folder)
    jobs_df = load_repartitioned_jobs(warehouse)
    return unused_columns.find_strictly_unused_columns(
        jobs_df, warehouse.columns(), as_of
    )


def query_parse_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Measure how much of the query text in each project log parses to known column names."""
    warehouse = Warehouse(spark, folder)
    return used_columns.compute_mention_coverage(
        load_repartitioned_jobs(warehouse), warehouse.columns()
    )


def select_star_exposure(
    spark: SparkSession, folder: str, as_of: date = AUDIT_DATE
) -> DataFrame:
    """Find tables read with SELECT * in the last 90 days, whose columns are used implicitly."""
    jobs_df = load_repartitioned_jobs(Warehouse(spark, folder))
    return used_columns.compute_star_exposure(
        filter_started_since(jobs_df, as_of - QUARTER)
    )


def shard_name_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Show table names normalised differently in log and catalog, making columns look unused."""
    warehouse = Warehouse(spark, folder)
    return unused_columns.compare_normalized_shard_names(
        warehouse.jobs(), warehouse.columns()
    )


def frequent_column_sets(spark: SparkSession, folder: str) -> DataFrame:
    """Find columns that are often queried together, as candidates for a narrower table."""
    warehouse = Warehouse(spark, folder)
    return co_access.find_frequent_column_sets(
        load_repartitioned_jobs(warehouse), warehouse.columns()
    )


def unused_column_cost(
    spark: SparkSession, folder: str, as_of: date = AUDIT_DATE
) -> DataFrame:
    """Estimate the storage cost of each table's unused columns."""
    warehouse = Warehouse(spark, folder)
    used_df = used_columns.used_columns(total_logs(warehouse.jobs()))
    return unused_columns.estimate_unused_column_cost(
        warehouse.columns(), used_df, warehouse.tables(), as_of
    )


def resolved_column_usage(spark: SparkSession, folder: str) -> DataFrame:
    """Resolve each column reference to its source table through aliases, subqueries and stars."""
    warehouse = Warehouse(spark, folder)
    return column_flow.compute_resolved_usage(
        load_repartitioned_jobs(warehouse), warehouse.columns()
    )


def nested_field_usage(spark: SparkSession, folder: str) -> DataFrame:
    """Classify nested fields as explicitly referenced, only implicitly read, or never read."""
    warehouse = Warehouse(spark, folder)
    return column_flow.compute_nested_field_usage(
        load_repartitioned_jobs(warehouse), warehouse.columns()
    )


def column_lineage(spark: SparkSession, folder: str) -> DataFrame:
    """Trace columns through writes and views to find those only copied into unused columns."""
    warehouse = Warehouse(spark, folder)
    jobs_df = load_repartitioned_jobs(warehouse)
    return column_flow.compute_column_lineage(
        jobs_df, warehouse.columns(), warehouse.views()
    )


def column_lineage_edges(spark: SparkSession, folder: str) -> DataFrame:
    """List column-level lineage edges, for assessing the impact of changing a column."""
    warehouse = Warehouse(spark, folder)
    jobs_df = load_repartitioned_jobs(warehouse)
    return column_flow.build_column_edges(
        jobs_df, warehouse.columns(), warehouse.views()
    )
