"""Plans for table-level findings that the standard report misses, and its false positives."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from shelflife.operators import copies, inventory, shards, wildcards
from shelflife.operators.last_calls import get_last_call_per_table, get_last_calls
from shelflife.plans.common import AUDIT_DATE, find_unused_tables
from shelflife.sources.warehouse import Warehouse


def table_last_calls(spark: SparkSession, folder: str) -> DataFrame:
    """Show the last call per logged table name across all project logs, which sets its severity."""
    return get_last_call_per_table(get_last_calls(Warehouse(spark, folder).jobs()))


def table_inventory(
    spark: SparkSession, folder: str, as_of: date = AUDIT_DATE
) -> DataFrame:
    """List every table with its last access and state, including long-idle tables."""
    warehouse = Warehouse(spark, folder)
    return inventory.table_inventory(warehouse.jobs(), warehouse.tables(), as_of)


def write_only_tables(
    spark: SparkSession, folder: str, as_of: date = AUDIT_DATE
) -> DataFrame:
    """Find tables that are still written to but not read."""
    warehouse = Warehouse(spark, folder)
    return inventory.write_only_tables(warehouse.jobs(), warehouse.tables(), as_of)


def stale_tables_in_use(
    spark: SparkSession, folder: str, as_of: date = AUDIT_DATE
) -> DataFrame:
    """Find tables that are still read although the jobs that populated them have stopped."""
    warehouse = Warehouse(spark, folder)
    return inventory.find_stale_tables_in_use(
        warehouse.jobs(), warehouse.tables(), as_of
    )


def wildcard_shard_access(spark: SparkSession, folder: str) -> DataFrame:
    """Attribute wildcard queries to the tables that their patterns match."""
    warehouse = Warehouse(spark, folder)
    return wildcards.compute_wildcard_access(warehouse.jobs(), warehouse.tables())


def shard_family_summary(
    spark: SparkSession, folder: str, as_of: date = AUDIT_DATE
) -> DataFrame:
    """Summarise each family of daily shards: date range, gaps, cost and savings from expiration."""
    return shards.summarize_shard_families(Warehouse(spark, folder).tables(), as_of)


def shard_range_usage(
    spark: SparkSession, folder: str, as_of: date = AUDIT_DATE
) -> DataFrame:
    """Infer shard and partition lookback from query filters and suggest a retention period."""
    warehouse = Warehouse(spark, folder)
    return shards.compute_range_usage(
        warehouse.jobs(),
        warehouse.tables(),
        warehouse.columns(),
        warehouse.views(),
        as_of,
    )


def duplicate_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Find tables that appear to be exact duplicates, and the cost of the redundant copies."""
    warehouse = Warehouse(spark, folder)
    return copies.find_duplicate_tables(warehouse.tables(), warehouse.columns())


def similar_schema_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Find tables with nearly identical schemas, which are often stale copies or old versions."""
    return copies.find_similar_schemas(Warehouse(spark, folder).columns())


def dangling_references(spark: SparkSession, folder: str) -> DataFrame:
    """Find tables referenced by queries but missing from the table catalog, with the reason."""
    warehouse = Warehouse(spark, folder)
    return inventory.find_dangling_references(
        warehouse.jobs(),
        warehouse.tables(),
        warehouse.snapshots(),
        warehouse.projects(),
    )


def audit_blind_spots(
    spark: SparkSession, folder: str, as_of: date = AUDIT_DATE
) -> DataFrame:
    """Flag tables reported as unused that may be used in ways the audit cannot detect."""
    warehouse = Warehouse(spark, folder)
    unused_df = find_unused_tables(warehouse, as_of)
    return inventory.find_blind_spots(
        unused_df, warehouse.jobs(), warehouse.datasets(), as_of
    )


def severity_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Backtest the table check on past dates to see how often flagged tables were used again."""
    warehouse = Warehouse(spark, folder)
    return inventory.backtest_severity(warehouse.jobs(), warehouse.snapshots())
