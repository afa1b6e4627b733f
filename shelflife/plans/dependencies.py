"""Plans for table lineage, view dependencies and safe drop order."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from shelflife.operators import inventory, lineage
from shelflife.plans.common import AUDIT_DATE, find_unused_tables
from shelflife.sources.scratch import checkpoint
from shelflife.sources.warehouse import Warehouse


def lineage_edges(spark: SparkSession, folder: str) -> DataFrame:
    """Derive table-level lineage edges from the job log."""
    return lineage.build_lineage_edges(Warehouse(spark, folder).jobs())


def view_dependencies(spark: SparkSession, folder: str) -> DataFrame:
    """List each view's transitive dependencies and flag missing sources."""
    warehouse = Warehouse(spark, folder)
    return lineage.find_view_dependencies(warehouse.views(), warehouse.tables())


def view_aware_last_access(
    spark: SparkSession, folder: str, as_of: date = AUDIT_DATE
) -> DataFrame:
    """Propagate view accesses to the underlying tables so they are not mistaken for unused."""
    warehouse = Warehouse(spark, folder)
    return lineage.compute_view_aware_last_access(
        warehouse.jobs(), warehouse.tables(), warehouse.views(), as_of
    )


def downstream_impact(
    spark: SparkSession, folder: str, as_of: date = AUDIT_DATE
) -> DataFrame:
    """Count each source table's downstream tables, and how many of them are still in use."""
    return lineage.compute_downstream_impact(Warehouse(spark, folder).jobs(), as_of)


def dead_end_tables(
    spark: SparkSession, folder: str, as_of: date = AUDIT_DATE
) -> DataFrame:
    """Find tables that appear used only because they are read to build unused downstream tables."""
    warehouse = Warehouse(spark, folder)
    return lineage.find_dead_end_tables(
        warehouse.jobs(), warehouse.tables(), warehouse.views(), as_of
    )


def safe_drop_order(
    spark: SparkSession, folder: str, as_of: date = AUDIT_DATE
) -> DataFrame:
    """Order unused tables into drop waves, holding back those that still have dependents."""
    warehouse = Warehouse(spark, folder)
    unused_df = find_unused_tables(warehouse, as_of)
    return lineage.compute_safe_drop_order(
        unused_df, warehouse.jobs(), warehouse.tables(), warehouse.views()
    )


def cleanup_plan(
    spark: SparkSession, folder: str, as_of: date = AUDIT_DATE
) -> DataFrame:
    """Assign each unused table an action: drop, review blind spots, or hold for its dependents."""
    warehouse = Warehouse(spark, folder)
    jobs_df = warehouse.jobs()
    unused_df = checkpoint(find_unused_tables(warehouse, as_of))
    blind_spots_df = inventory.find_blind_spots(
        unused_df, jobs_df, warehouse.datasets(), as_of
    )
    return lineage.build_cleanup_plan(
        unused_df, blind_spots_df, jobs_df, warehouse.tables(), warehouse.views()
    )


def lineage_cycles(spark: SparkSession, folder: str) -> DataFrame:
    """Find groups of tables with circular dependencies, which keep them appearing used."""
    return lineage.find_lineage_cycles(Warehouse(spark, folder).jobs())


def table_importance(spark: SparkSession, folder: str) -> DataFrame:
    """Score tables by how much of the warehouse depends on them, to protect critical ones."""
    return lineage.compute_table_importance(Warehouse(spark, folder).jobs())
