"""Plans for storage costs, chargeback and potential cleanup savings."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from shelflife.operators import catalog_history, waste
from shelflife.plans.common import AUDIT_DATE, find_unused_tables
from shelflife.sources.warehouse import Warehouse


def waste_rollup(
    spark: SparkSession, folder: str, as_of: date = AUDIT_DATE
) -> DataFrame:
    """Roll up the cost of unused tables by dataset, project and organisation, per severity."""
    return waste.waste_rollup(find_unused_tables(Warehouse(spark, folder), as_of))


def waste_by_last_caller(
    spark: SparkSession, folder: str, as_of: date = AUDIT_DATE
) -> DataFrame:
    """Aggregate the cost of unused tables by last caller, to identify who to contact."""
    return waste.aggregate_waste_by_caller(
        find_unused_tables(Warehouse(spark, folder), as_of)
    )


def top_unused_tables(
    spark: SparkSession, folder: str, as_of: date = AUDIT_DATE
) -> DataFrame:
    """List each project's ten largest unused tables as cleanup candidates."""
    return waste.get_largest_per_project(
        find_unused_tables(Warehouse(spark, folder), as_of)
    )


def savings_pareto(
    spark: SparkSession, folder: str, as_of: date = AUDIT_DATE
) -> DataFrame:
    """Rank unused tables by savings and flag the smallest set covering 80 percent of the total."""
    return waste.savings_pareto(find_unused_tables(Warehouse(spark, folder), as_of))


def unused_datasets(
    spark: SparkSession, folder: str, as_of: date = AUDIT_DATE
) -> DataFrame:
    """Find datasets in which no table was queried or created in the last three months."""
    warehouse = Warehouse(spark, folder)
    return waste.unused_datasets(warehouse.jobs(), warehouse.tables(), as_of)


def idle_threshold_savings(
    spark: SparkSession, folder: str, as_of: date = AUDIT_DATE
) -> DataFrame:
    """Compare what each project would save by dropping tables after 30, 90 or 180 idle days."""
    warehouse = Warehouse(spark, folder)
    return waste.idle_threshold_savings(warehouse.jobs(), warehouse.tables(), as_of)


def storage_growth(spark: SparkSession, folder: str) -> DataFrame:
    """Track each project's storage across snapshots, split into new, dropped and resized tables."""
    return catalog_history.compute_storage_growth(Warehouse(spark, folder).snapshots())


def storage_chargeback(
    spark: SparkSession, folder: str, as_of: date = AUDIT_DATE
) -> DataFrame:
    """Charge each table's storage to the projects that query it, and idle storage to its owner."""
    warehouse = Warehouse(spark, folder)
    return waste.storage_chargeback(warehouse.jobs(), warehouse.tables(), as_of)
