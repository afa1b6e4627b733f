"""Table activity analyses: access volume, users, co-access patterns and trends."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from shelflife.operators import co_access, usage
from shelflife.plans.common import AUDIT_DATE, load_repartitioned_jobs
from shelflife.sources.warehouse import Warehouse


def table_usage_profile(
    spark: SparkSession, folder: str, as_of: date = AUDIT_DATE
) -> DataFrame:
    """Profile each table's access frequency, recency and users."""
    return usage.build_usage_profile(Warehouse(spark, folder).jobs(), as_of)


def rolling_active_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Count active tables per project and day over rolling 1-, 30- and 90-day windows."""
    return usage.rolling_active_tables(Warehouse(spark, folder).jobs())


def table_reactivations(spark: SparkSession, folder: str) -> DataFrame:
    """Find tables queried again after over 90 idle days, which would have been unsafe to drop."""
    return usage.find_reactivations(Warehouse(spark, folder).jobs())


def reuse_survival(
    spark: SparkSession, folder: str, as_of: date = AUDIT_DATE
) -> DataFrame:
    """Estimate the probability that a table stays unqueried beyond each idle duration."""
    return usage.estimate_reuse_survival(Warehouse(spark, folder).jobs(), as_of)


def recurring_query_shapes(spark: SparkSession, folder: str) -> DataFrame:
    """Group queries that differ only in literals to find recurring jobs that keep tables active."""
    return usage.find_recurring_query_shapes(
        load_repartitioned_jobs(Warehouse(spark, folder))
    )


def table_scan_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Attribute scanned bytes to tables by month, to compare read volume with storage size."""
    warehouse = Warehouse(spark, folder)
    return usage.compute_scan_volume(warehouse.jobs(), warehouse.snapshots())


def usage_anomalies(
    spark: SparkSession, folder: str, as_of: date = AUDIT_DATE
) -> DataFrame:
    """Flag sharp drops or spikes in table usage before the 90-day idle threshold is reached."""
    return usage.detect_usage_anomalies(Warehouse(spark, folder).jobs(), as_of)


def co_accessed_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Find pairs of tables that are queried together and should not be moved separately."""
    return co_access.find_co_accessed_tables(Warehouse(spark, folder).jobs())


def co_access_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group tables connected by co-access, so each group can be archived or moved as a unit."""
    return co_access.find_co_access_groups(Warehouse(spark, folder).jobs())
