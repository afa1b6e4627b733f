"""Plans for approximate aggregations and predictive models."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from shelflife.functions.dates import QUARTER, month_start
from shelflife.incremental.daily_sketches import DailySketches
from shelflife.operators import models, sketches
from shelflife.plans.common import (
    AUDIT_DATE,
    load_repartitioned_jobs,
    resolve_output_folder,
    previous_audit_date,
)
from shelflife.sources.warehouse import Warehouse


def approx_table_users(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the number of distinct users who query each table."""
    return sketches.estimate_table_users(Warehouse(spark, folder).jobs())


def approx_active_tables_merged(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Save daily sketches and merge them to estimate the number of active tables per period."""
    daily_sketches = DailySketches(
        spark, f"{resolve_output_folder(spark, output)}/daily_table_sketches"
    )
    daily_sketches.add(Warehouse(spark, folder).jobs())
    return sketches.estimate_active_tables(daily_sketches.table.read())


def approx_size_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate table size quantiles for each project."""
    return sketches.estimate_size_quantiles(Warehouse(spark, folder).tables())


def approx_heavy_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Find heavy hitters: column names mentioned in at least 0.5 percent of queries."""
    return sketches.find_heavy_hitter_columns(
        load_repartitioned_jobs(Warehouse(spark, folder))
    )


def table_reuse_prediction(
    spark: SparkSession, folder: str, as_of: date = AUDIT_DATE
) -> DataFrame:
    """Predict, as of 90 days ago, which tables would be queried again, and compare to actuals."""
    return models.predict_reuse(Warehouse(spark, folder).jobs(), cutoff=as_of - QUARTER)


def access_pattern_clusters(
    spark: SparkSession, folder: str, as_of: date = AUDIT_DATE
) -> DataFrame:
    """Cluster tables by their access pattern over nine months, such as steady, declining or new."""
    return models.cluster_access_patterns(Warehouse(spark, folder).jobs(), as_of)


def storage_forecast(
    spark: SparkSession, folder: str, as_of: date = AUDIT_DATE
) -> DataFrame:
    """Backtest a three-month forecast of each dataset's size against the latest snapshot."""
    target_date = previous_audit_date(as_of)
    snapshots_df = Warehouse(spark, folder).snapshots()
    return models.forecast_storage(
        snapshots_df, cutoff=month_start(target_date, -3), target=target_date
    )
