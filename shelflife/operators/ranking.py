"""Globally ordered running totals without a single-partition window."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelflife.sources.schemas import create_literal_df
from shelflife.sources.scratch import checkpoint


def with_running_total(
    df: DataFrame, value_col: str, *order_by: Column | str
) -> DataFrame:
    """Add a 1-based ``position``, ``running_total`` and ``grand_total`` of integer ``value_col``.

    Rows are range-partitioned, and each partition's cumulative sum is offset by the totals of the
    preceding partitions. Only those totals, one row per partition, are collected to the driver.
    ``order_by`` must have no ties.
    """
    partitioned_df = df.repartitionByRange(*order_by).withColumn(
        "_range", F.spark_partition_id()
    )
    partitioned_df = checkpoint(partitioned_df)
    totals = partitioned_df.groupBy("_range").agg(
        F.count("*").alias("rows"), F.sum(value_col).alias("sum")
    )
    offsets = []
    cumulative_rows = 0
    cumulative_sum = 0
    for partition_id, row_count, value_sum in sorted(totals.collect()):
        offsets.append((partition_id, cumulative_rows, cumulative_sum))
        cumulative_rows = cumulative_rows + row_count
        cumulative_sum = cumulative_sum + value_sum
    offsets_df = create_literal_df(
        df.sparkSession, "_range int, _rows long, _sum long", offsets
    )

    window = Window.partitionBy("_range").orderBy(*order_by)
    return partitioned_df.join(F.broadcast(offsets_df), "_range").select(
        *df.columns,
        (F.col("_rows") + F.row_number().over(window)).alias("position"),
        (F.col("_sum") + F.sum(value_col).over(window)).alias("running_total"),
        F.lit(cumulative_sum).cast("long").alias("grand_total"),
    )
