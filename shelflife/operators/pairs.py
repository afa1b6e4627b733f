"""Skew-resistant pair generation and many-to-many joins."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelflife.operators.layout import get_shuffle_partitions, prepare_for_skew_join

ITEMS_PER_BLOCK = 64
ROWS_PER_TILE = 1000


def pairs_in_array(rows: DataFrame, items: str) -> DataFrame:
    """Explode the sorted array ``items`` into one ``(first, second)`` row per pair of elements.

    Long arrays are split into blocks of first elements, which are distributed across tasks.
    """
    other_cols = [name for name in rows.columns if name != items]
    block_starts = F.sequence(F.lit(1), F.size(items) - 1, F.lit(ITEMS_PER_BLOCK))
    first_item = F.posexplode(F.slice("rest", 1, ITEMS_PER_BLOCK)).alias(
        "offset", "first"
    )
    second_item = F.explode(F.slice("rest", F.col("offset") + 2, F.size("rest"))).alias(
        "second"
    )
    return (
        rows.filter(F.size(items) > 1)
        .withColumn("start", F.explode(block_starts))
        .select(*other_cols, F.slice(items, "start", F.size(items)).alias("rest"))
        .repartition(get_shuffle_partitions(rows), *other_cols, "rest")
        .select("*", first_item)
        .select(*other_cols, "first", second_item)
    )


def tiled_join(
    left: DataFrame, right: DataFrame, key: str, condition: Column
) -> DataFrame:
    """Inner join on ``key`` and ``condition``, salting keys that have many rows on both sides.

    Such a join has small inputs and a large output, so AQE cannot detect the skew. The left rows
    of each hot key are hashed into tiles (salt buckets), and its right rows are replicated to
    every tile. Both sides are read twice and must share no column except ``key``.
    """
    tile_counts = left.groupBy(key).agg(
        F.ceil(F.count("*") / ROWS_PER_TILE).alias("tiles")
    )
    hot_keys = prepare_for_skew_join(tile_counts.filter("tiles > 1"))
    num_tiles = F.coalesce("tiles", F.lit(1))

    def partition_by_tile(df: DataFrame, tile: Column) -> DataFrame:
        tiled_df = df.join(hot_keys, key, "left").select(
            *df.columns, tile.alias("tile")
        )
        return tiled_df.repartition(get_shuffle_partitions(df), key, "tile")

    salted_left = partition_by_tile(left, F.pmod(F.xxhash64(*left.columns), num_tiles))
    replicated_right = partition_by_tile(
        right, F.explode(F.sequence(F.lit(0).cast("long"), num_tiles - 1))
    )
    return (
        salted_left.join(replicated_right, [key, "tile"]).filter(condition).drop("tile")
    )
