"""DataFrame helpers for unions, deduplication, repartitioning and skew handling."""

from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def get_shuffle_partitions(rows: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def repartition_small_scan(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition a file scan if it would leave more than a quarter of the cores idle.

    Use before text processing. Large inputs have enough splits, so their text is never shuffled.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(num_cores, *keys)
        if df.rdd.getNumPartitions() < num_cores * 0.75
        else df
    )


def unnest(rows: DataFrame, array: Column | str, name: str) -> DataFrame:
    """Explode an expensive ``array`` expression into column ``name``, dropping null elements.

    With a plain ``explode``, the optimizer pushes a "not empty" filter down to the scan, which
    evaluates the array two more times.
    """
    return rows.withColumn(name, F.explode_outer(array)).filter(F.col(name).isNotNull())


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def labels_where(conditions: dict[str, Column]) -> Column:
    """Return an array of the labels whose condition is true."""
    return F.array_compact(
        F.array(*(F.when(cond, label) for label, cond in conditions.items()))
    )


def prepare_for_skew_join(agg_df: DataFrame) -> DataFrame:
    """Repartition a per-key aggregate so that AQE can optimize its join with skewed data.

    AQE splits a skewed partition only if both sides of the join come directly from a shuffle. An
    aggregate on the join key would reuse its existing partitioning, so this forces another shuffle.
    """
    return agg_df.repartition(F.xxhash64(*agg_df.columns))


def deduplicate_stream(rows: DataFrame, key: list[str]) -> DataFrame:
    """Deduplicate a streaming DataFrame on a possibly skewed ``key``.

    Streaming ``dropDuplicates`` has no partial aggregation before its shuffle, so each task first
    deduplicates within each of its Arrow batches.
    """

    def deduplicate_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed = pa.table(batch.select(key)).append_column(
                "place", [np.arange(len(batch))]
            )
            first_indices = indexed.group_by(key, use_threads=False).aggregate(
                [("place", "min")]
            )
            yield batch.take(first_indices["place_min"].to_numpy())

    return rows.mapInArrow(deduplicate_batches, rows.schema).dropDuplicates(key)


def with_presence(
    rows: DataFrame, others: DataFrame, key: list[str], name: str
) -> DataFrame:
    """Add a boolean column ``name`` indicating whether the row's ``key`` exists in ``others``."""
    lookup_df = prepare_for_skew_join(others.select(key).distinct()).withColumn(
        name, F.lit(True)
    )
    return rows.join(lookup_df, key, "left").fillna(False, [name])


def split_content_by_digest(rows: DataFrame, content: Column, run: Column) -> DataFrame:
    """Split rows into distinct ``(digest, run, null)`` and ``(digest, null, content)`` rows.

    Use to group many small runs by a large repeated struct, such as query text. Identical content
    is deduplicated map-side, so it is shuffled once per task instead of once per run.
    """
    return (
        rows.select(run.alias("run"), content.alias("content"))
        .withColumn("digest", F.unhex(F.md5(F.to_json("content"))))
        .selectExpr("digest", "stack(2, run, NULL, NULL, content) AS (run, content)")
        .distinct()
    )
