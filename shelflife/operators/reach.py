"""Count the nodes reachable from each node without materializing the transitive closure.

Two optimizations limit row explosion at high-degree nodes. Nodes with the same successors, such as
shards that feed one summary table, share one breadth-first search (BFS). Searches are also packed
64 to a row, each as one ``bit`` of a ``block`` (multi-source BFS, Then et al., 2014), so searches
that reach the same node are expanded together.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelflife.functions.aggregates import set_fingerprint
from shelflife.operators.graph import propagate
from shelflife.operators.layout import union_all, with_presence
from shelflife.sources.scratch import checkpoint, checkpoint_to_parquet

# Run BFS level by level up to this depth, then switch to path doubling.
MAX_BFS_LEVELS = 12
_HAS_BIT = "getbit(bits, bit) = 1"


def _assign_search_bits(edges: DataFrame) -> DataFrame:
    """Assign each ``src`` the ``block`` and ``bit`` that identify its search."""
    sources = checkpoint(
        edges.groupBy("src").agg(set_fingerprint("dst").alias("successors"))
    )
    successor_sets = sources.select("successors").distinct()
    search_ids = successor_sets.withColumn("n", F.monotonically_increasing_id())
    assignments = sources.join(checkpoint(search_ids), "successors")
    return checkpoint(
        assignments.selectExpr("src", "n >> 6 AS block", "int(n & 63) AS bit")
    )


def _add_deep_visits(levels: list[DataFrame], edges: DataFrame) -> DataFrame:
    """Extend ``levels`` to all first visits; every deeper path passes through the last level."""
    seeds = levels[-1].selectExpr("node AS start", "node", "0 AS value")
    deep_visits = (
        levels[-1]
        .withColumnRenamed("node", "start")
        .join(propagate(seeds, edges, gain_per_edge=1), "start")
        .selectExpr("block", "node", "bits", "depth + value AS depth")
    )
    depth_window = Window.partitionBy("block", "node").orderBy("depth")
    visited_bits = F.zeroifnull(
        F.bit_or("bits").over(depth_window.rowsBetween(Window.unboundedPreceding, -1))
    )
    return (
        union_all([*levels, deep_visits])
        .groupBy("block", "node", "depth")
        .agg(F.bit_or("bits").alias("bits"))
        .withColumn("bits", F.col("bits").bitwiseAND(F.bitwise_not(visited_bits)))
        .filter("bits != 0")
    )


def _compute_first_visits(searches: DataFrame, edges: DataFrame) -> DataFrame:
    """Return the ``bits`` of each ``block`` that first visit each ``node`` at each ``depth``."""
    new_bits = F.expr("bit_or(offered) & ~bit_or(bits) AS bits")
    frontier = searches.selectExpr("block", "src AS node", "1L << bit AS bits")
    levels = []
    for depth in range(1, MAX_BFS_LEVELS + 1):
        candidates = frontier.join(
            edges.withColumnRenamed("src", "node"), "node"
        ).selectExpr("block", "dst AS node", "bits AS offered", "0L AS bits")
        new_visits = (
            union_all([candidates, *levels]).groupBy("block", "node").agg(new_bits)
        )
        frontier = checkpoint(
            new_visits.filter("bits != 0").withColumn("depth", F.lit(depth))
        )
        levels.append(frontier)
        if frontier.isEmpty():
            return union_all(levels)
    return _add_deep_visits(levels, edges)


def count_reachable_by_depth(edges: DataFrame, marked: DataFrame) -> DataFrame:
    """Count other ``nodes`` reachable from each ``src``, by shortest ``depth`` and ``marked`` flag.

    ``edges`` must have distinct ``(src, dst)`` rows; ``marked`` must have a ``node`` column.
    """
    edges = checkpoint_to_parquet(edges)
    searches = _assign_search_bits(edges)
    visits = checkpoint(
        with_presence(
            _compute_first_visits(searches, edges), marked, ["node"], "marked"
        )
    )
    counts_per_search = (
        visits.groupBy("block", "depth", "marked", "bits")
        .count()
        .withColumn("bit", F.expr("explode(sequence(0, 63))"))
        .filter(_HAS_BIT)
        .groupBy("block", "bit", "depth", "marked")
        .agg(F.sum("count").alias("nodes"))
    )
    # A node on a cycle is visited by its own search, so subtract it from its own count.
    source_visits = searches.join(
        visits.withColumnRenamed("node", "src"), ["src", "block"]
    )
    self_visits = source_visits.filter(_HAS_BIT).selectExpr(
        "src", "(depth, marked) AS own_place"
    )
    return (
        searches.join(self_visits, "src", "left")
        .join(counts_per_search, ["block", "bit"])
        .selectExpr(
            "src",
            "depth",
            "marked",
            "nodes - int((depth, marked) <=> own_place) AS nodes",
        )
        .filter("nodes > 0")
    )
