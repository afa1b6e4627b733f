"""Graph traversal using iterative joins. ``edges`` are distinct rows of ``src`` and ``dst``.

Traversals have no depth limit and never collect a node's neighbours in one place. Every iteration
ends in a reliable checkpoint, so plans stay short and a lost executor costs at most one iteration.
"""

from collections.abc import Callable, Iterator
from itertools import repeat

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelflife.operators.layout import prepare_for_skew_join, union_all
from shelflife.sources.scratch import checkpoint, checkpoint_to_parquet

# After this many iterations, treat the graph as deep and start adding shortcut edges.
STEPS_BEFORE_SHORTCUTS = 8
# Maximum ratio of shortcuts to edges, both per node and overall.
MAX_SHORTCUT_GROWTH = 4


def reverse(edges: DataFrame) -> DataFrame:
    """Reverse the direction of every edge."""
    return edges.selectExpr("dst AS src", "src AS dst")


def _double_paths(paths: DataFrame) -> DataFrame:
    """Self-join ``paths`` to double their length, skipping hub nodes to limit fan-out."""
    endpoints = paths.selectExpr("stack(2, node, true, dst, false) AS (middle, leaves)")
    pair_count = F.count_if("leaves").cast("double") * F.count_if(~F.col("leaves"))
    is_hub = (pair_count > F.count("*") * MAX_SHORTCUT_GROWTH).alias("is_hub")
    non_hub_nodes = prepare_for_skew_join(
        endpoints.groupBy("middle").agg(is_hub).filter("NOT is_hub")
    )
    return (
        paths.selectExpr("node", "dst AS middle")
        .join(non_hub_nodes, "middle")
        .join(paths.withColumnRenamed("node", "middle"), "middle")
        .selectExpr("node", "dst", "2 * length AS length")
        .distinct()
    )


def _iter_step_edges(edges: DataFrame) -> Iterator[DataFrame]:
    """Yield the edges for each iteration, eventually adding shortcuts of length 2, 4, 8 and so on.

    A chain of 1,000 tables, each built from the previous day's, then takes about 20 iterations.
    """
    paths = longest_paths = checkpoint_to_parquet(
        edges.selectExpr("src AS node", "dst", "1 AS length")
    )
    yield from repeat(paths, STEPS_BEFORE_SHORTCUTS)
    edge_count = paths.count()
    for _ in range(edge_count.bit_length() - 1):
        longest_paths = checkpoint_to_parquet(_double_paths(longest_paths))
        if not 0 < longest_paths.count() <= MAX_SHORTCUT_GROWTH * edge_count:
            break
        paths = paths.union(longest_paths)
        yield paths
    yield from repeat(paths)


def propagate(
    seeds: DataFrame, edges: DataFrame, best: Callable = F.min, gain_per_edge: int = 0
) -> DataFrame:
    """Return each ``node`` with the ``best`` ``value`` among the seeds that reach it.

    A seed also reaches its own node. A value increases by ``gain_per_edge`` for each edge
    traversed. Any additional seed columns are part of the grouping key and are kept in the output,
    so seeds that differ in them propagate independently.
    """
    key_columns = [name for name in seeds.columns if name != "value"]
    value = F.col("value")
    propagated_value = (
        value + F.col("length") * gain_per_edge if gain_per_edge else value
    )
    is_improved = ~best(value).eqNullSafe(best("known"))
    step_edges = _iter_step_edges(edges)

    state = seeds.groupBy(key_columns).agg(
        best(value).alias("value"), F.lit(True).alias("fresh")
    )
    state = checkpoint(state)
    while not (frontier := state.filter("fresh")).isEmpty():
        messages = frontier.join(next(step_edges), "node")
        messages = messages.withColumns(
            {"node": F.col("dst"), "value": propagated_value}
        )
        candidates = union_all([state.withColumn("known", value), messages]).groupBy(
            key_columns
        )
        state = checkpoint(
            candidates.agg(best(value).alias("value"), is_improved.alias("fresh"))
        )
    return state.drop("fresh")


def find_reachable_nodes(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Return the given ``node`` values and all nodes reachable from them."""
    return propagate(nodes.selectExpr("node", "0 AS value"), edges).select("node")


def shortest_paths(edges: DataFrame) -> DataFrame:
    """Return the minimum hop count (``depth``) from each ``src`` to every reachable ``dst``.

    A node on a cycle is reachable from itself.
    """
    seeds = edges.selectExpr("src", "dst AS node", "1 AS value")
    return propagate(seeds, edges, gain_per_edge=1).toDF("src", "dst", "depth")
