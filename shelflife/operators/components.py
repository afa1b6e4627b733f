"""Graph components and topological layers. ``edges`` are distinct rows of ``src`` and ``dst``."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelflife.operators.graph import (
    STEPS_BEFORE_SHORTCUTS,
    propagate,
    find_reachable_nodes,
    reverse,
)
from shelflife.operators.layout import prepare_for_skew_join, union_all
from shelflife.sources.scratch import checkpoint, checkpoint_to_parquet


def _join_endpoint_labels(edges: DataFrame, labels: DataFrame) -> DataFrame:
    """Add the ``label`` of both endpoints to each edge, as ``src_label`` and ``dst_label``."""
    for endpoint in ("src", "dst"):
        edges = edges.join(
            labels.selectExpr(f"node AS {endpoint}", f"label AS {endpoint}_label"),
            endpoint,
        )
    return edges


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Return ``nodes`` with a ``label`` that identifies each node's connected component.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): every node merges into its
    neighbour with the smallest hash. The iteration count is logarithmic in the number of nodes,
    even on a long chain. A node may choose itself only in alternate iterations, so that a star
    graph contracts in two.
    """
    label_mappings = [nodes.withColumn("label", F.col("node"))]
    edges = checkpoint(edges)
    while not edges.isEmpty():
        neighbours = edges.selectExpr(
            "stack(4, src, dst, dst, src, src, src, dst, dst) AS (node, label)"
        )
        if len(label_mappings) % 2:
            neighbours = edges.selectExpr(
                "stack(2, src, dst, dst, src) AS (node, label)"
            )
        representative = F.min_by(
            "label", F.xxhash64("label", F.lit(len(label_mappings)))
        ).alias("label")
        label_mappings.append(
            checkpoint_to_parquet(neighbours.groupBy("node").agg(representative))
        )
        contracted = _join_endpoint_labels(edges, label_mappings[-1]).selectExpr(
            "src_label AS src", "dst_label AS dst"
        )
        edges = checkpoint(contracted.filter("src != dst").distinct())

    # Compose the mappings from the last (smallest), so the full node set is shuffled only once.
    labels = label_mappings.pop()
    for mapping in reversed(label_mappings):
        joined = mapping.join(labels.toDF("label", "later"), "label", "left")
        labels = joined.withColumn("label", F.coalesce("later", "label")).select(
            mapping.columns
        )
    return labels


def _trim_source_sink_edges(edges: DataFrame) -> DataFrame:
    """Drop edges that leave a source or enter a sink, repeating while the edge count halves."""
    edge_count = edges.count()
    while edge_count:
        endpoints = edges.selectExpr(
            "stack(2, src, true, dst, false) AS (node, leaves)"
        )
        is_internal = (F.min("leaves") != F.max("leaves")).alias("label")
        internal_nodes = prepare_for_skew_join(
            endpoints.groupBy("node").agg(is_internal).filter("label")
        )
        edges = checkpoint_to_parquet(
            _join_endpoint_labels(edges, internal_nodes).select("src", "dst")
        )
        previous_count = edge_count
        edge_count = edges.count()
        if edge_count * 2 > previous_count:
            break
    return edges


def strongly_connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` on a multi-node cycle, with its component's smallest node as ``label``.

    All nodes of a component share the same smallest ancestor and smallest descendant. When those
    two are the same node, it labels the component. Edges between nodes that differ in either
    cannot be on a cycle, so they are dropped and the remaining graph is searched again.
    """
    components = [edges.limit(0).selectExpr("src AS node", "src AS label")]
    edges = checkpoint(edges.filter("src != dst"))
    while not (edges := _trim_source_sink_edges(edges)).isEmpty():
        # Search forward and backward in the same iterations, using two copies of the graph.
        bidirectional = edges.selectExpr(
            "stack(2, true, src, dst, false, dst, src) AS (down, a, b)"
        )
        tagged_edges = bidirectional.selectExpr(
            "(down, a AS name) AS src", "(down, b AS name) AS dst"
        )
        tagged_nodes = tagged_edges.selectExpr(
            "explode(array(src, dst)) AS node"
        ).distinct()
        min_labels = propagate(
            tagged_nodes.selectExpr("node", "node.name AS value"), tagged_edges
        )
        labels = min_labels.groupBy(F.col("node.name").alias("node")).agg(
            F.array(
                F.min_by("value", "node.down"), F.max_by("value", "node.down")
            ).alias("label")
        )
        same_label_edges = checkpoint(
            _join_endpoint_labels(edges, prepare_for_skew_join(labels)).filter(
                "src_label = dst_label"
            )
        )
        is_resolved = F.expr("src_label[0] = src_label[1]")
        components.append(
            same_label_edges.filter(is_resolved).selectExpr(
                "src AS node", "src_label[0] AS label"
            )
        )
        edges = same_label_edges.filter(~is_resolved).select("src", "dst")
    return union_all(components).distinct()


def _compute_waves_by_peeling(edges: DataFrame) -> DataFrame | None:
    """Compute the wave (``value``) of nodes with outgoing edges, peeling one wave per iteration.

    Returns None if the graph is too deep.
    """
    blocking_edges = edges
    previous_count = edges.count()
    wave_candidates = []
    for wave in range(2, 2 + STEPS_BEFORE_SHORTCUTS):
        wave_candidates.append(
            blocking_edges.selectExpr("src AS node", f"{wave} AS value")
        )
        remaining_nodes = prepare_for_skew_join(
            blocking_edges.selectExpr("src AS dst").distinct()
        )
        blocking_edges = checkpoint(blocking_edges.join(remaining_nodes, "dst", "semi"))
        edge_count = blocking_edges.count()
        if edge_count in (0, previous_count):
            waves = (
                union_all(wave_candidates)
                .groupBy("node")
                .agg(F.max("value").alias("value"))
            )
            return waves.join(
                blocking_edges.selectExpr("src AS node").distinct(), "node", "anti"
            )
        previous_count = edge_count
    return None


def _compute_waves_by_longest_path(edges: DataFrame) -> DataFrame:
    """Compute waves by longest-path search.

    Takes more iterations than peeling on a shallow graph, but few on a deep one.
    """
    reversed_edges = reverse(edges)
    self_loop_nodes = edges.filter("src = dst").selectExpr("src AS node")
    blocked_nodes = find_reachable_nodes(
        self_loop_nodes.union(
            strongly_connected_components(reversed_edges).select("node")
        ),
        reversed_edges,
    )
    acyclic_edges = checkpoint(
        reversed_edges.join(blocked_nodes.toDF("dst"), "dst", "anti")
    )
    return propagate(
        acyclic_edges.selectExpr("dst AS node", "2 AS value"),
        acyclic_edges,
        F.max,
        gain_per_edge=1,
    )


def compute_removal_waves(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Return each of ``nodes`` with its ``out_degree`` and the ``wave`` in which it can be removed.

    A node is removed one wave after the last of its successors. Only ``nodes`` are ever removed,
    so the wave is null if a path leads to any other node, or to a cycle.
    """
    nodes = prepare_for_skew_join(nodes.select("node").distinct())
    # An edge to a node outside ``nodes`` blocks removal permanently, so treat it as a self-loop.
    edges = checkpoint(
        edges.join(nodes.toDF("src"), "src")
        .join(nodes.selectExpr("node AS dst", "node AS inside"), "dst", "left")
        .selectExpr("src", "ifnull(inside, src) AS dst")
    )
    waves = _compute_waves_by_peeling(edges)
    if waves is None:
        waves = _compute_waves_by_longest_path(edges.distinct())

    combined = union_all([nodes, edges.withColumnRenamed("src", "node"), waves])
    out_degree = F.count("dst")
    wave = F.when(out_degree == 0, 1).otherwise(F.max("value"))
    return combined.groupBy("node").agg(
        out_degree.alias("out_degree"), wave.alias("wave")
    )
