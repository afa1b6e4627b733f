"""Exact Jaccard similarity self-join on word shingles, using R-trees of count vectors.

A corpus does not fit in one tree, so Spark first groups the sets that could be similar:

1. A document that shares too few tokens with all other texts can only match its exact duplicates.
2. Identical sets are deduplicated into one *node*.
3. Prefix filtering: similar sets share one of their rarest tokens. A node is assigned to the
   *block* of each such token. Tokens with the same minimum node id share a block, which keeps the
   number of blocks per node low.
4. Blocks are split into *tiles* of bounded size. Each tile is searched with a ``PackedRTree`` and
   the candidates are verified.

A block's anchor nodes are replicated to all of its tiles. Nodes connected to the same anchor are
not compared across tiles, so a large cluster of near-duplicates takes linear work.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelflife.llm.batches import (
    Batches,
    list_array,
    map_groups,
    sizes_to_offsets,
    split_batches,
)
from shelflife.llm.count_tree import Tile
from shelflife.llm.documents import (
    DOC_KEY,
    key_columns,
    materialize_lookup_table,
    select_texts,
)
from shelflife.llm.shingles import (
    MAX_BATCH_BYTES,
    set_digests,
    shared_token_bounds,
    shingle_sets,
)
from shelflife.operators.components import connected_components
from shelflife.operators.layout import prepare_for_skew_join, union_all
from shelflife.sources.scratch import checkpoint_to_parquet

TILE_TOKENS = 1 << 19
# A minimum weight per set bounds the number of sets in a tile.
MIN_NODE_WEIGHT = 512
_TILE_KEY = ["block", "tile"]


def _build_token_sets(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """Compute each row's ``n_shingles`` and ``digest``, plus ``tokens`` if other sets may match."""

    def shingle_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, MAX_BATCH_BYTES):
            tokens, sizes = shingle_sets(batch["text"], width)
            is_candidate = (
                100 * batch["n_shared"].fill_null(0).to_numpy() >= percent * sizes
            )
            candidate_tokens = list_array(
                tokens[is_candidate.repeat(sizes)],
                sizes_to_offsets(sizes * is_candidate),
            )
            set_columns = {
                "n_shingles": sizes,
                "digest": set_digests(tokens, sizes),
                "tokens": candidate_tokens,
            }
            yield pa.record_batch(
                {name: batch[name] for name in ("doc_id", *DOC_KEY)} | set_columns
            )

    bounds = materialize_lookup_table(shared_token_bounds(docs, width))
    texts = (
        select_texts(docs).select("*", *key_columns()).join(bounds, "id_order", "left")
    )
    key_schema = "doc_id long, id_order long, text_hash long"
    set_schema = "n_shingles long, digest struct<a: long, b: long>, tokens array<long>"
    return checkpoint_to_parquet(
        texts.mapInArrow(shingle_batches, f"{key_schema}, {set_schema}")
    )


def _build_nodes(token_sets: DataFrame) -> DataFrame:
    """Deduplicate sets that may match into a ``node`` with its ``first`` row and ``copies``."""
    distinct_sets = (
        token_sets.filter("digest IS NOT NULL")
        .groupBy("digest")
        .agg(
            F.max("tokens").alias("tokens"),
            F.first("n_shingles").alias("size"),
            F.min(F.struct(*DOC_KEY, "doc_id")).alias("first"),
            F.count("*").alias("copies"),
        )
        .filter("copies > 1 OR size(tokens) > 0")
    )
    return checkpoint_to_parquet(
        distinct_sets.withColumn("node", F.monotonically_increasing_id())
    )


def _assign_prefix_blocks(nodes: DataFrame, percent: int) -> DataFrame:
    """Assign each ``node`` to the ``block`` of every token in its prefix.

    Tokens are ordered by node frequency (``holders``), then by block. A token is in the prefix if
    enough tokens remain from there on (``left``) to reach the required overlap. The smaller set of
    a pair needs a higher overlap; ``probes`` marks the blocks where the node can be that set.
    """
    postings = nodes.select("node", F.explode("tokens").alias("token"))
    token_stats = postings.groupBy("token").agg(
        F.count("*").alias("holders"), F.min("node").alias("block")
    )
    node_window = Window.partitionBy("node")
    return checkpoint_to_parquet(
        postings.join(prepare_for_skew_join(token_stats.filter("holders > 1")), "token")
        .groupBy("node", "holders", "block")
        .count()
        .join(nodes.select("node", "size"), "node")
        .withColumn(
            "left",
            F.sum("count").over(
                node_window.orderBy(F.desc("holders"), F.desc("block"))
            ),
        )
        .withColumn(
            "centrality",
            F.sum(F.expr("count * holders")).over(node_window) / F.col("size"),
        )
        .filter(f"100 * left >= {percent} * size")
        .groupBy("node", "block", "centrality")
        .agg(
            F.greatest(F.max("size"), F.lit(MIN_NODE_WEIGHT)).alias("weight"),
            F.expr(f"any({100 + percent} * left >= {2 * percent} * size)").alias(
                "probes"
            ),
        )
    )


def _load_tile(rows: pa.RecordBatch, percent: int) -> tuple[Tile, np.ndarray]:
    """Return a ``Tile`` built from ``rows``, and the indices of the probe rows."""
    token_sets = rows["tokens"]
    tokens = token_sets.flatten().to_numpy()
    sizes = token_sets.value_lengths().to_numpy()
    targets, probes = (np.flatnonzero(rows[role]) for role in ("is_target", "probes"))
    return Tile(tokens, sizes, targets, percent), probes


def _merge_labels_in_tiles(
    tiles: DataFrame, nodes: DataFrame, percent: int
) -> DataFrame:
    """Merge the labels of matching nodes per ``tile``. Labels are node ids, preferably anchors."""

    def merge_labels(rows: pa.RecordBatch) -> pa.RecordBatch:
        tile, probes = _load_tile(rows, percent)
        labels = rows["label"].to_numpy().copy()
        node_ids = rows["node"].to_numpy()
        for probe in probes:
            candidates = tile.candidates(probe)
            for target in candidates[labels[candidates] != labels[probe]]:
                if labels[target] != labels[probe] and tile.verify(probe, target):
                    low, high = sorted(labels[[probe, target]])
                    labels[labels == high] = low
        for anchor in sorted(np.flatnonzero(rows["is_anchor"]), key=node_ids.item):
            labels[labels == labels[anchor]] = node_ids[anchor]
        return pa.record_batch(
            {"block": rows["block"], "node": node_ids, "label": labels}
        )

    tiles_with_tokens = tiles.join(nodes.select("node", "tokens"), "node")
    return map_groups(
        tiles_with_tokens, _TILE_KEY, merge_labels, "block long, node long, label long"
    )


def _find_edges_in_tiles(tiles: DataFrame, nodes: DataFrame, percent: int) -> DataFrame:
    """Return the distinct edges between matching nodes within tiles, with ``src`` < ``dst``."""

    def find_edges(rows: pa.RecordBatch) -> pa.RecordBatch:
        tile, probes = _load_tile(rows, percent)
        matches = [
            (p, t) for p in probes for t in tile.candidates(p) if tile.verify(p, t)
        ]
        edges = np.sort(
            rows["node"].to_numpy()[np.array(matches, np.int64).reshape(-1, 2)]
        )
        return pa.record_batch({"src": edges[:, 0], "dst": edges[:, 1]})

    tiles_with_tokens = tiles.join(nodes.select("node", "tokens"), "node")
    return (
        map_groups(tiles_with_tokens, _TILE_KEY, find_edges, "src long, dst long")
        .filter("src != dst")
        .distinct()
    )


def _tile_count(weight: Column) -> Column:
    return F.ceil(F.sum(weight) / TILE_TOKENS)


def _build_cross_tiles(members: DataFrame) -> DataFrame:
    """Build tiles covering every pair in a block that has a ``probes`` and an ``is_loose`` node."""
    roles = members.selectExpr(
        "block",
        "node",
        "weight",
        "label",
        """stack(4, 0, true, is_loose AND probes,     0, false, true,
                    1, true, is_loose AND NOT probes, 1, false, probes AND NOT is_loose
           ) AS (side, asks, applies)""",
    ).filter("applies")
    is_probe, weight = F.col("asks"), F.col("weight")
    grid = roles.groupBy("block", "side").agg(
        _tile_count(F.when(is_probe, weight)).alias("rows"),
        _tile_count(F.when(~is_probe, weight)).alias("columns"),
    )
    return (
        roles.join(prepare_for_skew_join(grid.dropna()), ["block", "side"])
        .withColumn("own", F.expr("pmod(xxhash64(node), if(asks, rows, columns))"))
        .withColumn(
            "other", F.expr("explode(sequence(0, if(asks, columns, rows) - 1))")
        )
        .selectExpr(
            "block",
            "2 * if(asks, own * columns + other, other * columns + own) + side AS tile",
            "node",
            "label",
            "asks AS probes",
            "NOT asks AS is_target",
            "false AS is_anchor",
        )
    )


def _find_spanning_edges(
    members: DataFrame, nodes: DataFrame, percent: int
) -> DataFrame:
    """Return sparse ``src``, ``dst`` edges with the same components as the full match graph."""
    anchors = F.array(F.min("node"), F.max(F.struct("centrality", "node")).node)
    blocks = members.groupBy("block").agg(
        _tile_count(F.col("weight")).alias("tiles"),
        anchors.alias("anchors"),
        (F.bool_or("probes") & (F.count("*") > 1)).alias("has_pairs"),
    )
    members = checkpoint_to_parquet(
        members.join(prepare_for_skew_join(blocks.filter("has_pairs")), "block")
    )
    tiles = members.withColumn(
        "is_anchor", F.expr("array_contains(anchors, node)")
    ).selectExpr(
        "block",
        "explode(if(is_anchor, sequence(0, tiles - 1), array(pmod(xxhash64(node), tiles)))) tile",
        "node",
        "node AS label",
        "probes OR is_anchor AS probes",
        "true AS is_target",
        "is_anchor",
    )
    labels = checkpoint_to_parquet(_merge_labels_in_tiles(tiles, nodes, percent))

    if not (multi_tile_members := members.filter("tiles > 1")).isEmpty():
        labelled = checkpoint_to_parquet(
            multi_tile_members.join(labels, ["block", "node"]).distinct()
        )
        modal_labels = prepare_for_skew_join(
            labelled.groupBy("block").agg(F.mode("label", True).alias("largest"))
        )
        flagged = labelled.join(modal_labels, "block").withColumn(
            "is_loose", F.expr("label != largest")
        )
        labels = labels.union(
            _merge_labels_in_tiles(
                _build_cross_tiles(checkpoint_to_parquet(flagged)), nodes, percent
            )
        )
    return (
        labels.filter("node != label")
        .selectExpr("node AS src", "label AS dst")
        .distinct()
    )


def _count_links(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Compute ``n_links`` per ``node``: each row's duplicates plus all rows of adjacent nodes."""
    neighbours = edges.selectExpr("stack(2, src, dst, dst, src) AS (owner, node)").join(
        nodes, "node"
    )
    duplicate_counts = nodes.selectExpr("node", "copies - 1 AS copies")
    link_counts = duplicate_counts.union(neighbours.select("owner", "copies"))
    return link_counts.groupBy("node").agg(F.sum("copies").alias("n_links"))


def _assign_components(
    docs: DataFrame, width: int, percent: int, count_links: bool
) -> DataFrame:
    """Return each row's set size and its component's ``first`` row (null if it cannot match)."""
    if not (0 < percent <= 100 and width > 0):
        raise ValueError("percent must be from 1 to 100, and width at least 1")
    token_sets = _build_token_sets(docs, width, percent)
    nodes = _build_nodes(token_sets)
    members = _assign_prefix_blocks(nodes, percent)
    if count_links:
        unmerged_members = members.withColumns(
            {"label": F.col("node"), "is_loose": F.lit(True)}
        )
        edges = checkpoint_to_parquet(
            _find_edges_in_tiles(_build_cross_tiles(unmerged_members), nodes, percent)
        )
        nodes = nodes.join(_count_links(nodes, edges), "node")
    else:
        edges = _find_spanning_edges(members, nodes, percent)
    labelled = checkpoint_to_parquet(connected_components(nodes.drop("tokens"), edges))
    representatives = prepare_for_skew_join(
        labelled.groupBy("label").agg(F.min("first").alias("first"))
    )
    components = labelled.drop("first").join(representatives, "label")
    non_empty_sets = token_sets.filter("digest IS NOT NULL").join(
        components, "digest", "left"
    )
    return union_all([non_empty_sets, token_sets.filter("digest IS NULL")])


def find_near_duplicates(
    docs: DataFrame, width: int = 5, percent: int = 80, count_links: bool = False
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles`` and ``component_id`` (the component's min id).

    Two documents match if their sets of ``width``-word shingles have a Jaccard similarity of at
    least ``percent``. ``count_links`` adds ``n_links``, the number of matches per row. This
    requires verifying every pair of distinct sets in a cluster, which takes quadratic work.

    Texts that are null or have no words match nothing. Duplicate rows match like any other exact
    duplicates. ``component_id`` is null only if all ids in the component are null. Texts are never
    truncated, other columns are ignored, and empty input gives empty output.
    """
    return _assign_components(docs, width, percent, count_links).select(
        "doc_id",
        "n_shingles",
        F.coalesce("first.doc_id", "doc_id").alias("component_id"),
        *[F.zeroifnull("n_links").alias("n_links")] * count_links,
    )


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, percent: int = 80
) -> DataFrame:
    """Keep the row with the smallest id in each component, preserving all columns."""
    component_rows = _assign_components(docs, width, percent, False).filter(
        "first IS NOT NULL"
    )
    is_representative = F.expr(
        "any(id_order = first.id_order AND text_hash = first.text_hash)"
    ).alias("stays")
    dedup_keys = component_rows.groupBy(DOC_KEY).agg(
        is_representative, F.count("*").alias("rows")
    )
    dedup_keys = materialize_lookup_table(dedup_keys.filter("NOT stays OR rows > 1"))
    keyed_docs = docs.select(F.struct("*").alias("row"), *key_columns())
    deduplicated = keyed_docs.join(dedup_keys, DOC_KEY, "anti")
    if not (repeated_keys := dedup_keys.filter("stays")).isEmpty():
        deduplicated = deduplicated.unionByName(
            keyed_docs.join(repeated_keys, DOC_KEY, "semi").dropDuplicates(DOC_KEY)
        )
    return deduplicated.select("row.*")
