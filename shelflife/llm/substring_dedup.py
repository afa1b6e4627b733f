"""Exact substring deduplication across a corpus, using sharded run-length indexes.

A window is the ``width`` bytes starting at a given position, and its anchor (minimizer) is the
minimum hash of its n-grams. Equal windows have equal anchors, so anchors determine the sharding:

1. Windows whose anchor occurs only once cannot be duplicates, so their bytes are not shuffled.
2. The rest are routed to a bucket (the ``home`` column) keyed by the location of the anchor's first
   occurrence. This co-locates long chunks of a text and its variants as one repetitive collection.
   A frequent anchor gets its own bucket, and identical chunks are deduplicated before the shuffle.
3. A bucket that is still too large is repartitioned, using whole-window hashes as anchors.
4. Each shard of buckets is indexed, and its matching statistics identify the duplicates.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelflife.llm.batches import (
    Batches,
    binary_array,
    rank_and_count_duplicates,
    uint64_windows,
    flatten_bytes,
    sizes_to_offsets,
    concat_ranges,
    run_start_mask,
    split_batches,
    find_true_runs,
)
from shelflife.llm.documents import (
    DOC_KEY,
    key_columns,
    materialize_lookup_table,
    select_texts,
)
from shelflife.llm.expressions import let, split_into_runs
from shelflife.llm.run_length_index import mark_repeats
from shelflife.operators.layout import get_shuffle_partitions, union_all
from shelflife.sources.scratch import checkpoint_to_parquet

# Anchors above this count, and anchors of periodic text, are treated as frequent (``common``).
MAX_OCCURRENCES = 24
# Anchors that first occur in the same document block of this many bytes share a bucket.
HOME_SPAN = 4096
# Periodic text keeps the same anchor indefinitely, so start a new run after this many windows.
MAX_RUN = 128
SHARD_BYTES = 1 << 17
MAX_HOME_BYTES = 2 << 20
HASHED_AT_ONCE = 1 << 15

# An anchor uses 48 bits. The other 16 hold its position during selection, and later a salt.
_ANCHOR_BITS = (1 << 48) - 1
_POSITION_BITS = 0xFFFF
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_POSITION_KEY = [*DOC_KEY, "offset"]
_ANCHORS_SCHEMA = "id_order long, text_hash long, offset int, start int, end int, salted long, common boolean"
_RANGES_SCHEMA = "id_order long, text_hash long, start long, end long"


def _saved(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to Parquet and have Spark clean up the shuffle files immediately."""
    conf = rows.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_SETTING)
    conf.set(_SHUFFLE_CLEANUP_SETTING, True)
    try:
        return checkpoint_to_parquet(rows)
    finally:
        conf.set(_SHUFFLE_CLEANUP_SETTING, previous_value)


def _compute_window_anchors(data: np.ndarray, width: int, gram: int) -> np.ndarray:
    """Return the minimum hash of the ``gram``-byte n-grams in each window.

    Both the hashes and the sliding minimum are computed by doubling. The low bits hold the start
    position of the leftmost n-gram with that hash.
    """
    hashes = uint64_windows(data)[:-8] * np.uint64(0x9E3779B97F4A7C15)
    span = 8
    while span < gram:
        step = min(span, gram - span)
        hashes = (hashes ^ (hashes >> 29))[:-step] * np.uint64(
            0xBF58476D1CE4E5B9
        ) + hashes[step:]
        span += step
    hashes = hashes.view(np.int64) & ~_POSITION_BITS | np.arange(len(hashes))
    while span < width:
        step = min(span - gram + 1, width - span)
        hashes = np.minimum(hashes[:-step], hashes[step:])
        span += step
    return hashes


def _find_anchor_changes(
    data: np.ndarray, width: int, gram: int
) -> tuple[np.ndarray, ...]:
    """Return the window positions where the anchor changes, the anchors, and periodicity flags.

    An anchor is flagged as periodic if it is selected again immediately at another position.
    """
    blocks = [np.zeros((3, 0), np.int64)]
    for offset in range(0, len(data) - width + 1, HASHED_AT_ONCE):
        min_hashes = _compute_window_anchors(
            data[offset : offset + HASHED_AT_ONCE + width - 1], width, gram
        )
        changes = np.flatnonzero(run_start_mask(min_hashes))
        anchors, positions = np.divmod(min_hashes[changes], _POSITION_BITS + 1)
        blocks.append(np.stack([offset + changes, anchors, offset + positions]))
    combined = np.concatenate(blocks, axis=1)
    changes, anchors, _ = combined[:, run_start_mask(combined[2])]
    run_starts = np.flatnonzero(run_start_mask(anchors))
    return (
        changes[run_starts],
        anchors[run_starts],
        np.diff(run_starts, append=len(anchors)) > 1,
    )


def _iter_anchor_runs(
    batches: Batches, width: int, gram: int
) -> Iterator[pa.RecordBatch]:
    """Yield runs of windows that share an anchor, salting anchors that are hot within a batch."""
    for batch in split_batches(batches, 16 << 20, "bytes"):
        data, offsets = flatten_bytes(batch["bytes"])
        changes, anchors, is_periodic = _find_anchor_changes(data, width, gram)
        window_ends = np.maximum(offsets[1:] - width + 1, offsets[:-1])
        boundaries = np.sort(np.concatenate([changes, offsets, window_ends]))
        boundaries = boundaries[run_start_mask(boundaries)]
        rows = np.searchsorted(offsets, boundaries[:-1], "right") - 1
        run_counts = -(-np.diff(boundaries) // MAX_RUN) * (
            boundaries[:-1] < window_ends[rows]
        )
        starts = (
            np.repeat(boundaries[:-1], run_counts)
            + concat_ranges(0, run_counts) * MAX_RUN
        )
        ends, rows = np.minimum(
            starts + MAX_RUN, boundaries[1:].repeat(run_counts)
        ), rows.repeat(run_counts)
        anchor_indices = np.searchsorted(changes, starts, "right") - 1
        ranks, counts = rank_and_count_duplicates(anchors[anchor_indices])
        is_hot = counts > MAX_OCCURRENCES
        yield pa.record_batch(
            {name: batch[name].take(rows) for name in _POSITION_KEY}
            | {
                "start": (starts - offsets[rows]).astype(np.int32),
                "end": (ends - offsets[rows]).astype(np.int32),
                "salted": anchors[anchor_indices] & _ANCHOR_BITS | ranks * is_hot << 48,
                "common": is_hot | is_periodic[anchor_indices],
            }
        )


def _build_routes(chunks_df: DataFrame, width: int, gram: int) -> DataFrame:
    """Return ``routes`` (window ranges and their buckets) for each chunk with a shared anchor."""
    anchors_df = chunks_df.mapInArrow(
        partial(_iter_anchor_runs, width=width, gram=gram), _ANCHORS_SCHEMA
    )
    # One row of each salted anchor has salt 0, which propagates ``common`` to other batches' rows.
    anchor_window = Window.partitionBy("salted")
    count = F.count("*").over(anchor_window)
    is_common = (count > MAX_OCCURRENCES) | F.bool_or("common").over(anchor_window)
    first_block = F.min(
        F.struct(*DOC_KEY, F.expr(f"(offset + start) DIV {HOME_SPAN}"))
    ).over(anchor_window)
    anchor = F.col("salted").bitwiseAND(_ANCHOR_BITS)
    bucket = F.when(is_common, anchor).when(count > 1, F.xxhash64(first_block))
    shared_df = (
        anchors_df.repartition("salted")
        .withColumn("home", bucket)
        .filter("home IS NOT NULL")
    )

    sorted_routes = F.sort_array(F.collect_set(F.struct("start", "end", "home")))
    merged_routes = F.transform(
        split_into_runs(
            sorted_routes, lambda a, b: (a.end == b.start) & (a.home == b.home)
        ),
        lambda run: run[0].withField("end", F.element_at(run, -1).end),
    )
    # Most documents have routes, so use a shuffle join regardless of input size.
    return _saved(
        shared_df.repartition(*_POSITION_KEY)
        .groupBy(_POSITION_KEY)
        .agg(merged_routes.alias("routes"))
    )


def _deduplicate_chunks(
    chunks_df: DataFrame, routes_df: DataFrame, width: int
) -> DataFrame:
    """Extract the bytes covered by each route, keeping the earliest copy in each bucket."""

    def extract_chunks(source_bytes: Column) -> Column:
        def extract_chunk(route: Column) -> Column:
            content = F.substring(
                source_bytes, route.start + 1, route.end - route.start + width - 1
            )
            offset = (F.col("offset") + route.start).alias("offset")
            return F.struct(route.home.alias("home"), offset, content.alias("bytes"))

        return F.transform("routes", extract_chunk)

    routed_df = chunks_df.join(routes_df, _POSITION_KEY).select(
        *DOC_KEY, F.inline_outer(let(F.col("bytes"), extract_chunks))
    )
    earliest_df = routed_df.groupBy("home", "bytes").agg(
        F.min(F.struct(_POSITION_KEY)).alias("place")
    )
    return _saved(earliest_df.select("home", "place.*", "bytes"))


def _iter_shards(batches: Batches) -> Iterator[pa.RecordBatch]:
    """Regroup bucket-sorted rows into shards of about ``SHARD_BYTES`` without splitting buckets."""
    pending = []
    for batch in split_batches(batches, SHARD_BYTES, "bytes"):
        buckets = batch["home"].to_numpy()
        last_bucket_start = int(np.searchsorted(buckets, buckets[-1]))
        if (
            last_bucket_start
            or pending
            and pending[-1]["home"][-1].as_py() != buckets[0]
        ):
            yield pa.concat_batches([*pending, batch.slice(0, last_bucket_start)])
            pending = []
        pending.append(batch.slice(last_bucket_start))
    if pending:
        yield pa.concat_batches(pending)


def _find_repeats_in_shards(batches: Batches, width: int) -> Iterator[pa.RecordBatch]:
    for shard in _iter_shards(batches):
        text, offsets = flatten_bytes(shard["bytes"])
        starts, ends = find_true_runs(mark_repeats(text, offsets, width))
        rows = np.searchsorted(offsets, starts, "right") - 1
        shift = shard["offset"].to_numpy()[rows] - offsets[rows]
        doc_keys = {name: shard[name].take(rows) for name in DOC_KEY}
        yield pa.record_batch(doc_keys | {"start": starts + shift, "end": ends + shift})


def _find_repeated_windows(
    chunks_df: DataFrame, width: int, gram: int
) -> list[DataFrame]:
    """Return signed window ranges that sum to the duplicates; a range with end < start subtracts.

    Routed windows count as duplicates, except those in the earliest copy of each chunk, which are
    checked against the index.
    """
    routes_df = _build_routes(chunks_df, width, gram)
    distinct_df = _deduplicate_chunks(chunks_df, routes_df, width)
    routed_df = routes_df.select(*_POSITION_KEY, F.inline("routes"))
    range_dfs = [
        routed_df.selectExpr(
            *DOC_KEY, "offset + start AS start", "offset + end AS end"
        ),
        distinct_df.selectExpr(
            *DOC_KEY, f"offset + length(bytes) - {width - 1} AS start", "offset AS end"
        ),
    ]
    if gram < width:
        bucket_sizes_df = distinct_df.groupBy("home").agg(
            F.sum(F.length("bytes")).alias("size")
        )
        oversized_df = materialize_lookup_table(
            bucket_sizes_df.filter(F.col("size") > MAX_HOME_BYTES)
        )
        if not oversized_df.isEmpty():
            range_dfs += _find_repeated_windows(
                distinct_df.join(oversized_df, "home", "semi"), width, width
            )
            distinct_df = distinct_df.join(oversized_df, "home", "anti")
    partitioned_df = distinct_df.repartition(
        get_shuffle_partitions(distinct_df), "home"
    )
    sorted_df = partitioned_df.sortWithinPartitions("home", *_POSITION_KEY)
    return [
        *range_dfs,
        sorted_df.mapInArrow(
            partial(_find_repeats_in_shards, width=width), _RANGES_SCHEMA
        ),
    ]


def _compute_removal_spans(ranges_df: DataFrame, width: int) -> DataFrame:
    """Sum the signed window ranges and return the maximal byte ``spans`` covered per document."""
    deltas_df = ranges_df.selectExpr(
        *DOC_KEY, "stack(2, start, 1, end, -1) AS (at, step)"
    )
    boundaries_df = (
        deltas_df.groupBy(*DOC_KEY, "at")
        .agg(F.sum("step").alias("step"))
        .filter("step != 0")
    )
    sorted_boundaries = F.sort_array(F.collect_list(F.struct("at", "step")))
    spans = F.transform(
        split_into_runs(
            sorted_boundaries, lambda a, b: (a.step > 0) | (b.at < a.at + width)
        ),
        lambda run: F.struct(
            run[0].at.alias("start"),
            (F.element_at(run, -1).at + width - 1).alias("end"),
        ),
    )
    return materialize_lookup_table(
        boundaries_df.groupBy(DOC_KEY).agg(spans.alias("spans")),
        64 + 32 * F.size("spans"),
    )


def _remove_spans(batches: Batches) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, 1 << 20, "bytes"):
        data, offsets = flatten_bytes(batch["bytes"])
        span_counts = batch["spans"].value_lengths().to_numpy()
        starts, ends = (
            field.to_numpy() for field in batch["spans"].flatten().flatten()
        )
        boundaries = np.stack([starts, ends], axis=1).ravel() + offsets[:-1].repeat(
            2 * span_counts
        )
        retained_bytes = np.concatenate(np.split(data, boundaries)[::2])
        retained_offsets = (
            offsets - sizes_to_offsets(ends - starts)[sizes_to_offsets(span_counts)]
        )
        columns = [
            batch["doc_id"],
            np.diff(offsets),
            batch["spans"],
            binary_array(retained_bytes, retained_offsets),
        ]
        yield pa.record_batch(columns, ["doc_id", "n_bytes", "spans", "kept"])


def remove_repeated_strings(docs_df: DataFrame, width: int = 100) -> DataFrame:
    """Remove every UTF-8 byte covered by a ``width``-byte substring that also starts earlier.

    Earlier means in a document with a smaller id, or at a lower offset in the same document.
    Substrings are matched against the original input and never cross document boundaries. Each
    output row has ``doc_id``, ``n_bytes``, the removed ``spans`` (end exclusive) and the ``kept``
    bytes, which may end in the middle of a multi-byte character.

    Null text is treated as empty, and null ids sort last. Different texts with the same id are
    ordered by hash. Duplicate rows count as one document and all receive the same result. Other
    columns are ignored, and empty input produces empty output.
    """
    if not 24 <= width <= 10_000:
        raise ValueError("width must be from 24 to 10,000 bytes")
    content = F.col("text").cast("binary").alias("bytes")
    keyed_df = select_texts(docs_df).select("doc_id", *key_columns(), content)
    chunks_df = keyed_df.select(*DOC_KEY, F.lit(0).alias("offset"), "bytes")
    spans_df = _compute_removal_spans(
        union_all(_find_repeated_windows(chunks_df, width, width // 24 * 8)), width
    )
    spans_or_empty = F.coalesce("spans", F.array()).alias("spans")
    return (
        keyed_df.join(spans_df, DOC_KEY, "left")
        .select("doc_id", "bytes", spans_or_empty)
        .mapInArrow(
            _remove_spans,
            "doc_id long, n_bytes long, spans array<struct<start: long, end: long>>, kept binary",
        )
    )
