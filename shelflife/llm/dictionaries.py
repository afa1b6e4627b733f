"""Train compression dictionaries at scale with a distributed COVER algorithm (Liao et al., 2016).

Texts are split into segments. A segment's gain is the total frequency of its 8-byte n-grams that
the dictionary does not cover yet. The first pass counts the n-grams of all segments. Each later
pass rescores every segment and fills a fraction of the dictionary with the highest-scoring ones.
The entropy tables are fitted to the top candidates from those passes.
"""

import heapq
import struct
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelflife.llm.batches import (
    PARTIAL_SUM_SCHEMA,
    Batches,
    binary_array,
    uint64_windows,
    flatten_bytes,
    sizes_to_offsets,
    encode_partial_sum,
    concat_ranges,
    mix64,
    split_batches,
    reduce_partial_sums,
)

COMPRESSION_LEVEL = 3
DICTIONARY_BYTES = 110_000
SEGMENT_BYTES = 200
# Adjacent segments overlap by this many bytes, so each n-gram falls in exactly one segment.
OVERLAP = 7
NGRAM_HASH_BITS = 19
PAD_NGRAM = 0
PASSES = 4
# Each pass hashes segments by content into this many buckets and keeps the best one per bucket.
NUM_SELECTION_BUCKETS = 1024
SEGMENT_BATCH_SIZE = 512
# Minimum number of segments needed to fit entropy tables.
MIN_SEGMENTS = 16

# In a zstandard dictionary, these initial repeat offsets follow the tables (RFC 8878, section 5).
_ENTROPY_TABLES_END = struct.pack("<3I", 1, 4, 8)
_CANDIDATES_SCHEMA = "dictionary long, heat long, gain double, segment binary"


def _iter_segments(batches: Batches) -> Iterator[tuple[np.ndarray, pa.Array]]:
    """Split all texts into segments and yield them in batches, with each segment's ``part``."""
    stride = SEGMENT_BYTES - OVERLAP
    for batch in split_batches(batches, SEGMENT_BATCH_SIZE * SEGMENT_BYTES):
        data, offsets = flatten_bytes(batch["text"])
        lengths = np.diff(offsets)
        parts = batch["part"].to_numpy()
        segment_counts = np.maximum(-((OVERLAP - lengths) // stride), lengths > 0)
        rows = np.repeat(np.arange(len(batch)), segment_counts)
        starts = offsets[rows] + concat_ranges(0, segment_counts) * stride
        sizes = np.minimum(offsets[rows + 1] - starts, SEGMENT_BYTES)
        for chunk_start in range(0, len(rows), SEGMENT_BATCH_SIZE):
            chunk = slice(chunk_start, chunk_start + SEGMENT_BATCH_SIZE)
            content = data[concat_ranges(starts[chunk], sizes[chunk])]
            yield parts[rows[chunk]], binary_array(
                content, sizes_to_offsets(sizes[chunk])
            )


def _hash_ngrams(segments: pa.Array) -> np.ndarray:
    """Return one row of distinct n-gram hashes per segment, padded with ``PAD_NGRAM``.

    A segment shorter than eight bytes counts as a single n-gram.
    """
    data, offsets = flatten_bytes(segments)
    sizes = np.diff(offsets)[:, None]
    positions = np.arange(SEGMENT_BYTES)
    padded = np.zeros((len(segments), SEGMENT_BYTES), np.uint8)
    padded[positions < sizes] = data
    hashes = mix64(uint64_windows(padded.ravel())[:-1]) >> 64 - NGRAM_HASH_BITS
    ngrams = np.maximum(hashes.astype(np.int32), 1).reshape(padded.shape)
    ngrams = np.sort(ngrams * (positions < np.maximum(sizes - OVERLAP, 1)), axis=1)
    ngrams[:, 1:] *= ngrams[:, 1:] != ngrams[:, :-1]
    return ngrams


def _count_ngrams(examples: DataFrame, part_count: int) -> np.ndarray:
    """Count the segments that contain each n-gram, per part."""
    shape = (part_count, 1 << NGRAM_HASH_BITS)

    def count_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(shape, np.int64)
        for parts, segments in _iter_segments(batches):
            np.add.at(
                counts.ravel(),
                (parts[:, None] << NGRAM_HASH_BITS | _hash_ngrams(segments)).ravel(),
                1,
            )
        counts[:, PAD_NGRAM] = 0
        if counts.any():
            yield encode_partial_sum(counts)

    return reduce_partial_sums(
        examples.mapInArrow(count_partition, PARTIAL_SUM_SCHEMA),
        np.zeros(shape, np.int64),
    )


def _select_candidate_segments(
    batches: Batches, sources: Sequence[list[int]], weights: np.ndarray
) -> Batches:
    """Yield ``_CANDIDATES_SCHEMA`` rows for segments with their bucket's best gain so far.

    The running maximum is local to the task. The ``heat`` column holds the bucket id.
    """
    max_gains = np.ones((len(sources), NUM_SELECTION_BUCKETS))
    for parts, segments in _iter_segments(batches):
        ngrams = _hash_ngrams(segments)
        all_buckets = ngrams.sum(axis=1) % NUM_SELECTION_BUCKETS
        for dict_idx, source_parts in enumerate(sources):
            rows = np.flatnonzero(np.isin(parts, source_parts))
            buckets = all_buckets[rows]
            gains = weights[dict_idx].take(ngrams[rows]).sum(1, np.float64)
            np.maximum.at(max_gains[dict_idx], buckets, gains)
            if (is_best := gains == max_gains[dict_idx, buckets]).any():
                yield pa.record_batch(
                    {
                        "dictionary": np.full(is_best.sum(), dict_idx),
                        "heat": buckets[is_best],
                        "gain": gains[is_best],
                        "segment": segments.take(rows[is_best]),
                    }
                )


def _extend_dictionary(
    dictionary: bytes, max_bytes: int, segments: list[bytes], weights: np.ndarray
) -> bytes:
    """Greedily add segments, highest gain first, up to a dictionary size of ``max_bytes``.

    The n-grams of each added segment are zeroed in ``weights`` in place.
    """
    ngrams = _hash_ngrams(pa.array(segments, pa.binary()))
    # Lazy greedy: gains never increase, so a segment is rescored only at the top of the heap.
    heap = [(-np.inf, row) for row in range(len(segments))]
    while heap:
        neg_cached_gain, row = heapq.heappop(heap)
        gain = weights[ngrams[row]].sum(dtype=np.float64)
        if gain < -neg_cached_gain:
            heapq.heappush(heap, (-gain, row))
        elif gain and len(dictionary) + len(segments[row]) <= max_bytes:
            # Prepend so the best segments stay at the end, where offsets are cheapest to encode.
            dictionary = segments[row] + dictionary
            weights[ngrams[row]] = 0
    return dictionary


def _add_entropy_tables(content: bytes, segments: list[bytes]) -> bytes:
    """Prefix the dictionary ``content`` with entropy tables that zstandard fits to ``segments``."""
    trained = zstandard.train_dictionary(
        DICTIONARY_BYTES, segments, k=SEGMENT_BYTES, d=8, level=COMPRESSION_LEVEL
    ).as_bytes()
    # Pad the content, since the initial repeat offsets must point inside it.
    return (
        trained[: trained.index(_ENTROPY_TABLES_END)]
        + _ENTROPY_TABLES_END
        + content.rjust(8)
    )


def train_dictionaries(
    examples: DataFrame, sources: Sequence[list[int]]
) -> list[bytes]:
    """Train one dictionary per list of parts in ``sources``, on the full text of those parts.

    ``examples`` has a ``text`` column and a small zero-based integer ``part`` column, both non-null.
    Only the n-gram counts and the best segment per bucket are collected to the driver. The result
    is independent of row order and partitioning. Parts without text produce an empty dictionary.
    If any dictionary has too little text for entropy tables, they are omitted from all
    dictionaries to keep them comparable.
    """
    examples = examples.select("part", "text")
    counts = _count_ngrams(examples, max(map(max, sources)) + 1)
    weights = np.array(
        [counts[source_parts].sum(axis=0) for source_parts in sources], np.float32
    )
    dictionaries = [b""] * len(sources)
    entropy_samples = [[] for _ in sources]
    for pass_idx in range(PASSES):
        candidates = examples.mapInArrow(
            partial(_select_candidate_segments, sources=sources, weights=weights),
            _CANDIDATES_SCHEMA,
        )
        best_segment = F.max(F.struct("gain", "segment")).segment.alias("segment")
        best_rows = sorted(
            candidates.groupBy("dictionary", "heat").agg(best_segment).collect()
        )
        max_bytes = DICTIONARY_BYTES * (pass_idx + 1) // PASSES
        for dict_idx, dictionary in enumerate(dictionaries):
            segments = [
                bytes(row.segment) for row in best_rows if row.dictionary == dict_idx
            ]
            dictionaries[dict_idx] = _extend_dictionary(
                dictionary, max_bytes, segments, weights[dict_idx]
            )
            entropy_samples[dict_idx] += segments
        if not weights.any():
            break
    if min(map(len, entropy_samples)) < MIN_SEGMENTS:
        return dictionaries
    return list(map(_add_entropy_tables, dictionaries, entropy_samples))
