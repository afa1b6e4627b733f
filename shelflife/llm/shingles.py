"""Convert texts to sets of word shingles and count the shingles each text shares with others.

A token is the 64-bit hash of a shingle, and its owner is the document that contains it. Texts are
split into words by ``Words.between_spaces``.
"""

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelflife.llm.batches import (
    Batches,
    binary_array,
    rank_and_count_duplicates,
    flatten_bytes,
    map_groups,
    sizes_to_offsets,
    concat_ranges,
    run_start_mask,
    mix64,
    split_batches,
)
from shelflife.llm.documents import key_columns, materialize_lookup_table, select_texts
from shelflife.llm.words import Words
from shelflife.sources.scratch import checkpoint_to_parquet

MAX_BATCH_BYTES = 1 << 18
PACKED_BYTES = 4 << 20
# Bytes of input text per token bucket. Each bucket is counted in memory.
BUCKET_BYTES = 12 << 20
# Approximate number of documents per group when summing the per-bucket counts.
OWNER_BATCH_SIZE = 1 << 13
_KNOWN_SHARED = 0


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct tokens as one flat array, plus the count per text.

    A text with fewer than ``width`` words yields one shingle, and a text with no words yields none.
    """
    words = Words.between_spaces(texts)
    word_counts = np.diff(words.offsets)
    padded_offsets = sizes_to_offsets(np.maximum(word_counts, width))
    padded_hashes = np.zeros(padded_offsets[-1] + width, np.uint64)
    padded_hashes[concat_ranges(padded_offsets[:-1], word_counts)] = words.hashes()
    shingle_hashes = np.zeros(padded_offsets[-1], np.uint64)
    for shift in range(width):
        shingle_hashes *= np.uint64(0x9E3779B97F4A7C15)
        shingle_hashes += padded_hashes[shift : shift - width]
    sizes = np.maximum(word_counts - width + 1, word_counts > 0)
    tokens = mix64(shingle_hashes[concat_ranges(padded_offsets[:-1], sizes)]).view(
        np.int64
    )
    offsets = sizes_to_offsets(sizes)
    for start, end in pairwise(offsets.tolist()):
        tokens[start:end].sort()
    is_first = run_start_mask(tokens)
    is_first[offsets[:-1][sizes > 0]] = True
    duplicates_before = np.searchsorted(np.flatnonzero(~is_first), offsets)
    return tokens[is_first], np.diff(offsets - duplicates_before)


def set_digests(tokens: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Return a 128-bit digest per token set, identical for equal sets and null for empty ones."""
    offsets = sizes_to_offsets(sizes)
    halves = [tokens, mix64(tokens.view(np.uint64)).view(np.int64)]
    sums = [np.diff(sizes_to_offsets(half)[offsets]) for half in halves]
    return pa.StructArray.from_arrays(sums, ["a", "b"], mask=pa.array(sizes == 0))


def _sort_with_indices(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Stable-sort 32-bit keys and return them with their original indices."""
    packed = keys.astype(np.int64) << 32 | np.arange(len(keys))
    packed.sort()
    indices, sorted_keys = packed.view("<i4").reshape(-1, 2).T
    return sorted_keys, indices


def _pack_owner_counts(
    partition_ids: np.ndarray, owners: np.ndarray, counts: np.ndarray
) -> pa.RecordBatch:
    """Pack owners and their counts into one row per partition. ``partition_ids`` must be sorted."""
    offsets = np.append(
        np.flatnonzero(run_start_mask(partition_ids)), len(partition_ids)
    )
    packed = [
        binary_array(values, offsets) for values in (owners, counts.astype(np.int32))
    ]
    return pa.record_batch(
        [partition_ids[offsets[:-1]], *packed], ["part", "owners", "counts"]
    )


def _unpack_column(rows: pa.RecordBatch, name: str) -> np.ndarray:
    return flatten_bytes(rows[name])[0].view(np.int64 if name == "owners" else np.int32)


def _partition_by_bucket(
    tokens: np.ndarray, owners: np.ndarray, bucket_count: int
) -> pa.RecordBatch:
    """Return one row per bucket, with 32-bit token fingerprints in ``marks``, grouped by owner.

    Two occurrences prove that a token is shared, so further ones are replaced by the
    ``_KNOWN_SHARED`` sentinel and salted across other buckets to avoid skew.
    """
    salts = np.maximum(rank_and_count_duplicates(tokens)[0] - 1, 0)
    buckets, order = _sort_with_indices(((tokens >> 32) + salts) % bucket_count)
    fingerprints = np.where(salts, _KNOWN_SHARED, tokens.astype(np.int32))[order]
    owners = owners[order]
    run_starts = np.flatnonzero(run_start_mask(buckets) | run_start_mask(owners))
    batch = _pack_owner_counts(
        buckets[run_starts],
        owners[run_starts],
        np.diff(run_starts, append=len(fingerprints)),
    )
    offsets = np.append(np.flatnonzero(run_start_mask(buckets)), len(fingerprints))
    return batch.append_column("marks", binary_array(fingerprints, offsets))


def _count_shared_in_bucket(bucket: pa.RecordBatch, owner_parts: int) -> pa.RecordBatch:
    """Count each owner's shared tokens in the bucket and pack the counts by owner partition."""
    fingerprints, indices = _sort_with_indices(_unpack_column(bucket, "marks"))
    is_first = run_start_mask(fingerprints)
    is_shared = np.ones(len(fingerprints), bool)
    is_shared[
        indices[
            is_first & np.append(is_first[1:], True) & (fingerprints != _KNOWN_SHARED)
        ]
    ] = False
    counts = np.add.reduceat(
        is_shared, sizes_to_offsets(_unpack_column(bucket, "counts"))[:-1]
    )
    owners = _unpack_column(bucket, "owners")[counts > 0]
    counts = counts[counts > 0]
    partition_ids, order = _sort_with_indices(
        mix64(owners.view(np.uint64)) % owner_parts
    )
    return _pack_owner_counts(partition_ids, owners[order], counts[order])


def _sum_by_owner(rows: pa.RecordBatch) -> pa.RecordBatch:
    owners, owner_indices = np.unique_inverse(_unpack_column(rows, "owners"))
    totals = np.bincount(owner_indices, _unpack_column(rows, "counts")).astype(np.int64)
    return pa.record_batch({"id_order": owners, "n_shared": totals})


def shared_token_bounds(docs: DataFrame, width: int) -> DataFrame:
    """Return, per ``id_order``, an upper bound ``n_shared`` on tokens shared with different texts.

    The bound is nearly exact. Identical texts are deduplicated to the first, and documents with a
    bound of 0 are omitted.
    """
    keyed_df = select_texts(docs).select(*key_columns(), "text")
    text_size = F.octet_length("text")
    text_stats_df = checkpoint_to_parquet(
        keyed_df.groupBy("text_hash").agg(
            F.min("id_order").alias("first"),
            F.count("*").alias("rows"),
            F.max(text_size).alias("size"),
        )
    )
    text_count, total_size = text_stats_df.selectExpr(
        "count(*)", "zeroifnull(sum(size))"
    ).first()
    bucket_count = total_size // BUCKET_BYTES + 1
    duplicates_df = materialize_lookup_table(text_stats_df.filter("rows > 1"))
    deduplicated_df = keyed_df.join(duplicates_df, "text_hash", "left").filter(
        "first IS NULL OR first = id_order"
    )

    def bucket_tokens(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, PACKED_BYTES):
            shingles = [
                shingle_sets(chunk["text"], width)
                for chunk in split_batches([batch], MAX_BATCH_BYTES)
            ]
            tokens, sizes = map(np.concatenate, zip(*shingles))
            yield _partition_by_bucket(
                tokens, batch["id_order"].to_numpy().repeat(sizes), bucket_count
            )

    counts_schema = "part int, owners binary, counts binary"
    buckets_df = deduplicated_df.select("id_order", "text").mapInArrow(
        bucket_tokens, f"{counts_schema}, marks binary"
    )
    count_shared = partial(
        _count_shared_in_bucket, owner_parts=text_count // OWNER_BATCH_SIZE + 1
    )
    shared_counts_df = map_groups(buckets_df, ["part"], count_shared, counts_schema)
    return map_groups(
        shared_counts_df, ["part"], _sum_by_owner, "id_order long, n_shared long"
    )
