"""Helpers for converting between Arrow batches and NumPy inside tasks, in bounded-size chunks."""

from collections.abc import Callable, Iterable, Iterator
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

Batches = Iterable[pa.RecordBatch]

PARTIAL_SUM_SCHEMA = "slice int, numbers binary"
SLICE_LENGTH = 1 << 14
# Small enough for a batch of vector sums to fit in the CPU cache.
SUM_BATCH_SIZE = 256
SUM_FAN_IN = 4


def chunk_ranges(sizes: np.ndarray, limit: int) -> list[tuple[int, int]]:
    """Split items into consecutive ranges, each under ``limit`` in size excluding its last item."""
    chunk_ids = (np.cumsum(sizes) - sizes) // limit
    return list(
        pairwise([*np.flatnonzero(run_start_mask(chunk_ids)).tolist(), len(sizes)])
    )


def split_batches(
    batches: Batches, limit: int, column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Split batches on row boundaries so that each has about ``limit`` bytes in ``column``."""
    for batch in batches:
        for start, end in chunk_ranges(
            pc.binary_length(batch[column]).to_numpy() + 1, limit
        ):
            yield batch.slice(start, end - start)


def iter_groups(batches: Batches, *key_columns: str) -> Iterator[pa.RecordBatch]:
    """Yield one batch per key. The input must be sorted by the integer ``key_columns``."""

    def iter_keyed_slices() -> Iterator[tuple[list, pa.RecordBatch]]:
        for batch in batches:
            columns = [batch[name].to_numpy() for name in key_columns]
            starts = np.flatnonzero(
                np.any([run_start_mask(column) for column in columns], axis=0)
            )
            for start, end in pairwise([*starts.tolist(), len(batch)]):
                yield [column[start] for column in columns], batch.slice(
                    start, end - start
                )

    for _, group in groupby(iter_keyed_slices(), itemgetter(0)):
        yield pa.concat_batches([batch_slice for _, batch_slice in group])


def map_groups(
    df: DataFrame, key_columns: list[str], func: Callable, schema: str
) -> DataFrame:
    """Apply ``func`` to each group as a single Arrow batch. Group sizes must be bounded.

    Unlike ``applyInArrow``, this transfers many small groups at once and needs no separate workers.
    """
    sorted_df = df.repartition(*key_columns).sortWithinPartitions(*key_columns)
    return sorted_df.mapInArrow(
        lambda batches: map(func, iter_groups(batches, *key_columns)), schema
    )


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all strings, and their start offsets plus the end offset."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Invert ``flatten_bytes``. ``offsets`` are measured in elements of ``data``, not bytes."""
    buffers = [
        None,
        pa.py_buffer((offsets * data.itemsize).astype(np.int32)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offsets of contiguous items with these sizes, plus the end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the first element in each run of equal values."""
    is_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_start[1:])
    return is_start


def rank_and_count_duplicates(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each value's zero-based rank among equal values, and its number of occurrences."""
    order = np.argsort(values)
    sizes = np.diff(np.flatnonzero(run_start_mask(values[order])), append=len(values))
    ranks = np.empty_like(order)
    counts = np.empty_like(order)
    ranks[order], counts[order] = concat_ranges(0, sizes), np.repeat(sizes, sizes)
    return ranks, counts


def find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end indices of the maximal runs of true values."""
    boundaries = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return boundaries[::2], boundaries[1::2]


def uint64_windows(data: np.ndarray) -> np.ndarray:
    """Return the next eight bytes as a zero-padded uint64 at each offset, including the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective hash of 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> 27
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> 31
    return values


def gather_sum(vectors: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Compute ``vectors[indices].sum(axis=1)`` without materializing all gathered rows at once."""
    sums = np.empty((len(indices), vectors.shape[1]), vectors.dtype)
    for start in range(0, len(indices), SUM_BATCH_SIZE):
        first_column, *other_columns = indices[start : start + SUM_BATCH_SIZE].T
        batch_sums = vectors.take(
            first_column, axis=0, out=sums[start : start + SUM_BATCH_SIZE], mode="clip"
        )
        for column in other_columns:
            batch_sums += vectors.take(column, axis=0)
    return sums


def scatter_add_rows(
    totals: np.ndarray, indices: np.ndarray, vectors: np.ndarray
) -> None:
    """Add ``vectors[i]`` in place to each row ``indices[i, j]`` of ``totals``, except row 0.

    Each row's vectors are summed by tree reduction, which is many times faster than ``np.add.at``.
    """
    positions = np.flatnonzero(indices)
    targets = indices.ravel()[positions].astype(np.min_scalar_type(len(totals)))
    vector_indices = (
        positions[np.argsort(targets, kind="stable")] // indices.shape[1] + 1
    )
    sizes = np.bincount(targets)
    rows = np.flatnonzero(sizes)
    # At each level, vector 0 is all zeros and pads a row's last group to SUM_FAN_IN vectors.
    sizes = sizes[rows]
    vectors = np.pad(vectors, ((1, 0), (0, 0)))
    while len(rows):
        group_counts = -(-sizes // SUM_FAN_IN)
        offsets = sizes_to_offsets(group_counts) + 1
        padded = np.zeros(offsets[-1] * SUM_FAN_IN, np.intp)
        padded[concat_ranges(offsets[:-1] * SUM_FAN_IN, sizes)] = vector_indices
        vectors = gather_sum(vectors, padded.reshape(-1, SUM_FAN_IN))
        done = group_counts == 1
        totals[rows[done]] += vectors.take(offsets[:-1][done], axis=0)
        rows, sizes = rows[~done], group_counts[~done]
        vector_indices = concat_ranges(offsets[:-1][~done], sizes)


def encode_partial_sum(partial_sum: np.ndarray) -> pa.RecordBatch:
    """Encode one task's partial sum array as ``PARTIAL_SUM_SCHEMA`` rows."""
    offsets = np.append(np.arange(0, partial_sum.size, SLICE_LENGTH), partial_sum.size)
    slice_ids = np.arange(len(offsets) - 1, dtype=np.int32)
    return pa.record_batch(
        {"slice": slice_ids, "numbers": binary_array(partial_sum.ravel(), offsets)}
    )


def reduce_partial_sums(partial_sums_df: DataFrame, template: np.ndarray) -> np.ndarray:
    """Sum ``encode_partial_sum`` rows by slice on the executors, and collect only the total."""
    dtype = template.dtype

    def sum_slices(batches: Batches) -> Iterator[pa.RecordBatch]:
        sums = {}
        for batch in batches:
            for slice_id, values in zip(batch["slice"].to_pylist(), batch["numbers"]):
                partial_sum = np.frombuffer(values.as_buffer(), dtype).astype(
                    np.float64
                )
                sums[slice_id] = sums.get(slice_id, 0) + partial_sum
        for slice_id, values in sums.items():
            yield pa.record_batch(
                {"slice": np.int32([slice_id]), "numbers": [values.tobytes()]}
            )

    total = np.zeros(template.size)
    for slice_id, values in (
        partial_sums_df.repartition("slice")
        .mapInArrow(sum_slices, PARTIAL_SUM_SCHEMA)
        .collect()
    ):
        total[slice_id * SLICE_LENGTH : (slice_id + 1) * SLICE_LENGTH] = np.frombuffer(
            values
        )
    return total.reshape(template.shape)
