"""Vectorized word splitting and corpus word counts."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelflife.llm.batches import (
    Batches,
    binary_array,
    uint64_windows,
    flatten_bytes,
    sizes_to_offsets,
    concat_ranges,
    mix64,
    split_batches,
)
from shelflife.llm.documents import select_texts

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


@dataclass(frozen=True)
class Words:
    """Word spans for a batch of texts. Text ``i`` has words ``offsets[i]:offsets[i + 1]``."""

    data: np.ndarray
    in_word: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray

    @classmethod
    def marked(
        cls, data: np.ndarray, in_word: np.ndarray, text_offsets: np.ndarray
    ) -> "Words":
        """Build words from contiguous runs in the ``in_word`` mask, split at text boundaries."""
        continues_word = np.zeros(len(data) + 1, bool)
        np.logical_and(in_word[1:], in_word[:-1], out=continues_word[1:-1])
        continues_word[text_offsets] = False
        starts = np.flatnonzero(in_word > continues_word[:-1])
        lengths = np.flatnonzero(in_word > continues_word[1:]) + 1 - starts
        return cls(
            data, in_word, starts, lengths, np.searchsorted(starts, text_offsets)
        )

    @classmethod
    def between_spaces(cls, texts: pa.Array) -> "Words":
        """Split texts on ASCII whitespace and lowercase ASCII letters."""
        data, offsets = flatten_bytes(texts)
        return cls.marked(
            lower_ascii(data), (data != 32) & ~in_range(data, "\t", "\r"), offsets
        )

    def strings(self) -> pa.Array:
        return binary_array(
            self.data[self.in_word], sizes_to_offsets(self.lengths)
        ).view(pa.string())

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed over all of its bytes."""
        chunks = uint64_windows(self.data)
        hashes = mix64(
            chunks[self.starts] & _LOW_BYTE_MASKS[np.minimum(self.lengths, 8)]
        )
        long_indices = np.flatnonzero(self.lengths > 8)
        tail_counts = (self.lengths[long_indices] - 1) >> 3
        tail_offsets = concat_ranges(1, tail_counts) << 3
        remaining_bytes = (
            np.repeat(self.lengths[long_indices], tail_counts) - tail_offsets
        )
        tail_chunks = chunks[
            np.repeat(self.starts[long_indices], tail_counts) + tail_offsets
        ]
        tail_chunks &= _LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
        tail_hashes = mix64(tail_chunks + mix64(tail_offsets.view(np.uint64)))
        hashes[long_indices] += np.add.reduceat(
            tail_hashes, sizes_to_offsets(tail_counts)[:-1]
        )
        return hashes + self.lengths.view(np.uint64)


def in_range(data: np.ndarray, first: str, last: str) -> np.ndarray:
    return data - np.uint8(ord(first)) <= ord(last) - ord(first)


def lower_ascii(data: np.ndarray) -> np.ndarray:
    return data + in_range(data, "A", "Z").view(np.uint8) * np.uint8(32)


def extract_words(batch: pa.RecordBatch) -> tuple[pa.ChunkedArray, np.ndarray]:
    """Return a batch's whitespace-delimited words, flattened, and the word count of each text."""
    strings, counts = [], [np.zeros(0, np.int64)]
    for chunk in split_batches([batch], 1 << 18):
        words = Words.between_spaces(chunk["text"])
        strings.append(words.strings())
        counts.append(np.diff(words.offsets))
    return pa.chunked_array(strings, pa.string()), np.concatenate(counts)


def count_words(docs: DataFrame) -> DataFrame:
    """Return the exact corpus ``count`` of each ``word``, as split by ``Words.between_spaces``."""

    def count_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            word_counts = pc.value_counts(extract_words(batch)[0])
            yield pa.record_batch(word_counts.flatten(), ["word", "count"])

    partial_counts = (
        select_texts(docs)
        .select("text")
        .mapInArrow(count_batches, "word string, count long")
    )
    return partial_counts.groupBy("word").agg(F.sum("count").alias("count"))


def get_most_frequent_words(counts: DataFrame, limit: int) -> pa.Table:
    """Return up to ``limit`` rows of the materialized word ``counts``, most frequent first.

    Only words that account for at least 1 / (16 * limit) of all occurrences are ranked, which
    bounds the number of candidates regardless of the partition count.
    """
    total = counts.agg(F.sum("count")).first()[0] or 0
    frequent = counts.filter(F.col("count") >= total / (16 * limit))
    return frequent.orderBy(F.desc("count"), "word").limit(limit).toArrow()
