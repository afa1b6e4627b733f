"""Split texts into overlapping passages of hashed terms, and compute corpus IDF weights."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from shelflife.llm.batches import (
    PARTIAL_SUM_SCHEMA,
    Batches,
    binary_array,
    flatten_bytes,
    sizes_to_offsets,
    encode_partial_sum,
    concat_ranges,
    split_batches,
    reduce_partial_sums,
)
from shelflife.llm.documents import select_texts
from shelflife.llm.words import Words, in_range

# A passage consists of two adjacent halves of this many words each.
HALF_PASSAGE_WORDS = 16
TERM_HASH_BITS = 18
MAX_BATCH_BYTES = 1 << 18
PAD_TERM = 0


def tokenize_words(texts: pa.Array) -> Words:
    """Split into lowercase alphanumeric runs. Each Chinese or Japanese character is one word."""
    data, offsets = flatten_bytes(pc.utf8_lower(texts))
    in_word = in_range(data, "a", "z") | in_range(data, "0", "9") | (data >= 0x80)
    # Detect Latin-1 symbols, general punctuation and symbols, and CJK by their UTF-8 lead bytes.
    lead_offsets = np.flatnonzero((data == 0xC2) | in_range(data, "\xe2", "\xe9"))
    in_word[
        concat_ranges(
            lead_offsets,
            np.select(
                [data[lead_offsets] == 0xC2, data[lead_offsets] == 0xE2], [2, 3], 1
            ),
        )
    ] = False
    return Words.marked(data, in_word, offsets)


def hashes_to_term_ids(word_hashes: np.ndarray) -> np.ndarray:
    return (word_hashes >> 64 - TERM_HASH_BITS).astype(np.int32)


def distinct_terms(word_hashes: np.ndarray) -> np.ndarray:
    """Return the term ids of each row of words, with duplicates replaced by ``PAD_TERM``."""
    terms = np.sort(hashes_to_term_ids(word_hashes), axis=1)
    terms[:, 1:] *= terms[:, 1:] != terms[:, :-1]
    return terms


class Passages:
    """The passages in a batch. Passage ``i`` spans halves ``i`` and ``i + 1``, if ``exists[i]``.

    Terms are deduplicated within each half so that a repeated word cannot dominate. Each text is
    padded with an empty half on both sides.
    """

    def __init__(self, texts: pa.Array):
        words = tokenize_words(texts)
        word_counts = np.diff(words.offsets)
        half_counts = np.maximum(-(-word_counts // HALF_PASSAGE_WORDS), 2)
        self.first_halves = sizes_to_offsets(half_counts + 1) + 1
        self.words = np.zeros(self.first_halves[-1] * HALF_PASSAGE_WORDS, np.uint64)
        self.words[
            concat_ranges(self.first_halves[:-1] * HALF_PASSAGE_WORDS, word_counts)
        ] = words.hashes()
        self.terms = distinct_terms(self.words.reshape(-1, HALF_PASSAGE_WORDS))
        self.exists = np.zeros(len(self.terms) - 1, bool)
        self.exists[
            concat_ranges(self.first_halves[:-1], (half_counts - 1) * (word_counts > 0))
        ] = True

    def text_of(self, passage_indices: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.first_halves, passage_indices, "right") - 1

    def norms(self, idf: np.ndarray) -> np.ndarray:
        """Return the L2 norm of each passage's TF-IDF vector."""
        terms = np.sort(np.hstack([self.terms[:-1], self.terms[1:]]), axis=1)
        weights = idf.take(terms)
        duplicate_weights = weights[:, 1:] * (terms[:, 1:] == terms[:, :-1])
        return np.sqrt(
            np.vecdot(weights, weights)
            + 2 * np.vecdot(duplicate_weights, duplicate_weights)
        )


def compute_idf(docs: DataFrame) -> np.ndarray:
    """Compute each term's smoothed IDF, treating every half-passage as a document."""
    template = np.zeros(1 << TERM_HASH_BITS, np.int64)

    def count_terms(batches: Batches) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << TERM_HASH_BITS, np.int64)
        n_halves = 0
        for batch in split_batches(batches, MAX_BATCH_BYTES):
            terms = Passages(batch["text"]).terms
            np.add.at(counts, terms.ravel(), 1)
            n_halves += len(terms)
        if n_halves:
            counts[PAD_TERM] = n_halves
            yield encode_partial_sum(counts)

    counts = reduce_partial_sums(
        select_texts(docs).select("text").mapInArrow(count_terms, PARTIAL_SUM_SCHEMA),
        template,
    )
    return np.log((counts[PAD_TERM] + 1) / (counts + 1)).astype(np.float32)


def pack_passages(docs: DataFrame, idf: np.ndarray) -> DataFrame:
    """Return each document's number of ``passages`` and their binary encoding for fast reads.

    For each half, ``halves`` holds ``HALF_PASSAGE_WORDS`` int32 terms and ``scales`` one float32:
    the inverse squared TF-IDF norm of the passage that starts there, or 0 if there is none.
    """

    def pack_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, MAX_BATCH_BYTES):
            passages = Passages(batch["text"])
            norms = passages.norms(idf)
            scales = np.zeros(len(passages.terms), np.float32)
            np.divide(
                1, norms * norms, out=scales[:-1], where=passages.exists & (norms > 0)
            )
            yield pa.record_batch(
                {
                    "passages": np.diff(
                        sizes_to_offsets(scales > 0)[passages.first_halves]
                    ),
                    "halves": binary_array(
                        passages.terms.ravel(),
                        passages.first_halves * HALF_PASSAGE_WORDS,
                    ),
                    "scales": binary_array(scales, passages.first_halves),
                }
            )

    schema = "passages long, halves binary, scales binary"
    return select_texts(docs).select("text").mapInArrow(pack_partition, schema)
