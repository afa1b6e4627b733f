"""Detect verbatim or paraphrased benchmark items in documents using latent semantic retrieval.

Items are split into *probes*, chunks no longer than one passage. Every passage of every document is
projected into a latent space and compared with the probes by cosine similarity. A candidate is
confirmed as a leak if its surrounding words share a long common subsequence with the probe, or
share a shorter one and also contain the item's answer. Document text is never shuffled.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelflife.llm.batches import Batches, list_array, split_batches
from shelflife.llm.documents import (
    DOC_KEY,
    key_columns,
    text_or_empty,
    select_texts,
    exclude_by_key,
)
from shelflife.llm.latent_space import LatentSpace
from shelflife.llm.passages import (
    HALF_PASSAGE_WORDS,
    MAX_BATCH_BYTES,
    Passages,
    distinct_terms,
    compute_idf,
    pack_passages,
    tokenize_words,
    hashes_to_term_ids,
)
from shelflife.operators.layout import union_all
from shelflife.sources.schemas import create_empty_df
from shelflife.sources.scratch import checkpoint_to_parquet

PROBE_WORDS = 2 * HALF_PASSAGE_WORDS
# An item without an answer is treated as a completion task, with its last N words as the answer.
CLOSING_WORDS = 5
# Maximum distance, in words, from the end of a passage to the start of the answer.
ANSWER_WINDOW = 128
FREQUENT_TERMS = 2048
PASSAGE_BATCH_SIZE = 512
PAIR_BATCH_SIZE = 4096

_MATCHES_SCHEMA = "id_order long, text_hash long, item_id long, overlap double, cosine double, answered boolean"


@dataclass(frozen=True)
class DecontaminationConfig:
    """Configuration for the contamination search.

    - ``rank``: number of dimensions in each latent space.
    - ``block_probes``: number of probes per block; each block has its own latent space.
    - ``blocks_per_pass``: number of blocks searched per corpus scan. Total cost is proportional to
      the corpus size times the number of blocks.
    - ``background_passages``: passage count at which the corpus reaches the same total weight as
      the probes when fitting a space. This is not a cap: every passage is weighted, fitted and
      searched.
    - ``min_cosine``: minimum cosine similarity of a candidate, relative to that of a verbatim copy.
    - ``min_overlap``: minimum fraction of a probe's words that must match in order.
    - ``min_overlap_answered``: replaces ``min_overlap`` when the answer is also present. In both
      cases the matched words must account for this fraction of the probe's IDF weight, so stop
      words alone cannot trigger a match.
    - ``min_words``: minimum number of matched words, unless the whole item appears contiguously.
      Items shorter than ``CLOSING_WORDS`` words are too ambiguous and are never reported.
    """

    rank: int = 160
    block_probes: int = 400
    blocks_per_pass: int = 12
    background_passages: int = 10_000
    min_cosine: float = 0.35
    min_overlap: float = 0.6
    min_overlap_answered: float = 0.4
    min_words: int = 8


def _hash_words_per_text(texts: pa.Array) -> list[np.ndarray]:
    words = tokenize_words(texts)
    return np.split(words.hashes(), words.offsets[1:-1])


def _matrix_to_list_array(matrix: np.ndarray) -> pa.Array:
    return list_array(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


def _split_items_into_probes(batches: Batches) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, MAX_BATCH_BYTES):
        items = zip(
            _hash_words_per_text(batch["text"]), _hash_words_per_text(batch["answer"])
        )
        probes = [
            (
                row,
                np.pad(chunk, (0, PROBE_WORDS - len(chunk))),
                answer if len(answer) else suffix,
            )
            for row, (words, answer) in enumerate(items)
            if len(suffix := words[-CLOSING_WORDS:]) == CLOSING_WORDS
            for chunk in np.array_split(words, -(-len(words) // PROBE_WORDS))
        ]
        if probes:
            rows, words, answers = zip(*probes)
            yield pa.record_batch(
                {
                    "item_id": batch["item_id"].take(list(rows)),
                    "words": _matrix_to_list_array(np.stack(words).view(np.int64)),
                    "terms": _matrix_to_list_array(distinct_terms(np.stack(words))),
                    "answer": [answer.tobytes() for answer in answers],
                }
            )


def _build_probes(benchmark: DataFrame) -> DataFrame:
    answer = (
        F.col("answer").cast("string") if "answer" in benchmark.columns else F.lit(None)
    )
    items = benchmark.select(
        F.col("item_id").cast("long"),
        text_or_empty().alias("text"),
        F.coalesce(answer, F.lit("")).alias("answer"),
    )
    schema = "item_id long, words array<long>, terms array<int>, answer binary"
    return checkpoint_to_parquet(
        items.mapInArrow(_split_items_into_probes, schema).distinct()
    )


def _build_background_corpus(
    docs: DataFrame, idf: np.ndarray, full_weight_count: int
) -> DataFrame:
    """Pack all passages and give each the same weight in ``mass``.

    The weights sum to 1 once the corpus has at least ``full_weight_count`` passages.
    """
    packed = checkpoint_to_parquet(pack_passages(docs, idf))
    passage_count = packed.agg(F.sum("passages")).first()[0] or 0
    return packed.select(
        "halves",
        "scales",
        F.lit(1 / max(passage_count, full_weight_count, 1)).alias("mass"),
    )


def common_subsequence_lengths(match_masks: np.ndarray) -> np.ndarray:
    """Compute each pair's longest common subsequence (LCS) length with a bit-parallel algorithm.

    Bit ``j`` of ``match_masks[pair, i]`` is set if words ``i`` and ``j`` are equal.
    """
    unmatched = np.full(len(match_masks), ~np.uint64(0))
    for mask in match_masks.T:
        matched = unmatched & mask
        unmatched = (unmatched + matched) | (unmatched - matched)
    return np.bitwise_count(~unmatched)


class _ProbeBlockSearcher:
    """Searches documents for one block of probes."""

    def __init__(
        self, probes: pa.RecordBatch, space: LatentSpace, config: DecontaminationConfig
    ):
        self._settings = config
        self._rows = space.rows
        self._vectors = space.term_vectors()
        self._item_ids = probes["item_id"]
        self._answers = probes["answer"].to_pylist()
        self._words = (
            probes["words"]
            .flatten()
            .to_numpy()
            .view(np.uint64)
            .reshape(-1, PROBE_WORDS)
        )
        self._lengths = np.count_nonzero(self._words, axis=1)
        self._weights = space.idf[hashes_to_term_ids(self._words)]

        embeddings = space.embed(distinct_terms(self._words))
        embedding_norms = np.maximum(np.linalg.norm(embeddings, axis=1), 1e-9)
        # Even a verbatim copy scores below 1: it covers only part of a passage, and the projection
        # preserves only part of the probe's norm.
        self._verbatim_cosines = embedding_norms * np.sqrt(self._lengths / PROBE_WORDS)
        self._directions = (
            embeddings.T / (embedding_norms * self._verbatim_cosines)
        ).astype(np.float32)

    def _candidates(
        self, passages: Passages, norms: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield passage indices, probe indices and cosines for pairs above the threshold."""
        term_rows = self._rows.take(passages.terms.T)
        thresholds = np.where(
            passages.exists, self._settings.min_cosine * norms, np.inf
        )
        for start in range(0, len(thresholds), PASSAGE_BATCH_SIZE):
            end = start + PASSAGE_BATCH_SIZE
            half_vectors = self._vectors.take(term_rows[0, start : end + 1], axis=0)
            for rows in term_rows[1:, start : end + 1]:
                half_vectors += self._vectors.take(rows, axis=0)
            scores = (half_vectors[:-1] + half_vectors[1:]) @ self._directions
            passage_idx, probe_idx = np.divmod(
                np.flatnonzero(scores > thresholds[start:end, None]), len(self._words)
            )
            cosines = (
                scores[passage_idx, probe_idx]
                * self._verbatim_cosines[probe_idx]
                / norms[start + passage_idx]
            )
            yield start + passage_idx, probe_idx, cosines

    def _words_in_order(
        self, passages: Passages, passage_idx: np.ndarray, probe_idx: np.ndarray
    ) -> np.ndarray:
        """Return the LCS length between each probe and the context window around its passage.

        The result is 0 where the matched words have too little IDF weight.
        """
        context = passages.words[
            passage_idx[:, None] * HALF_PASSAGE_WORDS
            + np.arange(-HALF_PASSAGE_WORDS, 3 * HALF_PASSAGE_WORDS)
        ]
        probe_words = self._words[probe_idx]
        match_bits = np.packbits(
            probe_words[:, :, None] == context[:, None, :], bitorder="little"
        )
        match_masks = match_bits.view("<u8").reshape(probe_words.shape) * (
            probe_words != 0
        )
        weights = self._weights[probe_idx]
        min_weight = self._settings.min_overlap_answered * weights.sum(axis=1)
        has_min_weight = (weights * (match_masks != 0)).sum(axis=1) >= min_weight
        return common_subsequence_lengths(match_masks) * has_min_weight

    def _confirm(
        self, passages: Passages, passage_idx: int, probe_idx: int, lcs_length: int
    ) -> tuple[bool, bool]:
        """Verify a candidate pair and return ``(is_leak, has_answer)``."""
        answer = self._answers[probe_idx]
        probe_length = self._lengths[probe_idx]
        text_end = (
            passages.first_halves[passages.text_of(passage_idx) + 1]
            * HALF_PASSAGE_WORDS
        )
        window_end = (
            (passage_idx + 2) * HALF_PASSAGE_WORDS + ANSWER_WINDOW + len(answer) // 8
        )
        window = passages.words[
            (passage_idx - 1) * HALF_PASSAGE_WORDS : min(window_end, text_end)
        ].tobytes()
        has_answer = answer in window
        if lcs_length < self._settings.min_words:
            return self._words[probe_idx, :probe_length].tobytes() in window, has_answer
        return (
            has_answer or lcs_length / probe_length >= self._settings.min_overlap,
            has_answer,
        )

    def leaks(
        self, batch: pa.RecordBatch, passages: Passages, norms: np.ndarray
    ) -> Batches:
        """Yield ``_MATCHES_SCHEMA`` rows for a document batch, given its passages and their norms."""
        candidates = [
            np.concatenate(chunks) for chunks in zip(*self._candidates(passages, norms))
        ]
        for start in range(0, len(candidates[0]), PAIR_BATCH_SIZE):
            passage_idx, probe_idx, cosines = (
                values[start : start + PAIR_BATCH_SIZE] for values in candidates
            )
            lcs_lengths = self._words_in_order(passages, passage_idx, probe_idx)
            overlaps = lcs_lengths / self._lengths[probe_idx]
            is_leak, has_answer = np.zeros((2, len(passage_idx)), bool)
            for i in np.flatnonzero(overlaps >= self._settings.min_overlap_answered):
                is_leak[i], has_answer[i] = self._confirm(
                    passages, passage_idx[i], probe_idx[i], lcs_lengths[i]
                )
            if is_leak.any():
                key_cols = {
                    name: batch[name].take(passages.text_of(passage_idx))
                    for name in DOC_KEY
                }
                metric_cols = {
                    "overlap": overlaps,
                    "cosine": cosines,
                    "answered": has_answer,
                }
                item_cols = {"item_id": self._item_ids.take(probe_idx)}
                yield pa.record_batch(key_cols | item_cols | metric_cols).filter(
                    is_leak
                )


def _build_block_searchers(
    probes: DataFrame,
    background: DataFrame,
    idf: np.ndarray,
    config: DecontaminationConfig,
) -> Iterator[_ProbeBlockSearcher]:
    """Hash-partition the probes into blocks and yield a searcher with its own space for each."""
    frequent_terms = np.argsort(idf, kind="stable")[:FREQUENT_TERMS]
    block_count = -(-probes.count() // config.block_probes)
    for block_id in range(block_count):
        block = probes.filter(
            F.pmod(F.xxhash64("item_id", "words"), block_count) == block_id
        )
        for probe_batch in block.toArrow().combine_chunks().to_batches():
            # Scale a full-size background corpus to the same total weight as the block's probes.
            corpus = background.withColumn("mass", F.col("mass") * len(probe_batch))
            probe_terms = block.select("terms", F.lit(1.0).alias("mass"))
            vocabulary = np.union1d(
                probe_batch["terms"].flatten().to_numpy(), frequent_terms
            )
            space = LatentSpace.fit(probe_terms, idf, vocabulary, config.rank, corpus)
            yield _ProbeBlockSearcher(probe_batch, space, config)


def _search_batches(
    batches: Batches, searches: list[_ProbeBlockSearcher], idf: np.ndarray
) -> Batches:
    for batch in split_batches(batches, MAX_BATCH_BYTES):
        passages = Passages(batch["text"])
        norms = np.maximum(passages.norms(idf), 1e-9)
        for searcher in searches:
            yield from searcher.leaks(batch, passages, norms)


def _find_matches(
    docs: DataFrame, benchmark: DataFrame, config: DecontaminationConfig
) -> DataFrame:
    """Return one ``_MATCHES_SCHEMA`` row per confirmed (passage, probe) pair."""
    if (probes := _build_probes(benchmark)).isEmpty():
        return create_empty_df(docs.sparkSession, _MATCHES_SCHEMA)
    idf = compute_idf(docs)
    background = _build_background_corpus(docs, idf, config.background_passages)
    searcher_iter = _build_block_searchers(probes, background, idf, config)
    keyed_docs = select_texts(docs).select(*key_columns(), "text")
    match_dfs = []
    while searchers := list(islice(searcher_iter, config.blocks_per_pass)):
        search_fn = partial(_search_batches, searches=searchers, idf=idf)
        match_dfs.append(
            checkpoint_to_parquet(keyed_docs.mapInArrow(search_fn, _MATCHES_SCHEMA))
        )
    return union_all(match_dfs)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    config: DecontaminationConfig = DecontaminationConfig(),
) -> DataFrame:
    """Return ``doc_id``, ``contaminated``, ``n_items`` and the best match for each input row.

    ``benchmark`` has ``item_id``, ``text`` and optionally ``answer``. The best match is reported as
    ``item_id`` (the smallest on a tie), ``overlap``, ``cosine`` and ``answered``. Matching ignores
    case and punctuation. Null and empty texts never match, ids may be null or duplicated, and other
    columns are ignored. If the benchmark is empty, no document is flagged.
    """
    sort_key = F.struct(
        -F.col("overlap"), "item_id", -F.col("cosine"), ~F.col("answered")
    )
    doc_matches = (
        _find_matches(docs, benchmark, config)
        .groupBy(DOC_KEY)
        .agg(
            F.count_distinct(F.struct("item_id")).alias("n_items"),
            F.min_by(
                F.struct("item_id", "overlap", "cosine", "answered"), sort_key
            ).alias("closest"),
        )
    )
    joined = (
        select_texts(docs)
        .select("doc_id", *key_columns())
        .join(doc_matches, DOC_KEY, "left")
    )
    return joined.selectExpr(
        "doc_id",
        "n_items IS NOT NULL AS contaminated",
        "zeroifnull(n_items) AS n_items",
        "closest.*",
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    config: DecontaminationConfig = DecontaminationConfig(),
) -> DataFrame:
    """Drop contaminated rows, preserving all columns."""
    return exclude_by_key(
        docs, _find_matches(docs, benchmark, config).select(DOC_KEY).distinct()
    )
