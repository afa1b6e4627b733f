"""Score documents with a log-bilinear language model trained on the whole corpus.

A text is tokenized into words (see ``Words.between_spaces``) followed by an EOS token. The base
model is a smoothed unigram model, (c + 0.1) / (N + 0.1 (V + 1)), computed from exact counts. The
neural model predicts the frequent tokens plus one bucket for all rare tokens, whose probability is
split according to the base model. Both are therefore distributions over the same tokens, and their
scores are comparable.
"""

from collections.abc import Iterator
from copy import deepcopy
from dataclasses import dataclass
from math import log, log10

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelflife.llm.batches import (
    PARTIAL_SUM_SCHEMA,
    Batches,
    list_array,
    sizes_to_offsets,
    encode_partial_sum,
    concat_ranges,
    split_batches,
    reduce_partial_sums,
)
from shelflife.llm.documents import select_texts
from shelflife.llm.log_bilinear import (
    CONTEXT_SIZE,
    INITIAL_ACCUMULATOR,
    LogBilinearModel,
)
from shelflife.llm.words import count_words, get_most_frequent_words, extract_words
from shelflife.sources.scratch import checkpoint_to_parquet

SMOOTHING = 0.1
# Size and word length limits for the lexicon sent to tasks. Other words' counts come from a join.
LISTED_WORDS = 1 << 18
MAX_LEXICON_WORD_BYTES = 64
MAX_BATCH_BYTES = 6 << 20
TOKEN_BATCH_SIZE = 1 << 17
EOS_ID = 0


@dataclass(frozen=True)
class _Lexicon:
    """EOS, then the most frequent words. The first ``modelled`` have their own model token."""

    words: pa.Array
    counts: np.ndarray
    modelled: int


class _TokenizedTexts:
    """A batch of texts as lexicon indices. Out-of-lexicon words map to ``len(lexicon.words)``."""

    def __init__(self, batch: pa.RecordBatch, lexicon: _Lexicon):
        self.words, word_counts = extract_words(batch)
        self.word_places = pc.index_in(self.words, value_set=lexicon.words)
        self.offsets = sizes_to_offsets(word_counts + 1)
        self._modelled = lexicon.modelled
        word_ids = self.word_places.fill_null(len(lexicon.words)).to_numpy()
        self.places = np.insert(word_ids, np.cumsum(word_counts), EOS_ID)
        # Left-pad each text with EOS so that no context window overlaps the previous text.
        self._at = concat_ranges(
            self.offsets[:-1] + CONTEXT_SIZE * np.arange(1, len(batch) + 1),
            word_counts + 1,
        )

    def examples(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the model's contexts and target tokens in order, in batches of bounded size."""
        padded = np.full(self._at[-1] + 1, EOS_ID)
        padded[self._at] = np.minimum(self.places, self._modelled)
        for start in range(0, len(self._at), TOKEN_BATCH_SIZE):
            positions = self._at[start : start + TOKEN_BATCH_SIZE]
            yield padded.take(
                positions - np.arange(1, CONTEXT_SIZE + 1)[:, None]
            ), padded.take(positions)

    def per_text(self, values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(values, self.offsets[:-1])


def _build_lexicon(counts: DataFrame, eos_count: int, vocabulary_size: int) -> _Lexicon:
    top_words = get_most_frequent_words(
        counts.filter(F.octet_length("word") <= MAX_LEXICON_WORD_BYTES), LISTED_WORDS
    )
    words = pa.concat_arrays([pa.array([""]), *top_words["word"].chunks])
    lexicon_counts = np.append(eos_count, top_words["count"].to_numpy())
    return _Lexicon(words, lexicon_counts, min(len(words), vocabulary_size - 1))


def _train_stage(
    docs: DataFrame, lexicon: _Lexicon, model: LogBilinearModel
) -> np.ndarray:
    """Train on each partition, average the updates by token count and return the new weights."""

    def train_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        local_model = deepcopy(model)
        accumulator = np.full_like(model.weights, INITIAL_ACCUMULATOR)
        n_tokens = 0
        for batch in split_batches(batches, MAX_BATCH_BYTES):
            for contexts, tokens in _TokenizedTexts(batch, lexicon).examples():
                # Seed from the data so that task retries are deterministic.
                local_model.learn(
                    contexts, tokens, accumulator, np.random.default_rng(tokens.sum())
                )
                n_tokens += len(tokens)
        if n_tokens:
            yield encode_partial_sum(
                np.append(local_model.weights - model.weights, np.float32(1)) * n_tokens
            )

    template = np.zeros(len(model.weights) + 1, np.float32)
    total = reduce_partial_sums(
        docs.select("text").mapInArrow(train_partition, PARTIAL_SUM_SCHEMA), template
    )
    return (model.weights + total[:-1] / max(total[-1], 1)).astype(np.float32)


@dataclass(frozen=True)
class CorpusModel:
    """A corpus's word ``counts``, which stay on the cluster, and its neural language model."""

    counts: DataFrame
    token_count: int
    total_mass: float
    rare_mass: float
    lexicon: _Lexicon
    neural: LogBilinearModel

    @classmethod
    def fit(
        cls, docs: DataFrame, vocabulary_size: int = 1 << 14, stages: int = 3
    ) -> "CorpusModel":
        """Count all tokens and train for one epoch, averaging the weights ``stages`` times.

        A null text is treated as empty and yields one EOS token. Duplicate rows are all counted.
        For empty input, the vocabulary has only the unknown token and every text scores 0.
        """
        texts = select_texts(docs)
        counts = checkpoint_to_parquet(count_words(texts))
        eos_count = texts.count()
        word_count, distinct_count = counts.agg(
            F.zeroifnull(F.sum("count")), F.count("*")
        ).first()
        token_count = word_count + eos_count
        total_mass = token_count + SMOOTHING * (distinct_count + (eos_count > 0) + 1)
        lexicon = _build_lexicon(counts, eos_count, vocabulary_size if eos_count else 1)
        smoothed_counts = lexicon.counts[: lexicon.modelled] + SMOOTHING
        rare_count = token_count - int(lexicon.counts[: lexicon.modelled].sum())
        rare_mass = rare_count + SMOOTHING * (
            distinct_count + (eos_count > 0) + 1 - lexicon.modelled
        )

        neural = LogBilinearModel(np.append(smoothed_counts, rare_mass))
        stage_col = F.pmod(F.xxhash64("doc_id", F.octet_length("text")), stages)
        for stage in range(stages):
            neural.weights = _train_stage(
                texts.filter(stage_col == stage), lexicon, neural
            )
        return cls(counts, token_count, total_mass, rare_mass, lexicon, neural)

    def _score_listed(self, docs: DataFrame) -> DataFrame:
        """Score with a count of 0 for out-of-lexicon (``unlisted``) words, and add a ``row`` id."""
        lexicon, neural = self.lexicon, self.neural
        total_mass = self.total_mass
        rare_mass = self.rare_mass

        def score_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
            counts = np.append(lexicon.counts, 0)
            base_log_probs = np.log10((counts + SMOOTHING) / total_mass)
            rare_log_probs = np.log10((counts + SMOOTHING) / rare_mass)
            rare_log_probs[: lexicon.modelled] = 0
            for batch in split_batches(batches, MAX_BATCH_BYTES):
                tokens = _TokenizedTexts(batch, lexicon)
                neural_log_probs = np.concatenate(
                    [neural.log_probabilities(*chunk) for chunk in tokens.examples()]
                )
                unlisted = tokens.words.filter(
                    tokens.word_places.is_null()
                ).combine_chunks()
                unlisted_counts = tokens.per_text(tokens.places == len(lexicon.words))
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"],
                        "n_tokens": np.diff(tokens.offsets),
                        "n_known": tokens.per_text(counts.take(tokens.places) > 0),
                        "base_score": tokens.per_text(
                            base_log_probs.take(tokens.places)
                        ),
                        "score": tokens.per_text(
                            rare_log_probs.take(tokens.places)
                            + neural_log_probs / log(10)
                        ),
                        "unlisted": list_array(
                            unlisted, sizes_to_offsets(unlisted_counts)
                        ),
                    }
                )

        totals_schema = "n_tokens long, n_known long, base_score double, score double"
        scored = select_texts(docs).mapInArrow(
            score_partition, f"doc_id long, {totals_schema}, unlisted array<string>"
        )
        return checkpoint_to_parquet(
            scored.withColumn("row", F.monotonically_increasing_id())
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``n_tokens``, ``n_known``, ``base_score`` and the neural ``score``.

        Scores are log10 probabilities of each row's whole text, and known tokens are those seen in
        training. Ids may be null or duplicated, and other columns are ignored.
        """
        scored = self._score_listed(docs)
        log_prob_gain = F.sum(F.log10(F.col("count") + SMOOTHING) - log10(SMOOTHING))
        corrections = (
            scored.select("row", F.explode("unlisted").alias("word"))
            .join(self.counts, "word")
            .groupBy("row")
            .agg(F.count("*").alias("found"), log_prob_gain.alias("gain"))
        )
        return scored.join(corrections, "row", "left").selectExpr(
            "doc_id",
            "n_tokens",
            "n_known + zeroifnull(found) AS n_known",
            "base_score + zeroifnull(gain) AS base_score",
            "score + zeroifnull(gain) AS score",
        )
