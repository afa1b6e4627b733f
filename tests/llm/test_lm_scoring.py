import random
import zlib
from collections import Counter
from math import log10

import numpy as np
import pytest

from shelflife.llm import lm_scoring, queries
from shelflife.llm.lm_scoring import CorpusModel
from shelflife.llm.log_bilinear import CONTEXT_SIZE, NOISE_SAMPLES, LogBilinearModel
from tests.comparing import values
from tests.llm.corpora import documents, prose


def build_reference_scorer(training_texts: list[str | None]):
    """Return a function mapping a text to its token count, known-token count and unigram score."""

    def tokenise(text: str | None) -> list:
        return [*(text or "").encode().lower().split(), None]

    counts = Counter(token for text in training_texts for token in tokenise(text))
    smoothed_total = counts.total() + 0.1 * (len(counts) + 1)

    def score(text: str | None) -> tuple:
        token_counts = [counts[token] for token in tokenise(text)]
        log_prob = sum(log10((count + 0.1) / smoothed_total) for count in token_counts)
        return (
            len(token_counts),
            sum(map(bool, token_counts)),
            pytest.approx(log_prob, rel=1e-9),
        )

    return score


@pytest.fixture
def random_model():
    rng = np.random.default_rng(1)
    model = LogBilinearModel(rng.uniform(1, 50, 23))
    model.weights = rng.normal(0, 0.3, len(model.weights)).astype(np.float32)
    return model


@pytest.mark.parametrize("scale", [1, 8])
def test_probabilities_sum_to_one(random_model, scale):
    random_model.weights *= scale
    contexts = np.tile(np.arange(CONTEXT_SIZE)[:, None], 23)
    total = np.exp(random_model.log_probabilities(contexts, np.arange(23))).sum()
    assert total == pytest.approx(1, abs=1e-5)


def test_nce_gradient_matches_finite_differences(random_model):
    rng = np.random.default_rng(2)
    initial_weights = random_model.weights
    contexts = rng.integers(0, 23, (CONTEXT_SIZE, 40))
    samples = random_model._contrasts(rng.integers(0, 23, 40), rng)
    gradient = random_model._gradient(contexts, samples)

    def objective(weights: np.ndarray) -> float:
        random_model.weights = weights
        vectors = random_model._tables(weights)[2][:, samples].astype(float)
        ratio = np.exp(
            (vectors * random_model._predict(contexts)[1][:, None]).sum(axis=0)
        )
        positive_prob = ratio / (ratio + NOISE_SAMPLES)
        return np.log(positive_prob[:2]).sum() + np.log(1 - positive_prob[2:]).sum()

    for step in rng.normal(0, 1e-3, (5, len(initial_weights))).astype(np.float32):
        central_difference = (
            objective(initial_weights + step) - objective(initial_weights - step)
        ) / 2
        assert central_difference == pytest.approx(gradient @ step, abs=1e-4)


def test_model_learns_word_order(spark):
    rng = random.Random(1)
    sequences = [[f"n{(start + i) % 40}" for i in range(300)] for start in range(1200)]
    model = CorpusModel.fit(documents(spark, enumerate(map(" ".join, sequences))))
    eval_rows = [
        (1, " ".join(sequences[7])),
        (2, " ".join(rng.sample(sequences[7], 300))),
    ]
    (_, base_score, ordered_score), (_, _, shuffled_score) = values(
        model.score(documents(spark, eval_rows)), "doc_id", "base_score", "score"
    )
    assert (
        shuffled_score < base_score < ordered_score and ordered_score > base_score / 2
    )


def test_handles_edge_case_rows_and_out_of_vocabulary_words(spark, monkeypatch):
    monkeypatch.setattr(lm_scoring, "LISTED_WORDS", 30)
    training_rows = [
        (1, prose(150_000, 1)),
        (2, None),
        (2, None),
        (None, f"KA\tÉ {'x' * 500}"),
    ]
    model = CorpusModel.fit(documents(spark, training_rows), vocabulary_size=10)
    rows = [(0, ""), (1, "unseen ka"), *training_rows]
    reference_scorer = build_reference_scorer([text for _, text in training_rows])
    actual = values(model.score(documents(spark, rows)))
    assert [row[:4] for row in actual] == [
        (doc_id, *reference_scorer(text)) for doc_id, text in rows
    ]
    assert all(-np.inf < row[4] < 0 for row in actual) and actual[0][
        4
    ] == pytest.approx(actual[3][4])


def test_score_equals_base_score_with_zero_weights(spark, monkeypatch):
    monkeypatch.setattr(lm_scoring, "LISTED_WORDS", 30)
    model = CorpusModel.fit(
        documents(spark, [(1, prose(500, 1))]), vocabulary_size=10, stages=0
    )
    model.neural.weights[:] = 0
    scored = model.score(documents(spark, [(2, prose(500, 2))])).first()
    assert scored.score == pytest.approx(scored.base_score)


def test_handles_empty_input(spark):
    model = CorpusModel.fit(documents(spark, []))
    assert model.score(documents(spark, [])).isEmpty()
    assert values(model.score(documents(spark, [(1, "a b")]))) == [(1, 3, 0, 0.0, 0.0)]


def test_sample_corpus_matches_reference_scorer(spark, sample_folder):
    docs = values(queries.read_table(spark, sample_folder), "doc_id", "text")
    held_out = {
        doc_id: zlib.crc32(str(doc_id).encode()) % 10 == 0 for doc_id, _ in docs
    }
    reference_scorer = build_reference_scorer(
        [text for doc_id, text in docs if not held_out[doc_id]]
    )
    scores = queries.language_model_scores(spark, sample_folder)
    actual = values(scores, "doc_id", "held_out", "n_tokens", "n_known", "base_score")
    assert actual == [
        (doc_id, held_out[doc_id], *reference_scorer(text)) for doc_id, text in docs
    ]
    assert scores.first().train_tokens == sum(row[2] for row in actual if not row[1])
    assert (
        scores.filter("held_out").selectExpr("sum(score) > sum(base_score)").first()[0]
    )
