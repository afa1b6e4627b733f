"""Tests for benchmark decontamination. All benchmark items are synthetic."""

import random
import re

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from corpus_pipeline import remove_benchmark_leaks
from shelflife.llm import queries
from shelflife.llm.batches import scatter_add_rows
from shelflife.llm.decontamination import (
    DecontaminationConfig,
    common_subsequence_lengths,
    drop_contaminated,
    find_contamination,
)
from shelflife.llm.latent_space import HALF_PASSAGE_BATCH_SIZE, LatentSpace
from shelflife.llm.passages import HALF_PASSAGE_WORDS, Passages
from tests.comparing import index_by_key, values
from tests.llm.corpora import documents, replace_random_words, prose

CLEAN_DOCS = [(seed, prose(200, seed)) for seed in range(100, 200)]
QUESTION = (
    "Which river flows through the old capital before it finally reaches "
    "the northern sea near two small fishing villages today"
)


@given(st.text("abc", max_size=32), st.text("abcd", max_size=64))
def test_bit_parallel_lcs_matches_dynamic_programming(probe, region):
    lengths = [0] * (len(region) + 1)
    for word in probe:
        previous = lengths[:]
        for i, other in enumerate(region):
            lengths[i + 1] = max(
                previous[i] + (word == other), previous[i + 1], lengths[i]
            )
    match_masks = [
        sum(1 << i for i, other in enumerate(region) if other == word) for word in probe
    ]
    assert common_subsequence_lengths(np.array([match_masks], np.uint64)) == lengths[-1]


def test_randomised_svd_finds_leading_subspace(spark):
    rng = np.random.default_rng(1)
    terms = np.array(
        [1 + row % 5 * 12 + rng.choice(12, 8, replace=False) for row in range(600)]
    )
    idf = rng.uniform(1, 2, 61).astype(np.float32)
    terms_df = spark.createDataFrame(
        [(row, 1.0) for row in terms.tolist()], "terms array<int>, mass double"
    )
    space = LatentSpace.fit(terms_df, idf, np.arange(1, 61), rank=5)
    matrix = np.zeros((600, 61))
    np.put_along_axis(matrix, terms, space.unit_weights(terms), axis=1)
    assert np.linalg.svdvals(np.linalg.svd(matrix).Vh[:5] @ space.basis).min() > 0.999


def test_contamination_depends_on_overlap_word_order_and_answer(spark):
    paraphrase = (
        "Which stream flows past the old town before he finally meets "
        "a northern bay near six small huts"
    )
    cases = {
        1: QUESTION.upper().replace(" ", " — "),
        2: replace_random_words(QUESTION, 5, 1),
        3: f"{paraphrase}? It is the Blue Ombra.",
        4: paraphrase,
        5: " ".join(reversed(QUESTION.split())),
        6: "It is the Blue Ombra.",
        7: "Name seven rare alpine beetles.",
        8: "Name any seven of the rare birds that eat alpine beetles.",
        9: f"{'spam ' * 333}{QUESTION}{' spam' * 333}",
    }
    items = [
        (1, QUESTION, "Blue Ombra"),
        (2, "Name seven rare alpine beetles", None),
        (3, "the", None),
    ]
    benchmark = spark.createDataFrame(items, "item_id long, text string, answer string")
    case_rows = [
        (n, f"{prose(70 + n, n)} {text} {prose(50, n + 20)}")
        for n, text in cases.items()
    ]
    result = find_contamination(documents(spark, CLEAN_DOCS + case_rows), benchmark)
    assert index_by_key(
        result.filter("contaminated"), "doc_id", "item_id", "overlap", "answered"
    ) == {
        1: (1, 1.0, False),
        2: (1, 0.75, False),
        3: (1, 0.45, True),
        7: (2, 1.0, True),
        9: (1, 1.0, False),
    }


def test_finds_items_across_multiple_blocks_and_passes(spark):
    items = [(n, prose(20, 1000 + n)) for n in range(30)]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    config = DecontaminationConfig(block_probes=10, blocks_per_pass=2)
    result = find_contamination(
        documents(spark, CLEAN_DOCS + items), benchmark, config
    ).filter("contaminated")
    assert index_by_key(result, "doc_id", "item_id") == {n: n for n in range(30)}


def test_handles_edge_case_rows(spark):
    items = [(None, QUESTION), (None, QUESTION), (2, None), (3, "")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    long_text = f"{prose(150_000, 1)} {QUESTION}"
    rows = [
        (1, None),
        (2, ""),
        (3, QUESTION),
        (3, QUESTION),
        (3, "clean"),
        (None, long_text),
        (None, "ka"),
    ]
    docs = documents(spark, rows)
    expected = [(1, 0), (2, 0), (3, 0), (3, 1), (3, 1), (None, 0), (None, 1)]
    assert values(find_contamination(docs, benchmark), "doc_id", "n_items") == expected
    clean_df = drop_contaminated(docs, benchmark)
    assert clean_df.dtypes == docs.dtypes
    assert values(clean_df, "doc_id", "text") == [
        (1, None),
        (2, ""),
        (3, "clean"),
        (None, "ka"),
    ]
    assert drop_contaminated(docs, benchmark.limit(0)).count() == len(rows)
    assert find_contamination(documents(spark, []), benchmark).isEmpty()


def test_sample_corpus_contamination_matches_substring_search(spark, sample_folder):
    def normalise(text: str) -> str:
        return " ".join(re.findall(r"\w+", text.lower()))

    benchmark = queries.read_table(spark, sample_folder, "benchmark")
    items = [normalise(text) for (text,) in values(benchmark, "text")]
    docs = [
        (n, normalise(t))
        for n, t in values(queries.read_table(spark, sample_folder), "doc_id", "text")
    ]
    expected = [(doc_id, any(item in text for item in items)) for doc_id, text in docs]
    assert (
        values(
            queries.benchmark_contamination(spark, sample_folder),
            "doc_id",
            "contaminated",
        )
        == expected
    )


def test_recall_against_exhaustive_search(spark):
    rng = random.Random(1)
    items = [(n, prose(rng.randint(15, 60), 1000 + n)) for n in range(230)]
    paraphrases = [
        replace_random_words(text, len(text.split()) * 3 // 10, n) for n, text in items
    ]
    contaminated_rows = [
        (n, f"{prose(20 + n % 16, n)} {text} {prose(20, 500 + n)}")
        for n, text in enumerate(paraphrases)
    ]
    docs = documents(spark, contaminated_rows)
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    retrieved, exhaustive = (
        set(
            values(
                find_contamination(docs, benchmark, config).filter("contaminated"),
                "doc_id",
            )
        )
        for config in (
            DecontaminationConfig(),
            DecontaminationConfig(min_cosine=-np.inf),
        )
    )
    assert len(exhaustive) == len(items) and len(retrieved & exhaustive) >= 0.97 * len(
        exhaustive
    )


def test_latent_space_is_fitted_on_all_passages(spark, monkeypatch):
    rng = random.Random(1)
    vocabulary = QUESTION.split()
    lengths = [
        0,
        3,
        17,
        *range(40, 400, 9),
        HALF_PASSAGE_WORDS * HALF_PASSAGE_BATCH_SIZE + 99,
    ]
    texts = [
        " ".join(rng.choices(rng.sample(vocabulary, 6), k=length)) for length in lengths
    ]
    fit_calls, original_fit = [], LatentSpace.fit

    def spy_fit(probes, *args):
        fit_calls.append((probes.first().terms, original_fit(probes, *args)))
        return fit_calls[-1][1]

    monkeypatch.setattr(LatentSpace, "fit", spy_fit)
    benchmark = spark.createDataFrame([(1, QUESTION)], "item_id long, text string")
    config = DecontaminationConfig(rank=8, background_passages=5)
    find_contamination(documents(spark, enumerate(texts)), benchmark, config)
    [(probe, space)] = fit_calls

    def to_unit_vectors(terms: np.ndarray) -> np.ndarray:
        vectors = np.zeros((len(terms), len(space.basis)))
        np.add.at(
            vectors,
            (np.arange(len(terms))[:, None], space.rows[terms]),
            space.idf[terms],
        )
        return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)

    passages = Passages(pa.array(texts))
    corpus = to_unit_vectors(
        np.hstack([passages.terms[:-1], passages.terms[1:]])[passages.exists]
    )
    matrix = np.vstack(
        [to_unit_vectors(np.array([probe])), corpus / np.sqrt(len(corpus))]
    )
    nonzero_columns = matrix.any(axis=0)
    exact_basis = np.linalg.svd(matrix[:, nonzero_columns], full_matrices=False).Vh[
        : config.rank
    ]
    assert np.abs(np.diag(exact_basis @ space.basis[nonzero_columns])).min() > 0.9999


@given(st.lists(st.tuples(*[st.integers(0, 4)] * 3), min_size=1, max_size=60))
def test_scatter_add_accumulates_repeated_indices(indices):
    indices, vectors = np.array(indices), np.arange(2.0 * len(indices)).reshape(-1, 2)
    actual, expected = np.zeros((2, 5, 2))
    scatter_add_rows(actual, indices, vectors)
    np.add.at(expected, indices, vectors[:, None])
    assert not actual[0].any() and np.array_equal(actual[1:], expected[1:])


def test_pipeline_fits_latent_space_on_all_passages(spark, tmp_path, monkeypatch):
    passage_counts, original_fit = [], LatentSpace.fit

    def spy_fit(probes, idf, vocabulary, rank, corpus):
        for (scales,) in corpus.select("scales").collect():
            passage_counts.append(np.count_nonzero(np.frombuffer(scales, np.float32)))
        return original_fit(probes, idf, vocabulary, rank, corpus)

    monkeypatch.setattr(LatentSpace, "fit", spy_fit)
    benchmark = spark.createDataFrame([(1, QUESTION)], "item_id long, text string")
    benchmark.write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = documents(
        spark, [(1, QUESTION), (2, prose(10 * HALF_PASSAGE_WORDS, 2)), (3, None)]
    )
    assert values(remove_benchmark_leaks(spark, docs, str(tmp_path)), "doc_id") == [
        (2,),
        (3,),
    ]
    assert sorted(passage_counts) == [0, 1, 9]
