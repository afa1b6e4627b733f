import pytest

import corpus_pipeline
from tests.comparing import values
from tests.llm.corpora import documents, replace_random_words, prose, words

# Synthetic question, not taken from a real benchmark.
BENCHMARK_ITEM = "Which river flows through the old capital before it finally reaches the northern sea"


def make_low_quality_text(seed: int) -> str:
    return "### ".join(words(120, seed))


GOOD_DOCS = [(n, prose(150, n)) for n in range(60)]
DROPPED_DOCS = [
    *((n, make_low_quality_text(n)) for n in range(60, 90)),
    (100, make_low_quality_text(100)),
    (101, GOOD_DOCS[1][1].replace(" ", "\n", 3)),
    (102, replace_random_words(GOOD_DOCS[2][1], 1, 1)),
    (103, f"{prose(200, 103)} {BENCHMARK_ITEM} {prose(200, 104)}"),
    (None, GOOD_DOCS[3][1]),
    GOOD_DOCS[4],
]


@pytest.fixture
def corpus_of(spark, tmp_path):
    def write_corpus(rows: list[tuple], labels: list[tuple]) -> str:
        tables = {
            "documents": documents(spark, rows),
            "labels": spark.createDataFrame(labels, "doc_id long, quality int"),
            "benchmark": spark.createDataFrame(
                [(1, BENCHMARK_ITEM)], "item_id long, text string"
            ),
        }
        for name, df in tables.items():
            df.write.parquet(f"{tmp_path}/{name}.parquet")
        return str(tmp_path)

    return write_corpus


def test_pipeline_applies_every_stage(spark, corpus_of):
    rows = [*GOOD_DOCS, *DROPPED_DOCS, (200, prose(50_000, 200))]
    result = corpus_pipeline.run(
        spark, corpus_of(rows, [(n, int(n < 60)) for n in range(90)])
    )
    actual = values(result, "doc_id", "n_tokens", "ids")
    assert [doc_id for doc_id, _, _ in actual] == [*range(60), 200]
    assert all(
        len(ids) == n_tokens and (ids[0], ids[-1]) == (1, 2)
        for _, n_tokens, ids in actual
    )


def test_handles_empty_texts_without_labels(spark, corpus_of):
    result = corpus_pipeline.run(
        spark, corpus_of([(2, ""), (1, None), (None, "a")], [])
    )
    assert values(result, "doc_id", "ids") == [(1, [1, 2]), (None, [1, 264, 2])]


def test_handles_empty_input(spark, corpus_of):
    assert corpus_pipeline.run(spark, corpus_of([], [])).isEmpty()
