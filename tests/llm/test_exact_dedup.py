import random
from collections import Counter

import pytest

from shelflife.llm import exact_dedup, queries
from shelflife.llm.exact_dedup import (
    drop_exact_duplicates,
    find_exact_duplicates,
    find_heavy_hitter_candidates,
)
from tests.comparing import assert_matches_sql, values
from tests.llm.corpora import create_corpus_database, documents

LONG_TEXT = "word " * 200_000
ROWS = [
    (7, "a  b"),
    (3, "a\t\nb"),
    (3, "a\t\nb"),
    (None, "a b"),
    (4, " a b"),
    (5, None),
    (6, ""),
    (None, "alone"),
    (8, LONG_TEXT),
    (9, LONG_TEXT + "x"),
]


@pytest.mark.parametrize("counters", [1, 2, 4096])
def test_keeps_one_row_per_distinct_text(spark, counters):
    result = find_exact_duplicates(documents(spark, ROWS), counters)
    assert values(result, "doc_id", "keep_id", "group_size", "kept") == [
        (3, 3, 4, False),
        (3, 3, 4, True),
        (4, 4, 1, True),
        (5, 5, 2, True),
        (6, 5, 2, False),
        (7, 3, 4, False),
        (8, 8, 1, True),
        (9, 9, 1, True),
        (None, 3, 4, False),
        (None, None, 1, True),
    ]


@pytest.mark.parametrize("counters", [1, 4096])
def test_drop_exact_duplicates_preserves_schema(spark, counters):
    docs = documents(spark, ROWS)
    deduplicated_df = drop_exact_duplicates(docs, counters)
    assert deduplicated_df.dtypes == docs.dtypes
    assert values(deduplicated_df, "doc_id") == [(3,), (4,), (5,), (8,), (9,), (None,)]


def test_merged_summaries_retain_all_heavy_hitters(spark, monkeypatch):
    monkeypatch.setattr(exact_dedup, "BLOCK_BITS", 5)
    rng = random.Random(1)
    items = [int(rng.paretovariate(0.6)) for _ in range(3000)] + [-1] * 380
    items_df = spark.createDataFrame([(item,) for item in items], "item long")
    candidates = [
        item
        for (item,) in values(find_heavy_hitter_candidates(items_df, len(items), 8))
    ]
    heavy_hitters = {
        item for item, count in Counter(items).items() if count > len(items) / 9
    }
    assert (
        len(heavy_hitters) == 3
        and heavy_hitters <= set(candidates)
        and len(candidates) <= 8
    )


def test_handles_empty_input(spark):
    assert find_exact_duplicates(documents(spark, [])).isEmpty()
    assert drop_exact_duplicates(documents(spark, [])).isEmpty()


def test_sample_corpus_matches_sql(spark, sample_folder):
    result = queries.exact_duplicates(spark, sample_folder)
    assert_matches_sql(
        result, create_corpus_database(sample_folder), queries.EXACT_DUPLICATES_SQL
    )
