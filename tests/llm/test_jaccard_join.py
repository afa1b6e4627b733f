from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from shelflife.llm import jaccard_join, queries, shingles
from shelflife.llm.count_tree import Tile
from shelflife.llm.jaccard_join import drop_near_duplicates, find_near_duplicates
from tests.comparing import values
from tests.llm.corpora import documents, replace_random_words, prose


def brute_force_components(texts: list[str]) -> list[tuple]:
    """Return the index, shingle count, connected component and degree of each text."""
    shingle_sets = []
    for text in texts:
        words = text.encode().lower().split()
        shingle_sets.append(
            {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))}
        )
    labels, degrees = list(range(len(shingle_sets))), [0] * len(shingle_sets)
    for (a, set_a), (b, set_b) in combinations(enumerate(shingle_sets), 2):
        overlap = len(set_a & set_b)
        if overlap and 100 * overlap >= 80 * (len(set_a) + len(set_b) - overlap):
            degrees[a], degrees[b] = degrees[a] + 1, degrees[b] + 1
            low, high = sorted([labels[a], labels[b]])
            labels = [low if label == high else label for label in labels]
    return list(zip(range(len(shingle_sets)), map(len, shingle_sets), labels, degrees))


def make_numbered_words(start: int, end: int) -> str:
    return " ".join(f"w{number}" for number in range(start, end))


TEXTS = [
    *(replace_random_words(prose(300, 1), 1 + seed % 7, seed) for seed in range(120)),
    *(f"{prose(170, 2)} {prose(10 + seed % 30, seed)}" for seed in range(200, 260)),
    *(make_numbered_words(start, start + 104) for start in range(1000, 1200, 11)),
    *(prose(50, seed) for seed in range(300, 330)),
    *[prose(80, 3)] * 5,
    make_numbered_words(0, 104),
    make_numbered_words(0, 84),
    make_numbered_words(21, 104),
    "Two\twords ",
    "two WORDS",
    "Écu",
    "écu",
    "spam " * 5,
    "spam " * 50_000,
    " \n",
    " \n",
]


def test_tree_keeps_all_similar_sets_and_prunes_most_others():
    tokens, sizes = shingles.shingle_sets(pa.array(TEXTS[:-2]), 5)
    set_ids = np.arange(len(sizes))
    tile = Tile(tokens, sizes, set_ids, 80)
    candidates = [set(tile.candidates(probe)) for probe in set_ids]
    for probe in set_ids:
        assert {
            target for target in set_ids if tile.verify(probe, target)
        } <= candidates[probe]
    assert sum(map(len, candidates)) < len(sizes) ** 2 / 4


@pytest.mark.parametrize(
    ("is_cramped", "count_links"), [(False, False), (True, False), (True, True)]
)
def test_matches_brute_force(spark, monkeypatch, is_cramped, count_links):
    if is_cramped:
        monkeypatch.setattr(
            jaccard_join, "TILE_TOKENS", 6 * jaccard_join.MIN_NODE_WEIGHT
        )
        monkeypatch.setattr(shingles, "BUCKET_BYTES", 50_000)
        monkeypatch.setattr("shelflife.llm.documents.MAX_BROADCAST_BYTES", -1)
    result = find_near_duplicates(
        documents(spark, enumerate(TEXTS)), count_links=count_links
    )
    assert values(result) == [
        row[: 3 + count_links] for row in brute_force_components(TEXTS)
    ]


EDGE_CASE_ROWS = [
    (None, prose(200, 1)),
    (4, replace_random_words(prose(200, 1), 1, 1)),
    (4, replace_random_words(prose(200, 1), 1, 2)),
    (5, "twice"),
    (5, "twice"),
    (6, None),
    (7, ""),
    (None, "alone"),
]


def test_handles_edge_case_rows(spark):
    actual = values(
        find_near_duplicates(documents(spark, EDGE_CASE_ROWS)), "doc_id", "component_id"
    )
    assert actual == [
        (4, 4),
        (4, 4),
        (5, 5),
        (5, 5),
        (6, 6),
        (7, 7),
        (None, 4),
        (None, None),
    ]


def test_keeps_one_row_per_component(spark):
    docs = documents(spark, EDGE_CASE_ROWS)
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    assert values(deduplicated_df, "doc_id") == [(4,), (5,), (6,), (7,), (None,)]


def test_handles_empty_input(spark):
    assert find_near_duplicates(documents(spark, [])).isEmpty()


def test_sample_corpus_matches_brute_force(spark, sample_folder):
    ids, texts = zip(
        *values(queries.read_table(spark, sample_folder), "doc_id", "text")
    )
    expected = [
        (ids[n], size, ids[label])
        for n, size, label, _ in brute_force_components(texts)
    ]
    assert values(queries.near_duplicates(spark, sample_folder)) == expected
