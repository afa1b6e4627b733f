import hashlib
import os
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelflife.llm import queries, substring_dedup
from shelflife.llm.run_length_index import RunLengthIndex, suffix_array
from shelflife.llm.substring_dedup import remove_repeated_strings
from tests.comparing import values
from tests.llm.corpora import documents, replace_random_words, prose


def brute_force_dedup(texts: list[str], width: int = 100) -> list[tuple[list, bytes]]:
    """Return the removed spans and the remaining bytes of each text."""
    seen, results = set(), []
    for text in texts:
        data = text.encode()
        removal_mask = bytearray(len(data))
        for i in range(len(data) - width + 1):
            if data[i : i + width] in seen:
                removal_mask[i : i + width] = b"\1" * width
            seen.add(data[i : i + width])
        spans = [
            {"start": m.start(), "end": m.end()}
            for m in re.finditer(b"\1+", removal_mask)
        ]
        results.append(
            (
                spans,
                bytes(
                    byte
                    for byte, is_removed in zip(data, removal_mask)
                    if not is_removed
                ),
            )
        )
    return results


@settings(deadline=None)
@given(
    st.lists(
        st.sampled_from([b"\0", b"a", b"\xff", b"abab" * 5, b"\0" * 9]), min_size=1
    )
)
def test_index_matches_naive_suffix_sort(parts):
    data = b"".join(parts)
    text = np.frombuffer(data, np.uint8)
    suffix_order = sorted(range(len(data) + 1), key=lambda i: data[i:])
    assert suffix_array(text).tolist() == suffix_order
    sources, lengths = RunLengthIndex(text).matching_statistics(30)
    for previous, current in zip(suffix_order, suffix_order[1:]):
        lcp_length = len(os.path.commonprefix([data[previous:], data[current:]]))
        assert (sources[current], lengths[current]) == (previous, min(lcp_length, 30))


def test_repeated_text_adds_few_runs():
    text = np.frombuffer(prose(300, 1).encode(), np.uint8)
    assert (
        len(RunLengthIndex(np.tile(text, 50)).run_rows)
        <= len(RunLengthIndex(text).run_rows) + 8
    )


@pytest.mark.parametrize("is_cramped", [False, True])
def test_matches_brute_force(spark, monkeypatch, is_cramped):
    if is_cramped:
        limits = {
            "MAX_HOME_BYTES": 1500,
            "SHARD_BYTES": 900,
            "MAX_OCCURRENCES": 3,
            "HASHED_AT_ONCE": 77,
        }
        for name, limit in limits.items():
            monkeypatch.setattr(substring_dedup, name, limit)
        monkeypatch.setattr("shelflife.llm.documents.MAX_BROADCAST_BYTES", -1)
    base_text = prose(900, 1)
    shared_line = prose(25, 2)
    digits = "".join(map(str, range(100, 200)))
    texts = [
        *(replace_random_words(base_text, 12, seed) for seed in range(6)),
        *(
            f"{prose(30, seed)} {shared_line} {prose(30, -seed - 99)}"
            for seed in range(10, 110)
        ),
        *[base_text] * 40,
        f"a{digits[:99]}b",
        f"c{digits[:99]}d",
        f"e{digits[100:200]}f",
        f"{digits[200:]}g{digits[100:200]}{digits[200:]}",
        digits[100:150],
        digits[150:200],
        "é" * 50,
        "é" * 51,
        f"{prose(40, 4)}{'ox ' * 35}{prose(40, 5)}",
        "spam " * 5000,
        prose(60, 3) * 7,
    ]
    result = remove_repeated_strings(documents(spark, enumerate(texts)))
    assert [row[2:] for row in values(result)] == brute_force_dedup(texts)


def test_handles_edge_case_rows(spark):
    text, long_text = prose(40, 1), prose(60_000, 2)
    rows = [
        (None, text),
        (5, text),
        (5, text),
        (6, None),
        (7, ""),
        (8, long_text),
        (9, f"x{long_text}"),
    ]
    result = remove_repeated_strings(documents(spark, rows))
    expected = [
        (5, text),
        (5, text),
        (6, ""),
        (7, ""),
        (8, long_text),
        (9, "x"),
        (None, ""),
    ]
    assert values(result, "doc_id", "kept") == [
        (doc_id, text.encode()) for doc_id, text in expected
    ]


def test_deduplicates_across_texts_with_same_id(spark):
    text = prose(40, 1)
    result = remove_repeated_strings(
        documents(spark, [(1, f"A{text}"), (1, f"B{text}")])
    )
    assert sorted(len(kept) for (kept,) in values(result, "kept")) == [
        1,
        len(text.encode()) + 1,
    ]


def test_handles_empty_input(spark):
    assert remove_repeated_strings(documents(spark, [])).isEmpty()


def test_sample_corpus_matches_brute_force(spark, sample_folder):
    docs = values(queries.read_table(spark, sample_folder), "doc_id", "text")
    assert values(queries.duplicate_substrings(spark, sample_folder)) == [
        (
            doc_id,
            size := len(text.encode()),
            size - len(kept),
            len(spans),
            hashlib.sha256(kept).hexdigest(),
        )
        for (doc_id, text), (spans, kept) in zip(
            docs, brute_force_dedup([text for _, text in docs])
        )
    ]
