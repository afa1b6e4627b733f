"""Tests for SQL text parsing. All queries are synthetic, and some are intentionally malformed."""

import re
import time
from random import Random

import pytest
from pyspark.sql import functions as F

from shelflife.functions.names import (
    normalize_catalog_name,
    normalize_log_name,
    shard_date,
)
from shelflife.functions.record_types import field_paths
from shelflife.functions.sql_filters import filter_text
from shelflife.functions.sql_names import bare_text
from shelflife.functions.sql_text import (
    KEYWORDS,
    backquoted_names,
    is_star_query,
    mentioned_names,
    query_shape,
)
from tests.odd_rows import QUERY_FRAGMENTS


@pytest.fixture
def evaluate(spark):
    def apply_to_texts(column_fn, texts):
        df = spark.createDataFrame([(text,) for text in texts], "text string")
        return dict(df.select("text", column_fn("text")).collect())

    return apply_to_texts


def test_extracts_mentioned_names(evaluate):
    cases = {
        "SELECT a.id, SUM(fee) AS total FROM ds.t AS a WHERE zone = 'x y'": [
            "id",
            "fee",
            "zone",
        ],
        "SELECT s AS st -- note\nFROM `p-x.ds.t_*` AS a JOIN b AS c ON a.k = c.k": [
            "s",
            "k",
        ],
        "SELECT /* hid den\nx */ p WHERE q IN ('z -- no') AND COUNT (r) > 1": [
            "p",
            "q",
            "r",
        ],
        "select count(*), x.y.z, Z from t where d between 1 and 2": ["z", "Z", "d"],
        "SELECT 'never closed": ["never", "closed"],
        "éas b": [],
        "SELECT * FROM t": [],
        "???": [],
        None: None,
    }
    assert evaluate(mentioned_names, cases) == cases


def test_mentioned_names_match_reference_implementation_on_random_text(evaluate):
    def extract_expected_names(text: str) -> list[str]:
        for ignore_pattern in (
            r"""/\*.*?\*/|--[^\n]*|'[^']*'|"[^"]*["]""",
            r"\b(from|join|into|update|table)\s+[\w.*`-]+",
            r"\bas\s+[a-z_]\w*",
        ):
            text = re.sub(f"(?ais){ignore_pattern}", " ", text)
        matches = re.findall(r"(?ai)([a-z_]\w*(?:\.[a-z_]\w*)*)(\s*\()?", text)
        names = (
            identifier.split(".")[-1]
            for identifier, call_paren in matches
            if not call_paren
        )
        return list(
            dict.fromkeys(name for name in names if name.lower() not in KEYWORDS)
        )

    rng = Random(0)
    fragments = [*QUERY_FRAGMENTS, "as", "AS", "from", "table", *" " * 15]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(3000)]
    assert evaluate(mentioned_names, texts) == {
        text: extract_expected_names(text) for text in texts
    }


def test_parses_very_long_queries_without_truncation(evaluate):
    text = f"SELECT /*{'x' * 50_000}*/ {'a.' * 50_000}b IN ({'1, ' * 50_000}2) {' ' * 50_000} last"
    assert evaluate(mentioned_names, [text])[text] == ["b", "last"]
    assert evaluate(query_shape, [text])[text] == f"select {'a.' * 50_000}b in (?) last"


def test_parses_unclosed_comments_in_linear_time(evaluate):
    unclosed_comments = "/* " * 64_000
    text = f"select * /* gone */ {unclosed_comments}`a/*b` /\ue000* last -- gone"
    stripped_text = f"select * {unclosed_comments}`a/*b` /\ue000* last"
    expected = {
        mentioned_names: ["a", "b", "last"],
        is_star_query: True,
        backquoted_names: ["a/*b"],
        **dict.fromkeys([query_shape, bare_text, filter_text], stripped_text),
    }
    start_time = time.perf_counter()
    for column_fn, expected_result in expected.items():
        assert evaluate(column_fn, [text])[text] == expected_result
    # Scanning to the end of the text from every "/*" would take minutes per function.
    assert time.perf_counter() - start_time < 60


def test_detects_select_star_queries(evaluate):
    star_queries = [
        "SELECT*",
        "select distinct\n*",
        "SELECT a, *",
        "SELECT t.* FROM t",
        "select/**/*",
    ]
    other_queries = [
        "COUNT(*)",
        "SELECT a * b",
        "FROM `d.*`",
        "preselect *",
        "'select *'",
        "-- , *",
    ]
    expected = dict.fromkeys(star_queries, True) | dict.fromkeys(other_queries, False)
    assert evaluate(is_star_query, expected) == expected


def test_query_shape_normalizes_text_and_masks_literals(evaluate):
    cases = {
        " SELECT É\r\n FROM t_20240101 -- it's": "select É from t_?",
        "IN (1, '--' ,\"b\",/* c */ 4)": "in (?)",
        "a-/* ' */-'x'-;": "a- -?-;",
        "1'a' 'open": "?? 'open",
        "-- nothing": "",
    }
    assert evaluate(query_shape, cases) == cases


def test_ignores_delimiters_inside_quotes_and_comments(evaluate):
    cases = {
        "`a--b` '`c`' /* `d` */ `it's` `e` -- `f`\n`e` `open": ["a--b", "it's", "e"]
    }
    assert evaluate(backquoted_names, cases) == cases


def test_normalizes_shard_names_and_extracts_dates(evaluate):
    def parse_shard_name(name: str):
        return F.struct(
            normalize_log_name(name),
            normalize_catalog_name(name),
            shard_date(name).cast("string"),
        )

    cases = {
        "t_20240229": ("t", "t", "2024-02-29"),
        "t_20230229": ("t", "t", None),
        "t_18990101": ("t", "t", None),
        "t_20240101\n": ("t", "t\n", None),
        "t_2023_old": ("t", "t_2023_old", None),
        "t_202401151230": ("t", "t1230", None),
        "t_*": ("t", "t_*", None),
        "t_v2": ("t_v2", "t_v2", None),
    }
    assert evaluate(parse_shard_name, cases) == cases


def test_extracts_nested_field_paths(evaluate):
    cases = {
        "STRUCT<b STRUCT<c NUMERIC(9, 2), d ARRAY<BOOL>>, e DATE>": [
            "b",
            "b.c",
            "b.d",
            "e",
        ],
        "ARRAY<STRUCT<`unit price` INT64, z ARRAY<STRUCT<ä DATE>>>>": [
            "unit price",
            "z",
            "z.ä",
        ],
        "ARRAY<STRING>": [],
        ">>": [],
    }
    assert evaluate(field_paths, cases) == cases
