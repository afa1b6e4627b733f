"""Split SQL statements into SELECT blocks.

Flat statements are split with a regex. Only nested ones use a Python UDF, which tracks
parenthesis depth.
"""

import re
import sys
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import reduce

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Relation name for a statement's outermost blocks, and the prefix for subquery placeholders.
RESULT_RELATION = ""
SUBQUERY_PREFIX = "__subquery_"

_BLOCKS_TYPE = """array<struct<
    relation: string, scopes: array<int>, items: array<string>, first_items: array<string>,
    clauses: string
>>"""
_STRUCTURE_TOKEN = re.compile(
    r"`[^`]*`|(?P<subquery>\((?=[ (]*(?:select|with)\b))|[()\[\],;]"
    r"|(?<![\w.])(?P<clause>select|from|using|set|where|group|having|qualify|order|limit"
    r"|union|intersect|except(?= distinct))\b",
    re.IGNORECASE,
)
_CTE_PREFIX = re.compile(r"(?:\bwith|\brecursive|,) ?`?(\w+)`? as ?$", re.IGNORECASE)
_BEFORE_SOURCE = re.compile(r"\b(?:from|join|using) *$", re.IGNORECASE)
_QUERY_BOUNDARIES = ("", "union", "intersect", "except")

# Matches balanced brackets and their contents, nested up to five levels deep.
BALANCED_BRACKETS = reduce(
    lambda inner, _: rf"[(\[](?:[^()\[\]`]++|`[^`]*`|{inner})*+[)\]]", range(5), "(?!)"
)
TRAILING_CLAUSES = "group|having|qualify|order|limit"


def pattern_until(keywords: str = "(?!)", signs: str = "") -> str:
    """Build a regex matching up to any of ``keywords`` or ``signs`` outside brackets and backticks."""
    return rf"(?:\.\w*+|(?!(?:{keywords})\b)\w++|[^\w()\[\]`{signs}]|`[^`]*`|{BALANCED_BRACKETS})*+"


def split_top_level_commas(text: Column) -> Column:
    """Split text matched by ``pattern_until`` on top-level commas, keeping empty items."""
    return F.regexp_extract_all(
        F.concat(text, F.lit(",")), F.lit(rf"\G *+({pattern_until(signs=',')}),"), 1
    )


_AFTER_SOURCES = f"set|where|{TRAILING_CLAUSES}"
_FLAT_STATEMENT = (
    rf"(?iU)\A({pattern_until('select|from|using')})(?:(select)({pattern_until(f'from|{_AFTER_SOURCES}')}))?+"
    rf"({pattern_until(_AFTER_SOURCES)})({pattern_until('from|using')})\z"
)
_NESTED_STATEMENT = r"(?is)\A(?>.*?\bselect\b).*?\bselect\b|\( ?(?:select|with)\b|;."


@dataclass
class _QueryBlock:
    relation: str | None
    scopes: list[int]
    items: list[list[str]] = field(default_factory=list)
    clauses: list[str] = field(default_factory=list)
    clause: str = ""
    depth: int = 0

    def add(self, text: str) -> None:
        (self.items[-1] if self.clause == "select" else self.clauses).append(text)


def _blocks_to_rows(blocks: list[_QueryBlock]) -> Iterator[tuple]:
    first_branches = {}
    for block in blocks:
        items = ["".join(item).strip() for item in block.items]
        first_items = first_branches.get((block.relation, len(items)))
        first_branches.setdefault((block.relation, len(items)), items)
        yield block.relation, block.scopes, items, first_items, "".join(block.clauses)


def split_blocks(text: str) -> list[tuple]:
    """Split a statement, already stripped of comments, literals and extra whitespace, into blocks.

    Each block is a tuple of:

    - ``relation``: the name its rows are referenced by (None for a subquery in an expression).
    - ``scopes``: its index, followed by those of the blocks whose aliases are visible to it.
    - ``items``: its select list.
    - ``first_items``: the select list of its union's first branch, if it is a later branch.
    - ``clauses``: the rest of its text.

    Nested blocks are removed from their parent's text. Malformed SQL does not raise an error.
    """
    blocks: list[_QueryBlock] = []
    parent_stack: list[_QueryBlock] = []

    def start_block(relation: str | None, outer_scopes: list[int]) -> _QueryBlock:
        blocks.append(_QueryBlock(relation, [len(blocks), *outer_scopes]))
        return blocks[-1]

    def start_subquery(parent: _QueryBlock) -> _QueryBlock:
        parent_stack.append(parent)
        preceding_text = "".join(parent.clauses[-4:])
        if parent.clause in _QUERY_BOUNDARIES:
            cte_match = _CTE_PREFIX.search(preceding_text)
            return start_block(
                cte_match[1].lower() if cte_match else parent.relation,
                parent.scopes[1:],
            )
        if parent.clause != "select" and _BEFORE_SOURCE.search(preceding_text):
            parent.add(f" {SUBQUERY_PREFIX}{len(blocks)} ")
            return start_block(f"{SUBQUERY_PREFIX}{len(blocks)}", parent.scopes[1:])
        return start_block(None, parent.scopes)

    block = start_block(RESULT_RELATION, [])
    offset = 0
    for match in _STRUCTURE_TOKEN.finditer(text):
        block.add(text[offset : match.start()])
        token, offset = match[0], match.end()
        if match["subquery"]:
            block = start_subquery(block)
        elif block.depth == 0 and token == ")":
            block = parent_stack.pop() if parent_stack else block
        elif block.depth == 0 and token == ";":
            block = start_block(block.relation, [])
        elif block.depth == 0 and token.lower() == "select":
            block = start_block(block.relation, block.scopes[1:])
            block.clause, block.items = "select", [[]]
        elif block.depth == 0 and token == "," and block.clause == "select":
            block.items.append([])
        elif block.depth == 0 and token == "," and block.clause in ("from", "using"):
            block.add(" join ")
        else:
            block.clause = (
                token.lower() if match["clause"] and block.depth == 0 else block.clause
            )
            block.depth = max(0, block.depth + (token in "([") - (token in ")]"))
            block.add(token)
    block.add(text[offset:])
    return list(_blocks_to_rows(blocks))


def _extract_flat_parts(text: str) -> Column:
    """Extract all capture groups of ``_FLAT_STATEMENT`` in a single match.

    Newline is a safe delimiter because normalized text never contains one.
    """
    return F.split(
        F.regexp_replace(
            F.rtrim(text, F.lit("; ")), _FLAT_STATEMENT, "$1\n$2\n$3\n$4\n$5"
        ),
        "\n",
    )


def _build_flat_blocks(parts_col: str) -> Column:
    """Build the ``split_blocks`` output for a flat statement: its prefix and its SELECT, if any."""
    prefix, select_keyword, select_list, sources, remainder = (
        F.get(parts_col, group) for group in range(5)
    )
    clauses = F.concat(
        F.array_join(split_top_level_commas(sources), " join "), remainder
    )

    def build_block(index: int, items: Column, clauses: Column) -> Column:
        return F.struct(
            F.lit(RESULT_RELATION), F.lit([index]), items, F.lit(None), clauses
        )

    select_items = F.transform(
        split_top_level_commas(select_list), lambda item: F.trim(item)
    )
    with_select = F.array(
        build_block(0, F.array(), prefix), build_block(1, select_items, clauses)
    )
    without_select = F.array(build_block(0, F.array(), F.concat(prefix, clauses)))
    return (
        F.when(select_keyword == "", without_select)
        .otherwise(with_select)
        .cast(_BLOCKS_TYPE)
    )


def is_flat(text: str) -> Column:
    """Check for at most one SELECT, at the top level, and no deeply nested or unbalanced brackets."""
    return ~F.col(text).rlike(_NESTED_STATEMENT) & F.col(text).rlike(_FLAT_STATEMENT)


def with_query_blocks(
    statements_df: DataFrame, text: str = "text", flat: Column | None = None
) -> DataFrame:
    """Add a ``blocks`` array of structs, dropping rows with null text. Scans the input twice.

    ``flat`` is the precomputed ``is_flat`` result, if it was saved with the text.
    """
    # Pickle this module by value so that executors don't need the package installed.
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    udf_blocks = F.udf(split_blocks, _BLOCKS_TYPE, useArrow=True)(text)
    flat = is_flat(text) if flat is None else flat
    flat_df = statements_df.filter(flat).withColumn("blocks", _extract_flat_parts(text))
    nested_df = statements_df.filter(~flat).withColumn("blocks", udf_blocks)
    return flat_df.withColumn("blocks", _build_flat_blocks("blocks")).union(nested_df)
