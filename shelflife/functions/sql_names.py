"""Regex-based extraction of source tables and column names from a SELECT block.

Every function except ``bare_text`` expects SQL already normalized by ``bare_text``. Identifiers
are returned in lowercase and without backticks.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelflife.functions.names import ascii_lower
from shelflife.functions.sql_blocks import (
    TRAILING_CLAUSES,
    split_top_level_commas,
    pattern_until,
)
from shelflife.functions.sql_text import (
    COMMENT,
    KEYWORDS,
    replace_comments,
    normalize_whitespace,
)

STAR = "*"
# Path suffix for a record or array that is referenced without reading any of its fields.
NO_FIELD = "__rows"
# Output name prefix for a value that is assigned to a column of the statement's target table.
ASSIGNMENT_MARKER = "="

_IDENTIFIER = r"(?:`[^`]+`|(?!\d)\w++)"
_TABLE_NAME = r"(?:`[^`]+`|[\w*-]++)(?:\.(?:`[^`]+`|[\w*-]++))*+"
_CLAUSE_WORDS = ["using", "set", "qualify", "intersect", "except", "for"]
_NOT_RESERVED = rf"(?!(?:{'|'.join(KEYWORDS + _CLAUSE_WORDS)})\b)"

STRING = r"""(?<!\\)(?:'(?:[^'\\]++|\\.)*+'|"(?:[^"\\]++|\\.)*+")"""
ANY_COMMENT = rf"{COMMENT}|#[^\n]*"
_NUMBER = r"(?<![\w.-])\d++(?:\.\d*)?+(?![\w-])"
_COMMENT_OR_LITERAL = rf"(?=[`/#'\"0-9-])(?:(`[^`]*`)|{ANY_COMMENT}|{STRING}|{_NUMBER})"
_FROM_WITHOUT_SOURCE = (
    r"(?i)(?=[ei])\b(?:(extract ?\() ?\w+ from|is (?:not )?distinct from)\b"
)

_SOURCE = (
    r"(?iU)(?=[fjum])\b(?:(?:from|join)[ (]+|(?:using|update(?! set)|merge(?: into)?) +)"
    rf"({_TABLE_NAME})(?! ?\()(?: +(?:as )?+{_NOT_RESERVED}({_IDENTIFIER}))?"
)
_UNNEST = rf"(?iU)unnest ?\( ?({_IDENTIFIER}(?:\.{_IDENTIFIER})*+) ?\) (?:as )?+{_NOT_RESERVED}({_IDENTIFIER})"
_ALIAS = rf"\bas {_IDENTIFIER}"
# A select item's last identifier is an implicit alias if it follows a complete operand.
_OPERAND_END = rf"[)\]`]|\.\w++|\b(?:end|null|true|false|{_NOT_RESERVED}\w++)"
_BARE_ALIAS = rf"(?iU)({_OPERAND_END}) {_NOT_RESERVED}{_IDENTIFIER}$"
_SUBSCRIPT = r"(?U)\[(?<=[\w`\]]\[)([^\[\]]*)\]"
# Fast path: most select items are plain column references and need none of the other patterns.
_SIMPLE_NAME = r"\A[a-zA-Z_]\w*+(?:\.[a-zA-Z_]\w*+)*+\z"
_TRAILING_CLAUSES_PATTERN = (
    rf"(?isU)\A{pattern_until(TRAILING_CLAUSES)}((?:{TRAILING_CLAUSES})\b.*)"
)
_EXCEPT_LIST = r"(?i)\bexcept ?\(([^)]*)\)"
_SELECT_MODIFIERS = r"(?i)^(?:(?:distinct|all|as struct|as value)\b ?)*+"
_COLUMN_PATH = rf"(?iU)^\*|(?<![\w.@]){_NOT_RESERVED}{_IDENTIFIER}(?:\.{_IDENTIFIER})*+(?:\.\*)?+(?! ?\()"
_LAST_IDENTIFIER = rf"(?U)(?<!\w)({_IDENTIFIER})$"
_INSERT_LIST = (
    r"(?i)^insert (?:into )?(?:`[^`]*`|[^\s(`])++ ?\((?! ?(?:select|with)\b)([^()]*)\)"
)
_INSERT_ROW = r"(?i)\bthen insert ?(?:\(([^()]*)\) ?)?row\b"
_INSERT_VALUES = (
    rf"(?iU)\bthen insert ?(?:\(([^()]*)\) ?)?values ?\(({pattern_until()})\)"
)
_SET_END = "when (?:not )?matched|from|where"
_SET_CLAUSE = rf"(?iU)(?<![\w.`])set ({pattern_until(_SET_END)})(?={_SET_END}|\z)"


def _strip_backticks(name: Column) -> Column:
    return F.replace(name, F.lit("`"))


def _normalize_identifier(name: Column) -> Column:
    return ascii_lower(_strip_backticks(name))


def _split_path(dotted_name: Column) -> Column:
    return F.split(_normalize_identifier(dotted_name), r"\.")


def _when_contains(
    text: Column | str, substring: str, then: Column, otherwise: Column
) -> Column:
    """Skip the regexes in ``then`` when the text lacks a ``substring`` that they all require."""
    return F.when(~F.contains(text, F.lit(substring)), otherwise).otherwise(then)


def _extract_identifier_list(text: Column | str, pattern: str) -> Column:
    names = F.regexp_extract_all(
        F.regexp_extract(text, pattern, 1), F.lit(f"(?U){_IDENTIFIER}"), 0
    )
    return F.transform(names, _normalize_identifier)


def bare_text(query: str) -> Column:
    """Strip comments, literals and extra whitespace, so that runs of a recurring query match."""
    return normalize_whitespace(replace_comments(query, _COMMENT_OR_LITERAL, "$1 "))


def normalize_source_clauses(text: Column) -> Column:
    """Remove each FROM that does not start a source list, and spaces within qualified names."""
    return F.replace(
        F.regexp_replace(text, _FROM_WITHOUT_SOURCE, "$1"), F.lit("` ."), F.lit("`.")
    )


def sources(clauses: Column) -> Column:
    """Return a block's sources as structs of ``name`` (as written) and effective ``alias``."""

    def parse_source(source: Column) -> Column:
        name = _strip_backticks(F.regexp_extract(source, _SOURCE, 1))
        alias = F.nullif(F.regexp_extract(source, _SOURCE, 2), F.lit(""))
        alias = _normalize_identifier(
            F.coalesce(alias, F.substring_index(name, ".", -1))
        )
        return F.struct(name.alias("name"), alias.alias("alias"))

    return F.transform(F.regexp_extract_all(clauses, F.lit(_SOURCE), 0), parse_source)


def extract_unnested_arrays(clauses: Column) -> Column:
    """Return the arrays a block unnests, as structs of array ``path`` and element ``alias``."""

    def parse_unnest(unnest: Column) -> Column:
        array, alias = (F.regexp_extract(unnest, _UNNEST, group) for group in (1, 2))
        return F.struct(
            _split_path(array).alias("path"),
            _normalize_identifier(alias).alias("alias"),
        )

    unnests = F.regexp_extract_all(clauses, F.lit(_UNNEST), 0)
    return F.transform(_when_contains(clauses, ") ", unnests, F.array()), parse_unnest)


def extract_column_paths(fragment: Column | str, unnested_arrays: str) -> Column:
    """Return the distinct column paths and stars in a select item or clauses, split on dots.

    An element alias from ``unnested_arrays`` resolves to the array's path; the UNNEST itself reads
    the array but none of its real fields. ``FROM t, t.tags`` also joins a column, so an unquoted,
    dotted source counts as a column path too. Paths continue past subscripts.
    """

    def resolve_alias(path: Column, array: Column) -> Column:
        resolved_path = F.concat(array["path"], F.slice(path, 2, F.size(path)))
        return F.when(path[0] == array["alias"], resolved_path).otherwise(path)

    joined_paths = F.regexp_extract_all(
        fragment, F.lit(r"[jJ](?iU)oin +(\w+(?:\.\w+)++)"), 1
    )
    expressions = F.regexp_replace(fragment, _SELECT_MODIFIERS, "")
    unnests_replaced = F.regexp_replace(expressions, _UNNEST, f"($1.{NO_FIELD})")
    expressions = _when_contains(fragment, ") ", unnests_replaced, expressions)
    non_column_pattern = f"(?=[fjumaeFJUMAE])(?:{_SOURCE}|{_ALIAS}|{_EXCEPT_LIST})"
    expressions = F.regexp_replace(expressions, non_column_pattern, " ")
    subscripts = F.regexp_extract_all(fragment, F.lit(_SUBSCRIPT), 1)
    subscripts_separated = F.concat_ws(
        ", ", F.regexp_replace(expressions, _SUBSCRIPT, ""), subscripts
    )
    expressions = _when_contains(fragment, "[", subscripts_separated, expressions)
    is_simple = F.rlike(fragment, F.lit(rf"\A(?i:{_NOT_RESERVED}){_SIMPLE_NAME}"))
    names = (
        F.when(F.octet_length(fragment) == 0, F.array())
        .when(is_simple, F.array(fragment))
        .otherwise(
            F.array_union(
                F.regexp_extract_all(expressions, F.lit(_COLUMN_PATH), 0), joined_paths
            )
        )
    )
    return F.transform(
        names,
        lambda name: F.aggregate(
            F.reverse(unnested_arrays), _split_path(name), resolve_alias
        ),
    )


def is_star_item(item: Column) -> Column:
    """Return whether a select item is a wildcard (``*`` or ``alias.*``)."""
    return item.contains(STAR) & item.rlike(rf"{_SELECT_MODIFIERS}\*|\.\*")


def strip_alias(item: Column) -> Column:
    """Return a select item's expression without its alias."""
    unaliased = F.regexp_replace(item, rf"{_BARE_ALIAS}| as {_IDENTIFIER}$", "$1")
    return _when_contains(item, " ", unaliased, item)


def is_direct_reference(expression: Column) -> Column:
    """Return whether an expression is a plain reference to a column, field or row."""
    return expression.rlike(rf"(?U)\A{_IDENTIFIER}(?:\.{_IDENTIFIER})*+\z")


def extract_trailing_clauses(clauses: str) -> Column:
    """Return the clauses from GROUP BY onward, which can also reference select list aliases."""
    return F.regexp_extract(clauses, _TRAILING_CLAUSES_PATTERN, 1)


def output_name(item: Column, otherwise: str) -> Column:
    """Return a select item's alias or last identifier, else that of ``otherwise``, else empty."""
    name, fallback_name = (
        F.regexp_extract(text, _LAST_IDENTIFIER, 1) for text in (item, otherwise)
    )
    simple_name = F.when(item.rlike(_SIMPLE_NAME), F.substring_index(item, ".", -1))
    return _normalize_identifier(
        F.coalesce(simple_name, F.nullif(name, F.lit("")), fallback_name)
    )


def extract_except_columns(item: str) -> Column:
    """Return the column names in a star's ``EXCEPT`` list."""
    return _when_contains(
        item, "(", _extract_identifier_list(item, _EXCEPT_LIST), F.array()
    )


def extract_assignments(clauses: str) -> Column:
    """Return the values a MERGE or UPDATE writes, as select items aliased by target column."""

    def to_select_item(value: Column, target: Column) -> Column:
        return F.concat(
            value,
            F.lit(f" as `{ASSIGNMENT_MARKER}"),
            _strip_backticks(target),
            F.lit("`"),
        )

    def flat_map_matches(pattern: str, parse: Callable[[Column], Column]) -> Column:
        return F.flatten(
            F.transform(F.regexp_extract_all(clauses, F.lit(pattern), 0), parse)
        )

    def parse_update(update: Column) -> Column:
        assignment_pattern = rf"(?U)({_IDENTIFIER}) ?= ?(.*?) ?\z"
        return F.transform(
            split_top_level_commas(F.regexp_extract(update, _SET_CLAUSE, 1)),
            lambda x: to_select_item(
                *(F.regexp_extract(x, assignment_pattern, group) for group in (2, 1))
            ),
        )

    def parse_insert(insert: Column) -> Column:
        def get_target_column(index: Column) -> Column:
            positional_name = F.concat(F.lit("#"), index + 1)
            return F.coalesce(
                F.get(_extract_identifier_list(insert, _INSERT_VALUES), index),
                positional_name,
            )

        values = split_top_level_commas(F.regexp_extract(insert, _INSERT_VALUES, 2))
        return F.transform(
            values,
            lambda value, index: to_select_item(
                F.trim(value), get_target_column(index)
            ),
        )

    source_alias = F.get(sources(F.regexp_extract(clauses, r"(?i)\busing .*", 0)), 0)[
        "alias"
    ]
    insert_row_items = flat_map_matches(
        _INSERT_ROW, lambda _: F.array(F.concat(source_alias, F.lit(".*")))
    )
    return F.concat(
        F.slice(insert_row_items, 1, 1),
        flat_map_matches(_SET_CLAUSE, parse_update),
        flat_map_matches(_INSERT_VALUES, parse_insert),
    )


def strip_assignments(clauses: str) -> Column:
    """Return the clauses without the assignments that ``extract_assignments`` matches."""
    stripped = F.regexp_replace(
        clauses, f"{_SET_CLAUSE}|{_INSERT_VALUES}|{_INSERT_ROW}", " "
    )
    # Checking for the endings of SET and THEN is much faster than matching the assignments.
    return F.when(F.col(clauses).rlike("[eE][tTnN] "), stripped).otherwise(
        F.col(clauses)
    )


def extract_insert_columns(text: str) -> Column:
    """Return an INSERT or INSERT ROW column list: empty if omitted, null for other statements."""
    insert_columns = F.when(
        F.col(text).rlike(r"(?i)^insert\b"),
        _extract_identifier_list(text, _INSERT_LIST),
    )
    return insert_columns.when(
        F.col(text).rlike(_INSERT_ROW), _extract_identifier_list(text, _INSERT_ROW)
    )
