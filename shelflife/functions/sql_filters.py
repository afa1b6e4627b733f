"""Extract bounds on shard and partition pseudo-columns from a query block's WHERE clause.

A predicate yields a bound only if it must hold for every row and can be parsed in full. All other
predicates are ignored, so a range may be too wide but is never too narrow.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelflife.functions.sql_blocks import TRAILING_CLAUSES, pattern_until
from shelflife.functions.sql_names import ANY_COMMENT, STRING
from shelflife.functions.sql_text import replace_comments, normalize_whitespace

# Pseudo-columns the warehouse uses for shard and partition pruning.
SHARD_COLUMN = "_table_suffix"
PARTITION_COLUMN = "_partition(?:time|date)"
# Maximum parenthesis depth to search for predicates.
MAX_PREDICATE_DEPTH = 3

_DATE_TEXT = r"(?:[A-Za-z_]*+\d[\d:.+ TZ-]*+|%Y%m%d)"
_QUOTED_DATE = f"(?:'{_DATE_TEXT}'|\"{_DATE_TEXT}\")"
_DAYS_AGO = (
    r"(?:format_date\( ?['\"]%Y%m%d['\"] ?, ?)?(?:timestamp\( ?)?"
    r"(?:date|timestamp)_sub\( ?current_\w+(?:\(\))? ?, ?interval \d{1,5} day(?: ?\))++"
)
_DATE_VALUE = (
    rf"(?>{_DAYS_AGO}|(?:date|timestamp)? ?(?:{_QUOTED_DATE}|\( ?{_QUOTED_DATE} ?\)))"
)
_RANGE_PREDICATE = (
    rf"between {_DATE_VALUE} ?& ?{_DATE_VALUE}|in ?\((?: ?{_DATE_VALUE} ?,?)++\)"
)


def filter_text(query: Column | str) -> Column:
    """Strip comments, normalize whitespace and blank out string literals that cannot be dates."""
    token_pattern = (
        f"(?=[`/#'\"-])(?:(`[^`]*`|{_QUOTED_DATE})|{ANY_COMMENT}|(?=(['\"])){STRING})"
    )
    return normalize_whitespace(replace_comments(query, token_pattern, "$1$2$2 "))


def _split_conjuncts(condition: Column) -> Column:
    """Split a condition on AND and strip enclosing parentheses; empty if it has a top-level OR."""
    conjuncts = F.regexp_extract_all(
        condition, F.lit(rf"(?i)\G({pattern_until('and')})(?:and|\z)"), 1
    )
    unwrapped = F.transform(
        F.array_remove(conjuncts, ""),
        lambda conjunct: F.regexp_replace(
            F.trim(conjunct), rf"\A\(({pattern_until()})\)\z", "$1"
        ),
    )
    return F.when(
        condition.rlike(rf"(?i)\A{pattern_until('or')}\z"), unwrapped
    ).otherwise(F.array())


def extract_where_predicates(clauses_col: str) -> Column:
    """Extract the WHERE predicates that must hold for every row; BETWEEN's AND becomes ``&``."""
    end_keywords = f"{TRAILING_CLAUSES}|window|union|intersect|except"
    where_pattern = (
        rf"(?i)\A{pattern_until('where')}where({pattern_until(end_keywords)})"
    )
    condition = F.regexp_extract(clauses_col, rf"{where_pattern}(?![(\[`])", 1)
    for pattern, replacement in [
        (r"(?i)(?<![\w.`])case\b", "case("),
        (r"(?i)(?<![\w.`])end\b", ")"),
        (rf"(?i)\b(between{pattern_until('and')})and\b", "$1&"),
    ]:
        condition = F.regexp_replace(condition, pattern, replacement)
    levels = F.array_repeat(F.lit(0), MAX_PREDICATE_DEPTH)
    initial = F.array(condition).cast("array<string>")
    return F.aggregate(
        levels, initial, lambda acc, _: F.flatten(F.transform(acc, _split_conjuncts))
    )


def extract_filter_bounds(
    predicates_col: str, column: str, qualifiers: Column, query_date_col: str
) -> tuple[Column, Column]:
    """Return the inclusive lower and upper bounds on a pseudo-column, each null if unbounded.

    ``predicates_col`` holds the output of ``extract_where_predicates``. A column reference counts
    only if its qualifier is in ``qualifiers``, where ``""`` means unqualified. Values are either
    literals or a number of days before ``query_date_col``.
    """
    column_ref = rf"(?:`?\w+`?\.)?{column}"
    operand = rf"(?:{column_ref}|date ?\( ?{column_ref} ?\))"
    date_format = "yyyyMMdd" if column == SHARD_COLUMN else "yyyy-MM-dd"

    def resolve_value(value: Column) -> Column:
        days_ago = F.regexp_extract(value, r"(?i)interval (\d+)", 1).try_cast("int")
        relative_date = F.date_format(F.date_sub(query_date_col, days_ago), date_format)
        return F.coalesce(relative_date, F.regexp_extract(value, "['\"](.*)['\"]", 1))

    def collect_bounds(operator: str, flipped_operator: str, select_widest) -> Column:
        predicate_suffix = rf"(?:{operator}=?|=) ?{_DATE_VALUE}|{_RANGE_PREDICATE}"
        comparison = rf"(?i)\A(?:{operand} ?(?:{predicate_suffix})|{_DATE_VALUE} ?(?:{flipped_operator}=?|=) ?{operand}) ?\z"

        def extract_bound(predicate: Column) -> Column:
            qualifier = F.lower(
                F.regexp_extract(predicate, rf"(?i)(\w+)`?\.{column}", 1)
            )
            values = F.transform(
                F.regexp_extract_all(predicate, F.lit(f"(?i){_DATE_VALUE}"), 0),
                resolve_value,
            )
            is_applicable = predicate.rlike(comparison) & F.array_contains(
                qualifiers, qualifier
            )
            return F.when(is_applicable, select_widest(values))

        return F.transform(predicates_col, extract_bound)

    return F.array_max(collect_bounds(">", "<", F.array_min)), F.array_min(
        collect_bounds("<", ">", F.array_max)
    )
