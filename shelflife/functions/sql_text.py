"""What the text of a query says, found with native regular expressions over the whole text.

Repeated groups are possessive throughout: the JVM then matches them in a loop instead of by
recursion, so very long queries cannot overflow the stack.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelflife.functions.names import ascii_lower

# SQL words that are never taken for column names.
KEYWORDS = (
    "select from where and or not on as join left right inner outer full cross group by order "
    "having limit case when then else end is null in between like distinct union all with over "
    "partition asc desc true false interval"
).split()

COMMENT = r"/\*(?s:.*?)\*/|--[^\n]*"
LITERAL = "'[^']*'|\"[^\"]*\""
# One look at the next character spares trying every alternative at every position.
_COMMENT_OR_LITERAL_START = "(?=[/'\"-])"
_ESCAPE_MARKER = "\ue000"
TABLE_CLAUSE = r"(?i)(?=[fjiut])(?<!\w)(?:from|join|into|update|table)\s+[\w.*`-]+"
ALIAS_CLAUSE = r"(?i)as(?<!\was)\s+[a-z_]\w*"
# An identifier, with the dot or the parenthesis that makes it a qualifier or a function.
WORD = r"[A-Za-z_]\w*(?:\.(?=[A-Za-z_])|\s*+\()?"
STAR = r"(?i)(?:[,.]|(?<!\w)(?:select|distinct))\s*+\*"


def _remove_escape_markers(text: Column) -> Column:
    return F.regexp_replace(text, rf"/{_ESCAPE_MARKER}(?={_ESCAPE_MARKER}*+\*)", "/")


def _scan_in_linear_time(
    query: Column | str, scan: Callable, restore: Callable = _remove_escape_markers
) -> Column:
    """``scan(query)`` in linear time, for a scan whose pattern holds ``COMMENT``.

    After the last ``*/`` no comment can start, but the pattern would search to the end from every
    ``/*``. Those get a wedge for the time of the scan, as does all that looks wedged already.
    """
    tail = F.substring_index(query, "*/", -1)
    head = F.left(query, F.length(query) - F.length(tail))
    wedged = F.concat(
        F.regexp_replace(head, rf"/(?={_ESCAPE_MARKER}++\*)", f"/{_ESCAPE_MARKER}"),
        F.regexp_replace(tail, rf"/(?={_ESCAPE_MARKER}*+\*)", f"/{_ESCAPE_MARKER}"),
    )
    return F.when(tail.contains("/*"), restore(scan(wedged))).otherwise(scan(query))


def replace_comments(query: Column | str, pattern: str, replacement: str) -> Column:
    """``regexp_replace`` for a pattern that holds ``COMMENT``, in linear time on any text."""
    return _scan_in_linear_time(
        query, lambda text: F.regexp_replace(text, pattern, replacement)
    )


def _strip_comments_and_literals(query: Column | str) -> Column:
    return replace_comments(
        query, f"{_COMMENT_OR_LITERAL_START}(?:{COMMENT}|{LITERAL})", " "
    )


def normalize_whitespace(text: Column) -> Column:
    """A text with one space for each run of white space, and none at either end."""
    return F.trim(F.regexp_replace(text, r"\s(?:\s+|(?<! ))", " "))


def mentioned_names(query: Column | str = "query") -> Column:
    """The distinct names that a query may be using as columns, in their own case.

    Comments, literals, table names, aliases, qualifiers, function names and keywords are left
    out. No grammar is involved, so any text gives an answer, and ``SELECT *`` mentions nothing.
    """

    def is_mention(word: Column) -> Column:
        return ~(
            word.endswith(".") | word.endswith("(") | ascii_lower(word).isin(KEYWORDS)
        )

    text = F.regexp_replace(
        F.regexp_replace(_strip_comments_and_literals(query), TABLE_CLAUSE, " "),
        ALIAS_CLAUSE,
        " ",
    )
    return F.filter(
        F.array_distinct(F.regexp_extract_all(text, F.lit(WORD), 0)), is_mention
    )


def is_star_query(query: str = "query") -> Column:
    """Whether a query selects ``*`` or ``alias.*``; ``COUNT(*)`` and ``a * b`` do not."""
    unquoted = F.regexp_replace(_strip_comments_and_literals(query), "`[^`]*`", "x")
    return F.col(query).contains("*") & unquoted.rlike(STAR)


def query_shape(query: Column | str = "query") -> Column:
    """A query without comments, case and layout, and with ``?`` for numbers, literals and lists."""
    # Comments and literals hide each other, so one pass marks both: "--;" stands for a comment
    # and "--';" for a literal. The marks are safe, because no other "--" survives that pass.
    marked = replace_comments(
        query,
        f"{_COMMENT_OR_LITERAL_START}(?:{COMMENT}|(')[^']*'|(\")[^\"]*\")",
        "--$1$2;",
    )
    masked = F.regexp_replace(marked, "(?=[0-9-])(?:--['\"];|[0-9]+)", "?")
    spaced = normalize_whitespace(F.replace(masked, F.lit("--;"), F.lit(" ")))
    return ascii_lower(F.regexp_replace(spaced, r"\?(?: ?, ?\?)++", "?"))


def backquoted_names(query: Column | str) -> Column:
    """The distinct non-empty texts in backquotes, outside comments and literals."""
    quoted = _scan_in_linear_time(
        query,
        lambda text: F.regexp_extract_all(
            text, F.lit(f"{COMMENT}|{LITERAL}|`([^`]*)`"), 1
        ),
        restore=lambda names: F.transform(names, _remove_escape_markers),
    )
    return F.array_remove(F.array_distinct(quoted), "")
