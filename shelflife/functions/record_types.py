"""Parse nested fields from column types like ``STRUCT<code STRING, origin STRUCT<zone STRING>>``."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Matches a field name with its preceding "STRUCT<" or comma, or a bare angle bracket.
_TOKEN = r"(?iU)(?:struct<|,)\s*(`[^`]+`|\w+)|[<>]"


def field_paths(data_type: str = "data_type") -> Column:
    """Return the dotted path of every nested field in a type, including fields inside arrays."""

    def consume_token(state: Column, token: Column) -> Column:
        stack = state["opened"]
        name = F.nullif(
            F.btrim(F.regexp_extract(token, _TOKEN, 1), F.lit("`")), F.lit("")
        )
        popped_stack = F.slice(stack, 1, F.greatest(F.size(stack) - 1, F.lit(0)))
        next_stack = (
            F.when(token == ">", popped_stack)
            .when(token.startswith(","), F.array_append(popped_stack, name))
            .otherwise(F.array_append(stack, name))
        )
        path = F.when(name.isNotNull(), F.array_join(next_stack, "."))
        paths = F.array_append(state["paths"], path)
        return F.struct(next_stack.alias("opened"), paths.alias("paths"))

    tokens = F.regexp_extract_all(
        F.regexp_replace(data_type, r"\([^)]*\)", ""), F.lit(_TOKEN), 0
    )
    empty_array = F.array().cast("array<string>")
    initial_state = F.struct(empty_array.alias("opened"), empty_array.alias("paths"))
    return F.aggregate(
        tokens,
        initial_state,
        consume_token,
        lambda state: F.array_compact(state["paths"]),
    )
