"""Helpers for building array expressions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once.

    Spark does not eliminate common subexpressions inside lambdas.
    """
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def split_into_runs(
    items: Column, is_same_run: Callable[[Column, Column], Column]
) -> Column:
    """Split an array into maximal runs whose adjacent elements satisfy ``is_same_run``."""

    def split_array(array: Column) -> Column:
        def is_boundary(idx: Column) -> Column:
            is_interior = idx.between(1, F.size(array) - 1)
            return ~is_interior | ~is_same_run(F.get(array, idx - 1), F.get(array, idx))

        return let(
            F.filter(F.sequence(F.lit(0), F.size(array)), is_boundary),
            lambda boundaries: F.transform(
                F.slice(boundaries, 2, F.size(boundaries)),
                lambda end, i: F.slice(array, boundaries[i] + 1, end - boundaries[i]),
            ),
        )

    return let(items, split_array)


def switch_case(selector: Column, cases: dict[str, Column]) -> Column:
    """Return the value in ``cases`` whose key equals ``selector``, or null if none matches."""
    return F.coalesce(*(F.when(selector == key, value) for key, value in cases.items()))
