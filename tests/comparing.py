"""Helpers for collecting DataFrames and comparing them with reference SQL queries."""

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame

from shelflife.sources.schemas import INPUT_SCHEMAS


def values(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as a sorted list of tuples."""
    return _to_sorted_tuples(df.select(*columns or ["*"]).toArrow())


def index_by_key(df: DataFrame, key: str, *columns: str) -> dict:
    """Map the unique ``key`` column to one column's value, or to a tuple for several columns."""
    rows = values(df, key, *columns)
    assert len({row[0] for row in rows}) == len(rows)
    return {row[0]: row[1] if len(columns) == 1 else row[1:] for row in rows}


def database(folder: str, **overrides: str) -> duckdb.DuckDBPyConnection:
    """Return a DuckDB connection with a view for each input in ``folder``.

    ``overrides`` maps view names to custom SQL, where ``{}`` stands for that input's file path.
    """
    connection = duckdb.connect()
    for name in sorted(INPUT_SCHEMAS, key=lambda name: name in overrides):
        view_sql = overrides.get(name, "FROM {}").format(f"'{folder}/{name}.parquet'")
        connection.sql(f"CREATE VIEW {name} AS {view_sql}")
    return connection


def assert_matches_sql(
    df: DataFrame, connection: duckdb.DuckDBPyConnection, sql: str
) -> None:
    expected = connection.sql(sql).to_arrow_table()
    assert df.columns == expected.column_names
    assert values(df) == [
        tuple(map(_approx_if_float, row)) for row in _to_sorted_tuples(expected)
    ]


def _approx_if_float(value):
    return (
        pytest.approx(value, rel=1e-9, abs=1e-9) if isinstance(value, float) else value
    )


def _to_sorted_tuples(table: pa.Table) -> list[tuple]:
    def sort_key(row: tuple) -> list:
        return [
            (value is None, value)
            for value, is_float in zip(row, float_mask)
            if not is_float
        ]

    float_mask = [pa.types.is_floating(data_type) for data_type in table.schema.types]
    return sorted(zip(*(column.to_pylist() for column in table.columns)), key=sort_key)
