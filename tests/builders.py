"""Builders for test input rows. All users, tables and queries in the tests are synthetic."""

from datetime import date, datetime, time, timedelta
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from shelflife.functions.names import TABLE_KEY
from shelflife.sources.schemas import INPUT_SCHEMAS
from shelflife.sources.warehouse import CATALOG_KEY

AS_OF = date(2024, 7, 1)
_job_numbers = count()


def date_days_ago(days: int) -> date:
    return AS_OF - timedelta(days=days)


def timestamp_days_ago(days: float) -> datetime:
    """Return the timestamp ``days`` days before the start of the audit date."""
    return datetime.combine(AS_OF, time()) - timedelta(days=days)


def parse_table_name(table: str, key_columns: list[str] = TABLE_KEY) -> dict:
    """Split a dotted table name; the project defaults to ``p`` and the dataset to ``d``."""
    parts = table.split(".")
    return dict(zip(key_columns, ["p", "d"][: 3 - len(parts)] + parts))


def make_job(
    *source_tables: str, age: float = 1, into: str | None = None, **fields
) -> dict:
    return {
        "job_id": f"job_{next(_job_numbers):06d}",
        "job_project": "p",
        "user_email": "someone@example.com",
        "job_type": "QUERY",
        "start_time": timestamp_days_ago(age),
        "logged_at": timestamp_days_ago(age),
        "query": "SELECT id",
        "referenced_tables": [parse_table_name(table) for table in source_tables],
        "destination_table": into and parse_table_name(into),
        **fields,
    }


def table(name: str, age: float = 1000, **fields) -> dict:
    created_ms = (timestamp_days_ago(age) - datetime(1970, 1, 1)) // timedelta(
        milliseconds=1
    )
    return {
        **parse_table_name(name),
        "creation_time": created_ms,
        "size_bytes": 10**9,
        "type": 1,
        **fields,
    }


def columns(name: str, *string_columns: str, **typed_columns: str) -> list[dict]:
    column_types = {**dict.fromkeys(string_columns, "STRING"), **typed_columns}
    table_key = parse_table_name(name, CATALOG_KEY)
    return [
        {
            **table_key,
            "column_name": column,
            "ordinal_position": position,
            "data_type": data_type,
        }
        for position, (column, data_type) in enumerate(column_types.items(), 1)
    ]


def view(name: str, definition: str | None) -> dict:
    return {**parse_table_name(name, CATALOG_KEY), "view_definition": definition}


def write_rows(
    path: Path, input_name: str, rows: list[dict], without: tuple = ()
) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    arrow_table = pa.Table.from_pylist(rows, to_arrow_schema(INPUT_SCHEMAS[input_name]))
    pq.write_table(arrow_table.drop_columns(list(without)), path)


def write_warehouse(folder: Path, **inputs: list[dict]) -> str:
    """Write each input missing from ``folder`` as Parquet; unspecified inputs are written empty."""
    for name in INPUT_SCHEMAS:
        if not (folder / f"{name}.parquet").exists():
            write_rows(folder / f"{name}.parquet", name, inputs.get(name, []))
    return str(folder)
