"""Declared schemas for the metadata tables and the audit reports."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

_TEXT = StringType()
_DATE = DateType()
_TIME = TimestampNTZType()
_INT = IntegerType()
_LONG = LongType()
_DOUBLE = DoubleType()


def _build_struct(**fields: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


_TABLE_NAME_FIELDS = {"project_id": _TEXT, "dataset_id": _TEXT, "table_id": _TEXT}
_CATALOG_NAME_FIELDS = {
    "table_catalog": _TEXT,
    "table_schema": _TEXT,
    "table_name": _TEXT,
}

TABLE_NAME_SCHEMA = _build_struct(**_TABLE_NAME_FIELDS)

INPUT_SCHEMAS = {
    "job_log": _build_struct(
        job_id=_TEXT,
        job_project=_TEXT,
        user_email=_TEXT,
        job_type=_TEXT,
        statement_type=_TEXT,
        start_time=_TIME,
        end_time=_TIME,
        query=_TEXT,
        referenced_tables=ArrayType(TABLE_NAME_SCHEMA),
        destination_table=TABLE_NAME_SCHEMA,
        total_bytes_processed=_LONG,
        error_reason=_TEXT,
        logged_at=_TIME,
    ),
    "warehouse_tables": _build_struct(
        **_TABLE_NAME_FIELDS,
        creation_time=_LONG,
        row_count=_LONG,
        size_bytes=_LONG,
        type=_INT,
    ),
    "warehouse_columns": _build_struct(
        **_CATALOG_NAME_FIELDS,
        column_name=_TEXT,
        ordinal_position=_LONG,
        data_type=_TEXT,
    ),
    "warehouse_projects": _build_struct(
        project_id=_TEXT, project_number=_LONG, friendly_name=_TEXT
    ),
    "warehouse_datasets": _build_struct(
        project_id=_TEXT, dataset_id=_TEXT, data_location=_TEXT, environment=_TEXT
    ),
    "view_definitions": _build_struct(**_CATALOG_NAME_FIELDS, view_definition=_TEXT),
    "table_snapshots": _build_struct(
        snapshot_date=_DATE,
        **_TABLE_NAME_FIELDS,
        creation_time=_LONG,
        size_bytes=_LONG,
        type=_INT,
    ),
    "job_export_lines": _build_struct(line_id=_LONG, file_name=_TEXT, payload=_TEXT),
}

EXPORTED_JOB_SCHEMA = _build_struct(
    job_project=_TEXT,
    job_id=_TEXT,
    user_email=_TEXT,
    job_type=_TEXT,
    start_time=_TEXT,
    query=_TEXT,
    referenced_tables=ArrayType(TABLE_NAME_SCHEMA),
)

REPORT_SCHEMAS = {
    "total_logs": _build_struct(
        user_email=_TEXT,
        job_type=_TEXT,
        last_run_date=_DATE,
        **_TABLE_NAME_FIELDS,
        query=_TEXT,
        last_call=_LONG,
    ),
    "unused_tables": _build_struct(
        full_table=_TEXT,
        last_modified_date=_DATE,
        severity_groups=_TEXT,
        size_gb=_DOUBLE,
        monthly_cost=_DOUBLE,
        annual_cost=_DOUBLE,
        last_called_by=_TEXT,
        **_TABLE_NAME_FIELDS,
        type=_TEXT,
        creation_date=_DATE,
    ),
    "used_columns": _build_struct(
        dataset_id=_TEXT,
        project_id=_TEXT,
        table_id=_TEXT,
        column_name=_TEXT,
        last_run_date=_DATE,
    ),
    "unused_columns": _build_struct(
        table_name=_TEXT, column_name=_TEXT, last_run_date=_DATE, severity_group=_TEXT
    ),
}

SKIPPED_SOURCES_SCHEMA = "item string, source string, status string, reason string"


class SchemaError(ValueError):
    """Raised when an input is missing a required column or a column has an incompatible type."""


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the columns of ``schema`` in order and cast them to its types."""
    return df.select(*schema.names).to(schema)


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as empty."""
    return spark.createDataFrame([], schema).limit(0)


def create_literal_df(spark: SparkSession, schema: str, rows: list[tuple]) -> DataFrame:
    """Create a small DataFrame embedded in the query plan, to avoid starting Python workers."""
    parsed_schema = StructType.fromDDL(schema)
    records = [dict(zip(parsed_schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(parsed_schema))
    )


def _is_compatible_type(actual: DataType, declared: DataType) -> bool:
    if isinstance(declared, StructType):
        return isinstance(actual, StructType) and not find_schema_problems(
            actual, declared
        )
    if isinstance(declared, ArrayType):
        return isinstance(actual, ArrayType) and _is_compatible_type(
            actual.elementType, declared.elementType
        )
    return actual == declared or (actual, declared) in [
        (TimestampType(), _TIME),
        (_INT, _LONG),
    ]


def find_schema_problems(
    actual: StructType, declared: StructType, allow_missing: bool = False
) -> list[str]:
    """List incompatibilities with the declared schema, ignoring column order and extra columns."""
    problems = []
    for field in declared:
        if field.name not in actual.names:
            if not allow_missing:
                problems.append(f"{field.name} is missing")
        elif not _is_compatible_type(actual[field.name].dataType, field.dataType):
            actual_type = actual[field.name].dataType.simpleString()
            problems.append(
                f"{field.name} is {actual_type}, not {field.dataType.simpleString()}"
            )
    return problems


def apply_declared_schema(
    df: DataFrame, declared: StructType, required: Sequence[str] = ()
) -> DataFrame:
    """Apply a schema as a Parquet reader would: missing columns are null and timestamps are UTC."""
    problems = find_schema_problems(df.schema, declared, allow_missing=True)
    problems += [f"{name} is missing" for name in required if name not in df.columns]
    if problems:
        raise SchemaError("; ".join(problems))

    def build_column(field: StructField) -> Column:
        if field.name not in df.columns:
            return F.lit(None).cast(field.dataType)
        if df.schema[field.name].dataType == TimestampType():
            since_epoch = f"unix_micros({field.name}) * INTERVAL 1 MICROSECOND"
            return F.expr(f"TIMESTAMP_NTZ '1970-01-01' + {since_epoch}")
        return F.col(field.name)

    return df.select(*(build_column(field).alias(field.name) for field in declared)).to(
        declared
    )
