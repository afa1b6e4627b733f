"""Defaults and helpers shared by the plans."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from shelflife.functions.dates import month_start
from shelflife.functions.names import JOB_KEY
from shelflife.operators.last_calls import get_last_calls
from shelflife.operators.layout import repartition_small_scan
from shelflife.operators.unused_tables import unused_tables
from shelflife.sources.saved_table import SavedTable
from shelflife.sources.scratch import create_scratch_folder
from shelflife.sources.warehouse import Warehouse

# Plans compute ages relative to a fixed date by default, so results are reproducible.
# The CLI always passes a date, which defaults to today.
AUDIT_DATE = date(2024, 7, 1)


def previous_audit_date(as_of: date) -> date:
    """Return the latest month start before ``as_of``, the date of the last snapshot and audit."""
    return month_start(as_of - timedelta(days=1))


def resolve_output_folder(spark: SparkSession, output: str | None) -> str:
    """Return ``output`` if provided, otherwise a new scratch folder."""
    return output or create_scratch_folder(spark, "output")


def save_and_reload(df: DataFrame, output: str | None, name: str) -> DataFrame:
    """Overwrite the table ``name`` in the output folder with ``df`` and read it back."""
    spark = df.sparkSession
    table = SavedTable(spark, f"{resolve_output_folder(spark, output)}/{name}")
    table.replace(df)
    return table.read()


def load_repartitioned_jobs(warehouse: Warehouse) -> DataFrame:
    """Load the job log, partitioned to use all cores even if it is a single small file."""
    return repartition_small_scan(warehouse.jobs(), *JOB_KEY)


def find_unused_tables(warehouse: Warehouse, as_of: date) -> DataFrame:
    """Run the table check directly on the job log, without saving any reports."""
    return unused_tables(warehouse.tables(), get_last_calls(warehouse.jobs()), as_of)
