"""A persisted snapshot of the table catalog that retains dropped tables and tracks changes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelflife.functions.names import TABLE_KEY
from shelflife.operators.catalog_history import (
    DROPPED,
    TRACKED_COLUMNS,
    UNCHANGED,
    diff_catalogs,
)
from shelflife.sources.saved_table import SavedTable


class CatalogSnapshot:
    """Stores one row per table ever seen, with its ``change`` in the last merge involving it."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = SavedTable(spark, path, TABLE_KEY)

    def start_from(self, tables_df: DataFrame) -> None:
        """Overwrite the snapshot with ``tables_df``, marking every table as unchanged."""
        change_exprs = [f"'{UNCHANGED}' AS change", "0L AS size_change"]
        self.table.replace(
            tables_df.selectExpr(*TABLE_KEY, *TRACKED_COLUMNS, *change_exprs)
        )

    def merge(self, tables_df: DataFrame) -> None:
        """Upsert new and changed tables and mark missing ones as dropped; write only the delta."""
        active_df = self.read().filter(F.col("change") != DROPPED)
        unchanged_df = active_df.filter(F.col("change") == UNCHANGED)
        changes_df = diff_catalogs(active_df, tables_df)
        updates_df = changes_df.join(unchanged_df, [*TABLE_KEY, "change"], "anti")
        self.table.merge(updates_df.select(changes_df.columns))

    def read(self) -> DataFrame:
        """Return the current snapshot."""
        return self.table.read()
