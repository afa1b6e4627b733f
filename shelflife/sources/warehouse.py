"""Read a warehouse's metadata from a Parquet folder, named tables or DataFrames."""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelflife.functions.names import DATASET_KEY, TABLE_KEY
from shelflife.sources.files import child_names
from shelflife.sources.schemas import (
    INPUT_SCHEMAS,
    SKIPPED_SOURCES_SCHEMA,
    SchemaError,
    apply_declared_schema,
    find_schema_problems,
    create_literal_df,
)
from shelflife.sources.tolerant_scan import (
    MISSING_SOURCE_REASON,
    Scan,
    SourceName,
    find_corrupt_sources,
    scan_sources,
)

# Partition columns of the inputs that may be stored as one source per project or dataset.
SOURCE_KEYS = {
    "job_log": ["job_project"],
    "warehouse_tables": ["project_id", "dataset_id"],
    "warehouse_columns": ["table_catalog", "table_schema"],
}
CATALOG_KEY = ["table_catalog", "table_schema", "table_name"]
_TO_TABLE_KEY = dict(zip(CATALOG_KEY, TABLE_KEY))


class Warehouse:
    """Reads ``<folder>/<input>.parquet``, a file or a folder, with the input's declared schema.

    ``inputs`` provides a table name or a DataFrame for any input that is not in the folder.

    When an input is partitioned by project or dataset, unreadable sources are skipped, and
    ``skipped`` records the reason for each. With ``listed``, only the sources in the project and
    dataset listings are read, and missing ones are also recorded. Otherwise, an input with no
    readable source raises an error: continuing without the log would make every table look unused.

    A declared schema silently reads a missing column as nulls. Columns passed as ``required`` are
    validated instead, and a ``SchemaError`` lists any that are missing or have the wrong type.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str | None = None,
        inputs: Mapping[str, str | DataFrame] | None = None,
        listed: bool = False,
    ):
        self.spark = spark
        self.inputs = dict(inputs or {})
        self.listed = listed
        if unknown := self.inputs.keys() - INPUT_SCHEMAS.keys():
            raise ValueError(
                f"unknown inputs {sorted(unknown)}; expected some of {list(INPUT_SCHEMAS)}"
            )
        self.folder = folder and str(folder).rstrip("/")
        self.skipped: dict[str, str] = {}
        self._scans: dict[str, Scan] = {}

    def path(self, name: str) -> str:
        """Return the Parquet path of an input."""
        if self.folder is None:
            raise ValueError(
                f"the input {name} was not given, and there is no folder to look in"
            )
        return f"{self.folder}/{name}.parquet"

    def jobs(self, required: Sequence[str] = ()) -> DataFrame:
        """Return the job logs of all projects. A job may have duplicate rows."""
        return self._read("job_log", required)

    def tables(self, required: Sequence[str] = ()) -> DataFrame:
        """Return the table catalog, one row per table."""
        return self._read("warehouse_tables", required)

    def columns(self, required: Sequence[str] = ()) -> DataFrame:
        """Return the column catalog, keyed like the table catalog. May contain duplicates."""
        return self._read("warehouse_columns", required).withColumnsRenamed(
            _TO_TABLE_KEY
        )

    def views(self, required: Sequence[str] = ()) -> DataFrame:
        """Return one row per view with its SQL definition, keyed like the table catalog."""
        return self._read("view_definitions", required).withColumnsRenamed(
            _TO_TABLE_KEY
        )

    def projects(self) -> DataFrame:
        """Return the project listing."""
        return self._read("warehouse_projects")

    def datasets(self) -> DataFrame:
        """Return the dataset listing."""
        return self._read("warehouse_datasets")

    def snapshots(self, required: Sequence[str] = ()) -> DataFrame:
        """Return historical snapshots of the table catalog, one row per snapshot date and table."""
        return self._read("table_snapshots", required).distinct()

    def export_lines(self) -> DataFrame:
        """Return the raw lines of the job export files."""
        return self._read("job_export_lines")

    def on(self, day: date) -> "Warehouse":
        """Return a point-in-time view of the warehouse as of an earlier snapshot date."""
        return _SnapshotWarehouse(self, day)

    def skip_damaged_sources(self) -> bool:
        """Fully scan the partitioned inputs in use and skip corrupt sources; return True if any."""
        previous_skip_count = len(self.skipped)
        for name, scan in list(self._scans.items()):
            if corrupt_sources := find_corrupt_sources(
                self.spark, self.path(name), SOURCE_KEYS[name], scan
            ):
                self._note_skipped(name, corrupt_sources)
                self._scan(
                    name,
                    [source for source in scan.paths if source not in corrupt_sources],
                )
        return len(self.skipped) > previous_skip_count

    def skipped_sources(self) -> DataFrame:
        """Return ``skipped`` as a DataFrame, with each source's ``status``: missing or unreadable."""
        rows = [
            (
                *source.split(":", 1),
                "missing" if reason == MISSING_SOURCE_REASON else "unreadable",
                reason,
            )
            for source, reason in self.skipped.items()
        ]
        return create_literal_df(self.spark, SKIPPED_SOURCES_SCHEMA, rows)

    def _read(self, name: str, required: Sequence[str] = ()) -> DataFrame:
        if name in self.inputs:
            table_or_df = self.inputs[name]
            input_df = (
                self.spark.table(table_or_df)
                if isinstance(table_or_df, str)
                else table_or_df
            )
            df = apply_declared_schema(input_df, INPUT_SCHEMAS[name], required)
        else:
            df = self._read_files(name, required)
        needs_listing_filter = (
            self.listed and name in SOURCE_KEYS and name not in self._scans
        )
        return self._listed_rows(name, df) if needs_listing_filter else df

    def _listing(self, name: str) -> DataFrame:
        """Return an input's listed sources, using its partition column names."""
        listing_df = self.projects().select("project_id")
        keys = SOURCE_KEYS[name]
        if len(keys) > 1:
            listing_df = (
                self.datasets()
                .select(DATASET_KEY)
                .join(listing_df, "project_id", "semi")
            )
        return listing_df.distinct().toDF(*keys)

    def _listed_rows(self, name: str, df: DataFrame) -> DataFrame:
        listing_df = self._listing(name)
        keys = SOURCE_KEYS[name]
        missing_sources = listing_df.join(
            df.select(keys).distinct(), keys, "anti"
        ).collect()
        self._note_skipped(name, dict.fromkeys(missing_sources, MISSING_SOURCE_REASON))
        return df.join(listing_df, keys, "semi").select(df.columns)

    def _read_files(self, name: str, required: Sequence[str]) -> DataFrame:
        path = self.path(name)
        scan = self._split_scan(name)
        problems = []
        df = (
            scan.rows
            if scan
            else self.spark.read.schema(INPUT_SCHEMAS[name]).parquet(path)
        )
        if scan and scan.paths:
            problems = [
                f"{column} is missing"
                for column in required
                if column not in scan.columns
            ]
        elif required and not scan:
            stored_schema = self.spark.read.parquet(path, mergeSchema=True).schema
            problems = find_schema_problems(stored_schema, df.select(*required).schema)
        if problems:
            raise SchemaError(f"{path}: {'; '.join(problems)}")
        return df

    def _split_scan(self, name: str) -> Scan | None:
        """Return the memoized scan of an input's readable sources, or None if unpartitioned."""
        path = self.path(name)
        keys = SOURCE_KEYS.get(name)
        if (
            name not in self._scans
            and keys
            and child_names(self.spark, path, f"{keys[0]}=*")
        ):
            source_names = (
                list(map(tuple, self._listing(name).collect())) if self.listed else None
            )
            self._scan(name, source_names)
        return self._scans.get(name)

    def _scan(self, name: str, source_names: list[SourceName] | None) -> None:
        scan = scan_sources(
            self.spark,
            self.path(name),
            SOURCE_KEYS[name],
            INPUT_SCHEMAS[name],
            source_names,
        )
        if not scan.paths and not self.listed:
            raise OSError(f"no source in {self.path(name)} can be read")
        self._note_skipped(name, scan.skipped)
        self._scans[name] = scan

    def _note_skipped(self, name: str, reasons: Mapping[SourceName, str]) -> None:
        self.skipped |= {
            f"{name}:{'.'.join(source)}": reason for source, reason in reasons.items()
        }


class _SnapshotWarehouse(Warehouse):
    def __init__(self, warehouse: Warehouse, day: date):
        super().__init__(
            warehouse.spark, warehouse.folder, warehouse.inputs, warehouse.listed
        )
        self.day = day

    def jobs(self, required: Sequence[str] = ()) -> DataFrame:
        return super().jobs(required).filter(F.col("start_time") < self.day)

    def tables(self, required: Sequence[str] = ()) -> DataFrame:
        snapshot_df = self.snapshots(required).filter(
            F.col("snapshot_date") == self.day
        )
        return snapshot_df.drop("snapshot_date")
