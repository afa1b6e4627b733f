"""Audit pipeline that builds four reports from a warehouse's job log and catalogs.

::

    job log --> total_logs --+------------------> unused_tables   (with the table catalog)
                             +--> used_columns --> unused_columns  (with the column catalog)

The log is read once; downstream steps read the saved reports. Each report is replaced atomically,
so an interrupted audit leaves all of them readable and can be completed by rerunning it.
Skipped sources are saved alongside the reports as ``skipped_sources``.
"""

import logging
from collections.abc import Callable, Iterable, Iterator, Mapping
from datetime import date

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelflife.functions.aggregates import total
from shelflife.functions.costs import parse_discount
from shelflife.functions.dates import utc_today
from shelflife.functions.names import DATASET_KEY, JOB_KEY, TABLE_KEY
from shelflife.operators.last_calls import total_logs
from shelflife.operators.layout import union_all, repartition_small_scan
from shelflife.operators.unused_columns import MATCH_KEYS, unused_columns
from shelflife.operators.unused_tables import unused_tables
from shelflife.operators.used_columns import used_columns
from shelflife.sources.named_table import ensure_database_folder, publish_table
from shelflife.sources.saved_table import SavedTable
from shelflife.sources.schemas import REPORT_SCHEMAS, conform_to_schema
from shelflife.sources.tolerant_scan import is_read_failure
from shelflife.sources.warehouse import CATALOG_KEY, Warehouse

log = logging.getLogger(__name__)

TABLE_CHECK = "unused_tables"
COLUMN_CHECK = "unused_columns"
CHECKS = (TABLE_CHECK, COLUMN_CHECK)
SKIPPED = "skipped_sources"


class Audit:
    """An audit of ``warehouse`` that saves its reports under ``output``.

    Args:
        checks: ``"unused_tables"``, ``"unused_columns"`` or both. Reports of unselected checks
            are left unchanged.
        discount: the fraction taken off annual costs, as a number or string; 0.05 is five percent.
        as_of: the reference date for computing ages; today by default.
        datasets: ``project_id`` and ``dataset_id`` of the datasets to check; all by default.
            Usage is always computed from the full log.
        match: whether column usage is joined on the table ``"name"`` in any dataset, or on the
            table's ``"full"`` name.

    Raises:
        ValueError: if an argument is invalid, before anything is read or written.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        output: str,
        checks: Iterable[str],
        discount: float | str = 0.0,
        as_of: date | None = None,
        datasets: DataFrame | None = None,
        match: str = "name",
    ):
        self.checks = {checks} if isinstance(checks, str) else set(checks)
        if not self.checks or not self.checks <= set(CHECKS):
            raise ValueError(
                f"name one or both of the checks {CHECKS}, not {sorted(self.checks)}"
            )
        if match not in MATCH_KEYS:
            raise ValueError(f"match must be one of {tuple(MATCH_KEYS)}, not {match!r}")
        self.discount = parse_discount(discount)
        self.as_of = as_of or utc_today()
        self.warehouse = warehouse
        self.output = output
        self.datasets = datasets
        self.match = match
        self._saved_skips: dict[str, str] | None = None

    def run(self) -> dict[str, DataFrame]:
        """Run the selected checks and return the saved reports, keyed by name."""
        return dict(self._steps())

    def run_until(self, report_name: str) -> DataFrame:
        """Run the audit until ``report_name`` is saved, and return that report."""
        for name, report_df in self._steps():
            if name == report_name:
                return report_df
        raise ValueError(
            f"the checks {sorted(self.checks)} give no report {report_name!r}"
        )

    def _steps(self) -> Iterator[tuple[str, DataFrame]]:
        logs_df = self._save("total_logs", self._total_logs)
        yield "total_logs", logs_df
        if TABLE_CHECK in self.checks:
            yield "unused_tables", self._save(
                "unused_tables", self._unused_tables, logs_df
            )
        if COLUMN_CHECK in self.checks:
            used_columns_df = self._save(
                "used_columns",
                used_columns,
                repartition_small_scan(logs_df, *TABLE_KEY),
            )
            yield "used_columns", used_columns_df
            yield "unused_columns", self._save(
                "unused_columns", self._unused_columns, used_columns_df
            )

    def _total_logs(self) -> DataFrame:
        jobs_df = self.warehouse.jobs(
            required=[*JOB_KEY, "start_time", "query", "referenced_tables"]
        )
        return total_logs(jobs_df)

    def _unused_tables(self, logs_df: DataFrame) -> DataFrame:
        tables_df = self.warehouse.tables(
            required=[*TABLE_KEY, "creation_time", "size_bytes"]
        )
        return unused_tables(
            self._in_scope(tables_df), logs_df, self.as_of, self.discount
        )

    def _unused_columns(self, used_columns_df: DataFrame) -> DataFrame:
        columns_df = self.warehouse.columns(required=[*CATALOG_KEY, "column_name"])
        return unused_columns(
            self._in_scope(columns_df), used_columns_df, self.as_of, self.match
        )

    def _in_scope(self, catalog_df: DataFrame) -> DataFrame:
        if self.datasets is None:
            return catalog_df
        return catalog_df.join(self.datasets, DATASET_KEY, "semi")

    def _save(
        self,
        report_name: str,
        build_report: Callable[..., DataFrame],
        *inputs: DataFrame,
    ) -> DataFrame:
        """Build and save a report. On a read failure, retry without the damaged sources."""
        table = SavedTable(self.warehouse.spark, f"{self.output}/{report_name}")
        try:
            table.replace(
                conform_to_schema(build_report(*inputs), REPORT_SCHEMAS[report_name])
            )
        except (PySparkException, Py4JJavaError) as error:
            if not (is_read_failure(error) and self.warehouse.skip_damaged_sources()):
                raise
            log.warning(
                "Repeating %s without damaged sources; see %s", report_name, SKIPPED
            )
            return self._save(report_name, build_report, *inputs)
        log.info("Saved %s", table.path)
        self._save_skipped()
        return table.read()

    def _save_skipped(self) -> None:
        """Save the skipped sources if they have changed.

        An empty list is written only in ``listed`` mode, or to overwrite a previous list.
        """
        warehouse = self.warehouse
        table = SavedTable(warehouse.spark, f"{self.output}/{SKIPPED}")
        is_required = warehouse.skipped or warehouse.listed or table.exists()
        if is_required and self._saved_skips != warehouse.skipped:
            table.replace(warehouse.skipped_sources())
            self._saved_skips = dict(warehouse.skipped)


def audit_tables(
    spark: SparkSession,
    inputs: Mapping[str, str],
    database: str,
    checks: Iterable[str],
    **options,
) -> None:
    """Run an audit on the tables named in ``inputs`` and publish the reports to ``database``.

    ``options`` are passed through to ``Audit``.
    """
    output = f"{ensure_database_folder(spark, database)}/_audit"
    Audit(Warehouse(spark, inputs=inputs), output, checks, **options).run()
    register_report_tables(spark, output, database)


def read_report(spark: SparkSession, output: str, report_name: str) -> DataFrame:
    """Read the latest version of a report saved under ``output``."""
    return SavedTable(spark, f"{output}/{report_name}").read()


def register_report_tables(spark: SparkSession, output: str, database: str) -> None:
    """Publish each report saved under ``output`` as a regular table in ``database``."""
    for report_name in [*REPORT_SCHEMAS, SKIPPED]:
        if (table := SavedTable(spark, f"{output}/{report_name}")).exists():
            publish_table(table.read(), database, report_name)


def summarise_reports(reports: dict[str, DataFrame]) -> DataFrame:
    """Return each report's row count, date range and, for ``unused_tables``, total annual cost."""

    def summarise(report_name: str, report_df: DataFrame) -> DataFrame:
        has_cost = report_name == "unused_tables"
        date_col = "last_modified_date" if has_cost else "last_run_date"
        return report_df.agg(
            F.lit(report_name).alias("report"),
            F.count("*").alias("row_count"),
            F.min(date_col).alias("first_date"),
            F.max(date_col).alias("last_date"),
            (total("annual_cost") if has_cost else F.lit(None))
            .cast("double")
            .alias("annual_cost"),
        )

    return union_all(
        summarise(report_name, report_df) for report_name, report_df in reports.items()
    )
