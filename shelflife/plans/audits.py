"""Plans that run the audit and produce its four reports."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelflife.audit import CHECKS, COLUMN_CHECK, TABLE_CHECK, Audit, summarise_reports
from shelflife.operators.last_calls import get_last_calls_split_at
from shelflife.operators.unused_tables import diff_reports, unused_tables
from shelflife.plans.common import (
    AUDIT_DATE,
    resolve_output_folder,
    previous_audit_date,
)
from shelflife.sources.scratch import checkpoint
from shelflife.sources.warehouse import Warehouse


def _create_audit(
    spark: SparkSession, folder: str, output: str | None, checks, **options
) -> Audit:
    return Audit(
        Warehouse(spark, folder),
        resolve_output_folder(spark, output),
        checks,
        **options
    )


def total_logs_report(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Save the latest query that referenced each table, per project log."""
    return _create_audit(spark, folder, output, CHECKS).run_until("total_logs")


def unused_tables_report(
    spark: SparkSession,
    folder: str,
    as_of: date = AUDIT_DATE,
    output: str | None = None,
) -> DataFrame:
    """Save the report of tables never or not recently used, with size, cost and last caller."""
    return _create_audit(spark, folder, output, TABLE_CHECK, as_of=as_of).run()[
        "unused_tables"
    ]


def used_columns_report(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Save when each column was last referenced, based on the latest queries on its table."""
    return _create_audit(spark, folder, output, COLUMN_CHECK).run_until("used_columns")


def unused_columns_report(
    spark: SparkSession,
    folder: str,
    as_of: date = AUDIT_DATE,
    output: str | None = None,
) -> DataFrame:
    """Save the report of columns not recently referenced, grouping date shards as one table."""
    return _create_audit(spark, folder, output, COLUMN_CHECK, as_of=as_of).run()[
        "unused_columns"
    ]


def unused_columns_by_full_name(
    spark: SparkSession,
    folder: str,
    as_of: date = AUDIT_DATE,
    output: str | None = None,
) -> DataFrame:
    """Save the unused columns report, ignoring usage of same-named tables in other datasets."""
    audit = _create_audit(
        spark, folder, output, COLUMN_CHECK, as_of=as_of, match="full"
    )
    return audit.run()["unused_columns"]


def audit_run(
    spark: SparkSession,
    folder: str,
    as_of: date = AUDIT_DATE,
    output: str | None = None,
) -> DataFrame:
    """Run both checks, save all four reports and return a summary of them."""
    return summarise_reports(
        _create_audit(spark, folder, output, CHECKS, as_of=as_of).run()
    )


def audit_tables_with_discount(
    spark: SparkSession,
    folder: str,
    as_of: date = AUDIT_DATE,
    output: str | None = None,
    discount: float | str = "0.05",
) -> DataFrame:
    """Run only the table check, with a negotiated discount on the annual cost."""
    audit = _create_audit(
        spark, folder, output, TABLE_CHECK, as_of=as_of, discount=discount
    )
    return audit.run()["unused_tables"]


def audit_columns_for_datasets(
    spark: SparkSession,
    folder: str,
    as_of: date = AUDIT_DATE,
    output: str | None = None,
    environment: str = "prod",
) -> DataFrame:
    """Run only the column check, on the datasets of one environment."""
    datasets_df = (
        Warehouse(spark, folder).datasets().filter(F.col("environment") == environment)
    )
    audit = _create_audit(
        spark, folder, output, COLUMN_CHECK, as_of=as_of, datasets=datasets_df
    )
    return audit.run()["unused_columns"]


def audit_rerun_after_stop(
    spark: SparkSession,
    folder: str,
    as_of: date = AUDIT_DATE,
    output: str | None = None,
) -> DataFrame:
    """Simulate recovery by interrupting and rerunning an audit that replaces last month's reports.

    The later audit is interrupted after it replaces ``total_logs``, leaving a mix of reports from
    both months. Returns the row count of each report after each completed audit.
    """
    warehouse = Warehouse(spark, folder)
    output = resolve_output_folder(spark, output)

    def run_and_count(audit: Audit) -> DataFrame:
        counts_df = summarise_reports(audit.run())
        return counts_df.select(
            F.lit(audit.as_of).alias("as_of"), "report", "row_count"
        )

    last_month = previous_audit_date(as_of)
    previous_df = run_and_count(
        Audit(warehouse.on(last_month), output, CHECKS, as_of=last_month)
    )
    Audit(warehouse, output, CHECKS, as_of=as_of).run_until("total_logs")
    return previous_df.union(
        run_and_count(Audit(warehouse, output, CHECKS, as_of=as_of))
    )


def unused_tables_changes(
    spark: SparkSession, folder: str, as_of: date = AUDIT_DATE
) -> DataFrame:
    """Compare this month's unused tables with last month's to show new and resolved findings."""
    warehouse = Warehouse(spark, folder)
    last_month = previous_audit_date(as_of)
    calls_df = checkpoint(get_last_calls_split_at(warehouse.jobs(), last_month))
    previous_calls_df = calls_df.filter(F.col("last_run_date") < last_month)
    old_df = unused_tables(
        warehouse.on(last_month).tables(), previous_calls_df, last_month
    )
    return diff_reports(
        old_df, unused_tables(warehouse.tables(), calls_df, as_of), warehouse.tables()
    )
