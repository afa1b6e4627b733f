"""Detect never-used and stale tables and compute their storage cost."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelflife.functions.costs import billed_annual_cost, bytes_to_gb, monthly_cost
from shelflife.functions.dates import creation_date
from shelflife.functions.names import TABLE_KEY, full_name, type_label
from shelflife.functions.severity import NEVER_CALLED_DATE, table_severity
from shelflife.operators.last_calls import get_last_call_per_table


def unused_tables(
    tables: DataFrame, last_calls: DataFrame, as_of: date, discount: float = 0.0
) -> DataFrame:
    """Build the ``unused_tables`` report, with the exact ``size_bytes`` as an extra last column.

    ``last_calls`` holds the last calls per log, such as the ``total_logs`` report. The discount
    applies to the annual cost only. ``last_modified_date`` is the date of the last call.
    """
    last_call_date = F.col("last_run_date")
    classified = tables.join(
        get_last_call_per_table(last_calls), TABLE_KEY, "left"
    ).select(
        full_name().alias("full_table"),
        F.coalesce(last_call_date, F.lit(NEVER_CALLED_DATE)).alias(
            "last_modified_date"
        ),
        table_severity(last_call_date, creation_date(), as_of).alias("severity_groups"),
        F.round(bytes_to_gb()).alias("size_gb"),
        F.round(monthly_cost()).alias("monthly_cost"),
        billed_annual_cost(discount=discount).alias("annual_cost"),
        "last_called_by",
        *TABLE_KEY,
        type_label().alias("type"),
        creation_date().alias("creation_date"),
        "size_bytes",
    )
    return classified.filter("severity_groups IS NOT NULL")


def diff_reports(
    old_report: DataFrame, new_report: DataFrame, tables: DataFrame
) -> DataFrame:
    """Diff two ``unused_tables`` reports by table; ``tables`` is the current catalog."""

    def select_findings(report: DataFrame, prefix: str) -> DataFrame:
        return report.selectExpr(
            *TABLE_KEY,
            f"severity_groups AS {prefix}_severity",
            f"annual_cost AS {prefix}_cost",
        )

    old_severity = F.col("old_severity")
    new_severity = F.col("new_severity")
    change_type = (
        F.when(old_severity.isNull(), "new")
        .when(old_severity == new_severity, "same")
        .when(new_severity.isNotNull(), "regraded")
        .when(F.col("in_catalog"), "cleared")
        .otherwise("dropped")
    )
    return (
        select_findings(old_report, "old")
        .join(tables.selectExpr(*TABLE_KEY, "true AS in_catalog"), TABLE_KEY, "left")
        .join(select_findings(new_report, "new"), TABLE_KEY, "full")
        .select(
            *TABLE_KEY,
            old_severity,
            new_severity,
            change_type.alias("change"),
            F.nvl2(new_severity, "new_cost", "old_cost").alias("annual_cost"),
        )
    )
