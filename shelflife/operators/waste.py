"""Aggregate and attribute the cost of unused storage, and rank potential savings.

``unused_tables`` arguments take the output of the function of the same name: the report rows
with their exact ``size_bytes``.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelflife.functions.aggregates import first_by, nulls_last_key, total
from shelflife.functions.costs import annual_cost, monthly_cost
from shelflife.functions.dates import QUARTER, age_days, creation_date
from shelflife.functions.names import DATASET_KEY, TABLE_KEY, ascii_lower
from shelflife.functions.severity import NEVER_USED
from shelflife.operators.accesses import (
    get_distinct_accesses,
    get_last_access_dates,
    get_raw_accesses,
    filter_started_since,
)
from shelflife.operators.ranking import with_running_total

UNKNOWN_CALLER = "(unknown)"


def waste_rollup(unused_tables: DataFrame) -> DataFrame:
    """Roll up totals by dataset, by project and overall, per severity and for ``any`` severity."""
    scopes = [DATASET_KEY, ["project_id"], []]
    groupings = [
        [*scope, *severity]
        for scope in scopes
        for severity in (["severity_groups"], [])
    ]
    level = (
        F.when(F.col("dataset_id").isNotNull(), "dataset")
        .when(F.col("project_id").isNotNull(), "project")
        .otherwise("all")
    )
    totals = unused_tables.groupingSets(groupings, *DATASET_KEY, "severity_groups").agg(
        F.count("*").alias("table_count"),
        total("size_bytes").alias("size_bytes"),
        total("annual_cost").alias("annual_cost"),
    )
    labelled = totals.fillna("any", ["severity_groups"])
    return labelled.select(
        level.alias("level"), "*", annual_cost().alias("exact_annual_cost")
    )


def aggregate_waste_by_caller(unused_tables: DataFrame) -> DataFrame:
    """Aggregate unused tables by the user who last queried them."""
    caller = F.coalesce(ascii_lower("last_called_by"), F.lit(UNKNOWN_CALLER))
    costliest_table = first_by(
        "full_table", nulls_last_key(-F.col("annual_cost")), "full_table"
    )
    return unused_tables.groupBy(caller.alias("caller")).agg(
        F.count("*").alias("table_count"),
        F.count_distinct(*DATASET_KEY).alias("dataset_count"),
        F.count_if(F.col("severity_groups") == NEVER_USED).alias("never_used"),
        total("size_gb").alias("size_gb"),
        total("annual_cost").alias("annual_cost"),
        costliest_table.alias("costliest_table"),
    )


def get_largest_per_project(unused_tables: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` largest unused tables in each project.

    Each task keeps only its local top N before the shuffle.
    """
    size_window = Window.partitionBy("project_id").orderBy(
        F.desc("size_bytes"), *TABLE_KEY[1:]
    )
    ranked = unused_tables.filter("size_bytes > 0").select(
        "project_id",
        F.row_number().over(size_window).alias("size_rank"),
        "dataset_id",
        "table_id",
        "size_bytes",
        "severity_groups",
        "annual_cost",
        "last_called_by",
    )
    return ranked.filter(F.col("size_rank") <= top_n)


def savings_pareto(unused_tables: DataFrame) -> DataFrame:
    """Rank unused tables by size with cumulative savings, flagging the first 80% of savings."""
    non_empty = unused_tables.filter("size_bytes > 0").select(*TABLE_KEY, "size_bytes")
    ranked = with_running_total(
        non_empty, "size_bytes", F.desc("size_bytes"), *TABLE_KEY
    )
    running_total = F.col("running_total")
    grand_total = F.col("grand_total")
    preceding_total = (running_total - F.col("size_bytes")).cast("decimal(20)")
    return ranked.select(
        *TABLE_KEY,
        F.col("position").alias("size_rank"),
        "size_bytes",
        running_total.alias("running_bytes"),
        annual_cost("running_total").alias("running_annual_cost"),
        (running_total / grand_total).alias("running_share"),
        (preceding_total * 100 < grand_total.cast("decimal(20)") * 80).alias(
            "in_first_80"
        ),
    )


def unused_datasets(jobs: DataFrame, tables: DataFrame, as_of: date) -> DataFrame:
    """Return datasets with no new tables and no accesses to any table name in the last 90 days."""
    last_access = (
        get_raw_accesses(jobs)
        .groupBy(DATASET_KEY)
        .agg(F.max("access_date").alias("last_access_date"))
    )
    datasets = tables.groupBy(DATASET_KEY).agg(
        F.count("*").alias("table_count"),
        total("size_bytes").alias("size_bytes"),
        F.max(creation_date()).alias("newest_creation_date"),
    )
    return (
        datasets.join(last_access, DATASET_KEY, "left")
        .filter(
            F.greatest("last_access_date", "newest_creation_date") < as_of - QUARTER
        )
        .select(
            *DATASET_KEY,
            "table_count",
            "size_bytes",
            monthly_cost().alias("monthly_cost"),
            "last_access_date",
            "newest_creation_date",
        )
    )


def idle_threshold_savings(
    jobs: DataFrame,
    tables: DataFrame,
    as_of: date,
    thresholds: Sequence[int] = (30, 90, 180),
) -> DataFrame:
    """Compute annual savings per project from dropping tables idle beyond each threshold (days)."""
    idle_days = age_days(F.greatest(creation_date(), "last_access_date"), as_of)
    is_droppable = idle_days > F.col("threshold_days")
    return (
        tables.join(get_last_access_dates(jobs), TABLE_KEY, "left")
        .withColumn("threshold_days", F.explode(F.lit(list(thresholds))))
        .groupBy("project_id", "threshold_days")
        .agg(
            F.count_if(is_droppable).alias("table_count"),
            total(F.when(is_droppable, F.col("size_bytes"))).alias("size_bytes"),
        )
        .withColumn("annual_saving", annual_cost())
    )


def storage_chargeback(jobs: DataFrame, tables: DataFrame, as_of: date) -> DataFrame:
    """Allocate each table's cost to the projects that recently read it, or to its owner if idle."""
    read_count = F.col("count")
    shares = (
        get_distinct_accesses(filter_started_since(jobs, as_of - QUARTER))
        .groupBy(*TABLE_KEY, "job_project")
        .count()
        .withColumn(
            "share", read_count / F.sum(read_count).over(Window.partitionBy(TABLE_KEY))
        )
    )
    return (
        tables.join(shares, TABLE_KEY, "left")
        .groupBy(
            F.col("project_id").alias("owner_project"),
            F.coalesce("job_project", "project_id").alias("charged_project"),
            F.nvl2("share", F.lit("used"), F.lit("idle")).alias("basis"),
        )
        .agg(
            F.count("*").alias("table_count"),
            total(monthly_cost() * F.coalesce("share", F.lit(1.0))).alias(
                "monthly_cost"
            ),
        )
    )
