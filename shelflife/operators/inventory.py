"""Cross-checks for the unused-table audit: omissions, blind spots and past false positives."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelflife.functions.aggregates import total
from shelflife.functions.costs import monthly_cost
from shelflife.functions.dates import HALF_YEAR, MONTH, QUARTER, age_days, creation_date
from shelflife.functions.names import (
    DATASET_KEY,
    JOB_KEY,
    TABLE_KEY,
    is_wildcard,
    type_label,
)
from shelflife.functions.severity import table_severity
from shelflife.operators.accesses import (
    get_access_dates,
    get_last_access_dates,
    get_raw_accesses,
    explode_references,
    start_date,
    filter_started_since,
    get_distinct_writes,
    filter_write_jobs,
)
from shelflife.operators.layout import labels_where, union_all, with_presence
from shelflife.operators.wildcards import match_wildcard_tables, with_reference_names
from shelflife.sources.scratch import checkpoint

# The only storage location covered by the job log.
LOGGED_LOCATION = "US"


def table_inventory(jobs: DataFrame, tables: DataFrame, as_of: date) -> DataFrame:
    """List each table's last access, cost and state (a severity, young, long idle or in use)."""
    last_access = F.col("last_access_date")
    idle_days = age_days(last_access, as_of)
    fallback_state = (
        F.when(last_access.isNull(), "young")
        .when(idle_days > HALF_YEAR.days, "long idle")
        .otherwise("in use")
    )
    state = F.coalesce(
        table_severity(last_access, creation_date(), as_of), fallback_state
    )
    return tables.join(get_last_access_dates(jobs), TABLE_KEY, "left").select(
        *TABLE_KEY,
        type_label().alias("type"),
        creation_date().alias("creation_date"),
        last_access,
        idle_days.alias("idle_days"),
        state.alias("state"),
        monthly_cost().alias("monthly_cost"),
    )


def write_only_tables(jobs: DataFrame, tables: DataFrame, as_of: date) -> DataFrame:
    """Find tables written in the last 90 days that only their writers read, wildcards included."""
    recent_jobs = filter_started_since(jobs, as_of - QUARTER)
    # A referenced name counts as a read of a table unless all jobs using it write to that table.
    destination = F.array("destination_table")
    sole_destination = F.when(
        F.min(destination) == F.max(destination), F.min(destination)[0]
    )
    references = explode_references(recent_jobs, "destination_table").dropna(
        subset=TABLE_KEY
    )
    referenced_names = checkpoint(
        references.groupBy(TABLE_KEY).agg(sole_destination.alias("spared"))
    )
    read_tables = (
        with_reference_names(tables.select(TABLE_KEY), referenced_names)
        .join(
            referenced_names.withColumnRenamed("table_id", "called_as"),
            [*DATASET_KEY, "called_as"],
        )
        .filter(~F.col("spared").eqNullSafe(F.struct(*TABLE_KEY)))
    )
    write_stats = (
        get_distinct_writes(
            recent_jobs, start_date("write_date"), "total_bytes_processed"
        )
        .groupBy(TABLE_KEY)
        .agg(
            F.count("*").alias("write_count"),
            F.max("write_date").alias("last_write_date"),
            total("total_bytes_processed").alias("bytes_processed"),
        )
    )
    table_costs = tables.select(
        *TABLE_KEY, F.zeroifnull(monthly_cost()).alias("monthly_cost")
    )
    return write_stats.join(table_costs, TABLE_KEY).join(read_tables, TABLE_KEY, "anti")


def find_stale_tables_in_use(
    jobs: DataFrame, tables: DataFrame, as_of: date, min_write_days: int = 5
) -> DataFrame:
    """Find tables whose regular writes have stopped but that were still read in the last 30 days.

    A table written on at least ``min_write_days`` dates is overdue once it has gone without a write
    for more than twice its longest previous gap. Only reads after that due date are counted.
    """
    write_date = F.col("write_date")
    gap_days = F.datediff(
        write_date,
        F.lag(write_date).over(Window.partitionBy(TABLE_KEY).orderBy(write_date)),
    )
    overdue_tables = checkpoint(
        filter_write_jobs(jobs)
        .select("destination_table.*", start_date("write_date"))
        .distinct()
        .withColumn("gap", gap_days)
        .groupBy(TABLE_KEY)
        .agg(
            F.count("*").alias("write_days"),
            F.max("gap").alias("longest_gap"),
            F.max(write_date).alias("last_write_date"),
        )
        .withColumn("due_date", F.expr("last_write_date + 2 * longest_gap"))
        .filter((F.col("write_days") >= min_write_days) & (F.col("due_date") < as_of))
        .join(tables, TABLE_KEY, "semi")
    )
    return (
        get_raw_accesses(filter_started_since(jobs, as_of - MONTH), *JOB_KEY)
        .join(overdue_tables, TABLE_KEY)
        .filter("access_date > due_date")
        .distinct()
        .groupBy(overdue_tables.columns)
        .agg(
            F.count("*").alias("stale_reads"),
            F.max("access_date").alias("last_access_date"),
        )
    )


def find_dangling_references(
    jobs: DataFrame, tables: DataFrame, snapshots: DataFrame, projects: DataFrame
) -> DataFrame:
    """Find accessed table names missing from the catalog, each with the most likely reason."""
    dangling_refs = (
        get_raw_accesses(jobs, *JOB_KEY, "user_email")
        .join(tables, TABLE_KEY, "anti")
        .distinct()
        .groupBy(TABLE_KEY)
        .agg(
            F.count("*").alias("access_count"),
            F.count_distinct("user_email").alias("user_count"),
            F.max("access_date").alias("last_access_date"),
        )
        .transform(with_presence, snapshots, TABLE_KEY, "once_listed")
        .transform(with_presence, tables, DATASET_KEY, "known_dataset")
        .transform(with_presence, projects, ["project_id"], "own_project")
    )
    reason = (
        F.when(is_wildcard(), "wildcard")
        .when(~F.col("own_project"), "foreign project")
        .when(F.col("once_listed"), "left the catalog")
        .when(~F.col("known_dataset"), "unknown dataset")
        .otherwise("unknown table")
    )
    return dangling_refs.select(
        *TABLE_KEY,
        reason.alias("reason"),
        "access_count",
        "user_count",
        "last_access_date",
    )


def find_blind_spots(
    unused_tables: DataFrame, jobs: DataFrame, datasets: DataFrame, as_of: date
) -> DataFrame:
    """Return one row per table reported as unused and reason it may be a false positive."""
    reported_tables = checkpoint(unused_tables.select(*TABLE_KEY, "severity_groups"))
    recent_jobs = filter_started_since(jobs, as_of - QUARTER)
    reads = explode_references(recent_jobs, F.expr("query IS NULL AS textless"))
    untracked_reads = checkpoint(
        reads.filter(F.col("textless") | is_wildcard()).distinct()
    )
    read_without_query = untracked_reads.filter("textless")
    read_by_wildcard = match_wildcard_tables(reported_tables, untracked_reads)
    written_tables = filter_write_jobs(recent_jobs).select("destination_table.*")
    other_location_datasets = datasets.filter(F.col("data_location") != LOGGED_LOCATION)
    logged_projects = jobs.selectExpr("job_project AS project_id")
    reasons = labels_where(
        {
            "other location": F.col("elsewhere"),
            "no project log": ~F.col("logged"),
            "read without query": F.col("read_without_query"),
            "wildcard read": F.col("read_by_wildcard"),
            "still written": F.col("written"),
        }
    )
    return (
        reported_tables.transform(
            with_presence, read_without_query, TABLE_KEY, "read_without_query"
        )
        .transform(with_presence, read_by_wildcard, TABLE_KEY, "read_by_wildcard")
        .transform(with_presence, written_tables, TABLE_KEY, "written")
        .transform(with_presence, other_location_datasets, DATASET_KEY, "elsewhere")
        .transform(with_presence, logged_projects, ["project_id"], "logged")
        .select(*TABLE_KEY, F.explode(reasons).alias("doubt"), "severity_groups")
    )


def backtest_severity(jobs: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Compute severity as of each snapshot date and count flagged tables used within 30 days."""
    access_dates = checkpoint(get_access_dates(jobs))
    snapshot_date = F.col("snapshot_date")
    eligible_snapshots = snapshots.filter(
        snapshot_date > access_dates.select(F.min("access_date")).scalar()
    )
    # Union snapshots and access dates into one timeline per table to avoid a range join. On the
    # same date the snapshot sorts first, because an audit sees only accesses before its date.
    sort_keys = [F.coalesce(snapshot_date, "access_date"), snapshot_date.isNull()]
    ascending_window = Window.partitionBy(TABLE_KEY).orderBy(*sort_keys)
    descending_window = Window.partitionBy(TABLE_KEY).orderBy(
        *(key.desc() for key in sort_keys)
    )
    severity = table_severity(F.col("last_access"), creation_date(), snapshot_date)
    reused_count = F.count_if(F.datediff("next_access", snapshot_date) < MONTH.days)
    return (
        union_all([eligible_snapshots, access_dates])
        .withColumn("last_access", F.max("access_date").over(ascending_window))
        .withColumn("next_access", F.min("access_date").over(descending_window))
        .withColumn("severity_groups", severity)
        .filter("severity_groups IS NOT NULL")
        .groupBy(snapshot_date, "severity_groups")
        .agg(
            F.count("*").alias("table_count"),
            total("size_bytes").alias("size_bytes"),
            reused_count.alias("reused_tables"),
            (reused_count / F.count("*")).alias("reuse_rate"),
        )
    )
