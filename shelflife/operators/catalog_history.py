"""Track changes to the table catalog across snapshots."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelflife.functions.aggregates import total
from shelflife.functions.costs import monthly_cost
from shelflife.functions.names import TABLE_KEY

TRACKED_COLUMNS = ["creation_time", "size_bytes", "type"]
DROPPED, UNCHANGED = "dropped", "unchanged"


def get_latest_snapshot(snapshots: DataFrame) -> DataFrame:
    """Return the tables in the most recent snapshot."""
    latest_date = snapshots.select(F.max("snapshot_date")).scalar()
    return snapshots.filter(F.col("snapshot_date") == latest_date).drop("snapshot_date")


def diff_catalogs(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return each table in either catalog with its latest values, ``change`` and ``size_change``."""
    before, after = F.col("was"), F.col("now")
    change_type = (
        F.when(before.isNull(), "created")
        .when(after.isNull(), DROPPED)
        .when(before["creation_time"] != after["creation_time"], "replaced")
        .when(before != after, "updated")
        .otherwise(UNCHANGED)
    )
    return (
        old.select(*TABLE_KEY, F.struct(*TRACKED_COLUMNS).alias("was"))
        .join(
            new.select(*TABLE_KEY, F.struct(*TRACKED_COLUMNS).alias("now")),
            TABLE_KEY,
            "full",
        )
        .select(
            *TABLE_KEY,
            *(F.coalesce(after, before)[name].alias(name) for name in TRACKED_COLUMNS),
            change_type.alias("change"),
            (F.zeroifnull("now.size_bytes") - F.zeroifnull("was.size_bytes")).alias(
                "size_change"
            ),
        )
    )


def _snapshot_dates_literal(snapshots: DataFrame) -> Column:
    """Collect the sorted snapshot dates into an array literal, with at most one entry per day."""
    dates = snapshots.agg(F.sort_array(F.collect_set("snapshot_date"))).first()[0]
    return F.lit(dates).cast("array<date>")


def _next_snapshot_date(snapshot_dates: Column) -> Column:
    return F.get(
        snapshot_dates,
        F.array_position(snapshot_dates, F.col("snapshot_date")).cast("int"),
    )


def build_table_versions(snapshots: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history: one row per run of snapshots with a table present and unchanged.

    ``valid_from`` is the run's first date and ``valid_to`` the next snapshot date after it, if any.
    """
    table_window = Window.partitionBy(TABLE_KEY).orderBy("snapshot_date")
    prev_row = F.lag(F.struct("next_date", *TRACKED_COLUMNS)).over(table_window)
    is_same_version = prev_row.eqNullSafe(
        F.struct(F.col("snapshot_date").alias("next_date"), *TRACKED_COLUMNS)
    )
    return (
        snapshots.withColumn(
            "next_date", _next_snapshot_date(_snapshot_dates_literal(snapshots))
        )
        .withColumn("start", F.when(~is_same_version, F.col("snapshot_date")))
        .withColumn("valid_from", F.max("start").over(table_window))
        .groupBy(*TABLE_KEY, "valid_from", *TRACKED_COLUMNS)
        .agg(F.max_by("next_date", "snapshot_date").alias("valid_to"))
        .select(*TABLE_KEY, "valid_from", "valid_to", *TRACKED_COLUMNS)
    )


def compute_storage_growth(snapshots: DataFrame) -> DataFrame:
    """Compute storage per project and snapshot date, with the bytes added, removed and resized."""
    snapshot_dates = _snapshot_dates_literal(snapshots)
    snapshot_date = F.col("snapshot_date")
    size = F.col("size_bytes")
    table_window = Window.partitionBy(TABLE_KEY).orderBy(snapshot_date)
    in_prev_snapshot = (
        F.lag(_next_snapshot_date(snapshot_dates)).over(table_window) == snapshot_date
    )
    size_before = F.col("size_before")
    project_totals = (
        snapshots.fillna(0, ["size_bytes"])
        .withColumn(
            "size_before", F.when(in_prev_snapshot, F.lag(size).over(table_window))
        )
        .groupBy("project_id", snapshot_date)
        .agg(
            F.struct(
                F.count("*").alias("table_count"),
                total(size).alias("size_bytes"),
                total(F.when(size_before.isNull(), size)).alias("added"),
                total(size - size_before).alias("resized"),
            ).alias("totals")
        )
    )
    gap_filled_totals = (
        project_totals.groupBy("project_id")
        .agg(
            F.map_from_entries(F.collect_list(F.struct(snapshot_date, "totals"))).alias(
                "by_date"
            )
        )
        .withColumn("snapshot_date", F.explode(snapshot_dates))
        .select(
            "project_id", snapshot_date, F.col("by_date")[snapshot_date].alias("totals")
        )
        .select("project_id", snapshot_date, "totals.*")
        .fillna(0)
    )
    prev_project_size = F.lag(size).over(
        Window.partitionBy("project_id").orderBy(snapshot_date)
    )
    added, resized = F.col("added"), F.col("resized")
    return gap_filled_totals.select(
        "project_id",
        snapshot_date,
        "table_count",
        size,
        monthly_cost().alias("monthly_cost"),
        F.when(prev_project_size.isNotNull(), added).alias("added_bytes"),
        (prev_project_size + added + resized - size).alias("removed_bytes"),
        F.when(prev_project_size.isNotNull(), resized).alias("resized_bytes"),
    )
