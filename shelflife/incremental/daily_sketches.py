"""Daily theta sketches of accessed tables, kept beyond the log's retention period."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelflife.operators.sketches import SKETCH_BITS, build_daily_table_sketches
from shelflife.sources.saved_table import SavedTable
from shelflife.sources.scratch import checkpoint_to_parquet

_DAY_KEY = ["project_id", "access_date"]


class DailySketches:
    """Stores one sketch per project and day."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = SavedTable(spark, path, _DAY_KEY, part=F.year("access_date"))

    def add(self, jobs_df: DataFrame) -> None:
        """Union the daily sketches of ``jobs_df`` with the stored ones. This is idempotent."""
        sketches_df = build_daily_table_sketches(jobs_df)
        if self.table.exists():
            sketches_df = checkpoint_to_parquet(sketches_df)
            grouped = sketches_df.unionByName(
                self.table.matching(sketches_df, _DAY_KEY)
            ).groupBy(_DAY_KEY)
            sketches_df = grouped.agg(
                F.theta_union_agg("tables", SKETCH_BITS).alias("tables")
            )
        self.table.merge(sketches_df)
