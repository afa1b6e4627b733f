"""Plans that maintain tables across runs, preserving history beyond the log's retention period."""

from pyspark.sql import DataFrame, SparkSession

from shelflife.incremental.access_archive import AccessArchive
from shelflife.incremental.batches import split_into_monthly_batches
from shelflife.incremental.catalog_copy import CatalogSnapshot
from shelflife.incremental.last_access import LastAccessTable
from shelflife.operators.catalog_history import (
    get_latest_snapshot,
    build_table_versions,
)
from shelflife.plans.common import resolve_output_folder, save_and_reload
from shelflife.sources.warehouse import Warehouse


def table_access_archive(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Archive table accesses from the job log in monthly batches and return the archive.

    The latest month is reloaded at the end to pick up late-arriving data.
    """
    archive = AccessArchive(
        spark, f"{resolve_output_folder(spark, output)}/access_archive"
    )
    batches = list(split_into_monthly_batches(Warehouse(spark, folder).jobs()).values())
    for batch_df in [*batches, *batches[-1:]]:
        archive.add(batch_df)
    return archive.read()


def last_access_upsert(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Upsert each table's first and last access in monthly batches and return the result.

    The first run stops after one batch. The second resumes using only the persisted state.
    """
    path = f"{resolve_output_folder(spark, output)}/last_access"
    batches = list(split_into_monthly_batches(Warehouse(spark, folder).jobs()).items())
    for run_batches in (batches[:1], batches):
        table = LastAccessTable(spark, path)
        for batch_name, batch_df in run_batches:
            table.merge(batch_name, batch_df)
    return table.read()


def catalog_merge(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Merge the table catalog into its saved copy and flag changes.

    On the first run, the copy is initialised from the latest snapshot.
    """
    warehouse = Warehouse(spark, folder)
    saved_catalog = CatalogSnapshot(
        spark, f"{resolve_output_folder(spark, output)}/catalog_copy"
    )
    if not saved_catalog.table.exists():
        saved_catalog.start_from(get_latest_snapshot(warehouse.snapshots()))
    saved_catalog.merge(warehouse.tables())
    return saved_catalog.read()


def table_size_history(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Save the catalog snapshots as table versions with validity periods (SCD Type 2)."""
    versions_df = build_table_versions(Warehouse(spark, folder).snapshots())
    return save_and_reload(versions_df, output, "table_size_history")
