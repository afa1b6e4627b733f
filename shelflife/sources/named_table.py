"""Publishing of plain Parquet tables at a fixed name and location, readable by any client."""

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from shelflife.sources import files

# Marker file showing that a folder was published by this module and is safe to replace.
_MARKER = "_shelflife"


def ensure_database_folder(spark: SparkSession, database: str) -> str:
    """Create the database if it does not exist and return its location."""
    spark.sql("CREATE DATABASE IF NOT EXISTS IDENTIFIER(:name)", {"name": database})
    return spark.catalog.getDatabase(database).locationUri.rstrip("/")


def _get_table_location(spark: SparkSession, table: str) -> str | None:
    metadata_df = spark.sql(
        "DESCRIBE TABLE EXTENDED IDENTIFIER(:name)", {"name": table}
    )
    return {row.col_name: row.data_type for row in metadata_df.collect()}.get(
        "Location"
    )


def publish_table(df: DataFrame, database: str, name: str) -> None:
    """Replace the contents of the table ``database.name`` and its folder with ``df``.

    Data is written to a staging folder and then swapped in, so a failed write leaves the table
    unchanged. Nothing is deleted: previous versions are moved to ``_superseded`` in the database
    folder. Raises ``FileExistsError`` if the table or folder was not published by this module.
    """
    spark = df.sparkSession
    table = f"{database}.{name}"
    database_path = ensure_database_folder(spark, database)
    version_name = f"{name}-{uuid4().hex}"
    table_path = f"{database_path}/{name}"
    staging_path = f"{database_path}/_drafts/{version_name}"
    path_exists = files.exists(spark, table_path)
    table_exists = spark.catalog.tableExists(table)
    if path_exists and not files.exists(spark, f"{table_path}/{_MARKER}"):
        raise FileExistsError(
            f"{table_path} holds something other than a published report"
        )
    if table_exists and _get_table_location(spark, table) != table_path:
        raise FileExistsError(f"{table} is not a published report")

    df.write.parquet(staging_path)
    files.write_text_atomically(spark, staging_path, _MARKER, table)
    if path_exists:
        files.rename(spark, table_path, f"{database_path}/_superseded/{version_name}")
    files.rename(spark, staging_path, table_path)
    if not table_exists:
        spark.catalog.createTable(table, table_path, "parquet", df.schema)
    spark.catalog.refreshTable(table)
