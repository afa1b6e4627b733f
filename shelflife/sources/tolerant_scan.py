"""Read a table partitioned into one source per project or dataset, skipping unreadable sources.

A source is a partition folder such as ``job_project=ads`` or ``project_id=ads/dataset_id=clicks``.
All readable sources are combined into one scan, however many there are.

Small files are fully validated before use; for large files, only the footers are checked.
"""

import logging
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import dataclass
from urllib.parse import unquote

from py4j.protocol import Py4JJavaError
from pyspark import inheritable_thread_target
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelflife.sources.files import child_names, escape_glob, load_all
from shelflife.sources.schemas import SchemaError, create_empty_df, find_schema_problems
from shelflife.sources.small_files import HIVE_DEFAULT_PARTITION, SmallFiles

log = logging.getLogger(__name__)

MAX_REASON_LENGTH = 200
# Directory listings and footer checks are I/O-bound, so they run concurrently.
MAX_CONCURRENT_REQUESTS = 16
TASKS_PER_CORE = 4
LISTING_TASKS_SETTING = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
MISSING_SOURCE_REASON = "there is no such source"

SourceName = tuple[str, ...]
Paths = dict[SourceName, str]


@dataclass(frozen=True)
class Scan:
    """The rows, columns and paths of the readable sources, and skip reasons for the rest."""

    rows: DataFrame
    columns: set[str]
    skipped: dict[SourceName, str]
    paths: dict[SourceName, str]


def list_sources(
    spark: SparkSession, root: str, keys: Sequence[str]
) -> dict[SourceName, str]:
    """Map each source's partition values to its path under ``root``; empty if unpartitioned."""

    def list_partitions(name: SourceName, path: str) -> dict[SourceName, str]:
        children = child_names(spark, path, f"{keys[len(name)]}=*")
        return {
            (*name, _parse_partition_value(child)): f"{path}/{child}"
            for child in children
        }

    def try_list_partitions(source: tuple[SourceName, str]) -> dict[SourceName, str]:
        try:
            return list_partitions(*source)
        except Py4JJavaError:
            # Treat a project whose datasets cannot be listed as one source, so it is skipped by name.
            return dict([source])

    sources = list_partitions((), root)
    for _ in keys[1:]:
        listings = _map_concurrently(spark, try_list_partitions, list(sources.items()))
        sources = {name: path for listing in listings for name, path in listing.items()}
    return sources


def scan_sources(
    spark: SparkSession,
    root: str,
    keys: Sequence[str],
    schema: StructType,
    wanted: Iterable[SourceName] | None = None,
) -> Scan:
    """Read the ``wanted`` sources under ``root`` (all by default) as one table with ``schema``.

    Columns are matched by name, and missing columns are null. A source is skipped entirely and
    logged if it is missing, contains a non-Parquet file or a corrupt small file, or has a column
    with an incompatible type.
    """
    available = list_sources(spark, root, keys)
    names = list(available if wanted is None else dict.fromkeys(wanted))
    skipped = {name: MISSING_SOURCE_REASON for name in names if name not in available}
    paths = {name: escape_glob(available[name]) for name in names if name in available}
    with _limit_listing_tasks(spark):
        df, stored_columns, read_errors = _read_valid_sources(
            spark, root, keys, paths, schema
        )
    readable_paths = {
        name: path for name, path in paths.items() if name not in read_errors
    }
    skipped |= read_errors
    for name, reason in skipped.items():
        log.warning("Skipping %s in %s: %s", ".".join(name), root, reason)
    return Scan(
        df,
        {*keys, *stored_columns} if readable_paths else set(),
        skipped,
        readable_paths,
    )


def is_read_failure(error: Exception) -> bool:
    """Return whether a Spark job failed because of a file read error."""
    return "FAILED_READ_FILE" in str(error)


def find_corrupt_sources(
    spark: SparkSession, root: str, keys: Sequence[str], scan: Scan
) -> dict[SourceName, str]:
    """Find sources whose files open but yield fewer rows than their footers report.

    All sources are checked in one pass. Corrupt files are tolerated only to count rows; their
    data is never used.
    """
    with _limit_listing_tasks(spark):
        return _check_pages(spark, root, keys, scan.paths, scan.rows.schema)


def _get_task_count(spark: SparkSession) -> int:
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(
        TASKS_PER_CORE * spark.sparkContext.defaultParallelism, shuffle_partitions
    )


@contextmanager
def _limit_listing_tasks(spark: SparkSession) -> Iterator[None]:
    """Cap file listing parallelism to avoid one task per folder, unless it is already configured."""
    if spark.conf.get(LISTING_TASKS_SETTING, None) is not None:
        yield
        return
    spark.conf.set(LISTING_TASKS_SETTING, _get_task_count(spark))
    try:
        yield
    finally:
        spark.conf.unset(LISTING_TASKS_SETTING)


def _read_sources(
    spark: SparkSession,
    root: str,
    keys: Sequence[str],
    paths: Paths,
    schema: StructType,
    **options,
) -> DataFrame:
    if not paths:
        return create_empty_df(spark, schema)
    reader = (
        spark.read.format("parquet").schema(schema).options(basePath=root, **options)
    )
    return (
        load_all(spark, reader, paths.values())
        .select(schema.names)
        .fillna("", list(keys))
    )


def _load_small_files(
    spark: SparkSession, keys: Sequence[str], paths: Paths, schema: StructType
) -> SmallFiles | None:
    """Load the sources' small files; return None if there are no sources or file access fails."""
    folders = [path for name, path in paths.items() if len(name) == len(keys)]
    try:
        return (
            SmallFiles(spark, folders, keys, schema, _get_task_count(spark))
            if folders
            else None
        )
    except (PySparkException, Py4JJavaError) as error:
        log.warning(
            "Checking the footers of all sources, after: %s", _get_root_cause(error)
        )
        return None


def _read_valid_sources(
    spark: SparkSession,
    root: str,
    keys: Sequence[str],
    paths: Paths,
    schema: StructType,
) -> tuple[DataFrame, set[str], dict[SourceName, str]]:
    """Return the rows and stored columns of the valid sources, and an error for each invalid one.

    A source is only ever rejected by Spark's native reader. Among fully decoded sources with the
    same schema hash, only the first is checked, and its result applies to the whole group.
    """
    small_files = _load_small_files(spark, keys, paths, schema)
    suspects = (
        set(map(_parse_source_name, small_files.suspects)) if small_files else set()
    )
    schema_hashes = (
        {
            _parse_source_name(folder): digest
            for folder, digest in small_files.schemas.items()
        }
        if small_files
        else {}
    )
    first_by_schema = {}
    representatives = {
        name: first_by_schema.setdefault(schema_hashes.get(name, name), name)
        for name in paths
    }
    stored_columns, errors = _check_footers(
        spark, {name: paths[name] for name in first_by_schema.values()}, schema
    )
    suspect_paths = {
        name: paths[name] for name in paths if name in suspects and name not in errors
    }
    if page_errors := _check_pages(spark, root, keys, suspect_paths, schema):
        errors |= page_errors
        valid_paths = {
            name: paths[name] for name in first_by_schema.values() if name not in errors
        }
        stored_columns, _ = _check_footers(spark, valid_paths, schema)
    errors = {
        name: errors[first]
        for name, first in representatives.items()
        if first in errors
    }

    native_paths = {name: path for name, path in paths.items() if name not in errors}
    arrow_folders = (
        {f for f in small_files.plain if native_paths.pop(_parse_source_name(f), None)}
        if small_files
        else set()
    )
    df = _read_sources(spark, root, keys, native_paths, schema)
    if arrow_folders:
        df = df.union(small_files.rows(arrow_folders).fillna("", list(keys)))
    return df, stored_columns, errors


def _check_pages(
    spark: SparkSession,
    root: str,
    keys: Sequence[str],
    paths: Paths,
    schema: StructType,
) -> dict[SourceName, str]:
    if not paths:
        return {}
    df = _read_sources(spark, root, keys, paths, schema, ignoreCorruptFiles=True)
    footer_counts_df = df.groupBy(*keys).agg(F.count("*").alias("promised"))
    # The checksum is selected only to force every column to be decoded.
    decoded_counts_df = df.groupBy(*keys).agg(
        F.count("*").alias("read"), F.bit_xor(F.xxhash64("*"))
    )
    corrupt_df = footer_counts_df.join(decoded_counts_df, list(keys), "left").filter(
        "zeroifnull(read) < promised"
    )
    return {
        tuple(
            row[: len(keys)]
        ): f"only {row.read or 0} of its {row.promised} rows can be read"
        for row in corrupt_df.collect()
    }


def _map_concurrently(spark: SparkSession, func: Callable, items: list) -> list:
    if len(items) < 2:
        return list(map(func, items))
    with ThreadPoolExecutor(MAX_CONCURRENT_REQUESTS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        return [future.result() for future in futures]


def _check_footers(
    spark: SparkSession, paths: dict[SourceName, str], schema: StructType
) -> tuple[set[str], dict[SourceName, str]]:
    """Return the columns stored in the valid sources, and an error for each invalid source.

    One Spark job checks the footers of a whole group; only groups that fail are bisected.
    """

    def check_group(group: list[SourceName]) -> tuple[list[str], str | None]:
        try:
            return (
                _get_stored_columns(spark, [paths[name] for name in group], schema),
                None,
            )
        except (PySparkException, Py4JJavaError, SchemaError) as error:
            return [], _get_root_cause(error)[:MAX_REASON_LENGTH]

    columns = set()
    errors = {}
    pending = [list(paths)] if paths else []
    while pending:
        groups, pending = pending, []
        for group, (stored_columns, reason) in zip(
            groups, _map_concurrently(spark, check_group, groups)
        ):
            if reason is None:
                columns.update(stored_columns)
            elif len(group) == 1:
                errors[group[0]] = reason
            else:
                pending += [group[: len(group) // 2], group[len(group) // 2 :]]
    return columns, errors


def _parse_partition_value(folder: str) -> str:
    value = folder.partition("=")[2]
    return "" if value == HIVE_DEFAULT_PARTITION else unquote(value)


def _parse_source_name(folders: str) -> SourceName:
    return tuple(map(_parse_partition_value, folders.split("/")))


def _get_stored_columns(
    spark: SparkSession, paths: list[str], schema: StructType
) -> list[str]:
    reader = spark.read.format("parquet").options(
        mergeSchema=True, recursiveFileLookup=True
    )
    stored_schema = load_all(spark, reader, paths).schema
    if problems := find_schema_problems(stored_schema, schema, allow_missing=True):
        raise SchemaError("; ".join(problems))
    return stored_schema.names


def _get_root_cause(error: Exception) -> str:
    if not isinstance(error, Py4JJavaError):
        return str(error)
    cause = error.java_exception
    while cause.getCause() is not None:
        cause = cause.getCause()
    return cause.toString()
