"""Versioned Parquet tables that support overwrites and upserts and stay readable if a write fails.

Overwriting a Parquet folder deletes it first, so an interrupted write loses the table. Instead,
each write goes to a new folder and is committed by a numbered manifest in ``_versions`` that lists
the table's data folders. Nothing is ever deleted.
"""

import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass, field
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelflife.sources import files
from shelflife.sources.schemas import create_empty_df

MAX_FOLDERS = 16
KEY_BUCKETS = 8


def key_bucket(key: Sequence[str]) -> Column:
    """Return a hash bucket to use as ``part`` for tables whose key has no time component."""
    return F.pmod(F.xxhash64(*key), KEY_BUCKETS)


@dataclass(frozen=True)
class _TableVersion:
    number: int = 0
    folders: Sequence[str] = ()
    batches: Sequence[str] = ()
    key: Sequence[str] = ()
    prefer: Sequence[str] = ()
    schema: dict = field(default_factory=dict)


def _count_folders_to_skip(folders: Sequence[str]) -> int:
    """Return how many of the oldest folders to exclude from compaction.

    A folder is skipped if it holds more writes than all later folders combined.
    """
    end_versions = [0, *(int(folder.partition("-")[0]) for folder in folders)]
    skipped = 0
    while (
        skipped < len(folders) - 2
        and 2 * end_versions[skipped + 1] > end_versions[skipped] + end_versions[-1]
    ):
        skipped += 1
    return skipped


def _resolve_winning_writes(df: DataFrame, version: _TableVersion) -> DataFrame:
    """Return the rows of each key's highest-priority write, or its ``_gone`` tombstone."""
    if len(version.folders) == 1:
        return df
    key_window = Window.partitionBy(version.key).orderBy(
        *version.prefer, F.desc("_write"), "_gone"
    )
    return (
        df.withColumn("_rank", F.rank().over(key_window))
        .filter("_rank = 1")
        .drop("_rank")
    )


def _drop_tombstones(resolved_df: DataFrame) -> DataFrame:
    return resolved_df.filter("_gone IS NULL").drop("_write", "_gone")


class SavedTable:
    """A versioned table at ``path`` that supports one writer at a time.

    ``key`` is only required for ``merge``. Conflicts on a key resolve to the latest write or, if
    ``prefer`` lists columns, to the write with the smallest values in them. ``part`` is a
    low-cardinality integer expression derived from the key. Data is partitioned by it, which lets
    ``matching`` prune partitions.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str] = (),
        prefer: Sequence[str] = (),
        part: Column | None = None,
    ):
        self.spark = spark
        self.path = path
        self.key = list(key)
        self.prefer = list(prefer)
        self._part = {} if part is None else {"part": part}
        self._versions = f"{path}/_versions"
        self._last_seen: int | None = None

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return self._current().number > 0

    def merged_batches(self) -> list[str]:
        """Return the names of the merged batches, oldest first."""
        return list(self._current().batches)

    def folders(self) -> list[str]:
        """Return the active data folders. Any others are from superseded or uncommitted writes."""
        return [f"{self.path}/{folder}" for folder in self._current().folders]

    def read(self) -> DataFrame:
        """Read a snapshot of the table; later writes do not affect the returned DataFrame."""
        version = self._current()
        if not version.folders:
            raise FileNotFoundError(f"nothing has been saved at {self.path}")
        return _drop_tombstones(
            _resolve_winning_writes(self._stored(version, version.folders), version)
        )

    def matching(self, df: DataFrame, on: Sequence[str]) -> DataFrame:
        """Return the saved rows that match any row of ``df`` on the key columns ``on``.

        Only the partitions that ``df`` maps to are read, and only matching rows are ranked.
        """
        version = self._current()
        target_partitions = {
            f"part={n}" for n in df.agg(F.collect_set(self._part["part"])).first()[0]
        }
        relative_paths = []
        for folder in version.folders:
            partitions = set(
                files.child_names(self.spark, f"{self.path}/{folder}", "part=*")
            )
            relative_paths += (
                [folder]
                if partitions <= target_partitions
                else [f"{folder}/{p}" for p in partitions & target_partitions]
            )
        matched_df = self._stored(version, relative_paths).join(
            df.select(*on).distinct(), list(on), "semi"
        )
        return _drop_tombstones(_resolve_winning_writes(matched_df, version))

    def recent_keys(self) -> DataFrame:
        """Return the distinct keys in the latest folder, a superset of the last write's keys."""
        version = self._current()
        return (
            self._stored(version, version.folders[-1:]).select(version.key).distinct()
        )

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table with ``df``."""
        self._write(df, self._current().number + 1)

    def merge(
        self, df: DataFrame, clear: DataFrame | None = None, batch: str | None = None
    ) -> None:
        """Upsert ``df``, replacing all saved rows with its keys; delete other keys in ``clear``.

        Only the changes are written. Above ``MAX_FOLDERS``, recent folders are compacted into one.
        The ``batch`` name is committed atomically with the data.
        """
        if not self.key:
            raise ValueError(f"merging into {self.path} needs its key")
        base_version = self._current()
        if clear is not None:
            tombstones_df = clear.select(*self.key, F.lit(True).alias("_gone"))
            df = df.unionByName(tombstones_df, allowMissingColumns=True)
        changes_df = df.withColumn(
            "_write", F.lit(base_version.number + 1).cast("long")
        )
        batches = (
            base_version.batches if batch is None else [*base_version.batches, batch]
        )
        new_version = self._write(
            changes_df, base_version.number + 1, base_version.folders, batches
        )
        if len(new_version.folders) > MAX_FOLDERS:
            skipped = _count_folders_to_skip(new_version.folders)
            compacted_df = _resolve_winning_writes(
                self._stored(new_version, new_version.folders[skipped:]), new_version
            )
            self._write(
                compacted_df,
                new_version.number + 1,
                new_version.folders[:skipped],
                batches,
            )

    def _stored(
        self, version: _TableVersion, relative_paths: Sequence[str]
    ) -> DataFrame:
        schema = (
            StructType.fromJson(version.schema)
            .add("_write", "long")
            .add("_gone", "boolean")
        )
        if not relative_paths:
            return create_empty_df(self.spark, schema)
        paths = (f"{self.path}/{relative_path}" for relative_path in relative_paths)
        return self.spark.read.schema(schema).parquet(*paths, recursiveFileLookup=True)

    def _balanced(self, df: DataFrame) -> DataFrame:
        """Repartition to limit the number of output files without reducing upstream parallelism."""
        if df.sparkSession.conf.get("spark.sql.adaptive.enabled") == "true":
            return df.hint("rebalance", *self._part)
        parallelism = self.spark.sparkContext.defaultParallelism
        files_per_partition = (
            -(-parallelism // KEY_BUCKETS) if self._part else parallelism
        )
        return df.repartition(
            parallelism, *self._part, F.pmod(F.hash(*self.key), files_per_partition)
        )

    def _write(
        self,
        df: DataFrame,
        version_number: int,
        retained_folders: Sequence[str] = (),
        batches: Sequence[str] = (),
    ) -> _TableVersion:
        folder = f"{version_number:08d}-{uuid4().hex[:8]}"
        output_df = self._balanced(df.withColumns(self._part)) if self.key else df
        output_df.write.partitionBy(*self._part).parquet(f"{self.path}/{folder}")
        schema = df.drop("_write", "_gone").schema.jsonValue()
        version = _TableVersion(
            version_number,
            [*retained_folders, folder],
            batches,
            self.key,
            self.prefer,
            schema,
        )
        manifest = json.dumps(asdict(version))
        files.write_text_atomically(
            self.spark, self._versions, f"{version_number}.json", manifest
        )
        return version

    def _current(self) -> _TableVersion:
        if self._last_seen is None:
            manifest_names = files.child_names(self.spark, self._versions, "*.json")
            self._last_seen = max(
                (int(name.removesuffix(".json")) for name in manifest_names), default=0
            )
        while files.exists(self.spark, f"{self._versions}/{self._last_seen + 1}.json"):
            self._last_seen += 1
        if self._last_seen == 0:
            return _TableVersion()
        manifest = files.read_text(
            self.spark, f"{self._versions}/{self._last_seen}.json"
        )
        return _TableVersion(**json.loads(manifest))
