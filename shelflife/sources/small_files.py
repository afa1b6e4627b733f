"""Validate and read large numbers of small Parquet files.

Initializing Spark's Parquet reader takes far longer than decoding a small file. Spark therefore
only loads the raw bytes, many files per task, and Arrow decodes them on the executors.
"""

import re
import sys
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelflife.sources.files import list_input_files, load_all

SMALL_FILE_BYTES = 1 << 20
ROWS_PER_BATCH = 8192
# The folder name that Spark writes for an empty partition value.
HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"

_SPARK_SCHEMA_KEY = b"org.apache.spark.sql.parquet.row.metadata"
# Types that Arrow and Spark read identically regardless of configuration.
_PLAIN_TYPES = (pa.string(), pa.int32(), pa.int64())

Batches = Iterable[pa.RecordBatch]


def _inspect_files(batches: Batches, declared: pa.Schema) -> Iterator[pa.RecordBatch]:
    plain_types = {
        field.name: field.type for field in declared if field.type in _PLAIN_TYPES
    }
    declared_names = {name.lower() for name in declared.names}

    def inspect_file(content: pa.Scalar) -> tuple[str | None, bool]:
        try:
            file = pq.ParquetFile(pa.BufferReader(content.as_buffer()))
            if (
                sum(map(len, file.iter_batches(use_threads=False)))
                != file.metadata.num_rows
            ):
                return None, False
            read_fields = [
                field
                for field in file.schema_arrow
                if field.name.lower() in declared_names
            ]
            is_plain = all(
                plain_types.get(field.name) == field.type for field in read_fields
            )
            # Drop the first line, which is only the Python object's repr.
            columns = str(file.schema).partition("\n")[2]
            stored_schema = (
                f"{columns}{(file.metadata.metadata or {}).get(_SPARK_SCHEMA_KEY)}"
            )
            return stored_schema, is_plain and len(plain_types) == len(declared)
        except (pa.ArrowException, OSError, ValueError):
            return None, False

    for batch in filter(len, batches):
        schemas, plain_flags = zip(*map(inspect_file, batch["content"]))
        yield pa.record_batch(
            {
                "folder": batch["folder"],
                "schema": pa.array(schemas, pa.string()),
                "plain": plain_flags,
            }
        )


def _decode_files(
    batches: Batches, declared: pa.Schema, others: set[str]
) -> Iterator[pa.RecordBatch]:
    def decode_file(folder: str, content: pa.Scalar) -> Iterator[pa.RecordBatch]:
        partition_values = {
            key: pa.scalar(
                "" if value == HIVE_DEFAULT_PARTITION else unquote(value, "latin-1"),
                pa.string(),
            )
            for key, value in (segment.split("=", 1) for segment in folder.split("/"))
        }
        file = pq.ParquetFile(pa.BufferReader(content.as_buffer()))
        for file_batch in file.iter_batches(ROWS_PER_BATCH, use_threads=False):
            arrays = dict(zip(file_batch.schema.names, file_batch.columns))
            arrays |= {
                key: pa.repeat(value, len(file_batch))
                for key, value in partition_values.items()
            }
            columns = [
                arrays.get(field.name) or pa.nulls(len(file_batch), field.type)
                for field in declared
            ]
            yield pa.record_batch(columns, schema=declared)

    buffer, row_count = [], 0
    for batch in batches:
        for folder, content in zip(batch["folder"].to_pylist(), batch["content"]):
            for decoded_batch in (
                () if folder in others else decode_file(folder, content)
            ):
                buffer.append(decoded_batch)
                if (row_count := row_count + len(decoded_batch)) >= ROWS_PER_BATCH:
                    yield pa.concat_batches(buffer)
                    buffer, row_count = [], 0
    if buffer:
        yield pa.concat_batches(buffer)


class SmallFiles:
    """Validates the small files of several sources, identified by partition folder, in one pass.

    Attributes:
        suspects: Sources with at least one small file that cannot be decoded.
        schemas: A hash of the stored schemas of each source whose files are all small and readable.
        plain: The sources in ``schemas`` for which every column of ``schema`` is a string or
            integer and, if present, is stored with exactly its declared type.
    """

    def __init__(
        self,
        spark: SparkSession,
        paths: Iterable[str],
        keys: Sequence[str],
        schema: StructType,
        tasks: int,
    ):
        folder_pattern = (
            "(?s).*/(" + "/".join(f"{re.escape(key)}=[^/]*" for key in keys) + ")/"
        )
        reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
        files_df = load_all(spark, reader, paths)
        file_counts = Counter(
            re.match(folder_pattern, path)[1] for path in list_input_files(files_df)
        )
        self._schema = schema
        self._files = (
            files_df.where(F.col("length") <= SMALL_FILE_BYTES)
            .select(
                F.regexp_extract("path", folder_pattern, 1).alias("folder"), "content"
            )
            .coalesce(tasks)
        )
        inspected_df = self._mapped(
            _inspect_files, "folder string, schema string, plain boolean"
        )
        source_stats_df = inspected_df.groupBy("folder").agg(
            F.count("*"),
            F.count("schema"),
            F.md5(F.to_json(F.sort_array(F.collect_set(F.md5("schema"))))),
            F.bool_and("plain"),
        )
        self.suspects = set()
        self.schemas = {}
        self.plain = set()
        for (
            folder,
            inspected_count,
            decoded_count,
            schema_hash,
            is_plain,
        ) in source_stats_df.collect():
            if decoded_count < inspected_count:
                self.suspects.add(folder)
            elif decoded_count == file_counts[folder]:
                self.schemas[folder] = schema_hash
                if is_plain:
                    self.plain.add(folder)
        self._folders = set(file_counts)

    def rows(self, folders: set[str]) -> DataFrame:
        """Read a subset of the ``plain`` sources, with the same result as Spark's native reader."""
        return self._mapped(
            partial(_decode_files, others=self._folders - folders), self._schema
        )

    def _mapped(self, func: Callable, output_schema: StructType | str) -> DataFrame:
        # Pickle this module by value so that executors do not need the package installed.
        cloudpickle.register_pickle_by_value(sys.modules[__name__])
        arrow_schema = to_arrow_schema(self._schema)
        return self._files.mapInArrow(
            partial(func, declared=arrow_schema), output_schema
        )
