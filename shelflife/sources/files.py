"""File operations missing from the DataFrame API, for any Hadoop-compatible file system."""

import re
from collections.abc import Iterable
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import DataFrame, DataFrameReader, SparkSession


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def _java_array_to_strings(spark: SparkSession, java_array) -> list[str]:
    # Join the elements in the JVM to avoid one Py4J call per element.
    joined = (
        getattr(spark._jvm, "scala.Predef").genericWrapArray(java_array).mkString("\0")
    )
    return joined.split("\0") if joined else []


def escape_glob(path: str) -> str:
    """Escape glob metacharacters in ``path``, for readers that treat paths as glob patterns."""
    return re.sub(r"[*?\[\]{}\\]", r"\\\g<0>", path)


def child_names(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the sorted names in ``folder`` that match a glob, or ``[]`` if it does not exist."""
    fs, glob_path = _resolve_hadoop_path(spark, f"{escape_glob(folder)}/{pattern}")
    if not (statuses := fs.globStatus(glob_path)):
        return []
    paths = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
    return sorted(
        path.rpartition("/")[2] for path in _java_array_to_strings(spark, paths)
    )


def load_all(
    spark: SparkSession, reader: DataFrameReader, paths: Iterable[str]
) -> DataFrame:
    """Load ``paths`` like ``reader.load(paths)``, but without one Py4J call per path."""
    split = getattr(spark._jvm, "java.util.regex.Pattern").compile("\0").split
    return DataFrame(reader._jreader.load(split("\0".join(paths))), spark)


def list_input_files(df: DataFrame) -> list[str]:
    """Return the paths of all input files of ``df``, including empty files that yield no rows."""
    return list(
        map(unquote, _java_array_to_strings(df.sparkSession, df._jdf.inputFiles()))
    )


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def read_text(spark: SparkSession, path: str) -> str:
    """Return the contents of a small UTF-8 file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return stream.readAllBytes().decode()
    finally:
        stream.close()


def write_text_atomically(
    spark: SparkSession, folder: str, name: str, text: str
) -> None:
    """Atomically create a small text file; raise ``FileExistsError`` if it already exists."""
    fs, target_path = _resolve_hadoop_path(spark, f"{folder}/{name}")
    _, temp_path = _resolve_hadoop_path(spark, f"{folder}/.draft-{uuid4().hex}")
    stream = fs.create(temp_path)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if fs.exists(target_path) or not fs.rename(temp_path, target_path):
        raise FileExistsError(f"another writer published {folder}/{name} first")


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    """Move a file or folder to ``new_path``, which must not already exist."""
    fs, source_path = _resolve_hadoop_path(spark, path)
    _, target_path = _resolve_hadoop_path(spark, new_path)
    fs.mkdirs(target_path.getParent())
    if fs.exists(target_path) or not fs.rename(source_path, target_path):
        raise OSError(f"cannot rename {path} to {new_path}")


def make_temporary_folder(spark: SparkSession, parent: str, prefix: str) -> str:
    """Create a temporary subfolder of ``parent`` that is deleted when the application exits."""
    path = f"{parent.rstrip('/')}/{prefix}-{uuid4().hex}"
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return path
