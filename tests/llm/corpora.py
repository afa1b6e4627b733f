"""Helpers for building small synthetic corpora."""

import random

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SYLLABLES = "ka lo mi ne su ta ri bo de fu ga hé ji ño pe zu vor lin gast".split()
# Column names the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMN_NAMES = (
    "row rank digest score id_order text_hash place winner count keep ids a.b".split()
)


def words(count: int, seed: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(count)]


def prose(count: int, seed: int) -> str:
    return " ".join(words(count, seed))


def replace_random_words(text: str, num_edits: int, seed: int) -> str:
    """Return ``text`` with ``num_edits`` randomly chosen words replaced."""
    tokens = text.split(" ")
    positions = random.Random(seed).sample(range(len(tokens)), num_edits)
    for position, word in zip(positions, words(num_edits, -seed)):
        tokens[position] = f"{word}x"
    return " ".join(tokens)


def documents(spark: SparkSession, rows) -> DataFrame:
    """Build a three-partition DataFrame from (id, text) pairs, with conflicting extra columns."""
    rows = list(rows)
    table = pa.table(
        [[row[0] for row in rows], [row[1] for row in rows]],
        pa.schema({"doc_id": pa.int64(), "text": pa.string()}),
    )
    extra_columns = [F.lit("extra").alias(name) for name in CONFLICTING_COLUMN_NAMES]
    return spark.createDataFrame(table).repartition(3).select("*", *extra_columns)


def create_corpus_database(folder: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for name in ("documents", "labels", "benchmark", "conversations"):
        connection.sql(f"CREATE VIEW {name} AS FROM '{folder}/{name}.parquet'")
    return connection
