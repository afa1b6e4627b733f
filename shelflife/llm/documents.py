"""Shared helpers for reading documents and joining operator results back to them.

A document is a row with an integer ``doc_id`` and a ``text``. Null text is treated as empty, and
null ids sort last. Reports ignore any other columns; filters pass them through unchanged.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelflife.sources.scratch import checkpoint_to_parquet

MAX_DOC_ID = 2**63 - 1
# Composite key that identifies and orders documents, even when ids are null or duplicated.
DOC_KEY = ["id_order", "text_hash"]
MAX_BROADCAST_BYTES = 32 << 20


def text_or_empty() -> Column:
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def id_order() -> Column:
    return F.coalesce(F.col("doc_id").cast("long"), F.lit(MAX_DOC_ID)).alias("id_order")


def key_columns() -> list[Column]:
    """Return the expressions that compute a document's ``DOC_KEY`` columns."""
    return [id_order(), F.xxhash64(text_or_empty()).alias("text_hash")]


def select_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, replacing null text with an empty string."""
    return docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), text_or_empty().alias("text")
    )


def in_fold(fold: int, num_folds: int) -> Column:
    """Return whether ``doc_id`` hashes to ``fold``. Folds are deterministic and exclude null ids."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def materialize_lookup_table(df: DataFrame, row_bytes: Column | int = 64) -> DataFrame:
    """Checkpoint ``df`` for a join with documents, adding a broadcast hint if it is small enough.

    Up to an estimated ``MAX_BROADCAST_BYTES``, broadcasting avoids shuffling document text. Larger
    tables use a shuffle join.
    """
    lookup_df = checkpoint_to_parquet(df)
    total_bytes = lookup_df.agg(F.sum(F.lit(row_bytes))).first()[0] or 0
    return F.broadcast(lookup_df) if total_bytes <= MAX_BROADCAST_BYTES else lookup_df


def exclude_by_key(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` whose ``DOC_KEY`` is not in ``keys`` (an anti join)."""
    keyed_docs = docs.select(F.struct("*").alias("row"), *key_columns())
    return keyed_docs.join(
        materialize_lookup_table(keys.select(DOC_KEY)), DOC_KEY, "anti"
    ).select("row.*")
