"""Queries that run each operator on the tables of a corpus folder, reducing texts to digests.

The folder contains ``<name>.parquet`` for ``documents``, ``labels`` and ``benchmark``.
"""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelflife.llm.decontamination import find_contamination
from shelflife.llm.documents import in_fold
from shelflife.llm.exact_dedup import find_exact_duplicates
from shelflife.llm.jaccard_join import find_near_duplicates
from shelflife.llm.lm_scoring import CorpusModel
from shelflife.llm.quality import CompressionClassifier
from shelflife.llm.substring_dedup import remove_repeated_strings
from shelflife.llm.surrogates import replace_entities
from shelflife.llm.tokenization import PieceModel, encode

SURROGATE_KEY_SETTING = "spark.shelflife.surrogate.secret"

EXACT_DUPLICATES_SQL = r"""
SELECT doc_id, min(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
       doc_id = min(doc_id) OVER copies AS kept, text_sha256
FROM (
    SELECT doc_id,
           sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g')) AS text_sha256
    FROM documents)
WINDOW copies AS (PARTITION BY text_sha256)
"""


def read_table(spark: SparkSession, folder: str, name: str = "documents") -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _is_quality_holdout() -> Column:
    return in_fold(1, 3)


def fit_quality_classifier(docs: DataFrame, labels: DataFrame) -> CompressionClassifier:
    """Fit the quality classifier, holding out the labels of one third of the documents."""
    return CompressionClassifier.fit(docs, labels.filter(~_is_quality_holdout()))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's probability of being good and whether its label was held out."""
    docs = read_table(spark, folder)
    scores = fit_quality_classifier(docs, read_table(spark, folder, "labels")).score(
        docs
    )
    return scores.select(
        "doc_id", _is_quality_holdout().alias("held_out"), "score", "predicted"
    )


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Map each document to the one retained from its group of exact duplicates."""
    return find_exact_duplicates(read_table(spark, folder))


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SentencePiece token count and digests of its ids and decoded text."""
    encoded_df = encode(
        read_table(spark, folder), PieceModel.load(), packed=True, with_decoded=True
    )
    return encoded_df.select(
        "doc_id",
        "n_tokens",
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def surrogate_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Pseudonymize the PII in each document, using the key in ``SURROGATE_KEY_SETTING``."""
    key = spark.conf.get(SURROGATE_KEY_SETTING, None)
    if key is None:
        logging.getLogger(__name__).warning(
            "%s is unset: using a public key", SURROGATE_KEY_SETTING
        )
    pseudonymized_df = replace_entities(
        read_table(spark, folder), key or "for trials only"
    )
    return pseudonymized_df.withColumn("kinds", F.array_join("kinds", ","))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Flag documents that contain a benchmark item, with the evidence for the closest match."""
    return find_contamination(
        read_table(spark, folder), read_table(spark, folder, "benchmark")
    )


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's log-probability under models trained with a 10% holdout."""
    docs = read_table(spark, folder)
    is_holdout = in_fold(0, 10)
    model = CorpusModel.fit(docs.filter(~is_holdout))
    return model.score(docs).select(
        "doc_id",
        is_holdout.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.token_count).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def duplicate_substrings(spark: SparkSession, folder: str) -> DataFrame:
    """Remove duplicate 100-byte substrings; return per-document counts and a digest of the rest."""
    return remove_repeated_strings(read_table(spark, folder)).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster documents at a Jaccard similarity threshold of 0.8 on five-word shingles."""
    return find_near_duplicates(read_table(spark, folder))
