"""Corpus preprocessing pipeline: quality filtering, deduplication, decontamination, tokenization.

``sf_dir`` is a corpus directory with ``documents``, ``labels`` and ``benchmark`` as Parquet. Every
stage except the last filters its input and preserves the schema. Null text is treated as empty,
null ids sort last, repeated rows count as duplicates, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelflife.llm.decontamination import drop_contaminated
from shelflife.llm.exact_dedup import drop_exact_duplicates
from shelflife.llm.jaccard_join import drop_near_duplicates
from shelflife.llm.queries import fit_quality_classifier, read_table
from shelflife.llm.tokenization import PieceModel, encode
from shelflife.sources.scratch import checkpoint_to_parquet


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents the compression classifier rejects; a no-op unless both classes have labels."""
    return fit_quality_classifier(docs, read_table(spark, sf_dir, "labels")).keep_good(
        docs
    )


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that differ only in whitespace, keeping the lowest id."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest id in each cluster of near-duplicates (Jaccard threshold 0.8)."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item, verbatim or paraphrased."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's ``doc_id``, ``n_tokens``, token ``ids`` and decoded-text SHA-256."""
    encoded = encode(docs, PieceModel.load(), with_decoded=True)
    return encoded.withColumn("decoded_sha256", F.sha2("decoded", 256)).drop("decoded")


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("exact_dedup", remove_exact_copies),
    ("jaccard_join", remove_near_copies),
    ("decontamination", remove_benchmark_leaks),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, checkpointing each result to the shared directory."""
    docs = read_table(spark, sf_dir)
    for _, stage in STAGES:
        docs = checkpoint_to_parquet(stage(spark, docs, sf_dir))
    return docs
