"""A quality classifier based on which of two zstandard dictionaries compresses a text better.

One dictionary is trained on good texts and one on bad. A text's margin is the number of bytes the
good dictionary saves over the bad one, per byte of text. Platt scaling converts the margin to a
probability. Its intercept varies with the text's compression ratio, because highly repetitive
text compresses well without either dictionary and so has no margin.
"""

from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelflife.llm.dictionaries import COMPRESSION_LEVEL, train_dictionaries
from shelflife.llm.documents import (
    materialize_lookup_table,
    text_or_empty,
    select_texts,
)
from shelflife.operators.layout import union_all
from shelflife.sources.scratch import checkpoint_to_parquet

# Compress texts in blocks, because a dictionary has little effect far into a long text.
BLOCK_BYTES = 1024
# Additive smoothing for byte counts, so that very short texts count as weak evidence.
PRIOR_BYTES = 64
# A substantial feature difference, in bytes per byte. Slopes are regularized at this scale.
FEATURE_SCALE = 0.05
L2_PENALTY = 0.1
# Calibration has converged once no weight changes by more than this.
TOLERANCE = 1e-6


def _make_compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    zstd_dict = zstandard.ZstdCompressionDict(dictionary)
    return zstandard.ZstdCompressor(COMPRESSION_LEVEL, zstd_dict, write_dict_id=False)


def _compression_features(bad_dictionary: bytes, good_dictionary: bytes) -> Column:
    """Return a struct of the ``margin`` and compression ``ratio`` of a document's full text."""

    def compute_features(texts: pa.Array) -> pa.Array:
        compressors = [
            _make_compressor(bad_dictionary).compress,
            _make_compressor(good_dictionary).compress,
        ]
        sizes = np.zeros((len(texts), 3))
        for i, value in enumerate(texts):
            text = memoryview(value.as_buffer())
            blocks = [
                text[start : start + BLOCK_BYTES]
                for start in range(0, len(text), BLOCK_BYTES)
            ]
            sizes[i] = *(
                sum(map(len, map(compress, blocks))) for compress in compressors
            ), len(text)
        bad_size, good_size, raw_size = sizes.T + PRIOR_BYTES
        features = [
            (bad_size - good_size) / raw_size,
            np.minimum(bad_size, good_size) / raw_size,
        ]
        return pa.StructArray.from_arrays(features, ["margin", "ratio"])

    return F.arrow_udf(compute_features, "margin double, ratio double")(text_or_empty())


def _sum_deterministically(df: DataFrame, exprs: list[str]) -> np.ndarray:
    """Sum each SQL expression as a decimal, so that the result does not depend on row order."""
    sums_df = df.selectExpr(
        *(f"sum(cast({expr} AS decimal(28, 15)))" for expr in exprs)
    )
    return np.array(sums_df.collect()[0], float)


def _fit_platt_scaling(features_df: DataFrame) -> tuple[float, ...]:
    """Fit a logistic regression to Platt's smoothed targets and return its intercept and slopes.

    Uses Newton's method on the ``good``, ``margin`` and ``ratio`` columns. Each iteration sums the
    gradient and Hessian over all rows.
    """
    n_good, n_bad, *feature_sums = _sum_deterministically(
        features_df, ["good", "1 - good", "margin", "ratio"]
    )
    target = F.when(F.col("good") == 1, (n_good + 1) / (n_good + 2)).otherwise(
        1 / (n_bad + 2)
    )
    means = np.array(feature_sums) / (n_good + n_bad)
    design = {
        "one": F.lit(1.0),
        "margin": (F.col("margin") - means[0]) / FEATURE_SCALE,
        "ratio": (F.col("ratio") - means[1]) / FEATURE_SCALE,
    }
    design_df = features_df.withColumns(design | {"target": target})
    exprs = [f"{name} * (target - chance)" for name in design]
    exprs += [
        f"{a} * {b} * chance * (1 - chance)" for a, b in product(design, repeat=2)
    ]
    weights = np.zeros(len(design))
    for _ in range(100):
        logit = sum(F.col(name) * weight for name, weight in zip(design, weights))
        totals = _sum_deterministically(
            design_df.withColumn("chance", 0.5 + 0.5 * F.tanh(logit / 2)), exprs
        )
        gradient, *hessian = totals.reshape(-1, len(weights))
        step = np.linalg.solve(
            hessian + L2_PENALTY * np.eye(len(weights)), gradient - L2_PENALTY * weights
        )
        weights += step / max(1, np.abs(step).max())
        if np.abs(step).max() < TOLERANCE:
            break
    slopes = weights[1:] / FEATURE_SCALE
    return float(weights[0] - slopes @ means), *slopes.tolist()


def _build_training_examples(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Return one row per labelled document: full ``text``, label ``good`` and id hash ``lot``."""
    valid_labels = labels.filter("quality IN (0, 1)")
    doc_labels = valid_labels.groupBy("doc_id").agg(
        F.min("quality").cast("int").alias("good")
    )
    labelled_docs = select_texts(docs).join(
        materialize_lookup_table(doc_labels, 16), "doc_id"
    )
    examples = labelled_docs.groupBy("doc_id", "good").agg(F.max("text").alias("text"))
    return checkpoint_to_parquet(
        examples.select("text", "good", F.xxhash64("doc_id").alias("lot"))
    )


@dataclass(frozen=True)
class CompressionClassifier:
    """Two compression dictionaries and their calibration. If unfitted, every text scores 0.5."""

    bad_dictionary: bytes = b""
    good_dictionary: bytes = b""
    offset: float = 0.0
    margin_slope: float = 0.0
    ratio_slope: float = 0.0

    @classmethod
    def fit(
        cls, docs: DataFrame, labels: DataFrame, examples_per_class: int | None = None
    ) -> "CompressionClassifier":
        """Train on the full text of every document whose ``labels.quality`` is 0 or 1.

        All examples are used for both dictionary training and calibration. Calibration splits each
        class into two folds and computes features out of fold, to avoid leakage.
        ``examples_per_class`` caps the training set for experiments with fewer labels; by default
        all are used. Null labels and labels without a document are ignored, and conflicting labels
        resolve to bad. If either class has fewer than two examples, every text scores 0.5.
        """
        examples, label, id_hash = (
            _build_training_examples(docs, labels),
            F.col("good"),
            F.col("lot"),
        )
        if examples_per_class is not None:
            class_dfs = (
                examples.filter(label == value).orderBy(id_hash) for value in (0, 1)
            )
            examples = checkpoint_to_parquet(
                union_all(df.limit(examples_per_class) for df in class_dfs)
            )
        hash_ranges = (
            examples.groupBy(label).agg(F.min(id_hash), F.max(id_hash)).collect()
        )
        midpoints = {
            value: (low + high) // 2 for value, low, high in hash_ranges if low < high
        }
        if len(midpoints) < 2:
            return cls()
        fold = (
            id_hash > F.when(label == 1, midpoints[1]).otherwise(midpoints[0])
        ).cast("int")
        # Parts 0 and 1 are the bad and good texts of fold 0; parts 2 and 3 are those of fold 1.
        parts_df = examples.withColumn("part", 2 * fold + label)
        dictionaries = train_dictionaries(
            parts_df, [[0], [1], [2], [3], [0, 2], [1, 3]]
        )
        fold0_dicts = dictionaries[:2]
        fold1_dicts = dictionaries[2:4]
        full_dicts = dictionaries[4:]
        features_df = union_all(
            examples.filter(fold == i).select(
                label, _compression_features(*other_fold_dicts).alias("evidence")
            )
            for i, other_fold_dicts in enumerate([fold1_dicts, fold0_dicts])
        )
        return cls(
            *full_dicts,
            *_fit_platt_scaling(
                checkpoint_to_parquet(features_df.select(label, "evidence.*"))
            ),
        )

    def _probability(self) -> Column:
        features = _compression_features(self.bad_dictionary, self.good_dictionary)
        logit = (
            self.offset
            + self.margin_slope * features.margin
            + self.ratio_slope * features.ratio
        )
        return 1 / (1 + F.exp(-logit))

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``score`` (probability of being good) and ``predicted`` (0 or 1).

        Each row is scored independently on its full text, so ids may be null or duplicated. A null
        or empty text has zero margin, a score of exactly 0.5 predicts 1, and other columns are
        ignored.
        """
        scored_df = select_texts(docs).select(
            "doc_id", self._probability().alias("score")
        )
        return scored_df.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))

    def keep_good(self, docs: DataFrame) -> DataFrame:
        """Filter to the rows predicted to be good, preserving all columns."""
        return docs.filter(self._probability() >= 0.5)
