import numpy as np
import pytest

from corpus_pipeline import keep_good_quality
from shelflife.llm import quality, queries
from shelflife.llm.quality import CompressionClassifier
from tests.comparing import index_by_key, values
from tests.llm.corpora import documents, prose, words

LABELS_SCHEMA = "doc_id long, quality int"


def shouting(count: int, seed: int) -> str:
    return "!! ".join(words(count, seed)).upper()


TRAINING_DOCS = [(n, (shouting if n % 4 == 0 else prose)(150, n)) for n in range(200)]
TRAINING_LABELS = [(n, int(n % 4 > 0)) for n in range(200)]


@pytest.fixture(scope="module")
def classifier(spark):
    edge_case_labels = [(None, 1), (1, None), (2, 1), (999, 0)]
    labels = spark.createDataFrame(TRAINING_LABELS + edge_case_labels, LABELS_SCHEMA)
    return CompressionClassifier.fit(
        documents(spark, [*TRAINING_DOCS, (1, None), (None, "x")]), labels
    )


def test_classifies_unseen_texts_without_truncation(spark, classifier):
    rows = [
        (1, prose(200, 901)),
        (2, shouting(200, 902)),
        (3, prose(2000, 903) + shouting(100_000, 904)),
        (4, shouting(2000, 905) + prose(100_000, 906)),
    ]
    predicted = index_by_key(
        classifier.score(documents(spark, rows)), "doc_id", "predicted"
    )
    assert predicted == {1: 1, 2: 0, 3: 0, 4: 1}


def test_scores_every_edge_case_row(spark, classifier):
    rows = [(1, None), (2, ""), (3, "ka"), (3, "ka"), (None, "ka")]
    ids, scores = zip(
        *values(classifier.score(documents(spark, rows)), "doc_id", "score")
    )
    assert ids == (1, 2, 3, 3, None) and all(0 <= score <= 1 for score in scores)
    assert scores[0] == scores[1] and scores[2] == scores[3] == scores[4]


def test_filter_preserves_schema(spark, classifier):
    docs = documents(spark, [(1, prose(200, 901)), (2, shouting(200, 902))])
    filtered_df = classifier.keep_good(docs)
    assert filtered_df.dtypes == docs.dtypes and values(filtered_df, "doc_id") == [(1,)]
    assert classifier.score(documents(spark, [])).isEmpty()


@pytest.mark.parametrize("verdicts", [[], [(1, 1), (2, 1)], [(0, 0), (4, 0)]])
def test_empty_or_single_class_labels_keep_all_rows(spark, verdicts):
    docs = documents(spark, TRAINING_DOCS[:5])
    model = CompressionClassifier.fit(
        docs, spark.createDataFrame(verdicts, LABELS_SCHEMA)
    )
    assert values(model.score(docs), "score", "predicted") == [(0.5, 1)] * 5


def test_fits_on_small_training_set(spark):
    docs = documents(spark, TRAINING_DOCS[:40])
    model = CompressionClassifier.fit(
        docs, spark.createDataFrame(TRAINING_LABELS, LABELS_SCHEMA), 4
    )
    assert values(model.score(docs), "doc_id", "predicted") == TRAINING_LABELS[:40]


def test_held_out_labels_do_not_leak_into_training(spark):
    docs = documents(spark, TRAINING_DOCS)
    labels = spark.createDataFrame(TRAINING_LABELS, LABELS_SCHEMA)
    flip_expr = "if(crc32(string(doc_id)) % 3 = 1, 1 - quality, quality) AS quality"
    flipped_labels = labels.selectExpr("doc_id", flip_expr)
    assert queries.fit_quality_classifier(
        docs, labels
    ) == queries.fit_quality_classifier(docs, flipped_labels)


def test_held_out_accuracy_and_calibration(spark, sample_folder):
    labels = queries.read_table(spark, sample_folder, "labels")
    held_out_df = (
        queries.quality_scores(spark, sample_folder)
        .filter("held_out")
        .join(labels, "doc_id")
    )
    accuracy, brier_score = held_out_df.selectExpr(
        "avg(int(predicted = quality))", "avg(pow(score - quality, 2))"
    ).first()
    assert accuracy >= 0.97 and brier_score <= 0.03


def test_pipeline_fits_on_all_training_labels(spark, tmp_path, monkeypatch):
    fitted_models = []
    original_fit = CompressionClassifier.fit

    def spy_fit(*args):
        fitted_models.append(original_fit(*args))
        return fitted_models[-1]

    monkeypatch.setattr(CompressionClassifier, "fit", spy_fit)
    ids = spark.range(30_000).toDF("doc_id")
    labels = ids.selectExpr("doc_id", "int(doc_id % 4 = 0) AS quality")
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    # All texts are identical, so the model can only learn the class prior.
    docs = ids.selectExpr("doc_id", "'one and the same text' AS text")
    filtered_df = keep_good_quality(spark, docs, str(tmp_path))
    [positive_rate] = (
        labels.filter("crc32(string(doc_id)) % 3 != 1")
        .selectExpr("avg(quality)")
        .first()
    )
    assert fitted_models[0].score(docs).first().score == pytest.approx(
        positive_rate, abs=2e-5
    )
    assert filtered_df.isEmpty()


def test_dictionaries_are_trained_on_all_texts_without_truncation(spark):
    suffixes = [prose(4, n) for n in range(12)]
    docs = documents(
        spark, [(n, "-" * 10_000 + suffix) for n, suffix in enumerate(suffixes)]
    )
    model = CompressionClassifier.fit(
        docs, spark.createDataFrame(TRAINING_LABELS, LABELS_SCHEMA)
    )
    actual = [
        (
            suffix.encode() in model.bad_dictionary,
            suffix.encode() in model.good_dictionary,
        )
        for suffix in suffixes
    ]
    assert actual == [(not label, bool(label)) for _, label in TRAINING_LABELS[:12]]


def test_platt_scaling_converges_to_optimum_over_all_rows(spark):
    rng = np.random.default_rng(1)
    is_good = rng.random(20_000) < 0.7
    features = rng.normal(np.outer(is_good, [0.04, 0.02]), 0.03)
    rows = zip(is_good.astype(int).tolist(), *features.T.tolist())
    features_df = spark.createDataFrame(rows, "good int, margin double, ratio double")
    intercept, *slopes = quality._fit_platt_scaling(features_df)
    targets = np.where(is_good, 1 - 1 / (is_good.sum() + 2), 1 / ((~is_good).sum() + 2))
    residuals = targets - 1 / (1 + np.exp(-intercept - features @ slopes))
    mean = features.mean(axis=0)
    gradient = [residuals.sum(), *residuals @ (features - mean) / quality.FEATURE_SCALE]
    weights = np.array(
        [intercept + mean @ slopes, *np.multiply(slopes, quality.FEATURE_SCALE)]
    )
    assert gradient == pytest.approx(quality.L2_PENALTY * weights, abs=1e-6)
