"""Models for table reuse prediction, access pattern clustering and storage forecasting."""

import logging
from concurrent.futures import ThreadPoolExecutor
from datetime import date, timedelta

from pyspark import inheritable_thread_target
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelflife.functions.aggregates import total
from shelflife.functions.dates import MONTH, QUARTER, age_days, month_start
from shelflife.functions.names import DATASET_KEY, TABLE_KEY, shard_date
from shelflife.operators.accesses import (
    get_access_dates,
    get_distinct_accesses,
    filter_started_since,
)
from shelflife.sources.scratch import checkpoint

log = logging.getLogger(__name__)

KMEANS_ATTEMPTS = 8


def _build_reuse_examples(
    access_dates: DataFrame, cutoff: date, horizon_days: int
) -> DataFrame:
    """Build point-in-time features and a ``reused`` label per table accessed before ``cutoff``."""
    age = age_days("access_date", cutoff)
    idle_days = F.min(F.when(age > 0, age))
    active_days = [
        F.count_if(age.between(1, period.days)) for period in (MONTH, QUARTER)
    ]
    is_shard = shard_date("table_id").isNotNull().cast("double")
    examples = access_dates.groupBy(TABLE_KEY).agg(
        idle_days.alias("idle_days"),
        F.bool_or(age.between(1 - horizon_days, 0)).alias("reused"),
        F.array(*map(F.log1p, [idle_days, *active_days]), is_shard).alias("features"),
    )
    return examples.filter("idle_days IS NOT NULL").withColumns(
        {
            "features": array_to_vector(F.col("features")),
            "label": F.col("reused").cast("double"),
        }
    )


def _build_training_examples(
    history: DataFrame, cutoff: date, history_days: int
) -> DataFrame:
    """Build a training set, halving the label horizon until both classes are present."""
    horizon_days = min(QUARTER.days, history_days // 2)
    while horizon_days:
        examples = checkpoint(
            _build_reuse_examples(
                history, cutoff - timedelta(horizon_days), horizon_days
            )
        )
        if examples.select("label").distinct().count() == 2:
            if horizon_days < QUARTER.days:
                log.warning(
                    "Learning reuse within %d days, as the log shows no more",
                    horizon_days,
                )
            return examples
        horizon_days //= 2
    raise ValueError(
        f"reuse cannot be learned: the log before {cutoff} does not show both outcomes"
    )


def predict_reuse(jobs: DataFrame, cutoff: date) -> DataFrame:
    """Return each table's access ``probability`` and outcome for the 90 days from ``cutoff``.

    Trains a logistic regression on examples from 90 days earlier, so all labels are known before
    ``cutoff``. If the job history is too short, uses a shorter horizon and logs a warning.

    Raises:
        ValueError: if no horizon yields both positive and negative training examples.
    """
    access_dates = checkpoint(get_access_dates(jobs))
    scoring_df = _build_reuse_examples(access_dates, cutoff, QUARTER.days)
    history = access_dates.filter(F.col("access_date") < cutoff)
    history_days = history.agg(F.max(age_days("access_date", cutoff))).first()[0]
    if history_days is None:
        # No table was accessed before the cutoff, so there are no rows to score.
        return scoring_df.select(
            *TABLE_KEY, "idle_days", "reused", F.lit(0.0).alias("probability")
        )
    model = LogisticRegression(regParam=0.01).fit(
        _build_training_examples(history, cutoff, history_days)
    )
    probability = vector_to_array(F.col("probability"))[1].alias("probability")
    return model.transform(scoring_df).select(
        *TABLE_KEY, "idle_days", "reused", probability
    )


def _fit_best_kmeans(points: DataFrame, num_clusters: int) -> KMeansModel:
    """Fit with several seeds and pick the model with most non-empty clusters, then lowest cost."""

    def fit_with_seed(seed: int) -> KMeansModel:
        # Each init step adds at least one centroid; ending with fewer than k would fail the fit.
        kmeans = KMeans(
            k=num_clusters, initSteps=num_clusters, seed=seed, maxIter=100, tol=1e-3
        )
        return kmeans.setPredictionCol("cluster").setWeightCol("count").fit(points)

    def selection_key(model: KMeansModel) -> tuple[int, float]:
        return (
            -sum(size > 0 for size in model.summary.clusterSizes),
            model.summary.trainingCost,
        )

    with ThreadPoolExecutor(KMEANS_ATTEMPTS) as pool:
        thread_target = inheritable_thread_target(points.sparkSession)(fit_with_seed)
        return min(pool.map(thread_target, range(KMEANS_ATTEMPTS)), key=selection_key)


def cluster_access_patterns(
    jobs: DataFrame, as_of: date, num_months: int = 9, num_clusters: int = 5
) -> DataFrame:
    """Cluster tables by their monthly share of accesses in the last ``num_months`` full months."""
    month_starts = [month_start(as_of, offset) for offset in range(-num_months, 0)]
    period_jobs = filter_started_since(jobs, month_starts[0]).filter(
        F.col("start_time") < month_start(as_of)
    )
    month = F.trunc("access_date", "month")
    count = F.count("*")
    shares = F.array(
        *(F.count_if(month == start) / count for start in month_starts)
    ).alias("shares")
    profiles = (
        get_distinct_accesses(period_jobs)
        .groupBy(TABLE_KEY)
        .agg(count.alias("access_count"), shares)
    )
    features_df = checkpoint(
        profiles.withColumn("features", array_to_vector(F.col("shares")))
    )
    # Many tables share a profile, so cluster the distinct feature vectors, weighted by count.
    points = checkpoint(features_df.groupBy("features").count())
    effective_k = min(points.count(), num_clusters)
    if effective_k < 2:
        clustered = features_df.withColumn("cluster", F.lit(0))
    else:
        clustered = _fit_best_kmeans(points, effective_k).transform(features_df)
    return clustered.select(*TABLE_KEY, "access_count", "cluster")


def forecast_storage(snapshots: DataFrame, cutoff: date, target: date) -> DataFrame:
    """Return each dataset's size on ``cutoff`` and its forecast and actual size on ``target``.

    The forecast extrapolates the median daily growth between snapshots up to ``cutoff``. The median
    tracks steady ingestion and is robust to jumps from created or dropped tables. The actual size
    is null if unknown.
    """
    day = F.col("snapshot_date")
    size = F.col("size_bytes")
    window = Window.partitionBy(DATASET_KEY).orderBy(day)
    daily_growth = (size - F.lag(size).over(window)) / F.datediff(
        day, F.lag(day).over(window)
    )
    last_bytes = F.max(F.when(day == cutoff, size))
    trend = F.zeroifnull(F.median(F.when(day <= cutoff, F.col("daily_growth"))))
    forecast = F.greatest(last_bytes + trend * (target - cutoff).days, F.lit(0.0))
    return (
        snapshots.groupBy(*DATASET_KEY, day)
        .agg(total(size).alias("size_bytes"))
        .withColumn("daily_growth", daily_growth)
        .groupBy(DATASET_KEY)
        .agg(
            last_bytes.alias("last_bytes"),
            F.max(F.when(day == target, size)).alias("actual_bytes"),
            forecast.alias("forecast_bytes"),
        )
        .filter("last_bytes IS NOT NULL")
    )
