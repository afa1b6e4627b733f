"""Validate sketches against exact results and model predictions against observed outcomes."""

from datetime import date
from statistics import median

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelflife import Warehouse
from shelflife.operators import models, sketches
from shelflife.plans import estimates
from tests.builders import AS_OF, date_days_ago, make_job, table
from tests.comparing import database, index_by_key, values


def generate_jobs(
    spark, num_jobs: int, table_id: str, user: str = "NULL", day: str = "0"
):
    """Generate ``num_jobs`` jobs; the remaining arguments are SQL expressions over ``id``."""
    table_ref = f"named_struct('project_id', 'p', 'dataset_id', 'd', 'table_id', string({table_id}))"
    return spark.range(num_jobs).selectExpr(
        "'' AS query",
        f"array({table_ref}) AS referenced_tables",
        f"string({user}) AS user_email",
        f"cast(DATE '2024-01-01' + int({day}) AS timestamp_ntz) AS start_time",
    )


def test_user_estimates_are_accurate_and_ignore_duplicates(spark):
    jobs_df = (
        generate_jobs(spark, 60_000, "'hot'", user="'u' || id")
        .union(
            generate_jobs(spark, 4, "'few'", user="array('ann', 'ANN', '', NULL)[id]")
        )
        .union(generate_jobs(spark, 1, "'nobody'"))
    )
    user_counts = index_by_key(
        sketches.estimate_table_users(jobs_df), "table_id", "user_estimate"
    )
    assert user_counts == {
        "hot": pytest.approx(60_000, rel=0.05),
        "few": 2,
        "nobody": 0,
    }
    duplicated_df = jobs_df.union(jobs_df).repartition(5)
    assert (
        index_by_key(
            sketches.estimate_table_users(duplicated_df), "table_id", "user_estimate"
        )
        == user_counts
    )


def test_daily_sketches_merge_idempotently_across_periods(spark):
    daily_df = sketches.build_daily_table_sketches(
        generate_jobs(spark, 80_000, "id % 50000", day="id div 2000")
    )
    periods = values(sketches.estimate_active_tables(daily_df))
    assert periods == [
        ("p", "2024-01", 31, pytest.approx(50_000, rel=0.05)),
        ("p", "2024-02", 9, pytest.approx(18_000, rel=0.05)),
        ("p", "all", 40, pytest.approx(50_000, rel=0.05)),
    ]
    assert values(sketches.estimate_active_tables(daily_df.union(daily_df))) == periods


def test_size_quantiles_are_within_rank_error_tolerance(spark):
    tables_df = spark.range(-500, 100_000).selectExpr(
        "'p' AS project_id",
        "if(id < 0, 2, 1) AS type",
        "nullif(id * id, 0) AS size_bytes",
    )
    quantiles = index_by_key(
        sketches.estimate_size_quantiles(tables_df),
        "pct",
        "table_count",
        "size_estimate",
    )
    assert {pct: (count, size**0.5) for pct, (count, size) in quantiles.items()} == {
        pct: (99_999, pytest.approx(pct * 1000, abs=500)) for pct in (50, 90, 99)
    }


def area_under_curve(scores: np.ndarray, labels: np.ndarray) -> float:
    return (np.sign(scores[labels][:, None] - scores[~labels]).mean() + 1) / 2


def test_reuse_prediction_beats_baselines_without_data_leakage(spark, sample_folder):
    predictions = values(estimates.table_reuse_prediction(spark, sample_folder))
    idle_days, reused, probability = map(np.array, list(zip(*predictions))[3:])
    assert area_under_curve(probability, reused) > area_under_curve(-idle_days, reused)
    assert np.mean((probability - reused) ** 2) < reused.var()

    pre_cutoff_df = (
        Warehouse(spark, sample_folder)
        .jobs()
        .filter(F.col("start_time") < date_days_ago(90))
    )
    pre_cutoff_predictions = values(
        models.predict_reuse(pre_cutoff_df, date_days_ago(90))
    )
    assert [row[-1] for row in pre_cutoff_predictions] == pytest.approx(
        list(probability), abs=1e-9
    )


def test_reuse_prediction_shortens_training_window_for_short_log(
    spark, sample_folder, caplog
):
    jobs_df = (
        Warehouse(spark, sample_folder)
        .jobs()
        .filter(F.col("start_time") >= date_days_ago(180))
    )
    predictions = values(models.predict_reuse(jobs_df, date_days_ago(90)))
    idle_days, reused, probability = map(np.array, list(zip(*predictions))[3:])
    assert (
        area_under_curve(probability, reused)
        > area_under_curve(-idle_days, reused) - 0.02
    )
    assert (
        np.mean((probability - reused) ** 2) < reused.var() and "45 days" in caplog.text
    )


def test_reuse_prediction_rejects_single_class_training_data(warehouse_of):
    jobs_df = warehouse_of(
        job_log=[make_job("fresh", age=1), make_job("old", age=9)]
    ).jobs()
    with pytest.raises(ValueError, match="cannot be learned"):
        models.predict_reuse(jobs_df, AS_OF)


@pytest.mark.parametrize("profiles", [1, 3, 5])
def test_assigns_one_cluster_per_profile_when_profiles_are_few(warehouse_of, profiles):
    name_parts = [(month, suffix) for month in range(profiles) for suffix in "ab"]
    jobs = [
        make_job(f"{month}{suffix}", age=15 + 30 * month)
        for month, suffix in name_parts
    ]
    clustered_df = models.cluster_access_patterns(
        warehouse_of(job_log=jobs).jobs(), AS_OF
    )
    clusters = index_by_key(clustered_df, "table_id", "cluster")
    assert len(set(clusters.values())) == profiles
    assert all(
        clusters[f"{month}a"] == clusters[f"{month}b"] for month in range(profiles)
    )


def test_forecast_beats_naive_baseline(spark, sample_folder):
    rows = (
        estimates.storage_forecast(spark, sample_folder)
        .filter("actual_bytes > 0")
        .collect()
    )

    def median_relative_error(prediction_col: str) -> float:
        return median(abs(row[prediction_col] / row.actual_bytes - 1) for row in rows)

    assert (
        median_relative_error("forecast_bytes")
        < median_relative_error("last_bytes") / 2
    )


def test_forecast_ignores_outliers_gaps_and_future_data_and_is_non_negative(
    warehouse_of,
):
    sizes_by_day = {
        "jumpy": {1: 10, 2: 20, 3: 930, 5: 950, 7: 1},
        "shrinking": {4: 100, 5: 10},
        "new": {5: None, 6: 99},
        "gone": {1: 5},
    }
    snapshots = [
        table(f"{dataset}.t", size_bytes=size, snapshot_date=date(2024, 1, day))
        for dataset, sizes in sizes_by_day.items()
        for day, size in sizes.items()
    ]
    snapshots_df = warehouse_of(table_snapshots=snapshots * 2).snapshots()
    forecast_df = models.forecast_storage(
        snapshots_df, date(2024, 1, 5), date(2024, 1, 7)
    )
    assert index_by_key(
        forecast_df, "dataset_id", "last_bytes", "actual_bytes", "forecast_bytes"
    ) == {
        "jumpy": (950, 1, 970),
        "shrinking": (10, None, 0),
        "new": (0, None, 0),
    }
