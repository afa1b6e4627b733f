"""Tests for incremental tables with late-arriving data, replayed batches and partial loads."""

from unittest.mock import Mock

import pytest

from shelflife.incremental.access_archive import AccessArchive
from shelflife.incremental.batches import build_access_batch
from shelflife.incremental.catalog_copy import CatalogSnapshot
from shelflife.incremental.last_access import LastAccessTable
from shelflife.plans import estimates, history
from tests.builders import date_days_ago, make_job, timestamp_days_ago, table
from tests.comparing import index_by_key, values


def test_archive_partitions_late_rows_by_access_month_and_completes_partial_load(
    spark, warehouse_of, tmp_path
):
    may_job = make_job("t", age=40)
    first_batch = build_access_batch(warehouse_of(job_log=[may_job]).jobs())
    second_batch = build_access_batch(
        warehouse_of(
            job_log=[may_job, make_job("late", age=45), make_job("u", "u")]
        ).jobs()
    )
    archive = AccessArchive(spark, str(tmp_path / "archive"))
    for batch in (
        first_batch,
        second_batch.filter("table_id = 'u'"),
        second_batch,
        second_batch,
    ):
        archive.add(batch)
    assert index_by_key(archive.read(), "table_id", "access_date") == {
        "t": date_days_ago(40),
        "late": date_days_ago(45),
        "u": date_days_ago(1),
    }
    assert (
        spark.read.parquet(f"{tmp_path}/archive/access_month=2024-05-01").count() == 2
    )


def test_last_access_merge_handles_late_rows_and_is_idempotent(
    spark, warehouse_of, tmp_path
):
    batches = {
        "first": [
            make_job("t", age=2, user_email=None),
            make_job("untouched", age=3, user_email="b"),
        ],
        "late": [make_job("t", "new", age=9, user_email="a")] * 2,
    }
    merge_results = []
    for batch_id in ("first", "first", "late", "first"):
        last_access = LastAccessTable(spark, str(tmp_path))
        merge_results.append(
            last_access.merge(
                batch_id,
                build_access_batch(warehouse_of(job_log=batches[batch_id]).jobs()),
            )
        )
    assert merge_results == [True, False, True, False]
    assert last_access.table.merged_batches() == ["first", "late"]
    assert values(last_access.read().drop("project_id", "dataset_id")) == [
        ("new", timestamp_days_ago(9), timestamp_days_ago(9), 1, "a"),
        ("t", timestamp_days_ago(9), timestamp_days_ago(2), 2, None),
        ("untouched", timestamp_days_ago(3), timestamp_days_ago(3), 1, "b"),
    ]


def test_catalog_snapshot_tracks_changes_across_merges(spark, warehouse_of, tmp_path):
    def make_catalog(**sizes: int):
        tables = [table(name, size_bytes=size) for name, size in sizes.items()]
        return warehouse_of(warehouse_tables=tables).tables()

    snapshot = CatalogSnapshot(spark, str(tmp_path))
    snapshot.start_from(make_catalog(still=1, grows=1, leaves=1, returns=1))
    snapshot.merge(make_catalog(still=1, grows=5))
    snapshot.merge(make_catalog(still=1, grows=5, returns=7))
    assert index_by_key(
        snapshot.read(), "table_id", "change", "size_bytes", "size_change"
    ) == {
        "still": ("unchanged", 1, 0),
        "grows": ("unchanged", 5, 0),
        "leaves": ("dropped", 1, -1),
        "returns": ("created", 7, 7),
    }
    assert values(snapshot.table.recent_keys(), "table_id") == [
        ("grows",),
        ("returns",),
    ]


@pytest.mark.parametrize(
    "plan", [history.last_access_upsert, estimates.approx_active_tables_merged]
)
def test_incremental_runs_over_rolling_log_match_full_refresh(
    spark, warehouse_of, tmp_path, plan
):
    expired_jobs = [make_job("old", "t", age=200), make_job("early", age=20)]
    retained_jobs = [make_job("t", age=20)]
    new_jobs = [
        make_job("t", "other", age=2),
        make_job("tied", age=20),
        make_job("t", "delayed", age=25),
    ]
    plan(
        spark,
        warehouse_of(job_log=expired_jobs + retained_jobs).folder,
        output=str(tmp_path),
    )
    updated_dir = warehouse_of(job_log=retained_jobs + new_jobs).folder
    expected = values(
        plan(
            spark, warehouse_of(job_log=expired_jobs + retained_jobs + new_jobs).folder
        )
    )
    for _ in range(2):
        assert values(plan(spark, updated_dir, output=str(tmp_path))) == expected


def test_interrupted_merge_succeeds_on_retry(spark, warehouse_of, tmp_path):
    batch = build_access_batch(warehouse_of(job_log=[make_job("t")]).jobs())
    interrupted_table = LastAccessTable(spark, str(tmp_path))
    interrupted_table.table.merge = Mock(side_effect=InterruptedError)
    with pytest.raises(InterruptedError):
        interrupted_table.merge("june", batch)
    resumed_table = LastAccessTable(spark, str(tmp_path))
    assert resumed_table.merge("june", batch)
    assert index_by_key(resumed_table.read(), "table_id", "access_count") == {"t": 1}
