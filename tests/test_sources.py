"""Tests for saved tables, fault-tolerant scans, schema validation and the shared checkpoint folder."""

from datetime import datetime
from pathlib import Path
from threading import Barrier
from unittest.mock import Mock

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from py4j.protocol import Py4JJavaError

from shelflife import Warehouse
from shelflife.functions.names import DATASET_KEY
from shelflife.plans import inputs
from shelflife.sources import files, small_files
from shelflife.sources.saved_table import (
    KEY_BUCKETS,
    MAX_FOLDERS,
    SavedTable,
    key_bucket,
)
from shelflife.sources.schemas import INPUT_SCHEMAS, SchemaError
from shelflife.sources.scratch import (
    CHECKPOINT_SETTING,
    checkpoint_to_parquet,
    get_shared_folder,
)
from shelflife.sources.tolerant_scan import (
    LISTING_TASKS_SETTING,
    MAX_REASON_LENGTH,
    list_sources,
    scan_sources,
)
from tests.builders import make_job, write_rows, write_warehouse
from tests.comparing import index_by_key, values


@pytest.fixture
def rows(spark):
    return lambda *pairs: spark.createDataFrame(
        list(pairs), "k string, v int"
    ).coalesce(1)


def test_failed_write_leaves_table_unchanged(spark, rows, tmp_path):
    table = SavedTable(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        table.read()
    table.replace(rows(("a", 1)))
    snapshot_df = table.read()
    with pytest.raises(Exception, match="disk full"):
        table.replace(
            spark.range(9).selectExpr("if(id < 8, id, raise_error('disk full')) AS v")
        )
    assert values(SavedTable(spark, str(tmp_path)).read()) == [("a", 1)]
    table.replace(rows(("b", 2)))
    assert (values(snapshot_df), values(table.read())) == ([("a", 1)], [("b", 2)])


def test_merge_upserts_and_deletes_by_key_including_null_keys(spark, rows, tmp_path):
    table = SavedTable(spark, str(tmp_path), ["k"])
    table.replace(rows(("kept", 0), ("many", 1), ("many", 2), ("gone", 3), (None, 4)))
    table.merge(
        rows(("many", 5), ("new", 6), (None, 7)), clear=rows(("gone", 0), (None, 0))
    )
    assert index_by_key(table.read(), "k", "v") == {
        "kept": 0,
        "many": 5,
        "new": 6,
        None: 7,
    }


def test_repeated_merges_are_compacted_without_restoring_deleted_rows(spark, tmp_path):
    table = SavedTable(spark, str(tmp_path), ["k"])
    expected = {}
    for step in range(2 * MAX_FOLDERS + 3):
        upsert_key = step * 7 % 40
        delete_key = step * 3 % 40
        updates_df = spark.sql(f"SELECT {upsert_key} AS k, {step} AS v")
        table.merge(updates_df, clear=spark.sql(f"SELECT {delete_key} AS k"))
        expected.pop(delete_key, None)
        expected[upsert_key] = step
    assert index_by_key(table.read(), "k", "v") == expected
    assert len(table.folders()) <= MAX_FOLDERS


def test_single_key_lookup_reads_only_one_bucket(spark, rows, tmp_path):
    table = SavedTable(spark, str(tmp_path), ["k"], part=key_bucket(["k"]))
    table.replace(rows(*((str(n), 0) for n in range(200))))
    table.merge(rows(*((str(n), 1) for n in range(1, 200))), clear=rows(("0", 0)))
    matched_df = table.matching(rows(("7", 9)), ["k"])
    assert values(matched_df) == [("7", 1)]
    assert len(matched_df.inputFiles()) * KEY_BUCKETS == len(table.read().inputFiles())
    assert values(table.matching(rows(("0", 9), ("unknown", 9)), ["k"])) == []


def test_atomic_write_does_not_overwrite_existing_file(spark, tmp_path):
    files.write_text_atomically(spark, str(tmp_path), "1.json", "first é")
    with pytest.raises(FileExistsError):
        files.write_text_atomically(spark, str(tmp_path), "1.json", "second")
    assert files.read_text(spark, f"{tmp_path}/1.json") == "first é"


def test_project_log_scan_unions_by_name_and_skips_unreadable_logs(spark, tmp_path):
    def prepare_log_path(project: str) -> Path:
        (tmp_path / f"job_project={project}").mkdir(exist_ok=True)
        return tmp_path / f"job_project={project}" / "0.parquet"

    for project in ("007", "a%2Fb,{c}", "unlisted", "half"):
        write_rows(
            prepare_log_path(project),
            "job_log",
            [make_job("t", "u"), make_job("t")],
            ["job_project"],
        )
    write_rows(
        prepare_log_path("older"), "job_log", [make_job("t")], ["job_project", "query"]
    )
    pq.write_table(pa.table({"job_id": [1]}), prepare_log_path("typed"))
    prepare_log_path("hollow")
    # Simulate a corrupt file in the same partition as a valid one.
    prepare_log_path("half").with_name("1.parquet").write_text(
        "this is no Parquet file"
    )

    loaded = {"007": (2, 2), "a/b,{c}": (2, 2), "older": (1, 0)}
    skipped = ["half", "typed", "hollow", "absent"]
    projects_df = spark.createDataFrame(
        [(name,) for name in [*loaded, *skipped]], "project_id string"
    )
    scan_df = inputs.scan_project_logs(projects_df, str(tmp_path))
    outcomes = index_by_key(
        scan_df, "project_id", "status", "log_rows", "report_rows", "reason"
    )
    for name, counts in loaded.items():
        assert outcomes.pop(name) == ("loaded", *counts, None)
    assert sorted(outcomes) == sorted(skipped)
    for *outcome, reason in outcomes.values():
        assert outcome == ["skipped", 0, 0] and 0 < len(reason) <= MAX_REASON_LENGTH


def write_dataset(root: Path, dataset: str, name: str = "0", **columns) -> Path:
    path = root / "project_id=p" / f"dataset_id={dataset}" / f"{name}.parquet"
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.table(columns), path)
    return path


def corrupt_first_page(path: Path) -> None:
    # Simulate a corrupt page by overwriting the bytes after the Parquet magic number.
    path.write_bytes(b"PAR1" + b"\xff" * 20 + path.read_bytes()[24:])


def test_scanning_many_small_sources_uses_fewer_tasks_than_sources(spark, tmp_path):
    sc = spark.sparkContext
    tracker = spark.sparkContext.statusTracker()
    num_sources = 50 * sc.defaultParallelism
    for n in range(num_sources):
        write_dataset(tmp_path, str(n), size_bytes=[n])
    sc.setLocalProperty("spark.jobGroup.id", "small sources")
    scan = scan_sources(
        spark, str(tmp_path), DATASET_KEY, INPUT_SCHEMAS["warehouse_tables"]
    )
    size_by_dataset = index_by_key(scan.rows, "dataset_id", "size_bytes")
    sc.setLocalProperty("spark.jobGroup.id", None)
    assert size_by_dataset == {str(n): n for n in range(num_sources)}
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup("small sources"))
    stages = [
        tracker.getStageInfo(stage_id) for job in jobs for stage_id in job.stageIds
    ]
    assert sum(stage.numCompletedTasks for stage in stages if stage) < num_sources
    assert spark.conf.get(LISTING_TASKS_SETTING, None) is None


def test_small_sources_match_spark_reader_or_are_skipped_entirely(spark, tmp_path):
    for dataset in ("007", "a%2Fb é+[c]", small_files.HIVE_DEFAULT_PARTITION):
        write_dataset(
            tmp_path, dataset, size_bytes=[1, None], table_id=[None, "é"], extra=[1, 2]
        )
    write_dataset(tmp_path, "007", "1", table_id=["t"], dataset_id=["other"])
    write_dataset(tmp_path, "narrow", size_bytes=pa.array([7], pa.int32()))
    write_dataset(tmp_path, "capitals", ROW_COUNT=[3])
    write_dataset(tmp_path, "long", size_bytes=range(small_files.ROWS_PER_BATCH + 1))
    schema = INPUT_SCHEMAS["warehouse_tables"]
    valid_df = spark.read.schema(schema).parquet(str(tmp_path)).fillna("", DATASET_KEY)
    expected = values(valid_df, *schema.names)
    for dataset in ("paged", "emptied"):
        write_dataset(tmp_path, dataset, table_id=["t"])
    corrupt_first_page(write_dataset(tmp_path, "paged", "1", table_id=["u"]))
    write_dataset(tmp_path, "emptied", "1", table_id=["u"]).write_bytes(b"")
    for dataset in ("typed", "typed_too"):
        write_dataset(tmp_path, dataset, table_id=[1])
    scan = scan_sources(spark, str(tmp_path), DATASET_KEY, schema)
    assert {dataset for _, dataset in scan.skipped} == {
        "paged",
        "emptied",
        "typed",
        "typed_too",
    }
    assert values(scan.rows) == expected


def test_corrupt_large_file_is_detected_on_demand(spark, tmp_path, monkeypatch):
    root = tmp_path / "warehouse_tables.parquet"
    small_file = write_dataset(root, "small", size_bytes=[1])
    monkeypatch.setattr(small_files, "SMALL_FILE_BYTES", small_file.stat().st_size)
    write_dataset(root, "large", size_bytes=range(99))
    corrupt_first_page(write_dataset(root, "broken", size_bytes=range(99)))
    warehouse = Warehouse(spark, str(tmp_path))
    warehouse.tables()
    assert warehouse.skip_damaged_sources()
    assert list(warehouse.skipped) == ["warehouse_tables:p.broken"]
    assert len(warehouse.tables().collect()) == 100


def test_listing_failure_in_one_project_does_not_affect_others(spark, monkeypatch):
    barrier = Barrier(2, timeout=30)

    def fake_child_names(_spark, folder: str, _pattern: str) -> list[str]:
        if folder == "catalog":
            return ["p=denied", "p=open"]
        # The barrier releases only if both projects are listed concurrently.
        barrier.wait()
        if folder == "catalog/p=denied":
            raise Py4JJavaError("denied", Mock(_target_id="o1"))
        return ["d=x"]

    monkeypatch.setattr("shelflife.sources.tolerant_scan.child_names", fake_child_names)
    assert list_sources(spark, "catalog", ["p", "d"]) == {
        ("denied",): "catalog/p=denied",
        ("open", "x"): "catalog/p=open/d=x",
    }


def test_listing_preserves_special_characters_in_names(spark, tmp_path):
    names = sorted(["k=a b", "k=a, b", "k=%2F", "k=é[1]", "k=line\nfeed"])
    for name in [*names, "other"]:
        (tmp_path / name).mkdir()
    assert files.child_names(spark, str(tmp_path), "k=*") == names
    assert files.child_names(spark, str(tmp_path), "none*") == []
    assert files.child_names(spark, f"{tmp_path}/absent", "*") == []


def test_scan_is_empty_and_warehouse_raises_when_no_source_is_readable(spark, tmp_path):
    log_dir = tmp_path / "job_log.parquet"
    (log_dir / "job_project=hollow").mkdir(parents=True)
    scan = scan_sources(spark, str(log_dir), ["job_project"], INPUT_SCHEMAS["job_log"])
    assert (scan.rows.count(), list(scan.skipped)) == (0, [("hollow",)])
    with pytest.raises(OSError, match="no source"):
        Warehouse(spark, str(tmp_path)).jobs()


def test_validation_rejects_missing_columns_and_type_mismatches(spark, tmp_path):
    write_rows(
        tmp_path / "view_definitions.parquet",
        "view_definitions",
        [],
        ["view_definition"],
    )
    mistyped_columns = {
        "start_time": ["today"],
        "referenced_tables": [[{"table_id": "t"}]],
    }
    pq.write_table(pa.table(mistyped_columns), tmp_path / "job_log.parquet")
    folder = write_warehouse(tmp_path)
    with pytest.raises(
        SchemaError, match="start_time is string.*referenced_tables is array"
    ):
        inputs.job_log_validation(spark, folder)
    with pytest.raises(SchemaError, match="view_definition is missing"):
        inputs.catalog_validation(spark, folder)


def test_tz_aware_timestamps_and_narrow_integers_are_read_as_schema_types(
    spark, tmp_path
):
    start_time = datetime(2024, 6, 30, 23, 59)
    columns = {
        "start_time": pa.array([start_time], pa.timestamp("us", "UTC")),
        "total_bytes_processed": pa.array([7], pa.int32()),
    }
    pq.write_table(pa.table(columns), tmp_path / "job_log.parquet")
    jobs_df = Warehouse(spark, str(tmp_path)).jobs(required=list(columns))
    assert values(jobs_df, *columns) == [(start_time, 7)]


def test_checkpoints_are_written_to_configured_shared_folder(spark):
    shared_folder = spark.conf.get(CHECKPOINT_SETTING)
    assert all(
        shared_folder in path
        for path in checkpoint_to_parquet(spark.range(3)).inputFiles()
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_configured_shared_folder(master):
    mock_spark = Mock()
    mock_spark.sparkContext.master = master
    mock_spark.conf.get.return_value = (
        mock_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        get_shared_folder(mock_spark)
