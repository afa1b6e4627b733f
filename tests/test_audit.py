"""Tests for audit rules on handwritten rows, argument validation, inputs and report output."""

from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from shelflife import Audit, Warehouse, audit_tables, read_report
from shelflife.audit import CHECKS, summarise_reports
from shelflife.sources.named_table import publish_table
from shelflife.sources.schemas import REPORT_SCHEMAS, SchemaError
from shelflife.sources.warehouse import SOURCE_KEYS
from tests.builders import (
    AS_OF,
    columns,
    date_days_ago,
    make_job,
    table,
    write_rows,
    write_warehouse,
)
from tests.comparing import database, index_by_key, values


@pytest.fixture
def audit(warehouse_of, tmp_path):
    def run_audit(checks=CHECKS, discount=0, match="name", **inputs):
        warehouse = warehouse_of(**inputs)
        return Audit(
            warehouse, str(tmp_path), checks, discount, AS_OF, match=match
        ).run()

    return run_audit


def test_table_severity_at_every_boundary(audit):
    severity_by_age_and_idle_days = {
        (30, 30): None,
        (31, 31): "never used",
        (100, 100): "never used",
        (500, 500): "never used",
        (179, None): None,
        (180, None): "6 months unused",
        (999, 90): None,
        (999, 91): "3 months unused",
        (999, 180): "3 months unused",
        (999, 181): None,
        (10, 100): "3 months unused",
    }
    cases = list(severity_by_age_and_idle_days)
    report_df = audit(
        "unused_tables",
        warehouse_tables=[table(str(case), age=case[0]) for case in cases],
        job_log=[make_job(str(case), age=case[1]) for case in cases if case[1]],
    )["unused_tables"]
    expected = {
        str(case): severity
        for case, severity in severity_by_age_and_idle_days.items()
        if severity
    }
    assert index_by_key(report_df, "table_id", "severity_groups") == expected
    assert index_by_key(report_df, "table_id", "last_modified_date")[
        "(180, None)"
    ] == date(1980, 1, 11)


def test_costs_are_rounded_and_only_annual_cost_is_discounted(audit):
    sizes = {
        "half_gb": 5 * 10**8,
        "half_unit": 25 * 10**9,
        "big": 5 * 10**12,
        "unknown": None,
    }
    tables = [table(name, size_bytes=size) for name, size in sizes.items()]
    report_df = audit("unused_tables", "0.05", warehouse_tables=tables)["unused_tables"]
    assert index_by_key(
        report_df, "table_id", "size_gb", "monthly_cost", "annual_cost"
    ) == {
        "half_gb": (1, 0, 0),
        "half_unit": (25, 1, 0),
        "big": (5000, 100, 95 * 12),
        "unknown": (None, None, None),
    }


def test_total_logs_keeps_latest_query_per_job_project(audit):
    jobs = [
        make_job("t", age=5, job_id="b", query="tie, larger id"),
        make_job("t", "t", age=5, job_id="a", query="tie, smaller id"),
        make_job("t", age=1, query=None),
        make_job("t", start_time=None, job_id="0", query="never started"),
        make_job("t", age=9, job_project="other", query="other log"),
    ]
    report_df = audit("unused_tables", job_log=jobs * 2)["total_logs"]
    assert index_by_key(report_df, "query", "last_run_date") == {
        "tie, smaller id": date_days_ago(5),
        "other log": date_days_ago(9),
    }


@pytest.mark.parametrize(
    ("match", "namesake_findings"),
    [
        ("name", {"shared": ("bet.3 and 6 m", date_days_ago(400))}),
        ("full", {"borrowed": ("more than 6", None)}),
    ],
)
def test_columns_match_across_shards_and_optionally_datasets(
    audit, match, namesake_findings
):
    column_names = ["fresh", "stale", "unseen", "shared", "borrowed"]
    report_df = audit(
        "unused_columns",
        match=match,
        warehouse_columns=columns("t_20240101", *column_names)
        + columns("t_20240102", *column_names),
        job_log=[
            make_job("t_*", age=90, query="SELECT fresh, shared, UNSEEN"),
            make_job("t_20240101", age=91, query="SELECT stale, fresh"),
            make_job("old.t", age=400, query="SELECT shared"),
            make_job("new.t", age=2, query="SELECT borrowed"),
        ],
    )["unused_columns"]
    assert set(values(report_df, "table_name")) == {("p.d.t",)}
    assert index_by_key(
        report_df, "column_name", "severity_group", "last_run_date"
    ) == {
        "stale": ("bet.3 and 6 m", date_days_ago(91)),
        "unseen": ("more than 6", None),
        **namesake_findings,
    }


@pytest.mark.parametrize(
    "wrong",
    [
        {"checks": []},
        {"checks": ["unused_tables", "unused_views"]},
        {"match": "fuzzy"},
        *({"discount": value} for value in ("5%", "nan", -0.1, 1.01, None)),
    ],
)
def test_rejects_invalid_arguments_before_writing(spark, empty_folder, tmp_path, wrong):
    with pytest.raises(ValueError):
        Audit(
            Warehouse(spark, empty_folder), str(tmp_path), **{"checks": CHECKS, **wrong}
        ).run()
    assert list(tmp_path.iterdir()) == []


def test_check_overwrites_only_its_own_reports_even_with_empty_results(
    spark, audit, tmp_path
):
    audit(
        job_log=[make_job("t")],
        warehouse_tables=[table("u")],
        warehouse_columns=columns("t", "x"),
    )
    audit("unused_tables")
    saved_reports = {
        name: read_report(spark, str(tmp_path), name) for name in REPORT_SCHEMAS
    }
    assert {name: df.schema for name, df in saved_reports.items()} == REPORT_SCHEMAS
    assert index_by_key(
        summarise_reports(saved_reports), "report", "row_count", "annual_cost"
    ) == {
        "total_logs": (0, None),
        "unused_tables": (0, 0),
        "used_columns": (1, None),
        "unused_columns": (1, None),
    }


def test_skips_and_records_unreadable_projects_and_datasets(spark, tmp_path):
    log_dir = tmp_path / "job_log.parquet"
    catalog_dir = tmp_path / "warehouse_tables.parquet/project_id=p"
    write_rows(
        log_dir / "job_project=p/0.parquet",
        "job_log",
        [make_job("t", age=100)],
        ["job_project"],
    )
    partition_cols = ["project_id", "dataset_id"]
    write_rows(
        catalog_dir / "dataset_id=d/0.parquet",
        "warehouse_tables",
        [table("t")],
        partition_cols,
    )
    for corrupt_dir in (log_dir / "job_project=bad", catalog_dir / "dataset_id=bad"):
        corrupt_dir.mkdir()
        # Simulate a corrupt Parquet file.
        (corrupt_dir / "0.parquet").write_text("this is no Parquet file")

    warehouse = Warehouse(spark, write_warehouse(tmp_path))
    reports = Audit(
        warehouse, str(tmp_path / "out"), "unused_tables", as_of=AS_OF
    ).run()
    assert index_by_key(reports["unused_tables"], "full_table", "severity_groups") == {
        "p.d.t": "3 months unused"
    }
    assert set(warehouse.skipped) == {"job_log:bad", "warehouse_tables:p.bad"}


def corrupt_data_pages(path: Path) -> None:
    """Corrupt a test Parquet file's data pages, leaving the footer intact so it still opens."""
    content = path.read_bytes()
    footer_size = int.from_bytes(content[-8:-4], "little") + 8
    path.write_bytes(
        content[:4].ljust(len(content) - footer_size, b"\xff") + content[-footer_size:]
    )


def test_corrupt_or_missing_listed_sources_are_fully_skipped_and_reported(
    spark, tmp_path
):
    def write_source(
        name: str, partition: str, rows: list[dict], file_stem: str = "0"
    ) -> Path:
        path = tmp_path / f"{name}.parquet" / partition / f"{file_stem}.parquet"
        write_rows(path, name, rows, SOURCE_KEYS[name])
        return path

    write_source("job_log", "job_project=p", [make_job("t", age=100)])
    write_source("job_log", "job_project=half", [make_job("t")])
    write_source("warehouse_tables", "project_id=p/dataset_id=d", [table("t")])
    corrupt_data_pages(
        write_source("job_log", "job_project=half", [make_job("t")], "1")
    )
    corrupt_data_pages(write_source("job_log", "job_project=unlisted", [make_job("t")]))
    corrupt_data_pages(
        write_source("warehouse_tables", "project_id=p/dataset_id=bad", [table("u")])
    )
    folder = write_warehouse(
        tmp_path,
        warehouse_columns=columns("t", "x") + columns("unlisted.t", "x"),
        warehouse_projects=[{"project_id": name} for name in ("p", "half", "absent")],
        warehouse_datasets=[
            {"project_id": "p", "dataset_id": name} for name in ("d", "bad")
        ],
    )
    reports = Audit(
        Warehouse(spark, folder, listed=True), f"{folder}/out", CHECKS, as_of=AS_OF
    ).run()
    assert values(reports["unused_tables"], "full_table", "severity_groups") == [
        ("p.d.t", "3 months unused")
    ]
    assert values(reports["unused_columns"], "table_name") == [("p.d.t",)]
    assert values(read_report(spark, f"{folder}/out", "skipped_sources")) == [
        ("job_log", "absent", "missing", "there is no such source"),
        ("job_log", "half", "unreadable", "only 1 of its 2 rows can be read"),
        ("warehouse_columns", "p.bad", "missing", "there is no such source"),
        ("warehouse_tables", "p.bad", "unreadable", "only 0 of its 1 rows can be read"),
    ]


def test_reads_and_writes_catalog_tables(spark, warehouse_of):
    warehouse = warehouse_of(
        job_log=[make_job("t", age=100.01)], warehouse_tables=[table("t"), table("u")]
    )
    start_time_utc = F.expr("timestamp(string(start_time) || 'Z')")
    warehouse.jobs().withColumn("start_time", start_time_utc).drop(
        "job_type"
    ).createOrReplaceTempView("my_log")
    inputs = {"job_log": "my_log", "warehouse_tables": warehouse.tables()}
    for as_of, expected in [(AS_OF, [("t",), ("u",)]), (date_days_ago(30), [("u",)])]:
        audit_tables(spark, inputs, "named_reports", "unused_tables", as_of=as_of)
        folder = (
            f"{spark.catalog.getDatabase('named_reports').locationUri}/unused_tables"
        )
        assert (
            values(spark.table("named_reports.unused_tables"), "table_id") == expected
        )
        assert (
            values(spark.read.parquet(folder, recursiveFileLookup=True), "table_id")
            == expected
        )
    assert values(spark.table("named_reports.total_logs"), "last_run_date") == [
        (date_days_ago(101),)
    ]


def test_publish_does_not_overwrite_table_it_does_not_own(spark):
    spark.range(3).write.saveAsTable("precious")
    with pytest.raises(FileExistsError):
        publish_table(spark.range(1), "default", "precious")
    assert spark.table("precious").count() == 3


def test_missing_query_column_raises_instead_of_reporting_everything_unused(
    spark, tmp_path
):
    write_rows(
        tmp_path / "job_log.parquet", "job_log", [make_job("t")], without=["query"]
    )
    with pytest.raises(SchemaError, match="query is missing"):
        Audit(
            Warehouse(spark, write_warehouse(tmp_path)), str(tmp_path / "out"), CHECKS
        ).run()


def test_all_reports_are_readable_after_partial_run(
    spark, audit, warehouse_of, tmp_path
):
    audit(
        job_log=[make_job("t")],
        warehouse_tables=[table("u")],
        warehouse_columns=columns("t", "x"),
    )
    Audit(warehouse_of(job_log=[make_job("t", "u")]), str(tmp_path), CHECKS).run_until(
        "total_logs"
    )
    assert [
        read_report(spark, str(tmp_path), name).count() for name in REPORT_SCHEMAS
    ] == [2, 1, 1, 1]
