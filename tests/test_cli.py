"""Tests for the command-line interface."""

import pytest

from shelflife import read_report
from shelflife.cli import main
from shelflife.plans.registry import PLANS
from tests.builders import make_job, table, write_rows
from tests.comparing import index_by_key


@pytest.fixture
def common(warehouse_of, tmp_path) -> list[str]:
    tables = [table("t", size_bytes=10**12), table("elsewhere.u")]
    folder = warehouse_of(warehouse_tables=tables).folder
    return ["--metadata", folder, "--output", str(tmp_path), "--as-of", "2024-07-01"]


def test_audit_writes_report_and_show_prints_it(spark, common, tmp_path, capsys):
    main(
        [
            "audit",
            *common,
            "--checks",
            "unused_tables",
            "--discount",
            "0.5",
            "--datasets",
            "p.d",
        ]
    )
    report_df = read_report(spark, str(tmp_path), "unused_tables")
    assert index_by_key(report_df, "full_table", "annual_cost") == {"p.d.t": 120}
    main(["show", "unused_tables", "--output", str(tmp_path)])
    assert "6 months unused" in capsys.readouterr().out


def test_each_audit_refreshes_published_tables(spark, common):
    audit_args = [
        "audit",
        *common,
        "--checks",
        "unused_tables",
        "--database",
        "storage_audit",
    ]
    for scope_args, expected_count in [([], 2), (["--datasets", "p.d"], 1)]:
        main([*audit_args, *scope_args])
        assert spark.table("storage_audit.unused_tables").count() == expected_count


def test_run_saves_result(spark, common, tmp_path):
    main(["run", "table_inventory", *common])
    assert read_report(spark, str(tmp_path), "table_inventory").count() == 2


def test_follow_processes_backlog_and_show_prints_result(common, tmp_path, capsys):
    for name in ("t", "elsewhere.u"):
        write_rows(
            tmp_path / "inbox" / f"{name}.parquet", "job_log", [make_job(name, age=100)]
        )
    source_args = ["--source", str(tmp_path / "inbox"), "--files-per-batch", "1"]
    main(["follow", "unused_tables", *common, *source_args, "--rows", "0"])
    main(["show", "result", "--output", str(tmp_path)])
    assert capsys.readouterr().out.count("3 months unused") == 2


def test_list_describes_every_analysis(capsys):
    main(["list"])
    assert [
        line.partition(": ")[0] for line in capsys.readouterr().out.splitlines()
    ] == list(PLANS)


@pytest.mark.parametrize(
    "arguments",
    [
        "audit --metadata m --output o",
        "audit --metadata m --output o --checks unused_tables --discount 5",
        "audit --metadata m --output o --checks unused_tables --datasets no_project",
        "follow unused_tables --source s --output o",
    ],
)
def test_invalid_arguments_exit_with_usage_error(arguments):
    with pytest.raises(SystemExit, match="2"):
        main(arguments.split())
