"""Boundary tests for cost, usage and inventory analyses, with hand-computed expected values."""

from datetime import date

import pytest
from pytest import approx

from shelflife.plans.registry import PLANS
from tests.builders import date_days_ago, make_job, table
from tests.comparing import index_by_key, values

GB = 10**9


@pytest.fixture
def run(spark, warehouse_of):
    def run_plan(name: str, tables: list[dict] = (), jobs: list[dict] = (), **inputs):
        warehouse = warehouse_of(
            warehouse_tables=list(tables), job_log=list(jobs) * 2, **inputs
        )
        return PLANS[name](spark, warehouse.folder)

    return run_plan


def test_write_only_tables_ignores_wildcard_self_reads(run):
    names = ["own_1", "own_2", "two_1", "plain_1", "self", "edge", "expired"]
    jobs = [
        *(
            make_job(f"{prefix}_*", into=f"{prefix}_1")
            for prefix in ("own", "two", "plain")
        ),
        make_job(into="own_2"),
        make_job("two_*", into="elsewhere"),
        make_job("plain_*", query=None),
        make_job("self", into="self"),
        make_job(into="edge", age=90),
        make_job("edge", into="expired", age=90.01),
    ]
    result_df = run("write_only_tables", map(table, names), jobs)
    assert index_by_key(result_df, "table_id", "write_count") == {
        "own_1": 1,
        "self": 1,
        "edge": 1,
    }


def test_inventory_states(run):
    ages = {
        "idle90": 90,
        "idle91": 91,
        "idle180": 180,
        "idle181": 181,
        "born30": 30,
        "born31": 31,
    }
    tables = [
        table(name, age if "born" in name else 1000) for name, age in ages.items()
    ]
    tables += [table("new179", 179), table("new180", 180)]
    result_df = run(
        "table_inventory",
        tables,
        [make_job(name, age=age) for name, age in ages.items()],
    )
    assert index_by_key(result_df, "table_id", "state") == {
        "idle90": "in use",
        "idle91": "3 months unused",
        "idle180": "3 months unused",
        "idle181": "long idle",
        "born30": "in use",
        "born31": "never used",
        "new179": "young",
        "new180": "6 months unused",
    }


def test_idle_threshold_is_exclusive(run):
    tables = [table(f"t{age}", age, size_bytes=age) for age in (30, 31, 90, 91, 180)]
    tables += [table("read", size_bytes=1000), table("unsized", 100, size_bytes=None)]
    result_df = run("idle_threshold_savings", tables, [make_job("read", age=30)])
    expected = {30: (5, 31 + 90 + 91 + 180), 90: (3, 91 + 180), 180: (0, 0)}
    assert (
        index_by_key(result_df, "threshold_days", "table_count", "size_bytes")
        == expected
    )


def test_pareto_flags_tables_up_to_and_including_80_percent(run):
    sizes = {"big": 60, "tie_a": 20, "tie_b": 20, "empty": 0}
    result_df = run(
        "savings_pareto", [table(name, size_bytes=size) for name, size in sizes.items()]
    )
    expected = {"big": (1, True), "tie_a": (2, True), "tie_b": (3, False)}
    assert index_by_key(result_df, "table_id", "size_rank", "in_first_80") == expected


def test_rollup_exact_cost_includes_fractional_table_costs(run):
    tables = [table("half", size_bytes=25 * GB), table("q.d.less", size_bytes=24 * GB)]
    total_df = run("waste_rollup", tables).filter(
        "level = 'all' AND severity_groups = 'any'"
    )
    assert values(total_df, "annual_cost", "exact_annual_cost") == [
        (12, approx(49 * 0.24))
    ]


def test_chargeback_allocates_storage_cost_by_recent_accesses(run):
    tables = [table("shared", size_bytes=300 * GB), table("idle", size_bytes=50 * GB)]
    jobs = [make_job("shared", job_project=name, age=90) for name in "aab"] + [
        make_job("idle", age=91)
    ]
    assert index_by_key(
        run("storage_chargeback", tables, jobs),
        "charged_project",
        "basis",
        "monthly_cost",
    ) == {
        "a": ("used", approx(4)),
        "b": ("used", approx(2)),
        "p": ("idle", approx(1)),
    }


def test_unused_datasets_excludes_recent_access_or_table_creation(run):
    tables = [
        table("old.t", 91),
        table("young.t", 90),
        table("wild.t"),
        table("lapsed.t"),
    ]
    result_df = run(
        "unused_datasets",
        tables,
        [make_job("wild.x*", age=90), make_job("lapsed.t", age=91)],
    )
    assert index_by_key(result_df, "dataset_id", "last_access_date") == {
        "old": None,
        "lapsed": date_days_ago(91),
    }


def test_reactivation_requires_gap_over_90_days(run):
    jobs = [
        make_job("back", age=92),
        make_job("close", age=91),
        make_job("back", "close", age=0.5, user_email="later"),
        make_job("back", age=0.9, user_email="first"),
    ]
    result_df = run("table_reactivations", jobs=jobs)
    assert values(result_df, "table_id", "gap_days", "reused_by") == [
        ("back", 91, "first")
    ]


def test_table_expires_from_each_rolling_window(run):
    result_df = run(
        "rolling_active_tables", jobs=[make_job("t", age=100), make_job("u", age=1)]
    )
    counts = index_by_key(
        result_df, "report_date", "tables_1d", "tables_30d", "tables_90d"
    )
    expected = [(1, 1, 1), (0, 1, 1), (0, 0, 1), (0, 0, 1), (0, 0, 0)]
    assert (
        len(counts) == 100
        and [counts[date_days_ago(n)] for n in (100, 71, 70, 11, 10)] == expected
    )


def test_scanned_bytes_are_allocated_by_size_with_equal_split_fallback(run):
    sizes = {"big": 3, "small": 1}
    snapshots = [
        table(n, size_bytes=s, snapshot_date=date(2024, 6, 1)) for n, s in sizes.items()
    ]
    jobs = [
        make_job("big", "small", age=age, total_bytes_processed=100) for age in (30, 31)
    ]
    result_df = run("table_scan_volume", jobs=jobs, table_snapshots=snapshots)
    assert [
        row[2] for row in values(result_df, "month_start", "table_id", "scanned_bytes")
    ] == [50, 50, 75, 25]


def test_export_load_preserves_numeric_literals(run):
    payload = r'{"query": "a\": 2.0", "job_id": 1.50, "job_project": -1e3, "other": [true, 0.10]}'
    result_df = run(
        "job_export_load", job_export_lines=[{"line_id": 1, "payload": payload}]
    )
    assert values(result_df, "job_id", "job_project", "query") == [
        ("1.50", "-1e3", 'a": 2.0')
    ]
