"""Tests for table lineage on hand-built dependency graphs."""

from unittest.mock import Mock

from shelflife.operators import graph, reach
from shelflife.plans import dependencies
from shelflife.sources.scratch import checkpoint
from tests.builders import make_job, table, view
from tests.comparing import database, index_by_key


def test_cleanup_plan_retains_sources_of_flagged_and_used_tables(spark, warehouse_of):
    table_names = ["raw", "report", "feeder", "exported", "base", "live_view"]
    warehouse = warehouse_of(
        warehouse_tables=[table(name) for name in table_names],
        view_definitions=[view("live_view", "SELECT * FROM `d.base`")],
        job_log=[
            make_job("raw", into="report", age=100),
            make_job("feeder", into="exported", age=100),
            make_job("exported", query=None),
            make_job("exp*", "live_view"),
        ],
    )
    plan_df = dependencies.cleanup_plan(spark, warehouse.folder)
    assert index_by_key(plan_df, "table_id", "action", "wave", "doubts") == {
        "report": ("drop", 1, None),
        "raw": ("drop", 2, None),
        "exported": ("check", None, "read without query, wildcard read"),
        "feeder": ("hold", None, None),
        "base": ("hold", None, None),
    }


def test_cleanup_plan_resolves_wildcards_and_uncatalogued_views(spark, warehouse_of):
    warehouse = warehouse_of(
        warehouse_tables=[
            table(name) for name in ("s_1", "all_s", "base", "w_1", "summary", "x_1")
        ],
        view_definitions=[
            view("all_s", "SELECT * FROM `d.s_*`"),
            view("hidden", "SELECT * FROM `d.middle`"),
            view("middle", "SELECT * FROM `d.base`"),
        ],
        job_log=[make_job("all_s", "hidden"), make_job("w_*", into="summary", age=100)],
    )
    assert index_by_key(
        dependencies.cleanup_plan(spark, warehouse.folder), "table_id", "action", "wave"
    ) == {
        "s_1": ("hold", None),
        "base": ("hold", None),
        "summary": ("drop", 1),
        "w_1": ("drop", 2),
        "x_1": ("drop", 1),
    }


def test_downstream_impact_on_long_chain_takes_few_iterations(
    spark, warehouse_of, monkeypatch
):
    checkpoint_spy = Mock(wraps=checkpoint)
    for module in (graph, reach):
        monkeypatch.setattr(module, "checkpoint", checkpoint_spy)
    jobs = [make_job(f"t{n}", into=f"t{n + 1}") for n in range(300)]
    impact_df = dependencies.downstream_impact(spark, warehouse_of(job_log=jobs).folder)
    expected = {f"p.d.t{n}": (1, 300 - n, 299 - n, 300 - n) for n in range(300)}
    assert (
        index_by_key(impact_df, *impact_df.columns) == expected
        and checkpoint_spy.call_count < 40
    )
