"""Tests for inferring shard and partition ranges from filters, using synthetic queries."""

from datetime import date

import pytest

from shelflife.operators import shards
from shelflife.plans.tables import shard_range_usage
from tests.builders import AS_OF, columns, make_job, table, view, write_warehouse

SHARDS = ["20240101", "20240301", "20240310", "20240601", "20240625"]
LAST_WEEK_SUFFIX_SQL = "FORMAT_DATE('%Y%m%d', DATE_SUB(CURRENT_DATE(), INTERVAL 7 DAY))"
# (table suffix, filter) -> (shards read, look-back days, retention days), queried on 2024-06-30.
SHARD_CASES = {
    ("*", "_TABLE_SUFFIX BETWEEN '20240201' AND '20240310'"): (2, 121, 121),
    ("202403*", "_table_suffix between '05' and '31'"): (1, 112, 112),
    ("*", "t._TABLE_SUFFIX >= '20240601' -- or not"): (2, 29, 30),
    ("*", "_TABLE_SUFFIX = \"20240310\" AND note = 'this or that'"): (1, 112, 112),
    ("*", "_TABLE_SUFFIX IN ('20240601', '20240310')"): (2, 112, 112),
    ("*", f"_TABLE_SUFFIX >= {LAST_WEEK_SUFFIX_SQL}"): (1, 5, 30),
    ("*", "_TABLE_SUFFIX BETWEEN '20240401' AND '20240402'"): (0, None, None),
    ("*", "_TABLE_SUFFIX <= '20240301'"): (2, None, None),
    ("*", "_TABLE_SUFFIX >= '20240601' OR true"): (5, None, None),
    ("*", "_TABLE_SUFFIX NOT BETWEEN '20240601' AND '20240630'"): (5, None, None),
    ("*", "NOT (_TABLE_SUFFIX >= '20240601')"): (5, None, None),
    ("*", "true -- _TABLE_SUFFIX >= '20240601'"): (5, None, None),
    ("*", "_TABLE_SUFFIX >= '20240601' UNION ALL SELECT 1 FROM `d.other_*`"): (
        2,
        29,
        30,
    ),
    ("*", "_TABLE_SUFFIX >= '20240601' AND (a = 1 OR b = 2)"): (2, 29, 30),
    ("*", "(a = 1 AND ('20240601' <= _TABLE_SUFFIX)) AND _TABLE_SUFFIX > '2024'"): (
        2,
        29,
        30,
    ),
    ("*", "CASE WHEN a AND _TABLE_SUFFIX >= '20240601' AND b THEN c ELSE d END"): (
        5,
        None,
        None,
    ),
    ("*", "other._TABLE_SUFFIX >= '20240601'"): (5, None, None),
    ("*", "_TABLE_SUFFIX IN ('20240601', suffix)"): (5, None, None),
    ("20240301", "true"): (1, 121, 121),
    ("none", "true"): (0, None, None),
}
RECENT_SUFFIX_FILTER = "_TABLE_SUFFIX >= '20240620'"
# Query templates that scan every shard of the {} family despite containing a recent lower bound.
UNBOUNDED_QUERIES = [
    f"SELECT COUNTIF({RECENT_SUFFIX_FILTER}), COUNT(*) FROM {{}}",
    f"SELECT CASE WHEN {RECENT_SUFFIX_FILTER} THEN 1 END FROM {{}}",
    f"SELECT 1 FROM {{}} UNION ALL SELECT 1 FROM `d.other_*` WHERE {RECENT_SUFFIX_FILTER} AND {RECENT_SUFFIX_FILTER}",
    f"SELECT 1 FROM {{0}} WHERE {RECENT_SUFFIX_FILTER} UNION ALL SELECT 1 FROM {{0}}",
    f"SELECT 1 FROM {{}} WHERE id IN (SELECT id FROM `d.other_*` WHERE {RECENT_SUFFIX_FILTER})",
    f"SELECT 1 FROM {{}} a JOIN `d.other_*` b USING (id) WHERE b.{RECENT_SUFFIX_FILTER}",
    f"SELECT 1 FROM {{}} WHERE true # AND {RECENT_SUFFIX_FILTER}",
]
# filter -> (oldest day read, retention days), queried on 2024-06-30.
PARTITION_CASES = {
    "_PARTITIONTIME >= TIMESTAMP('2024-05-01 00:00:00')": (date(2024, 5, 1), 60),
    "DATE(_PARTITIONTIME) BETWEEN DATE '2024-06-20' AND '2024-06-21'": (
        date(2024, 6, 20),
        30,
    ),
    "_PARTITIONDATE > DATE_SUB(CURRENT_DATE(), INTERVAL 45 DAY)": (
        date(2024, 5, 16),
        45,
    ),
    "_PARTITIONDATE >= DATE '2024-06-20' - 400": (None, None),
    "created_at >= '2024-06-20'": (None, None),
}


@pytest.fixture(
    scope="module", params=[shards.RANGES_PER_SLICE, 2], ids=["whole", "sliced"]
)
def usage(request, spark, tmp_path_factory) -> dict:
    """Compute usage for all cases in a single run, each on its own table or shard family."""
    tables, catalog, jobs, table_ids = [], [], [], {}
    for i, (suffix, condition) in enumerate(SHARD_CASES):
        table_ids[suffix, condition], table_ref = f"f{i}x_*", f"f{i}x_{suffix}"
        tables += [table(f"f{i}x_{day}") for day in SHARDS]
        jobs.append(
            make_job(
                table_ref, query=f"SELECT 1 FROM `d.{table_ref}` t WHERE {condition}"
            )
        )
    for i, condition in enumerate(PARTITION_CASES):
        table_ids[condition] = table_id = f"t{i}"
        tables.append(table(table_id))
        catalog += columns(table_id, "_PARTITIONTIME", "created_at")
        jobs.append(
            make_job(table_id, query=f"SELECT 1 FROM d.{table_id} WHERE {condition}")
        )
    for i, case in enumerate(
        [*UNBOUNDED_QUERIES, "extract", "view", "filtered view", "hot"]
    ):
        table_ids[case] = f"g{i}x_*"
        tables += [table(f"g{i}x_{day}") for day in SHARDS]
    jobs += [
        make_job(table_ids[q], "other_*", query=q.format(f"`d.{table_ids[q]}`"))
        for q in UNBOUNDED_QUERIES
    ]
    jobs += [
        make_job(table_ids["extract"].replace("*", SHARDS[0]), query=None),
        make_job("outer", "recent"),
    ]
    for day in range(20240301, 20240321):
        query = f"SELECT 1 FROM `d.{table_ids['hot']}` WHERE _TABLE_SUFFIX = '{day}'"
        jobs.append(make_job(table_ids["hot"], query=query))
    views = [
        view("outer", "SELECT * FROM `d.inner`"),
        view("inner", f"SELECT * FROM `d.{table_ids['view']}`"),
        view(
            "recent",
            f"SELECT * FROM `d.{table_ids['filtered view']}` WHERE {RECENT_SUFFIX_FILTER}",
        ),
    ]
    inputs = {
        "warehouse_tables": tables,
        "warehouse_columns": catalog * 2,
        "job_log": jobs * 2,
    }
    warehouse_dir = write_warehouse(
        tmp_path_factory.mktemp("ranges"), view_definitions=views, **inputs
    )
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(shards, "RANGES_PER_SLICE", request.param)
        usage_df = shard_range_usage(spark, warehouse_dir, AS_OF)
    rows_by_table = {row.table_id: row for row in usage_df.collect()}
    return {case: rows_by_table[table_id] for case, table_id in table_ids.items()}


@pytest.mark.parametrize("case", SHARD_CASES, ids=" ".join)
def test_infers_shard_range_from_filter(usage, case):
    row = usage[case]
    assert (row.shards_read, row.look_back_days, row.retention_days) == SHARD_CASES[
        case
    ]
    assert (row.layout, row.shard_count, row.read_count) == (
        "shards",
        5,
        case[0] != "none",
    )
    expected_expired = {None: 0, 30: 3, 112: 2, 121: 1}[row.retention_days]
    assert row.expired_shards == expected_expired
    assert row.expired_monthly_cost == pytest.approx(expected_expired * 0.02)


@pytest.mark.parametrize("condition", PARTITION_CASES)
def test_infers_partition_range_from_filter(usage, condition):
    row = usage[condition]
    assert (row.oldest_day_read, row.retention_days) == PARTITION_CASES[condition]
    assert (row.layout, row.read_count) == ("partitions", 1)


@pytest.mark.parametrize("case", [*UNBOUNDED_QUERIES, "view"])
def test_unbounded_read_prevents_shard_expiration(usage, case):
    row = usage[case]
    assert (row.shards_read, row.retention_days, row.expired_shards) == (5, None, 0)


def test_usage_accounts_for_exports_and_view_filters(usage):
    assert (usage["extract"].oldest_day_read, usage["extract"].expired_shards) == (
        date(2024, 1, 1),
        0,
    )
    assert (
        usage["filtered view"].shards_read,
        usage["filtered view"].retention_days,
    ) == (1, 30)


def test_counts_each_range_once_for_hot_shard_family(usage):
    row = usage["hot"]
    assert (row.read_count, row.shard_count, row.shards_read) == (20, 5, 2)
    assert (row.retention_days, row.expired_shards) == (121, 1)
