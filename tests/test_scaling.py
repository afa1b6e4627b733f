"""Check that results stay complete and query plans scale with skewed keys and large groups."""

import re
from itertools import combinations

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelflife import Warehouse
from shelflife.operators import co_access, copies, unused_columns, used_columns
from shelflife.operators.last_calls import total_logs
from shelflife.operators.layout import repartition_small_scan, with_presence
from shelflife.operators.pairs import (
    ITEMS_PER_BLOCK,
    ROWS_PER_TILE,
    pairs_in_array,
    tiled_join,
)
from shelflife.operators.ranking import with_running_total
from shelflife.streaming.reports import DailyAccessStream
from tests.builders import AS_OF, columns, make_job, write_rows
from tests.comparing import values


def get_query_plan(df: DataFrame, capsys) -> str:
    df.explain()
    return capsys.readouterr().out


@pytest.fixture
def as_if_large(spark):
    """Configure Spark to plan kilobyte-sized inputs as it would gigabyte-sized ones by default."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name in settings:
        spark.conf.unset(name)


def test_last_calls_use_partial_aggregation_and_single_shuffle(
    spark, odd_folder, capsys
):
    plan = get_query_plan(total_logs(Warehouse(spark, odd_folder).jobs()), capsys)
    assert plan.count("Exchange") == 1 and "partial_min_by" in plan
    assert (
        "PushedFilters: [IsNotNull(query)" in plan and "destination_table" not in plan
    )


@pytest.mark.parametrize(
    "operator",
    [
        used_columns.column_mentions,
        used_columns.column_use_history,
        used_columns.column_last_use,
    ],
)
def test_query_text_is_scanned_once_and_never_shuffled(
    spark, odd_folder, capsys, operator
):
    plan = get_query_plan(operator(Warehouse(spark, odd_folder).jobs()), capsys)
    assert plan.count("regexp_extract_all") == 1
    assert "query#" not in plan[: plan.rindex("Exchange")]
    assert not re.search("Python|Cartesian|NestedLoop", plan)


def test_input_with_enough_partitions_is_not_repartitioned(spark):
    df = spark.range(0, 100, 1, spark.sparkContext.defaultParallelism)
    assert repartition_small_scan(df, "id") is df


def test_join_with_aggregate_splits_skewed_key(spark, as_if_large, capsys):
    df = spark.range(0, 60_000, 1, 8).selectExpr("id", "if(id % 2 = 0, 0, id) AS key")
    flagged_df = with_presence(df, df.filter("key < 10"), ["key"], "small")
    assert sum(row["small"] for row in flagged_df.collect()) == 30_005
    assert "skew=true" in get_query_plan(flagged_df, capsys)


def test_unused_column_cost_splits_skewed_shard_family(spark, as_if_large, capsys):
    key_exprs = ["'p' AS project_id", "'d' AS dataset_id", "'c' AS column_name"]
    shard_expr = "'f_' || (20000000 + id) AS table_id"
    shards_df = spark.range(0, 30_000, 1, 8).selectExpr(
        *key_exprs, shard_expr, "1L AS size_bytes"
    )
    used_df = spark.range(9).selectExpr(
        *key_exprs, "'g' || id AS table_id", "current_date last_run_date"
    )
    cost_df = unused_columns.estimate_unused_column_cost(
        shards_df, used_df, shards_df, AS_OF
    )
    assert len(cost_df.collect()) == 30_000 and "skew=true" in get_query_plan(
        cost_df, capsys
    )


def test_stream_deduplicates_jobs_before_shuffle(spark, tmp_path):
    write_rows(
        tmp_path / "log" / "0.parquet",
        "job_log",
        [make_job("t")] * 3000 + [make_job("t", "u")],
    )
    stream = DailyAccessStream(spark, f"{tmp_path}/output")
    query = stream.start(f"{tmp_path}/log")
    query.awaitTermination()
    (dedupe,) = [
        s for s in query.recentProgress[0].stateOperators if s.operatorName == "dedupe"
    ]
    assert dedupe.customMetrics["numDroppedDuplicateRows"] == 0
    assert values(stream.result(), "table_id", "access_count") == [("t", 2), ("u", 1)]


def test_running_total_avoids_single_partition_shuffle(spark, as_if_large, capsys):
    ranked_df = with_running_total(spark.range(1, 1001), "id", F.desc("id"))
    assert "SinglePartition" not in get_query_plan(ranked_df, capsys)
    assert values(ranked_df) == [
        (n, 1001 - n, sum(range(n, 1001)), 500_500) for n in range(1, 1001)
    ]


def test_pairs_in_array_emits_each_pair_once_across_blocks(spark):
    sizes = [0, 1, 2, ITEMS_PER_BLOCK, ITEMS_PER_BLOCK + 1, 3 * ITEMS_PER_BLOCK + 2]
    df = spark.createDataFrame(
        [(n, list(range(n))) for n in sizes], "n int, items array<int>"
    )
    expected = [(n, *pair) for n in sizes for pair in combinations(range(n), 2)]
    assert values(pairs_in_array(df, "items")) == expected


def test_tiled_join_spreads_key_skewed_on_both_sides_across_partitions(
    spark, as_if_large
):
    left_df = spark.range(6 * ROWS_PER_TILE).selectExpr("'hot' AS key", "id AS a")
    right_df = spark.range(100).selectExpr("'hot' AS key", "id AS b")
    by_partition = tiled_join(left_df, right_df, "key", F.expr("a != b")).groupBy(
        F.spark_partition_id()
    )
    counts = [count for _, count in by_partition.count().collect()]
    assert sum(counts) == 6 * ROWS_PER_TILE * 100 - 100 and len(counts) > 2


def test_co_access_counts_wide_job_without_generating_all_pairs(warehouse_of):
    wide_job = make_job(*(f"t{i}" for i in range(20_000)))
    jobs_df = warehouse_of(
        job_log=[wide_job, make_job("t1", "t2"), make_job("t2", "t3", "u")]
    ).jobs()
    assert values(co_access.find_co_accessed_tables(jobs_df)) == [
        ("p.d.t1", "p.d.t2", 2, 2, 3, pytest.approx(2 / 3)),
        ("p.d.t2", "p.d.t3", 2, 3, 2, pytest.approx(2 / 3)),
    ]


def test_reports_all_pairs_in_large_group_of_identical_schemas(warehouse_of):
    group_size = ROWS_PER_TILE + 200
    catalog = [row for i in range(group_size) for row in columns(f"copy{i}", *"abcd")]
    catalog += columns("wider", *"ABCDE") + columns("different", *"abcx")
    pairs_df = copies.find_similar_schemas(
        warehouse_of(warehouse_columns=catalog).columns()
    )
    counts = dict(pairs_df.groupBy("similarity").count().collect())
    assert counts == {1.0: group_size * (group_size - 1) // 2, 0.8: group_size}
