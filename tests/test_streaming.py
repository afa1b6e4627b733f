"""Tests for the streaming jobs with out-of-order, duplicate and late data, crashes and restarts."""

from datetime import timedelta
from itertools import count
from random import Random

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from shelflife import Warehouse
from shelflife.functions.names import JOB_KEY, TABLE_KEY
from shelflife.operators.accesses import (
    get_distinct_accesses,
    get_source_references,
    filter_started_since,
    get_distinct_writes,
)
from shelflife.operators.last_calls import total_logs
from shelflife.operators.used_columns import column_use_history
from shelflife.plans.common import find_unused_tables
from shelflife.plans.inputs import job_export_load
from shelflife.streaming import alerts, ingest, reports
from tests.builders import (
    AS_OF,
    date_days_ago,
    make_job,
    timestamp_days_ago,
    table,
    write_rows,
)
from tests.comparing import index_by_key, values
from tests.odd_rows import generate_edge_case_warehouse


@pytest.fixture
def odd(spark, odd_folder):
    return Warehouse(spark, odd_folder)


@pytest.fixture
def deliver(tmp_path):
    """Return a function that writes rows as one input file and runs a stream until caught up."""
    file_ids = count()

    def write_and_process(stream, rows: list[dict]):
        write_rows(
            tmp_path / "inbox" / f"{next(file_ids)}.parquet", stream.input_name, rows
        )
        return stream.catch_up(str(tmp_path / "inbox"))

    return write_and_process


@pytest.fixture
def rough_ride(spark, deliver, tmp_path):
    """Return a function that streams the edge-case rows in random order across three batches.

    The second batch crashes after saving its output but before the checkpoint is committed.
    """

    def run_with_crash_and_restart(stream_class, *args):
        class CrashingStream(stream_class):
            def save(self, changed):
                super().save(changed)
                raise OSError("stopped before the checkpoint")

        rows = generate_edge_case_warehouse(seed=1)[stream_class.input_name]
        Random(0).shuffle(rows)
        stream_args = (spark, str(tmp_path / "output"), *args)
        deliver(stream_class(*stream_args), rows[0::3])
        with pytest.raises(
            StreamingQueryException, match="stopped before the checkpoint"
        ):
            deliver(CrashingStream(*stream_args), rows[1::3])
        restarted_stream = stream_class(*stream_args)
        deliver(restarted_stream, rows[2::3] + rows[:30])
        return restarted_stream

    return run_with_crash_and_restart


def test_total_logs_stream_matches_batch(rough_ride, odd):
    assert values(rough_ride(reports.TotalLogsStream).result()) == values(
        total_logs(odd.jobs())
    )


def test_unused_tables_stream_matches_batch(rough_ride, odd):
    result_df = rough_ride(reports.UnusedTablesStream, odd.tables(), AS_OF).result()
    assert values(result_df) == values(
        find_unused_tables(odd, AS_OF).drop("size_bytes")
    )


def test_used_columns_stream_matches_batch(rough_ride, odd):
    result_df = rough_ride(reports.UsedColumnsStream).result()
    assert values(result_df) == values(
        column_use_history(odd.jobs()), *result_df.columns
    )


def test_daily_access_stream_matches_batch(rough_ride, odd):
    expected_df = (
        get_distinct_accesses(
            odd.jobs(), "error_reason", F.expr("logged_at - start_time AS delay")
        )
        .groupBy("access_date", *TABLE_KEY)
        .agg(
            F.count("*"),
            F.count("error_reason"),
            F.expr("count_if(delay > INTERVAL 1 DAY)"),
        )
    )
    assert values(rough_ride(reports.DailyAccessStream).result()) == values(expected_df)


def test_export_ingest_stream_matches_batch(spark, rough_ride, odd_folder):
    stream = rough_ride(ingest.ExportIngestStream)
    lines_df = job_export_load(spark, odd_folder)
    loaded_df = lines_df.filter("status = 'loaded'")
    assert values(stream.result()) == values(loaded_df, *stream.result().columns)
    invalid_df = lines_df.filter("status NOT IN ('loaded', 'repeat')")
    assert index_by_key(stream.quarantine.read(), "line_id", "status") == index_by_key(
        invalid_df, "line_id", "status"
    )


def test_flagged_table_alert_stream_matches_batch(rough_ride, odd):
    flagged_date = date_days_ago(30)
    flagged_df = find_unused_tables(odd.on(flagged_date), flagged_date).checkpoint()
    result_df = rough_ride(
        alerts.FlaggedTableAlertStream, flagged_df, flagged_date
    ).result()
    accesses_df = get_distinct_accesses(
        filter_started_since(odd.jobs(), flagged_date), "start_time", "user_email"
    )
    assert (
        values(result_df)
        == values(accesses_df.join(flagged_df, TABLE_KEY), *result_df.columns)
        != []
    )


def test_unread_write_stream_reports_writes_not_read_within_seven_days(rough_ride, odd):
    queries_df = odd.jobs().dropna(subset=["query", "start_time"])
    reads = values(get_source_references(queries_df, "start_time"))
    writes = values(
        get_distinct_writes(odd.jobs(), "start_time"),
        *JOB_KEY,
        "start_time",
        *TABLE_KEY,
    )
    expected = [
        (project, job_id)
        for project, job_id, write_time, *write_key in writes
        if write_time < timestamp_days_ago(7)
        and not any(
            read_key == write_key
            and write_time < read_time <= write_time + timedelta(7)
            for read_time, *read_key in reads
        )
    ]
    assert (
        values(rough_ride(alerts.UnreadWriteStream, AS_OF).result(), *JOB_KEY)
        == expected
    )


def test_idle_alerts_are_raised_cleared_and_retracted(spark, deliver, tmp_path):
    def process_accesses(*ages: int) -> dict:
        stream = alerts.IdleAlertStream(spark, str(tmp_path / "output"), AS_OF)
        result_df = deliver(stream, [make_job("t", age=age) for age in ages])
        return index_by_key(result_df, "last_access_date", "alert_date", "cleared_on")

    assert process_accesses(300) == {date_days_ago(300): (date_days_ago(209), None)}
    assert process_accesses(209, 119, 91) == {
        date_days_ago(300): (date_days_ago(209), date_days_ago(209)),
        date_days_ago(91): (AS_OF, None),
    }
    assert process_accesses(250, 90, 300) == {}


def test_unused_tables_stream_inserts_updates_and_deletes_report_rows(
    spark, warehouse_of, deliver, tmp_path
):
    tables_df = warehouse_of(
        warehouse_tables=[table("old"), table("young", age=40)]
    ).tables()
    stream = reports.UnusedTablesStream(
        spark, str(tmp_path / "output"), tables_df, AS_OF
    )
    (tmp_path / "inbox").mkdir()
    results = [
        stream.catch_up(str(tmp_path / "inbox")),
        deliver(stream, [make_job("old", age=100), make_job("young", age=40)]),
        deliver(stream, [make_job("old", age=1)]),
    ]
    assert [
        index_by_key(result_df, "table_id", "severity_groups") for result_df in results
    ] == [
        {"old": "6 months unused"},
        {"old": "3 months unused", "young": "never used"},
        {"young": "never used"},
    ]
