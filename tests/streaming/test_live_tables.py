"""Tests that live tables are unaffected by micro-batch boundaries and restarts."""

import random
import shutil

import pytest

from settlewatch.feeds import TRANSACTIONS
from settlewatch.operators.validation import get_valid_rows
from settlewatch.plans.monitor import Monitor
from settlewatch.queries.catalogue import sql_definition
from settlewatch.queries.period import Period
from settlewatch.run import Run
from settlewatch.sources.recording import TABLES
from settlewatch.streaming import totals
from settlewatch.streaming.alerts import alert_on_metric_updates
from settlewatch.streaming.first_rows import FirstRows
from settlewatch.streaming.latest_status import LatestStatus
from tests.awkward import EdgeCaseGenerator
from tests.helpers import (
    NOON,
    assert_same_rows,
    write_stream_file,
    payload,
    run_sql,
    write_recording,
)


def latest_status(warehouse, period):
    table = LatestStatus(warehouse, rewrite_every=2)
    table.update(get_valid_rows(period.parsed_stream(), TRANSACTIONS), "run")
    return table.read()


def hourly_volume(warehouse, period):
    FirstRows(warehouse, TRANSACTIONS).update(
        period.parsed_stream(), Run.at("run", NOON)
    )
    return totals.update_hourly_volume(warehouse)


def rejection_windows(warehouse, period):
    return totals.update_rejection_windows(warehouse, period.parsed_stream())


def run_status(warehouse, period):
    return totals.update_run_status(warehouse, period.read_stream("run_events"))


def metric_alerts(warehouse, period):
    baseline_stats = Monitor(warehouse).freeze(period.history())
    return alert_on_metric_updates(
        warehouse, period.read_stream("metric_updates"), baseline_stats, "run"
    )


@pytest.mark.parametrize(
    ("update", "source", "table", "query"),
    [
        (
            latest_status,
            "payment_messages",
            "latest_status_snapshot",
            "latest_status_upsert",
        ),
        (hourly_volume, "payment_messages", "hourly_volume", "stream_hourly_volume"),
        (
            rejection_windows,
            "payment_messages",
            "rejection_windows",
            "stream_rejection_windows",
        ),
        (run_status, "run_events", "run_status", "stream_run_monitor"),
        (metric_alerts, "metric_updates", "metric_alerts", "stream_anomaly_alerts"),
    ],
)
def test_matches_sql_across_batches_and_restart(
    spark, warehouse, tmp_path, stopped_at, update, source, table, query
):
    tables = EdgeCaseGenerator(seed=2, payments=150).tables()
    records = tables.pop(source)
    random.Random(0).shuffle(records)
    if update is hourly_volume:
        # Only this table depends on the arrival order of duplicate payments.
        records.sort(
            key=lambda record: [record[name] for name in TRANSACTIONS.arrival_order]
        )
    recording_dir = write_recording(tmp_path / "recording", **tables)
    period = Period(spark, recording_dir)
    batch_size = len(records) // 4 + 1

    for batch_index in range(4):
        batch = records[batch_index * batch_size : (batch_index + 1) * batch_size]
        write_stream_file(
            tmp_path / "recording" / f"{source}.parquet", batch, TABLES[source]
        )
        if batch_index == 2:
            with stopped_at(table, written=True):
                update(warehouse, period)
        result_df = update(warehouse, period)
    assert_same_rows(result_df.toArrow(), run_sql(sql_definition(query), recording_dir))


def test_changes_can_be_deleted_after_merge_into_latest_status(warehouse, sources):
    table = LatestStatus(warehouse, rewrite_every=2)
    for status in ("PENDING", "FAILED", "PENDING", "SUCCESS"):
        sources.deliver([payload(status=status)])
        table.update(sources.parsed_stream(), "run")
    (superseded_path,) = table.superseded()
    shutil.rmtree(superseded_path)
    assert table.superseded() == []
    assert table.read().select("first_status", "status", "message_count").collect() == [
        ("PENDING", "SUCCESS", 4)
    ]
