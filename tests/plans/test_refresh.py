"""Tests for the end-to-end pipeline refresh and the scheduled job that runs it."""

import logging
import shutil
from datetime import timedelta

import pytest

from settlewatch import schemas
from settlewatch.monitoring.progress import batch_totals, flow_totals, unfinished_runs
from settlewatch.plans.monitor import Monitor
from settlewatch.plans.refresh import rebuild, refresh, table_totals
from settlewatch.plans.scheduled import run_scheduled
from settlewatch.run import Run
from settlewatch.sources.warehouse import Warehouse
from tests.helpers import NOON, column, make_df, line, collect_as_map, payload

RUN = Run.at("today", NOON)
# All test data is synthetic, including the corrupted rows.
PAYLOADS = [
    payload("T1"),
    payload("T1"),
    payload("T2"),
    payload("T3", amount=-1),
    "not json",
]
SETTLEMENT_LINES = [line("T1"), line("T3"), line("T4", amount="n/a")]
EXPECTED_ROW_COUNTS = {
    "transactions_bronze": 5,
    "settlements_bronze": 3,
    "transactions_parsed": 5,
    "transactions_quarantine": 2,
    "transactions_silver": 2,
    "settlements_silver": 2,
    "settlements_quarantine": 1,
    "reconciled": 3,
}


@pytest.mark.parametrize("written", [False, True])
def test_rows_are_written_and_logged_exactly_once_despite_failures_in_every_layer(
    warehouse, sources, stopped_at, written
):
    sources.deliver(PAYLOADS, SETTLEMENT_LINES)
    for table_name in (
        "transactions_bronze",
        "transactions_parsed",
        "transactions_quarantine",
        "reconciled",
    ):
        with stopped_at(table_name, written):
            refresh(warehouse, RUN, *sources.endpoints)
    schedule_df = RUN.to_frame(warehouse.spark)
    assert column(
        unfinished_runs(warehouse.run_log.read(), schedule_df), "missing_flows"
    ) == ["reconciled"]
    refresh(warehouse, RUN, *sources.endpoints)
    assert unfinished_runs(warehouse.run_log.read(), schedule_df).isEmpty()

    assert (
        collect_as_map(table_totals(warehouse), "table_name", "row_count")
        == EXPECTED_ROW_COUNTS
    )
    assert (
        collect_as_map(
            flow_totals(warehouse.run_log.read()), "flow_name", "output_rows"
        )
        == EXPECTED_ROW_COUNTS
    )
    assert collect_as_map(warehouse.reconciled.read(), "txn_id", "reconciliation") == {
        "T1": "RECONCILED",
        "T2": "DISCREPANCY UNSETTLED SUCCESS",
        "T3": "ORPHAN RECORD",
    }


def test_resumed_load_processes_only_remaining_batches_without_data_loss(
    spark, tmp_path, sources, stopped_at
):
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"), batch_bytes=1)
    late_payload = payload("T2", initiated_timestamp="2020-01-01")
    for payloads, lines in (
        (PAYLOADS[:1], SETTLEMENT_LINES[:2]),
        (PAYLOADS[1:2], SETTLEMENT_LINES[2:]),
        ([late_payload], []),
        (PAYLOADS[3:], []),
    ):
        sources.deliver(payloads, lines)
    with stopped_at("transactions_bronze", written=True, after=1):
        refresh(warehouse, Run.at("stopped", NOON), *sources.endpoints)
    refresh(warehouse, RUN, *sources.endpoints)

    assert (
        collect_as_map(table_totals(warehouse), "table_name", "row_count")
        == EXPECTED_ROW_COUNTS
    )
    totals_df = batch_totals(warehouse.batch_progress.read())
    assert sorted(
        totals_df.select(
            "run_id", "query_name", "batch_count", "input_rows", "output_rows"
        ).collect()
    ) == [
        ("stopped", "settlements_bronze", 2, 3, 3),
        ("stopped", "settlements_quarantine", 2, 3, 1),
        ("stopped", "settlements_silver", 1, 3, 2),
        ("stopped", "transactions_bronze", 2, 2, 2),
        ("today", "transactions_bronze", 2, 3, 3),
        ("today", "transactions_parsed", 4, 5, 5),
        ("today", "transactions_quarantine", 4, 5, 2),
        ("today", "transactions_silver", 1, 5, 2),
    ]


def test_rebuild_is_atomic_and_next_run_resumes_from_it(warehouse, sources, stopped_at):
    def reopen_warehouse() -> Warehouse:
        return Warehouse(warehouse.spark, warehouse.root.path)

    for payloads in (
        [payload("T1")],
        [payload("late", initiated_timestamp="2020-01-01")],
    ):
        sources.deliver(payloads)
        refresh(warehouse, RUN, *sources.endpoints)
    sources.deliver([payload("T1"), payload("next")])
    with stopped_at("reconciled", written=True):
        rebuild(warehouse, Run.at("rebuild", NOON))
    assert column(reopen_warehouse().reconciled.read(), "txn_id") == ["T1"]
    rebuild(warehouse, Run.at("rebuild", NOON))
    assert sorted(column(reopen_warehouse().reconciled.read(), "txn_id")) == [
        "T1",
        "late",
    ]

    assert (
        warehouse.transactions_silver.location.path in reopen_warehouse().superseded()
    )
    for superseded_dir in reopen_warehouse().superseded():
        shutil.rmtree(superseded_dir)
    refresh(reopen_warehouse(), Run.at("next", NOON), *sources.endpoints)
    assert sorted(column(reopen_warehouse().reconciled.read(), "txn_id")) == [
        "T1",
        "late",
        "next",
    ]
    assert (
        reopen_warehouse().transactions_bronze.read().count()
        == reopen_warehouse().transactions_parsed.read().count()
        == 4
    )


def test_stale_payment_is_counted_once_in_the_run_where_it_becomes_stale(
    warehouse, sources
):
    sources.deliver([payload("ages", status="PENDING"), payload("T1")], [line("T1")])
    monitor = Monitor(warehouse)
    for day_offset in (0, 2, 2, 3):
        run = Run.at(f"day {day_offset}", NOON + timedelta(days=day_offset))
        refresh(warehouse, run, *sources.endpoints)
        monitor.measure(run)
    for superseded_dir in warehouse.reconciled.superseded():
        shutil.rmtree(superseded_dir)
    monitor.backfill()
    metrics_df = monitor.metrics.read().select(
        "run_id", "gold_discrep_stale_pending_count", "discrepancy_rate"
    )
    assert sorted(metrics_df.collect()) == [
        ("day 0", 0, 0),
        ("day 2", 1, 0.5),
        ("day 3", 0, 0.5),
    ]


def test_scheduled_job_records_run_metrics_and_is_safe_to_rerun(
    spark, warehouse, sources, stopped_at, caplog
):
    baseline_metrics = [
        {
            "run_id": f"past-{count}",
            "run_date": NOON - timedelta(days=count),
            "txn_bronze_count": count,
        }
        for count in (90, 100, 110)
    ]
    warehouse.run_metrics.write_once(
        make_df(spark, baseline_metrics, schemas.RUN_METRICS)
    )
    sources.deliver(PAYLOADS, SETTLEMENT_LINES)

    def run_job():
        findings_df = run_scheduled(
            warehouse, RUN, *sources.endpoints, min_baseline_runs=3
        )
        return sorted(
            findings_df.select(
                "run_id", "metric", "rule", "zscore", "origin_layer"
            ).collect()
        )

    with stopped_at("reconciled", written=False):
        run_job()
    assert warehouse.run_metrics.read().count() == 3

    with caplog.at_level(logging.WARNING, "settlewatch"):
        assert (
            run_job()
            == run_job()
            == [
                ("today", "settlement_bronze_count", "low_volume", None, "bronze"),
                ("today", "txn_bronze_count", "zscore", -9.5, "bronze"),
            ]
        )
    assert "txn_bronze_count is 5 against a mean of 100" in caplog.text
    assert (
        collect_as_map(warehouse.run_metrics.read(), "run_id", "txn_rejection_rate")[
            "today"
        ]
        == 0.4
    )
    assert Monitor(warehouse).scored.read().count() == 4
    assert (
        collect_as_map(table_totals(warehouse), "table_name", "row_count")
        == EXPECTED_ROW_COUNTS
    )


@pytest.mark.parametrize(
    ("run_id", "moment"), [("", NOON), ("run", NOON.replace(tzinfo=None))]
)
def test_run_requires_id_and_timezone_aware_timestamp(run_id, moment):
    with pytest.raises(ValueError, match="must"):
        Run.at(run_id, moment)
