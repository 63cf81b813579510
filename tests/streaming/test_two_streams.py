"""Tests for confirmations and deadline alerts when a payment and its settlement arrive in different runs."""

import pytest

from settlewatch.feeds import SETTLEMENTS, TRANSACTIONS
from settlewatch.run import Run
from settlewatch.streaming.alerts import DeadlineMonitor
from settlewatch.streaming.first_rows import FirstRows
from settlewatch.streaming.matching import confirm_payments
from tests.helpers import NOON, at, column, line, collect_as_map, payload


@pytest.fixture
def confirmed(warehouse, sources):
    """Return a function that ingests both feeds and maps each confirmed payment to its latency in seconds."""

    def run_confirmation() -> dict[str, float]:
        run = Run.at("run", NOON)
        FirstRows(warehouse, TRANSACTIONS).update(sources.parsed_stream(), run)
        FirstRows(warehouse, SETTLEMENTS).update(sources.typed_stream(), run)
        return collect_as_map(
            confirm_payments(warehouse, run), "txn_id", "latency_seconds"
        )

    return run_confirmation


def test_payment_is_confirmed_once_regardless_of_arrival_order(
    spark, confirmed, sources, stopped_at
):
    original_conf = dict(spark.conf.getAll)
    sources.deliver(
        [payload("paid first"), payload("a day"), payload("too slow")],
        [line("settled first")],
    )
    assert confirmed() == {}
    sources.deliver(
        [payload("settled first"), payload("too early")],
        [
            line("paid first"),
            line("settled first"),
            line("a day", time="2024-01-31T10:00:00Z"),
            line("too slow", time="2024-01-31T10:00:00.000001Z"),
            line("too early", time="2024-01-30T09:59:59Z"),
        ],
    )
    with stopped_at("confirmed_payments", written=True):
        confirmed()
    sources.deliver([payload("last")], [line("last")])
    assert confirmed() == {
        "paid first": 3600,
        "settled first": 3600,
        "a day": 86400,
        "last": 3600,
    }
    assert dict(spark.conf.getAll) == original_conf


def test_first_run_confirms_payments_at_or_before_unix_epoch(confirmed, sources):
    initiated_dates = {
        "epoch": "1970-01-01",
        "earlier": "1960-01-01",
        "too slow": "1950-01-01",
    }
    settled_dates = initiated_dates | {"too slow": "1951-01-01"}
    sources.deliver(
        [
            payload(txn_id, initiated_timestamp=day)
            for txn_id, day in initiated_dates.items()
        ],
        [line(txn_id, time=day) for txn_id, day in settled_dates.items()],
    )
    assert confirmed() == {"earlier": 0, "epoch": 0}


def test_late_payment_arriving_during_outage_is_confirmed_once(
    confirmed, sources, stopped_at
):
    sources.deliver(
        [payload("recent")], [line("recent"), line("old", time="2024-01-01T01:00:00Z")]
    )
    with stopped_at("confirmed_payments", written=False):
        confirmed()
    sources.deliver([payload("old", initiated_timestamp="2024-01-01")])
    assert confirmed() == {"recent": 3600, "old": 3600}


@pytest.fixture
def alerts_at(warehouse, sources):
    """Return a function that runs the deadline monitor at a given time and lists the IDs that run alerted on."""

    def run_monitor(run_time: str) -> list[str]:
        monitor = DeadlineMonitor(warehouse)
        FirstRows(warehouse, TRANSACTIONS).update(
            sources.parsed_stream(), Run.at(run_time, at(run_time))
        )
        monitor.update(sources.typed_stream(), Run.at(run_time, at(run_time)))
        return sorted(column(monitor.alerts.read(run_time), "txn_id"))

    return run_monitor


def test_deadline_alerts_fire_once_even_without_new_input(
    alerts_at, warehouse, sources
):
    assert alerts_at("2024-01-30 11:00") == []
    sources.deliver(lines=[line("confirmed early"), line("held", status="PENDING")])
    assert alerts_at("2024-01-30 12:00") == []
    payments = [
        payload(txn_id)
        for txn_id in ("confirmed early", "just in time", "held", "silent")
    ]
    sources.deliver(
        [*payments, payload("failed", status="FAILED")],
        [line("just in time")],
        at("2024-02-01 00:00"),
    )
    assert alerts_at("2024-02-01 00:00") == []
    assert alerts_at("2024-02-01 00:01") == ["held", "silent"]
    assert alerts_at("2024-02-01 00:02") == []

    sources.deliver([payload("sent late")], [line("silent")], at("2024-02-02 00:00"))
    assert alerts_at("2024-02-02 00:00") == ["sent late"]
    monitor = DeadlineMonitor(warehouse)
    assert monitor.alerts.read().count() == 3
    assert column(monitor.watchlist.read(), "txn_id") == ["sent late"]


def test_duplicate_and_orphan_confirmations_are_stored_once_and_not_watchlisted(
    alerts_at, warehouse, sources
):
    for run_index in range(2):
        sources.deliver(
            [payload("paid"), payload(f"open {run_index}")],
            [line("paid"), line("orphan")],
        )
        assert alerts_at(f"2024-01-30 1{run_index}:00") == []
    monitor = DeadlineMonitor(warehouse)
    assert sorted(column(monitor.watchlist.read(), "txn_id")) == ["open 0", "open 1"]
    assert sorted(column(monitor.confirmations.read(), "txn_id")) == ["orphan", "paid"]
    sources.deliver(lines=[line("open 0")])
    assert alerts_at("2024-02-02 00:00") == ["open 1"]


@pytest.mark.parametrize("table", ["deadline_watchlist", "deadline_alerts"])
def test_deadline_monitor_alerts_exactly_once_after_restart(
    alerts_at, sources, stopped_at, table
):
    sources.deliver([payload("silent")])
    with stopped_at(table, written=True):
        alerts_at("2024-02-02 00:00")
    assert alerts_at("2024-02-02 00:00") == ["silent"]
