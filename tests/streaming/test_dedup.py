"""Tests for deduplication across runs: watermarking, state expiry and failure recovery."""

import random

import pytest

from settlewatch.feeds import TRANSACTIONS
from settlewatch.plans.flows import Flows
from settlewatch.run import Run
from settlewatch.streaming.first_rows import FirstRows
from settlewatch.streaming.sinks import append_stream
from tests.helpers import (
    NOON,
    at,
    column,
    collect_as_map,
    parsed,
    payload,
    collect_rows,
)


def make_payload_at(txn_id: str, event_time: str, **overrides) -> str:
    return payload(txn_id, initiated_timestamp=f"2024-01-30T{event_time}Z", **overrides)


@pytest.fixture
def run_with(warehouse, sources):
    """Return a function that delivers payloads, runs the flow and lists the IDs that run wrote to silver."""

    def run_flow(run_id: str, *payloads: str) -> list[str]:
        sources.deliver(payloads)
        Flows(warehouse, Run.at(run_id, NOON)).clean(
            TRANSACTIONS, sources.parsed_stream()
        )
        return sorted(column(warehouse.transactions_silver.read(run_id), "txn_id"))

    return run_flow


def test_rows_at_watermark_are_dropped_and_counted_as_late(run_with, warehouse):
    invalid_payload = make_payload_at("ignored", "23:00:00", amount=0)
    assert run_with(
        "1",
        make_payload_at("a", "10:00:00.0009"),
        make_payload_at("old", "01:00:00"),
        invalid_payload,
    ) == ["a", "old"]
    assert run_with(
        "2",
        make_payload_at("a", "10:05:00"),
        make_payload_at("at", "09:40:00"),
        make_payload_at("past", "09:40:00.0001"),
    ) == ["past"]
    assert run_with("3") == []
    assert collect_rows(
        warehouse.transactions_admissions.read("2").select(
            "watermark", "read_rows", "late_rows"
        )
    ) == [{"watermark": at("2024-01-30 09:40"), "read_rows": 3, "late_rows": 1}]


def test_dedup_state_expires_at_watermark_minus_delay(run_with):
    run_with(
        "1",
        make_payload_at("expired", "10:00:00"),
        make_payload_at("held", "10:00:00.001"),
        make_payload_at("newest", "10:40:00"),
    )
    assert run_with(
        "2", make_payload_at("expired", "10:41:00"), make_payload_at("held", "10:41:00")
    ) == ["expired"]


def test_dedup_across_runs_matches_reference_implementation(run_with, warehouse):
    rng, delay = random.Random(0), TRANSACTIONS.delay
    dedup_state, event_times, expected = {}, [], {}
    for run_index in range(6):
        watermark = max(event_times) - delay if event_times else at("2000-01-01")
        dedup_state = {
            txn_id: ts for txn_id, ts in dedup_state.items() if ts + delay > watermark
        }
        batch = [
            (
                f"T{rng.randrange(25)}",
                NOON + delay * (run_index + rng.randint(-6, 2) / 2),
            )
            for _ in range(40)
        ]
        for txn_id, ts in batch:
            if ts > watermark and txn_id not in dedup_state:
                dedup_state[txn_id] = ts
                expected[len(event_times)] = str(run_index)
            event_times.append(ts)
        run_with(
            str(run_index),
            *[
                payload(txn_id, initiated_timestamp=ts.isoformat())
                for txn_id, ts in batch
            ],
        )
    assert (
        collect_as_map(
            warehouse.transactions_silver.read_stamped(), "msg_offset", "load_run_id"
        )
        == expected
    )


def test_exact_duplicate_handling_matches_drop_duplicates_within_watermark(
    run_with, warehouse, sources
):
    rng = random.Random(1)
    reference_stream = (
        sources.parsed_stream()
        .withWatermark("initiated_timestamp", "20 minutes")
        .dropDuplicatesWithinWatermark(["txn_id"])
        .select("txn_id")
    )
    reference_table = warehouse.append_table("by_spark", reference_stream.schema)
    for run_index in range(4):
        event_times = {
            f"T{n}": NOON + TRANSACTIONS.delay * (run_index + rng.randint(-4, 2) / 2)
            for n in range(30)
        }
        payloads = [
            payload(txn_id, initiated_timestamp=ts.isoformat())
            for txn_id, ts in event_times.items()
        ]
        deduplicated_ids = run_with(str(run_index), *payloads * 2)
        append_stream(reference_stream, reference_table, str(run_index))
        assert deduplicated_ids == sorted(
            column(reference_table.read(str(run_index)), "txn_id")
        )


@pytest.mark.parametrize("table", ["transactions_silver", "transactions_admissions"])
@pytest.mark.parametrize("written", [False, True])
def test_retry_after_failure_writes_rows_exactly_once(
    run_with, warehouse, stopped_at, table, written
):
    run_with("1", make_payload_at("a", "10:00:00"))
    with stopped_at(table, written):
        run_with(
            "2",
            make_payload_at("a", "10:01:00"),
            make_payload_at("b", "10:01:00"),
            make_payload_at("c", "11:30:00"),
        )
    assert run_with("2") == ["b", "c"]
    assert collect_as_map(
        warehouse.transactions_admissions.read(), "batch_id", "read_rows"
    ) == {0: 1, 1: 3}


def test_dedup_without_watermark_keeps_late_rows_and_never_expires_state(
    warehouse, sources
):
    deduplicator = FirstRows(warehouse, TRANSACTIONS)
    for event_times in (
        {"a": "01:00:00", "b": "11:00:00"},
        {"a": "11:01:00", "c": "00:00:00"},
    ):
        sources.deliver(
            [
                make_payload_at(txn_id, event_time)
                for txn_id, event_time in event_times.items()
            ]
        )
        deduplicator.update(sources.parsed_stream(), Run.at("run", NOON))
    assert collect_as_map(deduplicator.table.read(), "txn_id", "txn_hour") == {
        "a": "01",
        "b": "11",
        "c": "00",
    }


def test_reading_stored_loads_resumes_from_stream_position(spark, warehouse):
    table = warehouse.transactions_parsed
    table.append(parsed(spark, make_payload_at("a", "10:00:00")), 0, "1")
    Flows(warehouse, Run.at("1", NOON)).clean(TRANSACTIONS, table.read_stream())
    table.append(
        parsed(
            spark, make_payload_at("a", "10:01:00"), make_payload_at("b", "10:01:00")
        ),
        "007",
        "50% é *{x}",
    )
    table.append(parsed(spark, make_payload_at("c", "10:02:00")), "a/b=c", "2")
    Flows(warehouse, Run.at("2", NOON)).clean(TRANSACTIONS)
    assert collect_as_map(
        warehouse.transactions_silver.read_stamped(), "txn_id", "load_id"
    ) == {"a": "0", "b": "1", "c": "1"}
    assert collect_as_map(
        warehouse.transactions_admissions.read(), "batch_id", "read_rows"
    ) == {0: 1, 1: 3}
