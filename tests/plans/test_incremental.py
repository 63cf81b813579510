"""Tests for incrementally merging each delivery into the gold table."""

import shutil
from datetime import timedelta

from settlewatch import schemas
from settlewatch.feeds import SETTLEMENTS, TRANSACTIONS
from settlewatch.operators.reconcile import reconcile
from settlewatch.plans.flows import Flows
from settlewatch.plans.incremental import IncrementalGold
from settlewatch.queries.period import Period
from settlewatch.run import Run
from settlewatch.sources.recording import split_into_deliveries
from settlewatch.sources.warehouse import Warehouse
from tests.helpers import (
    NOON,
    assert_same_rows,
    at,
    column,
    line,
    parsed,
    payload,
    sum_stage_metric,
    typed,
)


def test_incremental_gold_ages_open_rows_without_rewriting_final_rows(spark, warehouse):
    gold = IncrementalGold(warehouse)
    payments_df = parsed(
        spark, payload("done"), payload("waits"), payload("ages", status="PENDING")
    )
    gold.apply(
        1,
        payments_df,
        typed(spark, line("done"), line("orphan"), line("adopted")),
        Run.at("1", NOON),
    )
    for _ in range(2):
        gold.apply(
            2,
            parsed(spark, payload("adopted")),
            typed(spark, line("waits")),
            Run.at("2", at("2024-02-02")),
        )

    assert sorted(
        gold.read()
        .select("txn_id", "reconciliation", "first_run", "changed_run")
        .collect()
    ) == [
        ("adopted", "RECONCILED", 1, 2),
        ("ages", "DISCREPANCY STALE PENDING", 1, 2),
        ("done", "RECONCILED", 1, 1),
        ("orphan", "ORPHAN RECORD", 1, 1),
        ("waits", "RECONCILED", 1, 2),
    ]
    assert "done" not in column(gold.table.read_load(2), "txn_id")

    before_cleanup, (superseded_dir,) = gold.read().toArrow(), gold.superseded()
    shutil.rmtree(superseded_dir)
    assert_same_rows(gold.read().toArrow(), before_cleanup)
    assert gold.superseded() == []


def test_catch_up_matches_full_rebuild_after_every_run(
    spark, warehouse, recordings, stopped_at
):
    period = Period(spark, recordings["awkward"])
    gold = IncrementalGold(warehouse)
    delivery_times = [at("2024-01-20 12:00"), at("2024-01-30 12:00")]
    payment_deliveries = split_into_deliveries(
        period.payments(), TRANSACTIONS.arrival_time, delivery_times[:1]
    )
    settlement_deliveries = split_into_deliveries(
        period.settlements(), SETTLEMENTS.arrival_time, delivery_times[:1]
    )

    for run_number, run_time in enumerate([*delivery_times, at("2024-02-05")]):
        run = Run.at(str(run_number), run_time)
        if run_time in delivery_times:
            warehouse.transactions_silver.append(
                next(payment_deliveries), run_number, run.run_id
            )
            warehouse.settlements_silver.append(
                next(settlement_deliveries), run_number, run.run_id
            )
        with stopped_at("incremental_gold_deliveries", written=bool(run_number)):
            gold.catch_up(run)
        gold.catch_up(run)
        rebuilt_df = reconcile(
            warehouse.transactions_silver.read(),
            warehouse.settlements_silver.read(),
            run_time,
        )
        assert_same_rows(
            gold.read().select(schemas.RECONCILED.names).toArrow(), rebuilt_df.toArrow()
        )


def test_duplicate_ids_after_state_eviction_are_joined_as_in_full_rebuild(
    warehouse, sources
):
    ids_by_delivery = [
        (["open", "closed", "held"], ["closed", "orphan", "held"]),
        (["open", "closed", "twice at once"], ["orphan"]),
        (["twice at once", "held"], ["closed", "open"]),
        (["orphan", "closed"], ["twice at once", "held"]),
    ]
    gold = IncrementalGold(warehouse)
    for run_number, (payment_ids, settlement_ids) in enumerate(ids_by_delivery):
        now = NOON + timedelta(days=10 * run_number)
        # A future-dated row advances the watermark, immediately evicting the other IDs from silver's dedup state.
        future_id = f"ahead {run_number}"
        event_times = dict.fromkeys(
            [*payment_ids, *settlement_ids], now.isoformat()
        ) | {future_id: (now + timedelta(days=5)).isoformat()}
        overrides = {"held": {"status": "PENDING"}}
        sources.deliver(
            [
                payload(
                    txn_id,
                    initiated_timestamp=event_times[txn_id],
                    **overrides.get(txn_id, {}),
                )
                for txn_id in [*payment_ids, future_id]
            ],
            [
                line(txn_id, time=event_times[txn_id], **overrides.get(txn_id, {}))
                for txn_id in [*settlement_ids, future_id]
            ],
        )
        flows = Flows(warehouse, Run.at(str(run_number), now))
        flows.clean(TRANSACTIONS, sources.parsed_stream())
        flows.clean(SETTLEMENTS, sources.typed_stream())
        if run_number != 1:
            gold.catch_up(flows.run)
            assert_same_rows(
                gold.read().select(schemas.RECONCILED.names).toArrow(),
                flows.reconciled().toArrow(),
            )
    assert gold.read().filter("txn_id = 'closed'").count() == 6


def test_delivery_requires_one_row_shuffle_and_one_id_shuffle(spark, tmp_path):
    session, num_rows = spark.newSession(), 500
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    gold = IncrementalGold(Warehouse(session, str(tmp_path / "warehouse")))

    def apply_delivery(delivery_number: int) -> None:
        txn_ids = [f"T{delivery_number}-{index}" for index in range(num_rows)]
        payments_df = parsed(session, *map(payload, txn_ids))
        settlements_df = typed(session, *map(line, txn_ids[1:]))
        gold.apply(
            delivery_number,
            payments_df,
            settlements_df,
            Run.at(str(delivery_number), NOON),
        )

    apply_delivery(1)
    num_buckets = int(session.conf.get("spark.sql.shuffle.partitions"))
    session.conf.set("spark.sql.shuffle.partitions", "21")
    assert (
        2 * num_rows
        <= sum_stage_metric(session, "shuffleWriteRecords", lambda: apply_delivery(2))
        < 4.1 * num_rows
    )
    # Expect one file of final rows per bucket, plus one for each of the two unsettled payments.
    assert len(gold.table.read_load(2).inputFiles()) == num_buckets + 2
    assert gold.read().count() == 2 * num_rows


def test_id_with_multiple_open_outcomes_tracks_delivery_per_outcome(spark, warehouse):
    gold = IncrementalGold(warehouse)
    payments_df = parsed(
        spark, payload("T1"), payload("T1", status="PENDING"), payload("T1")
    )
    for run_number in (1, 2, 3):
        gold.apply(
            run_number,
            payments_df.filter(f"msg_offset = {run_number - 1}"),
            typed(spark),
            Run.at(str(run_number), NOON),
        )
    assert sorted(
        gold.read()
        .select("msg_offset", "reconciliation", "first_run", "changed_run")
        .collect()
    ) == [
        (0, "DISCREPANCY UNSETTLED SUCCESS", 1, 1),
        (1, "PENDING WITHIN SLA", 1, 2),
        (2, "DISCREPANCY UNSETTLED SUCCESS", 1, 1),
    ]
