"""Tests for the manually triggered per-layer jobs and the view they define."""

from settlewatch.feeds import TRANSACTIONS
from settlewatch.plans import by_layer
from settlewatch.plans.flows import Flows
from settlewatch.run import Run
from settlewatch.sources.catalog import RECONCILABLE_VIEW, define_reconcilable_view
from tests.helpers import NOON, at, column, line, collect_as_map, payload, collect_rows


def test_each_layer_records_run_metrics_and_retries_are_idempotent(
    warehouse, sources, stopped_at
):
    run = Run.at("run", NOON)
    sources.deliver(
        [payload("T1"), payload("T1"), payload("T2"), payload("T3", channel="FAX")],
        [
            line("T1", date="tbd"),
            line("T3"),
            line("T4"),
            line("T5", time=""),
            line("T6", status=""),
        ],
    )
    with stopped_at("settlements_bronze", written=True):
        by_layer.load_bronze(warehouse, run, *sources.endpoints)
    by_layer.load_bronze(warehouse, run, *sources.endpoints)
    retry_run = Run("run", at("2024-01-30 13:00"), NOON)
    for _ in range(2):
        by_layer.load_silver(warehouse, retry_run)
        by_layer.load_gold(warehouse, retry_run)

    (metrics,) = collect_rows(warehouse.run_metrics.read())
    assert {name: value for name, value in metrics.items() if value is not None} == {
        "run_id": "run",
        "run_date": NOON,
        "txn_bronze_count": 4,
        "settlement_bronze_count": 5,
        "settlement_rescued_count": 1,
        "txn_silver_count": 2,
        "txn_silver_reject_count": 1,
        "settlement_silver_count": 3,
        "settlement_silver_rejected_count": 1,
        "txn_rejection_rate": 0.25,
        "settlement_rejection_rate": 0.2,
        "gold_count": 4,
        "gold_discrep_unsettled_success_count": 1,
        "gold_discrep_stale_pending_count": 0,
        "orphan_record_count": 2,
        "discrepancy_rate": 0.75,
    }
    assert warehouse.transactions_standardized.read().count() == 3

    by_layer.load_gold(warehouse, Run.at("next", NOON))
    counts_by_run_df = (
        warehouse.reconciled_by_run.read_stamped().groupBy("load_run_id").count()
    )
    assert collect_as_map(counts_by_run_df, "load_run_id", "count") == {
        "run": 4,
        "next": 4,
    }


def test_view_includes_payments_loaded_after_its_creation(spark, warehouse, sources):
    flows = Flows(warehouse, Run.at("run", NOON))
    define_reconcilable_view(warehouse)
    assert spark.table(RECONCILABLE_VIEW).isEmpty()
    sources.deliver(
        [payload("T1", status="PENDING"), payload("T2", status="FAILED"), payload("T2")]
    )
    flows.clean(TRANSACTIONS, sources.parsed_stream())
    assert column(spark.sql(f"SELECT txn_id FROM {RECONCILABLE_VIEW}"), "txn_id") == [
        "T1"
    ]
