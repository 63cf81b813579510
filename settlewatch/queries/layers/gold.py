"""Reconciliation of payments with settlements."""

from pyspark.sql import DataFrame, SparkSession

from settlewatch.feeds import SETTLEMENTS, TRANSACTIONS
from settlewatch.monitoring.replay import outcome_intervals
from settlewatch.plans.incremental import IncrementalGold
from settlewatch.queries.inputs import open_layers
from settlewatch.queries.period import (
    DELIVERY_CUTOFFS,
    Period,
    make_replay_run,
    create_scratch_warehouse,
)
from settlewatch.sources.recording import split_into_deliveries


def reconcile_rolling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the silver tables under the rolling 24-hour SLA and overwrite gold with the result."""
    period = Period(spark, data_dir)
    period.store_silver()
    period.flows.replace_gold()
    return period.warehouse.reconciled.read()


def reconcile_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the silver tables under the calendar-day SLA and append the result to gold."""
    period = Period(spark, data_dir)
    period.store_silver()
    period.flows.append_gold()
    return period.warehouse.reconciled_by_run.read()


def incremental_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build gold from three deliveries, showing when each row first appeared and when its outcome last changed."""
    period = Period(spark, data_dir)
    period.store_silver()
    gold = IncrementalGold(period.warehouse)
    payments = split_into_deliveries(
        period.warehouse.transactions_silver.read(),
        TRANSACTIONS.arrival_time,
        DELIVERY_CUTOFFS,
    )
    settlements = split_into_deliveries(
        period.warehouse.settlements_silver.read(),
        SETTLEMENTS.arrival_time,
        DELIVERY_CUTOFFS,
    )
    for delivery_id, clock in enumerate([*DELIVERY_CUTOFFS, period.clock], start=1):
        gold.apply(
            delivery_id,
            next(payments),
            next(settlements),
            make_replay_run(delivery_id, clock),
        )
    return gold.read().select(
        "txn_id",
        "reconciliation",
        "flag",
        "amount",
        "settlement_amount",
        "first_run",
        "changed_run",
    )


def outcome_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store each payment's outcome history, with validity intervals bounded by scheduled runs."""
    layers = open_layers(spark, data_dir)
    intervals = outcome_intervals(
        layers.payments(), layers.settlements(), layers.schedule()
    )
    return create_scratch_warehouse(spark).store("outcome_history", intervals)
