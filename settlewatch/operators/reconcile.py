"""Matching payments to settlements and classifying the reconciliation outcome of each pair."""

from collections.abc import Sequence
from datetime import datetime, timedelta
from enum import StrEnum

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from settlewatch import schemas
from settlewatch.functions.times import shift, utc_date

# The ten reconciliation outcomes, as stored in the gold table.
RECONCILED = "RECONCILED"
SETTLED_RECONCILED = "SETTLED RECONCILED"
STALE_PENDING = "STALE PENDING"
PENDING = "PENDING"
STATUS_MISMATCH = "DISCREPANCY STATUS MISMATCH"
UNSETTLED_SUCCESS = "DISCREPANCY UNSETTLED SUCCESS"
PENDING_WITHIN_SLA = "PENDING WITHIN SLA"
UNSETTLED_STALE = "DISCREPANCY STALE PENDING"
ORPHAN = "ORPHAN RECORD"
UNKNOWN = "UNKNOWN"

STALE_AFTER = timedelta(hours=24)
EXPECTED_TO_SETTLE = "status IN ('PENDING', 'SUCCESS')"


class Sla(StrEnum):
    """Policy that determines when a pending payment is stale."""

    ROLLING = "rolling"
    """Stale if initiated more than 24 hours before the as-of time."""

    CALENDAR = "calendar"
    """Stale if the settlement date (or the as-of date, without a settlement) is past the day after initiation."""


def filter_reconcilable(payments: DataFrame) -> DataFrame:
    """Return the silver payments that are expected to settle, excluding failed payments."""
    return payments.filter(EXPECTED_TO_SETTLE)


def join_payments_to_settlements(
    payments: DataFrame, settlements: DataFrame, carried: Sequence[str] = ()
) -> DataFrame:
    """Full outer join reconcilable payments to settlements on ``txn_id`` only.

    Unmatched rows have nulls for the other side. The settlement of a failed payment is unmatched,
    like one whose payment never arrived. Duplicate join keys produce every combination of rows.
    ``carried`` lists additional passthrough columns, each from one side of the join.
    """
    extra_payment_cols = [name for name in carried if name in payments.columns]
    payment_side = filter_reconcilable(payments).selectExpr(
        *schemas.TRANSACTIONS_PARSED.names,
        "txn_id AS payment_txn_id",
        *extra_payment_cols,
    )
    settlement_side = settlements.selectExpr(
        "txn_id",
        "txn_id AS settlement_txn_id",
        "rrn AS settlement_rrn",
        "settlement_amount",
        "settlement_status",
        "settlement_date",
        "settled_timestamp",
        "ingested_time AS settlement_ingested_time",
        *[name for name in carried if name not in extra_payment_cols],
    )
    return (
        payment_side.join(settlement_side, "txn_id", "full_outer")
        .withColumn(
            "ingested_time", F.coalesce("ingested_time", "settlement_ingested_time")
        )
        .selectExpr(*schemas.MATCHED.names, *carried)
    )


def reconciliation_outcome(as_of: Column | datetime, sla: Sla = Sla.ROLLING) -> Column:
    """Return the reconciliation outcome of a joined row at time ``as_of``.

    Reads ``status``, ``initiated_timestamp``, ``settlement_status`` and ``settlement_date``. Silver
    rows always have a status, so a null status means that side of the join is missing.
    """
    now = F.lit(as_of)
    status = F.col("status")
    settlement_status = F.col("settlement_status")
    initiated_at = F.col("initiated_timestamp")
    settlement_date = F.col("settlement_date")
    due_date = F.date_add(utc_date(initiated_at), 1)
    today = utc_date(now)
    if Sla(sla) is Sla.ROLLING:
        is_pending_stale = is_unmatched_stale = initiated_at < shift(now, -STALE_AFTER)
    else:
        is_pending_stale = due_date < settlement_date
        is_unmatched_stale = due_date < today

    is_settled = settlement_status == "SETTLED"
    is_pending = settlement_status == "PENDING"
    no_settlement = settlement_status.isNull()
    success_outcome = (
        F.when(is_settled, RECONCILED)
        .when(is_pending, STATUS_MISMATCH)
        .when(no_settlement, UNSETTLED_SUCCESS)
    )
    pending_outcome = (
        F.when(is_settled, SETTLED_RECONCILED)
        .when(
            is_pending,
            F.when(is_pending_stale, STALE_PENDING).when(
                due_date >= settlement_date, PENDING
            ),
        )
        .when(
            no_settlement,
            F.when(due_date > today, PENDING_WITHIN_SLA).when(
                is_unmatched_stale, UNSETTLED_STALE
            ),
        )
    )
    outcome = (
        F.when(status == "SUCCESS", success_outcome)
        .when(status == "PENDING", pending_outcome)
        .when(status.isNull() & ~no_settlement, ORPHAN)
    )
    return F.coalesce(outcome, F.lit(UNKNOWN))


def classify(
    matched: DataFrame, as_of: Column | datetime, sla: Sla = Sla.ROLLING
) -> DataFrame:
    """Add the ``reconciliation`` outcome and ``flag``, which is 0 for reconciled rows and 1 otherwise."""
    flag = F.when(
        F.col("reconciliation").isin(RECONCILED, SETTLED_RECONCILED), 0
    ).otherwise(1)
    return matched.withColumn(
        "reconciliation", reconciliation_outcome(as_of, sla)
    ).withColumn("flag", flag)


def reconcile(
    payments: DataFrame, settlements: DataFrame, as_of: datetime, sla: Sla = Sla.ROLLING
) -> DataFrame:
    """Join and classify silver payments and settlements to produce gold rows."""
    return classify(join_payments_to_settlements(payments, settlements), as_of, sla)
