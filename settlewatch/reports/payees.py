"""Reports on amounts owed and charged to payees. The data may be heavily skewed toward a single payee."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from settlewatch.functions.numbers import sum_amounts, or_zero
from settlewatch.functions.times import seconds_between
from settlewatch.operators.ordering import with_running_sums, with_previous_row
from settlewatch.operators.reconcile import (
    STATUS_MISMATCH,
    UNSETTLED_SUCCESS,
    filter_reconcilable,
)
from settlewatch.schemas import MONEY_TOTAL


def get_top_unsettled_payees(reconciled: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each bank's ``top_n`` payees by total amount of successful but unsettled payments."""
    rank = F.row_number().over(
        Window.partitionBy("payee_bank").orderBy(F.desc("open_amount"), "payee_vpa")
    )
    return (
        reconciled.filter(
            F.col("reconciliation").isin(UNSETTLED_SUCCESS, STATUS_MISMATCH)
        )
        .dropna(subset=["payee_bank", "payee_vpa"])
        .groupBy("payee_bank", "payee_vpa")
        .agg(
            F.count("*").alias("open_count"),
            sum_amounts("amount").alias("open_amount"),
            F.min("initiated_timestamp").alias("oldest_time"),
        )
        .select(
            "payee_bank",
            rank.alias("payee_rank"),
            "payee_vpa",
            "open_count",
            "open_amount",
            "oldest_time",
        )
        .filter(F.col("payee_rank") <= top_n)
    )


def compute_running_exposure(matched: DataFrame) -> DataFrame:
    """Compute the payee's outstanding payment count and amount as of each payment's initiation.

    Each payment emits an increment at initiation, a decrement at settlement, and a snapshot row
    (``is_reading``). Snapshot rows sort after deltas with the same timestamp, so running sums over
    all three event types give the exposure at every snapshot.
    """
    events = (
        matched.filter("payee_vpa IS NOT NULL")
        .withColumn(
            "closed",
            F.expr("if(settlement_status = 'SETTLED', settled_timestamp, NULL)"),
        )
        .withColumn("ever_open", F.expr("(closed <= initiated_timestamp) IS NOT TRUE"))
        .selectExpr(
            "payee_vpa",
            """stack(3,
                if(ever_open, initiated_timestamp, NULL), NULL, NULL, 1, amount,
                if(ever_open, closed, NULL), NULL, NULL, -1, -amount,
                initiated_timestamp, txn_id, amount, NULL, NULL
            ) AS (moment, txn_id, amount, payments, money)""",
            # Salt the sort key so rows with a hot timestamp can be split across slices.
            "hash(txn_id) AS spread",
        )
        .filter("moment IS NOT NULL")
        .withColumn("is_reading", F.isnotnull("txn_id"))
    )
    return (
        with_running_sums(
            events,
            ["payee_vpa"],
            ["moment", "is_reading", "spread"],
            ["payments", "money"],
        )
        .filter("is_reading")
        .select(
            "txn_id",
            "payee_vpa",
            F.col("moment").alias("initiated_timestamp"),
            "amount",
            or_zero("running_payments").alias("open_count"),
            or_zero("running_money").cast(MONEY_TOTAL).alias("open_amount"),
        )
    )


def find_payment_retries(payments: DataFrame, within_seconds: float = 120) -> DataFrame:
    """Find payments with the same payer, payee and amount as one initiated at most ``within_seconds`` earlier.

    Payments are sorted globally so that retries are adjacent, and each row is compared with the
    previous one.
    """
    sort_columns = ["payer_vpa", "payee_vpa", "amount", "initiated_timestamp", "txn_id"]
    candidates = (
        filter_reconcilable(payments)
        .filter("payer_vpa != '' AND payee_vpa != ''")
        .select(*sort_columns, "rrn")
    )
    gap = seconds_between("previous.initiated_timestamp", "initiated_timestamp")
    return (
        with_previous_row(candidates, [], sort_columns, candidates.columns)
        .filter(
            "payer_vpa = previous.payer_vpa AND payee_vpa = previous.payee_vpa AND amount = previous.amount"
        )
        .filter(gap <= within_seconds)
        .select(
            "txn_id",
            F.col("previous.txn_id").alias("previous_txn_id"),
            "payer_vpa",
            "payee_vpa",
            "amount",
            gap.alias("gap_seconds"),
            F.expr("rrn = previous.rrn AS same_rrn"),
        )
    )
