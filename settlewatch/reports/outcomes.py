"""Reconciliation outcome summaries and what-if comparisons under alternative rules."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from settlewatch.feeds import SETTLEMENTS, TRANSACTIONS, Feed
from settlewatch.functions.numbers import sum_amounts
from settlewatch.functions.times import SECONDS_PER_HOUR, seconds_between, utc_date
from settlewatch.monitoring.catalogue import DISCREPANCY_METRICS
from settlewatch.operators.projection import with_computed_once
from settlewatch.operators.reconcile import Sla, reconciliation_outcome
from settlewatch.operators.validation import get_valid_rows
from settlewatch.schemas import MONEY_TOTAL

ABSENT = "ABSENT"


def business_time() -> Column:
    """Return a gold row's initiation timestamp, falling back to the settlement timestamp for orphans."""
    return F.coalesce("initiated_timestamp", "settled_timestamp")


def business_value() -> Column:
    """Return a gold row's payment amount, falling back to the settlement amount for orphans."""
    return F.coalesce("amount", "settlement_amount")


def summarize_by_outcome(reconciled: DataFrame) -> DataFrame:
    """Aggregate row counts and amounts per outcome, with each outcome's share of all rows."""
    totals = reconciled.groupBy("reconciliation", "flag").agg(
        F.count("*").alias("row_count"),
        sum_amounts("amount").alias("payment_total"),
        sum_amounts("settlement_amount").alias("settlement_total"),
    )
    global_window = Window.partitionBy()  # A single partition is safe: at most ten rows
    return totals.withColumn(
        "row_share", F.col("row_count") / F.sum("row_count").over(global_window)
    )


def summarize_by_day(reconciled: DataFrame) -> DataFrame:
    """Aggregate reconciled rows and exceptions per business date, with the cumulative exception backlog."""
    is_settled = F.col("flag") == 0
    is_discrepancy = F.col("reconciliation").isin(*DISCREPANCY_METRICS.values())
    daily_totals = reconciled.groupBy(
        utc_date(business_time()).alias("business_date")
    ).agg(
        F.count("*").alias("row_count"),
        F.count_if(is_settled).alias("reconciled_count"),
        sum_amounts(F.when(is_settled, business_value())).alias("reconciled_amount"),
        F.count_if(~is_settled).alias("exception_count"),
        sum_amounts(F.when(~is_settled, business_value())).alias("exception_amount"),
        (F.count_if(is_discrepancy) / F.count("*")).alias("discrepancy_rate"),
    )
    cumulative_window = Window.orderBy(
        "business_date"
    )  # A single partition is safe: one row per calendar day
    return daily_totals.withColumn(
        "backlog_amount",
        F.sum("exception_amount").over(cumulative_window).cast(MONEY_TOTAL),
    )


def summarize_transitions(intervals: DataFrame) -> DataFrame:
    """Aggregate the transition count and hours until transition for each pair of consecutive outcomes.

    Takes the output of ``replay.outcome_intervals``. The result shows which exceptions resolve without intervention.
    """
    hours = seconds_between("valid_from", "valid_to") / SECONDS_PER_HOUR
    next_outcome = F.lead("reconciliation").over(
        Window.partitionBy("txn_id").orderBy("valid_from")
    )
    return (
        intervals.withColumn("to_outcome", next_outcome)
        .filter("to_outcome IS NOT NULL")
        .groupBy(F.col("reconciliation").alias("from_outcome"), "to_outcome")
        .agg(
            F.count("*").alias("change_count"),
            F.avg(hours).alias("mean_hours"),
            F.max(hours).alias("max_hours"),
        )
    )


def find_sla_disagreements(matched: DataFrame, clock: datetime) -> DataFrame:
    """Find payments whose outcome differs between the rolling and calendar SLAs."""
    return (
        matched.filter("status = 'PENDING'")
        .select(
            "txn_id",
            "amount",
            "initiated_timestamp",
            "settlement_status",
            "settlement_date",
            reconciliation_outcome(clock, Sla.ROLLING).alias("rolling_outcome"),
            reconciliation_outcome(clock, Sla.CALENDAR).alias("calendar_outcome"),
        )
        .filter("rolling_outcome != calendar_outcome")
    )


def find_value_mismatches(reconciled: DataFrame) -> DataFrame:
    """Find matched pairs whose amounts or reference numbers differ. The outcome rules do not check for this."""
    amount_differs = F.expr("amount != settlement_amount")
    rrn_differs = F.expr("rrn != settlement_rrn")
    mismatch = (
        F.when(~rrn_differs, "amount").when(~amount_differs, "rrn").otherwise("both")
    )
    return reconciled.filter(amount_differs | rrn_differs).select(
        "txn_id",
        "reconciliation",
        mismatch.alias("mismatch"),
        "amount",
        "settlement_amount",
        F.expr("settlement_amount - amount AS difference"),
        "rrn",
        "settlement_rrn",
    )


def compare_first_and_latest_outcomes(
    parsed: DataFrame, settlements_bronze: DataFrame, clock: datetime
) -> DataFrame:
    """Find IDs whose outcome changes when each feed's latest valid row is reconciled instead of its first.

    The outcome is ``ABSENT`` if a deduplication strategy produces no gold row for the ID.
    """
    # Failed payments are excluded from matching, which is represented by a null status.
    payments = get_valid_rows(parsed, TRANSACTIONS).withColumn(
        "status", F.expr("nullif(status, 'FAILED')")
    )
    settlements = get_valid_rows(settlements_bronze, SETTLEMENTS)
    pairs = _get_first_and_latest_rows(
        payments, TRANSACTIONS, "status", "initiated_timestamp"
    ).join(
        _get_first_and_latest_rows(
            settlements, SETTLEMENTS, "settlement_status", "settlement_date"
        ),
        "txn_id",
        "full_outer",
    )
    outcome = F.when(
        F.coalesce("status", "settlement_status").isNull(), ABSENT
    ).otherwise(reconciliation_outcome(clock))
    for strategy in ("first", "latest"):
        flattened = pairs.select(
            "*", f"{strategy}_transactions.*", f"{strategy}_settlements.*"
        )
        pairs = with_computed_once(flattened, {f"{strategy}_outcome": outcome}).select(
            *pairs.columns, f"{strategy}_outcome"
        )
    return pairs.filter("first_outcome != latest_outcome").select(
        "txn_id", "first_outcome", "latest_outcome"
    )


def _get_first_and_latest_rows(df: DataFrame, feed: Feed, *columns: str) -> DataFrame:
    """Return ``columns`` of each ID's first and latest rows as the structs ``first_<feed>`` and ``latest_<feed>``."""
    values = F.struct(*columns)
    arrival_order = F.struct(*feed.arrival_order)
    return df.groupBy("txn_id").agg(
        F.min_by(values, arrival_order).alias(f"first_{feed.name}"),
        F.max_by(values, arrival_order).alias(f"latest_{feed.name}"),
    )
