"""Point-in-time metrics for each scheduled run, reconstructed from the data and the schedule alone.

The schedule has one row per job run, regardless of data volume. Window functions here operate on
the schedule or on the few outcomes of a single payment, so window partitions stay small.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from settlewatch.feeds import SETTLEMENTS, TRANSACTIONS, Feed
from settlewatch.functions.numbers import sum_amounts, or_zero, safe_ratio
from settlewatch.functions.times import seconds_between, shift, utc_midnight
from settlewatch.monitoring.catalogue import DISCREPANCY_METRICS, REJECTION_METRICS
from settlewatch.monitoring.metrics import discrepancy_rate
from settlewatch.operators.intervals import with_next_run
from settlewatch.operators.reconcile import (
    STALE_AFTER,
    reconciliation_outcome,
    filter_reconcilable,
)
from settlewatch.operators.validation import is_quarantined, is_valid
from settlewatch.sources.scratch import materialize

# Watermark delays to compare: 5 and 20 minutes, 1 and 6 hours, and 1, 3 and 7 days.
CANDIDATE_DELAY_MINUTES = (5, 20, 60, 360, 1440, 4320, 10080)


def rejections_by_run(
    transactions_parsed: DataFrame, settlements_bronze: DataFrame, schedule: DataFrame
) -> DataFrame:
    """Count ingested and rejected rows per run and feed, assigning each row to the next run after its arrival."""
    runs = schedule
    for rows, feed in (
        (transactions_parsed, TRANSACTIONS),
        (settlements_bronze, SETTLEMENTS),
    ):
        ingested_col, rejected_col, rate_col = REJECTION_METRICS[feed.name]
        flagged = rows.select(feed.arrival_time, is_quarantined(feed).alias("rejected"))
        counts = (
            with_next_run(flagged, feed.arrival_time, schedule)
            .groupBy("run_id")
            .agg(
                F.count("*").alias(ingested_col),
                F.count_if("rejected").alias(rejected_col),
            )
        )
        runs = (
            runs.join(counts, "run_id", "left")
            .fillna(0)
            .withColumn(rate_col, safe_ratio(F.col(rejected_col), F.col(ingested_col)))
        )
    return runs


def late_rows_by_run(rows: DataFrame, feed: Feed, schedule: DataFrame) -> DataFrame:
    """Return each run's watermark for a feed, with the count and total amount of valid rows at or before it."""
    assigned, runs = _assign_rows_to_runs(rows, feed, schedule)
    watermarks = runs.withColumn("watermark", shift("newest_before", -feed.delay))
    dropped = assigned.join(watermarks, "run_id").filter("event_time <= watermark")
    return (
        dropped.unionByName(watermarks, allowMissingColumns=True)
        .groupBy("run_id", F.lit(feed.name).alias("source"), "watermark", "valid_rows")
        .agg(
            F.count("event_time").alias("dropped_rows"),
            sum_amounts("amount").alias("dropped_amount"),
        )
    )


def late_rows_by_delay(
    rows: DataFrame,
    feed: Feed,
    schedule: DataFrame,
    delay_minutes: Sequence[int] = CANDIDATE_DELAY_MINUTES,
) -> DataFrame:
    """Return the count and total amount of valid rows that each watermark delay would drop across all runs."""
    assigned, runs = _assign_rows_to_runs(rows, feed, schedule)
    lateness_seconds = seconds_between("event_time", "newest_before")

    def build_drop_metrics(minutes: int) -> Column:
        is_late = lateness_seconds >= minutes * 60
        return F.struct(
            F.lit(minutes).alias("delay_minutes"),
            F.count_if(is_late).alias("dropped_rows"),
            sum_amounts(F.when(is_late, F.col("amount"))).alias("dropped_amount"),
            safe_ratio(F.count_if(is_late), F.count("*")).alias("dropped_share"),
        )

    per_delay = assigned.join(runs, "run_id").agg(
        F.array(*map(build_drop_metrics, delay_minutes)).alias("losses")
    )
    return per_delay.select(F.lit(feed.name).alias("source"), F.inline("losses"))


def outcome_intervals(
    payments: DataFrame, settlements: DataFrame, schedule: DataFrame
) -> DataFrame:
    """Return each payment's outcome history as SCD Type 2 rows, with validity intervals bounded by run dates.

    An outcome can change at only four points: when either side arrives, when a pending payment
    becomes due, and when it becomes stale. Evaluating a payment only at the first run after each
    of these avoids reconciling the full history once per run.
    """
    pairs = filter_reconcilable(payments).select(
        "txn_id", "status", "initiated_timestamp", "msg_timestamp"
    )
    pairs = pairs.join(
        settlements.select(
            "txn_id", "settlement_status", "settlement_date", "landed_at"
        ),
        "txn_id",
        "full_outer",
    )
    pending_since = F.when(F.col("status") == "PENDING", F.col("initiated_timestamp"))
    change_times = F.array(
        F.col("msg_timestamp"),
        F.col("landed_at"),
        utc_midnight(pending_since, 1),
        shift(pending_since, STALE_AFTER + timedelta(microseconds=1)),
    )
    state_at_run = (
        with_next_run(
            pairs.withColumn("moment", F.explode(change_times)), "moment", schedule
        )
        .withColumns(
            {
                "status": F.expr("if(msg_timestamp <= run_date, status, NULL)"),
                "settlement_status": F.expr(
                    "if(landed_at <= run_date, settlement_status, NULL)"
                ),
            }
        )
        .filter("status IS NOT NULL OR settlement_status IS NOT NULL")
    )
    txn_window = Window.partitionBy("txn_id").orderBy("run_date")
    return (
        state_at_run.select(
            "txn_id",
            "run_date",
            reconciliation_outcome(F.col("run_date")).alias("reconciliation"),
        )
        .withColumn("before", F.lag("reconciliation").over(txn_window))
        .filter("before IS DISTINCT FROM reconciliation")
        .select(
            "txn_id",
            F.row_number().over(txn_window).alias("version_no"),
            "reconciliation",
            F.col("run_date").alias("valid_from"),
            F.lead("run_date").over(txn_window).alias("valid_to"),
        )
    )


def discrepancies_by_run(intervals: DataFrame, schedule: DataFrame) -> DataFrame:
    """Compute the gold metrics as of each run from the output of :func:`outcome_intervals`.

    Each interval increments its outcome's count at ``valid_from`` and decrements it at ``valid_to``.
    """
    deltas = intervals.selectExpr(
        "reconciliation", "stack(2, valid_from, 1, valid_to, -1) AS (run_date, step)"
    )
    changes = deltas.groupBy("run_date").agg(
        F.sum("step").alias("gold_count"),
        *[
            F.sum(F.when(F.col("reconciliation") == name, F.col("step"))).alias(metric)
            for metric, name in DISCREPANCY_METRICS.items()
        ],
    )
    runs_by_date = schedule.unionByName(
        changes.filter("run_date IS NOT NULL"), allowMissingColumns=True
    )
    running_window = Window.orderBy("run_date").rangeBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        runs_by_date.withColumns(
            {
                name: or_zero(F.sum(name).over(running_window))
                for name in changes.columns[1:]
            }
        )
        .filter("run_id IS NOT NULL")
        .withColumn("discrepancy_rate", discrepancy_rate())
    )


def _assign_rows_to_runs(
    rows: DataFrame, feed: Feed, schedule: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the valid rows with their assigned run, and the runs with the maximum event time of earlier runs."""
    valid = rows.filter(is_valid(feed)).selectExpr(
        feed.arrival_time,
        f"{feed.event_time} AS event_time",
        f"{feed.amount} AS amount",
    )
    assigned = materialize(
        with_next_run(valid, feed.arrival_time, schedule).select(
            "run_id", "event_time", "amount"
        )
    )
    per_run = assigned.groupBy("run_id").agg(
        F.max("event_time").alias("newest"), F.count("*").alias("rows")
    )
    preceding_window = Window.orderBy("run_date", "run_id").rowsBetween(
        Window.unboundedPreceding, -1
    )
    runs = schedule.join(per_run, "run_id", "left").select(
        "run_id",
        F.timestamp_millis(F.unix_millis(F.max("newest").over(preceding_window))).alias(
            "newest_before"
        ),
        or_zero("rows").alias("valid_rows"),
    )
    return assigned, materialize(runs)
