"""Incremental matching of payments to settlements.

A stream-stream join would need watermarks and would miss matches when either side arrives late. Instead,
each batch's IDs are looked up in the ``FirstRows`` tables, which are bucketed and need no shuffle.
"""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from settlewatch.feeds import FEEDS
from settlewatch.functions.times import seconds_between
from settlewatch.operators.reconcile import reconciliation_outcome, filter_reconcilable
from settlewatch.run import Run
from settlewatch.sources.warehouse import Warehouse
from settlewatch.streaming.first_rows import FirstRows
from settlewatch.streaming.sinks import process_available_batches

MATCH_WINDOW = timedelta(hours=24)


def match_within_window(
    payments_df: DataFrame,
    settlements_df: DataFrame,
    run: Run,
    match_window: timedelta = MATCH_WINDOW,
) -> DataFrame:
    """Join reconcilable payments to settlements dated between initiation and ``match_window`` later."""
    return (
        filter_reconcilable(payments_df)
        .join(settlements_df, "txn_id")
        .select(
            "txn_id",
            "amount",
            "settlement_amount",
            "initiated_timestamp",
            "settled_timestamp",
            seconds_between("initiated_timestamp", "settled_timestamp").alias(
                "latency_seconds"
            ),
            reconciliation_outcome(run.clock).alias("reconciliation"),
        )
        .filter(F.col("latency_seconds").between(0, match_window.total_seconds()))
    )


def confirm_payments(warehouse: Warehouse, run: Run) -> DataFrame:
    """Append matches completed by new ``FirstRows`` records to ``confirmed_payments`` and return the table."""
    payments, settlements = (FirstRows(warehouse, feed).table for feed in FEEDS)
    schema = match_within_window(
        payments.read_load(), settlements.read_load(), run
    ).schema
    table = warehouse.bucketed_table("confirmed_payments", schema)

    def append_matches(new_ids_df: DataFrame, batch_id: int) -> bool:
        affected_payments_df = payments.read_by_id().join(
            payments.aligned(new_ids_df), "txn_id", "left_semi"
        )
        matched_df = match_within_window(
            affected_payments_df, settlements.read_by_id(), run
        )
        # Skip existing matches: a retried batch may have seen the other side of the join early.
        return table.append(table.unmatched(matched_df), batch_id, run.run_id)

    process_available_batches(
        payments.read_stream()
        .select("txn_id")
        .union(settlements.read_stream().select("txn_id")),
        table,
        append_matches,
    )
    return table.read()
