"""Streaming aggregates. No watermark is set: late rows must still be counted, and state grows only with time."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from settlewatch.feeds import TRANSACTIONS
from settlewatch.functions.numbers import sum_amounts, safe_ratio
from settlewatch.monitoring.catalogue import VOLUME_FLOOR
from settlewatch.monitoring.progress import run_overview
from settlewatch.operators.validation import is_quarantined
from settlewatch.sources.warehouse import Warehouse
from settlewatch.streaming.first_rows import FirstRows
from settlewatch.streaming.sinks import upsert_stream


def hourly_volume(payments_df: DataFrame) -> DataFrame:
    """Aggregate deduplicated payments by initiation hour, channel and status."""
    return payments_df.groupBy("txn_date", "txn_hour", "channel", "status").agg(
        F.count("*").alias("payment_count"),
        sum_amounts("amount").alias("total_amount"),
        F.count_if(F.col("late_flag") == 1).alias("late_count"),
    )


def rejection_windows(
    parsed_df: DataFrame,
    window_duration: str = "60 minutes",
    slide_duration: str = "15 minutes",
) -> DataFrame:
    """Count messages and rejections over sliding windows of arrival time."""
    message_count = F.count("*")
    rejected_count = F.count_if("rejected")
    return (
        parsed_df.select(
            "msg_timestamp", is_quarantined(TRANSACTIONS).alias("rejected")
        )
        .groupBy(F.window("msg_timestamp", window_duration, slide_duration))
        .agg(
            F.col("window.start").alias("window_start"),
            F.col("window.end").alias("window_end"),
            message_count.alias("message_count"),
            rejected_count.alias("rejected_count"),
            safe_ratio(rejected_count, message_count).alias("rejection_rate"),
            (message_count < VOLUME_FLOOR).alias("low_volume"),
        )
        .drop("window")
    )


def run_status(log_df: DataFrame) -> DataFrame:
    """Summarize the progress of each run in the log."""
    return run_overview(log_df).select(
        "run_id",
        "event_count",
        "last_event_time",
        "flows_seen",
        "txn_bronze_count",
        "settlement_bronze_count",
        "gold_count",
        "total_duration",
    )


def update_hourly_volume(warehouse: Warehouse) -> DataFrame:
    """Update ``hourly_volume`` from new deduplicated payments and return the table."""
    volume_df = hourly_volume(FirstRows(warehouse, TRANSACTIONS).table.read_stream())
    return _upsert_aggregate(
        warehouse,
        "hourly_volume",
        volume_df,
        ["txn_date", "txn_hour", "channel", "status"],
    )


def update_rejection_windows(warehouse: Warehouse, parsed_df: DataFrame) -> DataFrame:
    """Update ``rejection_windows`` from a stream of parsed messages and return the table."""
    return _upsert_aggregate(
        warehouse, "rejection_windows", rejection_windows(parsed_df), ["window_start"]
    )


def update_run_status(warehouse: Warehouse, log_df: DataFrame) -> DataFrame:
    """Update ``run_status`` from a stream of log events and return the table."""
    return _upsert_aggregate(warehouse, "run_status", run_status(log_df), ["run_id"])


def _upsert_aggregate(
    warehouse: Warehouse, name: str, aggregate_df: DataFrame, keys: list[str]
) -> DataFrame:
    table = warehouse.snapshot_table(name, aggregate_df.schema)
    upsert_stream(aggregate_df, table, keys)
    return table.read()
