"""Tables and alerts updated incrementally by streaming queries."""

from pyspark.sql import DataFrame, SparkSession

from settlewatch.feeds import SETTLEMENTS, TRANSACTIONS
from settlewatch.operators.validation import get_valid_rows
from settlewatch.plans.monitor import Monitor
from settlewatch.queries.period import Period
from settlewatch.session import in_parallel
from settlewatch.streaming import alerts, totals
from settlewatch.streaming.first_rows import FirstRows
from settlewatch.streaming.latest_status import LatestStatus
from settlewatch.streaming.matching import confirm_payments


def latest_status_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each payment's latest status into a table that also retains its first status."""
    period = Period(spark, data_dir)
    table = LatestStatus(period.warehouse)
    table.update(
        get_valid_rows(period.parsed_stream(), TRANSACTIONS), period.flows.run.run_id
    )
    return table.read()


def stream_hourly_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain hourly payment totals by channel and status, including late-arriving messages."""
    period = Period(spark, data_dir)
    FirstRows(period.warehouse, TRANSACTIONS).update(
        period.parsed_stream(), period.flows.run
    )
    return totals.update_hourly_volume(period.warehouse)


def stream_rejection_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track message volume and rejection rate over a one-hour sliding window."""
    period = Period(spark, data_dir)
    return totals.update_rejection_windows(period.warehouse, period.parsed_stream())


def stream_run_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the run log and update each run's progress and duration."""
    period = Period(spark, data_dir)
    return totals.update_run_status(period.warehouse, period.read_stream("run_events"))


def stream_match_settlements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the two deduplicated streams and confirm payments that have a matching settlement within a day."""
    period = Period(spark, data_dir)
    warehouse = period.warehouse
    run = period.flows.run
    in_parallel(
        spark,
        lambda: FirstRows(warehouse, TRANSACTIONS).update(period.parsed_stream(), run),
        lambda: FirstRows(warehouse, SETTLEMENTS).update(
            period.settlements_bronze_stream(), run
        ),
    )
    return confirm_payments(warehouse, run)


def stream_sla_breaches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit one alert for each payment whose settlement is not confirmed by the end of the next day."""
    period = Period(spark, data_dir)
    FirstRows(period.warehouse, TRANSACTIONS).update(
        period.parsed_stream(), period.flows.run
    )
    monitor = alerts.DeadlineMonitor(period.warehouse)
    monitor.update(period.settlements_bronze_stream(), period.flows.run)
    return monitor.alerts.read()


def stream_anomaly_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each metric value against the frozen baseline as soon as it is reported."""
    period = Period(spark, data_dir)
    statistics = Monitor(period.warehouse).freeze(period.history())
    updates = period.read_stream("metric_updates")
    return alerts.alert_on_metric_updates(
        period.warehouse, updates, statistics, period.flows.run.run_id
    )
