"""Run metrics computed from the run log or directly from the data."""

from pyspark.sql import DataFrame, SparkSession

from settlewatch.monitoring import metrics, progress, replay
from settlewatch.plans.monitor import Monitor
from settlewatch.queries.inputs import Layers, union_feed_reports, open_layers
from settlewatch.queries.period import Period, create_scratch_warehouse


def latest_run_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the progress events and reported row counts of the most recently started run."""
    return progress.progress_events(
        progress.latest_run_events(open_layers(spark, data_dir).log())
    )


def flow_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reported row counts and the start and end times by run and flow."""
    return progress.flow_totals(open_layers(spark, data_dir).log())


def layer_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's bronze, silver and gold layer durations in seconds."""
    return progress.run_overview(open_layers(spark, data_dir).log()).select(
        "run_id", *progress.DURATIONS
    )


def progress_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return input and output row counts by run and streaming query, counting replayed batches once."""
    return progress.batch_totals(open_layers(spark, data_dir).batch_reports())


def rescued_counts_by_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count loaded and rescued settlement rows per run, assigning rows to runs by ingestion time."""
    layers = open_layers(spark, data_dir)
    return metrics.rescued_by_run(layers.log(), layers.settlements_bronze())


def collect_run_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute metrics for the latest logged run and upsert them into the metrics table."""
    layers = open_layers(spark, data_dir)
    return _record_logged_runs(layers, progress.latest_run_events(layers.log()))


def backfill_run_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute metrics for all logged runs in one batch and upsert them into the metrics table."""
    layers = open_layers(spark, data_dir)
    return _record_logged_runs(layers, layers.log())


def upsert_run_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the run history into the metrics table and upsert the pending single-metric updates."""
    period = Period(spark, data_dir)
    table = period.warehouse.run_metrics
    table.write_once(period.history())
    table.replace(metrics.apply_updates(table.read(), period.read("metric_updates")))
    return table.read()


def rejection_rates_by_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute ingested and rejected row counts from the data, by scheduled run and source."""
    layers = open_layers(spark, data_dir)
    return replay.rejections_by_run(
        layers.parsed(), layers.settlements_bronze(), layers.schedule()
    )


def discrepancy_rate_by_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the gold row count, discrepancy counts and discrepancy rate as of each scheduled run."""
    layers = open_layers(spark, data_dir)
    schedule = layers.schedule()
    intervals = replay.outcome_intervals(
        layers.payments(), layers.settlements(), schedule
    )
    return replay.discrepancies_by_run(intervals, schedule)


def watermark_drops_by_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and total amount of valid rows dropped by the watermark, by scheduled run and source."""
    layers = open_layers(spark, data_dir)
    return union_feed_reports(layers, replay.late_rows_by_run, layers.schedule())


def watermark_tradeoffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare how much data different watermark delays would drop per source across all scheduled runs."""
    layers = open_layers(spark, data_dir)
    return union_feed_reports(layers, replay.late_rows_by_delay, layers.schedule())


def incomplete_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the runs that never started or did not finish, with their missing flows."""
    layers = open_layers(spark, data_dir)
    return progress.unfinished_runs(layers.log(), layers.schedule())


def _record_logged_runs(layers: Layers, log: DataFrame) -> DataFrame:
    monitor = Monitor(create_scratch_warehouse(log.sparkSession))
    monitor.record(
        metrics.logged_run_metrics(
            log, layers.schedule(), layers.settlements_bronze(), layers.reconciled()
        )
    )
    return monitor.metrics.read().select(metrics.LOGGED_RUN_COLUMNS)
