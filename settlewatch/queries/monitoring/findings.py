"""Baselines, anomaly detection and anomaly summaries over the recorded run history."""

from pyspark.sql import DataFrame, SparkSession

from settlewatch.monitoring import anomalies, baseline, models, trends
from settlewatch.monitoring.narrative import Model, generate_narratives
from settlewatch.monitoring.summaries import summarize
from settlewatch.plans.monitor import Monitor
from settlewatch.queries.inputs import open_layers
from settlewatch.queries.period import create_scratch_warehouse


def freeze_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the 50 earliest runs as a write-once baseline and return their means, standard deviations and maxima."""
    return Monitor(create_scratch_warehouse(spark)).freeze(
        _read_history(spark, data_dir)
    )


def score_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store each run's metrics with their z-scores and the frozen baseline statistics."""
    return _score_history(spark, data_dir).scored.read()


def latest_run_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all runs, then list and summarize the latest run's anomalies."""
    return _score_history(spark, data_dir).report().drop("origin_layer")


def run_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the z-score, threshold and low-volume anomalies for every run."""
    return anomalies.detect_anomalies(*_get_history_and_statistics(spark, data_dir))


def low_volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the runs that ingested almost no rows from a source."""
    return anomalies.low_volume_runs(_read_history(spark, data_dir))


def anomaly_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a one-line summary of each run with anomalies."""
    summaries = summarize(run_anomalies(spark, data_dir))
    return summaries.select("run_id", "run_date", "finding_count", "metrics", "digest")


def anomaly_origin_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most upstream affected layer for each run with anomalies."""
    summaries = summarize(run_anomalies(spark, data_dir))
    return summaries.select(
        "run_id", "run_date", "origin_layer", "origin_metrics", "downstream_findings"
    )


def anomaly_narrative(
    spark: SparkSession, data_dir: str, model: Model | None = None
) -> DataFrame:
    """Generate a short narrative for each run with anomalies, using ``model`` if given or a template otherwise."""
    return generate_narratives(summarize(run_anomalies(spark, data_dir)), model)


def anomaly_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find incidents where the same metric is anomalous in two or more consecutive runs."""
    return trends.find_anomaly_streaks(*_get_history_and_statistics(spark, data_dir))


def baseline_drift_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each metric's monthly level and alert rate, to assess drift from the baseline."""
    return trends.monthly_drift(*_get_history_and_statistics(spark, data_dir))


def trailing_baseline_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect anomalies against a rolling baseline of the previous 50 runs, which adapts to gradual drift."""
    return anomalies.detect_rolling_anomalies(_read_history(spark, data_dir))


def clipped_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute statistics over all past runs, excluding outliers so that incidents do not inflate the thresholds."""
    return models.clipped_statistics(_read_history(spark, data_dir))


def run_duration_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each run's duration with the expected duration for its input volume, and flag slow runs."""
    return models.slow_runs(_read_history(spark, data_dir))


def multivariate_run_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's multivariate outlier score, accounting for metric correlations in the baseline."""
    runs = _read_history(spark, data_dir)
    return models.detect_multivariate_outliers(runs, baseline.earliest_runs(runs))


def _read_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return open_layers(spark, data_dir).history()


def _get_history_and_statistics(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    runs = _read_history(spark, data_dir)
    return runs, baseline.compute_statistics(baseline.earliest_runs(runs))


def _score_history(spark: SparkSession, data_dir: str) -> Monitor:
    monitor = Monitor(create_scratch_warehouse(spark))
    runs = _read_history(spark, data_dir)
    monitor.freeze(runs)
    monitor.score(runs)
    return monitor
