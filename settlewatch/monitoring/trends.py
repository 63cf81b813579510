"""Anomaly streaks and metric drift across runs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from settlewatch.functions.times import utc_date
from settlewatch.monitoring.anomalies import evaluate_metrics
from settlewatch.monitoring.baseline import with_run_position
from settlewatch.operators.ordering import SLICE_WIDTH, with_row_number


def find_anomaly_streaks(
    runs: DataFrame,
    statistics: DataFrame,
    min_runs: int = 2,
    slice_width: int = SLICE_WIDTH,
) -> DataFrame:
    """Find streaks of consecutive dated runs that all have a finding for the same metric.

    Uses gaps and islands: runs in the same streak share the same count of preceding non-anomalous runs.
    """
    findings = evaluate_metrics(
        with_run_position(runs), statistics, keep=["run_id", "run_date", "position"]
    ).filter("rule IS NOT NULL")
    run_key = F.struct("run_date", "run_id")
    return (
        with_row_number(
            findings,
            ["metric"],
            ["position"],
            "finding_no",
            slice_by=F.expr(f"position DIV {slice_width}"),
        )
        .groupBy("metric", F.expr("position - finding_no AS quiet_runs_before"))
        .agg(
            F.min(run_key).alias("first"),
            F.max(run_key).alias("last"),
            F.count("*").alias("run_count"),
        )
        .filter(F.col("run_count") >= min_runs)
        .selectExpr(
            "metric",
            "first.run_id AS first_run_id",
            "last.run_id AS last_run_id",
            "first.run_date AS first_run_date",
            "last.run_date AS last_run_date",
            "run_count",
        )
    )


def monthly_drift(runs: DataFrame, statistics: DataFrame) -> DataFrame:
    """Return each metric's mean, maximum and alert rate per UTC month. A rising rate indicates a stale baseline."""
    month = F.left(utc_date("run_date").cast("string"), F.lit(len("yyyy-MM")))
    measured_runs = F.count("metric_value")
    finding_count = F.count("rule")
    return (
        evaluate_metrics(runs.filter("run_date IS NOT NULL"), statistics)
        .groupBy(month.alias("run_month"), "metric")
        .agg(
            measured_runs.alias("measured_runs"),
            F.avg("metric_value").alias("month_mean"),
            F.max("metric_value").alias("month_max"),
            finding_count.alias("finding_count"),
            F.try_divide(finding_count, measured_runs).alias("alert_rate"),
        )
    )
