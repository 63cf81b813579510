"""Anomaly detection rules for runs and individual metric updates.

A finding records the first rule that matches a metric's value:

* ``zscore``: a dense metric is more than ``ZSCORE_LIMIT`` standard deviations from the baseline mean.
* ``threshold``: a rare metric is at or above the baseline maximum.
* ``low_volume``: a feed delivered fewer than ``VOLUME_FLOOR`` rows.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from settlewatch.functions.numbers import finite_or_null, zscore
from settlewatch.monitoring.baseline import (
    with_run_position,
    limits_by_metric,
    unpivot_metrics,
)
from settlewatch.monitoring.catalogue import (
    BASELINE_RUNS,
    CHECKED_METRICS,
    DENSE_METRICS,
    RARE_METRICS,
    VOLUME_FLOOR,
    VOLUME_METRICS,
    ZSCORE_LIMIT,
)

FINDING_COLUMNS = (
    "metric",
    "rule",
    "metric_value",
    "zscore",
    "baseline_mean",
    "baseline_stddev",
    "threshold",
)


def evaluate_metrics(
    runs: DataFrame,
    statistics: DataFrame,
    ignore_zero: bool = False,
    keep: Sequence[str] = ("run_id", "run_date"),
) -> DataFrame:
    """Return one row per run and checked metric, with the ``keep`` columns. A null ``rule`` means no anomaly.

    A rare metric that was always 0 in the baseline has a threshold of 0, so even a value of 0 is flagged.
    Set ``ignore_zero`` to suppress those findings.
    """
    values = unpivot_metrics(runs.select(*keep, *CHECKED_METRICS))
    return _apply_anomaly_rules(_with_limits(values, statistics), ignore_zero).select(
        *keep, *FINDING_COLUMNS
    )


def detect_anomalies(
    runs: DataFrame, statistics: DataFrame, ignore_zero: bool = False
) -> DataFrame:
    """Return one row per run and metric that is anomalous relative to the baseline statistics."""
    return evaluate_metrics(runs, statistics, ignore_zero).filter("rule IS NOT NULL")


def detect_update_anomalies(updates: DataFrame, statistics: DataFrame) -> DataFrame:
    """Return anomalous metric updates, evaluating each independently. Supports streaming DataFrames."""
    values = updates.withColumn("metric_value", finite_or_null("metric_value"))
    evaluated = _apply_anomaly_rules(_with_limits(values, statistics))
    return evaluated.filter("rule IS NOT NULL").select(
        "update_seq", "run_id", *FINDING_COLUMNS
    )


def detect_rolling_anomalies(
    runs: DataFrame, window_size: int = BASELINE_RUNS, block_runs: int = 2000
) -> DataFrame:
    """Detect anomalies in each dated run against a rolling baseline of the preceding ``window_size`` runs.

    Runs without a full window are skipped. History is partitioned into blocks of ``block_runs`` runs.
    Each block also gets a copy of its lookback runs, so rolling statistics are computed in parallel.
    """
    own_block = f"position DIV {block_runs}"
    last_block = f"(position + {window_size}) DIV {block_runs}"
    blocks = with_run_position(runs).withColumn(
        "block", F.expr(f"explode(sequence({own_block}, {last_block}))")
    )
    baseline_window = (
        Window.partitionBy("block").orderBy("position").rowsBetween(-window_size, -1)
    )
    statistics = {f"{metric}_mean": F.avg(metric) for metric in DENSE_METRICS}
    statistics |= {
        f"{metric}_stddev": F.stddev_samp(metric) for metric in DENSE_METRICS
    }
    statistics |= {f"{metric}_threshold": F.max(metric) for metric in RARE_METRICS}
    with_limits = (
        blocks.withColumns(
            {
                name: statistic.over(baseline_window)
                for name, statistic in statistics.items()
            }
        )
        .filter(f"position > {window_size} AND block = {own_block}")
        .select("run_id", "run_date", limits_by_metric(with_values=True))
    )
    return (
        _apply_anomaly_rules(with_limits)
        .filter("rule IS NOT NULL")
        .select("run_id", "run_date", *FINDING_COLUMNS)
    )


def low_volume_runs(runs: DataFrame, min_rows: int = VOLUME_FLOOR) -> DataFrame:
    """Return one row per run and feed that delivered fewer than ``min_rows`` rows. No baseline is required."""
    is_txn_low, is_settlement_low = (
        F.col(metric) < min_rows for metric in VOLUME_METRICS
    )
    return (
        runs.filter(is_txn_low | is_settlement_low)
        .withColumn(
            "both_low", F.coalesce(is_txn_low & is_settlement_low, F.lit(False))
        )
        .unpivot(
            ["run_id", "run_date", "both_low"],
            list(VOLUME_METRICS),
            "metric",
            "metric_value",
        )
        .filter(F.col("metric_value") < min_rows)
        .select("run_id", "run_date", "metric", "metric_value", "both_low")
    )


def _with_limits(values: DataFrame, statistics: DataFrame) -> DataFrame:
    # Safe to broadcast: the single statistics row unpivots to one row per checked metric.
    return values.join(F.broadcast(statistics.select(limits_by_metric())), "metric")


def _apply_anomaly_rules(values: DataFrame, ignore_zero: bool = False) -> DataFrame:
    """Add ``rule`` and ``zscore`` to values and their limits, nulling the statistics the matched rule did not use."""
    value, mean, stddev, threshold = map(
        F.col, ("metric_value", "baseline_mean", "baseline_stddev", "threshold")
    )
    score = zscore(value, mean, stddev)
    meets_threshold = (
        (value >= threshold) & (value != 0) if ignore_zero else value >= threshold
    )
    rule = (
        F.when(F.abs(score) > ZSCORE_LIMIT, "zscore")
        .when(meets_threshold, "threshold")
        .when(
            F.col("metric").isin(*VOLUME_METRICS) & (value < VOLUME_FLOOR), "low_volume"
        )
    )
    is_zscore_rule = F.col("rule") == "zscore"
    return values.withColumn("rule", rule).withColumns(
        {
            "zscore": F.when(is_zscore_rule, score),
            "baseline_mean": F.when(is_zscore_rule, mean),
            "baseline_stddev": F.when(is_zscore_rule, stddev),
            "threshold": F.when(F.col("rule") == "threshold", threshold),
        }
    )
