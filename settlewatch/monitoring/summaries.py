"""Human-readable summaries of each run's findings."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from settlewatch.functions.labels import concat_sorted
from settlewatch.monitoring.catalogue import LAYER_METRICS, VOLUME_FLOOR


def summarize(findings: DataFrame) -> DataFrame:
    """Return one row per run with findings. The collected lists stay small, with at most one finding per metric.

    Columns:
        finding_count, metrics: The number and names of the anomalous metrics.
        digest: A one-line description of the findings and their values, without inferring a cause.
        origin_layer, origin_metrics: The earliest layer with a finding, and its anomalous metrics.
        downstream_findings: The number of findings in later layers.
    """
    layers = F.lit(list(LAYER_METRICS))
    layer_index = F.coalesce(
        *[
            F.when(F.col("metric").isin(*metrics), index)
            for index, metrics in enumerate(LAYER_METRICS.values())
        ]
    )
    per_run = (
        findings.withColumns({"depth": layer_index, "sentence": _format_finding()})
        .groupBy("run_id", "run_date")
        .agg(
            F.collect_list(F.struct("metric", "depth", "sentence")).alias("found"),
            F.min("depth").alias("origin"),
        )
        .withColumn(
            "at_origin",
            F.filter("found", lambda finding: finding["depth"] == F.col("origin")),
        )
    )
    return per_run.select(
        "run_id",
        "run_date",
        F.size("found").cast("long").alias("finding_count"),
        concat_sorted(F.col("found.metric")).alias("metrics"),
        concat_sorted(F.col("found.sentence"), "; ").alias("digest"),
        F.get(layers, F.col("origin")).alias("origin_layer"),
        concat_sorted(F.col("at_origin.metric")).alias("origin_metrics"),
        (F.size("found") - F.size("at_origin"))
        .cast("long")
        .alias("downstream_findings"),
    )


def _format_finding() -> Column:
    rule = F.col("rule")
    comparison = (
        F.when(
            rule == "zscore",
            F.format_string(
                "against a mean of %s (z-score %s)",
                _format_number("baseline_mean"),
                _format_number("zscore"),
            ),
        )
        .when(
            rule == "threshold",
            F.format_string("against a threshold of %s", _format_number("threshold")),
        )
        .otherwise(f"against a floor of {VOLUME_FLOOR}")
    )
    return F.format_string(
        "%s is %s %s", "metric", _format_number("metric_value"), comparison
    )


def _format_number(col_name: str) -> Column:
    """Format whole numbers below 1e15 in magnitude in full, and other values to five significant digits."""
    value = F.col(col_name)
    is_integer = (value == F.rint(value)) & (F.abs(value) < 1e15)
    return F.when(is_integer, F.format_string("%.0f", value)).otherwise(
        F.format_string("%.5g", value)
    )
