"""Statistical models of run history: sigma clipping, linear regression and Mahalanobis distance.

Spark aggregates the runs into a few moments, NumPy solves the resulting small system on the driver,
and the solution is applied in Spark as a column expression.
"""

from itertools import combinations_with_replacement
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from settlewatch.functions.numbers import finite_or_null, sample_stddev
from settlewatch.monitoring.baseline import unpivot_metrics
from settlewatch.monitoring.catalogue import DENSE_METRICS, VOLUME_METRICS, ZSCORE_LIMIT

# The total duration is the sum of the three layer durations and would make the covariance matrix singular.
INDEPENDENT_METRICS = tuple(
    metric for metric in DENSE_METRICS if metric != "total_duration"
)

_MIN_EXCESS_SECONDS = 0.001
# Correlation matrix eigenvalues below this tolerance are treated as floating-point noise.
_SINGULAR = 1e-12


class _ClipState(NamedTuple):
    """A metric's current clipping bounds and the number of passes that have narrowed them."""

    low: float = -np.inf
    high: float = np.inf
    passes: int = 0


def clipped_statistics(runs: DataFrame, num_stddevs: float = 3.0) -> DataFrame:
    """Return the mean and standard deviation of each dense metric after iterative sigma clipping.

    A metric's retained values always form an interval, so each pass is a single aggregation with
    updated bounds that covers all metrics at once and returns one row per metric.
    """
    states = dict.fromkeys(DENSE_METRICS, _ClipState())
    unconverged = dict(states)
    while unconverged:
        stats_rows = (
            _describe_clipped(runs, unconverged).filter("clipped_stddev > 0").collect()
        )
        unconverged = {}
        for row in stats_rows:
            margin = num_stddevs * row.clipped_stddev
            low = max(row.least, row.clipped_mean - margin)
            high = min(row.greatest, row.clipped_mean + margin)
            if (low, high) != (row.least, row.greatest):
                unconverged[row.metric] = _ClipState(
                    low, high, states[row.metric].passes + 1
                )
        states |= unconverged
    return _describe_clipped(runs, states).drop("least", "greatest")


def slow_runs(runs: DataFrame) -> DataFrame:
    """Compare each run's duration with the prediction of a least-squares fit on its two input row counts.

    A run is ``slow`` if its residual exceeds ``ZSCORE_LIMIT`` standard deviations of all residuals.
    """
    columns = (*VOLUME_METRICS, "total_duration")
    complete_runs = _filter_complete_runs(runs, columns)
    _, means, covariance = _moments(complete_runs, columns)
    # Standardise the features first so a count in the millions does not numerically dominate one in the tens.
    stddevs = np.sqrt(np.diag(covariance)[:-1])
    stddevs[stddevs == 0] = 1
    correlation = covariance[:-1, :-1] / np.outer(stddevs, stddevs)
    slopes = (
        np.linalg.pinv(correlation, rcond=_SINGULAR)
        @ (covariance[:-1, -1] / stddevs)
        / stddevs
    )

    fitted = complete_runs.select(
        "run_id",
        "total_duration",
        (
            _centred_weighted_sum(VOLUME_METRICS, means[:-1], slopes) + float(means[-1])
        ).alias("expected_duration"),
    )
    residual = F.col("total_duration") - F.col("expected_duration")
    threshold = fitted.agg(
        F.greatest(F.stddev_samp(residual) * ZSCORE_LIMIT, F.lit(_MIN_EXCESS_SECONDS))
    )
    return fitted.withColumn("slow", residual > threshold.scalar())


def detect_multivariate_outliers(runs: DataFrame, baseline: DataFrame) -> DataFrame:
    """Return each complete run's squared Mahalanobis distance from the baseline runs.

    A run is an ``outlier`` if its distance exceeds that of every baseline run. Both columns are null
    if the baseline has too few complete runs or its metrics are linearly dependent.
    """
    complete_runs = _filter_complete_runs(runs, INDEPENDENT_METRICS)
    baseline_runs = _filter_complete_runs(baseline, INDEPENDENT_METRICS)
    count, means, covariance = _moments(baseline_runs, INDEPENDENT_METRICS)
    distance = F.lit(None).cast("double")
    stddevs = np.sqrt(np.diag(covariance))
    if count > len(INDEPENDENT_METRICS) and stddevs.all():
        eigenvalues, eigenvectors = np.linalg.eigh(
            covariance / np.outer(stddevs, stddevs)
        )
        if eigenvalues.min() > _SINGULAR:
            whitening = (eigenvectors / np.sqrt(eigenvalues)).T / stddevs
            distance = sum(
                F.pow(_centred_weighted_sum(INDEPENDENT_METRICS, means, axis), 2)
                for axis in whitening
            )
    max_baseline_distance = baseline_runs.agg(F.max(distance)).scalar()
    return complete_runs.select(
        "run_id", distance.alias("squared_distance")
    ).withColumn("outlier", F.col("squared_distance") > max_baseline_distance)


def _describe_clipped(runs: DataFrame, states: dict[str, _ClipState]) -> DataFrame:
    """Return one row of statistics per metric in ``states``, over the values within its clipping bounds."""
    metrics = F.lit(list(states))
    low, high, passes = (
        F.map_from_arrays(metrics, F.lit(list(field)))[F.col("metric")]
        for field in zip(*states.values(), strict=True)
    )
    value = F.col("metric_value")
    inlier = F.col("kept")
    all_metrics = runs.sparkSession.range(1, numPartitions=1).select(
        F.explode(metrics).alias("metric")
    )
    return (
        unpivot_metrics(runs.select(*states), tuple(states))
        .unionByName(all_metrics, allowMissingColumns=True)
        .withColumn("kept", F.when(value.between(low, high), value))
        .groupBy("metric")
        .agg(
            passes.alias("rounds"),
            F.count(inlier).alias("kept_runs"),
            (F.count(value) - F.count(inlier)).alias("removed_runs"),
            F.avg(inlier).alias("clipped_mean"),
            sample_stddev(inlier).alias("clipped_stddev"),
            F.min(inlier).alias("least"),
            F.max(inlier).alias("greatest"),
        )
    )


def _filter_complete_runs(runs: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    """Return the runs that have finite values in all of ``columns``."""
    return runs.select(
        "run_id", *[finite_or_null(name).alias(name) for name in columns]
    ).dropna()


def _moments(
    df: DataFrame, columns: tuple[str, ...]
) -> tuple[int, np.ndarray, np.ndarray]:
    """Compute the row count, means and sample covariance matrix in a single pass.

    Undefined statistics and covariances involving a constant column are returned as 0.
    """
    pairs = list(combinations_with_replacement(columns, 2))
    count, means, is_varying, pair_covariances = df.selectExpr(
        "count(*)",
        f"array({', '.join(f'avg({name})' for name in columns)})",
        f"array({', '.join(f'min({name}) < max({name})' for name in columns)})",
        f"array({', '.join(f'covar_samp({left}, {right})' for left, right in pairs)})",
    ).first()
    covariance = np.zeros((len(columns), len(columns)))
    covariance[np.triu_indices(len(columns))] = [
        value or 0.0 for value in pair_covariances
    ]
    covariance += np.triu(covariance, 1).T
    varying_mask = np.array(is_varying, dtype=bool)
    return (
        count,
        np.array([mean or 0.0 for mean in means]),
        covariance * np.outer(varying_mask, varying_mask),
    )


def _centred_weighted_sum(
    columns: tuple[str, ...], means: np.ndarray, weights: np.ndarray
) -> Column:
    """Return the weighted sum of the mean-centred columns."""
    terms = zip(columns, means.tolist(), weights.tolist(), strict=True)
    return F.expr(
        " + ".join(
            f"({name} - {mean!r}D) * {weight!r}D" for name, mean, weight in terms
        )
    )
