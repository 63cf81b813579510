"""Compute baseline statistics and score runs against them."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from settlewatch import schemas
from settlewatch.functions.numbers import finite_or_null, sample_stddev, zscore
from settlewatch.monitoring.catalogue import (
    BASELINE_RUNS,
    CHECKED_METRICS,
    DENSE_METRICS,
    RARE_METRICS,
)
from settlewatch.operators.ordering import with_row_number

STATISTICS = schemas.struct_of(
    baseline_runs=schemas.LONG,
    **{
        f"{metric}_{stat}": schemas.DOUBLE
        for metric in DENSE_METRICS
        for stat in ("mean", "stddev")
    },
    **{
        f"{metric}_threshold": schemas.METRICS[metric].dataType
        for metric in RARE_METRICS
    },
)
_LIMITS = schemas.drop_fields(STATISTICS, "baseline_runs")
SCORED = schemas.struct_of(
    schemas.RUN_METRICS,
    _LIMITS,
    **{f"{metric}_zscore": schemas.DOUBLE for metric in DENSE_METRICS},
)


def earliest_runs(runs: DataFrame, num_runs: int = BASELINE_RUNS) -> DataFrame:
    """Return the earliest ``num_runs`` dated runs, typically used as the baseline."""
    return (
        runs.filter("run_date IS NOT NULL")
        .orderBy("run_date", "run_id")
        .limit(num_runs)
    )


def latest_run(runs: DataFrame) -> DataFrame:
    """Return the most recent run, treating runs with a null date as the oldest."""
    return runs.orderBy(F.desc_nulls_last("run_date"), F.desc("run_id")).limit(1)


def with_run_position(runs: DataFrame) -> DataFrame:
    """Return dated runs with a 1-based chronological ``position`` and their checked metrics (null if non-finite)."""
    metric_cols = [finite_or_null(metric).alias(metric) for metric in CHECKED_METRICS]
    dated_runs = runs.filter("run_date IS NOT NULL").select(
        "run_id", "run_date", *metric_cols
    )
    return with_row_number(dated_runs, [], ["run_date", "run_id"], "position")


def unpivot_metrics(
    runs: DataFrame, metrics: tuple[str, ...] = CHECKED_METRICS
) -> DataFrame:
    """Unpivot to one row per run and metric, keeping non-metric columns. ``metric_value`` is null if non-finite."""
    id_cols = [name for name in runs.columns if name not in schemas.METRICS.names]
    stack_args = ", ".join(f"'{metric}', double({metric})" for metric in metrics)
    unpivoted = runs.selectExpr(
        *id_cols, f"stack({len(metrics)}, {stack_args}) AS (metric, metric_value)"
    )
    return unpivoted.withColumn("metric_value", finite_or_null("metric_value"))


def compute_statistics(baseline: DataFrame) -> DataFrame:
    """Return a single row in the ``STATISTICS`` schema, or no rows if the baseline is empty.

    Dense metrics get a mean and sample standard deviation; rare metrics use their maximum as a threshold.
    Non-finite values are treated as null.
    """
    values = {metric: finite_or_null(metric) for metric in CHECKED_METRICS}
    agg_exprs = [F.count("*")]
    for metric in DENSE_METRICS:
        agg_exprs += [F.avg(values[metric]), sample_stddev(values[metric])]
    agg_exprs += [F.max(values[metric]) for metric in RARE_METRICS]
    return baseline.agg(*agg_exprs).toDF(*STATISTICS.names).filter("baseline_runs > 0")


def limits_by_metric(with_values: bool = False) -> Column:
    """Return a ``stack`` expression that unpivots a statistics row into one row per checked metric.

    Set ``with_values`` to also include each metric's value.
    """
    null_sql = "double(NULL)"
    limits = {
        metric: f"{metric}_mean, {metric}_stddev, {null_sql}"
        for metric in DENSE_METRICS
    }
    limits |= {
        metric: f"{null_sql}, {null_sql}, double({metric}_threshold)"
        for metric in RARE_METRICS
    }
    aliases = "metric, baseline_mean, baseline_stddev, threshold"
    if with_values:
        limits = {
            metric: f"{exprs}, double({metric})" for metric, exprs in limits.items()
        }
        aliases += ", metric_value"
    stack_args = ", ".join(f"'{metric}', {exprs}" for metric, exprs in limits.items())
    return F.expr(f"stack({len(limits)}, {stack_args}) AS ({aliases})")


def score(runs: DataFrame, statistics: DataFrame) -> DataFrame:
    """Add baseline statistics and z-scores to each run, producing the ``SCORED`` schema.

    The single statistics row is collected and added as literals to avoid a join. Returns no rows if
    ``statistics`` is empty.
    """
    stats_row = statistics.first()
    literals = {
        field.name: F.lit(stats_row and stats_row[field.name]).cast(field.dataType)
        for field in _LIMITS
    }
    zscores = {
        f"{metric}_zscore": zscore(
            finite_or_null(metric), F.col(f"{metric}_mean"), F.col(f"{metric}_stddev")
        )
        for metric in DENSE_METRICS
    }
    return (
        runs.filter(F.lit(stats_row is not None))
        .withColumns(literals)
        .withColumns(zscores)
    )
