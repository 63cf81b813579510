"""Build rows for the metrics table, which has one row per run."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from settlewatch import schemas
from settlewatch.functions.numbers import safe_ratio
from settlewatch.monitoring.catalogue import DISCREPANCY_METRICS, FLOW_METRICS
from settlewatch.monitoring.progress import run_overview, started_runs
from settlewatch.operators.intervals import join_intervals
from settlewatch.operators.merge import upsert
from settlewatch.sources.scratch import materialize

# Rejected settlements are only measured by the manually triggered silver job.
LOGGED_RUN_COLUMNS = [
    name
    for name in schemas.RUN_METRICS.names
    if name not in ("settlement_silver_rejected_count", "settlement_rejection_rate")
]


def discrepancy_counts() -> list[Column]:
    """Return aggregate expressions that count the gold rows with each discrepancy outcome."""
    outcome = F.col("reconciliation")
    return [
        F.count_if(outcome == name).alias(metric)
        for metric, name in DISCREPANCY_METRICS.items()
    ]


def discrepancy_rate() -> Column:
    """Return the sum of the :func:`discrepancy_counts` columns divided by ``gold_count``."""
    return safe_ratio(sum(map(F.col, DISCREPANCY_METRICS)), F.col("gold_count"))


def gold_metrics(reconciled: DataFrame) -> DataFrame:
    """Return a single row with the gold table's row count, discrepancy counts and discrepancy rate."""
    counts = reconciled.agg(F.count("*").alias("gold_count"), *discrepancy_counts())
    return counts.withColumn("discrepancy_rate", discrepancy_rate())


def new_discrepancies(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return a single row with the counts of new gold discrepancies and the overall discrepancy rate.

    A message or settlement line is counted in the run that assigns its outcome, on arrival or through ageing.
    """
    key_cols = [
        "reconciliation",
        "txn_id",
        "msg_partition",
        "msg_offset",
        "settled_timestamp",
    ]
    is_discrepancy = F.col("reconciliation").isin(*DISCREPANCY_METRICS.values())
    added = (
        after.filter(is_discrepancy)
        .select(key_cols)
        .exceptAll(before.filter(is_discrepancy).select(key_cols))
    )
    overall_rate = gold_metrics(after).select("discrepancy_rate").scalar()
    return added.agg(*discrepancy_counts()).withColumn("discrepancy_rate", overall_rate)


def rescued_by_run(log: DataFrame, settlements_bronze: DataFrame) -> DataFrame:
    """Count the bronze settlements ingested and rescued during each run's file load interval."""
    intervals = materialize(
        run_overview(log).select("run_id", "run_start", "run_end").dropna()
    )
    counts = _count_within_spans(
        intervals,
        settlements_bronze,
        [
            F.count("*").alias("loaded_rows"),
            F.count("rescued_columns").alias("settlement_rescued_count"),
        ],
    )
    return intervals.join(counts, "run_id", "left").fillna(0)


def reported_metrics(log: DataFrame, schedule: DataFrame) -> DataFrame:
    """Return row counts, durations and start/end times for each run started in ``log``, dated by ``schedule``."""
    runs = (
        started_runs(log)
        .join(run_overview(log), "run_id", "left")
        .join(schedule, "run_id", "left")
    )
    rejection_rate = safe_ratio(
        F.col("txn_silver_reject_count"), F.col("txn_bronze_count")
    )
    return runs.fillna(0, [*FLOW_METRICS]).withColumn(
        "txn_rejection_rate", rejection_rate
    )


def logged_run_metrics(
    log: DataFrame,
    schedule: DataFrame,
    settlements_bronze: DataFrame,
    reconciled: DataFrame,
) -> DataFrame:
    """Build a metrics row for each run in a log that was recorded separately from the tables.

    Rescued settlements and discrepancies are counted among the rows ingested during the run's logged
    settlement load interval. For a warehouse's own runs, ``Monitor.measure`` is more accurate.
    """
    runs = materialize(reported_metrics(log, schedule))
    rescued = settlements_bronze.filter("rescued_columns IS NOT NULL").select(
        "ingested_time", "rescued_columns"
    )
    discrepancies = reconciled.filter(
        F.col("reconciliation").isin(*DISCREPANCY_METRICS.values())
    )
    counts = _count_within_spans(
        runs.select("run_id", "run_start", "run_end"),
        rescued.unionByName(
            discrepancies.select("ingested_time", "reconciliation"),
            allowMissingColumns=True,
        ),
        [
            F.count("rescued_columns").alias("settlement_rescued_count"),
            *discrepancy_counts(),
        ],
    )
    return (
        runs.join(counts, "run_id", "left")
        .fillna(0, [*DISCREPANCY_METRICS, "settlement_rescued_count"])
        .withColumn("discrepancy_rate", discrepancy_rate())
        .selectExpr(*LOGGED_RUN_COLUMNS)
    )


def apply_updates(metrics: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert single-value updates into the metrics table, as if applied in ``update_seq`` order.

    The latest update per run and metric wins, even if its value is null. A new run takes its
    ``run_date`` from its first update. Updates to unknown metrics are ignored.
    """
    latest_updates = (
        updates.filter(F.col("metric").isin(schemas.METRICS.names))
        .groupBy("run_id", "metric")
        .agg(
            F.max_by("metric_value", "update_seq").alias("value"),
            F.min_by("run_date", "update_seq").alias("run_date"),
            F.min("update_seq").alias("first_seq"),
        )
    )
    # 2^63 overflows a long, but a cast alone would silently clamp it to the maximum value.
    cast_exprs = {
        schemas.DOUBLE: "value",
        schemas.LONG: "try_cast(if(value < pow(2, 63), value, NULL) AS long)",
    }
    updates_by_run = latest_updates.groupBy("run_id").agg(
        F.min_by("run_date", "first_seq").alias("run_date"),
        F.collect_list("metric").alias("supplied"),
        *[
            F.expr(
                f"max({cast_exprs[field.dataType]}) FILTER (WHERE metric = '{field.name}') AS {field.name}"
            )
            for field in schemas.METRICS
        ],
    )
    return upsert(
        metrics,
        updates_by_run,
        ["run_id"],
        insert_only=["run_date"],
        supplied="supplied",
    )


def _count_within_spans(
    intervals: DataFrame, df: DataFrame, count_exprs: list[Column]
) -> DataFrame:
    """Aggregate ``count_exprs`` per run over the rows ingested strictly between its start and end.

    The overall time bounds are pushed down to the scan, so measuring one run skips most of the history.
    Rows in a batch share an ingestion time, so pre-aggregating keeps the join small.
    """
    min_start = intervals.agg(F.min("run_start")).scalar()
    max_end = intervals.agg(F.max("run_end")).scalar()
    counts_by_time = (
        df.filter(F.col("ingested_time").between(min_start, max_end))
        .groupBy("ingested_time")
        .agg(*count_exprs)
    )
    return (
        join_intervals(
            counts_by_time, "ingested_time", intervals, "run_start", "run_end"
        )
        .groupBy("run_id")
        .agg(*[F.sum(name).alias(name) for name in counts_by_time.columns[1:]])
    )
