"""End-to-end runs of the scheduled job and the manually triggered jobs."""

import uuid
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from settlewatch.monitoring.catalogue import DISCREPANCY_METRICS, FLOWS, LAYER_FLOWS
from settlewatch.monitoring.metrics import LOGGED_RUN_COLUMNS
from settlewatch.monitoring.progress import DURATIONS, batch_totals, flow_totals
from settlewatch.plans import by_layer
from settlewatch.plans.monitor import Monitor
from settlewatch.plans.refresh import control_totals, rebuild, refresh, table_totals
from settlewatch.plans.scheduled import run_scheduled
from settlewatch.queries.period import (
    DELIVERY_CUTOFFS,
    LINES,
    MESSAGES,
    Period,
    make_replay_run,
)
from settlewatch.reports.outcomes import summarize_by_outcome
from settlewatch.run import Run
from settlewatch.sources.catalog import RECONCILABLE_VIEW, publish
from settlewatch.sources.scratch import materialize

_PUBLISHED_NAMES = (
    *FLOWS,
    "run_metrics",
    "baseline_statistics",
    "scored_metrics",
    RECONCILABLE_VIEW,
)


def refresh_all_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh all layers once and return the row count and total amount of each stored table."""
    period = Period(spark, data_dir)
    refresh(
        period.warehouse,
        make_replay_run(1),
        period.source(MESSAGES),
        period.source(LINES),
    )
    return table_totals(period.warehouse)


def resume_all_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh after each of three deliveries and once with no new data, and return gold totals per run."""
    period = Period(spark, data_dir)
    totals = []
    for run, sources in period.replay_and_idle():
        refresh(period.warehouse, run, *sources)
        totals.append(summarize_by_outcome(period.warehouse.reconciled.read()))
    return _union_with_index("run_no", totals).drop("flag", "row_share")


def rebuild_from_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild from bronze between the second and third deliveries, and return table totals at each stage."""
    period = Period(spark, data_dir)
    warehouse, totals = period.warehouse, []
    for run, sources in period.replay([MESSAGES, LINES]):
        refresh(warehouse, run, *sources)
        # Materialize now, because Spark treats all scans of a directory within one plan as identical.
        totals.append(materialize(table_totals(warehouse)))
        if run.clock == DELIVERY_CUTOFFS[-1]:
            warehouse = rebuild(warehouse, Run.at("rebuild", run.clock))
            totals.append(materialize(table_totals(warehouse)))
    return _union_with_index("stage_no", totals)


def publish_named_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the tables to the catalog after each of three refreshes, and read control totals in a new session."""
    period = Period(spark, data_dir)
    database = f"settlewatch_{uuid.uuid4().hex}"
    monitor, totals = Monitor(period.warehouse), []
    monitor.metrics.write_once(period.history())
    monitor.freeze(monitor.metrics.read())
    monitor.score(monitor.metrics.read())
    try:
        for run, sources in period.replay([MESSAGES, LINES]):
            refresh(period.warehouse, run, *sources)
            publish(period.warehouse, database)
            reader_session = spark.newSession()
            tables = {
                name: reader_session.sql(f"SELECT * FROM {database}.{name}")
                for name in _PUBLISHED_NAMES
            }
            totals.append(
                period.warehouse.store("published_totals", control_totals(tables))
            )
    finally:
        # The catalog entries would otherwise outlive the scratch warehouse they point to.
        spark.sql(f"DROP DATABASE IF EXISTS {database} CASCADE")
    return _union_with_index("run_no", totals).withColumnRenamed(
        "table_name", "object_name"
    )


def record_batch_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh four times and aggregate the stored micro-batch progress by run and streaming query."""
    period = Period(spark, data_dir)
    warehouse = period.warehouse
    for run, sources in period.replay_and_idle():
        refresh(warehouse, run, *sources)
    flows = flow_totals(warehouse.run_log.read()).selectExpr(
        "run_id", "flow_name AS query_name"
    )
    streams = flows.filter(~F.col("query_name").isin(*LAYER_FLOWS["gold"]))
    totals = streams.join(
        batch_totals(warehouse.batch_progress.read()), streams.columns, "left"
    )
    return totals.select(
        *streams.columns, "batch_count", "input_rows", "output_rows"
    ).fillna(0)


def record_run_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh twice on the same input and return the logged output row counts by run and flow."""
    period = Period(spark, data_dir)
    for run_no in (1, 2):
        refresh(
            period.warehouse,
            make_replay_run(run_no),
            period.source(MESSAGES),
            period.source(LINES),
        )
    return flow_totals(period.warehouse.run_log.read()).select(
        "run_id", "flow_name", "output_rows"
    )


def scheduled_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh all layers, compute metrics for the latest recorded run, and check them against the run history."""
    period = Period(spark, data_dir)
    period.warehouse.run_metrics.write_once(period.history())
    return run_scheduled(
        period.warehouse,
        make_replay_run(1),
        period.source(MESSAGES),
        period.source(LINES),
        log=period.log(),
        schedule=period.schedule(),
        min_baseline_runs=0,
    )


def monitor_own_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the scheduled job four times and return each run's metrics, naming any anomalous counts and rates."""
    period = Period(spark, data_dir)
    Monitor(period.warehouse).freeze(period.history())
    findings = [
        run_scheduled(period.warehouse, run, *sources)
        for run, sources in period.replay_and_idle()
    ]
    names = F.array_join(F.array_sort(F.collect_list("metric")), ",").alias(
        "anomalous_metrics"
    )
    anomalies = (
        reduce(DataFrame.union, findings)
        .filter(~F.col("metric").isin(*DURATIONS))
        .groupBy("run_id")
        .agg(names)
    )
    run_metrics = period.warehouse.run_metrics.read().select(LOGGED_RUN_COLUMNS)
    return run_metrics.join(anomalies, "run_id", "left").fillna("", "anomalous_metrics")


def bronze_load_with_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the bronze job after each of two deliveries and return each run's recorded metrics."""
    period = Period(spark, data_dir)
    for run, sources in period.replay([MESSAGES, LINES], DELIVERY_CUTOFFS[-1:]):
        by_layer.load_bronze(period.warehouse, run, *sources)
    return _read_run_metrics(
        period,
        "txn_bronze_count",
        "settlement_bronze_count",
        "settlement_rescued_count",
    )


def silver_load_with_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the bronze and silver jobs in order and return the recorded counts and rejection rates."""
    period = Period(spark, data_dir)
    run = make_replay_run(1)
    by_layer.load_bronze(
        period.warehouse, run, period.source(MESSAGES), period.source(LINES)
    )
    by_layer.load_silver(period.warehouse, run)
    return _read_run_metrics(
        period,
        "txn_silver_count",
        "txn_silver_reject_count",
        "settlement_silver_count",
        "settlement_silver_rejected_count",
        "txn_rejection_rate",
        "settlement_rejection_rate",
    )


def gold_load_with_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the gold job on fully loaded silver tables and return the recorded outcome counts and discrepancy rate."""
    period = Period(spark, data_dir)
    period.store_silver(csv_only=False)
    by_layer.load_gold(period.warehouse, make_replay_run(1))
    return _read_run_metrics(
        period, "gold_count", *DISCREPANCY_METRICS, "discrepancy_rate"
    )


def _union_with_index(index_col: str, dfs: Sequence[DataFrame]) -> DataFrame:
    indexed_dfs = [
        df.select(F.lit(index).alias(index_col), "*")
        for index, df in enumerate(dfs, start=1)
    ]
    return reduce(DataFrame.union, indexed_dfs)


def _read_run_metrics(period: Period, *metrics: str) -> DataFrame:
    return period.warehouse.run_metrics.read().select("run_id", "run_date", *metrics)
