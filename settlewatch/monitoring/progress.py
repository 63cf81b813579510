"""Per-run metrics derived from the run log and micro-batch progress reports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from settlewatch.functions.numbers import or_zero
from settlewatch.functions.parsing import parse_integer, parse_json
from settlewatch.functions.times import seconds_between
from settlewatch.monitoring.catalogue import FLOW_METRICS, FLOWS, LAYER_FLOWS
from settlewatch.schemas import STRING, struct_of
from settlewatch.sources.run_log import FLOW_PROGRESS, RUN_STARTED

DURATIONS = (*(f"{layer}_duration" for layer in LAYER_FLOWS), "total_duration")

_DETAILS = struct_of(flow_progress=struct_of(metrics=struct_of(num_output_rows=STRING)))


def started_runs(log: DataFrame) -> DataFrame:
    """Return ``run_id`` and ``started_at`` for every run with a logged start event."""
    return (
        _start_events(log)
        .groupBy("run_id")
        .agg(F.min("event_time").alias("started_at"))
    )


def latest_started_run(log: DataFrame) -> DataFrame:
    """Return the ``run_id`` of the most recently started run, or no rows if none has started."""
    return (
        _start_events(log)
        .orderBy(F.desc("event_time"), F.desc("run_id"))
        .limit(1)
        .select("run_id")
    )


def latest_run_events(log: DataFrame) -> DataFrame:
    """Return the log events of the most recently started run."""
    return log.filter(F.col("origin.update_id") == latest_started_run(log).scalar())


def progress_events(log: DataFrame) -> DataFrame:
    """Return progress events with ``output_rows`` parsed from their details (null if missing or invalid)."""
    return (
        log.filter(F.col("event_type") == FLOW_PROGRESS)
        .withColumn("details", parse_json("details", _DETAILS))
        .select(
            "event_id",
            F.col("origin.update_id").alias("run_id"),
            "origin.flow_name",
            "event_time",
            parse_integer("details.flow_progress.metrics.num_output_rows")
            .cast("long")
            .alias("output_rows"),
        )
    )


def flow_totals(log: DataFrame) -> DataFrame:
    """Return the event count, output row count and first and last event times per run and flow."""
    return (
        _attributed_events(log)
        .groupBy("run_id", "flow_name")
        .agg(
            F.count("*").alias("event_count"),
            or_zero(F.sum("output_rows")).alias("output_rows"),
            F.min("event_time").alias("first_time"),
            F.max("event_time").alias("last_time"),
        )
    )


def run_overview(log: DataFrame) -> DataFrame:
    """Return one row per run with its logged row counts and layer durations. Supports streaming input.

    A layer's duration spans the first to the last event of its flows. ``total_duration`` sums these
    durations, so it double-counts overlaps, excludes gaps, and is null while any layer is missing.
    ``run_start`` and ``run_end`` bound the period in which the run loaded settlement files.
    """
    flow = F.col("flow_name")
    event_time = F.col("event_time")
    settlement_load_time = F.when(
        flow == FLOW_METRICS["settlement_bronze_count"], event_time
    )
    layer_times = {
        layer: F.when(flow.isin(*flows), event_time)
        for layer, flows in LAYER_FLOWS.items()
    }
    return (
        _attributed_events(log)
        .groupBy("run_id")
        .agg(
            F.count("*").alias("event_count"),
            F.max(event_time).alias("last_event_time"),
            sum(F.bool_or(flow == name).cast("long") for name in FLOWS).alias(
                "flows_seen"
            ),
            F.min(settlement_load_time).alias("run_start"),
            F.max(settlement_load_time).alias("run_end"),
            *[
                or_zero(F.sum(F.when(flow == name, F.col("output_rows")))).alias(metric)
                for metric, name in FLOW_METRICS.items()
            ],
            *[
                seconds_between(F.min(times), F.max(times)).alias(f"{layer}_duration")
                for layer, times in layer_times.items()
            ],
        )
        .withColumn(
            "total_duration", sum(F.col(f"{layer}_duration") for layer in LAYER_FLOWS)
        )
    )


def unfinished_runs(log: DataFrame, schedule: DataFrame) -> DataFrame:
    """Return scheduled or logged runs in which a flow reported no row count, with the first incomplete layer.

    The anomaly rules cannot detect these runs, because a missing metric produces no finding.
    """
    flow = F.col("flow_name")
    missing = F.col("missing")
    reported_flows = F.collect_set(
        F.when(flow.isin(*FLOWS) & F.isnotnull("output_rows"), flow)
    ).alias("reporting")
    progress = (
        _attributed_events(log)
        .groupBy("run_id")
        .agg(reported_flows, F.max("event_time").alias("last_progress"))
    )
    incomplete_layers = [
        F.when(F.arrays_overlap(missing, F.lit(list(flows))), layer)
        for layer, flows in LAYER_FLOWS.items()
    ]
    return (
        schedule.join(started_runs(log), "run_id", "full_outer")
        .join(progress, "run_id", "full_outer")
        .withColumn(
            "missing",
            F.array_except(F.lit(list(FLOWS)), F.coalesce("reporting", F.array())),
        )
        .filter(F.size(missing) > 0)
        .select(
            "run_id",
            "run_date",
            "started_at",
            "last_progress",
            F.coalesce(*incomplete_layers).alias("stopped_in_layer"),
            F.array_join(missing, ",").alias("missing_flows"),
        )
    )


def batch_totals(reports: DataFrame) -> DataFrame:
    """Return primary-source input and output row counts per run and query, counting replayed batches once.

    Sinks that do not track output rows report -1; those batches are counted in ``unreported_batches``.
    """
    output_rows = F.col("num_output_rows")
    batches = reports.groupBy("run_id", "query_name", "batch_id").agg(
        (F.count("*") - 1).alias("replays"),
        F.max(F.get("sources", 0)["num_input_rows"]).alias("read"),
        F.max(F.when(output_rows >= 0, output_rows)).alias("written"),
    )
    return batches.groupBy("run_id", "query_name").agg(
        F.count("*").alias("batch_count"),
        F.sum("replays").alias("replayed_reports"),
        or_zero(F.sum("read")).alias("input_rows"),
        F.sum("written").alias("output_rows"),
        F.count_if(F.isnull("written")).alias("unreported_batches"),
    )


def _start_events(log: DataFrame) -> DataFrame:
    starts = log.filter(F.col("event_type") == RUN_STARTED)
    return starts.selectExpr("origin.update_id AS run_id", "event_time").filter(
        "run_id IS NOT NULL"
    )


def _attributed_events(log: DataFrame) -> DataFrame:
    return progress_events(log).filter("run_id IS NOT NULL AND flow_name IS NOT NULL")
