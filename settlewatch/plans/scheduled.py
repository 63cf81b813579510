"""Scheduled job: refresh all layers, record the run's metrics and report anomalies."""

from pyspark.sql import DataFrame

from settlewatch.monitoring.catalogue import BASELINE_RUNS
from settlewatch.monitoring.narrative import Model
from settlewatch.monitoring.progress import latest_run_events
from settlewatch.plans.monitor import Monitor
from settlewatch.plans.refresh import refresh
from settlewatch.run import Run
from settlewatch.sources.endpoint import Endpoint
from settlewatch.sources.settlement_files import SettlementSource
from settlewatch.sources.warehouse import Warehouse


def run_scheduled(
    warehouse: Warehouse,
    run: Run,
    messages: Endpoint,
    settlements: SettlementSource,
    *,
    log: DataFrame | None = None,
    schedule: DataFrame | None = None,
    model: Model | None = None,
    min_baseline_runs: int = BASELINE_RUNS,
    ignore_zero: bool = False,
) -> DataFrame:
    """Run the refresh, metrics and reporting tasks in order and return the run's findings.

    If a task fails, it raises and the remaining tasks are skipped. Retrying the job with the same
    run id does not create duplicate rows.

    Args:
        log: An external run log. If given, metrics are recorded for its latest run instead of ``run``,
            and the latest run in the metrics table is checked for anomalies.
        schedule: ``run_id`` and ``run_date`` of the runs in ``log``.
        model: The language model that generates the summary.
        min_baseline_runs: Number of earlier runs required to freeze the baseline. There are no findings until then.
        ignore_zero: Suppress findings for rare events that occurred in neither the baseline nor the run.
    """
    if (log is None) != (schedule is None):
        raise ValueError("log and schedule must be given together")
    refresh(warehouse, run, messages, settlements)

    monitor = Monitor(warehouse)
    # Freeze the baseline before the upsert so the run is scored only against earlier runs.
    monitor.freeze(monitor.metrics.read(), min_runs=min_baseline_runs)
    if log is None:
        monitor.measure(run)
    else:
        monitor.record_logged_runs(latest_run_events(log), schedule)

    monitor.score(monitor.metrics.read())
    return monitor.report(run.run_id if log is None else None, model, ignore_zero)
