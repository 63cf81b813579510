"""Monitoring tasks: recording metrics, freezing the baseline, scoring runs and reporting findings."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from settlewatch import schemas
from settlewatch.monitoring import anomalies, baseline
from settlewatch.monitoring.catalogue import BASELINE_RUNS, DISCREPANCY_METRICS
from settlewatch.monitoring.metrics import (
    LOGGED_RUN_COLUMNS,
    logged_run_metrics,
    new_discrepancies,
    reported_metrics,
)
from settlewatch.monitoring.narrative import Model, generate_narratives
from settlewatch.monitoring.progress import started_runs
from settlewatch.monitoring.summaries import summarize
from settlewatch.operators.merge import upsert
from settlewatch.run import Run
from settlewatch.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)


class Monitor:
    """Maintains the monitoring tables of a warehouse."""

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse
        self.metrics = warehouse.run_metrics
        self.baseline_runs = warehouse.snapshot_table(
            "baseline_runs", schemas.RUN_METRICS
        )
        self.statistics = warehouse.snapshot_table(
            "baseline_statistics", baseline.STATISTICS
        )
        self.scored = warehouse.snapshot_table("scored_metrics", baseline.SCORED)

    def record(self, updates: DataFrame) -> None:
        """Upsert metrics by ``run_id``, creating the table if it is missing.

        An existing run keeps its date and any metrics missing from ``updates``.
        """
        self.metrics.replace(
            upsert(self.metrics.read(), updates, ["run_id"], insert_only=["run_date"])
        )

    def record_run(self, run: Run, metrics: DataFrame) -> None:
        """Upsert a single row of metrics for ``run``."""
        self.record(
            metrics.withColumns(
                {"run_id": F.lit(run.run_id), "run_date": F.lit(run.run_date)}
            )
        )

    def record_logged_runs(self, log: DataFrame, schedule: DataFrame) -> None:
        """Compute and upsert metrics for the runs in an external log, using the stored tables."""
        lines = self.warehouse.settlements_bronze.read()
        gold = self.warehouse.reconciled.read()
        self.record(logged_run_metrics(log, schedule, lines, gold))

    def measure(self, run: Run) -> None:
        """Record the metrics of a run that has updated this warehouse.

        Discrepancy counts cover only those the run added to gold. The discrepancy rate covers the whole gold table.
        """
        self._measure_own_runs(run.to_frame(self.warehouse.spark), run.run_id)

    def backfill(self) -> None:
        """Recompute the metrics of every run in the warehouse's log.

        A run with no metrics yet uses its logged start time as its date. A run whose gold versions
        have expired keeps its existing discrepancy metrics.
        """
        self._measure_own_runs(
            started_runs(self.warehouse.run_log.read()).withColumnRenamed(
                "started_at", "run_date"
            )
        )

    def freeze(
        self, runs: DataFrame, size: int = BASELINE_RUNS, min_runs: int = 0
    ) -> DataFrame:
        """Return the baseline statistics. The first call stores the earliest ``size`` runs as the baseline.

        Later calls change nothing. A new deployment passes ``min_runs`` to defer freezing until it
        has that many runs; until then there are no statistics.
        """
        earliest_runs = baseline.earliest_runs(runs, size)
        if self.baseline_runs.version() is None and (
            not min_runs or earliest_runs.count() >= min_runs
        ):
            self.baseline_runs.write_once(earliest_runs)
        if (
            self.baseline_runs.version() is not None
            and self.statistics.version() is None
        ):
            self.statistics.write_once(
                baseline.compute_statistics(self.baseline_runs.read())
            )
        return self.statistics.read()

    def score(self, runs: DataFrame) -> DataFrame:
        """Store and return every run's z-scores against the frozen baseline."""
        self.scored.replace(baseline.score(runs, self.statistics.read()))
        return self.scored.read()

    def report(
        self,
        run_id: str | None = None,
        model: Model | None = None,
        ignore_zero: bool = False,
    ) -> DataFrame:
        """Check a scored run (the latest by default) for anomalies, log and store a summary, and return the findings.

        Each finding includes the run's ``origin_layer``. For ``ignore_zero``, see ``anomalies.evaluate_metrics``.
        """
        scores = self.scored.read()
        run_scores = (
            baseline.latest_run(scores)
            if run_id is None
            else scores.filter(F.col("run_id") == run_id)
        )
        findings = anomalies.detect_anomalies(
            run_scores, self.statistics.read(), ignore_zero
        )
        findings = self.warehouse.store("latest_findings", findings)
        summary = self.warehouse.store(
            "latest_summary", generate_narratives(summarize(findings), model, tasks=1)
        ).first()
        if summary:
            logger.warning("run %s: %s", summary.run_id, summary.narrative)
        elif self.statistics.version() is None:
            logger.info(
                "the latest run was not checked, because no baseline is frozen yet"
            )
        else:
            logger.info("no findings for the latest run")
        return findings.withColumn(
            "origin_layer", F.lit(summary and summary.origin_layer).cast("string")
        )

    def _measure_own_runs(
        self, schedule: DataFrame, target_run_id: str | None = None
    ) -> None:
        bronze = self.warehouse.settlements_bronze
        lines = (
            bronze.read_stamped()
            if target_run_id is None
            else bronze.read(target_run_id).withColumn(
                "load_run_id", F.lit(target_run_id)
            )
        )
        lines_by_run = lines.groupBy(F.col("load_run_id").alias("run_id"))
        rescued_counts = lines_by_run.agg(
            F.count("rescued_columns").alias("settlement_rescued_count")
        )

        gold = self.warehouse.reconciled
        changes = {
            run_id: change
            for run_id, change in gold.changes_by_run().items()
            if target_run_id in (None, run_id)
        }
        existing_metrics = self.metrics.read().select(
            "run_id", *DISCREPANCY_METRICS, "discrepancy_rate"
        )
        discrepancies = existing_metrics.filter(~F.col("run_id").isin([*changes]))
        for run_id, (old_version, new_version) in changes.items():
            added = new_discrepancies(
                (
                    gold.read(new_version).limit(0)
                    if old_version is None
                    else gold.read(old_version)
                ),
                gold.read(new_version),
            )
            discrepancies = discrepancies.unionByName(
                added.withColumn("run_id", F.lit(run_id))
            )

        runs = reported_metrics(self.warehouse.run_log.read(target_run_id), schedule)
        run_metrics = runs.join(rescued_counts, "run_id", "left").join(
            discrepancies, "run_id", "left"
        )
        self.record(
            run_metrics.fillna(0, "settlement_rescued_count").select(LOGGED_RUN_COLUMNS)
        )
