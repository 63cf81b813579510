"""Report inputs: a common interface to the layers of a recorded period or a live warehouse."""

from collections.abc import Callable
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from settlewatch import schemas
from settlewatch.feeds import SETTLEMENTS, TRANSACTIONS
from settlewatch.operators.ingest import in_csv_file, parse_settlement_lines
from settlewatch.queries.period import Period
from settlewatch.session import in_parallel
from settlewatch.sources.settlement_files import parse_source_description, read_lines
from settlewatch.sources.warehouse import Warehouse


class StoredLayers:
    """Reads the stored layers of a warehouse without parsing or reconciling them again.

    Attributes:
        clock: The current time, which reports use to compute ages and check SLAs.
    """

    def __init__(self, warehouse: Warehouse):
        self._warehouse = warehouse
        self.clock = datetime.now(UTC)

    def messages(self) -> DataFrame:
        """Return the decoded messages."""
        return self._warehouse.transactions_bronze.read()

    def parsed(self) -> DataFrame:
        """Return the parsed messages."""
        return self._warehouse.transactions_parsed.read()

    def settlements_bronze(self, csv_only: bool = True) -> DataFrame:
        """Return the parsed settlement lines. Unless ``csv_only``, include those in the source's non-CSV files."""
        table = self._warehouse.settlements_bronze
        loaded_lines = table.read()
        if csv_only:
            return loaded_lines
        reports = self.batch_reports().filter(F.col("query_name") == table.name)
        description = reports.agg(
            F.max_by(F.col("sources")[0]["description"], "batch_id")
        ).first()[0]
        if description is None:
            return loaded_lines
        non_csv_lines = read_lines(
            table.spark, parse_source_description(description), ~in_csv_file()
        )
        skipped_lines = non_csv_lines.join(
            loaded_lines.select("file_name").distinct(), "file_name", "left_anti"
        )
        return loaded_lines.union(parse_settlement_lines(skipped_lines, csv_only=False))

    def payments(self) -> DataFrame:
        """Return the silver payments."""
        return self._warehouse.transactions_silver.read()

    def settlements(self) -> DataFrame:
        """Return the silver settlements."""
        return self._warehouse.settlements_silver.read()

    def matched(self) -> DataFrame:
        """Return the gold rows without their outcome columns."""
        return self.reconciled().select(schemas.MATCHED.names)

    def reconciled(self) -> DataFrame:
        """Return the gold rows as classified by the last refresh."""
        return self._warehouse.reconciled.read()

    def log(self) -> DataFrame:
        """Return the run log events."""
        return self._warehouse.run_log.read()

    def batch_reports(self) -> DataFrame:
        """Return the micro-batch progress reports."""
        return self._warehouse.batch_progress.read()

    def schedule(self) -> DataFrame:
        """Return the ``run_id`` and ``run_date`` of every run with recorded metrics."""
        return self.history().select(schemas.JOB_RUNS.names).dropna()

    def history(self) -> DataFrame:
        """Return the metrics of all runs."""
        return self._warehouse.run_metrics.read()


Layers = Period | StoredLayers


def open_layers(spark: SparkSession, data_dir: str) -> Layers:
    """Return the stored layers if ``data_dir`` is a warehouse, otherwise the layers of the recording it contains."""
    warehouse = Warehouse(spark, str(data_dir))
    return (
        StoredLayers(warehouse)
        if warehouse.transactions_bronze.location.exists()
        else Period(spark, data_dir)
    )


def union_feed_reports(
    layers: Layers, build_report: Callable[..., DataFrame], *args: DataFrame
) -> DataFrame:
    """Return the union of ``build_report(typed_rows, feed, *args)`` for payments and settlements."""
    parsed = layers.parsed()
    lines = layers.settlements_bronze()
    payment_report, settlement_report = in_parallel(
        parsed.sparkSession,
        lambda: build_report(parsed, TRANSACTIONS, *args),
        lambda: build_report(lines, SETTLEMENTS, *args),
    )
    return payment_report.union(settlement_report)
