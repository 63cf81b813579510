"""End-to-end refresh from both sources through bronze, silver and gold, and full rebuild from bronze."""

from collections.abc import Callable, Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from settlewatch.feeds import SETTLEMENTS, TRANSACTIONS, Feed
from settlewatch.functions.numbers import sum_amounts
from settlewatch.monitoring.catalogue import FLOWS
from settlewatch.plans.flows import Flows
from settlewatch.run import Run
from settlewatch.session import in_parallel
from settlewatch.sources.endpoint import Endpoint
from settlewatch.sources.settlement_files import SettlementSource
from settlewatch.sources.tables import AppendTable, SnapshotTable
from settlewatch.sources.warehouse import Warehouse


def refresh(
    warehouse: Warehouse, run: Run, messages: Endpoint, settlements: SettlementSource
) -> None:
    """Ingest new data from both sources, overwrite gold, and log every flow.

    A retry after an interruption processes the remaining batches without data loss or duplicates.
    """
    log = warehouse.run_log

    def run_with_logging(
        table: AppendTable | SnapshotTable, flow: Callable[..., None], *args: object
    ) -> None:
        log.flow_started(run.run_id, table.name)
        flow(*args)
        # Both counts come from storage, so they include rows written by an interrupted attempt.
        is_streaming = isinstance(table, AppendTable)
        row_count = (
            warehouse.batch_progress.rows_written(run.run_id, table)
            if is_streaming
            else table.read().count()
        )
        log.flow_completed(run.run_id, table.name, row_count)

    log.run_started(run.run_id)
    _run_flows(Flows(warehouse, run), run_with_logging, messages, settlements)


def rebuild(warehouse: Warehouse, run: Run) -> Warehouse:
    """Rebuild all tables downstream of bronze, as a single initial run over the stored bronze rows.

    Use this after a rule change or when a watermark has advanced too far. Sources are not read, and their
    offsets are preserved. The old tables serve reads until the new ones are complete, and nothing is deleted.
    A retry after an interruption resumes the rebuild. Returns the newly active warehouse generation.
    """
    rebuilt = warehouse.next_generation()
    _run_flows(Flows(rebuilt, run), lambda table, flow, *args: flow(*args))
    rebuilt.adopt()
    return rebuilt


def table_totals(warehouse: Warehouse) -> DataFrame:
    """Return control totals for the tables that :func:`refresh` maintains, read back from storage."""
    return control_totals({name: warehouse.tables[name].read() for name in FLOWS})


def control_totals(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the row count, payment total and settlement total of each named table."""

    def compute_totals(name: str, df: DataFrame) -> DataFrame:
        payment_amount, settlement_amount = (
            column if column in df.columns else F.lit(0)
            for column in ("amount", "settlement_amount")
        )
        return df.agg(
            F.lit(name).alias("table_name"),
            F.count("*").alias("row_count"),
            sum_amounts(payment_amount).alias("payment_total"),
            sum_amounts(settlement_amount).alias("settlement_total"),
        )

    return reduce(DataFrame.union, map(compute_totals, tables, tables.values()))


def _run_flows(
    flows: Flows,
    run_flow: Callable[..., None],
    messages: Endpoint | None = None,
    settlements: SettlementSource | None = None,
) -> None:
    """Call ``run_flow(table, flow, *args)`` for each flow in dependency order.

    Independent flows run in parallel. Ingestion is skipped for any source that is omitted.
    """
    warehouse = flows.warehouse

    def write_silver_and_quarantine(feed: Feed) -> None:
        in_parallel(
            warehouse.spark,
            lambda: run_flow(warehouse.silver(feed), flows.clean, feed),
            lambda: run_flow(warehouse.quarantine(feed), flows.quarantine, feed),
        )

    def run_payment_flows() -> None:
        if messages:
            run_flow(warehouse.transactions_bronze, flows.load_messages, messages)
        run_flow(warehouse.transactions_parsed, flows.parse)
        write_silver_and_quarantine(TRANSACTIONS)

    def run_settlement_flows() -> None:
        if settlements:
            run_flow(warehouse.settlements_bronze, flows.load_settlements, settlements)
        write_silver_and_quarantine(SETTLEMENTS)

    in_parallel(warehouse.spark, run_payment_flows, run_settlement_flows)
    run_flow(warehouse.reconciled, flows.replace_gold)
