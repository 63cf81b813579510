"""Manually triggered jobs, one per layer. Each records its own metrics under the run id.

They differ from the scheduled update in three ways: files are loaded regardless of extension, pending
payments use the calendar-day SLA, and gold retains the result of every run. Counts are read from
the stored tables, so a retry after an interruption reports totals for the whole run.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from settlewatch.feeds import FEEDS, SETTLEMENTS, TRANSACTIONS, Feed
from settlewatch.functions.numbers import safe_ratio
from settlewatch.monitoring.metrics import gold_metrics
from settlewatch.plans.flows import Flows
from settlewatch.plans.monitor import Monitor
from settlewatch.run import Run
from settlewatch.session import in_parallel
from settlewatch.sources.catalog import define_reconcilable_view
from settlewatch.sources.endpoint import Endpoint
from settlewatch.sources.settlement_files import SettlementSource
from settlewatch.sources.tables import AppendTable
from settlewatch.sources.warehouse import Warehouse


def load_bronze(
    warehouse: Warehouse, run: Run, messages: Endpoint, settlements: SettlementSource
) -> None:
    """Load both sources into bronze and record the ingested row counts."""
    flows = Flows(warehouse, run)
    in_parallel(
        warehouse.spark,
        lambda: flows.load_messages(messages),
        lambda: flows.load_settlements(settlements, csv_only=False),
    )
    _record_metrics(
        warehouse,
        run,
        txn_bronze_count=_count_for_run(warehouse.transactions_bronze, run),
        settlement_bronze_count=_count_for_run(warehouse.settlements_bronze, run),
        settlement_rescued_count=_count_for_run(
            warehouse.settlements_bronze, run, "rescued_columns"
        ),
    )


def load_silver(warehouse: Warehouse, run: Run) -> None:
    """Split new bronze rows into clean and quarantine tables and record counts and rejection rates."""
    flows = Flows(warehouse, run)
    spark = warehouse.spark

    def clean_and_quarantine(feed: Feed) -> None:
        in_parallel(spark, lambda: flows.clean(feed), lambda: flows.quarantine(feed))

    def run_payment_flows() -> None:
        flows.parse()
        parsed = warehouse.in_batches(warehouse.transactions_parsed)
        in_parallel(
            spark,
            lambda: clean_and_quarantine(TRANSACTIONS),
            lambda: flows.standardize(parsed),
        )

    in_parallel(spark, run_payment_flows, lambda: clean_and_quarantine(SETTLEMENTS))
    define_reconcilable_view(warehouse)

    payments_read, settlements_read = (
        warehouse.admissions(feed).read(run.run_id).agg(F.sum("read_rows")).scalar()
        for feed in FEEDS
    )
    payments_rejected = _count_for_run(warehouse.transactions_quarantine, run)
    settlements_rejected = _count_for_run(warehouse.settlements_quarantine, run)
    _record_metrics(
        warehouse,
        run,
        txn_silver_count=_count_for_run(warehouse.transactions_silver, run),
        txn_silver_reject_count=payments_rejected,
        txn_rejection_rate=safe_ratio(payments_rejected, payments_read),
        settlement_silver_count=_count_for_run(warehouse.settlements_silver, run),
        settlement_silver_rejected_count=settlements_rejected,
        settlement_rejection_rate=safe_ratio(settlements_rejected, settlements_read),
    )


def load_gold(warehouse: Warehouse, run: Run) -> None:
    """Reconcile with the calendar-day SLA, append the result, and record outcome counts and the discrepancy rate."""
    Flows(warehouse, run).append_gold()
    Monitor(warehouse).record_run(
        run, gold_metrics(warehouse.reconciled_by_run.read(run.run_id))
    )


def _count_for_run(table: AppendTable, run: Run, column: str = "*") -> Column:
    return table.read(run.run_id).agg(F.count(column)).scalar()


def _record_metrics(warehouse: Warehouse, run: Run, **metrics: Column) -> None:
    Monitor(warehouse).record(run.to_frame(warehouse.spark).withColumns(metrics))
