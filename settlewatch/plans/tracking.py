"""Job that keeps the live tables and alerts in sync with the warehouse layers."""

from settlewatch import schemas
from settlewatch.feeds import SETTLEMENTS, TRANSACTIONS
from settlewatch.operators.validation import get_valid_rows
from settlewatch.plans.flows import Flows
from settlewatch.plans.repair import REPAIR_LOADS
from settlewatch.run import Run
from settlewatch.session import in_parallel
from settlewatch.sources.warehouse import Warehouse
from settlewatch.streaming import totals
from settlewatch.streaming.alerts import DeadlineMonitor
from settlewatch.streaming.first_rows import FirstRows
from settlewatch.streaming.latest_status import LatestStatus
from settlewatch.streaming.matching import confirm_payments


def track(warehouse: Warehouse, run: Run) -> None:
    """Stream new rows from the typed tables and the run log into the live tables, and raise any due alerts.

    Late rows are never dropped, and repaired payments are included. This job only reads the tables that
    the refresh writes, so it can run concurrently with the refresh and as often as needed.
    """
    spark = warehouse.spark
    parsed = warehouse.transactions_parsed
    lines = warehouse.settlements_bronze
    repaired = warehouse.transactions_silver.read_stream(loads=REPAIR_LOADS).select(
        schemas.TRANSACTIONS_PARSED.names
    )

    def update_first_rows_and_downstream() -> None:
        in_parallel(
            spark,
            lambda: FirstRows(warehouse, TRANSACTIONS).update(
                parsed.read_stream().union(repaired), run
            ),
            lambda: FirstRows(warehouse, SETTLEMENTS).update(lines.read_stream(), run),
        )
        in_parallel(
            spark,
            lambda: totals.update_hourly_volume(warehouse),
            lambda: confirm_payments(warehouse, run),
            lambda: DeadlineMonitor(warehouse).update(warehouse.in_batches(lines), run),
        )

    in_parallel(
        spark,
        update_first_rows_and_downstream,
        lambda: totals.update_rejection_windows(
            warehouse, warehouse.in_batches(parsed)
        ),
        lambda: totals.update_run_status(warehouse, warehouse.run_log.read_stream()),
        lambda: LatestStatus(warehouse).update(
            get_valid_rows(parsed.read_stream(), TRANSACTIONS), run.run_id
        ),
        lambda: Flows(warehouse, run).collect_undecided(
            warehouse.in_batches(parsed), warehouse.in_batches(lines)
        ),
    )
