"""Exactly-once alerts for missed settlement deadlines and metric anomalies."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from settlewatch.feeds import SETTLEMENTS, TRANSACTIONS
from settlewatch.functions.times import utc_midnight
from settlewatch.monitoring.anomalies import detect_update_anomalies
from settlewatch.operators.reconcile import filter_reconcilable
from settlewatch.operators.validation import get_valid_rows
from settlewatch.run import Run
from settlewatch.schemas import MONEY, STRING, TIMESTAMP, struct_of
from settlewatch.sources.warehouse import Warehouse
from settlewatch.streaming.first_rows import FirstRows
from settlewatch.streaming.sinks import append_stream, process_available_batches

_BREACH_SCHEMA = struct_of(
    txn_id=STRING, status=STRING, amount=MONEY, payee_bank=STRING, deadline=TIMESTAMP
)
_CONFIRMATION_SCHEMA = struct_of(txn_id=STRING, confirmed_at=TIMESTAMP)


class DeadlineMonitor:
    """Alerts on payments for which no SETTLED record has landed by the end of the next UTC day.

    The watchlist is rewritten for each payment batch and holds only payments with neither an on-time
    confirmation nor an alert. Confirmations are appended to a bucketed table and never expire, since
    the matching payment may arrive at any time. Deadlines are checked against the run's clock rather
    than a watermark, so alerts fire even when both feeds are idle.
    """

    def __init__(self, warehouse: Warehouse):
        self.payments = FirstRows(warehouse, TRANSACTIONS).table
        self.confirmations = warehouse.bucketed_table(
            "deadline_confirmations", _CONFIRMATION_SCHEMA
        )
        self.watchlist = warehouse.snapshot_table("deadline_watchlist", _BREACH_SCHEMA)
        self.alerts = warehouse.append_table("deadline_alerts", _BREACH_SCHEMA)

    def update(self, settlements_df: DataFrame, run: Run) -> None:
        """Process the bronze settlement stream and new deduplicated payments, then alert on overdue payments."""

        def append_confirmations(batch_df: DataFrame, batch_id: int) -> bool:
            earliest_df = batch_df.groupBy("txn_id").agg(
                F.min("landed_at").alias("confirmed_at")
            )
            return self.confirmations.append(
                self._unconfirmed(earliest_df, by="confirmed_at"), batch_id, run.run_id
            )

        def update_watchlist(payments_df: DataFrame, batch_id: int) -> bool:
            deadlines_df = filter_reconcilable(payments_df).withColumn(
                "deadline", utc_midnight("initiated_timestamp", 2)
            )
            watchlist_df = self._unreported().unionByName(
                deadlines_df.select(_BREACH_SCHEMA.names)
            )
            return self.watchlist.replace(
                self._unconfirmed(watchlist_df, by="deadline"), version=batch_id
            )

        process_available_batches(
            get_valid_rows(settlements_df, SETTLEMENTS).filter(
                "settlement_status = 'SETTLED'"
            ),
            self.confirmations,
            append_confirmations,
        )
        process_available_batches(
            self.payments.read_stream(), self.watchlist, update_watchlist
        )
        overdue_df = self._unconfirmed(
            self._unreported().filter(F.col("deadline") < run.clock), by="deadline"
        )
        self.alerts.append(
            overdue_df, f"{self.watchlist.version()}-{len(self._raised())}", run.run_id
        )

    def _raised(self) -> list[str]:
        """Return the alert load IDs for the current watchlist version, which already excludes earlier alerts."""
        prefix = f"{self.watchlist.version()}-"
        return [
            load_id for load_id in self.alerts.load_ids() if load_id.startswith(prefix)
        ]

    def _unreported(self) -> DataFrame:
        return self.watchlist.read().join(
            self.alerts.read_load(*self._raised()), "txn_id", "left_anti"
        )

    def _unconfirmed(self, df: DataFrame, by: str) -> DataFrame:
        """Return rows whose ID has no stored confirmation at or before the timestamp in column ``by``."""
        return self.confirmations.unmatched(df, f"stored.confirmed_at <= given.{by}")


def alert_on_metric_updates(
    warehouse: Warehouse, updates_df: DataFrame, statistics_df: DataFrame, run_id: str
) -> DataFrame:
    """Append anomalies detected in a stream of metric updates to ``metric_alerts`` and return the table."""
    anomalies_df = detect_update_anomalies(updates_df, statistics_df)
    table = warehouse.append_table("metric_alerts", anomalies_df.schema)
    append_stream(anomalies_df, table, run_id)
    return table.read()
