"""Incremental maintenance of the gold table, without reconciling the full history again."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from settlewatch import schemas
from settlewatch.feeds import FEEDS, SETTLEMENTS, TRANSACTIONS, Feed
from settlewatch.operators.reconcile import (
    RECONCILED,
    SETTLED_RECONCILED,
    STALE_PENDING,
    STATUS_MISMATCH,
    classify,
    join_payments_to_settlements,
)
from settlewatch.run import Run
from settlewatch.sources.scratch import materialize
from settlewatch.sources.warehouse import Warehouse
from settlewatch.streaming.sinks import process_available_batches

GOLD_SCHEMA = schemas.struct_of(
    schemas.RECONCILED, first_run=schemas.INT, changed_run=schemas.INT
)
_LINE_POSITION_SCHEMA = schemas.struct_of(
    file_name=schemas.STRING, line_no=schemas.LONG
)
_STORAGE_SCHEMA = schemas.struct_of(
    GOLD_SCHEMA, _LINE_POSITION_SCHEMA, is_open=schemas.BOOLEAN
)

# Outcomes of matched pairs that can no longer change over time.
_FINAL_OUTCOMES = (RECONCILED, SETTLED_RECONCILED, STATUS_MISMATCH, STALE_PENDING)


class IncrementalGold:
    """Gold table under the rolling SLA, merged from numbered deliveries of new silver rows.

    A matched pair is final once its outcome can no longer change over time. Load ``n`` holds the rows
    affected by delivery ``n``, in two partitions: newly finalized rows, which are never rewritten,
    and all rows that are still open. A delivery shuffles and writes only its new rows and the open
    rows. New rows are shuffled once, into the buckets where they are joined and stored. Final rows
    are only scanned, within their buckets, for reused ids; as in a full rebuild, every payment with
    such an id is paired with every settlement with that id.

    ``first_run`` is the delivery that opened an id; ``changed_run`` is the last to change it to this outcome.
    """

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse
        self.table = warehouse.bucketed_table(
            "incremental_gold_deliveries", _STORAGE_SCHEMA, partition_by=["is_open"]
        )
        self.runs = warehouse.append_table("incremental_gold_runs", schemas.JOB_RUNS)

    def catch_up(self, run: Run) -> None:
        """Merge the rows appended to the silver tables since the last call."""
        # Add the run record to the stream so a batch re-evaluates open rows even when no new data arrives.
        self.runs.append(run.to_frame(self.warehouse.spark), run.run_id, run.run_id)
        updates = self.runs.read_stream()
        for feed in FEEDS:
            silver_stream = (
                self.warehouse.silver(feed)
                .read_stream()
                .select(F.struct("*").alias(feed.name))
            )
            updates = updates.unionByName(silver_stream, allowMissingColumns=True)

        def merge_batch(batch: DataFrame, batch_id: int) -> bool:
            feed_batches = [
                batch.dropna(subset=feed.name).select(f"{feed.name}.*")
                for feed in FEEDS
            ]
            return self.apply(batch_id + 1, *feed_batches, run)

        process_available_batches(updates, self.table, merge_batch)

    def apply(
        self, delivery_id: int, payments: DataFrame, settlements: DataFrame, run: Run
    ) -> bool:
        """Merge new silver rows and re-evaluate open rows. Return True if the load was written.

        Deliveries at or before the last applied one are skipped.
        """
        last_delivery_id = self._last_delivery()
        if last_delivery_id is not None and delivery_id <= last_delivery_id:
            return False
        affected_rows = (
            classify(
                self._unfinished_pairs(self._open_rows(), payments, settlements),
                run.clock,
            )
            .withColumn("first_run", F.col("past.first_run"))
            .withColumn(
                "changed_run", F.try_element_at("past.changed_runs", "reconciliation")
            )
            .fillna(delivery_id, ["first_run", "changed_run"])
            .withColumn("is_open", ~F.col("reconciliation").isin(*_FINAL_OUTCOMES))
        )
        return self.table.append_aligned(affected_rows, delivery_id, run.run_id)

    def read(self) -> DataFrame:
        """Return the current gold rows: all final rows plus the open rows of the last delivery."""
        return (
            self.table.read()
            .filter("NOT is_open")
            .union(self._open_rows())
            .select(GOLD_SCHEMA.names)
        )

    def superseded(self) -> list[str]:
        """Return the open-row partition paths of earlier deliveries, for a retention policy to expire."""
        earlier_load_ids = sorted(map(int, self.table.load_ids()))[:-1]
        folders = [
            load / "is_open=true" for load in self.table.load_folders(earlier_load_ids)
        ]
        return [folder.path for folder in folders if folder.exists()]

    def _unfinished_pairs(
        self, open_rows: DataFrame, payments: DataFrame, settlements: DataFrame
    ) -> DataFrame:
        """Return the full join result minus already finalized pairs, with each id's prior state in ``past``."""
        prior_state = self._pasts(open_rows)

        # Join the state to each input, because joining it after the full outer join would add a shuffle.
        def with_prior_state(df: DataFrame, column_name: str) -> DataFrame:
            return self.table.aligned(df).join(
                prior_state.withColumnRenamed("past", column_name), "txn_id", "left"
            )

        reused_id_rows = self._final_rows_of(
            payments.select("txn_id").union(settlements.select("txn_id"))
        )
        existing_rows = open_rows.drop("is_open").unionByName(reused_id_rows)
        old_payments = existing_rows.dropna(subset="payment_txn_id").select(
            schemas.TRANSACTIONS_PARSED.names
        )
        old_settlements = existing_rows.dropna(subset="settlement_txn_id").withColumn(
            "rrn", F.col("settlement_rrn")
        )
        old_settlements = old_settlements.select(
            *schemas.SETTLEMENT.names, "ingested_time", *_LINE_POSITION_SCHEMA.names
        )
        pairs = join_payments_to_settlements(
            with_prior_state(
                _union_old_and_new(old_payments, payments, TRANSACTIONS), "payment_past"
            ),
            with_prior_state(
                _union_old_and_new(old_settlements, settlements, SETTLEMENTS),
                "settlement_past",
            ),
            carried=[
                *_LINE_POSITION_SCHEMA.names,
                "old_transactions",
                "old_settlements",
                "payment_past",
                "settlement_past",
            ],
        ).withColumn("past", F.coalesce("payment_past", "settlement_past"))
        columns = [*schemas.MATCHED.names, *_LINE_POSITION_SCHEMA.names, "past"]
        new_or_unmatched = pairs.filter(
            "(old_transactions AND old_settlements) IS NOT TRUE"
        ).select(columns)
        open_pairs = with_prior_state(
            open_rows.dropna(subset=["payment_txn_id", "settlement_txn_id"]), "past"
        )
        return new_or_unmatched.union(open_pairs.select(columns))

    def _pasts(self, open_rows: DataFrame) -> DataFrame:
        """Return each open id's prior state as a ``past`` struct of ``first_run`` and ``changed_runs`` by outcome."""
        first_run = F.min("first_run").alias("first_run")
        changed_runs = F.map_from_entries(
            F.collect_list(F.struct("reconciliation", "changed_run"))
        )
        return (
            self.table.aligned(open_rows)
            .groupBy("txn_id", "reconciliation")
            .agg(first_run, F.max("changed_run").alias("changed_run"))
            .groupBy("txn_id")
            .agg(F.struct(first_run, changed_runs.alias("changed_runs")).alias("past"))
        )

    def _final_rows_of(self, ids: DataFrame) -> DataFrame:
        """Return the final rows for ``ids``. Reused ids are rare, so find them first using only the id column."""
        final_rows = self.table.read_by_id().filter(
            F.col("reconciliation").isin(*_FINAL_OUTCOMES)
        )
        if not self.table.load_ids():
            return final_rows
        reused_ids = materialize(
            final_rows.select("txn_id").join(
                self.table.aligned(ids), "txn_id", "left_semi"
            )
        )
        if reused_ids.isEmpty():
            return final_rows.limit(0)
        return materialize(
            final_rows.join(self.table.aligned(reused_ids), "txn_id", "left_semi")
        )

    def _last_delivery(self) -> int | None:
        return max(map(int, self.table.load_ids()), default=None)

    def _open_rows(self) -> DataFrame:
        last_delivery_id = self._last_delivery()
        last_load = (
            self.table.read_load()
            if last_delivery_id is None
            else self.table.read_load(last_delivery_id)
        )
        return last_load.filter("is_open")


def _union_old_and_new(
    old_rows: DataFrame, new_rows: DataFrame, feed: Feed
) -> DataFrame:
    """Deduplicate a feed's existing gold rows by message or line, flag them ``old_<feed>`` and union the new rows."""
    flag_column = f"old_{feed.name}"
    deduplicated = old_rows.dropDuplicates(["txn_id", feed.container, feed.position])
    return deduplicated.withColumn(flag_column, F.lit(True)).union(
        new_rows.select(old_rows.columns).withColumn(flag_column, F.lit(False))
    )
