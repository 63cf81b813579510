"""Latest state per payment, so that a final status replaces an earlier PENDING."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from settlewatch.schemas import INT, LONG, MONEY, STRING, TIMESTAMP, struct_of
from settlewatch.sources.warehouse import Warehouse
from settlewatch.streaming.sinks import process_available_batches

# Both structs start with the arrival-order fields, so min and max select the first and last message.
_FIRST_MESSAGE_SCHEMA = struct_of(
    msg_timestamp=TIMESTAMP, msg_partition=INT, msg_offset=LONG, status=STRING
)
_LAST_MESSAGE_SCHEMA = struct_of(
    _FIRST_MESSAGE_SCHEMA,
    npci_response_code=STRING,
    amount=MONEY,
    initiated_timestamp=TIMESTAMP,
)
_STATE_SCHEMA = struct_of(
    txn_id=STRING,
    first=_FIRST_MESSAGE_SCHEMA,
    last=_LAST_MESSAGE_SCHEMA,
    message_count=LONG,
)


class LatestStatus:
    """A merge-on-read table with one row per ``txn_id``, built from batches of valid messages in any order.

    The table covers the full history, so rewriting it for every batch would cause heavy write
    amplification. Only every ``rewrite_every``-th batch, starting with the first, triggers compaction
    into a new snapshot. Other batches are appended as changes and merged at read time.
    """

    def __init__(self, warehouse: Warehouse, rewrite_every: int = 20):
        self.snapshot = warehouse.snapshot_table(
            "latest_status_snapshot", _STATE_SCHEMA
        )
        self.changes = warehouse.append_table("latest_status_changes", _STATE_SCHEMA)
        self.rewrite_every = rewrite_every

    def update(self, standardized_df: DataFrame, run_id: str) -> None:
        """Merge all available input from a stream of valid, standardized messages."""

        def merge_batch(batch_df: DataFrame, batch_id: int) -> bool:
            if batch_id == self.snapshot.version() or self.changes.has_load(batch_id):
                return False
            if batch_id % self.rewrite_every:
                return self.changes.append(_merge_states(batch_df), batch_id, run_id)
            return self.snapshot.replace(
                _merge_states(*self._stored_parts(), batch_df), version=batch_id
            )

        message_states_df = standardized_df.select(
            "txn_id",
            F.struct(*_FIRST_MESSAGE_SCHEMA.names).alias("first"),
            F.struct(*_LAST_MESSAGE_SCHEMA.names).alias("last"),
            F.lit(1).alias("message_count"),
        )
        process_available_batches(message_states_df, self.snapshot, merge_batch)

    def read(self) -> DataFrame:
        """Return each payment's latest values, along with its first status and message count."""
        snapshot_df, *change_dfs = self._stored_parts()
        states_df = (
            _merge_states(snapshot_df, *change_dfs) if change_dfs else snapshot_df
        )
        return states_df.selectExpr(
            "txn_id",
            "last.status",
            "last.npci_response_code",
            "last.amount",
            "last.initiated_timestamp",
            "first.status AS first_status",
            "first.msg_timestamp AS first_seen",
            "last.msg_timestamp AS last_seen",
            "message_count",
        )

    def superseded(self) -> list[str]:
        """Return the paths of changes already compacted into the snapshot, for retention cleanup."""
        version = self.snapshot.version() or 0
        compacted_load_ids = [
            load_id for load_id in self.changes.load_ids() if int(load_id) < version
        ]
        return [folder.path for folder in self.changes.load_folders(compacted_load_ids)]

    def _stored_parts(self) -> list[DataFrame]:
        """Return the snapshot and any changes written after it."""
        version = self.snapshot.version()
        snapshot_df = self.snapshot.read(version)
        newer_load_ids = [
            load_id
            for load_id in self.changes.load_ids()
            if int(load_id) > (version or 0)
        ]
        return (
            [snapshot_df, self.changes.read_load(*newer_load_ids)]
            if newer_load_ids
            else [snapshot_df]
        )


def _merge_states(*dfs: DataFrame) -> DataFrame:
    states_df = reduce(DataFrame.union, dfs)
    return states_df.groupBy("txn_id").agg(
        F.min("first").alias("first"),
        F.max("last").alias("last"),
        F.sum("message_count").alias("message_count"),
    )
