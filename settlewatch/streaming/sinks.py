"""Exactly-once streaming sinks for warehouse tables."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from settlewatch.operators.merge import upsert
from settlewatch.sources.encoding import enable_int64_timestamps
from settlewatch.sources.tables import AppendTable, SnapshotTable, Table

BatchWriter = Callable[[DataFrame, int], bool]


def process_available_batches(
    stream_df: DataFrame,
    table: Table,
    write_fn: BatchWriter,
    output_mode: str = "append",
) -> StreamingQuery:
    """Call ``write_fn`` on each available micro-batch and return the terminated query.

    After an interruption, Spark replays the last batch with the same ID. ``write_fn`` must be
    idempotent: for a batch it has already written, it must change nothing and return False.
    """

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        # A streaming query runs in a clone of the session that started it.
        enable_int64_timestamps(batch_df.sparkSession)
        if not write_fn(batch_df, batch_id):
            # Force evaluation: stateful operators commit their state only when the batch is computed.
            batch_df.write.format("noop").mode("append").save()

    query = (
        stream_df.writeStream.queryName(table.location.path)
        .outputMode(output_mode)
        .option("checkpointLocation", table.checkpoint)
        .trigger(availableNow=True)
        .foreachBatch(write_batch)
        .start()
    )
    query.awaitTermination()
    return query


def append_stream(
    stream_df: DataFrame, table: AppendTable, run_id: str, sparse: bool = False
) -> StreamingQuery:
    """Append all available rows to a table, tagged with the run ID.

    Args:
        sparse: Whether the stream filters out most of its input. If so, rows are rebalanced before
            writing to avoid producing one small file per scan task.
    """

    def append_batch(batch_df: DataFrame, batch_id: int) -> bool:
        return table.append(
            batch_df.hint("rebalance") if sparse else batch_df, batch_id, run_id
        )

    return process_available_batches(stream_df, table, append_batch)


def upsert_stream(
    aggregate_df: DataFrame, table: SnapshotTable, keys: Sequence[str]
) -> StreamingQuery:
    """Keep a table in sync with a streaming aggregate by upserting the groups updated in each batch."""

    def upsert_batch(updates_df: DataFrame, batch_id: int) -> bool:
        return table.replace(upsert(table.read(), updates_df, keys), version=batch_id)

    return process_available_batches(
        aggregate_df, table, upsert_batch, output_mode="update"
    )
