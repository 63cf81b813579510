"""Deduplication across batches and runs, keeping the first valid row per payment.

The semantics follow ``dropDuplicatesWithinWatermark``, but that operator is unsuitable here: it keeps
an arbitrary duplicate within a batch, although PENDING and SUCCESS rows reconcile differently, and
it shuffles all rows of a hot key to one task. Instead, each batch is deduplicated by arrival order
and anti-joined with recent silver rows, which serve as the deduplication state.
"""

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from settlewatch.feeds import Feed
from settlewatch.functions.times import shift, to_micros
from settlewatch.operators.dedup import clean, with_processed_timestamp
from settlewatch.operators.validation import is_valid
from settlewatch.run import Run
from settlewatch.session import in_parallel
from settlewatch.sources.tables import AppendTable

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class _DedupState:
    """State from earlier batches: the watermark and the silver rows to deduplicate against."""

    watermark: Column | None
    remembered: DataFrame | None


class SilverWriter:
    """Validates, standardizes and deduplicates a feed into its silver table, with bounded state.

    A batch's watermark is the maximum event time of valid rows in earlier batches, truncated to
    milliseconds, minus the feed's ``delay``. Rows at or before it are dropped as late. An ID expires
    from the state once its stored row is at least ``delay`` older than the watermark.

    Args:
        admissions: Audit table with one row per batch, holding its watermark and its input and late-row counts.
    """

    def __init__(
        self, feed: Feed, silver: AppendTable, admissions: AppendTable, run: Run
    ):
        self.feed = feed
        self.silver = silver
        self.admissions = admissions
        self.run = run

    def admit(self, batch_df: DataFrame, batch_id: int) -> int:
        """Idempotently append a typed batch's new rows to silver and return the input row count."""
        state = self._memory(batch_id)
        watermark = F.lit(state.watermark).cast("timestamp")
        event_time = F.col(self.feed.event_time)
        is_valid_row = is_valid(self.feed)
        is_late = F.coalesce(event_time <= watermark, F.lit(False))
        deduped_df = with_processed_timestamp(
            clean(batch_df.filter(~is_late), self.feed), self.run.clock
        )
        new_df = (
            deduped_df
            if state.remembered is None
            else deduped_df.join(state.remembered, "txn_id", "left_anti")
        )
        audit_df = batch_df.agg(
            F.lit(batch_id).cast("long").alias("batch_id"),
            watermark.alias("watermark"),
            F.max(F.when(is_valid_row, event_time)).alias("newest_event_time"),
            F.count("*").alias("read_rows"),
            F.count_if(is_valid_row).alias("valid_rows"),
            F.count_if(is_valid_row & is_late).alias("late_rows"),
        )

        def write_audit() -> int:
            self.admissions.append(audit_df, batch_id, self.run.run_id)
            read_rows, late_rows = (
                self.admissions.read_load(batch_id)
                .select("read_rows", "late_rows")
                .first()
            )
            logger.info(
                "run %s, batch %d: %d %s dropped as late",
                self.run.run_id,
                batch_id,
                late_rows,
                self.feed.name,
            )
            return read_rows

        # Both writes depend only on earlier batches, so either can be retried independently after a failure.
        return in_parallel(
            self.silver.spark,
            write_audit,
            lambda: self.silver.append(new_df, batch_id, self.run.run_id),
        )[0]

    def _memory(self, batch_id: int) -> _DedupState:
        load_ids = self.silver.load_ids()
        if not load_ids:
            return _DedupState(None, None)

        delay_micros = to_micros(self.feed.delay)
        prior_batches_df = (
            self.admissions.read()
            .filter(F.col("batch_id") < batch_id)
            .dropna(subset="newest_event_time")
        )
        # Safe to collect: one small row per earlier run.
        max_time_by_batch = dict(
            prior_batches_df.selectExpr(
                "string(batch_id)", "unix_micros(newest_event_time)"
            ).collect()
        )
        if not max_time_by_batch:
            return _DedupState(None, self.silver.read_load(*load_ids))

        watermark_micros = max(max_time_by_batch.values()) // 1000 * 1000 - delay_micros
        # Skip file listing for batches whose IDs have all expired. Non-batch loads are always included.
        recent_load_ids = [
            load_id
            for load_id in load_ids
            if max_time_by_batch.get(load_id, watermark_micros)
            > watermark_micros - delay_micros
        ]
        watermark = F.timestamp_micros(F.lit(watermark_micros))
        is_unexpired = F.col(self.feed.event_time) > shift(watermark, -self.feed.delay)
        return _DedupState(
            watermark, self.silver.read_load(*recent_load_ids).filter(is_unexpired)
        )
