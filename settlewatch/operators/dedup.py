"""Deduplication within a batch. For deduplication across batches, see ``settlewatch.streaming.dedup``."""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from settlewatch.feeds import Feed
from settlewatch.operators.validation import get_valid_rows


def deduplicate_by_arrival(df: DataFrame, feed: Feed) -> DataFrame:
    """Return the earliest-arriving row for each ``txn_id``.

    Spark plans a filter on ``row_number`` as a per-key limit that also runs before the shuffle, so
    a heavily duplicated id shuffles only one row per task. Unlike ``min_by`` over a struct, this
    allows column pruning and leaves the rows sorted for the join on ``txn_id``.
    """
    rank = F.row_number().over(
        Window.partitionBy("txn_id").orderBy(*feed.arrival_order)
    )
    return (
        df.withColumn("arrival_rank", rank)
        .filter("arrival_rank = 1")
        .drop("arrival_rank")
    )


def clean(df: DataFrame, feed: Feed) -> DataFrame:
    """Validate, standardize and deduplicate a feed into silver rows, without dropping late data."""
    return deduplicate_by_arrival(get_valid_rows(df, feed), feed)


def with_processed_timestamp(df: DataFrame, run_time: datetime) -> DataFrame:
    """Add ``silver_processed_timestamp`` to silver payments, set to the time of the run that processed them."""
    return df.withColumn("silver_processed_timestamp", F.lit(run_time))
