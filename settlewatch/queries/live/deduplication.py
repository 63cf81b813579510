"""Streaming deduplication with watermarks, replaying the period in three deliveries."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from settlewatch import schemas
from settlewatch.feeds import FEEDS, SETTLEMENTS, TRANSACTIONS, Feed
from settlewatch.operators.ingest import decode_messages
from settlewatch.plans.flows import Flows
from settlewatch.plans.repair import recover_late
from settlewatch.queries.period import LINES, MESSAGES, Period, make_replay_run
from settlewatch.session import in_parallel
from settlewatch.sources.messages import read_messages


def stream_dedup_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the messages that each of three runs appends to silver, using the 20-minute watermark."""
    deduped = _replay_into_silver(Period(spark, data_dir), TRANSACTIONS)
    return deduped.select(
        "run_no",
        "txn_id",
        "status",
        "amount",
        "initiated_timestamp",
        "msg_partition",
        "msg_offset",
    )


def stream_dedup_settlements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the settlements that each of three runs appends to silver, using the one-day watermark."""
    deduped = _replay_into_silver(Period(spark, data_dir), SETTLEMENTS)
    return deduped.select("run_no", *schemas.SETTLEMENT.names, "file_name", "line_no")


def recover_late_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay three runs, then backfill silver with the payments and settlements dropped by the watermarks."""

    def recover_feed(feed: Feed) -> DataFrame:
        period = Period(spark, data_dir)
        _replay_into_silver(period, feed)
        return recover_late(period.warehouse, feed, make_replay_run(4)).select(
            F.lit(feed.name).alias("source"),
            "txn_id",
            F.col(feed.status).alias("status"),
            F.col(feed.amount).alias("amount"),
            F.col(feed.event_time).alias("event_time"),
            F.col(feed.arrival_time).alias("arrival_time"),
        )

    payments, settlements = in_parallel(
        spark, *[partial(recover_feed, feed) for feed in FEEDS]
    )
    return payments.union(settlements)


def _replay_into_silver(period: Period, feed: Feed) -> DataFrame:
    """Process each delivery of a feed into silver and return the silver rows with their run number."""
    warehouse = period.warehouse
    for run, (source,) in period.replay([MESSAGES if feed is TRANSACTIONS else LINES]):
        flows = Flows(warehouse, run)
        if feed is TRANSACTIONS:
            flows.parse(decode_messages(read_messages(period.spark, source)))
        else:
            flows.load_settlements(source)
        flows.clean(feed, warehouse.typed(feed).read_stream())
    run_no = F.substring_index("load_run_id", "_", -1).cast("int")
    return warehouse.silver(feed).read_stamped().withColumn("run_no", run_no)
