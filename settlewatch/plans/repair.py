"""Backfill silver with rows rejected for formatting or late arrival. Existing silver rows are never modified."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from settlewatch.feeds import TRANSACTIONS, Feed
from settlewatch.operators.dedup import clean, with_processed_timestamp
from settlewatch.run import Run
from settlewatch.sources.warehouse import Warehouse

# Id prefix of the silver loads that contain repaired payments.
REPAIR_LOADS = "replay-"

_REPAIRED_COLUMNS = ("status", "channel", "txn_type")


def replay_quarantined(warehouse: Warehouse, run: Run) -> DataFrame:
    """Insert and return the quarantined payments that are valid once trimmed and upper-cased.

    The quarantine table is left unchanged as an audit trail of the original data.
    """
    quarantined = warehouse.transactions_quarantine.read()
    repaired = quarantined.withColumns(
        {name: F.upper(F.trim(name)) for name in _REPAIRED_COLUMNS}
    )
    return _insert_missing(
        warehouse, TRANSACTIONS, repaired, f"{REPAIR_LOADS}{run.run_id}", run
    )


def recover_late(warehouse: Warehouse, feed: Feed, run: Run) -> DataFrame:
    """Insert and return the first valid row of each id that is missing from silver because of the watermark.

    Until they are recovered, their counterparts appear in gold as orphans or as unsettled. This scans the
    feed's full history, so it is meant for occasional use, such as after a producer's clock has skewed ahead.
    """
    return _insert_missing(
        warehouse, feed, warehouse.typed(feed).read(), f"late-{run.run_id}", run
    )


def _insert_missing(
    warehouse: Warehouse, feed: Feed, typed_rows: DataFrame, load_id: str, run: Run
) -> DataFrame:
    silver = warehouse.silver(feed)
    missing_rows = clean(typed_rows, feed).join(silver.read(), "txn_id", "left_anti")
    silver.append(
        with_processed_timestamp(missing_rows, run.clock), load_id, run.run_id
    )
    return silver.read_load(load_id)
