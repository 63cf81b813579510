"""The first valid transaction and settlement record per payment, however late they arrive.

The live tables read these instead of silver, whose watermark drops late rows and lets expired IDs reappear.
"""

from pyspark.sql import DataFrame

from settlewatch import schemas
from settlewatch.feeds import SETTLEMENTS, TRANSACTIONS, Feed
from settlewatch.operators.dedup import clean
from settlewatch.run import Run
from settlewatch.sources.warehouse import Warehouse
from settlewatch.streaming.sinks import process_available_batches

_SCHEMAS = {
    TRANSACTIONS.name: schemas.FIRST_PAYMENTS,
    SETTLEMENTS.name: schemas.drop_fields(schemas.SETTLEMENT, "rrn"),
}


class FirstRows:
    """A narrow table with one row per ID, deduplicated over the feed's full history."""

    def __init__(self, warehouse: Warehouse, feed: Feed):
        self.feed = feed
        self.table = warehouse.bucketed_table(f"first_{feed.name}", _SCHEMAS[feed.name])

    def update(self, typed_df: DataFrame, run: Run) -> None:
        """Process all available typed rows from the feed's stream, appending the first valid row per new ID."""
        process_available_batches(
            typed_df,
            self.table,
            lambda batch_df, batch_id: self.table.append(
                self.unseen(batch_df), batch_id, run.run_id
            ),
        )

    def unseen(self, typed_df: DataFrame) -> DataFrame:
        """Return the first valid row for each ID not yet in the table. Only ``typed_df`` is shuffled."""
        return self.table.unmatched(clean(typed_df, self.feed))
