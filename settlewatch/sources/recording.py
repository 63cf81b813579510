"""Recorded data for a time period: topic messages, settlement files and job metadata as Parquet tables."""

from collections.abc import Iterator, Sequence
from datetime import datetime
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from settlewatch import schemas
from settlewatch.sources.endpoint import Endpoint
from settlewatch.sources.location import Location, escape_glob

TABLES = {
    "payment_messages": schemas.MESSAGES,
    "settlement_lines": schemas.SETTLEMENT_LINES,
    "job_runs": schemas.JOB_RUNS,
    "run_events": schemas.RUN_EVENTS,
    "batch_progress": schemas.BATCH_PROGRESS,
    "run_history": schemas.RUN_METRICS,
    "metric_updates": schemas.METRIC_UPDATES,
}


class Recording:
    """A folder that stores each table in ``TABLES`` as a file or folder named ``<table>.parquet``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = Location(spark, str(folder))

    def read(self, table_name: str) -> DataFrame:
        """Read a table as a batch DataFrame."""
        return self.spark.read.schema(TABLES[table_name]).parquet(
            self._glob(table_name)
        )

    def read_stream(self, table_name: str) -> DataFrame:
        """Read a table as a stream."""
        return self.source(table_name).read_stream(self.spark, TABLES[table_name])

    def source(self, table_name: str) -> Endpoint:
        """Return an endpoint for using a table as a job's source."""
        return Endpoint.parquet(self._glob(table_name))

    def _glob(self, table_name: str) -> str:
        # A stream accepts a single file only if the path is a glob, hence the braces.
        folder = escape_glob(self.folder.path.rstrip("/"))
        return f"{folder}/{{{table_name}.parquet}}"


def split_into_deliveries(
    df: DataFrame, time_column: str, cutoffs: Sequence[datetime]
) -> Iterator[DataFrame]:
    """Yield the rows in each (previous cutoff, cutoff] interval, followed by the rows after the last cutoff."""
    for start, end in pairwise([None, *cutoffs, None]):
        delivery_df = df if start is None else df.filter(F.col(time_column) > start)
        yield (
            delivery_df
            if end is None
            else delivery_df.filter(F.col(time_column) <= end)
        )
