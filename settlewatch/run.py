"""Job run metadata: run ID, start time and as-of time."""

from dataclasses import dataclass
from datetime import datetime
from typing import Self

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class Run:
    """A single job run. Rerunning a job with the same ``run_id`` is a retry.

    Attributes:
        run_id: Identifier written to every row the run appends, and the key for its metrics.
        run_date: Start time of the run.
        clock: As-of time for evaluating SLAs. Jobs never use the wall clock for this, so past
            runs are reproducible.
    """

    run_id: str
    run_date: datetime
    clock: datetime

    def __post_init__(self) -> None:
        if not self.run_id:
            raise ValueError("run_id must not be empty")
        if self.run_date.tzinfo is None or self.clock.tzinfo is None:
            raise ValueError("run_date and clock must carry a time zone")

    @classmethod
    def at(cls, run_id: str, timestamp: datetime) -> Self:
        """Create a run that uses ``timestamp`` as both its start time and its as-of time."""
        return cls(run_id, timestamp, timestamp)

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Return a single-row DataFrame with ``run_id`` and ``run_date``."""
        return spark.sql(
            "SELECT ? AS run_id, ? AS run_date", [self.run_id, self.run_date]
        )
