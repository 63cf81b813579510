"""Input and output row counts for each micro-batch of the jobs' streaming queries."""

import json
from datetime import UTC, datetime

from pyspark.sql import DataFrame

from settlewatch import schemas
from settlewatch.sources.location import Location, escape_path_segment
from settlewatch.sources.tables import AppendTable, empty_frame


class BatchReports:
    """Progress reports in the ``BATCH_PROGRESS`` schema, stored as one small JSON file per batch.

    Spark's progress events are unsuitable: they arrive late, can be lost in a crash, and have no row
    counts for these sinks. Each report is keyed by its batch and written before the batch commits,
    so no report is lost on shutdown and replays are idempotent.
    """

    def __init__(self, location: Location):
        self.location = location

    def read(self) -> DataFrame:
        """Read all recorded reports."""
        spark = self.location.spark
        if not self.location.exists():
            return empty_frame(spark, schemas.BATCH_PROGRESS)
        return spark.read.schema(schemas.BATCH_PROGRESS).json(
            self.location.path, recursiveFileLookup=True
        )

    def record(
        self,
        table: AppendTable,
        batch_id: int,
        source: str,
        rows_read: int | None = None,
    ) -> None:
        """Record a stored load under the run that wrote it. ``rows_read`` defaults to the output row count."""
        run_id = table.run_of(batch_id)
        report_file = self._folder(run_id) / f"{table.name}.{batch_id}"
        if report_file.exists():
            return
        rows_written = table.read_load(batch_id).count()
        report = {
            "run_id": run_id,
            "query_name": table.name,
            "batch_id": batch_id,
            "batch_time": datetime.now(UTC).isoformat(),
            "sources": [
                {
                    "description": source,
                    "num_input_rows": rows_written if rows_read is None else rows_read,
                }
            ],
            "num_output_rows": rows_written,
        }
        staging_file = report_file.parent.draft()
        staging_file.write_text(json.dumps(report) + "\n")
        staging_file.rename_to(report_file)

    def rows_written(self, run_id: str, table: AppendTable) -> int:
        """Return the number of rows appended to a table across all batches of a run."""
        folder = self._folder(run_id)
        prefix = f"{table.name}."
        reports = (
            json.loads((folder / f"{prefix}{batch_id}").read_text())
            for batch_id in folder.names(prefix)
        )
        return sum(report["num_output_rows"] for report in reports)

    def _folder(self, run_id: str) -> Location:
        return self.location / f"run-{escape_path_segment(run_id)}"
