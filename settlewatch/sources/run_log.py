"""The run log: a folder of JSON events that jobs append to and monitoring reads in batch or streaming mode."""

import hashlib
import json
from datetime import UTC, datetime
from itertools import pairwise

from pyspark.sql import DataFrame

from settlewatch import schemas
from settlewatch.sources.endpoint import Endpoint
from settlewatch.sources.location import Location, escape_path_segment
from settlewatch.sources.tables import empty_frame

RUN_STARTED = "create_update"
FLOW_PROGRESS = "flow_progress"

# An event's row count is a 32-bit integer, so larger writes are split across several events.
_MAX_ROWS_PER_EVENT = 2**31 - 1


class RunLog:
    """Events in the ``RUN_EVENTS`` schema, stored as one small file per event.

    File names are derived from the event content, so logging is idempotent when a run is retried.
    Events are written synchronously, so the log is complete when a run ends.
    """

    def __init__(self, location: Location):
        self.location = location

    def read(self, run_id: str | None = None) -> DataFrame:
        """Read all events, or only those for ``run_id`` if given."""
        folder = self.location if run_id is None else self._folder(run_id)
        if not folder.exists():
            return empty_frame(folder.spark, schemas.RUN_EVENTS)
        return folder.spark.read.schema(schemas.RUN_EVENTS).json(
            folder.path, recursiveFileLookup=True
        )

    def read_stream(self) -> DataFrame:
        """Read the events as a stream."""
        source = Endpoint(
            "json",
            {"path": self.location.make_folder().path, "recursiveFileLookup": "true"},
        )
        return source.read_stream(self.location.spark, schemas.RUN_EVENTS)

    def run_started(self, run_id: str) -> None:
        """Log the start of a run."""
        self._append(run_id, None, "started", RUN_STARTED, {})

    def flow_started(self, run_id: str, flow: str) -> None:
        """Log that a run has started writing a table."""
        self._append(
            run_id, flow, f"{flow}.started", FLOW_PROGRESS, {"status": "STARTING"}
        )

    def flow_completed(self, run_id: str, flow: str, total_rows: int) -> None:
        """Log that a run has written ``total_rows`` to a table, including earlier attempts.

        Only rows not already reported by an earlier attempt are logged.
        """
        prefix = f"{flow}.completed."
        logged_rows = max(map(int, self._folder(run_id).names(prefix)), default=0)
        subtotals = [
            logged_rows,
            *range(logged_rows + _MAX_ROWS_PER_EVENT, total_rows, _MAX_ROWS_PER_EVENT),
            total_rows,
        ]
        for previous_total, current_total in pairwise(subtotals):
            progress = {
                "status": "COMPLETED",
                "metrics": {"num_output_rows": current_total - previous_total},
            }
            self._append(
                run_id, flow, f"{prefix}{current_total}", FLOW_PROGRESS, progress
            )

    def _folder(self, run_id: str) -> Location:
        return self.location / f"run-{escape_path_segment(run_id)}"

    def _append(
        self,
        run_id: str,
        flow: str | None,
        file_name: str,
        event_type: str,
        details: dict,
    ) -> None:
        folder = self._folder(run_id)
        if (folder / file_name).exists():
            return
        digest = hashlib.sha256(f"{folder.name}/{file_name}".encode()).digest()
        event = {
            "event_id": int.from_bytes(digest[:8], signed=True),
            "event_type": event_type,
            "event_time": datetime.now(UTC).isoformat(),
            "origin": {"update_id": run_id, "flow_name": flow},
            "details": json.dumps({event_type: details}),
        }
        staging_file = folder.draft()
        staging_file.write_text(json.dumps(event) + "\n")
        staging_file.rename_to(folder / file_name)
