"""Reference time, lazily computed layers and job replay helpers for a recorded period."""

from collections.abc import Iterator, Sequence
from datetime import UTC, datetime
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession

from settlewatch.feeds import SETTLEMENTS, TRANSACTIONS
from settlewatch.operators.dedup import clean, with_processed_timestamp
from settlewatch.operators.ingest import (
    decode_messages,
    parse_payloads,
    parse_settlement_lines,
)
from settlewatch.operators.reconcile import classify, join_payments_to_settlements
from settlewatch.plans.flows import Flows
from settlewatch.run import Run
from settlewatch.session import in_parallel
from settlewatch.sources.encoding import RAW_WRITE_OPTIONS, get_write_session
from settlewatch.sources.endpoint import Endpoint
from settlewatch.sources.recording import Recording, split_into_deliveries
from settlewatch.sources.scratch import create_scratch_folder
from settlewatch.sources.tables import AppendTable
from settlewatch.sources.warehouse import Warehouse

# End of the recorded period, and the cutoffs that split it into deliveries during a replay.
CLOCK = datetime(2024, 1, 30, 12, tzinfo=UTC)
DELIVERY_CUTOFFS = (
    datetime(2024, 1, 10, 12, tzinfo=UTC),
    datetime(2024, 1, 20, 12, tzinfo=UTC),
)

MESSAGES = "payment_messages"
LINES = "settlement_lines"
_ARRIVAL_TIME_COLUMNS = {
    MESSAGES: TRANSACTIONS.arrival_time,
    LINES: SETTLEMENTS.arrival_time,
}


def make_replay_run(run_no: int, run_time: datetime = CLOCK) -> Run:
    """Create a replay run with the ID ``run_<run_no>`` at ``run_time``."""
    return Run.at(f"run_{run_no}", run_time)


def create_scratch_warehouse(spark: SparkSession) -> Warehouse:
    """Create an empty temporary warehouse that lasts for the lifetime of the application."""
    return Warehouse(spark, create_scratch_folder(spark).path)


class Period(Recording):
    """A recording with scratch storage and lazy views of each layer as it would be after a single initial run."""

    clock = CLOCK

    def messages(self) -> DataFrame:
        """Return the rows of ``transactions_bronze``."""
        return decode_messages(self.read(MESSAGES))

    def parsed(self) -> DataFrame:
        """Return the rows of ``transactions_parsed``."""
        return parse_payloads(self.messages())

    def settlements_bronze(self, csv_only: bool = True) -> DataFrame:
        """Return the rows of ``settlements_bronze``."""
        return parse_settlement_lines(self.read(LINES), csv_only)

    def payments(self) -> DataFrame:
        """The rows of ``transactions_silver``."""
        return with_processed_timestamp(clean(self.parsed(), TRANSACTIONS), self.clock)

    def settlements(self, csv_only: bool = True) -> DataFrame:
        """Return the rows of ``settlements_silver``."""
        return clean(self.settlements_bronze(csv_only), SETTLEMENTS)

    def matched(self) -> DataFrame:
        """Return the rows of ``reconciled`` before classification."""
        return join_payments_to_settlements(self.payments(), self.settlements())

    def reconciled(self) -> DataFrame:
        """Return the rows of ``reconciled``."""
        return classify(self.matched(), self.clock)

    def log(self) -> DataFrame:
        """Return the run log events."""
        return self.read("run_events")

    def batch_reports(self) -> DataFrame:
        """Return the micro-batch progress reports of the streaming queries."""
        return self.read("batch_progress")

    def schedule(self) -> DataFrame:
        """Return the ``run_id`` and ``run_date`` of every job run."""
        return self.read("job_runs")

    def history(self) -> DataFrame:
        """Return the rows of ``run_metrics``."""
        return self.read("run_history")

    def messages_stream(self) -> DataFrame:
        """Return the rows of ``transactions_bronze`` as a stream."""
        return decode_messages(self.read_stream(MESSAGES))

    def parsed_stream(self) -> DataFrame:
        """Return the rows of ``transactions_parsed`` as a stream."""
        return parse_payloads(self.messages_stream())

    def settlements_bronze_stream(self) -> DataFrame:
        """Return the rows of ``settlements_bronze`` as a stream."""
        return parse_settlement_lines(self.read_stream(LINES))

    @cached_property
    def warehouse(self) -> Warehouse:
        """The scratch warehouse that jobs write to when replaying the period."""
        return create_scratch_warehouse(self.spark)

    @cached_property
    def flows(self) -> Flows:
        """The flows for a single run on the scratch warehouse, as of the end of the period."""
        return Flows(self.warehouse, make_replay_run(1))

    def bulk_load(self, dfs_by_table: dict[AppendTable, DataFrame]) -> None:
        """Load scratch warehouse tables directly, for jobs that use them as input."""
        run_id = self.flows.run.run_id
        in_parallel(
            self.spark,
            *[
                partial(table.append, df, "bulk", run_id)
                for table, df in dfs_by_table.items()
            ],
        )

    def store_silver(self, csv_only: bool = True) -> None:
        """Bulk load both silver tables."""
        silver = self.warehouse.silver
        self.bulk_load(
            {
                silver(TRANSACTIONS): self.payments(),
                silver(SETTLEMENTS): self.settlements(csv_only),
            }
        )

    def replay(
        self, tables: Sequence[str], cutoffs: Sequence[datetime] = DELIVERY_CUTOFFS
    ) -> Iterator[tuple[Run, list[Endpoint]]]:
        """Append the tables to source directories one delivery at a time, yielding a run and the sources after each."""
        recording = Recording(get_write_session(self.spark), self.folder.path)
        sources = [
            Endpoint.parquet(
                create_scratch_folder(self.spark).path, **RAW_WRITE_OPTIONS
            )
            for _ in tables
        ]
        splits = [
            split_into_deliveries(
                recording.read(table), _ARRIVAL_TIME_COLUMNS[table], cutoffs
            )
            for table in tables
        ]
        for run_no, run_time in enumerate([*cutoffs, self.clock], start=1):
            in_parallel(
                self.spark,
                *[
                    partial(source.append, next(dfs))
                    for source, dfs in zip(sources, splits)
                ],
            )
            yield make_replay_run(run_no, run_time), sources

    def replay_and_idle(self) -> Iterator[tuple[Run, list[Endpoint]]]:
        """Replay both feeds, then yield one more run with no new data."""
        for run, sources in self.replay([MESSAGES, LINES]):
            yield run, sources
        yield make_replay_run(len(DELIVERY_CUTOFFS) + 2), sources
