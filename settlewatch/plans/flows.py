"""Bronze, silver and gold layer flows. Each flow updates one table and is safe to retry."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from settlewatch import schemas
from settlewatch.feeds import SETTLEMENTS, TRANSACTIONS, Feed
from settlewatch.operators.ingest import (
    decode_messages,
    in_csv_file,
    parse_payloads,
    parse_settlement_lines,
)
from settlewatch.operators.reconcile import Sla, reconcile
from settlewatch.operators.validation import (
    get_valid_rows,
    get_quarantined_rows,
    get_undecided_rows,
)
from settlewatch.run import Run
from settlewatch.session import in_parallel
from settlewatch.sources.encoding import get_write_session
from settlewatch.sources.endpoint import Endpoint
from settlewatch.sources.landing import LandingFolder, read_files, register_new_files
from settlewatch.sources.messages import read_messages
from settlewatch.sources.settlement_files import SettlementSource, describe_source
from settlewatch.sources.tables import AppendTable
from settlewatch.sources.warehouse import Warehouse
from settlewatch.streaming.dedup import SilverWriter
from settlewatch.streaming.sinks import append_stream, process_available_batches

_Step = Callable[[DataFrame], DataFrame]
_BatchWriter = Callable[[DataFrame, int], int | None]

# Parsing is expensive relative to input size. With one task per core, one extra task would double the runtime.
_PARSE_TASKS_PER_CORE = 4


class Flows:
    """Pipeline flows for a single run against a warehouse.

    Streaming flows checkpoint their offsets, so every run must pass a stream from the same source.
    An optional stream defaults to the warehouse's own table, which is cheaper to read through the default.
    Each batch written to a layer table is recorded in ``batch_progress``.
    """

    def __init__(self, warehouse: Warehouse, run: Run):
        self.warehouse = warehouse
        self.run = run

    def load_messages(self, source: Endpoint) -> None:
        """Decode new messages and append them to ``transactions_bronze``."""

        def decode_and_sanitize(messages: DataFrame) -> DataFrame:
            return decode_messages(messages).withColumn(
                "msg_value", F.make_valid_utf8("msg_value")
            )

        stream = read_messages(
            self.warehouse.spark, source.in_batches(self.warehouse.batch_bytes)
        )
        self._convert(
            stream,
            decode_and_sanitize,
            self.warehouse.transactions_bronze,
            "payment messages",
        )

    def load_settlements(self, source: SettlementSource, csv_only: bool = True) -> None:
        """Parse the data lines of new files, rescuing malformed values, and append them to ``settlements_bronze``.

        With ``csv_only``, non-CSV files in a landing folder are never opened.
        """
        warehouse = self.warehouse
        is_folder = isinstance(source, LandingFolder)
        if is_folder:
            files = source.files(warehouse.spark)
            selected_files = files.filter(in_csv_file()) if csv_only else files
            register_new_files(
                selected_files,
                warehouse.settlement_files,
                warehouse.batch_bytes,
                self.run.run_id,
            )
            # Each registry file lists the inputs of one batch, and a micro-batch always reads at least one file.
            stream = warehouse.settlement_files.read_stream(batch_bytes=1)
        else:
            stream = source.in_batches(warehouse.batch_bytes).read_stream(
                warehouse.spark, schemas.SETTLEMENT_LINES
            )

        def parse_batch(batch: DataFrame) -> DataFrame:
            return parse_settlement_lines(
                read_files(batch) if is_folder else batch, csv_only
            )

        self._convert(
            stream,
            parse_batch,
            warehouse.settlements_bronze,
            describe_source(warehouse.spark, source),
        )

    def parse(self, bronze_stream: DataFrame | None = None) -> None:
        """Parse a stream of bronze messages into ``transactions_parsed``, so each payload is parsed only once."""
        bronze_table = self.warehouse.transactions_bronze
        parsed_table = self.warehouse.transactions_parsed

        def parse_files(batch: DataFrame) -> DataFrame:
            min_partitions = (
                _PARSE_TASKS_PER_CORE
                * batch.sparkSession.sparkContext.defaultParallelism
            )
            batch.sparkSession.conf.set(
                "spark.sql.files.minPartitionNum", min_partitions
            )
            return parse_payloads(bronze_table.read_files(batch))

        if bronze_stream is None:
            self._convert(
                bronze_table.file_stream(self.warehouse.batch_bytes),
                parse_files,
                parsed_table,
                bronze_table.name,
            )
        else:
            self._convert(
                bronze_stream, parse_payloads, parsed_table, bronze_table.name
            )

    def standardize(self, parsed_stream: DataFrame) -> None:
        """Append a stream's valid messages, including duplicates, to ``transactions_standardized``."""
        table = self.warehouse.transactions_standardized
        self._select(
            TRANSACTIONS,
            parsed_stream,
            lambda batch: get_valid_rows(batch, TRANSACTIONS),
            table,
        )

    def quarantine(self, feed: Feed, stream: DataFrame | None = None) -> None:
        """Append rows that fail validation to the feed's quarantine table, rebalancing to avoid small files."""
        table = self.warehouse.quarantine(feed)
        self._select(
            feed,
            stream,
            lambda batch: get_quarantined_rows(batch, feed).hint("rebalance"),
            table,
        )

    def clean(self, feed: Feed, stream: DataFrame | None = None) -> None:
        """Append each payment's first valid row to the feed's silver table, dropping late rows.

        Each batch advances the watermark, so the stream should deliver all of a run's data in a single batch.
        """
        writer = SilverWriter(
            feed, self.warehouse.silver(feed), self.warehouse.admissions(feed), self.run
        )
        self._drain_typed(feed, stream, writer.admit, writer.silver)

    def collect_undecided(
        self, parsed_stream: DataFrame, settlement_stream: DataFrame
    ) -> None:
        """Append rows from both streams that qualify for neither silver nor quarantine to ``undecided_rows``."""
        rows = get_undecided_rows(parsed_stream, TRANSACTIONS).unionByName(
            get_undecided_rows(settlement_stream, SETTLEMENTS)
        )
        append_stream(rows, self.warehouse.undecided_rows, self.run.run_id, sparse=True)

    def reconciled(
        self, sla: Sla = Sla.ROLLING, spark: SparkSession | None = None
    ) -> DataFrame:
        """Reconcile the silver tables as of the run's clock. Identical bucketing avoids a shuffle."""
        payments = self.warehouse.transactions_silver
        settlements = self.warehouse.settlements_silver
        return reconcile(
            payments.read_by_id(spark),
            settlements.read_by_id(spark),
            self.run.clock,
            sla,
        )

    def replace_gold(self, sla: Sla = Sla.ROLLING) -> None:
        """Overwrite ``reconciled`` with the reconciliation result."""
        gold = self.reconciled(sla, get_write_session(self.warehouse.spark))
        self.warehouse.reconciled.replace(gold, run_id=self.run.run_id)

    def append_gold(self, sla: Sla = Sla.CALENDAR) -> None:
        """Append the reconciliation result to ``reconciled_by_run``, which keeps one result per run."""
        gold = self.reconciled(sla, get_write_session(self.warehouse.spark))
        self.warehouse.reconciled_by_run.append(gold, self.run.run_id, self.run.run_id)

    def _convert(
        self, stream: DataFrame, transform: _Step, table: AppendTable, source: str
    ) -> None:
        """Run a flow that transforms and writes every input record."""

        def write_batch(batch: DataFrame, batch_id: int) -> None:
            table.append(transform(batch), batch_id, self.run.run_id)

        self._drain(stream, write_batch, table, source)

    def _select(
        self, feed: Feed, stream: DataFrame | None, transform: _Step, table: AppendTable
    ) -> None:
        """Run a flow that writes a filtered subset of a feed's rows."""

        def write_batch(batch: DataFrame, batch_id: int) -> int:
            actions = batch.count, lambda: table.append(
                transform(batch), batch_id, self.run.run_id
            )
            return in_parallel(table.spark, *actions)[0]

        self._drain_typed(feed, stream, write_batch, table, self.warehouse.batch_bytes)

    def _drain_typed(
        self,
        feed: Feed,
        stream: DataFrame | None,
        write_batch: _BatchWriter,
        table: AppendTable,
        batch_bytes: int | None = None,
    ) -> None:
        """Process a stream of a feed's typed rows, defaulting to its typed table in batches of ``batch_bytes``."""
        source_table = self.warehouse.typed(feed)

        def write_file_batch(batch: DataFrame, batch_id: int) -> int | None:
            return write_batch(source_table.read_files(batch), batch_id)

        if stream is None:
            self._drain(
                source_table.file_stream(batch_bytes),
                write_file_batch,
                table,
                source_table.name,
            )
        else:
            self._drain(stream, write_batch, table, source_table.name)

    def _drain(
        self,
        stream: DataFrame,
        write_batch: _BatchWriter,
        table: AppendTable,
        source: str,
    ) -> None:
        """Write each batch of a stateless stream and record its progress.

        ``write_batch`` returns the input row count if it filters out rows.
        """

        def write_and_report(batch: DataFrame, batch_id: int) -> bool:
            self.warehouse.batch_progress.record(
                table, batch_id, source, write_batch(batch, batch_id)
            )
            return True

        process_available_batches(stream, table, write_and_report)
