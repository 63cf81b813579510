"""Table catalog for a single deployment."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from settlewatch import schemas
from settlewatch.feeds import TRANSACTIONS, Feed
from settlewatch.sources.batch_reports import BatchReports
from settlewatch.sources.buckets import BucketedTable
from settlewatch.sources.location import Location
from settlewatch.sources.run_log import RunLog
from settlewatch.sources.tables import AppendTable, RawTable, SnapshotTable

BATCH_BYTES = 256 << 30

# These tables cannot be recomputed from bronze, so they are preserved across rebuilds.
_CROSS_GENERATION_TABLES = {
    "transactions_bronze",
    "settlements_bronze",
    "settlement_files",
    "reconciled_by_run",
    "run_log",
    "batch_progress",
    "run_status",
    "run_metrics",
    "baseline_runs",
    "baseline_statistics",
    "scored_metrics",
    "latest_findings",
    "latest_summary",
    "metric_alerts",
}
_GENERATION_PREFIX = "generation-"
_ADOPTED_PREFIX = "_adopted-"


class Warehouse:
    """A directory on shared storage with one subdirectory per table. Tables are created on first write.

    The tables downstream of bronze form a generation. The first is stored in the root directory. A rebuild
    writes the next generation to a subdirectory and activates it once complete.

    Args:
        batch_bytes: Approximate input size per micro-batch, for streams whose results do not depend on batching.
        generation: The generation to open. Defaults to the most recently activated one.

    Attributes:
        tables: Tables by name, including those registered later by jobs.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        batch_bytes: int = BATCH_BYTES,
        generation: str | None = None,
    ):
        self.spark = spark
        self.root = Location(spark, root)
        self.batch_bytes = batch_bytes
        self.generation = generation or max(
            self.root.names(_ADOPTED_PREFIX), default=None
        )
        self._derived = (
            self.root / f"{_GENERATION_PREFIX}{self.generation}"
            if self.generation
            else self.root
        )
        self.tables: dict[str, AppendTable | SnapshotTable] = {}
        register = self.append_table

        self.transactions_bronze = RawTable(
            self._folder("transactions_bronze"), schemas.TRANSACTIONS_BRONZE
        )
        self.tables["transactions_bronze"] = self.transactions_bronze
        self.settlement_files = register("settlement_files", schemas.SETTLEMENT_FILES)
        self.settlements_bronze = register(
            "settlements_bronze", schemas.SETTLEMENTS_BRONZE
        )

        self.transactions_parsed = register(
            "transactions_parsed", schemas.TRANSACTIONS_PARSED
        )
        self.transactions_standardized = register(
            "transactions_standardized", schemas.TRANSACTIONS_PARSED
        )
        self.transactions_quarantine = register(
            "transactions_quarantine", schemas.TRANSACTIONS_QUARANTINE
        )
        self.transactions_silver = self.bucketed_table(
            "transactions_silver", schemas.TRANSACTIONS_SILVER
        )
        self.transactions_admissions = register(
            "transactions_admissions", schemas.ADMISSIONS
        )
        self.settlements_quarantine = register(
            "settlements_quarantine", schemas.SETTLEMENTS_QUARANTINE
        )
        self.settlements_silver = self.bucketed_table(
            "settlements_silver", schemas.SETTLEMENTS_SILVER
        )
        self.settlements_admissions = register(
            "settlements_admissions", schemas.ADMISSIONS
        )
        self.undecided_rows = register("undecided_rows", schemas.UNDECIDED)

        self.reconciled = self.snapshot_table("reconciled", schemas.RECONCILED)
        self.reconciled_by_run = register("reconciled_by_run", schemas.RECONCILED)

        self.run_metrics = self.snapshot_table("run_metrics", schemas.RUN_METRICS)
        self.run_log = RunLog(self._folder("run_log"))
        self.batch_progress = BatchReports(self._folder("batch_progress"))

    def typed(self, feed: Feed) -> AppendTable:
        """Return the table of all the feed's typed rows, before validation."""
        return (
            self.transactions_parsed
            if feed.name == TRANSACTIONS.name
            else self.settlements_bronze
        )

    def quarantine(self, feed: Feed) -> AppendTable:
        """Return the table of the feed's rows that failed validation."""
        return self.tables[f"{feed.name}_quarantine"]

    def silver(self, feed: Feed) -> BucketedTable:
        """Return the table of the feed's valid, standardized and deduplicated rows."""
        return self.tables[f"{feed.name}_silver"]

    def admissions(self, feed: Feed) -> AppendTable:
        """Return the audit table of per-batch watermarks and late-row counts for the feed's silver table."""
        return self.tables[f"{feed.name}_admissions"]

    def in_batches(self, table: AppendTable) -> DataFrame:
        """Stream a table in micro-batches of approximately ``batch_bytes``."""
        return table.read_stream(self.batch_bytes)

    def append_table(self, name: str, schema: StructType) -> AppendTable:
        """Register and return an append-only table."""
        table = self.tables[name] = AppendTable(self._folder(name), schema)
        return table

    def bucketed_table(
        self, name: str, schema: StructType, partition_by: Sequence[str] = ()
    ) -> BucketedTable:
        """Register and return an append-only table bucketed by the join key ``txn_id``."""
        table = self.tables[name] = BucketedTable(
            self._folder(name), schema, partition_by
        )
        return table

    def snapshot_table(self, name: str, schema: StructType) -> SnapshotTable:
        """Register and return a snapshot table."""
        table = self.tables[name] = SnapshotTable(self._folder(name), schema)
        return table

    def store(self, name: str, df: DataFrame) -> DataFrame:
        """Write ``df`` as a new snapshot of the named table and read it back."""
        table = self.snapshot_table(name, df.schema)
        table.replace(df)
        return table.read()

    def discover(self) -> dict[str, AppendTable | SnapshotTable]:
        """Register tables written by other jobs, inferring their schemas, and return all tables."""
        for name in {*self._derived.names(), *_CROSS_GENERATION_TABLES} - set(
            self.tables
        ):
            for table_cls in (AppendTable, SnapshotTable):
                if table := table_cls.found_at(self._folder(name)):
                    self.tables[name] = table
        return self.tables

    def next_generation(self) -> "Warehouse":
        """Open the next generation, which is empty unless it resumes an interrupted rebuild of the same bronze data."""
        generation_number = len(self.root.names(_ADOPTED_PREFIX)) + 1
        txn_loads, settlement_loads = (
            len(table.load_ids())
            for table in (self.transactions_bronze, self.settlements_bronze)
        )
        return Warehouse(
            self.spark,
            self.root.path,
            self.batch_bytes,
            f"{generation_number:05}-{txn_loads}-{settlement_loads}",
        )

    def adopt(self) -> None:
        """Activate this generation so that it is opened by default."""
        (self.root / f"{_ADOPTED_PREFIX}{self.generation}").make_folder()

    def superseded(self) -> list[str]:
        """Return the paths of earlier generations and superseded table versions for retention cleanup.

        The gold snapshot replaced by the last run is retained until that run's metrics have been computed against it.
        """

        def is_missing_metrics(run_id: str) -> bool:
            return self.run_metrics.read().filter(F.col("run_id") == run_id).isEmpty()

        snapshot_tables = [
            table
            for table in self.discover().values()
            if isinstance(table, SnapshotTable)
        ]
        version_paths = [
            path
            for table in snapshot_tables
            for path in table.superseded(is_missing_metrics)
        ]
        stale_names = (
            filter(self._is_of_earlier_generation, sorted(self.root.names()))
            if self.generation
            else ()
        )
        return [*[(self.root / name).path for name in stale_names], *version_paths]

    def _is_of_earlier_generation(self, name: str) -> bool:
        if name.startswith(_GENERATION_PREFIX):
            return name < self._derived.name
        return name not in _CROSS_GENERATION_TABLES and any(
            table_cls.found_at(self.root / name)
            for table_cls in (AppendTable, SnapshotTable)
        )

    def _folder(self, name: str) -> Location:
        return (self.root if name in _CROSS_GENERATION_TABLES else self._derived) / name
