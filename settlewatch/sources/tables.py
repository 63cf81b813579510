"""Parquet tables with atomic, retry-safe writes.

Every write goes to a hidden staging directory and is committed with a single rename. An interrupted
job therefore leaves the table unchanged, and committed data is never overwritten. A table supports
one writer at a time and requires a file system with atomic directory renames.
"""

from collections.abc import Callable, Iterable, Sequence
from typing import ClassVar, Self
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from settlewatch.schemas import STRING, struct_of
from settlewatch.sources.encoding import RAW_WRITE_OPTIONS, WRITE_OPTIONS
from settlewatch.sources.endpoint import Endpoint
from settlewatch.sources.location import Location, escape_path_segment

_LOAD_METADATA_SCHEMA = struct_of(load_id=STRING, load_run_id=STRING)
_RUN_PREFIX = "load_run_id="
_WRITER_PREFIX = "_written-by-"


def empty_frame(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame with the given schema."""
    return spark.range(0).select(F.lit(None).cast(schema).alias("row")).select("row.*")


class Table:
    """A directory of Parquet files with a declared schema. Each write adds one subdirectory."""

    _PREFIX: ClassVar[str]

    def __init__(self, location: Location, schema: StructType):
        self.location = location
        self.schema = schema
        self.name = location.name
        self.spark = location.spark

    @classmethod
    def found_at(cls, location: Location) -> Self | None:
        """Open the table of this type at ``location``, inferring its schema. Return None if there is none."""
        for write_id in location.names(cls._PREFIX):
            folder = location / f"{cls._PREFIX}{write_id}"
            if any(path.endswith(".parquet") for path, _, _ in folder.files()):
                return cls(
                    location,
                    location.spark.read.parquet(
                        folder.path, recursiveFileLookup=True
                    ).schema,
                )
        return None

    @property
    def checkpoint(self) -> str:
        """Checkpoint path of the stream that writes this table, kept inside it so the two move together."""
        return (self.location / "_checkpoint").path

    def _folder(self, write_id: int | str) -> Location:
        return self.location / f"{self._PREFIX}{escape_path_segment(str(write_id))}"


class AppendTable(Table):
    """An append-only table laid out as ``load_id=<load>/load_run_id=<run>``.

    A load is a micro-batch or any other named set of rows. Each load is committed atomically and at
    most once, and its rows are tagged with the ID of the run that wrote it.

    Args:
        partition_by: Optional partition columns within each load. Must be the last columns of ``schema``.
    """

    _PREFIX = "load_id="

    def __init__(
        self, location: Location, schema: StructType, partition_by: Sequence[str] = ()
    ):
        super().__init__(location, schema)
        self.partition_by = list(partition_by)

    def append(self, df: DataFrame, load_id: int | str, run_id: str) -> bool:
        """Append the table's columns from ``df`` unless the load already exists. Return True if written."""
        return self._store(df, load_id, run_id, self._write)

    def has_load(self, load_id: int | str) -> bool:
        """Return whether the load has been committed."""
        return self._folder(load_id).exists()

    def load_ids(self) -> list[str]:
        """Return the IDs of all committed loads."""
        return [unquote(name) for name in self.location.names(self._PREFIX)]

    def run_of(self, load_id: int | str) -> str:
        """Return the ID of the run that wrote the load."""
        return unquote(self._folder(load_id).names(_RUN_PREFIX)[0])

    def current_folder(self) -> Location | None:
        """Return the directory for reading the table as plain Parquet, or None before the first write."""
        return self.location if self.load_ids() else None

    def load_folders(self, load_ids: Iterable[int | str]) -> list[Location]:
        """Return the directories holding the files or partitions of the given loads, skipping deleted ones."""
        load_dirs = map(self._folder, load_ids)
        return [
            load_dir / f"{_RUN_PREFIX}{run_id}"
            for load_dir in load_dirs
            for run_id in load_dir.names(_RUN_PREFIX)
        ]

    def read(self, run_id: str | None = None) -> DataFrame:
        """Read all rows, or only those appended by ``run_id`` without listing other runs' files."""
        if run_id is None:
            return self.read_stamped().drop(*_LOAD_METADATA_SCHEMA.names)
        run_dir = f"{_RUN_PREFIX}{escape_path_segment(run_id)}"
        return self.read_load(
            *[
                load_id
                for load_id in self.load_ids()
                if (self._folder(load_id) / run_dir).exists()
            ]
        )

    def read_load(self, *load_ids: int | str) -> DataFrame:
        """Read the given committed loads without listing the rest of the table."""
        if not load_ids:
            return empty_frame(self.spark, self.schema)
        return self._scan(self.spark, load_ids).drop(*_LOAD_METADATA_SCHEMA.names)

    def read_stamped(self) -> DataFrame:
        """Read all rows, including the ``load_id`` and ``load_run_id`` metadata columns."""
        if not self.location.exists():
            return empty_frame(self.spark, self._stamped)
        return self.spark.read.schema(self._stamped).parquet(self.location.path)

    def read_stream(self, batch_bytes: int | None = None, loads: str = "") -> DataFrame:
        """Read the table as a stream. A restarted query receives only newly appended rows.

        Without ``batch_bytes``, all new rows form a single batch. ``loads`` filters by load ID prefix.
        """
        df = self._stamped_stream(batch_bytes)
        return (df.filter(F.col("load_id").startswith(loads)) if loads else df).drop(
            *_LOAD_METADATA_SCHEMA.names
        )

    def file_stream(self, batch_bytes: int | None = None) -> DataFrame:
        """Stream only each row's ``load_id`` and ``file``, batched like ``read_stream``. See ``read_files``."""
        return self._stamped_stream(batch_bytes).selectExpr(
            "load_id", "_metadata.file_name AS file"
        )

    def read_files(self, batch_df: DataFrame) -> DataFrame:
        """Read the files referenced by a ``file_stream`` micro-batch, using that batch's session.

        Spark decodes every column of a micro-batch again for each action, even a count. The returned
        DataFrame supports column pruning and row group skipping instead.
        """
        # Safe to collect: one small row per file.
        files = batch_df.distinct().collect()
        if not files:
            return empty_frame(batch_df.sparkSession, self.schema)
        loads_df = self._scan(
            batch_df.sparkSession, sorted({row.load_id for row in files})
        )
        return loads_df.filter(
            F.col("_metadata.file_name").isin([row.file for row in files])
        ).drop(*_LOAD_METADATA_SCHEMA.names)

    def _scan(self, spark: SparkSession, load_ids: Iterable[int | str]) -> DataFrame:
        paths = [self._folder(load_id).path for load_id in load_ids]
        return (
            spark.read.schema(self._stamped)
            .option("basePath", self.location.path)
            .parquet(*paths)
        )

    def _stamped_stream(self, batch_bytes: int | None) -> DataFrame:
        source = Endpoint.parquet(self.location.make_folder().path).in_batches(
            batch_bytes
        )
        return source.read_stream(self.spark, self._stamped)

    def _store(
        self,
        df: DataFrame,
        load_id: int | str,
        run_id: str,
        write_fn: Callable[[DataFrame, Location], None],
    ) -> bool:
        if self.has_load(load_id):
            return False
        staging_dir = self.location.draft()
        write_fn(
            df.selectExpr(*self.schema.names),
            staging_dir / f"{_RUN_PREFIX}{escape_path_segment(run_id)}",
        )
        staging_dir.rename_to(self._folder(load_id))
        return True

    def _write(self, df: DataFrame, folder: Location) -> None:
        df.write.options(**WRITE_OPTIONS).partitionBy(self.partition_by).parquet(
            folder.path
        )

    @property
    def _stamped(self) -> StructType:
        return struct_of(self.schema, _LOAD_METADATA_SCHEMA)


class RawTable(AppendTable):
    """An append-only table of raw, unparsed text."""

    def _write(self, df: DataFrame, folder: Location) -> None:
        df.write.options(**RAW_WRITE_OPTIONS).partitionBy(self.partition_by).parquet(
            folder.path
        )


class SnapshotTable(Table):
    """A table of full snapshots laid out as ``version=<n>``. The highest version is current."""

    _PREFIX = "version="

    def version(self) -> int | None:
        """Return the current version, or None before the first write."""
        return max(self._versions(), default=None)

    def current_folder(self) -> Location | None:
        """Return the directory for reading the table as plain Parquet, or None before the first write."""
        version = self.version()
        return None if version is None else self._folder(version)

    def read(self, version: int | None = None) -> DataFrame:
        """Read a version, defaulting to the current one. The result is empty before the first write."""
        version = self.version() if version is None else version
        if version is None:
            return empty_frame(self.spark, self.schema)
        return self.spark.read.schema(self.schema).parquet(self._folder(version).path)

    def replace(
        self, df: DataFrame, version: int | None = None, run_id: str | None = None
    ) -> bool:
        """Write a new snapshot from ``df``, which may read from this table. Return True if written.

        Only the table's columns are kept. A batch or delivery number as ``version`` makes the write idempotent:
        it is a no-op once the table has reached that version. ``run_id`` is recorded as the version's writer.
        """
        current_version = self.version()
        next_version = 0 if current_version is None else current_version + 1
        if version is not None and version < next_version:
            return False
        staging_dir = self.location.draft()
        df.selectExpr(*self.schema.names).write.options(**WRITE_OPTIONS).parquet(
            staging_dir.path
        )
        if run_id is not None:
            (
                staging_dir / f"{_WRITER_PREFIX}{escape_path_segment(run_id)}"
            ).make_folder()
        staging_dir.rename_to(
            self._folder(next_version if version is None else version)
        )
        return True

    def write_once(self, df: DataFrame) -> bool:
        """Write ``df`` only if the table has never been written. Return True if written."""
        return self.replace(df, version=0)

    def changes_by_run(self) -> dict[str, tuple[int | None, int]]:
        """Map each recorded run ID to the table versions before (if any) and after that run.

        Retries count as a single run. A run is omitted once either version has expired.
        """
        versions, versions_by_run = self._versions(), {}
        for version in versions:
            for name in self._folder(version).names(_WRITER_PREFIX):
                versions_by_run.setdefault(unquote(name), []).append(version)
        changes = {
            run_id: (written[0] - 1 if written[0] else None, written[-1])
            for run_id, written in versions_by_run.items()
        }
        return {
            run_id: change
            for run_id, change in changes.items()
            if change[0] in (None, *versions)
        }

    def superseded(self, unfinished: Callable[[str], bool] | None = None) -> list[str]:
        """Return the paths of superseded versions, oldest first, for retention cleanup.

        While the run that wrote the current version is ``unfinished``, the version it started from is retained.
        """
        versions = self._versions()
        changes = self.changes_by_run().items() if unfinished else ()
        retained = [
            before or 0
            for run_id, (before, after) in changes
            if after == versions[-1] and unfinished(run_id)
        ]
        return [
            self._folder(version).path
            for version in versions
            if version < min([*retained, versions[-1]])
        ]

    def _versions(self) -> list[int]:
        return sorted(map(int, self.location.names(self._PREFIX)))
