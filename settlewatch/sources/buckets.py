"""Tables bucketed by ``txn_id`` so they can be joined without a shuffle.

Spark reads bucketing metadata only from the catalog, so a folder is temporarily registered as an external
table while writing it or planning a scan. The session's in-memory catalog is sufficient.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from settlewatch.schemas import drop_fields
from settlewatch.sources.encoding import WRITE_OPTIONS
from settlewatch.sources.location import Location
from settlewatch.sources.tables import AppendTable, empty_frame

_COUNT_PREFIX = "_buckets-"


class BucketedTable(AppendTable):
    """An append-only table that uses the same bucketing for every load.

    Tables in the same folder share a bucket count, which the first write sets to the session's
    ``spark.sql.shuffle.partitions``.
    """

    def read_by_id(self, spark: SparkSession | None = None) -> DataFrame:
        """Read all rows, already partitioned by ``txn_id``, excluding the ``partition_by`` columns.

        ``spark`` is the session to read with and defaults to the table's session.
        """
        spark = spark or self.spark
        schema = drop_fields(self.schema, *self.partition_by)
        if not self.load_ids():
            return empty_frame(spark, schema)
        with _temporary_table_name(spark) as table_name:
            spark.sql(
                f"CREATE TABLE {table_name} ({schema.toDDL()}) USING parquet OPTIONS (recursiveFileLookup true)"
                f" CLUSTERED BY (txn_id) INTO {self._bucket_count()} BUCKETS LOCATION {self.location.sql_literal()}"
            )
            return spark.table(table_name)

    def aligned(self, df: DataFrame) -> DataFrame:
        """Repartition to match the buckets. Otherwise Spark shuffles the table if the session has more partitions."""
        return df.repartition(self._bucket_count(), "txn_id")

    def unmatched(self, df: DataFrame, condition: str = "true") -> DataFrame:
        """Anti-join ``df`` (alias ``given``) with this table (alias ``stored``) on ``txn_id`` and the SQL condition."""
        # Use a left join and filter: Spark would push an anti-join below the repartition and shuffle the table anyway.
        join_condition = F.expr(f"given.txn_id = stored.txn_id AND {condition}")
        joined_df = (
            self.aligned(df)
            .alias("given")
            .join(self.read_by_id().alias("stored"), join_condition, "left")
        )
        return joined_df.filter("stored.txn_id IS NULL").select("given.*")

    def append_aligned(self, df: DataFrame, load_id: int | str, run_id: str) -> bool:
        """Append without a shuffle, for data whose partitioning matches the buckets but is unknown to Spark.

        A full join of aligned inputs produces such data. Unaligned data is written correctly, but as many small files.
        """
        return self._store(df, load_id, run_id, self._write_buckets)

    def _write(self, df: DataFrame, folder: Location) -> None:
        self._write_buckets(self.aligned(df), folder)

    def _write_buckets(self, df: DataFrame, folder: Location) -> None:
        writer = df.write.partitionBy(self.partition_by).bucketBy(
            self._bucket_count(), "txn_id"
        )
        with _temporary_table_name(df.sparkSession) as table_name:
            writer.saveAsTable(
                table_name,
                format="parquet",
                path=folder.qualified().path,
                **WRITE_OPTIONS,
            )
        if not self.partition_by and not folder.names("part-"):
            # An empty bucketed write creates no files, but external readers need one to infer the schema.
            empty_frame(self.spark, self.schema).write.parquet(
                folder.path, mode="append"
            )
            (folder / f"part-{folder.names('part-')[0]}").rename_to(
                folder / "part-empty_00000.parquet"
            )

    def _bucket_count(self) -> int:
        folder = self.location.parent
        if not (counts := folder.names(_COUNT_PREFIX)):
            counts = [self.spark.conf.get("spark.sql.shuffle.partitions")]
            (folder / f"{_COUNT_PREFIX}{counts[0]}").make_folder()
        return int(counts[0])


@contextmanager
def _temporary_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique table name and drop the table on exit. Dropping an external table keeps its files."""
    table_name = f"settlewatch_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
