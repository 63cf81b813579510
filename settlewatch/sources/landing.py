"""A landing folder where senders deliver CSV files with header rows and arbitrary file names.

Spark's file sources skip names that start with ``.`` or ``_``, fail on colons, and detect compression only
by extension. Files are therefore listed here, and the executors copy the few affected ones to safe names.
They also validate compressed files, so that a corrupt file does not block the others.
The files are then read as text lines and parsed later, because Spark's CSV reader cannot report which
values in a row did not match the schema.
"""

import logging
import re
import shutil
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from settlewatch import schemas
from settlewatch.sources.location import Location, escape_glob
from settlewatch.sources.scratch import materialize
from settlewatch.sources.tables import AppendTable, empty_frame

logger = logging.getLogger(__name__)

# File extensions that Spark decompresses, mapped to each format's magic bytes.
_MAGIC_BYTES = {
    ".bz2": b"BZh",
    ".deflate": (b"x\x01", b"x\x5e", b"x\x9c", b"x\xda"),
    ".gz": b"\x1f\x8b",
    ".gzip": b"\x1f\x8b",
    ".lz4": b"\x00",
    ".snappy": b"\x00",
    ".zst": b"\x28\xb5\x2f\xfd",
    ".zstd": b"\x28\xb5\x2f\xfd",
}
# Arrow codec names for the formats where Arrow and Hadoop use the same framing.
_CODECS = {
    ".bz2": "bz2",
    ".gz": "gzip",
    ".gzip": "gzip",
    ".zst": "zstd",
    ".zstd": "zstd",
}
_BLOCK_BYTES = 1 << 16
_UPLOAD_NAME_PATTERN = r"/[._]|\._COPYING_$"
_UNREADABLE_NAME_PATTERN = r"/[._][^/]*$|\._COPYING_$|:[^/]*$"
_LISTING_SCHEMA = pa.schema(
    {
        "file_name": pa.string(),
        "size": pa.int64(),
        "landed_at": pa.timestamp("ms", "UTC"),
    }
)


@dataclass(frozen=True)
class LandingFolder:
    """A landing folder, scanned recursively. Files are included regardless of name or age.

    Attributes:
        skip_uploads: Exclude names that start with ``.`` or ``_`` or end in ``._COPYING_``, for
            senders that use them for in-progress uploads.
    """

    path: str
    skip_uploads: bool = False

    def files(self, spark: SparkSession) -> DataFrame:
        """List the ``file_name``, ``size`` and ``landed_at`` of the files currently in the folder."""
        folder = Location(spark, self.path).qualified()
        file_records = [
            dict(zip(_LISTING_SCHEMA.names, file))
            for file in folder.files()
            if not (
                self.skip_uploads
                and re.search(
                    _UPLOAD_NAME_PATTERN, file[0].removeprefix(folder.path.rstrip("/"))
                )
            )
        ]
        return spark.createDataFrame(
            pa.Table.from_pylist(file_records, _LISTING_SCHEMA)
        )


def register_new_files(
    files_df: DataFrame, registry: AppendTable, batch_bytes: int, run_id: str
) -> None:
    """Append new files to ``registry``. Each load is one Parquet file listing about ``batch_bytes`` of input."""
    unregistered_df = files_df.join(registry.read(), "file_name", "left_anti")
    new_files = prepare_readable_files(
        unregistered_df, registry.location / "_copies"
    ).sort_by("landed_at")
    sizes = new_files["size"].to_numpy()
    batch_indices = (sizes.cumsum() - sizes) // batch_bytes
    for load_id, batch_index in enumerate(
        sorted(set(batch_indices)), len(registry.load_ids())
    ):
        batch_df = files_df.sparkSession.createDataFrame(
            new_files.filter(batch_indices == batch_index)
        )
        registry.append(batch_df.repartition(1), load_id, run_id)


def prepare_readable_files(files_df: DataFrame, copies_folder: Location) -> pa.Table:
    """Return the listing with a Spark-readable ``path`` for each file: the original or a copy in ``copies_folder``.

    Files that fail to decompress fully are skipped with a warning. LZ4 and Snappy files are not validated.
    """
    copies_path = copies_folder.make_folder().qualified().path

    def open_stream(uri: str, method: str) -> pa.NativeFile:
        scheme, host, path = re.fullmatch(
            r"(\w+):(?://([^/]*))?(.*)", uri, re.DOTALL
        ).groups("")
        file_system, root = FileSystem.from_uri(
            f"{scheme.replace('s3a', 's3')}://{host}/"
        )
        return getattr(file_system, method)(root.rstrip("/") + path, compression=None)

    def can_decompress(uri: str, suffix: str) -> bool:
        with open_stream(uri, "open_input_stream") as compressed_stream:
            try:
                if suffix == ".deflate":
                    decompressor = zlib.decompressobj()
                    while not decompressor.eof and (
                        block := compressed_stream.read(_BLOCK_BYTES)
                    ):
                        decompressor.decompress(block)
                    return decompressor.eof
                if suffix in _CODECS:
                    decompressed_stream = pa.CompressedInputStream(
                        compressed_stream, _CODECS[suffix]
                    )
                    while decompressed_stream.read(_BLOCK_BYTES):
                        pass
            except (OSError, zlib.error):
                return False
        return True

    def prepare_file(uri: str) -> str | None:
        suffix = "." + uri.rpartition(".")[2].lower()
        with open_stream(uri, "open_input_stream") as source_stream:
            magic_bytes = source_stream.read(4)
            is_compressed = magic_bytes.startswith(_MAGIC_BYTES.get(suffix, ()))
            if is_compressed and not can_decompress(uri, suffix):
                return None
            if (
                is_compressed
                and uri.endswith(suffix)
                and not re.search(_UNREADABLE_NAME_PATTERN, uri)
            ):
                return uri
            # Use a unique name per attempt so that a retried task never overwrites a completed copy.
            target_uri = (
                f"{copies_path}/{uuid.uuid4().hex}{suffix if is_compressed else '.txt'}"
            )
            with open_stream(target_uri, "open_output_stream") as target_stream:
                target_stream.write(magic_bytes)
                shutil.copyfileobj(source_stream, target_stream)
        return target_uri

    @F.pandas_udf("string")
    def prepare_files_udf(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        return (uris.map(prepare_file) for uris in batches)

    name = F.col("file_name")
    needs_check = name.rlike(_UNREADABLE_NAME_PATTERN) | F.lower(
        F.regexp_extract(name, r"\.\w+$", 0)
    ).isin(*_MAGIC_BYTES)
    checked_df = files_df.where(needs_check).withColumn(
        "path", prepare_files_udf.asNondeterministic()(name)
    )
    listing = (
        files_df.where(~needs_check)
        .withColumn("path", name)
        .union(checked_df)
        .toArrow()
    )
    for corrupt_file in listing["file_name"].filter(listing["path"].is_null()):
        logger.warning(
            "%s does not unpack, and is left out until it is replaced", corrupt_file
        )
    return listing.filter(listing["path"].is_valid())


def read_files(files_df: DataFrame) -> DataFrame:
    """Read the lines of the files listed in the ``path`` column, in the ``SETTLEMENT_LINES`` schema.

    Large files are split across tasks. A first pass counts the lines in each split to compute its
    line number offset. Only those counts are shuffled, not the lines.
    """
    paths = [escape_glob(row.path) for row in files_df.select("path").collect()]
    if not paths:
        return empty_frame(files_df.sparkSession, schemas.SETTLEMENT_LINES)
    lines_df = (
        _get_read_session(files_df.sparkSession)
        .read.text(paths, recursiveFileLookup=True)
        .selectExpr(
            "_metadata.file_path AS uri",
            "_metadata.file_block_start AS split_start",
            "monotonically_increasing_id() AS read_order",
            "value AS line_text",
        )
    )
    split_keys = ["uri", "split_start"]
    running_line_count = F.sum(F.count("*")).over(
        Window.partitionBy("uri").orderBy("split_start")
    )
    offsets_df = lines_df.groupBy(split_keys).agg(
        (running_line_count - F.max("read_order")).alias("offset")
    )
    splits_df = offsets_df.withColumn(
        "path", F.expr("url_decode(replace(uri, '+', '%2B'))")
    ).join(files_df, "path", "left")
    return (
        lines_df.join(materialize(splits_df), split_keys)
        .withColumns(
            {
                "line_no": F.col("read_order") + F.col("offset"),
                "fetched_at": F.current_timestamp(),
            }
        )
        .select(schemas.SETTLEMENT_LINES.names)
    )


def _get_read_session(spark: SparkSession) -> SparkSession:
    """Return a session with the same settings that produces identical file splits on every scan.

    By default Spark sizes splits by the executors currently available. It also launches one listing task
    per file, which takes longer than reading a small file.
    """
    session = spark.newSession()
    for key in (
        "files.minPartitionNum",
        "sources.parallelPartitionDiscovery.parallelism",
    ):
        session.conf.set(f"spark.sql.{key}", spark.sparkContext.defaultParallelism)
    for key, value in spark.conf.getAll.items():
        if spark.conf.isModifiable(key) or not key.startswith("spark."):
            session.conf.set(key, value)
    return session
