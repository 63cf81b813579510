"""Utilities for running vectorised Arrow functions over text columns in bounded chunks.

A chunk holds consecutive whole texts totalling about ``CHUNK_BYTES``, or a single larger text. Task
memory therefore depends on the longest text rather than on the partition size.
"""

import io
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from pathlib import Path
from threading import Lock

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from settlewatch.llm.arrays import aggregate_counts, to_bytes
from settlewatch.sources.scratch import create_scratch_folder

CHUNK_BYTES = 1 << 21
CHUNK_ROWS = 1 << 12

_shipped_to: set[str] = set()
_ship_lock = Lock()


def sanitise_text(col_name: str = "text") -> Column:
    """Return the column as valid UTF-8, replacing nulls with an empty string."""
    return F.make_valid_utf8(F.coalesce(F.col(col_name).cast("string"), F.lit("")))


def temp_column_name() -> str:
    """Return a unique temporary column name that will not collide with the caller's columns."""
    return f"_{uuid.uuid4().hex}"


def with_computed_columns(
    df: DataFrame,
    schema: str,
    compute_fn: Callable[..., Sequence],
    *inputs: Column,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Add the columns in ``schema`` by applying ``compute_fn`` to each chunk of ``inputs``.

    The first input, a string or array column, determines the chunk boundaries. Only ``inputs`` are
    sent from the JVM to the Python workers.
    """
    ship_package(df.sparkSession)
    return_type = StructType.fromDDL(schema)
    fields = list(to_arrow_schema(return_type))

    def compute_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for columns in _iter_chunks(
            (batch.flatten() for batch in batches), chunk_bytes
        ):
            results = zip(compute_fn(*columns), fields, strict=True)
            yield pa.StructArray.from_arrays(
                [pa.array(values, field.type) for values, field in results],
                fields=fields,
            )

    # Mark the UDF nondeterministic so the optimizer does not re-evaluate it for a filter on its result.
    compute_udf = F.arrow_udf(compute_batches, return_type).asNondeterministic()
    result_col = temp_column_name()
    return flatten_struct(
        df.withColumn(result_col, compute_udf(F.struct(*inputs))), result_col
    )


def flatten_struct(df: DataFrame, column: str) -> DataFrame:
    """Flatten a struct column into top-level columns, replacing any with the same name."""
    return df.withColumns(
        {name: F.col(column)[name] for name in df.schema[column].dataType.names}
    ).drop(column)


def total_counts(
    df: DataFrame,
    key_schema: str,
    count_fn: Callable[..., Iterable[pa.Table]],
    *inputs: Column,
) -> DataFrame:
    """Apply ``count_fn`` to each chunk of ``inputs`` and sum the resulting counts by key.

    ``count_fn`` must yield tables with the ``key_schema`` columns followed by ``count``. Each task
    pre-aggregates its own tables, so frequent keys do not cause skew.
    """
    ship_package(df.sparkSession)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = _iter_chunks((batch.columns for batch in batches), CHUNK_BYTES)
        for table in aggregate_counts(
            table for columns in chunks for table in count_fn(*columns)
        ):
            yield from table.to_batches(1 << 16)

    partial_counts = df.select(*inputs).mapInArrow(
        count_partition, f"{key_schema}, count long"
    )
    return partial_counts.groupBy(*partial_counts.columns[:-1]).agg(
        F.sum("count").alias("count")
    )


def ship_package(spark: SparkSession) -> None:
    """Ship this package to the executors so Python workers can import it even if it is not installed."""
    with _ship_lock:
        if spark.sparkContext.applicationId in _shipped_to:
            return
        package_dir = Path(__file__).parents[1]
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for module in package_dir.rglob("*.py"):
                archive.writestr(
                    str(module.relative_to(package_dir.parent)), module.read_bytes()
                )
        archive_path = (
            create_scratch_folder(spark) / f"{package_dir.name}{temp_column_name()}.zip"
        )
        archive_path.write_bytes(buffer.getvalue())
        spark.sparkContext.addPyFile(archive_path.qualified().path)
        _shipped_to.add(spark.sparkContext.applicationId)


def _iter_chunks(
    batches: Iterable[list[pa.Array]], chunk_bytes: int
) -> Iterator[list[pa.Array]]:
    for columns in batches:
        offsets, start = _byte_offsets(columns[0]), 0
        while start < len(columns[0]):
            rows_in_budget = (
                np.searchsorted(offsets, offsets[start] + chunk_bytes, "right")
                - 1
                - start
            )
            num_rows = int(np.clip(rows_in_budget, 1, CHUNK_ROWS))
            yield [column.slice(start, num_rows) for column in columns]
            start += num_rows
    # Python workers are reused across tasks and would otherwise retain their peak memory allocation.
    pa.default_memory_pool().release_unused()


def _byte_offsets(values: pa.Array) -> np.ndarray:
    """Return the starting byte offset of each value, assuming eight bytes per number."""
    if pa.types.is_list(values.type):
        return 8 * values.offsets.to_numpy().astype(np.int64)
    if pa.types.is_primitive(values.type):
        return 8 * np.arange(len(values) + 1)
    return to_bytes(values)[1]
