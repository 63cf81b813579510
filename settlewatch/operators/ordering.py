"""Skew-tolerant running sums, row numbers and lag values over groups of any size.

A window sorts each group in a single task, which fails when one payee or partition holds a third
of the rows. These operators split each ordered group into slices instead. Each slice is aggregated,
a window runs over the aggregates, and the state from earlier slices is prepended to each slice as
one carry row. No task then holds more than one slice of a group.

By default, slices come from Spark's range partitioning, which eagerly evaluates and materializes
the input. If the ordering has natural slices of bounded size, such as blocks of offsets, pass
``slice_by``: a numeric expression that is non-decreasing in the sort order within each group. The
plan then stays lazy, but reads its input twice.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from settlewatch.sources.scratch import materialize

# Recommended slice width for a unique counter, such as an offset. Each slice has at most this many rows.
SLICE_WIDTH = 1 << 16

_SLICE = "_slice"
_IS_DATA_ROW = "_own_row"


def with_running_sums(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    columns: Sequence[str],
    slice_by: Column | None = None,
) -> DataFrame:
    """Add each column's running sum as ``running_<column>`` and its group total as
    ``total_<column>``. Rows that tie on ``order`` are accumulated one at a time, in arbitrary order.
    """
    sliced = _with_slice_id(df, keys, order, slice_by)
    slice_window = Window.partitionBy(*keys).orderBy(_SLICE)
    preceding_window = slice_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = slice_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    carry_rows = (
        sliced.groupBy(*keys, _SLICE)
        .agg(*[F.sum(name).alias(name) for name in columns])
        .select(
            *keys,
            _SLICE,
            *[
                F.sum(name).over(preceding_window).alias(f"_before_{name}")
                for name in columns
            ],
            *[F.sum(name).over(full_window).alias(f"total_{name}") for name in columns],
        )
    )
    combined, window = _prepend_carry_rows(sliced, carry_rows, keys, order)
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    sums = {
        f"running_{name}": F.sum(F.coalesce(name, f"_before_{name}")).over(
            running_window
        )
        for name in columns
    }
    sums |= {
        f"total_{name}": F.first(f"total_{name}").over(running_window)
        for name in columns
    }
    return combined.withColumns(sums).filter(_IS_DATA_ROW).select(*df.columns, *sums)


def with_row_number(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    output_col: str,
    slice_by: Column | None = None,
) -> DataFrame:
    """Add ``output_col``, the 1-based row number within each group in the given order."""
    numbered = with_running_sums(
        df.withColumn("one", F.lit(1)), keys, order, ["one"], slice_by
    )
    return numbered.select(*df.columns, F.col("running_one").alias(output_col))


def with_previous_row(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    columns: Sequence[str],
    slice_by: Column | None = None,
) -> DataFrame:
    """Add a ``previous`` struct with ``columns`` from the preceding row in the group, or null for the first row.

    ``order`` must have no ties within a group.
    """
    sliced = _with_slice_id(df, keys, order, slice_by).withColumn(
        "_values", F.struct(*columns)
    )
    carry_rows = (
        sliced.groupBy(*keys, _SLICE)
        .agg(F.max_by("_values", F.struct(*order)).alias("_values"))
        .withColumn(
            "_values", F.lag("_values").over(Window.partitionBy(*keys).orderBy(_SLICE))
        )
    )
    combined, window = _prepend_carry_rows(sliced, carry_rows, keys, order)
    return (
        combined.withColumn("previous", F.lag("_values").over(window))
        .filter(_IS_DATA_ROW)
        .select(*df.columns, "previous")
    )


def _with_slice_id(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], slice_by: Column | None
) -> DataFrame:
    if slice_by is not None:
        return df.withColumn(_SLICE, slice_by)
    # Range boundaries are sampled, so materialize the result to give both consumers the same slices.
    return materialize(
        df.repartitionByRange(*keys, *order).withColumn(_SLICE, F.spark_partition_id())
    )


def _prepend_carry_rows(
    df: DataFrame, carry_rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> tuple[DataFrame, WindowSpec]:
    """Return the union of data and carry rows, and a window that sorts the carry row first in each slice."""
    combined = df.withColumn(_IS_DATA_ROW, F.lit(True)).unionByName(
        carry_rows.withColumn(_IS_DATA_ROW, F.lit(False)), allowMissingColumns=True
    )
    return combined, Window.partitionBy(*keys, _SLICE).orderBy(_IS_DATA_ROW, *order)
