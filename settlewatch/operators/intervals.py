"""Range joins between rows and time intervals that avoid a cross join."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from settlewatch.functions.times import utc_date


def join_intervals(
    df: DataFrame,
    time_col: str,
    intervals: DataFrame,
    start_col: str,
    end_col: str,
    include_end: bool = False,
) -> DataFrame:
    """Join each row to every interval containing its timestamp: (start, end), or (start, end] with ``include_end``.

    Intervals are exploded to one row per day they overlap, which makes this an equi-join on the day.
    Spark broadcasts the exploded intervals if they are small enough, and shuffles them otherwise.
    """
    intervals_by_day = intervals.filter(F.col(start_col) < F.col(end_col)).withColumn(
        "_day", F.explode(F.sequence(_epoch_day(start_col), _epoch_day(end_col)))
    )
    ts = F.col(time_col)
    in_interval = (ts > F.col(start_col)) & (
        ts <= F.col(end_col) if include_end else ts < F.col(end_col)
    )
    return (
        df.withColumn("_day", _epoch_day(time_col))
        .join(intervals_by_day, "_day")
        .filter(in_interval)
        .drop("_day")
    )


def with_next_run(df: DataFrame, time_col: str, runs: DataFrame) -> DataFrame:
    """Add ``run_id`` and ``run_date`` of the first run that starts at or after each row's timestamp.

    Ties on start time are broken by the smallest ``run_id``. Rows after the last run are dropped.
    """
    # The unpartitioned window is safe: the schedule has one row per run, regardless of data volume.
    run_intervals = (
        runs.groupBy("run_date")
        .agg(F.min("run_id").alias("run_id"))
        .withColumn(
            "_since",
            F.coalesce(
                F.lag("run_date").over(Window.orderBy("run_date")),
                F.timestamp_micros(F.unix_micros("run_date") - 1),
            ),
        )
    )
    # Rows that predate the first run belong to it, so clamp their timestamps to its start time.
    clamped = df.withColumn(
        "_ready", F.greatest(time_col, runs.agg(F.min("run_date")).scalar())
    )
    joined = join_intervals(
        clamped.filter(F.col(time_col).isNotNull()),
        "_ready",
        run_intervals,
        "_since",
        "run_date",
        include_end=True,
    )
    return joined.drop("_ready", "_since")


def _epoch_day(time_col: str) -> Column:
    return F.unix_date(utc_date(time_col))
