"""Sums, ratios and statistics with well-defined results for empty, constant and non-finite input."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from settlewatch.schemas import MONEY_TOTAL


def or_zero(value: Column | str) -> Column:
    """Replace null with 0."""
    return F.coalesce(value, F.lit(0))


def sum_amounts(amount: Column | str) -> Column:
    """Aggregate amounts into an exact sum, or 0 if there are none."""
    return or_zero(F.sum(amount)).cast(MONEY_TOTAL)


def safe_ratio(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator`` if the denominator is positive, otherwise 0."""
    return F.when(denominator > 0, F.try_divide(numerator, denominator)).otherwise(0.0)


def finite_or_null(column: str) -> Column:
    """Replace NaN and infinity with null. Relies on Spark ordering NaN above infinity."""
    return F.expr(f"if(abs(double({column})) < double('Infinity'), {column}, NULL)")


def sample_stddev(value: Column) -> Column:
    """Return a group's sample standard deviation. Constant input yields exactly 0, with no rounding error."""
    stddev = F.stddev_samp(value)
    return F.when(stddev.isNotNull() & (F.min(value) == F.max(value)), 0.0).otherwise(
        stddev
    )


def zscore(value: Column, mean: Column, stddev: Column) -> Column:
    """Return the z-score, or null if the standard deviation is null or 0."""
    return F.try_divide(value - mean, stddev)
