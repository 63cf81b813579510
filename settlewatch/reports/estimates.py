"""Sketch-based estimates, computed in a single pass with fixed memory at any scale.

A scan with hundreds of thousands of tasks produces one sketch per task, too many for a single task
to merge. Global sketches are therefore merged in two stages, starting within groups of tasks.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from settlewatch.feeds import Feed
from settlewatch.functions.times import seconds_between
from settlewatch.operators.validation import is_valid

PERMILLES = (500, 900, 950, 990, 999)

# 2^14 registers give a standard error of about 0.8%.
_HLL_LG_CONFIG_K = 14
# A KLL sketch of this size has a normalized rank error below 0.02% with 99% confidence.
_QUANTILE_SKETCH_SIZE = 16_384
# The count error is at most about 0.02% of the total row count.
_MAX_TRACKED_PAYEES = 10_000
_NUM_TASK_GROUPS = 256


def build_daily_party_sketches(payments: DataFrame) -> DataFrame:
    """Return the payment count and HyperLogLog sketches of payers and payees for each day."""

    def build_hll_sketch(vpa_column: str) -> Column:
        # Hash first, because the sketch would skip an empty address.
        return F.hll_sketch_agg(
            F.when(F.isnotnull(vpa_column), F.xxhash64(vpa_column)), _HLL_LG_CONFIG_K
        )

    return payments.groupBy("txn_date").agg(
        F.count("*").alias("payment_count"),
        build_hll_sketch("payer_vpa").alias("payers"),
        build_hll_sketch("payee_vpa").alias("payees"),
    )


def estimate_parties_by_day(sketches: DataFrame) -> DataFrame:
    """Estimate distinct payers and payees per day, with a grand total row whose date is ``all``."""
    estimates = (
        sketches.rollup("txn_date")
        .agg(*_sketch_union_aggregates())
        .filter("payment_count > 0")
    )
    return estimates.fillna({"txn_date": "all"})


def estimate_parties_between(
    sketches: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Return one row with the payment count and estimated distinct payers and payees for an inclusive date range."""
    sketches_in_range = sketches.filter(
        F.col("txn_date").between(start_date.isoformat(), end_date.isoformat())
    )
    return sketches_in_range.agg(*_sketch_union_aggregates()).fillna(0)


def delay_quantiles(
    rows: DataFrame, feed: Feed, permilles: tuple[int, ...] = PERMILLES
) -> DataFrame:
    """Estimate quantiles of the event-to-arrival delay of valid rows, for tuning the feed's ``delay``."""
    delay = seconds_between(feed.event_time, feed.arrival_time)
    quantiles = F.kll_sketch_get_quantile_double(
        "sketch", F.lit([permille / 1000 for permille in permilles])
    )
    by_permille = F.map_from_arrays(F.lit(list(permilles)), quantiles)
    return (
        _group_by_task_group(rows.filter(is_valid(feed)))
        .agg(
            F.count("*").alias("rows"),
            F.kll_sketch_agg_double(delay, _QUANTILE_SKETCH_SIZE).alias("part"),
        )
        .agg(
            F.sum("rows").alias("row_count"),
            F.kll_merge_agg_double("part", _QUANTILE_SKETCH_SIZE).alias("sketch"),
        )
        .select(
            "row_count",
            F.explode(F.when(F.col("row_count") > 0, by_permille)).alias(
                "permille", "delay_seconds"
            ),
        )
        .select(
            F.lit(feed.name).alias("source"), "permille", "row_count", "delay_seconds"
        )
    )


def find_frequent_payees(payments: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find all payees with at least ``min_share`` of the payments. Payees just below it may also be returned."""
    cutoff = 0.95 * min_share
    max_tracked = max(_MAX_TRACKED_PAYEES, int(100 / min_share))
    top_k = int(2 / cutoff)
    return (
        _group_by_task_group(payments.filter("payee_vpa IS NOT NULL"))
        .agg(
            F.count("*").alias("rows"),
            F.expr(f"approx_top_k_accumulate(payee_vpa, {max_tracked}) AS part"),
        )
        .groupBy(
            F.lit(True)
        )  # A constant key makes empty input yield no rows instead of an empty sketch
        .agg(
            F.sum("rows").alias("total_count"),
            F.expr(f"approx_top_k_combine(part, {max_tracked}) AS sketch"),
        )
        .selectExpr(
            f"inline(approx_top_k_estimate(sketch, {top_k})) AS (payee_vpa, estimated_count)",
            "total_count",
        )
        .filter(F.col("estimated_count") >= F.col("total_count") * cutoff)
    )


def _group_by_task_group(rows: DataFrame) -> GroupedData:
    return rows.withColumn(
        "task_group", F.spark_partition_id() % _NUM_TASK_GROUPS
    ).groupBy("task_group")


def _sketch_union_aggregates() -> list[Column]:
    estimates = [
        F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
        for name in ("payers", "payees")
    ]
    return [F.sum("payment_count").alias("payment_count"), *estimates]
