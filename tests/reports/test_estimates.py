"""Tests for sketch-based estimates against exact counts and quantiles."""

import math
from collections import Counter, defaultdict
from datetime import date

import pytest
from pyspark.sql import functions as F

from settlewatch.feeds import SETTLEMENTS, TRANSACTIONS
from settlewatch.operators.validation import get_valid_rows
from settlewatch.queries.period import Period
from settlewatch.queries.reports.data_quality import approx_delay_quantiles
from settlewatch.queries.reports.parties import (
    approx_active_parties,
    approx_heavy_payees,
)
from settlewatch.reports import estimates
from tests.helpers import column, line, collect_as_map, collect_rows, typed

# Far exceeds the capacity of any of the sketches.
LARGE_COUNT = 1_000_000


def expected_party_counts(payments: list[dict]) -> dict:
    distinct_vpas = {
        role: {payment[f"{role}_vpa"] for payment in payments} - {None}
        for role in ("payer", "payee")
    }
    approx_counts = {
        f"{role}s": pytest.approx(len(vpas), rel=0.05, abs=2)
        for role, vpas in distinct_vpas.items()
    }
    return {"payment_count": len(payments), **approx_counts}


def assert_heavy_hitters(actual: list[dict], exact_counts: Counter) -> None:
    total = exact_counts.total()
    assert {
        payee for payee, count in exact_counts.items() if count >= 0.01 * total
    } <= {row["payee_vpa"] for row in actual}
    for row in actual:
        assert exact_counts[row["payee_vpa"]] >= 0.009 * total
        assert (
            abs(row["estimated_count"] - exact_counts[row["payee_vpa"]])
            <= 0.001 * total
        )
        assert row["total_count"] == total


def test_estimates_distinct_parties_per_day_and_overall(spark, any_recording):
    payments_by_day = defaultdict(list)
    for payment in collect_rows(Period(spark, any_recording).payments()):
        payments_by_day[payment["txn_date"]].append(payment)
        payments_by_day["all"].append(payment)
    actual = {
        row.pop("txn_date"): row
        for row in collect_rows(approx_active_parties(spark, any_recording))
    }
    assert actual == {
        day: expected_party_counts(payments)
        for day, payments in payments_by_day.items()
    }


def test_daily_sketches_estimate_distinct_parties_over_date_range(spark, data_dir):
    payments_df = Period(spark, data_dir).payments()
    actual_df = estimates.estimate_parties_between(
        estimates.build_daily_party_sketches(payments_df),
        date(2024, 1, 5),
        date(2024, 1, 11),
    )
    assert collect_rows(actual_df) == [
        expected_party_counts(
            collect_rows(
                payments_df.filter("txn_date BETWEEN '2024-01-05' AND '2024-01-11'")
            )
        )
    ]


def test_delay_quantiles_are_within_rank_error_bounds(spark, any_recording):
    period = Period(spark, any_recording)
    actual = collect_rows(approx_delay_quantiles(spark, any_recording).sort("permille"))
    for feed, typed_df in (
        (TRANSACTIONS, period.parsed()),
        (SETTLEMENTS, period.settlements_bronze()),
    ):
        valid_rows = collect_rows(get_valid_rows(typed_df, feed))
        delays = sorted(
            (row[feed.arrival_time] - row[feed.event_time]).total_seconds()
            for row in valid_rows
        )
        feed_quantiles = [row for row in actual if row["source"] == feed.name]
        assert [row["permille"] for row in feed_quantiles] == (
            [500, 900, 950, 990, 999] if delays else []
        )
        for row in feed_quantiles:
            rank = len(delays) * row["permille"] / 1000
            rank_error = len(delays) / 2000 + 1
            allowed_delays = delays[
                max(math.floor(rank - rank_error), 1) - 1 : math.ceil(rank + rank_error)
            ]
            assert allowed_delays[0] <= row["delay_seconds"] <= allowed_delays[-1]
            assert row["row_count"] == len(delays)


def test_delay_quantiles_stay_accurate_when_many_full_sketches_are_merged(spark):
    (settlement,) = collect_rows(typed(spark, line()))
    replicated_df = spark.range(LARGE_COUNT, numPartitions=16).withColumns(
        {name: F.lit(value) for name, value in settlement.items()}
    )
    delayed_df = replicated_df.withColumn(
        "landed_at",
        F.timestamp_seconds(F.unix_seconds("settled_timestamp") + F.col("id")),
    )
    actual = collect_as_map(
        estimates.delay_quantiles(delayed_df, SETTLEMENTS), "permille", "delay_seconds"
    )
    exact_quantiles = {
        permille: LARGE_COUNT * permille / 1000 for permille in estimates.PERMILLES
    }
    assert actual == pytest.approx(exact_quantiles, abs=LARGE_COUNT / 2000)


def test_finds_all_heavy_hitter_payees_with_counts_within_tolerance(
    spark, any_recording
):
    payees = column(
        Period(spark, any_recording).payments().dropna(subset="payee_vpa"), "payee_vpa"
    )
    assert_heavy_hitters(
        collect_rows(approx_heavy_payees(spark, any_recording)), Counter(payees)
    )


def test_finds_payee_at_exactly_one_percent_in_high_cardinality_data(spark):
    payee_expr = "CASE WHEN id % 100 = 0 THEN '' WHEN id % 100 = 1 AND id < 890000 THEN 'below' ELSE string(id) END"
    payments_df = spark.range(LARGE_COUNT, numPartitions=16).select(
        F.expr(payee_expr).alias("payee_vpa")
    )
    assert_heavy_hitters(
        collect_rows(estimates.find_frequent_payees(payments_df)),
        Counter(column(payments_df, "payee_vpa")),
    )
