"""Test anomaly rule boundaries, the frozen baseline and rolling anomaly detection."""

import math
from datetime import timedelta

import pytest

from settlewatch import schemas
from settlewatch.monitoring import anomalies, baseline
from settlewatch.plans.monitor import Monitor
from settlewatch.queries.catalogue import sql_definition
from settlewatch.queries.period import Period
from tests.helpers import (
    NOON,
    assert_same_rows,
    column,
    make_df,
    collect_as_map,
    collect_rows,
    run_sql,
)


def make_single_metric_df(spark, metric: str, values):
    records = [
        {"run_id": str(value), "run_date": NOON + timedelta(days=day), metric: value}
        for day, value in enumerate(values)
    ]
    return make_df(spark, records, schemas.RUN_METRICS)


@pytest.mark.parametrize(
    ("metric", "usual", "expected"),
    [
        (
            "txn_silver_count",
            [90, 100, 110],
            {118: None, 82: None, 119: "zscore", 81: "zscore", None: None},
        ),
        ("txn_bronze_count", [90, 100, 110], {9: "zscore"}),
        ("txn_bronze_count", [8, 10, 12], {9: "low_volume", 10: None}),
        ("settlement_bronze_count", [None], {0: "low_volume", 500: None}),
        ("gold_duration", [0.1] * 7, {6.0: None}),
        (
            "gold_duration",
            [1.0, math.nan, 3.0, math.inf],
            {9.0: "zscore", math.inf: None},
        ),
        ("orphan_record_count", [0, 1, 2], {2: "threshold", 1: None}),
        ("orphan_record_count", [0, 0], {0: "threshold"}),
        ("gold_count", [1, 2, 3], {1000: None}),
        ("txn_bronze_count", [], {0: None}),
    ],
)
def test_reports_first_matching_rule(spark, metric, usual, expected):
    statistics = baseline.compute_statistics(
        make_single_metric_df(spark, metric, usual)
    )
    result = anomalies.detect_anomalies(
        make_single_metric_df(spark, metric, expected), statistics
    )
    assert collect_as_map(result, "run_id", "rule") == {
        str(value): rule for value, rule in expected.items() if rule
    }


def test_ignore_zero_suppresses_findings_for_zero_values(spark):
    statistics = baseline.compute_statistics(
        make_single_metric_df(spark, "orphan_record_count", [0, 0])
    )
    result = anomalies.detect_anomalies(
        make_single_metric_df(spark, "orphan_record_count", [0, 1]),
        statistics,
        ignore_zero=True,
    )
    assert column(result, "metric_value") == [1]


def test_baseline_requires_min_runs_and_stays_frozen(spark, warehouse):
    def freeze_baseline(*counts):
        statistics = Monitor(warehouse).freeze(
            make_single_metric_df(spark, "txn_bronze_count", counts), size=3, min_runs=3
        )
        return collect_rows(statistics.select("baseline_runs", "txn_bronze_count_mean"))

    assert freeze_baseline(1, 2) == []
    assert (
        freeze_baseline(1, 2, 3, 400)
        == freeze_baseline(7, 8, 9)
        == [{"baseline_runs": 3, "txn_bronze_count_mean": 2}]
    )
    assert sorted(column(Monitor(warehouse).baseline_runs.read(), "run_id")) == [
        "1",
        "2",
        "3",
    ]


@pytest.mark.parametrize("block_runs", [7, 50, 64])
def test_rolling_anomalies_are_independent_of_block_size(
    uncoalesced, recordings, block_runs
):
    result = anomalies.detect_rolling_anomalies(
        Period(uncoalesced, recordings["awkward"]).history(), block_runs=block_runs
    )
    assert_same_rows(
        result.toArrow(),
        run_sql(sql_definition("trailing_baseline_anomalies"), recordings["awkward"]),
    )
