"""Test the statistical models of run history against in-memory reference calculations."""

import math
import statistics

import numpy as np
import pytest

from settlewatch import schemas
from settlewatch.monitoring import models
from settlewatch.monitoring.catalogue import DENSE_METRICS
from settlewatch.queries.monitoring.findings import (
    clipped_baseline,
    multivariate_run_outliers,
    run_duration_model,
)
from settlewatch.queries.period import Period
from tests.helpers import column, make_df, collect_as_map, collect_rows

FIT_COLUMNS = ("txn_bronze_count", "settlement_bronze_count", "total_duration")


@pytest.fixture
def history(spark, any_recording) -> list[dict]:
    return collect_rows(Period(spark, any_recording).history())


def extract_complete_runs(runs: list[dict], columns) -> tuple[list[str], np.ndarray]:
    complete_runs = [
        run
        for run in runs
        if all(run[name] is not None and math.isfinite(run[name]) for name in columns)
    ]
    values = np.array(
        [[run[name] for name in columns] for run in complete_runs], dtype=float
    ).reshape(-1, len(columns))
    return [run["run_id"] for run in complete_runs], values


def make_run_metrics_df(spark, columns, values):
    records = [
        {"run_id": str(index), **dict(zip(columns, row, strict=True))}
        for index, row in enumerate(values)
    ]
    return make_df(spark, records, schemas.RUN_METRICS)


def test_sigma_clipping_iterates_until_convergence(spark, any_recording, history):
    result = {
        metric: np.array(row, dtype=float)
        for metric, *row in clipped_baseline(spark, any_recording).collect()
    }
    assert set(result) == set(DENSE_METRICS)
    for metric in DENSE_METRICS:
        retained = values = extract_complete_runs(history, [metric])[1].ravel().tolist()
        iterations = 0
        while True:
            mean = statistics.mean(retained) if retained else None
            stddev = statistics.stdev(retained) if len(retained) > 1 else None
            inliers = [
                value
                for value in retained
                if not stddev or abs(value - mean) <= 3 * stddev
            ]
            if inliers == retained:
                break
            retained, iterations = inliers, iterations + 1
        expected = np.array(
            [iterations, len(retained), len(values) - len(retained), mean, stddev],
            dtype=float,
        )
        np.testing.assert_allclose(result[metric], expected, rtol=1e-9)


def test_expected_durations_match_least_squares_fit(spark, any_recording, history):
    run_ids, values = extract_complete_runs(history, FIT_COLUMNS)
    design_matrix = np.column_stack([np.ones(len(values)), values[:, :2]])
    durations = values[:, 2]
    fitted = design_matrix @ np.linalg.lstsq(design_matrix, durations)[0]
    threshold = max(0.001, 1.8 * np.std(durations - fitted, ddof=1)) if run_ids else 0

    result = run_duration_model(spark, any_recording)
    assert collect_as_map(result, "run_id", "expected_duration") == pytest.approx(
        dict(zip(run_ids, fitted, strict=True))
    )
    assert collect_as_map(result, "run_id", "slow") == dict(
        zip(run_ids, durations - fitted > threshold, strict=True)
    )


@pytest.mark.parametrize(
    ("values", "expected"),
    [
        ([(5, 7, 3.0)], [3]),
        ([(5, 7, 1.0), (5, 7, 3.0)], [2, 2]),
        ([(10**9 + n, 2 * n, 10.0 + n) for n in range(4)], [10, 11, 12, 13]),
    ],
    ids=["single run", "constant counts", "collinear counts"],
)
def test_rank_deficient_regression_returns_fitted_values(spark, values, expected):
    result = models.slow_runs(make_run_metrics_df(spark, FIT_COLUMNS, values)).sort(
        "run_id"
    )
    assert column(result, "expected_duration") == pytest.approx(expected)
    assert set(column(result, "slow")) == {False}


def test_mahalanobis_distances_match_numpy(spark, data_dir):
    history = collect_rows(Period(spark, data_dir).history())
    sorted_runs = sorted(
        (run for run in history if run["run_date"]),
        key=lambda run: (run["run_date"], run["run_id"]),
    )
    baseline_ids, baseline_values = extract_complete_runs(
        sorted_runs[:50], models.INDEPENDENT_METRICS
    )
    run_ids, values = extract_complete_runs(history, models.INDEPENDENT_METRICS)
    centred = values - baseline_values.mean(axis=0)
    expected = dict(
        zip(
            run_ids,
            (centred @ np.linalg.inv(np.cov(baseline_values.T)) * centred).sum(axis=1),
            strict=True,
        )
    )
    threshold = max(expected[run_id] for run_id in baseline_ids)

    result = multivariate_run_outliers(spark, data_dir)
    assert collect_as_map(result, "run_id", "squared_distance") == pytest.approx(
        expected
    )
    assert collect_as_map(result, "run_id", "outlier") == {
        run_id: value > threshold for run_id, value in expected.items()
    }


@pytest.mark.parametrize(
    "flaw", ["no runs", "seven runs", "constant metric", "dependent metric"]
)
def test_degenerate_baseline_gives_null_distances(spark, flaw):
    values = np.random.default_rng(0).integers(
        1, 1000, (20, len(models.INDEPENDENT_METRICS))
    )
    if flaw == "constant metric":
        values[:, 0] = 3
    if flaw == "dependent metric":
        values[:, 0] = 2 * values[:, 1] - values[:, 2]
    baseline_values = values[: {"no runs": 0, "seven runs": 7}.get(flaw, len(values))]
    runs, baseline = (
        make_run_metrics_df(spark, models.INDEPENDENT_METRICS, matrix.tolist())
        for matrix in (values, baseline_values)
    )
    result = models.detect_multivariate_outliers(runs, baseline)
    assert result.select("squared_distance", "outlier").collect() == [(None, None)] * 20
