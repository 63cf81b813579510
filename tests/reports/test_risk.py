"""Tests for the exception risk model on held-out payments."""

import pandas as pd
import pytest

from settlewatch.queries.period import Period
from settlewatch.queries.reports.reconciliation import (
    TRAINING_CUTOFF,
    exception_risk_model,
)
from tests.helpers import (
    at,
    make_file_lines,
    line,
    collect_as_map,
    messages,
    payload,
    write_recording,
)

EARLY_TIMESTAMP = "2024-01-05T10:00:00Z"


def compute_roc_auc(labels: pd.Series, scores: pd.Series) -> float:
    positives = (labels == 1).sum()
    negatives = (labels == 0).sum()
    return (scores.rank()[labels == 1].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def test_holdout_auc_is_comparable_to_group_mean_baseline(spark, data_dir):
    gold = (
        Period(spark, data_dir)
        .reconciled()
        .dropna(subset="status")
        .toArrow()
        .to_pandas()
        .set_index("txn_id")
    )
    gold["group"] = gold["status"] + "/" + gold["payee_bank"].fillna("(none)")
    gold["risk"] = pd.Series(
        collect_as_map(exception_risk_model(spark, data_dir), "txn_id", "risk")
    )
    is_training = gold["initiated_timestamp"] < TRAINING_CUTOFF
    training = gold[is_training]
    holdout = gold[~is_training]
    assert training["risk"].isna().all() and holdout["risk"].between(0, 1).all()

    # Exclude the last few days because their settlements have not arrived yet.
    eval_set = holdout[holdout["initiated_timestamp"] < at("2024-01-27")]
    group_means = (
        eval_set["group"]
        .map(training.groupby("group")["flag"].mean())
        .fillna(training["flag"].mean())
    )
    assert (
        compute_roc_auc(eval_set["flag"], eval_set["risk"])
        >= compute_roc_auc(eval_set["flag"], group_means) - 0.02
    )


@pytest.mark.parametrize(
    "history",
    [[], [payload("old", initiated_timestamp=EARLY_TIMESTAMP)]],
    ids=["none", "one-sided"],
)
def test_unseen_categories_are_scored_without_label_leakage(spark, tmp_path, history):
    new_payloads = [
        payload("settled", payee_bank=None),
        payload("unsettled", payee_bank=None),
    ]
    recording_dir = write_recording(
        tmp_path,
        payment_messages=messages(history + new_payloads),
        settlement_lines=make_file_lines([line("settled")]),
    )
    risks = collect_as_map(exception_risk_model(spark, recording_dir), "txn_id", "risk")
    assert 0 < risks["settled"] == risks["unsettled"] < 1
