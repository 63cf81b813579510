"""Metric definitions, including each metric's source and the anomaly checks that apply to it."""

from settlewatch.operators.reconcile import ORPHAN, UNSETTLED_STALE, UNSETTLED_SUCCESS

# Flows by layer. Each flow is named after its target table.
LAYER_FLOWS = {
    "bronze": ("transactions_bronze", "settlements_bronze"),
    "silver": (
        "transactions_parsed",
        "transactions_quarantine",
        "transactions_silver",
        "settlements_silver",
        "settlements_quarantine",
    ),
    "gold": ("reconciled",),
}
FLOWS = tuple(flow for flows in LAYER_FLOWS.values() for flow in flows)

# Row count metrics, mapped to the flow whose output rows they count.
FLOW_METRICS = {
    "txn_bronze_count": "transactions_bronze",
    "settlement_bronze_count": "settlements_bronze",
    "txn_silver_count": "transactions_silver",
    "txn_silver_reject_count": "transactions_quarantine",
    "settlement_silver_count": "settlements_silver",
    "gold_count": "reconciled",
}

# Metric names per feed: (ingested row count, rejected row count, rejection rate).
REJECTION_METRICS = {
    "transactions": (
        "txn_bronze_count",
        "txn_silver_reject_count",
        "txn_rejection_rate",
    ),
    "settlements": (
        "settlement_bronze_count",
        "settlement_silver_rejected_count",
        "settlement_rejection_rate",
    ),
}

# Metrics that each count one reconciliation outcome. Their sum is the discrepancy rate's numerator.
DISCREPANCY_METRICS = {
    "gold_discrep_unsettled_success_count": UNSETTLED_SUCCESS,
    "gold_discrep_stale_pending_count": UNSETTLED_STALE,
    "orphan_record_count": ORPHAN,
}

# Metrics that are stable across runs, checked by z-score.
DENSE_METRICS = (
    "txn_bronze_count",
    "settlement_bronze_count",
    "txn_silver_count",
    "settlement_silver_count",
    "bronze_duration",
    "silver_duration",
    "gold_duration",
    "total_duration",
)

# Rare-event metrics vary too much for a z-score, so they are checked against the baseline maximum.
RARE_METRICS = (
    "settlement_rescued_count",
    "txn_silver_reject_count",
    "txn_rejection_rate",
    "gold_discrep_unsettled_success_count",
    "gold_discrep_stale_pending_count",
    "orphan_record_count",
    "discrepancy_rate",
)

CHECKED_METRICS = DENSE_METRICS + RARE_METRICS

# Anomaly rule parameters.
BASELINE_RUNS = 50
ZSCORE_LIMIT = 1.8
VOLUME_FLOOR = 10
VOLUME_METRICS = ("txn_bronze_count", "settlement_bronze_count")

# Checked metrics by layer, ordered from upstream to downstream.
LAYER_METRICS = {
    "bronze": (
        "txn_bronze_count",
        "settlement_bronze_count",
        "settlement_rescued_count",
        "bronze_duration",
    ),
    "silver": (
        "txn_silver_count",
        "txn_silver_reject_count",
        "settlement_silver_count",
        "txn_rejection_rate",
        "silver_duration",
    ),
    "gold": (*DISCREPANCY_METRICS, "discrepancy_rate", "gold_duration"),
    "overall": ("total_duration",),
}
