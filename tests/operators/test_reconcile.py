"""Tests for all ten reconciliation outcomes under both SLA rules, hand-computed as of noon on 30 January."""

import pytest

from settlewatch import schemas
from settlewatch.operators.reconcile import Sla, reconcile
from tests.helpers import (
    NOON,
    line,
    collect_as_map,
    parsed,
    payload,
    collect_rows,
    typed,
)

# Each case holds the payment status, initiation time, settlement status, settlement date and expected outcome.
# A single outcome applies to both SLA rules; otherwise the rolling outcome precedes the calendar one.
CASES = [
    ("SUCCESS", "01-30 10:00:00", "SETTLED", "2024-01-30", "RECONCILED"),
    ("PENDING", "01-20 10:00:00", "SETTLED", "2024-01-30", "SETTLED RECONCILED"),
    (
        "SUCCESS",
        "01-30 10:00:00",
        "PENDING",
        "2024-01-30",
        "DISCREPANCY STATUS MISMATCH",
    ),
    ("SUCCESS", "01-30 11:59:59", None, None, "DISCREPANCY UNSETTLED SUCCESS"),
    (None, None, "SETTLED", "2024-01-30", "ORPHAN RECORD"),
    (None, None, "PENDING", "", "ORPHAN RECORD"),
    ("FAILED", "01-30 10:00:00", "SETTLED", "2024-01-30", "ORPHAN RECORD"),
    ("PENDING", "01-30 00:00:00", None, None, "PENDING WITHIN SLA"),
    ("PENDING", "01-29 12:00:00", None, None, "UNKNOWN"),
    ("PENDING", "01-29 11:59:59", None, None, "DISCREPANCY STALE PENDING", "UNKNOWN"),
    ("PENDING", "01-28 23:59:59", None, None, "DISCREPANCY STALE PENDING"),
    ("PENDING", "01-30 10:00:00", "PENDING", "2024-01-31", "PENDING"),
    ("PENDING", "01-28 10:00:00", "PENDING", "2024-01-30", "STALE PENDING"),
    ("PENDING", "01-20 10:00:00", "PENDING", "2024-01-21", "STALE PENDING", "PENDING"),
    ("PENDING", "01-30 10:00:00", "PENDING", "2024-02-01", "UNKNOWN", "STALE PENDING"),
    ("PENDING", "01-30 10:00:00", "PENDING", "", "UNKNOWN"),
    ("PENDING", "01-20 10:00:00", "PENDING", "", "STALE PENDING", "UNKNOWN"),
]


@pytest.mark.parametrize(("sla", "choice"), [(Sla.ROLLING, 0), (Sla.CALENDAR, -1)])
def test_assigns_expected_outcomes_and_flags(spark, sla, choice):
    payloads, lines, expected = [], [], {}
    for index, (
        payment_status,
        initiated_at,
        settlement_status,
        settlement_date,
        *outcomes,
    ) in enumerate(CASES):
        txn_id = f"T{index}"
        expected[txn_id] = outcomes[choice]
        if payment_status:
            payloads.append(
                payload(
                    txn_id,
                    status=payment_status,
                    initiated_timestamp=f"2024-{initiated_at}",
                )
            )
        if settlement_status:
            lines.append(line(txn_id, status=settlement_status, date=settlement_date))

    gold_df = reconcile(parsed(spark, *payloads), typed(spark, *lines), NOON, sla)
    assert gold_df.schema.simpleString() == schemas.RECONCILED.simpleString()
    assert collect_as_map(gold_df, "txn_id", "reconciliation") == expected
    assert collect_as_map(gold_df, "txn_id", "flag") == {
        txn_id: int(txn_id not in ("T0", "T1")) for txn_id in expected
    }


def test_amounts_and_rrns_from_both_sides_are_included_but_not_compared(spark):
    gold_df = reconcile(
        parsed(spark, payload(amount=1, rrn="sent")),
        typed(spark, line(amount="2", rrn="other")),
        NOON,
    )
    assert collect_rows(
        gold_df.select("amount", "settlement_amount", "rrn", "settlement_rrn", "flag")
    ) == [
        {
            "amount": 1,
            "settlement_amount": 2,
            "rrn": "sent",
            "settlement_rrn": "other",
            "flag": 0,
        }
    ]


def test_excludes_failed_payment_without_settlement(spark):
    assert reconcile(
        parsed(spark, payload(status="FAILED")), typed(spark), NOON
    ).isEmpty()
