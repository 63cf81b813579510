"""Every report on a few rows, against results that were worked out by hand. The clock is 2024-01-30 12:00.

All rows are made up, the corrupted ones included.
"""

from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from settlewatch.queries.catalogue import named_queries
from tests.helpers import (
    NOON,
    at,
    make_file_lines,
    line,
    messages,
    payload,
    collect_rows,
    write_recording,
)

UNSETTLED = "DISCREPANCY UNSETTLED SUCCESS"
STALE = "DISCREPANCY STALE PENDING"
ORPHAN = "ORPHAN RECORD"
MISMATCH = "DISCREPANCY STATUS MISMATCH"


def make_payment_payload(
    txn_id: str, amount: float, initiated_at: str = "30 10:00:00", **overrides
) -> str:
    return payload(
        txn_id,
        amount=amount,
        initiated_timestamp=f"2024-01-{initiated_at}",
        **overrides,
    )


def make_settlement_line(
    txn_id: str, amount: float | str, settled_at: str = "30 11:00:00", **overrides
) -> str:
    return line(
        txn_id,
        amount=str(amount),
        time=f"2024-01-{settled_at}",
        **{"date": f"2024-01-{settled_at[:2]}", **overrides},
    )


def ledger() -> tuple[dict, dict]:
    """Build a scenario with one payment for each processing outcome."""
    payments = [
        make_payment_payload("good", 100),
        make_payment_payload("short", 50, "29 10:00:00", status="PENDING"),
        make_payment_payload("held", 30, "29 10:00:00"),
        make_payment_payload("silent", 20),
        make_payment_payload("stale", 7, "29 11:59:59", status="PENDING"),
        make_payment_payload("edge", 3, "29 12:00:00", status="PENDING"),
        make_payment_payload("failed", 5, status="FAILED"),
        make_payment_payload("rejected", -1, channel="FAX"),
        make_payment_payload("unsure", 1, status=None),
    ]
    lines = [
        make_settlement_line("good", 100),
        make_settlement_line("short", 49.99, rrn="other"),
        make_settlement_line("held", 30, status="PENDING"),
        make_settlement_line("held", 30),
        make_settlement_line("typo", 20, rrn="R-silent"),
        make_settlement_line("stale", "7 INR"),
        make_settlement_line("failed", 5),
        make_settlement_line("rejected", 2),
        make_settlement_line("unsure", 1),
    ]
    duplicate_messages = messages(
        [make_payment_payload("good", 100)], 12, NOON + timedelta(seconds=1.5)
    )
    skipped_lines = [
        row
        for file_name in ("b.txt", "c.txt")
        for row in make_file_lines([make_settlement_line("edge", 3)], file_name)
    ]
    return {
        "payment_messages": messages(payments) + duplicate_messages,
        "settlement_lines": make_file_lines(lines) + skipped_lines,
    }, {
        "outcome_summary": [
            ("RECONCILED", 0, 1, 100, 100, 0.1),
            ("SETTLED RECONCILED", 0, 1, 50, 49.99, 0.1),
            (MISMATCH, 1, 1, 30, 30, 0.1),
            (UNSETTLED, 1, 1, 20, 0, 0.1),
            (STALE, 1, 1, 7, 0, 0.1),
            ("UNKNOWN", 1, 1, 3, 0, 0.1),
            (ORPHAN, 1, 4, 0, 28, 0.4),
        ],
        "daily_reconciliation_report": [
            ("29", 4, 1, 50, 3, 40, 0.25, 40),
            ("30", 6, 1, 100, 5, 48, 0.8333, 88),
        ],
        "sla_rule_differences": [
            ("stale", 7, "29 11:59:59", None, None, STALE, "UNKNOWN")
        ],
        "matched_value_mismatches": [
            (
                "short",
                "SETTLED RECONCILED",
                "both",
                50,
                49.99,
                -0.01,
                "R-short",
                "other",
            )
        ],
        "reconcile_latest_status": [("held", MISMATCH, "RECONCILED")],
        "orphan_causes": [
            ("typo", 20, "no_message", 0),
            ("failed", 5, "failed_payment", 1),
            ("rejected", 2, "quarantined", 1),
            ("unsure", 1, "undecided", 1),
        ],
        "unsettled_causes": [
            ("silent", UNSETTLED, 20, "no_line", 0),
            ("stale", STALE, 7, "quarantined", 1),
            ("edge", "UNKNOWN", 3, "skipped_file", 2),
        ],
        "rematch_orphans": [("silent", "typo", "R-silent", 20, "RECONCILED")],
        "linked_record_groups": [("silent", "silent", 2, 1), ("typo", "silent", 2, 1)],
        "rule_violation_counts": [
            ("transactions", "30", "amount_range", 1, 0, 0.1),
            ("transactions", "30", "channel", 1, 0, 0.1),
            ("settlements", "30", "settlement_amount", 1, 1, 0.1111),
        ],
        "row_conservation": [
            ("transactions", "30", 10, 1, 1, 1, 7, 6),
            ("settlements", "30", 9, 1, 0, 1, 7, 7),
        ],
        "duplicate_audit": [
            ("transactions", "good", 2, "SUCCESS", "SUCCESS", False, 1.5),
            ("settlements", "held", 2, "PENDING", "SETTLED", True, 0),
        ],
        "settlement_file_audit": [
            ("a.csv", "30 12:00:00", True, True, 9, 1, 1, 237.99, None),
            ("b.txt", "30 12:00:00", False, True, 1, 0, 0, 3, None),
            ("c.txt", "30 12:00:00", False, True, 1, 0, 0, 3, "b.txt"),
        ],
        "offset_gaps": [(0, 9, 11, 3, "30 12:00:00", "30 12:00:01")],
        "rescued_value_shapes": [
            ("settlement_amount", "9 a", 1, "7 INR", "30 12:00:00", "30 12:00:00")
        ],
    }


def ages() -> tuple[dict, dict]:
    """Build a scenario with unsettled payments at and one second below each aging boundary, plus a future-dated one."""
    initiated_times = [
        "31 00:00:00",
        "29 12:00:01",
        "29 12:00:00",
        "27 12:00:01",
        "27 12:00:00",
        "23 12:00:01",
        "23 12:00:00",
    ]
    payments = [
        make_payment_payload(txn_id, 2**index, initiated_times[index])
        for index, txn_id in enumerate("abcdefg")
    ]
    # The SHA-256 digests of these IDs begin with 18, 25, 2e, 3e, 3f, ca and cd.
    amounts_in_digest_order = {
        "d": 8,
        "f": 32,
        "c": 4,
        "b": 2,
        "e": 16,
        "a": 1,
        "g": 64,
    }
    return {"payment_messages": messages(payments)}, {
        "exception_aging": [
            (UNSETTLED, "TWO", "under_1d", 2, 3, "29 12:00:01"),
            (UNSETTLED, "TWO", "1d_to_3d", 2, 12, "27 12:00:01"),
            (UNSETTLED, "TWO", "3d_to_7d", 2, 48, "23 12:00:01"),
            (UNSETTLED, "TWO", "7d_plus", 1, 64, "23 12:00:00"),
        ],
        "exception_audit_sample": [
            (txn_id, UNSETTLED, rank, 7, amount, None)
            for rank, (txn_id, amount) in enumerate(amounts_in_digest_order.items(), 1)
        ],
    }


def banks() -> tuple[dict, dict]:
    """Build a scenario with transfers among three banks over two days."""
    transfers = [
        ("A", "B", 10, 28),
        ("B", "A", 4, 28),
        ("B", "C", 1, 28),
        ("B", "A", 6, 29),
        ("A", "A", 9, 29),
    ]
    payments = [
        make_payment_payload(
            f"T{index}", amount, f"{day} 10:00:00", payer_bank=payer, payee_bank=payee
        )
        for index, (payer, payee, amount, day) in enumerate(transfers)
    ]
    payments += [
        make_payment_payload("open", 2, "30 11:58:00", payer_bank="A", channel="APP")
    ]
    payments += [make_payment_payload("failed", 3, payer_bank=None, status="FAILED")]
    lines = [
        make_settlement_line(f"T{index}", amount, f"{day} 11:00:00")
        for index, (_, _, amount, day) in enumerate(transfers)
    ]
    return {
        "payment_messages": messages(payments),
        "settlement_lines": make_file_lines(lines),
    }, {
        "bank_net_positions": [
            ("A", "28", 10, 4, -6, -6),
            ("B", "28", 5, 10, 5, 5),
            ("C", "28", 0, 1, 1, 1),
            ("A", "29", 9, 15, 6, 0),
            ("B", "29", 6, 0, -6, -1),
        ],
        "interbank_obligations": [
            ("28", "A", "B", 2, 14, 6),
            ("28", "B", "C", 1, 1, 1),
            ("29", "B", "A", 1, 6, 6),
        ],
        "bank_scorecard": [
            ("bank_channel", "A", "QR", 2, 19, 0, 2, 2, 1),
            ("bank_channel", "A", "APP", 1, 2, 0, 0, 0, 0),
            ("bank_channel", "B", "QR", 3, 11, 0, 3, 3, 1),
            ("bank_channel", None, "QR", 1, 3, 1, 1, 0, None),
            ("bank", "A", None, 3, 21, 0, 2, 2, 0.6667),
            ("bank", "B", None, 3, 11, 0, 3, 3, 1),
            ("bank", None, None, 1, 3, 1, 1, 0, None),
            ("total", None, None, 7, 35, 1, 6, 5, 0.8333),
        ],
    }


def latencies() -> tuple[dict, dict]:
    """Build a scenario with 20 settlements, so the percentiles fall at ranks 10, 19 and 20. One takes exactly a day."""
    latency_seconds = [-5, *range(2, 19), 86_400, 86_400.5]
    settled_times = [
        (at("2024-01-20") + timedelta(seconds=latency)).isoformat()
        for latency in latency_seconds
    ]
    payments = [make_payment_payload(ts, 1, "20") for ts in settled_times]
    lines = [line(ts, time=ts) for ts in settled_times]
    return {
        "payment_messages": messages(payments),
        "settlement_lines": make_file_lines(lines),
    }, {
        "settlement_latency": [("TWO", "QR", 20, 8648.275, 10, 86_400, 86_400.5, 1)],
    }


def volumes() -> tuple[dict, dict]:
    """Build a scenario where one bank's volume drops to zero on the sixth day while another's stays constant."""
    bank_days = [("ONE", day) for day in range(11, 16)] + [
        ("STEADY", day) for day in range(11, 17)
    ]
    payments = [
        make_payment_payload(
            f"{bank}{day}",
            day,
            f"{day} 09:30:00",
            payer_bank=bank,
            payee_vpa=f"{bank}{day}",
        )
        for bank, day in bank_days
    ]
    top_payees = [
        "steady16",
        *[f"{bank}{day}" for day in (15, 14, 13, 12) for bank in ("one", "steady")],
        "one11",
    ]
    return {"payment_messages": messages(payments)}, {
        "bank_volume_anomalies": [
            ("ONE", "2024-01-16", "09", 0, 0.8333, 0.4082, -2.0412)
        ],
        "top_exposed_payees": [
            ("TWO", rank, payee, 1, int(payee[-2:]), f"{payee[-2:]} 09:30:00")
            for rank, payee in enumerate(top_payees, 1)
        ],
    }


def retries() -> tuple[dict, dict]:
    """Build a scenario where a payer retries immediately, after exactly two minutes, then after just over two."""
    payments = [
        make_payment_payload("a", 5, "30 10:00:00"),
        make_payment_payload("b", 5, "30 10:00:00", rrn="R-a", payee_vpa="SHOP@two"),
        make_payment_payload("c", 5, "30 10:02:00"),
        make_payment_payload("d", 5, "30 10:04:00.001"),
        make_payment_payload("e", 6, "30 10:05:00"),
    ]
    lines = [
        make_settlement_line("a", 5, "30 10:02:00"),
        make_settlement_line("b", 5, "30 10:01:00", status="PENDING"),
        make_settlement_line("e", 6, "30"),
    ]
    return {
        "payment_messages": messages(payments),
        "settlement_lines": make_file_lines(lines),
    }, {
        "double_payments": [
            ("b", "a", "payer@one", "shop@two", 5, 0, True),
            ("c", "b", "payer@one", "shop@two", 5, 120, False),
        ],
        "payee_running_exposure": [
            ("a", "shop@two", "30 10:00:00", 5, 2, 10),
            ("b", "shop@two", "30 10:00:00", 5, 2, 10),
            ("c", "shop@two", "30 10:02:00", 5, 2, 10),
            ("d", "shop@two", "30 10:04:00", 5, 3, 15),
            ("e", "shop@two", "30 10:05:00", 6, 3, 15),
        ],
    }


def runs() -> tuple[dict, dict]:
    """Build a scenario with three daily runs, during which one payment becomes stale and another settles.

    The second run receives a row whose event time equals its watermark.
    """
    first_run_messages = messages(
        [make_payment_payload("ages", 1, "10 11:00:00", status="PENDING"), "oops"],
        0,
        at("2024-01-10 12:00"),
    )
    second_run_messages = messages(
        [make_payment_payload("waits", 8, "10 10:40:00")], 2, at("2024-01-10 12:00:01")
    )
    tables = {
        "payment_messages": first_run_messages
        + second_run_messages
        + messages([make_payment_payload("after the last run", 1)], 3),
        "settlement_lines": make_file_lines(
            [make_settlement_line("waits", 8, "12")], landed=at("2024-01-12")
        ),
        "job_runs": [
            {"run_id": str(day), "run_date": at(f"2024-01-{day} 12:00")}
            for day in (10, 11, 12)
        ],
    }
    return tables, {
        "outcome_history": [
            ("ages", 1, "PENDING WITHIN SLA", "10 12:00:00", "11 12:00:00"),
            ("ages", 2, STALE, "11 12:00:00", None),
            ("waits", 1, UNSETTLED, "11 12:00:00", "12 12:00:00"),
            ("waits", 2, "RECONCILED", "12 12:00:00", None),
        ],
        "outcome_transitions": [
            ("PENDING WITHIN SLA", STALE, 1, 24, 24),
            (UNSETTLED, "RECONCILED", 1, 24, 24),
        ],
        "rejection_rates_by_run": [
            ("10", "10 12:00:00", 2, 1, 0.5, 0, 0, 0),
            ("11", "11 12:00:00", 1, 0, 0, 0, 0, 0),
            ("12", "12 12:00:00", 0, 0, 0, 1, 0, 0),
        ],
        "discrepancy_rate_by_run": [
            ("10", "10 12:00:00", 1, 0, 0, 0, 0),
            ("11", "11 12:00:00", 2, 1, 1, 0, 1),
            ("12", "12 12:00:00", 2, 0, 1, 0, 0.5),
        ],
        "watermark_drops_by_run": [
            ("10", "transactions", None, 1, 0, 0),
            ("11", "transactions", "10 10:40:00", 1, 1, 8),
            ("12", "transactions", "10 10:40:00", 0, 0, 0),
            ("10", "settlements", None, 0, 0, 0),
            ("11", "settlements", None, 0, 0, 0),
            ("12", "settlements", None, 1, 0, 0),
        ],
        "watermark_tradeoffs": [
            *[("transactions", minutes, 1, 8, 0.5) for minutes in (5, 20)],
            *[
                ("transactions", minutes, 0, 0, 0)
                for minutes in (60, 360, 1440, 4320, 10080)
            ],
            *[
                ("settlements", minutes, 0, 0, 0)
                for minutes in (5, 20, 60, 360, 1440, 4320, 10080)
            ],
        ],
    }


def envelopes() -> tuple[dict, dict]:
    """Build a scenario with payload schema drift across two partitions, one of which has consumer lag."""
    payment_messages = messages(
        [
            '{"rrn": 1, "rrn": null, "note": {"rrn": 2}}',
            '{"rrn": "R"}',
            "[]",
            "{},null]} garbage",
        ]
    )
    payment_messages[0] |= {"msg_partition": 1, "msg_timestamp": at("2024-01-30 11:59")}
    return {"payment_messages": payment_messages}, {
        "payload_field_drift": [
            ("rrn", True, 2, 1, 0, "30 11:59:00", "30 12:00:00"),
            ("note", False, 1, 0, 1, "30 11:59:00", "30 11:59:00"),
        ],
        "partition_lag": [(0, "30", 3, 0, 0, 0.75), (1, "30", 1, 60, 60, 0.25)],
    }


def contradictions() -> tuple[dict, dict]:
    """Build a scenario with a consistent payment and a self-payment that has a decline code and no message key."""
    payment_messages = messages(
        [
            make_payment_payload("sound", 1),
            make_payment_payload(
                "odd", 2, npci_response_code="91", payee_vpa="payer@one"
            ),
        ]
    )
    payment_messages[0]["msg_key"] = b"sound"
    return {"payment_messages": payment_messages}, {
        "payment_contradictions": [
            (
                "odd",
                "ONE",
                "SUCCESS",
                2,
                "success_not_approved,key_is_not_id,pays_itself",
            )
        ],
    }


CASES = {
    name: (tables, expected)
    for scenario in (
        ledger,
        ages,
        banks,
        latencies,
        volumes,
        retries,
        runs,
        envelopes,
        contradictions,
    )
    for tables, reports in [scenario()]
    for name, expected in reports.items()
}


def short(value: object) -> object:
    """Normalize a value for comparison: round numbers to four decimals and format dates without year or month."""
    if isinstance(value, date):
        return value.strftime("%d %H:%M:%S" if isinstance(value, datetime) else "%d")
    return (
        round(float(value), 4) + 0.0
        if isinstance(value, int | float | Decimal)
        else value
    )


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    """Submit the selected reports up front and yield their futures by name.

    Small queries spend most of their time waiting, so they benefit from running concurrently.
    """

    def run_report(name, recording_dir):
        return collect_rows(
            named_queries()[name](
                spark.newSession(), write_recording(recording_dir, **CASES[name][0])
            )
        )

    report_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    ]
    with ThreadPoolExecutor(6) as pool:
        yield {
            name: pool.submit(run_report, name, tmp_path_factory.mktemp(name))
            for name in report_names
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", CASES)
def test_report_matches_hand_computed_rows(results, name):
    actual = [row.values() for row in results[name].result()]
    expected = CASES[name][1]
    assert sorted([[*map(short, row)] for row in actual], key=repr) == sorted(
        [[*map(short, row)] for row in expected], key=repr
    )
