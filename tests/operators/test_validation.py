"""Tests for classifying rows as valid, quarantined or undecided, and deduplicating to each payment's first valid row."""

from settlewatch import schemas
from settlewatch.feeds import SETTLEMENTS, TRANSACTIONS
from settlewatch.operators.dedup import clean
from settlewatch.operators.ingest import parse_settlement_lines
from settlewatch.operators.validation import (
    get_valid_rows,
    get_quarantined_rows,
    get_undecided_rows,
)
from tests.helpers import (
    at,
    column,
    make_file_lines,
    make_df,
    line,
    collect_as_map,
    parsed,
    payload,
    collect_rows,
    typed,
)

VALID, UNDECIDED = "(valid)", "(undecided)"

# Each case pairs synthetic overrides for a valid row with the expected validation result or failed rules.
PAYMENT_CASES = [
    ({"amount": 0.01}, VALID),
    ({"amount": 99999.99}, VALID),
    ({"amount": 0}, "amount_range"),
    ({"amount": 0.004}, "amount_range"),
    ({"amount": 99999.995}, "amount_range"),
    ({"amount": -5}, "amount_range"),
    ({"amount": "abc"}, "amount"),
    ({"rrn": ""}, VALID),
    ({"status": "success"}, VALID),
    ({"status": "FAILED"}, VALID),
    ({"status": "SUCCESS "}, "status"),
    ({"status": "PENDING", "npci_response_code": None}, VALID),
    ({"status": "pending", "npci_response_code": None}, "response_code"),
    ({"channel": "app"}, "channel"),
    ({"txn_type": "B2B"}, "txn_type"),
    ({"channel": None}, UNDECIDED),
    ({"status": None, "npci_response_code": None}, UNDECIDED),
    (
        {"channel": None, "rrn": None, "initiated_timestamp": "soon"},
        "rrn,initiated_timestamp",
    ),
]
SETTLEMENT_CASES = [
    ({"status": "pending"}, VALID),
    ({"date": "tbd"}, VALID),
    ({"time": "soon"}, "settled_timestamp"),
    ({"amount": "100000", "status": "RETURNED"}, "amount_range,settlement_status"),
    ({"status": ""}, UNDECIDED),
    ({"status": "", "amount": "n/a"}, "settlement_amount"),
]


def get_validation_results(typed_df, feed) -> list[str]:
    results = [
        (txn_id, VALID) for txn_id in column(get_valid_rows(typed_df, feed), "txn_id")
    ]
    results += [
        (txn_id, UNDECIDED)
        for txn_id in column(get_undecided_rows(typed_df, feed), "txn_id")
    ]
    results += collect_as_map(
        get_quarantined_rows(typed_df, feed), "txn_id", "failed_rules"
    ).items()
    return [result for _, result in sorted(results)]


def test_payment_validation_rules(spark):
    payments_df = parsed(
        spark,
        *[
            payload(f"{i:02}", **overrides)
            for i, (overrides, _) in enumerate(PAYMENT_CASES)
        ],
    )
    assert get_validation_results(payments_df, TRANSACTIONS) == [
        expected for _, expected in PAYMENT_CASES
    ]


def test_settlement_validation_rules(spark):
    settlements_df = typed(
        spark,
        *[
            line(f"{i:02}", **overrides)
            for i, (overrides, _) in enumerate(SETTLEMENT_CASES)
        ],
    )
    assert get_validation_results(settlements_df, SETTLEMENTS) == [
        expected for _, expected in SETTLEMENT_CASES
    ]


def test_quarantine_optionally_includes_undecided_rows(spark):
    payments_df = parsed(
        spark,
        payload("good"),
        payload("open", channel=None),
        payload("bad", channel="FAX"),
    )
    quarantined_df = get_quarantined_rows(
        payments_df, TRANSACTIONS, include_undecided=True
    )
    assert collect_as_map(quarantined_df, "txn_id", "failed_rules") == {
        "open": "",
        "bad": "channel",
    }


def test_standardization_normalizes_case_without_trimming_and_is_idempotent(spark):
    valid_df = get_valid_rows(
        parsed(
            spark, payload("Id", status="Success", payer_vpa=" ÑU@One", payee_vpa=None)
        ),
        TRANSACTIONS,
    )
    assert collect_rows(
        valid_df.select("txn_id", "status", "payer_vpa", "payee_vpa")
    ) == [
        {"txn_id": "Id", "status": "SUCCESS", "payer_vpa": " ñu@one", "payee_vpa": None}
    ]
    assert collect_rows(get_valid_rows(valid_df, TRANSACTIONS)) == collect_rows(
        valid_df
    )


def test_deduplication_keeps_first_valid_message(spark):
    payments_df = parsed(
        spark,
        payload("T1", amount=0),
        payload("T1", status="PENDING"),
        payload("T1"),
        payload("t1"),
    )
    assert collect_as_map(clean(payments_df, TRANSACTIONS), "txn_id", "status") == {
        "T1": "PENDING",
        "t1": "SUCCESS",
    }


def test_settlement_deduplication_orders_by_arrival_time_then_file_name_then_line_number(
    spark,
):
    records = (
        make_file_lines([line(rrn="later")], "A.csv", at("2024-01-30 12:01"))
        + make_file_lines([line(rrn="lower case")], "a.csv")
        + make_file_lines([line(rrn="first"), line(rrn="next line")], "B.csv")
    )
    settlements_df = parse_settlement_lines(
        make_df(spark, records, schemas.SETTLEMENT_LINES)
    )
    assert column(clean(settlements_df, SETTLEMENTS), "rrn") == ["first"]
