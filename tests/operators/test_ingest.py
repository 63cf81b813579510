"""Test parsing of raw messages and CSV lines into typed rows. The malformed input is synthetic."""

import json
from decimal import Decimal

from settlewatch import schemas
from settlewatch.operators.ingest import parse_settlement_lines
from tests.helpers import (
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


def test_emits_one_row_per_message_even_if_malformed(spark):
    result = parsed(
        spark,
        payload("T1"),
        None,
        "",
        b"\xff\xfe",
        payload("T2")[:-9],
        payload("T3", amount="lots"),
    )
    assert result.schema.simpleString() == schemas.TRANSACTIONS_PARSED.simpleString()
    assert collect_as_map(result, "msg_offset", "txn_id") == {
        0: "T1",
        1: None,
        2: None,
        3: None,
        4: None,
        5: "T3",
    }
    assert collect_as_map(result.dropna(subset="amount"), "txn_id", "amount") == {
        "T1": Decimal(100)
    }


def test_flags_messages_more_than_two_minutes_late(spark):
    initiated_timestamps = {
        "on": "2024-01-30T11:58:00Z",
        "over": "2024-01-30T11:57:59.999999Z",
        "unknown": None,
    }
    result = parsed(
        spark,
        *[
            payload(txn_id, initiated_timestamp=timestamp)
            for txn_id, timestamp in initiated_timestamps.items()
        ],
    )
    assert collect_as_map(result, "txn_id", "late_flag") == {
        "on": 0,
        "over": 1,
        "unknown": 0,
    }


def test_date_and_hour_use_utc_not_sender_timezone(spark):
    result = parsed(spark, payload(initiated_timestamp="2024-01-10T03:00:00+05:30"))
    assert collect_rows(result.select("txn_date", "txn_hour")) == [
        {"txn_date": "2024-01-09", "txn_hour": "21"}
    ]


def test_schema_mismatches_are_rescued_as_raw_text(spark):
    result = typed(
        spark,
        line("whole"),
        line("empty", amount="", date=""),
        "short,R",
        line("amount", amount='"1,000"'),
        line("both", date="tbd", time="soon"),
        line("long") + ",x",
    )
    assert result.schema.simpleString() == schemas.SETTLEMENTS_BRONZE.simpleString()
    rescued = {
        txn_id: text and json.loads(text)
        for txn_id, text in collect_as_map(result, "txn_id", "rescued_data").items()
    }
    assert rescued == {
        "whole": None,
        "empty": None,
        "short": None,
        "amount": {"settlement_amount": "1,000"},
        "both": {"settlement_date": "tbd", "settled_timestamp": "soon"},
        "long": {"extra": line("long") + ",x"},
    }
    assert collect_as_map(result, "txn_id", "rescued_columns") == {
        txn_id: values and ",".join(values) for txn_id, values in rescued.items()
    }


def test_skips_headers_blank_lines_and_other_file_extensions(spark):
    records = make_file_lines([line("T1"), "", "  "]) + make_file_lines(
        [line("T2")], name="b.CSV"
    )
    lines = make_df(spark, records, schemas.SETTLEMENT_LINES)
    assert column(parse_settlement_lines(lines), "txn_id") == ["T1"]
    assert sorted(column(parse_settlement_lines(lines, csv_only=False), "txn_id")) == [
        "T1",
        "T2",
    ]


def test_preserves_original_text_of_unquoted_json_numbers(spark):
    valid_literals = [
        "123456789012.0",
        "1.50",
        "1.5",
        "-0",
        "1E+400",
        "9" * 2000,
        '[0.10,{"a \\" 1,":2e0}]',
    ]
    malformed = ['{"rrn": 01.5}', '{"rrn": 1.}', '{1.5: 2, "rrn": 1}', '{"rrn": 1 2}']
    payloads = [
        f'{{"txn_id": "1.0, \\\\", "rrn" : {text} , "amount": 99999.99}}'
        for text in valid_literals
    ]
    payloads.append('{"txn_id": "1.0, \\\\", "amount": 99999.994999999999999}')
    result = (
        parsed(spark, *payloads, *malformed)
        .sort("msg_offset")
        .select("txn_id", "rrn", "amount")
        .collect()
    )
    assert result[: len(payloads)] == [
        ("1.0, \\", text, Decimal("99999.99")) for text in [*valid_literals, None]
    ]
    assert result[len(payloads) :] == [(None, None, None)] * len(malformed)
