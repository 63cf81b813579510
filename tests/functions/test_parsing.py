"""Tests for parsing untrusted text. All malformed inputs are synthetic."""

import csv
import io
import random
from datetime import date
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from settlewatch.functions.parsing import (
    csv_field,
    parse_amount,
    parse_date,
    parse_integer,
    parse_json,
    parse_timestamp,
    split_csv,
)
from settlewatch.schemas import STRING, struct_of
from tests.helpers import at, make_df, collect_as_map

AMOUNT_CASES = {
    "12": Decimal("12.00"),
    " +12.5 ": Decimal("12.50"),
    ".5": Decimal("0.50"),
    "5.": Decimal("5.00"),
    "0.005": Decimal("0.01"),
    "-0.005": Decimal("-0.01"),
    "0.0049": Decimal("0.00"),
    "1.5E2": Decimal("150.00"),
    "1e-400": Decimal("0.00"),
    "0e999999999": Decimal("0.00"),
    "1.00499999999999999999e00": Decimal("1.00"),
    f"1004{'9' * 60}e-63": Decimal("1.00"),
    "99999999.994": Decimal("99999999.99"),
} | dict.fromkeys(
    [
        None,
        "",
        " ",
        "99999999.995",
        "1e999999999",
        "1,000",
        "1 0",
        "NaN",
        "0x10",
        "1d",
        "\t1",
        "1\n",
        "١",
    ]
)

TIMESTAMP_CASES = {
    "2024-01-09T08:15:42+05:30": at("2024-01-09 02:45:42"),
    "2024-01-09T08:15:42-0100": at("2024-01-09 09:15:42"),
    "2024-01-09 08:15:42.25Z": at("2024-01-09 08:15:42.250"),
    " 2024-01-09T08:15:42 ": at("2024-01-09 08:15:42"),
    "2024-03-10 02:30:00": at("2024-03-10 02:30"),
    "2024-02-29": at("2024-02-29 00:00"),
    "0001-01-01T00:00:00": at("0001-01-01 00:00"),
    "9999-12-31T23:59:59Z": at("9999-12-31 23:59:59"),
} | dict.fromkeys(
    [
        None,
        "",
        "now",
        "2024",
        "2024-1-9",
        "2023-02-29",
        "2024-01-09T08:15",
        "2024-01-09T25:00:00",
        "1704788142",
    ]
    + ["2024-01-09T08:15:42 UTC", "9999-12-31T23:59:59-05:00"]
)

DATE_CASES = {" 2024-02-29 ": date(2024, 2, 29)} | dict.fromkeys(
    [
        None,
        "",
        "2024-02-30",
        "2024-2-9",
        "09/01/2024",
        "2024-01-09T00:00:00",
        "0000-01-01",
    ]
)

INTEGER_CASES = {"0": 0, "-17": -17, "2147483647": 2**31 - 1} | dict.fromkeys(
    [None, "", "2147483648", "1.0", "1e2", " 1"]
)


def parse_all(spark, parser, texts):
    input_df = make_df(
        spark, [{"text": text} for text in texts], struct_of(text=STRING)
    )
    return collect_as_map(input_df.withColumn("value", parser("text")), "text", "value")


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize(
    ("reader", "cases"),
    [
        (parse_amount, AMOUNT_CASES),
        (parse_timestamp, TIMESTAMP_CASES),
        (parse_date, DATE_CASES),
        (parse_integer, INTEGER_CASES),
    ],
)
def test_parses_valid_input_and_returns_null_otherwise(spark, reader, cases, ansi):
    session = spark.newSession()
    session.conf.set("spark.sql.ansi.enabled", ansi)
    assert parse_all(session, reader, cases) == cases


def test_parse_amount_matches_exact_decimal_arithmetic(spark):
    rng = random.Random(0)
    texts = {
        f"{rng.randint(-9999, 9999)}.{rng.randrange(10**4)}e{rng.randint(-4, 3)}"
        for _ in range(2000)
    }
    expected = {
        text: Decimal(text).quantize(Decimal("0.01"), ROUND_HALF_UP) for text in texts
    }
    assert parse_all(spark, parse_amount, texts) == expected


def test_parse_json_requires_exactly_one_object(spark):
    valid_cases = {
        ' {"a": "x"} ': {"a": "x"},
        '{"a": 7, "b": [1]}': {"a": "7"},
        '{"a": {"c":true}}': {"a": '{"c":true}'},
        '{"a": "first", "a": "last"}': {"a": "last"},
        '{"A": "x"}': {"a": None},
    }
    invalid = [
        "",
        "null",
        "7",
        '[{"a": "x"}]',
        '{"a": "x"',
        '{"a": "x"}}',
        '{"a": "x"} y',
        "{},{}",
        "{'a': 'x'}",
        None,
    ]
    injection_attempts = [
        '{"a": "x"},null]} garbage',
        '{},"b":null}} garbage',
        '{},"text":{}',
        '{}},"b":{"text":{}',
    ]
    cases = valid_cases | dict.fromkeys(invalid + injection_attempts)
    assert (
        parse_all(spark, lambda text: parse_json(text, struct_of(a=STRING)), cases)
        == cases
    )


def test_csv_parsing_matches_standard_library(spark):
    rng, expected = random.Random(0), {}
    for _ in range(1000):
        fields = ["".join(rng.choices('a ,"é\\', k=rng.randrange(4))) for _ in range(3)]
        buffer = io.StringIO()
        csv.writer(
            buffer,
            lineterminator="",
            quoting=rng.choice([csv.QUOTE_ALL, csv.QUOTE_MINIMAL]),
        ).writerow(fields)
        expected[buffer.getvalue()] = [field or None for field in fields] + [None]
    long_field = 'x", ' * 50_000
    expected['a,"' + long_field.replace('"', '""') + '"'] = [
        "a",
        long_field,
        None,
        None,
    ]

    lines_df = make_df(
        spark, [{"text": text} for text in expected], struct_of(text=STRING)
    )
    values = F.array([csv_field("fields", index) for index in range(4)])
    parsed_df = lines_df.withColumn("fields", split_csv("text")).withColumn(
        "values", values
    )
    assert collect_as_map(parsed_df, "text", "values") == expected
