"""Parsing of raw messages and CSV lines into typed rows. Supports batch and streaming DataFrames."""

from datetime import timedelta
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from settlewatch import schemas
from settlewatch.functions.labels import concat_matching_names
from settlewatch.functions.parsing import (
    csv_field,
    may_have_reformatted_number,
    parse_amount,
    parse_date,
    parse_json,
    parse_json_verbatim,
    parse_timestamp,
    split_csv,
)
from settlewatch.functions.times import shift, utc_date, utc_hour
from settlewatch.operators.projection import with_computed_once

LATE_AFTER = timedelta(minutes=2)
CSV_SUFFIX = ".csv"

_PAYLOAD_AS_TEXT = schemas.struct_of(
    **dict.fromkeys(schemas.PAYLOAD.names, schemas.STRING)
)
_PAYLOAD_READERS = {"amount": parse_amount, "initiated_timestamp": parse_timestamp}
_SETTLEMENT_READERS = {
    "settlement_amount": parse_amount,
    "settlement_date": parse_date,
    "settled_timestamp": parse_timestamp,
}


def decode_messages(messages: DataFrame) -> DataFrame:
    """Return bronze rows with the key and value cast to strings and the fetch time as ``ingested_time``.

    Invalid UTF-8 bytes remain in the value. Parsing replaces them, and writers must do the same.
    """
    return messages.selectExpr(
        "make_valid_utf8(string(msg_key)) AS msg_key",
        "string(msg_value) AS msg_value",
        *schemas.BROKER_POSITION.names,
        "fetched_at AS ingested_time",
    )


def parse_payloads(bronze: DataFrame, late_after: timedelta = LATE_AFTER) -> DataFrame:
    """Parse each bronze message into a typed row. Malformed payloads and values produce nulls.

    ``late_flag`` marks messages that reached the broker more than ``late_after`` after the payment
    was initiated. The flag is informational; no rows are dropped.
    """
    typed = with_computed_once(
        _extract_payload_fields(bronze),
        {name: parse(name) for name, parse in _PAYLOAD_READERS.items()},
    )
    initiated_at = F.col("initiated_timestamp")
    return typed.withColumns(
        {
            "late_flag": F.when(
                initiated_at < shift("msg_timestamp", -late_after), 1
            ).otherwise(0),
            "txn_date": utc_date(initiated_at).cast("string"),
            "txn_hour": utc_hour(initiated_at),
        }
    ).selectExpr(*schemas.TRANSACTIONS_PARSED.names)


def in_csv_file() -> Column:
    """Return whether a line or settlement comes from a file whose name ends in ``.csv``."""
    return F.col("file_name").endswith(CSV_SUFFIX)


def is_data_line() -> Column:
    """Return whether a line is neither a header nor blank."""
    return F.expr("line_no > 1 AND trim(line_text) != ''")


def parse_settlement_lines(lines: DataFrame, csv_only: bool = True) -> DataFrame:
    """Parse each data line into a typed bronze row. If ``csv_only`` is set, only ``*.csv`` files are included.

    Malformed lines are kept. A value that cannot be parsed becomes null and is rescued:
    ``rescued_columns`` lists its column and ``rescued_data`` stores its raw text in a JSON object.
    A line with more fields than the schema is rescued in full under the key ``extra``.
    """
    line_filter = is_data_line() & in_csv_file() if csv_only else is_data_line()
    raw_fields = with_computed_once(
        lines.filter(line_filter).withColumn("fields", split_csv("line_text")),
        {
            f"{name}_text" if name in _SETTLEMENT_READERS else name: csv_field(
                "fields", index
            )
            for index, name in enumerate(schemas.SETTLEMENT.names)
        },
    )
    typed = with_computed_once(
        raw_fields,
        {name: parse(f"{name}_text") for name, parse in _SETTLEMENT_READERS.items()},
    )

    rescue_exprs = {
        name: f"if({name} IS NULL, {name}_text, NULL)" for name in _SETTLEMENT_READERS
    }
    rescue_exprs["extra"] = (
        f"if(size(fields) > {len(schemas.SETTLEMENT)}, line_text, NULL)"
    )
    rescued_names = concat_matching_names(
        {name: f"{expr} IS NOT NULL" for name, expr in rescue_exprs.items()}
    )
    rescued_values = F.struct(
        [F.expr(f"{expr} AS {name}") for name, expr in rescue_exprs.items()]
    )
    any_rescued = rescued_names != ""
    return typed.withColumns(
        {
            "rescued_columns": F.when(any_rescued, rescued_names),
            "rescued_data": F.when(
                any_rescued, F.to_json(rescued_values, {"ignoreNullFields": "true"})
            ),
            "ingested_time": F.col("fetched_at"),
        }
    ).selectExpr(*schemas.SETTLEMENTS_BRONZE.names)


def _extract_payload_fields(bronze: DataFrame) -> DataFrame:
    """Add each payload field as a string column holding its original text.

    Spark converts unquoted numbers through a double, so the few payloads that may be affected are
    reparsed verbatim. An amount parsed with two decimals is safe, as it is far from a half-cent rounding boundary.
    """
    reformat_checks = [
        may_have_reformatted_number(f"quick.{name}")
        for name in schemas.PAYLOAD.names
        if name not in _PAYLOAD_READERS
    ]
    has_extra_decimals = F.expr(
        "instr(quick.amount, '.') BETWEEN 1 AND length(quick.amount) - 3"
    )
    needs_reparse = reduce(or_, reformat_checks, F.isnull("quick") | has_extra_decimals)
    payload = F.when(
        needs_reparse, parse_json_verbatim("msg_value", schemas.PAYLOAD.names)
    ).otherwise(F.col("quick"))
    payloads = bronze.withColumn(
        "quick", parse_json("msg_value", _PAYLOAD_AS_TEXT)
    ).withColumn("payload", payload)
    return payloads.selectExpr("inline_outer(array(payload))", "*")
