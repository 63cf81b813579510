"""Helpers for building test inputs and collecting results. All test payments, addresses and files are synthetic."""

import json
import math
import uuid
from collections.abc import Callable, Iterable, Sequence
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from settlewatch import schemas
from settlewatch.operators.ingest import (
    decode_messages,
    parse_payloads,
    parse_settlement_lines,
)
from settlewatch.sources.endpoint import Endpoint
from settlewatch.sources.recording import TABLES

HEADER = (
    "txn_id,rrn,settlement_amount,settlement_status,settlement_date,settled_timestamp"
)


def at(text: str) -> datetime:
    """A UTC instant, such as ``at("2024-01-30 12:00")``."""
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


NOON = at("2024-01-30 12:00")


def payload(txn_id: str | None = "T1", **changes) -> str:
    """Build the JSON payload for a valid, successful payment, with optional field overrides."""
    fields = {
        "txn_id": txn_id,
        "rrn": f"R-{txn_id}",
        "payer_vpa": "payer@one",
        "payee_vpa": "shop@two",
        "payer_bank": "ONE",
        "payee_bank": "TWO",
        "amount": 100,
        "txn_type": "P2M",
        "channel": "QR",
        "status": "SUCCESS",
        "npci_response_code": "00",
        "initiated_timestamp": "2024-01-30T10:00:00Z",
    }
    return json.dumps(fields | changes)


def line(txn_id: str = "T1", **changes) -> str:
    """Build the CSV line for a valid, settled payment, with optional field overrides."""
    fields = {
        "txn_id": txn_id,
        "rrn": f"R-{txn_id}",
        "amount": "100",
        "status": "SETTLED",
        "date": "2024-01-30",
        "time": "2024-01-30T11:00:00Z",
    }
    return ",".join((fields | changes).values())


def messages(
    payloads: Iterable[str | bytes | None],
    first_offset: int = 0,
    arrived_at: datetime = NOON,
) -> list[dict]:
    """Build ``payment_messages`` rows, assigning consecutive offsets in payload order."""
    return [
        {
            "msg_value": value.encode() if isinstance(value, str) else value,
            "topic": "payments",
            "msg_partition": 0,
            "msg_offset": offset,
            "msg_timestamp": arrived_at,
            "timestamp_type": 1,
            "fetched_at": arrived_at,
        }
        for offset, value in enumerate(payloads, first_offset)
    ]


def make_file_lines(
    texts: Iterable[str], name: str = "a.csv", landed: datetime = NOON
) -> list[dict]:
    """Build ``settlement_lines`` rows for one file: a header followed by the given lines."""
    return [
        {
            "file_name": name,
            "line_no": line_no,
            "line_text": text,
            "landed_at": landed,
            "fetched_at": landed,
        }
        for line_no, text in enumerate([HEADER, *texts], 1)
    ]


def make_df(spark: SparkSession, records: list[dict], schema: StructType) -> DataFrame:
    """Create a DataFrame from records, filling missing keys with null."""
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def parsed(spark: SparkSession, *payloads: str | bytes | None) -> DataFrame:
    return parse_payloads(
        decode_messages(make_df(spark, messages(payloads), schemas.MESSAGES))
    )


def typed(spark: SparkSession, *texts: str) -> DataFrame:
    return parse_settlement_lines(
        make_df(spark, make_file_lines(texts), schemas.SETTLEMENT_LINES)
    )


def write_stream_file(
    source_dir: Path, records: list[dict], schema: StructType
) -> None:
    """Add one Parquet file to a streaming source directory."""
    source_dir.mkdir(parents=True, exist_ok=True)
    table = pa.Table.from_pylist(records, to_arrow_schema(schema))
    pq.write_table(table, source_dir / f"{len(list(source_dir.iterdir()))}.parquet")


class Sources:
    """File-backed payment topic and settlement line sources that tests populate one batch at a time."""

    def __init__(self, spark: SparkSession, base_dir: Path):
        self._spark = spark
        self._topic = base_dir / "topic"
        self._lines = base_dir / "lines"
        self._topic.mkdir()
        self._lines.mkdir()
        self._sent = self._files = 0
        self.endpoints = Endpoint.parquet(str(self._topic)), Endpoint.parquet(
            str(self._lines)
        )

    def deliver(
        self,
        payloads: Sequence[str] = (),
        lines: Sequence[str] = (),
        arrived_at: datetime = NOON,
    ) -> None:
        if payloads:
            write_stream_file(
                self._topic,
                messages(payloads, self._sent, arrived_at),
                schemas.MESSAGES,
            )
            self._sent += len(payloads)
        if lines:
            write_stream_file(
                self._lines,
                make_file_lines(lines, f"{self._files}.csv", arrived_at),
                schemas.SETTLEMENT_LINES,
            )
            self._files += 1

    def parsed_stream(self) -> DataFrame:
        return parse_payloads(
            decode_messages(
                self.endpoints[0].read_stream(self._spark, schemas.MESSAGES)
            )
        )

    def typed_stream(self) -> DataFrame:
        return parse_settlement_lines(
            self.endpoints[1].read_stream(self._spark, schemas.SETTLEMENT_LINES)
        )


def write_recording(output_dir: Path, **tables: list[dict]) -> str:
    """Write a recording as Parquet and return its path. Omitted tables are written empty."""
    for name, schema in TABLES.items():
        write_stream_file(output_dir / f"{name}.parquet", tables.get(name, []), schema)
    return str(output_dir)


def collect_rows(df: DataFrame) -> list[dict]:
    """Collect rows as dictionaries with timezone-aware timestamps."""
    return df.toArrow().to_pylist()


def column(df: DataFrame, name: str) -> list:
    return df.select(name).toArrow()[0].to_pylist()


def collect_as_map(df: DataFrame, key_col: str, value_col: str) -> dict:
    """Collect a mapping from ``key_col`` to ``value_col``, asserting that the keys are unique."""
    rows = collect_rows(df.select(key_col, value_col))
    result = {row[key_col]: row[value_col] for row in rows}
    assert len(result) == len(rows), f"{key_col} repeats"
    return result


def sum_stage_metric(
    spark: SparkSession, metric: str, action: Callable[[], object]
) -> int:
    """Run ``action`` and sum a metric, such as ``shuffleWriteRecords``, across its Spark stages."""
    sc, tag = spark.sparkContext, uuid.uuid4().hex
    sc.addJobTag(tag)
    try:
        action()
    finally:
        sc.removeJobTag(tag)
    jvm_sc, tracker = sc._jsc.sc(), sc.statusTracker()
    jvm_sc.listenerBus().waitUntilEmpty()
    jobs = map(tracker.getJobInfo, jvm_sc.statusTracker().getJobIdsForTag(tag))
    stage_ids = {stage_id for job in jobs for stage_id in job.stageIds}
    return sum(
        getattr(jvm_sc.statusStore().lastStageAttempt(stage_id), metric)()
        for stage_id in stage_ids
    )


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run DuckDB SQL over the tables of a recording."""
    with duckdb.connect() as conn:
        for name in TABLES:
            path = Path(data_dir) / f"{name}.parquet"
            conn.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(name)
        return conn.sql(sql).to_arrow_table()


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns and rows match, ignoring row order and comparing floats with a 1e-9 tolerance."""
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    float_cols = {
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    }
    order = [
        (name, "ascending")
        for name in sorted(actual.column_names, key=float_cols.__contains__)
    ]
    for row, expected_row in zip(
        actual.sort_by(order).to_pylist(),
        expected.sort_by(order).to_pylist(),
        strict=True,
    ):
        for name in float_cols:
            if _is_close(row[name], expected_row[name]):
                row[name] = expected_row[name]
        assert row == expected_row


def _is_close(left: float | None, right: float | None) -> bool:
    if left is None or right is None:
        return False
    return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9) or (
        math.isnan(left) and math.isnan(right)
    )
