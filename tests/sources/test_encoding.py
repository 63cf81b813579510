"""Tests for Parquet encoding and compression when a refresh runs in the caller's session."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from settlewatch.monitoring.catalogue import FLOWS
from settlewatch.plans.refresh import rebuild, refresh
from settlewatch.run import Run
from settlewatch.sources.warehouse import Warehouse
from tests.helpers import NOON, Sources, at, line, collect_as_map, payload

TIMESTAMP_TYPE_CONF = "spark.sql.parquet.outputTimestampType"
INITIATED_TIMESTAMPS = {"T1": "2024-01-30T10:00:00.000001", "T2": "0001-01-01T00:00:00"}


@pytest.fixture(scope="module")
def updated(spark, tmp_path_factory) -> Warehouse:
    session = spark.newSession()
    base_dir = tmp_path_factory.mktemp("encoding")
    session.conf.set(TIMESTAMP_TYPE_CONF, "INT96")
    sources = Sources(session, base_dir)
    warehouse = Warehouse(session, str(base_dir / "warehouse"))
    payloads = [
        payload(txn_id, initiated_timestamp=timestamp)
        for txn_id, timestamp in INITIATED_TIMESTAMPS.items()
    ]
    sources.deliver(
        [*payloads, payload("T3", amount=0)], [line("T1"), line("T3", amount="0")]
    )
    refresh(warehouse, Run.at("run", NOON), *sources.endpoints)
    return warehouse


def read_column_chunk_metadata(
    warehouse: Warehouse, table: str
) -> list[pq.ColumnChunkMetaData]:
    footers = map(
        pq.read_metadata, Path(warehouse.tables[table].location.path).rglob("*.parquet")
    )
    return [
        footer.row_group(0).column(i)
        for footer in footers
        if footer.num_rows
        for i in range(footer.num_columns)
    ]


@pytest.mark.parametrize("table", FLOWS)
def test_timestamps_are_stored_as_int64(updated, table):
    physical_types = {
        chunk.physical_type for chunk in read_column_chunk_metadata(updated, table)
    }
    assert "INT64" in physical_types
    assert "INT96" not in physical_types


def test_refresh_preserves_timestamps_and_caller_session_config(updated):
    stored_timestamps = collect_as_map(
        updated.reconciled.read(), "txn_id", "initiated_timestamp"
    )
    assert stored_timestamps == {
        txn_id: at(timestamp) for txn_id, timestamp in INITIATED_TIMESTAMPS.items()
    }
    assert updated.spark.conf.get(TIMESTAMP_TYPE_CONF) == "INT96"


def test_original_and_rebuilt_warehouses_use_zstd_compression(updated):
    for warehouse in (updated, rebuild(updated, Run.at("rebuild", NOON))):
        codecs = {
            table: {
                chunk.compression
                for chunk in read_column_chunk_metadata(warehouse, table)
            }
            for table in FLOWS
        }
        assert codecs == dict.fromkeys(FLOWS, {"ZSTD"})
