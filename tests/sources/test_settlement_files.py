"""Tests for settlement file ingestion from a landing directory and export round trips. All data is synthetic."""

import bz2
import gzip
import os
import zlib

from settlewatch import schemas
from settlewatch.plans.flows import Flows
from settlewatch.run import Run
from settlewatch.sources.landing import LandingFolder
from settlewatch.sources.settlement_files import export_settlements, read_lines
from settlewatch.sources.warehouse import Warehouse
from tests.helpers import (
    HEADER,
    NOON,
    assert_same_rows,
    column,
    line,
    collect_as_map,
    typed,
)


def content(*txn_ids: str, line_break: str = "\n") -> bytes:
    return line_break.join([HEADER, *map(line, txn_ids)]).encode()


def load(
    warehouse: Warehouse,
    landing_dir,
    run_id: str = "run",
    csv_only: bool = True,
    **options,
) -> None:
    Flows(warehouse, Run.at(run_id, NOON)).load_settlements(
        LandingFolder(str(landing_dir), **options), csv_only
    )


def test_each_file_is_loaded_once_by_the_run_that_discovers_it(warehouse, tmp_path):
    landing_dir = tmp_path / "landing"
    (landing_dir / "bank").mkdir(parents=True)
    (landing_dir / "a b.csv").write_bytes(
        b"\xef\xbb\xbf" + content("T1", "T2", line_break="\r\n")
    )
    (landing_dir / "only header.csv").write_bytes(content())
    (landing_dir / "notes.txt").write_bytes(content("skipped"))
    (landing_dir / "not really packed.gz").write_bytes(content("never opened"))
    load(warehouse, landing_dir, "first")

    (landing_dir / "bank" / "old.csv").write_bytes(content("T3"))
    os.utime(landing_dir / "bank" / "old.csv", (86_400, 86_400))
    load(warehouse, landing_dir, "second")
    load(warehouse, landing_dir, "third")

    bronze_df = warehouse.settlements_bronze.read_stamped()
    assert collect_as_map(bronze_df, "txn_id", "load_run_id") == {
        "T1": "first",
        "T2": "first",
        "T3": "second",
    }
    assert set(column(bronze_df, "rescued_columns")) == {None}


def test_arbitrarily_named_files_load_once_with_names_preserved(warehouse, tmp_path):
    plain_names = [
        "a.txt",
        "_b.csv",
        ".c.csv",
        "plain.gz",
        "s_12:00.csv",
        "{é} [1]*+%41?.csv",
        "_in/k=v/d",
        "e._COPYING_",
    ]
    gzip_names = ["packed.csv.gz", "_packed.gz", "LOUD.GZ"]
    landing_dir = tmp_path / "landing"
    (landing_dir / "_in" / "k=v").mkdir(parents=True)
    for names, encode in (
        (plain_names, bytes),
        (gzip_names, gzip.compress),
        ([], None),
    ):
        for name in names:
            (landing_dir / name).write_bytes(encode(content(name)))
        load(warehouse, landing_dir, csv_only=False)
    file_by_txn = collect_as_map(
        warehouse.settlements_bronze.read(), "txn_id", "file_name"
    )
    assert file_by_txn == {
        name: f"file:{landing_dir}/{name}" for name in [*plain_names, *gzip_names]
    }
    assert len(warehouse.settlements_bronze.load_ids()) == 2


def test_corrupt_files_do_not_block_ingestion_and_load_after_replacement(
    spark, warehouse, tmp_path, caplog
):
    compressors = {
        "a.gz": gzip.compress,
        "_b.gz": gzip.compress,
        "c.bz2": bz2.compress,
        "d.deflate": zlib.compress,
    }
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    for name, compress in compressors.items():
        # Truncate the file to simulate an interrupted upload.
        (landing_dir / name).write_bytes(compress(content(name))[:-20])
    assert read_lines(spark, LandingFolder(str(landing_dir))).isEmpty()
    (landing_dir / "good.gz").write_bytes(gzip.compress(content("good")))
    caplog.clear()
    load(warehouse, landing_dir, "first", csv_only=False)
    assert all(f"{name} does not unpack" in caplog.text for name in compressors)

    for name, compress in compressors.items():
        (landing_dir / name).write_bytes(compress(content(name)))
    load(warehouse, landing_dir, "second", csv_only=False)
    run_by_txn = collect_as_map(
        warehouse.settlements_bronze.read_stamped(), "txn_id", "load_run_id"
    )
    assert run_by_txn == {"good": "first", **dict.fromkeys(compressors, "second")}


def test_skip_uploads_ignores_dot_and_underscore_prefixed_files(warehouse, tmp_path):
    landing_dir = tmp_path / "_landing"
    landing_dir.mkdir()
    for name in ("a.csv", "_b.csv", ".c.csv"):
        (landing_dir / name).write_bytes(content(name))
    load(warehouse, landing_dir, skip_uploads=True)
    assert column(warehouse.settlements_bronze.read(), "txn_id") == ["a.csv"]


def test_file_backlog_is_committed_in_batches(spark, tmp_path, stopped_at):
    warehouse = Warehouse(
        spark, str(tmp_path / "warehouse"), batch_bytes=2 * len(content("T0"))
    )
    (tmp_path / "landing").mkdir()
    for i in range(5):
        (tmp_path / "landing" / f"{i}.csv").write_bytes(content(f"T{i}"))
    with stopped_at("settlements_bronze", written=True, after=1):
        load(warehouse, tmp_path / "landing", "stopped")
    load(warehouse, tmp_path / "landing", "next")
    run_by_txn = collect_as_map(
        warehouse.settlements_bronze.read_stamped(), "txn_id", "load_run_id"
    )
    assert sorted(run_by_txn.values()) == ["next", *["stopped"] * 4]


def test_line_numbers_are_preserved_across_file_splits(spark, tmp_path):
    session = spark.newSession()
    landing_dir = tmp_path / "landing"
    session.conf.set("spark.sql.files.maxPartitionBytes", "5000")
    session.conf.set("spark.sql.files.openCostInBytes", "0")
    landing_dir.mkdir()
    expected = {}
    for name, row_count in {"large": 1500, "small": 3, "other": 5}.items():
        line_no_by_txn = {
            f"{name}-{line_no}": line_no for line_no in range(2, row_count + 2)
        }
        (landing_dir / f"{name}.csv").write_bytes(content(*line_no_by_txn))
        expected |= line_no_by_txn

    warehouse = Warehouse(session, str(tmp_path / "warehouse"))
    load(warehouse, landing_dir)
    assert (
        collect_as_map(warehouse.settlements_bronze.read(), "txn_id", "line_no")
        == expected
    )


def test_exported_files_round_trip_without_rescued_columns(spark, warehouse, tmp_path):
    settlements_df = typed(
        spark,
        line(" padded ", rrn='"a, ""quoted"" one"'),
        line("T\\ñ", amount="1e3", date=""),
        line("#1", rrn=" ", time="2024-01-30T23:59:59-08:00"),
    )
    export_settlements(settlements_df, str(tmp_path / "export"))
    load(warehouse, tmp_path / "export")

    assert {
        file.read_text().splitlines()[0] for file in (tmp_path / "export").glob("*.csv")
    } == {HEADER}
    columns = [*schemas.SETTLEMENT.names, "rescued_columns"]
    loaded_df = warehouse.settlements_bronze.read()
    assert_same_rows(
        loaded_df.select(columns).toArrow(), settlements_df.select(columns).toArrow()
    )
