"""Tests for retry-safe table writes and the run log."""

import pytest
from pyspark.sql import functions as F

from settlewatch.monitoring.progress import flow_totals
from settlewatch.schemas import LONG, struct_of
from settlewatch.sources.catalog import register_views
from settlewatch.sources.warehouse import Warehouse
from tests.helpers import column, collect_as_map

ID_SCHEMA = struct_of(id=LONG)


def make_failing_df(spark):
    """Return a DataFrame that raises partway through a write."""
    return spark.range(8, numPartitions=4).select(
        F.expr("if(id = 7, raise_error('disk lost'), id) AS id")
    )


def test_append_is_idempotent_and_keeps_original_run_id(spark, warehouse):
    table = warehouse.append_table("numbers", ID_SCHEMA)
    assert table.read().isEmpty()
    assert table.append(spark.range(2), 0, "first")
    assert not table.append(spark.range(5), 0, "retry")
    assert table.append(spark.range(2, 3), 1, "retry")
    assert collect_as_map(table.read_stamped(), "id", "load_run_id") == {
        0: "first",
        1: "first",
        2: "retry",
    }
    assert column(table.read("retry"), "id") == column(table.read_load(1), "id") == [2]


@pytest.mark.parametrize(
    "name", ["007", "a/b=c", "2024-01-30T12:00:00+00:00", "50% é *{x}"]
)
def test_load_and_run_ids_accept_arbitrary_strings(spark, warehouse, name):
    table = warehouse.append_table("numbers", ID_SCHEMA)
    table.append(spark.range(1), name, name)
    assert table.load_ids() == [name]
    assert column(table.read(name), "id") == column(table.read_load(name), "id") == [0]


def test_failed_append_commits_no_rows_and_can_be_retried(spark, warehouse):
    table = warehouse.append_table("numbers", ID_SCHEMA)
    with pytest.raises(Exception, match="disk lost"):
        table.append(make_failing_df(spark), 0, "run")
    assert table.read().isEmpty()
    assert table.append(spark.range(3), 0, "run")
    assert table.read().count() == 3


def test_failed_replace_leaves_previous_version_readable(spark, warehouse):
    table = warehouse.snapshot_table("numbers", ID_SCHEMA)
    table.replace(spark.range(1))
    with pytest.raises(Exception, match="disk lost"):
        table.replace(make_failing_df(spark))
    assert column(table.read(), "id") == [0]


def test_snapshot_can_be_rebuilt_from_itself_and_retains_previous_version(
    spark, warehouse
):
    table = warehouse.snapshot_table("numbers", ID_SCHEMA)
    assert table.write_once(spark.range(1))
    table.replace(table.read().selectExpr("id + 10 AS id"))
    assert not table.write_once(spark.range(5))
    assert not table.replace(spark.range(5), version=1)
    assert (column(table.read(), "id"), column(table.read(0), "id")) == ([10], [0])
    assert table.superseded() == [f"{table.location.path}/version=0"]


def test_starting_version_of_unfinished_run_is_retained_across_retries(
    spark, warehouse
):
    table = warehouse.snapshot_table("numbers", ID_SCHEMA)
    for run_id in ("first", "second", "a=b/c", "a=b/c"):
        table.replace(spark.range(1), run_id=run_id)
    assert table.changes_by_run() == {
        "first": (None, 0),
        "second": (0, 1),
        "a=b/c": (1, 3),
    }
    assert table.superseded(unfinished=lambda run_id: True) == [
        f"{table.location.path}/version=0"
    ]
    assert len(table.superseded()) == 3


def test_register_views_exposes_tables_written_by_other_jobs(spark, warehouse):
    warehouse.append_table("added", ID_SCHEMA).append(spark.range(2), 0, "run")
    warehouse.store("replaced", spark.range(7))
    warehouse.store("replaced", spark.range(3))
    session = spark.newSession()
    register_views(Warehouse(session, warehouse.root.path))
    assert [
        session.table(name).count()
        for name in ("added", "replaced", "reconciled", "run_log")
    ] == [2, 3, 0, 0]


def test_run_log_records_large_row_counts_without_overflow(warehouse):
    warehouse.run_log.flow_completed("run", "reconciled", 7 * 10**9)
    assert column(flow_totals(warehouse.run_log.read()), "output_rows") == [7 * 10**9]


def test_run_log_does_not_double_count_rows_on_retry(warehouse):
    run_log = warehouse.run_log
    for total_rows in (5, 5, 12):
        run_log.run_started("a/b")
        run_log.flow_started("a/b", "reconciled")
        run_log.flow_completed("a/b", "reconciled", total_rows)
    run_log.flow_completed("other", "reconciled", 1)
    assert collect_as_map(flow_totals(run_log.read()), "run_id", "output_rows") == {
        "a/b": 12,
        "other": 1,
    }
    event_types = collect_as_map(run_log.read("a/b"), "event_id", "event_type")
    assert sorted(event_types.values()) == ["create_update"] + 3 * ["flow_progress"]
