"""Tests for physical plan properties that determine performance at scale."""

import pytest

from settlewatch.feeds import SETTLEMENTS, TRANSACTIONS
from settlewatch.plans.flows import Flows
from settlewatch.plans.refresh import refresh
from settlewatch.queries.catalogue import named_queries
from settlewatch.queries.period import Period
from settlewatch.run import Run
from settlewatch.sources.warehouse import Warehouse
from settlewatch.streaming.first_rows import FirstRows
from tests.helpers import NOON, column, line, parsed, payload


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain()
        return capsys.readouterr().out

    return explain


def test_reconciling_raw_input_shuffles_each_feed_once_after_partial_dedup(
    spark, data_dir, plan_of
):
    plan_nodes = plan_of(Period(spark, data_dir).reconciled()).splitlines()
    shuffle_inputs = [
        plan_nodes[index + 1]
        for index, node in enumerate(plan_nodes)
        if "Exchange" in node
    ]
    assert len(shuffle_inputs) == 2
    assert all(
        "WindowGroupLimit" in node and "Partial" in node for node in shuffle_inputs
    )


def test_stored_history_is_joined_without_a_shuffle(spark, warehouse, sources, plan_of):
    run = Run.at("run", NOON)
    for txn_id in ("T1", "T2"):
        sources.deliver([payload(txn_id)], [line(txn_id)])
        Flows(warehouse, run).clean(TRANSACTIONS, sources.parsed_stream())
        Flows(warehouse, run).clean(SETTLEMENTS, sources.typed_stream())
        FirstRows(warehouse, TRANSACTIONS).update(sources.parsed_stream(), run)

    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.shuffle.partitions", "21")
    reopened_warehouse = Warehouse(session, warehouse.root.path)
    gold_df = Flows(reopened_warehouse, run).reconciled()
    assert "Exchange" not in plan_of(gold_df)
    assert column(gold_df, "reconciliation") == ["RECONCILED"] * 2

    unseen_df = FirstRows(reopened_warehouse, TRANSACTIONS).unseen(
        parsed(session, payload("T2"), payload("T3"))
    )
    assert "Bucketed: true" in plan_of(unseen_df)
    assert not any(
        "Exchange" in node
        for node in plan_of(unseen_df).splitlines()
        if not node.lstrip().startswith(":")
    )
    assert column(unseen_df, "txn_id") == ["T3"]


def test_batch_count_scan_prunes_columns_unused_by_validation(
    warehouse, sources, plan_of, monkeypatch
):
    original_append = warehouse.transactions_admissions.append
    plans = []

    def explain_and_append(report_df, *args):
        plans.append(plan_of(report_df))
        return original_append(report_df, *args)

    monkeypatch.setattr(warehouse.transactions_admissions, "append", explain_and_append)
    sources.deliver([payload()], [line()])
    refresh(warehouse, Run.at("run", NOON), *sources.endpoints)
    (scan,) = [node for node in plans[0].splitlines() if "Scan" in node]
    assert "npci_response_code" in scan
    assert "payer_vpa" not in scan


def test_single_message_file_is_parsed_by_multiple_tasks(spark, tmp_path, sources):
    session = spark.newSession()
    session.conf.set("spark.sql.files.openCostInBytes", "1024")
    warehouse = Warehouse(session, str(tmp_path / "warehouse"))
    sources.deliver([payload(f"T{i}") for i in range(60_000)])
    refresh(warehouse, Run.at("run", NOON), *sources.endpoints)
    rows_per_file_df = (
        warehouse.transactions_parsed.read_stamped()
        .groupBy("_metadata.file_name")
        .count()
    )
    assert column(rows_per_file_df, "count") == [20_000] * 3


def test_parsing_expressions_are_not_inlined_into_validation_filters(
    spark, data_dir, plan_of
):
    filters = [
        node
        for node in plan_of(Period(spark, data_dir).reconciled()).splitlines()
        if "- Filter" in node
    ]
    assert filters
    assert not any(
        parse_expr in node
        for node in filters
        for parse_expr in ("from_json", "RLIKE", "split(")
    )


def test_offset_gaps_prunes_payload_column(spark, data_dir, plan_of):
    assert "msg_value" not in plan_of(named_queries()["offset_gaps"](spark, data_dir))


def test_layer_durations_prunes_details_column(spark, data_dir, plan_of):
    assert "details" not in plan_of(named_queries()["layer_durations"](spark, data_dir))


@pytest.mark.parametrize(
    "name",
    [
        "discrepancy_rate_by_run",
        "rejection_rates_by_run",
        "rescued_counts_by_run",
        "rematch_orphans",
        "settlement_latency",
        "anomaly_digest",
    ],
)
def test_reports_avoid_cartesian_products_nested_loop_joins_and_python_udfs(
    spark, data_dir, plan_of, name
):
    plan = plan_of(named_queries()[name](spark, data_dir))
    assert not any(
        operator in plan
        for operator in ("CartesianProduct", "NestedLoopJoin", "EvalPython")
    )
