"""Tests for publishing warehouse tables to the catalog for other sessions."""

from settlewatch.feeds import TRANSACTIONS
from settlewatch.plans.flows import Flows
from settlewatch.run import Run
from settlewatch.sources.catalog import publish
from settlewatch.sources.warehouse import Warehouse
from tests.helpers import NOON, column, payload


def test_published_tables_expose_only_current_committed_rows(
    spark, tmp_path, sources, stopped_at
):
    warehouse = Warehouse(spark, str(tmp_path / "it's 100% here"))
    reader_session = spark.newSession()
    flows = Flows(warehouse, Run.at("run", NOON))
    publish(warehouse, "shared")
    assert (
        reader_session.table("shared.reconciled").schema.simpleString()
        == warehouse.reconciled.schema.simpleString()
    )
    assert reader_session.table("shared.reconciled").isEmpty()

    sources.deliver([payload("T1"), payload("T2", status="FAILED")])
    with stopped_at("transactions_silver", written=False):
        flows.clean(TRANSACTIONS, sources.parsed_stream())
    assert reader_session.table("shared.transactions_silver").isEmpty()
    flows.clean(TRANSACTIONS, sources.parsed_stream())
    assert column(
        reader_session.table("shared.reconcilable_transactions"), "txn_id"
    ) == ["T1"]

    for _ in range(2):
        flows.replace_gold()
        publish(warehouse, "shared")
        assert column(reader_session.table("shared.reconciled"), "txn_id") == ["T1"]
    spark.sql("DROP DATABASE shared CASCADE")
    assert warehouse.transactions_silver.read().count() == 2
