"""Tests for reprocessing quarantined and late-arriving rows into silver."""

from settlewatch.feeds import SETTLEMENTS, TRANSACTIONS
from settlewatch.plans.flows import Flows
from settlewatch.plans.repair import recover_late, replay_quarantined
from settlewatch.run import Run
from tests.helpers import NOON, column, line, collect_as_map, payload


def test_replay_inserts_missing_payments_once_without_updating_existing_rows(
    warehouse, sources
):
    sources.deliver(
        [
            payload("known", channel="qr", amount=1),
            payload("known", amount=2),
            payload("repaired", status=" pending ", npci_response_code=None, amount=3),
            payload("repaired", txn_type="p2p", amount=4),
            payload("hopeless", channel="fax"),
        ]
    )
    flows = Flows(warehouse, Run.at("load", NOON))
    flows.clean(TRANSACTIONS, sources.parsed_stream())
    flows.quarantine(TRANSACTIONS, sources.parsed_stream())

    assert collect_as_map(
        replay_quarantined(warehouse, Run.at("first", NOON)), "txn_id", "status"
    ) == {"repaired": "PENDING"}
    assert replay_quarantined(warehouse, Run.at("second", NOON)).isEmpty()
    assert collect_as_map(warehouse.transactions_silver.read(), "txn_id", "amount") == {
        "known": 2,
        "repaired": 3,
    }
    assert warehouse.transactions_quarantine.read().count() == 4


def test_rows_dropped_by_future_dated_watermark_are_recovered_once(warehouse, sources):
    flows = Flows(warehouse, Run.at("load", NOON))
    for lines in (
        [line("ahead", time="2030-01-01")],
        [line("lost", amount="1"), line("lost"), line("ahead")],
    ):
        sources.deliver(lines=lines)
        flows.load_settlements(sources.endpoints[1])
        flows.clean(SETTLEMENTS, warehouse.settlements_bronze.read_stream())
    assert column(warehouse.settlements_silver.read(), "txn_id") == ["ahead"]

    assert column(
        recover_late(warehouse, SETTLEMENTS, Run.at("first", NOON)), "txn_id"
    ) == ["lost"]
    assert recover_late(warehouse, SETTLEMENTS, Run.at("second", NOON)).isEmpty()
    assert collect_as_map(
        warehouse.settlements_silver.read(), "txn_id", "settlement_amount"
    ) == {"ahead": 100, "lost": 1}
