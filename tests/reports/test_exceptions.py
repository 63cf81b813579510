"""Tests for root-cause reports on unmatched rows in a warehouse loaded by multiple runs."""

from settlewatch.plans.refresh import refresh
from settlewatch.queries.reports.reconciliation import orphan_causes, unsettled_causes
from settlewatch.run import Run
from tests.helpers import NOON, line, collect_as_map, payload


def test_reports_dropped_late_when_watermark_drops_matching_record(
    spark, warehouse, sources
):
    sources.deliver(
        [
            payload("matched"),
            payload("late line"),
            payload("no line"),
            payload("rejected", amount=0),
        ],
        [line("matched"), line("late message"), line("rejected")],
    )
    refresh(warehouse, Run.at("first", NOON), *sources.endpoints)
    sources.deliver(
        [payload("late message", initiated_timestamp="2024-01-01")],
        [line("late line", time="2024-01-01")],
    )
    refresh(warehouse, Run.at("second", NOON), *sources.endpoints)

    orphans_df, unsettled_df = (
        report(spark, warehouse.root.path)
        for report in (orphan_causes, unsettled_causes)
    )
    assert collect_as_map(orphans_df, "txn_id", "cause") == {
        "late message": "dropped_late",
        "rejected": "quarantined",
    }
    assert collect_as_map(unsettled_df, "txn_id", "cause") == {
        "late line": "dropped_late",
        "no line": "no_line",
    }
