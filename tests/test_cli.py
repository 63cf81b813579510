"""End-to-end tests for a small deployment operated entirely through the CLI."""

import re
from pathlib import Path

import pytest

from settlewatch import cli, schemas
from settlewatch.queries.catalogue import named_queries
from settlewatch.sources.warehouse import Warehouse
from tests.helpers import (
    HEADER,
    NOON,
    column,
    write_stream_file,
    line,
    collect_as_map,
    messages,
    payload,
)

DAILY_INPUTS = {
    "2024-01-30": (
        [
            payload("T1"),
            payload("T2"),
            payload("T3", channel="qr"),
            payload("T4", status=None),
        ],
        ["T1"],
    ),
    "2024-02-02": ([payload("T5", initiated_timestamp="2024-02-02T09:00:00Z")], ["T3"]),
}


@pytest.fixture(scope="module")
def deployment(spark, tmp_path_factory) -> Warehouse:
    """Return a warehouse populated by two scheduled runs, each followed by a quarantine repair."""
    root = tmp_path_factory.mktemp("deployment")
    (root / "landing").mkdir()
    (root / "landing" / "_misnamed.txt").write_text("\n".join([HEADER, line("T2")]))
    warehouse = Warehouse(spark, str(root / "warehouse"))
    for run_index, (day, (payloads, settled_ids)) in enumerate(DAILY_INPUTS.items()):
        write_stream_file(
            root / "topic",
            messages(payloads, 10 * run_index),
            schemas.drop_fields(schemas.MESSAGES, "fetched_at"),
        )
        (root / "landing" / f"{day}.csv").write_text(
            "\n".join([HEADER, *[line(txn_id, date="tbd") for txn_id in settled_ids]])
        )
        source_args = ["--messages", root / "topic", "--settlements", root / "landing"]
        start(
            "scheduled",
            warehouse,
            *source_args,
            "--run-id",
            day,
            "--run-date",
            f"{day}T12:00",
        )
        start("repair", warehouse)
    return warehouse


def start(command: str, warehouse: Warehouse, *args) -> None:
    cli.main([command, "--warehouse", warehouse.root.path, *map(str, args)])


def test_scheduled_runs_record_metrics_and_backfill_reproduces_them(deployment):
    columns = [
        "run_id",
        "txn_bronze_count",
        "txn_silver_reject_count",
        "settlement_rescued_count",
        "gold_count",
    ]
    columns += ["gold_discrep_unsettled_success_count", "discrepancy_rate"]
    expected = [("2024-01-30", 4, 1, 1, 2, 1, 0.5), ("2024-02-02", 1, 0, 1, 4, 1, 0.5)]
    assert sorted(deployment.run_metrics.read().select(columns).collect()) == expected
    start("backfill", deployment)
    assert sorted(deployment.run_metrics.read().select(columns).collect()) == expected
    assert (
        collect_as_map(deployment.run_metrics.read(), "run_id", "run_date")[
            "2024-01-30"
        ]
        == NOON
    )
    assert min(column(deployment.run_metrics.read(), "total_duration")) > 0


def test_freeze_with_short_history_requires_smaller_baseline(deployment, capsys):
    with pytest.raises(SystemExit, match="fewer than 50 runs"):
        start("freeze", deployment)
    start("freeze", deployment, "--runs", 2)
    assert "txn_bronze_count_mean" in capsys.readouterr().out


def test_recover_track_and_merge_populate_queryable_tables(spark, deployment, tmp_path):
    for job in ("recover", "track", "merge"):
        start(job, deployment, "--clock", "2024-02-02T12:00")
    expected_counts = {
        "hourly_volume": 2,
        "run_status": 2,
        "latest_status": 3,
        "confirmed_payments": 2,
        "undecided_rows": 1,
        "reconciled_incremental": 4,
        "reconcilable_transactions": 4,
        "batch_progress": 14,
    }
    count_query = " UNION ALL ".join(
        f"SELECT '{name}' AS name, count(*) AS n FROM {name}"
        for name in expected_counts
    )
    start("sql", deployment, count_query, "--output", tmp_path / "counts")
    assert (
        collect_as_map(spark.read.parquet(str(tmp_path / "counts")), "name", "n")
        == expected_counts
    )


def test_report_reads_stored_gold_table(spark, deployment, tmp_path):
    cli.main(
        [
            "query",
            "outcome_summary",
            "--data",
            deployment.root.path,
            "--output",
            str(tmp_path / "summary"),
        ]
    )
    outcome_counts = collect_as_map(
        spark.read.parquet(str(tmp_path / "summary")), "reconciliation", "row_count"
    )
    assert outcome_counts == {"RECONCILED": 2, "DISCREPANCY UNSETTLED SUCCESS": 2}


@pytest.mark.parametrize(
    ("name", "row_count"),
    [
        ("offset_gaps", 1),
        ("payload_field_drift", 12),
        ("progress_row_counts", 14),
        ("rematch_orphans", 0),
        ("bank_scorecard", 3),
        ("rescued_value_shapes", 1),
        ("rejection_rates_by_run", 2),
        ("incomplete_runs", 0),
        ("low_volume_anomalies", 4),
    ],
)
def test_reports_run_on_every_stored_layer(spark, deployment, name, row_count):
    assert named_queries()[name](spark, deployment.root.path).count() == row_count


def test_unsettled_causes_detects_settlement_in_skipped_file(spark, deployment):
    causes_df = named_queries()["unsettled_causes"](spark, deployment.root.path)
    assert collect_as_map(causes_df, "txn_id", "cause") == {
        "T2": "skipped_file",
        "T5": "no_line",
    }


def test_database_option_registers_tables_in_catalog(spark, deployment):
    start("backfill", deployment, "--database", "deployed")
    assert (
        spark.newSession()
        .sql("SELECT count(*) FROM deployed.reconciled WHERE flag = 1")
        .first()[0]
        == 2
    )
    spark.sql("DROP DATABASE deployed CASCADE")


def test_silver_can_be_published_and_exported(spark, deployment, tmp_path):
    start("publish", deployment, "--to", tmp_path / "topic")
    start("export", deployment, "--to", tmp_path / "files")
    assert sorted(column(spark.read.parquet(str(tmp_path / "topic")), "key")) == [
        "T1",
        "T2",
        "T3",
        "T5",
    ]
    assert sorted(
        column(spark.read.csv(str(tmp_path / "files"), header=True), "txn_id")
    ) == ["T1", "T3"]


def test_audit_detects_header_mismatch_and_duplicate_file(spark, tmp_path):
    (tmp_path / "landing").mkdir()
    for name, header in {"a.csv": HEADER, "b.csv": "id,number"}.items():
        (tmp_path / "landing" / name).write_text(
            "\n".join([header, line("T1"), line("T2")])
        )
    cli.main(
        [
            "audit",
            "--settlements",
            str(tmp_path / "landing"),
            "--output",
            str(tmp_path / "audit"),
        ]
    )
    audit_df = spark.read.parquet(str(tmp_path / "audit")).sort("file_name")
    original_uri = (tmp_path / "landing" / "a.csv").as_uri().replace("///", "/")
    assert audit_df.select("header_ok", "total_amount", "copy_of").collect() == [
        (True, 200, None),
        (False, 200, original_uri),
    ]


def test_superseded_command_lists_only_replaced_versions(deployment, capsys):
    start("superseded", deployment)
    superseded_paths = [
        path for path in capsys.readouterr().out.splitlines() if "/reconciled/" in path
    ]
    assert superseded_paths == [f"{deployment.root.path}/reconciled/version=0"]


def test_queries_command_lists_every_query_with_description(capsys):
    cli.main(["queries"])
    descriptions = dict(
        output_line.split(": ", 1)
        for output_line in capsys.readouterr().out.splitlines()
    )
    assert list(descriptions) == list(named_queries())
    assert all(description.endswith(".") for description in descriptions.values())


def test_kafka_endpoint_reads_credentials_from_environment(monkeypatch):
    # The broker addresses and credentials are dummy values.
    monkeypatch.setenv(cli.KAFKA_USER_VARIABLE, "ana")
    monkeypatch.setenv(cli.KAFKA_PASSWORD_VARIABLE, "not-a-secret")
    options = cli.topic_endpoint(
        "kafka://a.invalid:9092,b.invalid:9092/payments"
    ).options
    assert (options["kafka.bootstrap.servers"], options["subscribe"]) == (
        "a.invalid:9092,b.invalid:9092",
        "payments",
    )
    assert "not-a-secret" in options["kafka.sasl.jaas.config"]

    monkeypatch.delenv(cli.KAFKA_PASSWORD_VARIABLE)
    with pytest.raises(SystemExit):
        cli.main(
            [
                "publish",
                "--warehouse",
                "unused",
                "--to",
                "kafka://a.invalid:9092/payments",
            ]
        )


def test_documentation_lists_every_query():
    markdown = (Path(__file__).parents[1] / "docs" / "queries.md").read_text()
    assert re.findall(r"^\| `(\w+)`", markdown, re.MULTILINE) == list(named_queries())
