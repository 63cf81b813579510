"""Tests for topic options, the Kafka envelope and the message wire format."""

import json
import os
from datetime import timedelta, timezone
from decimal import Decimal

from settlewatch import schemas
from settlewatch.plans.flows import Flows
from settlewatch.queries.layers.outbound import publish_payment_messages
from settlewatch.queries.period import Period
from settlewatch.run import Run
from settlewatch.sources.messages import from_kafka_envelope, kafka_topic
from tests.helpers import NOON, column, parsed, payload, collect_rows

PRODUCER_TIMEZONE = timezone(timedelta(hours=5, minutes=30))
KAFKA_SCHEMA = "key binary, value binary, topic string, partition int, offset long, timestamp timestamp, timestampType int"


def test_kafka_credentials_are_escaped_and_hidden_from_repr():
    # The broker address and credentials are dummy values.
    topic = kafka_topic("broker.invalid:9092", "payments", ("ana", 'not"a\\secret'))
    assert topic.options["kafka.sasl.jaas.config"].endswith(
        r'username="ana" password="not\"a\\secret";'
    )
    assert topic.options["startingOffsets"] == "earliest"
    assert "secret" not in repr(topic)
    assert not any(
        "sasl" in name
        for name in kafka_topic("broker.invalid:9092", "payments").options
    )


def test_kafka_records_match_declared_schema(spark):
    records = from_kafka_envelope(
        spark.createDataFrame([(b"k", b"v", "payments", 3, 40, NOON, 1)], KAFKA_SCHEMA)
    )
    assert records.schema.simpleString() == schemas.MESSAGES.simpleString()
    assert list(collect_rows(records.drop("fetched_at"))[0].values()) == [
        b"k",
        b"v",
        "payments",
        3,
        40,
        NOON,
        1,
    ]


def test_restored_file_is_loaded_regardless_of_modification_time(
    warehouse, sources, tmp_path
):
    flows = Flows(warehouse, Run.at("run", NOON))
    sources.deliver([payload("new")])
    flows.load_messages(sources.endpoints[0])
    sources.deliver([payload("restored")])
    os.utime(tmp_path / "topic" / "1.parquet", (86_400, 86_400))
    flows.load_messages(sources.endpoints[0])
    assert sorted(column(warehouse.transactions_bronze.read(), "msg_offset")) == [0, 1]


def test_batch_limit_is_source_specific_and_does_not_override_existing_limit(sources):
    assert (
        kafka_topic("broker.invalid:9092", "payments")
        .in_batches(5000)
        .options["maxOffsetsPerTrigger"]
        == "10"
    )
    limited_source = sources.endpoints[0].with_defaults(maxFilesPerTrigger="3")
    assert limited_source.in_batches(5000) == limited_source


def test_published_messages_round_trip_to_silver_rows(spark, any_recording):
    silver_rows = collect_rows(
        Period(spark, any_recording)
        .payments()
        .select(schemas.PAYLOAD.names)
        .sort("txn_id")
    )
    published_rows = collect_rows(
        publish_payment_messages(spark, any_recording).sort("msg_key")
    )

    for payment, message in zip(silver_rows, published_rows, strict=True):
        initiated_at = payment["initiated_timestamp"] = payment[
            "initiated_timestamp"
        ].replace(microsecond=0)
        expected_payload = payment | {
            "initiated_timestamp": initiated_at.astimezone(
                PRODUCER_TIMEZONE
            ).isoformat()
        }
        assert list(
            json.loads(message["msg_value"], parse_float=Decimal).items()
        ) == list(expected_payload.items())
        actual_values = [
            message[name] for name in ("msg_key", "amount", "status", "initiated_text")
        ]
        assert actual_values == [
            expected_payload[name]
            for name in ("txn_id", "amount", "status", "initiated_timestamp")
        ]

    parsed_df = parsed(spark, *[message["msg_value"] for message in published_rows])
    assert (
        collect_rows(parsed_df.select(schemas.PAYLOAD.names).sort("txn_id"))
        == silver_rows
    )
