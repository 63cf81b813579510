"""Read the payment topic, from Kafka or recorded files, and publish to it."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from settlewatch import schemas
from settlewatch.feeds import WIRE_TIME_OPTIONS
from settlewatch.sources.endpoint import Endpoint

# Maps Kafka envelope columns to the column names used in our tables.
_KAFKA_COLUMNS = {
    "key": "msg_key",
    "value": "msg_value",
    "partition": "msg_partition",
    "offset": "msg_offset",
    "timestamp": "msg_timestamp",
    "timestampType": "timestamp_type",
}


def kafka_topic(
    bootstrap_servers: str, topic: str, credentials: tuple[str, str] | None = None
) -> Endpoint:
    """Create a Kafka endpoint that reads from the earliest offset. Requires Spark's Kafka connector on the classpath.

    ``credentials`` is a username and password pair for SCRAM-SHA-256 over TLS.
    """
    options = {
        "kafka.bootstrap.servers": bootstrap_servers,
        "subscribe": topic,
        "topic": topic,
        "startingOffsets": "earliest",
        # Split large Kafka partitions, which would otherwise each be read by a single task.
        "maxRecordsPerPartition": "500000",
    }
    if credentials:
        user, password = (
            value.replace("\\", "\\\\").replace('"', '\\"') for value in credentials
        )
        options |= {
            "kafka.security.protocol": "SASL_SSL",
            "kafka.sasl.mechanism": "SCRAM-SHA-256",
            "kafka.sasl.jaas.config": "org.apache.kafka.common.security.scram.ScramLoginModule required "
            f'username="{user}" password="{password}";',
        }
    return Endpoint("kafka", options)


def read_messages(spark: SparkSession, source: Endpoint) -> DataFrame:
    """Read a stream in the ``MESSAGES`` schema from Kafka or from files with that schema.

    If the files have no ``fetched_at``, it defaults to the current timestamp.
    """
    if source.format == "kafka":
        return from_kafka_envelope(source.read_stream(spark))
    recorded_df = source.read_stream(spark, schemas.MESSAGES)
    return recorded_df.withColumn(
        "fetched_at", F.coalesce("fetched_at", F.current_timestamp())
    )


def from_kafka_envelope(kafka_df: DataFrame) -> DataFrame:
    """Convert Kafka records to the ``MESSAGES`` schema, setting ``fetched_at`` to the current timestamp."""
    renamed_df = kafka_df.withColumnsRenamed(_KAFKA_COLUMNS)
    return renamed_df.withColumn("fetched_at", F.current_timestamp()).select(
        schemas.MESSAGES.names
    )


def encode_messages(payments_df: DataFrame) -> DataFrame:
    """Serialize each payment as a ``key`` and JSON ``value`` in the topic's wire format, including null fields."""
    payload = F.to_json(
        F.struct(*schemas.PAYLOAD.names),
        {"ignoreNullFields": "false", **WIRE_TIME_OPTIONS},
    )
    return payments_df.select(F.col("txn_id").alias("key"), payload.alias("value"))


def publish_messages(payments_df: DataFrame, sink: Endpoint) -> None:
    """Write a payments table to a topic or folder, for replays and downstream consumers."""
    sink.append(encode_messages(payments_df))
