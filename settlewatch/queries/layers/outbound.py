"""Export cleaned data in its original source formats."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from settlewatch.queries.period import Period
from settlewatch.schemas import MONEY, STRING, struct_of
from settlewatch.sources.endpoint import Endpoint
from settlewatch.sources.messages import publish_messages
from settlewatch.sources.scratch import create_scratch_folder
from settlewatch.sources.settlement_files import export_settlements, read_exported_text


def publish_payment_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the silver payments as keyed JSON messages, then read and parse them as a consumer would."""
    topic_path = create_scratch_folder(spark).path
    publish_messages(Period(spark, data_dir).payments(), Endpoint.parquet(topic_path))
    messages = spark.read.schema(struct_of(key=STRING, value=STRING)).parquet(
        topic_path
    )
    payload = F.from_json(
        "value", struct_of(amount=MONEY, status=STRING, initiated_timestamp=STRING)
    )
    return messages.select("key", "value", F.inline(F.array(payload))).toDF(
        "msg_key", "msg_value", "amount", "status", "initiated_text"
    )


def export_settlement_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the silver settlements as CSV files with headers and return the raw text of each record."""
    export_path = (create_scratch_folder(spark) / "export").path
    export_settlements(Period(spark, data_dir).settlements(), export_path)
    return read_exported_text(spark, export_path)
