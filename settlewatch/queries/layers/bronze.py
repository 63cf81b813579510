"""Ingestion of payment messages and settlement files into bronze."""

from pyspark.sql import DataFrame, SparkSession

from settlewatch.queries.period import LINES, MESSAGES, Period


def ingest_payment_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream each message in the topic into bronze exactly once, decoded and timestamped, even if malformed."""
    period = Period(spark, data_dir)
    period.flows.load_messages(period.source(MESSAGES))
    return period.warehouse.transactions_bronze.read()


def ingest_settlement_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the lines of ``*.csv`` files into bronze, rescuing values that do not match their column type."""
    period = Period(spark, data_dir)
    period.flows.load_settlements(period.source(LINES))
    return period.warehouse.settlements_bronze.read()
