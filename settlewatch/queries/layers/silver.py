"""Silver layer parsing, validation and deduplication."""

from pyspark.sql import DataFrame, SparkSession

from settlewatch import schemas
from settlewatch.feeds import SETTLEMENTS, TRANSACTIONS
from settlewatch.operators.validation import get_quarantined_rows
from settlewatch.plans.repair import replay_quarantined
from settlewatch.queries.period import LINES, MESSAGES, Period
from settlewatch.sources.catalog import RECONCILABLE_VIEW, define_reconcilable_view


def parse_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream bronze payloads into a typed table. Unparseable values become null."""
    period = Period(spark, data_dir)
    period.flows.load_messages(period.source(MESSAGES))
    period.flows.parse(period.warehouse.transactions_bronze.read_stream())
    return period.warehouse.transactions_parsed.read()


def quarantine_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream invalid payments into quarantine, with the names of the rules they violate."""
    period = Period(spark, data_dir)
    period.flows.quarantine(TRANSACTIONS, period.parsed_stream())
    return period.warehouse.transactions_quarantine.read()


def standardize_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all valid messages, including duplicates, into the table holding each payment's full history."""
    period = Period(spark, data_dir)
    period.flows.standardize(period.parsed_stream())
    return period.warehouse.transactions_standardized.read()


def clean_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the first valid message of each payment into silver."""
    period = Period(spark, data_dir)
    period.flows.parse(period.messages_stream())
    period.flows.clean(TRANSACTIONS, period.warehouse.transactions_parsed.read_stream())
    return period.warehouse.transactions_silver.read()


def quarantine_settlements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream invalid settlements into quarantine, with the names of the rules they violate."""
    period = Period(spark, data_dir)
    period.flows.load_settlements(period.source(LINES))
    period.flows.quarantine(
        SETTLEMENTS, period.warehouse.settlements_bronze.read_stream()
    )
    return period.warehouse.settlements_quarantine.read()


def clean_settlements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the first valid settlement of each payment into silver."""
    period = Period(spark, data_dir)
    period.flows.load_settlements(period.source(LINES))
    period.flows.clean(SETTLEMENTS, period.warehouse.settlements_bronze.read_stream())
    return period.warehouse.settlements_silver.read()


def undecided_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store for review the rows that reach neither silver nor quarantine because validation evaluates to null."""
    period = Period(spark, data_dir)
    period.flows.collect_undecided(
        period.parsed_stream(), period.settlements_bronze_stream()
    )
    return period.warehouse.undecided_rows.read()


def reconcilable_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load silver and query the SQL view of payments that are expected to settle."""
    period = Period(spark, data_dir)
    period.bulk_load({period.warehouse.transactions_silver: period.payments()})
    define_reconcilable_view(period.warehouse)
    return spark.table(RECONCILABLE_VIEW).select(
        *schemas.PAYLOAD.names, "late_flag", "txn_date", "txn_hour"
    )


def replay_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reprocess payments rejected only for casing or whitespace into silver, and return them."""
    period = Period(spark, data_dir)
    warehouse = period.warehouse
    period.bulk_load(
        {
            warehouse.transactions_silver: period.payments(),
            warehouse.transactions_quarantine: get_quarantined_rows(
                period.parsed(), TRANSACTIONS
            ),
        }
    )
    recovered = replay_quarantined(warehouse, period.flows.run)
    return recovered.select(*schemas.PAYLOAD.names, "msg_partition", "msg_offset")
