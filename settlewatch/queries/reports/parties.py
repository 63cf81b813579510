"""Reports on banks, payers and payees."""

from pyspark.sql import DataFrame, SparkSession

from settlewatch.queries.inputs import open_layers
from settlewatch.queries.period import create_scratch_warehouse
from settlewatch.reports import banks, estimates, payees


def bank_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize failures, late messages and reconciliation results by payer bank and channel, with subtotals."""
    layers = open_layers(spark, data_dir)
    return banks.build_scorecard(layers.payments(), layers.settlements())


def bank_net_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each bank's amounts paid and received per settlement day, with its running net position."""
    return banks.compute_net_positions(open_layers(spark, data_dir).reconciled())


def interbank_obligations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the net bilateral obligation for each pair of banks per settlement day."""
    return banks.compute_bilateral_obligations(
        open_layers(spark, data_dir).reconciled()
    )


def bank_volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hours in which a bank's successful payment count is unusually high or low for that time of day."""
    return banks.find_anomalous_hours(open_layers(spark, data_dir).payments())


def settlement_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return settlement latency percentiles by payee bank and channel."""
    return banks.compute_latency_percentiles(open_layers(spark, data_dir).reconciled())


def top_exposed_payees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each bank's top ten payees by amount owed for successful but unsettled payments."""
    return payees.get_top_unsettled_payees(open_layers(spark, data_dir).reconciled())


def payee_running_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the payee's running unsettled exposure as of each payment."""
    return payees.compute_running_exposure(open_layers(spark, data_dir).matched())


def double_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely double charges, which deduplication misses because the retry has a new ID."""
    return payees.find_payment_retries(open_layers(spark, data_dir).payments())


def approx_active_parties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store daily payer and payee sketches and estimate distinct counts per day and overall."""
    sketches = estimates.build_daily_party_sketches(
        open_layers(spark, data_dir).payments()
    )
    return estimates.estimate_parties_by_day(
        create_scratch_warehouse(spark).store("daily_parties", sketches)
    )


def approx_heavy_payees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the payees that receive at least 1% of all payments, with approximate counts."""
    return estimates.find_frequent_payees(open_layers(spark, data_dir).payments())
