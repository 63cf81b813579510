"""Reports on reconciliation outcomes and exceptions."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from settlewatch.monitoring.replay import outcome_intervals
from settlewatch.queries.inputs import open_layers
from settlewatch.queries.period import Period
from settlewatch.reports import exceptions, outcomes, risk
from settlewatch.sources.scratch import create_scratch_folder, materialize

TRAINING_CUTOFF = datetime(2024, 1, 20, tzinfo=UTC)


def outcome_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the payment count and total amount for each outcome."""
    return outcomes.summarize_by_outcome(open_layers(spark, data_dir).reconciled())


def daily_reconciliation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize reconciled payments, open exceptions and the cumulative backlog by business day."""
    return outcomes.summarize_by_day(open_layers(spark, data_dir).reconciled())


def sla_rule_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find payments whose outcome differs between the rolling and calendar-day SLA rules."""
    layers = open_layers(spark, data_dir)
    return outcomes.find_sla_disagreements(layers.matched(), layers.clock)


def matched_value_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find matched pairs whose amounts or reference numbers differ."""
    return outcomes.find_value_mismatches(open_layers(spark, data_dir).reconciled())


def reconcile_latest_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the outcomes that change if both feeds are deduplicated to the latest record instead of the first."""
    layers = open_layers(spark, data_dir)
    return outcomes.compare_first_and_latest_outcomes(
        layers.parsed(), layers.settlements_bronze(), layers.clock
    )


def outcome_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count outcome transitions between scheduled runs and report how many hours they took."""
    layers = open_layers(spark, data_dir)
    return outcomes.summarize_transitions(
        outcome_intervals(layers.payments(), layers.settlements(), layers.schedule())
    )


def orphan_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify orphan settlements by cause: payment failed, rejected, undecided, late or never received."""
    layers = open_layers(spark, data_dir)
    if isinstance(layers, Period):
        return _filter_unmatched_in_first_run(
            exceptions.explain_orphans(layers.settlements(), layers.parsed())
        )
    return exceptions.explain_orphans(
        layers.matched().filter("payment_txn_id IS NULL"), layers.parsed()
    )


def unsettled_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify unsettled payments by cause: settlement rejected, undecided, skipped, late or never sent."""
    layers = open_layers(spark, data_dir)
    lines = layers.settlements_bronze(csv_only=False)
    if isinstance(layers, Period):
        return _filter_unmatched_in_first_run(
            exceptions.explain_unsettled(layers.payments(), lines, layers.clock)
        )
    unsettled = layers.matched().filter("settlement_txn_id IS NULL")
    return exceptions.explain_unsettled(unsettled, lines, layers.clock)


def rematch_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match orphan settlements to unsettled payments on reference number and amount."""
    layers = open_layers(spark, data_dir)
    return exceptions.find_second_pass_matches(layers.matched(), layers.clock)


def exception_aging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize open exceptions by outcome, payee bank and age."""
    layers = open_layers(spark, data_dir)
    return exceptions.build_aging_report(layers.reconciled(), layers.clock)


def exception_audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic sample of 100 exceptions per outcome for manual audit."""
    return exceptions.sample_for_audit(open_layers(spark, data_dir).reconciled())


def linked_record_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of IDs linked by shared reference numbers, each to be handled as one case."""
    layers = open_layers(spark, data_dir)
    return exceptions.find_connected_components(layers.payments(), layers.settlements())


def exception_risk_model(
    spark: SparkSession, data_dir: str, training_ends: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Train on payments initiated before ``training_ends``, save the model, and score the later payments."""
    gold = (
        open_layers(spark, data_dir).reconciled().filter("payment_txn_id IS NOT NULL")
    )
    examples = materialize(
        gold.select("txn_id", "initiated_timestamp", "flag", *risk.INPUT_COLUMNS)
    )
    in_training_set = F.col("initiated_timestamp") < training_ends
    model_path = (create_scratch_folder(spark) / "risk_model").path
    risk.train_risk_model(examples.filter(in_training_set), model_path)
    return risk.with_risk_score(examples.filter(~in_training_set), model_path).select(
        "txn_id", "flag", "risk"
    )


def _filter_unmatched_in_first_run(causes: DataFrame) -> DataFrame:
    """Return the unmatched rows, given all of one feed's silver rows labeled with a cause as if unmatched.

    The first run drops no late data, so ``DROPPED_LATE`` identifies the matched rows. Filtering on it
    avoids parsing the other feed a second time to build gold.
    """
    return causes.filter(F.col("cause") != exceptions.DROPPED_LATE)
