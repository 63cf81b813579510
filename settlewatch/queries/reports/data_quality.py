"""Data quality and completeness reports for both feeds."""

from pyspark.sql import DataFrame, SparkSession

from settlewatch.queries.inputs import union_feed_reports, open_layers
from settlewatch.queries.period import LINES, Period
from settlewatch.reports import estimates, intake, quality


def rule_violation_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count violations of each validation rule by source and day."""
    return union_feed_reports(open_layers(spark, data_dir), quality.violations_by_day)


def row_conservation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down bronze row counts by source and day into quarantined, undecided, duplicate and retained rows."""
    return union_feed_reports(open_layers(spark, data_dir), quality.conservation_by_day)


def duplicate_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the duplicate IDs in each source and whether their records conflict."""
    return union_feed_reports(open_layers(spark, data_dir), quality.repeated_ids)


def approx_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate arrival delay quantiles for each source, for tuning the watermarks."""
    return union_feed_reports(open_layers(spark, data_dir), estimates.delay_quantiles)


def settlement_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute control totals per settlement file to identify skipped, empty, changed and resent files."""
    return intake.file_controls(Period(spark, data_dir).read(LINES))


def offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing offset ranges in each partition, which may indicate lost messages."""
    return intake.missing_offsets(open_layers(spark, data_dir).messages())


def payload_field_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the payload fields that producers send, including those missing from the declared schema."""
    return intake.profile_payload_fields(open_layers(spark, data_dir).messages())


def partition_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each partition's daily share of messages and its ingestion lag."""
    return intake.compute_lag_by_partition(open_layers(spark, data_dir).messages())


def rescued_value_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the format patterns of rescued settlement values."""
    return intake.profile_rescued_patterns(
        open_layers(spark, data_dir).settlements_bronze()
    )


def payment_contradictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find silver payments that pass validation but have mutually inconsistent fields."""
    return quality.find_inconsistent_payments(open_layers(spark, data_dir).payments())
