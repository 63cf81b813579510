"""Data quality reports on parsed feeds: rule violations, row count reconciliation, duplicates and inconsistencies."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from settlewatch.feeds import Feed
from settlewatch.functions.labels import concat_matching_names
from settlewatch.functions.times import seconds_between, utc_date
from settlewatch.operators.validation import get_valid_rows, failed_rules, is_valid

# Conditions that indicate a faulty sender but are not covered by validation rules. Response code 00 means approved.
INCONSISTENCY_CHECKS = {
    "success_not_approved": "status = 'SUCCESS' AND npci_response_code != '00'",
    "failure_approved": "status = 'FAILED' AND npci_response_code = '00'",
    "key_is_not_id": "msg_key IS DISTINCT FROM txn_id",
    "sent_before_begun": "msg_timestamp < initiated_timestamp",
    "pays_itself": "payer_vpa = payee_vpa AND payer_vpa != ''",
}


def violations_by_day(rows: DataFrame, feed: Feed) -> DataFrame:
    """Count the rows that fail each rule, and those that fail only that rule, per arrival date."""
    failure_counts = rows.groupBy(
        _arrival_date(feed), failed_rules(feed).alias("failed")
    ).agg(F.count("*").alias("n"))
    return (
        failure_counts.withColumn(
            "arrived", F.sum("n").over(Window.partitionBy("arrival_date"))
        )
        .filter("failed != ''")
        .withColumn("rule", F.explode(F.split("failed", ",")))
        .groupBy(_source_column(feed), "arrival_date", "rule")
        .agg(
            F.sum("n").alias("broken_rows"),
            F.expr("sum(if(failed = rule, n, 0)) AS sole_cause_rows"),
            (F.sum("n") / F.max("arrived")).alias("broken_share"),
        )
    )


def conservation_by_day(rows: DataFrame, feed: Feed) -> DataFrame:
    """Count quarantined, undecided (null validity), duplicate and retained rows per arrival date.

    Valid rows are pre-aggregated by ID and date. Each ID's silver row is counted on its earliest arrival date.
    """
    valid = F.col("valid")
    per_id_and_day = (
        rows.withColumn("valid", is_valid(feed))
        .groupBy(F.when(valid, F.col("txn_id")).alias("valid_id"), _arrival_date(feed))
        .agg(
            F.count("*").alias("n"),
            F.count_if(~valid).alias("quarantined"),
            F.count_if(valid.isNull()).alias("undecided"),
            F.min_by(
                F.upper(feed.status) == "FAILED", F.struct(*feed.arrival_order)
            ).alias("first_failed"),
        )
    )
    first_arrival_date = F.min("arrival_date").over(Window.partitionBy("valid_id"))
    return (
        per_id_and_day.withColumn(
            "kept",
            F.isnotnull("valid_id") & (F.col("arrival_date") == first_arrival_date),
        )
        .groupBy(_source_column(feed), "arrival_date")
        .agg(
            F.sum("n").alias("bronze_rows"),
            F.sum("quarantined").alias("quarantined_rows"),
            F.sum("undecided").alias("undecided_rows"),
            F.expr("sum(n - quarantined - undecided - int(kept)) AS duplicate_rows"),
            F.count_if("kept").alias("silver_rows"),
            F.expr("count_if(kept AND NOT first_failed) AS gold_rows"),
        )
    )


def repeated_ids(rows: DataFrame, feed: Feed) -> DataFrame:
    """Find IDs with multiple valid rows, and flag those whose duplicates conflict on status, amount or RRN."""
    arrival_order = F.struct(*feed.arrival_order)
    compared_fields = F.struct(feed.status, feed.amount, "rrn")
    return (
        get_valid_rows(rows, feed)
        .groupBy(_source_column(feed), "txn_id")
        .agg(
            F.count("*").alias("copies"),
            F.min_by(feed.status, arrival_order).alias("first_status"),
            F.max_by(feed.status, arrival_order).alias("last_status"),
            (F.min(compared_fields) != F.max(compared_fields)).alias("conflicting"),
            seconds_between(F.min(feed.arrival_time), F.max(feed.arrival_time)).alias(
                "arrival_span_seconds"
            ),
        )
        .filter("copies > 1")
    )


def find_inconsistent_payments(payments: DataFrame) -> DataFrame:
    """Return silver payments that match any of ``INCONSISTENCY_CHECKS``, with the names of the matching checks."""
    inconsistencies = concat_matching_names(INCONSISTENCY_CHECKS).alias(
        "contradictions"
    )
    return payments.select(
        "txn_id", "payer_bank", "status", "amount", inconsistencies
    ).filter("contradictions != ''")


def _source_column(feed: Feed) -> Column:
    return F.lit(feed.name).alias("source")


def _arrival_date(feed: Feed) -> Column:
    return utc_date(feed.arrival_time).alias("arrival_date")
