"""Bank performance reports. Rows are aggregated before any window to avoid skew from a dominant bank."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from settlewatch.functions.numbers import sum_amounts, zscore
from settlewatch.functions.times import SECONDS_PER_DAY, seconds_between
from settlewatch.monitoring.catalogue import ZSCORE_LIMIT
from settlewatch.operators.ordering import with_running_sums
from settlewatch.schemas import MONEY_TOTAL
from settlewatch.sources.scratch import materialize


def build_scorecard(payments: DataFrame, settlements: DataFrame) -> DataFrame:
    """Aggregate failure, late message and reconciliation metrics by payer bank and channel, with subtotals.

    A payment is reconciled if and only if it did not fail and its silver settlement is SETTLED.
    """
    is_failed = F.col("status") == "FAILED"
    reconciled_count = F.count_if(
        ~is_failed & (F.col("settlement_status") == "SETTLED")
    )
    scope = F.when(F.grouping("payer_bank") == 1, "total").when(
        F.grouping("channel") == 1, "bank"
    )
    totals = (
        payments.join(
            settlements.select("txn_id", "settlement_status"), "txn_id", "left"
        )
        .rollup("payer_bank", "channel")
        .agg(
            F.count("*").alias("payment_count"),
            sum_amounts("amount").alias("total_amount"),
            F.count_if(is_failed).alias("failed_count"),
            F.count_if(F.col("late_flag") == 1).alias("late_count"),
            reconciled_count.alias("reconciled_count"),
            F.try_divide(reconciled_count, F.count_if(~is_failed)).alias(
                "reconciled_rate"
            ),
            scope.otherwise("bank_channel").alias("scope"),
        )
    )
    return totals.filter("payment_count > 0").select("scope", *totals.columns[:-1])


def compute_net_positions(reconciled: DataFrame) -> DataFrame:
    """Compute settled amounts paid and received per bank and settlement date, with the running net position."""
    legs = _get_settled_transfers(reconciled).selectExpr(
        "settlement_date",
        "stack(2, payer_bank, settlement_amount, NULL, payee_bank, NULL, settlement_amount) AS (bank, paid, received)",
    )
    cumulative_window = Window.partitionBy("bank").orderBy("settlement_date")
    return (
        legs.groupBy("bank", "settlement_date")
        .agg(
            sum_amounts("paid").alias("paid"), sum_amounts("received").alias("received")
        )
        .withColumn("net", F.expr("received - paid").cast(MONEY_TOTAL))
        .withColumn(
            "running_net", F.sum("net").over(cumulative_window).cast(MONEY_TOTAL)
        )
    )


def compute_bilateral_obligations(reconciled: DataFrame) -> DataFrame:
    """Compute the gross amount and net obligation per settlement date and pair of transacting banks.

    When the net amount is 0, the bank whose code sorts first is reported as the debtor.
    """
    bank_columns = ("payer_bank", "payee_bank")
    return (
        _get_settled_transfers(reconciled)
        .filter("payer_bank != payee_bank")
        .groupBy(
            "settlement_date",
            F.least(*bank_columns).alias("one"),
            F.greatest(*bank_columns).alias("other"),
        )
        .agg(
            F.count("*").alias("payment_count"),
            sum_amounts("settlement_amount").alias("gross_amount"),
            sum_amounts(
                F.expr(
                    "if(payer_bank < payee_bank, settlement_amount, -settlement_amount)"
                )
            ).alias("owed"),
        )
        .selectExpr(
            "settlement_date",
            "if(owed >= 0, one, other) AS debtor_bank",
            "if(owed >= 0, other, one) AS creditor_bank",
            "payment_count",
            "gross_amount",
            "abs(owed) AS net_amount",
        )
    )


def compute_latency_percentiles(
    reconciled: DataFrame, percentiles: tuple[int, ...] = (50, 95, 99)
) -> DataFrame:
    """Compute exact nearest-rank percentiles of initiation-to-settlement seconds by payee bank and channel.

    Spark's exact percentile collects a group's values in one task. To avoid that, this builds a
    histogram and computes cumulative counts in one-minute latency slices.
    """
    keys = ["payee_bank", "channel"]
    seconds = F.col("seconds")
    histogram = (
        reconciled.filter("flag = 0")
        .groupBy(
            *keys,
            seconds_between("initiated_timestamp", "settled_timestamp").alias(
                "seconds"
            ),
        )
        .agg(F.count("*").alias("payments"))
    )
    cumulative = with_running_sums(
        histogram, keys, ["seconds"], ["payments"], slice_by=F.floor(seconds / 60)
    )
    payment_count = F.col("payments")
    return cumulative.groupBy(*keys).agg(
        F.sum(payment_count).alias("settled_count"),
        (F.sum(seconds * payment_count) / F.sum(payment_count)).alias("mean_seconds"),
        *[
            F.min(
                F.when(
                    F.expr(f"running_payments * 100 >= total_payments * {p}"), seconds
                )
            ).alias(f"p{p}_seconds")
            for p in percentiles
        ],
        F.sum(F.when(seconds > SECONDS_PER_DAY, payment_count).otherwise(0)).alias(
            "over_one_day"
        ),
    )


def find_anomalous_hours(
    payments: DataFrame, threshold: float = ZSCORE_LIMIT
) -> DataFrame:
    """Find hours in which a bank's success count is a z-score outlier for that hour of the day.

    A day without successes counts as 0. Zero-filling is limited to series in which 0 is itself an
    outlier. Those series have few missing days, so the full bank, hour and date grid is never built.
    """
    hourly_counts = materialize(
        payments.groupBy("payer_bank", "txn_hour", "txn_date").agg(
            F.count_if(F.col("status") == "SUCCESS").alias("success_count")
        )
    )
    all_days = hourly_counts.agg(
        F.collect_set("txn_date")
    ).scalar()  # At most one element per calendar day
    mean = F.col("usual_mean")
    stddev = F.col("usual_stddev")
    zero_is_outlier = zscore(F.lit(0), mean, stddev) < -threshold
    missing_days = F.when(
        zero_is_outlier, F.array_except(all_days, F.col("seen.txn_date"))
    ).otherwise(F.array())
    zero_counts = F.transform(
        "silent",
        lambda day: F.struct(day.alias("txn_date"), F.lit(0).alias("success_count")),
    )
    return (
        _compute_success_statistics(hourly_counts)
        .withColumn("silent", missing_days)
        .select("*", F.inline(F.concat("seen", zero_counts)))
        .select("payer_bank", "txn_date", "txn_hour", "success_count", mean, stddev)
        .withColumn("zscore", zscore(F.col("success_count"), mean, stddev))
        .filter(F.abs("zscore") > threshold)
    )


def _compute_success_statistics(hourly_counts: DataFrame) -> DataFrame:
    """Compute the mean and standard deviation of success counts over all days, per bank and hour.

    ``seen`` lists the days with successes. The sums are exact, so a constant series has a standard
    deviation of exactly 0.
    """
    count = F.col("success_count").cast("decimal(14,0)")
    variance = F.expr(
        "try_divide(double(days * squares - total * total), days * (days - 1))"
    )
    return (
        hourly_counts.filter("payer_bank IS NOT NULL AND success_count > 0")
        .groupBy("payer_bank", "txn_hour")
        .agg(
            F.collect_list(F.struct("txn_date", "success_count")).alias("seen"),
            F.sum("success_count").cast("decimal(18,0)").alias("total"),
            F.sum(count * count).alias("squares"),
        )
        .withColumn("days", hourly_counts.agg(F.count_distinct("txn_date")).scalar())
        .withColumns(
            {
                "usual_mean": F.expr("double(total) / days"),
                "usual_stddev": F.sqrt(variance),
            }
        )
    )


def _get_settled_transfers(reconciled: DataFrame) -> DataFrame:
    """Return settled payments with a non-null settlement date, payer bank and payee bank."""
    return reconciled.filter("flag = 0").dropna(
        subset=["settlement_date", "payer_bank", "payee_bank"]
    )
