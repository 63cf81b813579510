"""Reconciliation exception reports: root causes, aging, audit sampling and record linkage."""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from settlewatch.feeds import SETTLEMENTS, TRANSACTIONS
from settlewatch.functions.numbers import sum_amounts, or_zero
from settlewatch.functions.times import SECONDS_PER_DAY, seconds_between
from settlewatch.operators.components import component_roots
from settlewatch.operators.ingest import in_csv_file
from settlewatch.operators.reconcile import reconciliation_outcome, filter_reconcilable
from settlewatch.operators.validation import is_valid
from settlewatch.reports.outcomes import business_time, business_value
from settlewatch.sources.scratch import materialize

# Being dropped as late data is the only way a valid row that should have matched can be missing from silver.
DROPPED_LATE = "dropped_late"

# Age bands and their exclusive upper bounds in days.
AGE_BANDS = {"under_1d": 1, "1d_to_3d": 3, "3d_to_7d": 7, "7d_plus": float("inf")}


def explain_orphans(orphans: DataFrame, parsed: DataFrame) -> DataFrame:
    """Classify why each orphan settlement has no reconcilable payment."""
    valid = F.col("valid")
    message_summary = (
        parsed.withColumn("valid", is_valid(TRANSACTIONS))
        .groupBy("txn_id")
        .agg(
            F.count("*").alias("message_count"),
            F.upper(
                F.min_by("status", F.when(valid, F.struct(*TRANSACTIONS.arrival_order)))
            ).alias("kept"),
            F.bool_or(~valid).alias("quarantined"),
            F.bool_or(valid.isNull()).alias("undecided"),
        )
    )
    cause = (
        F.when(F.col("kept") == "FAILED", "failed_payment")
        .when(F.isnotnull("kept"), DROPPED_LATE)
        .when(F.col("quarantined"), "quarantined")
        .when(F.col("undecided"), "undecided")
        .otherwise("no_message")
    )
    return orphans.join(message_summary, "txn_id", "left").select(
        "txn_id",
        "settlement_amount",
        cause.alias("cause"),
        or_zero("message_count").alias("message_count"),
    )


def explain_unsettled(
    unsettled: DataFrame, all_settlement_lines: DataFrame, clock: datetime
) -> DataFrame:
    """Return the outcome of each reconcilable payment without a settlement, and why the settlement is missing.

    ``all_settlement_lines`` holds the parsed lines of all files, including those not named ``*.csv``.
    """
    valid, is_loaded = F.col("valid"), in_csv_file()
    line_summary = (
        all_settlement_lines.withColumn("valid", is_valid(SETTLEMENTS))
        .groupBy("txn_id")
        .agg(
            F.count("*").alias("line_count"),
            F.bool_or(is_loaded & valid).alias("accepted"),
            F.bool_or(is_loaded & ~valid).alias("quarantined"),
            F.bool_or(is_loaded & valid.isNull()).alias("undecided"),
        )
    )
    cause = (
        F.when(F.col("accepted"), DROPPED_LATE)
        .when(F.col("quarantined"), "quarantined")
        .when(F.col("undecided"), "undecided")
        .when(F.col("line_count") > 0, "skipped_file")
        .otherwise("no_line")
    )
    return (
        filter_reconcilable(unsettled)
        .join(line_summary, "txn_id", "left")
        .withColumns(
            {
                "settlement_status": F.expr("string(NULL)"),
                "settlement_date": F.expr("date(NULL)"),
            }
        )
        .select(
            "txn_id",
            reconciliation_outcome(clock).alias("reconciliation"),
            "amount",
            cause.alias("cause"),
            or_zero("line_count").alias("line_count"),
        )
    )


def find_second_pass_matches(matched: DataFrame, clock: datetime) -> DataFrame:
    """Match orphans to unsettled payments by reference number and amount, keeping only one-to-one matches.

    Unmatched rows are grouped rather than joined, so a heavily reused reference number cannot cause join fan-out.
    """
    unmatched = matched.filter("payment_txn_id IS NULL OR settlement_txn_id IS NULL")
    side_specific_columns = (
        "payment_txn_id",
        "status",
        "initiated_timestamp",
        "settlement_txn_id",
        "settlement_status",
        "settlement_date",
    )
    return (
        unmatched.groupBy(
            F.coalesce("rrn", "settlement_rrn").alias("rrn"),
            business_value().alias("amount"),
        )
        .agg(
            F.expr(
                "count(payment_txn_id) = 1 AND count(settlement_txn_id) = 1 AS unambiguous"
            ),
            *[F.max(name).alias(name) for name in side_specific_columns],
        )
        .filter("unambiguous")
        .select(
            "payment_txn_id",
            "settlement_txn_id",
            "rrn",
            "amount",
            reconciliation_outcome(clock).alias("new_outcome"),
        )
    )


def build_aging_report(reconciled: DataFrame, clock: datetime) -> DataFrame:
    """Aggregate open exceptions by outcome, payee bank and age band, so the oldest can be prioritized."""
    age = seconds_between(business_time(), F.lit(clock))
    band = F.coalesce(
        *[
            F.when(age < days * SECONDS_PER_DAY, name)
            for name, days in AGE_BANDS.items()
        ]
    )
    return (
        reconciled.filter("flag = 1")
        .groupBy("reconciliation", "payee_bank", band.alias("age_band"))
        .agg(
            F.count("*").alias("row_count"),
            sum_amounts(business_value()).alias("total_amount"),
            F.min(business_time()).alias("oldest_time"),
        )
    )


def sample_for_audit(reconciled: DataFrame, sample_size: int = 100) -> DataFrame:
    """Sample up to ``sample_size`` exceptions per outcome, ordered by a hash of the ID for reproducibility.

    Spark applies the limit in every task before the shuffle, so no task sorts all rows of an outcome.
    """
    exceptions = materialize(
        reconciled.filter("flag = 1").select(
            "txn_id", "reconciliation", "amount", "settlement_amount"
        )
    )
    window = Window.partitionBy("reconciliation").orderBy(
        F.sha2("txn_id", 256), "txn_id"
    )
    sample = exceptions.withColumn("sample_rank", F.row_number().over(window)).filter(
        F.col("sample_rank") <= sample_size
    )
    population_counts = exceptions.groupBy("reconciliation").agg(
        F.count("*").alias("population")
    )
    return sample.join(population_counts, "reconciliation").select(
        "txn_id",
        "reconciliation",
        "sample_rank",
        "population",
        "amount",
        "settlement_amount",
    )


def find_connected_components(payments: DataFrame, settlements: DataFrame) -> DataFrame:
    """Find groups of two or more transaction IDs linked transitively by shared reference numbers (RRNs).

    An ID has at most two RRNs, one from each feed, and they rarely differ. The graph therefore uses
    RRNs as nodes and only the IDs with differing RRNs as edges. All other IDs are assigned to the
    component of their RRN, regardless of how many share it.
    """

    def select_rrns(df: DataFrame, alias: str) -> DataFrame:
        return df.filter("trim(rrn) != ''").select("txn_id", F.col("rrn").alias(alias))

    txn_nodes = materialize(
        select_rrns(payments, "sent")
        .join(select_rrns(settlements, "answered"), "txn_id", "full_outer")
        .selectExpr(
            "txn_id",
            "coalesce(sent, answered) AS node",
            "if(sent != answered, answered, NULL) AS other",
        )
    )
    roots = component_roots(
        txn_nodes.filter("other IS NOT NULL").select("node", "other")
    )
    members = txn_nodes.join(roots, "node", "left").selectExpr(
        "txn_id", "coalesce(root, node) AS root"
    )
    components = (
        members.unionByName(roots, allowMissingColumns=True)
        .groupBy("root")
        .agg(
            F.min("txn_id").alias("group_id"),
            F.count("txn_id").alias("group_size"),
            (F.count("node") + 1).alias("rrn_count"),
        )
        .filter("group_size > 1")
    )
    # Materialize so both sides of the join are plain shuffles, which lets Spark split skewed partitions.
    return members.join(materialize(components), "root").drop("root")
