"""Row validation against each feed's data quality rules. Supports batch and streaming DataFrames.

Rules follow SQL's three-valued logic, so every row has exactly one of three results: *valid* if
all rules pass, *quarantined* if any fails, and *undecided* if none fails but at least one is null.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from settlewatch.feeds import Feed
from settlewatch.functions.labels import concat_matching_names


def _combine_rules(feed: Feed) -> str:
    return " AND ".join(f"({condition})" for condition in feed.rules.values())


def is_valid(feed: Feed) -> Column:
    """Return true if all rules pass, false if any fails, and null if the row is undecided."""
    return F.expr(_combine_rules(feed))


def is_quarantined(feed: Feed) -> Column:
    """Return whether the row fails any rule."""
    return F.expr(f"({_combine_rules(feed)}) IS FALSE")


def is_undecided(feed: Feed) -> Column:
    """Return whether no rule fails but at least one evaluates to null."""
    return F.expr(f"({_combine_rules(feed)}) IS NULL")


def failed_rules(feed: Feed) -> Column:
    """Return the names of the rules that the row fails, or an empty string if there are none."""
    return concat_matching_names(
        {name: f"NOT ({condition})" for name, condition in feed.rules.items()}
    )


def get_valid_rows(df: DataFrame, feed: Feed) -> DataFrame:
    """Return the valid rows with letter case normalized. Validation runs on the original values."""
    normalized_cols = {name: F.upper(name) for name in feed.upper_case}
    normalized_cols |= {name: F.lower(name) for name in feed.lower_case}
    return df.filter(is_valid(feed)).withColumns(normalized_cols)


def get_quarantined_rows(
    df: DataFrame, feed: Feed, include_undecided: bool = False
) -> DataFrame:
    """Return rows that fail a rule, and optionally undecided rows, unchanged except for an added ``failed_rules``."""
    is_rejected = (
        is_quarantined(feed) | is_undecided(feed)
        if include_undecided
        else is_quarantined(feed)
    )
    return df.filter(is_rejected).withColumn("failed_rules", failed_rules(feed))


def get_undecided_rows(df: DataFrame, feed: Feed) -> DataFrame:
    """Return each undecided row's source location and the null columns responsible, in one schema for all feeds."""
    return df.filter(is_undecided(feed)).select(
        F.lit(feed.name).alias("source"),
        F.col(feed.container).cast("string").alias("container"),
        F.col(feed.position).alias("position"),
        "txn_id",
        F.col(feed.amount).alias("amount"),
        concat_matching_names(
            {name: f"{name} IS NULL" for name in feed.deciding_columns}
        ).alias("null_columns"),
    )
