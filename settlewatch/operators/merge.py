"""``MERGE INTO`` implemented as a join, for table formats that do not support it."""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def upsert(
    target: DataFrame,
    updates: DataFrame,
    keys: Sequence[str],
    insert_only: Sequence[str] = (),
    supplied: str | None = None,
) -> DataFrame:
    """Return ``target`` with ``updates`` merged in. Keys must be unique and non-null in both inputs.

    For matched rows, columns present in ``updates`` are overwritten, even with nulls, and the rest
    are preserved. Unmatched updates are inserted with nulls for the missing columns.

    Args:
        insert_only: Columns that are set on insert and never updated.
        supplied: An array column of ``updates``. If given, each update sets only the columns it lists.
    """
    old = target.withColumn("_present", F.lit(True)).alias("old")
    new = updates.withColumn("_present", F.lit(True)).alias("new")
    updated_columns = set(updates.columns)

    def build_merge_expr(name: str) -> str:
        if name not in updated_columns:
            return f"old.`{name}`"
        if name in keys or name in insert_only:
            use_new_value = "old._present IS NULL"
        else:
            use_new_value = (
                f"array_contains(new.`{supplied}`, '{name}')"
                if supplied
                else "new._present"
            )
        return f"if({use_new_value}, new.`{name}`, old.`{name}`) AS `{name}`"

    join_condition = reduce(
        and_, [F.col(f"old.`{key}`") == F.col(f"new.`{key}`") for key in keys]
    )
    return old.join(new, join_condition, "full_outer").selectExpr(
        *map(build_merge_expr, target.columns)
    )
