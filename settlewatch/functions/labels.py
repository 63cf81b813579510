"""Column expressions for the comma-separated label lists used in reason columns."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def concat_matching_names(conditions: Mapping[str, str]) -> Column:
    """Join the names of all true SQL conditions with commas, in order. Return an empty string if none match."""
    name_exprs = ", ".join(
        f"if({condition}, '{name}', NULL)" for name, condition in conditions.items()
    )
    return F.expr(f"concat_ws(',', {name_exprs})")


def concat_sorted(values: Column, separator: str = ",") -> Column:
    """Sort a string array in byte order and join it with ``separator``."""
    return F.array_join(F.sort_array(values), separator)
