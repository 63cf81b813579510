"""Projections that prevent the optimizer from evaluating expensive expressions more than once."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame


def with_computed_once(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Like ``withColumns``, but for expensive expressions that downstream filters reference.

    Predicate pushdown inlines a projected expression at every reference in the filter. Spark cannot
    push such a filter through a generator, so the values are passed through a single-row generator.
    """
    computed = df.withColumns(dict(columns))
    passthrough_cols = [name for name in computed.columns if name not in columns]
    return computed.selectExpr(
        *passthrough_cols, f"inline(array(struct({', '.join(columns)})))"
    )
