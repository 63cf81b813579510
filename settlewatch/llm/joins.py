"""Skew-tolerant joins that attach per-text, per-source or per-fingerprint results to the original rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from settlewatch.llm.tasks import flatten_struct, temp_column_name
from settlewatch.sources.scratch import materialize

# Maximum lookup table size for a broadcast join, measured as serialised JSON.
BROADCAST_BYTES = 4 << 20
# Number of salt buckets per join key when the lookup table is too large to broadcast.
SALTS = 1 << 8


def digest(*columns: str | Column) -> Column:
    """Return a 128-bit hash of the columns for use as a join or grouping key."""
    return F.struct(
        F.xxhash64(*columns).alias("high"), F.xxhash64(F.lit(1), *columns).alias("low")
    )


def salted_left_join(
    df: DataFrame, key: Column, lookup_df: DataFrame, salt_by: Column
) -> DataFrame:
    """Left join ``lookup_df`` on its ``key`` column, which must be unique, adding its other columns to ``df``.

    The join is null-safe, and unmatched rows get nulls. A small lookup table is broadcast.
    Otherwise the join key is salted with a hash of ``salt_by``, and each lookup row is
    replicated once per salt in use.
    """
    key_col = temp_column_name()
    salt_col = temp_column_name()
    values_col = temp_column_name()
    values = F.struct(*lookup_df.drop("key").columns)
    packed_lookup = materialize(
        lookup_df.select(F.struct("key").alias("joint"), values.alias("found"))
    )
    size_bytes = (
        packed_lookup.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0]
        or 0
    )
    packed_lookup = packed_lookup.toDF(key_col, values_col)
    keyed = df.withColumn(key_col, F.struct(key.alias("key")))
    if size_bytes <= BROADCAST_BYTES:
        joined = keyed.join(F.broadcast(packed_lookup), key_col, "left")
    else:
        salted = keyed.withColumn(salt_col, F.pmod(F.xxhash64(salt_by), F.lit(SALTS)))
        joined = salted.join(
            salted.select(key_col, salt_col).distinct().join(packed_lookup, key_col),
            [key_col, salt_col],
            "left",
        )
    return flatten_struct(joined, values_col).drop(key_col, salt_col)


def pack_rows(docs: DataFrame, *columns: str) -> DataFrame:
    """Select ``columns`` plus the whole row as an ``original`` struct, so added columns cannot overwrite its fields."""
    return docs.select(F.struct("*").alias("original"), *columns)


def unpack_rows(df: DataFrame) -> DataFrame:
    """Restore the original rows packed by ``pack_rows``."""
    return df.select("original.*")
