"""Mix sources to target weights by capped water-filling.

Only aggregates are shuffled. They determine each source's number of full epochs and a sampling
cutoff; a document gets one extra copy if its seeded hash bucket is below the cutoff.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from settlewatch.llm.joins import salted_left_join, pack_rows, unpack_rows
from settlewatch.llm.tasks import temp_column_name, sanitise_text
from settlewatch.operators.ordering import with_row_number
from settlewatch.sources.scratch import materialize

# Number of hash buckets per source. The fractional epoch samples whole buckets.
SAMPLING_BUCKETS = 1 << 12

_WORD = r"[^\x20\x09-\x0D]+"


def cycled_weights(docs: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Return ``source`` and ``weight``, assigning weights round-robin to sources in code point order, null last."""
    sources = docs.select("source").distinct().withColumn("unnamed", F.isnull("source"))
    weight_idx = ((F.col("place") - 1) % len(weights)).cast("int")
    weight = F.array(*[F.lit(float(weight)) for weight in weights])[weight_idx]
    return with_row_number(sources, [], ["unnamed", "source"], "place").select(
        "source", weight.alias("weight")
    )


def with_repetitions(
    docs: DataFrame,
    weights: DataFrame,
    size_ratio: float,
    max_epochs: float,
    seed: int = 0,
) -> DataFrame:
    """Add ``copies`` and the word counts ``size``, ``source_size``, ``target`` and ``taken`` (copies * size).

    A budget of ``size_ratio`` times the corpus word count is allocated by ``weights`` (``source``, ``weight``),
    with each source capped at ``max_epochs`` times its own size. If all are capped, the mix is under budget.
    A source's output differs from its target by at most half a bucket, or half a document in a small
    source. Null is a valid source, and null text has size 0. A source with no words or no positive
    weight gets zero copies. Copy counts are the same for identical rows and across reruns.
    """
    bucket_col = temp_column_name()
    full_epochs_col = temp_column_name()
    cutoff_col = temp_column_name()
    bucketed = docs.withColumns(
        {
            "size": F.regexp_count(sanitise_text(), F.lit(_WORD)).cast("long"),
            bucket_col: F.pmod(
                F.xxhash64(F.lit(seed), "doc_id", "text"), F.lit(SAMPLING_BUCKETS)
            ),
        }
    )
    by_bucket = bucketed.groupBy(
        F.struct("source").alias("group"), F.col(bucket_col).alias("lot")
    )
    bucket_sizes = materialize(by_bucket.agg(F.sum("size").alias("size")))
    source_weights = weights.groupBy(F.struct("source").alias("group")).agg(
        F.sum("weight").alias("weight")
    )
    sources = (
        bucket_sizes.groupBy("group")
        .agg(F.sum("size").alias("source_size"))
        .join(source_weights, "group", "left")
    )
    quotas = _quotas(bucket_sizes, _water_fill(sources, size_ratio, max_epochs))
    joined = salted_left_join(
        bucketed,
        F.col("source"),
        quotas.withColumnsRenamed({"whole": full_epochs_col, "cutoff": cutoff_col}),
        F.col(bucket_col),
    )
    copies = F.col(full_epochs_col) + (F.col(bucket_col) < F.col(cutoff_col)).cast(
        "int"
    )
    return joined.withColumns({"copies": copies, "taken": copies * F.col("size")}).drop(
        bucket_col, full_epochs_col, cutoff_col
    )


def mix(
    docs: DataFrame,
    weights: DataFrame,
    size_ratio: float,
    max_epochs: float,
    seed: int = 0,
) -> DataFrame:
    """Return the mixed dataset, with each row repeated according to its copy count from ``with_repetitions``."""
    with_copies = with_repetitions(
        pack_rows(docs, "doc_id", "text", "source"),
        weights,
        size_ratio,
        max_epochs,
        seed,
    )
    return unpack_rows(
        with_copies.select("original", F.explode(F.array_repeat(F.lit(0), "copies")))
    )


def _water_fill(sources: DataFrame, size_ratio: float, max_epochs: float) -> DataFrame:
    """Add ``target`` by increasing the words per unit of weight until no additional source exceeds its cap."""
    weight = F.col("weight")
    cap = F.col("source_size") * float(max_epochs)
    sources = materialize(
        sources.withColumn("weight", F.greatest(weight.cast("double"), F.lit(0.0)))
    )
    words_per_weight, prev_num_capped = 0.0, -1
    while True:
        is_capped = weight * words_per_weight > cap
        remaining_budget, uncapped_weight, num_capped = sources.agg(
            F.sum("source_size") * float(size_ratio)
            - F.sum(F.when(is_capped, F.col("source_size")).otherwise(0))
            * float(max_epochs),
            F.sum(F.when(~is_capped, weight)),
            F.count_if(is_capped),
        ).first()
        if num_capped <= prev_num_capped or not uncapped_weight:
            return sources.withColumn("target", F.least(weight * words_per_weight, cap))
        words_per_weight = remaining_budget / uncapped_weight
        prev_num_capped = num_capped


def _quotas(bucket_sizes: DataFrame, sources: DataFrame) -> DataFrame:
    """Return each source's full epoch count and the bucket cutoff that best matches the remainder of its target."""
    full_epochs = F.coalesce(
        F.floor(F.try_divide("target", "source_size")), F.lit(0)
    ).cast("int")
    midpoint = (
        F.sum("size").over(Window.partitionBy("group").orderBy("lot"))
        - F.col("size") / 2
    )
    return (
        bucket_sizes.join(sources.withColumn("whole", full_epochs), "group")
        .withColumn("drawn", midpoint < F.expr("target - whole * source_size"))
        .groupBy("group", "source_size", "target", "whole")
        .agg(F.expr("max(if(drawn, lot + 1, 0)) AS cutoff"))
        .selectExpr("group.source AS key", "source_size", "target", "whole", "cutoff")
    )
