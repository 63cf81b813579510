"""Language-model scoring by online logistic context mixing.

Spark counts the byte n-grams of all training texts and aggregates them into a hashed table of bit
predictors. The mixer weights must be fitted on text that the predictors have not seen, so one text
in ``FOLDS`` is first held out of the table. Mixers are trained online on shards of the held-out
n-grams, and their weights are averaged. The final table is built from all texts.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from settlewatch.llm import arrays, bit_mixer
from settlewatch.llm.bit_mixer import Mixer
from settlewatch.llm.ngrams import MAX_ORDER, byte_ngrams, count_ngrams
from settlewatch.llm.tasks import total_counts, sanitise_text, with_computed_columns
from settlewatch.sources.scratch import materialize

# The table has 2 ** TABLE_BITS one-byte slots, regardless of corpus size.
TABLE_BITS = 23
FOLDS = 8

_MIXER_TRAINING_GRAMS = 1 << 18
_FOLDED_GRAMS = 1 << 14
# Pseudocount added to both bit counts, which shrinks the logits of rare contexts towards zero.
_PRIOR = 0.4


@dataclass(frozen=True)
class MixingModel:
    """The predictors' logit table, the trained mixer, and whether texts are normalised to lower-cased words."""

    table: np.ndarray
    mixer: Mixer
    words_only: bool


def train(
    docs: DataFrame, words_only: bool = False, table_bits: int = TABLE_BITS
) -> MixingModel:
    """Train a model on all texts. With no training data, each byte initially costs 8 bits.

    With ``words_only``, texts are normalised by lower-casing A-Z and joining words with single spaces.
    """
    # Assign folds by text hash so that duplicates land in the same fold.
    is_holdout = F.pmod(F.xxhash64(sanitise_text()), F.lit(FOLDS)) == 0
    ngram_counts = materialize(
        count_ngrams(
            docs,
            is_holdout,
            bit_mixer.GRAM_BYTES,
            _normalise_words if words_only else None,
        )
    )
    bit_counts = materialize(_bit_counts(ngram_counts, table_bits))
    mixer = _fit_mixer(
        ngram_counts.filter("group = 1"),
        _build_logit_table(bit_counts, "early_ones", "early_zeros", table_bits),
    )
    return MixingModel(
        _build_logit_table(bit_counts, "ones", "zeros", table_bits), mixer, words_only
    )


def with_code_lengths(docs: DataFrame, model: MixingModel) -> DataFrame:
    """Add ``bits``, ``bits_per_byte`` and ``log10_probability``, which depend only on the row's text.

    The end of a text is encoded and counted as one extra byte. Null text is treated as empty.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def score_batch(texts: pa.Array) -> list[np.ndarray]:
        ngrams, offsets = byte_ngrams(
            _normalise_words(texts) if broadcast_model.value.words_only else texts,
            MAX_ORDER,
        )
        bits = bit_mixer.code_lengths(
            ngrams, offsets, broadcast_model.value.table, broadcast_model.value.mixer
        )
        return [bits, bits / np.diff(offsets), -bits * math.log10(2)]

    return with_computed_columns(
        docs,
        "bits double, bits_per_byte double, log10_probability double",
        score_batch,
        sanitise_text(),
    )


def _normalise_words(texts: pa.Array) -> pa.Array:
    words, offsets = arrays.split_words(pc.ascii_lower(texts))
    return pc.binary_join(arrays.to_lists(words.cast(pa.string()), offsets), " ")


def _bit_counts(ngram_counts: DataFrame, table_bits: int) -> DataFrame:
    """Count the zero and one bits per slot. The ``early_`` columns exclude the holdout fold."""

    def count_bits(
        ngrams: pa.Array, folds: pa.Array, counts: pa.Array
    ) -> Iterator[pa.Table]:
        for start in range(0, len(ngrams), _FOLDED_GRAMS):
            ngram, fold, count = (
                column.slice(start, _FOLDED_GRAMS).to_numpy()
                for column in (ngrams, folds, counts)
            )
            outcome = 2 * fold[:, None] + np.unpackbits(
                ngram.astype(np.uint8)[:, None], axis=1
            )
            cells = bit_mixer.slot_indices(ngram, table_bits) << 2 | outcome
            unique_cells, inverse = arrays.distinct(cells.ravel())
            totals = np.bincount(
                inverse, np.broadcast_to(count[:, None], cells.shape).ravel()
            )
            yield pa.table({"cell": unique_cells, "count": totals.astype(np.int64)})

    # N-grams with the same context suffix share most of their slots, so aggregate them in one partition.
    context_suffix = F.shiftright("gram", 8) % 256**3
    partitioned = ngram_counts.repartition(context_suffix).sortWithinPartitions(
        context_suffix
    )
    cell_counts = total_counts(
        partitioned,
        "cell long",
        count_bits,
        F.col("gram"),
        F.col("group"),
        F.col("count"),
    )
    return cell_counts.groupBy(F.shiftright("cell", 2).cast("int").alias("slot")).agg(
        F.expr("sum(if(cell % 2 = 0, count, 0)) AS zeros"),
        F.expr("sum(if(cell % 2 = 1, count, 0)) AS ones"),
        F.expr("sum(if(cell % 4 = 0, count, 0)) AS early_zeros"),
        F.expr("sum(if(cell % 4 = 1, count, 0)) AS early_ones"),
    )


def _build_logit_table(
    bit_counts: DataFrame, ones_col: str, zeros_col: str, table_bits: int
) -> np.ndarray:
    quantised_logit = F.rint(
        F.log((F.col(ones_col) + _PRIOR) / (F.col(zeros_col) + _PRIOR))
        / bit_mixer.LOGIT_STEP
    )
    clipped_logit = F.greatest(F.least(quantised_logit, F.lit(127)), F.lit(-127)).cast(
        "byte"
    )
    slots, logits = bit_counts.select("slot", clipped_logit).toArrow().columns
    table = np.zeros(1 << table_bits, np.int8)
    table[slots.to_numpy()] = logits.to_numpy()
    return table


def _fit_mixer(ngram_counts: DataFrame, table: np.ndarray) -> Mixer:
    num_shards = math.ceil(ngram_counts.count() / _MIXER_TRAINING_GRAMS)
    if not num_shards:
        return Mixer()
    broadcast_table = ngram_counts.sparkSession.sparkContext.broadcast(table)

    def fit_shard(shard: pa.Table) -> pa.Table:
        ngrams = shard["gram"].to_numpy()
        counts = shard["count"].to_numpy()
        permutation = np.argsort(arrays.splitmix64(ngrams))
        params = bit_mixer.train_mixer(
            ngrams[permutation], counts[permutation], broadcast_table.value
        ).to_vector()
        return pa.table({"parameter": np.arange(len(params)), "value": params})

    sharded = ngram_counts.withColumn(
        "learner", F.pmod(F.xxhash64("gram"), F.lit(num_shards))
    )
    shard_params = sharded.groupBy("learner").applyInArrow(
        fit_shard, "parameter long, value float"
    )
    mean_params = (
        shard_params.groupBy("parameter")
        .agg(F.avg("value").alias("value"))
        .toArrow()
        .sort_by("parameter")
    )
    broadcast_table.unpersist()
    return Mixer.from_vector(mean_params["value"].to_numpy())
