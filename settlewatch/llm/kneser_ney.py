"""Byte-level interpolated modified Kneser-Ney models (Chen and Goodman, 1998), one per group of texts.

Counting and smoothing run in Spark, without pruning. The model is stored in additive form: a byte's
log-probability is the uniform baseline plus one weight for each of its contexts and n-grams present
in the model. A model of any size can therefore be split into shards, each a pair of arrays
sorted by hash, whose partial scores sum to the exact score.
"""

import math
import string
from collections.abc import Callable
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from settlewatch.llm.arrays import (
    byte_lookup_table,
    distinct,
    row_sums,
    splitmix64,
    to_bytes,
)
from settlewatch.llm.joins import salted_left_join, digest
from settlewatch.llm.ngrams import MAX_ORDER, byte_ngrams, count_ngrams
from settlewatch.llm.tasks import sanitise_text, with_computed_columns
from settlewatch.sources.scratch import materialize

# Target number of entries per shard. Each entry takes 16 bytes of task memory.
SHARD_ENTRIES = 1 << 21

# Fallback discounts for counts 1, 2 and 3+, used when the counts of counts are too sparse or skewed.
_DEFAULT_DISCOUNTS = (0.5, 1.0, 1.5)
_UNIFORM_BITS = 8
# The tag byte above an entry's n-gram stores 2 * order, plus 1 for a context entry.
_TAG = 256**MAX_ORDER
# ASCII letters and all non-ASCII bytes.
_LETTERS = byte_lookup_table(string.ascii_letters.encode() + bytes(range(128, 256)))
# Number of letter bytes counted as one word in scripts written without spaces.
_LONGEST_WORD = 24

SCORES = "entropy double, word_length double"


def estimate(docs: DataFrame, order: int, group: Column | None = None) -> DataFrame:
    """Fit models on all texts and return a materialised table of ``group``, ``entry`` and ``weight``.

    One model is fitted per ``group``, which defaults to ``lang`` (including null).
    """
    group = language_key() if group is None else group
    counts = materialize(
        _with_continuations(materialize(count_ngrams(docs, group, order)), order)
    )
    context_window = Window.partitionBy("group", "n", F.shiftright("gram", 8))
    context_total = F.sum("count").over(context_window)
    discount = F.element_at("discounts", F.least("count", F.lit(3)).cast("int"))
    discounted_probs = materialize(
        salted_left_join(
            counts, F.struct("group", "n"), _discounts(counts), F.col("gram")
        ).select(
            "group",
            "n",
            "gram",
            ((F.col("count") - discount) / context_total).alias("own"),
            (F.sum(discount).over(context_window) / context_total).alias("backoff"),
        )
    )

    levels = [
        discounted_probs.filter("n = 1").withColumn("lower", F.lit(2.0**-_UNIFORM_BITS))
    ]
    for n in range(2, order + 1):
        lower_order = levels[-1].selectExpr(
            "group", "gram AS suffix", "own + backoff * lower AS lower"
        )
        level = discounted_probs.filter(F.col("n") == n).withColumn(
            "suffix", F.col("gram") % 256 ** (n - 1)
        )
        levels.append(level.join(lower_order, ["group", "suffix"]).drop("suffix"))
    ngram_weights = reduce(DataFrame.unionByName, levels).selectExpr(
        "group",
        f"2 * n * {_TAG} + gram AS entry",
        "log2(1 + own / (backoff * lower)) AS weight",
    )
    contexts = discounted_probs.groupBy(
        "group", F.expr(f"(2 * n + 1) * {_TAG} + shiftright(gram, 8)").alias("entry")
    )
    return materialize(
        ngram_weights.unionByName(
            contexts.agg(F.log2(F.max("backoff")).alias("weight"))
        )
    )


def language_key() -> Column:
    """Return the model ``group`` key for a row's ``lang``."""
    return F.xxhash64(F.col("lang").cast("string"))


def half_key(other: bool = False) -> Column:
    """Return the ``group`` key of a text's fold in a two-fold split, or of the other fold. Duplicates share a fold."""
    return F.xxhash64((F.xxhash64(sanitise_text()) < 0) != other)


def text_key() -> Column:
    """Return the join key for ``cross_entropies`` results: the row's language and a digest of its text."""
    return F.struct(language_key().alias("group"), digest("text").alias("digest"))


def shard_count(model: DataFrame, shard_entries: int = SHARD_ENTRIES) -> int:
    """Return the number of shards needed to keep each one small enough to broadcast."""
    return max(math.ceil(model.count() / shard_entries), 1)


def broadcast_shard_scorer(
    model: DataFrame, shard_id: int = 0, num_shards: int = 1
) -> Callable[[pa.Array, pa.Array], list[np.ndarray]]:
    """Broadcast one shard and return a function mapping texts and groups to ``SCORES``, with its partial entropy."""
    table = model.filter(
        F.pmod(F.xxhash64("group", "entry"), F.lit(num_shards)) == shard_id
    ).toArrow()
    entries = table["entry"].to_numpy()
    hashes = _hashes(table["group"].to_numpy(), entries)
    order = int(entries.max(initial=0)) // (2 * _TAG)
    sort_indices = np.argsort(hashes)
    shard = model.sparkSession.sparkContext.broadcast(
        (hashes[sort_indices], table["weight"].to_numpy()[sort_indices])
    )

    def score_batch(texts: pa.Array, groups: pa.Array) -> list[np.ndarray]:
        symbol_counts = pc.binary_length(texts).to_numpy() + 1
        bits_saved = _bits_saved(*shard.value, order, texts, groups.to_numpy())
        return [
            _UNIFORM_BITS / num_shards - bits_saved / symbol_counts,
            symbol_counts / (_word_counts(texts) + 1),
        ]

    return score_batch


def cross_entropies(
    docs: DataFrame,
    model: DataFrame,
    shard_entries: int = SHARD_ENTRIES,
    group: Column | None = None,
) -> DataFrame:
    """Return ``key``, ``entropy`` and ``word_length`` for each distinct pair of ``lang`` and ``text``.

    Entropy is in bits per symbol (byte), and word length is in symbols per word (run of letters). The
    end of a text counts as one extra symbol and one extra word. Null text is treated as empty. A
    group missing from the model costs 8 bits per symbol. The texts are scanned once per shard.
    """
    group = language_key() if group is None else group
    num_shards = shard_count(model, shard_entries)
    shard_scores = []
    word_length = F.max("word_length").alias("word_length")
    for shard_id in range(num_shards):
        scorer = broadcast_shard_scorer(model, shard_id, num_shards)
        scored = with_computed_columns(
            docs.select("text", "lang"), SCORES, scorer, sanitise_text(), group
        )
        shard_scores.append(
            materialize(
                scored.groupBy(text_key().alias("key")).agg(
                    F.max("entropy").alias("entropy"), word_length
                )
            )
        )
    if num_shards == 1:
        return shard_scores[0]
    return materialize(
        reduce(DataFrame.union, shard_scores)
        .groupBy("key")
        .agg(F.sum("entropy").alias("entropy"), word_length)
    )


def _word_counts(texts: pa.Array) -> np.ndarray:
    data, offsets = to_bytes(texts)
    is_letter = _LETTERS[data]
    after_separator = np.concatenate([[True], ~is_letter])
    after_separator[offsets] = True
    run_counts, separator_counts = (
        np.diff(np.flatnonzero(mask).searchsorted(offsets))
        for mask in (is_letter & after_separator[:-1], ~is_letter)
    )
    return np.maximum(run_counts, (np.diff(offsets) - separator_counts) / _LONGEST_WORD)


def _with_continuations(counts: DataFrame, order: int) -> DataFrame:
    """Return the highest-order counts plus continuation counts (distinct preceding bytes) for lower orders."""
    levels = [counts.withColumn("n", F.lit(order))]
    for n in range(order - 1, 0, -1):
        suffixes = levels[-1].groupBy("group", (F.col("gram") % 256**n).alias("gram"))
        levels.append(suffixes.count().withColumn("n", F.lit(n)))
    return reduce(DataFrame.unionByName, levels)


def _discounts(counts: DataFrame) -> DataFrame:
    """Estimate the three discounts per group and order from the number of n-grams occurring one to four times."""
    count_of_counts = {k: F.count_if(F.col("count") == k) for k in (1, 2, 3, 4)}
    ratio = F.try_divide(
        count_of_counts[1], count_of_counts[1] + 2 * count_of_counts[2]
    )
    estimates = [
        k - (k + 1) * ratio * F.try_divide(count_of_counts[k + 1], count_of_counts[k])
        for k in (1, 2, 3)
    ]
    is_valid = (F.least(*count_of_counts.values()) > 0) & (F.least(*estimates) > 0)
    discounts = F.when(is_valid, F.array(*estimates)).otherwise(
        F.lit(list(_DEFAULT_DISCOUNTS))
    )
    return counts.groupBy(F.struct("group", "n").alias("key")).agg(
        discounts.alias("discounts")
    )


def _hashes(groups: np.ndarray, entries: np.ndarray) -> np.ndarray:
    return splitmix64(entries).view(np.int64) ^ groups


def _bits_saved(
    hashes: np.ndarray,
    weights: np.ndarray,
    order: int,
    texts: pa.Array,
    groups: np.ndarray,
) -> np.ndarray:
    """Return the bits saved per text by one shard's entries, relative to the uniform baseline."""
    text_gains = np.zeros(len(texts))
    for group in np.unique(groups):
        ngrams, offsets = byte_ngrams(texts.filter(groups == group), order)
        unique_ngrams, inverse = distinct(ngrams)
        ngram_gains = np.zeros(len(unique_ngrams))
        for n in range(1, order + 1):
            suffixes = unique_ngrams.to_numpy() % 256**n
            for entries in (
                2 * n * _TAG + suffixes,
                (2 * n + 1) * _TAG + (suffixes >> 8),
            ):
                lookup_hashes = _hashes(group, entries)
                positions = np.searchsorted(hashes[:-1], lookup_hashes)
                ngram_gains += np.where(
                    hashes[positions] == lookup_hashes, weights[positions], 0
                )
        text_gains[groups == group] = row_sums(ngram_gains[inverse], offsets)
    return text_gains
