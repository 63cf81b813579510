"""Document quality filtering: word, symbol and repetition metrics, then per-language perplexity bounds."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from settlewatch.llm import arrays, kneser_ney
from settlewatch.llm.joins import salted_left_join, pack_rows, unpack_rows
from settlewatch.llm.tasks import temp_column_name, sanitise_text, with_computed_columns

SYMBOLS = b"#*$%&|<>"
WINDOW_WORDS = 5

_METRICS_SCHEMA = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds for rejecting a document.

    Each language's accepted range is centred on its median cross-entropy per word. Symbols and digits
    add bits but do not count as words, so texts full of them exceed the upper bound, even if they are
    common enough for the model to learn. The margin on each side is ``band_spreads`` interquartile
    ranges, and at least ``min_margin`` times the median. Each text also gets a total tolerance of
    ``spare_bits``, so that a single address or key does not cause a short text to be rejected.
    """

    min_words: int = 10
    max_repeat_percent: int = 20
    order: int = 3
    band_spreads: float = 4.0
    min_margin: float = 0.4
    spare_bits: float = 400.0


def with_quality_metrics(docs: DataFrame) -> DataFrame:
    """Add five quality metrics, all 0 for a null text.

    - ``n_words``: number of words.
    - ``word_chars``: code points in words.
    - ``n_symbols``: occurrences of the characters in ``SYMBOLS``.
    - ``n_dup_lines``: non-blank lines that duplicate an earlier line.
    - ``n_repeat_words``: words covered by an n-gram of ``WINDOW_WORDS`` words that repeats within
      the text, including its first occurrence.
    """
    return with_computed_columns(
        docs, _METRICS_SCHEMA, _compute_metrics, sanitise_text()
    )


def with_quality_flags(
    docs: DataFrame,
    thresholds: QualityThresholds = QualityThresholds(),
    model: DataFrame | None = None,
    shard_entries: int = kneser_ney.SHARD_ENTRIES,
) -> DataFrame:
    """Add the quality metrics, per-byte ``perplexity`` and its bounds, ``base_failed`` and ``kept``.

    A document fails the base rules if it is too short (including null or empty) or too repetitive.
    It is kept if it passes them and its perplexity is within the inclusive bounds. Bounds are computed
    from the distinct texts of each ``lang``, so duplicates do not bias them; null is a separate language.

    ``model`` is the output of ``kneser_ney.estimate``. If omitted, the corpus is split into two folds and
    each document is scored by the other fold's model, avoiding leakage from the document or its duplicates.
    Both folds contain all languages, so a text can quote from any of them.
    """
    language = group = kneser_ney.language_key()
    if model is None:
        model = kneser_ney.estimate(docs, thresholds.order, kneser_ney.half_key())
        group = kneser_ney.half_key(other=True)
    scores = kneser_ney.cross_entropies(docs, model, shard_entries, group)
    entropy_col = temp_column_name()
    word_length_col = temp_column_name()
    bounds_col = temp_column_name()
    if kneser_ney.shard_count(model, shard_entries) == 1:
        # Rescore the texts instead of joining, so that filtering does not shuffle them.
        scorer = kneser_ney.broadcast_shard_scorer(model)
        schema = f"{_METRICS_SCHEMA}, {entropy_col} double, {word_length_col} double"
        metrics_df = with_computed_columns(
            docs,
            schema,
            lambda texts, groups: _compute_metrics(texts) + scorer(texts, groups),
            sanitise_text(),
            group,
        )
    else:
        renamed_scores = scores.toDF("key", entropy_col, word_length_col)
        metrics_df = salted_left_join(
            with_quality_metrics(docs),
            kneser_ney.text_key(),
            renamed_scores,
            F.col("doc_id"),
        )

    tolerance = thresholds.spare_bits / (F.octet_length(sanitise_text()) + 1)
    perplexity_cols = {
        "perplexity": F.pow(2, F.col(entropy_col)),
        "min_perplexity": F.pow(
            2, F.col(bounds_col)["lower"] / F.col(word_length_col) - tolerance
        ),
        "max_perplexity": F.pow(
            2, F.col(bounds_col)["upper"] / F.col(word_length_col) + tolerance
        ),
    }
    joined_df = salted_left_join(
        metrics_df,
        language,
        _entropy_bounds(scores, thresholds).toDF("key", bounds_col),
        F.col("doc_id"),
    )
    scored_df = joined_df.withColumns(perplexity_cols).drop(
        entropy_col, word_length_col, bounds_col
    )
    n_words = F.col("n_words")
    base_failed = (n_words < thresholds.min_words) | (
        100 * F.col("n_repeat_words") > thresholds.max_repeat_percent * n_words
    )
    within_bounds = F.expr("perplexity BETWEEN min_perplexity AND max_perplexity")
    return scored_df.withColumns(
        {"base_failed": base_failed, "kept": ~base_failed & within_bounds}
    )


def filter_by_quality(
    docs: DataFrame,
    thresholds: QualityThresholds = QualityThresholds(),
    model: DataFrame | None = None,
) -> DataFrame:
    """Return the rows that ``with_quality_flags`` marks as ``kept``."""
    return unpack_rows(
        with_quality_flags(
            pack_rows(docs, "doc_id", "text", "lang"), thresholds, model
        ).filter("kept")
    )


def _entropy_bounds(scores: DataFrame, thresholds: QualityThresholds) -> DataFrame:
    """Compute each language's cross-entropy bounds, in bits per word."""
    # Round in log space to limit the distinct values that the exact percentile holds in memory.
    bits_per_word = F.exp(F.round(F.log(F.col("entropy") * F.col("word_length")), 3))
    quartiles = F.percentile(F.coalesce(bits_per_word, F.lit(0.0)), [0.25, 0.5, 0.75])
    margin = F.greatest(
        thresholds.band_spreads * (quartiles[2] - quartiles[0]),
        thresholds.min_margin * quartiles[1],
    )
    bounds = F.struct(
        (quartiles[1] - margin).alias("lower"), (quartiles[1] + margin).alias("upper")
    )
    return scores.groupBy("key.group").agg(bounds)


def _compute_metrics(texts: pa.Array) -> list[np.ndarray]:
    words, offsets = arrays.split_words(texts)
    return [
        np.diff(offsets),
        pc.utf8_length(texts).to_numpy() - _count_bytes(texts, arrays.WHITE_SPACE),
        _count_bytes(texts, SYMBOLS),
        _duplicate_lines(texts),
        _repeated_words(words, offsets),
    ]


def _count_bytes(texts: pa.Array, byte_values: bytes) -> np.ndarray:
    data, offsets = arrays.to_bytes(texts)
    return np.diff(
        np.searchsorted(
            np.flatnonzero(arrays.byte_lookup_table(byte_values)[data]), offsets
        )
    )


def _duplicate_lines(texts: pa.Array) -> np.ndarray:
    lines = pc.split_pattern(texts, "\n")
    is_non_blank = (
        pc.binary_length(pc.ascii_ltrim_whitespace(lines.values)).to_numpy() > 0
    )
    keys = np.sort(
        (
            arrays.row_indices(lines.offsets.to_numpy()) << 32
            | arrays.distinct(lines.values)[1]
        )[is_non_blank]
    )
    return np.bincount(keys[1:][keys[1:] == keys[:-1]] >> 32, minlength=len(texts))


def _repeated_words(words: pa.Array, offsets: np.ndarray) -> np.ndarray:
    """Count the words covered by repeated n-grams in each text.

    N-grams are extended one word at a time and pruned once unique within their text, so the result
    is exact and unaffected by hash collisions.
    """
    word_ids = arrays.distinct(words)[1]
    row_ids = arrays.row_indices(offsets)
    starts = np.flatnonzero(
        np.arange(len(words)) + WINDOW_WORDS <= offsets[row_ids + 1]
    )
    ngram_ids = row_ids[starts]
    for shift in range(WINDOW_WORDS):
        ngram_ids = arrays.distinct(ngram_ids << 32 | word_ids[starts + shift])[
            1
        ].astype(np.int64)
        is_repeated = np.bincount(ngram_ids)[ngram_ids] > 1
        starts = starts[is_repeated]
        ngram_ids = ngram_ids[is_repeated]
    is_covered = np.zeros(len(words), bool)
    is_covered[starts[:, None] + np.arange(WINDOW_WORDS)] = True
    return arrays.row_sums(is_covered, offsets)
