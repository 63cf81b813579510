"""Word-level unigram model with add-one (Laplace) smoothing, used as a baseline for other language models.

The vocabulary grows with the corpus, so it stays in a DataFrame. Only the most frequent words (the
head) are broadcast. They cover most tokens and all hot keys; the long tail is looked up with a join.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from settlewatch.llm import arrays
from settlewatch.llm.joins import pack_rows
from settlewatch.llm.tasks import (
    CHUNK_BYTES,
    total_counts,
    flatten_struct,
    temp_column_name,
    sanitise_text,
    with_computed_columns,
)
from settlewatch.sources.scratch import materialize

# Maximum number of words to broadcast, and maximum size of each in bytes.
HEAD_WORDS = 1 << 18
_HEAD_WORD_BYTES = 64

# End-of-text token. Words are never empty, so it cannot collide with one.
END = ""


def count_tokens(docs: DataFrame) -> DataFrame:
    """Return a materialized DataFrame of ``token`` and ``count``.

    Each text is tokenised into its words, with A-Z lower-cased, plus one ``END`` token.
    """

    def count_chunk(texts: pa.Array) -> Iterator[pa.Table]:
        words, counts = (
            arrays.split_words(pc.ascii_lower(texts))[0].value_counts().flatten()
        )
        yield pa.table({"token": words.cast(pa.string()), "count": counts})
        yield pa.table({"token": [END], "count": [len(texts)]})

    return materialize(total_counts(docs, "token string", count_chunk, sanitise_text()))


def score_documents(
    docs: DataFrame, counts: DataFrame, head_words: int = HEAD_WORDS
) -> DataFrame:
    """Score each document, replacing ``text`` with ``n_tokens``, ``n_known``, ``train_tokens`` and ``base_score``.

    The score is the sum of ``log10((c + 1) / (N + V + 1))`` over the tokens, where ``c`` is the token's
    training count, ``N`` the total number of training tokens and ``V`` the vocabulary size. Null text
    is treated as empty, so its only token is ``END``.
    """
    end_count_expr = F.max(F.when(F.col("token") == END, F.col("count")))
    total, vocab_size, end_count = (
        value or 0
        for value in counts.agg(F.sum("count"), F.count("*"), end_count_expr).first()
    )
    short_words = counts.filter(F.octet_length("token").between(1, _HEAD_WORD_BYTES))
    head_vocab = docs.sparkSession.sparkContext.broadcast(
        short_words.filter(
            F.col("count") >= _head_count_threshold(short_words, head_words)
        ).toArrow()
    )

    def score_chunk(texts: pa.Array) -> list:
        words, offsets = arrays.split_words(pc.ascii_lower(texts))
        freqs = (
            head_vocab.value["count"]
            .take(pc.index_in(words, head_vocab.value["token"]))
            .fill_null(0)
            .to_numpy()
        )
        rare_words = arrays.to_lists(
            words.filter(freqs == 0), arrays.lengths_to_offsets(freqs == 0)[offsets]
        )
        num_known = arrays.row_sums(freqs > 0, offsets) + (end_count > 0)
        return [
            np.diff(offsets) + 1,
            num_known,
            arrays.row_sums(np.log10(freqs + 1), offsets) + np.log10(end_count + 1),
            rare_words,
        ]

    packed = pack_rows(docs, "text").withColumn(
        "original", F.col("original").dropFields("text")
    )
    schema = "n_tokens long, known long, logs double, rare array<string>"
    head_scores = with_computed_columns(
        packed, schema, score_chunk, sanitise_text(), chunk_bytes=4 * CHUNK_BYTES
    ).drop("text")
    # Materialize so that both sides of the join see the same generated row IDs.
    indexed = materialize(
        head_scores.withColumn("row", F.monotonically_increasing_id())
    )
    rare_counts = indexed.select("row", F.explode("rare").alias("token")).join(
        counts, "token"
    )
    rare_scores = rare_counts.groupBy("row").agg(
        F.expr("count(*) AS rare_known"), F.expr("sum(log10(count + 1)) AS rare_logs")
    )
    result = F.struct(
        "n_tokens",
        F.expr("known + coalesce(rare_known, 0) AS n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        F.expr(
            f"logs + coalesce(rare_logs, 0) - n_tokens * log10({total + vocab_size + 1}) AS base_score"
        ),
    )
    result_col = temp_column_name()
    return flatten_struct(
        indexed.join(rare_scores, "row", "left").select(
            "original.*", result.alias(result_col)
        ),
        result_col,
    )


def _head_count_threshold(counts: DataFrame, max_words: int) -> int:
    """Return the smallest power of two such that at most ``max_words`` tokens have a count at or above it."""
    histogram = (
        counts.groupBy(F.length(F.bin("count")).alias("digits")).count().collect()
    )
    cumulative_words = 0
    for bit_length, num_words in sorted(histogram, reverse=True):
        cumulative_words += num_words
        if cumulative_words > max_words:
            return 2**bit_length
    return 1
