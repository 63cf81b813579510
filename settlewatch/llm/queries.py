"""Queries that run each operator on a full corpus with production settings. Each takes ``(spark, data_dir)``.

``data_dir`` contains ``documents``, ``labels``, ``pages`` and ``embeddings`` as ``<table>.parquet``.
"""

from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from settlewatch.llm import (
    classifier,
    context_mixing,
    language,
    mixing,
    neighbours,
    quality,
    simhash,
    unigram,
)
from settlewatch.llm.joins import salted_left_join, digest
from settlewatch.llm.pieces import codec, counts
from settlewatch.llm.url_filter import ALLOW, BLOCK, with_url_verdicts

SOURCE_WEIGHTS = (5, 2, 1)
MIX_VOLUME = 1.5
MAX_EPOCHS = 2
QUALITY_THRESHOLD = 0.3
URL_RULES = (
    ("net", "/", BLOCK),
    ("example.net", "/en/", ALLOW),
    ("example.com", "/de/", BLOCK),
    ("org", "/fr/", ALLOW),
)
QUERY_EVERY = 20
TOP_K = 20

# DuckDB SQL equivalent of ``url_verdicts``.
URL_VERDICTS_SQL = Path(__file__).with_name("url_verdicts.sql").read_text()


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a corpus table from Parquet."""
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language and spans, holding out a third of the documents from training."""
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", "text", "lang", _is_held_out(1, of=3)
    )
    predictions_df = language.with_language(
        docs, language.train(docs.filter("NOT held_out"))
    )
    return predictions_df.select("doc_id", "held_out", "lang_pred", "score", "spans")


def piece_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece ids and whether they decode to the original text."""
    encoded_df = codec.with_piece_ids(read_table(spark, data_dir, "documents"))
    return encoded_df.select("doc_id", "n_pieces", "round_trip", "ids")


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal fingerprint and near-duplicate group."""
    groups = simhash.near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, perplexity and filter flags."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    flagged_df = quality.with_quality_flags(docs)
    metric_cols = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return flagged_df.select(
        "doc_id",
        *metric_cols,
        "base_failed",
        "kept",
        "perplexity",
        "min_perplexity",
        "max_perplexity",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the data mix."""
    docs = read_table(spark, data_dir, "documents")
    mixed_df = mixing.with_repetitions(
        docs, mixing.cycled_weights(docs, SOURCE_WEIGHTS), MIX_VOLUME, MAX_EPOCHS
    )
    return mixed_df.select(
        "doc_id", "size", "source_size", "target", "taken", "copies", "source"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a quality classifier, holding out a fifth of the labels from training."""
    docs = read_table(spark, data_dir, "documents")
    labels = (
        read_table(spark, data_dir, "labels")
        .filter(~_is_held_out(0, of=5))
        .selectExpr("doc_id", "quality AS label")
    )
    scored_df = classifier.with_scores(docs, classifier.fit(docs, labels))
    predicted = (F.col("score") >= QUALITY_THRESHOLD).cast("int")
    return scored_df.select(
        "doc_id", _is_held_out(0, of=5), "score", predicted.alias("predicted")
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's host, path, matching rule and allow/block verdict."""
    rule_structs = F.array(*[F.struct(*map(F.lit, rule)) for rule in URL_RULES])
    rules = (
        spark.range(1, numPartitions=1)
        .select(F.inline(rule_structs))
        .toDF("host", "path", "verdict")
    )
    verdicts_df = with_url_verdicts(read_table(spark, data_dir, "pages"), rules)
    return verdicts_df.select("page_id", "host", "path", "rule", "verdict")


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ``TOP_K`` neighbours by inner product for each vector whose id is a multiple of ``QUERY_EVERY``."""
    vectors = read_table(spark, data_dir, "embeddings")
    query_vectors = vectors.filter(F.col("vec_id") % QUERY_EVERY == 0)
    return neighbours.search(neighbours.build_index(vectors), query_vectors, TOP_K)


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words and greedy WordPiece tokens in each document."""
    counts_df = counts.with_token_counts(
        read_table(spark, data_dir, "documents"), counts.read_vocabulary(spark)
    )
    return counts_df.select("doc_id", "n_words", "n_tokens", "n_unknown")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log-probability under two models, trained with a seventh of the documents held out."""
    docs = read_table(spark, data_dir, "documents")
    docs = docs.select(
        "doc_id", _is_held_out(2, of=7), digest("text").alias("key"), "text"
    )
    train_df = docs.filter("NOT held_out")
    baseline_df = unigram.score_documents(docs, unigram.count_tokens(train_df))
    code_lengths_df = context_mixing.with_code_lengths(
        docs, context_mixing.train(train_df, words_only=True)
    )
    text_scores_df = code_lengths_df.groupBy("key").agg(
        F.max("log10_probability").alias("score"),
        F.max("bits_per_byte").alias("bits_per_byte"),
    )
    return salted_left_join(
        baseline_df, F.col("key"), text_scores_df, F.col("doc_id")
    ).drop("key")


def _is_held_out(fold: int, of: int) -> Column:
    """Flag rows where the CRC-32 of the id string, modulo ``of``, equals ``fold``. Null ids are never held out."""
    return (
        (F.crc32(F.col("doc_id").cast("string")) % of)
        .eqNullSafe(fold)
        .alias("held_out")
    )
