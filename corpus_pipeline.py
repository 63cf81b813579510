"""Corpus preprocessing pipeline: filtering, near-duplicate removal, source mixing and tokenisation.

Each stage takes ``(spark, docs, sf_dir)`` and fits any model it needs on its own input. All stages but
the last return rows of ``docs`` with their columns unchanged. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from settlewatch.llm import language, mixing, quality, simhash
from settlewatch.llm.pieces import codec
from settlewatch.llm.queries import MAX_EPOCHS, MIX_VOLUME, SOURCE_WEIGHTS, read_table
from settlewatch.sources.scratch import materialize


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that are null, too short, too repetitive, or outside their language's perplexity range."""
    return quality.filter_by_quality(docs)


def filter_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts with no letters or no dominant language. The same rules apply to rows with a null ``lang``."""
    return language.filter_by_language(docs, language.train(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the lowest id in each near-duplicate cluster. Identical rows are also deduplicated."""
    return simhash.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source, including null, to its target share. Repeated rows keep their ``doc_id``."""
    return mixing.mix(
        docs, mixing.cycled_weights(docs, SOURCE_WEIGHTS), MIX_VOLUME, MAX_EPOCHS
    )


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each row's text with its SentencePiece ids. Null text produces no ids."""
    return codec.with_piece_ids(docs).select(
        "doc_id", "lang", "source", "n_pieces", "round_trip", "ids"
    )


STAGES = [
    ("quality_rules", filter_quality),
    ("language_id", filter_language),
    ("simhash_near_dedup", drop_near_duplicates),
    ("mix_sources", mix_sources),
    ("sentencepiece_encoding", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materialising each result as Parquet in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
