"""Test the chunking, count aggregation and join utilities shared by all operators."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from settlewatch.llm import arrays, joins
from settlewatch.llm.tasks import sanitise_text, with_computed_columns
from tests.helpers import column
from tests.llm.corpus import make_document_rows, table, split_words


@settings(deadline=None, database=None)
@given(st.lists(st.text("aé🙂 \t\n\x0b\x0c\r\x1c\x85\u00a0"), min_size=2))
def test_splits_words_on_ascii_whitespace_only(texts):
    result = arrays.to_lists(*arrays.split_words(pa.array(texts)[1:]))
    assert result.to_pylist() == [split_words(text) for text in texts[1:]]


def test_counts_stay_exact_when_partial_aggregates_are_flushed_early(monkeypatch):
    monkeypatch.setattr(arrays, "_HELD_COUNTS", 8)
    partial_counts = list(
        arrays.aggregate_counts(
            pa.table({"key": [n, n + 1, 0], "count": [1, 2, 3]}) for n in range(1, 20)
        )
    )
    merged = pa.concat_tables(partial_counts)
    assert len(partial_counts) > 1
    assert np.bincount(merged["key"], merged["count"]).tolist() == [57, 1, *[3] * 18, 2]


def test_chunks_by_byte_size_without_splitting_texts(spark):
    docs = table(
        spark, make_document_rows(["aaaa", "bbbb", "c" * 30, None, "dd"])
    ).coalesce(1)
    result = with_computed_columns(
        docs,
        "rows long",
        lambda texts: [[len(texts)] * len(texts)],
        sanitise_text(),
        chunk_bytes=8,
    )
    assert column(result, "rows") == [2, 2, 1, 2, 2]


def test_replaces_invalid_utf8_bytes(spark):
    docs = spark.sql("SELECT string(X'61FF62') AS text")
    assert column(
        with_computed_columns(
            docs, "seen string", lambda texts: [texts], sanitise_text()
        ),
        "seen",
    ) == ["a\ufffdb"]


@pytest.mark.parametrize("limit", [joins.BROADCAST_BYTES, 0])
def test_broadcast_and_salted_joins_return_same_rows(spark, monkeypatch, limit):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", limit)
    key_expr = "CASE id WHEN 0 THEN NULL WHEN 1 THEN 'rare' ELSE 'hot' END AS key"
    skewed_df = spark.range(300).selectExpr("id", key_expr, "7 AS v")
    lookup_df = spark.sql(
        "FROM VALUES (NULL, 1), ('hot', 2), ('unused', 3) AS t(key, v)"
    )
    joined_df = joins.salted_left_join(skewed_df, F.col("key"), lookup_df, F.col("id"))
    assert joined_df.columns == ["id", "key", "v"]
    assert column(joined_df.orderBy("id"), "v") == [1, None, *[2] * 298]
