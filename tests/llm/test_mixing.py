"""Tests for source mixing: hand-computed water-filling targets and sampling of document repetitions."""

from collections import Counter

import pyarrow as pa
import pytest

from settlewatch.llm import mixing
from tests.helpers import column, collect_as_map, collect_rows
from tests.llm.corpus import make_document_rows, table


def make_corpus(**words_by_source: int) -> list[dict]:
    """Build ten-word documents up to the given word count for each source."""
    sources = [
        source
        for source, num_words in words_by_source.items()
        for _ in range(num_words // 10)
    ]
    return [
        {"doc_id": doc_id, "text": "word " * 10, "source": source}
        for doc_id, source in enumerate(sources)
    ]


def weights(spark, **weight_by_source: float):
    return spark.createDataFrame(
        pa.table(
            {"source": [*weight_by_source], "weight": [*weight_by_source.values()]}
        )
    )


def test_assigns_weights_round_robin_in_code_point_order_with_nulls_last(spark):
    docs = table(
        spark, [{"source": name} for name in [None, "🙂", "\uffee", "a", "B", "", "a"]]
    )
    actual = collect_as_map(mixing.cycled_weights(docs, [5, 2, 1]), "source", "weight")
    assert actual == {"": 5, "B": 2, "a": 1, "\uffee": 5, "🙂": 2, None: 1}


def test_redistributed_excess_can_push_another_source_to_its_cap(spark):
    docs = table(spark, make_corpus(first=500, second=3000, large=5000, other=1500))
    weights_df = weights(spark, first=5.0, second=2.0, large=1.0, other=0.5)
    rows = collect_rows(mixing.with_repetitions(docs, weights_df, 1.5, 2))
    targets = {row["source"]: row["target"] for row in rows}
    assert targets == pytest.approx(
        {"first": 1000, "second": 6000, "large": 16000 / 3, "other": 8000 / 3}
    )
    for source, target in targets.items():
        source_rows = [row for row in rows if row["source"] == source]
        assert sum(row["taken"] for row in source_rows) == pytest.approx(target, abs=10)
        assert {row["copies"] for row in source_rows} == (
            {2} if source in ("first", "second") else {1, 2}
        )

    copies = {row["doc_id"]: row["copies"] for row in rows}
    assert (
        Counter(column(mixing.mix(docs.repartition(5), weights_df, 1.5, 2), "doc_id"))
        == copies
    )
    assert (
        Counter(column(mixing.mix(docs, weights_df, 1.5, 2, seed=1), "doc_id"))
        != copies
    )


def test_empty_or_unweighted_sources_are_not_sampled_and_mix_shrinks(spark):
    docs = table(
        spark,
        [
            *make_corpus(wanted=20, unlisted=100),
            *make_document_rows([None, " "], 50, source="blank"),
        ],
    )
    mixed_df = mixing.with_repetitions(
        docs, weights(spark, wanted=1.0, blank=9.0), 1.5, 2
    )
    assert set(
        mixed_df.select(
            "source", "size", "source_size", "target", "copies", "taken"
        ).collect()
    ) == {
        ("wanted", 10, 20, 40, 2, 20),
        ("unlisted", 10, 100, 0, 0, 0),
        ("blank", 0, 0, 0, 0, 0),
    }
