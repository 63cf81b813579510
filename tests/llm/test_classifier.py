"""Tests for the k-NN classifier: agreement with brute-force search and accuracy on held-out labels."""

import numpy as np
import pyarrow as pa
import pytest

from settlewatch.llm import classifier
from settlewatch.llm.queries import quality_scores
from tests.helpers import column, collect_rows
from tests.llm.corpus import (
    assign_fold,
    generate_text,
    read_rows,
    make_document_rows,
    table,
    write_corpus,
)


def test_scores_match_weighted_vote_of_exact_nearest_neighbours(spark):
    texts = [
        generate_text("north", 40, seed).replace(" ", " | ", seed % 7)
        for seed in range(80)
    ]
    docs = table(spark, make_document_rows([*texts, None, ""]))
    labels = {doc_id: doc_id % 3 % 2 for doc_id in range(50)} | {
        60: None,
        61: 7,
        None: 1,
        999: 1,
    }
    label_table = pa.table({"doc_id": [*labels], "label": [*labels.values()]})
    model = classifier.fit(
        docs, spark.createDataFrame(label_table), max_examples=40, dimensions=12
    )
    assert model.examples.shape == (40, 12)

    expected = []
    for similarities in classifier.embed(pa.array(texts), model) @ model.examples.T:
        nearest = np.argsort(-similarities)[:5]
        expected.append(
            np.average(model.labels[nearest], weights=similarities[nearest])
        )
    actual = column(
        classifier.with_scores(docs, model, neighbours=5).orderBy("doc_id"), "score"
    )
    assert actual == pytest.approx(
        [*expected, model.labels.mean(), model.labels.mean()]
    )


def test_deduplicates_examples_and_includes_tied_neighbours(spark):
    docs = table(
        spark, make_document_rows(["aa bb", "aa bb", "aa bb", "aa bb", "bb aa"])
    )
    model = classifier.fit(
        docs,
        spark.createDataFrame(pa.table({"doc_id": range(5), "label": [1, 1, 1, 0, 0]})),
    )
    assert sorted(model.labels) == [0, 0.75]
    assert column(
        classifier.with_scores(docs, model, neighbours=1), "score"
    ) == pytest.approx([0.375] * 5)


def test_classifies_held_out_documents_without_label_leakage(spark, data_dir, tmp_path):
    labels = read_rows(data_dir, "labels")
    ground_truth = {
        row["doc_id"]: row["quality"]
        for row in labels
        if assign_fold(row["doc_id"], 5) == 0
    }
    flipped_labels = [
        row | {"quality": 1 - row["quality"]} if row["doc_id"] in ground_truth else row
        for row in labels
    ]
    corpus_dir = write_corpus(
        tmp_path, documents=read_rows(data_dir, "documents"), labels=flipped_labels
    )
    rows = collect_rows(quality_scores(spark, corpus_dir))
    assert all(row["held_out"] == (assign_fold(row["doc_id"], 5) == 0) for row in rows)
    assert all(
        0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.3)
        for row in rows
    )
    for label in (0, 1):
        assert (
            np.mean(
                [
                    row["predicted"] == label
                    for row in rows
                    if ground_truth.get(row["doc_id"]) == label
                ]
            )
            >= 0.9
        )
