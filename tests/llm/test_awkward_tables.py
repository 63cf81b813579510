"""Tests for all operators and stages on nulls, duplicate rows, long texts, column name collisions and empty tables."""

from collections import Counter
from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from settlewatch.llm import classifier, context_mixing, neighbours, simhash, unigram
from settlewatch.llm.pieces import counts
from settlewatch.llm.url_filter import with_url_verdicts
from tests.llm.corpus import EDGE_CASE_TEXTS, SCHEMAS, generate_text, make_document_rows

CLEAN_DOCUMENTS = make_document_rows(
    (generate_text("north", 80, seed) for seed in range(12)),
    100,
    lang="north",
    source="web",
)
DOCUMENT_WITHOUT_ID = {"text": generate_text("north", 80, "nameless")}
LONG_DOCUMENT = {
    "doc_id": 200,
    "text": f"{generate_text('north', 50_000, 'long')} " * 8,
    "lang": "north",
}
DOCUMENTS = [
    *make_document_rows(EDGE_CASE_TEXTS),
    *CLEAN_DOCUMENTS,
    CLEAN_DOCUMENTS[0],
    DOCUMENT_WITHOUT_ID,
    LONG_DOCUMENT,
    {},
]

# Names that collide with the operators' internal columns, plus some that need quoting.
EXTRA_COLUMNS = [
    "key",
    "count",
    "group",
    "node",
    "original",
    "row",
    "label",
    "weight",
    "Size",
    "kept",
    "score",
    "a.b",
    "`",
]


def labels(docs):
    return docs.select("doc_id", (F.col("doc_id") % 2).alias("label"))


def judge_urls(docs):
    pages = docs.withColumns(
        {"page_id": F.col("doc_id"), "url": F.concat(F.lit("s://a.b/"), "text")}
    )
    return with_url_verdicts(
        pages, docs.selectExpr("'b' AS host", "lang AS path", "'block' AS verdict")
    )


def search(docs):
    vectors = docs.withColumns(
        {"vec_id": F.col("doc_id"), "embedding": F.array(F.length("text"), "n_chars")}
    )
    return neighbours.search(neighbours.build_index(vectors), vectors, 3)


COLUMN_ADDING_TRANSFORMS = {
    "classifier": lambda docs: classifier.with_scores(
        docs, classifier.fit(docs, labels(docs))
    ),
    "context_mixing": lambda docs: context_mixing.with_code_lengths(
        docs, context_mixing.train(docs)
    ),
    "simhash": simhash.near_duplicate_groups,
    "token_counts": lambda docs: counts.with_token_counts(
        docs, counts.read_vocabulary(docs.sparkSession)
    ),
    "unigram": lambda docs: unigram.score_documents(docs, unigram.count_tokens(docs)),
    "urls": judge_urls,
}
STAGES = {
    name: lambda docs, stage=stage: stage(docs.sparkSession, docs, "")
    for name, stage in corpus_pipeline.STAGES
}
CASES = {**COLUMN_ADDING_TRANSFORMS, **STAGES, "neighbours": search}


@pytest.fixture(scope="module")
def results(spark):
    """Submit all cases up front and yield their futures. Small jobs mostly wait, so they run well concurrently."""

    def run_case(name, documents):
        docs = (
            spark.newSession()
            .createDataFrame(pa.Table.from_pylist(documents, SCHEMAS["documents"]))
            .coalesce(2)
        )
        return CASES[name](
            docs.withColumns(dict.fromkeys(EXTRA_COLUMNS, F.lit("extra")))
        ).toArrow()

    with ThreadPoolExecutor(6) as pool:
        yield {
            (name, scale): pool.submit(run_case, name, DOCUMENTS * scale)
            for scale in (1, 0)
            for name in CASES
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", [*COLUMN_ADDING_TRANSFORMS, "sentencepiece_encoding"])
def test_returns_each_input_row_exactly_once(results, name):
    result = results[name, 1].result()
    assert Counter(result["doc_id"].to_pylist()) == Counter(
        doc.get("doc_id") for doc in DOCUMENTS
    )
    added_cols = set(result.column_names) - {
        *SCHEMAS["documents"].names,
        "page_id",
        "url",
        "rule",
        "component_id",
    }
    assert not any(result[column].null_count for column in added_cols)


@pytest.mark.parametrize("name", [*STAGES][:-1])
def test_stage_returns_unmodified_input_rows(results, name):
    input_rows = pa.Table.from_pylist(DOCUMENTS, SCHEMAS["documents"]).to_pylist()
    input_rows = [doc | dict.fromkeys(EXTRA_COLUMNS, "extra") for doc in input_rows]
    output_rows = results[name, 1].result().to_pylist()
    assert all(row in input_rows for row in output_rows)
    assert {doc["text"] for doc in [*CLEAN_DOCUMENTS, DOCUMENT_WITHOUT_ID]} <= {
        row["text"] for row in output_rows
    }


def test_vectors_with_null_components_have_no_neighbours(results):
    assert results["neighbours", 1].result().num_rows == 0


@pytest.mark.parametrize("name", CASES)
def test_empty_input_returns_no_rows_and_same_columns(results, name):
    empty_result = results[name, 0].result()
    assert (empty_result.num_rows, empty_result.column_names) == (
        0,
        results[name, 1].result().column_names,
    )
