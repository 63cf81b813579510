"""Test the corpus pipeline end to end."""

from collections import Counter

import corpus_pipeline
from settlewatch.llm.pieces.codec import with_decoded_text
from tests.helpers import collect_rows
from tests.llm.corpus import SYLLABLES, generate_text, make_document_rows, write_corpus


def test_pipeline_applies_every_stage(spark, tmp_path):
    clean = [
        *make_document_rows(
            (generate_text("north", 100, seed) for seed in range(10)),
            0,
            lang="north",
            source="a",
        ),
        *make_document_rows(
            (generate_text("south", 100, seed) for seed in range(10)),
            10,
            lang="south",
            source="b",
        ),
        *make_document_rows(
            (generate_text("east", 100, seed) for seed in range(20)),
            20,
            lang="east",
            source="c",
        ),
    ]
    low_quality = make_document_rows(
        [None, "too short", generate_text("north", 100, "loud").upper()],
        100,
        lang="north",
        source="a",
    )
    mixed_language = make_document_rows(
        [" ".join(generate_text(lang, 50, "babel") for lang in SYLLABLES)],
        200,
        source="a",
    )
    duplicates = make_document_rows(
        [clean[0]["text"], clean[0]["text"].replace(" ", "\n", 1)],
        300,
        lang="north",
        source="c",
    )

    encoded = corpus_pipeline.run(
        spark,
        write_corpus(
            tmp_path, documents=[*duplicates, *low_quality, *mixed_language, *clean]
        ),
    )
    doc_counts = Counter(
        (row["doc_id"], row["decoded"])
        for row in collect_rows(with_decoded_text(encoded))
    )
    assert doc_counts == {
        (doc["doc_id"], doc["text"]): 1 if doc["source"] == "c" else 2 for doc in clean
    }
