"""Tests for language identification: Viterbi against brute force, hand-computed spans and held-out accuracy."""

from itertools import pairwise, product

import numpy as np
import pytest

from settlewatch.llm import language
from settlewatch.llm.arrays import lengths_to_offsets
from settlewatch.llm.queries import language_id
from tests.helpers import column, collect_rows
from tests.llm.corpus import (
    SYLLABLES,
    assign_fold,
    generate_text,
    read_rows,
    make_document_rows,
    table,
    write_corpus,
)


@pytest.fixture(scope="module")
def model(spark):
    labelled_docs = [
        {"text": generate_text(lang, 300, seed), "lang": lang}
        for lang in SYLLABLES
        for seed in range(5)
    ]
    return language.train(
        table(spark, [*labelled_docs, {"text": "unlabelled"}, {"lang": "north"}])
    )


def detect_languages(spark, model, *texts: str | None) -> list[dict]:
    return collect_rows(
        language.with_language(table(spark, make_document_rows(texts)), model).orderBy(
            "doc_id"
        )
    )


def test_viterbi_path_score_matches_brute_force_maximum():
    def score_path(scores, path):
        return sum(word[state] for word, state in zip(scores, path)) - 1.5 * sum(
            a != b for a, b in pairwise(path)
        )

    rng = np.random.default_rng(0)
    offsets = lengths_to_offsets(rng.integers(0, 7, 40))
    scores = rng.integers(-3, 4, (offsets[-1], 3)).astype(float)
    scores[rng.random(len(scores)) < 0.2, 0] = -np.inf
    paths = language.viterbi_paths(scores, offsets, 1.5)
    for start, end in pairwise(offsets):
        best_score = max(
            score_path(scores[start:end], path)
            for path in product(range(3), repeat=end - start)
        )
        assert score_path(scores[start:end], paths[start:end]) == best_score


def test_spans_cover_multilingual_text_and_ignore_isolated_foreign_word(spark, model):
    middle = (
        f"{generate_text('north', 30, 'b')} lami {generate_text('north', 30, 'c')}\n"
    )
    parts = [f"\n{generate_text('east', 20, 'a')} ", middle, "ñato " * 15]
    offsets = lengths_to_offsets(list(map(len, parts)))
    _, result = detect_languages(spark, model, "ñú", "".join(parts))
    assert result["spans"] == [
        {"start": start, "end": end, "lang": lang}
        for (start, end), lang in zip(pairwise(offsets), ["east", "north", "south"])
    ]
    assert result["lang_pred"] == "north"
    assert result["score"] == pytest.approx(
        sum(map(str.isalpha, parts[1])) / sum(map(str.isalpha, "".join(parts)))
    )


def test_falls_back_to_script_for_unknown_ngrams(spark, model):
    cyrillic, han = detect_languages(spark, model, "щыэ", "漢字")
    assert (cyrillic["lang_pred"], cyrillic["score"]) == ("east", 1)
    assert (han["lang_pred"], han["score"]) == ("east", pytest.approx(1 / 3))


def test_texts_without_letters_are_undetermined_and_filtered_out(spark, model):
    texts = [None, "", " \n", "12 + 3 🙂"]
    assert {
        (row["lang_pred"], row["score"], *row["spans"])
        for row in detect_languages(spark, model, *texts)
    } == {("und", 0)}
    mixed_text = " ".join(generate_text(lang, 50, 9) for lang in SYLLABLES)
    docs = table(
        spark,
        make_document_rows(
            [
                *texts,
                mixed_text,
                generate_text("south", 20, 9),
                generate_text("east", 20, 9),
            ]
        ),
    )
    assert sorted(column(language.filter_by_language(docs, model), "doc_id")) == [5, 6]
    assert column(
        language.filter_by_language(docs, model, languages=["east"]), "doc_id"
    ) == [6]


def test_long_text_is_not_truncated(spark, model):
    (result,) = detect_languages(
        spark,
        model,
        f"{generate_text('north', 40_000, 0)} {generate_text('south', 60_000, 0)}",
    )
    assert (result["lang_pred"], len(result["spans"])) == ("south", 2)


def test_identifies_held_out_documents_without_label_leakage(spark, data_dir, tmp_path):
    docs = read_rows(data_dir, "documents")
    ground_truth = {doc["doc_id"]: doc["lang"] for doc in docs}
    masked_docs = [
        doc | {"lang": "hidden"} if assign_fold(doc["doc_id"], 3) == 1 else doc
        for doc in docs
    ]
    held_out = collect_rows(
        language_id(spark, write_corpus(tmp_path, documents=masked_docs)).filter(
            "held_out"
        )
    )
    assert {row["doc_id"] for row in held_out} == {
        doc_id for doc_id in ground_truth if assign_fold(doc_id, 3) == 1
    }
    assert (
        np.mean([row["lang_pred"] == ground_truth[row["doc_id"]] for row in held_out])
        > 0.98
    )
    assert all(0 <= row["score"] <= 1 for row in held_out)
