"""Tests for the unigram baseline against reference counts, and for context-mixing normalization and learning."""

import math
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from settlewatch.llm import bit_mixer, context_mixing, unigram
from settlewatch.llm.ngrams import MAX_ORDER, byte_ngrams
from settlewatch.llm.queries import language_model_scores
from tests.helpers import column, collect_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assign_fold,
    ascii_lower,
    generate_text,
    make_document_rows,
    table,
    split_words,
    write_corpus,
)

TEXTS = [
    *EDGE_CASE_TEXTS,
    *[generate_text("north", 60, seed).title() for seed in range(40)],
]


@pytest.fixture(scope="module")
def model(spark):
    return context_mixing.train(
        table(
            spark,
            make_document_rows(generate_text("north", 300, seed) for seed in range(60)),
        ),
        table_bits=20,
    )


def compute_code_lengths(
    model, *texts: str, mixer: bit_mixer.Mixer | None = None
) -> np.ndarray:
    return bit_mixer.code_lengths(
        *byte_ngrams(pa.array(texts), MAX_ORDER), model.table, mixer or model.mixer
    )


def expected_baseline(text: str | None, train_texts: list[str | None]) -> tuple:
    counts = Counter(
        token
        for train_text in train_texts
        for token in [*split_words(ascii_lower(train_text)), None]
    )
    token_counts = [counts[token] for token in [*split_words(ascii_lower(text)), None]]
    score = sum(
        math.log10((count + 1) / (counts.total() + len(counts) + 1))
        for count in token_counts
    )
    return (
        len(token_counts),
        sum(map(bool, token_counts)),
        counts.total(),
        pytest.approx(score),
    )


def reference_code_length(model, text: str) -> float:
    """Compute the code length of a text in bits, using a bit-by-bit reference implementation."""
    ngrams = byte_ngrams(pa.array([text]), MAX_ORDER)[0]
    weights = np.array([1.0, 0])
    delta = 0
    byte_by_context = {}
    total_bits = 0
    for position, (ngram, slots) in enumerate(
        zip(ngrams, bit_mixer.slot_indices(ngrams, 20).transpose(1, 2, 0)), 1
    ):
        byte = f"{ngram & 255:08b}"
        predicted = byte_by_context.get(ngram >> 8, "")
        byte_by_context[ngram >> 8] = byte
        for i, bit in enumerate(map(int, byte)):
            logits = model.table[slots[i]] * bit_mixer.LOGIT_STEP
            gate = (
                8
                * sum(
                    abs(logits[-1]) > threshold
                    for threshold in (0, 0.75, 1.5, 2.5, 4, 6)
                )
                + i
            )
            mixed = logits @ model.mixer.weights[:, gate]
            refined = (
                mixed
                + np.sign(mixed)
                * model.mixer.corrections[9 * gate + min(int(abs(mixed)), 8)]
            )
            inputs = np.array(
                [
                    refined,
                    (
                        6 * int(predicted[i]) - 3
                        if predicted and predicted[:i] == byte[:i]
                        else 0
                    ),
                ]
            )
            prob_one = 1 / (1 + math.exp(-weights @ inputs))
            total_bits -= math.log2(prob_one if bit else 1 - prob_one)
            delta = delta + 0.002 * (bit - prob_one) * inputs
        if position % 128 == 0:
            weights, delta = weights + delta, 0
    return total_bits


def test_query_fits_on_training_split_only(spark, tmp_path):
    train_texts = [
        text for doc_id, text in enumerate(TEXTS) if assign_fold(doc_id, 7) != 2
    ]
    rows = collect_rows(
        language_model_scores(
            spark, write_corpus(tmp_path, documents=make_document_rows(TEXTS))
        )
    )
    reference_model = context_mixing.train(
        table(spark, make_document_rows(train_texts)), words_only=True
    )
    assert len(rows) == len(TEXTS)
    for row in rows:
        text = TEXTS[row["doc_id"]]
        assert row["held_out"] == (assign_fold(row["doc_id"], 7) == 2)
        assert (
            row["n_tokens"],
            row["n_known"],
            row["train_tokens"],
            row["base_score"],
        ) == expected_baseline(text, train_texts)
        bits = compute_code_lengths(
            reference_model, " ".join(split_words(ascii_lower(text)))
        )[0]
        assert row["score"] == pytest.approx(-bits * math.log10(2), rel=1e-4)


def test_unigram_scores_handle_non_broadcast_words_and_duplicate_rows(spark):
    counts = unigram.count_tokens(table(spark, make_document_rows(TEXTS[:30])))
    rows = collect_rows(
        unigram.score_documents(
            table(spark, make_document_rows(TEXTS) * 2), counts, head_words=15
        )
    )
    assert len(rows) == 2 * len(TEXTS)
    for row in rows:
        expected = expected_baseline(TEXTS[row["doc_id"]], TEXTS[:30])
        assert (
            row["n_tokens"],
            row["n_known"],
            row["train_tokens"],
            row["base_score"],
        ) == expected


def test_batched_code_lengths_match_reference_implementation(model):
    texts = [
        "",
        "x" * 127,
        generate_text("north", 70, "new"),
        generate_text("east", 6, 0) * 7,
    ]
    assert compute_code_lengths(model, *texts) == pytest.approx(
        [reference_code_length(model, text) for text in texts], rel=1e-4
    )


def test_next_byte_probabilities_sum_to_one(model):
    ngrams = byte_ngrams(pa.array([generate_text("south", 8, 0) * 9]), MAX_ORDER)[0]
    variants = np.tile(ngrams, (256, 1))
    variants[:, -1] = ngrams[-1] >> 8 << 8 | np.arange(256)
    variant_bits = bit_mixer.code_lengths(
        variants.ravel(), len(ngrams) * np.arange(257), model.table, model.mixer
    )
    prefix_bits = bit_mixer.code_lengths(
        ngrams[:-1], np.array([0, len(ngrams) - 1]), model.table, model.mixer
    )
    assert np.exp2(prefix_bits - variant_bits).sum() == pytest.approx(1, abs=1e-3)


def test_training_reduces_code_length_of_unseen_text_in_same_language(model):
    text = generate_text("north", 2000, "new")
    trained_bits = compute_code_lengths(model, text)[0]
    untrained_bits = compute_code_lengths(model, text, mixer=bit_mixer.Mixer())[0]
    assert trained_bits < untrained_bits < 8 * len(zlib.compress(text.encode(), 9))
    assert 2 * trained_bits < compute_code_lengths(model, text[::-1])[0]


def test_mixer_adapts_to_repetitive_text(spark, model):
    passage = generate_text("south", 40, 0)
    scored_df = context_mixing.with_code_lengths(
        table(spark, make_document_rows([passage, passage * 3000])), model
    )
    single_bpb, repeated_bpb = column(scored_df.orderBy("doc_id"), "bits_per_byte")
    assert 0 < repeated_bpb < single_bpb / 10
