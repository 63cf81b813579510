"""Test quality metrics and Kneser-Ney smoothing against reference implementations, and filtering on synthetic text."""

import math
import random
from collections import Counter, defaultdict

import pytest

from settlewatch.llm import kneser_ney, quality
from tests.helpers import assert_same_rows, collect_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    generate_text,
    make_document_rows,
    table,
    split_words,
)


def reference_text_metrics(text: str | None) -> tuple[int, ...]:
    tokens = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(tokens[start : start + 5]) for start in range(len(tokens) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    symbol_count = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(tokens),
        sum(map(len, tokens)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


class ReferenceKneserNey:
    """Textbook recursive implementation of modified Kneser-Ney smoothing over byte n-grams."""

    def __init__(self, texts: list[str | None], order: int):
        self.order = order
        self.followers = defaultdict(Counter)
        self.discounts = {}
        counts = Counter(ngram for text in texts for ngram in self.grams(text))
        for n in range(order, 0, -1):
            count_of_counts, self.discounts[n] = Counter(counts.values()), [
                0,
                0.5,
                1.0,
                1.5,
            ]
            if all(count_of_counts[k] for k in (1, 2, 3, 4)):
                estimates = [
                    k
                    - (k + 1)
                    * count_of_counts[1]
                    / (count_of_counts[1] + 2 * count_of_counts[2])
                    * count_of_counts[k + 1]
                    / count_of_counts[k]
                    for k in (1, 2, 3)
                ]
                self.discounts[n] = (
                    [0, *estimates] if min(estimates) > 0 else self.discounts[n]
                )
            for ngram, count in counts.items():
                self.followers[ngram[:-1]][ngram[-1]] = count
            counts = Counter(ngram[1:] for ngram in counts)

    def grams(self, text: str | None) -> list[tuple]:
        padded = ("start",) * (self.order - 1) + tuple((text or "").encode()) + ("end",)
        return [
            padded[start : start + self.order]
            for start in range(len(padded) - self.order + 1)
        ]

    def probability(self, ngram: tuple) -> float:
        lower_order_prob = self.probability(ngram[1:]) if len(ngram) > 1 else 1 / 256
        followers = self.followers.get(ngram[:-1])
        discounts = self.discounts[len(ngram)]
        if not followers:
            return lower_order_prob
        discount_mass = sum(discounts[min(count, 3)] for count in followers.values())
        return (
            followers[ngram[-1]]
            - discounts[min(followers[ngram[-1]], 3)]
            + discount_mass * lower_order_prob
        ) / followers.total()

    def entropy(self, text: str | None) -> float:
        ngrams = self.grams(text)
        return -sum(math.log2(self.probability(ngram)) for ngram in ngrams) / len(
            ngrams
        )


def test_quality_metrics_match_reference(spark):
    rng = random.Random(0)
    texts = [
        *EDGE_CASE_TEXTS,
        *[
            "".join(rng.choices(["a ", "b ", "a\n", "A#", "<é>\t"], k=size))
            for size in range(150)
        ],
    ]
    metrics = quality.with_quality_metrics(
        table(spark, make_document_rows(texts))
    ).drop("text", "lang", "source", "n_chars")
    assert sorted(metrics.collect()) == [
        (doc_id, *reference_text_metrics(text)) for doc_id, text in enumerate(texts)
    ]


def test_cross_entropies_match_reference_regardless_of_sharding(spark):
    training_texts = {
        "north": [generate_text("north", 150, 0), "", "quiz jump wax"],
        None: [generate_text("east", 10, 0)],
    }
    references = {
        lang: ReferenceKneserNey(training_texts.get(lang, []), 3)
        for lang in ("north", None, "unseen")
    }
    assert references["north"].discounts[3] != references["unseen"].discounts[3]
    model = kneser_ney.estimate(
        table(
            spark,
            [
                {"text": text, "lang": lang}
                for lang in training_texts
                for text in training_texts[lang]
            ],
        ),
        3,
    )

    texts = [None, "🙂", generate_text("north", 40, 1), generate_text("east", 10, 0)]
    docs = table(
        spark,
        [{"text": text, "lang": lang} for lang in references for text in texts * 2],
    )
    keys = docs.select(kneser_ney.text_key().alias("key"), "lang", "text").distinct()
    for shard_entries in (kneser_ney.SHARD_ENTRIES, 400):
        result = collect_rows(
            kneser_ney.cross_entropies(docs, model, shard_entries).join(keys, "key")
        )
        assert len(result) == len(references) * len(texts)
        for row in result:
            assert row["entropy"] == pytest.approx(
                references[row["lang"]].entropy(row["text"])
            )


def test_all_documents_are_used_in_training_and_scored_out_of_fold(spark):
    texts = [
        None,
        "a | b | c",
        "LOUD!!!",
        "pi is 3.14159",
        *[generate_text("north", 30, seed) for seed in (0, 0, 1, 2, 3, 4)],
    ]
    flagged = quality.with_quality_flags(
        table(spark, make_document_rows(texts, lang="north"))
    )
    result = collect_rows(flagged.withColumn("half", kneser_ney.half_key()))
    assert len({row["half"] for row in result}) == 2
    for row in result:
        training_texts = [
            other["text"] for other in result if other["half"] != row["half"]
        ]
        assert row["text"] not in training_texts
        assert math.log2(row["perplexity"]) == pytest.approx(
            ReferenceKneserNey(training_texts, 3).entropy(row["text"])
        )


def test_word_count_uses_letter_runs_or_length_for_unsegmented_scripts(spark):
    expected_lengths = {
        "": 1,
        "ab": 3 / 2,
        "cd | é***f": 12 / 4,
        "1 2 3": 6,
        "漢字" * 12: 73 / 4,
    }
    docs = table(spark, make_document_rows(expected_lengths))
    scores = kneser_ney.cross_entropies(docs, kneser_ney.estimate(docs, 1))
    result = collect_rows(
        scores.join(docs.withColumn("key", kneser_ney.text_key()), "key")
    )
    assert {row["text"]: row["word_length"] for row in result} == expected_lengths


def test_rejects_low_quality_text_and_keeps_prose_even_when_duplicated(spark):
    rng = random.Random(0)
    words = [word + "." for word in split_words(generate_text("north", 100, "limit"))]
    cases = {
        "ten words": (" ".join(words[:10]), False, True),
        "nine words": (" ".join(words[:9]), True, False),
        "a fifth repeated": (" ".join(words[:90] + words[:10]), False, True),
        "over a fifth repeated": (" ".join(words[:89] + words[:10]), True, False),
        "missing": (None, True, False),
        "shouted": (
            generate_text("north", 200, "loud").upper().replace(" ", "!! "),
            False,
            False,
        ),
        "noise": (
            " ".join(f"{rng.getrandbits(32):x}" for _ in range(100)),
            False,
            False,
        ),
        "stuttered": (" ".join("ult" * size for size in range(40, 70)), False, False),
        "foreign": (generate_text("east", 200, "foreign"), False, False),
        "too predictable": (
            " ".join(rng.choices(SYLLABLES["north"].split(), k=1000)),
            False,
            False,
        ),
    }
    clean = [
        {"text": generate_text(lang, 200, seed), "lang": lang}
        for lang in ("north", "south")
        for seed in range(30)
    ]
    case_rows = [
        {"text": text, "lang": "north", "source": name}
        for name, (text, _, _) in cases.items()
    ]
    result = collect_rows(
        quality.with_quality_flags(table(spark, [*clean, *clean[:1] * 30, *case_rows]))
    )
    assert [row["kept"] for row in result if not row["source"]] == [True] * 90
    by_name = {row["source"]: row for row in result if row["source"]}
    assert {
        name: (row["text"], row["base_failed"], row["kept"])
        for name, row in by_name.items()
    } == cases
    assert (
        by_name["too predictable"]["perplexity"]
        < by_name["too predictable"]["min_perplexity"]
    )


def test_rejects_low_quality_text_even_when_common_in_training_data(spark):
    clean = [generate_text("north", 400, seed) for seed in range(60)]
    low_quality = [
        " ".join(
            f"{word} | {position % 10}"
            for position, word in enumerate(split_words(text))
        )
        for text in clean[:8]
    ]
    filtered = quality.filter_by_quality(
        table(spark, make_document_rows(clean + low_quality, lang="north"))
    )
    assert sorted(row["text"] for row in collect_rows(filtered)) == sorted(clean)


def test_keeps_text_with_long_quote_in_another_corpus_language(spark):
    clean = [
        {"text": generate_text(lang, 200, seed), "lang": lang}
        for lang in ("north", "south")
        for seed in range(20)
    ]
    doc_with_quote = {
        "text": f"{generate_text('north', 300, 'own')} {generate_text('south', 250, 'quoted')}",
        "lang": "north",
    }
    assert (
        quality.filter_by_quality(table(spark, [*clean, doc_with_quote])).count() == 41
    )


def test_model_trained_on_trusted_text_rejects_other_languages(spark):
    north_texts = [generate_text("north", 200, seed) for seed in range(20)]
    model = kneser_ney.estimate(
        table(spark, make_document_rows(north_texts[:10], lang="north")), 3
    )
    docs = table(
        spark,
        make_document_rows(
            [*north_texts[10:], generate_text("south", 200, "foreign")], lang="north"
        ),
    )
    assert {
        row["text"]
        for row in collect_rows(quality.filter_by_quality(docs, model=model))
    } == set(north_texts[10:])


def test_sharded_and_unsharded_models_give_same_quality_flags(spark):
    docs = table(
        spark,
        make_document_rows(
            [
                None,
                "LOUD " * 99,
                *[generate_text("north", 50, seed) for seed in range(9)],
            ]
        )
        * 2,
    )
    model = kneser_ney.estimate(docs, 2)
    unsharded, sharded = (
        quality.with_quality_flags(docs, model=model, shard_entries=size)
        for size in (10_000, 100)
    )
    assert kneser_ney.shard_count(model, 100) > 1
    assert_same_rows(sharded.toArrow(), unsharded.toArrow())
