"""Test encoding and decoding against the SentencePiece library, and token counts against naive greedy matching."""

import os
import random
import struct
from itertools import product
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor

from settlewatch.llm.pieces import counts
from settlewatch.llm.pieces.codec import Codec, with_decoded_text
from settlewatch.llm.pieces.model import (
    DEFAULT_MODEL,
    FOLDER_VARIABLE,
    PieceType,
    parse_model,
)
from settlewatch.llm.queries import piece_encoding, token_counts
from tests.helpers import column, collect_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    read_rows,
    make_document_rows,
    table,
    split_words,
    write_corpus,
)


@pytest.fixture(scope="module")
def published() -> tuple[Codec, SentencePieceProcessor]:
    model_proto = (Path(os.environ[FOLDER_VARIABLE]) / DEFAULT_MODEL).read_bytes()
    return Codec(parse_model(model_proto)), SentencePieceProcessor(
        model_proto=model_proto
    )


def encode_varint(value: int) -> bytes:
    return (
        bytes([value])
        if value < 128
        else bytes([value & 127 | 128]) + encode_varint(value >> 7)
    )


def encode_bytes_field(field_number: int, value: int | float | bytes) -> bytes:
    if isinstance(value, float):
        return encode_varint(8 * field_number + 5) + struct.pack("<f", value)
    if isinstance(value, int):
        return encode_varint(8 * field_number) + encode_varint(value)
    return encode_varint(8 * field_number + 2) + encode_varint(len(value)) + value


def build_model_proto(
    scores: dict[str, float],
    model_type: int,
    normaliser: bytes,
    piece_type: PieceType = PieceType.NORMAL,
) -> bytes:
    """Build a serialised SentencePiece model with a synthetic vocabulary."""
    pieces = [
        ("<unk>", 0.0, PieceType.UNKNOWN),
        ("<s>", 0.0, PieceType.CONTROL),
        *[(*item, piece_type) for item in scores.items()],
    ]
    entries = [
        encode_bytes_field(
            1,
            encode_bytes_field(1, text.encode())
            + encode_bytes_field(2, score)
            + encode_bytes_field(3, piece_type),
        )
        for text, score, piece_type in pieces
    ]
    return b"".join(
        [*entries, encode_bytes_field(2, encode_bytes_field(3, model_type)), normaliser]
    )


def assert_matches_sentencepiece(model_proto: bytes, texts: list[str]) -> None:
    codec = Codec(parse_model(model_proto))
    reference = SentencePieceProcessor(model_proto=model_proto)
    ids = codec.encode(pa.array(texts))
    assert ids.to_pylist() == reference.encode(texts, num_threads=1)
    assert codec.decode(ids).to_pylist() == [
        reference.decode(sequence) for sequence in ids.to_pylist()
    ]


def count_greedy_pieces(word: str, vocabulary: counts.Vocabulary) -> int:
    piece_count, candidates = 0, vocabulary.first
    while word:
        length = next(
            (
                size
                for size in range(min(len(word), 20), -1, -1)
                if word[:size] in candidates
            ),
            None,
        )
        if length is None:
            return 0
        word, piece_count, candidates = word[length:], piece_count + 1, vocabulary.later
    return piece_count


def test_corpus_encoding_matches_sentencepiece_and_round_trips(
    spark, data_dir, tmp_path, published
):
    texts = [
        *EDGE_CASE_TEXTS,
        *[doc["text"] for doc in read_rows(data_dir, "documents")],
        "a▁b",
    ]
    encoded = piece_encoding(
        spark, write_corpus(tmp_path, documents=make_document_rows(texts))
    )
    result = sorted(
        collect_rows(with_decoded_text(encoded)), key=lambda row: row["doc_id"]
    )
    non_null_texts = [text or "" for text in texts]
    assert [row["ids"] for row in result] == published[1].encode(non_null_texts)
    assert [row["decoded"] for row in result] == [*non_null_texts[:-1], "a b"]
    assert all(
        row["n_pieces"] == len(row["ids"])
        and row["round_trip"] == (row is not result[-1])
        for row in result
    )


@settings(deadline=None, database=None)
@given(st.lists(st.text() | st.text(" ▁\n=-*aet0é"), min_size=1))
def test_encoding_arbitrary_text_matches_sentencepiece(published, texts):
    codec, reference = published
    assert codec.encode(pa.array(texts)).to_pylist() == reference.encode(
        texts, num_threads=1
    )


@settings(deadline=None, database=None)
@given(st.lists(st.integers(3, 400) | st.sampled_from([0, 28705, 31999])))
def test_decoding_arbitrary_ids_matches_sentencepiece(published, ids):
    codec, reference = published
    assert codec.decode(pa.array([[1, *ids, 2]])).to_pylist() == [
        reference.decode([1, *ids, 2])
    ]


def test_decoding_handles_null_and_out_of_range_ids(spark):
    ids_df = spark.sql(
        "FROM VALUES (NULL), (array()), (array(NULL, -1, 32000)) AS t(ids)"
    ).coalesce(1)
    assert column(with_decoded_text(ids_df), "decoded") == ["", "", " ⁇ " * 3]


@pytest.mark.parametrize("seed", range(25))
def test_bpe_matches_sentencepiece_with_random_and_tied_merge_scores(seed):
    rng = random.Random(seed)
    merged_pieces = [
        "".join(letters)
        for size in (2, 3, 4)
        for letters in product("ab▁", repeat=size)
        if rng.random() < 0.6
    ]
    scores = {piece: -float(rng.randint(1, 12)) for piece in [*"ab▁", *merged_pieces]}
    texts = [
        "".join(rng.choices("aaabbb  ?", k=rng.randint(0, 30))) for _ in range(200)
    ]
    assert_matches_sentencepiece(
        build_model_proto(
            scores,
            2,
            encode_bytes_field(
                3,
                encode_bytes_field(3, seed % 2) + encode_bytes_field(4, seed // 2 % 2),
            ),
        ),
        texts,
    )


def test_unigram_model_with_normalisation_rules_matches_sentencepiece():
    rng = random.Random(0)
    pieces = [
        *"abcfi12▁é",
        "ab",
        "bc",
        "abc",
        "▁a",
        "▁ab",
        "fi",
        "ca",
        "12",
        "é▁b",
        "cab",
    ]
    scores = {piece: -rng.uniform(1, 6) for piece in pieces}
    normaliser = SentencePieceNormalizer(
        rule_name="nmt_nfkc",
        add_dummy_prefix=True,
        escape_whitespaces=True,
        remove_extra_whitespaces=True,
    )
    parts = [*"abcabc  ?", "ﬁ", "①", "２", "e\u0301", "\u3000", "\t", "\x01", "▁"]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 20))) for _ in range(500)]
    assert_matches_sentencepiece(
        build_model_proto(scores, 1, normaliser.serialized_model_proto()), texts
    )


def test_rejects_model_with_user_defined_pieces():
    with pytest.raises(ValueError, match="user-defined"):
        parse_model(build_model_proto({"<tag>": 0.0}, 2, b"", PieceType.USER_DEFINED))


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.frozensets(st.text("ab#", max_size=5), max_size=12),
    st.frozensets(st.text("ab#", min_size=1, max_size=4), max_size=20),
    st.lists(st.text("ab#", min_size=1, max_size=12), min_size=10),
)
def test_automaton_counts_match_greedy_reference(
    initial_pieces, continuation_pieces, words
):
    vocabulary = counts.Vocabulary(initial_pieces, continuation_pieces)
    automaton = counts.Automaton(vocabulary)
    assert list(map(automaton.count, words)) == [
        count_greedy_pieces(word, vocabulary) for word in words
    ]


def test_corpus_token_counts_match_greedy_reference(spark, data_dir, tmp_path):
    texts = [
        *EDGE_CASE_TEXTS,
        "\U0010fffd",
        *[doc["text"] for doc in read_rows(data_dir, "documents")[:100]],
    ]
    vocabulary = counts.read_vocabulary(spark)
    expected = []
    for doc_id, text in enumerate(texts):
        piece_counts = [
            count_greedy_pieces(word, vocabulary) for word in split_words(text)
        ]
        expected.append(
            (
                doc_id,
                len(piece_counts),
                sum(piece_counts) + piece_counts.count(0),
                piece_counts.count(0),
            )
        )
    assert (
        sorted(
            token_counts(
                spark, write_corpus(tmp_path, documents=make_document_rows(texts))
            ).collect()
        )
        == expected
    )


def test_reads_wordpiece_vocabulary_from_uri(spark, tmp_path):
    (tmp_path / "vocab.txt").write_text("[UNK]\nun\nunaffa\n##aff\n##able\n##b\n")
    vocabulary = counts.read_vocabulary(spark, (tmp_path / "vocab.txt").as_uri())
    result = counts.with_token_counts(
        table(spark, make_document_rows(["unaff unaffable unable"])), vocabulary
    )
    assert result.select("n_words", "n_tokens", "n_unknown").collect() == [(3, 5, 1)]
