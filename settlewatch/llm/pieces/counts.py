"""Greedy WordPiece token counts in linear time, based on Song et al., "Fast WordPiece Tokenization" (2021).

The vocabulary is stored as a trie. On a mismatch, a failure link points to the node for the suffix
left after popping the longest matching pieces. Only the number of popped pieces is stored, so no
character is read twice and no piece is ever materialised.
"""

from collections import deque
from collections.abc import Iterable
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from settlewatch.llm import arrays
from settlewatch.llm.pieces.model import PieceType, parse_model, read_file
from settlewatch.llm.tasks import CHUNK_BYTES, sanitise_text, with_computed_columns

CONTINUATION_MARK = "##"


class Vocabulary(NamedTuple):
    """Word-initial (``first``) and continuation (``later``) pieces. An empty initial piece is a bare word marker."""

    first: frozenset[str]
    later: frozenset[str]


def read_vocabulary(spark: SparkSession, path: str | None = None) -> Vocabulary:
    """Load a vocabulary from a ``.txt`` file (one piece per line, ``##`` prefixes) or a SentencePiece model."""
    content = read_file(spark, path)
    if str(path).endswith(".txt"):
        pieces = {line.decode() for line in content.splitlines() if line}
        prefixed = {
            piece for piece in pieces if piece.startswith(CONTINUATION_MARK)
        } - {CONTINUATION_MARK}
        return Vocabulary(
            frozenset(pieces - prefixed),
            frozenset(piece[len(CONTINUATION_MARK) :] for piece in prefixed),
        )
    pieces = {
        piece.text
        for piece in parse_model(content).pieces
        if piece.kind == PieceType.NORMAL
    }
    prefixed = {piece for piece in pieces if piece.startswith(" ")}
    return Vocabulary(
        frozenset(piece[1:] for piece in prefixed), frozenset(pieces - prefixed)
    )


def with_token_counts(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add ``n_words``, ``n_tokens`` and ``n_unknown``, all 0 for a null text.

    Words are tokenised by greedy longest match, with no length limit. A word that cannot be fully
    matched counts as one unknown token. Case and punctuation are preserved.
    """
    broadcast_vocab = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def count_batch(texts: pa.Array) -> list[np.ndarray]:
        words, offsets = arrays.split_words(texts)
        distinct_words, word_indices = arrays.distinct(words)
        piece_counts = np.fromiter(
            map(
                _compile_automaton(broadcast_vocab.value).count,
                arrays.to_objects(distinct_words),
            ),
            np.int64,
        )[word_indices]
        n_unknown = arrays.row_sums(piece_counts == 0, offsets)
        return [
            np.diff(offsets),
            arrays.row_sums(piece_counts, offsets) + n_unknown,
            n_unknown,
        ]

    # Use larger chunks: memory use is low, and the fraction of distinct words falls as chunks grow.
    schema = "n_words long, n_tokens long, n_unknown long"
    return with_computed_columns(
        docs, schema, count_batch, sanitise_text(), chunk_bytes=4 * CHUNK_BYTES
    )


class _TrieNode:
    __slots__ = ("failure", "next", "pops")

    def __init__(self):
        self.next: dict[str, _TrieNode] = {}
        self.failure: _TrieNode | None = None
        self.pops = 0


class Automaton:
    """Tries of word-initial and continuation pieces. All failure links point into the continuation trie."""

    def __init__(self, vocabulary: Vocabulary):
        self._first = _TrieNode()
        self._later = _TrieNode()
        self._grow(self._later, vocabulary.later - {""})
        self._grow(self._first, vocabulary.first)

    def count(self, word: str) -> int:
        """Return the number of pieces in the word, or 0 if it cannot be tokenised."""
        node, n_pieces = self._first, 0
        for char in word:
            while char not in node.next:
                n_pieces = n_pieces + node.pops
                node = node.failure
                if node is None:
                    return 0
            node = node.next[char]
        while node is not self._later:
            n_pieces = n_pieces + node.pops
            node = node.failure
            if node is None:
                return 0
        return n_pieces

    def _grow(self, root: _TrieNode, pieces: Iterable[str]) -> None:
        for piece in pieces:
            node = root
            for char in piece:
                node = node.next.setdefault(char, _TrieNode())
            node.failure, node.pops = self._later, 1

        queue = deque([root])
        while queue:
            parent = queue.popleft()
            queue.extend(parent.next.values())
            for char, child in parent.next.items():
                fallback, pops = parent.failure, parent.pops
                while fallback is not None and char not in fallback.next:
                    fallback, pops = fallback.failure, pops + fallback.pops
                if child.failure is None and fallback is not None:
                    child.failure, child.pops = fallback.next[char], pops


@lru_cache(1)
def _compile_automaton(vocabulary: Vocabulary) -> Automaton:
    return Automaton(vocabulary)
