"""Text normalisation, the first transducer in the cascade: character mappings, then whitespace rules.

It is deterministic, so composing a text with it yields a single string to tokenise.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from settlewatch.llm.arrays import to_objects
from settlewatch.llm.pieces.model import SPACE_MARK, PieceModel


class Normaliser:
    """Applies normalisation rules by leftmost-longest match, using the model's byte-level double-array trie."""

    def __init__(self, model: PieceModel):
        self._adds_prefix = model.adds_prefix
        self._trims_spaces = model.trims_spaces
        trie_end = 4 + int.from_bytes(model.character_map[:4], "little")
        units = np.frombuffer(model.character_map[4:trie_end], "<u4").astype(np.int64)
        self._outputs = model.character_map[trie_end:]
        # Unpack the bit fields of each double-array unit.
        self._label = units & 0x800000FF
        self._is_final = units & 0x100 > 0
        self._output_at = units & 0x7FFFFFFF
        self._arcs_at = np.arange(len(units)) ^ (units >> 10 << ((units & 0x200) >> 6))

    def apply(self, texts: pa.Array) -> pa.Array:
        """Normalise the texts to the form used by the vocabulary."""
        has_content = pc.not_equal(texts, "")
        if len(self._label):
            texts = pa.array(
                map(self._rewrite, to_objects(texts.cast(pa.binary()))), pa.string()
            )
        texts = texts.cast(pa.string())
        if self._trims_spaces:
            texts = pc.utf8_rtrim(
                pc.utf8_ltrim(pc.replace_substring_regex(texts, "  +", " "), " "),
                " " + SPACE_MARK,
            )
            has_content = pc.not_equal(texts, "")
        if self._adds_prefix:
            texts = pc.binary_join_element_wise(
                pc.if_else(has_content, " ", ""), texts, ""
            )
        return pc.replace_substring(texts, SPACE_MARK, " ")

    def _rewrite(self, text: bytes) -> bytes:
        parts, pos = [], 0
        for start, (end, output_offset) in sorted(self._longest_matches(text).items()):
            if start >= pos:
                parts += (
                    text[pos:start],
                    self._outputs[
                        output_offset : self._outputs.index(0, output_offset)
                    ],
                )
                pos = end
        return b"".join([*parts, text[pos:]])

    def _longest_matches(self, text: bytes) -> dict[int, tuple[int, int]]:
        """Map start positions to the end and output offset of their longest match. Vectorised over all starts."""
        data = np.frombuffer(text + b"\xff", np.uint8)
        matches = {}
        length = 0
        starts = np.arange(len(text))
        states = np.zeros(len(text), np.int64)
        while len(starts):
            next_bytes = data[starts + length]
            length = length + 1
            next_states = self._arcs_at[states] ^ next_bytes
            has_transition = (self._label[next_states] == next_bytes) & (next_bytes > 0)
            starts = starts[has_transition]
            states = next_states[has_transition]
            is_final = self._is_final[states]
            for start, output_offset in zip(
                starts[is_final].tolist(),
                self._output_at[self._arcs_at[states[is_final]]].tolist(),
            ):
                matches[start] = start + length, output_offset
        return matches
