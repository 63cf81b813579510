"""A SentencePiece model as a cascade of weighted transducers over the tropical semiring.

    text  o  normaliser  o  (pieces | byte fallback)*  o  merge filter

The composition is built lazily for each input, and its shortest path is the encoding. In a unigram
model, a piece's weight is its negative log-probability and no filter is needed. BPE scores are only
merge ranks, so summing them cannot reproduce the result of the merges. However, a piece sequence is
the BPE encoding if and only if every adjacent pair, encoded in isolation, yields the same two pieces
(Berglund and van der Merwe, 2023). The merge filter accepts exactly these sequences.
"""

from functools import lru_cache
from itertools import pairwise
from math import inf

from settlewatch.llm.pieces.model import PieceType, PieceModel

# Log-probability penalty for an unknown character, relative to the rarest piece of a unigram model.
_UNKNOWN_PENALTY = 10.0
_CACHED_PIECES = 1 << 16
_CACHED_PAIRS = 1 << 17

# Successive symbols at one boundary of a piece, each with the maximum merge rank applied while it is there.
_Edge = list[tuple[str, float]]


class MergeFilter:
    """Acceptor for the piece sequences that BPE can produce. Its state is the last piece read."""

    def __init__(self, ranks: dict[str, float]):
        self._ranks = ranks
        self._edges = lru_cache(_CACHED_PIECES)(self._merge)
        self.allows = lru_cache(_CACHED_PAIRS)(self._stay_apart)

    def _stay_apart(self, left: str, right: str) -> bool:
        """Return whether ``right`` can follow ``left``, which is empty at the start of a sequence.

        Replays the merges of both pieces. The pair is rejected if the two boundary symbols would merge
        with each other before either merges within its own piece. Rank ties go to the leftmost merge.
        """
        heads = self._edges(right)[0]
        if not left or not heads:
            return bool(heads)
        tails = iter(self._edges(left)[1])
        heads = iter(heads)
        (tail, tail_rank), (head, head_rank) = next(tails), next(heads)
        while True:
            boundary_rank = self._ranks.get(tail + head, inf)
            if boundary_rank < tail_rank and boundary_rank <= head_rank:
                return False
            if tail_rank == head_rank == inf:
                return True
            if tail_rank <= head_rank:
                tail, tail_rank = next(tails)
            else:
                head, head_rank = next(heads)

    def _merge(self, piece: str) -> tuple[_Edge, _Edge]:
        """Return a piece's left and right boundary symbols in merge order. Both are empty if BPE cannot build it."""
        symbols, heads, tails = list(piece), {}, {}
        while len(symbols) > 1:
            rank, pos = min(
                (self._ranks.get(a + b, inf), pos)
                for pos, (a, b) in enumerate(pairwise(symbols))
            )
            if rank == inf:
                return [], []
            for max_ranks, symbol in ((heads, symbols[0]), (tails, symbols[-1])):
                max_ranks[symbol] = max(max_ranks.get(symbol, rank), rank)
            symbols[pos : pos + 2] = [symbols[pos] + symbols[pos + 1]]
        return [*heads.items(), (piece, inf)], [*tails.items(), (piece, inf)]


class _State:
    """Aho-Corasick state for a piece prefix: transitions, suffix link, and arcs for the pieces ending here."""

    __slots__ = ("arcs", "next", "suffix")

    def __init__(
        self, suffix: "_State | None", arcs: tuple[tuple[int, float, str], ...]
    ):
        self.next: dict[str, _State] = {}
        self.suffix, self.arcs = suffix, arcs


class Transducer:
    """Piece transducer with byte fallback, determinised on the input side and composed with the merge filter."""

    def __init__(self, model: PieceModel):
        piece_costs = {
            piece.text: -piece.score
            for piece in model.pieces
            if piece.kind == PieceType.NORMAL
        }
        ids_by_type = {piece_type: {} for piece_type in PieceType}
        for piece_id, piece in enumerate(model.pieces):
            ids_by_type[piece.kind][piece.text] = piece_id
        self._ids = ids_by_type[PieceType.NORMAL]
        self._byte_ids = ids_by_type[PieceType.BYTE]
        self._unknown = [*ids_by_type[PieceType.UNKNOWN].values()]
        self._filter = MergeFilter(piece_costs) if model.merges_pairs else None
        weights = dict.fromkeys(piece_costs, 1.0) if model.merges_pairs else piece_costs
        self._start = _determinise(
            weights, max(weights.values(), default=0.0) + _UNKNOWN_PENALTY
        )

    def shortest_path(self, text: str) -> list[int]:
        """Return the piece ids on the minimum-weight path for a normalised text.

        Only one filter state is reachable at each position, so the lattice has one node per
        position and its arcs are relaxed from left to right.
        """
        start = state = self._start
        allows = self._filter and self._filter.allows
        distances, last_pieces = [0.0], [""]
        for char in text:
            while char not in state.next and state is not start:
                state = state.suffix
            state = state.next.get(char, start)
            best_distance, best_piece = inf, ""
            for offset, weight, piece in state.arcs:
                distance = distances[offset] + weight
                if distance < best_distance and (
                    not allows or allows(last_pieces[offset], piece or char)
                ):
                    best_distance = distance
                    best_piece = piece or char
            distances.append(best_distance)
            last_pieces.append(best_piece)

        ids, end = [], len(text)
        while end:
            piece = last_pieces[end]
            if piece in self._ids:
                ids.append(self._ids[piece])
            else:
                ids.extend(reversed(self._fallback(piece)))
            end -= len(piece)
        return ids[::-1]

    def _fallback(self, char: str) -> list[int]:
        return (
            [self._byte_ids[f"<0x{byte:02X}>"] for byte in char.encode()]
            if self._byte_ids
            else self._unknown
        )


def _determinise(weights: dict[str, float], fallback_weight: float) -> _State:
    """Build the automaton and return its start state.

    Each arc is ``(negative start offset, weight, piece)``. The fallback arc has an empty piece.
    """
    start = _State(None, ((-1, fallback_weight, ""),))
    states = {"": start}
    for prefix in sorted(
        {piece[: end + 1] for piece in weights for end in range(len(piece))}, key=len
    ):
        suffix = next(
            states[prefix[pos:]]
            for pos in range(1, len(prefix) + 1)
            if prefix[pos:] in states
        )
        prefix_arcs = (
            ((-len(prefix), weights[prefix], prefix),) if prefix in weights else ()
        )
        arcs = (
            prefix_arcs
            if prefix_arcs and len(prefix) == 1
            else prefix_arcs + suffix.arcs
        )
        states[prefix] = states[prefix[:-1]].next[prefix[-1]] = _State(suffix, arcs)
    return start
