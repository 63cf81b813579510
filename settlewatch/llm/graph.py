"""Vamana search graph for a single shard, from Subramanya et al., "DiskANN" (NeurIPS 2019).

Search maximises the inner product, so it also returns large-norm vectors as candidate neighbours.
Pruning uses the distance between unit vectors; for vectors of equal norm the two rankings agree.

Both are vectorised over batches. A node's adjacency list is a row of node indices,
padded with ``NO_NODE``.
"""

from dataclasses import dataclass

import numpy as np

from settlewatch.llm.arrays import lengths_to_offsets, row_indices, positions_in_row

NO_NODE = -1

_SEARCH_BATCH = 256
_PRUNE_BATCH = 128


@dataclass(frozen=True)
class GraphSettings:
    """Build parameters, including the out-degree, beam width and pruning relaxation factor (alpha)."""

    degree: int = 32
    build_beam: int = 48
    relaxation: float = 1.2
    entries: int = 64
    passes: int = 2


class Graph:
    """A graph of non-zero vectors, with their out-edges and the entry nodes where every search starts."""

    def __init__(self, points: np.ndarray, edges: np.ndarray, entries: np.ndarray):
        self.points = points / np.abs(points).max()
        self.edges = edges
        self.entries = entries
        self._directions = _l2_normalise(points)

    @classmethod
    def build(cls, points: np.ndarray, settings: GraphSettings, seed: int) -> "Graph":
        """Build the graph by searching for each point, pruning the expanded nodes and adding reverse edges.

        Unreachable nodes are connected at the end, so every point can be found.
        """
        order = np.random.default_rng(seed).permutation(len(points))
        # Reserve extra slots for reverse edges to avoid re-pruning a node on every insertion.
        graph = cls(
            points,
            np.full((len(points), settings.degree * 3 // 2), NO_NODE),
            order[: settings.entries],
        )
        for _ in range(settings.passes):
            start = 0
            while start < len(points):
                nodes = order[start : start + np.clip(start // 4, 4, _SEARCH_BATCH)]
                _, expanded = graph._walk(graph._directions[nodes], settings.build_beam)
                graph._prune(nodes, np.hstack([expanded, graph.edges[nodes]]), settings)
                graph._link_back(nodes, settings)
                start += len(nodes)
        graph._reach_all()
        return graph

    def search(self, queries: np.ndarray, beam: int) -> np.ndarray:
        """Return the ``beam`` nearest nodes found for each query, unordered."""
        batches = np.split(
            _l2_normalise(queries), range(_SEARCH_BATCH, len(queries), _SEARCH_BATCH)
        )
        return np.vstack([self._walk(batch, beam)[0] for batch in batches])

    def _walk(self, queries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """Run best-first beam search until no open nodes remain. Return the beams and the expanded nodes."""
        nodes = np.full((len(queries), beam), NO_NODE)
        distances = np.full((len(queries), beam), np.inf)
        is_open = np.zeros(nodes.shape, bool)
        expanded = []
        seen = np.zeros((len(queries), len(self.points) + 1), bool)
        seen[:, NO_NODE] = True
        rows = np.arange(len(queries))
        candidates = np.tile(self.entries, (len(queries), 1))
        while len(rows):
            is_new = ~seen[rows[:, None], candidates]
            row = rows[np.nonzero(is_new)[0]]
            node = candidates[is_new]
            seen[row, node] = True
            new_distances = np.full(candidates.shape, np.inf)
            new_distances[is_new] = -np.vecdot(
                self.points.take(node, axis=0), queries.take(row, axis=0)
            )

            best = np.argpartition(
                np.hstack([distances[rows], new_distances]), beam - 1, axis=1
            )[:, :beam]
            best += (beam + candidates.shape[1]) * np.arange(len(rows))[:, None]
            for current, new in (
                (nodes, np.where(is_new, candidates, NO_NODE)),
                (distances, new_distances),
                (is_open, is_new),
            ):
                current[rows] = np.hstack([current[rows], new]).take(best)

            rows = np.flatnonzero(is_open.any(axis=1))
            nearest = np.where(is_open[rows], distances[rows], np.inf).argmin(axis=1)
            is_open[rows, nearest] = False
            expanded.append(np.full(len(queries), NO_NODE))
            expanded[-1][rows] = nodes[rows, nearest]
            candidates = self.edges[nodes[rows, nearest]]
        return nodes, np.column_stack(expanded)

    def _prune(
        self, nodes: np.ndarray, candidates: np.ndarray, settings: GraphSettings
    ) -> None:
        for start in range(0, len(nodes), _PRUNE_BATCH):
            batch = slice(start, start + _PRUNE_BATCH)
            self.edges[nodes[batch]] = self._diverse(
                nodes[batch],
                _deduplicate_candidates(nodes[batch], candidates[batch]),
                settings,
            )

    def _diverse(
        self, nodes: np.ndarray, candidates: np.ndarray, settings: GraphSettings
    ) -> np.ndarray:
        """Apply RobustPrune: greedily select candidates closer to the node than to any selected neighbour.

        When none remain, continue with the distance test loosened by the relaxation factor.
        """
        directions = self._directions[candidates]
        similarity = np.vecdot(self.points[candidates], self._directions[nodes, None])
        # Cosine distance (1 - cosine) is half the squared Euclidean distance between unit vectors.
        node_dist = np.where(
            candidates == NO_NODE,
            np.inf,
            1 - np.vecdot(directions, self._directions[nodes, None]),
        )
        cosines = directions @ directions.transpose(0, 2, 1)
        neighbour_dist = np.full(node_dist.shape, np.inf)
        rows = np.arange(len(nodes))
        edges = np.full((len(nodes), self.edges.shape[1]), NO_NODE)
        for slot in range(min(settings.degree, candidates.shape[1])):
            strict = node_dist < neighbour_dist
            eligible = np.where(
                strict.any(axis=1, keepdims=True),
                strict,
                node_dist < settings.relaxation**2 * neighbour_dist,
            )
            selected = np.where(eligible, similarity, -np.inf).argmax(axis=1)
            edges[:, slot] = np.where(
                eligible[rows, selected], candidates[rows, selected], NO_NODE
            )
            neighbour_dist = np.minimum(neighbour_dist, 1 - cosines[rows, selected])
            node_dist[rows, selected] = np.inf
        return edges

    def _link_back(self, nodes: np.ndarray, settings: GraphSettings) -> None:
        row, slot = np.nonzero(self.edges[nodes] != NO_NODE)
        neighbours = self.edges[nodes[row], slot]
        targets, counts = np.unique(neighbours, return_counts=True)
        incoming = np.full((len(targets), counts.max(initial=0)), NO_NODE)
        offsets = lengths_to_offsets(counts)
        incoming[row_indices(offsets), positions_in_row(offsets)] = nodes[
            row[np.argsort(neighbours, kind="stable")]
        ]
        merged = _deduplicate_candidates(
            targets, np.hstack([self.edges[targets], incoming])
        )
        max_degree = self.edges.shape[1]
        self.edges[targets, : merged.shape[1]] = merged[:, :max_degree]
        over_capacity = (merged[:, max_degree:] != NO_NODE).any(axis=1)
        self._prune(targets[over_capacity], merged[over_capacity], settings)

    def _reach_all(self) -> None:
        """Link each unreachable node from the most similar reachable node with a free slot, or make it an entry node."""
        reached = np.zeros(len(self.points), bool)
        frontier = self.entries
        while not reached.all():
            if not len(frontier):
                frontier = np.array([unreachable_node := reached.argmin()])
                has_free_slot = reached & (self.edges[:, -1] == NO_NODE)
                source = np.where(
                    has_free_slot,
                    self._directions @ self._directions[unreachable_node],
                    -np.inf,
                ).argmax()
                if has_free_slot[source]:
                    self.edges[source, self.edges[source].argmin()] = unreachable_node
                else:
                    self.entries = np.append(self.entries, unreachable_node)
            reached[frontier] = True
            frontier = np.unique(self.edges[frontier])
            frontier = frontier[(frontier != NO_NODE) & ~reached[frontier]]


def _l2_normalise(vectors: np.ndarray) -> np.ndarray:
    """Return unit vectors. Rescaling first avoids overflow when extreme components are squared."""
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def _deduplicate_candidates(nodes: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Remove self-loops and duplicates from each node's candidates, then left-align rows and trim excess padding."""
    ordered = np.sort(candidates, axis=1)
    ordered[
        (ordered == nodes[:, None]) | (np.diff(ordered, axis=1, prepend=NO_NODE) == 0)
    ] = NO_NODE
    return np.sort(ordered, axis=1)[:, ::-1][
        :, : (ordered != NO_NODE).sum(axis=1).max(initial=0)
    ]
