"""Test graph-based approximate nearest neighbour search against brute force."""

import math

import numpy as np
import pytest

from settlewatch.llm import neighbours
from settlewatch.llm.graph import NO_NODE, Graph, GraphSettings
from settlewatch.llm.queries import nearest_neighbours
from tests.helpers import collect_rows
from tests.llm.corpus import table, write_corpus


def make_embedding_rows(vectors) -> list[dict]:
    return [
        {"vec_id": vec_id, "embedding": vector} for vec_id, vector in enumerate(vectors)
    ]


@pytest.mark.parametrize("shape", ["uneven lengths", "tight clusters"])
def test_inner_product_search_recall_is_at_least_90_percent(shape):
    rng = np.random.default_rng(0)
    points = rng.normal(size=(1600, 32))
    if shape == "uneven lengths":
        points *= rng.lognormal(0, 0.7, (len(points), 1))
    else:
        points[::2] = points[rng.integers(0, 3, 800)] + 0.02 * points[::2]
    queries, points = points[:100], points[100:]
    approximate_ids = Graph.build(points, GraphSettings(), seed=0).search(
        queries, neighbours.BEAM
    )
    exact_ids = np.argsort(-queries @ points.T)[:, :20]
    assert (
        np.mean(
            [
                np.isin(expected, actual).mean()
                for expected, actual in zip(exact_ids, approximate_ids)
            ]
        )
        >= 0.9
    )


def test_all_nodes_in_sparse_graph_are_reachable():
    points = np.random.default_rng(1).lognormal(0, 2, (200, 3))
    graph = Graph.build(
        points, GraphSettings(degree=2, build_beam=3, entries=1), seed=0
    )
    assert (graph.edges != NO_NODE).sum(axis=1).max() <= 3
    assert sorted(graph.search(points[:1], beam=200)[0]) == list(range(200))


def test_sharded_batched_search_returns_sorted_exact_scores_with_high_recall(spark):
    points = (
        np.random.default_rng(2)
        .normal(size=(1500, 24))
        .astype(np.float32)
        .astype(np.float64)
    )
    vectors = table(spark, make_embedding_rows(points.tolist()), "embeddings")
    index = neighbours.build_index(vectors, shard_rows=500)
    assert sorted(
        vec_id for node in collect_rows(index.select("ids")) for vec_id in node["ids"]
    ) == list(range(1500))

    result = sorted(
        neighbours.search(
            index, vectors.filter("vec_id < 60"), 20, block_queries=25
        ).collect()
    )
    recalls = []
    for query_id in range(60):
        _, ranks, ids, scores = zip(*result[20 * query_id : 20 * query_id + 20])
        inner_products = np.where(
            np.arange(1500) == query_id, -np.inf, points @ points[query_id]
        )
        assert ranks == tuple(range(1, 21))
        assert (
            list(scores)
            == sorted(scores, reverse=True)
            == pytest.approx(inner_products[list(ids)], abs=1e-12)
        )
        recalls.append(np.isin(np.argsort(-inner_products)[:20], ids).mean())
    assert np.mean(recalls) >= 0.9


def test_ties_between_duplicate_vectors_are_broken_by_smallest_id(spark):
    vectors = table(spark, make_embedding_rows([[0.1, 0.7]] * 400), "embeddings")
    result = neighbours.search(
        neighbours.build_index(vectors, shard_rows=150), vectors.filter("vec_id = 2"), 4
    )
    assert sorted(result.select("rank", "vec_id").collect()) == [
        (1, 0),
        (2, 1),
        (3, 3),
        (4, 4),
    ]


def test_skips_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(
    spark, tmp_path
):
    invalid_vectors = [
        None,
        [],
        [0, -0.0],
        [1, None],
        [1, math.nan],
        [-math.inf, 1],
        [1, 1, 1],
    ]
    rows = make_embedding_rows(
        [[1, 0], [-2, 5], [2.0**127, 0], [0, 1], *invalid_vectors]
    )
    edge_case_rows = [
        rows[1],
        {"vec_id": 20, "embedding": [0, 0]},
        {"vec_id": None, "embedding": [9, 9]},
    ]
    result = nearest_neighbours(
        spark, write_corpus(tmp_path, embeddings=[*rows, *edge_case_rows])
    )
    assert sorted(result.collect()) == [
        (0, 1, 2, 2.0**127),
        (0, 2, 3, 0),
        (0, 3, 1, -2),
    ]
