"""Test SimHash near-duplicate detection against all-pairs comparison."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from xxhash import xxh64_intdigest

from settlewatch.llm import simhash
from settlewatch.llm.queries import simhash_groups
from tests.helpers import collect_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    generate_text,
    make_document_rows,
    table,
    split_words,
    write_corpus,
)


def fingerprint(text: str | None) -> int:
    tokens = split_words(ascii_lower(text))
    shingles = [
        tokens[start : start + 3]
        for start in range(max(len(tokens) - 2, min(len(tokens), 1)))
    ]
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_connected_components(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components |= dict.fromkeys(merged, merged)
    return {node: min(component) for node, component in components.items()}


def hamming_distance(left: int, right: int) -> int:
    return ((left ^ right) % 2**64).bit_count()


def test_groups_match_all_pairs_comparison(spark, tmp_path):
    long_text = generate_text("north", 1500, 0)
    near_duplicates = [
        f"{long_text} {generate_text('north', extra_words, 1)}"
        for extra_words in range(0, 60, 4)
    ]
    texts = [
        *near_duplicates,
        long_text.upper(),
        *EDGE_CASE_TEXTS,
        "ONE",
        *[generate_text("south", 30, seed) for seed in range(20)],
    ]
    fingerprints = list(map(fingerprint, texts))
    pairs = [
        pair
        for pair in combinations(range(len(texts)), 2)
        if hamming_distance(fingerprints[pair[0]], fingerprints[pair[1]]) <= 2
    ]
    roots = reference_connected_components(range(len(texts)), pairs)
    assert any(
        hamming_distance(fingerprints[doc_id], fingerprints[root]) > 2
        for doc_id, root in roots.items()
    )

    result = simhash_groups(
        spark, write_corpus(tmp_path, documents=make_document_rows(texts))
    )
    assert sorted(result.collect()) == [
        (doc_id, f"{fingerprints[doc_id]:016x}", roots[doc_id]) for doc_id in roots
    ]


@pytest.mark.parametrize("radius", [0, 1, 2, 3])
def test_edges_are_within_hamming_radius_and_preserve_components(spark, radius):
    rng = random.Random(radius)
    values = {
        sum(
            1 << bit
            for bit in rng.sample([*range(12), *range(52, 64)], rng.randint(1, 5))
        )
        for _ in range(90)
    }
    fingerprints = np.array(sorted(values), np.uint64).view(np.int64).tolist()
    edges = simhash.near_duplicate_edges(
        spark.createDataFrame(pa.table({"fingerprint": fingerprints})), radius
    ).collect()
    reference_edges = [
        pair
        for pair in combinations(fingerprints, 2)
        if hamming_distance(*pair) <= radius
    ]
    assert all(hamming_distance(*edge) <= radius for edge in edges)
    assert reference_connected_components(
        fingerprints, edges
    ) == reference_connected_components(fingerprints, reference_edges)


def test_keeps_one_row_per_group_with_null_or_duplicate_ids(spark):
    a, b, c, d = (generate_text("north", 50, seed) for seed in range(4))
    records = [
        (5, a),
        (5, a),
        (None, a),
        (9, a),
        (5, b),
        (None, c),
        (None, c),
        *[(n, d) for n in range(20, 520)],
    ]
    docs = table(spark, [{"doc_id": doc_id, "text": text} for doc_id, text in records])
    deduplicated = [
        (row["doc_id"], row["text"])
        for row in collect_rows(simhash.drop_near_duplicates(docs))
    ]
    assert len(deduplicated) == 4
    assert set(deduplicated) == {(5, a), (5, b), (None, c), (20, d)}
