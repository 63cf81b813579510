"""Test connected components against a set-union reference implementation."""

import random
from itertools import pairwise

import pytest

from settlewatch.operators.components import component_roots
from settlewatch.schemas import LONG, struct_of
from tests.helpers import make_df, collect_as_map

_rng = random.Random(0)
GRAPHS = {
    "none": [],
    "loops and repeats": [(1, 1), (2, 3), (3, 2), (2, 3)],
    "long chain": list(pairwise(_rng.sample(range(1000), 200))),
    "hub": [(150, node) for node in range(300)],
    "random": [(_rng.randrange(400), _rng.randrange(400)) for _ in range(260)],
}


@pytest.mark.parametrize("name", GRAPHS)
def test_root_is_smallest_node_in_component(spark, name):
    components = []
    for edge in map(set, GRAPHS[name]):
        overlapping = [component for component in components if component & edge]
        components = [component for component in components if not component & edge] + [
            edge.union(*overlapping)
        ]
    expected = {
        node: min(component)
        for component in components
        for node in component
        if node != min(component)
    }

    edges = make_df(
        spark, [{"a": a, "b": b} for a, b in GRAPHS[name]], struct_of(a=LONG, b=LONG)
    )
    assert collect_as_map(component_roots(edges), "node", "root") == expected
