"""Connected components against a plain-Python union-find."""

from __future__ import annotations

import random

import pytest

from rivulet.operators.graph import connected_components


def _components(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in edges:
        low, high = sorted((find(a), find(b)))
        parent[high] = low
    return {x: find(x) for x in parent}


@pytest.mark.parametrize("shape", ["chain", "star", "random"])
def test_components_match_union_find(spark, shape):
    rng = random.Random(3)
    if shape == "chain":
        nodes = rng.sample(range(1000), 60)
        edges = list(zip(nodes, nodes[1:]))
    elif shape == "star":
        edges = [(500, n) for n in range(400, 450)] + [(n, 7) for n in (3, 9, 9)]
    else:
        edges = [(rng.randrange(80), rng.randrange(80)) for _ in range(60)]
    edges = [(a, b) for a, b in edges if a != b]
    got = connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert len(got) == len({r.id for r in got})
    assert {r.id: r.component for r in got} == _components(edges)


def test_null_ends_loops_and_empty_tables(spark):
    edges = spark.createDataFrame([(1, 1), (None, 2), (3, None)], "a long, b long")
    assert connected_components(edges).collect() == []
