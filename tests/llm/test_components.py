"""Connected components against a plain union of edges."""

from __future__ import annotations

import random

import pytest

from candela.llm.components import connected_components

RNG = random.Random(1)
GRAPHS = {
    "empty": [],
    "loop": [(1, 1)],
    "chain": [(i, i + 1) for i in range(40)],
    "random": [(RNG.randrange(200), RNG.randrange(200)) for _ in range(130)],
}


def expected(edges):
    root = {x: x for a, b in edges if a != b for x in (a, b)}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a, b in edges:
        if a != b:
            low, high = sorted((find(a), find(b)))
            root[high] = low
    return sorted((x, find(x)) for x in root)


@pytest.mark.parametrize("name", GRAPHS)
def test_smallest_node_of_each_component(spark, name):
    found = connected_components(spark.createDataFrame(GRAPHS[name], "a long, b long"))
    assert sorted(map(tuple, found.collect())) == expected(GRAPHS[name])


def test_stars_take_no_round(spark, monkeypatch):
    edges = [(hub, hub + i) for hub in (0, 100) for i in range(1, 30)]
    graph = spark.createDataFrame(edges, "a long, b long")
    written, kept = [], type(graph).checkpoint
    monkeypatch.setattr(type(graph), "checkpoint", lambda self, *a: written.append(1) or kept(self, *a))
    assert sorted(map(tuple, connected_components(graph).collect())) == expected(edges)
    assert len(written) == 1
