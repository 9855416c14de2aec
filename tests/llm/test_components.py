"""Connected components against a union-find over the same edges."""

import random

from lotwise.llm.components import connected_components


def brute_components(edges):
    parent = {}

    def root(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in edges:
        a, b = root(a), root(b)
        parent[max(a, b)] = min(a, b)
    return {x: root(x) for x in list(parent)}


def test_chain_hub_and_random_edges(spark):
    rng = random.Random(5)
    edges = [(i, i + 1) for i in range(40)]  # a chain
    edges += [(100, 101 + i) for i in range(60)]  # a hub
    edges += [(rng.randrange(200, 300), rng.randrange(200, 300)) for _ in range(70)]
    edges += [(7, 3), (7, 3), (5, 5)]
    got = connected_components(spark.createDataFrame(edges, "src long, dst long")).collect()
    want = brute_components([e for e in edges if e[0] != e[1]])
    assert {r.node: r.component for r in got} == want
    assert len(got) == len(want)


def test_strings_nulls_and_empty(spark):
    rows = [("b", "a"), ("b", "c"), (None, "a"), ("z", None), ("q", "q")]
    got = connected_components(spark.createDataFrame(rows, "src string, dst string")).collect()
    assert {r.node: r.component for r in got} == {"a": "a", "b": "a", "c": "a"}
    assert connected_components(spark.createDataFrame([], "src long, dst long")).count() == 0
