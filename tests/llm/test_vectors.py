"""Near-duplicate and nearest-neighbour search against brute force over all vectors."""

import math

import numpy as np

from lotwise.llm.embedding_dedup import embedding_groups
from lotwise.llm.hnsw import Graph, audited_beam
from lotwise.llm.prefix_forest import nearest_neighbours
from tests.llm.test_components import brute_components

SCHEMA = "vec_id long, embedding array<float>, label int, kept string"


def clustered(n, dim, seed):
    """Random directions, a fifth of them repeated with some noise, some exactly."""
    rng = np.random.default_rng(seed)
    x = rng.normal(size=(n, dim))
    for i in range(0, n, 5):
        x[i] = x[rng.integers(n // 20)] + rng.normal(size=dim) * (0.1 if i % 3 else 0)
    return x.astype(np.float32).astype(np.float64)


def test_graph_search_finds_near_vectors():
    x = clustered(3000, 24, 1)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    graph = Graph(x)
    true = {tuple(p) for p in np.argwhere(x @ x.T >= 0.93)}
    found = {tuple(p) for p in np.stack(graph.within(x, 0.93, audited_beam(graph, x, 0.93, 0.999)), axis=1)}
    assert found <= true and len(found) >= 0.995 * len(true)


def test_audit_needs_no_links_between_queries_and_graph():
    x = clustered(2000, 24, 2)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    graph = Graph(x)
    far = -x[:1]
    far = far[(far @ x.T < 0.93).all(axis=1)]
    assert len(far) and audited_beam(graph, far, 0.93, 0.999) < len(x) / 4
    graph.layers[0][:] = -1  # nothing can be reached any more
    assert audited_beam(graph, far, 0.93, 0.999) >= len(x) / 4


def odd_rows(start):
    bad = [None, [0.0] * 6, [1.0, None], [math.nan, 1.0], [math.inf, 1.0], []]
    return [(start + i, v, 1, "") for i, v in enumerate(bad)]


def test_groups_equal_brute_force_over_several_shards(spark):
    x = clustered(400, 6, 3)
    labels = [None if i % 50 == 1 else i % 3 // 2 for i in range(len(x))]
    rows = [(i, [float(v) for v in x[i]], labels[i], "clash") for i in range(len(x))] + odd_rows(1000)
    rows += [(2000, [1.0, 2.0], 1, ""), (2001, [2.0, 4.0], 1, ""), (None, [1.0, 2.0], 1, "")]
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    links = [(i, j) for i in range(len(x)) for j in range(i) if labels[i] is not None and labels[i] == labels[j]
             and unit[i] @ unit[j] >= 0.93] + [(2000, 2001)]
    component = brute_components(links)
    count = {i: sum(i in pair for pair in links) for i in component}
    got = embedding_groups(spark.createDataFrame(rows, SCHEMA), shard_rows=90).collect()
    assert len(got) == len(rows)
    for r in got:
        assert (r.n_links, r.component_id) == (count.get(r.vec_id, 0), component.get(r.vec_id, r.vec_id)), r
        assert r.kept == (r.component_id == r.vec_id)
    assert embedding_groups(spark.createDataFrame([], SCHEMA)).count() == 0


def test_neighbours_reach_the_promised_recall(spark):
    x = clustered(1500, 16, 5)
    rows = [(i, [float(v) for v in x[i]], 0, "") for i in range(len(x))] + odd_rows(5000)
    df = spark.createDataFrame(rows, SCHEMA)
    got = nearest_neighbours(df, df.filter("vec_id % 100 = 0"), k=10, shard_rows=600, block_queries=6).collect()
    hits = 0
    for q in range(0, 1500, 100):
        own = sorted((r for r in got if r.query_id == q), key=lambda r: r.rank)
        distance = np.sqrt(((x - x[q]) ** 2).sum(axis=1))
        assert [r.rank for r in own] == list(range(1, 11)) and q not in {r.vec_id for r in own}
        assert all(r.score == distance[r.vec_id] for r in own)
        assert [(r.score, r.vec_id) for r in own] == sorted((r.score, r.vec_id) for r in own)
        nearest = [int(i) for i in np.lexsort((np.arange(len(x)), distance)) if i != q][:10]
        hits += len({r.vec_id for r in own} & set(nearest))
    assert hits >= 0.9 * 150 and len(got) == 150


def test_few_candidates_ties_and_no_rows(spark):
    rows = [(0, [1.0, 0.0], 0, ""), (3, [1.0, 1.0], 0, ""), (2, [1.0, 1.0], 0, ""), (2, [1.0, 1.0], 0, ""), (4, [1.0], 0, "")]
    df = spark.createDataFrame(rows, SCHEMA)
    got = nearest_neighbours(df, df.filter("vec_id = 0"), k=10).collect()
    assert sorted((r.rank, r.vec_id, r.score) for r in got) == [(1, 2, 1.0), (2, 3, 1.0)]
    assert nearest_neighbours(df.limit(0), df).count() == 0
