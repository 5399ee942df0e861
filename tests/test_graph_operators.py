"""Graph operators on small hand-made graphs with known answers."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from graphloom.operators.betweenness import betweenness
from graphloom.operators.components import connected_components
from graphloom.operators.graph import arcs_both_ways, undirected_pairs
from graphloom.operators.pagerank import pagerank
from graphloom.operators.paths import expand_paths, least_cost_paths, nearest_within, shortest_paths
from graphloom.plans.fraud.gates import modularity_df


def _edges(spark, pairs, cols="src string, dst string"):
    return spark.createDataFrame(pairs, cols)


def test_betweenness_on_a_path(spark):
    e = _edges(spark, [("a", "b"), ("b", "c"), ("c", "d")])
    nodes = spark.createDataFrame([("a",), ("b",), ("c",), ("d",)], "id string")
    got = {r["id"]: r["betweenness"] for r in betweenness(nodes, undirected_pairs(e), batch_size=2).collect()}
    assert got == {"a": 0.0, "b": 2.0, "c": 2.0, "d": 0.0}


def test_pagerank_isolated_node_and_symmetry(spark):
    e = _edges(spark, [("a", "b"), ("b", "c"), ("c", "a")])
    nodes = spark.createDataFrame([("a",), ("b",), ("c",), ("z",)], "id string")
    got = {r["id"]: r["rank"] for r in pagerank(nodes, arcs_both_ways(e)).collect()}
    assert got["z"] == pytest.approx(0.15)
    assert got["a"] == pytest.approx(1 - 0.85 ** 21)  # r(n) = 0.15 + 0.85 r(n-1) from 0.15


def test_pagerank_matches_unrolled_formula(spark):
    pairs = [("a", "b"), ("a", "c"), ("c", "b"), ("b", "d")]
    e = _edges(spark, pairs)
    nodes = spark.createDataFrame([(x,) for x in "abcde"], "id string")
    got = {r["id"]: r["rank"] for r in pagerank(nodes, e, max_iter=20).collect()}
    out = {}
    for s, d in pairs:
        out.setdefault(s, []).append(d)
    r = {x: 0.15 for x in "abcde"}
    for _ in range(20):
        r = {v: 0.15 + 0.85 * sum(r[u] / len(out[u]) for u in out if v in out[u]) for v in "abcde"}
    for v in "abcde":
        assert got[v] == pytest.approx(r[v], rel=1e-9)


def test_connected_components_and_isolated(spark):
    e = _edges(spark, [("b", "a"), ("c", "b"), ("x", "y"), ("y", "z"), ("z", "x")])
    nodes = spark.createDataFrame([(x,) for x in ["a", "b", "c", "x", "y", "z", "q"]], "id string")
    got = {r["id"]: r["component"] for r in connected_components(nodes, e).collect()}
    assert got == {"a": "a", "b": "a", "c": "a", "x": "x", "y": "x", "z": "x", "q": "q"}


def test_long_chain_components(spark):
    e = spark.range(0, 200).select(F.col("id").alias("src"), (F.col("id") + 1).alias("dst"))
    nodes = spark.range(0, 201)
    comps = connected_components(nodes, e).select("component").distinct().collect()
    assert [r[0] for r in comps] == [0]


def test_weighted_and_hop_paths(spark):
    e = spark.createDataFrame([("a", "b", 5), ("a", "c", 1), ("c", "b", 1)], "src string, dst string, w int")
    src = spark.createDataFrame([("a",)], "source string")
    lc = {r["target"]: (r["cost"], r["path"]) for r in least_cost_paths(e, src, "w").collect()}
    assert lc["b"] == (2, ["a", "c", "b"])
    sp = {r["target"]: (r["hops"], r["path"]) for r in
          shortest_paths(arcs_both_ways(e.select("src", "dst")), src, 6).collect()}
    assert sp["b"] == (1, ["a", "b"])
    near = {r["target"]: r["hops"] for r in nearest_within(e.select("src", "dst"), src, 3).collect()}
    assert near == {"b": 1, "c": 1}


def test_expand_paths_uses_no_edge_twice(spark):
    e = spark.createDataFrame([("a", "b", 2.0), ("b", "a", 3.0)], "src string, dst string, q double")
    roots = spark.createDataFrame([("a",)], "root string")
    rows = sorted((r["depth"], tuple(r["path"]), r["product"]) for r in expand_paths(e, roots, 1, 3, "q").collect())
    assert rows == [(1, ("a", "b"), 2.0), (2, ("a", "b", "a"), 6.0)]


@pytest.mark.parametrize("undirected", [True, False])
def test_betweenness_does_not_depend_on_blocks(spark, monkeypatch, undirected):
    """Sampled sources on a random graph in several blocks against Brandes' algorithm in plain Python."""
    rng = random.Random(5)
    ids = [i * 1_000_003 for i in range(60)]
    pairs = {(a, b) for a, b in ((rng.choice(ids[:50]), rng.choice(ids[:50])) for _ in range(110)) if a != b}
    pairs |= {(b, a) for a, b in pairs} if undirected else set()
    sources, expected = ids[::3], dict.fromkeys(ids, 0.0)
    for s in sources:
        far, paths, order = {s: 0}, dict.fromkeys(ids, 0.0) | {s: 1.0}, [s]
        for v in order:
            for w in (b for a, b in pairs if a == v):
                if w not in far:
                    far[w] = far[v] + 1
                    order.append(w)
                if far[w] == far[v] + 1:
                    paths[w] += paths[v]
        delta = dict.fromkeys(ids, 0.0)
        for w in reversed(order[1:]):
            for v in (a for a, b in pairs if b == w and far.get(a, -9) == far[w] - 1):
                delta[v] += paths[v] / paths[w] * (1 + delta[w])
            expected[w] += delta[w] * (0.5 if undirected else 1)
    monkeypatch.setattr("graphloom.operators.betweenness.BLOCK_NODES", 20)
    monkeypatch.setattr("graphloom.operators.betweenness.SOURCES_AT_ONCE", 3)
    got = betweenness(spark.createDataFrame([(i,) for i in ids], "id long"), _edges(spark, [*pairs], "src long, dst long"),
                      spark.createDataFrame([(s,) for s in sources], "source long"), undirected, batch_size=12)
    assert {r["id"]: r["betweenness"] for r in got.collect()} == pytest.approx(expected)
