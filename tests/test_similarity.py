"""Top-k overlap and shared-partner counts against a brute-force version."""

from __future__ import annotations

import random

import pytest

from graphloom.operators import similarity
from graphloom.operators.similarity import shared_partner_counts, top_k_overlap


def _rows(seed: int):
    rng = random.Random(seed)
    rows = []
    for node in range(60):
        items = {rng.randrange(40) for _ in range(rng.randrange(0, 9))}
        if rng.random() < 0.7:
            items.add(1000)          # hot item shared by most nodes
        if rng.random() < 0.4:
            items.add(1001)          # second hot item
        rows += [(node, i) for i in items]
    rows += rows[:5]                 # repeated memberships
    return rows


def _brute_top_k(rows, k, measure, min_degree):
    sets = {}
    for n, i in rows:
        sets.setdefault(n, set()).add(i)
    sets = {n: s for n, s in sets.items() if len(s) >= min_degree}
    out = {}
    for a in sets:
        cands = []
        for b in sets:
            if a == b:
                continue
            inter = len(sets[a] & sets[b])
            if inter == 0:
                continue
            score = inter / (len(sets[a]) + len(sets[b]) - inter) if measure == "jaccard" else float(inter)
            cands.append((-score, b))
        cands.sort()
        out[a] = [(b, -s) for s, b in cands[:k]]
    return out


@pytest.mark.parametrize("measure,threshold", [("jaccard", 10), ("jaccard", 1000), ("shared", 8)])
def test_top_k_overlap_matches_brute_force(spark, measure, threshold):
    rows = _rows(7)
    df = spark.createDataFrame(rows, "node long, item long")
    got = top_k_overlap(df, k=5, measure=measure, min_degree=3, heavy_threshold=threshold).collect()
    by_node = {}
    for r in sorted(got, key=lambda r: (r["node"], r["rank"])):
        by_node.setdefault(r["node"], []).append((r["other"], r["score"]))
    want = _brute_top_k(rows, 5, measure, 3)
    want = {a: v for a, v in want.items() if v}
    assert set(by_node) == set(want)
    for a, lst in want.items():
        assert [b for b, _ in by_node[a]] == [b for b, _ in lst]
        for (_, s1), (_, s2) in zip(by_node[a], lst):
            assert s1 == pytest.approx(s2)


def test_shared_partner_counts_matches_brute_force(spark):
    rows = _rows(11)
    df = spark.createDataFrame(rows, "node long, item long")
    got = {r["node"]: r["partners"] for r in shared_partner_counts(df, heavy_threshold=10).collect()}
    sets = {}
    for n, i in rows:
        sets.setdefault(n, set()).add(i)
    want = {a: sum(1 for b in sets if b != a and sets[a] & sets[b]) for a in sets}
    assert got == want


@pytest.fixture
def written(monkeypatch):
    """The row counts of all tables written on the way."""
    counts, cut = [], similarity.cut

    def counted(df):
        out = cut(df)
        counts.append(out.count())
        return out
    monkeypatch.setattr(similarity, "cut", counted)
    return counts


def _dense_rows():
    """300 nodes with 3 of 9 items each: 900 memberships, over 30,000 pairs with a common item."""
    rng = random.Random(5)
    return [(node, item) for node in range(300) for item in rng.sample(range(9), 3)]


def test_top_k_overlap_does_not_write_all_pairs(spark, written):
    rows = _dense_rows()
    got = {}
    for r in top_k_overlap(spark.createDataFrame(rows, "node long, item long"), k=4).collect():
        got.setdefault(r["node"], {})[r["rank"]] = (r["other"], r["score"])
    assert {a: [v[n] for n in sorted(v)] for a, v in got.items()} == _brute_top_k(rows, 4, "jaccard", 1)
    assert max(written) <= len(rows)


def test_shared_partner_counts_does_not_write_all_pairs(spark, written):
    rows = _dense_rows()
    sets = {}
    for n, i in rows:
        sets.setdefault(n, set()).add(i)
    got = {r["node"]: r["partners"] for r in shared_partner_counts(spark.createDataFrame(rows, "node long, item long")).collect()}
    assert got == {a: sum(1 for b in sets if b != a and sets[a] & sets[b]) for a in sets}
    assert max(written) <= len(rows)


def test_small_set_top_k_matches_brute_force(spark):
    from graphloom.operators.similarity import top_k_shared_small_sets
    rng = random.Random(13)
    rows = []
    for node in range(300):
        rows += [(node, f"c{rng.randrange(3)}"), (node, f"b{rng.randrange(6)}")]
        if rng.random() < 0.8:
            rows.append((node, f"s{rng.randrange(10)}"))
    df = spark.createDataFrame(rows, "node long, item string")
    got = {}
    for r in top_k_shared_small_sets(df, k=5).collect():
        got.setdefault(r["node"], []).append((r["rank"], r["other"], r["score"]))
    want = _brute_top_k(rows, 5, "shared", 1)
    for a, lst in want.items():
        assert [(b, s) for _, b, s in sorted(got.get(a, []))] == [(b, s) for b, s in lst]


def test_small_set_top_k_brings_no_table_to_one_machine(spark, broadcasts):
    from graphloom.operators.similarity import top_k_shared_small_sets
    df = spark.createDataFrame([(n, f"c{n % 3}") for n in range(20)], "node long, item string")
    assert broadcasts(top_k_shared_small_sets(df, k=5)) == 0
