"""Search, recommendation, diagnosis and past tasks against plain Python. All texts and vectors here are made up for the tests."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from graphloom.plans.retail import advice

PRODUCTS = "product_id long, product_name string, category string, brand string, price double"
DOCUMENTS = "text_id long, source_type string, product_id long, text string"
VECTORS = "text_id long, product_id long, embedding array<float>"
MENTIONS = "text_id long, passage int, entity_type string, name string"


def cosine(a, b):
    a, b = np.float32(a).astype(float), np.float32(b).astype(float)
    return round(float(a @ b / np.linalg.norm(a) / np.linalg.norm(b)), 12)


@pytest.fixture(scope="module")
def store(spark):
    """Product 0 has most of the texts; 98 isn't in the catalogue; some vectors are missing."""
    rng = np.random.default_rng(6)
    kinds = [("Symptom", "torn"), ("Symptom", "wet"), ("Solution", "dry it"), ("Feature", "quiet")]
    products = [(i, f"p{i}", None if i == 3 else "Tools", "Acme", None if i == 2 else 1.5 * i) for i in range(9)]
    texts, mentions = [], []
    for i in range(160):
        pid = 0 if i % 3 else [None, 98, *range(1, 8)][int(rng.integers(9))]
        vector = None if i % 17 == 0 or pid == 7 else rng.normal(size=4).round(3).tolist()
        texts.append((i, pid, f"text {i}", vector))
        mentions += [(i, 0, *kinds[j]) for j in range(4) if rng.random() < 0.2 and pid != 6]
    queries = [(1000 + i, rng.normal(size=4).round(3).tolist()) for i in range(12)] + [(1999, None)]
    frames = {"products": spark.createDataFrame(products, PRODUCTS), "mentions": spark.createDataFrame(mentions, MENTIONS),
              "documents": spark.createDataFrame([(i, "review", p, t) for i, p, t, _ in texts], DOCUMENTS),
              "vectors": spark.createDataFrame([(i, p, v) for i, p, _, v in texts], VECTORS)}
    return texts, mentions, queries, frames


def with_documents(texts, mentions, kind):
    """Documents per product for each entity of a kind."""
    found = {}
    for i, pid, _, _ in texts:
        for name in {m[3] for m in mentions if m[0] == i and m[2] == kind}:
            if pid is not None and pid != 98:
                found.setdefault(name, {}).setdefault(pid, set()).add(i)
    return found


def test_recommended_products_are_the_best_of_all(spark, store):
    texts, mentions, queries, frames = store
    asked = spark.createDataFrame(queries, "query_id long, embedding array<float>")
    got = {}
    for r in advice.recommend_products_df(asked, k=3, **frames).collect():
        got.setdefault(r["query_id"], {})[r["place"]] = (r["product_id"], round(r["relevance"], 9), r["passages"])
    for qid, vector in queries:
        if vector is None:
            assert qid not in got
            continue
        near = {}
        for i, pid, text, own in texts:
            if own and pid not in (None, 98):
                near.setdefault(pid, []).append((-cosine(vector, own), i, text))
        ranked = sorted((min(own)[0], pid) for pid, own in near.items())[:3]
        want = {n: (pid, round((1 - s) / 2, 9), [t for _, _, t in sorted(near[pid])[:2]]) for n, (s, pid) in enumerate(ranked, 1)}
        assert got[qid] == want


def test_search_names_products_that_share_a_symptom(spark, store):
    texts, mentions, queries, frames = store
    asked = spark.createDataFrame(queries, "query_id long, embedding array<float>")
    rows = advice.knowledge_search_df(asked, k=4, related=3, **frames).collect()
    sharing = with_documents(texts, mentions, "Symptom")
    assert len(rows) == 4 * (len(queries) - 1)
    for r in rows:
        ranked = sorted(((-cosine(dict(queries)[r["query_id"]], v), i) for i, _, _, v in texts if v))
        assert ranked[r["hit_rank"] - 1][1] == r["text_id"]
        own = {m[3] for m in mentions if m[0] == r["text_id"] and m[2] == "Symptom"}
        best = {}
        for name in own:
            for pid, documents in sharing.get(name, {}).items():
                if pid != r["product_id"]:
                    best[pid] = max(best.get(pid, 0), len(documents))
        assert r["symptoms"] == sorted(own)
        assert r["related_products"] == [p for _, p in sorted((-n, p) for p, n in best.items())[:3]]


def test_diagnosis_falls_back_step_by_step(spark, store):
    texts, mentions, queries, frames = store
    vector = queries[0][1]
    requests = [(1, 0, vector), (2, 0, None), (3, 7, vector), (4, 6, None), (5, 55, vector), (6, None, vector)]
    rows = advice.diagnose_issue_df(spark.createDataFrame(requests, "request_id long, product_id long, embedding array<float>"), k=5, **frames).collect()
    by = {}
    for r in sorted(rows, key=lambda r: r["place"]):
        by.setdefault((r["request_id"], r["answered_by"]), []).append(r["text_id"] if r["text_id"] is not None else r["text"])
    near = sorted((-cosine(vector, v), i) for i, p, _, v in texts if p == 0 and v and cosine(vector, v) > 0.3)[:5]
    assert by.pop((1, "passages")) == [i for _, i in near]
    assert by.pop((4, "documents")) == [i for i, p, _, _ in texts if p == 6][:5]
    assert set(by.pop((2, "entities"))) == {"Symptom: torn", "Symptom: wet", "Solution: dry it"}
    named = {(m[2], m[3]) for m in mentions if texts[m[0]][1] == 7 and m[2] != "Feature"}
    assert set(by.pop((3, "entities"), [])) == {f"{k}: {n}" for k, n in named}
    assert not by or set(by) == {(3, "documents")}


def test_similar_traces_of_one_busy_user(spark):
    rng = np.random.default_rng(9)
    start = dt.datetime(2024, 1, 1)
    rows = [(i, None if i % 29 == 0 else i % 7 // 6, start + dt.timedelta(minutes=int(rng.integers(300))), f"task {i}", "done", [True, False, None][int(rng.integers(3))],
             [(None, f"act {i}", None)], rng.normal(size=3).round(3).tolist()) for i in range(400)]
    traces = spark.createDataFrame(rows, "trace_id long, user_id long, started_at timestamp, task string, outcome string, success boolean, "
                                         "steps array<struct<thought string, action string, observation string>>, task_embedding array<float>")
    got = {}
    for r in advice.similar_traces_df(traces, traces.filter("success is null")).collect():
        assert r["steps"][0]["action"] == f"act {r['similar_id']}"
        got[r["trace_id"], r["place"]] = r["similar_id"]
    want = {}
    for i, user, at, _, _, success, _, vector in rows:
        if success is None and user is not None:
            near = sorted((-cosine(vector, r[7]), r[0]) for r in rows if r[5] and r[1] == user and r[2] < at and cosine(vector, r[7]) >= 0)
            want |= {(i, n): j for n, (_, j) in enumerate(near[:3], 1)}
    assert got == want
