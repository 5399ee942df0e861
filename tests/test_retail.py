"""Catalogue search, chunking, vector and keyword retrieval, logs: small inputs with known answers."""

from __future__ import annotations

import math
import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from graphloom.plans.retail.catalog import merge_product_results_df, search_products_df
from graphloom.plans.retail.knowledge import (BLOCK_ROWS, _best_documents, _highest, _meeting_blocks, bm25_search_df,
                                              chunk_documents_df, cosine_top_k, embed_df)
from graphloom.plans.retail.memory import json_object_keys_strict, response_leak_check_df, tool_timeline_df


def test_search_matches_substrings_of_any_length(spark):
    products = spark.createDataFrame(
        [(1, "Red Widget", 10.0), (2, "tired gizmo", 2000.0), (3, "BLUE widget", None), (4, None, 5.0),
         (5, "ab", 1.0), (6, "xaby", 1.0)],
        "product_id long, name string, price double")
    queries = spark.createDataFrame([("red",), ("widget",), ("a",), ("ab",), ("zzzz",)], "query string")
    got = {(r["query"], r["product_id"], r["result_rank"]) for r in search_products_df(products, queries).collect()}
    # product 2 matches 'red' but is filtered by price after ranking; product 3 has no price
    assert got == {("red", 1, 1), ("widget", 1, 1), ("a", 5, 1), ("a", 6, 2), ("ab", 5, 1), ("ab", 6, 2)}


def test_merged_search_brings_no_table_to_one_machine(spark, tmp_path, broadcasts):
    spark.createDataFrame([(1, "red widget", 10.0), (2, "gizmo", 20.0)], "product_id long, name string, price double").write.parquet(f"{tmp_path}/p")
    spark.createDataFrame([(1, 2, 1)], "product_id long, related_id long, rel_rank int").write.parquet(f"{tmp_path}/r")
    spark.createDataFrame([("red",), ("widget",)], "query string").write.parquet(f"{tmp_path}/q")
    found = search_products_df(spark.read.parquet(f"{tmp_path}/p"), spark.read.parquet(f"{tmp_path}/q"))
    merged = merge_product_results_df(found, spark.read.parquet(f"{tmp_path}/r"))
    assert broadcasts(merged) == 0
    assert {(r["query"], r["product_id"], r["origin"]) for r in merged.collect()} == {
        ("red", 1, "search"), ("red", 2, "related"), ("widget", 1, "search"), ("widget", 2, "related")}


def test_chunks_overlap_and_link(spark):
    text = "".join(chr(0x4E00 + i % 50) for i in range(2100))  # code points beyond ASCII
    docs = spark.createDataFrame([(1, text), (2, "short")], "doc_id long, text string")
    rows = sorted((r["doc_id"], r["chunk_index"], r["chunk_text"], r["next_chunk_index"])
                  for r in chunk_documents_df(docs).collect())
    assert [(d, i, n) for d, i, _, n in rows] == [(1, 0, 1), (1, 1, 2), (1, 2, None), (2, 0, None)]
    assert rows[0][2] == text[:1000] and rows[1][2] == text[800:1800] and rows[2][2] == text[1600:]


def test_cosine_top_k_matches_numpy(spark):
    rng = np.random.default_rng(3)
    vecs = rng.normal(size=(40, 8))
    vecs[5] = vecs[4]                                    # exact duplicate: a tie broken by id
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(vecs)]
    rows.append((99, [0.0] * 8))                         # zero vector: left out
    items = spark.createDataFrame(rows, "id long, vec array<double>")
    got = {}
    for r in cosine_top_k(items, k=3, block_rows=7).collect():
        got.setdefault(r["qid"], []).append((r["rank"], r["id"]))
    unit = vecs / np.linalg.norm(vecs, axis=1, keepdims=True)
    sims = np.round(unit @ unit.T, 12)
    for q in range(40):
        order = sorted((-sims[q, j], j) for j in range(40) if j != q)[:3]
        assert [j for _, j in sorted(got[q])] == [j for _, j in order]
    assert 99 not in got


def test_thousands_of_vectors_are_sent_once_to_meet(spark):
    items = spark.range(5000).select("id", F.array(F.lit(1.0), F.col("id").cast("double")).alias("vec"))
    assert _meeting_blocks(items, items.withColumnRenamed("id", "qid"), BLOCK_ROWS).count() == 2 * 5000


def test_highest_values_of_a_row_match_a_full_sort():
    rng = np.random.default_rng(4)
    values = np.round(rng.normal(size=(30, 1000)), 1)    # many ties
    values[0, 3:] = -np.inf
    ids = rng.permutation(1000)
    row, col, value = _highest(values, ids, 4, 12)
    for r in range(30):
        order = [c for c in np.lexsort((ids, -values[r])) if np.isfinite(values[r, c])][:4]
        assert list(col[row == r]) == order and list(value[row == r]) == list(values[r, order])


def _bm25_brute(docs, queries, k1=1.2, b=0.75, k=10):
    import regex
    tok = {d: [t.lower() for t in regex.findall(r"[\p{L}\p{N}]+", text)] for d, text in docs}
    n = len(tok)
    avg = sum(len(v) for v in tok.values()) / n
    df = {}
    for v in tok.values():
        for t in set(v):
            df[t] = df.get(t, 0) + 1
    out = {}
    for qid, text in queries:
        terms = {t.lower() for t in regex.findall(r"[\p{L}\p{N}]+", text)}
        scores = []
        for d, v in tok.items():
            s = 0.0
            for t in terms:
                tf = v.count(t)
                if tf:
                    idf = math.log(1 + (n - df[t] + 0.5) / (df[t] + 0.5))
                    s += idf * tf * (k1 + 1) / (tf + k1 * (1 - b + b * len(v) / avg))
            if s > 0:
                scores.append((-s, d))
        out[qid] = [d for _, d in sorted(scores)[:k]]
    return out


def test_bm25_matches_brute_force(spark):
    rng = random.Random(5)
    words = ["alpha", "Beta", "gamma", "délta", "eps", "zeta", "eta", "theta", "42", "iota"]
    docs = [(i, " ".join(rng.choice(words) for _ in range(rng.randrange(1, 30)))) for i in range(30)]
    queries = [(q, " ".join(rng.choice(words) for _ in range(3))) for q in range(5)]
    d = spark.createDataFrame(docs, "doc_id long, text string")
    q = spark.createDataFrame(queries, "item_id long, text string")
    got = {}
    for r in bm25_search_df(d, q).collect():
        got.setdefault(r["item_id"], []).append((r["hit_rank"], r["doc_id"]))
    want = _bm25_brute(docs, queries)
    for qid, lst in want.items():
        assert [doc for _, doc in sorted(got.get(qid, []))] == lst


def test_only_the_best_documents_of_a_block_are_handed_on():
    docs = pd.DataFrame({"id": [3, 3, 1, 2, 4], "term": ["a", "b", "a", "a", "c"], "w": [1.0, 0.5, 1.0, 1.0, 9.0]})
    asked = pd.DataFrame({"qid": [7, 7, 8], "term": ["b", "a", "a"], "w": [2.0, 1.0, 3.0]})
    got = _best_documents(docs, asked, 2)
    assert [*zip(got["qid"], got["id"], got["score"])] == [(7, 3, 2.0), (7, 1, 1.0), (8, 1, 3.0), (8, 2, 3.0)]


def test_tool_timeline_parses_and_drops_secret_keys(spark):
    # made-up event payloads, including credential-like keys, for this test
    rows = [(1, 7, "2024-01-01 00:00:02", "call", '{"b": 1, "Api_Token": "x", "a": {"c": 2}}'),
            (2, 7, "2024-01-01 00:00:01", "call", "not json"),
            (3, 7, "2024-01-01 00:00:01", "call", "[1, 2]"),
            (4, 8, "2024-01-01 00:00:05", "call", None),
            (5, 8, "2024-01-01 00:00:06", "call", '{"x": 1} trailing'),
            (6, None, "2024-01-01 00:00:06", "call", None), (7, None, "2024-01-01 00:00:01", "call", "{}"),
            (8, 0, "2024-01-01 00:00:03", "call", None)]
    df = spark.createDataFrame(rows, "event_id long, user_id long, ts string, event_type string, props string")
    df = df.selectExpr("event_id", "user_id", "cast(ts as timestamp) as ts", "event_type", "props")
    got = {r["event_id"]: (r["seq"], r["is_json"], r["safe_keys"], r["dropped_keys"])
           for r in tool_timeline_df(df).collect()}
    assert got == {1: (3, True, ["a", "b"], 1), 2: (1, False, None, 0), 3: (2, False, None, 0),
                   4: (1, False, None, 0), 5: (2, False, None, 0), 6: (2, False, None, 0), 7: (1, True, [], 0),
                   8: (1, False, None, 0)}


def test_leak_markers_in_order(spark):
    # made-up assistant replies containing credential markers, for this test
    rows = [(1, 1, "assistant", "Use Bearer abc and ACCESS_TOKEN=1"), (1, 2, "user", "authorization: x"),
            (2, 1, "assistant", None), (2, 2, "assistant", "all clear")]
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    got = {(r["conv_id"], r["turn"]): (r["markers"], r["passed"]) for r in response_leak_check_df(df).collect()}
    assert got == {(1, 1): (["bearer ", "access_token"], False), (2, 1): ([], True), (2, 2): ([], True)}


def test_embeddings_are_unit_length_and_batched(spark):
    df = spark.createDataFrame([(i, f"word{i % 3} other {i}") for i in range(250)] + [(999, "  ")],
                               "id long, text string")
    rows = {r["id"]: r["vector"] for r in embed_df(df, "text", ["id"], batch=100).collect()}
    assert rows[999] is None
    assert all(abs(np.linalg.norm(v) - 1.0) < 1e-5 for k, v in rows.items() if k != 999)
    assert rows[0] == rows[0] and len(rows[0]) == 64


@pytest.mark.parametrize("overlap", [1000, -1])
def test_chunk_rejects_bad_overlap(spark, overlap):
    docs = spark.createDataFrame([(1, "abc")], "doc_id long, text string")
    with pytest.raises(ValueError):
        chunk_documents_df(docs, size=1000, overlap=overlap)


def test_hybrid_search_fuses_by_max_and_keeps_vector_hits(spark):
    from graphloom.plans.retail.knowledge import hybrid_search_df
    docs = spark.createDataFrame([(1, "apple pie"), (2, "banana bread"), (3, "cherry tart")],
                                 "doc_id long, text string")
    queries = spark.createDataFrame([(10, "apple"), (11, "zzz")], "item_id long, text string")
    dv = spark.createDataFrame([(1, [1.0, 0.0]), (2, [0.0, 1.0]), (3, [0.6, 0.8])], "doc_id long, vector array<float>")
    qv = spark.createDataFrame([(10, [0.0, 1.0]), (11, [1.0, 0.0])], "item_id long, vector array<float>")
    rows = {(r["item_id"], r["doc_id"]): r for r in hybrid_search_df(docs, dv, queries, qv, k=2).collect()}
    # query 10: keyword hit doc 1 scales to 1.0, vector best doc 2 scales to 1.0; tie broken by doc id
    assert rows[(10, 1)]["hit_rank"] == 1 and rows[(10, 2)]["hit_rank"] == 2
    assert rows[(10, 1)]["score"] == pytest.approx(1.0) and rows[(10, 2)]["score"] == pytest.approx(1.0)
    # query 11 has no keyword hit but keeps its vector hits
    assert rows[(11, 1)]["hit_rank"] == 1 and rows[(11, 1)]["keyword_score"] is None


def test_preferences_upsert_in_any_order(spark):
    from graphloom.plans.retail.memory import store_preferences, user_preferences_df
    rows = [(1, "color", "red", "2024-01-01 00:00:00"), (1, "color", "blue", "2024-01-03 00:00:00"),
            (1, "size", "M", "2024-01-02 00:00:00"), (2, "color", "green", "2024-01-01 00:00:00")]
    df = spark.createDataFrame(rows, "user_id long, pref_type string, pref_value string, stored_at string")
    df = df.selectExpr("user_id", "pref_type", "pref_value", "cast(stored_at as timestamp) as stored_at")
    first, second = df.filter("stored_at < '2024-01-02'"), df.filter("stored_at >= '2024-01-02'")
    a = store_preferences(store_preferences(None, first), second)
    b = store_preferences(store_preferences(None, second), first)
    got_a = sorted((r["user_id"], r["preference"], r["pref_rank"]) for r in user_preferences_df(a).collect())
    got_b = sorted((r["user_id"], r["preference"], r["pref_rank"]) for r in user_preferences_df(b).collect())
    assert got_a == got_b == [(1, "color: blue", 2), (1, "size: M", 1), (2, "color: green", 1)]


def test_search_messages_matches_brute_force(spark):
    from graphloom.plans.retail.memory import search_messages_df
    rng = np.random.default_rng(8)
    msgs, queries = [], []
    for session in range(3):
        n = 30 if session == 0 else 6                      # one long session spread over blocks
        vecs = rng.normal(size=(n, 4))
        for t in range(n):
            mid = session * 100 + t
            msgs.append((session, t, mid, [float(x) for x in vecs[t]]))
            if t % 2:
                queries.append((mid, session, t, [float(x) for x in vecs[t]]))
    mdf = spark.createDataFrame(msgs, "session long, turn long, msg_id long, vector array<double>")
    qdf = spark.createDataFrame(queries, "qid long, session long, turn long, vector array<double>")
    got = {}
    for r in search_messages_df(mdf, qdf, threshold=0.2, k=3, block_rows=7).collect():
        got.setdefault(r["qid"], []).append((r["hit_rank"], r["msg_id"]))
    for qid, s, t, qv in queries:
        qv = np.array(qv) / np.linalg.norm(qv)
        cands = []
        for ms, mt, mid, mv in msgs:
            if ms == s and mt < t:
                c = round(float(qv @ (np.array(mv) / np.linalg.norm(mv))), 12)
                if c >= 0.2:
                    cands.append((-c, mid))
        want = [mid for _, mid in sorted(cands)[:3]]
        assert [mid for _, mid in sorted(got.get(qid, []))] == want


def test_one_whole_json_object(spark):
    texts = ['{"a":1}', '\n{"a":1}\n', '{"a":1} {"b":2}', '{"a":1}}', '[1]', 'x', None]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, props string")
    keys = df.orderBy("i").select(json_object_keys_strict(df.props).alias("k")).collect()
    assert [r.k for r in keys] == [["a"], ["a"], None, None, None, None, None]
