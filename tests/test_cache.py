"""Answer-cache lookups: key normalisation, freshness, hit counts and eviction."""

from __future__ import annotations

import datetime as dt

from graphloom.plans.supply.cache import lookup_fresh


def test_lookup_fresh(spark):
    now = dt.datetime(2024, 6, 1, 12, 0, 0)
    # made-up cached questions and answers for this test
    store = spark.createDataFrame([
        ("which suppliers are late?", "sql", None, '{"rows": 3}', now - dt.timedelta(hours=2), 24, 5),
        ("old question", "sql", None, '{"rows": 1}', now - dt.timedelta(hours=30), 24, 0),
        ("broken", "graph", None, "{not json", now, 24, 9),
    ], "question_text string, query_type string, subgraph_type string, result_json string, computed_at timestamp, "
       "ttl_hours int, hit_count long")
    store = store.selectExpr("sha2(lower(question_text), 256) as question_hash", "*")
    requests = spark.createDataFrame([(1, "  Which Suppliers are LATE?\n"), (2, "old question"), (3, "broken"),
                                      (4, "which suppliers are late?")], "request_id long, question_text string")
    answers, nxt = lookup_fresh(requests, store, now)
    hits = {r["request_id"]: r["hit"] for r in answers.collect()}
    assert hits == {1: True, 2: False, 3: False, 4: True}
    counts = {r["question_text"]: r["hit_count"] for r in nxt.collect()}
    assert counts == {"which suppliers are late?": 7, "old question": 0}
