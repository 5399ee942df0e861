"""The answer cache and basket analysis against plain Python. All tasks and orders here are made up for the tests."""

from __future__ import annotations

import datetime as dt
import itertools
import random
import uuid
from collections import Counter

from graphloom.plans.retail.baskets import bought_together_df
from graphloom.plans.supply.gold import supplier_risk
from graphloom.session import table_path
from graphloom.streaming.answers import TRACES, run_answer_cache

START = dt.datetime(2024, 1, 1)


def replay(traces):
    """One task after the other, as the assistant meets them."""
    cache, answers = {}, {}
    for trace_id, at, task, outcome in sorted(traces, key=lambda t: (t[1], t[0])):
        key = task.strip().lower()
        entry = cache.get(key)
        if entry and at - entry["at"] <= dt.timedelta(hours=24):
            entry["hits"] += 1
            answers[trace_id] = (True, entry["id"], entry["hits"])
        else:
            answers[trace_id] = (False, None, 0)
            if outcome is not None:
                cache[key] = {"id": trace_id, "at": at, "hits": 0}
    return answers, {key: (e["id"], e["hits"]) for key, e in cache.items()}


def test_cache_equals_replay_over_restarts_and_late_tasks(spark):
    rng = random.Random(8)
    tasks = ["Fix the lamp"] * 12 + ["fix the LAMP \n", "find a tent", "dry a valve"]
    traces = [(i, START + dt.timedelta(minutes=rng.choice([0, 30, 1440, rng.randrange(14_000)]) + 1440 * rng.randrange(3)), rng.choice(tasks),
               rng.choice([None, "done"])) for i in range(900)]
    root = table_path(spark, f"answers-test/{uuid.uuid4().hex}")
    for batch in range(3):  # the first files hold tasks of any time, so later ones are late
        spark.createDataFrame(traces[batch::3], TRACES).coalesce(2).write.mode("append").parquet(f"{root}/landing")
        answers = run_answer_cache(spark, f"{root}/landing", f"{root}/state", max_files_per_trigger=1)
    again = run_answer_cache(spark, f"{root}/landing", f"{root}/state")
    want, cache = replay(traces)
    assert {r["trace_id"]: tuple(r)[1:] for r in answers.collect()} == want
    assert {r["trace_id"]: tuple(r)[1:] for r in again.collect()} == want and again.count() == len(traces)
    assert {r["task"]: (r["answer_trace_id"], r["hit_count"]) for r in spark.read.parquet(f"{root}/state/cache").collect()} == cache


def test_bought_together_with_a_very_large_order(spark):
    rng = random.Random(3)
    lines = [(o, rng.randrange(40)) for o in range(120) for _ in range(rng.randrange(1, 6))]
    lines += [(1000 + o, p) for o in range(2) for p in range(60) if (p + o) % 5] + [(None, 1), (3, None), (5000, 999)]
    baskets = {}
    for o, p in lines:
        if o is not None and p is not None:
            baskets.setdefault(o, set()).add(p)
    own = Counter(p for b in baskets.values() for p in b)
    common = Counter(pair for b in baskets.values() for pair in itertools.permutations(b, 2))
    want = set()
    for p in own:
        ranked = sorted((-n, q) for (a, q), n in common.items() if a == p)[:5]
        want |= {(p, q, -n, -n / own[p], i) for i, (n, q) in enumerate(ranked, 1)}
    table = spark.createDataFrame(lines, "order_id long, product_id long")
    assert {tuple(r) for r in bought_together_df(table, large_order=20).collect()} == want
    assert bought_together_df(table.limit(0)).count() == 0


def test_risk_score_rounds_half_up(spark, sf001):
    """0.066 * 40 + 1/7 * 35 + 3/8 * 25 is 17.015."""
    row = supplier_risk(spark, sf001).filter("supplier_id = 'SUP-000007'").first()
    assert (float(row["reliability_score"]), row["risk_score"]) == (0.934, 17.02)
