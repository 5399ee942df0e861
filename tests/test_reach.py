"""Searches over any number of steps against plain Python on small random graphs."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from graphloom.operators.reach import on_cycle
from graphloom.plans.fraud.trail import money_trail_df


def nearest(arcs, seeds):
    """Fewest arcs from any seed to each node."""
    hops, front = dict.fromkeys(seeds, 0), set(seeds)
    while front:
        front = {d for s, d in arcs if s in front} - hops.keys()
        hops.update(dict.fromkeys(front, max(hops.values()) + 1))
    return hops


def random_arcs(seed, nodes=40, n=55):
    """Mostly from larger to smaller numbers, with a few arcs back and to the node itself."""
    rnd = random.Random(seed)
    arcs = set()
    for _ in range(n):
        a, b = rnd.randrange(nodes), rnd.randrange(nodes)
        arcs.add((f"p{a:02}", f"p{b:02}") if rnd.random() < 0.15 else (f"p{max(a, b):02}", f"p{min(a, b):02}"))
    return sorted(arcs)


def circular(arcs):
    return {(s, d) for s, d in arcs if s in nearest(arcs, {d})}


@pytest.mark.parametrize("seed", [1, 2])
def test_arcs_on_cycles(spark, seed):
    arcs = random_arcs(seed) + [("x1", "x2"), ("x2", "x3"), ("x3", "x1"), ("x3", "x4"), ("x4", "x5"), ("x5", "x4")]
    got = on_cycle(spark.createDataFrame(arcs + [("x1", None)], "src string, dst string")).collect()
    assert sorted(map(tuple, got)) == sorted(circular(arcs))


@pytest.mark.parametrize("seed", [5, 6, 7])
def test_money_trail(spark, seed):
    rnd, start, hour = random.Random(seed), dt.datetime(2024, 1, 1), dt.timedelta(hours=1)
    # whole hours, so that many transfers are exactly one pause apart or at the same time
    rows = [(i, rnd.randrange(30), rnd.randrange(30), float(rnd.randrange(6)), start + rnd.randrange(240) * hour) for i in range(220)]
    fraud, gap = {0, 1}, 24 * hour
    valid = [r for r in rows if r[1] != r[2] and r[3] > 0]
    steps = {r[0]: 1 for r in valid if r[1] in fraud}
    front, level = [r for r in valid if r[1] in fraud], 1
    while front:
        level += 1
        front = [r for r in valid if r[0] not in steps and any(f[2] == r[1] and f[4] < r[4] <= f[4] + gap for f in front)]
        steps.update({r[0]: level for r in front})
    want = {}
    for account in {r[2] for r in valid if r[0] in steps} - fraud:
        got = [r for r in valid if r[0] in steps and r[2] == account]
        want[account] = (min(r[4] for r in got), min(steps[r[0]] for r in got), len(got), sum(r[3] for r in got))
    transfers = spark.createDataFrame([(*r[:4], r[4].isoformat(" ")) for r in rows],
                                      "link_id long, src_account_id long, dst_account_id long, amount double, at string")
    labels = spark.createDataFrame([(a, a in fraud) for a in range(20)] + [(25, None)], "account_id long, is_fraud boolean")
    result = money_trail_df(transfers.selectExpr("*", "cast(at as timestamp) transfer_timestamp"), labels)
    rows = result.selectExpr("account_id", "cast(first_reached_at as string)", "min_steps", "trail_transfers", "trail_amount").collect()
    assert {r[0]: (dt.datetime.fromisoformat(r[1]), *r[2:]) for r in rows} == want
    assert max(steps.values()) > 2
