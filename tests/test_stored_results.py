"""Tables that jobs store beside what they return are there and hold what they should. All accounts and events here are made up for the tests."""

from __future__ import annotations

import datetime as dt
import random

from graphloom.plans.fraud.gold import write_capped_subgraph
from graphloom.plans.retail.memory import user_preferences
from graphloom.session import output_root


def test_members_and_links_of_a_display(spark):
    rng = random.Random(2)
    accounts = [(i, i % 3, float(rng.randrange(5))) for i in range(60)]
    gold = spark.createDataFrame(accounts, "account_id long, community_id long, risk_score double")
    rings = spark.createDataFrame([(0, True), (1, False), (2, True)], "community_id long, is_ring_candidate boolean")
    pairs = [(a, b, round(rng.random(), 3)) for a in range(60) for b in range(a + 1, 60) if rng.random() < 0.3]
    members, links = write_capped_subgraph(gold, rings, spark.createDataFrame(pairs, "account_id_a long, account_id_b long, similarity_score double"), n=8)
    shown = {c: sorted((-s, a) for a, k, s in accounts if k == c)[:8] for c in (0, 2)}
    assert {(r.community_id, r.place, r.account_id) for r in members.collect()} == {(c, i, a) for c, own in shown.items() for i, (_, a) in enumerate(own, 1)}
    ids = {a: c for c, own in shown.items() for _, a in own}
    assert {tuple(r) for r in links.collect()} == {(ids[a], a, b, s) for a, b, s in pairs if a in ids and ids.get(b) == ids[a]}


def test_preferences_are_stored(spark, tmp_path):
    day = lambda n: dt.datetime(2024, 1, n)
    events = [(1, 7, "colour", 1.0, day(1)), (2, 7, "colour", 2.0, day(2)), (3, 7, "size", 5.0, day(1)), (4, None, "size", 5.0, day(1))]
    spark.createDataFrame(events, "event_id long, user_id long, event_type string, value double, ts timestamp").write.parquet(f"{tmp_path}/events.parquet")
    listed = {(r.user_id, r.preference) for r in user_preferences(spark, str(tmp_path)).collect()}
    assert listed == {(7, "colour: 2.0"), (7, "size: 5.0")}
    stored = spark.read.parquet(f"{output_root(spark)}/user_preferences/*")
    assert {(7, "colour", "2.0"), (7, "size", "5.0")} <= {tuple(r)[:3] for r in stored.collect()}
