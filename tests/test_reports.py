"""Review queues, searches and merged lists on small tables with known answers."""

from __future__ import annotations

import json
import os
import uuid

from graphloom.plans.fraud import analytics, gates, gold
from graphloom.plans.retail.catalog import merge_product_results_df
from graphloom.session import table_path


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_merged_results_keep_each_products_first_row(spark):
    found = spark.createDataFrame([("q", 1, 1), ("q", 2, 3), ("r", 2, 1)], "query string, product_id long, result_rank int")
    related = spark.createDataFrame([(1, 2, 1), (1, 7, 2), (2, 7, 1), (2, 8, 2), (2, 1, 3)],
                                    "product_id long, related_id long, rel_rank int")
    assert rows(merge_product_results_df(found, related)) == [
        ("q", 1, 1, "search", None), ("q", 2, 2, "search", None), ("q", 3, 7, "related", 1), ("q", 4, 8, "related", 2),
        ("r", 1, 2, "search", None), ("r", 2, 7, "related", 2), ("r", 3, 8, "related", 2), ("r", 4, 1, "related", 2)]


def test_ring_volumes_and_running_shares(spark):
    members = spark.createDataFrame([(1, 10), (2, 10), (3, 20), (4, 30)], "account_id long, community_id long")
    rings = spark.createDataFrame([(10, 2, True), (20, 1, True), (30, 1, False), (40, 5, True)],
                                  "community_id long, member_count long, is_ring_candidate boolean")
    payments = spark.createDataFrame([(1, 1.0), (2, 1.0), (3, 4.0), (4, 1.0), (9, 1.0)], "account_id long, amount double")
    assert rows(analytics.ring_volume_queue_df(members, rings, payments)) == [
        (10, 2, 2.0, 0.25, 2, 0.75), (20, 1, 4.0, 0.5, 1, 0.5), (40, 5, 0.0, 0.0, 3, 0.75)]


def test_account_search_by_risk_and_by_hub_role(spark):
    table = spark.createDataFrame([(1, 2.0, None, 0, 5, "high"), (2, 1.0, 9.0, 3, None, "low"), (3, 0.5, 1.0, 2, 5, "low")],
                                  "account_id long, risk_score double, betweenness_centrality double, "
                                  "distinct_counterparty_count long, community_id long, fraud_risk_tier string")
    assert rows(gold.account_search_df(table, k=2)) == [(1, 2.0, 1.0, "High", 1, 5, "high", 1), (2, 1.0, 0.5, "Medium", 3, None, "low", 2)]
    assert rows(gold.account_search_df(table, "hub", k=2)) == [(2, 1.0, 1.0, "High", 3, None, "low", 1), (3, 0.5, 0.5, "Medium", 2, 5, "low", 2)]


def test_most_similar_pairs_first(spark):
    pairs = spark.createDataFrame([(1, 3, .5, True), (1, 2, .5, False), (2, 3, .1, False)],
                                  "account_id_a long, account_id_b long, similarity_score double, same_community boolean")
    tiers = spark.createDataFrame([(1, "high"), (2, "low")], "account_id long, fraud_risk_tier string")
    assert rows(analytics.pair_review_queue_df(pairs, tiers, k=2)) == [(1, 2, .5, False, "high", "low", 1), (1, 3, .5, True, "high", None, 2)]


def test_ego_network_lists_receivers_and_merchants(spark):
    seeds = spark.createDataFrame([(1,), (5,)], "account_id long")
    edges = spark.createDataFrame([(1, 2, 3, 9.0), (1, 1, 1, 1.0), (2, 1, 1, 1.0)],
                                  "src_account_id long, dst_account_id long, transfer_count long, total_amount double")
    payments = spark.createDataFrame([(1, 7, 2.0), (1, 7, 3.0), (2, 7, 1.0)], "account_id long, merchant_id long, amount double")
    assert rows(analytics.ego_network_df(seeds, edges, payments)) == [(1, "TRANSACTED_WITH", 7, 2, 5.0), (1, "TRANSFERRED_TO", 2, 3, 9.0)]


def test_each_ring_has_its_own_export_folder(spark):
    members = spark.createDataFrame([(1, 10), (2, 10), (3, 20)], "account_id long, community_id long")
    payments = spark.createDataFrame([(1, 7, 2.0)], "account_id long, merchant_id long, amount double")
    merchants = spark.createDataFrame([(7, "shop")], "merchant_id long, merchant_name string")
    edges = spark.createDataFrame([(1, 2, 1), (2, 3, 1)], "src_account_id long, dst_account_id long, transfer_count long")
    root = table_path(spark, uuid.uuid4().hex)
    gold.write_ring_exports(members, members.select("community_id").distinct(), payments, merchants, edges, root)
    path = root.removeprefix("file:")
    assert sorted(os.listdir(f"{path}/community_id=10")) == ["table=accounts", "table=edges", "table=merchants", "table=payments"]
    assert os.listdir(f"{path}/community_id=20") == ["table=accounts"]
    assert json.loads(spark.read.text(f"{root}/community_id=10/table=edges").first().value) == {
        "dst_account_id": 2, "src_account_id": 1, "transfer_count": 1}


def test_drift_baseline_belongs_to_its_data_folder(spark, sf001, monkeypatch):
    metrics = lambda v: spark.createDataFrame([("m", v)], "metric string, value double")
    monkeypatch.setattr(gates, "metric_drift_df", lambda baseline, current, pct: baseline.crossJoin(current.toDF("n", "now")))
    folder = f"{sf001}/"
    for value, kept in ((1.0, 1.0), (2.0, 1.0)):
        monkeypatch.setattr(gates, "run_metrics_df", lambda d: metrics(value))
        assert gates.metric_drift(spark, folder).first().value == kept


def test_cross_ring_pairs_are_drawn_with_replacement(spark):
    payments = spark.createDataFrame([(a, m) for a in range(6) for m in ((1, 2) if a < 3 else (1, 3))], "account_id long, merchant_id long")
    rings = spark.createDataFrame([(1, [0, 1, 2])], "ring_id long, account_ids array<long>")
    row = gates.cohort_jaccard_df(payments, rings, payments.select("account_id").distinct()).first()
    assert row["within"] == 1.0 and abs(row["cross"] - 1 / 3) < 1e-9 and row["passed"]
