"""The whole fraud enrichment job and its final gates.

read -> transfer edges -> PageRank, Louvain, sampled betweenness, merchant
similarity -> activity features -> three gold tables -> gates. Intermediate
graph scores are checkpointed once and reused by every later step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from graphloom.operators.graph import arcs_both_ways, union_all
from graphloom.operators.loop import cut
from graphloom.operators.louvain import louvain
from graphloom.plans.fraud.gates import _gate_row, known_ring_members, score_separation_df
from graphloom.plans.fraud.gold import (GOLD_ACCOUNTS_SCHEMA, RING_MAX_SIZE, RING_MIN_SIZE, FraudData,
                                        community_members, gold_accounts_df, ring_anchor_map_df,
                                        ring_communities_df, ring_topology_df, similarity_pairs_df)
from graphloom.sources.tables import write_named


def louvain_communities_df(accounts: DataFrame, edges: DataFrame) -> DataFrame:
    """Louvain communities on the undirected transfer graph: ``(account_id, community_id)``."""
    arcs = arcs_both_ways(edges, "src_account_id", "dst_account_id")
    lv = louvain(accounts.select(F.col("account_id").alias("id")), arcs)
    return lv.select(F.col("id").alias("account_id"), F.col("community").cast("bigint").alias("community_id"))


def gold_checks_df(gold: DataFrame, ring_comms: DataFrame, pairs: DataFrame, ring_truth: DataFrame,
                   accounts: DataFrame) -> DataFrame:
    """Gate the three gold tables against planted truth; rows ``(check, measured, threshold, passed)``."""
    rm = known_ring_members(ring_truth, accounts)
    g = gold.select("account_id", "community_id", "fraud_risk_tier", "inbound_transfer_events", "txn_count_30d",
                    "distinct_merchant_count_30d", "distinct_counterparty_count")
    cand = ring_comms.filter(F.col("is_ring_candidate"))
    n_rings = rm.select("ring_id").distinct().count()
    cont = rm.join(g.filter(F.col("community_id").isNotNull()), "account_id").groupBy("ring_id", "community_id").agg(
        F.count(F.lit(1)).alias("n"))
    rsize = rm.groupBy("ring_id").agg(F.count(F.lit(1)).alias("rsize"))
    dom = (rsize.join(cont.groupBy("ring_id").agg(F.max("n").alias("best")), "ring_id", "left")
           .agg(F.avg(F.coalesce("best", F.lit(0)) / F.col("rsize")).alias("m")))
    tier = (rm.select("account_id").distinct().join(g, "account_id")
            .agg(F.avg(F.when(F.col("fraud_risk_tier") == "high", 1.0).otherwise(0.0)).alias("m")))
    members = rm.select("account_id").distinct().withColumn("ring_member", F.lit(True))
    top = (cand.join(members.withColumnRenamed("account_id", "top_account_id"), "top_account_id", "left")
           .agg(F.avg(F.when(F.col("ring_member"), 1.0).otherwise(0.0)).alias("m")))
    ra = rm.select(F.col("account_id").alias("account_id_a"), "ring_id")
    rb = rm.select(F.col("account_id").alias("account_id_b"), "ring_id")
    same_ring = pairs.join(ra, "account_id_a").join(rb, ["account_id_b", "ring_id"]).select(
        "account_id_a", "account_id_b", "same_community").distinct()
    pair_share = same_ring.agg(F.avg(F.when(F.col("same_community"), 1.0).otherwise(0.0)).alias("m"))
    shape = cand.agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(F.when(F.col("member_count").between(RING_MIN_SIZE, RING_MAX_SIZE), 1.0).otherwise(0.0)).alias("size"),
        F.avg(F.when(F.col("total_volume_usd") > 0, 1.0).otherwise(0.0)).alias("vol"),
        F.avg(F.when(F.col("topology").isin("star", "mesh", "chain"), 1.0).otherwise(0.0)).alias("topo"),
        F.avg(F.when(F.coalesce(F.size("anchor_merchant_categories") == 4, F.lit(False)), 1.0).otherwise(0.0))
        .alias("anchors"))
    counts = g.agg(F.least(*[F.min(c) for c in ("inbound_transfer_events", "txn_count_30d",
                                                 "distinct_merchant_count_30d", "distinct_counterparty_count")])
                   .alias("m"))
    return union_all([
        shape.select(*_gate_row("candidate_count", F.col("n"), float(n_rings), F.col("n") >= n_rings)),
        dom.select(*_gate_row("ring_dominance", F.col("m"), 0.8, F.col("m") >= 0.8)),
        shape.select(*_gate_row("candidate_size", F.col("size"), 1.0, F.col("size") >= 1.0)),
        tier.select(*_gate_row("high_tier_share", F.col("m"), 0.95, F.col("m") >= 0.95)),
        top.select(*_gate_row("top_account_in_ring", F.col("m"), 1.0, F.col("m") >= 1.0)),
        pair_share.select(*_gate_row("same_community_pairs", F.col("m"), 0.95, F.col("m") >= 0.95)),
        shape.select(*_gate_row("positive_volume", F.col("vol"), 1.0, F.col("vol") >= 1.0)),
        shape.select(*_gate_row("valid_topology", F.col("topo"), 1.0, F.col("topo") >= 1.0)),
        shape.select(*_gate_row("four_anchors", F.col("anchors"), 1.0, F.col("anchors") >= 1.0)),
        counts.select(*_gate_row("non_negative_counts", F.col("m"), 0.0, F.col("m") >= 0)),
    ])


def build_gold(d: FraudData, communities: DataFrame, with_betweenness: bool = True,
               write: bool = True) -> dict[str, DataFrame]:
    """The three gold tables for a community assignment (written when ``write``)."""
    members = cut(community_members(communities, d.accounts))
    gold = gold_accounts_df(d.accounts, d.risk, d.max_similarity, d.activity, members,
                            d.betweenness if with_betweenness else None)
    gold = write_named(gold, "gold_accounts", schema=GOLD_ACCOUNTS_SCHEMA, cluster_by=["community_id"]) if write \
        else cut(gold)
    pairs = similarity_pairs_df(d.similarity, members)
    topo = ring_topology_df(members, d.transfers)
    anchors = ring_anchor_map_df(members, d.ring_truth)
    comms = ring_communities_df(gold, d.transfers, topo, anchors)
    if write:
        pairs = write_named(pairs, "gold_account_similarity_pairs")
        comms = write_named(comms, "gold_fraud_ring_communities")
    return {"gold_accounts": gold, "similarity_pairs": pairs, "ring_communities": comms, "members": members}


def fraud_enrichment(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whole fraud job: graph scores, Louvain communities, three gold tables and gates.

    Returns the gate rows; the gold tables and the gate table are written under
    the session's output root.
    """
    d = FraudData(spark, base_dir)
    communities = cut(louvain_communities_df(d.accounts, d.edges))
    out = build_gold(d, communities)
    gates = union_all([
        gold_checks_df(out["gold_accounts"], out["ring_communities"], out["similarity_pairs"], d.ring_truth,
                       d.accounts),
        score_separation_df(out["gold_accounts"], d.labels),
    ])
    return write_named(gates, "fraud_gates")


def account_communities(spark: SparkSession, base_dir: str) -> DataFrame:
    """Louvain communities of accounts on the undirected transfer graph."""
    d = FraudData(spark, base_dir)
    return louvain_communities_df(d.accounts, d.edges)


CASE_COLUMNS = ["account_id", "community_id", "risk_score", "similarity_score", "community_size",
                "community_risk_rank", "inbound_transfer_events", "txn_count_30d", "distinct_merchant_count_30d",
                "distinct_counterparty_count", "fraud_risk_tier"]


def case_extract_df(gold: DataFrame, ring_comms: DataFrame, pairs: DataFrame, community_ids: DataFrame,
                    account_ids: DataFrame, max_pairs: int = 2000) -> dict[str, DataFrame]:
    """Resolve chosen communities and accounts to a case and cut its gold rows.

    ``community_ids(community_id)`` and ``account_ids(account_id)`` hold the
    request; accounts without a community and unknown ids select nothing.
    """
    via_accounts = (gold.join(account_ids.select("account_id"), "account_id", "left_semi")
                    .filter(F.col("community_id").isNotNull()).select("community_id"))
    case = community_ids.select(F.col("community_id").cast("bigint")).unionByName(via_accounts).distinct()
    accts = gold.join(case, "community_id", "left_semi").select(*CASE_COLUMNS)
    comms = ring_comms.join(case, "community_id", "left_semi")
    members = accts.select("account_id")
    touching = (pairs.join(members.withColumnRenamed("account_id", "account_id_a"), "account_id_a", "left_semi")
                .unionByName(pairs.join(members.withColumnRenamed("account_id", "account_id_b"), "account_id_b",
                                        "left_semi")).distinct())
    top_pairs = touching.orderBy(F.col("similarity_score").desc(), F.col("account_id_a").asc(),
                                 F.col("account_id_b").asc()).limit(max_pairs)
    return {"accounts": accts, "communities": comms, "pairs": top_pairs}


def write_case(case: dict[str, DataFrame], name: str = "case") -> DataFrame:
    """Write the case tables and check that community totals reconcile with the case accounts."""
    accts = write_named(case["accounts"], f"{name}_accounts")
    comms = write_named(case["communities"], f"{name}_ring_communities")
    write_named(case["pairs"], f"{name}_similarity_pairs")
    per = accts.groupBy("community_id").agg(F.count(F.lit(1)).alias("n"))
    bad = comms.join(per, "community_id", "left").filter(F.coalesce(F.col("n"), F.lit(0)) != F.col("member_count"))
    if bad.limit(1).count() > 0:
        raise ValueError("case extract: community member counts do not reconcile with the case accounts")
    return accts
