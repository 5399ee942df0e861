"""Fraud gold layer: similarity, the three gold tables and ring reports.

Community assignments come in as a ``(account_id, community_id)`` table, from
the Louvain detector in the full job or from any other grouping a caller wants
to study. Everything downstream is keyed by community id: per-community
aggregates are partial aggregates, and per-community rankings use window
functions whose top-k filters Spark pushes below the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DateType, DoubleType, IntegerType, LongType, StringType, StructField, StructType
from pyspark.sql.window import Window

from graphloom.functions.ranking import rank_within
from graphloom.operators.betweenness import betweenness, sample_sources
from graphloom.operators.graph import undirected_pairs, union_all
from graphloom.operators.loop import cut
from graphloom.operators.similarity import top_k_overlap
from graphloom.plans.fraud.core import (PAGERANK_CTE, account_activity_df, account_pagerank_df, clean_payments_df, load,
                                        transfer_edges_df)
from graphloom.sources.tables import ring_anchors, ring_members, with_schema, write_named

# Ring rule of the gold account table: a community is a ring candidate when its
# size is within these bounds and its mean PageRank exceeds the threshold.
RING_MIN_SIZE = 50
RING_MAX_SIZE = 200
RING_MIN_MEAN_RISK = 1.0
SIMILARITY_TOP_K = 10
SIMILARITY_DEGREE_CUTOFF = 5
BETWEENNESS_SAMPLES = 1000
BETWEENNESS_SEED = 42

GOLD_ACCOUNTS_SCHEMA = StructType([
    StructField("account_id", LongType(), metadata={"comment": "Account key"}),
    StructField("account_hash", StringType(), metadata={"comment": "Opaque account hash"}),
    StructField("account_type", StringType(), metadata={"comment": "checking, savings or business"}),
    StructField("region", StringType(), metadata={"comment": "Home region of the account"}),
    StructField("balance", DoubleType(), metadata={"comment": "Current balance in USD"}),
    StructField("opened_date", DateType(), metadata={"comment": "Date the account was opened"}),
    StructField("holder_age", IntegerType(), metadata={"comment": "Age of the holder in years"}),
    StructField("risk_score", DoubleType(), metadata={"comment": "Unnormalised PageRank on the undirected transfer graph"}),
    StructField("betweenness_centrality", DoubleType(), metadata={"comment": "Sampled betweenness on the transfer graph"}),
    StructField("community_id", LongType(), metadata={"comment": "Community of the account, NULL if none"}),
    StructField("similarity_score", DoubleType(), metadata={"comment": "Highest merchant-set Jaccard to any account"}),
    StructField("community_size", LongType(), metadata={"comment": "Members of the community"}),
    StructField("community_avg_risk_score", DoubleType(), metadata={"comment": "Mean risk_score of the community"}),
    StructField("community_risk_rank", IntegerType(), metadata={"comment": "Rank in the community by similarity, risk, id"}),
    StructField("inbound_transfer_events", LongType(), metadata={"comment": "Transfer rows received"}),
    StructField("txn_count_30d", LongType(), metadata={"comment": "Payments in the last 30 days"}),
    StructField("distinct_merchant_count_30d", LongType(), metadata={"comment": "Merchants paid in the last 30 days"}),
    StructField("distinct_counterparty_count", LongType(), metadata={"comment": "Accounts transferred with, either way"}),
    StructField("is_ring_community", BooleanType(), metadata={"comment": "Community meets the ring size and risk rule"}),
    StructField("fraud_risk_tier", StringType(), metadata={"comment": "high for ring communities, else low"}),
])


class FraudData:
    """Raw and derived fraud tables of one data folder, each built at most once."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir
        (self.accounts, self.merchants, self.payments, self.transfers) = load(
            spark, base_dir, "accounts", "merchants", "payments", "transfers")
        self._d: dict[str, DataFrame] = {}

    def _get(self, key, build):
        if key not in self._d:
            self._d[key] = build()
        return self._d[key]

    @property
    def ring_truth(self) -> DataFrame:
        return load(self.spark, self.base_dir, "ring_truth")[0]

    @property
    def labels(self) -> DataFrame:
        return load(self.spark, self.base_dir, "account_labels")[0]

    @property
    def clean_payments(self) -> DataFrame:
        return self._get("clean", lambda: cut(clean_payments_df(self.payments, self.accounts, self.merchants)))

    @property
    def edges(self) -> DataFrame:
        return self._get("edges", lambda: cut(transfer_edges_df(self.transfers, self.accounts)))

    @property
    def risk(self) -> DataFrame:
        return self._get("risk", lambda: account_pagerank_df(self.accounts, self.edges))

    @property
    def activity(self) -> DataFrame:
        return self._get("activity", lambda: account_activity_df(self.accounts, self.transfers, self.clean_payments))

    @property
    def similarity(self) -> DataFrame:
        return self._get("sim", lambda: cut(account_similarity_df(self.clean_payments)))

    @property
    def max_similarity(self) -> DataFrame:
        return self._get("maxsim", lambda: max_similarity_df(self.accounts, self.similarity))

    @property
    def betweenness(self) -> DataFrame:
        return self._get("bc", lambda: account_betweenness_df(self.accounts, self.edges))


# --------------------------------------------------------------------------- scores

def account_similarity_df(clean_payments: DataFrame, k: int = SIMILARITY_TOP_K,
                          degree_cutoff: int = SIMILARITY_DEGREE_CUTOFF) -> DataFrame:
    """Per account, the k accounts with the most similar merchant sets (Jaccard)."""
    m = clean_payments.select(F.col("account_id").alias("node"), F.col("merchant_id").alias("item"))
    s = top_k_overlap(m, k=k, measure="jaccard", min_degree=degree_cutoff)
    return s.select(F.col("node").alias("account_id"), F.col("other").alias("other_account_id"),
                    F.col("score").alias("similarity"), F.col("rank").alias("sim_rank"))


def max_similarity_df(accounts: DataFrame, pairs: DataFrame) -> DataFrame:
    """Each account's highest similarity in either direction, 0.0 if none."""
    both = pairs.select(F.col("account_id"), "similarity").unionByName(
        pairs.select(F.col("other_account_id").alias("account_id"), "similarity"))
    best = both.groupBy("account_id").agg(F.max("similarity").alias("similarity_score"))
    return (accounts.select("account_id").join(best, "account_id", "left")
            .select("account_id", F.coalesce("similarity_score", F.lit(0.0)).alias("similarity_score")))


def account_betweenness_df(accounts: DataFrame, edges: DataFrame, samples: int = BETWEENNESS_SAMPLES,
                           seed: int = BETWEENNESS_SEED) -> DataFrame:
    """Sampled betweenness on the undirected transfer graph (not rescaled)."""
    ids = accounts.select(F.col("account_id").alias("id"))
    arcs = undirected_pairs(edges, "src_account_id", "dst_account_id")
    bc = betweenness(ids, arcs, sources=sample_sources(ids, samples, seed), undirected=True)
    return bc.select(F.col("id").alias("account_id"), F.col("betweenness").alias("betweenness_centrality"))


# --------------------------------------------------------------------------- gold tables

def community_members(communities: DataFrame, accounts: DataFrame) -> DataFrame:
    """``(account_id, community_id)`` restricted to known accounts and non-NULL communities."""
    return (communities.filter(F.col("community_id").isNotNull())
            .join(accounts.select("account_id"), "account_id", "left_semi")
            .select("account_id", F.col("community_id").cast("bigint")))


def gold_accounts_df(accounts: DataFrame, risk: DataFrame, max_sim: DataFrame, activity: DataFrame,
                     communities: DataFrame, betweenness_df: DataFrame | None = None) -> DataFrame:
    """The 20-column gold account table."""
    base = (accounts.join(risk, "account_id", "left").join(max_sim, "account_id", "left")
            .join(activity, "account_id", "left")
            .join(community_members(communities, accounts), "account_id", "left"))
    if betweenness_df is not None:
        base = base.join(betweenness_df, "account_id", "left")
    else:
        base = base.withColumn("betweenness_centrality", F.lit(None).cast("double"))
    stats = (base.filter(F.col("community_id").isNotNull()).groupBy("community_id")
             .agg(F.count(F.lit(1)).alias("community_size"), F.avg("risk_score").alias("community_avg_risk_score")))
    # rank inside each community with a distributed sort, so one huge community is not one task
    with_stats = base.join(stats, "community_id", "left")
    in_comm = rank_within(with_stats.filter(F.col("community_id").isNotNull()), ["community_id"],
                          [F.col("similarity_score").desc(), F.col("risk_score").desc(), F.col("account_id").asc()],
                          "community_risk_rank")
    ranked = in_comm.unionByName(with_stats.filter(F.col("community_id").isNull())
                                 .withColumn("community_risk_rank", F.lit(None).cast("int")))
    ring = (F.col("community_id").isNotNull() & F.col("community_size").between(RING_MIN_SIZE, RING_MAX_SIZE)
            & (F.col("community_avg_risk_score") > RING_MIN_MEAN_RISK))
    out = ranked.withColumn("is_ring_community", F.coalesce(ring, F.lit(False))).withColumn(
        "fraud_risk_tier", F.when(F.col("is_ring_community"), "high").otherwise("low"))
    return with_schema(out, GOLD_ACCOUNTS_SCHEMA)


def similarity_pairs_df(pairs: DataFrame, communities: DataFrame) -> DataFrame:
    """Each similar pair once (smaller id first) with whether both share a community."""
    u = pairs.select(F.least("account_id", "other_account_id").alias("account_id_a"),
                     F.greatest("account_id", "other_account_id").alias("account_id_b"),
                     F.col("similarity").alias("similarity_score"))
    u = u.groupBy("account_id_a", "account_id_b").agg(F.max("similarity_score").alias("similarity_score"))
    ca = communities.select(F.col("account_id").alias("account_id_a"), F.col("community_id").alias("ca"))
    cb = communities.select(F.col("account_id").alias("account_id_b"), F.col("community_id").alias("cb"))
    j = u.join(ca, "account_id_a", "left").join(cb, "account_id_b", "left")
    return j.select("account_id_a", "account_id_b", "similarity_score",
                    F.coalesce(F.col("ca") == F.col("cb"), F.lit(False)).alias("same_community"))


def ring_topology_df(members: DataFrame, transfers: DataFrame) -> DataFrame:
    """Star, mesh or chain per community from its distinct internal transfer pairs."""
    t = transfers.filter(F.col("src_account_id") != F.col("dst_account_id")).select(
        F.least("src_account_id", "dst_account_id").alias("a"), F.greatest("src_account_id", "dst_account_id").alias("b"))
    ma = members.select(F.col("account_id").alias("a"), "community_id")
    mb = members.select(F.col("account_id").alias("b"), "community_id")
    internal = t.join(ma, "a").join(mb, ["b", "community_id"]).select("community_id", "a", "b").distinct()
    internal = cut(internal)
    deg = (internal.select("community_id", F.col("a").alias("account_id"))
           .unionByName(internal.select("community_id", F.col("b").alias("account_id")))
           .groupBy("community_id", "account_id").agg(F.count(F.lit(1)).alias("degree")))
    n = members.groupBy("community_id").agg(F.count(F.lit(1)).alias("member_count"))
    e = internal.groupBy("community_id").agg(F.count(F.lit(1)).alias("internal_edges"))
    mx = deg.groupBy("community_id").agg(F.max("degree").alias("max_degree"))
    j = n.join(e, "community_id", "left").join(mx, "community_id", "left")
    edges_c = F.coalesce("internal_edges", F.lit(0))
    avg = 2.0 * edges_c / F.col("member_count")
    maxd = F.coalesce(F.col("max_degree"), F.lit(0)).cast("double")
    skew = F.when(avg > 0, maxd / avg).otherwise(0.0)
    pairs = F.col("member_count") * (F.col("member_count") - 1) / 2.0
    density = F.when(F.col("member_count") >= 2, edges_c / pairs).otherwise(0.0)
    return j.select("community_id", F.col("member_count").cast("bigint"), edges_c.cast("bigint").alias("internal_edges"),
                    maxd.alias("max_degree"), avg.cast("double").alias("avg_degree"),
                    density.cast("double").alias("edge_density"),
                    F.when(skew > 3, "star").when(density > 0.15, "mesh").otherwise("chain").alias("topology"))


def ring_anchor_map_df(members: DataFrame, ring_truth: DataFrame) -> DataFrame:
    """Per community: planted rings with members in it, the smallest, and its anchor categories."""
    rm = ring_members(ring_truth)
    hits = rm.join(members, "account_id").select("community_id", "ring_id").distinct()
    per = hits.groupBy("community_id").agg(F.array_sort(F.collect_list("ring_id")).alias("ring_ids"),
                                           F.min("ring_id").alias("anchor_ring_id"))
    cats = (ring_anchors(ring_truth).groupBy("ring_id")
            .agg(F.sort_array(F.collect_list(F.struct("pos", "category"))).alias("s"))
            .select(F.col("ring_id").alias("anchor_ring_id"), F.col("s.category").alias("anchor_merchant_categories")))
    return per.join(cats, "anchor_ring_id", "left").select("community_id", "ring_ids", "anchor_ring_id",
                                                           "anchor_merchant_categories")


def ring_communities_df(gold: DataFrame, transfers: DataFrame, topology: DataFrame,
                        anchor_map: DataFrame | None) -> DataFrame:
    """One row per community of the gold account table."""
    g = gold.filter(F.col("community_id").isNotNull())
    agg = g.groupBy("community_id").agg(
        F.count(F.lit(1)).alias("member_count"), F.avg("risk_score").alias("mean_risk"),
        F.max("risk_score").alias("max_risk"), F.avg("similarity_score").alias("mean_sim"),
        F.count_if(F.col("risk_score") > 1.0).alias("high_risk_member_count"),
        F.min_by("account_id", "community_risk_rank").alias("top_account_id"))
    m = g.select("account_id", "community_id")
    vol = (transfers.join(m.withColumnRenamed("account_id", "src_account_id"), "src_account_id")
           .join(m.withColumnRenamed("account_id", "dst_account_id"), ["dst_account_id", "community_id"])
           .groupBy("community_id").agg(F.sum("amount").alias("vol")))
    j = agg.join(vol, "community_id", "left").join(topology.select("community_id", "topology"), "community_id", "left")
    if anchor_map is not None:
        j = j.join(anchor_map.select("community_id", "anchor_merchant_categories"), "community_id", "left")
    else:
        j = j.withColumn("anchor_merchant_categories", F.lit(None).cast("array<string>"))
    return j.select(
        "community_id", F.col("member_count").cast("bigint"), F.round("mean_risk", 6).alias("avg_risk_score"),
        F.round("max_risk", 6).alias("max_risk_score"), F.round("mean_sim", 5).alias("avg_similarity_score"),
        F.col("high_risk_member_count").cast("bigint"),
        (F.col("member_count").between(RING_MIN_SIZE, RING_MAX_SIZE) & (F.col("mean_risk") > RING_MIN_MEAN_RISK))
        .alias("is_ring_candidate"),
        "top_account_id", F.coalesce(F.round("vol", 2), F.lit(0.0)).alias("total_volume_usd"), "topology",
        "anchor_merchant_categories")


def core_members_df(edges: DataFrame, members: DataFrame, min_core: int = 3) -> DataFrame:
    """Accounts that both send to and receive from another member of their community."""
    ms = members.select(F.col("account_id").alias("src_account_id"), "community_id")
    md = members.select(F.col("account_id").alias("dst_account_id"), "community_id")
    internal = edges.join(ms, "src_account_id").join(md, ["dst_account_id", "community_id"])
    senders = internal.select(F.col("src_account_id").alias("account_id"), "community_id").distinct()
    receivers = internal.select(F.col("dst_account_id").alias("account_id"), "community_id").distinct()
    core = senders.join(receivers, ["account_id", "community_id"])
    cnt = core.groupBy("community_id").agg(F.count(F.lit(1)).alias("core_count")).filter(F.col("core_count") >= min_core)
    return core.join(cnt, "community_id").select("community_id", "account_id", F.col("core_count").cast("bigint"))


def ring_subgraph_df(edges: DataFrame, ring_truth: DataFrame) -> DataFrame:
    """Transfer edges with both ends listed in the same planted ring."""
    rm = ring_members(ring_truth)
    s = rm.select("ring_id", F.col("account_id").alias("src_account_id"))
    d = rm.select("ring_id", F.col("account_id").alias("dst_account_id"))
    return (edges.join(s, "src_account_id").join(d, ["ring_id", "dst_account_id"])
            .select("ring_id", "src_account_id", "dst_account_id", "transfer_count", "total_amount"))


def off_hours_df(clean_payments: DataFrame, risk: DataFrame, k: int = 25, min_count: int = 3) -> DataFrame:
    """Accounts with the most payments between 00:00 and 05:59, with spend and PageRank."""
    night = clean_payments.filter(F.col("txn_hour").between(0, 5)).groupBy("account_id").agg(
        F.count(F.lit(1)).alias("night_txn_count"), F.avg("amount").alias("night_avg_amount"),
        F.sum("amount").alias("night_total_amount"), F.countDistinct("merchant_id").alias("night_distinct_merchants"))
    night = night.filter(F.col("night_txn_count") >= min_count)
    order = [F.col("night_txn_count").desc(), F.col("night_total_amount").desc(), F.col("account_id").asc()]
    top = night.orderBy(*order).limit(k).withColumn("night_rank", F.row_number().over(Window.orderBy(*order)))
    return top.join(risk, "account_id", "left").select(
        "account_id", F.col("night_txn_count").cast("bigint"), "night_avg_amount", "night_total_amount",
        F.col("night_distinct_merchants").cast("bigint"), "risk_score", F.col("night_rank").cast("int"))


def central_accounts_df(bc: DataFrame, edges: DataFrame, k: int = 25) -> DataFrame:
    """Top betweenness accounts, scaled, with inbound neighbours and a capped path proxy."""
    order = [F.col("betweenness_centrality").desc(), F.col("account_id").asc()]
    top = bc.orderBy(*order).limit(k).withColumn("centrality_rank", F.row_number().over(Window.orderBy(*order)))
    mx = top.agg(F.max("betweenness_centrality")).scalar()
    inbound = (edges.join(top.select(F.col("account_id").alias("dst_account_id")), "dst_account_id", "left_semi")
               .groupBy(F.col("dst_account_id").alias("account_id"))
               .agg(F.count(F.lit(1)).alias("inbound_neighbours")))
    j = top.join(inbound, "account_id", "left")
    inb = F.coalesce("inbound_neighbours", F.lit(0)).cast("bigint")
    return j.select("account_id", "betweenness_centrality",
                    F.when(mx > 1, F.col("betweenness_centrality") / mx).otherwise(F.col("betweenness_centrality"))
                    .alias("scaled_score"),
                    inb.alias("inbound_neighbours"), F.least(inb * 5, F.lit(999)).alias("shortest_paths"),
                    F.col("centrality_rank").cast("int"))


def ring_search_df(members: DataFrame, risk: DataFrame, clean_payments: DataFrame, merchants: DataFrame,
                   min_size: int = 3, max_size: int = 500, k: int = 20) -> DataFrame:
    """Riskiest communities with member spend, three categories and a relative band."""
    mr = members.join(risk, "account_id", "left")
    agg = mr.groupBy("community_id").agg(F.count(F.lit(1)).alias("member_count"),
                                         F.avg("risk_score").alias("avg_risk_score"))
    agg = agg.filter(F.col("member_count").between(min_size, max_size))
    order = [F.col("avg_risk_score").desc(), F.col("community_id").asc()]
    top = agg.orderBy(*order).limit(k)
    top_m = members.join(top.select("community_id"), "community_id", "left_semi")
    pay = clean_payments.join(top_m, "account_id")
    spend = pay.groupBy("community_id").agg(F.sum("amount").alias("total_volume_usd"))
    cats = (pay.join(merchants.select("merchant_id", "category"), "merchant_id")
            .groupBy("community_id").agg(F.slice(F.array_sort(F.collect_set("category")), 1, 3).alias("categories")))
    mx = top.agg(F.max("avg_risk_score")).scalar()
    norm = F.when(mx == 0, 0.0).otherwise(F.col("avg_risk_score") / mx)
    j = top.join(spend, "community_id", "left").join(cats, "community_id", "left")
    return j.select("community_id", F.col("member_count").cast("bigint"), "avg_risk_score",
                    F.coalesce("total_volume_usd", F.lit(0.0)).alias("total_volume_usd"),
                    F.coalesce("categories", F.array().cast("array<string>")).alias("categories"),
                    norm.alias("normalized_score"),
                    F.when(norm >= 0.75, "H").when(norm >= 0.5, "M").otherwise("L").alias("risk_band"))


def ring_detail_df(members: DataFrame, rings: DataFrame, risk: DataFrame, edges: DataFrame,
                   bc: DataFrame | None) -> DataFrame:
    """Members of candidate rings with band, internal links and hub flags."""
    m = members.join(rings.select("community_id"), "community_id", "left_semi").join(risk, "account_id", "left")
    mx = m.groupBy("community_id").agg(F.max("risk_score").alias("mx"))
    ms = m.select(F.col("account_id").alias("src_account_id"), "community_id")
    md = m.select(F.col("account_id").alias("dst_account_id"), "community_id")
    internal = edges.join(ms, "src_account_id").join(md, ["dst_account_id", "community_id"])
    outs = internal.groupBy(F.col("src_account_id").alias("account_id")).agg(F.count(F.lit(1)).alias("o"))
    ins = internal.groupBy(F.col("dst_account_id").alias("account_id")).agg(F.count(F.lit(1)).alias("i"))
    j = m.join(mx, "community_id").join(outs, "account_id", "left").join(ins, "account_id", "left")
    if bc is not None:
        # top three per community: a filtered row_number, limited per task before the shuffle
        w = Window.partitionBy("community_id").orderBy(F.col("betweenness_centrality").desc_nulls_last(),
                                                       F.col("account_id").asc())
        hubs = (m.select("community_id", "account_id").join(bc, "account_id", "left")
                .withColumn("_r", F.row_number().over(w)).filter(F.col("_r") <= 3)
                .select("account_id", F.lit(True).alias("_hub")))
        j = j.join(hubs, "account_id", "left")
        hub = F.coalesce(F.col("_hub"), F.lit(False))
    else:
        hub = F.lit(None).cast("boolean")
    ratio = F.when(F.col("mx") > 0, F.col("risk_score") / F.col("mx"))
    return j.select("community_id", "account_id", "risk_score",
                    F.when(ratio >= 0.75, "H").when(ratio >= 0.5, "M").otherwise("L").alias("risk_band"),
                    F.coalesce("o", F.lit(0)).cast("bigint").alias("internal_out_edges"),
                    F.coalesce("i", F.lit(0)).cast("bigint").alias("internal_in_edges"), hub.alias("is_hub"))


def gold_search_df(ring_comms: DataFrame, k: int = 20) -> DataFrame:
    """Ring candidates, riskiest first, with a normalised score and band."""
    order = [F.col("avg_risk_score").desc(), F.col("member_count").desc(), F.col("community_id").asc()]
    top = ring_comms.filter(F.col("is_ring_candidate")).orderBy(*order).limit(k)
    top = top.withColumn("search_rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    mx = top.agg(F.max("avg_risk_score")).scalar()
    norm = F.when(mx == 0, 0.0).otherwise(F.col("avg_risk_score") / mx)
    return top.select("community_id", "member_count", "avg_risk_score", "total_volume_usd", norm.alias("normalized"),
                      F.when(norm >= 0.7, "High").when(norm >= 0.4, "Medium").otherwise("Low").alias("band"),
                      "search_rank")


def account_search_df(gold: DataFrame, signal: str = "risk", k: int = 20) -> DataFrame:
    """The ``k`` accounts with the highest risk score, or with ``signal='hub'`` the highest betweenness."""
    score = {"risk": F.col("risk_score"), "hub": F.coalesce("betweenness_centrality", F.lit(0.0))}[signal]
    order = [score.desc(), F.col("account_id").asc()]
    top = gold.orderBy(*order).limit(k).withColumn("search_rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    top = top.withColumn("most", F.max("risk_score").over(Window.partitionBy(F.lit(1))))  # over k rows
    norm = F.when(F.col("most") > 1, F.col("risk_score") / F.col("most")).otherwise(F.col("risk_score"))
    return top.select("account_id", "risk_score", norm.alias("normalized"),
                      F.when(norm >= 0.7, "High").when(norm >= 0.4, "Medium").otherwise("Low").alias("band"),
                      F.greatest(F.coalesce("distinct_counterparty_count", F.lit(0)), F.lit(1)).cast("bigint").alias("degree"),
                      "community_id", "fraud_risk_tier", "search_rank")


def display_members_df(gold: DataFrame, ring_comms: DataFrame, n: int = 120) -> DataFrame:
    """``(community_id, account_id, risk_score, place)``: the ``n`` riskiest members of each ring candidate, ties by id."""
    cand = gold.join(ring_comms.filter(F.col("is_ring_candidate")).select("community_id"), "community_id", "left_semi")
    w = Window.partitionBy("community_id").orderBy(F.col("risk_score").desc(), F.col("account_id").asc())
    return cand.withColumn("place", F.row_number().over(w)).filter(F.col("place") <= n).select("community_id", "account_id", "risk_score", "place")


def capped_subgraph_df(members: DataFrame, pairs: DataFrame, n: int = 120) -> DataFrame:
    """Per ring candidate, the strongest similarity links among ``members``: ``3 * n`` of them, but at least 200."""
    ta = members.select("community_id", F.col("account_id").alias("account_id_a"))
    tb = members.select("community_id", F.col("account_id").alias("account_id_b"))
    e = pairs.join(ta, "account_id_a").join(tb, ["community_id", "account_id_b"])
    we = Window.partitionBy("community_id").orderBy(F.col("similarity_score").desc(), F.col("account_id_a").asc(),
                                                    F.col("account_id_b").asc())
    return (e.withColumn("r", F.row_number().over(we)).filter(F.col("r") <= max(200, 3 * n))
            .select("community_id", "account_id_a", "account_id_b", "similarity_score"))


def write_capped_subgraph(gold: DataFrame, ring_comms: DataFrame, pairs: DataFrame, n: int = 120) -> tuple[DataFrame, DataFrame]:
    """Write what a display of each ring candidate shows: its members, and the links among them. Returns both tables."""
    members = write_named(display_members_df(gold, ring_comms, n), "capped_subgraph_members", cluster_by=["community_id"])
    return members, write_named(capped_subgraph_df(members, pairs, n), "capped_subgraph_links", cluster_by=["community_id"])


def ring_signal_export_df(members: DataFrame, rings: DataFrame, clean_payments: DataFrame,
                          edges: DataFrame) -> DataFrame:
    """Per ring candidate: member ids, payment totals, merchants and internal edges."""
    m = members.join(rings.select("community_id"), "community_id", "left_semi")
    accts = m.groupBy("community_id").agg(F.array_sort(F.collect_list("account_id")).alias("account_ids"))
    pay = clean_payments.join(m, "account_id").groupBy("community_id").agg(
        F.count(F.lit(1)).alias("txn_count"), F.sum("amount").alias("txn_amount"),
        F.array_sort(F.collect_set("merchant_id")).alias("merchant_ids"))
    ms = m.select(F.col("account_id").alias("src_account_id"), "community_id")
    md = m.select(F.col("account_id").alias("dst_account_id"), "community_id")
    internal = edges.join(ms, "src_account_id").join(md, ["dst_account_id", "community_id"])
    e = internal.groupBy("community_id").agg(
        F.count(F.lit(1)).alias("edge_count"),
        F.array_sort(F.collect_list(F.struct(F.col("src_account_id").alias("src"),
                                             F.col("dst_account_id").alias("dst")))).alias("edges"))
    j = accts.join(pay, "community_id", "left").join(e, "community_id", "left")
    return j.select("community_id", "account_ids", F.coalesce("txn_count", F.lit(0)).cast("bigint").alias("txn_count"),
                    F.coalesce("txn_amount", F.lit(0.0)).alias("txn_amount"),
                    F.coalesce("merchant_ids", F.array().cast("array<bigint>")).alias("merchant_ids"),
                    F.coalesce("edge_count", F.lit(0)).cast("bigint").alias("edge_count"),
                    F.coalesce("edges", F.array().cast("array<struct<src:bigint,dst:bigint>>")).alias("edges"))


def write_ring_exports(members: DataFrame, rings: DataFrame, clean_payments: DataFrame, merchants: DataFrame,
                       edges: DataFrame, root: str) -> None:
    """One folder for each ring below ``root``, with its accounts, payments, merchants and edges as JSON lines."""
    m = members.join(rings.select("community_id"), "community_id", "left_semi").select("community_id", "account_id")
    pay = clean_payments.join(m, "account_id")
    ms = m.withColumnRenamed("account_id", "src_account_id")
    md = m.withColumnRenamed("account_id", "dst_account_id")
    tables = {"accounts": m, "payments": pay,
              "merchants": pay.select("community_id", "merchant_id").distinct().join(merchants, "merchant_id"),
              "edges": edges.join(ms, "src_account_id").join(md, ["dst_account_id", "community_id"])}
    lines = [t.select("community_id", F.lit(name).alias("table"), F.to_json(F.struct(*[c for c in t.columns if c != "community_id"]))
                      .alias("value")) for name, t in tables.items()]
    union_all(lines).write.partitionBy("community_id", "table").text(root)


# --------------------------------------------------------------------------- queries without a grouping input

def account_similarity(spark: SparkSession, base_dir: str) -> DataFrame:
    """For each account, the ten accounts with the most similar merchant sets."""
    return FraudData(spark, base_dir).similarity


def max_similarity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each account's highest similarity to any other account."""
    return FraudData(spark, base_dir).max_similarity


def account_betweenness(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sampled betweenness (1,000 sources, seed 42) on the undirected transfer graph."""
    return FraudData(spark, base_dir).betweenness


def off_hours_accounts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 25 accounts with the most night-time payments, with spend and PageRank."""
    d = FraudData(spark, base_dir)
    return off_hours_df(d.clean_payments, d.risk)


def ring_subgraph(spark: SparkSession, base_dir: str) -> DataFrame:
    """Transfer edges induced by each planted ring."""
    d = FraudData(spark, base_dir)
    return ring_subgraph_df(d.edges, d.ring_truth)


def central_accounts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 25 accounts with the highest betweenness, with inbound neighbours."""
    d = FraudData(spark, base_dir)
    return central_accounts_df(d.betweenness, d.edges)


# --------------------------------------------------------------------------- reference SQL (DuckDB, same tables as views)

_CP = "SELECT DISTINCT * FROM payments WHERE account_id IN (SELECT account_id FROM accounts) " \
      "AND merchant_id IN (SELECT merchant_id FROM merchants)"

ACCOUNT_SIMILARITY_SQL = f"""
WITH cp AS ({_CP}),
s AS (SELECT DISTINCT account_id, merchant_id FROM cp),
deg AS (SELECT account_id, count(*) AS d FROM s GROUP BY 1 HAVING count(*) >= 5),
m AS (SELECT s.* FROM s JOIN deg USING (account_id)),
inter AS (SELECT x.account_id AS a, y.account_id AS b, count(*) AS i
          FROM m x JOIN m y ON x.merchant_id = y.merchant_id AND x.account_id <> y.account_id GROUP BY 1, 2),
j AS (SELECT a, b, i::DOUBLE / (da.d + db.d - i)::DOUBLE AS sim
      FROM inter JOIN deg da ON da.account_id = a JOIN deg db ON db.account_id = b)
SELECT a AS account_id, b AS other_account_id, sim AS similarity,
       row_number() OVER (PARTITION BY a ORDER BY sim DESC, b) AS sim_rank
FROM j QUALIFY sim_rank <= 10
"""

MAX_SIMILARITY_SQL = f"""
WITH p AS ({ACCOUNT_SIMILARITY_SQL}),
b AS (SELECT account_id, similarity FROM p UNION ALL SELECT other_account_id, similarity FROM p)
SELECT a.account_id, coalesce(max(b.similarity), 0.0) AS similarity_score
FROM accounts a LEFT JOIN b USING (account_id) GROUP BY a.account_id
"""

RING_SUBGRAPH_SQL = """
WITH te AS (SELECT src_account_id, dst_account_id, count(*) AS transfer_count, sum(amount) AS total_amount
            FROM transfers WHERE src_account_id <> dst_account_id
              AND src_account_id IN (SELECT account_id FROM accounts)
              AND dst_account_id IN (SELECT account_id FROM accounts) GROUP BY 1, 2),
rm AS (SELECT DISTINCT ring_id, unnest(account_ids) AS account_id FROM ring_truth)
SELECT s.ring_id, te.src_account_id, te.dst_account_id, te.transfer_count, te.total_amount
FROM te JOIN rm s ON s.account_id = te.src_account_id JOIN rm d ON d.account_id = te.dst_account_id
 AND d.ring_id = s.ring_id
"""

OFF_HOURS_ACCOUNTS_SQL = f"""
WITH RECURSIVE {PAGERANK_CTE},
cp AS ({_CP}),
n AS (SELECT account_id, count(*) AS night_txn_count, avg(amount) AS night_avg_amount,
             sum(amount) AS night_total_amount, count(DISTINCT merchant_id) AS night_distinct_merchants
      FROM cp WHERE txn_hour BETWEEN 0 AND 5 GROUP BY 1 HAVING count(*) >= 3),
t AS (SELECT *, row_number() OVER (ORDER BY night_txn_count DESC, night_total_amount DESC, account_id) AS night_rank
      FROM n QUALIFY night_rank <= 25)
SELECT t.account_id, night_txn_count, night_avg_amount, night_total_amount, night_distinct_merchants,
       risk.risk_score, night_rank
FROM t LEFT JOIN risk USING (account_id)
"""
