"""Quality gates and diagnostics for the fraud graph.

Gates return rows ``(check, measured, threshold, passed)`` or one summary row;
they compare graph scores and groupings with the planted ring truth and
labels. Each is a handful of aggregates over joins keyed by account id; the
only sample (cross-ring Jaccard pairs) is drawn with a fixed seed.
"""

from __future__ import annotations

import hashlib

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from graphloom.functions.ranking import percentiles
from graphloom.operators.graph import arcs_both_ways, union_all
from graphloom.operators.loop import cut
from graphloom.plans.fraud.core import PAGERANK_CTE, account_degrees_df
from graphloom.plans.fraud.gold import FraudData
from graphloom.sources.tables import read_table, ring_anchors, ring_members
from graphloom.session import table_path


def _gate_row(check: str, measured, threshold: float, passed) -> list:
    return [F.lit(check).alias("check"), measured.cast("double").alias("measured"),
            F.lit(float(threshold)).alias("threshold"), F.coalesce(passed, F.lit(False)).alias("passed")]


def known_ring_members(ring_truth: DataFrame, accounts: DataFrame) -> DataFrame:
    """``(ring_id, account_id)`` for listed members that exist in accounts."""
    return ring_members(ring_truth).join(accounts.select("account_id"), "account_id", "left_semi")


def first_ring(ring_truth: DataFrame, accounts: DataFrame) -> DataFrame:
    """Each known ring member's smallest ring id."""
    return known_ring_members(ring_truth, accounts).groupBy("account_id").agg(F.min("ring_id").alias("ring_id"))


def feature_coverage_df(gold: DataFrame) -> DataFrame:
    """Non-NULL count and share per graph and activity feature of the gold table."""
    feats = ["risk_score", "similarity_score", "community_id", "community_size", "inbound_transfer_events",
             "txn_count_30d", "distinct_merchant_count_30d", "distinct_counterparty_count"]
    wide = gold.agg(F.count(F.lit(1)).alias("total"), *[F.count(F.col(f)).alias(f) for f in feats])
    pairs = ", ".join(f"'{f}', {f}" for f in feats)
    long = wide.select("total", F.expr(f"stack({len(feats)}, {pairs}) as (feature, non_null)"))
    return long.select("feature", F.col("non_null").cast("bigint"), F.col("total").cast("bigint"),
                       F.try_divide(F.col("non_null").cast("double"), F.col("total").cast("double")).alias("coverage"))


def score_separation_df(gold: DataFrame, labels: DataFrame) -> DataFrame:
    """Fraud over normal mean ratios of the graph scores, and score variety."""
    j = gold.join(labels.select("account_id", "is_fraud"), "account_id")

    def ratio(c: str):
        f = F.avg(F.when(F.col("is_fraud"), F.col(c)))
        n = F.avg(F.when(~F.col("is_fraud"), F.col(c)))
        return F.when(n != 0, f / n)

    agg = j.agg(ratio("risk_score").alias("pr"), ratio("similarity_score").alias("sr"),
                ratio("distinct_counterparty_count").alias("cr"),
                F.countDistinct("risk_score").alias("pd"), F.countDistinct("similarity_score").alias("sd"))
    rows = [("pagerank_ratio", "pr", 3.0), ("similarity_ratio", "sr", 1.9), ("counterparty_ratio", "cr", 1.1),
            ("pagerank_distinct", "pd", 2.0), ("similarity_distinct", "sd", 2.0)]
    return union_all([agg.select(*_gate_row(name, F.col(c), t, F.col(c) >= t)) for name, c, t in rows])


def ring_recovery_df(assignment: DataFrame, ring_truth: DataFrame, accounts: DataFrame) -> DataFrame:
    """Coverage, purity, community count and precision of a grouping against planted rings."""
    rm = known_ring_members(ring_truth, accounts)
    a = assignment.select("account_id", "community_id").filter(F.col("community_id").isNotNull())
    size = a.groupBy("community_id").agg(F.count(F.lit(1)).alias("csize"))
    ring_size = rm.groupBy("ring_id").agg(F.count(F.lit(1)).alias("rsize"))
    cont = rm.join(a, "account_id").groupBy("ring_id", "community_id").agg(F.count(F.lit(1)).alias("n"))
    dom = cont.groupBy("ring_id").agg(F.min_by(F.struct("community_id", "n"),
                                               F.struct((-F.col("n")).alias("k"), F.col("community_id"))).alias("d"))
    per = (ring_size.join(dom, "ring_id", "left")
           .select("ring_id", "rsize", F.col("d.community_id").alias("community_id"), F.coalesce("d.n", F.lit(0)).alias("n"))
           .join(size, "community_id", "left"))
    stats = per.agg(F.avg(F.col("n") / F.col("rsize")).alias("cov"),
                    F.avg(F.coalesce(F.col("n") / F.col("csize"), F.lit(0.0))).alias("pur"))
    comms = size.filter(F.col("csize") >= 2).agg(F.count(F.lit(1)).alias("c"))
    dset = per.select("community_id").filter(F.col("community_id").isNotNull()).distinct()
    in_dom = a.join(dset, "community_id", "left_semi")
    num = in_dom.join(rm.select("account_id").distinct(), "account_id", "left_semi").agg(F.count(F.lit(1))).scalar()
    p = in_dom.agg(F.try_divide(num.cast("double"), F.count(F.lit(1)).cast("double")).alias("p"))
    return union_all([
        stats.select(*_gate_row("mean_coverage", F.col("cov"), 0.8, F.col("cov") >= 0.8)),
        stats.select(*_gate_row("mean_purity", F.col("pur"), 0.65, F.col("pur") >= 0.65)),
        comms.select(*_gate_row("communities", F.col("c"), 500, F.col("c") <= 500)),
        p.select(*_gate_row("precision", F.col("p"), 0.7, F.col("p") >= 0.7)),
    ])


def cutoff_exclusion_df(ring_truth: DataFrame, accounts: DataFrame, clean_payments: DataFrame,
                        cutoff: int = 5, threshold: float = 0.2) -> DataFrame:
    """Share of ring members with fewer than ``cutoff`` distinct merchants."""
    members = known_ring_members(ring_truth, accounts).select("account_id").distinct()
    md = clean_payments.groupBy("account_id").agg(F.countDistinct("merchant_id").alias("m"))
    j = members.join(md, "account_id", "left")
    agg = j.agg(F.count(F.lit(1)).alias("members"),
                F.count_if(F.coalesce(F.col("m"), F.lit(0)) < cutoff).alias("excluded"))
    measured = F.try_divide(F.col("excluded").cast("double"), F.col("members").cast("double"))
    return agg.select(F.col("members").cast("bigint"), F.col("excluded").cast("bigint"), measured.alias("measured"),
                      F.lit(threshold).alias("threshold"), F.coalesce(measured <= threshold, F.lit(False)).alias("passed"))


def density_ratio_df(edges: DataFrame, ring_truth: DataFrame, accounts: DataFrame,
                     threshold: float = 100.0) -> DataFrame:
    """Directed edge density inside planted rings over the background density."""
    rm = known_ring_members(ring_truth, accounts)
    s = rm.select("ring_id", F.col("account_id").alias("src_account_id"))
    d = rm.select("ring_id", F.col("account_id").alias("dst_account_id"))
    inside = (edges.select("src_account_id", "dst_account_id").join(s, "src_account_id")
              .join(d, ["ring_id", "dst_account_id"]).select("src_account_id", "dst_account_id").distinct()
              .agg(F.count(F.lit(1))).scalar())
    ring_pairs = rm.groupBy("ring_id").agg(F.count(F.lit(1)).alias("n")).agg(
        F.coalesce(F.sum(F.col("n") * (F.col("n") - 1)), F.lit(0))).scalar()
    n_accounts = accounts.agg(F.countDistinct("account_id")).scalar()
    j = edges.agg(F.count(F.lit(1)).alias("edges")).select(
        "edges", inside.alias("inside"), ring_pairs.alias("ring_pairs"), n_accounts.alias("N"))
    ins = F.try_divide(F.col("inside").cast("double"), F.col("ring_pairs").cast("double"))
    bg = F.try_divide((F.col("edges") - F.col("inside")).cast("double"),
                      (F.col("N") * (F.col("N") - 1) - F.col("ring_pairs")).cast("double"))
    measured = F.when(bg != 0, ins / bg)
    return j.select(ins.alias("inside_density"), bg.alias("background_density"), measured.alias("measured"),
                    F.lit(threshold).alias("threshold"), F.coalesce(measured >= threshold, F.lit(False)).alias("passed"))


def hub_profile_df(transfers: DataFrame, labels: DataFrame, k: int = 200) -> DataFrame:
    """Whales and fraud accounts among the top inbound accounts, and their senders' activity."""
    inbound = transfers.groupBy(F.col("dst_account_id").alias("account_id")).agg(F.count(F.lit(1)).alias("inbound"))
    top = inbound.orderBy(F.col("inbound").desc(), F.col("account_id").asc()).limit(k)
    lab = top.join(labels.select("account_id", "is_whale", "is_fraud"), "account_id", "left")
    head = lab.agg(F.count_if(F.coalesce("is_whale", F.lit(False))).alias("whales"),
                   F.count_if(F.coalesce("is_fraud", F.lit(False))).alias("fraud"),
                   F.avg("inbound").alias("mean_top_inbound"))
    senders = (transfers.join(top.select(F.col("account_id").alias("dst_account_id")), "dst_account_id", "left_semi")
               .select(F.col("src_account_id").alias("account_id")).distinct())
    sm = senders.join(inbound, "account_id", "left").agg(
        F.avg(F.coalesce(F.col("inbound"), F.lit(0)))).scalar()
    return head.withColumn("mean_sender_inbound", sm).select(F.col("whales").cast("bigint"), F.col("fraud").cast("bigint"),
                                     (F.col("whales") / F.lit(float(k))).alias("whale_share"), "mean_top_inbound",
                                     F.coalesce("mean_sender_inbound", F.lit(0.0)).alias("mean_sender_inbound"))


def cohort_jaccard_df(clean_payments: DataFrame, ring_truth: DataFrame, accounts: DataFrame, samples: int = 2000,
                      seed: int = 42, threshold: float = 1.4) -> DataFrame:
    """Mean within-ring merchant-set Jaccard (exact) over sampled cross-ring Jaccard."""
    spark = clean_payments.sparkSession
    rm = known_ring_members(ring_truth, accounts)
    sets = clean_payments.select("account_id", "merchant_id").distinct()
    deg = sets.groupBy("account_id").agg(F.count(F.lit(1)).alias("deg"))
    # within: pairs sharing a merchant inside one ring give Jaccard > 0; the rest give 0
    rs = rm.join(sets, "account_id")
    pa = rs.select("ring_id", "merchant_id", F.col("account_id").alias("a"))
    pb = rs.select("ring_id", "merchant_id", F.col("account_id").alias("b"))
    inter = (pa.join(pb, ["ring_id", "merchant_id"]).filter(F.col("a") < F.col("b"))
             .groupBy("ring_id", "a", "b").agg(F.count(F.lit(1)).alias("i")))
    j = (inter.join(deg.select(F.col("account_id").alias("a"), F.col("deg").alias("da")), "a")
         .join(deg.select(F.col("account_id").alias("b"), F.col("deg").alias("db")), "b")
         .select((F.col("i") / (F.col("da") + F.col("db") - F.col("i"))).alias("jac")))
    npairs = rm.groupBy("ring_id").agg(F.count(F.lit(1)).alias("n")).agg(
        F.sum(F.col("n") * (F.col("n") - 1) / 2)).scalar()
    within = j.agg(F.try_divide(F.coalesce(F.sum("jac"), F.lit(0.0)), npairs).alias("within"))
    # cross: draw members a and paying accounts b, both with replacement, from short
    # hash-ordered lists; drop draws where b shares a ring with a
    lim = 3 * samples
    mem = (rm.select("account_id").distinct().withColumn("h", F.xxhash64(F.lit(seed), F.lit("a"), "account_id"))
           .orderBy("h", "account_id").limit(lim))
    mem = mem.withColumn("pa", F.row_number().over(Window.orderBy("h", "account_id")) - 1)
    payers = (deg.select("account_id").withColumn("h", F.xxhash64(F.lit(seed), F.lit("b"), "account_id"))
              .orderBy("h", "account_id").limit(lim))
    payers = payers.withColumn("pb", F.row_number().over(Window.orderBy("h", "account_id")) - 1)
    drawn = lambda name, n: F.pmod(F.xxhash64(F.lit(seed), F.lit(name), F.col("id")), F.lit(max(n, 1)))
    draws = spark.range(10 * samples).select(F.col("id").alias("draw"), drawn("draw a", mem.count()).alias("pa"),
                                             drawn("draw b", payers.count()).alias("pb"))
    pairs = (draws.join(mem.select("pa", F.col("account_id").alias("a")), "pa")
             .join(payers.select("pb", F.col("account_id").alias("b")), "pb"))
    ra = rm.select(F.col("account_id").alias("a"), "ring_id")
    rb = rm.select(F.col("account_id").alias("b"), "ring_id")
    shared = pairs.join(ra, "a").join(rb, ["b", "ring_id"]).select("draw").distinct()
    pairs = pairs.join(shared, "draw", "left_anti").filter(F.col("a") != F.col("b"))
    pairs = pairs.orderBy("draw").limit(samples)
    sa = sets.groupBy("account_id").agg(F.collect_set("merchant_id").alias("s"))
    cj = (pairs.join(sa.select(F.col("account_id").alias("a"), F.col("s").alias("sa")), "a", "left")
          .join(sa.select(F.col("account_id").alias("b"), F.col("s").alias("sb")), "b", "left")
          .select(F.try_divide(F.size(F.array_intersect(F.coalesce("sa", F.array()), F.coalesce("sb", F.array()))),
                               F.size(F.array_union(F.coalesce("sa", F.array()), F.coalesce("sb", F.array()))))
                  .alias("jac"))
          .agg(F.avg(F.coalesce("jac", F.lit(0.0)))))
    out = within.withColumn("cross", cj.scalar())
    measured = F.try_divide(F.col("within"), F.col("cross"))
    return out.select("within", "cross", measured.alias("measured"), F.lit(threshold).alias("threshold"),
                      F.coalesce(measured >= threshold, F.lit(False)).alias("passed"))


def anchor_lift_df(clean_payments: DataFrame, ring_truth: DataFrame, accounts: DataFrame, merchants: DataFrame,
                   threshold: float = 2.0) -> DataFrame:
    """How much more often ring members pay their ring's anchors than uniform chance."""
    fr = first_ring(ring_truth, accounts)
    anchors = ring_anchors(ring_truth).select("ring_id", "merchant_id").distinct()
    n_anchor = anchors.groupBy("ring_id").agg(F.count(F.lit(1)).alias("na"))
    n_merch = merchants.agg(F.count(F.lit(1))).scalar()
    p = clean_payments.join(fr, "account_id")
    hit = p.join(anchors.withColumn("hit", F.lit(True)), ["ring_id", "merchant_id"], "left").join(n_anchor, "ring_id", "left")
    agg = hit.agg(F.try_divide(F.count_if(F.col("hit").isNotNull()).cast("double"),
                               F.count(F.lit(1)).cast("double")).alias("anchor_rate"),
                  F.avg(F.coalesce(F.col("na"), F.lit(0)) / n_merch).alias("uniform_rate"))
    measured = F.try_divide(F.col("anchor_rate"), F.col("uniform_rate"))
    return agg.select("anchor_rate", "uniform_rate", measured.alias("measured"), F.lit(threshold).alias("threshold"),
                      F.coalesce(measured >= threshold, F.lit(False)).alias("passed"))


def column_leakage_df(accounts: DataFrame, labels: DataFrame, clean_payments: DataFrame) -> DataFrame:
    """Relative gap of class means of plain columns; must stay under 10% (15% for amount)."""
    lab = labels.select("account_id", "is_fraud")
    acc = accounts.join(lab, "account_id")
    pay = clean_payments.join(lab, "account_id")

    def gap(df: DataFrame, c: str, t: float) -> DataFrame:
        agg = df.agg(F.avg(F.when(F.col("is_fraud"), F.col(c))).alias("fraud_mean"),
                     F.avg(F.when(~F.col("is_fraud"), F.col(c))).alias("normal_mean"))
        g = F.try_divide(F.abs(F.col("fraud_mean") - F.col("normal_mean")), F.abs(F.col("normal_mean")))
        return agg.select(F.lit(c).alias("column_name"), F.col("fraud_mean").cast("double"),
                          F.col("normal_mean").cast("double"), g.alias("gap"), F.lit(t).alias("threshold"),
                          F.coalesce(g < t, F.lit(False)).alias("passed"))

    return union_all([gap(acc, "balance", 0.10), gap(acc, "holder_age", 0.10), gap(pay, "amount", 0.15),
                      gap(pay, "txn_hour", 0.10)])


def score_distribution_df(scores: DataFrame, metrics: list[str]) -> DataFrame:
    """Interpolated percentiles per metric column of an account-level table."""
    shares = {"p0": 0.0, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p90": 0.9, "p99": 0.99, "p100": 1.0}
    scores = cut(scores.select(*metrics))
    rows = [(m, *percentiles(scores, m, list(shares.values()))) for m in metrics]
    return scores.sparkSession.createDataFrame(rows, ", ".join(["metric string", *[f"{name} double" for name in shares]]))


def precision_at_k_df(risk: DataFrame, labels: DataFrame, k: int = 20, threshold: float = 0.7) -> DataFrame:
    """Top-k accounts of a ranking labelled fraud, whale or normal, with precision."""
    order = [F.col("risk_score").desc(), F.col("account_id").asc()]
    top = risk.orderBy(*order).limit(k).withColumn("rank", F.row_number().over(Window.orderBy(*order)))
    j = top.join(labels.select("account_id", "is_fraud", "is_whale"), "account_id", "left")
    cls = (F.when(F.coalesce("is_fraud", F.lit(False)), "FRAUD")
           .when(F.coalesce("is_whale", F.lit(False)), "WHALE").otherwise("NORMAL"))
    j = j.withColumn("label_class", cls)
    prec = j.agg(F.count_if(F.col("label_class") == "FRAUD") / F.lit(float(k))).scalar()
    return j.select(F.col("rank").cast("int"), "account_id", "label_class", prec.alias("precision"),
                    (prec > threshold).alias("passed"))


def group_quality_df(groups: DataFrame, ring_truth: DataFrame, accounts: DataFrame) -> DataFrame:
    """Best ring coverage, rings found, mean purity and purity of the ten largest groups."""
    rm = known_ring_members(ring_truth, accounts)
    g = groups.select("account_id", "community_id").filter(F.col("community_id").isNotNull())
    gsize = g.groupBy("community_id").agg(F.count(F.lit(1)).alias("gsize")).filter(F.col("gsize") >= 2)
    g = g.join(gsize.select("community_id"), "community_id", "left_semi")
    cont = rm.join(g, "account_id").groupBy("ring_id", "community_id").agg(F.count(F.lit(1)).alias("n"))
    rsize = rm.groupBy("ring_id").agg(F.count(F.lit(1)).alias("rsize"))
    cov = (rsize.join(cont.groupBy("ring_id").agg(F.max("n").alias("best")), "ring_id", "left")
           .select("ring_id", (F.coalesce("best", F.lit(0)) / F.col("rsize")).alias("cov")))
    pur = (gsize.join(cont.groupBy("community_id").agg(F.max("n").alias("top")), "community_id", "left")
           .select("community_id", "gsize", F.col("top").isNotNull().alias("has_ring"),
                   (F.coalesce("top", F.lit(0)) / F.col("gsize")).alias("purity")))
    top10 = pur.orderBy(F.col("gsize").desc(), F.col("community_id").asc()).limit(10).agg(F.avg("purity")).scalar()
    mean_purity = pur.filter(F.col("has_ring")).agg(F.avg("purity")).scalar()
    return cov.agg(F.max("cov").alias("max_coverage"),
                   F.avg(F.when(F.col("cov") >= 0.5, 1.0).otherwise(0.0)).alias("rings_found"),
                   mean_purity.alias("mean_purity"), top10.alias("top10_purity"))


def pair_quality_df(similarity: DataFrame, ring_truth: DataFrame, accounts: DataFrame, k: int = 100,
                    threshold: float = 0.6) -> DataFrame:
    """Strongest similarity pairs classified as same-ring, cross-ring or unknown."""
    order = [F.col("similarity").desc(), F.col("account_id").asc(), F.col("other_account_id").asc()]
    top = similarity.orderBy(*order).limit(k).select(
        F.least("account_id", "other_account_id").alias("a"), F.greatest("account_id", "other_account_id").alias("b")
    ).distinct()
    rm = known_ring_members(ring_truth, accounts)
    ra = rm.groupBy(F.col("account_id").alias("a")).agg(F.collect_set("ring_id").alias("ra"))
    rb = rm.groupBy(F.col("account_id").alias("b")).agg(F.collect_set("ring_id").alias("rb"))
    j = top.join(ra, "a", "left").join(rb, "b", "left")
    cls = (F.when(F.col("ra").isNotNull() & F.col("rb").isNotNull() & F.arrays_overlap("ra", "rb"), "same")
           .when(F.col("ra").isNotNull() & F.col("rb").isNotNull(), "cross").otherwise("unknown"))
    j = j.withColumn("cls", cls)
    agg = j.agg(F.count(F.lit(1)).alias("pairs"), F.count_if(F.col("cls") == "same").alias("same"),
                F.count_if(F.col("cls") == "cross").alias("cross"), F.count_if(F.col("cls") == "unknown").alias("unknown"))
    touch = (j.select("a", "b", F.explode(F.array_union(F.coalesce("ra", F.array().cast("array<bigint>")),
                                                        F.coalesce("rb", F.array().cast("array<bigint>")))).alias("ring"))
             .groupBy("ring").agg(F.count(F.lit(1)).alias("n")).agg(F.max("n")).scalar())
    share = F.try_divide(F.col("same").cast("double"), F.col("pairs").cast("double"))
    return agg.withColumn("largest_ring_pairs", touch).select(
        F.col("pairs").cast("bigint"), F.col("same").cast("bigint"), F.col("cross").cast("bigint"),
        F.col("unknown").cast("bigint"), share.alias("same_share"),
        F.coalesce((share > threshold) & (F.col("pairs") >= 5), F.lit(False)).alias("passed"),
        F.coalesce(F.col("largest_ring_pairs"), F.lit(0)).cast("bigint").alias("largest_ring_pairs"))


def modularity_df(arcs: DataFrame, assignment: DataFrame) -> DataFrame:
    """Modularity of ``assignment(id, community)`` on a symmetric multigraph of arcs.

    ``Q = sum over communities of in_c / 2m - (tot_c / 2m)**2``, where ``in_c``
    counts arcs inside ``c`` and ``tot_c`` sums the degrees of its nodes.
    Returns ``(modularity, communities, arcs)``.
    """
    a = assignment.select("id", "community")
    k = arcs.groupBy(F.col("src").alias("id")).agg(F.count(F.lit(1)).alias("k"))
    two_m = arcs.agg(F.count(F.lit(1))).scalar()
    tot = a.join(k, "id", "left").groupBy("community").agg(F.coalesce(F.sum("k"), F.lit(0)).alias("tot"))
    inside = (arcs.join(a.select(F.col("id").alias("src"), F.col("community")), "src")
              .join(a.select(F.col("id").alias("dst"), F.col("community").alias("c2")), "dst")
              .filter(F.col("community") == F.col("c2")).groupBy("community").agg(F.count(F.lit(1)).alias("inn")))
    per = tot.join(inside, "community", "left").select(
        F.try_divide(F.coalesce("inn", F.lit(0)).cast("double"), two_m.cast("double")).alias("x"),
        F.try_divide(F.col("tot").cast("double"), two_m.cast("double")).alias("y"))
    return per.agg(F.sum(F.col("x") - F.col("y") * F.col("y")).alias("modularity"),
                   F.count(F.lit(1)).cast("bigint").alias("communities")).select(
        "modularity", "communities", two_m.cast("bigint").alias("arcs"))


def referential_integrity_df(tables: dict[str, DataFrame]) -> DataFrame:
    """Orphan and unused keys for every foreign-key relation of the fraud and supply tables."""
    relations = [("payments", "account_id", "accounts", "account_id"),
                 ("payments", "merchant_id", "merchants", "merchant_id"),
                 ("transfers", "src_account_id", "accounts", "account_id"),
                 ("transfers", "dst_account_id", "accounts", "account_id"),
                 ("account_labels", "account_id", "accounts", "account_id"),
                 ("purchase_orders", "supplier_id", "suppliers", "supplier_id"),
                 ("purchase_orders", "part_id", "parts", "part_id"),
                 ("purchase_orders", "facility_id", "facilities", "facility_id"),
                 ("shipments", "po_id", "purchase_orders", "po_id"),
                 ("bom", "parent_part_id", "parts", "part_id"),
                 ("bom", "child_part_id", "parts", "part_id")]
    frames = []
    for child, ccol, parent, pcol in relations:
        keys = tables[parent].select(F.col(pcol).alias("k")).filter(F.col("k").isNotNull()).distinct()
        refs = tables[child].select(F.col(ccol).alias("k")).filter(F.col("k").isNotNull())
        per_key = refs.groupBy("k").agg(F.count(F.lit(1)).alias("n"))
        tagged = per_key.join(keys.withColumn("p", F.lit(True)), "k", "full")
        frames.append(tagged.agg(
            F.lit(f"{child}.{ccol}->{parent}").alias("relation"),
            F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("child_rows"),
            F.coalesce(F.sum(F.when(F.col("p").isNull(), F.col("n"))), F.lit(0)).cast("bigint").alias("orphan_rows"),
            F.count_if(F.col("p").isNull()).cast("bigint").alias("orphan_keys"),
            F.count_if(F.col("n").isNull()).cast("bigint").alias("unused_parent_keys")))
    return union_all(frames)


def run_metrics_df(d: FraudData) -> DataFrame:
    """Headline metrics of a fraud run, one row per metric, values as text with a type."""
    m = [
        d.accounts.agg(F.lit("accounts").alias("metric"), F.count(F.lit(1)).cast("string").alias("value"),
                       F.lit("int").alias("kind")),
        d.edges.agg(F.lit("transfer_edges").alias("metric"), F.count(F.lit(1)).cast("string").alias("value"),
                    F.lit("int").alias("kind")),
        d.clean_payments.agg(F.lit("clean_payments").alias("metric"), F.count(F.lit(1)).cast("string").alias("value"),
                             F.lit("int").alias("kind")),
        d.clean_payments.agg(F.lit("payment_volume").alias("metric"), F.sum("amount").cast("string").alias("value"),
                             F.lit("float").alias("kind")),
        d.transfers.agg(F.lit("transfer_volume").alias("metric"), F.sum("amount").cast("string").alias("value"),
                        F.lit("float").alias("kind")),
        d.clean_payments.agg(F.lit("mean_payment").alias("metric"), F.avg("amount").cast("string").alias("value"),
                             F.lit("float").alias("kind")),
    ]
    return union_all(m)


def metric_drift_df(baseline: DataFrame, current: DataFrame, pct: float = 5.0) -> DataFrame:
    """Compare metrics with a baseline: floats within ``pct`` percent, other values and zero baselines exact."""
    b = baseline.select("metric", F.col("value").alias("baseline"), F.col("kind").alias("bk"))
    c = current.select("metric", F.col("value").alias("current"), F.col("kind"))
    j = b.join(c, "metric", "full")
    bv, cv = F.col("baseline").cast("double"), F.col("current").cast("double")
    rel = F.when(bv != 0, F.abs(cv - bv) / F.abs(bv) * 100.0)
    ok = (F.when(F.col("baseline").isNull() | F.col("current").isNull(), F.lit(False))
          .when((F.coalesce("kind", "bk") == "float") & (bv != 0), rel <= pct)
          .otherwise(F.col("baseline") == F.col("current")))
    return j.select("metric", "baseline", "current", rel.alias("drift_pct"), F.lit(pct).alias("tolerance_pct"),
                    ok.alias("passed"))


# --------------------------------------------------------------------------- queries without a grouping input

def cutoff_exclusion(spark: SparkSession, base_dir: str) -> DataFrame:
    """Gate: at most a fifth of ring members under the similarity degree cutoff."""
    d = FraudData(spark, base_dir)
    return cutoff_exclusion_df(d.ring_truth, d.accounts, d.clean_payments)


def density_ratio(spark: SparkSession, base_dir: str) -> DataFrame:
    """Gate: ring edge density over background density of at least 100."""
    d = FraudData(spark, base_dir)
    return density_ratio_df(d.edges, d.ring_truth, d.accounts)


def hub_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whales and fraud accounts among the top 200 inbound accounts."""
    d = FraudData(spark, base_dir)
    return hub_profile_df(d.transfers, d.labels)


def cohort_jaccard(spark: SparkSession, base_dir: str) -> DataFrame:
    """Gate: within-ring merchant Jaccard over sampled cross pairs of at least 1.4."""
    d = FraudData(spark, base_dir)
    return cohort_jaccard_df(d.clean_payments, d.ring_truth, d.accounts)


def anchor_lift(spark: SparkSession, base_dir: str) -> DataFrame:
    """Gate: ring members pay their anchors at least twice as often as chance."""
    d = FraudData(spark, base_dir)
    return anchor_lift_df(d.clean_payments, d.ring_truth, d.accounts, d.merchants)


def column_leakage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Gate: plain columns must not give the fraud label away."""
    d = FraudData(spark, base_dir)
    return column_leakage_df(d.accounts, d.labels, d.clean_payments)


def score_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    """Percentiles of PageRank, similarity and degrees over all accounts."""
    d = FraudData(spark, base_dir)
    deg = account_degrees_df(d.accounts, d.edges, d.clean_payments)
    scores = d.risk.join(d.max_similarity, "account_id").join(deg, "account_id")
    return score_distribution_df(scores, ["risk_score", "similarity_score", "merchant_degree", "distinct_neighbours"])


def precision_at_k(spark: SparkSession, base_dir: str) -> DataFrame:
    """Top twenty PageRank accounts labelled fraud, whale or normal."""
    d = FraudData(spark, base_dir)
    return precision_at_k_df(d.risk, d.labels)


def pair_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Gate: share of the strongest similarity pairs that fall inside one ring."""
    d = FraudData(spark, base_dir)
    return pair_quality_df(d.similarity, d.ring_truth, d.accounts)


def referential_integrity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orphan and unused keys for every foreign-key relation."""
    names = ["accounts", "account_labels", "merchants", "payments", "transfers", "suppliers", "parts", "facilities",
             "bom", "purchase_orders", "shipments"]
    return referential_integrity_df({n: read_table(spark, base_dir, n) for n in names})


def metric_drift(spark: SparkSession, base_dir: str, pct: float = 5.0) -> DataFrame:
    """Compare this run's headline metrics with the saved baseline.

    The first run on a data folder saves its metrics as that folder's baseline; later runs
    compare with it. Only a missing baseline is written, never one that can't be read.
    """
    current = run_metrics_df(FraudData(spark, base_dir))
    path = table_path(spark, f"metric_baseline/{hashlib.sha256(base_dir.rstrip('/').encode()).hexdigest()[:16]}")
    try:
        baseline = spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        current.write.parquet(path)
        baseline = spark.read.parquet(path)
    return metric_drift_df(baseline, current, pct)


def arcs_of(edges: DataFrame) -> DataFrame:
    return arcs_both_ways(edges, "src_account_id", "dst_account_id")


# --------------------------------------------------------------------------- reference SQL (DuckDB, same tables as views)

_CP = "SELECT DISTINCT * FROM payments WHERE account_id IN (SELECT account_id FROM accounts) " \
      "AND merchant_id IN (SELECT merchant_id FROM merchants)"
_RM = "SELECT DISTINCT ring_id, account_id FROM (SELECT ring_id, unnest(account_ids) AS account_id FROM ring_truth) " \
      "WHERE account_id IN (SELECT account_id FROM accounts)"

CUTOFF_EXCLUSION_SQL = f"""
WITH cp AS ({_CP}), rm AS ({_RM}),
mem AS (SELECT DISTINCT account_id FROM rm),
md AS (SELECT account_id, count(DISTINCT merchant_id) AS m FROM cp GROUP BY 1),
agg AS (SELECT count(*) AS members, count(*) FILTER (WHERE coalesce(md.m, 0) < 5) AS excluded
        FROM mem LEFT JOIN md USING (account_id))
SELECT members, excluded, excluded::DOUBLE / nullif(members, 0) AS measured, 0.2 AS threshold,
       coalesce(excluded::DOUBLE / nullif(members, 0) <= 0.2, false) AS passed FROM agg
"""

DENSITY_RATIO_SQL = f"""
WITH rm AS ({_RM}),
te AS (SELECT DISTINCT src_account_id, dst_account_id FROM transfers WHERE src_account_id <> dst_account_id
         AND src_account_id IN (SELECT account_id FROM accounts) AND dst_account_id IN (SELECT account_id FROM accounts)),
inside AS (SELECT count(*) AS n FROM (SELECT DISTINCT te.src_account_id, te.dst_account_id FROM te
           JOIN rm s ON s.account_id = te.src_account_id JOIN rm d ON d.account_id = te.dst_account_id
            AND d.ring_id = s.ring_id)),
rp AS (SELECT coalesce(sum(n * (n - 1)), 0) AS p FROM (SELECT ring_id, count(*) AS n FROM rm GROUP BY 1)),
tot AS (SELECT (SELECT count(*) FROM te) AS edges, (SELECT count(DISTINCT account_id) FROM accounts) AS nacc),
d AS (SELECT inside.n::DOUBLE / nullif(rp.p, 0) AS ins,
             (tot.edges - inside.n)::DOUBLE / nullif(tot.nacc * (tot.nacc - 1) - rp.p, 0) AS bg
      FROM inside, rp, tot)
SELECT ins AS inside_density, bg AS background_density, CASE WHEN bg <> 0 THEN ins / bg END AS measured,
       100.0 AS threshold, coalesce(CASE WHEN bg <> 0 THEN ins / bg END >= 100, false) AS passed FROM d
"""

HUB_PROFILE_SQL = """
WITH inb AS (SELECT dst_account_id AS account_id, count(*) AS inbound FROM transfers GROUP BY 1),
top AS (SELECT * FROM inb ORDER BY inbound DESC, account_id LIMIT 200),
lab AS (SELECT top.*, l.is_whale, l.is_fraud FROM top LEFT JOIN account_labels l USING (account_id)),
snd AS (SELECT DISTINCT src_account_id AS account_id FROM transfers WHERE dst_account_id IN (SELECT account_id FROM top)),
sm AS (SELECT avg(coalesce(inb.inbound, 0)) AS m FROM snd LEFT JOIN inb USING (account_id))
SELECT count(*) FILTER (WHERE coalesce(is_whale, false)) AS whales,
       count(*) FILTER (WHERE coalesce(is_fraud, false)) AS fraud,
       count(*) FILTER (WHERE coalesce(is_whale, false)) / 200.0 AS whale_share,
       avg(inbound) AS mean_top_inbound, coalesce(any_value(sm.m), 0.0) AS mean_sender_inbound
FROM lab, sm
"""

ANCHOR_LIFT_SQL = f"""
WITH cp AS ({_CP}), rm AS ({_RM}),
fr AS (SELECT account_id, min(ring_id) AS ring_id FROM rm GROUP BY 1),
anc AS (SELECT DISTINCT ring_id, a.merchant_id FROM (SELECT ring_id, unnest(anchor_merchants) AS a FROM ring_truth)),
na AS (SELECT ring_id, count(*) AS na FROM anc GROUP BY 1),
nm AS (SELECT count(*) AS nm FROM merchants),
p AS (SELECT cp.merchant_id, fr.ring_id FROM cp JOIN fr USING (account_id)),
agg AS (SELECT count(anc.merchant_id)::DOUBLE / count(*) AS anchor_rate,
               avg(coalesce(na.na, 0) / nm.nm) AS uniform_rate
        FROM p LEFT JOIN anc ON anc.ring_id = p.ring_id AND anc.merchant_id = p.merchant_id
        LEFT JOIN na ON na.ring_id = p.ring_id CROSS JOIN nm)
SELECT anchor_rate, uniform_rate, anchor_rate / nullif(uniform_rate, 0) AS measured, 2.0 AS threshold,
       coalesce(anchor_rate / nullif(uniform_rate, 0) >= 2, false) AS passed FROM agg
"""

COLUMN_LEAKAGE_SQL = f"""
WITH cp AS ({_CP}),
acc AS (SELECT a.*, l.is_fraud FROM accounts a JOIN account_labels l USING (account_id)),
pay AS (SELECT p.*, l.is_fraud FROM cp p JOIN account_labels l USING (account_id)),
m AS (
  SELECT 'balance' AS column_name, avg(balance) FILTER (WHERE is_fraud) AS f, avg(balance) FILTER (WHERE NOT is_fraud) AS n,
         0.10 AS t FROM acc
  UNION ALL SELECT 'holder_age', avg(holder_age) FILTER (WHERE is_fraud), avg(holder_age) FILTER (WHERE NOT is_fraud), 0.10
  FROM acc
  UNION ALL SELECT 'amount', avg(amount) FILTER (WHERE is_fraud), avg(amount) FILTER (WHERE NOT is_fraud), 0.15 FROM pay
  UNION ALL SELECT 'txn_hour', avg(txn_hour) FILTER (WHERE is_fraud), avg(txn_hour) FILTER (WHERE NOT is_fraud), 0.10
  FROM pay)
SELECT column_name, f::DOUBLE AS fraud_mean, n::DOUBLE AS normal_mean, abs(f - n) / nullif(abs(n), 0) AS gap,
       t AS threshold, coalesce(abs(f - n) / nullif(abs(n), 0) < t, false) AS passed FROM m
"""

REFERENTIAL_INTEGRITY_SQL = " UNION ALL ".join(
    f"""SELECT '{child}.{ccol}->{parent}' AS relation,
       (SELECT count({ccol}) FROM {child}) AS child_rows,
       (SELECT count(*) FROM {child} WHERE {ccol} IS NOT NULL
          AND {ccol} NOT IN (SELECT {pcol} FROM {parent} WHERE {pcol} IS NOT NULL)) AS orphan_rows,
       (SELECT count(DISTINCT {ccol}) FROM {child} WHERE {ccol} IS NOT NULL
          AND {ccol} NOT IN (SELECT {pcol} FROM {parent} WHERE {pcol} IS NOT NULL)) AS orphan_keys,
       (SELECT count(DISTINCT {pcol}) FROM {parent} WHERE {pcol} IS NOT NULL
          AND {pcol} NOT IN (SELECT {ccol} FROM {child} WHERE {ccol} IS NOT NULL)) AS unused_parent_keys"""
    for child, ccol, parent, pcol in [
        ("payments", "account_id", "accounts", "account_id"), ("payments", "merchant_id", "merchants", "merchant_id"),
        ("transfers", "src_account_id", "accounts", "account_id"),
        ("transfers", "dst_account_id", "accounts", "account_id"),
        ("account_labels", "account_id", "accounts", "account_id"),
        ("purchase_orders", "supplier_id", "suppliers", "supplier_id"),
        ("purchase_orders", "part_id", "parts", "part_id"),
        ("purchase_orders", "facility_id", "facilities", "facility_id"),
        ("shipments", "po_id", "purchase_orders", "po_id"), ("bom", "parent_part_id", "parts", "part_id"),
        ("bom", "child_part_id", "parts", "part_id")])

PRECISION_AT_K_SQL = f"""
WITH RECURSIVE {PAGERANK_CTE},
top AS (SELECT account_id, row_number() OVER (ORDER BY risk_score DESC, account_id) AS rank FROM risk
        QUALIFY rank <= 20),
lab AS (SELECT top.rank, top.account_id,
               CASE WHEN coalesce(l.is_fraud, false) THEN 'FRAUD' WHEN coalesce(l.is_whale, false) THEN 'WHALE'
                    ELSE 'NORMAL' END AS label_class
        FROM top LEFT JOIN account_labels l USING (account_id)),
p AS (SELECT count(*) FILTER (WHERE label_class = 'FRAUD') / 20.0 AS precision FROM lab)
SELECT rank, account_id, label_class, precision, precision > 0.7 AS passed FROM lab, p
"""
