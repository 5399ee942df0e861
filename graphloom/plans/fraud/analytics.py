"""Portfolio analytics over the gold account table and the cleaned payments.

Each report is a fixed query over a cohort (ring community, risk tier, label):
grouped aggregates with partial aggregation, shares computed against a total
that is a scalar subquery, and top-k lists that keep only k rows per task
before the final merge.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from graphloom.functions.ranking import percentiles, rank_within, sum_of_largest
from graphloom.operators.loop import cut
from graphloom.operators.similarity import shared_partner_counts
from graphloom.plans.fraud.core import risky_accounts_df
from graphloom.plans.fraud.gold import FraudData


def ring_share_by_region_df(gold: DataFrame) -> DataFrame:
    """Ring-community accounts per region: count, share and rate per thousand."""
    agg = gold.groupBy("region").agg(F.count(F.lit(1)).alias("accounts"),
                                     F.count_if(F.col("is_ring_community")).alias("ring_accounts"))
    share = F.col("ring_accounts") / F.col("accounts")
    return agg.select("region", F.col("accounts").cast("bigint"), F.col("ring_accounts").cast("bigint"),
                      share.alias("ring_share"), (share * 1000.0).alias("per_thousand"))


def balance_exposure_df(gold: DataFrame) -> DataFrame:
    """Balance and share of the book per risk tier and region."""
    book = gold.agg(F.sum("balance")).scalar()
    agg = gold.groupBy("fraud_risk_tier", "region").agg(
        F.count(F.lit(1)).alias("account_count"), F.coalesce(F.sum("balance"), F.lit(0.0)).alias("total_balance"))
    return agg.select("fraud_risk_tier", "region", F.col("account_count").cast("bigint"), "total_balance",
                      F.try_divide(F.col("total_balance"), book).alias("share_of_book"))


def community_profile_df(gold: DataFrame, small_max: int = 150) -> DataFrame:
    """Small versus large communities: count, mean size, mean member features."""
    g = gold.filter(F.col("community_id").isNotNull()).withColumn(
        "size_class", F.when(F.col("community_size") <= small_max, "small").otherwise("large"))
    per_comm = g.groupBy("size_class", "community_id").agg(F.first("community_size").alias("size"))
    sizes = per_comm.groupBy("size_class").agg(F.count(F.lit(1)).alias("communities"), F.avg("size").alias("mean_size"))
    feats = g.groupBy("size_class").agg(
        F.avg("risk_score").alias("mean_risk_score"), F.avg("similarity_score").alias("mean_similarity_score"),
        F.avg("txn_count_30d").alias("mean_txn_count_30d"),
        F.avg("distinct_counterparty_count").alias("mean_counterparties"))
    return sizes.join(feats, "size_class").select(
        "size_class", F.col("communities").cast("bigint"), "mean_size", "mean_risk_score", "mean_similarity_score",
        "mean_txn_count_30d", "mean_counterparties")


def flow_split_df(members: DataFrame, transfers: DataFrame) -> DataFrame:
    """Internal, outbound and inbound transfer volume per community."""
    t = (transfers.join(members.select(F.col("account_id").alias("src_account_id"), F.col("community_id").alias("cs")),
                        "src_account_id", "left")
         .join(members.select(F.col("account_id").alias("dst_account_id"), F.col("community_id").alias("cd")),
               "dst_account_id", "left"))
    # a receiver without a community is outside the sender's community
    same = F.coalesce(F.col("cs") == F.col("cd"), F.lit(False))
    out_rows = t.filter(F.col("cs").isNotNull()).select(
        F.col("cs").alias("community_id"),
        F.when(same, F.col("amount")).otherwise(0.0).alias("internal"),
        F.when(~same, F.col("amount")).otherwise(0.0).alias("outbound"), F.lit(0.0).alias("inbound"))
    in_rows = t.filter(F.col("cd").isNotNull() & ~same).select(
        F.col("cd").alias("community_id"), F.lit(0.0).alias("internal"), F.lit(0.0).alias("outbound"),
        F.col("amount").alias("inbound"))
    agg = out_rows.unionByName(in_rows).groupBy("community_id").agg(
        F.sum("internal").alias("internal_amount"), F.sum("outbound").alias("outbound_amount"),
        F.sum("inbound").alias("inbound_amount"))
    comms = members.select("community_id").distinct()
    j = comms.join(agg, "community_id", "left")
    z = [F.coalesce(F.col(c), F.lit(0.0)).alias(c) for c in ("internal_amount", "outbound_amount", "inbound_amount")]
    j = j.select("community_id", *z)
    return j.withColumn("internal_share", F.try_divide(F.col("internal_amount"),
                                                       F.col("internal_amount") + F.col("outbound_amount")))


def spend_mix_df(clean_payments: DataFrame, merchants: DataFrame, gold: DataFrame) -> DataFrame:
    """Category mix of spend per risk tier and the high tier's share of each category."""
    p = (clean_payments.join(merchants.select("merchant_id", "category"), "merchant_id")
         .join(gold.select("account_id", "fraud_risk_tier"), "account_id"))
    agg = p.groupBy("fraud_risk_tier", "category").agg(F.count(F.lit(1)).alias("txn_count"),
                                                       F.sum("amount").alias("amount"))
    tier_total = agg.groupBy("fraud_risk_tier").agg(F.sum("amount").alias("tier_amount"))
    cat = agg.groupBy("category").agg(F.sum("amount").alias("cat_amount"),
                                      F.sum(F.when(F.col("fraud_risk_tier") == "high", F.col("amount"))
                                            .otherwise(0.0)).alias("high_amount"))
    j = agg.join(tier_total, "fraud_risk_tier").join(cat, "category")
    return j.select("fraud_risk_tier", "category", F.col("txn_count").cast("bigint"), "amount",
                    F.try_divide(F.col("amount"), F.col("tier_amount")).alias("tier_share"),
                    F.try_divide(F.col("high_amount"), F.col("cat_amount")).alias("high_share_of_category"))


def cohort_compare_df(gold: DataFrame, labels: DataFrame) -> DataFrame:
    """Fraud-labelled versus other accounts: means and medians of scores and activity."""
    j = cut(gold.join(labels.select("account_id", "is_fraud"), "account_id", "left")
            .select("is_fraud", "risk_score", "similarity_score", "inbound_transfer_events", "txn_count_30d",
                    "distinct_counterparty_count"))
    median = F.lit(None).cast("double")
    for cohort in (True, False, None):
        chosen = F.col("is_fraud").eqNullSafe(F.lit(cohort).cast("boolean"))
        median = F.when(chosen, F.lit(percentiles(j.filter(chosen), "risk_score", [0.5])[0])).otherwise(median)
    means = j.groupBy("is_fraud").agg(
        F.count(F.lit(1)).cast("bigint").alias("accounts"), F.avg("risk_score").alias("mean_risk_score"),
        F.avg("similarity_score").alias("mean_similarity_score"),
        F.avg("inbound_transfer_events").alias("mean_inbound_transfer_events"),
        F.avg("txn_count_30d").alias("mean_txn_count_30d"),
        F.avg("distinct_counterparty_count").alias("mean_counterparties"))
    return means.select("is_fraud", "accounts", "mean_risk_score", median.alias("median_risk_score"),
                        "mean_similarity_score", "mean_inbound_transfer_events", "mean_txn_count_30d",
                        "mean_counterparties")


def community_regions_df(gold: DataFrame) -> DataFrame:
    """Most frequent region of each community and the region of its top-ranked member."""
    g = gold.filter(F.col("community_id").isNotNull())
    counts = (g.filter(F.col("region").isNotNull()).groupBy("community_id", "region")
              .agg(F.count(F.lit(1)).alias("n")))
    main = counts.groupBy("community_id").agg(
        F.min_by(F.struct("region", "n"), F.struct((-F.col("n")).alias("k"), F.col("region"))).alias("m"))
    base = g.groupBy("community_id").agg(F.first("community_size").alias("size"),
                                         F.min_by("region", "community_risk_rank").alias("top_account_region"))
    j = base.join(main, "community_id", "left")
    return j.select("community_id", F.col("m.region").alias("main_region"),
                    (F.col("m.n") / F.col("size")).alias("main_region_share"), "top_account_region")


def merchant_favorites_df(clean_payments: DataFrame, merchants: DataFrame, gold: DataFrame, k: int = 10) -> DataFrame:
    """Top merchants by ring-community visitors and by all visitors, side by side."""
    visits = clean_payments.select("merchant_id", "account_id").distinct().join(
        gold.select("account_id", "is_ring_community"), "account_id", "left")
    agg = visits.groupBy("merchant_id").agg(
        F.count_if(F.coalesce(F.col("is_ring_community"), F.lit(False))).alias("ring_visitors"),
        F.count(F.lit(1)).alias("all_visitors"))
    # global ranks by a distributed sort (no single-task ordering, no pairwise comparison)
    one = F.lit(0).alias("_all")
    ring_rank = rank_within(agg.filter(F.col("ring_visitors") > 0).select("merchant_id", "ring_visitors", one),
                            ["_all"], [F.col("ring_visitors").desc(), F.col("merchant_id").asc()], "ring_rank")
    all_rank = rank_within(agg.select("merchant_id", "all_visitors", one), ["_all"],
                           [F.col("all_visitors").desc(), F.col("merchant_id").asc()], "all_rank")
    j = (agg.join(ring_rank.select("merchant_id", "ring_rank"), "merchant_id", "left")
         .join(all_rank.select("merchant_id", "all_rank"), "merchant_id", "left")
         .filter((F.col("ring_rank") <= k) | (F.col("all_rank") <= k))
         .join(merchants.select("merchant_id", "category"), "merchant_id", "left"))
    return j.select("merchant_id", "category", F.col("ring_visitors").cast("bigint"),
                    F.col("all_visitors").cast("bigint"), F.col("ring_rank").cast("int"),
                    F.col("all_rank").cast("int"))


def merchant_lift_df(clean_payments: DataFrame, gold: DataFrame) -> DataFrame:
    """Per merchant: ring-community share of payments and customers against the book baseline."""
    p = clean_payments.join(gold.select("account_id", "is_ring_community"), "account_id", "left").withColumn(
        "ring", F.coalesce(F.col("is_ring_community"), F.lit(False)))
    baseline = p.agg(F.try_divide(F.count_if("ring").cast("double"), F.count(F.lit(1)).cast("double"))).scalar()
    cust = p.select("account_id", "ring").distinct()
    cust_base = cust.agg(F.try_divide(F.count_if("ring").cast("double"), F.count(F.lit(1)).cast("double"))).scalar()
    agg = p.groupBy("merchant_id").agg(F.count_if("ring").alias("ring_txns"), F.count(F.lit(1)).alias("all_txns"),
                                       F.countDistinct(F.when(F.col("ring"), F.col("account_id"))).alias("ring_cust"),
                                       F.countDistinct("account_id").alias("all_cust"))
    share = F.col("ring_txns") / F.col("all_txns")
    return agg.select("merchant_id", F.col("ring_txns").cast("bigint"), F.col("all_txns").cast("bigint"),
                      share.alias("ring_share"),
                      F.when(baseline != 0, share / baseline).alias("lift"),
                      F.when(cust_base != 0, (F.col("ring_cust") / F.col("all_cust")) / cust_base).alias("customer_lift"))


def merchant_concentration_df(clean_payments: DataFrame, members: DataFrame, k: int = 10) -> DataFrame:
    """Largest community's share of each merchant's customers; volume share of its top customers."""
    per = clean_payments.groupBy("merchant_id", "account_id").agg(F.sum("amount").alias("amt"))
    tot = per.groupBy("merchant_id").agg(F.count(F.lit(1)).alias("customers"), F.sum("amt").alias("total"))
    comm = (per.join(members, "account_id").groupBy("merchant_id", "community_id").agg(F.count(F.lit(1)).alias("c"))
            .groupBy("merchant_id").agg(F.max("c").alias("top_c")))
    w = Window.partitionBy("merchant_id").orderBy(F.col("amt").desc(), F.col("account_id").asc())
    top = (per.withColumn("r", F.row_number().over(w)).filter(F.col("r") <= k)
           .groupBy("merchant_id").agg(F.sum("amt").alias("top_amt")))
    j = tot.join(comm, "merchant_id", "left").join(top, "merchant_id", "left")
    return j.select("merchant_id", F.col("customers").cast("bigint"),
                    (F.coalesce("top_c", F.lit(0)) / F.col("customers")).alias("top_community_share"),
                    F.try_divide(F.col("top_amt"), F.col("total")).alias("top10_volume_share"))


def review_queue_df(gold: DataFrame, clean_payments: DataFrame, k: int = 15) -> DataFrame:
    """Riskiest ring-community accounts with their payment volume."""
    order = [F.col("risk_score").desc(), F.col("account_id").asc()]
    top = gold.filter(F.col("is_ring_community")).orderBy(*order).limit(k).withColumn(
        "queue_rank", F.row_number().over(Window.orderBy(*order)))
    pay = (clean_payments.join(top.select("account_id"), "account_id", "left_semi").groupBy("account_id")
           .agg(F.count(F.lit(1)).alias("payment_count"), F.sum("amount").alias("payment_volume")))
    j = top.join(pay, "account_id", "left")
    return j.select("account_id", "community_id", "risk_score", "similarity_score",
                    F.coalesce("payment_count", F.lit(0)).cast("bigint").alias("payment_count"),
                    F.coalesce("payment_volume", F.lit(0.0)).alias("payment_volume"),
                    F.col("queue_rank").cast("int"))


def top_spenders_df(clean_payments: DataFrame, k: int = 20) -> DataFrame:
    """Top spenders with merchants and night share; the top decile's share of all spend."""
    per = clean_payments.groupBy("account_id").agg(
        F.sum("amount").alias("total_spend"), F.countDistinct("merchant_id").alias("distinct_merchants"),
        F.try_divide(F.count_if(F.col("txn_hour").between(0, 5)).cast("double"),
                     F.count("txn_hour").cast("double")).alias("night_ratio"))
    per = cut(per)
    n = per.count()
    decile = -(-n // 10)
    order = [F.col("total_spend").desc(), F.col("account_id").asc()]
    top_decile = sum_of_largest(per, "total_spend", decile)
    share = F.try_divide(F.lit(top_decile), per.agg(F.sum("total_spend")).scalar())
    top = per.orderBy(*order).limit(k).withColumn("spend_rank", F.row_number().over(Window.orderBy(*order)))
    return top.select("account_id", "total_spend", F.col("distinct_merchants").cast("bigint"), "night_ratio",
                      F.col("spend_rank").cast("int"), share.alias("top_decile_share"))


def night_spenders_df(clean_payments: DataFrame, accounts: DataFrame, min_night_ratio: float = 0.2,
                      k: int = 15) -> DataFrame:
    """Largest spenders above the mean of all paying accounts with many payments between midnight and six."""
    per = cut(clean_payments.groupBy("account_id").agg(
        F.sum("amount").alias("total_spend"),
        F.try_divide(F.count_if(F.col("txn_hour").between(0, 5)).cast("double"),
                     F.count("txn_hour").cast("double")).alias("night_ratio")))
    order = [F.col("total_spend").desc(), F.col("account_id").asc()]
    top = (per.filter((F.col("total_spend") > per.agg(F.avg("total_spend")).scalar()) & (F.col("night_ratio") > min_night_ratio))
           .orderBy(*order).limit(k).withColumn("spend_rank", F.row_number().over(Window.orderBy(*order)).cast("int")))
    return (accounts.select("account_id", "balance").join(F.broadcast(top), "account_id")
            .select("account_id", "total_spend", "night_ratio", "balance", "spend_rank"))


def pair_review_queue_df(pairs: DataFrame, gold: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most similar account pairs with the risk tier of both accounts."""
    order = [F.col("similarity_score").desc(), F.col("account_id_a").asc(), F.col("account_id_b").asc()]
    top = pairs.orderBy(*order).limit(k).withColumn("queue_rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    tier = lambda side: gold.select(F.col("account_id").alias(f"account_id_{side}"), F.col("fraud_risk_tier").alias(f"tier_{side}"))
    return (top.join(tier("a"), "account_id_a", "left").join(tier("b"), "account_id_b", "left")
            .select("account_id_a", "account_id_b", "similarity_score", "same_community", "tier_a", "tier_b", "queue_rank"))


def ring_volume_queue_df(members: DataFrame, rings: DataFrame, clean_payments: DataFrame) -> DataFrame:
    """Candidate rings by their members' payments, with single and running shares of all payments."""
    paid = (clean_payments.groupBy("account_id").agg(F.sum("amount").alias("paid"))
            .join(members.select("account_id", "community_id"), "account_id")
            .groupBy("community_id").agg(F.sum("paid").alias("paid")))
    volume = F.coalesce("paid", F.lit(0.0))
    share = F.try_divide(volume, clean_payments.agg(F.sum("amount")).scalar())
    # one row for each candidate ring, a table far smaller than its accounts
    order = Window.orderBy(F.col("payment_volume").desc(), F.col("community_id").asc())
    return (rings.filter("is_ring_candidate").join(paid, "community_id", "left")
            .select("community_id", F.col("member_count").cast("bigint").alias("member_count"), volume.alias("payment_volume"),
                    share.alias("book_share"))
            .withColumn("volume_rank", F.row_number().over(order).cast("int"))
            .withColumn("running_share", F.sum("book_share").over(order.rowsBetween(Window.unboundedPreceding, 0))))


def ego_network_df(seeds: DataFrame, edges: DataFrame, clean_payments: DataFrame) -> DataFrame:
    """For each account of ``seeds``: whom it sent money to and which merchants it paid."""
    ids = seeds.select("account_id").distinct()
    sent = (edges.withColumnRenamed("src_account_id", "account_id").filter("account_id != dst_account_id").join(ids, "account_id")
            .select("account_id", F.lit("TRANSFERRED_TO").alias("edge_type"), F.col("dst_account_id").alias("neighbour_id"),
                    F.col("transfer_count").cast("bigint").alias("event_count"), "total_amount"))
    paid = (clean_payments.join(ids, "account_id").groupBy("account_id", F.col("merchant_id").alias("neighbour_id"))
            .agg(F.count(F.lit(1)).alias("event_count"), F.sum("amount").alias("total_amount"))
            .withColumn("edge_type", F.lit("TRANSACTED_WITH")))
    return sent.unionByName(paid)


def counterparty_concentration_df(transfers: DataFrame) -> DataFrame:
    """Per sender: share to its top three and five receivers, and volume in repeated pairs."""
    pair = transfers.groupBy("src_account_id", "dst_account_id").agg(F.sum("amount").alias("amt"),
                                                                      F.count(F.lit(1)).alias("n"))
    totals = pair.groupBy("src_account_id").agg(
        F.sum("amt").alias("total_sent"), F.count(F.lit(1)).alias("counterparties"),
        F.sum(F.when(F.col("n") >= 5, F.col("amt")).otherwise(0.0)).alias("repeated_pair_volume"))
    # only the five largest receivers per sender are ranked: a filtered row_number, limited per task
    w = Window.partitionBy("src_account_id").orderBy(F.col("amt").desc(), F.col("dst_account_id").asc())
    top = (pair.withColumn("r", F.row_number().over(w)).filter(F.col("r") <= 5)
           .groupBy("src_account_id").agg(F.sum(F.when(F.col("r") <= 3, F.col("amt")).otherwise(0.0)).alias("t3"),
                                          F.sum("amt").alias("t5")))
    agg = totals.join(top, "src_account_id")
    return agg.select("src_account_id", "total_sent", F.col("counterparties").cast("bigint"),
                      F.when(F.col("total_sent") != 0, F.col("t3") / F.col("total_sent")).alias("top3_share"),
                      F.when(F.col("total_sent") != 0, F.col("t5") / F.col("total_sent")).alias("top5_share"),
                      "repeated_pair_volume")


def naive_signals_df(accounts: DataFrame, transfers: DataFrame, edges: DataFrame,
                     clean_payments: DataFrame) -> DataFrame:
    """Inbound transfers, two-way partners and accounts sharing a merchant, per account."""
    inbound = transfers.groupBy(F.col("dst_account_id").alias("account_id")).agg(F.count(F.lit(1)).alias("inbound_count"))
    e = edges.select("src_account_id", "dst_account_id")
    back = e.select(F.col("dst_account_id").alias("src_account_id"), F.col("src_account_id").alias("dst_account_id"))
    two = (e.join(back, ["src_account_id", "dst_account_id"], "left_semi")
           .groupBy(F.col("src_account_id").alias("account_id")).agg(F.count(F.lit(1)).alias("two_way_partners")))
    shared = shared_partner_counts(clean_payments.select(F.col("account_id").alias("node"),
                                                         F.col("merchant_id").alias("item")))
    shared = shared.select(F.col("node").alias("account_id"), F.col("partners").alias("shared_merchant_accounts"))
    j = (accounts.select("account_id").join(inbound, "account_id", "left").join(two, "account_id", "left")
         .join(shared, "account_id", "left"))
    return j.select("account_id", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                                    for c in ("inbound_count", "two_way_partners", "shared_merchant_accounts")])


def balance_tiers_df(accounts: DataFrame) -> DataFrame:
    """Accounts per balance tier with mean balance and holder age range."""
    b = F.col("balance")
    tier = F.when(b.isNull(), "unknown").when(b < 10000, "low").when(b < 100000, "mid").otherwise("high")
    return accounts.withColumn("balance_tier", tier).groupBy("balance_tier").agg(
        F.count(F.lit(1)).cast("bigint").alias("accounts"), F.avg("balance").alias("mean_balance"),
        F.min("holder_age").cast("int").alias("min_holder_age"), F.max("holder_age").cast("int").alias("max_holder_age"))


# --------------------------------------------------------------------------- queries without a grouping input

def top_spenders(spark: SparkSession, base_dir: str) -> DataFrame:
    """Top spenders with merchants, night share and the top decile's share of spend."""
    return top_spenders_df(FraudData(spark, base_dir).clean_payments)


def night_spenders(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accounts that spend more than average, over a fifth of it at night, with their balance."""
    d = FraudData(spark, base_dir)
    return night_spenders_df(d.clean_payments, d.accounts)


def ego_network(spark: SparkSession, base_dir: str) -> DataFrame:
    """Receivers and merchants of the accounts with the highest PageRank."""
    d = FraudData(spark, base_dir)
    return ego_network_df(risky_accounts_df(d.accounts, d.risk, d.clean_payments), d.edges, d.clean_payments)


def counterparty_concentration(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per sender concentration of transferred money on its top counterparties."""
    return counterparty_concentration_df(FraudData(spark, base_dir).transfers)


def naive_signals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Non-graph baseline signals per account."""
    d = FraudData(spark, base_dir)
    return naive_signals_df(d.accounts, d.transfers, d.edges, d.clean_payments)


def balance_tiers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accounts grouped by balance tier."""
    return balance_tiers_df(FraudData(spark, base_dir).accounts)


# --------------------------------------------------------------------------- reference SQL (DuckDB, same tables as views)

_CP = "SELECT DISTINCT * FROM payments WHERE account_id IN (SELECT account_id FROM accounts) " \
      "AND merchant_id IN (SELECT merchant_id FROM merchants)"

TOP_SPENDERS_SQL = f"""
WITH cp AS ({_CP}),
per AS (SELECT account_id, sum(amount) AS total_spend, count(DISTINCT merchant_id) AS distinct_merchants,
               count(*) FILTER (WHERE txn_hour BETWEEN 0 AND 5)::DOUBLE / nullif(count(txn_hour), 0) AS night_ratio
        FROM cp GROUP BY 1),
ranked AS (SELECT *, row_number() OVER (ORDER BY total_spend DESC, account_id) AS spend_rank FROM per),
share AS (SELECT sum(total_spend) FILTER (WHERE spend_rank <= ceil((SELECT count(*) FROM per) / 10.0))
                 / sum(total_spend) AS top_decile_share FROM ranked)
SELECT account_id, total_spend, distinct_merchants, night_ratio, spend_rank, top_decile_share
FROM ranked CROSS JOIN share WHERE spend_rank <= 20
"""

NIGHT_SPENDERS_SQL = f"""
WITH cp AS ({_CP}),
per AS (SELECT account_id, sum(amount) AS total_spend,
               count(*) FILTER (WHERE txn_hour BETWEEN 0 AND 5)::DOUBLE / nullif(count(txn_hour), 0) AS night_ratio
        FROM cp GROUP BY 1),
top AS (SELECT *, row_number() OVER (ORDER BY total_spend DESC, account_id) AS spend_rank FROM per
        WHERE total_spend > (SELECT avg(total_spend) FROM per) AND night_ratio > 0.2)
SELECT account_id, total_spend, night_ratio, balance, spend_rank FROM top JOIN accounts USING (account_id) WHERE spend_rank <= 15
"""

COUNTERPARTY_CONCENTRATION_SQL = """
WITH pair AS (SELECT src_account_id, dst_account_id, sum(amount) AS amt, count(*) AS n FROM transfers GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY src_account_id ORDER BY amt DESC, dst_account_id) AS rk FROM pair)
SELECT src_account_id, sum(amt) AS total_sent, count(*) AS counterparties,
       CASE WHEN sum(amt) <> 0 THEN coalesce(sum(amt) FILTER (WHERE rk <= 3), 0) / sum(amt) END AS top3_share,
       CASE WHEN sum(amt) <> 0 THEN coalesce(sum(amt) FILTER (WHERE rk <= 5), 0) / sum(amt) END AS top5_share,
       coalesce(sum(amt) FILTER (WHERE n >= 5), 0.0) AS repeated_pair_volume
FROM r GROUP BY 1
"""

NAIVE_SIGNALS_SQL = f"""
WITH cp AS ({_CP}),
te AS (SELECT DISTINCT src_account_id, dst_account_id FROM transfers WHERE src_account_id <> dst_account_id
         AND src_account_id IN (SELECT account_id FROM accounts) AND dst_account_id IN (SELECT account_id FROM accounts)),
inb AS (SELECT dst_account_id AS account_id, count(*) AS n FROM transfers GROUP BY 1),
two AS (SELECT e.src_account_id AS account_id, count(*) AS n FROM te e
        JOIN te b ON b.src_account_id = e.dst_account_id AND b.dst_account_id = e.src_account_id GROUP BY 1),
s AS (SELECT DISTINCT account_id, merchant_id FROM cp),
sh AS (SELECT x.account_id, count(DISTINCT y.account_id) AS n FROM s x
       JOIN s y ON x.merchant_id = y.merchant_id AND x.account_id <> y.account_id GROUP BY 1)
SELECT a.account_id, coalesce(inb.n, 0) AS inbound_count, coalesce(two.n, 0) AS two_way_partners,
       coalesce(sh.n, 0) AS shared_merchant_accounts
FROM accounts a LEFT JOIN inb USING (account_id) LEFT JOIN two USING (account_id) LEFT JOIN sh USING (account_id)
"""

BALANCE_TIERS_SQL = """
SELECT CASE WHEN balance IS NULL THEN 'unknown' WHEN balance < 10000 THEN 'low' WHEN balance < 100000 THEN 'mid'
            ELSE 'high' END AS balance_tier,
       count(*) AS accounts, avg(balance) AS mean_balance, min(holder_age) AS min_holder_age,
       max(holder_age) AS max_holder_age
FROM accounts GROUP BY 1
"""
