"""Fraud graph: cleaned inputs, edge list, activity features and PageRank.

The fraud property graph has Account and Merchant nodes, TRANSFERRED_TO edges
(account to account, one per distinct ordered pair) and TRANSACTED_WITH edges
(account to merchant). Every job here is keyed by account id: aggregates are
computed per key with map-side partial aggregation and joined back to the
account table, which shares the same hash partitioning.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from graphloom.operators.graph import arcs_both_ways
from graphloom.operators.pagerank import pagerank
from graphloom.sources.tables import read_table

# Date the account-age and other "as of" figures are measured at; payments and
# transfers in the data end on 2024-07-01.
FRAUD_AS_OF = dt.date(2024, 7, 1)
WINDOW_DAYS = 30


def load(spark: SparkSession, base_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, base_dir, n) for n in names]


# --------------------------------------------------------------------------- clean inputs

def clean_payments_split(payments: DataFrame, accounts: DataFrame,
                         merchants: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Payments collapsed to one row per ``txn_id``, split into kept and quarantined.

    Re-sent rows are equal in every column, so one row per ``txn_id`` is kept.
    A payment whose account is unknown is quarantined as ``unknown_account``;
    otherwise one whose merchant is unknown as ``unknown_merchant``.
    """
    once = payments.dropDuplicates(["txn_id"])
    acc = accounts.select("account_id").distinct().withColumn("_acc", F.lit(True))
    mer = merchants.select("merchant_id").distinct().withColumn("_mer", F.lit(True))
    tagged = once.join(acc, "account_id", "left").join(mer, "merchant_id", "left")
    cols = [c for c in payments.columns]
    kept = tagged.filter(F.col("_acc").isNotNull() & F.col("_mer").isNotNull()).select(*cols)
    rejected = (tagged.filter(F.col("_acc").isNull() | F.col("_mer").isNull())
                .select(*cols, F.when(F.col("_acc").isNull(), "unknown_account")
                        .otherwise("unknown_merchant").alias("reason")))
    return kept, rejected


def clean_payments_df(payments: DataFrame, accounts: DataFrame, merchants: DataFrame) -> DataFrame:
    return clean_payments_split(payments, accounts, merchants)[0]


def transfer_edges_df(transfers: DataFrame, accounts: DataFrame) -> DataFrame:
    """Distinct directed account pairs with row count, amount and first/last time.

    Self-transfers and transfers touching unknown accounts are left out.
    """
    ids = accounts.select("account_id").distinct()
    t = (transfers.filter(F.col("src_account_id") != F.col("dst_account_id"))
         .join(ids.withColumnRenamed("account_id", "src_account_id"), "src_account_id", "left_semi")
         .join(ids.withColumnRenamed("account_id", "dst_account_id"), "dst_account_id", "left_semi"))
    return t.groupBy("src_account_id", "dst_account_id").agg(
        F.count(F.lit(1)).alias("transfer_count"),
        F.sum("amount").alias("total_amount"),
        F.min("transfer_timestamp").alias("first_ts"),
        F.max("transfer_timestamp").alias("last_ts"))


# --------------------------------------------------------------------------- features

def account_activity_df(accounts: DataFrame, transfers: DataFrame, clean_payments: DataFrame,
                        days: int = WINDOW_DAYS) -> DataFrame:
    """Inbound transfer rows, 30-day payment count and merchants, distinct counterparties.

    The window ends at the latest payment time ``T`` and includes ``T - days``.
    ``T`` is a scalar subquery, computed once and inlined into the filter.
    """
    inbound = transfers.groupBy(F.col("dst_account_id").alias("account_id")).agg(
        F.count(F.lit(1)).alias("inbound_transfer_events"))
    latest = clean_payments.agg(F.max("txn_timestamp")).scalar()
    recent = (clean_payments.filter(F.col("txn_timestamp") >= latest - F.expr(f"INTERVAL {days} DAYS"))
              .groupBy("account_id").agg(F.count(F.lit(1)).alias("txn_count_30d"),
                                         F.countDistinct("merchant_id").alias("distinct_merchant_count_30d")))
    sides = transfers.select(F.col("src_account_id").alias("account_id"), F.col("dst_account_id").alias("other")) \
        .unionByName(transfers.select(F.col("dst_account_id").alias("account_id"),
                                      F.col("src_account_id").alias("other")))
    counter = sides.groupBy("account_id").agg(F.countDistinct("other").alias("distinct_counterparty_count"))
    out = (accounts.select("account_id")
           .join(inbound, "account_id", "left")
           .join(recent, "account_id", "left")
           .join(counter, "account_id", "left"))
    counts = ["inbound_transfer_events", "txn_count_30d", "distinct_merchant_count_30d",
              "distinct_counterparty_count"]
    return out.select("account_id", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in counts])


def account_degrees_df(accounts: DataFrame, edges: DataFrame, clean_payments: DataFrame) -> DataFrame:
    """Out, in, total and distinct-neighbour degree on transfer edges; merchant degree."""
    out_d = edges.groupBy(F.col("src_account_id").alias("account_id")).agg(F.count(F.lit(1)).alias("out_degree"))
    in_d = edges.groupBy(F.col("dst_account_id").alias("account_id")).agg(F.count(F.lit(1)).alias("in_degree"))
    nb = (edges.select(F.col("src_account_id").alias("account_id"), F.col("dst_account_id").alias("other"))
          .unionByName(edges.select(F.col("dst_account_id").alias("account_id"),
                                    F.col("src_account_id").alias("other")))
          .groupBy("account_id").agg(F.countDistinct("other").alias("distinct_neighbours")))
    md = clean_payments.groupBy("account_id").agg(F.countDistinct("merchant_id").alias("merchant_degree"))
    res = (accounts.select("account_id").distinct()
           .join(out_d, "account_id", "left").join(in_d, "account_id", "left")
           .join(nb, "account_id", "left").join(md, "account_id", "left"))
    def z(c: str):
        return F.coalesce(F.col(c), F.lit(0)).cast("bigint")
    return res.select("account_id", z("out_degree").alias("out_degree"), z("in_degree").alias("in_degree"),
                      (z("out_degree") + z("in_degree")).alias("total_degree"),
                      z("distinct_neighbours").alias("distinct_neighbours"),
                      z("merchant_degree").alias("merchant_degree"))


def account_pagerank_df(accounts: DataFrame, edges: DataFrame, damping: float = 0.85,
                        max_iter: int = 20) -> DataFrame:
    """PageRank on the undirected transfer graph: each distinct edge gives one arc each way."""
    arcs = arcs_both_ways(edges, "src_account_id", "dst_account_id")
    pr = pagerank(accounts.select(F.col("account_id").alias("id")), arcs, damping=damping, max_iter=max_iter)
    return pr.select(F.col("id").alias("account_id"), F.col("rank").alias("risk_score"))


def graph_counts_df(accounts: DataFrame, merchants: DataFrame, edges: DataFrame,
                    clean_payments: DataFrame) -> DataFrame:
    """Nodes per label and edges per type of the fraud property graph."""
    parts = [
        accounts.agg(F.lit("node").alias("kind"), F.lit("Account").alias("name"),
                     F.countDistinct("account_id").alias("count")),
        merchants.agg(F.lit("node").alias("kind"), F.lit("Merchant").alias("name"),
                      F.countDistinct("merchant_id").alias("count")),
        edges.agg(F.lit("edge").alias("kind"), F.lit("TRANSFERRED_TO").alias("name"),
                  F.count(F.lit(1)).alias("count")),
        clean_payments.select("account_id", "merchant_id").distinct().agg(
            F.lit("edge").alias("kind"), F.lit("TRANSACTED_WITH").alias("name"), F.count(F.lit(1)).alias("count")),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("kind", "name", F.col("count").cast("bigint").alias("count"))


def risky_accounts_df(accounts: DataFrame, risk: DataFrame, clean_payments: DataFrame,
                      as_of: dt.date = FRAUD_AS_OF, k: int = 25) -> DataFrame:
    """Top-k accounts by PageRank with scaled score, velocity, diversity and age.

    The top k are chosen first (a per-partition top-k and one small merge), and
    only those k accounts are joined to their payments.
    """
    top = risk.orderBy(F.col("risk_score").desc(), F.col("account_id").asc()).limit(k)
    top = top.withColumn("risk_rank", F.row_number().over(
        Window.orderBy(F.col("risk_score").desc(), F.col("account_id").asc())))
    top_max = top.agg(F.max("risk_score")).scalar()
    pay = (clean_payments.join(top.select("account_id"), "account_id", "left_semi")
           .groupBy("account_id").agg(F.count(F.lit(1)).alias("txn_count"),
                                      F.countDistinct("merchant_id").alias("distinct_merchants")))
    res = (top.join(pay, "account_id", "left")
           .join(accounts.select("account_id", "opened_date"), "account_id", "left"))
    txn = F.coalesce("txn_count", F.lit(0)).cast("bigint")
    dm = F.coalesce("distinct_merchants", F.lit(0)).cast("bigint")
    age = F.when(F.col("opened_date").isNull(), 0).otherwise(
        F.greatest(F.lit(0), F.datediff(F.lit(as_of), F.col("opened_date"))))
    return res.select(
        "account_id", "risk_score",
        F.when(top_max > 1, F.col("risk_score") / top_max).otherwise(F.col("risk_score")).alias("scaled_score"),
        txn.alias("txn_count"), dm.alias("distinct_merchants"),
        F.when(txn >= 50, "High").when(txn >= 15, "Medium").otherwise("Low").alias("velocity"),
        F.when(dm >= 20, "High").when(dm >= 8, "Medium").otherwise("Low").alias("merchant_diversity"),
        age.cast("int").alias("account_age_days"), F.col("risk_rank").cast("int").alias("risk_rank"))


# --------------------------------------------------------------------------- queries

def clean_payments(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed payments, one row per txn_id, known account and merchant; rejects quarantined."""
    from graphloom.sources.tables import write_named
    payments, accounts, merchants = load(spark, base_dir, "payments", "accounts", "merchants")
    kept, rejected = clean_payments_split(payments, accounts, merchants)
    write_named(rejected, "payments_quarantine")
    return write_named(kept, "clean_payments", cluster_by=["account_id"])


def transfer_edges(spark: SparkSession, base_dir: str) -> DataFrame:
    """Directed account-to-account edge list of the fraud graph."""
    transfers, accounts = load(spark, base_dir, "transfers", "accounts")
    return transfer_edges_df(transfers, accounts)


def account_activity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-account activity features."""
    accounts, transfers, payments, merchants = load(spark, base_dir, "accounts", "transfers", "payments", "merchants")
    return account_activity_df(accounts, transfers, clean_payments_df(payments, accounts, merchants))


def account_degrees(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-account degree profile on the transfer and payment graphs."""
    accounts, transfers, payments, merchants = load(spark, base_dir, "accounts", "transfers", "payments", "merchants")
    return account_degrees_df(accounts, transfer_edges_df(transfers, accounts),
                              clean_payments_df(payments, accounts, merchants))


def account_pagerank(spark: SparkSession, base_dir: str) -> DataFrame:
    """Unnormalised PageRank of every account, as risk_score."""
    accounts, transfers = load(spark, base_dir, "accounts", "transfers")
    return account_pagerank_df(accounts, transfer_edges_df(transfers, accounts))


def graph_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Nodes per label and edges per type of the fraud graph."""
    accounts, merchants, payments, transfers = load(spark, base_dir, "accounts", "merchants", "payments", "transfers")
    return graph_counts_df(accounts, merchants, transfer_edges_df(transfers, accounts),
                           clean_payments_df(payments, accounts, merchants))


def risky_accounts(spark: SparkSession, base_dir: str, as_of: dt.date = FRAUD_AS_OF) -> DataFrame:
    """The 25 highest-PageRank accounts with activity bands and account age."""
    accounts, transfers, payments, merchants = load(spark, base_dir, "accounts", "transfers", "payments", "merchants")
    risk = account_pagerank_df(accounts, transfer_edges_df(transfers, accounts))
    return risky_accounts_df(accounts, risk, clean_payments_df(payments, accounts, merchants), as_of)


# --------------------------------------------------------------------------- reference SQL (DuckDB, same tables as views)

CLEAN_PAYMENTS_SQL = """
SELECT DISTINCT txn_id, account_id, merchant_id, amount, txn_timestamp, txn_hour
FROM payments
WHERE account_id IN (SELECT account_id FROM accounts) AND merchant_id IN (SELECT merchant_id FROM merchants)
"""

TRANSFER_EDGES_SQL = """
SELECT src_account_id, dst_account_id, count(*) AS transfer_count, sum(amount) AS total_amount,
       min(transfer_timestamp) AS first_ts, max(transfer_timestamp) AS last_ts
FROM transfers
WHERE src_account_id <> dst_account_id
  AND src_account_id IN (SELECT account_id FROM accounts) AND dst_account_id IN (SELECT account_id FROM accounts)
GROUP BY src_account_id, dst_account_id
"""

GRAPH_COUNTS_SQL = f"""
WITH cp AS ({CLEAN_PAYMENTS_SQL}), te AS ({TRANSFER_EDGES_SQL})
SELECT 'node' AS kind, 'Account' AS name, count(DISTINCT account_id) AS count FROM accounts
UNION ALL SELECT 'node', 'Merchant', count(DISTINCT merchant_id) FROM merchants
UNION ALL SELECT 'edge', 'TRANSFERRED_TO', count(*) FROM te
UNION ALL SELECT 'edge', 'TRANSACTED_WITH', count(*) FROM (SELECT DISTINCT account_id, merchant_id FROM cp)
"""

ACCOUNT_DEGREES_SQL = f"""
WITH cp AS ({CLEAN_PAYMENTS_SQL}), te AS ({TRANSFER_EDGES_SQL}),
o AS (SELECT src_account_id AS account_id, count(*) AS n FROM te GROUP BY 1),
i AS (SELECT dst_account_id AS account_id, count(*) AS n FROM te GROUP BY 1),
nb AS (SELECT account_id, count(DISTINCT other) AS n FROM (
        SELECT src_account_id AS account_id, dst_account_id AS other FROM te
        UNION ALL SELECT dst_account_id, src_account_id FROM te) GROUP BY 1),
md AS (SELECT account_id, count(DISTINCT merchant_id) AS n FROM cp GROUP BY 1)
SELECT a.account_id, coalesce(o.n, 0) AS out_degree, coalesce(i.n, 0) AS in_degree,
       coalesce(o.n, 0) + coalesce(i.n, 0) AS total_degree, coalesce(nb.n, 0) AS distinct_neighbours,
       coalesce(md.n, 0) AS merchant_degree
FROM (SELECT DISTINCT account_id FROM accounts) a
LEFT JOIN o USING (account_id) LEFT JOIN i USING (account_id) LEFT JOIN nb USING (account_id)
LEFT JOIN md USING (account_id)
"""

ACCOUNT_ACTIVITY_SQL = f"""
WITH cp AS ({CLEAN_PAYMENTS_SQL}),
inb AS (SELECT dst_account_id AS account_id, count(*) AS n FROM transfers GROUP BY 1),
rec AS (SELECT account_id, count(*) AS c, count(DISTINCT merchant_id) AS m FROM cp
        WHERE txn_timestamp >= (SELECT max(txn_timestamp) FROM cp) - INTERVAL 30 DAY GROUP BY 1),
cnt AS (SELECT account_id, count(DISTINCT other) AS n FROM (
        SELECT src_account_id AS account_id, dst_account_id AS other FROM transfers
        UNION ALL SELECT dst_account_id, src_account_id FROM transfers) GROUP BY 1)
SELECT a.account_id, coalesce(inb.n, 0) AS inbound_transfer_events, coalesce(rec.c, 0) AS txn_count_30d,
       coalesce(rec.m, 0) AS distinct_merchant_count_30d, coalesce(cnt.n, 0) AS distinct_counterparty_count
FROM accounts a LEFT JOIN inb USING (account_id) LEFT JOIN rec USING (account_id) LEFT JOIN cnt USING (account_id)
"""

# PageRank unrolled as a recursive CTE: 20 rounds from 0.15 over both arcs of every distinct edge
PAGERANK_CTE = f"""
acc AS (SELECT DISTINCT account_id FROM accounts),
te AS ({TRANSFER_EDGES_SQL}),
arcs AS (SELECT src_account_id AS src, dst_account_id AS dst FROM te
         UNION ALL SELECT dst_account_id, src_account_id FROM te),
outd AS (SELECT src, count(*) AS n FROM arcs GROUP BY src),
sh AS (SELECT a.src, a.dst, count(*) / max(o.n) AS share FROM arcs a JOIN outd o USING (src) GROUP BY a.src, a.dst),
units AS (SELECT account_id AS src, account_id AS id, 0.0::DOUBLE AS share FROM acc
          UNION ALL SELECT src, dst, share FROM sh),
pr(it, id, r) AS (
  SELECT 0, account_id, 0.15::DOUBLE FROM acc
  UNION ALL
  SELECT p.it + 1, u.id, 0.15 + 0.85 * sum(p.r * u.share)
  FROM pr p JOIN units u ON u.src = p.id WHERE p.it < 20 GROUP BY p.it, u.id),
risk AS (SELECT id AS account_id, r AS risk_score FROM pr WHERE it = 20)
"""

ACCOUNT_PAGERANK_SQL = f"""
WITH RECURSIVE {PAGERANK_CTE}
SELECT account_id, risk_score FROM risk
"""

RISKY_ACCOUNTS_SQL = f"""
WITH RECURSIVE {PAGERANK_CTE},
cp AS ({CLEAN_PAYMENTS_SQL}),
top AS (SELECT account_id, risk_score,
               row_number() OVER (ORDER BY risk_score DESC, account_id) AS risk_rank
        FROM risk QUALIFY risk_rank <= 25),
mx AS (SELECT max(risk_score) AS m FROM top),
pay AS (SELECT account_id, count(*) AS c, count(DISTINCT merchant_id) AS d FROM cp GROUP BY 1)
SELECT t.account_id, t.risk_score,
       CASE WHEN mx.m > 1 THEN t.risk_score / mx.m ELSE t.risk_score END AS scaled_score,
       coalesce(pay.c, 0) AS txn_count, coalesce(pay.d, 0) AS distinct_merchants,
       CASE WHEN coalesce(pay.c, 0) >= 50 THEN 'High' WHEN coalesce(pay.c, 0) >= 15 THEN 'Medium' ELSE 'Low' END
         AS velocity,
       CASE WHEN coalesce(pay.d, 0) >= 20 THEN 'High' WHEN coalesce(pay.d, 0) >= 8 THEN 'Medium' ELSE 'Low' END
         AS merchant_diversity,
       CASE WHEN a.opened_date IS NULL THEN 0 ELSE greatest(0, date_diff('day', a.opened_date, DATE '2024-07-01'))
       END AS account_age_days,
       t.risk_rank
FROM top t CROSS JOIN mx LEFT JOIN pay USING (account_id) LEFT JOIN accounts a USING (account_id)
"""
