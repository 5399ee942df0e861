"""Where money of fraud accounts may have gone by quick onward transfers.

Time is cut into spans as long as the greatest allowed pause. A transfer goes on
from an earlier one if that arrived in the same span before it, or in the span
before and not too early. So the first and the last arrival per account and span
decide about every transfer: an account with many transfers in and out needs no
comparison of each with each, and no sort.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from graphloom.operators.loop import Steps, cut, is_empty
from graphloom.sources.tables import read_table

MAX_GAP = dt.timedelta(hours=24)


def money_trail_df(transfers: DataFrame, labels: DataFrame, max_gap: dt.timedelta = MAX_GAP) -> DataFrame:
    """Accounts that aren't known for fraud but received money on a trail from one that is.

    A trail starts with any transfer of a fraud account. Each next transfer leaves the
    account that the one before reached, later than it and at most ``max_gap`` later.
    Transfers to the sender itself, of no amount or without a time are left out.
    Each round follows the transfers that arrivals of the round before made part of a trail.
    """
    gap = max_gap // dt.timedelta(microseconds=1)
    fraud = labels.filter("is_fraud").select("account_id").distinct()
    at = F.unix_micros(F.col("transfer_timestamp").cast("timestamp"))
    # what a fraud account receives changes nothing: all it sends is on a trail anyway
    sent = (transfers.filter("src_account_id != dst_account_id and amount > 0 and transfer_timestamp is not null")
            .select(F.col("src_account_id").alias("account_id"), F.col("dst_account_id").alias("receiver"), "amount", at.alias("at"))
            .join(fraud.withColumnRenamed("account_id", "receiver"), "receiver", "left_anti")
            .withColumn("span", ((F.col("at") - F.pmod("at", F.lit(gap))) / gap).cast("bigint")))
    first = cut(sent.join(fraud, "account_id", "left_semi"))
    onward = cut(sent.join(fraud, "account_id", "left_anti"))

    def arrivals(rows: DataFrame) -> DataFrame:
        return (rows.groupBy(F.col("receiver").alias("account_id"), "span")
                .agg(F.min("at").alias("earliest"), F.max("at").alias("latest")))

    def follows(after: str, until: str) -> F.Column:
        """Whether a transfer leaves after the first arrival of its span, or soon enough after the last of the span before."""
        return F.coalesce(F.col("at") > F.col(after), F.lit(False)) | F.coalesce(F.col("at") - gap <= F.col(until), F.lit(False))

    none = F.lit(None).cast("bigint")
    reached = Steps(arrivals(first))
    limits = reached.last.select("account_id", "span", none.alias("after"), none.alias("until")).limit(0)
    while not is_empty(reached.last):
        same = reached.last.select("account_id", "span", F.col("earliest").alias("new_after"), none.alias("new_until"))
        later = reached.last.select("account_id", F.col("span") + 1, none, "latest")
        news = same.union(later).groupBy("account_id", "span").agg(F.min("new_after").alias("new_after"), F.max("new_until").alias("new_until"))
        both = cut(limits.join(news, ["account_id", "span"], "full").select(
            "account_id", "span", "after", "until", F.least("after", "new_after").alias("new_after"),
            F.greatest("until", "new_until").alias("new_until")))
        wider = both.filter("not (after <=> new_after and until <=> new_until)")
        reached.add(arrivals(onward.join(wider, ["account_id", "span"])
                             .filter(follows("new_after", "new_until") & ~follows("after", "until"))))
        limits = both.select("account_id", "span", F.col("new_after").alias("after"), F.col("new_until").alias("until"))
    steps = reached.read().groupBy("account_id").agg((F.min("step") + 1).cast("int").alias("min_steps"))
    columns = ["receiver", "at", "amount"]
    trail = first.select(*columns).unionByName(
        onward.join(limits, ["account_id", "span"]).filter(follows("after", "until")).select(*columns))
    return (trail.groupBy(F.col("receiver").alias("account_id"))
            .agg(F.timestamp_micros(F.min("at")).alias("first_reached_at"), F.count(F.lit(1)).alias("trail_transfers"),
                 F.sum("amount").alias("trail_amount"))
            .join(steps, "account_id").select("account_id", "first_reached_at", "min_steps", "trail_transfers", "trail_amount"))


def fraud_money_trail(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accounts that money of confirmed fraud accounts may have reached, when, and over how many transfers."""
    return money_trail_df(read_table(spark, base_dir, "transfers"), read_table(spark, base_dir, "account_labels"))
