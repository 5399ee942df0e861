"""Account activity features kept current while payments and transfers stream in.

Both feeds are read as file streams with declared schemas and unioned into one
stream, so a single ``foreachBatch`` owns the state. The state is small and
bounded by design:

* ``recent``: cleaned payments (known account and merchant, one row per
  ``txn_id``) no older than the window before the latest payment time ``T``.
  ``T`` only grows, so a payment that falls out of the window can never come
  back; a late row older than the window is dropped on arrival, and a repeat of
  a kept payment is removed by an anti-join on ``txn_id``;
* ``inbound``: transfer rows received per account, a running sum;
* ``pairs``: distinct (account, other side) pairs, stored per batch as deltas,
  with ``counter``, their running count per account.

Each batch reads the previous committed version and writes a new one keyed by
its batch id (see :mod:`graphloom.streaming.files`), so a replayed batch
rewrites the same version and nothing is counted twice. After all input the
features equal the batch computation over the whole tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, LongType, StructField, StructType, TimestampType

from graphloom.streaming import files

WINDOW_DAYS = 30

PAYMENT_SCHEMA = StructType([
    StructField("txn_id", LongType()), StructField("account_id", LongType()), StructField("merchant_id", LongType()),
    StructField("amount", DoubleType()), StructField("txn_timestamp", TimestampType()),
    StructField("txn_hour", IntegerType())])
TRANSFER_SCHEMA = StructType([
    StructField("link_id", LongType()), StructField("src_account_id", LongType()),
    StructField("dst_account_id", LongType()), StructField("amount", DoubleType()),
    StructField("transfer_timestamp", TimestampType())])
FEATURE_COLUMNS = ["account_id", "inbound_transfer_events", "txn_count_30d", "distinct_merchant_count_30d",
                   "distinct_counterparty_count"]


def _events(spark: SparkSession, payments_dir: str, transfers_dir: str, max_files: int | None) -> DataFrame:
    def reader(schema):
        r = spark.readStream.schema(schema)
        return r.option("maxFilesPerTrigger", max_files) if max_files else r

    pay = reader(PAYMENT_SCHEMA).parquet(payments_dir).select(
        F.lit("payment").alias("kind"), F.col("account_id").alias("a"), F.col("merchant_id").alias("b"),
        "txn_id", F.col("txn_timestamp").alias("ts"))
    tr = reader(TRANSFER_SCHEMA).parquet(transfers_dir).select(
        F.lit("transfer").alias("kind"), F.col("src_account_id").alias("a"), F.col("dst_account_id").alias("b"),
        F.lit(None).cast("bigint").alias("txn_id"), F.col("transfer_timestamp").alias("ts"))
    return pay.unionByName(tr)


def _apply_batch(batch: DataFrame, batch_id: int, state_root: str, accounts: DataFrame, merchants: DataFrame,
                 window_days: int) -> None:
    spark = batch.sparkSession
    prev = files.latest_version(spark, state_root, below=batch_id)
    batch = batch.persist()
    try:
        pay = (batch.filter(F.col("kind") == "payment")
               .join(accounts.select(F.col("account_id").alias("a")), "a", "left_semi")
               .join(merchants.select(F.col("merchant_id").alias("b")), "b", "left_semi")
               .select("txn_id", F.col("a").alias("account_id"), F.col("b").alias("merchant_id"), "ts")
               .dropDuplicates(["txn_id"]))
        tr = batch.filter(F.col("kind") == "transfer").select("a", "b")

        if prev is None:
            meta_old = spark.createDataFrame([], "T timestamp")
            recent_old = spark.createDataFrame([], "txn_id bigint, account_id bigint, merchant_id bigint, ts timestamp")
            inbound_old = spark.createDataFrame([], "account_id bigint, n bigint")
            counter_old = spark.createDataFrame([], "account_id bigint, n bigint")
            pairs_old = spark.createDataFrame([], "account_id bigint, other bigint")
        else:
            meta_old = files.read_version(spark, state_root, prev, "meta")
            recent_old = files.read_version(spark, state_root, prev, "recent")
            inbound_old = files.read_version(spark, state_root, prev, "inbound")
            counter_old = files.read_version(spark, state_root, prev, "counter")
            pairs_old = spark.read.parquet(f"{state_root}/pairs").filter(F.col("v") < batch_id).select(
                "account_id", "other")

        # latest payment time over everything seen so far (NULL before any payment)
        meta = files.write_version(
            meta_old.unionByName(pay.select(F.col("ts").alias("T"))).agg(F.max("T").alias("T")),
            state_root, batch_id, "meta")
        new_pay = pay.join(recent_old.select("txn_id"), "txn_id", "left_anti")
        recent = (recent_old.unionByName(new_pay.select("txn_id", "account_id", "merchant_id", "ts"))
                  .crossJoin(F.broadcast(meta))
                  .filter(F.col("ts") >= F.col("T") - F.expr(f"INTERVAL {window_days} DAYS"))
                  .drop("T"))

        inbound = (inbound_old.unionByName(tr.groupBy(F.col("b").alias("account_id")).agg(F.count(F.lit(1)).alias("n")))
                   .groupBy("account_id").agg(F.sum("n").alias("n")))
        sides = (tr.select(F.col("a").alias("account_id"), F.col("b").alias("other"))
                 .unionByName(tr.select(F.col("b").alias("account_id"), F.col("a").alias("other"))).distinct())
        new_pairs = sides.join(pairs_old, ["account_id", "other"], "left_anti")
        new_pairs.write.mode("overwrite").parquet(
            f"{state_root}/pairs/v={batch_id}")
        new_pairs = spark.read.parquet(f"{state_root}/pairs/v={batch_id}").select("account_id", "other")
        counter = (counter_old.unionByName(new_pairs.groupBy("account_id").agg(F.count(F.lit(1)).alias("n")))
                   .groupBy("account_id").agg(F.sum("n").alias("n")))

        recent = files.write_version(recent, state_root, batch_id, "recent")
        inbound = files.write_version(inbound, state_root, batch_id, "inbound")
        counter = files.write_version(counter, state_root, batch_id, "counter")
        win = recent.groupBy("account_id").agg(F.count(F.lit(1)).alias("c"),
                                               F.countDistinct("merchant_id").alias("m"))
        feats = (accounts.select("account_id")
                 .join(inbound.withColumnRenamed("n", "i"), "account_id", "left")
                 .join(win, "account_id", "left")
                 .join(counter.withColumnRenamed("n", "p"), "account_id", "left")
                 .select("account_id", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(n) for c, n in
                                         (("i", "inbound_transfer_events"), ("c", "txn_count_30d"),
                                          ("m", "distinct_merchant_count_30d"), ("p", "distinct_counterparty_count"))]))
        files.write_version(feats, state_root, batch_id, "features")
        files.commit(spark, state_root, batch_id)
    finally:
        batch.unpersist()


def run_activity_stream(spark: SparkSession, payments_dir: str, transfers_dir: str, accounts: DataFrame,
                        merchants: DataFrame, state_root: str, checkpoint: str, window_days: int = WINDOW_DAYS,
                        max_files_per_trigger: int | None = 1) -> DataFrame:
    """Process every file now in the two landing folders, then return the current features.

    Safe to call again: the stream checkpoint skips files already processed,
    and each batch writes only its own state version.
    """
    accounts = accounts.select("account_id").distinct()
    merchants = merchants.select("merchant_id").distinct()
    q = (_events(spark, payments_dir, transfers_dir, max_files_per_trigger).writeStream
         .foreachBatch(lambda df, bid: _apply_batch(df, bid, state_root, accounts, merchants, window_days))
         .option("checkpointLocation", checkpoint)
         .trigger(availableNow=True)
         .start())
    q.awaitTermination()
    return current_features(spark, state_root)


def current_features(spark: SparkSession, state_root: str) -> DataFrame:
    v = files.latest_version(spark, state_root)
    if v is None:
        raise RuntimeError(f"no committed activity state under {state_root}")
    return files.read_version(spark, state_root, v, "features").select(*FEATURE_COLUMNS)
