"""Streams equal their batch result, and a restart on the same files adds nothing."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from graphloom.plans.fraud.core import account_activity_df, clean_payments_df
from graphloom.streaming.activity import PAYMENT_SCHEMA, TRANSFER_SCHEMA, run_activity_stream
from graphloom.streaming.supply import FEED_SCHEMAS, ingest_stream, read_history


def _ts(day: int, hour: int = 0) -> dt.datetime:
    return dt.datetime(2024, 1, 1) + dt.timedelta(days=day, hours=hour)


def test_activity_stream_equals_batch_with_late_and_repeated_rows(spark):
    root = tempfile.mkdtemp(prefix="activity-", dir="/tmp")
    accounts = spark.createDataFrame([(i,) for i in range(1, 6)], "account_id long")
    merchants = spark.createDataFrame([(m,) for m in (10, 11, 12)], "merchant_id long")
    batches = [
        [(1, 1, 10, 5.0, _ts(40), 0), (2, 2, 11, 7.0, _ts(41), 1), (3, 9, 10, 1.0, _ts(42), 2)],
        # a late payment still inside the final window, one outside it, and a repeat of txn 2
        [(4, 1, 12, 3.0, _ts(20), 3), (5, 3, 10, 2.0, _ts(5), 4), (2, 2, 11, 7.0, _ts(41), 1)],
        # the window moves forward; txn 4 (day 20) falls out, day 31 stays in
        [(6, 4, 11, 1.0, _ts(55), 5), (7, 5, 13, 1.0, _ts(31), 6), (8, 5, 10, 1.0, _ts(26), 7)],
    ]
    transfers = [[(1, 1, 2, 5.0, _ts(1)), (2, 2, 1, 1.0, _ts(2))],
                 [(3, 1, 2, 2.0, _ts(3)), (4, 3, 3, 1.0, _ts(4)), (5, 7, 4, 1.0, _ts(5))],
                 [(6, 2, 1, 1.0, _ts(6))]]
    pay_dir, tr_dir = os.path.join(root, "payments"), os.path.join(root, "transfers")
    for rows in batches:
        spark.createDataFrame(rows, PAYMENT_SCHEMA).coalesce(1).write.mode("append").parquet(pay_dir)
    for rows in transfers:
        spark.createDataFrame(rows, TRANSFER_SCHEMA).coalesce(1).write.mode("append").parquet(tr_dir)
    args = (spark, pay_dir, tr_dir, accounts, merchants, os.path.join(root, "state"), os.path.join(root, "ck"))
    first = sorted(tuple(r) for r in run_activity_stream(*args).collect())
    again = sorted(tuple(r) for r in run_activity_stream(*args).collect())
    pays = spark.read.schema(PAYMENT_SCHEMA).parquet(pay_dir)
    trs = spark.read.schema(TRANSFER_SCHEMA).parquet(tr_dir)
    want = sorted(tuple(r) for r in account_activity_df(
        accounts, trs, clean_payments_df(pays, accounts, merchants)).collect())
    assert first == want
    assert again == want


def test_ingest_reads_each_file_once(spark):
    root = tempfile.mkdtemp(prefix="ingest-", dir="/tmp")
    schema = FEED_SCHEMAS["bom"]
    row = ("BOM-1", "PRT-1", "PRT-2", 2.0, "EA", dt.date(2024, 1, 1), True, _ts(0))
    landing = os.path.join(root, "landing")
    spark.createDataFrame([row, row], schema).coalesce(1).write.mode("append").parquet(landing)
    hist, ck = os.path.join(root, "raw"), os.path.join(root, "ck")
    assert ingest_stream(spark, landing, schema, hist, ck) == 2
    assert ingest_stream(spark, landing, schema, hist, ck) == 0
    spark.createDataFrame([row], schema).coalesce(1).write.mode("append").parquet(landing)
    assert ingest_stream(spark, landing, schema, hist, ck) == 1
    out = spark.read.parquet(hist)
    assert out.count() == 3
    assert out.select("_source_file").distinct().count() == 2
    assert read_history(spark, hist, "bom").columns == schema.fieldNames()
    assert out.filter(F.col("_ingested_at").isNull()).count() == 0
