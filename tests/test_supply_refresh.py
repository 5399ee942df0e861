"""The supply-chain refresh reflects everything ingested, also after a run that was stopped."""

import datetime as dt
import uuid

from pyspark.sql import functions as F

from graphloom.plans.supply import gold
from graphloom.session import output_root
from graphloom.sources.tables import read_table
from graphloom.streaming import supply


def test_stopped_run_is_made_up_for(spark, sf001, monkeypatch):
    root = f"{output_root(spark)}/refresh-{uuid.uuid4().hex}"
    args = (spark, f"{root}/landing", f"{root}/tables", f"{root}/checkpoint")

    def land(batch):
        for feed in supply.FEED_SCHEMAS:
            raw = read_table(spark, sf001, feed)
            raw.filter(F.pmod(F.xxhash64(raw.columns[1]), F.lit(2)) == batch).write.mode("append").parquet(f"{root}/landing/{feed}")

    land(0)
    supply.refresh_supply_chain(*args)
    land(1)
    with monkeypatch.context() as m:
        m.setattr(supply, "read_history", lambda *a: 1 / 0)  # stops after the ingest, before the rebuild
        try:
            supply.refresh_supply_chain(*args)
        except ZeroDivisionError:
            pass
    risk = supply.refresh_supply_chain(*args)
    expected = gold.supplier_risk(spark, sf001)
    assert sorted(map(str, risk.select(*expected.columns).collect())) == sorted(map(str, expected.collect()))

    def dated_table():
        return spark.read.parquet(f"{root}/tables/gold/active_purchase_orders").agg(F.sum(F.hash("*"))).first()[0]

    before = dated_table()
    supply.refresh_supply_chain(*args, dt.date(2030, 1, 1))
    assert dated_table() != before
