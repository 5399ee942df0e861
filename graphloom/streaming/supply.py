"""Supply-chain refresh: incremental raw ingest, cleaned layer, supplier master, gold tables.

Raw feeds land as Parquet files. Each feed is ingested by a file stream with a
declared schema into an append-only raw-history table, adding the source file
path and the batch time; the stream checkpoint and the file sink's commit log
make every landed file count exactly once, across restarts and reruns.

After ingest the cleaned tables and gold tables are recomputed from the raw
history. The supplier master is a new snapshot version per refresh (never
written over the version being read); since its current row per id is the
minimum of a total order, applying batches one by one equals applying all rows
at once. A refresh that ingests no new row rewrites nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (BooleanType, DateType, DoubleType, IntegerType, StringType, StructField, StructType,
                               TimestampType)

from graphloom.operators.expect import violation_counts
from graphloom.plans.supply.clean import COLUMNS, FEEDS, apply_supplier_batch, clean_feed
from graphloom.plans.supply.gold import (SUPPLY_AS_OF, active_orders_df, bom_explosion_df, part_availability_df,
                                         shipments_in_flight_df, supplier_risk_df)
from graphloom.sources.tables import write_table
from graphloom.streaming import files


def _schema(spec: str) -> StructType:
    types = {"s": StringType(), "i": IntegerType(), "d": DoubleType(), "D": DateType(), "b": BooleanType(),
             "t": TimestampType()}
    fields = []
    for item in spec.split():
        name, code = item.split(":")
        fields.append(StructField(name, types[code]))
    return StructType(fields)


# declared schemas of the six raw feeds (name:type; s string, i int, d double, D date, b boolean, t timestamp)
FEED_SCHEMAS = {
    "suppliers": _schema("supplier_id:s supplier_name:s country:s city:s tier:s reliability_score:d contact_email:s "
                         "established_year:i annual_revenue_usd:d certifications:s payment_terms_days:i file_ts:t"),
    "parts": _schema("part_id:s part_name:s category:s subcategory:s unit_cost_usd:d unit_of_measure:s "
                     "lead_time_days:i min_order_qty:i weight_kg:d is_critical:b file_ts:t"),
    "facilities": _schema("facility_id:s facility_name:s facility_type:s region:s city:s state:s country:s "
                          "capacity_units:i current_utilization_pct:d manager_name:s opened_year:i file_ts:t"),
    "bom": _schema("bom_id:s parent_part_id:s child_part_id:s quantity:d unit_of_measure:s effective_date:D "
                   "is_active:b file_ts:t"),
    "purchase_orders": _schema("po_id:s facility_id:s supplier_id:s part_id:s quantity:i unit_price_usd:d "
                               "total_value_usd:d order_date:D expected_delivery_date:D actual_delivery_date:D "
                               "status:s priority:s file_ts:t"),
    "shipments": _schema("shipment_id:s po_id:s supplier_id:s facility_id:s part_id:s quantity_shipped:i ship_date:D "
                         "expected_arrival_date:D actual_arrival_date:D carrier:s tracking_number:s status:s "
                         "delay_days:i freight_cost_usd:d file_ts:t"),
}


def ingest_stream(spark: SparkSession, landing_dir: str, schema: StructType, history_dir: str, checkpoint: str,
                  max_files_per_trigger: int | None = None) -> int:
    """Append every not-yet-ingested file of ``landing_dir`` to the raw history; returns rows added.

    Rows pass unchanged, with ``_source_file`` and ``_ingested_at`` added.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = files.with_file_metadata(reader.parquet(landing_dir))
    q = (stream.writeStream.format("parquet").option("path", history_dir)
         .option("checkpointLocation", checkpoint).outputMode("append").trigger(availableNow=True).start())
    q.awaitTermination()
    return sum(int(p.get("numInputRows", 0)) for p in q.recentProgress)


def read_history(spark: SparkSession, history_dir: str, table: str) -> DataFrame:
    """The raw rows ingested so far (the file sink's log lists only committed files)."""
    cols = FEED_SCHEMAS[table].fieldNames()
    return spark.read.parquet(history_dir).select(*cols)


def refresh_supply_chain(spark: SparkSession, landing_root: str, out_root: str, checkpoint_root: str,
                         as_of: dt.date = SUPPLY_AS_OF) -> DataFrame:
    """Ingest new raw files of the six feeds, then rebuild cleaned, master and gold tables.

    ``landing_root/<feed>`` holds the landed files of each feed. Tables are
    written under ``out_root``. They are rebuilt unless they already reflect all
    ingested batches and ``as_of``. Returns the gold supplier risk table.
    """
    for feed, schema in FEED_SCHEMAS.items():
        if files.exists(spark, f"{landing_root}/{feed}"):
            ingest_stream(spark, f"{landing_root}/{feed}", schema, f"{out_root}/raw/{feed}",
                          f"{checkpoint_root}/ingest_{feed}")
    risk_path = f"{out_root}/gold/supplier_risk"
    # what the tables are to reflect; stored last, so a run that was stopped before is made up for
    stamp = " ".join([str(as_of), *(f"{t}={files.latest_batch(spark, f'{out_root}/raw/{t}')}" for t in FEEDS)])
    stamp_path = f"{out_root}/gold/reflects"
    if files.exists(spark, stamp_path + "/_SUCCESS") and spark.read.parquet(stamp_path).first()["stamp"] == stamp:
        return spark.read.parquet(risk_path)

    raw = {t: read_history(spark, f"{out_root}/raw/{t}", t) for t in FEEDS}
    dq = None
    cleaned = {}
    for t in FEEDS:
        counts = violation_counts(raw[t], FEEDS[t][0](), t)
        dq = counts if dq is None else dq.unionByName(counts)
        cluster = ["order_date", "status"] if t == "purchase_orders" else None
        cleaned[t] = write_table(clean_feed(raw[t], t), f"{out_root}/clean/{t}", cluster_by=cluster)
    write_table(dq, f"{out_root}/clean/dq_rule_counts")

    master_root = f"{out_root}/master/suppliers"
    prev = files.latest_version(spark, master_root)
    prev_master = None if prev is None else files.read_version(spark, master_root, prev, "table")
    version = 0 if prev is None else prev + 1
    master = files.write_version(apply_supplier_batch(prev_master, cleaned["suppliers"]).select(*COLUMNS["suppliers"]),
                                 master_root, version, "table")
    files.commit(spark, master_root, version)

    pos, ships, facs, parts = (cleaned["purchase_orders"], cleaned["shipments"], cleaned["facilities"],
                               cleaned["parts"])
    write_table(active_orders_df(pos, master, facs, parts, as_of), f"{out_root}/gold/active_purchase_orders")
    write_table(part_availability_df(pos, ships, facs, parts), f"{out_root}/gold/part_availability")
    write_table(shipments_in_flight_df(ships, master, facs, parts, as_of), f"{out_root}/gold/shipments_in_flight")
    write_table(bom_explosion_df(cleaned["bom"], parts), f"{out_root}/gold/bom_explosion",
                cluster_by=["top_parent_part_id"])
    risk = write_table(supplier_risk_df(master, pos, ships), risk_path)
    write_table(spark.createDataFrame([(stamp,)], "stamp string"), stamp_path)
    return risk
