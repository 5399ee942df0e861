"""Supply chain, gold layer: risk, open orders, availability, shipments, BOM.

Each table aggregates before it joins: order and shipment metrics are grouped
by supplier (or by facility and part) with partial aggregation, and only the
small per-key results meet the dimension tables.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from graphloom.functions.exprs import mean_tenths_half_up
from graphloom.plans.supply.clean import (CLEAN_BOM_SQL, CLEAN_FACILITIES_SQL, CLEAN_PARTS_SQL,
                                          CLEAN_PURCHASE_ORDERS_SQL, CLEAN_SHIPMENTS_SQL, SUPPLIER_MASTER_SQL,
                                          apply_supplier_batch, clean_feed)
from graphloom.sources.tables import read_table, write_named

# Date the open-order ages, overdue flags and ETAs are measured at; purchase
# orders in the data run to the end of 2024.
SUPPLY_AS_OF = dt.date(2024, 12, 31)

PIPELINE = ["Open", "In-Transit", "Delayed"]


class SupplyTables:
    """The cleaned supply tables of one data folder, built lazily and shared."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir
        self._cache: dict[str, DataFrame] = {}

    def raw(self, name: str) -> DataFrame:
        return read_table(self.spark, self.base_dir, name)

    def clean(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = clean_feed(self.raw(name), name)
        return self._cache[name]

    @property
    def master(self) -> DataFrame:
        if "master" not in self._cache:
            self._cache["master"] = apply_supplier_batch(None, self.clean("suppliers"))
        return self._cache["master"]


def supplier_risk_df(master: DataFrame, pos: DataFrame, shipments: DataFrame) -> DataFrame:
    """Composite risk per master supplier from reliability, problem orders and shipments."""
    po = pos.groupBy("supplier_id").agg(
        F.count(F.lit(1)).alias("total_pos"),
        F.count_if(F.col("status").isin("Delayed", "Cancelled")).alias("problematic_pos"),
        F.sum("total_value_usd").alias("total_po_value_usd"))
    sh = shipments.groupBy("supplier_id").agg(
        F.count(F.lit(1)).alias("total_shipments"),
        F.count_if(F.col("status") == "Delivered").alias("on_time_shipments"),
        F.count_if(F.col("status").isin("Delayed", "Lost")).alias("problem_shipments"),
        F.sum("delay_days").alias("delay_total"))
    j = master.join(po, "supplier_id", "left").join(sh, "supplier_id", "left")
    # whole numbers over a common denominator, so that half-way hundredths round up exactly
    count = lambda c: F.coalesce(F.col(c), F.lit(0)).cast("decimal(12,0)")
    orders, ships = (F.greatest(count(c), F.lit(1).cast("decimal(12,0)")) for c in ("total_pos", "total_shipments"))
    unreliable = ((1 - F.col("reliability_score")) * 1000).cast("decimal(4,0)")
    thousandths = (40 * unreliable * orders * ships + 35_000 * count("problematic_pos") * ships
                   + 25_000 * count("problem_shipments") * orders)
    parts = 1000 * orders * ships
    doubled = 200 * thousandths + parts
    score = ((doubled - doubled % (2 * parts)) / (2 * parts)).cast("bigint") / 100.0
    out = j.select(
        "supplier_id", "supplier_name", "country", "tier", "reliability_score",
        F.coalesce("total_pos", F.lit(0)).cast("bigint").alias("total_pos"),
        F.coalesce(F.col("total_po_value_usd").cast("double"), F.lit(0.0)).alias("total_po_value_usd"),
        F.coalesce("problematic_pos", F.lit(0)).cast("bigint").alias("problematic_pos"),
        F.round(F.try_divide(F.col("problematic_pos") * 100.0, F.col("total_pos").cast("double")), 1)
        .alias("po_problem_rate_pct"),
        F.coalesce("total_shipments", F.lit(0)).cast("bigint").alias("total_shipments"),
        F.coalesce("on_time_shipments", F.lit(0)).cast("bigint").alias("on_time_shipments"),
        F.round(F.try_divide(F.col("on_time_shipments") * 100.0, F.col("total_shipments").cast("double")), 1)
        .alias("shipment_on_time_pct"),
        F.coalesce(mean_tenths_half_up("delay_total", "total_shipments"), F.lit(0.0)).alias("avg_shipment_delay_days"),
        score.alias("risk_score"))
    return out.withColumn("risk_tier", F.when(F.col("risk_score") < 10, "Low").when(F.col("risk_score") < 25, "Medium")
                          .when(F.col("risk_score") < 45, "High").otherwise("Critical"))


def active_orders_df(pos: DataFrame, master: DataFrame, facilities: DataFrame, parts: DataFrame,
                     as_of: dt.date = SUPPLY_AS_OF) -> DataFrame:
    """Open, in-transit and delayed orders with age, overdue flag, bucket and exposure."""
    asof = F.lit(as_of)
    o = pos.filter(F.col("status").isin(PIPELINE))
    j = (o.join(master.select("supplier_id", "supplier_name", F.col("tier").alias("supplier_tier"),
                              F.col("country").alias("supplier_country")), "supplier_id")
         .join(facilities.select("facility_id", "facility_name", "region"), "facility_id")
         .join(parts.select("part_id", "part_name", "category", "is_critical"), "part_id"))
    age = F.datediff(asof, F.col("order_date"))
    overdue = F.col("expected_delivery_date") < asof
    # decimal arithmetic, so that half-way cents round up exactly
    exposure = F.round(F.col("total_value_usd").cast("decimal(18,2)")
                       * F.when(F.col("is_critical"), F.lit(Decimal("2"))).otherwise(F.lit(Decimal("1")))
                       * F.when(overdue, F.lit(Decimal("1.5"))).otherwise(F.lit(Decimal("1"))), 2).cast("double")
    return j.select(
        "po_id", "facility_id", "facility_name", "region", "supplier_id", "supplier_name", "supplier_tier",
        "supplier_country", "part_id", "part_name", "category", "is_critical", "quantity", "total_value_usd",
        "order_date", "expected_delivery_date", "status", "priority",
        age.cast("int").alias("age_days"),
        F.datediff(asof, F.col("expected_delivery_date")).cast("int").alias("days_overdue"),
        overdue.alias("is_overdue"),
        F.when(age <= 30, "0-30 days").when(age <= 60, "31-60 days").when(age <= 90, "61-90 days")
        .otherwise("90+ days").alias("aging_bucket"),
        exposure.alias("exposure_score"))


def part_availability_df(pos: DataFrame, shipments: DataFrame, facilities: DataFrame,
                         parts: DataFrame) -> DataFrame:
    """Per facility and part: ordered, received, pipeline, in-transit units and a stock status."""
    st = F.col("status")
    not_cancelled = st != "Cancelled"
    pipe = st.isin(PIPELINE)
    agg = pos.groupBy("facility_id", "part_id").agg(
        F.sum(F.when(not_cancelled, F.col("quantity")).otherwise(0)).cast("bigint").alias("total_ordered_units"),
        F.sum(F.when(st == "Received", F.col("quantity")).otherwise(0)).cast("bigint").alias("total_received_units"),
        F.sum(F.when(pipe, F.col("quantity")).otherwise(0)).cast("bigint").alias("in_pipeline_units"),
        F.sum(F.when(not_cancelled, F.col("total_value_usd").cast("double")).otherwise(0.0)).alias("spend"),
        F.countDistinct("supplier_id").alias("distinct_suppliers"),
        F.max("actual_delivery_date").alias("last_receipt_date"),
        F.min(F.when(pipe, F.col("expected_delivery_date"))).alias("next_expected_delivery"))
    transit = (shipments.filter(F.col("status") == "In-Transit").groupBy("facility_id", "part_id")
               .agg(F.sum("quantity_shipped").alias("qty_in_transit")))
    j = (agg.join(parts.select("part_id", "part_name", "category", "is_critical", "lead_time_days"), "part_id")
         .join(facilities.select("facility_id", "facility_name"), "facility_id")
         .join(transit, ["facility_id", "part_id"], "left"))
    rec, pip, ordered = F.col("total_received_units"), F.col("in_pipeline_units"), F.col("total_ordered_units")
    status = (F.when((rec == 0) & (pip == 0), "Out of Stock").when(rec == 0, "Pending First Receipt")
              .when(pip == 0, "Fully Received")
              .when(F.try_divide(pip.cast("double"), ordered.cast("double")) > 0.5, "Partially Received")
              .otherwise("Mostly Received"))
    return j.select(
        "facility_id", "facility_name", "part_id", "part_name", "category", "is_critical",
        F.col("lead_time_days").alias("supplier_lead_time_days"), "total_ordered_units", "total_received_units",
        "in_pipeline_units", F.coalesce("qty_in_transit", F.lit(0)).cast("bigint").alias("qty_in_transit_shipments"),
        F.col("distinct_suppliers").cast("bigint"), F.round("spend", 2).alias("total_spend_usd"),
        "last_receipt_date", "next_expected_delivery", status.alias("stock_status"))


def shipments_in_flight_df(shipments: DataFrame, master: DataFrame, facilities: DataFrame, parts: DataFrame,
                           as_of: dt.date = SUPPLY_AS_OF) -> DataFrame:
    """Undelivered shipments with value, ETA, route key and disruption severity."""
    asof = F.lit(as_of)
    s = shipments.filter(F.col("status").isin("In-Transit", "Delayed", "Lost"))
    j = (s.join(master.select("supplier_id", "supplier_name"), "supplier_id")
         .join(facilities.select("facility_id", F.col("region").alias("destination_region")), "facility_id")
         .join(parts.select("part_id", "is_critical", "unit_cost_usd"), "part_id"))
    eta = F.datediff(F.col("expected_arrival_date"), asof)
    sev = (F.when(F.col("status") == "Lost", "Severe")
           .when((F.col("status") == "Delayed") & (F.col("delay_days") > 14), "High")
           .when((F.col("status") == "Delayed") & (F.col("delay_days") > 7), "Medium")
           .when(F.col("status") == "Delayed", "Low")
           .when(eta < 0, "At Risk").otherwise("On Track"))
    return j.select(
        "shipment_id", "po_id", "supplier_id", "supplier_name", "facility_id", "destination_region", "part_id",
        "is_critical", "quantity_shipped",
        F.round(F.col("quantity_shipped").cast("decimal(10,0)") * F.col("unit_cost_usd").cast("decimal(12,2)"), 2)
        .cast("double").alias("shipment_value_usd"),
        "ship_date", "expected_arrival_date", "carrier", "status", "delay_days",
        eta.cast("int").alias("days_until_eta"),
        F.datediff(F.col("expected_arrival_date"), F.col("ship_date")).cast("int").alias("transit_duration_days"),
        sev.alias("disruption_severity"),
        F.concat(F.col("supplier_id"), F.lit("->"), F.col("facility_id")).alias("route_key"))


def bom_explosion_df(bom: DataFrame, parts: DataFrame) -> DataFrame:
    """Depth-1 and depth-2 active BOM paths with cumulative quantity and rolled-up cost."""
    active = bom.filter(F.col("is_active")).select("parent_part_id", "child_part_id",
                                                   F.col("quantity").cast("decimal(10,3)").alias("q"))
    p = parts.select("part_id", "part_name", "category", "is_critical", "unit_cost_usd")
    d1 = active.select(F.col("parent_part_id").alias("top"), F.col("child_part_id").alias("comp"),
                       F.col("q").alias("quantity_per_parent"), F.col("q").alias("cumulative_quantity"),
                       F.lit(1).alias("depth"), F.lit(None).cast("string").alias("via_part_id"))
    first = active.select(F.col("parent_part_id").alias("top"), F.col("child_part_id").alias("mid"),
                          F.col("q").alias("q1"))
    second = active.select(F.col("parent_part_id").alias("mid"), F.col("child_part_id").alias("comp"),
                           F.col("q").alias("q2"))
    d2 = (first.join(second, "mid").filter(F.col("comp") != F.col("top"))
          .join(p.select(F.col("part_id").alias("mid")), "mid", "left_semi")
          .select("top", "comp", F.col("q2").alias("quantity_per_parent"),
                  (F.col("q1") * F.col("q2")).alias("cumulative_quantity"), F.lit(2).alias("depth"),
                  F.col("mid").alias("via_part_id")))
    rows = d1.unionByName(d2)
    top = p.select(F.col("part_id").alias("top"), F.col("part_name").alias("top_parent_name"))
    comp = p.select(F.col("part_id").alias("comp"), F.col("part_name").alias("component_name"),
                    F.col("category").alias("component_category"),
                    F.col("is_critical").alias("component_is_critical"),
                    F.col("unit_cost_usd").alias("component_unit_cost_usd"))
    j = rows.join(top, "top").join(comp, "comp")
    return j.select(
        F.col("top").alias("top_parent_part_id"), "top_parent_name", F.col("comp").alias("component_part_id"),
        "component_name", "component_category", "component_is_critical", "component_unit_cost_usd",
        F.col("quantity_per_parent").cast("double"), F.col("cumulative_quantity").cast("double"),
        F.col("depth").cast("int"),
        F.round(F.col("cumulative_quantity") * F.col("component_unit_cost_usd").cast("decimal(12,2)"), 4)
        .cast("double").alias("rolled_up_cost_usd"), "via_part_id")


def top_assembly_costs_df(exploded: DataFrame, k: int = 10) -> DataFrame:
    """The k assemblies with the largest direct (depth-1) component cost."""
    agg = exploded.filter(F.col("depth") == 1).groupBy("top_parent_part_id").agg(
        F.first("top_parent_name").alias("top_parent_name"),
        F.sum("rolled_up_cost_usd").alias("total_component_cost_usd"),
        F.count(F.lit(1)).alias("component_count"))
    order = [F.col("total_component_cost_usd").desc(), F.col("top_parent_part_id").asc()]
    top = agg.orderBy(*order).limit(k)
    return top.withColumn("cost_rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


# --------------------------------------------------------------------------- queries

def supplier_risk(spark: SparkSession, base_dir: str) -> DataFrame:
    """Composite supplier risk score and tier; written as the gold supplier risk table."""
    t = SupplyTables(spark, base_dir)
    return write_named(supplier_risk_df(t.master, t.clean("purchase_orders"), t.clean("shipments")),
                       "gold_supplier_risk")


def active_purchase_orders(spark: SparkSession, base_dir: str, as_of: dt.date = SUPPLY_AS_OF) -> DataFrame:
    """Open, in-transit and delayed purchase orders as of a date."""
    t = SupplyTables(spark, base_dir)
    return active_orders_df(t.clean("purchase_orders"), t.master, t.clean("facilities"), t.clean("parts"), as_of)


def part_availability(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per facility and part availability with stock status."""
    t = SupplyTables(spark, base_dir)
    return part_availability_df(t.clean("purchase_orders"), t.clean("shipments"), t.clean("facilities"),
                                t.clean("parts"))


def shipments_in_flight(spark: SparkSession, base_dir: str, as_of: dt.date = SUPPLY_AS_OF) -> DataFrame:
    """Undelivered shipments with disruption severity as of a date."""
    t = SupplyTables(spark, base_dir)
    return shipments_in_flight_df(t.clean("shipments"), t.master, t.clean("facilities"), t.clean("parts"), as_of)


def bom_explosion(spark: SparkSession, base_dir: str) -> DataFrame:
    """Two-level BOM explosion, written clustered by top parent."""
    t = SupplyTables(spark, base_dir)
    return write_named(bom_explosion_df(t.clean("bom"), t.clean("parts")), "gold_bom_explosion",
                       cluster_by=["top_parent_part_id"])


def top_assembly_costs(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten assemblies with the highest direct component cost."""
    t = SupplyTables(spark, base_dir)
    return top_assembly_costs_df(bom_explosion_df(t.clean("bom"), t.clean("parts")))


# --------------------------------------------------------------------------- reference SQL (DuckDB, same tables as views)

_CLEAN = (f"m AS ({SUPPLIER_MASTER_SQL}), po AS ({CLEAN_PURCHASE_ORDERS_SQL}), sh AS ({CLEAN_SHIPMENTS_SQL}), "
          f"fa AS ({CLEAN_FACILITIES_SQL}), pa AS ({CLEAN_PARTS_SQL}), bo AS ({CLEAN_BOM_SQL})")

SUPPLIER_RISK_SQL = f"""
WITH {_CLEAN},
p AS (SELECT supplier_id, count(*) AS total_pos, count(*) FILTER (WHERE status IN ('Delayed', 'Cancelled')) AS prob,
             sum(total_value_usd) AS v FROM po GROUP BY 1),
s AS (SELECT supplier_id, count(*) AS total_shipments, count(*) FILTER (WHERE status = 'Delivered') AS on_time,
             count(*) FILTER (WHERE status IN ('Delayed', 'Lost')) AS bad,
             (20 * sum(delay_days) + count(*)) // (2 * count(*)) / 10.0 AS avg_delay FROM sh GROUP BY 1),
j AS (SELECT m.*, p.total_pos, p.prob, p.v, s.total_shipments, s.on_time, s.bad, s.avg_delay
      FROM m LEFT JOIN p USING (supplier_id) LEFT JOIN s USING (supplier_id)),
w AS (SELECT *, (1000 - reliability_score * 1000)::HUGEINT AS u, coalesce(total_pos, 1)::HUGEINT AS np,
             coalesce(total_shipments, 1)::HUGEINT AS ns FROM j),
r AS (SELECT *, (200 * (40 * u * np * ns + 35000 * coalesce(prob, 0) * ns + 25000 * coalesce(bad, 0) * np) + 1000 * np * ns)
                // (2000 * np * ns) / 100.0 AS risk_score FROM w)
SELECT supplier_id, supplier_name, country, tier, reliability_score, coalesce(total_pos, 0) AS total_pos,
       coalesce(v::DOUBLE, 0.0) AS total_po_value_usd, coalesce(prob, 0) AS problematic_pos,
       round(prob * 100.0 / total_pos, 1) AS po_problem_rate_pct, coalesce(total_shipments, 0) AS total_shipments,
       coalesce(on_time, 0) AS on_time_shipments, round(on_time * 100.0 / total_shipments, 1) AS shipment_on_time_pct,
       coalesce(avg_delay, 0.0) AS avg_shipment_delay_days, risk_score,
       CASE WHEN risk_score < 10 THEN 'Low' WHEN risk_score < 25 THEN 'Medium' WHEN risk_score < 45 THEN 'High'
            ELSE 'Critical' END AS risk_tier
FROM r
"""

ACTIVE_PURCHASE_ORDERS_SQL = f"""
WITH {_CLEAN},
j AS (SELECT po.*, fa.facility_name, fa.region, m.supplier_name, m.tier AS supplier_tier,
             m.country AS supplier_country, pa.part_name, pa.category, pa.is_critical,
             date_diff('day', po.order_date, DATE '2024-12-31') AS age_days,
             po.expected_delivery_date < DATE '2024-12-31' AS is_overdue
      FROM po JOIN m USING (supplier_id) JOIN fa USING (facility_id) JOIN pa USING (part_id)
      WHERE po.status IN ('Open', 'In-Transit', 'Delayed'))
SELECT po_id, facility_id, facility_name, region, supplier_id, supplier_name, supplier_tier, supplier_country,
       part_id, part_name, category, is_critical, quantity, total_value_usd, order_date, expected_delivery_date,
       status, priority, age_days, date_diff('day', expected_delivery_date, DATE '2024-12-31') AS days_overdue,
       is_overdue,
       CASE WHEN age_days <= 30 THEN '0-30 days' WHEN age_days <= 60 THEN '31-60 days'
            WHEN age_days <= 90 THEN '61-90 days' ELSE '90+ days' END AS aging_bucket,
       round(total_value_usd * CASE WHEN is_critical THEN 2.0 ELSE 1.0 END
             * CASE WHEN is_overdue THEN 1.5 ELSE 1.0 END, 2)::DOUBLE AS exposure_score
FROM j
"""

PART_AVAILABILITY_SQL = f"""
WITH {_CLEAN},
a AS (SELECT facility_id, part_id,
             coalesce(sum(quantity) FILTER (WHERE status <> 'Cancelled'), 0) AS total_ordered_units,
             coalesce(sum(quantity) FILTER (WHERE status = 'Received'), 0) AS total_received_units,
             coalesce(sum(quantity) FILTER (WHERE status IN ('Open', 'In-Transit', 'Delayed')), 0) AS in_pipeline_units,
             coalesce(sum(total_value_usd::DOUBLE) FILTER (WHERE status <> 'Cancelled'), 0.0) AS spend,
             count(DISTINCT supplier_id) AS distinct_suppliers, max(actual_delivery_date) AS last_receipt_date,
             min(expected_delivery_date) FILTER (WHERE status IN ('Open', 'In-Transit', 'Delayed'))
               AS next_expected_delivery
      FROM po GROUP BY 1, 2),
t AS (SELECT facility_id, part_id, sum(quantity_shipped) AS q FROM sh WHERE status = 'In-Transit' GROUP BY 1, 2)
SELECT a.facility_id, fa.facility_name, a.part_id, pa.part_name, pa.category, pa.is_critical,
       pa.lead_time_days AS supplier_lead_time_days, total_ordered_units, total_received_units, in_pipeline_units,
       coalesce(t.q, 0) AS qty_in_transit_shipments, distinct_suppliers, round(spend, 2) AS total_spend_usd,
       last_receipt_date, next_expected_delivery,
       CASE WHEN total_received_units = 0 AND in_pipeline_units = 0 THEN 'Out of Stock'
            WHEN total_received_units = 0 THEN 'Pending First Receipt'
            WHEN in_pipeline_units = 0 THEN 'Fully Received'
            WHEN in_pipeline_units::DOUBLE / nullif(total_ordered_units, 0) > 0.5 THEN 'Partially Received'
            ELSE 'Mostly Received' END AS stock_status
FROM a JOIN pa USING (part_id) JOIN fa USING (facility_id) LEFT JOIN t USING (facility_id, part_id)
"""

SHIPMENTS_IN_FLIGHT_SQL = f"""
WITH {_CLEAN},
j AS (SELECT sh.*, m.supplier_name, fa.region AS destination_region, pa.is_critical, pa.unit_cost_usd,
             date_diff('day', DATE '2024-12-31', sh.expected_arrival_date) AS days_until_eta
      FROM sh JOIN m USING (supplier_id) JOIN fa USING (facility_id) JOIN pa USING (part_id)
      WHERE sh.status IN ('In-Transit', 'Delayed', 'Lost'))
SELECT shipment_id, po_id, supplier_id, supplier_name, facility_id, destination_region, part_id, is_critical,
       quantity_shipped, round(quantity_shipped * unit_cost_usd, 2)::DOUBLE AS shipment_value_usd, ship_date,
       expected_arrival_date, carrier, status, delay_days, days_until_eta,
       date_diff('day', ship_date, expected_arrival_date) AS transit_duration_days,
       CASE WHEN status = 'Lost' THEN 'Severe'
            WHEN status = 'Delayed' AND delay_days > 14 THEN 'High'
            WHEN status = 'Delayed' AND delay_days > 7 THEN 'Medium'
            WHEN status = 'Delayed' THEN 'Low'
            WHEN days_until_eta < 0 THEN 'At Risk' ELSE 'On Track' END AS disruption_severity,
       supplier_id || '->' || facility_id AS route_key
FROM j
"""

BOM_EXPLOSION_SQL = f"""
WITH {_CLEAN},
act AS (SELECT parent_part_id, child_part_id, quantity AS q FROM bo WHERE is_active),
rows AS (
  SELECT parent_part_id AS top, child_part_id AS comp, q AS quantity_per_parent, q AS cumulative_quantity, 1 AS depth,
         NULL::VARCHAR AS via_part_id FROM act
  UNION ALL
  SELECT a.parent_part_id, b.child_part_id, b.q, a.q * b.q, 2, a.child_part_id
  FROM act a JOIN act b ON b.parent_part_id = a.child_part_id
  WHERE b.child_part_id <> a.parent_part_id AND a.child_part_id IN (SELECT part_id FROM pa))
SELECT r.top AS top_parent_part_id, t.part_name AS top_parent_name, r.comp AS component_part_id,
       c.part_name AS component_name, c.category AS component_category, c.is_critical AS component_is_critical,
       c.unit_cost_usd AS component_unit_cost_usd, quantity_per_parent::DOUBLE AS quantity_per_parent,
       cumulative_quantity::DOUBLE AS cumulative_quantity, depth,
       round(cumulative_quantity * c.unit_cost_usd, 4)::DOUBLE AS rolled_up_cost_usd, via_part_id
FROM rows r JOIN pa t ON t.part_id = r.top JOIN pa c ON c.part_id = r.comp
"""

TOP_ASSEMBLY_COSTS_SQL = f"""
WITH e AS ({BOM_EXPLOSION_SQL}),
a AS (SELECT top_parent_part_id, any_value(top_parent_name) AS top_parent_name,
             sum(rolled_up_cost_usd) AS total_component_cost_usd, count(*) AS component_count
      FROM e WHERE depth = 1 GROUP BY 1)
SELECT *, row_number() OVER (ORDER BY total_component_cost_usd DESC, top_parent_part_id) AS cost_rank
FROM a QUALIFY cost_rank <= 10
"""
