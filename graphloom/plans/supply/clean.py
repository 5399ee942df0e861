"""Supply chain, cleaned layer: typed, validated copies of the six raw feeds.

Each feed has named rules; a row is kept only if all hold (NULL fails, no
trimming or case folding). Exact repeated rows are kept once. Casts to the
declared decimal types round half up. The supplier master keeps one current
row per supplier, chosen by a total order so that batches can be applied in
any order and re-applied without change.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from graphloom.operators.expect import keep_valid, violation_counts
from graphloom.sources.tables import read_table, write_named
from graphloom.operators.graph import union_all

SUPPLIER_TIERS = ["Tier-1", "Tier-2", "Tier-3"]
PART_CATEGORIES = ["Raw Material", "Sub-Assembly", "Component"]
FACILITY_TYPES = ["Manufacturing", "Assembly", "Warehouse"]
PO_STATUSES = ["Open", "In-Transit", "Received", "Delayed", "Cancelled"]
PO_PRIORITIES = ["Critical", "High", "Medium", "Low"]
SHIPMENT_STATUSES = ["In-Transit", "Delivered", "Delayed", "Lost"]


def c(name: str) -> Column:
    return F.col(name)


def supplier_rules() -> dict[str, Column]:
    return {
        "pk_supplier": c("supplier_id").isNotNull(),
        "valid_tier": c("tier").isin(SUPPLIER_TIERS),
        "valid_reliability": (c("reliability_score") >= 0) & (c("reliability_score") <= 1),
        "valid_revenue": c("annual_revenue_usd") > 0,
    }


def part_rules() -> dict[str, Column]:
    return {
        "pk_part": c("part_id").isNotNull(),
        "valid_category": c("category").isin(PART_CATEGORIES),
        "positive_cost": c("unit_cost_usd") > 0,
        "positive_lead": c("lead_time_days") > 0,
        "positive_moq": c("min_order_qty") > 0,
    }


def facility_rules() -> dict[str, Column]:
    return {
        "pk_facility": c("facility_id").isNotNull(),
        "valid_type": c("facility_type").isin(FACILITY_TYPES),
        "positive_capacity": c("capacity_units") > 0,
        "valid_utilization": (c("current_utilization_pct") >= 0) & (c("current_utilization_pct") <= 100),
    }


def bom_rules() -> dict[str, Column]:
    return {
        "pk_bom": c("bom_id").isNotNull(),
        "fk_parent": c("parent_part_id").isNotNull(),
        "fk_child": c("child_part_id").isNotNull(),
        "no_self_ref": c("parent_part_id") != c("child_part_id"),
        "positive_qty": c("quantity") > 0,
    }


def purchase_order_rules() -> dict[str, Column]:
    return {
        "pk_po": c("po_id").isNotNull(),
        "fk_facility": c("facility_id").isNotNull(),
        "fk_supplier": c("supplier_id").isNotNull(),
        "fk_part": c("part_id").isNotNull(),
        "positive_qty": c("quantity") > 0,
        "positive_price": c("unit_price_usd") > 0,
        "valid_status": c("status").isin(PO_STATUSES),
        "valid_priority": c("priority").isin(PO_PRIORITIES),
        "valid_date_order": c("expected_delivery_date") >= c("order_date"),
    }


def shipment_rules() -> dict[str, Column]:
    return {
        "pk_shipment": c("shipment_id").isNotNull(),
        "fk_po": c("po_id").isNotNull(),
        "fk_supplier": c("supplier_id").isNotNull(),
        "fk_facility": c("facility_id").isNotNull(),
        "positive_qty": c("quantity_shipped") > 0,
        "non_negative_delay": c("delay_days") >= 0,
        "valid_status": c("status").isin(SHIPMENT_STATUSES),
        "valid_date_order": c("expected_arrival_date") >= c("ship_date"),
    }


# table -> (rules, decimal casts)
FEEDS: dict[str, tuple] = {
    "suppliers": (supplier_rules, {"reliability_score": "decimal(4,3)", "annual_revenue_usd": "decimal(18,2)"}),
    "parts": (part_rules, {"unit_cost_usd": "decimal(12,2)", "weight_kg": "decimal(8,2)"}),
    "facilities": (facility_rules, {"current_utilization_pct": "decimal(5,1)"}),
    "bom": (bom_rules, {"quantity": "decimal(10,3)"}),
    "purchase_orders": (purchase_order_rules, {"unit_price_usd": "decimal(12,2)", "total_value_usd": "decimal(18,2)"}),
    "shipments": (shipment_rules, {"freight_cost_usd": "decimal(10,2)"}),
}

CLUSTER_BY = {"purchase_orders": ["order_date", "status"]}

# columns of the cleaned tables, in order (raw-history metadata columns are dropped)
COLUMNS = {
    "suppliers": ["supplier_id", "supplier_name", "country", "city", "tier", "reliability_score", "contact_email",
                  "established_year", "annual_revenue_usd", "certifications", "payment_terms_days", "file_ts"],
    "parts": ["part_id", "part_name", "category", "subcategory", "unit_cost_usd", "unit_of_measure",
              "lead_time_days", "min_order_qty", "weight_kg", "is_critical", "file_ts"],
    "facilities": ["facility_id", "facility_name", "facility_type", "region", "city", "state", "country",
                   "capacity_units", "current_utilization_pct", "manager_name", "opened_year", "file_ts"],
    "bom": ["bom_id", "parent_part_id", "child_part_id", "quantity", "unit_of_measure", "effective_date",
            "is_active", "file_ts"],
    "purchase_orders": ["po_id", "facility_id", "supplier_id", "part_id", "quantity", "unit_price_usd",
                        "total_value_usd", "order_date", "expected_delivery_date", "actual_delivery_date",
                        "status", "priority", "file_ts"],
    "shipments": ["shipment_id", "po_id", "supplier_id", "facility_id", "part_id", "quantity_shipped",
                  "ship_date", "expected_arrival_date", "actual_arrival_date", "carrier", "tracking_number",
                  "status", "delay_days", "freight_cost_usd", "file_ts"],
}


def clean_feed(raw: DataFrame, table: str) -> DataFrame:
    """Validated, cast and de-duplicated rows of one raw feed."""
    rules_fn, casts = FEEDS[table]
    kept = keep_valid(raw, rules_fn())
    cols = [F.col(n).cast(casts[n]).alias(n) if n in casts else F.col(n) for n in COLUMNS[table]]
    return kept.select(*cols).distinct()


def clean_feed_with_counts(raw: DataFrame, table: str) -> tuple[DataFrame, DataFrame]:
    rules_fn, _ = FEEDS[table]
    return clean_feed(raw, table), violation_counts(raw, rules_fn(), table)


def dq_rule_counts_df(raws: dict[str, DataFrame]) -> DataFrame:
    """Violations per (table, rule) over raw rows, repeats included."""
    frames = [violation_counts(raws[t], FEEDS[t][0](), t) for t in FEEDS]
    return union_all(frames)


def master_order_key() -> Column:
    """Sort key whose minimum is the current row of a supplier.

    Newest ``file_ts`` first, then smallest reliability, then smallest name; the
    remaining columns make the order total so any batch order gives one answer.
    """
    return F.struct(
        (-F.unix_micros(F.col("file_ts"))).alias("k0"), F.col("reliability_score").alias("k1"),
        F.col("supplier_name").alias("k2"), F.to_json(F.struct(*[F.col(n) for n in COLUMNS["suppliers"]])).alias("k3"))


def current_suppliers(rows: DataFrame) -> DataFrame:
    """One row per supplier_id, the minimum of :func:`master_order_key` (a partial aggregate)."""
    cols = COLUMNS["suppliers"]
    best = rows.groupBy("supplier_id").agg(
        F.min_by(F.struct(*[F.col(n) for n in cols]), master_order_key()).alias("r"))
    return best.select(*[F.col("r." + n).alias(n) for n in cols])


def apply_supplier_batch(master: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Upsert one batch of cleaned supplier rows into the master (no id is ever deleted)."""
    rows = batch if master is None else master.select(*COLUMNS["suppliers"]).unionByName(
        batch.select(*COLUMNS["suppliers"]))
    return current_suppliers(rows)


# --------------------------------------------------------------------------- queries

def _clean_query(spark: SparkSession, base_dir: str, table: str) -> DataFrame:
    raw = read_table(spark, base_dir, table)
    kept, counts = clean_feed_with_counts(raw, table)
    write_named(counts, f"dq_{table}")
    return write_named(kept, f"clean_{table}", cluster_by=CLUSTER_BY.get(table))


def clean_suppliers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cleaned supplier rows; dropped rows counted per rule."""
    return _clean_query(spark, base_dir, "suppliers")


def clean_parts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cleaned part rows; dropped rows counted per rule."""
    return _clean_query(spark, base_dir, "parts")


def clean_facilities(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cleaned facility rows; dropped rows counted per rule."""
    return _clean_query(spark, base_dir, "facilities")


def clean_bom(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cleaned bill-of-materials rows; dropped rows counted per rule."""
    return _clean_query(spark, base_dir, "bom")


def clean_purchase_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cleaned purchase orders, written clustered by order date and status."""
    return _clean_query(spark, base_dir, "purchase_orders")


def clean_shipments(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cleaned shipments; dropped rows counted per rule."""
    return _clean_query(spark, base_dir, "shipments")


def dq_rule_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Data-quality report: raw rows breaking each named rule of each supply feed."""
    return dq_rule_counts_df({t: read_table(spark, base_dir, t) for t in FEEDS})


def supplier_master_upsert(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current supplier master: cleaned rows upserted by supplier_id, latest file wins.

    Because the current row is the minimum of a total order, applying every
    landed file at once gives the same table as applying them one by one (the
    streaming refresh does the latter). The result is written as a new snapshot.
    """
    cleaned = clean_feed(read_table(spark, base_dir, "suppliers"), "suppliers")
    return write_named(apply_supplier_batch(None, cleaned), "supplier_master")


# --------------------------------------------------------------------------- reference SQL (DuckDB, same tables as views)

CLEAN_SUPPLIERS_SQL = """
SELECT DISTINCT supplier_id, supplier_name, country, city, tier, CAST(reliability_score AS DECIMAL(4,3)) AS reliability_score,
       contact_email, established_year, CAST(annual_revenue_usd AS DECIMAL(18,2)) AS annual_revenue_usd,
       certifications, payment_terms_days, file_ts
FROM suppliers
WHERE supplier_id IS NOT NULL AND tier IN ('Tier-1', 'Tier-2', 'Tier-3')
  AND reliability_score >= 0 AND reliability_score <= 1 AND annual_revenue_usd > 0
"""

CLEAN_PARTS_SQL = """
SELECT DISTINCT part_id, part_name, category, subcategory, CAST(unit_cost_usd AS DECIMAL(12,2)) AS unit_cost_usd,
       unit_of_measure, lead_time_days, min_order_qty, CAST(weight_kg AS DECIMAL(8,2)) AS weight_kg, is_critical, file_ts
FROM parts
WHERE part_id IS NOT NULL AND category IN ('Raw Material', 'Sub-Assembly', 'Component')
  AND unit_cost_usd > 0 AND lead_time_days > 0 AND min_order_qty > 0
"""

CLEAN_FACILITIES_SQL = """
SELECT DISTINCT facility_id, facility_name, facility_type, region, city, state, country, capacity_units,
       CAST(current_utilization_pct AS DECIMAL(5,1)) AS current_utilization_pct, manager_name, opened_year, file_ts
FROM facilities
WHERE facility_id IS NOT NULL AND facility_type IN ('Manufacturing', 'Assembly', 'Warehouse')
  AND capacity_units > 0 AND current_utilization_pct >= 0 AND current_utilization_pct <= 100
"""

CLEAN_BOM_SQL = """
SELECT DISTINCT bom_id, parent_part_id, child_part_id, CAST(quantity AS DECIMAL(10,3)) AS quantity, unit_of_measure,
       effective_date, is_active, file_ts
FROM bom
WHERE bom_id IS NOT NULL AND parent_part_id IS NOT NULL AND child_part_id IS NOT NULL
  AND parent_part_id <> child_part_id AND quantity > 0
"""

CLEAN_PURCHASE_ORDERS_SQL = """
SELECT DISTINCT po_id, facility_id, supplier_id, part_id, quantity, CAST(unit_price_usd AS DECIMAL(12,2)) AS unit_price_usd,
       CAST(total_value_usd AS DECIMAL(18,2)) AS total_value_usd, order_date, expected_delivery_date,
       actual_delivery_date, status, priority, file_ts
FROM purchase_orders
WHERE po_id IS NOT NULL AND facility_id IS NOT NULL AND supplier_id IS NOT NULL AND part_id IS NOT NULL
  AND quantity > 0 AND unit_price_usd > 0
  AND status IN ('Open', 'In-Transit', 'Received', 'Delayed', 'Cancelled')
  AND priority IN ('Critical', 'High', 'Medium', 'Low') AND expected_delivery_date >= order_date
"""

CLEAN_SHIPMENTS_SQL = """
SELECT DISTINCT shipment_id, po_id, supplier_id, facility_id, part_id, quantity_shipped, ship_date,
       expected_arrival_date, actual_arrival_date, carrier, tracking_number, status, delay_days,
       CAST(freight_cost_usd AS DECIMAL(10,2)) AS freight_cost_usd, file_ts
FROM shipments
WHERE shipment_id IS NOT NULL AND po_id IS NOT NULL AND supplier_id IS NOT NULL AND facility_id IS NOT NULL
  AND quantity_shipped > 0 AND delay_days >= 0 AND status IN ('In-Transit', 'Delivered', 'Delayed', 'Lost')
  AND expected_arrival_date >= ship_date
"""

SUPPLIER_MASTER_SQL = f"""
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY supplier_id ORDER BY file_ts DESC, reliability_score, supplier_name) AS rn
  FROM ({CLEAN_SUPPLIERS_SQL})) WHERE rn = 1
"""


def _rule_sql(table: str, rules: list[tuple[str, str]]) -> str:
    return " UNION ALL ".join(
        f"SELECT '{table}' AS table_name, '{name}' AS rule, "
        f"count(*) FILTER (WHERE NOT coalesce({cond}, false)) AS violations, count(*) AS total_rows FROM {table}"
        for name, cond in rules)


DQ_RULE_COUNTS_SQL = " UNION ALL ".join([
    _rule_sql("suppliers", [("pk_supplier", "supplier_id IS NOT NULL"),
                            ("valid_tier", "tier IN ('Tier-1', 'Tier-2', 'Tier-3')"),
                            ("valid_reliability", "reliability_score >= 0 AND reliability_score <= 1"),
                            ("valid_revenue", "annual_revenue_usd > 0")]),
    _rule_sql("parts", [("pk_part", "part_id IS NOT NULL"),
                        ("valid_category", "category IN ('Raw Material', 'Sub-Assembly', 'Component')"),
                        ("positive_cost", "unit_cost_usd > 0"), ("positive_lead", "lead_time_days > 0"),
                        ("positive_moq", "min_order_qty > 0")]),
    _rule_sql("facilities", [("pk_facility", "facility_id IS NOT NULL"),
                             ("valid_type", "facility_type IN ('Manufacturing', 'Assembly', 'Warehouse')"),
                             ("positive_capacity", "capacity_units > 0"),
                             ("valid_utilization", "current_utilization_pct >= 0 AND current_utilization_pct <= 100")]),
    _rule_sql("bom", [("pk_bom", "bom_id IS NOT NULL"), ("fk_parent", "parent_part_id IS NOT NULL"),
                      ("fk_child", "child_part_id IS NOT NULL"), ("no_self_ref", "parent_part_id <> child_part_id"),
                      ("positive_qty", "quantity > 0")]),
    _rule_sql("purchase_orders", [("pk_po", "po_id IS NOT NULL"), ("fk_facility", "facility_id IS NOT NULL"),
                                  ("fk_supplier", "supplier_id IS NOT NULL"), ("fk_part", "part_id IS NOT NULL"),
                                  ("positive_qty", "quantity > 0"), ("positive_price", "unit_price_usd > 0"),
                                  ("valid_status", "status IN ('Open', 'In-Transit', 'Received', 'Delayed', 'Cancelled')"),
                                  ("valid_priority", "priority IN ('Critical', 'High', 'Medium', 'Low')"),
                                  ("valid_date_order", "expected_delivery_date >= order_date")]),
    _rule_sql("shipments", [("pk_shipment", "shipment_id IS NOT NULL"), ("fk_po", "po_id IS NOT NULL"),
                            ("fk_supplier", "supplier_id IS NOT NULL"), ("fk_facility", "facility_id IS NOT NULL"),
                            ("positive_qty", "quantity_shipped > 0"), ("non_negative_delay", "delay_days >= 0"),
                            ("valid_status", "status IN ('In-Transit', 'Delivered', 'Delayed', 'Lost')"),
                            ("valid_date_order", "expected_arrival_date >= ship_date")]),
])
