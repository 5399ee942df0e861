"""Supply property graph and the impact questions asked of it.

Nodes are suppliers, parts and facilities; edges are SUPPLIES (supplier to
part, from open orders), REQUIRES (parent part to child part, from the depth-1
BOM explosion) and SHIPS_TO (supplier to facility, from shipments in flight).
The questions (who supplies what, where a part is used, single points of
failure, disrupted routes, exposure by country, shortest paths, centrality) are
joins and traversals over these edge tables.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from graphloom.functions.exprs import mean_tenths_half_up
from graphloom.operators.betweenness import betweenness
from graphloom.operators.components import connected_components
from graphloom.operators.graph import union_all, undirected_pairs
from graphloom.operators.pagerank import pagerank
from graphloom.operators.paths import expand_paths, least_cost_paths, nearest_within, shortest_paths
from graphloom.operators.similarity import top_k_overlap
from graphloom.plans.supply.clean import CLEAN_FACILITIES_SQL, CLEAN_PARTS_SQL, SUPPLIER_MASTER_SQL
from graphloom.plans.supply.gold import (ACTIVE_PURCHASE_ORDERS_SQL, BOM_EXPLOSION_SQL, SHIPMENTS_IN_FLIGHT_SQL,
                                         SUPPLIER_RISK_SQL, SUPPLY_AS_OF, SupplyTables, active_orders_df,
                                         bom_explosion_df, shipments_in_flight_df, supplier_risk_df)

EDGE_COLUMNS = ["edge_type", "src_id", "dst_id", "po_count", "avg_age_days", "quantity", "shipment_count",
                "carriers"]


def supply_edges_df(active: DataFrame, exploded: DataFrame, inflight: DataFrame) -> DataFrame:
    """SUPPLIES, REQUIRES and SHIPS_TO edges, one per (type, src, dst)."""
    nul = {"po_count": "bigint", "avg_age_days": "double", "quantity": "double", "shipment_count": "bigint",
           "carriers": "array<string>"}

    def fill(df: DataFrame) -> DataFrame:
        return df.select(*[F.col(c) if c in df.columns else F.lit(None).cast(nul[c]).alias(c) for c in EDGE_COLUMNS])

    supplies = active.groupBy(F.col("supplier_id").alias("src_id"), F.col("part_id").alias("dst_id")).agg(
        F.count(F.lit(1)).alias("po_count"), F.avg("age_days").alias("avg_age_days")).withColumn(
        "edge_type", F.lit("SUPPLIES"))
    requires = (exploded.filter(F.col("depth") == 1)
                .groupBy(F.col("top_parent_part_id").alias("src_id"), F.col("component_part_id").alias("dst_id"))
                .agg(F.sum("quantity_per_parent").alias("quantity")).withColumn("edge_type", F.lit("REQUIRES")))
    ships = inflight.groupBy(F.col("supplier_id").alias("src_id"), F.col("facility_id").alias("dst_id")).agg(
        F.count(F.lit(1)).alias("shipment_count"),
        F.array_sort(F.collect_set("carrier")).alias("carriers")).withColumn("edge_type", F.lit("SHIPS_TO"))
    return union_all([fill(supplies), fill(requires), fill(ships)])


class SupplyGraph:
    """Gold tables and graph edges of one data folder, built once per query."""

    def __init__(self, spark: SparkSession, base_dir: str, as_of: dt.date = SUPPLY_AS_OF):
        self.t = SupplyTables(spark, base_dir)
        self.as_of = as_of
        self._edges: DataFrame | None = None

    @property
    def parts(self) -> DataFrame:
        return self.t.clean("parts")

    def active(self) -> DataFrame:
        t = self.t
        return active_orders_df(t.clean("purchase_orders"), t.master, t.clean("facilities"), t.clean("parts"),
                                self.as_of)

    def exploded(self) -> DataFrame:
        return bom_explosion_df(self.t.clean("bom"), self.t.clean("parts"))

    def inflight(self) -> DataFrame:
        t = self.t
        return shipments_in_flight_df(t.clean("shipments"), t.master, t.clean("facilities"), t.clean("parts"),
                                      self.as_of)

    def risk(self) -> DataFrame:
        t = self.t
        return supplier_risk_df(t.master, t.clean("purchase_orders"), t.clean("shipments"))

    def edges(self) -> DataFrame:
        if self._edges is None:
            from graphloom.operators.loop import cut
            self._edges = cut(supply_edges_df(self.active(), self.exploded(), self.inflight()))
        return self._edges

    def typed(self, kind: str) -> DataFrame:
        return self.edges().filter(F.col("edge_type") == kind)

    def node_table(self) -> DataFrame:
        """Every supplier, part and facility, plus any edge endpoint, with its label and name."""
        t = self.t
        known = union_all([
            t.master.select(F.col("supplier_id").alias("node_id"), F.lit("Supplier").alias("node_label"),
                            F.col("supplier_name").alias("name")),
            t.clean("parts").select(F.col("part_id").alias("node_id"), F.lit("Part").alias("node_label"),
                                    F.col("part_name").alias("name")),
            t.clean("facilities").select(F.col("facility_id").alias("node_id"), F.lit("Facility").alias("node_label"),
                                         F.col("facility_name").alias("name")),
        ])
        e = self.edges()
        ends = e.select(F.col("src_id").alias("node_id"), F.when(F.col("edge_type") == "REQUIRES", "Part")
                        .otherwise("Supplier").alias("node_label")).unionByName(
            e.select(F.col("dst_id").alias("node_id"), F.when(F.col("edge_type") == "SHIPS_TO", "Facility")
                     .otherwise("Part").alias("node_label")))
        extra = ends.join(known.select("node_id"), "node_id", "left_anti").distinct().withColumn(
            "name", F.lit(None).cast("string"))
        return known.unionByName(extra).groupBy("node_id").agg(F.first("node_label").alias("node_label"),
                                                                F.max("name").alias("name"))


def _ranked(df: DataFrame, order: list, k: int, name: str, partition: list | None = None) -> DataFrame:
    w = Window.partitionBy(*partition).orderBy(*order) if partition else Window.orderBy(*order)
    if partition:
        return df.withColumn(name, F.row_number().over(w).cast("int")).filter(F.col(name) <= k)
    top = df.orderBy(*order).limit(k)
    return top.withColumn(name, F.row_number().over(w).cast("int"))


# --------------------------------------------------------------------------- queries

def supply_graph_edges(spark: SparkSession, base_dir: str, as_of: dt.date = SUPPLY_AS_OF) -> DataFrame:
    """SUPPLIES, REQUIRES and SHIPS_TO edges of the supply property graph."""
    return SupplyGraph(spark, base_dir, as_of).edges()


def supplier_part_impact(spark: SparkSession, base_dir: str, as_of: dt.date = SUPPLY_AS_OF) -> DataFrame:
    """Parts each supplier currently supplies, critical parts first."""
    g = SupplyGraph(spark, base_dir, as_of)
    e = g.typed("SUPPLIES").select(F.col("src_id").alias("supplier_id"), F.col("dst_id").alias("part_id"), "po_count")
    j = e.join(g.parts.select("part_id", "part_name", "is_critical"), "part_id")
    w = Window.partitionBy("supplier_id").orderBy(F.col("is_critical").desc(), F.col("part_id").asc())
    return j.select("supplier_id", "part_id", "part_name", "is_critical", "po_count",
                    F.row_number().over(w).cast("int").alias("part_rank"))


def high_risk_suppliers(spark: SparkSession, base_dir: str, as_of: dt.date = SUPPLY_AS_OF, k: int = 20) -> DataFrame:
    """The riskiest High or Critical tier suppliers with their supplied part count."""
    g = SupplyGraph(spark, base_dir, as_of)
    parts = g.typed("SUPPLIES").groupBy(F.col("src_id").alias("supplier_id")).agg(
        F.countDistinct("dst_id").alias("part_count"))
    r = (g.risk().filter(F.col("risk_tier").isin("High", "Critical"))
         .join(parts, "supplier_id", "left")
         .select("supplier_id", "supplier_name", "risk_score", "risk_tier",
                 F.coalesce("part_count", F.lit(0)).cast("bigint").alias("part_count")))
    return _ranked(r, [F.col("risk_score").desc(), F.col("supplier_id").asc()], k, "risk_rank")


def critical_parts(spark: SparkSession, base_dir: str, k: int = 20) -> DataFrame:
    """Parts with the most direct dependents among critical or widely used parts."""
    g = SupplyGraph(spark, base_dir)
    dep = g.typed("REQUIRES").groupBy(F.col("dst_id").alias("part_id")).agg(
        F.countDistinct("src_id").alias("dependents"))
    j = (dep.join(g.parts.select("part_id", "part_name", "category", "is_critical"), "part_id")
         .filter((F.col("dependents") >= 1) & (F.col("is_critical") | (F.col("dependents") > 3))))
    return _ranked(j.select("part_id", "part_name", "category", "is_critical", "dependents"),
                   [F.col("dependents").desc(), F.col("part_id").asc()], k, "dependent_rank")


def single_source_parts(spark: SparkSession, base_dir: str, as_of: dt.date = SUPPLY_AS_OF) -> DataFrame:
    """Critical parts with exactly one current supplier."""
    g = SupplyGraph(spark, base_dir, as_of)
    sup = g.typed("SUPPLIES").groupBy(F.col("dst_id").alias("part_id")).agg(
        F.countDistinct("src_id").alias("n"), F.min("src_id").alias("supplier_id")).filter(F.col("n") == 1)
    j = (sup.join(g.parts.filter(F.col("is_critical")).select("part_id", "part_name", "category"), "part_id")
         .join(g.t.master.select("supplier_id", "supplier_name"), "supplier_id", "left"))
    return j.select("part_id", "part_name", "category", "supplier_id", "supplier_name")


def disrupted_routes(spark: SparkSession, base_dir: str, as_of: dt.date = SUPPLY_AS_OF, k: int = 15) -> DataFrame:
    """Supplier-to-facility routes with the most High or Severe disruptions."""
    g = SupplyGraph(spark, base_dir, as_of)
    bad = g.inflight().filter(F.col("disruption_severity").isin("High", "Severe"))
    agg = bad.groupBy("route_key", F.col("supplier_id").alias("origin_supplier_id"),
                      F.col("facility_id").alias("destination_facility_id")).agg(
        F.count(F.lit(1)).alias("disrupted_count"), F.sum("delay_days").alias("_delay"))
    agg = agg.select("route_key", "origin_supplier_id", "destination_facility_id", "disrupted_count",
                     mean_tenths_half_up("_delay", "disrupted_count").alias("avg_delay_days"))
    return _ranked(agg, [F.col("disrupted_count").desc(), F.col("route_key").asc()], k, "route_rank")


def bom_components(spark: SparkSession, base_dir: str, max_hops: int = 3) -> DataFrame:
    """Every component reachable from each assembly within three levels, one row per path."""
    g = SupplyGraph(spark, base_dir)
    req = g.typed("REQUIRES").select(F.col("src_id").alias("src"), F.col("dst_id").alias("dst"), "quantity")
    roots = req.select(F.col("src").alias("root")).distinct()
    p = expand_paths(req, roots, 1, max_hops, weight="quantity")
    return p.select(F.col("root").alias("root_part_id"), F.col("node").alias("component_part_id"),
                    F.col("depth").cast("int"), "path", F.col("product").alias("path_quantity"))


def where_used(spark: SparkSession, base_dir: str, max_hops: int = 3, k: int = 30) -> DataFrame:
    """Assemblies that need each part within three levels, nearest first."""
    g = SupplyGraph(spark, base_dir)
    rev = g.typed("REQUIRES").select(F.col("dst_id").alias("src"), F.col("src_id").alias("dst"))
    sources = rev.select(F.col("src").alias("source")).distinct()
    near = nearest_within(rev, sources, max_hops).filter(F.col("source") != F.col("target"))
    j = near.join(g.parts.select(F.col("part_id").alias("target"), F.col("part_name").alias("assembly_name"),
                                 F.col("category").alias("assembly_category")), "target", "left")
    r = j.select(F.col("source").alias("part_id"), F.col("target").alias("assembly_part_id"), "assembly_name",
                 "assembly_category", F.col("hops").cast("int"))
    return _ranked(r, [F.col("hops").asc(), F.col("assembly_part_id").asc()], k, "use_rank", ["part_id"])


def country_exposure(spark: SparkSession, base_dir: str, as_of: dt.date = SUPPLY_AS_OF) -> DataFrame:
    """Per supplier country: supplied parts and the assemblies within two levels above each."""
    g = SupplyGraph(spark, base_dir, as_of)
    sup = g.typed("SUPPLIES").select(F.col("src_id").alias("supplier_id"), F.col("dst_id").alias("part_id"))
    rev = g.typed("REQUIRES").select(F.col("dst_id").alias("src"), F.col("src_id").alias("dst"))
    parts_used = sup.select(F.col("part_id").alias("source")).distinct()
    above = (nearest_within(rev, parts_used, 2).filter(F.col("source") != F.col("target"))
             .groupBy(F.col("source").alias("part_id"))
             .agg(F.array_sort(F.collect_set("target")).alias("affected_assemblies")))
    j = (sup.join(g.t.master.filter(F.col("country").isNotNull()).select("supplier_id", "country"), "supplier_id")
         .join(g.risk().select("supplier_id", "risk_tier"), "supplier_id", "left")
         .join(g.parts.select("part_id", "is_critical"), "part_id", "left")
         .join(above, "part_id", "left"))
    return j.select("country", "supplier_id", "risk_tier", "part_id", "is_critical",
                    F.coalesce("affected_assemblies", F.array().cast("array<string>")).alias("affected_assemblies"))


def supplier_similarity(spark: SparkSession, base_dir: str, as_of: dt.date = SUPPLY_AS_OF, k: int = 10) -> DataFrame:
    """For each supplier, the ten suppliers with the most similar supplied-part sets."""
    g = SupplyGraph(spark, base_dir, as_of)
    m = g.typed("SUPPLIES").select(F.col("src_id").alias("node"), F.col("dst_id").alias("item"))
    s = top_k_overlap(m, k=k, measure="jaccard", min_degree=5)
    return s.select(F.col("node").alias("supplier_id"), F.col("other").alias("other_supplier_id"),
                    F.col("score").alias("similarity"), F.col("rank").alias("sim_rank"))


def supply_components(spark: SparkSession, base_dir: str, as_of: dt.date = SUPPLY_AS_OF) -> DataFrame:
    """Weakly connected components of the supply graph."""
    g = SupplyGraph(spark, base_dir, as_of)
    nodes = g.node_table()
    e = g.edges().select(F.col("src_id").alias("src"), F.col("dst_id").alias("dst"))
    cc = connected_components(nodes.select(F.col("node_id").alias("id")), e)
    size = cc.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return (nodes.join(cc.withColumnRenamed("id", "node_id"), "node_id").join(size, "component")
            .select("node_label", "node_id", F.col("component").alias("component_id"),
                    F.col("component_size").cast("bigint")))


def supply_betweenness(spark: SparkSession, base_dir: str, as_of: dt.date = SUPPLY_AS_OF) -> DataFrame:
    """Exact betweenness of every node of the undirected, unweighted supply graph."""
    g = SupplyGraph(spark, base_dir, as_of)
    nodes = g.node_table()
    arcs = undirected_pairs(g.edges(), "src_id", "dst_id")
    bc = betweenness(nodes.select(F.col("node_id").alias("id")), arcs, undirected=True)
    return (nodes.join(bc.withColumnRenamed("id", "node_id"), "node_id")
            .select("node_id", "node_label", "betweenness"))


def bom_pagerank(spark: SparkSession, base_dir: str) -> DataFrame:
    """PageRank of parts on the directed bill of materials."""
    g = SupplyGraph(spark, base_dir)
    req = g.typed("REQUIRES").select(F.col("src_id").alias("src"), F.col("dst_id").alias("dst"))
    ids = (g.parts.select(F.col("part_id").alias("id"))
           .unionByName(req.select(F.col("src").alias("id"))).unionByName(req.select(F.col("dst").alias("id")))
           .distinct())
    pr = pagerank(ids, req)
    return pr.select(F.col("id").alias("part_id"), F.col("rank").alias("pagerank"))


def bom_lead_time_paths(spark: SparkSession, base_dir: str) -> DataFrame:
    """Least cumulative lead-time path from each assembly to every part below it."""
    g = SupplyGraph(spark, base_dir)
    req = g.typed("REQUIRES").select(F.col("src_id").alias("src"), F.col("dst_id").alias("dst"))
    w = req.join(g.parts.select(F.col("part_id").alias("dst"), F.col("lead_time_days").alias("lead")), "dst")
    sources = req.select(F.col("src").alias("source")).distinct()
    lp = least_cost_paths(w, sources, "lead")
    return lp.select(F.col("source").alias("source_part_id"), F.col("target").alias("target_part_id"),
                     F.col("cost").cast("bigint").alias("total_lead_days"), F.col("hops").cast("int"), "path")


def supply_shortest_paths(graph: SupplyGraph, sources: DataFrame, targets: DataFrame,
                          max_hops: int = 6) -> DataFrame:
    """Shortest undirected path from each source node to each target node, with readable steps.

    ``sources(source)`` and ``targets(target)`` hold node ids. Among shortest
    paths the element-wise smallest node list is taken; each step reads
    ``Label: name`` (the id where the name is missing).
    """
    arcs = undirected_pairs(graph.edges(), "src_id", "dst_id")
    sp = shortest_paths(arcs, sources, max_hops, targets)
    names = graph.node_table().select(
        "node_id", F.concat(F.col("node_label"), F.lit(": "), F.coalesce("name", "node_id")).alias("step"))
    steps = (sp.select("source", "target", F.posexplode("path").alias("pos", "node_id"))
             .join(names, "node_id", "left")
             .groupBy("source", "target")
             .agg(F.sort_array(F.collect_list(F.struct("pos", "step"))).alias("s"))
             .select("source", "target", F.col("s.step").alias("path_steps")))
    return (sp.join(steps, ["source", "target"])
            .select(F.col("source").alias("supplier_id"), F.col("target").alias("part_id"),
                    F.col("hops").cast("int"), F.col("path").alias("path_nodes"), "path_steps"))




# --------------------------------------------------------------------------- reference SQL (DuckDB, same tables as views)

SUPPLY_GRAPH_EDGES_SQL = f"""
WITH a AS ({ACTIVE_PURCHASE_ORDERS_SQL}), x AS ({BOM_EXPLOSION_SQL}), s AS ({SHIPMENTS_IN_FLIGHT_SQL})
SELECT 'SUPPLIES' AS edge_type, supplier_id AS src_id, part_id AS dst_id, count(*) AS po_count,
       avg(age_days) AS avg_age_days, NULL::DOUBLE AS quantity, NULL::BIGINT AS shipment_count,
       NULL::VARCHAR[] AS carriers FROM a GROUP BY 2, 3
UNION ALL
SELECT 'REQUIRES', top_parent_part_id, component_part_id, NULL, NULL, sum(quantity_per_parent), NULL, NULL
FROM x WHERE depth = 1 GROUP BY 2, 3
UNION ALL
SELECT 'SHIPS_TO', supplier_id, facility_id, NULL, NULL, NULL, count(*),
       coalesce(list_sort(list_distinct(list(carrier) FILTER (WHERE carrier IS NOT NULL))), []::VARCHAR[])
FROM s GROUP BY 2, 3
"""

_EDGES = f"e AS ({SUPPLY_GRAPH_EDGES_SQL}), pa AS ({CLEAN_PARTS_SQL})"

SUPPLIER_PART_IMPACT_SQL = f"""
WITH {_EDGES}
SELECT e.src_id AS supplier_id, e.dst_id AS part_id, pa.part_name, pa.is_critical, e.po_count,
       row_number() OVER (PARTITION BY e.src_id ORDER BY pa.is_critical DESC, e.dst_id) AS part_rank
FROM e JOIN pa ON pa.part_id = e.dst_id WHERE e.edge_type = 'SUPPLIES'
"""

HIGH_RISK_SUPPLIERS_SQL = f"""
WITH {_EDGES}, r AS ({SUPPLIER_RISK_SQL}),
pc AS (SELECT src_id AS supplier_id, count(DISTINCT dst_id) AS n FROM e WHERE edge_type = 'SUPPLIES' GROUP BY 1)
SELECT r.supplier_id, r.supplier_name, r.risk_score, r.risk_tier, coalesce(pc.n, 0) AS part_count,
       row_number() OVER (ORDER BY r.risk_score DESC, r.supplier_id) AS risk_rank
FROM r LEFT JOIN pc USING (supplier_id) WHERE r.risk_tier IN ('High', 'Critical') QUALIFY risk_rank <= 20
"""

CRITICAL_PARTS_SQL = f"""
WITH {_EDGES},
d AS (SELECT dst_id AS part_id, count(DISTINCT src_id) AS dependents FROM e WHERE edge_type = 'REQUIRES' GROUP BY 1)
SELECT d.part_id, pa.part_name, pa.category, pa.is_critical, d.dependents,
       row_number() OVER (ORDER BY d.dependents DESC, d.part_id) AS dependent_rank
FROM d JOIN pa USING (part_id) WHERE d.dependents >= 1 AND (pa.is_critical OR d.dependents > 3)
QUALIFY dependent_rank <= 20
"""

SINGLE_SOURCE_PARTS_SQL = f"""
WITH {_EDGES}, m AS ({SUPPLIER_MASTER_SQL}),
one AS (SELECT dst_id AS part_id, min(src_id) AS supplier_id FROM e WHERE edge_type = 'SUPPLIES'
        GROUP BY 1 HAVING count(DISTINCT src_id) = 1)
SELECT one.part_id, pa.part_name, pa.category, one.supplier_id, m.supplier_name
FROM one JOIN pa USING (part_id) LEFT JOIN m USING (supplier_id) WHERE pa.is_critical
"""

DISRUPTED_ROUTES_SQL = f"""
WITH s AS ({SHIPMENTS_IN_FLIGHT_SQL}),
a AS (SELECT route_key, supplier_id AS origin_supplier_id, facility_id AS destination_facility_id,
             count(*) AS disrupted_count, (20 * sum(delay_days) + count(*)) // (2 * count(*)) / 10.0 AS avg_delay_days
      FROM s WHERE disruption_severity IN ('High', 'Severe') GROUP BY 1, 2, 3)
SELECT *, row_number() OVER (ORDER BY disrupted_count DESC, route_key) AS route_rank FROM a QUALIFY route_rank <= 15
"""

WHERE_USED_SQL = f"""
WITH RECURSIVE {_EDGES},
req AS (SELECT src_id AS parent, dst_id AS child FROM e WHERE edge_type = 'REQUIRES'),
up(part_id, assembly_part_id, hops) AS (
  SELECT child, parent, 1 FROM req
  UNION ALL
  SELECT up.part_id, req.parent, up.hops + 1 FROM up JOIN req ON req.child = up.assembly_part_id WHERE up.hops < 3),
best AS (SELECT part_id, assembly_part_id, min(hops) AS hops FROM up WHERE part_id <> assembly_part_id GROUP BY 1, 2)
SELECT b.part_id, b.assembly_part_id, pa.part_name AS assembly_name, pa.category AS assembly_category, b.hops,
       row_number() OVER (PARTITION BY b.part_id ORDER BY b.hops, b.assembly_part_id) AS use_rank
FROM best b LEFT JOIN pa ON pa.part_id = b.assembly_part_id QUALIFY use_rank <= 30
"""

BOM_PAGERANK_SQL = f"""
WITH RECURSIVE {_EDGES},
req AS (SELECT DISTINCT src_id AS src, dst_id AS dst FROM e WHERE edge_type = 'REQUIRES'),
ids AS (SELECT part_id AS id FROM pa UNION SELECT src FROM req UNION SELECT dst FROM req),
outd AS (SELECT src, count(*) AS n FROM req GROUP BY 1),
units AS (SELECT id AS src, id AS dst, 0.0::DOUBLE AS share FROM ids
          UNION ALL SELECT r.src, r.dst, 1.0 / o.n FROM req r JOIN outd o USING (src)),
pr(it, id, r) AS (SELECT 0, id, 0.15::DOUBLE FROM ids
                  UNION ALL
                  SELECT p.it + 1, u.dst, 0.15 + 0.85 * sum(p.r * u.share) FROM pr p JOIN units u ON u.src = p.id
                  WHERE p.it < 20 GROUP BY p.it, u.dst)
SELECT id AS part_id, r AS pagerank FROM pr WHERE it = 20
"""

COUNTRY_EXPOSURE_SQL = f"""
WITH {_EDGES}, m AS ({SUPPLIER_MASTER_SQL}), r AS ({SUPPLIER_RISK_SQL}),
req AS (SELECT src_id AS parent, dst_id AS child FROM e WHERE edge_type = 'REQUIRES'),
up AS (SELECT child AS part_id, parent AS a FROM req
       UNION SELECT r1.child, r2.parent FROM req r1 JOIN req r2 ON r2.child = r1.parent),
aff AS (SELECT part_id, list_sort(list_distinct(list(a))) AS affected FROM up WHERE a <> part_id GROUP BY 1),
sup AS (SELECT src_id AS supplier_id, dst_id AS part_id FROM e WHERE edge_type = 'SUPPLIES')
SELECT m.country, sup.supplier_id, r.risk_tier, sup.part_id, pa.is_critical,
       coalesce(aff.affected, []::VARCHAR[]) AS affected_assemblies
FROM sup JOIN m USING (supplier_id) LEFT JOIN r USING (supplier_id) LEFT JOIN pa USING (part_id)
LEFT JOIN aff USING (part_id) WHERE m.country IS NOT NULL
"""

BOM_COMPONENTS_SQL = f"""
WITH RECURSIVE {_EDGES},
req AS (SELECT src_id AS s, dst_id AS d, quantity AS q FROM e WHERE edge_type = 'REQUIRES'),
p(root, node, depth, path, used, qty) AS (
  SELECT s, d, 1, [s, d], [s || chr(1) || d], q FROM req
  UNION ALL
  SELECT p.root, r.d, p.depth + 1, list_append(p.path, r.d), list_append(p.used, r.s || chr(1) || r.d), p.qty * r.q
  FROM p JOIN req r ON r.s = p.node
  WHERE p.depth < 3 AND NOT list_contains(p.used, r.s || chr(1) || r.d))
SELECT root AS root_part_id, node AS component_part_id, depth, path, qty AS path_quantity FROM p
"""

SUPPLY_COMPONENTS_SQL = f"""
WITH RECURSIVE {_EDGES}, m AS ({SUPPLIER_MASTER_SQL}), fa AS ({CLEAN_FACILITIES_SQL}),
known AS (SELECT supplier_id AS node_id, 'Supplier' AS node_label FROM m
          UNION ALL SELECT part_id, 'Part' FROM pa UNION ALL SELECT facility_id, 'Facility' FROM fa),
ends AS (SELECT src_id AS node_id, CASE WHEN edge_type = 'REQUIRES' THEN 'Part' ELSE 'Supplier' END AS node_label FROM e
         UNION ALL SELECT dst_id, CASE WHEN edge_type = 'SHIPS_TO' THEN 'Facility' ELSE 'Part' END FROM e),
nodes AS (SELECT node_id, min(node_label) AS node_label FROM (
            SELECT * FROM known UNION ALL SELECT * FROM ends WHERE node_id NOT IN (SELECT node_id FROM known))
          GROUP BY 1),
und AS (SELECT src_id AS a, dst_id AS b FROM e UNION SELECT dst_id, src_id FROM e),
lab(id, c) AS (SELECT node_id, node_id FROM nodes UNION SELECT u.b, l.c FROM lab l JOIN und u ON u.a = l.id),
comp AS (SELECT id, min(c) AS component_id FROM lab GROUP BY 1),
size AS (SELECT component_id, count(*) AS component_size FROM comp GROUP BY 1)
SELECT n.node_label, n.node_id, c.component_id, s.component_size
FROM nodes n JOIN comp c ON c.id = n.node_id JOIN size s USING (component_id)
"""
