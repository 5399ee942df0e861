"""Path search as one join per hop.

All searches are level-synchronous and multi-source: the state is a table of
``(source, node, ...)`` rows, each hop joins the frontier to the edge list on
the node, and a visited set (an anti-join) keeps each ``(source, node)`` once.
Ties between equally good paths go to the element-wise smallest node list, which
composes hop by hop: the best path to ``w`` is the best path to its best
predecessor plus ``w``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from graphloom.operators.loop import cut


def shortest_paths(arcs: DataFrame, sources: DataFrame, max_hops: int,
                   targets: DataFrame | None = None) -> DataFrame:
    """Fewest-hop paths from every source to every node within ``max_hops``.

    ``arcs(src, dst)`` are followed as given (pass both directions for an
    undirected graph). ``sources`` has one column ``source``. Returns
    ``(source, target, hops, path)`` for every reached node other than the
    source, or only for ``targets(target)`` when given.
    """
    a = arcs.select("src", "dst").filter(F.col("src") != F.col("dst")).distinct()
    a = cut(a)
    frontier = sources.select(F.col("source"), F.col("source").alias("node"),
                              F.array(F.col("source")).alias("path")).distinct()
    visited = frontier.select("source", "node", F.lit(0).alias("hops"), "path")
    reached = []
    for hop in range(1, max_hops + 1):
        step = (frontier.join(a.withColumnRenamed("src", "node"), "node")
                .select("source", F.col("dst").alias("node"), F.concat("path", F.array("dst")).alias("path"))
                .join(visited.select("source", "node"), ["source", "node"], "left_anti")
                .groupBy("source", "node").agg(F.min("path").alias("path")))
        step = cut(step)
        if step.limit(1).count() == 0:
            break
        level = step.select("source", "node", F.lit(hop).alias("hops"), "path")
        reached.append(level)
        visited = cut(visited.unionByName(level))
        frontier = step
    if not reached:
        empty = visited.filter(F.lit(False))
        return empty.select("source", F.col("node").alias("target"), "hops", "path")
    out = reached[0]
    for r in reached[1:]:
        out = out.unionByName(r)
    out = out.select("source", F.col("node").alias("target"), "hops", "path")
    if targets is not None:
        out = out.join(targets.select("target").distinct(), "target", "left_semi")
    return out


def nearest_within(arcs: DataFrame, sources: DataFrame, max_hops: int) -> DataFrame:
    """Fewest hops from each source to each node reachable in 1..``max_hops``.

    Unlike :func:`shortest_paths` a source reached again through a cycle is
    reported (with ``target == source``) so callers can exclude it explicitly.
    Returns ``(source, target, hops)``.
    """
    a = cut(arcs.select("src", "dst").distinct())
    frontier = sources.select("source", F.col("source").alias("node")).distinct()
    best = None
    for hop in range(1, max_hops + 1):
        step = (frontier.join(a.withColumnRenamed("src", "node"), "node")
                .select("source", F.col("dst").alias("node")).distinct())
        if best is not None:
            step = step.join(best.select("source", "node"), ["source", "node"], "left_anti")
        step = cut(step)
        level = step.select("source", "node", F.lit(hop).alias("hops"))
        best = level if best is None else cut(best.unionByName(level))
        frontier = step
    return best.select("source", F.col("node").alias("target"), "hops")


def expand_paths(edges_df: DataFrame, roots: DataFrame, min_hops: int, max_hops: int,
                 weight: str | None = None) -> DataFrame:
    """Every directed path of ``min_hops``..``max_hops`` edges from a root, no edge twice.

    ``edges_df(src, dst[, weight])`` must be distinct per ``(src, dst)``; a node
    may recur through a cycle but an edge may not. Returns ``(root, node, depth,
    path, product)`` where ``product`` multiplies ``weight`` along the path (1.0
    without a weight). The number of rows is the number of paths, so the caller
    bounds ``max_hops``.
    """
    w = F.col(weight).cast("double") if weight else F.lit(1.0)
    e = cut(edges_df.select("src", "dst", w.alias("w")))
    frontier = roots.select(F.col("root"), F.col("root").alias("node"), F.array("root").alias("path"),
                            F.array().cast("array<string>").alias("used"), F.lit(1.0).alias("product"))
    out = []
    for depth in range(1, max_hops + 1):
        frontier = (frontier.join(e.withColumnRenamed("src", "node"), "node")
                    .withColumn("edge", F.concat_ws("\u0001", F.col("node").cast("string"), F.col("dst").cast("string")))
                    .filter(~F.array_contains("used", F.col("edge")))
                    .select("root", F.col("dst").alias("node"), F.concat("path", F.array("dst")).alias("path"),
                            F.concat("used", F.array("edge")).alias("used"),
                            (F.col("product") * F.col("w")).alias("product")))
        frontier = cut(frontier)
        if depth >= min_hops:
            out.append(frontier.select("root", "node", F.lit(depth).alias("depth"), "path", "product"))
    res = out[0]
    for o in out[1:]:
        res = res.unionByName(o)
    return res


def least_cost_paths(edges_df: DataFrame, sources: DataFrame, weight: str,
                     max_rounds: int = 10_000) -> DataFrame:
    """Least total weight path from each source to every reachable node (weights > 0).

    Bellman-Ford over a frontier: only nodes whose best ``(cost, path)`` improved
    in a round are expanded in the next. Ties on cost go to the element-wise
    smallest node list. Returns ``(source, target, cost, hops, path)`` for targets
    other than the source.
    """
    e = edges_df.select("src", "dst", F.col(weight).alias("w"))
    if e.filter(F.col("w") <= 0).limit(1).count() > 0:
        raise ValueError("least_cost_paths needs positive weights")
    e = cut(e)
    best = sources.select("source", F.col("source").alias("node"), F.lit(0).cast("bigint").alias("cost"),
                          F.array("source").alias("path")).distinct()
    best = cut(best)
    frontier = best
    for _ in range(max_rounds):
        cand = (frontier.join(e.withColumnRenamed("src", "node"), "node")
                .select("source", F.col("dst").alias("node"), (F.col("cost") + F.col("w")).cast("bigint").alias("cost"),
                        F.concat("path", F.array("dst")).alias("path"))
                .filter(~F.array_contains(F.slice("path", 1, F.size("path") - 1), F.col("node")))
                .groupBy("source", "node").agg(F.min(F.struct("cost", "path")).alias("b"))
                .select("source", "node", F.col("b.cost").alias("cost"), F.col("b.path").alias("path")))
        improved = (cand.join(best.select("source", "node", F.col("cost").alias("oc"), F.col("path").alias("op")),
                              ["source", "node"], "left")
                    .filter(F.col("oc").isNull() | (F.struct("cost", "path") < F.struct(F.col("oc"), F.col("op"))))
                    .select("source", "node", "cost", "path"))
        improved = cut(improved)
        if improved.limit(1).count() == 0:
            break
        best = cut(best.join(improved.select("source", "node"), ["source", "node"], "left_anti")
                   .unionByName(improved))
        frontier = improved
    return (best.filter(F.col("node") != F.col("source"))
            .select("source", F.col("node").alias("target"), "cost", (F.size("path") - 1).alias("hops"), "path"))
