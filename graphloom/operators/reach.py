"""Reachability over any number of hops in directed graphs that may have cycles.

The state is one row per pair that is reached, never one per path, and each round
looks only at what the round before added. A cycle therefore ends by itself: it
leads back to pairs that are known.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from graphloom.operators.graph import union_all
from graphloom.operators.loop import Steps, cut, is_empty


def reach(arcs: DataFrame, seeds: DataFrame) -> DataFrame:
    """``(origin, node, hops)``: fewest arcs from an origin's seeds to each node they lead to.

    ``arcs`` has ``src`` and ``dst``; ``seeds`` has ``origin`` and ``node``, any number of
    nodes per origin. Seeds are returned with 0 hops. Nulls lead nowhere.
    """
    onward = cut(arcs.select(F.col("src").alias("node"), "dst").dropna().distinct())
    found = Steps(seeds.select("origin", "node").dropna().distinct())
    while not is_empty(found.last):
        ahead = found.last.join(onward, "node").select("origin", F.col("dst").alias("node")).distinct()
        found.add(ahead.join(found.read(), ["origin", "node"], "left_anti"))
    return found.read().withColumnRenamed("step", "hops")


def _without_loose_ends(arcs: DataFrame) -> DataFrame:
    """Arcs that are left when those from a node without entry or to a node without exit go, again and again."""
    n = arcs.count()
    while n:
        arcs = cut(arcs.join(arcs.select(F.col("dst").alias("src")).distinct(), "src", "left_semi")
                   .join(arcs.select(F.col("src").alias("dst")).distinct(), "dst", "left_semi").select("src", "dst"))
        left = arcs.count()
        if left == n:
            break
        n = left
    return arcs


def _largest_before(arcs: DataFrame) -> DataFrame:
    """``(node, colour)``: the largest node that leads to each node, itself included."""
    best = cut(arcs.select(F.explode(F.array("src", "dst")).alias("node")).distinct().withColumn("colour", F.col("node")))
    risen = best
    while not is_empty(risen):
        offered = (risen.withColumnRenamed("node", "src").join(arcs, "src")
                   .groupBy(F.col("dst").alias("node")).agg(F.max("colour").alias("offered")))
        risen = cut(offered.join(best, "node").filter("offered > colour").select("node", F.col("offered").alias("colour")))
        best = cut(best.unionByName(risen).groupBy("node").agg(F.max("colour").alias("colour")))
    return best


def cycle_members(arcs: DataFrame) -> DataFrame:
    """``(node, cycle)``: nodes that lie on a cycle of two or more nodes; ``cycle`` is equal for nodes that reach each other.

    Most of a graph that is nearly free of cycles falls away by taking off loose ends.
    In the rest every node takes the largest node that leads to it as its colour. Nodes
    of a colour that lead back to the node it is named for form one group with it. Arcs between
    colours lie on no cycle, so the search goes on within what is left of each colour.
    """
    rest = cut(arcs.select("src", "dst").dropna().filter("src != dst").distinct())
    groups = [rest.select(F.col("src").alias("node"), F.col("src").alias("cycle")).limit(0)]
    while True:
        rest = _without_loose_ends(rest)
        if is_empty(rest):
            return union_all(groups)
        colours = _largest_before(rest)
        colour_of = lambda end: colours.select(F.col("node").alias(end), F.col("colour").alias(f"{end}_colour"))
        rest = cut(rest.join(colour_of("src"), "src").join(colour_of("dst"), "dst")
                   .filter("src_colour = dst_colour").select("src", "dst"))
        named = colours.filter("node = colour").select(F.col("node").alias("origin"), "node")
        back = rest.select(F.col("dst").alias("src"), F.col("src").alias("dst"))
        group = reach(back, named).select("node", F.col("origin").alias("cycle"))
        groups.append(group.join(group.groupBy("cycle").count().filter("count > 1"), "cycle", "left_semi").select("node", "cycle"))
        done = group.select("node")
        rest = cut(rest.join(done.withColumnRenamed("node", "src"), "src", "left_anti")
                   .join(done.withColumnRenamed("node", "dst"), "dst", "left_anti").select("src", "dst"))


def on_cycle(arcs: DataFrame) -> DataFrame:
    """Distinct ``(src, dst)`` of the arcs that lie on a cycle, arcs from a node to itself included."""
    members = cut(cycle_members(arcs))
    end = lambda name: members.select(F.col("node").alias(name), F.col("cycle").alias(f"{name}_cycle"))
    pairs = arcs.select("src", "dst").dropna().distinct()
    return (pairs.filter("src = dst").unionByName(
        pairs.filter("src != dst").join(end("src"), "src").join(end("dst"), "dst")
        .filter("src_cycle = dst_cycle").select("src", "dst")))
