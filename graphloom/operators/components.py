"""Weakly connected components by large-star / small-star (Kiveris et al., 2014).

Each round links every node to the smallest id in its neighbourhood, so the
number of rounds grows with the logarithm of the component diameter rather
than with the diameter itself. The state is an edge list; at convergence it is
a forest of stars whose centres are the smallest ids of their components.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from graphloom.operators.loop import cut


def _both_ways(e: DataFrame) -> DataFrame:
    return e.unionByName(e.select(F.col("v").alias("u"), F.col("u").alias("v")))


def _large_star(e: DataFrame) -> DataFrame:
    adj = _both_ways(e)
    m = adj.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
    return (adj.filter(F.col("v") > F.col("u")).join(m, "u")
            .select(F.col("v").alias("u"), F.col("m").alias("v")).distinct())


def _small_star(e: DataFrame) -> DataFrame:
    adj = _both_ways(e).filter(F.col("v") < F.col("u"))
    m = adj.groupBy("u").agg(F.min("v").alias("m"))
    linked = adj.join(m, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    centre = m.select(F.col("u"), F.col("m").alias("v"))
    return linked.unionByName(centre).filter(F.col("u") != F.col("v")).distinct()


def _signature(e: DataFrame) -> tuple:
    """Row count and order-free checksums of a distinct edge set: one aggregate, no shuffle of the edges.

    Both rules only ever replace an edge by edges to smaller ids, so the edge set
    stops changing exactly when these stop changing.
    """
    h = F.xxhash64("u", "v")
    row = e.agg(F.count(F.lit(1)), F.sum(h.cast("decimal(38,0)")), F.sum(F.xxhash64(F.lit(7), "u", "v")
                                                                        .cast("decimal(38,0)"))).first()
    return tuple(row)


def connected_components(nodes: DataFrame, edges_df: DataFrame, id_col: str = "id",
                         src: str = "src", dst: str = "dst", max_rounds: int = 64) -> DataFrame:
    """``(id, component)``: component is the smallest id reachable ignoring direction.

    Isolated nodes form their own component. Ids may be any orderable type.
    """
    e = (edges_df.select(F.col(src).alias("u"), F.col(dst).alias("v"))
         .filter(F.col("u").isNotNull() & F.col("v").isNotNull() & (F.col("u") != F.col("v"))))
    e = e.select(F.least("u", "v").alias("u"), F.greatest("u", "v").alias("v")).distinct()
    e = cut(e)
    sig = _signature(e)
    for _ in range(max_rounds):
        nxt = cut(_small_star(_large_star(e)))
        nsig = _signature(nxt)
        e = nxt
        if nsig == sig:
            break
        sig = nsig
    else:
        raise RuntimeError(f"components still changed after {max_rounds} rounds")
    # at convergence every non-centre node u has the single edge (u, centre)
    label = _both_ways(e).groupBy("u").agg(F.min("v").alias("m"))
    ids = nodes.select(F.col(id_col).alias("u")).distinct()
    return (ids.join(label, "u", "left")
            .select(F.col("u").alias("id"), F.least(F.col("u"), F.coalesce("m", "u")).alias("component")))
