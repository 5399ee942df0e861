"""PageRank (Brin and Page, 1998) as iterated joins.

Ranks start at ``1 - d`` and each round sets
``r(v) = (1 - d) + d * sum over arcs u->v of r(u) / outarcs(u)``.
Sinks pass nothing on and ranks are not normalised, so an isolated node keeps
``1 - d``.

Plan shape per round: the weighted arc table is hash-partitioned by ``src``
once and checkpointed; the rank table is partitioned by node id, so the arc-rank
join needs no exchange of the arcs. Contributions are summed with a partial
(map-side) aggregate before the single shuffle by ``dst``, so a node with a huge
in-degree costs one row per map task, not one per arc.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from graphloom.operators.loop import cut


def pagerank(vertices: DataFrame, arcs: DataFrame, damping: float = 0.85, max_iter: int = 20,
             id_col: str = "id", checkpoint_every: int = 5, tol: float | None = None) -> DataFrame:
    """Unnormalised PageRank of ``vertices[id_col]`` over ``arcs(src, dst)``.

    ``arcs`` may hold repeats; each repeat is one arc. Returns ``(id, rank)``.
    Arcs whose endpoints are not vertices are ignored. With ``tol`` set, stops
    early once no rank moves by more than ``tol``.
    """
    spark = vertices.sparkSession
    n_parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    base = 1.0 - damping
    v = vertices.select(F.col(id_col).alias("id")).distinct()
    a = (arcs.select("src", "dst")
         .join(v.select(F.col("id").alias("src")), "src", "left_semi")
         .join(v.select(F.col("id").alias("dst")), "dst", "left_semi"))
    out = a.groupBy("src").agg(F.count(F.lit(1)).alias("outarcs"))
    weighted = (a.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("mult"))
                .join(out, "src")
                .select("src", "dst", (F.col("mult") / F.col("outarcs")).alias("share"))
                .repartition(n_parts, "src"))
    weighted = cut(weighted)
    v = cut(v.repartition(n_parts, "id"))
    ranks = v.select("id", F.lit(base).alias("rank"))
    for i in range(max_iter):
        contrib = (weighted.join(ranks.withColumnRenamed("id", "src"), "src")
                   .groupBy("dst").agg(F.sum(F.col("rank") * F.col("share")).alias("c")))
        new = (v.join(contrib.withColumnRenamed("dst", "id"), "id", "left")
               .select("id", (F.lit(base) + F.lit(damping) * F.coalesce(F.col("c"), F.lit(0.0))).alias("rank")))
        last = i == max_iter - 1
        if tol is not None or (i + 1) % checkpoint_every == 0 or last:
            new = cut(new)
            if tol is not None and not last:
                moved = (new.join(ranks.withColumnRenamed("rank", "old"), "id")
                         .agg(F.max(F.abs(F.col("rank") - F.col("old")))).first()[0])
                ranks = new
                if moved is not None and moved <= tol:
                    break
                continue
        ranks = new
    return ranks
