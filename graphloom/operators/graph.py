"""Property-graph construction over DataFrames.

A graph is one DataFrame of nodes per label (an ``id`` column plus properties)
and one DataFrame of edges per type (``src``, ``dst`` plus properties). These
helpers build nodes and edges from ordinary tables, project them to the
directed or undirected view that an algorithm needs, and count them.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def nodes(df: DataFrame, keys: list[str], props: list[str] | None = None,
          latest_by: str | None = None) -> DataFrame:
    """One node per key; properties come from the row with the largest ``latest_by``."""
    props = [p for p in (props or []) if p not in keys]
    if not props:
        return df.select(*keys).dropna(subset=keys).distinct()
    if latest_by is None:
        aggs = [F.max(p).alias(p) for p in props]
    else:
        aggs = [F.max_by(p, latest_by).alias(p) for p in props]
    return df.dropna(subset=keys).groupBy(*keys).agg(*aggs)


def edges(df: DataFrame, src: str, dst: str, src_nodes: DataFrame, dst_nodes: DataFrame,
          src_key: str, dst_key: str, keys: list[str] | None = None,
          aggs: list[Column] | None = None) -> DataFrame:
    """Edges whose two endpoints exist, one per ``(src, dst, *keys)``."""
    keys = keys or []
    e = (df.join(src_nodes.select(F.col(src_key).alias(src)).distinct(), on=src, how="left_semi")
         .join(dst_nodes.select(F.col(dst_key).alias(dst)).distinct(), on=dst, how="left_semi"))
    aggs = aggs or [F.count(F.lit(1)).alias("edge_rows")]
    return e.groupBy(src, dst, *keys).agg(*aggs)


def arcs_both_ways(edges_df: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """Undirected view as arcs: every edge ``u->v`` gives ``u->v`` and ``v->u``.

    Repeats are kept, so a pair connected both ways gives two arcs in each
    direction.
    """
    e = edges_df.select(F.col(src).alias("src"), F.col(dst).alias("dst"))
    return e.unionByName(e.select(F.col("dst").alias("src"), F.col("src").alias("dst")))


def undirected_pairs(edges_df: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """Distinct unordered neighbour pairs as symmetric arcs, self-loops dropped."""
    a = arcs_both_ways(edges_df, src, dst).filter(F.col("src") != F.col("dst"))
    return a.distinct()


def induced(edges_df: DataFrame, members: DataFrame, group: str, node: str,
            src: str = "src", dst: str = "dst") -> DataFrame:
    """Edges with both ends in the same group; ``members`` holds ``(group, node)``."""
    m_src = members.select(F.col(group), F.col(node).alias(src))
    m_dst = members.select(F.col(group), F.col(node).alias(dst))
    return edges_df.join(m_src, on=src).join(m_dst, on=[group, dst])


def union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)
