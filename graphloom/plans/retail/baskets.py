"""Products that are bought in the same order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from graphloom.operators.similarity import top_k_overlap
from graphloom.sources.tables import read_table

BOUGHT_TOGETHER_SQL = """
WITH b AS (SELECT DISTINCT l_orderkey AS o, l_partkey AS p FROM lineitem WHERE l_orderkey IS NOT NULL AND l_partkey IS NOT NULL),
n AS (SELECT p, count(*) AS orders FROM b GROUP BY p),
f AS (SELECT a.p AS product_id, c.p AS bought_with_id, count(*) AS frequency FROM b a JOIN b c ON a.o = c.o AND a.p <> c.p GROUP BY ALL)
SELECT product_id, bought_with_id, frequency, frequency::DOUBLE / orders AS confidence,
       row_number() OVER (PARTITION BY product_id ORDER BY frequency DESC, bought_with_id)::INT AS pair_rank
FROM f JOIN n ON n.p = f.product_id QUALIFY pair_rank <= 5
"""


def bought_together_df(lines: DataFrame, k: int = 5, large_order: int = 1000) -> DataFrame:
    """``(product_id, bought_with_id, frequency, confidence, pair_rank)``: for each product the ``k`` others in most of its orders.

    ``lines`` has ``order_id`` and ``product_id``; rows without either are left out, and a
    product counts once per order. ``frequency`` is the number of common orders, ``confidence``
    its share of the product's own orders. Ties go to the smaller id. Orders of more than
    ``large_order`` products aren't taken apart into pairs: products that are in the same large
    orders are compared as one.
    """
    own = lines.select("order_id", "product_id").dropna().distinct()
    top = top_k_overlap(own, k=k, measure="shared", node="product_id", item="order_id", heavy_threshold=large_order)
    orders = own.groupBy(F.col("product_id").alias("node")).agg(F.count(F.lit(1)).alias("orders"))
    return top.join(orders, "node").select(
        F.col("node").alias("product_id"), F.col("other").alias("bought_with_id"), F.col("score").cast("bigint").alias("frequency"),
        (F.col("score") / F.col("orders")).alias("confidence"), F.col("rank").alias("pair_rank"))


def bought_together(spark: SparkSession, base_dir: str) -> DataFrame:
    """For each product, the five that are most often in the same order."""
    return bought_together_df(read_table(spark, base_dir, "lineitem").select(F.col("l_orderkey").alias("order_id"), F.col("l_partkey").alias("product_id")))
