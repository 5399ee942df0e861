"""Sales from orders, and what they bring per month, category and customer segment.

A store keeps what has arrived of orders, order lines, products and customers, in any
order and any number of batches. Lines whose order isn't there yet are set aside and
become sales as soon as it is. Each refresh writes a version that counts once it is
committed, so a run that was stopped is simply run again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from graphloom.functions.exprs import is_blank
from graphloom.plans.retail.catalog import products_df
from graphloom.session import table_path
from graphloom.sources.tables import read_table
from graphloom.streaming import files

#: Key and columns of what the store keeps. Order lines have no key: equal rows are copies.
INPUTS = {"orders": ("order_id", "order_id bigint, customer_id bigint, order_date date"),
          "products": ("product_id", "product_id bigint, category string, brand string"),
          "customers": ("customer_id", "customer_id bigint, segment string")}


def sales_df(lines: DataFrame, orders: DataFrame, products: DataFrame, customers: DataFrame) -> tuple[DataFrame, DataFrame]:
    """One row per sale with what is known of its order, product and customer; and the lines set aside, with ``reason``.

    ``lines`` are order lines as they arrive. Lines of unknown or undated orders and lines without
    a price are no sales. A category or segment that is blank or not to be found is 'unknown'.
    """
    known = lambda c: F.when(is_blank(c), "unknown").otherwise(F.col(c)).alias(c)
    dated = lines.join(orders.withColumn("known", F.lit(True)), F.col("l_orderkey") == F.col("order_id"), "left")
    reason = (F.when(F.col("known").isNull(), "unknown order").when(F.col("order_date").isNull(), "undated order")
              .when(F.col("l_extendedprice").isNull(), "no price"))
    judged = dated.withColumn("reason", reason)
    revenue = F.col("l_extendedprice") * (1 - F.coalesce("l_discount", F.lit(0.0)))
    sales = (judged.filter("reason is null").withColumn("product_id", F.col("l_partkey"))
             .join(products, "product_id", "left").join(customers, "customer_id", "left")
             .select("order_id", F.col("l_linenumber").alias("line"), "order_date", "customer_id", known("segment"), "product_id",
                     known("category"), "brand", F.coalesce("l_quantity", F.lit(0.0)).cast("double").alias("units"),
                     revenue.cast("double").alias("revenue"), F.col("l_returnflag").eqNullSafe("R").alias("returned")))
    return sales, judged.filter("reason is not null").select(*lines.columns, "reason")


def monthly_sales_df(sales: DataFrame) -> DataFrame:
    """Orders, units, revenue, share returned and growth over the month before, per month, category and segment."""
    keys = [F.trunc("order_date", "month").alias("month"), "category", "segment"]
    # an order's lines come together first, so counting orders needs no set of them
    per_order = sales.groupBy(*keys, "order_id").agg(F.sum("units").alias("units"), F.sum("revenue").alias("revenue"),
                                                     F.sum(F.when(F.col("returned"), F.col("revenue")).otherwise(0.0)).alias("back"))
    months = per_order.groupBy("month", "category", "segment").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("units").alias("units"), F.sum("revenue").alias("revenue"), F.sum("back").alias("back"))
    series = Window.partitionBy("category", "segment").orderBy("month")
    before = F.when(F.add_months(F.lag("month").over(series), 1) == F.col("month"), F.lag("revenue").over(series))
    share = lambda part, whole: F.when(whole != 0, part / whole)
    return months.select("month", "category", "segment", "orders", "units", "revenue",
                         share(F.col("back"), F.col("revenue")).alias("returned_share"),
                         (share(F.col("revenue"), before) - 1).alias("growth"))


def _batch(orders: DataFrame | None, part: DataFrame | None, customers: DataFrame | None) -> dict[str, DataFrame | None]:
    column = lambda c, name: F.col(c).alias(name)
    return {"orders": orders and orders.select(column("o_orderkey", "order_id"), column("o_custkey", "customer_id"),
                                               F.col("o_orderdate").cast("date").alias("order_date")),
            "products": part and products_df(part).select("product_id", "category", "brand"),
            "customers": customers and customers.select(column("c_custkey", "customer_id"), column("c_mktsegment", "segment"))}


def refresh_sales(spark: SparkSession, root: str, lines: DataFrame, orders: DataFrame | None = None,
                  part: DataFrame | None = None, customers: DataFrame | None = None) -> DataFrame:
    """Add a batch to the store under ``root`` and return the monthly sales of all that has arrived.

    The version written also holds ``sales`` and ``set_aside``. Order lines that equal an earlier one
    in every column are passed over, as are orders, products and customers whose key is known.
    A batch that brings nothing new changes nothing.
    """
    versions = files.committed_versions(spark, root)
    version = versions[-1] + 1 if versions else 0
    whole, news = {}, []

    def keep(name: str, old: DataFrame, fresh: DataFrame) -> None:
        added = files.write_version(fresh, root, version, name)
        news.append(added.limit(1).count())
        whole[name] = old.unionByName(added)

    for name, rows in _batch(orders, part, customers).items():
        key, schema = INPUTS[name]
        old = files.read_parts(spark, root, versions, name, schema)
        rows = old.limit(0) if rows is None else rows
        keep(name, old, rows.filter(F.col(key).isNotNull()).join(old.select(key), key, "left_anti").dropDuplicates([key]).select(*old.columns))
    schema = ", ".join(f"`{name}` {kind}" for name, kind in lines.dtypes)
    old = files.read_parts(spark, root, versions, "lines", schema)
    keep("lines", old, lines.subtract(old))
    if versions and not any(news):
        return files.read_version(spark, root, versions[-1], "monthly")
    sales, aside = sales_df(whole["lines"], whole["orders"], whole["products"], whole["customers"])
    sales = files.write_version(sales, root, version, "sales")
    files.write_version(aside, root, version, "set_aside")
    monthly = files.write_version(monthly_sales_df(sales), root, version, "monthly")
    files.commit(spark, root, version)
    return monthly


# --------------------------------------------------------------------------- queries

def retail_sales_refresh(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly sales of all orders, loaded into a new store."""
    root = table_path(spark, f"sales/{spark.sql('select uuid()').first()[0]}")
    return refresh_sales(spark, root, *[read_table(spark, base_dir, t) for t in ("lineitem", "orders", "part", "customer")])


#: The same monthly figures from the four tables in one statement.
MONTHLY_SALES_SQL = """
WITH s AS (
  SELECT CAST(date_trunc('month', o_orderdate) AS DATE) AS month, l_orderkey,
         CASE WHEN trim(coalesce(p_type, '')) = '' THEN 'unknown' ELSE split_part(p_type, ' ', 1) END AS category,
         CASE WHEN trim(coalesce(c_mktsegment, '')) = '' THEN 'unknown' ELSE c_mktsegment END AS segment,
         coalesce(l_quantity, 0) AS units, l_extendedprice * (1 - coalesce(l_discount, 0)) AS revenue, l_returnflag
  FROM (SELECT DISTINCT * FROM lineitem) l JOIN orders ON o_orderkey = l_orderkey
  LEFT JOIN part ON p_partkey = l_partkey LEFT JOIN customer ON c_custkey = o_custkey
  WHERE o_orderdate IS NOT NULL AND l_extendedprice IS NOT NULL),
m AS (SELECT month, category, segment, count(DISTINCT l_orderkey) AS orders, CAST(sum(units) AS DOUBLE) AS units,
             sum(revenue) AS revenue, sum(CASE WHEN l_returnflag = 'R' THEN revenue ELSE 0 END) AS back
      FROM s GROUP BY ALL)
SELECT m.month, m.category, m.segment, m.orders, m.units, m.revenue, m.back / nullif(m.revenue, 0) AS returned_share,
       m.revenue / nullif(b.revenue, 0) - 1 AS growth
FROM m LEFT JOIN m b ON b.category = m.category AND b.segment = m.segment AND b.month + INTERVAL 1 MONTH = m.month
"""
