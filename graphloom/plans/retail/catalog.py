"""Product catalogue graph and catalogue questions.

Products come from the ``part`` table: ``product_id = p_partkey``, name
``p_name``, price ``p_retailprice``, category the first space-separated word of
``p_type`` and brand ``p_brand``. The product graph has IN_CATEGORY and
MADE_BY edges; catalogue search is a substring match on the product name,
and related products are found by counting shared category, brand and size
links (exactly, through the subsets of each product's three links, never through
all pairs of a category).

Substring search avoids a cross join of queries and products: every product
name is cut into its 1-, 2- and 3-character grams (a linear number of rows),
and a query joins on one gram it must contain: the whole query when it is at
most three characters long, else its rarest trigram. Only those candidates are
checked with ``contains``. Per-query top-k uses ``row_number`` and a filter,
which Spark turns into a partial limit before the shuffle, so a query matching
a third of the catalogue still moves only k rows per task. The grams are many
times larger than the product file they come from, so joins with them ask for a
shuffle instead of a broadcast chosen by file size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from graphloom.functions.exprs import strip_ws
from graphloom.operators.similarity import top_k_shared_small_sets
from graphloom.sources.tables import read_table, write_named

SEARCH_TOP_K = 10
SEARCH_MAX_PRICE = 1500.0
RELATED_TOP_K = 5
GRAM = 3


def products_df(part: DataFrame) -> DataFrame:
    """``(product_id, name, price, size, category, brand)`` from the part table."""
    return part.select(
        F.col("p_partkey").alias("product_id"), F.col("p_name").alias("name"),
        F.col("p_retailprice").cast("double").alias("price"), F.col("p_size").cast("int").alias("size"),
        F.split(F.col("p_type"), " ", 2).getItem(0).alias("category"), F.col("p_brand").alias("brand"))


def _present(c: str):
    return F.col(c).isNotNull() & (F.length(strip_ws(F.col(c))) > 0)


def product_graph_df(products: DataFrame) -> DataFrame:
    """IN_CATEGORY and MADE_BY edges, one per distinct ``(edge_type, product_id, target)``."""
    cat = products.filter(_present("category")).select(
        F.lit("IN_CATEGORY").alias("edge_type"), "product_id", F.col("category").alias("target"))
    brand = products.filter(_present("brand")).select(
        F.lit("MADE_BY").alias("edge_type"), "product_id", F.col("brand").alias("target"))
    return cat.unionByName(brand).distinct()


def product_nodes_df(edges: DataFrame) -> dict[str, DataFrame]:
    """One Category node per distinct IN_CATEGORY target and one Brand node per MADE_BY target."""
    return {
        "category": edges.filter(F.col("edge_type") == "IN_CATEGORY").select(F.col("target").alias("name")).distinct(),
        "brand": edges.filter(F.col("edge_type") == "MADE_BY").select(F.col("target").alias("name")).distinct(),
    }


def name_grams(products: DataFrame, size: int = GRAM) -> DataFrame:
    """``(gram, product_id)`` for every distinct 1..``size``-character gram of the lower-cased name."""
    low = products.filter(F.col("name").isNotNull()).select("product_id", F.lower("name").alias("n"))
    frames = []
    for k in range(1, size + 1):
        starts = F.sequence(F.lit(1), F.greatest(F.length("n") - F.lit(k - 1), F.lit(1)))
        frames.append(low.filter(F.length("n") >= k).select(
            "product_id", F.explode(F.transform(starts, lambda s: F.substring("n", s, k))).alias("gram")))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out.distinct()


def search_products_df(products: DataFrame, queries: DataFrame, k: int = SEARCH_TOP_K,
                       max_price: float | None = SEARCH_MAX_PRICE) -> DataFrame:
    """Substring search of product names: top ``k`` by product id per query, then the price filter.

    ``queries(query)`` holds search strings; matching is case-insensitive. Rows
    are ranked before the price filter, so fewer than ``k`` may remain.
    """
    q = queries.select(F.lower("query").alias("q"), F.col("query")).filter(F.length("q") > 0).distinct()
    grams = name_grams(products)
    gram_df = grams.groupBy("gram").agg(F.count(F.lit(1)).alias("df"))
    short = q.filter(F.length("q") <= GRAM).select("query", "q", F.col("q").alias("gram"))
    long_q = q.filter(F.length("q") > GRAM)
    tri = long_q.select("query", "q", F.explode(F.transform(
        F.sequence(F.lit(1), F.length("q") - F.lit(GRAM - 1)), lambda s: F.substring("q", s, GRAM))).alias("gram"))
    rarest = (tri.join(gram_df.hint("merge"), "gram", "left")
              .groupBy("query", "q").agg(F.min_by("gram", F.struct(F.coalesce("df", F.lit(0)), F.col("gram"))).alias("gram")))
    probe = short.unionByName(rarest)
    cand = (probe.join(grams.hint("merge"), "gram")
            .join(products.select("product_id", F.lower("name").alias("n"), "price").hint("merge"), "product_id")
            .filter(F.col("n").contains(F.col("q"))))
    w = Window.partitionBy("query").orderBy(F.col("product_id").asc())
    top = cand.withColumn("result_rank", F.row_number().over(w)).filter(F.col("result_rank") <= k)
    if max_price is not None:
        top = top.filter(F.col("price").isNotNull() & (F.col("price") <= F.lit(float(max_price))))
    return top.select("query", "product_id", F.lit(1.0).alias("score"), "price",
                      F.col("result_rank").cast("int").alias("result_rank"))


def product_details_df(products: DataFrame) -> DataFrame:
    """Product rows with category and brand, ``Unknown`` where NULL or blank."""
    def dflt(c: str):
        return F.when(_present(c), F.col(c)).otherwise(F.lit("Unknown")).alias(c)
    return products.select("product_id", "name", "price", "size", dflt("category"), dflt("brand"))


def related_products_df(products: DataFrame, k: int = RELATED_TOP_K) -> DataFrame:
    """Per product the ``k`` others sharing the most (kind, value) links, ties by id."""
    links = (products.select("product_id", F.concat(F.lit("category\u0001"), F.col("category")).alias("item"))
             .unionByName(products.select("product_id", F.concat(F.lit("brand\u0001"), F.col("brand")).alias("item")))
             .unionByName(products.select("product_id",
                                          F.concat(F.lit("size\u0001"), F.col("size").cast("string")).alias("item"))))
    links = links.filter(F.col("item").isNotNull())
    # a product has at most three links, so the subset method is exact and linear
    top = top_k_shared_small_sets(links.select(F.col("product_id").alias("node"), "item"), k=k)
    return top.select(F.col("node").alias("product_id"), F.col("other").alias("related_id"),
                      F.col("score").cast("bigint").alias("shared"), F.col("rank").cast("int").alias("rel_rank"))


# --------------------------------------------------------------------------- queries

def product_graph(spark: SparkSession, base_dir: str) -> DataFrame:
    """Product graph edges; Category and Brand node tables are written beside them."""
    edges = product_graph_df(products_df(read_table(spark, base_dir, "part")))
    nodes = product_nodes_df(edges)
    write_named(nodes["category"], "product_category_nodes")
    write_named(nodes["brand"], "product_brand_nodes")
    return write_named(edges, "product_graph_edges")


def product_details(spark: SparkSession, base_dir: str) -> DataFrame:
    """Product details with category and brand defaults."""
    return product_details_df(products_df(read_table(spark, base_dir, "part")))


def merge_product_results_df(found: DataFrame, related: DataFrame) -> DataFrame:
    """One list per query: search hits by rank, then their related products; each product's first row stays.

    A related product is listed under the first hit that brings it.
    """
    hits = found.select("query", "product_id", F.struct(F.lit(0).alias("part"), F.col("result_rank").alias("hit"), F.lit(0).alias("rel"))
                        .alias("place"), F.lit(None).cast("bigint").alias("via_product_id"))
    more = (found.select("query", "product_id", "result_rank").join(related.hint("merge"), "product_id")
            .select("query", F.col("related_id").alias("product_id"),
                    F.struct(F.lit(1).alias("part"), F.col("result_rank").alias("hit"), F.col("rel_rank").alias("rel")).alias("place"),
                    F.col("product_id").alias("via_product_id")))
    first = hits.unionByName(more).groupBy("query", "product_id").agg(
        F.min("place").alias("place"), F.min_by("via_product_id", "place").alias("via_product_id"))
    position = F.row_number().over(Window.partitionBy("query").orderBy("place", "product_id"))
    return first.select("query", position.cast("int").alias("position"), "product_id",
                        F.when(F.col("place.part") == 0, "search").otherwise("related").alias("origin"), "via_product_id")


def related_products(spark: SparkSession, base_dir: str) -> DataFrame:
    """For each product, the five sharing the most category, brand and size links."""
    return related_products_df(products_df(read_table(spark, base_dir, "part")))


# --------------------------------------------------------------------------- reference SQL (DuckDB, same tables as views)

_PRODUCTS = """SELECT p_partkey AS product_id, p_name AS name, p_retailprice AS price, p_size AS size,
       split_part(p_type, ' ', 1) AS category, p_brand AS brand FROM part"""
_WS = "'^[\\s\\x{85}\\x{a0}\\x{1680}\\x{2000}-\\x{200a}\\x{2028}\\x{2029}\\x{202f}\\x{205f}\\x{3000}]+|" \
      "[\\s\\x{85}\\x{a0}\\x{1680}\\x{2000}-\\x{200a}\\x{2028}\\x{2029}\\x{202f}\\x{205f}\\x{3000}]+$'"

PRODUCT_GRAPH_SQL = f"""
WITH p AS ({_PRODUCTS})
SELECT DISTINCT 'IN_CATEGORY' AS edge_type, product_id, category AS target FROM p
WHERE category IS NOT NULL AND length(regexp_replace(category, {_WS}, '', 'g')) > 0
UNION
SELECT DISTINCT 'MADE_BY', product_id, brand FROM p
WHERE brand IS NOT NULL AND length(regexp_replace(brand, {_WS}, '', 'g')) > 0
"""

PRODUCT_DETAILS_SQL = f"""
WITH p AS ({_PRODUCTS})
SELECT product_id, name, price, size,
       CASE WHEN category IS NULL OR length(regexp_replace(category, {_WS}, '', 'g')) = 0 THEN 'Unknown'
            ELSE category END AS category,
       CASE WHEN brand IS NULL OR length(regexp_replace(brand, {_WS}, '', 'g')) = 0 THEN 'Unknown'
            ELSE brand END AS brand
FROM p
"""

RELATED_PRODUCTS_SQL = f"""
WITH p AS ({_PRODUCTS}),
l AS (SELECT DISTINCT product_id, item FROM (
        SELECT product_id, 'category' || chr(1) || category AS item FROM p
        UNION ALL SELECT product_id, 'brand' || chr(1) || brand FROM p
        UNION ALL SELECT product_id, 'size' || chr(1) || CAST(size AS VARCHAR) FROM p) WHERE item IS NOT NULL),
s AS (SELECT a.product_id, b.product_id AS related_id, count(*) AS shared
      FROM l a JOIN l b ON a.item = b.item AND a.product_id <> b.product_id GROUP BY 1, 2)
SELECT product_id, related_id, shared,
       row_number() OVER (PARTITION BY product_id ORDER BY shared DESC, related_id) AS rel_rank
FROM s QUALIFY rel_rank <= 5
"""
