"""Answers from the product-knowledge graph: search, recommendation, diagnosis and past tasks.

Vectors come with the texts. Searches return exact results: blocks of queries meet blocks of
passages in one matrix product each, and only the best rows of a block leave its task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from graphloom.functions.exprs import dot, is_blank, unit, valid_vector
from graphloom.operators.loop import cut
from graphloom.plans.retail.entities import extract_entities_df, passages_df, product_documents_df, product_entities_df
from graphloom.plans.retail.knowledge import cosine_top_k
from graphloom.plans.retail.memory import search_messages_df
from graphloom.sources.tables import read_table

CHUNKS = 5
RECOMMENDED = 5
RELATED = 5
DIAGNOSED = 10
LEAST_LIKE = 0.3
TRACES = 3
TRACE_SCORE = 0.5


def _names(mentions: DataFrame, keys: list[str]) -> DataFrame:
    """``features``, ``symptoms`` and ``solutions`` per key, each sorted and without repeats."""
    names = lambda kind: F.array_sort(F.collect_set(F.when(F.col("entity_type") == kind, F.col("name"))))
    return mentions.groupBy(*keys).agg(names("Feature").alias("features"), names("Symptom").alias("symptoms"), names("Solution").alias("solutions"))


def _with_names(rows: DataFrame, names: DataFrame, keys: list[str]) -> DataFrame:
    none = F.array().cast("array<string>")
    return rows.join(names, keys, "left").withColumns({c: F.coalesce(c, none) for c in ("features", "symptoms", "solutions")})


def knowledge_search_df(queries: DataFrame, vectors: DataFrame, documents: DataFrame, mentions: DataFrame, products: DataFrame,
                        k: int = CHUNKS, related: int = RELATED) -> DataFrame:
    """Each query's ``k`` nearest documents with their entities and the products that share a symptom with them.

    ``queries(query_id, embedding)``, ``vectors(text_id, embedding)``. ``related_products`` are
    ids of up to ``related`` other products, those with most documents on a shared symptom
    first, then by id. A symptom's product list is cut to what can matter before any hit is
    joined to it, so a common symptom costs no more than a rare one.
    """
    hits = cut(cosine_top_k(vectors.select(F.col("text_id").alias("id"), F.col("embedding").alias("vec")),
                            queries.select(F.col("query_id").alias("qid"), F.col("embedding").alias("vec")), k=k, exclude_self=False)
               .select(F.col("qid").alias("query_id"), F.col("id").alias("text_id"), ((1 + F.col("cosine")) / 2).alias("score"), F.col("rank").alias("hit_rank")))
    hits = hits.join(documents.select("text_id", "source_type", "product_id", "text"), "text_id")
    symptoms = mentions.filter("entity_type = 'Symptom'").select("text_id", "name").distinct()
    order = Window.partitionBy("name").orderBy(F.desc("n_documents"), "other")
    lists = (product_entities_df(documents, products, mentions).filter("entity_type = 'Symptom'")
             .select("name", F.col("product_id").alias("other"), "n_documents")
             .withColumn("place", F.row_number().over(order)).filter(F.col("place") <= related + 1).drop("place"))  # one more, as the hit's own doesn't count
    others = (hits.select("query_id", "text_id", "product_id").join(symptoms, "text_id").join(lists, "name")
              .filter(~F.col("other").eqNullSafe(F.col("product_id"))).groupBy("query_id", "text_id", "other").agg(F.max("n_documents").alias("n")))
    ranked = F.array_sort(F.collect_list(F.struct((-F.col("n")).alias("minus"), "other")))
    merged = others.groupBy("query_id", "text_id").agg(F.slice(F.transform(ranked, lambda x: x["other"]), 1, related).alias("related_products"))
    out = _with_names(hits, _names(mentions, ["text_id"]), ["text_id"]).join(merged, ["query_id", "text_id"], "left")
    return out.withColumn("related_products", F.coalesce("related_products", F.array().cast("array<bigint>"))).select(
        "query_id", "hit_rank", "text_id", "source_type", "product_id", "score", "text", "features", "symptoms", "solutions", "related_products")


def best_products_df(queries: DataFrame, vectors: DataFrame, k: int = RECOMMENDED) -> DataFrame:
    """``(query_id, product_id, relevance, place)``: each query's ``k`` products by their nearest text.

    The first search fetches more texts than products are wanted, as several may be about the
    same one. A query is done when its texts name ``k`` products: no text further down can then
    change them. Only the others search again, four times as deep.
    """
    texts = cut(vectors.filter(F.col("product_id").isNotNull() & valid_vector("embedding")).select("text_id", "product_id", "embedding"))
    n_texts, n_products = texts.agg(F.count(F.lit(1)), F.count_distinct("product_id")).first()
    left = cut(queries.filter(valid_vector("embedding")).select(F.col("query_id").alias("qid"), F.col("embedding").alias("vec")))
    depth, done = 3 * k, None
    while True:
        hits = cosine_top_k(texts.select(F.col("text_id").alias("id"), F.col("embedding").alias("vec")), left, k=depth, exclude_self=False)
        best = cut(hits.join(texts.select(F.col("text_id").alias("id"), "product_id"), "id").groupBy("qid", "product_id").agg(F.max("cosine").alias("cosine")))
        # texts as near as the last one fetched may follow, and ties go to the smaller product
        last = hits.groupBy("qid").agg(F.min("cosine").alias("last"))
        sure = best.join(last, "qid").filter(F.col("cosine") > F.col("last")).groupBy("qid").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") >= min(k, n_products))
        finished = best if depth >= n_texts else best.join(sure, "qid", "left_semi")
        done = finished if done is None else done.unionByName(finished)
        left = left.limit(0) if depth >= n_texts else cut(left.join(sure, "qid", "left_anti"))
        if not left.limit(1).count():
            break
        depth *= 4
    order = Window.partitionBy("qid").orderBy(F.desc("cosine"), "product_id")
    return (done.withColumn("place", F.row_number().over(order)).filter(F.col("place") <= k)
            .select(F.col("qid").alias("query_id"), "product_id", ((1 + F.col("cosine")) / 2).alias("relevance"), "place"))


def recommend_products_df(queries: DataFrame, vectors: DataFrame, documents: DataFrame, mentions: DataFrame, products: DataFrame,
                          k: int = RECOMMENDED, passages: int = 2) -> DataFrame:
    """Each query's ``k`` best products with their nearest texts, features and known issues.

    ``queries(query_id, embedding)`` has one vector for a shopper's preferences and question
    together; ``vectors(text_id, product_id, embedding)``. Texts about unknown products don't count.
    """
    known = vectors.join(products.select("product_id"), "product_id", "left_semi")
    best = cut(best_products_df(queries, known, k))
    near = (best.select("query_id", "product_id").join(queries.select("query_id", unit("embedding").alias("q")), "query_id")
            .join(known.filter(valid_vector("embedding")).select("product_id", "text_id", unit("embedding").alias("v")), "product_id")
            .select("query_id", "product_id", "text_id", F.round(dot("q", "v"), 12).alias("like")))
    order = Window.partitionBy("query_id", "product_id").orderBy(F.desc("like"), "text_id")
    context = (near.withColumn("nth", F.row_number().over(order)).filter(F.col("nth") <= passages).join(documents.select("text_id", "text"), "text_id")
               .groupBy("query_id", "product_id").agg(F.array_sort(F.collect_list(F.struct("nth", "text"))).alias("found"))
               .select("query_id", "product_id", F.transform("found", lambda x: x["text"]).alias("passages")))
    names = _names(product_entities_df(documents, products, mentions), ["product_id"])
    out = _with_names(best.join(context, ["query_id", "product_id"], "left").join(products, "product_id"), names, ["product_id"])
    return out.select("query_id", "place", "product_id", "product_name", F.coalesce("price", F.lit(0.0)).alias("price"),
                      F.coalesce("category", F.lit("")).alias("category"), F.coalesce("brand", F.lit("")).alias("brand"), "relevance",
                      "passages", "features", F.col("symptoms").alias("known_issues"))


def diagnose_issue_df(requests: DataFrame, vectors: DataFrame, documents: DataFrame, mentions: DataFrame, products: DataFrame,
                      k: int = DIAGNOSED, least: float = LEAST_LIKE) -> DataFrame:
    """``(request_id, answered_by, place, text_id, score, text)``: what is known about a product's problem.

    ``requests(request_id, product_id, embedding)``. First the ``k`` texts about the product whose
    cosine with the problem is above ``least``; for requests left without, the product's symptoms
    and solutions, those in most documents first; for the rest its documents by id. Each step
    only sees the requests that the one before left over. A request about nothing known has no row.
    """
    asked = cut(requests.filter(F.col("product_id").isNotNull()).select("request_id", "product_id", "embedding"))
    own = vectors.filter(F.col("product_id").isNotNull() & valid_vector("embedding"))
    like = search_messages_df(
        own.select(F.col("product_id").alias("session"), F.lit(0).alias("turn"), F.col("text_id").alias("msg_id"), F.col("embedding").alias("vector")),
        asked.filter(valid_vector("embedding")).select(F.col("request_id").alias("qid"), F.col("product_id").alias("session"), F.lit(1).alias("turn"),
                                                       F.col("embedding").alias("vector")), threshold=least, k=k)
    columns = ["request_id", "answered_by", "place", "text_id", "score", "text"]
    texts = cut(like.filter(F.col("score") > least).join(documents.select(F.col("text_id").alias("msg_id"), "text"), "msg_id").select(
        F.col("qid").alias("request_id"), F.lit("passages").alias("answered_by"), F.col("hit_rank").alias("place"), F.col("msg_id").alias("text_id"), "score", "text"))
    nothing = lambda kind, c: F.lit(None).cast(kind).alias(c)

    left = cut(asked.join(texts, "request_id", "left_anti").select("request_id", "product_id"))
    by_count = Window.partitionBy("product_id").orderBy(F.desc("n_documents"), "entity_type", "name")
    issues = (product_entities_df(documents, products, mentions).filter("entity_type <> 'Feature'")
              .withColumn("place", F.row_number().over(by_count)).filter(F.col("place") <= k))
    entities = cut(left.join(issues, "product_id").select(
        "request_id", F.lit("entities").alias("answered_by"), "place", nothing("bigint", "text_id"), nothing("double", "score"),
        F.concat_ws(": ", "entity_type", "name").alias("text")))

    left = left.join(entities, "request_id", "left_anti")
    by_id = Window.partitionBy("product_id").orderBy("text_id")
    sources = documents.filter("text is not null and product_id is not null").withColumn("place", F.row_number().over(by_id)).filter(F.col("place") <= k)
    rest = left.join(sources, "product_id").select("request_id", F.lit("documents").alias("answered_by"), "place", "text_id", nothing("double", "score"), "text")
    return texts.select(*columns).unionByName(entities.select(*columns)).unionByName(rest.select(*columns))


def similar_traces_df(traces: DataFrame, tasks: DataFrame, k: int = TRACES, least: float = TRACE_SCORE) -> DataFrame:
    """Each task's ``k`` most similar earlier traces of the same user that ended well, with their steps.

    Both inputs have ``trace_id``, ``user_id``, ``started_at`` and ``task_embedding``; ``traces``
    also ``task``, ``outcome``, ``success`` and ``steps``. ``score`` is ``(1 + cosine) / 2`` and at
    least ``least``. A user's traces are split into blocks, so one busy account is many tasks.
    """
    rows = lambda df, key: df.filter(F.col("user_id").isNotNull() & valid_vector("task_embedding")).select(
        F.col("user_id").alias("session"), F.unix_micros("started_at").alias("turn"), F.col("trace_id").alias(key), F.col("task_embedding").alias("vector"))
    good = traces.filter("success")
    hits = search_messages_df(rows(good, "msg_id"), rows(tasks, "qid"), threshold=2 * least - 1, k=k)
    return hits.join(good.select(F.col("trace_id").alias("msg_id"), "task", "outcome", "steps"), "msg_id").select(
        F.col("qid").alias("trace_id"), F.col("hit_rank").alias("place"), F.col("msg_id").alias("similar_id"), ((1 + F.col("score")) / 2).alias("score"),
        "task", "outcome", "steps")


# --------------------------------------------------------------------------- queries

class _Knowledge:
    """The tables that the searches share, with the entities of all texts."""

    def __init__(self, spark: SparkSession, base_dir: str):
        texts = read_table(spark, base_dir, "product_texts")
        self.documents = product_documents_df(texts)
        self.vectors = texts.filter("source_type <> 'query'").select("text_id", "product_id", "embedding")
        self.asked = texts.filter("source_type = 'query'")
        self.queries = self.asked.select(F.col("text_id").alias("query_id"), "embedding")
        self.products = read_table(spark, base_dir, "products")
        self.mentions = cut(extract_entities_df(passages_df(self.documents), read_table(spark, base_dir, "entity_terms")))


def knowledge_search(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five texts nearest to each shopper's question, with their entities and related products."""
    t = _Knowledge(spark, base_dir)
    return knowledge_search_df(t.queries, t.vectors, t.documents, t.mentions, t.products)


def recommend_products(spark: SparkSession, base_dir: str) -> DataFrame:
    """Five products for each shopper's preferences and question."""
    t = _Knowledge(spark, base_dir)
    return recommend_products_df(t.queries, t.vectors, t.documents, t.mentions, t.products)


def diagnose_issue(spark: SparkSession, base_dir: str) -> DataFrame:
    """What is known about the problem of each question that names a product."""
    t = _Knowledge(spark, base_dir)
    requests = t.asked.select(F.col("text_id").alias("request_id"), "product_id", F.when(~is_blank("body"), F.col("embedding")).alias("embedding"))
    return diagnose_issue_df(requests, t.vectors, t.documents, t.mentions, t.products)


def similar_traces(spark: SparkSession, base_dir: str) -> DataFrame:
    """For each unfinished task, how its user solved the most similar earlier ones."""
    traces = read_table(spark, base_dir, "reasoning_traces")
    return similar_traces_df(traces, traces.filter("success is null"))
