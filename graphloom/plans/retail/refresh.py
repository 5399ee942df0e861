"""The product-knowledge graph, kept up to date by change sets.

A store holds what has arrived so far: products, dictionary terms, texts, and the entities
found in the texts. A refresh adds one batch of any of them. Only pairs of text and term that
are new are looked at: new texts with all terms, earlier texts with new terms. The graph is
then derived from the whole store, so it is the same whatever the batches were and in which
order they came, also where a text arrives before its product.

Each refresh writes a version of its own that counts once it is committed. A run that was
stopped leaves the former version in force and is simply run again; a batch that brings
nothing new changes nothing.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from graphloom.functions.exprs import is_blank
from graphloom.plans.retail import entities as e
from graphloom.session import table_path
from graphloom.sources.tables import read_table
from graphloom.streaming import files

INPUTS = {"products": ("product_id", "product_id bigint, product_name string, category string, brand string"),
          "terms": ("term_id", "term_id bigint, entity_type string, name string, phrase string"),
          "documents": ("text_id", "text_id bigint, source_type string, product_id bigint, text string")}
MENTIONS = "text_id bigint, passage int, entity_type string, name string"
GRAPH = ["edge_type", "source_type", "source", "target_type", "target"]


def _product_edges(products: DataFrame, column: str, edge: str) -> DataFrame:
    return products.filter(~is_blank(column)).select(
        F.lit(edge).alias("edge_type"), F.lit("product").alias("source_type"), F.col("product_id").cast("string").alias("source"),
        F.lit(column).alias("target_type"), F.col(column).alias("target"))


def knowledge_edges_df(products: DataFrame, documents: DataFrame, mentions: DataFrame) -> DataFrame:
    """All edges of the graph, each once: ``(edge_type, source_type, source, target_type, target)``."""
    covered = documents.join(products.select("product_id"), "product_id", "left_semi").select(
        e.by_key(e.DOCUMENT_EDGES, "source_type").alias("edge_type"), "source_type", F.col("text_id").cast("string").alias("source"),
        F.lit("product").alias("target_type"), F.col("product_id").cast("string").alias("target"))
    passage_edge = {t: edge for t, (edge, _) in e.ENTITY_TYPES.items()}
    product_edge = {t: edge for t, (_, edge) in e.ENTITY_TYPES.items()}
    mentioned = mentions.join(documents.select("text_id", "source_type"), "text_id").select(
        e.by_key(passage_edge, "entity_type").alias("edge_type"), "source_type", F.col("text_id").cast("string").alias("source"),
        F.col("entity_type").alias("target_type"), F.col("name").alias("target")).distinct()
    has = e.product_entities_df(documents, products, mentions).select(
        e.by_key(product_edge, "entity_type").alias("edge_type"), F.lit("product").alias("source_type"),
        F.col("product_id").cast("string").alias("source"), F.col("entity_type").alias("target_type"), F.col("name").alias("target"))
    return reduce(DataFrame.unionByName, [covered, _product_edges(products, "category", "IN_CATEGORY"),
                                          _product_edges(products, "brand", "MADE_BY"), mentioned, has, e.entity_relations_df(mentions)])


def quarantined_df(documents: DataFrame, products: DataFrame) -> DataFrame:
    """``(text_id, source_type, product_id, reason)``: one row for each thing that a document lacks."""
    known = products.select("product_id", F.lit(True).alias("known"))
    reasons = F.array_compact(F.array(F.when(F.col("text").isNull(), "no text"), F.when(F.col("product_id").isNull(), "no product"),
                                      F.when(F.col("product_id").isNotNull() & F.col("known").isNull(), "unknown product")))
    return documents.join(known, "product_id", "left").select("text_id", "source_type", "product_id", F.explode(reasons).alias("reason"))


def refresh_knowledge_graph(spark: SparkSession, root: str, products: DataFrame | None = None, terms: DataFrame | None = None,
                            texts: DataFrame | None = None) -> DataFrame:
    """Add a batch to the store under ``root`` and return the graph's edges.

    Rows whose id the store already has are passed over, as are rows without id. The version
    written also holds ``nodes`` (label, id), the tables of entities and of quarantined
    documents, and ``counts`` of nodes per label and edges per type.
    """
    versions = files.committed_versions(spark, root)
    version = versions[-1] + 1 if versions else 0
    batch = {"products": products, "terms": terms, "documents": None if texts is None else e.product_documents_df(texts)}
    old, new = {}, {}
    for name, (key, schema) in INPUTS.items():
        old[name] = files.read_parts(spark, root, versions, name, schema)
        rows = spark.createDataFrame([], schema) if batch[name] is None else batch[name].select(*old[name].columns)
        fresh = rows.filter(F.col(key).isNotNull()).join(old[name].select(key), key, "left_anti").dropDuplicates([key])
        new[name] = files.write_version(fresh.select(*old[name].columns), root, version, name)
    if versions and not any(t.limit(1).count() for t in new.values()):
        return files.read_version(spark, root, versions[-1], "edges")

    whole = {name: old[name].unionByName(new[name]) for name in INPUTS}
    seen = files.read_parts(spark, root, versions, "mentions", MENTIONS)
    found = e.extract_entities_df(e.passages_df(new["documents"]), whole["terms"])
    if versions and new["terms"].limit(1).count():
        again = e.extract_entities_df(e.passages_df(old["documents"]), new["terms"])
        found = found.unionByName(again.join(seen, again.columns, "left_anti"))
    mentions = seen.unionByName(files.write_version(found, root, version, "mentions"))

    edges = files.write_version(knowledge_edges_df(whole["products"], whole["documents"], mentions), root, version, "edges")
    entities = files.write_version(e.resolve_entities_df(whole["terms"], mentions), root, version, "entities")
    files.write_version(quarantined_df(whole["documents"], whole["products"]), root, version, "quarantined")
    node = lambda df, label, key: df.select(label.alias("label"), F.col(key).cast("string").alias("id"))
    targets = edges.filter(F.col("target_type").isin("category", "brand"))
    passages = e.passages_df(whole["documents"]).select(F.concat_ws(":", "text_id", "passage").alias("id"))
    nodes = reduce(DataFrame.unionByName, [
        node(whole["products"], F.lit("product"), "product_id"), node(whole["documents"], F.col("source_type"), "text_id"),
        node(passages, F.lit("passage"), "id"), node(targets, F.col("target_type"), "target").distinct(),
        node(entities, F.col("entity_type"), "name")])
    nodes = files.write_version(nodes, root, version, "nodes")
    counts = lambda df, kind, column: df.groupBy(F.lit(kind).alias("kind"), F.col(column).alias("name")).agg(F.count(F.lit(1)).alias("n"))
    files.write_version(counts(nodes, "node", "label").unionByName(counts(edges, "edge", "edge_type")), root, version, "counts")
    files.commit(spark, root, version)
    return edges


def latest_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Table ``name`` (edges, nodes, entities, quarantined or counts) of the version in force."""
    return files.read_version(spark, root, files.latest_version(spark, root), name)


def knowledge_graph_refresh(spark: SparkSession, base_dir: str) -> DataFrame:
    """The graph of all products, terms and texts, loaded into a new store."""
    root = table_path(spark, f"knowledge/{spark.sql('select uuid()').first()[0]}")
    return refresh_knowledge_graph(spark, root, *[read_table(spark, base_dir, t) for t in ("products", "entity_terms", "product_texts")])
