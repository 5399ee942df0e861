"""Features, symptoms and solutions in texts about products, and the graph they form.

A dictionary lists wordings of entities. All of them are looked for in one pass: texts and
wordings become sequences of words and signs, each wording is joined on the one of its words
that fewest texts hold, and what the join finds is compared in full. Capitals and line breaks
don't matter, and a wording inside a longer word is no hit. Wordings may overlap.

An entity is its type with its name in lower case and single spaces. That needs no table of
numbers that later wordings could change, so entities found in different batches merge by
themselves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from graphloom.functions.exprs import is_blank
from graphloom.operators.loop import cut
from graphloom.plans.retail.knowledge import chunk_documents_df
from graphloom.sources.tables import read_table

#: Relation of a passage to an entity, and of a product to it, by entity type.
ENTITY_TYPES = {"Feature": ("MENTIONS_FEATURE", "HAS_FEATURE"), "Symptom": ("REPORTS_SYMPTOM", "HAS_SYMPTOM"),
                "Solution": ("PROVIDES_SOLUTION", "HAS_SOLUTION")}
#: Relations between entities of one passage.
PATTERNS = [("Feature", "RELATED_TO", "Symptom"), ("Symptom", "HAS_SOLUTION", "Solution"), ("Feature", "RELATED_TO", "Solution")]
#: Relation of a document to its product, by kind of document.
DOCUMENT_EDGES = {"article": "COVERS", "ticket": "ABOUT", "review": "REVIEWS"}

PART_BREAK = "\n\n---\n\n"


def by_key(mapping: dict[str, str], key: str) -> Column:
    return F.element_at(F.create_map(*[F.lit(x) for pair in mapping.items() for x in pair]), F.col(key))


def normal_name(name: str | Column) -> Column:
    """Lower case, single spaces, none at the ends."""
    name = F.col(name) if isinstance(name, str) else name
    return F.btrim(F.regexp_replace(F.lower(name), r"(?U)\s+", " "))


def _words(text: Column) -> Column:
    """Words and signs in lower case, each between spaces; white space of any kind and length counts alike."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{M}\p{N}]+|[^\p{L}\p{M}\p{N}\s\p{Z}]"), F.lit(0))


def _spaced(words: str) -> Column:
    return F.concat(F.lit(" "), F.array_join(words, " "), F.lit(" "))


def product_documents_df(texts: DataFrame) -> DataFrame:
    """``(text_id, source_type, product_id, text)`` of articles, tickets and reviews; null text where there is none.

    A ticket's text is its complaint and, if it has one, its resolution.
    """
    present = lambda c: F.when(~is_blank(c), F.col(c))
    ticket = F.when(F.col("source_type") == "ticket", present("resolution_text"))
    text = F.nullif(F.concat_ws(PART_BREAK, present("body"), ticket), F.lit(""))
    return texts.filter(F.col("source_type").isin(*DOCUMENT_EDGES)).select("text_id", "source_type", "product_id", text.alias("text"))


def passages_df(documents: DataFrame) -> DataFrame:
    """``(text_id, passage, text)``: the documents' texts in overlapping chunks, numbered from 0."""
    chunks = chunk_documents_df(documents.filter("text is not null").select(F.col("text_id").alias("doc_id"), "text"))
    return chunks.select(F.col("doc_id").alias("text_id"), F.col("chunk_index").alias("passage"), F.col("chunk_text").alias("text"))


def extract_entities_df(passages: DataFrame, terms: DataFrame) -> DataFrame:
    """``(text_id, passage, entity_type, name)``: each entity of ``terms`` that a passage mentions, once.

    ``terms`` has ``entity_type``, ``name`` and ``phrase``. Rows without a phrase and of types
    other than features, symptoms and solutions are left out.
    """
    wanted = (terms.filter(F.col("entity_type").isin(*ENTITY_TYPES)).select("entity_type", normal_name("name").alias("name"), _words(F.col("phrase")).alias("words"))
              .filter(F.size("words") > 0).select("entity_type", "name", _spaced("words").alias("phrase"), F.array_distinct("words").alias("words")).distinct())
    read = passages.select("text_id", "passage", _words(F.col("text")).alias("words"))
    in_terms = wanted.select(F.explode("words").alias("word")).distinct()
    found = cut(read.select("text_id", "passage", F.explode(F.array_distinct("words")).alias("word")).join(in_terms, "word", "left_semi"))
    texts_with = found.groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    # a word that no text holds is as rare as can be: its wordings are done with
    rarest = (wanted.select("entity_type", "name", "phrase", F.explode("words").alias("word")).join(texts_with, "word", "left")
              .groupBy("entity_type", "name", "phrase").agg(F.min(F.struct(F.coalesce("n", F.lit(0)), "word")).alias("rarest"))
              .select("entity_type", "name", "phrase", F.col("rarest.word").alias("word")))
    hits = found.join(rarest, "word").drop("word")
    return (hits.join(read.select("text_id", "passage", _spaced("words").alias("text")), ["text_id", "passage"])
            .filter(F.contains("text", "phrase")).select("text_id", "passage", "entity_type", "name").distinct())


def resolve_entities_df(terms: DataFrame, mentions: DataFrame) -> DataFrame:
    """``(entity_type, name, wordings, n_passages)``: one row per entity that is mentioned, with all its wordings in order."""
    wordings = (terms.filter("phrase is not null").groupBy("entity_type", normal_name("name").alias("name"))
                .agg(F.array_sort(F.collect_set(normal_name("phrase"))).alias("wordings")))
    return mentions.groupBy("entity_type", "name").agg(F.count(F.lit(1)).alias("n_passages")).join(wordings, ["entity_type", "name"])


def entity_relations_df(mentions: DataFrame) -> DataFrame:
    """``(edge_type, source_type, source, target_type, target)`` between entities that some passage mentions together.

    A passage has a bounded length, so it holds a bounded number of pairs. Passages that
    mention the same entities are taken once.
    """
    group = F.array_sort(F.collect_set(F.struct("entity_type", "name"))).alias("entities")
    groups = mentions.groupBy("text_id", "passage").agg(group).select("entities").distinct()
    pair = groups.select(F.explode("entities").alias("a"), "entities").select("a", F.explode("entities").alias("b"))
    edge = F.lit(None).cast("string")
    for source, relation, target in PATTERNS:
        edge = F.when((F.col("a.entity_type") == source) & (F.col("b.entity_type") == target), relation).otherwise(edge)
    return (pair.select(edge.alias("edge_type"), F.col("a.entity_type").alias("source_type"), F.col("a.name").alias("source"),
                        F.col("b.entity_type").alias("target_type"), F.col("b.name").alias("target"))
            .filter("edge_type is not null").distinct())


def product_entities_df(documents: DataFrame, products: DataFrame, mentions: DataFrame) -> DataFrame:
    """``(product_id, entity_type, name, n_documents)``: entities that a product's documents mention."""
    known = documents.join(products.select("product_id"), "product_id", "left_semi").select("text_id", "product_id")
    return (mentions.select("text_id", "entity_type", "name").distinct().join(known, "text_id")
            .groupBy("product_id", "entity_type", "name").agg(F.count(F.lit(1)).alias("n_documents")))


def entity_stats_df(products: DataFrame, links: DataFrame) -> DataFrame:
    """``(category, entity_type, name, n_products, n_documents, place)`` per category and, with a null category, over all.

    ``links`` is what ``product_entities_df`` returns. ``place`` counts from 1 within a category
    and type: most products first, then most documents, then by name. Products without a
    category count in the totals only.
    """
    category = F.when(~is_blank("category"), F.col("category"))
    rows = links.join(products.select("product_id", category.alias("category")), "product_id")
    counted = (rows.groupingSets([["category", "entity_type", "name"], ["entity_type", "name"]], "category", "entity_type", "name")
               .agg(F.count(F.lit(1)).alias("n_products"), F.sum("n_documents").alias("n_documents"),
                    F.grouping("category").alias("total")).filter("total = 1 or category is not null"))
    order = Window.partitionBy("total", "category", "entity_type").orderBy(F.desc("n_products"), F.desc("n_documents"), "name")
    return counted.withColumn("place", F.row_number().over(order)).drop("total")


# --------------------------------------------------------------------------- queries

def _mentions(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    documents = product_documents_df(read_table(spark, base_dir, "product_texts"))
    terms = read_table(spark, base_dir, "entity_terms")
    return documents, terms, cut(extract_entities_df(passages_df(documents), terms))


def extract_entities(spark: SparkSession, base_dir: str) -> DataFrame:
    """Entities that passages of articles, tickets and reviews mention."""
    return _mentions(spark, base_dir)[2]


def resolve_entities(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mentioned entities with their wordings merged under one name."""
    _, terms, mentions = _mentions(spark, base_dir)
    return resolve_entities_df(terms, mentions)


def product_entities(spark: SparkSession, base_dir: str) -> DataFrame:
    """Entities of each product, by way of its documents."""
    documents, _, mentions = _mentions(spark, base_dir)
    return product_entities_df(documents, read_table(spark, base_dir, "products"), mentions)


def entity_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many products share each feature, symptom and solution, per category and over all."""
    return entity_stats_df(read_table(spark, base_dir, "products"), product_entities(spark, base_dir))
