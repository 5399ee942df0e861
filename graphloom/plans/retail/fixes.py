"""Fixes for open support tickets, from closed tickets with the same symptoms.

Tickets are compared by the set of symptoms they mention, not one by one: many
tickets share a set, so what is joined grows with the number of different sets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from graphloom.operators.loop import cut
from graphloom.plans.retail.entities import extract_entities_df, passages_df, product_documents_df
from graphloom.sources.tables import read_table, write_named


def _cases(asked: DataFrame, known: DataFrame, product: list[str]) -> DataFrame:
    """Closed tickets per set of symptoms asked for and solution; per product too if ``product`` names its column."""
    # one row per pair of sets, however many symptoms they share
    pairs = (asked.select(*product, "symptoms").distinct().withColumn("symptom", F.explode("symptoms"))
             .join(known.select(*product, F.col("symptoms").alias("seen")).distinct().withColumn("symptom", F.explode("seen")),
                   [*product, "symptom"]).drop("symptom").distinct())
    solved = (known.select(*product, F.col("symptoms").alias("seen"), F.explode("solutions").alias("solution"))
              .groupBy(*product, "seen", "solution").agg(F.count(F.lit(1)).alias("n")))
    return pairs.join(solved, [*product, "seen"]).groupBy(*product, "symptoms", "solution").agg(F.sum("n").alias("cases"))


def ticket_fixes_df(tickets: DataFrame, mentions: DataFrame, k: int = 3) -> tuple[DataFrame, DataFrame]:
    """The ``k`` best supported solutions per open ticket, and the open tickets without any.

    ``tickets`` has ``text_id``, ``status`` and ``product_id``; ``mentions`` has ``text_id``,
    ``entity_type`` and ``name``. A closed ticket speaks for the solutions it mentions if it shares
    a symptom with the open one. Cases about the same product count first, then all cases,
    then the name. Tickets that are neither 'Open' nor 'Closed' are left out.
    """
    names = lambda kind: F.array_sort(F.collect_set(F.when(F.col("entity_type") == kind, F.col("name"))))
    found = mentions.groupBy("text_id").agg(names("Symptom").alias("symptoms"), names("Solution").alias("solutions"))
    described = cut(tickets.filter(F.col("status").isin("Open", "Closed")).select("text_id", "status", "product_id")
                    .join(found, "text_id", "left"))
    asked = described.filter("status = 'Open' and size(symptoms) > 0").select("text_id", "product_id", "symptoms")
    known = described.filter("status = 'Closed' and size(symptoms) > 0 and size(solutions) > 0")
    same = _cases(asked, known, ["product_id"]).withColumnRenamed("cases", "same_product_cases")
    # tickets about one product with the same symptoms get the same fixes, so each such kind is ranked once
    kinds = (asked.select("product_id", "symptoms").distinct().join(_cases(asked, known, []), "symptoms")
             .join(same, ["product_id", "symptoms", "solution"], "left").fillna(0, ["same_product_cases"]))
    best = Window.partitionBy("product_id", "symptoms").orderBy(F.desc("same_product_cases"), F.desc("cases"), "solution")
    ranked = kinds.withColumn("fix_rank", F.row_number().over(best)).filter(F.col("fix_rank") <= k)
    ranked = ranked.withColumnsRenamed({"product_id": "about", "symptoms": "of"})
    fixes = cut(asked.join(ranked, (F.col("symptoms") == F.col("of")) & F.col("product_id").eqNullSafe(F.col("about")))
                .select(F.col("text_id").alias("ticket_id"), "fix_rank", "solution", "same_product_cases",
                        F.col("cases").alias("all_cases")))
    unsolved = (described.filter("status = 'Open'").select(F.col("text_id").alias("ticket_id"), "product_id", "symptoms")
                .join(fixes.select("ticket_id"), "ticket_id", "left_anti"))
    return fixes, unsolved


# --------------------------------------------------------------------------- queries

def ticket_fixes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Up to three fixes for each open ticket; writes ``tickets_without_fix`` for manual handling."""
    tickets = read_table(spark, base_dir, "product_texts").filter("source_type = 'ticket'")
    mentions = extract_entities_df(passages_df(product_documents_df(tickets)), read_table(spark, base_dir, "entity_terms"))
    fixes, unsolved = ticket_fixes_df(tickets, mentions)
    write_named(unsolved, "tickets_without_fix")
    return fixes
