"""Exact duplicates by merging sorted runs of digests in a tree.

Every task turns its documents into a run: one entry for each digest, with the
smallest identifier and the number of copies. Runs are merged ``fan_in`` at a time
in rounds, and each level is kept. The answers then travel back down the same tree.
A text that makes up a third of the corpus is one entry in each run, so no task
ever gathers its copies, neither on the way up nor on the way down.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from graphloom.llm.rows import whole_row
from graphloom.operators.loop import cut


def normal_text(text: Column) -> Column:
    """Text with each run of white space as one space; null counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def _digest(text: Column) -> Column:
    return F.unhex(F.sha2(normal_text(text), 256))


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", fan_in: int = 8) -> DataFrame:
    """``(id, keep_id, group_size, kept, digest)`` of every row.

    Texts are equal when they are identical after ``normal_text``; the row with
    the smallest id stays. Null ids rank last. Of rows that repeat an id and its text
    exactly one is marked as kept. An empty table gives an empty result.
    """
    rows = cut(docs.select(F.col(id_col).alias("id"), _digest(F.col(text_col)).alias("digest"),
                           F.spark_partition_id().alias("run"), F.monotonically_increasing_id().alias("row"))
               .sortWithinPartitions("digest"))
    first = F.struct(F.col("id").isNull().alias("none"), "id", "row")
    levels = [cut(rows.groupBy("run", "digest").agg(F.min(first).alias("least"), F.count(F.lit(1)).alias("copies")))]
    runs = (rows.agg(F.max("run")).first()[0] or 0) + 1
    while runs > 1:
        merged = (levels[-1].withColumn("run", F.floor(F.col("run") / fan_in).cast("int")).groupBy("run", "digest")
                  .agg(F.min("least").alias("least"), F.sum("copies").alias("copies")))
        levels.append(cut(merged))
        runs = -(-runs // fan_in)
    answer = levels.pop()
    while levels:
        own = levels.pop().select("run", "digest", F.floor(F.col("run") / fan_in).cast("int").alias("parent"))
        answer = (own.join(answer.withColumnRenamed("run", "parent"), ["parent", "digest"])
                  .select("run", "digest", "least", "copies"))
    return rows.join(answer, ["run", "digest"]).select(
        "id", F.col("least.id").alias("keep_id"), F.col("copies").alias("group_size"),
        (F.col("row") == F.col("least.row")).alias("kept"), "digest")


def drop_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that stay, with all their columns."""
    kept = exact_duplicates(docs, id_col, text_col).filter("kept").select(
        F.coalesce(F.col("id").cast("string"), F.lit("")).alias("_id"), F.col("digest").alias("_digest"))
    key = F.coalesce(F.col(f"`{id_col}`").cast("string"), F.lit(""))
    keyed = docs.select(whole_row(docs), key.alias("_id"), _digest(F.col(f"`{text_col}`")).alias("_digest"))
    # rows that repeat an id and its text share a key; the join has already put them side by side
    nth = F.row_number().over(Window.partitionBy("_id", "_digest").orderBy("_id", "_digest"))
    return keyed.join(kept, ["_id", "_digest"], "left_semi").withColumn("_nth", nth).filter("_nth = 1").select("_row.*")
