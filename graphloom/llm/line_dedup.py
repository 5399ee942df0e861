"""Repeated runs of lines, found by digests of the shortest runs that count.

How long a run must be is measured in words, so one line of prose is a run of its own,
while a single word between other neighbours is not. A run that occurs twice consists of
shortest runs that do: those that fall under the minimum without their first or without
their last line. Only these are digested and counted. The first occurrence of a run
stays, later ones go.

Matches are compared through the first place of each run, never pair by pair, so a
boilerplate line in a third of all documents costs one row for each place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from graphloom.llm.rows import whole_row
from graphloom.llm.skew import join_counted
from graphloom.operators.loop import cut


def _keyed(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``(_row, _text, _id, _hash)``: each row whole, its text, and a key that repeated rows share."""
    text, key = F.col(f"`{text_col}`"), F.col(f"`{id_col}`")
    return docs.select(whole_row(docs), text.alias("_text"), key.alias("_id"), F.xxhash64(F.coalesce(text, F.lit("")), key).alias("_hash"))


def _shortest_runs(lines: Column, min_words: int) -> Column:
    """``(run, own)`` for each shortest run of ``min_words`` words: its digest and the numbers of its lines."""
    def at(start: Column) -> Column:
        longest = F.least(F.lit(min_words), F.size(lines) - start)  # as each line has a word
        runs = F.transform(F.sequence(F.lit(1), longest), lambda n: F.slice(lines, start + 1, n))
        return F.transform(F.filter(runs, shortest), lambda run: F.struct(F.xxhash64(run["h"]).alias("run"), run["i"].alias("own")))

    def shortest(run: Column) -> Column:
        words = F.aggregate(run["words"], F.lit(0), lambda total, n: total + n)
        ends = F.greatest(F.get(run, F.lit(0))["words"], F.element_at(run, -1)["words"])
        return (words >= min_words) & (words - ends < min_words)

    return F.flatten(F.transform(lines, lambda _, i: at(i)))


def repeated_lines(docs: DataFrame, min_words: int = 2, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(_hash, gone)``: numbers of the lines to delete for each document that has any.

    Lines are what lies between line feeds; lines without a word take no part. A run of
    one or more lines with ``min_words`` or more words in all goes if its lines stand together
    in an earlier place too: in a smaller id (nulls last), or further up in the same text.
    """
    lines = F.filter(F.transform(F.split(F.coalesce("_text", F.lit("")), "\n", -1), lambda x, i: F.struct(
        F.xxhash64(x).alias("h"), i.alias("i"), F.regexp_count(x, F.lit(r"[^\x20\x09-\x0D]+")).alias("words"))), lambda x: x["words"] > 0)
    rows = cut(_keyed(docs, id_col, text_col).select("_id", "_hash", lines.alias("lines")))
    places = cut(rows.select("_id", "_hash", F.inline(_shortest_runs(F.col("lines"), min_words))))
    shared = cut(places.groupBy("run").agg(F.count(F.lit(1)).alias("n")).filter("n > 1"))
    place = F.struct(F.col("_id").isNull().alias("none"), "_id", "_hash", F.get("own", F.lit(0)).alias("line"))
    matched = cut(join_counted(places, shared, "run").select("_hash", "run", "own", place.alias("place")))
    first = cut(matched.groupBy("run").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("n")))
    return (join_counted(matched, first, "run").filter(F.col("place") > F.col("first"))
            .groupBy("_hash").agg(F.array_distinct(F.flatten(F.collect_list("own"))).alias("gone")))


def drop_repeated_lines(docs: DataFrame, min_words: int = 2, id_col: str = "doc_id", text_col: str = "text",
                        count_col: str | None = None) -> DataFrame:
    """``docs`` without the later copies of repeated runs; ``count_col`` adds the number of lines deleted.

    Texts without such runs, nulls included, stay as they are. Rows that repeat an id and its
    text count as one document. A document all of whose lines go keeps an empty text.
    """
    gone = repeated_lines(docs, min_words, id_col, text_col)
    joined = _keyed(docs, id_col, text_col).join(gone, "_hash", "left")
    left = F.array_join(F.filter(F.split("_text", "\n", -1), lambda x, i: ~F.array_contains("gone", i)), "\n")
    text = F.when(F.col("gone").isNull(), F.col("_text")).otherwise(left)
    own = [text.alias(c) if c == text_col else F.col(f"_row.`{c}`") for c in docs.columns if c != count_col]
    return joined.select(*own, *([F.coalesce(F.size("gone"), F.lit(0)).alias(count_col)] if count_col else []))
