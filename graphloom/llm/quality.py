"""Quality rules for web text: a table of thresholds compiled into one projection.

A rule bounds the ratio of two measures of a text. All measures and rules are Spark
expressions on the row itself, so filtering needs neither a shuffle nor a user function.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Frequent function words of English, German, French and Spanish.
STOP_WORDS = ("the of and to in is was for that on with as at by from are this be it a "
              "der die das und ist von zu mit den ein eine auf für im nicht als auch es an dem "
              "le la les de des et est un une en que qui dans pour par sur au pas plus du "
              "el los las que y por con una se lo su para como del al no más o si").split()

#: (rule, measure, per, least, most): a text passes if least <= measure / per <= most; None leaves a side open.
THRESHOLDS = [
    ("word_length", "word_chars", "n_words", 2.0, 12.0),
    ("symbols", "n_symbols", "n_words", None, 0.25),
    ("exclamations", "n_exclamations", "n_words", None, 0.25),
    ("stop_words", "n_stop_words", "n_words", 0.04, None),
    ("repeated_lines", "n_dup_lines", "n_lines", None, 0.5),
]

#: Repeats are looked for in windows of so many words.
WINDOW = 8

WORD = r"[^\x20\x09-\x0D]+"


def measure(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with the counts that rules use, in columns that replace any of the same name.

    ``n_repeat_words`` counts the words in windows of eight words that occur twice or
    more in the text. Null and empty texts count zero everywhere.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    words = docs.select("*", F.regexp_extract_all(text, F.lit(WORD), F.lit(0)).alias("_words"),
                        F.filter(F.split(text, "\n", -1), lambda x: x.rlike(WORD)).alias("_lines"))
    hashed = words.withColumn("_hashes", F.transform("_words", lambda w: F.xxhash64(w)))
    n = F.size("_hashes")
    at = lambda i: F.xxhash64(*[F.get("_hashes", i + k) for k in range(WINDOW)])
    windows = hashed.withColumn("_windows", F.when(n >= WINDOW, F.transform(F.sequence(F.lit(0), n - WINDOW), at))
                                .otherwise(F.array().cast("array<bigint>")))
    # only texts with a repeat sort their windows to find where repeats are
    order = F.sort_array(F.transform("_windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    ordered = windows.withColumn("_order", F.when(F.size(F.array_distinct("_windows")) < F.size("_windows"), order))
    twice = F.filter("_order", lambda w, k: (w["h"] == F.get("_order", k + 1)["h"])
                     | ((k > 0) & (w["h"] == F.get("_order", F.greatest(k - 1, F.lit(0)))["h"])))
    repeats = ordered.withColumn("_at", F.sort_array(F.transform(twice, lambda w: w["i"])))
    covered = F.aggregate("_at", F.struct(F.lit(0).alias("n"), F.lit(-WINDOW).alias("last")),
                          lambda a, i: F.struct((a["n"] + F.least(F.lit(WINDOW), i - a["last"])).alias("n"), i.alias("last")),
                          lambda a: a["n"])
    counts = {
        "n_words": F.size("_words"),
        "word_chars": F.length(F.array_join("_words", "")),
        "n_symbols": F.regexp_count(text, F.lit(r"[#*$%&|<>]")),
        "n_exclamations": F.regexp_count(text, F.lit("!")),
        "n_stop_words": F.size(F.filter("_words", lambda w: F.lower(w).isin(STOP_WORDS))),
        "n_lines": F.size("_lines"),
        "n_dup_lines": F.size("_lines") - F.size(F.array_distinct("_lines")),
        "n_repeat_words": F.coalesce(covered, F.lit(0)),
    }
    return (repeats.withColumns({name: c.cast("long") for name, c in counts.items()})
            .drop("_words", "_lines", "_hashes", "_windows", "_order", "_at"))


def _within(name: str, per: str, least: float | None, most: float | None) -> Column:
    value, by = F.col(name), F.col(per)
    return (F.lit(True) if least is None else value >= least * by) & (F.lit(True) if most is None else value <= most * by)


def judge(docs: DataFrame, text_col: str = "text", thresholds: list[tuple] = THRESHOLDS, min_words: int = 20,
          max_repeated_percent: int = 30) -> DataFrame:
    """``docs`` with its measures, ``base_failed``, ``failed_rules`` and ``kept``.

    A text with fewer than ``min_words`` words or too large a share of repeated words
    fails before the thresholds count. Null and empty texts fail.
    """
    measured = measure(docs, text_col)
    base = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeated_percent * F.col("n_words"))
    failed = F.filter(F.array(*[F.when(~_within(*rule[1:]), rule[0]) for rule in thresholds]), lambda r: r.isNotNull())
    passed = reduce(lambda a, b: a & b, [_within(*rule[1:]) for rule in thresholds], ~base)
    return measured.withColumns({"base_failed": base, "failed_rules": failed, "kept": passed})


def keep_good_text(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that pass, with their own columns."""
    own = [F.col(f"`{c}`") for c in docs.columns]
    text = docs.select(F.struct(*own).alias("_row"), F.col(text_col).alias("_text"))
    # a filter on a row number isn't pushed below the measures, which would copy their expressions into it many times over
    judged = judge(text, "_text").withColumn("_nth", F.monotonically_increasing_id())
    return judged.filter(F.col("kept") & (F.col("_nth") >= 0)).select("_row.*")
