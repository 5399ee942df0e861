"""Grouping words that differ by one letter, so that rare spellings lead to the usual one.

Letters are hashed to a few symbols. That leaves few possible edits: all words over the
symbols that are one edit away can be listed, and those that are the reduced form of a
counted word are joined. Two words one letter apart have reduced forms that are equal or one
edit apart, so no pair is missed; pairs that only look alike are taken out on the words
themselves.

Joins ask for a shuffle. Written words take few bytes and a neighbourhood has many rows for each
of them, so a broadcast chosen by file size would bring a large table to one machine.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from graphloom.llm.hashed_set import broadcast_set, may_contain
from graphloom.operators.loop import cut

RUN = "[A-Za-z\\u00C0-\\u00FF]+"
SYMBOLS = 8
BASE = 0x9E3779B97F4A7C15


def lower_ascii(text: Column) -> Column:
    """``text`` with A-Z in lower case and all other letters as they are."""
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(F.translate(text, upper, upper.lower()))


def letter_runs(docs: DataFrame, least: int = 1, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, run)``: every run of ``least`` or more letters of every text, in lower case (A-Z only)."""
    runs = docs.select(F.col(f"`{id_col}`").alias("id"),
                       F.explode(F.regexp_extract_all(F.col(f"`{text_col}`"), F.lit(RUN), F.lit(0))).alias("run"))
    return runs.filter(F.length("run") >= least).withColumn("run", lower_ascii(F.col("run")))


def _mixed(hashes: np.ndarray) -> np.ndarray:
    return (hashes ^ (hashes >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)


def reduced_forms(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``(own, near)`` for words of one length, given as rows of code points.

    ``own`` is each word's hash after its letters became symbols; each row of ``near`` has the
    hashes of that form and of all forms one symbol longer, shorter or different, without repeats.
    """
    count, size = words.shape
    symbols = words.astype(np.uint64) % np.uint64(SYMBOLS) + np.uint64(1)
    powers = np.cumprod(np.append(np.uint64(1), np.full(size, BASE, np.uint64)), dtype=np.uint64)
    sums = lambda power: np.hstack([np.zeros((count, 1), np.uint64), np.cumsum(symbols * power, axis=1, dtype=np.uint64)])
    low, high = sums(powers[:size]), sums(powers[1:])  # high: one place further on
    own = low[:, -1]
    without = low[:, :-1] + (low[:, -1:] - low[:, 1:]) * np.uint64(pow(BASE, -1, 1 << 64))
    gap = low + (high[:, -1:] - high)  # room for one symbol at each place
    near = [own[:, None], without]
    for symbol in range(1, SYMBOLS + 1):
        near += [own[:, None] + (np.uint64(symbol) - symbols) * powers[:size], gap + np.uint64(symbol) * powers]
    found = np.sort(np.hstack(near), axis=1)
    repeated = np.zeros(found.shape, bool)
    repeated[:, 1:] = found[:, 1:] == found[:, :-1]
    return _mixed(own), np.ma.array(_mixed(found), mask=repeated)


def _by_length(words: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """``(places, code points)`` of the words of each length, a bounded number of letters at a time."""
    lengths = np.array([len(w) for w in words])
    for size in np.unique(lengths).tolist():
        places = np.flatnonzero(lengths == size)
        step = max(1, 200_000 // (size * size))
        for at in range(0, len(places), step):
            part = places[at:at + step]
            text = "".join([words[i] for i in part])
            yield part, np.frombuffer(text.encode("utf-32-le"), np.uint32).reshape(len(part), size)


def _keyed(words: DataFrame) -> DataFrame:
    """``words`` with ``form``, the hash of each one's reduced form."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            forms = np.zeros(len(batch), np.uint64)
            for places, letters in _by_length(batch.column(0).to_pylist()):
                symbols = letters.astype(np.uint64) % np.uint64(SYMBOLS) + np.uint64(1)
                powers = np.cumprod(np.append(np.uint64(1), np.full(letters.shape[1] - 1, BASE, np.uint64)), dtype=np.uint64)
                forms[places] = _mixed((symbols * powers).sum(axis=1, dtype=np.uint64))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(forms.view(np.int64))], ["word", "n", "form"])

    return words.mapInArrow(run, "word string, n long, form long")


def _neighbourhoods(words: DataFrame, known) -> DataFrame:
    """``(word, n, form)`` for each form in a word's neighbourhood that some word may have."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for places, letters in _by_length(batch.column(0).to_pylist()):
                _, near = reduced_forms(letters)
                row, col = np.nonzero(may_contain(known.value, near.data) & ~near.mask)
                part = batch.take(pa.array(places[row]))
                yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), pa.array(near.data[row, col].view(np.int64))],
                                                 ["word", "n", "form"])

    return words.select("word", "n").mapInArrow(run, "word string, n long, form long")


def near_words(words: DataFrame) -> DataFrame:
    """``(word, n, other, other_n)``: all pairs of ``words`` (distinct ``word`` with count ``n``) one letter apart, both ways."""
    keyed = cut(_keyed(words.select("word", "n")))
    known = broadcast_set(keyed, F.col("form"))
    others = keyed.select("form", F.col("word").alias("other"), F.col("n").alias("other_n"))
    return _neighbourhoods(keyed, known).join(others.hint("merge"), "form").filter(F.levenshtein("word", "other", 1) == 1).drop("form")


def spelling_variants(words: DataFrame, ratio: int = 2) -> DataFrame:
    """``(word, form, root, n, n_near, form_n)`` of each of ``words``, which has distinct words with their counts ``n``.

    Two words are near if one inserted, deleted or replaced letter turns one into the other.
    A word's form is its near word of largest count, the smaller one of equals, if that is at
    least ``ratio`` times its own; ``root`` follows forms to the last. Words without near words
    have null ``form`` and ``form_n``, 0 ``n_near`` and themselves as ``root``. No words, no rows.
    """
    best = F.min(F.struct((-F.col("other_n")).alias("minus"), "other")).alias("best")
    near = near_words(words).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), best)
    usual = -F.col("best.minus") >= F.col("n") * ratio
    found = cut(words.select("word", "n").join(near.hint("merge"), "word", "left").select(
        "word", F.when(usual, F.col("best.other")).alias("form"), "n", F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"),
        F.when(usual, -F.col("best.minus")).alias("form_n")))
    # counts rise along the way from a word to its root, so there are no circles; each round doubles the steps taken
    ways = found.filter("form is not null").select("word", F.col("form").alias("root"))
    while True:
        further = ways.select(F.col("word").alias("root"), F.col("root").alias("next"))
        ways = cut(ways.join(further.hint("merge"), "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
        if not ways.filter("moved").limit(1).count():
            break
        ways = ways.drop("moved")
    return (found.join(ways.drop("moved").hint("merge"), "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))
