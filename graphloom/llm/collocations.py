"""Phrases whose words occur together more often than their parts would suggest.

Counting the text of every phrase would shuffle the corpus several times over. Instead each
task turns words into hashes and takes the fingerprint of every run of words from prefix sums
of a polynomial (Rabin and Karp). Fingerprints are counted from short to long: a phrase can't
be frequent if one of its halves without the first or last word isn't, so only few of the
longer ones are shuffled. Two phrases may share a fingerprint, which can only raise a count.
The places whose fingerprints are frequent are therefore read again in the text, and the
phrases found there are counted as text. Nothing else is ever made into strings.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from graphloom.llm.hashed_set import broadcast_set, may_contain
from graphloom.operators.loop import cut

BREAKS = b".,;:!?\x0b\x0c\r\t"
TO_BREAKS = bytes.maketrans(BREAKS, b"\n" * (len(BREAKS) - 1) + b" ")

BASE = 0x9E3779B97F4A7C15  # odd, so that it has an inverse modulo 2**64
COUNTED = np.uint64(0xFFFFFFFFFF000000)  # the bits of a fingerprint that are shuffled; the zeros compress well
SLICE = 1 << 20  # bytes of text that a task hashes at a time; a longer text makes a longer slice


class Polynomial:
    """Hashes of runs of values: differences of prefix sums, moved to a common power of the base."""

    def __init__(self) -> None:
        self._grow(0)

    def _grow(self, n: int) -> None:
        powers = lambda x: np.cumprod(np.append(np.uint64(1), np.full(n, x, np.uint64)), dtype=np.uint64)
        self.up, self.down = powers(BASE), powers(pow(BASE, -1, 1 << 64))

    def __call__(self, values: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        if len(self.up) < len(values) + 1:
            self._grow(len(values) * 5 // 4)
        sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * self.up[:len(values)], out=sums[1:])
        found = (sums[end] - sums[start]) * self.down[start]
        return (found ^ (found >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)


def runs(words: np.ndarray, piece: np.ndarray, longest: int, seed: int, hashes: Polynomial,
         frequent: list[np.ndarray]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """``(first word, fingerprint)`` of the runs of 1 to ``longest`` words in one piece.

    Of runs of two words or more only those both of whose parts of one word less may be frequent.
    """
    at = np.arange(len(words))
    found = words ^ np.uint64(seed)
    yield at, found
    for n in range(2, longest + 1):
        good = np.zeros(len(words) + 1, bool)
        good[at] = may_contain(frequent[n - 2], found)
        at = np.flatnonzero(good[:-1] & good[1:])
        at = at[piece[at] == piece[np.minimum(at + n - 1, len(piece) - 1)]]
        at = at[at + n <= len(words)]
        found = hashes(words, at, at + n) ^ np.uint64(seed)
        yield at, found


class Slice:
    """The words of some texts of one language, in lower case (A-Z only)."""

    def __init__(self, texts: list[str], hashes: Polynomial):
        self.text = "\n".join(texts).encode().lower().translate(TO_BREAKS)
        self.bytes = np.frombuffer(self.text, np.uint8)
        breaks = self.bytes == 10
        inside = (self.bytes != 32) & ~breaks
        edges = np.flatnonzero(np.diff(inside, prepend=False, append=False))
        self.start, self.end = edges[::2], edges[1::2]
        self.piece = np.cumsum(breaks, dtype=np.int32)[self.start]
        self.words = hashes(self.bytes + np.uint64(1), self.start, self.end)

    def numbered(self) -> np.ndarray:
        """A number for each word that only equal words share: each is compared with the first one of its hash."""
        _, first, number = np.unique(self.words, return_index=True, return_inverse=True)
        length = self.end - self.start
        like = first[number]
        ends = np.cumsum(length)
        place = np.arange(ends[-1] if len(ends) else 0) - np.repeat(ends - length, length)
        other = np.minimum(place + np.repeat(self.start[like], length), len(self.bytes) - 1)
        differs = self.bytes[place + np.repeat(self.start, length)] != self.bytes[other]
        odd = length != length[like]
        if len(ends):
            odd |= np.logical_or.reduceat(differs, ends - length)
        known: dict[bytes, int] = {}
        for i in np.flatnonzero(odd).tolist():
            number[i] = known.setdefault(self.text[self.start[i]:self.end[i]], len(first) + len(known))
        return number

    def phrases(self, number: np.ndarray, n: int, at: np.ndarray) -> tuple[list[bytes], np.ndarray]:
        """The distinct texts of the runs of ``n`` words at ``at``, with their counts."""
        key = number[at]
        for k in range(1, n):
            if k > 1:
                key = np.unique(key, return_inverse=True)[1]
            key = key * (len(number) + 1) + number[at + k]
        _, first, count = np.unique(key, return_index=True, return_counts=True)
        first = at[first]
        spans = [list(zip(self.start[first + k].tolist(), self.end[first + k].tolist())) for k in range(n)]
        return [b" ".join([self.text[a:b] for a, b in own]) for own in zip(*spans)], count


def _slices(batches: Iterator[pa.RecordBatch], hashes: Polynomial) -> Iterator[tuple[str, Slice]]:
    """Texts of one language at a time, about ``SLICE`` bytes together."""
    held: dict[str, list] = {}
    for batch in batches:
        for at in range(0, len(batch), 256):
            part = batch.slice(at, 256)
            for lang, text in zip(part.column(0).to_pylist(), part.column(1).to_pylist()):
                own = held.setdefault(lang, [0])
                own.append(text or "")
                own[0] += len(text or "") + 1
                if own[0] > SLICE:
                    yield lang, Slice(held.pop(lang)[1:], hashes)
    for lang, own in held.items():
        yield lang, Slice(own[1:], hashes)


def _seed(lang: str) -> int:
    return int.from_bytes(hashlib.blake2b(lang.encode(), digest_size=8).digest(), "little")


def _frequent(texts: DataFrame, n: int, least: int, frequent: list) -> DataFrame:
    """The first 40 bits of the fingerprints of runs of ``n`` words that are counted ``least`` times or more."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = Polynomial()
        known = [b.value for b in frequent]
        for lang, own in _slices(batches, hashes):
            for _, found in runs(own.words, own.piece, n, _seed(lang), hashes, known):
                pass
            found, count = np.unique(found & COUNTED, return_counts=True)
            for at in range(0, len(found), 1 << 16):
                yield pa.RecordBatch.from_arrays([pa.array(found[at:at + (1 << 16)].view(np.int64)),
                                                  pa.array(count[at:at + (1 << 16)], pa.int64())], ["print", "n"])

    return texts.mapInArrow(run, "print long, n long").groupBy("print").agg(F.sum("n").alias("n")).filter(F.col("n") >= least)


def _read_again(texts: DataFrame, longest: int, frequent: list) -> DataFrame:
    """``(lang, size, phrase, n)``: the phrases that stand where a fingerprint is frequent, counted as text.

    The number of all words of a language comes as the phrase of size 0.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = Polynomial()
        known = [b.value for b in frequent]
        for lang, own in _slices(batches, hashes):
            number = own.numbered()
            found = [(0, [b""], [len(number)])]
            for n, (at, prints) in enumerate(runs(own.words, own.piece, longest, _seed(lang), hashes, known), 1):
                found.append((n, *own.phrases(number, n, at[may_contain(known[n - 1], prints)])))
            for n, phrases, counts in found:
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(phrases), pa.string()), pa.array([n] * len(phrases), pa.int32()),
                     pa.array(phrases, pa.binary()).cast(pa.string()), pa.array(counts, pa.int64())],
                    ["lang", "size", "phrase", "n"])

    return (texts.mapInArrow(run, "lang string, size int, phrase string, n long")
            .groupBy("lang", "size", "phrase").agg(F.sum("n").alias("n")))


def _part(words: Column, start: int, n: Column | int) -> Column:
    return F.array_join(F.slice(words, start, n), " ")


def frequent_phrases(docs: DataFrame, longest: int = 4, least: int = 30, lang_col: str = "lang", text_col: str = "text") -> DataFrame:
    """``(lang, size, phrase, n)`` of all words and phrases of up to ``longest`` words with ``least`` occurrences or more.

    A row of size 0 with an empty phrase holds the number of all words of a language.
    """
    texts = docs.select(F.coalesce(F.col(f"`{lang_col}`"), F.lit("und")).alias("lang"), F.col(f"`{text_col}`").alias("text"))
    frequent: list = []
    for n in range(1, longest + 1):
        frequent.append(broadcast_set(_frequent(texts, n, least, frequent), F.col("print")))
    found = cut(_read_again(texts, longest, frequent).filter((F.col("n") >= least) | (F.col("size") == 0)))
    for b in frequent:
        b.destroy()
    return found


def collocations(docs: DataFrame, top: int = 2000, longest: int = 4, least: int = 30, lang_col: str = "lang",
                 text_col: str = "text") -> DataFrame:
    """``(lang, rank, phrase, a, l, r, n, score)``: each language's ``top`` phrases of 2 to ``longest`` words.

    A phrase occurs ``a`` times and is cut in two parts that occur ``l`` and ``r`` times; its score
    is ``2000000 * a / (l + r)`` rounded down, at the cut where that is lowest, the first of equal
    ones. Phrases inside a longer one that occurs at least 0.8 times as often are left out. ``n``
    is the number of words of the language. Ties in rank go to the more frequent phrase, then to
    the smaller in byte order. Null texts count as empty and a null language as ``und``; repeated
    rows count each time; other columns are not read. An empty table gives an empty result.
    """
    counted = frequent_phrases(docs, longest, least, lang_col, text_col)
    words = F.split("phrase", " ")
    parts = counted.filter("size > 0").select("lang", F.col("phrase").alias("part"), F.col("n").alias("part_n"))
    phrases = counted.filter("size > 1").select("lang", "phrase", "size", F.col("n").alias("a"))

    cuts = phrases.select("*", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k"))
    left = cuts.withColumn("part", _part(words, 1, F.col("k"))).join(parts, ["lang", "part"]).withColumnRenamed("part_n", "l").drop("part")
    rest = F.array_join(F.slice(words, F.col("k") + 1, F.col("size") - F.col("k")), " ")
    both = left.withColumn("part", rest).join(parts, ["lang", "part"]).withColumnRenamed("part_n", "r").drop("part")
    exact = lambda c: F.col(c).cast("decimal(20,0)")
    score = F.expr("cast(2000000 * cast(a as decimal(20,0)) div (cast(l as decimal(20,0)) + r) as bigint)")
    scored = (both.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut")))

    inner = F.flatten(F.transform(F.sequence(F.lit(2), F.col("size") - 1), lambda n: F.transform(
        F.sequence(F.lit(1), F.col("size") - n + 1), lambda i: F.array_join(F.slice(words, i, n), " "))))
    inside = (phrases.filter("size > 2").select("lang", F.explode(F.array_distinct(inner)).alias("phrase"), F.col("a").alias("longer"))
              .groupBy("lang", "phrase").agg(F.max("longer").alias("longer")))
    kept = (scored.join(inside, ["lang", "phrase"], "left")
            .filter(F.col("longer").isNull() | (100 * exact("longer") < 80 * exact("a"))))

    rank = lambda *keys: F.row_number().over(Window.partitionBy(*keys).orderBy(F.desc("cut.score"), F.desc("a"), "phrase"))
    # each share of a language's phrases is cut to the best ones first, so that one task never ranks them all
    shares = kept.withColumn("rank", rank("lang", F.pmod(F.xxhash64("phrase"), F.lit(64)))).filter(F.col("rank") <= top)
    best = shares.withColumn("rank", rank("lang")).filter(F.col("rank") <= top)
    totals = counted.filter("size = 0").select("lang", "n")
    return best.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
