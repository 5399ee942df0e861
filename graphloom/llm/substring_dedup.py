"""Removal of byte strings that occur more than once in a corpus.

Every string of ``least`` bytes has an anchor: the smallest hash of the 32-byte strings in
it. Equal strings have equal anchors, so grouping by anchor brings all copies of a string
together, while anchors that occur once, most of them, are dropped before any text moves.

A group of snippets is searched through an enhanced suffix array: its suffixes in order,
the length of the prefix that each shares with the one before, and what stands to the left
of each. A scan with a stack turns the shared prefixes into a tree of intervals; an
interval is a repeated string with all its places. A string whose places all continue to
the left in the same way is part of a longer one, so only suffixes with differing left
neighbours are sorted at all.

A passage in a large share of all documents gives its anchor more snippets than a task
should hold. The strings of such an anchor are counted by their digests instead, which
sums up copies before they are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from graphloom.llm.skew import join_counted
from graphloom.operators.loop import cut

GRAM = 32
#: Snippets of one anchor that a task searches together; the strings of a more frequent anchor are counted.
CROWD = 2000
#: Bytes of text that a task works on at a time.
BLOCK = 4_000_000
_BASE = 0x9E3779B97F4A7C15
_VALUES = np.random.default_rng(20).integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)


def window_hashes(text: np.ndarray, n: int) -> np.ndarray:
    """Hash of the ``n`` bytes from each position on, put together from hashes of powers of two."""
    power, size = _VALUES[text], 1
    out, done = np.zeros(len(text) + 1, np.uint64), 0
    while True:
        if n & size:
            count = len(text) - done - size + 1
            if count <= 0:
                return np.zeros(0, np.uint64)
            out = out[:count] * np.uint64(pow(_BASE, size, 2**64)) + power[done:done + count]
            done += size
        if done == n:
            return out
        power = power[:-size] * np.uint64(pow(_BASE, size, 2**64)) + power[size:]
        size *= 2


def anchor_runs(texts: list[bytes], least: int) -> tuple[np.ndarray, ...]:
    """``(text, anchor, first, last, times)``: windows ``first <= start < last`` of a text with the same anchor in a row.

    ``times`` is 2 if the anchor moves on within the run, as it does where text repeats itself at once.
    """
    text = np.frombuffer(b"".join(texts), np.uint8)
    ends = np.cumsum([len(t) for t in texts])
    span = least - GRAM + 1
    if len(text) < least:
        return tuple(np.zeros(0, t) for t in (np.int64, np.uint64, np.int64, np.int64, np.int64))
    grams = window_hashes(text, GRAM)
    grams = (grams ^ grams >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    # the upper half orders the hashes, the lower half is the place, so the leftmost of equal ones is found
    placed = grams >> np.uint64(32) << np.uint64(32) | np.arange(len(grams), dtype=np.uint64)
    rows = np.append(placed, np.full(-len(grams) % span, 2**64 - 1, np.uint64)).reshape(-1, span)
    before = np.minimum.accumulate(rows, 1).ravel()
    after = np.minimum.accumulate(rows[:, ::-1], 1)[:, ::-1].ravel()
    n = len(text) - least + 1
    at = (np.minimum(after[:n], before[span - 1:span - 1 + n]) & np.uint64(2**32 - 1)).astype(np.int64)
    anchors = grams[at]
    owner = np.repeat(np.arange(len(texts)), [len(t) for t in texts])
    inside = owner[:n] == owner[least - 1:]
    change = np.append(True, (anchors[1:] != anchors[:-1]) | (owner[1:n] != owner[:n - 1]) | (inside[1:] != inside[:-1]))
    first = np.flatnonzero(change)
    last = np.append(first[1:], n)
    first, last = first[inside[first]], last[inside[first]]
    base = np.append(0, ends)[owner[first]]
    return owner[first], anchors[first], first - base, last - base, 1 + (at[first] != at[last - 1])


def repeat_intervals(shared: list[int], least: int) -> Iterator[tuple[int, int, int]]:
    """``(length, low, high)`` of each common-prefix interval of at least ``least``; ``shared[i]`` belongs to ``i - 1`` and ``i``.

    Suffixes ``low`` to ``high`` are all the places of one string of that length. Inner intervals come first.
    """
    stack: list[tuple[int, int]] = []
    for i, length in enumerate([*shared[1:], 0], 1):
        low = i - 1
        while stack and stack[-1][0] > length:
            inner, low = stack.pop()
            yield inner, low, i
        if length >= least and (not stack or stack[-1][0] < length):
            stack.append((length, low))


def _shared(a: bytes, b: bytes, least: int) -> int:
    if a[:least] != b[:least]:
        return 0
    low, high = least, min(len(a), len(b))
    while low < high:
        middle = (low + high + 1) // 2
        low, high = (middle, high) if a[least:middle] == b[least:middle] else (low, middle - 1)
    return low


def repeated_parts(snippets: list[bytes], least: int) -> list[list[tuple[int, int]]]:
    """For each snippet the ranges covered by strings of ``least`` bytes that start anywhere else in the snippets."""
    copies: dict[bytes, list[int]] = {}
    for i, snippet in enumerate(snippets):
        copies.setdefault(snippet, []).append(i)
    texts = list(copies)
    sizes = np.array([len(t) for t in texts])
    offsets = np.cumsum(sizes) - sizes
    hashes = window_hashes(np.frombuffer(b"".join(texts), np.uint8), least)
    counts = sizes - least + 1
    owner = np.repeat(np.arange(len(texts)), counts)
    starts = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
    order = np.argsort(hashes[starts + offsets[owner]], kind="stable")
    ranked = hashes[starts + offsets[owner]][order]
    new = np.append(True, ranked[1:] != ranked[:-1])
    kind = np.empty(len(order), np.int64)
    kind[order] = np.cumsum(new) - 1
    # what stands to the left of each window: the kind of the window before it, or nothing at a snippet's start
    left = np.where(starts > 0, np.append(-1, kind[:-1]), -1 - np.arange(len(kind)))[order]
    first = np.flatnonzero(new)
    n = np.diff(np.append(first, len(order)))
    alike = (np.minimum.reduceat(left, first) == np.maximum.reduceat(left, first)) & (left[first] >= 0)
    # suffixes are cut at twice the length, so periodic text stays small; a start at each multiple of it carries on
    again = np.logical_or.reduceat(starts[order] % least == 0, first)
    chosen = order[np.repeat((n > 1) & (again | ~alike), n)]
    suffixes = [(texts[i][s:s + 2 * least], i, s) for i, s in zip(owner[chosen].tolist(), starts[chosen].tolist())]
    suffixes.sort()
    longest = np.zeros(len(suffixes), np.int64)
    shared = [0, *(_shared(a[0], b[0], least) for a, b in zip(suffixes, suffixes[1:]))]
    for length, low, high in repeat_intervals(shared, least):
        np.maximum(longest[low:high], length, out=longest[low:high])
    parts: list[list[tuple[int, int]]] = [[] for _ in texts]
    for (_, i, start), length in zip(suffixes, longest.tolist()):
        if length:
            parts[i].append((start, start + length))
    out: list[list[tuple[int, int]]] = [[] for _ in snippets]
    for i, places in enumerate(copies.values()):
        for place in places:
            out[place] = [(0, len(texts[i]))] if len(places) > 1 else parts[i]
    return out


def merge_spans(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Maximal runs of overlapping or touching ranges."""
    out: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = out[-1][0], max(end, out[-1][1])
        else:
            out.append((start, end))
    return out


def remove_repeats(docs: DataFrame, least: int = 200, id_col: str = "doc_id", text_col: str = "text",
                   crowd: int = CROWD) -> DataFrame:
    """``(id, n_bytes, spans, kept)`` of every row: the removed byte ranges and the remaining bytes.

    A byte goes when a string of ``least`` bytes that covers it also starts anywhere else,
    in another document or the same; strings are judged on the input. So all copies of a
    repeated string go. Null texts count as empty. Repeated rows are copies of each other.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    text = F.encode(F.coalesce(F.col(f"`{text_col}`"), F.lit("")), "utf-8")
    keyed = docs.select(F.xxhash64(F.col(f"`{id_col}`"), text).alias("key"), F.col(f"`{id_col}`").alias("id"), text.alias("text"))

    def find_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, texts, size = [], [], 0
            for i in range(len(batch)):
                keys.append(batch.column(0)[i].as_py())
                texts.append(batch.column(1)[i].as_py())
                size += len(texts[-1])
                if size > BLOCK or i == len(batch) - 1:
                    own, anchors, first, last, times = anchor_runs(texts, least)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.array(keys, np.int64)[own]), pa.array(anchors.view(np.int64)),
                         *(pa.array(x.astype(np.int32)) for x in (first, last, times))], ["key", "anchor", "first", "last", "times"])
                    keys, texts, size = [], [], 0

    runs = cut(keyed.select("key", "text").mapInArrow(find_anchors, "key long, anchor long, first int, last int, times int"))
    repeated = cut(runs.groupBy("anchor").agg(F.sum("times").alias("n")).filter("n > 1"))
    wanted = cut(join_counted(runs, repeated, "anchor")
                 .groupBy("key", (F.col("n") > crowd).alias("crowded"))
                 .agg(F.collect_list(F.struct("anchor", "first", "last")).alias("runs")))

    def take_snippets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                key, text, runs = (batch.column(c)[i].as_py() for c in range(3))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([r["anchor"] for r in runs]), pa.array([key] * len(runs), pa.int64()),
                     pa.array([r["first"] for r in runs], pa.int32()),
                     pa.array([text[r["first"]:r["last"] + least - 1] for r in runs], pa.binary())],
                    ["anchor", "key", "first", "snippet"])

    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    snippets = (keyed.select("key", "text").join(wanted.filter("not crowded").select("key", "runs"), "key")
                .mapInArrow(take_snippets, "anchor long, key long, first int, snippet binary")
                .repartition(parts, "anchor").sortWithinPartitions("anchor"))

    def find_repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: list[tuple] = []
        size, last = 0, None

        def found() -> pa.RecordBatch:
            spans = [(key, first + a, first + b) for (key, first, _), own in
                     zip(rows, repeated_parts([r[2] for r in rows], least)) for a, b in merge_spans(own)]
            return pa.RecordBatch.from_arrays([pa.array([s[i] for s in spans], t) for i, t in
                                               enumerate((pa.int64(), pa.int32(), pa.int32()))], ["key", "start", "end"])

        for batch in batches:
            for anchor, *row in zip(*(batch.column(i).to_pylist() for i in range(4))):
                if anchor != last and size > BLOCK // 2:
                    yield found()
                    rows, size = [], 0
                last = anchor
                rows.append(row)
                size += len(row[2])
        if rows:
            yield found()

    def take_strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                snippet, copies, key, first = (batch.column(c)[i].as_py() for c in range(4))
                n = len(snippet) - least + 1
                yield pa.RecordBatch.from_arrays(
                    [pa.array([blake2b(snippet[s:s + least], digest_size=16).digest() for s in range(n)], pa.binary()),
                     pa.array([copies] * n, pa.int64()), pa.array([key] * n, pa.int64()),
                     pa.array(range(first, first + n), pa.int32())], ["string", "copies", "key", "start"])

    crowded = cut(keyed.select("key", "text").join(wanted.filter("crowded").select("key", "runs"), "key")
                  .mapInArrow(take_snippets, "anchor long, key long, first int, snippet binary")
                  .select("key", "first", "snippet", F.unhex(F.sha2("snippet", 256)).alias("digest")))
    # equal snippets go as a whole; each of them is taken apart once, for those that share only some of its strings
    alike = cut(crowded.groupBy("digest", "snippet").agg(F.count(F.lit(1)).alias("n"), F.min("key").alias("key"),
                                                         F.min("first").alias("first")))
    whole = join_counted(crowded.select("digest", "key", "first", F.octet_length("snippet").alias("length")),
                         alike.filter("n > 1").select("digest", "n"), "digest")
    strings = cut(alike.select("snippet", "n", "key", "first")
                  .mapInArrow(take_strings, "string binary, copies long, key long, start int"))
    copied = cut(strings.groupBy("string").agg(F.sum("copies").alias("n")).filter("n > 1"))
    single = join_counted(strings.filter("copies = 1"), copied, "string")
    counted = (whole.select("key", F.col("first").alias("start"), (F.col("first") + F.col("length")).alias("end"))
               .unionByName(single.select("key", "start", (F.col("start") + least).alias("end"))))
    spans = cut(snippets.mapInArrow(find_repeats, "key long, start int, end int").unionByName(counted))
    spans = spans.groupBy("key").agg(F.collect_list(F.struct("start", "end")).alias("spans"))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, merged, kept = batch.column(1), [], []
            for text, spans in zip(texts, batch.column(2).to_pylist()):
                merged.append(merge_spans([(s["start"], s["end"]) for s in spans or []]))
                text, at, left = text.as_py(), 0, []
                for start, end in merged[-1]:
                    left.append(text[at:start])
                    at = end
                kept.append(b"".join([*left, text[at:]]))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([len(t.as_py()) for t in texts], pa.int64()),
                 pa.array([[{"start": a, "end": b} for a, b in m] for m in merged],
                          pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))), pa.array(kept, pa.binary())],
                ["id", "n_bytes", "spans", "kept"])

    return keyed.join(spans, "key", "left").select("id", "text", "spans").mapInArrow(
        remove, f"id {kind}, n_bytes long, spans array<struct<start: int, end: int>>, kept binary")
