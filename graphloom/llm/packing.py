"""Packing documents into sequences of a fixed number of tokens.

How well documents fit together depends on their lengths alone, and there are no
more lengths than tokens in a sequence. So the packing is planned on the
histogram of lengths, whose size no corpus changes:

1. Patterns of two to four lengths that fill a sequence are enumerated.
2. Non-negative least squares finds how often to use each so that together they
   use up the histogram; the counts are rounded down.
3. What is left is packed by best fit, one pattern for all documents of the same
   lengths at a time.

A plan is a table of runs: the documents of one length with ranks from ``first``
on lie in the sequences from ``sequence`` on, at ``offset``. Every document finds
its place by its length and its rank among the documents of that length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from graphloom.llm.tokens import encoder
from graphloom.operators.loop import cut

#: Tokens a pattern may leave free.
SLACK = 2


def enumerate_patterns(counts: np.ndarray, choices: int = 5) -> np.ndarray:
    """Patterns as rows of four lengths, zeros for none, that fill a sequence but for ``SLACK`` tokens.

    ``counts[n]`` documents have ``n`` tokens. The longest member runs over all
    lengths; the next ones over evenly spaced documents that still fit; the last is
    the longest length that fits.
    """
    size = len(counts) - 1
    present = np.flatnonzero(counts)
    present = present[present > 0]
    fitting = np.zeros(size + 1, np.int64)  # the longest present length up to n
    fitting[present] = present
    fitting = np.maximum.accumulate(fitting)
    found = []
    heads = present[:, None]
    for members in (2, 3, 4):
        rows = heads
        room = size - rows.sum(1)
        last = fitting[np.clip(room, 0, size)]
        full = np.column_stack([rows, last, np.zeros((len(rows), 4 - members), np.int64)])
        found.append(full[(last > 0) & (room - last <= SLACK)])
        if members < 4:
            below = np.cumsum(counts)[np.clip(room, 0, size)]  # documents that still fit
            picks = np.searchsorted(np.cumsum(counts), below[:, None] * (np.arange(choices) + 0.5) / choices)
            heads = np.column_stack([np.repeat(rows, choices, 0), np.clip(picks, 0, size).ravel()])
            heads = heads[(heads[:, -1] > 0) & (heads.sum(1) < size) & (counts[heads[:, -1]] > 0)]
            choices = max(2, choices // 4)
    return np.unique(np.sort(np.concatenate(found), 1)[:, ::-1], axis=0) if found else np.zeros((0, 4), np.int64)


def fit_repeats(patterns: np.ndarray, counts: np.ndarray, rounds: int = 150) -> np.ndarray:
    """Repeats ``x >= 0`` of the patterns that minimise the squared distance to the histogram.

    Multiplicative updates keep ``x`` non-negative and never raise the distance.
    """
    target = counts.astype(float)
    target[0] = 0
    wanted = target[patterns].sum(1)
    x = np.full(len(patterns), target.sum() / max(1, 3 * len(patterns)))
    for _ in range(rounds):
        used = np.bincount(patterns.ravel(), np.repeat(x, patterns.shape[1]), len(counts))
        used[0] = 0
        x *= wanted / np.maximum(used[patterns].sum(1), 1e-12)
    return x


def plan_packing(counts: np.ndarray) -> np.ndarray:
    """Runs ``(length, first, last, sequence, repeats, offset)`` that place every document of the histogram.

    The document of a length with rank ``r``, ``first <= r < last``, goes to
    sequence ``sequence + (r - first) % repeats`` at ``offset`` plus ``length`` for
    each time ``repeats`` documents went before it.
    """
    size = len(counts) - 1
    left, used = counts.astype(np.int64).copy(), np.zeros(size + 1, np.int64)
    runs: list[tuple] = []
    sequence = 0

    def place(parts: list[tuple[int, int]], repeats: int) -> None:
        nonlocal sequence
        offset = 0
        for length, copies in parts:
            n = copies * repeats
            runs.append((length, used[length], used[length] + n, sequence, repeats, offset))
            used[length] += n
            left[length] -= n
            offset += copies * length
        sequence += repeats

    patterns = enumerate_patterns(counts)
    if len(patterns):
        x = np.floor(fit_repeats(patterns, counts)).astype(np.int64)
        for i in np.argsort(-x, kind="stable"):
            if x[i] < 1:
                break
            parts = [(int(n), int(c)) for n, c in zip(*np.unique(patterns[i][patterns[i] > 0], return_counts=True))]
            repeats = min(int(x[i]), *(int(left[n]) // c for n, c in parts))
            if repeats:
                place(parts[::-1], repeats)
    lengths = [int(n) for n in np.flatnonzero(left) if n]
    while lengths:
        parts, room, at = [], size, len(lengths) - 1
        while at >= 0:
            n = lengths[at]
            if n <= room:
                copies = min(room // n, int(left[n]))
                parts.append((n, copies))
                room -= copies * n
                at -= 1
            else:
                at = int(np.searchsorted(lengths[:at], room, "right")) - 1
        place(parts, min(int(left[n]) // c for n, c in parts))
        lengths = [n for n in lengths if left[n]]
    return np.array(runs, np.int64).reshape(-1, 6)


def cut_documents(docs: DataFrame, tokenizer_path: str, size: int, end_id: int,
                  id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Pieces of at most ``size`` tokens: ``(id, piece, start, length, ids, block, rank)``.

    ``ids`` are little-endian unsigned 32-bit. ``rank`` counts the pieces of one
    length within ``block``, the task that made them.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    end = int(end_id).to_bytes(4, "little")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, seen = TaskContext.get().partitionId(), np.zeros(size + 1, np.int64)
        coder = encoder(tokenizer_path)
        for batch in batches:
            for at in range(0, len(batch), 512):
                rows = []
                part = batch.slice(at, 512)
                for i, text in enumerate(part.column(1).to_pylist()):
                    ids = coder.encode(text) + end
                    for piece, start in enumerate(range(0, len(ids), 4 * size)):
                        own = ids[start:start + 4 * size]
                        rows.append((i, piece, start // 4, len(own) // 4, own, seen[len(own) // 4]))
                        seen[len(own) // 4] += 1
                i, piece, start, length, ids, rank = zip(*rows)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0).take(pa.array(i)), pa.array(piece, pa.int32()), pa.array(start, pa.int64()),
                     pa.array(length, pa.int64()), pa.array(ids, pa.binary()),
                     pa.array([block] * len(i), pa.int32()), pa.array(rank, pa.int64())],
                    ["id", "piece", "start", "length", "ids", "block", "rank"])

    return docs.select(id_col, text_col).mapInArrow(
        run, f"id {kind}, piece int, start long, length long, ids binary, block int, rank long")


def pack_documents(docs: DataFrame, tokenizer_path: str, size: int = 4096, end_id: int = 1,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Pack all documents into few sequences of at most ``size`` tokens.

    Returns ``(id, piece, start, length, ids, sequence_id, offset)``, one row per
    piece. Every document ends with ``end_id``, so a null or empty text is one token
    long. Only documents longer than a sequence are cut. Repeated rows are packed as
    often as they occur; an empty table gives an empty result.
    """
    spark = docs.sparkSession
    pieces = cut(cut_documents(docs, tokenizer_path, size, end_id, id_col, text_col))
    per_block = pieces.groupBy("block", "length").agg(F.count(F.lit(1)).alias("n"))
    counts = np.zeros(size + 1, np.int64)
    for row in pieces.groupBy("length").count().collect():  # at most `size` rows
        counts[row["length"]] = row["count"]
    runs = spark.createDataFrame(
        [tuple(map(int, r)) for r in plan_packing(counts)],
        "run_length long, first long, last long, sequence long, repeats long, run_offset long")
    before = Window.partitionBy("length").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = per_block.select("block", "length", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("ahead"))
    r = F.col("rank") + F.col("ahead")
    k = r - F.col("first")
    return (pieces.join(starts, ["block", "length"])
            .join(F.broadcast(runs), (F.col("length") == F.col("run_length")) & (r >= F.col("first")) & (r < F.col("last")))
            .select("id", "piece", "start", "length", "ids",
                    (F.col("sequence") + k % F.col("repeats")).alias("sequence_id"),
                    (F.col("run_offset") + F.floor(k / F.col("repeats")) * F.col("length")).cast("long").alias("offset")))
