"""Near-duplicate documents by SimHash fingerprints and BK-trees.

A fingerprint's bit is set when it is set in more than half of the hashes of the
document's word shingles, so documents that share most shingles differ in few bits.

Linking all fingerprints within ``radius`` bits takes two steps. The 64 bits are
divided into blocks; two fingerprints that differ in at most ``radius`` bits agree in
all blocks but ``radius``. Each choice of agreeing blocks sends a fingerprint to one
shard, so every linked pair meets in a shard and no pair is missed. A shard is a
BK-tree: a child hangs on the edge numbered by its distance to its parent, and by the
triangle inequality a search at distance ``d`` from a node follows only the edges
from ``d - radius`` to ``d + radius``.

The trees of all shards together grow with the corpus. They are therefore built
where their fingerprints are shuffled to, and only fingerprints of the same shard
search them. A shard too large for a task is dealt out in chunks, each pair of which
is one task's work.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from graphloom.operators.components import connected_components
from graphloom.operators.loop import cut

#: Expected fingerprints in a shard, and the number from which on a shard is dealt out.
SHARD, CHUNK = 4096, 20_000


def fingerprint(text: str | None, words: int = 4) -> int:
    """SimHash of the hashes (XXH64, seed 42) of all shingles of ``words`` words; 0 without words."""
    from xxhash import xxh64_intdigest

    parts = (text or "").encode("utf-8", "surrogatepass").lower().split()  # bytes: A-Z and ASCII white space only
    if not parts:
        return 0
    if len(parts) > words:
        line = b" ".join(parts)
        ends = np.cumsum(np.fromiter(map(len, parts), np.int64, len(parts)) + 1).tolist()
        hashes = [xxh64_intdigest(line[a:b - 1], 42) for a, b in zip([0, *ends], ends[words - 1:])]
    else:
        hashes = [xxh64_intdigest(b" ".join(parts), 42)]
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 8192):
        block = np.array(hashes[at:at + 8192], ">u8")
        ones += np.unpackbits(block.view(np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(hashes)).view(">u8")[0])


def fingerprints(docs: DataFrame, words: int = 4, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, fingerprint)`` of every row; the fingerprint's 64 bits as a signed integer."""
    kind = docs.schema[id_col].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(t.as_py(), words) for t in batch.column(1)], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found.view(np.int64))], ["id", "fingerprint"])

    return docs.select(id_col, text_col).mapInArrow(run, f"id {kind}, fingerprint long")


class BKForest:
    """One BK-tree for each group of codes. ``groups`` is sorted; nodes lie in arrays, a node's children side by side."""

    def __init__(self, codes: np.ndarray, groups: np.ndarray):
        self.codes = codes
        new = np.append(True, groups[1:] != groups[:-1])[:len(codes)]
        self.group_ids = groups[new]
        self.rows = [np.flatnonzero(new)]
        keys = []
        rest, parent = np.flatnonzero(~new), (np.cumsum(new) - 1)[~new]
        base = 0
        while len(rest):
            above = self.rows[-1][parent - base]
            key = parent * 65 + np.bitwise_count(codes[rest] ^ codes[above])
            order = np.argsort(key, kind="stable")
            rest, key = rest[order], key[order]
            new = np.append(True, key[1:] != key[:-1])
            base += len(self.rows[-1])
            self.rows.append(rest[new])
            keys.append(key[new])
            parent = (base + np.cumsum(new) - 1)[~new]
            rest = rest[~new]
        self.roots = len(self.rows[0])
        self.rows = np.concatenate(self.rows)
        self.edges = np.concatenate([*keys, np.zeros(0, np.int64)])  # parent * 65 + distance, ascending

    def search(self, codes: np.ndarray, groups: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of a query and a row of the forest within ``radius``; each query searches its own group's tree."""
        root = np.searchsorted(self.group_ids, groups)
        root[root == self.roots] = 0
        query = np.flatnonzero(self.group_ids[root] == groups) if self.roots else np.zeros(0, np.int64)
        node = root[query]
        found = [(query[:0], query[:0])]
        while len(query):
            far = np.bitwise_count(codes[query] ^ self.codes[self.rows[node]]).astype(np.int64)
            near = far <= radius
            found.append((query[near], self.rows[node[near]]))
            low = np.searchsorted(self.edges, node * 65 + np.maximum(far - radius, 0), "left")
            n = np.searchsorted(self.edges, node * 65 + np.minimum(far + radius, 64), "right") - low
            query = np.repeat(query, n)
            node = np.repeat(low + self.roots - np.cumsum(n) + n, n) + np.arange(len(query))
        return tuple(np.concatenate(x) for x in zip(*found))


def spanning_links(codes: np.ndarray, groups: np.ndarray, tree: np.ndarray, asks: np.ndarray, radius: int) -> np.ndarray:
    """For each row the first row that links join it to, within its group; ``tree`` rows are searched, ``asks`` rows search."""
    forest = BKForest(codes[tree], groups[tree])
    label, top, asking = np.flatnonzero(tree), np.arange(len(codes)), np.flatnonzero(asks)

    def root(i: int) -> int:
        while top[i] != i:
            top[i] = i = top[top[i]]
        return i

    for at in range(0, len(asking), 2048):
        own = asking[at:at + 2048]
        a, b = forest.search(codes[own], groups[own], radius)
        a, b = top[own[a]], top[label[b]]
        differ = a != b
        for i, j in np.unique(np.column_stack([a[differ], b[differ]]), axis=0).tolist():
            i, j = root(i), root(j)
            top[max(i, j)] = min(i, j)
        while (top != top[top]).any():
            top = top[top]
    return top


def shard_masks(n: int, radius: int) -> list[int]:
    """Bits to agree on, one mask for each choice of blocks; more blocks for more fingerprints."""
    for blocks in range(radius + 1, radius + 5):
        bounds = [64 * i // blocks for i in range(blocks + 1)]
        if n >> (64 * (blocks - radius) // blocks) <= SHARD:
            break
    masks = [sum(((1 << bounds[i + 1]) - (1 << bounds[i])) for i in kept) for kept in combinations(range(blocks), blocks - radius)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def fingerprint_links(codes: DataFrame, radius: int) -> DataFrame:
    """Links ``(src, dst)`` that connect the distinct ``fingerprint`` values within ``radius`` bits as all their pairs would."""
    masks = shard_masks(codes.count(), radius)
    cells = codes.select("fingerprint", F.posexplode(F.array(*[F.lit(m).bitwiseAND(F.col("fingerprint")) for m in masks]))
                         .alias("mask", "cell"))
    large = (cells.groupBy("mask", "cell").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > CHUNK)
             .select("mask", "cell", F.ceil(F.col("n") / CHUNK).cast("int").alias("chunks")))
    own = F.pmod(F.xxhash64("fingerprint"), F.col("chunks")).cast("int")
    dealt = (cells.join(large, ["mask", "cell"], "left")
             .select("fingerprint", "mask", "cell", F.coalesce("chunks", F.lit(1)).alias("chunks"))
             .withColumn("own", own)
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)))
             .select("fingerprint", "own", F.xxhash64("mask", "cell", F.least("own", "other"), F.greatest("own", "other")).alias("task"),
                     F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high")))

    def link(table: pa.Table) -> pa.RecordBatch:
        codes, own, task, low, high = (table.column(i).to_numpy() for i in range(5))
        codes = codes.view(np.uint64)
        top = spanning_links(codes, task, own == low, own == high, radius)
        moved = top != np.arange(len(top))
        return pa.RecordBatch.from_arrays([pa.array(codes[moved].view(np.int64)), pa.array(codes[top[moved]].view(np.int64))],
                                          ["src", "dst"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept: list[pa.RecordBatch] = []
        for batch in batches:
            task = batch.column(2).to_numpy()
            if kept and sum(map(len, kept)) >= 2 * CHUNK:
                ends = int(np.searchsorted(task, kept[-1].column(2)[-1].as_py(), "right"))
                if ends < len(batch):  # all rows of the last shard are here
                    yield link(pa.Table.from_batches([*kept, batch.slice(0, ends)]))
                    kept, batch = [], batch.slice(ends)
            if len(batch):
                kept.append(batch)
        if kept:
            yield link(pa.Table.from_batches(kept))

    parts = int(codes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return dealt.repartition(parts, "task").sortWithinPartitions("task").mapInArrow(run, "src long, dst long")


def near_duplicates(docs: DataFrame, words: int = 4, radius: int = 4, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """``(id, fingerprint, component_id)`` of every row: the smallest id that links reach, its own included.

    Texts without words have fingerprint 0 and are linked like any other. Null ids are
    never the smallest unless a group has no other. Repeated rows are one group.
    """
    rows = cut(fingerprints(docs, words, id_col, text_col))
    codes = cut(rows.groupBy("fingerprint").agg(F.min("id").alias("least")))
    groups = connected_components(codes, fingerprint_links(codes.select("fingerprint"), radius), id_col="fingerprint")
    groups = cut(groups.withColumnRenamed("id", "fingerprint").join(codes, "fingerprint"))
    least = groups.groupBy("component").agg(F.min("least").alias("component_id"))
    return rows.join(groups.join(least, "component").select("fingerprint", "component_id"), "fingerprint")


def drop_near_duplicates(docs: DataFrame, words: int = 4, radius: int = 4, id_col: str = "doc_id",
                         text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` whose id is the smallest of its group. Rows without an id stay."""
    found = near_duplicates(docs, words, radius, id_col, text_col)
    gone = found.filter(F.col("id") != F.col("component_id")).select(F.col("id").alias(id_col)).distinct()
    return docs.join(gone, id_col, "left_anti").select(*[F.col(f"`{c}`") for c in docs.columns])
