"""Betweenness centrality (Brandes, 2001), level by level, for many sources at once.

For a batch of sources the forward pass is a breadth-first search that finds, per
source and node, the number of shortest paths ``sigma`` (as a double). The backward
pass walks the levels from the deepest up and accumulates ``delta(s, v) = sum over
successors w of sigma(s,v)/sigma(s,w) * (1 + delta(s, w))``. A node's score is the sum
of its deltas over all sources.

Nodes are dealt into blocks of bounded size. A row has the numbers of one source at the
nodes of a block; nodes it doesn't reach on that level are left out of the written row.
A step has two parts. First the arcs that leave a block meet the rows of some of the
sources, and each row is added up at the other ends, block by block. Then the sums for a
source and block come together. So no task holds more than a block's arcs and those rows,
and what moves grows with the blocks a node is linked to, not with its arcs. Sources are
processed in batches, whose sums are added up.

Sampling (Brandes and Pich, 2007) picks sources by the MD5 of ``"<seed>:<id>"``, which any
engine can repeat; sampled scores are not rescaled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from graphloom.operators.graph import union_all
from graphloom.operators.loop import cut, is_empty

#: Nodes of a block, and sources whose rows meet a block's arcs in one task.
BLOCK_NODES = 1 << 18
SOURCES_AT_ONCE = 42
ROWS = "block long, source int, hit binary, value binary"


def sample_sources(nodes: DataFrame, n: int, seed: int = 42, id_col: str = "id") -> DataFrame:
    """The ``n`` nodes with the smallest ``md5("<seed>:<id>")``, as column ``source``."""
    key = F.md5(F.concat(F.lit(f"{seed}:"), F.col(id_col).cast("string")))
    return nodes.select(F.col(id_col).alias("source"), key.alias("k")).orderBy("k", "source").limit(n).select("source")


def _row(block: int, source: int, values: np.ndarray) -> tuple[int, int, bytes, bytes]:
    """A row of ``ROWS``: which nodes have a value other than 0, one bit each, and those values."""
    hit = values != 0
    return block, source, np.packbits(hit).tobytes(), values[hit].tobytes()


def _table(rows: list[tuple]) -> pa.RecordBatch:
    block, source, hit, value = zip(*rows)
    return pa.RecordBatch.from_arrays([pa.array(block, pa.int64()), pa.array(source, pa.int32()), pa.array(hit, pa.binary()),
                                       pa.array(value, pa.binary())], ["block", "source", "hit", "value"])


def _hits(hit: pa.Scalar, size: int) -> np.ndarray:
    return np.unpackbits(np.frombuffer(hit.as_buffer(), np.uint8), count=size).astype(bool)


def _values(hit: np.ndarray, value: pa.Scalar) -> np.ndarray:
    """What ``_row`` was given."""
    out = np.zeros(len(hit))
    out[hit] = np.frombuffer(value.as_buffer(), np.float64)
    return out


def _packed_arcs(arcs: DataFrame) -> DataFrame:
    """``(block, to_block, ends)`` from ``arcs(block, place, to_block, to_place)``.

    ``ends`` has both places in one number, in order of receivers; all arcs of a block to one node are in the same row.
    """
    ends = F.shiftleft("to_place", 32) + F.col("place")
    return cut(arcs.groupBy("block", "to_block", F.shiftright("to_place", 12).alias("some"))
               .agg(F.array_sort(F.collect_list(ends)).alias("ends")).drop("some"))


def _send(level: DataFrame, arcs: DataFrame, size: int, width: int) -> DataFrame:
    """Each source's values at the ends of the arcs, added up per block of senders and receivers."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        links, rows = {}, []
        for batch in batches:
            found = batch.filter(pc.is_valid(batch["to_block"]))
            for to, ends in zip(found["to_block"].to_pylist(), found["ends"]):
                both = ends.values.to_numpy()
                receiver = both >> 32
                starts = np.flatnonzero(np.append(True, receiver[1:] != receiver[:-1]))
                links.setdefault(to, []).append((both & 0xFFFFFFFF, starts, receiver[starts]))
            rows.append(batch.filter(pc.is_null(batch["to_block"])))
        for batch in rows:
            for source, hit, value in zip(batch["source"].to_pylist(), batch["hit"], batch["value"]):
                hits, sent = _hits(hit, size), []
                values, few = _values(hits, value), 8 * hits.sum() < size
                for to, some in links.items():
                    sums = np.zeros(size)
                    for sender, starts, receiver in some:  # no two of them have a receiver in common
                        if few:
                            on = np.flatnonzero(hits.take(sender))
                            np.add.at(sums, receiver[np.searchsorted(starts, on, "right") - 1], values[sender[on]])
                        else:
                            sums[receiver] = np.add.reduceat(values.take(sender), starts)
                    if sums.any():
                        sent.append(_row(to, source, sums))
                if sent:
                    yield _table(sent)

    none, parts = F.lit(None), -(-width // SOURCES_AT_ONCE)
    rows = level.select("block", F.pmod("source", F.lit(parts)).alias("part"), "source", "hit", "value",
                        none.cast("long").alias("to_block"), none.cast("array<long>").alias("ends"))
    return rows.unionByName(arcs.select("block", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("part"), "to_block", "ends"),
                            allowMissingColumns=True).groupBy("block", "part").applyInArrow(run, ROWS)


def _received(sent: DataFrame | None, known: DataFrame, size: int, back: bool) -> DataFrame:
    """The next level of either pass, from what was sent to the nodes and their ``known`` rows.

    Forward: path counts at the nodes that no known row has. Back: ``(1 + delta) / sigma`` at
    the nodes of the known rows, and rows without a source that have sums of deltas.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, total, old, deltas = None, np.zeros(size), np.zeros(size), np.zeros(size)

        def ended(following: tuple[int, int] | None) -> Iterator[pa.RecordBatch]:
            if at is None:
                return
            if back:
                delta = total * old
                deltas[:] += delta
                value = np.divide(1 + delta, old, out=np.zeros(size), where=old > 0)
            else:
                value = np.where(old > 0, 0, total)
            if value.any():
                yield _table([_row(*at, value)])
            if back and (following is None or following[0] != at[0]):
                yield _table([_row(at[0], None, deltas)])
                deltas[:] = 0

        for batch in batches:
            for block, source, hit, value, seen in zip(batch["block"].to_pylist(), batch["source"].to_pylist(), batch["hit"],
                                                       batch["value"], batch["known"].to_pylist()):
                if (block, source) != at:
                    yield from ended((block, source))
                    at = block, source
                    total[:] = old[:] = 0
                hits = _hits(hit, size)
                if not seen:
                    total += _values(hits, value)
                elif back:
                    old += _values(hits, value)
                else:
                    old[hits] = 1
        yield from ended(None)

    rows = known.select("block", "source", "hit", ("value" if back else F.lit(None).cast("binary").alias("value")), F.lit(True).alias("known"))
    if sent is not None:
        rows = rows.unionByName(sent.withColumn("known", F.lit(False)))
    return cut(rows.repartition("block", F.shiftright("source", 3)).sortWithinPartitions("block", "source").mapInArrow(run, ROWS))


def _first_level(sources: DataFrame, size: int) -> DataFrame:
    """Each source reaches itself by one path; ``sources(block, place, source)``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                values = np.zeros(size)
                values[row["place"]] = 1
                yield _table([_row(row["block"], row["source"], values)])

    return cut(sources.mapInArrow(run, ROWS))


def _batch(arcs: DataFrame, back_arcs: DataFrame, sources: DataFrame, size: int, width: int, undirected: bool) -> list[DataFrame]:
    """Rows with the sums of deltas of each level below the sources."""
    levels = [_first_level(sources, size)]
    while True:
        # on a symmetric graph the neighbours of level d lie in levels d-1, d and d+1, so only the
        # last two levels can hold an already visited node; otherwise every earlier level can
        known = levels[-2:] if undirected else levels
        new = _received(_send(levels[-1], arcs, size, width), union_all(known), size, back=False)
        if is_empty(new):
            break
        levels.append(new)
    sums, last = [], None
    for level in reversed(levels[1:]):
        both = _received(None if last is None else _send(last, back_arcs, size, width), level, size, back=True)
        last = both.filter("source IS NOT NULL")
        sums.append(both.filter("source IS NULL"))
    return sums


def _scores(sums: DataFrame, size: int) -> DataFrame:
    """``(block, place, bc)``: the rows of each block added up."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size)
        for batch in batches:
            block = batch["block"][0].as_py()
            for hit, value in zip(batch["hit"], batch["value"]):
                total += _values(_hits(hit, size), value)
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(np.full(len(some), block)), pa.array(some), pa.array(total[some])], ["block", "place", "bc"])

    return sums.groupBy("block").applyInArrow(run, "block long, place long, bc double")


def betweenness(nodes: DataFrame, arcs: DataFrame, sources: DataFrame | None = None, undirected: bool = True,
                batch_size: int = 1000, id_col: str = "id") -> DataFrame:
    """Betweenness of every node; ``arcs(src, dst)`` distinct and, if undirected, symmetric.

    ``sources`` (column ``source``) defaults to every node, giving the exact
    score. Undirected scores are halved, since each pair is seen from both ends.
    Returns ``(id, betweenness)``; nodes on no shortest path get 0.
    """
    ids = nodes.select(F.col(id_col).alias("id")).distinct()
    src = sources.select("source").distinct() if sources is not None else ids.select(F.col("id").alias("source"))
    a = cut(arcs.select("src", "dst").filter(F.col("src") != F.col("dst")).distinct())
    # a partition is a block, in which numbers follow each other
    linked = cut(a.select(F.col("src").alias("id")).unionByName(a.select(F.col("dst").alias("id"))).distinct())
    number = F.monotonically_increasing_id()
    numbers = cut(linked.repartition(max(1, -(-linked.count() // BLOCK_NODES))).withColumn("number", number).select(
        "id", F.shiftright("number", 33).alias("block"), F.col("number").bitwiseAND((1 << 33) - 1).alias("place")))
    size = (numbers.agg(F.max("place")).first()[0] or 0) + 1
    a = (a.join(numbers.withColumnRenamed("id", "src"), "src")
         .join(numbers.select(F.col("id").alias("dst"), F.col("block").alias("to_block"), F.col("place").alias("to_place")), "dst")
         .select("block", "place", "to_block", "to_place"))
    out = _packed_arcs(a)
    back = out if undirected else _packed_arcs(a.select(F.col("to_block").alias("block"), F.col("to_place").alias("place"),
                                                        F.col("block").alias("to_block"), F.col("place").alias("to_place")))
    src = cut(src.join(numbers.withColumnRenamed("id", "source"), "source").select("block", "place"))
    n_batches = max(1, -(-src.count() // batch_size))
    src = cut(src.withColumn("batch", F.pmod(F.xxhash64("block", "place"), F.lit(n_batches))).withColumn(
        "source", F.row_number().over(Window.partitionBy("batch").orderBy("block", "place")) - 1))
    sums = []
    for b, width in sorted(src.groupBy("batch").agg(F.count(F.lit(1))).collect()):
        sums += _batch(out, back, src.filter(F.col("batch") == b).select("block", "place", "source"), size, width, undirected)
    if not sums:
        return ids.select("id", F.lit(0.0).alias("betweenness"))
    bc = _scores(union_all(sums), size).join(numbers, ["block", "place"]).select("id", "bc")
    return ids.join(bc, "id", "left").select(
        "id", (F.coalesce("bc", F.lit(0.0)) * (0.5 if undirected else 1.0)).alias("betweenness"))
