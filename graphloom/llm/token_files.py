"""Token files: the ids of a corpus in document order, compressed by grammar.

Each shard holds consecutive documents as one sequence of ids, compressed by
Re-Pair: pairs of neighbouring ids that occur often are replaced by new symbols,
again and again, and the pairs are stored as rules. With each rule goes the number
of ids that it expands to, so a reader finds any position by a running sum and
expands only the symbols that it needs.

A round replaces many pairs at once. To keep them from overlapping, every symbol
is either a left or a right half in a round, or it pairs with itself only, so no
occurrence shares a symbol with another one. Rounds go on until no pair is frequent
enough, so a passage that occurs often ends up as few symbols, however long it is.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from graphloom.llm.tokens import encoder

FILE_SCHEMA = ("part int, shard int, doc_ids array<{kind}>, doc_tokens array<long>, n_ids long, base long, width int, "
               "rules binary, lengths binary, symbols binary")


def compress(ids: np.ndarray, min_count: int = 12, most: int = 4000) -> tuple[int, np.ndarray, np.ndarray]:
    """Re-Pair: ``(base, rules, symbols)``. Symbol ``base + i`` stands for the pair ``rules[i]``.

    No pair is left that occurs ``min_count`` times. At most ``most`` rules are made in a
    round, the most frequent pairs first; the others wait for the next one.
    """
    base = int(ids.max()) + 1 if len(ids) else 0
    symbols, rules = ids.astype(np.int64), []
    while len(symbols) > 1:
        keys = symbols[:-1] << 32 | symbols[1:]
        # in a row of equal symbols only every other pair counts, as its neighbours overlap it
        equal = np.flatnonzero(symbols[:-1] == symbols[1:])
        place = np.arange(len(equal))
        starts = np.maximum.accumulate(np.where(np.diff(equal, prepend=-2) > 1, place, 0))
        keys[equal[(place - starts) % 2 == 1]] = -1
        # pairs share slots; only those in a slot that is used often enough are counted exactly
        slots = (symbols[:-1] * 40503 + symbols[1:] * 30011) & 0xFFFFF
        often = keys[np.bincount(slots, minlength=0x100000)[slots] >= min_count]
        pairs, counts = np.unique(often[often >= 0], return_counts=True)
        top = np.argsort(-counts, kind="stable")[:2 * most]
        side: dict[int, int] = {}
        chosen = []
        for pair, count in zip(pairs[top].tolist(), counts[top].tolist()):
            a, b = pair >> 32, pair & 0xFFFFFFFF
            if count < min_count or len(chosen) == most:
                break
            if a == b and a not in side:
                side[a] = 2
                chosen.append(pair)
            elif a != b and side.get(a, 0) == 0 and side.get(b, 1) == 1:
                side[a], side[b] = 0, 1
                chosen.append(pair)
        if not chosen:
            break
        chosen = np.array(sorted(chosen), np.int64)
        left, right = (np.zeros(base + len(rules) + 1, bool) for _ in range(2))
        left[chosen >> 32] = True
        right[chosen & 0xFFFFFFFF] = True
        at = np.flatnonzero(left[symbols[:-1]] & right[symbols[1:]])
        rule = np.minimum(np.searchsorted(chosen, keys[at]), len(chosen) - 1)
        hit = chosen[rule] == keys[at]
        at, rule = at[hit], rule[hit]
        symbols[at] = base + len(rules) + rule
        keep = np.ones(len(symbols), bool)
        keep[at + 1] = False
        symbols = symbols[keep]
        rules += list(zip((chosen >> 32).tolist(), (chosen & 0xFFFFFFFF).tolist()))
    return base, np.array(rules, np.int64).reshape(-1, 2), symbols


def rule_lengths(base: int, rules: np.ndarray) -> np.ndarray:
    """Number of ids that each rule expands to; a rule only uses earlier ones."""
    lengths: list[int] = []
    for a, b in rules.tolist():
        lengths.append((lengths[a - base] if a >= base else 1) + (lengths[b - base] if b >= base else 1))
    return np.array(lengths, np.int64)


def expand(base: int, rules: np.ndarray, symbols: np.ndarray) -> np.ndarray:
    """Ids of the given symbols."""
    lengths = rule_lengths(base, rules)

    def size(of: np.ndarray) -> np.ndarray:
        out, made = np.ones(len(of), np.int64), of >= base
        out[made] = lengths[of[made] - base]
        return out

    symbols = symbols.astype(np.int64)
    sizes = size(symbols)
    out, at = np.empty(int(sizes.sum()), np.int64), np.cumsum(sizes) - sizes
    while len(symbols):  # each symbol's place is known, so a pass only touches what is still to be expanded
        made = symbols >= base
        out[at[~made]] = symbols[~made]
        pairs, at = rules[symbols[made] - base], at[made]
        symbols, at = np.concatenate([pairs[:, 0], pairs[:, 1]]), np.concatenate([at, at + size(pairs[:, 0])])
    return out


def read_range(base: int, rules: np.ndarray, lengths: np.ndarray, symbols: np.ndarray, start: int, n: int) -> np.ndarray:
    """Ids ``start`` to ``start + n`` of a shard, expanding only the symbols that hold them."""
    size = np.ones(len(symbols), np.int64)
    made = symbols >= base
    size[made] = lengths[symbols[made].astype(np.int64) - base]
    ends = np.cumsum(size)
    first, last = np.searchsorted(ends, start, "right"), np.searchsorted(ends, start + n, "left") + 1
    skip = start - (ends[first - 1] if first else 0)
    return expand(base, rules, symbols[first:last])[skip:skip + n]


def write_token_files(docs: DataFrame, path: str, tokenizer_path: str, end_id: int = 2, shard_ids: int = 1_000_000,
                      id_col: str = "doc_id", text_col: str = "text") -> None:
    """Write the ids of all documents, each ended by ``end_id``, in ascending order of ``id_col``.

    Nulls come first; rows of equal id are ordered by a digest of their text. A null text
    counts as empty. A shard takes whole documents until it has ``shard_ids`` ids.
    An empty table gives files without shards.
    """
    spark = docs.sparkSession
    kind = docs.schema[id_col].dataType.simpleString()
    end = int(end_id).to_bytes(4, "little")
    schema = FILE_SCHEMA.format(kind=kind)
    id_type = pa.list_(docs.select(id_col).limit(0).toArrow().schema.field(0).type)

    def shard(number: int, owners: list, texts: list[bytes]) -> pa.RecordBatch:
        ids = np.frombuffer(b"".join(texts), "<u4")
        base, rules, symbols = compress(ids)
        width = 2 if base + len(rules) <= 65536 else 4
        values = [TaskContext.get().partitionId(), number, owners, [len(t) // 4 for t in texts], len(ids), base, width,
                  rules.astype("<u4").tobytes(), rule_lengths(base, rules).astype("<u4").tobytes(),
                  symbols.astype(f"<u{width}").tobytes()]
        types = [pa.int32(), pa.int32(), id_type, pa.list_(pa.int64()), pa.int64(), pa.int64(), pa.int32(),
                 pa.binary(), pa.binary(), pa.binary()]
        return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(values, types)],
                                          [f.split()[0] for f in schema.split(", ")])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder, number, owners, texts, n = encoder(tokenizer_path), 0, [], [], 0
        for batch in batches:
            for at in range(0, len(batch), 512):
                part = batch.slice(at, 512)
                for owner, text in zip(part.column(0).to_pylist(), part.column(1).to_pylist()):
                    owners.append(owner)
                    texts.append(coder.encode(text) + end)
                    n += len(texts[-1]) // 4
                    if n >= shard_ids:
                        yield shard(number, owners, texts)
                        number, owners, texts, n = number + 1, [], [], 0
        if owners:
            yield shard(number, owners, texts)

    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    # the bounds of the ranges are made from sampled keys, so a digest stands in for the text
    order = [F.col(id_col), F.xxhash64(text_col), F.col(text_col)]
    (docs.select(id_col, text_col).repartitionByRange(parts, *order[:2])
     .sortWithinPartitions(*order).mapInArrow(run, schema).write.parquet(path))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``(id, start, n_tokens, ids)`` of every document: its place in the corpus and its ids, 32 bits each."""
    shards = spark.read.parquet(path)
    kind = shards.schema["doc_ids"].dataType.elementType.simpleString()
    before = Window.orderBy("part", "shard").rowsBetween(Window.unboundedPreceding, -1)
    starts = (shards.select("part", "shard", "n_ids")  # one row per million ids
              .select("part", "shard", F.coalesce(F.sum("n_ids").over(before), F.lit(0)).alias("shard_start")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                row = {name: batch.column(name)[i] for name in batch.schema.names}
                rules = np.frombuffer(row["rules"].as_py(), "<u4").reshape(-1, 2).astype(np.int64)
                symbols = np.frombuffer(row["symbols"].as_py(), f"<u{row['width'].as_py()}")
                data = expand(row["base"].as_py(), rules, symbols).astype("<u4").tobytes()
                sizes = np.array(row["doc_tokens"].as_py(), np.int64)
                ends = np.cumsum(sizes)
                yield pa.RecordBatch.from_arrays(
                    [row["doc_ids"].values, pa.array(ends - sizes + row["shard_start"].as_py()), pa.array(sizes),
                     pa.array([data[4 * (e - s):4 * e] for s, e in zip(sizes.tolist(), ends.tolist())], pa.binary())],
                    ["id", "start", "n_tokens", "ids"])

    return (shards.join(starts, ["part", "shard"]).drop("lengths", "n_ids")
            .mapInArrow(run, f"id {kind}, start long, n_tokens long, ids binary"))
