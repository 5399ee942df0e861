"""Top-k set overlap (Jaccard or shared-item count) without all-pairs blow-up.

Nodes are compared by the sets of items they link to. The textbook plan joins
the membership table with itself on the item, which emits every pair of nodes
that share an item: an item linked to ``d`` nodes costs ``d**2`` rows, so one
hot item (a marketplace merchant, a product category) dominates everything.

Here items are split by their degree:

* **light items** (at most ``heavy_threshold`` nodes) bring all their nodes
  together, each with the rest of its own set, so pairs are compared in place and
  only the best (or their number) are shuffled. Items have one order: a node
  brings the items after the present one, and a pair's overlap is complete at its
  first common item, smaller at later ones. A node with more items than others
  share them with it would send more than its pairs; those pairs are counted by a join;
* **heavy items** are never expanded into pairs. Each node keeps the short
  sorted list of heavy items it links to, so for a candidate pair the heavy part
  of the overlap is ``size(array_intersect(...))``.

A pair that shares no light item overlaps only on heavy items, and then its
score depends only on the two nodes' *classes* ``(heavy set, degree)``. For a
node ``a`` the best such partners are found class by class: classes are paired
(there are few: their number depends on the distinct heavy sets and degrees,
not on the number of rows), ordered by score, and only the first few members of
each class, by id, are ever listed. ``k + 1`` entries from that ordering are
enough for an exact top ``k``: light items only raise a score, so ``k`` others rank
ahead of whatever is skipped unless it comes from the light side.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType, StructField, StructType
from pyspark.sql.window import Window

from graphloom.operators.loop import cut

DEFAULT_HEAVY_THRESHOLD = 1000
PAIRS_AT_ONCE = 2_000_000


def _score(inter: Column, deg_a: Column, deg_b: Column, measure: str) -> Column:
    if measure == "jaccard":
        return inter.cast("double") / (deg_a + deg_b - inter).cast("double")
    if measure == "shared":
        return inter.cast("double")
    raise ValueError(f"unknown measure {measure}")


def _node_sets(m: DataFrame, heavy_threshold: int) -> DataFrame:
    """``(node, deg, H, items, light, wide)`` from ``m(node, item, idg)``.

    ``items`` is ordered by degree, so the first ``light`` are the light ones; ``H`` has the
    heavy ones, sorted. ``wide`` nodes have more items than nodes that share them.
    """
    light = F.col("idg") <= heavy_threshold
    sets = m.groupBy("node").agg(
        F.count(F.lit(1)).alias("deg"), F.array_sort(F.collect_list(F.struct("idg", "item"))).alias("S"),
        F.count_if(light).cast("int").alias("light"), F.sum(F.when(light, F.col("idg")).otherwise(0)).alias("partners"))
    heavy = F.filter("S", lambda x: x["idg"] > heavy_threshold)
    return cut(sets.select("node", "deg", F.array_sort(F.transform(heavy, lambda x: x["item"])).alias("H"),
                           F.transform("S", lambda x: x["item"]).alias("items"), "light",
                           (F.col("light") * F.col("deg") > 2 * F.col("partners")).alias("wide")))


def _wide_pairs(nodes: DataFrame) -> DataFrame:
    """``(a, b, item)`` for each light item shared by a wide node ``a`` and ``b``; two wide nodes come once."""
    light = nodes.select("node", "wide", F.explode(F.slice("items", F.lit(1), F.col("light"))).alias("item"))
    a = light.filter("wide").select(F.col("node").alias("a"), "item")
    b = light.select(F.col("node").alias("b"), F.col("wide").alias("both"), "item")
    return a.join(b.hint("merge"), "item").filter(~F.col("both") | (F.col("a") < F.col("b"))).select("a", "b", "item")


def _by_item(nodes: DataFrame) -> DataFrame:
    """``(item, node, deg, rest)`` for each light item of the nodes that aren't wide, in order of items and nodes."""
    tails = F.expr("transform(slice(items, 1, light), (x, i) -> struct(x AS item, slice(items, i + 2, size(items)) AS rest))")
    return (nodes.filter("NOT wide").select("node", "deg", F.explode(tails).alias("t"))
            .select("t.item", "node", "deg", "t.rest").repartition("item").sortWithinPartitions("item", "node"))


def _whole_items(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches``, which are in order of items, without breaks inside an item."""
    held = None
    for batch in batches:
        if not len(batch):
            continue
        rows = batch if held is None else pa.Table.from_batches([held, batch]).combine_chunks().to_batches()[0]
        first = pc.index(rows["item"], rows["item"][-1]).as_py()
        if first:
            yield rows.slice(0, first)
        held = rows.slice(first)
    if held is not None:
        yield held


def _parts(costs: np.ndarray) -> Iterator[slice]:
    """Neighbouring places whose costs add up to ``PAIRS_AT_ONCE`` at most, or single ones."""
    total, at = np.cumsum(costs), 0
    while at < len(costs):
        end = max(at + 1, int(np.searchsorted(total, PAIRS_AT_ONCE + (total[at - 1] if at else 0), "right")))
        yield slice(at, end)
        at = end


def _each_with_all(starts: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each place, its number and those of its group, which begins at ``starts`` and has ``sizes`` places."""
    left = np.repeat(np.arange(len(sizes)), sizes)
    return left, np.arange(len(left)) + np.repeat(starts - (np.cumsum(sizes) - sizes), sizes)


def _groups(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and size of each run of equal ``keys``."""
    starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
    return starts, np.diff(np.append(starts, len(keys)))


def _pairs_in_place(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray, np.ndarray]]:
    """``(rows, i, j, common)``: all pairs of different rows of an item, with their common items from that one on."""
    for batch in _whole_items(batches):
        starts, sizes = _groups(batch["item"].dictionary_encode().indices.to_numpy())
        for part in _parts(sizes ** 2):
            n = sizes[part]
            rows = batch.slice(starts[part][0], n.sum())
            group = np.repeat(np.arange(len(n)), n)
            begin = (np.cumsum(n) - n)[group]
            i, j = _each_with_all(begin, n[group])
            row_at = np.cumsum(n[group]) - n[group]  # where a row's pairs begin
            common = np.ones(len(i), np.int64)
            rest = rows["rest"].flatten().dictionary_encode().indices.to_numpy()
            if len(rest):
                owner = np.repeat(np.arange(len(rows)), pc.list_value_length(rows["rest"]).to_numpy())
                key = group[owner] * (int(rest.max()) + 1) + rest
                order = np.argsort(key, kind="stable")
                owner = owner[order]
                first, count = _groups(key[order])
                first, count = first[count > 1], count[count > 1]
                for some in _parts(count ** 2):
                    c = count[some]
                    left, right = _each_with_all(np.repeat(first[some], c), np.repeat(c, c))
                    left = _each_with_all(first[some], c)[1][left]
                    np.add.at(common, row_at[owner[left]] + owner[right] - begin[owner[right]], 1)
            other = i != j
            yield rows, i[other], j[other], common[other]


def _best_in_place(rows: DataFrame, k: int, measure: str) -> DataFrame:
    """``(a, b, score)``: for each row of ``_by_item`` the ``k`` best others of its item, as arrays."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, i, j, common in _pairs_in_place(batches):
            deg = part["deg"].to_numpy()
            score = common / (deg[i] + deg[j] - common) if measure == "jaccard" else common.astype(float)
            order = np.lexsort((-score, i))  # equal ones stay in order of nodes
            if not len(order):
                continue
            starts, sizes = _groups(i)
            order = order[np.arange(len(i)) - np.repeat(starts, sizes) < k]
            ends = pa.array(np.append(0, np.cumsum(np.minimum(sizes, k))), pa.int32())
            yield pa.RecordBatch.from_arrays(
                [part["node"].take(pa.array(i[starts])), pa.ListArray.from_arrays(ends, part["node"].take(pa.array(j[order]))),
                 pa.ListArray.from_arrays(ends, pa.array(score[order]))], ["a", "b", "score"])

    node = rows.schema["node"].dataType
    return rows.mapInArrow(run, StructType([StructField("a", node), StructField("b", ArrayType(node)),
                                            StructField("score", ArrayType(DoubleType()))]))


def _count_in_place(rows: DataFrame) -> DataFrame:
    """``(a, extra)``: for each row of ``_by_item`` how many others share that item with it, but no later one."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, i, _, common in _pairs_in_place(batches):
            yield pa.RecordBatch.from_arrays([part["node"], pa.array(np.bincount(i[common == 1], minlength=len(part)))], ["a", "extra"])

    return rows.mapInArrow(run, StructType([StructField("a", rows.schema["node"].dataType), StructField("extra", LongType())]))


def top_k_overlap(memberships: DataFrame, k: int = 10, measure: str = "jaccard", min_degree: int = 1,
                  heavy_threshold: int = DEFAULT_HEAVY_THRESHOLD, node: str = "node",
                  item: str = "item") -> DataFrame:
    """Per node, the ``k`` other nodes with the highest overlap score (> 0).

    ``memberships(node, item)``; repeats are ignored. ``measure`` is
    ``"jaccard"`` (intersection over union) or ``"shared"`` (intersection size).
    Nodes with fewer than ``min_degree`` items take part on neither side. Ties
    go to the smaller other id. Returns ``(node, other, score, rank)``.
    """
    m = memberships.select(F.col(node).alias("node"), F.col(item).alias("item")).dropna().distinct()
    deg = m.groupBy("node").agg(F.count(F.lit(1)).alias("deg")).filter(F.col("deg") >= min_degree)
    m = m.join(deg.select("node"), "node", "left_semi")
    item_deg = m.groupBy("item").agg(F.count(F.lit(1)).alias("idg"))
    nodes = _node_sets(m.join(item_deg.hint("merge"), "item"), heavy_threshold)

    # light side
    na = nodes.select(F.col("node").alias("a"), F.col("deg").alias("da"), F.col("H").alias("Ha"))
    nb = nodes.select(F.col("node").alias("b"), F.col("deg").alias("db"), F.col("H").alias("Hb"))
    li = _wide_pairs(nodes).groupBy("a", "b").agg(F.count(F.lit(1)).alias("li"))
    half = cut(li.join(na.hint("merge"), "a").join(nb.hint("merge"), "b").select(
        "a", "b", _score(F.col("li") + F.size(F.array_intersect("Ha", "Hb")), F.col("da"), F.col("db"),
                         measure).alias("score")))
    pairs = half.unionByName(half.select(F.col("b").alias("a"), F.col("a").alias("b"), "score"))

    # heavy-only side, class by class
    per_node = na.filter(F.size("Ha") > 0).withColumn("need", F.lit(k + 1))
    classes = per_node.groupBy("Ha", "da").agg(F.count(F.lit(1)).alias("size"), F.max("need").alias("need"))
    classes = cut(classes.withColumn("cid", F.xxhash64("Ha", "da")))
    ci = classes.select("cid", F.explode("Ha").alias("item"))
    cpairs = (ci.withColumnRenamed("cid", "ca").join(ci.withColumnRenamed("cid", "cb"), "item")
              .select("ca", "cb").distinct())
    ca = classes.select(F.col("cid").alias("ca"), F.col("Ha"), F.col("da"), F.col("need"))
    cb = classes.select(F.col("cid").alias("cb"), F.col("Ha").alias("Hb"), F.col("da").alias("db"),
                        F.col("size").alias("bsize"))
    cp = cpairs.join(ca, "ca").join(cb, "cb").select(
        "ca", "cb", "need", "bsize",
        _score(F.size(F.array_intersect("Ha", "Hb")), F.col("da"), F.col("db"), measure).alias("score"))
    # keep, per class, the score tiers that start before its need is met
    tiers = cp.groupBy("ca", "score").agg(F.sum("bsize").alias("tier_size"), F.first("need").alias("need"))
    w = Window.partitionBy("ca").orderBy(F.col("score").desc()).rowsBetween(Window.unboundedPreceding, -1)
    tiers = tiers.withColumn("before", F.coalesce(F.sum("tier_size").over(w), F.lit(0)))
    kept = tiers.filter(F.col("before") < F.col("need")).select("ca", "score")
    cp = cut(cp.join(kept, ["ca", "score"], "left_semi"))
    members = (per_node.select(F.xxhash64("Ha", "da").alias("cb"), F.col("a").alias("b"))
               .withColumn("pos", F.row_number().over(Window.partitionBy("cb").orderBy("b")))
               .filter(F.col("pos") <= k + 1))
    entries = (cp.join(members, "cb").filter(F.col("pos") <= F.col("need"))
               .withColumn("erank", F.row_number().over(
                   Window.partitionBy("ca").orderBy(F.col("score").desc(), F.col("b").asc())))
               .filter(F.col("erank") <= F.col("need"))
               .select("ca", "erank", "b", "score"))
    entries = cut(entries)
    heavy_pairs = (per_node.select("a", F.xxhash64("Ha", "da").alias("ca"), "need")
                   .join(entries.hint("merge"), "ca").filter((F.col("erank") <= F.col("need")) & (F.col("a") != F.col("b")))
                   .select("a", "b", "score"))

    # arrays until they are where they are ranked: a fraction of the bytes
    pairs = pairs.unionByName(heavy_pairs).select("a", F.array("b").alias("b"), F.array("score").alias("score"))
    cand = (_best_in_place(_by_item(nodes), k, measure).unionByName(pairs).repartition("a")
            .select("a", F.explode(F.arrays_zip("b", "score")).alias("x")).select("a", "x.b", "x.score")
            .groupBy("a", "b").agg(F.max("score").alias("score")))
    ranked = cand.withColumn("rank", F.row_number().over(
        Window.partitionBy("a").orderBy(F.col("score").desc(), F.col("b").asc()))).filter(F.col("rank") <= k)
    return ranked.select(F.col("a").alias("node"), F.col("b").alias("other"), "score",
                         F.col("rank").cast("int").alias("rank"))


def shared_partner_counts(memberships: DataFrame, heavy_threshold: int = DEFAULT_HEAVY_THRESHOLD,
                          node: str = "node", item: str = "item") -> DataFrame:
    """Per node, how many other nodes share at least one item with it.

    Heavy items are counted through signatures (the set of heavy items a node
    links to): the nodes reached through heavy items are the nodes whose
    signature meets this node's signature, counted per signature pair. Light
    partners are added only when their signature does not meet it, so nobody is
    counted twice. Returns ``(node, partners)`` for nodes with at least one item.
    """
    m = memberships.select(F.col(node).alias("node"), F.col(item).alias("item")).dropna().distinct()
    item_deg = m.groupBy("item").agg(F.count(F.lit(1)).alias("idg"))
    nodes = _node_sets(m.join(item_deg.hint("merge"), "item"), heavy_threshold)
    sig = nodes.select("node", F.col("H").alias("S"))
    counts = sig.filter(F.size("S") > 0).groupBy("S").agg(F.count(F.lit(1)).alias("n"))
    counts = counts.withColumn("sid", F.xxhash64("S"))
    si = counts.select("sid", F.explode("S").alias("item"))
    spairs = si.withColumnRenamed("sid", "sa").join(si.withColumnRenamed("sid", "sb"), "item").select("sa", "sb").distinct()
    reach = (spairs.join(counts.select(F.col("sid").alias("sb"), "n"), "sb")
             .groupBy("sa").agg(F.sum("n").alias("heavy_reach")))
    sa = sig.select(F.col("node").alias("a"), F.col("S").alias("Sa"))
    sb = sig.select(F.col("node").alias("b"), F.col("S").alias("Sb"))
    half = cut(_wide_pairs(nodes).select("a", "b").distinct().join(sa.hint("merge"), "a").join(sb.hint("merge"), "b")
               .filter(~F.arrays_overlap("Sa", "Sb")).select("a", "b"))
    wide = half.select("a").unionByName(half.select(F.col("b").alias("a"))).withColumn("extra", F.lit(1).cast("long"))
    extra = _count_in_place(_by_item(nodes)).unionByName(wide).groupBy("a").agg(F.sum("extra").alias("extra"))
    base = sig.select(F.col("node").alias("a"), F.col("S"), F.xxhash64("S").alias("sa"))
    out = (base.join(reach.hint("merge"), "sa", "left").join(extra.hint("merge"), "a", "left")
           .select(F.col("a").alias("node"),
                   (F.when(F.size("S") > 0, F.coalesce("heavy_reach", F.lit(0)) - 1).otherwise(0)
                    + F.coalesce("extra", F.lit(0))).cast("bigint").alias("partners")))
    return out


def top_k_shared_small_sets(memberships: DataFrame, k: int = 10, max_items: int = 8, node: str = "node",
                            item: str = "item") -> DataFrame:
    """Per node, the ``k`` others sharing the most items, for nodes with few items each (exact).

    For a node ``p`` and any other node ``q``, the shared items form a subset
    ``S`` of ``p``'s items, and every node holding ``S`` shares at least ``|S|``
    items with ``p``. So if ``q`` is not among the ``k + 1`` smallest ids holding
    ``S``, at least ``k`` other nodes rank ahead of it. Listing, for every
    non-empty subset of every node's items, the ``k + 1`` smallest ids holding
    it therefore yields every true top-``k`` partner. Nodes with equal sets have
    the same partners, so this is done once per distinct set; the cost is linear
    in the nodes (``2**items`` keys per distinct set) and a hot subset sends at
    most ``k + 1`` rows per task through the shuffle. Ties go to the smaller other
    id. Returns ``(node, other, score, rank)`` with ``score`` the shared count.

    Written sets are many times smaller than in memory, so their joins ask for a
    shuffle: chosen by file size, a broadcast would bring them all to one machine.
    """
    m = memberships.select(F.col(node).alias("node"), F.col(item).alias("item")).dropna().distinct()
    sets = m.groupBy("node").agg(F.array_sort(F.collect_list("item")).alias("S"))
    largest = sets.agg(F.max(F.size("S"))).first()[0] or 0
    if largest > max_items:
        return top_k_overlap(memberships, k=k, measure="shared", node=node, item=item)
    sets = cut(sets)
    first = cut(sets.withColumn("pos", F.row_number().over(Window.partitionBy("S").orderBy("node")))
                .filter(F.col("pos") <= k + 1).select("S", "node", "pos"))
    # every non-empty subset of S, one per bit mask 1 .. 2**|S| - 1
    subsets = F.explode(F.expr(
        "transform(sequence(1, shiftleft(1, size(S)) - 1), "
        "mask -> filter(S, (x, i) -> (shiftright(mask, i) & 1) = 1))")).alias("key")
    holders = (first.select(F.col("node").alias("other"), F.col("S").alias("So"), subsets)
               .withColumn("pos", F.row_number().over(Window.partitionBy("key").orderBy("other")))
               .filter(F.col("pos") <= k + 1).drop("pos"))
    found = (first.filter("pos = 1").select("S", subsets).join(holders.hint("merge"), "key")
             .select("S", "other", F.size(F.array_intersect("S", "So")).cast("double").alias("score")).distinct()
             .withColumn("pos", F.row_number().over(Window.partitionBy("S").orderBy(F.col("score").desc(), F.col("other").asc())))
             .filter(F.col("pos") <= k + 1))
    best = found.groupBy("S").agg(F.array_sort(F.collect_list(F.struct("pos", "other", "score"))).alias("best"))
    others = F.slice(F.filter("best", lambda x: x["other"] != F.col("node")), 1, k)
    return (sets.join(best.hint("merge"), "S").select("node", F.posexplode(others).alias("pos", "b"))
            .select("node", "b.other", "b.score", (F.col("pos") + 1).cast("int").alias("rank")))
