"""Exact order statistics without a single-task sort.

``orderBy(...).limit(m)`` keeps ``m`` rows per task, which is fine for a top-20
list but not for "the top decile". Here the values are cut into about a hundred
ranges with ``approx_percentile``; counts per range (a hundred rows) locate the
range holding the m-th largest value, and only that range is examined again.
Each round shrinks the candidate range about a hundredfold, so a billion rows
need two or three aggregate passes. Ties do not matter for a sum of values.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

SMALL = 50_000


def _bucket(cuts: Column, x: Column) -> Column:
    """Odd numbers for the cut values themselves, even ones for the ranges between them.

    A value that fills most of the table is always a cut; in a bucket of its own it
    leaves a smaller range to examine in every round.
    """
    return F.size(F.filter(cuts, lambda c: c < x)) + F.size(F.filter(cuts, lambda c: c <= x))


def sum_of_largest(df: DataFrame, col: str, m: int) -> float:
    """Sum of the ``m`` largest non-NULL values of ``col`` (exact)."""
    d = df.select(F.col(col).cast("double").alias("x")).filter(F.col("x").isNotNull())
    total = 0.0
    while m > 0:
        n = d.count()
        if n == 0:
            break
        if m >= n:
            return total + (d.agg(F.sum("x")).first()[0] or 0.0)
        if n <= SMALL:
            return total + (d.orderBy(F.col("x").desc()).limit(m).agg(F.sum("x")).first()[0] or 0.0)
        lo, hi = d.agg(F.min("x"), F.max("x")).first()
        if lo == hi:
            return total + m * lo
        qs = [i / 100 for i in range(1, 100)]
        cuts = sorted(set(d.agg(F.percentile_approx("x", qs, 10000)).first()[0]))
        arr = F.array(*[F.lit(float(c)) for c in cuts])
        bucketed = d.withColumn("b", _bucket(arr, F.col("x")))
        stats = sorted(bucketed.groupBy("b").agg(F.count(F.lit(1)).alias("n"), F.sum("x").alias("s")).collect(),
                       key=lambda r: -r["b"])
        taken = 0
        target = None
        for r in stats:
            if taken + r["n"] <= m:
                taken += r["n"]
                total += r["s"]
            else:
                target = r["b"]
                break
        m -= taken
        if target is None or m == 0:
            break
        d = bucketed.filter(F.col("b") == target).select("x")
    return total


def kth_smallest(df: DataFrame, col: str, k: int):
    """The ``k``-th smallest non-NULL value of a numeric column (1-based, exact)."""
    d = df.select(F.col(col).alias("x")).filter(F.col("x").isNotNull())
    while True:
        n = d.count()
        if n == 0 or k < 1 or k > n:
            return None
        if n <= SMALL:
            return d.orderBy("x").limit(k).agg(F.max("x")).first()[0]
        lo, hi = d.agg(F.min("x"), F.max("x")).first()
        if lo == hi:
            return lo
        qs = [i / 100 for i in range(1, 100)]
        cuts = sorted(set(d.agg(F.percentile_approx("x", qs, 10000)).first()[0]))
        arr = F.array(*[F.lit(c) for c in cuts])
        bucketed = d.withColumn("b", _bucket(arr, F.col("x")))
        stats = sorted(bucketed.groupBy("b").agg(F.count(F.lit(1)).alias("n")).collect(), key=lambda r: r["b"])
        seen = 0
        for r in stats:
            if seen + r["n"] >= k:
                k -= seen
                d = bucketed.filter(F.col("b") == r["b"]).select("x")
                break
            seen += r["n"]


def top_n(df: DataFrame, key: str, tiebreak: str, n: int) -> DataFrame:
    """Exactly the ``n`` rows with the largest ``key``, ties by smallest ``tiebreak``.

    Both columns numeric and non-NULL. Found with order statistics instead of a
    sort, so ``n`` may be a large fraction of the table.
    """
    if n <= 0:
        return df.limit(0)
    total = df.count()
    if n >= total:
        return df
    neg = df.withColumn("_neg", -F.col(key))
    v = kth_smallest(neg, "_neg", n)
    above = neg.filter(F.col("_neg") < F.lit(v))
    need = n - above.count()
    ties = neg.filter(F.col("_neg") == F.lit(v))
    t = kth_smallest(ties, tiebreak, need)
    return above.unionByName(ties.filter(F.col(tiebreak) <= F.lit(t))).drop("_neg")


def rank_within(df: DataFrame, group_cols: list[str], order_cols: list, name: str, kind: str = "int") -> DataFrame:
    """``row_number()`` within each group, without sorting a whole group in one task.

    A window partitioned by the group sends every row of a group to one task,
    so one huge group is one huge sort. Here rows are sorted globally by
    ``(group, order)`` with a range-partitioned sort that spreads any group over
    many tasks; a row's global position is its partition's start (a running sum
    over per-partition counts, one row per partition) plus its place in the
    partition, and the rank is that position minus the group's first position,
    plus one. ``order_cols`` must break all ties (end with a unique key); group
    keys must be non-NULL.
    """
    from graphloom.operators.loop import cut

    keys = [F.col(c).asc() for c in group_cols] + list(order_cols)
    placed = cut(df.orderBy(*keys).select("*", F.spark_partition_id().alias("_pid"),
                                          F.monotonically_increasing_id().alias("_mid")))
    parts = placed.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_base"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("_pid", "_base", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    pos = placed.join(F.broadcast(parts), "_pid").withColumn(
        "_g", F.col("_start") + F.col("_mid") - F.col("_base"))
    first = pos.groupBy(*group_cols).agg(F.min("_g").alias("_g0"))
    return (pos.join(first, group_cols).withColumn(name, (F.col("_g") - F.col("_g0") + 1).cast(kind))
            .drop("_pid", "_mid", "_base", "_start", "_g", "_g0"))


def sums_before(df: DataFrame, order_col: str, cols: list[str]) -> DataFrame:
    """``df`` with ``<col>_before`` for each of ``cols``: its sum over all rows of smaller ``order_col``.

    ``order_col`` must be unique. A window over the whole table would sort it in one
    task; here a range-partitioned sort spreads it, each partition has its own running
    sum, and the sums of the partitions before it (one row each) are added.
    """
    from graphloom.operators.loop import cut

    placed = cut(df.orderBy(order_col).select("*", F.spark_partition_id().alias("_pid")))
    parts = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    rows = Window.partitionBy("_pid").orderBy(order_col).rowsBetween(Window.unboundedPreceding, -1)
    before = lambda c, w: F.coalesce(F.sum(c).over(w), F.lit(0))
    starts = (placed.groupBy("_pid").agg(*[F.sum(c).alias(f"_{c}") for c in cols])
              .select("_pid", *[before(f"_{c}", parts).alias(f"_{c}_start") for c in cols]))
    return (placed.withColumns({f"_{c}_own": before(c, rows) for c in cols}).join(F.broadcast(starts), "_pid")
            .select(*df.columns, *[(F.col(f"_{c}_start") + F.col(f"_{c}_own")).alias(f"{c}_before") for c in cols]))


def percentiles(df: DataFrame, col: str, shares: list[float]) -> list[float | None]:
    """Values at positions ``share * (n - 1)`` of the sorted non-NULL values, interpolated between neighbours (exact).

    Equal values are counted first, and running sums of those counts tell which value
    stands at a position, so no task holds all values. All None if there are none.
    """
    values = (df.select(F.col(col).cast("double").alias("x")).filter("x is not null")
              .groupBy("x").agg(F.count(F.lit(1)).alias("n")))
    placed = sums_before(values, "x", ["n"])
    n = placed.agg(F.sum("n")).first()[0]
    if not n:
        return [None] * len(shares)
    positions = [share * (n - 1) for share in shares]
    places = sorted({place for p in positions for place in (math.floor(p), math.ceil(p))})
    holds = lambda place: (F.col("n_before") <= place) & (F.col("n_before") + F.col("n") > place)
    found = placed.agg(*[F.max(F.when(holds(place), F.col("x"))) for place in places]).first()
    at = dict(zip(places, found))
    low = lambda p: at[math.floor(p)]
    return [low(p) if p == math.floor(p) else (math.ceil(p) - p) * low(p) + (p - math.floor(p)) * at[math.ceil(p)]
            for p in positions]
