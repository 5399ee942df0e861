"""Order statistics and distributed ranks against plain Python."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from graphloom.functions.ranking import kth_smallest, percentiles, rank_within, sum_of_largest, sums_before, top_n


def test_rank_within_matches_sorting(spark):
    rng = random.Random(9)
    # one group holds most rows; scores repeat so the id breaks ties
    rows = [(0 if rng.random() < 0.7 else rng.randrange(1, 6), rng.randrange(20) / 4.0, i) for i in range(3000)]
    df = spark.createDataFrame(rows, "g long, score double, id long").repartition(7)
    got = {r["id"]: r["rk"] for r in rank_within(df, ["g"], [F.col("score").desc(), F.col("id").asc()], "rk")
           .collect()}
    want = {}
    for g in {r[0] for r in rows}:
        members = sorted((r for r in rows if r[0] == g), key=lambda r: (-r[1], r[2]))
        for pos, r in enumerate(members, 1):
            want[r[2]] = pos
    assert got == want


def test_order_statistics(spark):
    # more rows than the single-sort cut-off, with many repeated values
    df = spark.range(120_000).select(F.col("id"), (F.pmod(F.col("id") * 7919, F.lit(10007)) / 4.0).alias("x"))
    vals = [r["x"] for r in df.collect()]
    srt = sorted(vals)
    assert kth_smallest(df, "x", 1) == srt[0]
    assert kth_smallest(df, "x", 60_000) == srt[59_999]
    assert abs(sum_of_largest(df, "x", 12_000) - sum(srt[-12_000:])) < 1e-6 * sum(srt[-12_000:])
    top = {r["id"] for r in top_n(df, "x", "id", 500).collect()}
    want = {i for _, i in sorted((-v, i) for i, v in enumerate(vals))[:500]}
    assert top == want


def test_one_dominant_value_in_a_large_table(spark):
    n = 60_001
    df = spark.range(n).select(F.when(F.col("id") == 7, 2.0).otherwise(1.0).alias("x"), "id")
    assert kth_smallest(df, "x", n) == 2.0 and kth_smallest(df, "x", 30_000) == 1.0
    assert sum_of_largest(df, "x", 50_500) == 50_501.0
    assert top_n(df, "x", "id", 3).count() == 3


def test_running_sums_match_plain_python(spark):
    rows = [(None if i == 0 else i / 4.0, i % 7, i % 3) for i in range(2000)]
    out = sums_before(spark.createDataFrame(rows, "x double, p long, n long").repartition(7), "x", ["p", "n"])
    got = {r.x: (r.p, r.n, r.p_before, r.n_before) for r in out.collect()}
    p = n = 0
    for x, own_p, own_n in rows:
        assert got[x] == (own_p, own_n, p, n)
        p, n = p + own_p, n + own_n


def test_percentiles_interpolate_between_sorted_values(spark):
    rng = np.random.default_rng(3)
    values = [*rng.integers(0, 40, 500).astype(float), *rng.normal(size=300)]
    df = spark.createDataFrame([(float(v),) for v in values] + [(None,)], "x double").repartition(7)
    shares = [0.0, 0.25, 0.5, 0.9, 0.99, 1.0]
    assert np.allclose(percentiles(df, "x", shares), np.quantile(values, shares))
    assert percentiles(df.filter("x is null"), "x", [0.5]) == [None]
