"""Sales that arrive in batches equal one load. The order lines are made up for the test."""

from __future__ import annotations

import random
import uuid

import pytest

from graphloom.plans.retail.sales import refresh_sales
from graphloom.session import output_root
from graphloom.streaming import files

LINE = "l_orderkey long, l_partkey long, l_linenumber int, l_quantity double, l_extendedprice double, l_discount double, l_returnflag string"


@pytest.fixture(scope="module")
def tables(spark):
    rnd = random.Random(2)
    lines = [(rnd.randrange(45), rnd.randrange(7), n % 4, rnd.choice([1.0, 2.0, None]), rnd.choice([8.0, 16.0, 0.0, None]),
              rnd.choice([0.0, 0.5, None]), rnd.choice(["R", "N", None])) for n in range(200)]
    orders = [(i, rnd.randrange(6), None if i % 11 == 0 else f"2024-{1 + i % 5:02}-{1 + i % 28:02}") for i in range(40)]
    part = [(i, f"p{i}", "Acme", [None, " ", "NEW TIN", "OLD TIN", "OLD"][i % 5], 1, 1.0) for i in range(6)]
    customers = [(i, [None, "", "HOME", "SHOP"][i % 4]) for i in range(5)]
    frames = (spark.createDataFrame(lines + lines[:20], LINE), spark.createDataFrame(orders, "o_orderkey long, o_custkey long, o_orderdate string"),
              spark.createDataFrame(part, "p_partkey long, p_name string, p_brand string, p_type string, p_size int, p_retailprice double"),
              spark.createDataFrame(customers, "c_custkey long, c_mktsegment string"))
    return set(lines), orders, part, customers, frames


def by_hand(lines, orders, part, customers):
    dated = {o: (c, d) for o, c, d in orders}
    kinds = {p[0]: (p[3] or "").split(" ")[0] or "unknown" for p in part}
    segments = {c: s or "unknown" for c, s in customers}
    groups = {}
    for o, p, _, units, price, discount, flag in lines:
        customer, day = dated.get(o, (None, None))
        if day and price is not None:
            g = groups.setdefault((int(day[5:7]), kinds.get(p, "unknown"), segments.get(customer, "unknown")), [set(), 0, 0, 0])
            revenue = price * (1 - (discount or 0))
            g[0].add(o)
            g[1:] = g[1] + (units or 0), g[2] + revenue, g[3] + (revenue if flag == "R" else 0)
    out = {}
    for (month, *rest), (seen, units, revenue, back) in groups.items():
        before = groups.get((month - 1, *rest), [0, 0, 0])[2]
        out[month, *rest] = (len(seen), units, revenue, back / revenue if revenue else None, revenue / before - 1 if before else None)
    return out


def result(df):
    return {(r["month"].month, r["category"], r["segment"]): tuple(r[3:]) for r in df.collect()}


def test_batches_in_any_order_equal_one_load(spark, tables):
    *rows, (lines, orders, part, customers) = tables
    want = by_hand(*rows)
    new_root = lambda: f"{output_root(spark)}/sales-{uuid.uuid4().hex}"
    assert result(refresh_sales(spark, new_root(), lines, orders, part, customers)) == want
    root = new_root()
    refresh_sales(spark, root, lines.filter("l_orderkey % 3 < 2"), orders.filter("o_orderkey < 9"))
    refresh_sales(spark, root, lines.filter("l_orderkey % 3 > 0"), part=part, customers=customers.filter("c_custkey < 2"))
    assert result(refresh_sales(spark, root, lines, orders, customers=customers)) == want
    assert result(refresh_sales(spark, root, lines, orders, part, customers)) == want
    assert files.committed_versions(spark, root) == [0, 1, 2]
    read = lambda name: files.read_version(spark, root, 2, name)
    assert read("sales").count() + read("set_aside").count() == len(rows[0])
    assert {r["reason"] for r in read("set_aside").select("reason").collect()} == {"unknown order", "undated order", "no price"}
