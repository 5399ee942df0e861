"""The product-knowledge graph against plain Python, for one load, batches in any order and reruns.

All products, wordings and texts here are made up for the tests.
"""

from __future__ import annotations

import itertools
import random
import re
import uuid

import pytest
from pyspark.sql import functions as F

from graphloom.plans.retail import entities, refresh
from graphloom.session import table_path

PRODUCTS = "product_id long, product_name string, category string, brand string"
TERMS = "term_id long, entity_type string, name string, phrase string"
TEXTS = "text_id long, source_type string, product_id long, body string, resolution_text string"
PREFIX = {"Feature": ("MENTIONS_FEATURE", "HAS_FEATURE"), "Symptom": ("REPORTS_SYMPTOM", "HAS_SYMPTOM"),
          "Solution": ("PROVIDES_SOLUTION", "HAS_SOLUTION")}


def mentions(text, terms):
    found = set()
    for _, kind, name, phrase in terms:
        if phrase and phrase.strip() and kind in PREFIX:
            pattern = r"(?<!\w)" + r"\s+".join(map(re.escape, phrase.split())) + r"(?!\w)"
            if re.search(pattern, text, re.IGNORECASE):
                found.add((kind, " ".join(name.lower().split())))
    return found


def expected_graph(products, terms, texts):
    known = {p[0] for p in products}
    edges = set()
    for pid, _, category, brand in products:
        edges |= {(e, "product", str(pid), t, v) for e, t, v in (("IN_CATEGORY", "category", category), ("MADE_BY", "brand", brand)) if v and v.strip()}
    for tid, source, pid, body, resolution in texts:
        if source == "query":
            continue
        parts = [x for x in (body, resolution if source == "ticket" else None) if x and x.strip()]
        found = mentions("\n\n---\n\n".join(parts), terms)
        if pid in known:
            edges.add(({"article": "COVERS", "ticket": "ABOUT", "review": "REVIEWS"}[source], source, str(tid), "product", str(pid)))
        for kind, name in found:
            edges.add((PREFIX[kind][0], source, str(tid), kind, name))
            if pid in known:
                edges.add((PREFIX[kind][1], "product", str(pid), kind, name))
        for (k, a), (m, b) in itertools.permutations(found, 2):
            relation = {("Feature", "Symptom"): "RELATED_TO", ("Symptom", "Solution"): "HAS_SOLUTION", ("Feature", "Solution"): "RELATED_TO"}.get((k, m))
            if relation:
                edges.add((relation, k, a, m, b))
    return edges


@pytest.fixture(scope="module")
def tables():
    rng = random.Random(4)
    terms = [(1, "Feature", "Quiet handle", "quiet handle"), (2, "Feature", " quiet  HANDLE", "handle is quiet"), (3, "Symptom", "torn O-ring", "O-ring is torn"),
             (4, "Symptom", "torn o-ring", "torn O-ring"), (5, "Solution", "dry the valve", "dry valve"), (6, "Solution", "dry the valve", None),
             (7, "Brand", "Acme", "acme"), (8, "Feature", "handle", "handle"), (9, "Symptom", "never seen", "never seen"), (10, "Solution", "café", "CAFÉ")]
    products = [(i, f"p{i}", ["Tools", None, " ", "Toys"][i % 4], ["Acme", "", "Zeta"][i % 3]) for i in range(8)]
    bits = ["Quiet\nhandle", "the handle is  quiet", "manhandle", "quiet handles", "O-RING is torn", "torn O-ring", "Dry valve", "valve", "acme", ".", "Café", "x", ""]
    text = lambda: rng.choice([None, " ", " ".join(rng.choice(bits) for _ in range(4))])
    texts = [(i, rng.choice(["article", "ticket", "review", "query"]), rng.choice([None, 99, *range(8)]), text(), text()) for i in range(150)]
    return products, terms, texts


def frames(spark, products, terms, texts):
    return spark.createDataFrame(products, PRODUCTS), spark.createDataFrame(terms, TERMS), spark.createDataFrame(texts, TEXTS)


def fresh_root(spark):
    return table_path(spark, f"knowledge-test/{uuid.uuid4().hex}")


def test_one_load_matches_plain_python(spark, tables):
    root = fresh_root(spark)
    edges = refresh.refresh_knowledge_graph(spark, root, *frames(spark, *tables))
    rows = [tuple(r) for r in edges.select(*refresh.GRAPH).collect()]
    assert len(rows) == len(set(rows)) and set(rows) == expected_graph(*tables)
    counts = {(r["kind"], r["name"]): r["n"] for r in refresh.latest_table(spark, root, "counts").collect()}
    assert counts["edge", "IN_CATEGORY"] == sum(r[0] == "IN_CATEGORY" for r in rows) and counts["node", "product"] == 8
    products, _, texts = tables
    reasons = {(r["text_id"], r["reason"]) for r in refresh.latest_table(spark, root, "quarantined").collect()}
    assert {i for i, why in reasons if why == "unknown product"} == {t[0] for t in texts if t[1] != "query" and t[2] == 99}
    assert {i for i, why in reasons if why == "no product"} == {t[0] for t in texts if t[1] != "query" and t[2] is None}


@pytest.mark.parametrize("order", [(0, 1, 2), (2, 0, 1)])
def test_batches_in_any_order_and_reruns(spark, tables, order):
    root = fresh_root(spark)
    part = lambda i: [rows[i::3] for rows in tables]
    for i in order:
        refresh.refresh_knowledge_graph(spark, root, *frames(spark, *part(i)))
    want = expected_graph(*tables)
    again = refresh.refresh_knowledge_graph(spark, root, *frames(spark, *part(order[0])))
    rows = [tuple(r) for r in again.select(*refresh.GRAPH).collect()]
    assert len(rows) == len(set(rows)) and set(rows) == want
    nodes = refresh.latest_table(spark, root, "nodes")
    assert nodes.count() == nodes.distinct().count()


def test_entity_stats_count_products_once(spark):
    products = spark.createDataFrame([(1, "a", "Tools", None), (2, "b", "Tools", None), (3, "c", None, None)], PRODUCTS)
    links = spark.createDataFrame([(1, "Symptom", "torn", 5), (2, "Symptom", "torn", 1), (3, "Symptom", "torn", 1), (2, "Symptom", "wet", 9)],
                                  "product_id long, entity_type string, name string, n_documents long")
    got = {(r["category"], r["name"]): (r["n_products"], r["n_documents"], r["place"]) for r in entities.entity_stats_df(products, links).collect()}
    assert got == {(None, "torn"): (3, 7, 1), (None, "wet"): (1, 9, 2), ("Tools", "torn"): (2, 6, 1), ("Tools", "wet"): (1, 9, 2)}


def test_empty_tables(spark, tables):
    empty = [df.limit(0) for df in frames(spark, *tables)]
    assert refresh.refresh_knowledge_graph(spark, fresh_root(spark), *empty).count() == 0
