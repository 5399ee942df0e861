"""Typed CSV reads, ground-truth documents, upserts and declared-schema writes."""

from __future__ import annotations

import json
import os
import tempfile

from pyspark.sql.types import BooleanType, DoubleType, LongType, StringType, StructField, StructType

from graphloom.sources.tables import read_ground_truth, read_typed_csv, ring_anchors, ring_members, upsert, write_named, write_table


def test_typed_csv_nulls_and_booleans(spark):
    folder = tempfile.mkdtemp(prefix="csv-", dir="/tmp")
    with open(os.path.join(folder, "a.csv"), "w") as f:
        f.write("id,amount,flag,name\n1,2.5,TRUE,x\n2,,false,\n3,oops,yes,z\n")
    schema = StructType([StructField("id", LongType()), StructField("amount", DoubleType()),
                         StructField("flag", BooleanType()), StructField("name", StringType())])
    rows = sorted(tuple(r) for r in read_typed_csv(spark, folder, schema, boolean_columns=("flag",)).collect())
    assert rows == [(1, 2.5, True, "x"), (2, None, False, None), (3, None, False, "z")]


def test_ground_truth_document(spark):
    folder = tempfile.mkdtemp(prefix="truth-", dir="/tmp")
    doc = {"schema_version": 1, "rings": [
        {"ring_id": 2, "account_ids": [9, 4], "anchor_merchants": [{"merchant_id": 7, "category": "crypto"}]},
        {"ring_id": 1, "account_ids": [4], "anchor_merchants": []}], "whale_account_ids": [5, 5, 6]}
    path = os.path.join(folder, "truth.json")
    with open(path, "w") as f:
        json.dump(doc, f, indent=2)
    rings, whales = read_ground_truth(spark, path)
    assert sorted(tuple(r) for r in ring_members(rings).collect()) == [(1, 4), (2, 4), (2, 9)]
    assert [tuple(r) for r in ring_anchors(rings).collect()] == [(2, 0, 7, "crypto")]
    assert sorted(r[0] for r in whales.collect()) == [5, 6]


def test_upsert_and_schema_kept_when_empty(spark):
    target = spark.createDataFrame([(1, "a"), (2, "b")], "k long, v string")
    source = spark.createDataFrame([(2, "B"), (3, "c")], "k long, v string")
    assert sorted(tuple(r) for r in upsert(target, source, ["k"]).collect()) == [(1, "a"), (2, "B"), (3, "c")]
    schema = StructType([StructField("k", LongType(), metadata={"comment": "key"}), StructField("v", StringType())])
    out = write_table(target.limit(0), tempfile.mkdtemp(prefix="w-", dir="/tmp") + "/t", schema=schema)
    assert out.count() == 0 and out.schema.fieldNames() == ["k", "v"]


def test_earlier_results_stay_readable(spark):
    first = write_named(spark.range(3), "numbers")
    second = write_named(spark.range(5), "numbers")
    assert (first.count(), second.count()) == (3, 5)
