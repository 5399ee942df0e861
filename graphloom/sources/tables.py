"""Reading raw tables and writing typed result tables.

Raw inputs are Parquet files named after their table. Results are written as
Parquet with a declared schema (column comments ride along in field metadata),
optionally range-partitioned and sorted on a clustering key so that readers
skip files by their min/max statistics.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from graphloom.session import table_path


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<base_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def read_typed_csv(spark: SparkSession, path: str, schema: StructType,
                   boolean_columns: tuple[str, ...] = ()) -> DataFrame:
    """Header CSV read as text, then cast to ``schema``.

    Empty strings become NULL; a boolean column is true only when its lower-cased
    text is exactly ``true``.
    """
    text_schema = StructType([StructField(f.name, StringType(), True) for f in schema.fields])
    raw = spark.read.option("header", True).csv(path, schema=text_schema)
    cols = []
    for field in schema.fields:
        text = F.nullif(F.col(field.name), F.lit(""))
        if field.name in boolean_columns:
            cols.append(F.when(text.isNull(), None).otherwise(F.lower(text) == "true").alias(field.name))
        else:
            cols.append(text.try_cast(field.dataType).alias(field.name))
    return raw.select(*cols)


def read_ground_truth(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """Planted rings and whales from a nested JSON ground-truth document.

    The document holds ``rings`` (``ring_id``, ``account_ids``,
    ``anchor_merchants`` of ``merchant_id`` and ``category``) and
    ``whale_account_ids``. Returns ``(ring_truth, whales)`` with the ring table
    in the same shape as the ``ring_truth`` Parquet table.
    """
    schema = ("rings ARRAY<STRUCT<ring_id: BIGINT, account_ids: ARRAY<BIGINT>, "
              "anchor_merchants: ARRAY<STRUCT<merchant_id: BIGINT, category: STRING>>>>, "
              "whale_account_ids ARRAY<BIGINT>")
    doc = spark.read.option("multiLine", True).schema(schema).json(path)
    rings = doc.select(F.explode("rings").alias("r")).select(
        F.col("r.ring_id").alias("ring_id"), F.array_sort("r.account_ids").alias("account_ids"),
        F.col("r.anchor_merchants").alias("anchor_merchants"))
    whales = doc.select(F.explode("whale_account_ids").alias("account_id")).distinct()
    return rings, whales


def ring_members(ring_truth: DataFrame) -> DataFrame:
    """Planted rings as ``(ring_id, account_id)`` rows, one per listed member."""
    return ring_truth.select("ring_id", F.explode("account_ids").alias("account_id")).distinct()


def ring_anchors(ring_truth: DataFrame) -> DataFrame:
    """Anchor merchants per ring as ``(ring_id, pos, merchant_id, category)``, in listed order."""
    return ring_truth.select("ring_id", F.posexplode("anchor_merchants").alias("pos", "anchor")).select(
        "ring_id", "pos", F.col("anchor.merchant_id").alias("merchant_id"),
        F.col("anchor.category").alias("category"))


def with_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Reorder and cast ``df`` to ``schema``, attaching field comments as metadata."""
    cols = []
    for field in schema.fields:
        col = F.col(field.name).cast(field.dataType)
        cols.append(col.alias(field.name, metadata=field.metadata or {}))
    return df.select(*cols)


def write_table(df: DataFrame, path: str, schema: StructType | None = None,
                cluster_by: list[str] | None = None, partitions: int | None = None) -> DataFrame:
    """Overwrite ``path`` with ``df`` and return the written table.

    The declared schema is kept even when ``df`` is empty. ``cluster_by`` range-
    partitions and sorts rows so each file covers a narrow key range.
    """
    spark = df.sparkSession
    out = with_schema(df, schema) if schema is not None else df
    if cluster_by:
        n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
        out = out.repartitionByRange(n, *cluster_by).sortWithinPartitions(*cluster_by)
    out.write.mode("overwrite").parquet(path)
    return spark.read.schema(out.schema).parquet(path)


def write_named(df: DataFrame, name: str, schema: StructType | None = None,
                cluster_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as a new version of table ``name`` under the session's output root.

    Each call has a folder of its own, so results of earlier calls stay readable.
    """
    version = f"{name}/{time.strftime('%Y%m%dT%H%M%S', time.gmtime())}-{uuid.uuid4().hex[:12]}"
    return write_table(df, table_path(df.sparkSession, version), schema=schema, cluster_by=cluster_by)


def upsert(target: DataFrame | None, source: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of ``source`` replace rows of ``target`` with equal ``keys``; the rest are kept.

    Returns the new snapshot as a plan; callers write it to a fresh folder, never
    over the one ``target`` was read from.
    """
    if target is None:
        return source
    kept = target.join(source.select(*keys).distinct(), on=keys, how="left_anti")
    return kept.unionByName(source.select(*target.columns))
