"""Helpers shared by the streaming jobs: versioned snapshots on shared storage.

Parquet has no transactions, so a job that must never overwrite what it reads
writes every new state under ``<root>/v=<n>`` and marks it complete with a
one-row commit file written last. Readers take the highest committed version.
A replayed micro-batch writes the same version again, which makes the writes
idempotent by batch id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return fs.exists(p)


def committed_versions(spark: SparkSession, root: str) -> list[int]:
    """Versions under ``root`` whose commit marker exists, ascending."""
    fs, p = _fs(spark, root)
    if not fs.exists(p):
        return []
    out = []
    for st in fs.listStatus(p):
        name = st.getPath().getName()
        if name.startswith("v=") and fs.exists(st.getPath().suffix("/_COMMITTED")):
            out.append(int(name[2:]))
    return sorted(out)


def latest_version(spark: SparkSession, root: str, below: int | None = None) -> int | None:
    vs = [v for v in committed_versions(spark, root) if below is None or v < below]
    return vs[-1] if vs else None


def version_path(root: str, version: int) -> str:
    return f"{root.rstrip('/')}/v={version}"


def commit(spark: SparkSession, root: str, version: int) -> None:
    """Mark version ``version`` of ``root`` complete."""
    fs, p = _fs(spark, version_path(root, version) + "/_COMMITTED")
    fs.create(p, True).close()


def write_version(df: DataFrame, root: str, version: int, name: str) -> DataFrame:
    """Overwrite table ``name`` of version ``version`` and return it read back."""
    path = f"{version_path(root, version)}/{name}"
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_version(spark: SparkSession, root: str, version: int, name: str, schema=None) -> DataFrame:
    path = f"{version_path(root, version)}/{name}"
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(path)


def read_parts(spark: SparkSession, root: str, versions: list[int], name: str, schema: str) -> DataFrame:
    """What all ``versions`` added to table ``name``; empty if there are none."""
    paths = [f"{version_path(root, v)}/{name}" for v in versions]
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def latest_batch(spark: SparkSession, path: str) -> int:
    """Number of the last micro-batch that a file stream committed to ``path``; -1 before any."""
    fs, p = _fs(spark, f"{path}/_spark_metadata")
    names = [st.getPath().getName().split(".")[0] for st in fs.listStatus(p)] if fs.exists(p) else []
    return max((int(n) for n in names if n.isdigit()), default=-1)


def with_file_metadata(df: DataFrame) -> DataFrame:
    """Add ``_source_file`` (the input file path) and ``_ingested_at`` (the batch time)."""
    return df.select("*", F.col("_metadata.file_path").alias("_source_file"),
                     F.current_timestamp().alias("_ingested_at"))
