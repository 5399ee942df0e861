"""Spark session settings and the shared folders that jobs write to.

Iterative jobs cut their lineage with reliable checkpoints, and jobs that
persist tables write them under an output root. Both folders must be visible to
every executor, so they come from the session: ``spark.checkpoint.dir`` and
``graphloom.output.dir``. A caller sets its own only where the cluster names
none (for example in tests).
"""

from __future__ import annotations

from pyspark.sql import SparkSession

OUTPUT_CONF = "graphloom.output.dir"
CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "graphloom",
                  extra: dict | None = None) -> SparkSession:
    """A session with adaptive execution, skew-join splitting and UTC time."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "16g")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, registered with the context.

    Raises when the session names none: a machine-local fallback would not
    survive the loss of an executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get(CHECKPOINT_CONF, None)
    if not configured:
        raise RuntimeError(f"set {CHECKPOINT_CONF} to a folder shared by all executors")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def ensure_checkpoint_dir(spark: SparkSession, fallback: str) -> str:
    """Use the session's checkpoint folder, or ``fallback`` only if none is set."""
    if not spark.sparkContext.getCheckpointDir() and not spark.conf.get(CHECKPOINT_CONF, None):
        spark.sparkContext.setCheckpointDir(fallback)
    return checkpoint_dir(spark)


def output_root(spark: SparkSession) -> str:
    """Folder for written tables: ``graphloom.output.dir``, else beside the checkpoints."""
    configured = spark.conf.get(OUTPUT_CONF, None)
    if configured:
        return configured.rstrip("/")
    return checkpoint_dir(spark).rstrip("/") + "/graphloom-tables"


def table_path(spark: SparkSession, name: str) -> str:
    return f"{output_root(spark)}/{name}"
