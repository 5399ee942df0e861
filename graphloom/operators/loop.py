"""Lineage control for iterative jobs.

Every round of an iterative algorithm adds joins to the plan; after a few
rounds the plan, and the work redone when an executor is lost, grows without
bound. ``cut`` writes the current state as Parquet under the session's shared
checkpoint folder and restarts the plan from a plain scan of those files.
(A ``Dataset.checkpoint`` keeps a reference to the plan it came from, so over
many rounds planning time itself grows; a written table does not.) The files
also carry exact row counts and sizes, which lets adaptive execution pick
broadcast joins for small states.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql.types import IntegerType, StructField, StructType

from graphloom.session import checkpoint_dir


def cut(df: DataFrame) -> DataFrame:
    """Materialise ``df`` as a written table in the shared checkpoint folder and return its scan."""
    spark = df.sparkSession
    path = f"{checkpoint_dir(spark).rstrip('/')}/cut-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def is_empty(df: DataFrame) -> bool:
    return df.limit(1).count() == 0


class Steps:
    """A table that grows by one written step a round.

    A search that must know all rows found so far would otherwise write them again
    in every round. ``read`` returns all steps in one scan, numbered from 0 in
    column ``step``.
    """

    def __init__(self, first: DataFrame):
        self.spark = first.sparkSession
        self.path = f"{checkpoint_dir(self.spark).rstrip('/')}/steps-{uuid.uuid4().hex}"
        self.schema = first.schema
        self.count = 0
        self.last = self.add(first)

    def add(self, rows: DataFrame) -> DataFrame:
        """Write the next step and return its scan."""
        path = f"{self.path}/step={self.count}"
        rows.write.parquet(path)
        self.count += 1
        self.last = self.spark.read.schema(self.schema).parquet(path)
        return self.last

    def read(self) -> DataFrame:
        schema = StructType([*self.schema.fields, StructField("step", IntegerType())])
        return self.spark.read.schema(schema).parquet(self.path)
