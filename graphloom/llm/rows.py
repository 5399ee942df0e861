"""Rows carried whole beside an operator's own columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def whole_row(df: DataFrame) -> Column:
    """All columns of ``df`` as one named ``_row``, so that no name clashes with an operator's own; ``_row.*`` unpacks them."""
    return F.struct(*[F.col(f"`{c}`") for c in df.columns]).alias("_row")
