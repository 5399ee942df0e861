"""Joins on keys of which one may hold a large share of all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_counted(rows: DataFrame, counts: DataFrame, key: str, n: str = "n", most: int = 1000) -> DataFrame:
    """``rows`` with the columns of ``counts``, which has one row for each key it keeps and its number of rows in ``n``.

    Keys that hold more than one in ``most`` of the counted rows are broadcast; there are
    fewer than ``most`` of them in any input, so their rows stay where they are. All other
    keys are shuffled. Null keys match nothing. Both inputs are read more than once.
    """
    total = counts.agg(F.sum(n)).first()[0] or 0
    large = F.col(n) * most > total
    frequent = F.broadcast(counts.filter(large))
    others = rows.join(frequent.select(key), key, "left_anti").join(counts.filter(~large), key)
    return rows.join(frequent, key).unionByName(others)
