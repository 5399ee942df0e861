"""Row expectations: named rules that drop violating rows and count them.

A rule is a boolean column; a NULL result counts as a violation. ``expect``
keeps rows that pass every rule and returns the per-rule violation counts as a
lazily evaluated DataFrame (one aggregate pass over the input, partial per
task). ``observe_expectations`` attaches the same counts as an observed metric,
which also works on streaming DataFrames.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F


def passes(rule: Column) -> Column:
    return F.coalesce(rule, F.lit(False))


def keep_valid(df: DataFrame, rules: dict[str, Column]) -> DataFrame:
    """Rows passing every rule. A filter drops NULL results by itself, so the
    rules go in as they are and simple ones reach the Parquet scan as pushed filters."""
    cond = None
    for rule in rules.values():
        cond = rule if cond is None else cond & rule
    return df if cond is None else df.filter(cond)


def violation_counts(df: DataFrame, rules: dict[str, Column], table: str) -> DataFrame:
    """``(table_name, rule, violations, total_rows)`` for every rule, zeros included."""
    aggs = [F.count_if(~passes(r)).alias(f"r{i}") for i, r in enumerate(rules.values())]
    wide = df.agg(F.count(F.lit(1)).alias("total_rows"), *aggs)
    pairs = ", ".join(f"'{name}', r{i}" for i, name in enumerate(rules))
    return wide.select(F.lit(table).alias("table_name"), "total_rows",
                       F.expr(f"stack({len(rules)}, {pairs}) as (rule, violations)")).select(
        "table_name", "rule", F.col("violations").cast("bigint"), F.col("total_rows").cast("bigint"))


def expect(df: DataFrame, rules: dict[str, Column], table: str) -> tuple[DataFrame, DataFrame]:
    """Rows passing every rule, and the violation counts per rule."""
    return keep_valid(df, rules), violation_counts(df, rules, table)


def observe_expectations(df: DataFrame, rules: dict[str, Column], name: str) -> tuple[DataFrame, Observation]:
    """Attach per-rule violation counts as an observation, then drop violating rows."""
    obs = Observation(name)
    observed = df.observe(obs, F.count(F.lit(1)).alias("total_rows"),
                          *[F.count_if(~passes(r)).alias(k) for k, r in rules.items()])
    return keep_valid(observed, rules), obs
