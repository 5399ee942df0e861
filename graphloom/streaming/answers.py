"""The assistant's answer cache, replayed over a stream of its tasks.

A finished task's outcome is kept for 24 hours under the task's text. The same task asked
again in that time is answered from it, which doesn't prolong it. The entries of a text so
form a chain: the first answered task, then the first one more than 24 hours later, and so on.

Tasks may arrive late, and a late one can change what later tasks are answered from. The
stream therefore only adds to the history, each file once across restarts, and the replay
reads the history in order of time. It doesn't walk through a text's tasks one by one: tasks
that start at the same time count as one step, and the chain leaps from entry to entry by
binary search. Each task then finds its entry by a join on text and day, so a text that makes
up a third of all tasks is spread over as many groups as there are days.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from graphloom.functions.exprs import strip_ws
from graphloom.functions.ranking import rank_within
from graphloom.operators.loop import cut
from graphloom.session import table_path
from graphloom.sources.tables import write_table
from graphloom.streaming.supply import ingest_stream

HOURS = 24
TRACES = "trace_id bigint, started_at timestamp, task string, outcome string"


def cache_entries_df(tasks: DataFrame, span: int) -> DataFrame:
    """``(key, stored_at, answer_trace_id)``: every entry that the cache ever held for ``tasks(key, at, trace_id, answered)``.

    ``at`` and ``span``, the time that an entry lasts, are in microseconds.
    """
    steps = tasks.filter(F.col("answered") & F.col("key").isNotNull() & F.col("at").isNotNull()).groupBy("key", "at").agg(F.min("trace_id").alias("trace_id"))

    def chain(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("at")
        at, taken, i = pdf["at"].to_numpy(), [], 0
        while i < len(at):
            taken.append(i)
            i = int(np.searchsorted(at, at[i] + span, side="right"))
        own = pdf.iloc[taken]
        return pd.DataFrame({"key": own["key"], "stored_at": own["at"], "answer_trace_id": own["trace_id"]})

    return steps.groupBy("key").applyInPandas(chain, "key string, stored_at bigint, answer_trace_id bigint")


def replay_cache_df(traces: DataFrame, hours: int = HOURS) -> tuple[DataFrame, DataFrame]:
    """What each task was answered from, and the cache as it stands in the end.

    The first table has ``(trace_id, is_hit, answer_trace_id, hit_number)``, one row per trace:
    hits count from 1 for each entry, in order of ``started_at`` and ``trace_id``. The second has
    ``(task, answer_trace_id, stored_at, outcome, hit_count)``, the last entry of each text.
    A trace without time or task is a miss and stores nothing. Repeated rows count once.
    """
    span = hours * 3_600_000_000
    tasks = cut(traces.dropDuplicates(["trace_id"]).select(
        "trace_id", F.lower(strip_ws("task")).alias("key"), F.unix_micros("started_at").alias("at"), F.col("outcome").isNotNull().alias("answered"), "outcome"))
    entries = cut(cache_entries_df(tasks, span))
    day = lambda at: F.floor(F.col(at) / span)
    near = entries.select("key", "stored_at", "answer_trace_id", F.explode(F.array(day("stored_at"), day("stored_at") + 1)).alias("day"))
    after = (F.col("at") > F.col("stored_at")) | ((F.col("at") == F.col("stored_at")) & (F.col("trace_id") > F.col("answer_trace_id")))
    hits = (tasks.withColumn("day", day("at")).join(near, ["key", "day"]).filter(after & (F.col("at") <= F.col("stored_at") + span))
            .select("trace_id", "answer_trace_id", "at"))
    hits = cut(rank_within(hits, ["answer_trace_id"], [F.col("at"), F.col("trace_id")], "hit_number"))
    answers = tasks.select("trace_id").join(hits.drop("at"), "trace_id", "left").select(
        "trace_id", F.col("answer_trace_id").isNotNull().alias("is_hit"), "answer_trace_id",
        F.coalesce(F.col("hit_number").cast("bigint"), F.lit(0).cast("bigint")).alias("hit_number"))
    last = entries.groupBy("key").agg(F.max(F.struct("stored_at", "answer_trace_id")).alias("last")).select("key", "last.*")
    counts = hits.groupBy("answer_trace_id").agg(F.count(F.lit(1)).alias("hit_count"))
    outcomes = tasks.select(F.col("trace_id").alias("answer_trace_id"), "outcome")
    cache = last.join(outcomes, "answer_trace_id").join(counts, "answer_trace_id", "left").select(
        F.col("key").alias("task"), "answer_trace_id", F.timestamp_micros("stored_at").alias("stored_at"), "outcome",
        F.coalesce("hit_count", F.lit(0).cast("bigint")).alias("hit_count"))
    return answers, cache


def run_answer_cache(spark: SparkSession, landing: str, root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Take in the files of ``landing`` that are new, and return how each task so far was answered.

    ``root`` keeps the history, the stream's checkpoint and, after each run, the table ``cache``.
    """
    schema = spark.createDataFrame([], TRACES).schema
    ingest_stream(spark, landing, schema, f"{root}/history", f"{root}/checkpoint", max_files_per_trigger)
    answers, cache = replay_cache_df(spark.read.parquet(f"{root}/history").select(*schema.fieldNames()))
    write_table(cache, f"{root}/cache")
    return answers


def answer_cache_replay(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which of the assistant's tasks its cache answers, and from which earlier task."""
    root = table_path(spark, f"answers/{spark.sql('select uuid()').first()[0]}")
    return run_answer_cache(spark, f"{base_dir.rstrip('/')}/reasoning_traces[.]parquet", root)  # a pattern may name a file or a folder
