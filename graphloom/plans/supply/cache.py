"""Answer cache for supply-chain questions, as a batch join.

A question's key is the SHA-256 of its text with surrounding white space
removed and lower-cased. A cached answer is a hit while its age is at most
its time-to-live (24 hours by default); hits add to ``hit_count``. Entries
whose stored answer is not valid JSON are corrupt: they never hit and are
evicted from the next snapshot. The store is rewritten as a new snapshot, so a
lookup never overwrites the table it reads.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from graphloom.functions.exprs import strip_ws

DEFAULT_TTL_HOURS = 24
STORE_COLUMNS = ["question_hash", "question_text", "query_type", "subgraph_type", "result_json", "computed_at",
                 "ttl_hours", "hit_count"]


def question_hash(text: F.Column) -> F.Column:
    return F.sha2(F.lower(strip_ws(text)), 256)


def lookup_fresh(requests: DataFrame, store: DataFrame, as_of: dt.datetime) -> tuple[DataFrame, DataFrame]:
    """Answers for ``requests(request_id, question_text)`` and the store's next snapshot.

    Returns ``(answers, next_store)``: answers has one row per request with
    ``hit`` and the cached ``result_json`` (NULL on a miss); the next store has
    hit counts increased and corrupt entries removed.
    """
    r = F.col("result_json")
    valid = F.json_object_keys(r).isNotNull() | F.json_array_length(r).isNotNull()
    age_h = (F.unix_micros(F.lit(as_of).cast("timestamp")) - F.unix_micros("computed_at")) / 3.6e9
    ttl = F.coalesce(F.col("ttl_hours"), F.lit(DEFAULT_TTL_HOURS))
    s = store.select(*STORE_COLUMNS).withColumn("_valid", F.coalesce(valid, F.lit(False)))
    fresh = s.filter(F.col("_valid") & (age_h <= ttl)).select("question_hash", "result_json")
    req = requests.select("request_id", "question_text", question_hash(F.col("question_text")).alias("question_hash"))
    answers = (req.join(fresh, "question_hash", "left")
               .select("request_id", "question_text", "question_hash", F.col("result_json").isNotNull().alias("hit"),
                       "result_json"))
    hits = answers.filter("hit").groupBy("question_hash").agg(F.count(F.lit(1)).alias("_n"))
    next_store = (s.filter("_valid").join(hits, "question_hash", "left")
                  .withColumn("hit_count", F.col("hit_count") + F.coalesce(F.col("_n"), F.lit(0)))
                  .select(*STORE_COLUMNS))
    return answers, next_store
