"""Conversation memory and agent logs as tables.

Messages, preferences and tool events are append-only rows keyed by session
or user. Histories are ordered per key with ``sort_array(collect_list(...))``
(one group per conversation, built with a partial aggregate); event timelines
are numbered by one sort over all users; JSON payloads are parsed JVM-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from graphloom.functions.ranking import rank_within
from graphloom.sources.tables import read_table, write_named

# key fragments that mark a property as secret-like; matched in the lower-cased key
SECRET_KEY_MARKERS = ["authorization", "token", "secret", "password", "credential", "header"]
# credential markers that must never appear in an assistant message, in report order
BLOCKED_MARKERS = ["authorization:", "bearer ", "db_password", "db-password", "platform_token", "access_token"]


def conversation_history_df(conversations: DataFrame) -> DataFrame:
    """One row per conversation with its distinct messages sorted by turn, role, text."""
    msgs = conversations.select("conv_id", "turn", "role", "text").distinct()
    agg = msgs.groupBy("conv_id").agg(
        F.sort_array(F.collect_list(F.struct("turn", "role", "text"))).alias("messages"),
        F.max("turn").alias("last_turn"))
    return agg.select("conv_id", F.size("messages").cast("bigint").alias("message_count"),
                      F.col("last_turn").cast("bigint"), "messages")


def json_object_keys_strict(c: F.Column) -> F.Column:
    """Top-level keys when ``c`` is one JSON object (nothing after it), else NULL."""
    alone = F.json_array_length(F.concat(F.lit("["), c, F.lit("]"))) == 1
    return F.when(alone, F.json_object_keys(c))


def tool_timeline_df(events: DataFrame) -> DataFrame:
    """Events numbered per user by time, with JSON keys parsed and secret-like keys dropped."""
    keys = json_object_keys_strict(F.col("props"))
    # events without a time go last; repeated event ids are ordered by their other columns
    ties = [c for c in ("event_type", "value", "props") if c in events.columns]
    order = [F.col(c).asc_nulls_last() for c in ("ts", "event_id", *ties)]

    def secret(k):
        low = F.lower(k)
        cond = F.lit(False)
        for m in SECRET_KEY_MARKERS:
            cond = cond | low.contains(m)
        return cond

    parsed = events.select("event_id", "user_id", "ts", *[c for c in ties if c != "event_type"], "event_type",
                           F.array_distinct(keys).alias("keys"), F.col("user_id").isNull().alias("_nobody"),
                           F.coalesce("user_id", F.lit(0)).alias("_user"))
    return rank_within(parsed, ["_nobody", "_user"], order, "seq", "bigint").select(
        "event_id", "user_id", "ts", "event_type", "seq",
        F.col("keys").isNotNull().alias("is_json"),
        F.array_sort(F.filter("keys", lambda k: ~secret(k))).alias("safe_keys"),
        F.when(F.col("keys").isNull(), F.lit(0)).otherwise(F.size(F.filter("keys", secret)))
        .cast("int").alias("dropped_keys"))


def response_leak_check_df(conversations: DataFrame) -> DataFrame:
    """Assistant messages with the blocked credential markers found in their lower-cased text."""
    low = F.lower(F.coalesce(F.col("text"), F.lit("")))
    markers = F.filter(F.array(*[F.lit(m) for m in BLOCKED_MARKERS]), lambda m: low.contains(m))
    return conversations.filter(F.col("role") == "assistant").select(
        "conv_id", "turn", markers.alias("markers"), (F.size(markers) == 0).alias("passed"))


PREFERENCE_LIMIT = 20


def store_preferences(store: DataFrame | None, updates: DataFrame) -> DataFrame:
    """Upsert ``updates(user_id, pref_type, pref_value, stored_at)`` by ``(user_id, pref_type)``.

    The row with the latest ``stored_at`` wins (ties: the larger value text), so
    batches may be applied in any order. The result is the next snapshot.
    """
    cols = ["user_id", "pref_type", "pref_value", "stored_at"]
    rows = updates.select(*cols) if store is None else store.select(*cols).unionByName(updates.select(*cols))
    best = rows.groupBy("user_id", "pref_type").agg(
        F.max_by(F.struct("pref_value", "stored_at"), F.struct("stored_at", "pref_value")).alias("b"))
    return best.select("user_id", "pref_type", F.col("b.pref_value").alias("pref_value"),
                       F.col("b.stored_at").alias("stored_at"))


def user_preferences_df(store: DataFrame, limit: int = PREFERENCE_LIMIT) -> DataFrame:
    """The first ``limit`` preferences per user as ``'type: value'`` text, oldest first."""
    w = Window.partitionBy("user_id").orderBy(F.col("stored_at").asc_nulls_last(), F.col("pref_type").asc())
    return (store.withColumn("pref_rank", F.row_number().over(w)).filter(F.col("pref_rank") <= limit)
            .select("user_id", F.concat_ws(": ", "pref_type", "pref_value").alias("preference"), "stored_at",
                    F.col("pref_rank").cast("int")))


MESSAGE_THRESHOLD = 0.5
MESSAGE_TOP_K = 5


def search_messages_df(messages: DataFrame, queries: DataFrame, threshold: float = MESSAGE_THRESHOLD,
                       k: int = MESSAGE_TOP_K, block_rows: int = 1024) -> DataFrame:
    """Per query, the ``k`` most similar earlier messages of the same session with cosine >= ``threshold``.

    ``messages(session, turn, msg_id, vector)`` and ``queries(qid, session,
    turn, vector)``; a message is earlier when its turn is smaller. Each
    session is cut into blocks of at most ``block_rows`` rows on both sides and
    every (query block, message block) pair of a session meets in one task,
    which multiplies the unit vectors with NumPy and keeps the top ``k`` per
    query; so a very long session is spread over many tasks and no pair list is
    written. Ties go to the smaller ``msg_id``. Returns ``(qid, msg_id,
    score, hit_rank)``.
    """
    import numpy as np
    import pandas as pd
    from pyspark.sql.types import DoubleType, LongType, StructField, StructType

    msg = messages.select("session", "turn", F.col("msg_id").cast("long"), F.col("vector").cast("array<double>"))
    qs = queries.select(F.col("qid").cast("long"), "session", "turn", F.col("vector").cast("array<double>"))
    nm = msg.groupBy("session").agg(F.count(F.lit(1)).alias("nm"))
    nq = qs.groupBy("session").agg(F.count(F.lit(1)).alias("nq"))
    blocks = nm.join(nq, "session").select(
        "session", F.ceil(F.col("nm") / block_rows).cast("int").alias("bm"),
        F.ceil(F.col("nq") / block_rows).cast("int").alias("bq"))
    m_rows = msg.join(blocks, "session").select(
        "session", F.lit("m").alias("role"), F.col("msg_id").alias("id"), "turn", "vector",
        F.pmod(F.xxhash64("msg_id"), F.col("bm")).alias("mb"), F.explode(F.sequence(F.lit(0), F.col("bq") - 1)).alias("qb"))
    q_rows = qs.join(blocks, "session").select(
        "session", F.lit("q").alias("role"), F.col("qid").alias("id"), "turn", "vector",
        F.explode(F.sequence(F.lit(0), F.col("bm") - 1)).alias("mb"), F.pmod(F.xxhash64("qid"), F.col("bq")).alias("qb"))
    schema = StructType([StructField("qid", LongType()), StructField("msg_id", LongType()),
                         StructField("score", DoubleType())])

    def block(pdf: pd.DataFrame) -> pd.DataFrame:
        q = pdf[pdf["role"] == "q"]
        m = pdf[pdf["role"] == "m"]
        if q.empty or m.empty:
            return pd.DataFrame({"qid": [], "msg_id": [], "score": []})
        qm = np.vstack(q["vector"].to_numpy())
        mm = np.vstack(m["vector"].to_numpy())
        qn = np.linalg.norm(qm, axis=1, keepdims=True)
        mn = np.linalg.norm(mm, axis=1, keepdims=True)
        sims = np.round((qm / np.where(qn > 0, qn, 1)) @ (mm / np.where(mn > 0, mn, 1)).T, 12)
        ok = (m["turn"].to_numpy()[None, :] < q["turn"].to_numpy()[:, None]) & (sims >= threshold)
        ok &= (qn > 0) & (mn.T > 0)
        ids = m["id"].to_numpy()
        out_q, out_m, out_s = [], [], []
        for r, qid in enumerate(q["id"].to_numpy()):
            cols = np.nonzero(ok[r])[0]
            if len(cols) == 0:
                continue
            order = cols[np.lexsort((ids[cols], -sims[r, cols]))][:k]
            out_q.append(np.full(len(order), qid))
            out_m.append(ids[order])
            out_s.append(sims[r, order])
        if not out_q:
            return pd.DataFrame({"qid": [], "msg_id": [], "score": []})
        return pd.DataFrame({"qid": np.concatenate(out_q), "msg_id": np.concatenate(out_m),
                             "score": np.concatenate(out_s)})

    partial = m_rows.unionByName(q_rows).groupBy("session", "qb", "mb").applyInPandas(block, schema)
    w = Window.partitionBy("qid").orderBy(F.col("score").desc(), F.col("msg_id").asc())
    return (partial.withColumn("hit_rank", F.row_number().over(w)).filter(F.col("hit_rank") <= k)
            .select("qid", "msg_id", "score", F.col("hit_rank").cast("int")))


# --------------------------------------------------------------------------- queries

def conversation_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ordered message history per conversation."""
    return conversation_history_df(read_table(spark, base_dir, "conversations"))


def tool_timeline(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-user event timeline with parsed and filtered JSON properties."""
    return tool_timeline_df(read_table(spark, base_dir, "events"))


def search_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every user message, the five most similar earlier messages of its conversation (cosine >= 0.5).

    Messages are the distinct conversation rows, embedded with the hashed
    bag-of-words model. Returns ``(conv_id, query_turn, match_turn,
    match_role, score, hit_rank)``.
    """
    from graphloom.plans.retail.knowledge import embed_df

    rows = read_table(spark, base_dir, "conversations").select("conv_id", "turn", "role", "text").distinct()
    rows = rows.filter(F.col("conv_id").isNotNull() & F.col("turn").isNotNull()).withColumn(
        "msg_id", F.xxhash64("conv_id", "turn", "role", "text"))
    vecs = embed_df(rows, "text", ["msg_id"]).filter(F.col("vector").isNotNull())
    msgs = rows.join(vecs, "msg_id").select(F.col("conv_id").alias("session"), "turn", "msg_id", "vector")
    queries = (rows.filter(F.col("role") == "user").join(vecs, "msg_id")
               .select(F.col("msg_id").alias("qid"), F.col("conv_id").alias("session"), "turn", "vector"))
    hits = search_messages_df(msgs, queries)
    q = rows.select(F.col("msg_id").alias("qid"), "conv_id", F.col("turn").alias("query_turn"))
    m = rows.select("msg_id", F.col("turn").alias("match_turn"), F.col("role").alias("match_role"))
    return hits.join(q, "qid").join(m, "msg_id").select("conv_id", "query_turn", "match_turn", "match_role",
                                                         "score", "hit_rank")


def user_preferences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Store preferences from the event log, the latest value of each event type, and list each user's first twenty.

    Each event is an update of the user's preference for its event type; its
    value is the event's value.
    """
    events = read_table(spark, base_dir, "events").filter(F.col("user_id").isNotNull() & F.col("event_type").isNotNull())
    updates = events.select("user_id", F.col("event_type").alias("pref_type"),
                            F.col("value").cast("string").alias("pref_value"), F.col("ts").alias("stored_at"))
    return user_preferences_df(write_named(store_preferences(None, updates), "user_preferences", cluster_by=["user_id"]))


def response_leak_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Assistant messages flagged for credential markers."""
    return response_leak_check_df(read_table(spark, base_dir, "conversations"))


# --------------------------------------------------------------------------- reference SQL (DuckDB, same tables as views)

CONVERSATION_HISTORY_SQL = """
WITH m AS (SELECT DISTINCT conv_id, turn, role, text FROM conversations)
SELECT conv_id, count(*) AS message_count, max(turn) AS last_turn,
       list({'turn': turn, 'role': role, 'text': text}
            ORDER BY turn ASC NULLS FIRST, role ASC NULLS FIRST, text ASC NULLS FIRST) AS messages
FROM m GROUP BY conv_id
"""

RESPONSE_LEAK_CHECK_SQL = """
WITH a AS (SELECT conv_id, turn, lower(coalesce(text, '')) AS t FROM conversations WHERE role = 'assistant')
SELECT conv_id, turn,
       list_filter(['authorization:', 'bearer ', 'db_password', 'db-password', 'platform_token', 'access_token'],
                   lambda m: contains(t, m)) AS markers,
       len(list_filter(['authorization:', 'bearer ', 'db_password', 'db-password', 'platform_token', 'access_token'],
                       lambda m: contains(t, m))) = 0 AS passed
FROM a
"""

TOOL_TIMELINE_SQL = """
WITH e AS (SELECT *, CASE WHEN json_valid(props) AND json_type(props) = 'OBJECT' THEN json_keys(props) END AS k
           FROM events)
SELECT event_id, user_id, ts, event_type,
       row_number() OVER (PARTITION BY user_id ORDER BY ts NULLS LAST, event_id NULLS LAST, event_type NULLS LAST,
                          value NULLS LAST, props NULLS LAST) AS seq,
       k IS NOT NULL AS is_json,
       list_sort(list_distinct(list_filter(k, lambda x: NOT regexp_matches(lower(x),
                 'authorization|token|secret|password|credential|header')))) AS safe_keys,
       CASE WHEN k IS NULL THEN 0 ELSE len(list_filter(list_distinct(k), lambda x: regexp_matches(lower(x),
                 'authorization|token|secret|password|credential|header'))) END AS dropped_keys
FROM e
"""
