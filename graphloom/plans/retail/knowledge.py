"""Knowledge documents: assembly, chunking, keyword and vector retrieval.

Documents are collected into one table, cut into overlapping character chunks
and indexed two ways:

* **keyword**: a postings table ``(doc_id, term, tf)`` of the terms asked for,
  with document lengths. BM25 (Robertson and Zaragoza, 2009) scores a block of
  documents for a block of queries in one matrix, and only the best leave the task;
* **vector**: exact cosine nearest neighbours. Vectors are hashed into blocks;
  every (query block, item block) pair meets in one task that multiplies the
  two unit-vector matrices with NumPy and keeps only the top k per query, so
  the work is the unavoidable queries x items product but no pair is ever
  written out.

Embedding and entity extraction take a model as an argument (a function from
a list of texts to vectors); without one a hashed bag-of-words embedder runs
inside the tasks.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (ArrayType, DoubleType, FloatType, IntegerType, LongType, StringType, StructField,
                               StructType)
from pyspark.sql.window import Window

from graphloom.functions.exprs import is_blank, valid_vector
from graphloom.operators.loop import cut
from graphloom.sources.tables import read_table

CHUNK_SIZE = 1000
CHUNK_OVERLAP = 200
BM25_K1 = 1.2
BM25_B = 0.75
KNN_K = 5
SEARCH_K = 10
BLOCK_ROWS = 32768
DOCS_AT_ONCE = 8192
QUERIES_AT_ONCE = 1024
PRODUCTS_AT_ONCE = 4_000_000
EMBED_DIM = 64
EMBED_BATCH = 100
# maximal runs of Unicode letters or digits
TOKEN_PATTERN = r"[\p{L}\p{N}]+"


# --------------------------------------------------------------------------- documents and chunks

def assemble_documents_df(documents: DataFrame) -> DataFrame:
    """Documents with non-blank text, tagged with their source (``unknown`` if NULL)."""
    return documents.filter(~is_blank("text")).select(
        "doc_id", F.coalesce(F.col("source"), F.lit("unknown")).alias("source_type"), "lang", "text")


def chunk_documents_df(docs: DataFrame, size: int = CHUNK_SIZE, overlap: int = CHUNK_OVERLAP) -> DataFrame:
    """Overlapping code-point chunks: chunk i covers ``[i*(size-overlap), i*(size-overlap)+size)``."""
    if not 0 <= overlap < size:
        raise ValueError("overlap must be in [0, size)")
    step = size - overlap
    n = F.length("text")
    count = F.floor((n - F.lit(1)) / F.lit(step)).cast("int") + F.lit(1)
    chunks = docs.filter(n > 0).select("doc_id", "text", count.alias("n_chunks")).select(
        "doc_id", "text", "n_chunks", F.explode(F.sequence(F.lit(0), F.col("n_chunks") - 1)).alias("chunk_index"))
    return chunks.select(
        "doc_id", F.col("chunk_index").cast("int"),
        F.substring("text", F.col("chunk_index") * step + 1, size).alias("chunk_text"),
        F.when(F.col("chunk_index") + 1 < F.col("n_chunks"), F.col("chunk_index") + 1).cast("int")
        .alias("next_chunk_index"))


# --------------------------------------------------------------------------- keyword search

def tokens(text_col) -> F.Column:
    """Lower-cased maximal runs of letters or digits."""
    return F.transform(F.regexp_extract_all(text_col, F.lit(TOKEN_PATTERN), 0), lambda t: F.lower(t))


def postings_df(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                terms: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """``(id, term, tf)`` postings, of ``terms(term)`` only if given, and ``(id, len)`` token counts of a corpus."""
    found = F.regexp_extract_all(F.col(text_col), F.lit(TOKEN_PATTERN), 0)
    tok = docs.select(F.col(id_col).alias("id"), F.explode(found).alias("term")).withColumn("term", F.lower("term"))
    if terms is not None:
        tok = tok.join(terms, "term", "left_semi")
    post = tok.groupBy("id", "term").agg(F.count(F.lit(1)).alias("tf"))
    lens = docs.select(F.col(id_col).alias("id"), F.size(found).alias("len"))
    return post, lens


def _best_documents(docs: pd.DataFrame, asked: pd.DataFrame, k: int) -> pd.DataFrame:
    """``(qid, id, score)``: the ``k`` best of ``docs(id, term, w)`` for each query of ``asked(qid, term, w)``."""
    ids, doc = np.unique(docs["id"].to_numpy(), return_inverse=True)
    qids, query = np.unique(asked["qid"].to_numpy(), return_inverse=True)
    term, _ = pd.factorize(pd.concat([asked["term"], docs["term"]]))
    wanted, term = term[:len(asked)], term[len(asked):]
    by_term, by_wanted = np.argsort(term, kind="stable"), np.argsort(wanted, kind="stable")
    share, weight = docs["w"].to_numpy(), asked["w"].to_numpy()
    scores = np.zeros((len(qids), len(ids)))
    for t in np.unique(wanted):
        d = by_term[slice(*np.searchsorted(term, [t, t + 1], sorter=by_term))]
        q = by_wanted[slice(*np.searchsorted(wanted, [t, t + 1], sorter=by_wanted))]
        scores[np.ix_(query[q], doc[d])] += weight[q][:, None] * share[d]
    scores[scores <= 0] = -np.inf
    row, col, value = _highest(scores, ids, k, 9)
    return pd.DataFrame({"qid": qids[row], "id": ids[col], "score": value})[value > 0]


def bm25_search_df(docs: DataFrame, queries: DataFrame, k: int = SEARCH_K, k1: float = BM25_K1,
                   b: float = BM25_B, query_id: str = "item_id", query_text: str = "text") -> DataFrame:
    """Top ``k`` documents with score > 0 per query by BM25, ties by doc id.

    Query terms are the distinct tokens of the query text.
    """
    qterms = queries.select(F.col(query_id).alias("qid"), F.explode(F.array_distinct(tokens(F.col(query_text))))
                            .alias("term"))
    post, lens = postings_df(docs, terms=qterms.select("term").distinct())
    post, lens = cut(post), cut(lens)
    stats = lens.agg(F.count(F.lit(1)).alias("N"), F.avg("len").alias("avglen"))
    dfreq = post.groupBy("term").agg(F.count(F.lit(1)).alias("df"))
    idf = dfreq.crossJoin(F.broadcast(stats)).select(
        "term", F.log(F.lit(1.0) + (F.col("N") - F.col("df") + 0.5) / (F.col("df") + 0.5)).alias("idf"))
    norm = lens.crossJoin(F.broadcast(stats)).select(
        "id", (F.lit(k1) * (F.lit(1.0 - b) + F.lit(b) * F.col("len") / F.col("avglen"))).alias("kn"))
    shares = post.join(norm.hint("merge"), "id").groupBy("id", "term").agg(
        F.sum(F.col("tf") * F.lit(k1 + 1.0) / (F.col("tf") + F.col("kn"))).alias("w"))
    weights = qterms.join(idf, "term").groupBy("qid", "term").agg(F.sum("idf").alias("w"))
    # every block of documents meets every block of queries
    bd = _block_count(lens.count(), DOCS_AT_ONCE)
    bq = _block_count(queries.count(), QUERIES_AT_ONCE)
    every = lambda blocks: F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    left = shares.select("id", "term", "w", F.pmod(F.xxhash64("id"), F.lit(bd)).cast("int").alias("block"), every(bq).alias("qb"))
    right = weights.select("qid", "term", "w", F.pmod(F.xxhash64("qid"), F.lit(bq)).cast("int").alias("qb"), every(bd).alias("block"))
    schema = StructType([StructField("qid", weights.schema["qid"].dataType), StructField("id", post.schema["id"].dataType),
                         StructField("score", DoubleType())])
    # rounded before ranking, so that equal scores summed in another order still tie
    scores = left.groupBy("block", "qb").cogroup(right.groupBy("block", "qb")).applyInPandas(
        lambda docs, asked: _best_documents(docs, asked, k), schema)
    w = Window.partitionBy("qid").orderBy(F.col("score").desc(), F.col("id").asc())
    top = scores.withColumn("hit_rank", F.row_number().over(w)).filter(F.col("hit_rank") <= k)
    return top.select(F.col("qid").alias(query_id), F.col("id").alias("doc_id"), "score",
                      F.col("hit_rank").cast("int"))


# --------------------------------------------------------------------------- vectors

def _highest(sims: np.ndarray, ids: np.ndarray, k: int, digits: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(row, column, value)`` of the ``k`` highest finite values in each row, rounded; ties go to the smaller id."""
    strides = sims.shape[1] // 64
    if strides >= k:
        # k strides have a value this high, so no row's k-th highest is lower
        tops = sims[:, :strides * 64].reshape(len(sims), 64, strides).max(axis=1)
        least = np.partition(tops, strides - k, axis=1)[:, strides - k] - 2 * 10.0 ** -digits
        row, col = np.nonzero(sims >= least[:, None])
    else:
        row, col = np.nonzero(sims > -np.inf)
    value = np.round(sims[row, col], digits)
    order = np.lexsort((ids[col], -value, row))
    order = order[np.isfinite(value[order])]
    row = row[order]
    place = np.arange(len(row)) - np.searchsorted(row, row)
    return row[place < k], col[order][place < k], value[order][place < k]


def _block_count(n: int, block_rows: int) -> int:
    return max(1, math.ceil(n / block_rows))


def _meeting_blocks(items: DataFrame, queries: DataFrame, block_rows: int) -> DataFrame:
    """``(role, id, vec, ib, qb)``: each item once per block of queries, and each query once per block of items."""
    bi = _block_count(items.count(), block_rows)
    bq = _block_count(queries.count(), block_rows)
    item_rows = items.select(F.lit("i").alias("role"), F.col("id"), "vec",
                             F.pmod(F.xxhash64("id"), F.lit(bi)).alias("ib"),
                             F.explode(F.sequence(F.lit(0), F.lit(bq - 1))).alias("qb"))
    query_rows = queries.select(F.lit("q").alias("role"), F.col("qid").alias("id"), "vec",
                                F.explode(F.sequence(F.lit(0), F.lit(bi - 1))).alias("ib"),
                                F.pmod(F.xxhash64("qid"), F.lit(bq)).alias("qb"))
    return item_rows.unionByName(query_rows)


def cosine_top_k(items: DataFrame, queries: DataFrame | None = None, k: int = KNN_K, block_rows: int = BLOCK_ROWS,
                 exclude_self: bool = True, digits: int = 12) -> DataFrame:
    """Exact cosine top ``k`` items per query vector.

    ``items(id, vec)`` and ``queries(qid, vec)`` hold valid float vectors of one
    length; without ``queries`` every item is a query against all others.
    Scores are rounded to ``digits`` places before ranking so that ties are
    decided by the smaller id, not by floating-point noise. Each vector is sent
    once for every block of the other side, so large blocks keep the shuffle
    small; a task multiplies them in parts. Returns ``(qid, id, cosine, rank)``.
    """
    valid = valid_vector(F.col("vec").cast("array<double>"))
    it = cut(items.select(F.col("id").cast("long").alias("id"), "vec").filter(valid))
    qs = it.select(F.col("id").alias("qid"), "vec") if queries is None else cut(
        queries.select(F.col("qid").cast("long").alias("qid"), "vec").filter(valid))
    rows = _meeting_blocks(it, qs, block_rows)
    schema = StructType([StructField("qid", LongType()), StructField("id", LongType()),
                         StructField("cosine", DoubleType())])

    def block(pdf: pd.DataFrame) -> pd.DataFrame:
        q = pdf[pdf["role"] == "q"]
        i = pdf[pdf["role"] == "i"]
        if q.empty or i.empty:
            return pd.DataFrame({"qid": [], "id": [], "cosine": []})
        qm = np.vstack(q["vec"].to_numpy()).astype(np.float64)
        im = np.vstack(i["vec"].to_numpy()).astype(np.float64)
        qm /= np.linalg.norm(qm, axis=1, keepdims=True)
        im /= np.linalg.norm(im, axis=1, keepdims=True)
        qids = q["id"].to_numpy()
        iids = i["id"].to_numpy()
        found = []
        step = max(1, PRODUCTS_AT_ONCE // len(iids))
        for at in range(0, len(qids), step):
            sims = qm[at:at + step] @ im.T
            if exclude_self:
                sims[qids[at:at + step, None] == iids] = -np.inf
            row, col, value = _highest(sims, iids, k, digits)
            found.append(pd.DataFrame({"qid": qids[at + row], "id": iids[col], "cosine": value}))
        return pd.concat(found)

    partial = rows.groupBy("qb", "ib").applyInPandas(block, schema)
    w = Window.partitionBy("qid").orderBy(F.col("cosine").desc(), F.col("id").asc())
    return (partial.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
            .select("qid", "id", "cosine", F.col("rank").cast("int")))


def vector_knn_df(embeddings: DataFrame, k: int = KNN_K) -> DataFrame:
    """Exact cosine top ``k`` neighbours of every valid vector among all others."""
    items = embeddings.select(F.col("vec_id").alias("id"), F.col("embedding").alias("vec"))
    top = cosine_top_k(items, k=k)
    return top.select(F.col("qid").alias("query_id"), F.col("id").alias("vec_id"), "cosine",
                      ((F.lit(1.0) + F.col("cosine")) / 2.0).alias("scaled"), F.col("rank").alias("nn_rank"))


# --------------------------------------------------------------------------- embedding

def hashed_embedder(dim: int = EMBED_DIM) -> Callable[[list[str]], np.ndarray]:
    """Bag-of-words vectors: each token adds +-1 to a hashed coordinate; rows are unit length.

    A stand-in for a supplied model that needs no network or weights. Tokens
    are lower-cased runs of letters or digits, as in keyword search.
    """
    import regex
    import xxhash

    pattern = regex.compile(TOKEN_PATTERN)

    def embed(texts: list[str]) -> np.ndarray:
        out = np.zeros((len(texts), dim), dtype=np.float64)
        for r, t in enumerate(texts):
            for tok in pattern.findall(t or ""):
                h = xxhash.xxh64_intdigest(tok.lower())
                out[r, h % dim] += 1.0 if (h >> 32) & 1 else -1.0
        norms = np.linalg.norm(out, axis=1, keepdims=True)
        return np.divide(out, norms, out=np.zeros_like(out), where=norms > 0)

    return embed


def embed_df(df: DataFrame, text_col: str, key_cols: list[str], model: Callable | None = None,
             batch: int = EMBED_BATCH) -> DataFrame:
    """``key_cols + [vector]`` with the model applied to ``text_col`` in batches of ``batch`` texts.

    Rows with NULL or blank text get a NULL vector.
    """
    embed = model or hashed_embedder()
    fields = [df.schema[c] for c in key_cols]
    schema = StructType([StructField(f.name, f.dataType) for f in fields]
                        + [StructField("vector", ArrayType(FloatType()))])

    def run(it):
        for pdf in it:
            for start in range(0, len(pdf), batch):
                part = pdf.iloc[start:start + batch]
                texts = part[text_col].tolist()
                keep = [i for i, t in enumerate(texts) if isinstance(t, str) and t.strip()]
                vecs: list = [None] * len(texts)
                if keep:
                    arr = np.asarray(embed([texts[i] for i in keep]), dtype=np.float32)
                    for j, i in enumerate(keep):
                        vecs[i] = arr[j].tolist()
                out = part[key_cols].copy()
                out["vector"] = vecs
                yield out

    return df.select(*key_cols, text_col).mapInPandas(run, schema)


# --------------------------------------------------------------------------- hybrid retrieval

def hybrid_search_df(docs: DataFrame, doc_vectors: DataFrame, queries: DataFrame, query_vectors: DataFrame,
                     k: int = 5, overfetch: int = 2) -> DataFrame:
    """Fuse keyword and vector hits per query.

    Each side fetches ``overfetch * k`` documents, divides its scores by the
    query's best score on that side, and the two are fused by the larger value
    per document; a query with no keyword hit keeps its vector hits. Vector
    scores are ``(1 + cosine) / 2``. ``doc_vectors(doc_id, vector)`` and
    ``query_vectors(item_id, vector)``. Returns ``(item_id, doc_id, score,
    keyword_score, vector_score, hit_rank)``.
    """
    n = overfetch * k
    kw = bm25_search_df(docs, queries, k=n).select("item_id", "doc_id", F.col("score").alias("s"))
    vec = cosine_top_k(doc_vectors.select(F.col("doc_id").alias("id"), F.col("vector").alias("vec")),
                       query_vectors.select(F.col("item_id").alias("qid"), F.col("vector").alias("vec")),
                       k=n, exclude_self=False)
    vec = vec.select(F.col("qid").alias("item_id"), F.col("id").alias("doc_id"),
                     ((F.lit(1.0) + F.col("cosine")) / 2.0).alias("s"))

    def scaled(df: DataFrame, name: str) -> DataFrame:
        best = df.groupBy("item_id").agg(F.max("s").alias("m"))
        return df.join(best, "item_id").select("item_id", "doc_id",
                                               F.when(F.col("m") > 0, F.col("s") / F.col("m")).otherwise(0.0)
                                               .alias(name))

    both = scaled(kw, "keyword_score").join(scaled(vec, "vector_score"), ["item_id", "doc_id"], "full")
    fused = both.select("item_id", "doc_id", "keyword_score", "vector_score",
                        F.round(F.greatest(F.coalesce("keyword_score", F.lit(0.0)),
                                           F.coalesce("vector_score", F.lit(0.0))), 9).alias("score"))
    w = Window.partitionBy("item_id").orderBy(F.col("score").desc(), F.col("doc_id").asc())
    return (fused.withColumn("hit_rank", F.row_number().over(w)).filter(F.col("hit_rank") <= k)
            .select("item_id", "doc_id", "score", "keyword_score", "vector_score", F.col("hit_rank").cast("int")))


# --------------------------------------------------------------------------- queries

def assemble_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Knowledge documents with non-blank text, tagged with their source."""
    return assemble_documents_df(read_table(spark, base_dir, "documents"))


def chunk_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents cut into ordered 1,000-character chunks overlapping by 200."""
    return chunk_documents_df(assemble_documents_df(read_table(spark, base_dir, "documents")))


def vector_knn(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact cosine top-5 neighbours of every embedding."""
    return vector_knn_df(read_table(spark, base_dir, "embeddings"))


def fulltext_search(spark: SparkSession, base_dir: str) -> DataFrame:
    """BM25 top ten documents for each benchmark passage."""
    docs = assemble_documents_df(read_table(spark, base_dir, "documents"))
    return bm25_search_df(docs, read_table(spark, base_dir, "benchmark"))


# --------------------------------------------------------------------------- reference SQL (DuckDB, same tables as views)

_WS = "'^[\\s\\x{85}\\x{a0}\\x{1680}\\x{2000}-\\x{200a}\\x{2028}\\x{2029}\\x{202f}\\x{205f}\\x{3000}]+|" \
      "[\\s\\x{85}\\x{a0}\\x{1680}\\x{2000}-\\x{200a}\\x{2028}\\x{2029}\\x{202f}\\x{205f}\\x{3000}]+$'"

ASSEMBLE_DOCUMENTS_SQL = f"""
SELECT doc_id, coalesce(source, 'unknown') AS source_type, lang, text FROM documents
WHERE text IS NOT NULL AND length(regexp_replace(text, {_WS}, '', 'g')) > 0
"""

CHUNK_DOCUMENTS_SQL = f"""
WITH d AS ({ASSEMBLE_DOCUMENTS_SQL}),
c AS (SELECT doc_id, text, length(text) AS n, unnest(range(0, (length(text) - 1) // 800 + 1)) AS i
      FROM d WHERE length(text) > 0)
SELECT doc_id, i AS chunk_index, substring(text, i * 800 + 1, 1000) AS chunk_text,
       CASE WHEN (i + 1) * 800 < n THEN i + 1 END AS next_chunk_index
FROM c
"""

VECTOR_KNN_SQL = """
WITH v AS (SELECT vec_id, embedding::DOUBLE[] AS e FROM embeddings
           WHERE embedding IS NOT NULL AND len(list_filter(embedding, lambda x: x IS NULL OR isnan(x))) = 0
             AND list_sum(list_transform(embedding, lambda x: x::DOUBLE * x::DOUBLE)) > 0),
s AS (SELECT a.vec_id AS query_id, b.vec_id, round(list_cosine_similarity(a.e, b.e), 12) AS cosine
      FROM v a JOIN v b ON a.vec_id <> b.vec_id)
SELECT query_id, vec_id, cosine, (1 + cosine) / 2 AS scaled,
       row_number() OVER (PARTITION BY query_id ORDER BY cosine DESC, vec_id) AS nn_rank
FROM s QUALIFY nn_rank <= 5
"""

FULLTEXT_SEARCH_SQL = f"""
WITH d AS ({ASSEMBLE_DOCUMENTS_SQL}),
tok AS (SELECT doc_id, lower(unnest(regexp_extract_all(text, '[\\pL\\pN]+'))) AS term FROM d),
post AS (SELECT doc_id, term, count(*) AS tf FROM tok GROUP BY 1, 2),
lens AS (SELECT doc_id, len(regexp_extract_all(text, '[\\pL\\pN]+')) AS len FROM d),
st AS (SELECT count(*) AS n, avg(len) AS avglen FROM lens),
idf AS (SELECT term, ln(1 + (st.n - count(*) + 0.5) / (count(*) + 0.5)) AS idf FROM post, st GROUP BY term, st.n),
q AS (SELECT DISTINCT item_id, lower(unnest(regexp_extract_all(text, '[\\pL\\pN]+'))) AS term FROM benchmark),
sc AS (SELECT q.item_id, p.doc_id,
              round(sum(idf.idf * p.tf * 2.2 / (p.tf + 1.2 * (1 - 0.75 + 0.75 * lens.len / st.avglen))), 9) AS score
       FROM q JOIN idf USING (term) JOIN post p USING (term) JOIN lens USING (doc_id), st
       GROUP BY 1, 2 HAVING score > 0)
SELECT item_id, doc_id, score, row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id) AS hit_rank
FROM sc QUALIFY hit_rank <= 10
"""


def embed_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Vectors for document chunks and for product ``name: description`` texts, in batches.

    The product description is its type (the catalogue's only descriptive
    text). Without a supplied model the hashed bag-of-words embedder runs.
    Returns ``(kind, id, chunk_index, vector)``.
    """
    chunks = chunk_documents_df(assemble_documents_df(read_table(spark, base_dir, "documents")))
    cv = embed_df(chunks, "chunk_text", ["doc_id", "chunk_index"]).select(
        F.lit("chunk").alias("kind"), F.col("doc_id").alias("id"), "chunk_index", "vector")
    part = read_table(spark, base_dir, "part").select(
        F.col("p_partkey").alias("id"), F.concat_ws(": ", F.col("p_name"), F.col("p_type")).alias("text"))
    pv = embed_df(part, "text", ["id"]).select(F.lit("product").alias("kind"), "id",
                                              F.lit(None).cast("int").alias("chunk_index"), "vector")
    return cv.unionByName(pv)


def hybrid_search(spark: SparkSession, base_dir: str) -> DataFrame:
    """Top five documents per benchmark passage by fused keyword and vector scores.

    Documents and passages are embedded with the same model (hashed
    bag-of-words by default), so both sides live in one vector space.
    """
    docs = assemble_documents_df(read_table(spark, base_dir, "documents"))
    queries = read_table(spark, base_dir, "benchmark")
    dv = embed_df(docs, "text", ["doc_id"])
    qv = embed_df(queries, "text", ["item_id"])
    return hybrid_search_df(docs, dv.filter(F.col("vector").isNotNull()), queries,
                            qv.filter(F.col("vector").isNotNull()))
