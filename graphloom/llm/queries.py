"""The operations applied to whole tables: one function of ``(spark, data_dir)`` each."""

from __future__ import annotations

import os
import secrets
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from graphloom.llm import (bpe, collocations, exact_dedup, line_dedup, packing, pieces, private_data, quality, simhash, spelling,
                           substring_dedup, token_files, url_filter)
from graphloom.operators.loop import cut
from graphloom.session import checkpoint_dir
from graphloom.sources.tables import read_table

PSEUDONYM_KEY_CONF = "graphloom.pseudonym.key"

URL_RULES = [("allow", "org", "/"), ("block", "example.org", "/es/"), ("block", "example.org", "/en/1"),
             ("allow", "com", "/fr/"), ("block", "com", "/de/")]


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def pseudonym_key(spark: SparkSession) -> str:
    """The session's key for pseudonyms. One that names none gets a secret of its own, so its pseudonyms hold for that session only."""
    if not spark.conf.get(PSEUDONYM_KEY_CONF, None):
        spark.conf.set(PSEUDONYM_KEY_CONF, secrets.token_hex(32))
    return spark.conf.get(PSEUDONYM_KEY_CONF)


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's SimHash fingerprint and the smallest id of its group of near copies."""
    found = simhash.near_duplicates(read_table(spark, data_dir, "documents"))
    return found.select(F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
                        "component_id")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's measures and whether the quality rules keep it."""
    judged = quality.judge(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return judged.drop("text")


def pseudonymous_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents with personal data replaced by pseudonyms, and how many values were."""
    return private_data.replace_private_data(read_table(spark, data_dir, "documents"), pseudonym_key(spark),
                                             count_col="n_pseudonyms")


def documents_without_repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without the strings of 200 bytes that occur more than once."""
    found = substring_dedup.remove_repeats(read_table(spark, data_dir, "documents"))
    return found.select(F.col("id").alias("doc_id"), "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
                        F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of each document's byte-level BPE ids and of what they decode to."""
    found = bpe.encode_documents(read_table(spark, data_dir, "documents"), _tokenizer("byte_bpe_multi_50k.tiktoken"))
    return found.select(F.col("id").alias("doc_id"), "n_tokens", F.sha2("ids", 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))


def exact_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each document the copy that stays, how many copies there are and the digest of its text."""
    found = exact_dedup.exact_duplicates(read_table(spark, data_dir, "documents"))
    return found.select(F.col("id").alias("doc_id"), "keep_id", "group_size", "kept",
                        F.lower(F.hex("digest")).alias("text_sha256"))


def token_file_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to token files and report each one's place and checksum as read back."""
    path = f"{checkpoint_dir(spark).rstrip('/')}/token-files-{uuid.uuid4().hex}"
    token_files.write_token_files(read_table(spark, data_dir, "documents"), path, _tokenizer("word_bpe_49k.json"))
    return token_files.read_token_files(spark, path).select(F.col("id").alias("doc_id"), "start", "n_tokens",
                                                            F.crc32("ids").alias("ids_crc32"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each piece of each document with its sequence of at most 4,096 tokens and its place there."""
    found = packing.pack_documents(read_table(spark, data_dir, "documents"), _tokenizer("word_bpe_49k.json"))
    return found.select(F.col("id").alias("doc_id"), "piece", "start", "length", F.crc32("ids").alias("ids_crc32"),
                        "sequence_id", "offset")


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents without the later copies of runs of lines, and how many lines went."""
    return line_dedup.drop_repeated_lines(read_table(spark, data_dir, "documents"), count_col="n_lines_deleted")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page's URL is allowed, by listed rules or by rules mined from labels."""
    _, path = url_filter.split_url(F.col("url"))
    document = F.regexp_extract(path, r"/([0-9]+)(?:\.[A-Za-z]+)?/?$", 1).try_cast("long")  # a page's path ends with its document's id
    pages = read_table(spark, data_dir, "pages").select("page_id", "url", document.alias("doc_id"))
    found = url_filter.filter_urls(pages, read_table(spark, data_dir, "labels"), URL_RULES, id_col="doc_id")
    return found.select("page_id", "host", "path", "rule", "verdict")


def word_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The usual spelling of each word of five letters or more that occurs three times.

    To have misspellings to find, one in 97 words loses a letter first, chosen by a checksum.
    """
    runs = spelling.letter_runs(read_table(spark, data_dir, "documents"), least=5)
    mark = F.crc32(F.concat(F.coalesce(F.col("id").cast("string"), F.lit("")), F.lit(":"), F.col("run")))
    at = (mark % F.length("run")).cast("int")
    cut_short = F.concat(F.substring("run", F.lit(1), at), F.substring("run", at + 2, F.length("run")))
    words = runs.select(F.when(mark % 97 == 0, cut_short).otherwise(F.col("run")).alias("word")).filter(F.length("word") >= 5)
    counted = words.groupBy("word").agg(F.count(F.lit(1)).alias("n")).filter("n >= 3")
    return spelling.spelling_variants(cut(counted))


def language_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 phrases of each language whose words most belong together."""
    return collocations.collocations(read_table(spark, data_dir, "documents"))


def sentence_piece_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of each document's SentencePiece ids and of what they decode to."""
    found = pieces.encode_pieces(read_table(spark, data_dir, "documents"), _tokenizer("piece_bpe_32k.model"))
    ids = F.array_join(F.col("ids").cast("array<string>"), " ")
    return found.select(F.col("id").alias("doc_id"), F.size("ids").cast("long").alias("n_tokens"),
                        F.sha2(ids, 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
