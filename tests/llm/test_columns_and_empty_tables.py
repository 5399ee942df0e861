"""Every operation keeps columns named like its own, and takes empty tables. All texts here are made up for the tests."""

from __future__ import annotations

import os

import pytest

import corpus_pipeline
from graphloom.llm import (bpe, exact_dedup, line_dedup, packing, private_data, quality, simhash, substring_dedup,
                           token_files, url_filter)
from graphloom.session import checkpoint_dir

NAMES = ["_id", "_hash", "_digest", "_row", "_text", "_found", "_named", "gone", "id", "run", "lines", "component_id", "kept"]
SCHEMA = "doc_id long, text string, " + ", ".join(f"`{c}` string" for c in NAMES)
CLEAN = "\n".join(f"the n{i} is of some use to us" for i in range(12))


def table(spark, texts):
    return spark.createDataFrame([(i, t, *[f"{c}{i}" for c in NAMES]) for i, t in enumerate(texts)], SCHEMA)


KEEPING = {"quality": quality.keep_good_text, "exact": exact_dedup.drop_exact_duplicates, "near": simhash.drop_near_duplicates,
           "private": lambda df: private_data.replace_private_data(df, "a key"), "lines": line_dedup.drop_repeated_lines}


@pytest.mark.parametrize("name", KEEPING)
def test_columns_stay_as_they_are(spark, name):
    docs = table(spark, [CLEAN, None, CLEAN, "Write to ann@mail.test.\nA line of its own.", ""])
    out = KEEPING[name](docs)
    assert out.columns == docs.columns
    rows = out.collect()
    assert rows and all(r[c] == f"{c}{r.doc_id}" for r in rows for c in NAMES)
    assert KEEPING[name](docs.limit(0)).count() == 0


def test_other_operations_on_empty_tables(spark):
    docs = table(spark, [])
    words = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    assert quality.judge(docs.select("doc_id", "text")).count() == 0
    assert simhash.near_duplicates(docs).count() == 0
    assert substring_dedup.remove_repeats(docs).count() == 0
    assert bpe.encode_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")).count() == 0
    assert packing.pack_documents(docs, words).count() == 0
    path = checkpoint_dir(spark) + "/empty-token-files"
    token_files.write_token_files(docs, path, words)
    assert token_files.read_token_files(spark, path).count() == 0


def test_pipeline_from_documents_to_sequences(spark, tmp_path):
    other = "\n".join(f"a shop{i} in that street sells bread and the milk{i} for you" for i in range(12))
    texts = [CLEAN, CLEAN, other + " and write to ann@mail.test", "%% ## %%", None]
    table(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    out = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r.doc_id for r in out} == {0, 2}
    table(spark, []).write.parquet(f"{tmp_path}/none/documents.parquet")
    assert corpus_pipeline.run(spark, f"{tmp_path}/none").count() == 0


def test_a_long_common_path_is_one_item(spark):
    path = "/".join(f"{a}{b}" for a in "abcdef" for b in "ghijk")  # 30 words
    rows = [(i, f"http://bad.test/{path}/{i}") for i in range(40)] + [(i, f"http://good.test/x/{i}") for i in range(40, 80)]
    pages = spark.createDataFrame(rows, "page_id long, url string")
    labels = spark.createDataFrame([(i, int(i >= 40), 0) for i in range(80)], "doc_id long, quality int, toxic int")
    rules = url_filter.mine_rules(pages, labels)
    assert len(rules) == 1 and len(rules[0]) == 1 and len(rules[0][0].split("\n")) == 31
    more = spark.createDataFrame([(1, "http://other.test/ag"), (2, "http://other.test/zz"), (3, "http://bad.test/")], "page_id long, url string")
    out = url_filter.filter_urls(pages.unionByName(more.selectExpr("page_id + 100 AS page_id", "url")), labels, [])
    verdicts = {r.page_id: r.verdict for r in out.collect()}
    assert [verdicts[i] for i in (0, 50, 101, 102, 103)] == ["block", "allow", "block", "allow", "block"]
