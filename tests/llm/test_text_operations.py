"""Operations on training text against brute force, exact round trips and hand-made rows.

All texts, names, numbers and addresses here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import os
import random
import re
import uuid

import numpy as np
import pytest
from pyspark.sql import functions as F

from graphloom.llm import bpe, exact_dedup, line_dedup, packing, private_data, quality, queries, simhash, substring_dedup, token_files, url_filter
from graphloom.llm.skew import join_counted
from graphloom.llm.tokens import WordEncoder
from graphloom.session import checkpoint_dir

SCHEMA = "doc_id long, text string, length string, ids string"


def docs(spark, texts):
    """Documents numbered from 0, with extra columns named like those that operators use inside."""
    return spark.createDataFrame([(i, t, "x", "y") for i, t in enumerate(texts)], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def odd(spark):
    """Nulls, empty and repeated rows, a long text and a null id."""
    words = " ".join(f"w{i % 977}" for i in range(30_000))
    rows = [(1, None), (2, ""), (3, "the same text of a few words"), (3, "the same text of a few words"), (4, words),
            (None, "a row without id"), (5, "\n \n"), (6, "the  same\ttext of a few words")]
    return spark.createDataFrame([(i, t, "x", "y") for i, t in rows], SCHEMA)


@pytest.fixture(scope="module")
def word_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_exact_duplicates(spark, odd):
    got = {(r["id"], r["keep_id"], r["group_size"], r["kept"]) for r in exact_dedup.exact_duplicates(odd, fan_in=2).collect()}
    assert (6, 3, 3, False) in got and (3, 3, 3, True) in got and (3, 3, 3, False) in got
    assert (1, 1, 2, True) in got and (2, 1, 2, False) in got and (None, None, 1, True) in got
    kept = exact_dedup.drop_exact_duplicates(odd)
    assert kept.columns == odd.columns
    assert sorted((r.doc_id or 0) for r in kept.collect()) == [0, 1, 3, 4, 5]
    assert exact_dedup.exact_duplicates(odd.limit(0)).count() == 0


def test_quality_measures_match_brute_force(spark):
    rng = random.Random(3)
    texts = ["\n".join(" ".join(rng.choice(["the", "of", "a#", "b|", "Haus", "é"]) for _ in range(rng.randrange(12)))
                       for _ in range(rng.randrange(9))) for _ in range(60)] + [None, "", " \n "]
    for row in quality.judge(docs(spark, texts)).collect():
        text = row.text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        places = {}
        for i in range(len(words) - 7):
            places.setdefault(tuple(words[i:i + 8]), []).append(i)
        repeated = {j for own in places.values() if len(own) > 1 for i in own for j in range(i, i + 8)}
        lines = [x for x in text.split("\n") if x.split()]
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))
        assert row.base_failed == (len(words) < 20 or 100 * len(repeated) > 30 * len(words))
        assert not (row.kept and row.base_failed)


def test_quality_keeps_columns_and_clean_text(spark):
    clean = " ".join(f"the n{i} is of some use to us" for i in range(12))
    table = docs(spark, [clean, clean.replace(" ", "%%% "), clean.upper().replace(" ", "!! "), None])
    kept = quality.keep_good_text(table)
    assert kept.columns == table.columns and [r.doc_id for r in kept.collect()] == [0]


def test_fingerprint_bits_and_groups(spark, odd):
    from xxhash import xxh64_intdigest
    text = "One two THREE four five\nsix"
    words = text.lower().split()
    hashes = [xxh64_intdigest(" ".join(words[i:i + 4]).encode(), 42) for i in range(3)]
    assert simhash.fingerprint(text) == sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) > 1.5)
    assert simhash.fingerprint(None) == simhash.fingerprint(" \n") == 0
    found = {r["id"]: r for r in simhash.near_duplicates(odd).collect()}
    assert found[1].component_id == found[2].component_id == found[5].component_id == 1
    assert found[3].component_id == found[6].component_id == 3 and found[4].component_id == 4
    kept = simhash.drop_near_duplicates(odd)
    assert kept.columns == odd.columns and {r.doc_id for r in kept.collect()} == {None, 1, 3, 4}


def test_links_connect_all_near_fingerprints(spark, monkeypatch):
    rng = random.Random(4)
    codes = {rng.getrandbits(64) for _ in range(60)}
    for code in list(codes)[:20]:
        for _ in range(15):
            codes.add(code := code ^ sum({1 << rng.randrange(64) for _ in range(rng.randrange(1, 6))}))
    codes = sorted(codes)
    group = {c: c for c in codes}

    def root(c):
        while group[c] != c:
            c = group[c]
        return c

    for i, a in enumerate(codes):
        for b in codes[:i]:
            if (a ^ b).bit_count() <= 4:
                group[root(a)] = root(b)
    monkeypatch.setattr(simhash, "CHUNK", 7)  # deals large shards out in chunks
    signed = lambda c: c - (1 << 64) if c >> 63 else c
    table = spark.createDataFrame([(signed(c),) for c in codes], "fingerprint long")
    linked = {c: c for c in codes}

    def top(c):
        while linked[c] != c:
            c = linked[c]
        return c

    for r in simhash.fingerprint_links(table, 4).collect():
        linked[top(r.src % 2**64)] = top(r.dst % 2**64)
    assert len({root(c) for c in codes}) == len({top(c) for c in codes})
    assert all((root(a) == root(b)) == (top(a) == top(b)) for a in codes[:40] for b in codes)


def test_pseudonyms_keep_format_links_and_validity(spark):
    texts = ["card 4539 1488 0343 6467 of 1999-12-31, call +1 (017) 555-0100.", "from 192.0.2.17. jo.doe@mail.example.com",
             "again 4539148803436467 and 192.0.2.17", "month 2024-13-45, version 3.1", None, ""]
    table = docs(spark, texts)
    out = {r.doc_id: r for r in private_data.replace_private_data(table, "key", count_col="n").collect()}
    assert [out[i].n for i in range(6)] == [3, 2, 2, 0, 0, 0] and out[3].text == texts[3] and out[4].text is None
    assert re.fullmatch(r"card \d{4} \d{4} \d{4} \d{4} of 19\d\d-\d\d-\d\d, call \+1 \(\d{3}\) \d{3}-\d{4}\.", out[0].text)
    card = re.search(r"\d{16}", out[2].text).group()
    assert card == re.sub(" ", "", out[0].text[5:24]) and card != "4539148803436467"
    assert spark.range(1).select(F.call_function("luhn_check", F.lit(card))).first()[0]
    assert re.search(r"[\d.]+\d", out[1].text).group() == re.search(r"and ([\d.]+)", out[2].text).group(1)
    numbers = spark.range(10_000).select(F.lpad(F.col("id").cast("string"), 4, "0").alias("n"))
    assert numbers.select(private_data.permute_digits(F.col("n"), "key", "t").alias("p")).distinct().count() == 10_000


@pytest.mark.parametrize("crowd", [substring_dedup.CROWD, 3])
def test_repeated_strings_match_brute_force(spark, crowd):
    rng = random.Random(5)
    pool = ["".join(rng.choice("abcé") for _ in range(rng.randrange(20, 160))) for _ in range(4)]
    texts = ["".join(rng.choice(pool)[rng.randrange(15):] if rng.random() < .6 else "".join(rng.choices("ab", k=30))
                     for _ in range(rng.randrange(5))) for _ in range(12)] + [None, "", "ab" * 90, "a" * 150]
    places = {}
    data = [(t or "").encode() for t in texts]
    for i, t in enumerate(data):
        for p in range(len(t) - 39):
            places.setdefault(t[p:p + 40], []).append((i, p))
    gone = [bytearray(len(t)) for t in data]
    for own in places.values():
        for i, p in own if len(own) > 1 else ():
            gone[i][p:p + 40] = b"\1" * 40
    for r in substring_dedup.remove_repeats(docs(spark, texts), least=40, crowd=crowd).collect():
        assert r.n_bytes == len(data[r.id]) and bytes(r.kept) == bytes(b for b, g in zip(data[r.id], gone[r.id]) if not g)
        assert len(r.spans) == len(re.findall(b"\1+", bytes(gone[r.id])))


@pytest.mark.parametrize("most", [1, 3, 1000])
def test_join_with_frequent_keys(spark, most):
    rows = spark.createDataFrame([(k, i) for i, k in enumerate("aaaaaabbc")] + [(None, 9)], "k string, i int")
    counts = rows.groupBy("k").count().filter("count > 1")
    got = join_counted(rows, counts, "k", "count", most)
    assert sorted(map(tuple, got.select("k", "i", "count").collect())) == [*(("a", i, 6) for i in range(6)), ("b", 6, 2), ("b", 7, 2)]
    assert join_counted(rows, counts.limit(0), "k", "count", most).count() == 0


def test_common_prefix_intervals():
    words = sorted(["banana"[i:] for i in range(6)])
    shared = [0, *(len(os.path.commonprefix(p)) for p in zip(words, words[1:]))]
    assert {(n, tuple(words[a:b])) for n, a, b in substring_dedup.repeat_intervals(shared, 1)} == {
        (3, ("ana", "anana")), (1, ("a", "ana", "anana")), (2, ("na", "nana"))}


def test_transducer_equals_merging_by_rank_and_decodes(spark):
    import tiktoken
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    ranks = bpe.read_ranks(path)
    known = tiktoken.Encoding("own", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    rng = random.Random(6)
    texts = ["".join(rng.choice(" \n\t'aàe日😀1x!.théioańs") for _ in range(rng.randrange(80))) for _ in range(200)] + [None, ""]
    tokens = {i: t for t, i in ranks.items()}
    for r in bpe.encode_documents(docs(spark, texts), path).collect():
        ids = known.encode_ordinary(texts[r.id] or "")
        assert bytes(r.ids).decode() == ",".join(map(str, ids)) and r.n_tokens == len(ids)
        assert bytes(r.decoded).decode() == (texts[r.id] or "") == "".join(bpe.decode_stream(([i] for i in ids), tokens))


def test_word_encoder_equals_tokenizer(word_file):
    coder = WordEncoder(word_file, limit=50)
    for text in ["It's 12 o'clock, İSTANBUL!!", "é é x y", "\x1c a\x85b", "<|endoftext|> a", "日本 語 ½²", "a. b, c.d", " \n"]:
        assert np.frombuffer(coder.encode(text), "<u4").tolist() == coder.tokenizer.encode(text, add_special_tokens=False).ids


def test_token_files_round_trip(spark, odd, word_file):
    path = f"{checkpoint_dir(spark)}/{uuid.uuid4().hex}"
    token_files.write_token_files(odd, path, word_file, shard_ids=20)
    rows = sorted(token_files.read_token_files(spark, path).collect(), key=lambda r: r.start)
    assert [r["id"] for r in rows] == [None, 1, 2, 3, 3, 4, 5, 6]
    coder, at = WordEncoder(word_file), 0
    texts = {r.doc_id: r.text for r in odd.collect()}
    for r in rows:
        assert r.start == at and bytes(r.ids) == coder.encode(texts[r["id"]]) + b"\2\0\0\0" and r.n_tokens == len(r.ids) // 4
        at += r.n_tokens


def test_characters_come_out_whole_over_chunks():
    text = "é😀 ß"
    tokens = {str(i).encode(): bytes([b]) for i, b in enumerate(text.encode())}
    for chunk in (1, 2, 3, 100):
        assert bpe.decode_text(list(tokens), tokens, chunk) == text
    assert bpe.decode_text([], tokens) == ""


def test_grammar_reads_ranges():
    ids = np.random.default_rng(1).integers(0, 9, 5000).astype(np.uint32)
    base, rules, symbols = token_files.compress(ids)
    assert len(symbols) < len(ids) and (token_files.expand(base, rules, symbols) == ids).all()
    lengths = token_files.rule_lengths(base, rules)
    for start, n in ((0, 1), (1234, 77), (4990, 10)):
        assert (token_files.read_range(base, rules, lengths, symbols, start, n) == ids[start:start + n]).all()


def test_grammar_goes_on_while_pairs_are_frequent():
    rng = np.random.default_rng(4)
    passage = rng.integers(0, 30_000, 500)
    copies = np.concatenate([np.append(passage, 30_000 + i) for i in range(300)])
    for ids in (copies, np.full(5001, 7), rng.integers(0, 3, 9000), np.repeat(rng.integers(0, 5, 3000), 3)):
        base, rules, symbols = token_files.compress(ids.astype(np.uint32))
        assert (token_files.expand(base, rules, symbols) == ids).all()
        places, last = {}, {}
        for i, pair in enumerate(zip(symbols[:-1].tolist(), symbols[1:].tolist())):
            if last.get(pair) != i - 1:  # overlapping ones count once
                places[pair], last[pair] = places.get(pair, 0) + 1, i
        assert max(places.values(), default=0) < 12
    assert len(token_files.compress(copies.astype(np.uint32))[2]) < 300 * 4


def test_packing_is_gapless_and_tight(spark, odd, word_file):
    rows = packing.pack_documents(odd, word_file, size=64).collect()
    filled = {}
    for r in rows:
        filled.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for parts in filled.values():
        ends = [0, *np.cumsum([n for _, n in sorted(parts)])]
        assert [o for o, _ in sorted(parts)] == ends[:-1] and ends[-1] <= 64
    assert len(filled) <= -(-sum(r.length for r in rows) // 64) + 1
    counts = np.bincount(np.clip(np.random.default_rng(2).lognormal(5, 1, 20_000).astype(int), 1, 1024), minlength=1025)
    runs = packing.plan_packing(counts)
    assert (runs[:, 3] + runs[:, 4]).max() <= 1.002 * (counts * np.arange(1025)).sum() / 1024 + 1


def test_later_runs_of_lines_go(spark, odd):
    table = docs(spark, ["a\nb\nc", "x\na\nb\ny", "a\nq\nb", "r\ns\nr\ns", None, ""])
    out = {r.doc_id: (r.text, r.n) for r in line_dedup.drop_repeated_lines(table, count_col="n").collect()}
    assert out == {0: ("a\nb\nc", 0), 1: ("x\ny", 2), 2: ("a\nq\nb", 0), 3: ("r\ns", 2), 4: (None, 0), 5: ("", 0)}
    assert line_dedup.drop_repeated_lines(odd).count() == odd.count()


def test_a_repeated_line_goes_between_any_neighbours(spark):
    line = "all of these words stand together on one line " * 5
    table = docs(spark, [f"a\n{line}\nb", f"c\n{line}\nd", line, "a line of its own", "a line of its own", "b"])
    out = {r.doc_id: (r.text, r.n) for r in line_dedup.drop_repeated_lines(table, count_col="n").collect()}
    assert out == {0: (f"a\n{line}\nb", 0), 1: ("c\nd", 1), 2: ("", 1), 3: ("a line of its own", 0), 4: ("", 1), 5: ("b", 0)}


@pytest.mark.parametrize("least", [1, 2, 5])
def test_repeated_lines_match_brute_force(spark, least):
    rng = random.Random(least)
    texts = ["\n".join(rng.choice(["a", "b", "c", "", "d e", "f g h", "i j k l m n"]) for _ in range(rng.randrange(1, 9))) for _ in range(40)]
    lines = [[(i, x) for i, x in enumerate(t.split("\n")) if x] for t in texts]
    seen, gone = set(), {}
    for d, own in enumerate(lines):
        for start in range(len(own)):
            for end in range(start + 1, len(own) + 1):
                run = tuple(x for _, x in own[start:end])
                if run in seen and len(" ".join(run).split()) >= least:
                    gone.setdefault(d, set()).update(i for i, _ in own[start:end])
                seen.add(run)
    out = {r.doc_id: r.n for r in line_dedup.drop_repeated_lines(docs(spark, texts), least, count_col="n").collect()}
    assert out == {d: len(gone.get(d, ())) for d in range(len(texts))}


def test_url_rules_and_mined_rules(spark):
    urls = ["https://A.Example.org/es/x?q", "http://example.org/en/12", "http://x.org", "ftp://b.com/de/1", None, "nothing",
            "http://notorg/es/", *[f"http://junk{i % 3}.test/casino/{i}" for i in range(30)], *[f"http://ok.test/news/{i}" for i in range(30)]]
    pages = spark.createDataFrame([(i, u) for i, u in enumerate(urls)], "page_id long, url string")
    labels = spark.createDataFrame([(i, int(i >= 37), 0) for i in range(7, 60)], "doc_id long, quality int, toxic int")
    rules = [("allow", "org", "/"), ("block", "example.org", "/es/"), ("block", "example.org", "/en/1"), ("block", "com", "/de/")]
    out = {r.page_id: r for r in url_filter.filter_urls(pages, labels, rules, min_support=0.1).collect()}
    assert [(out[i].host, out[i].path, out[i].rule, out[i].verdict) for i in range(7)] == [
        ("a.example.org", "/es/x", "example.org/es/", "block"), ("example.org", "/en/12", "example.org/en/1", "block"),
        ("x.org", "", None, "allow"), ("b.com", "/de/1", "com/de/", "block"), ("", "", None, "allow"), ("", "", None, "allow"),
        ("notorg", "/es/", None, "allow")]
    assert {out[i].verdict for i in range(7, 37)} == {"block"} and {out[i].verdict for i in range(37, 67)} == {"allow"}
    assert url_filter.filter_urls(pages, labels.limit(0), rules).filter("verdict = 'block'").count() == 3


def test_labels_hold_for_the_document_in_the_path(spark, tmp_path):
    ends = ["", "/", ".html", "?page=2", "#top"]
    urls = [f"http://{'junk' if i % 2 else 'fine'}.test/en/{1000 + i}{ends[i % 5]}" for i in range(60)]
    spark.createDataFrame(list(enumerate(urls)), "page_id long, url string").write.parquet(f"{tmp_path}/pages.parquet")
    labels = [(1000 + i, 1 - i % 2, 0) for i in range(60)] + [(i, i % 2, 0) for i in range(60)]  # the latter are of other documents
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    out = {r.page_id: r.verdict for r in queries.url_verdicts(spark, str(tmp_path)).collect()}
    assert out == {i: "block" if i % 2 else "allow" for i in range(60)}


def test_few_bad_pages_make_no_rule(spark):
    pages = spark.createDataFrame([(i, f"http://site{i // 10}.test/a") for i in range(100)], "page_id long, url string")
    labels = lambda bad: spark.createDataFrame([(i, int(i >= bad), 0) for i in range(100)], "doc_id long, quality int, toxic int")
    assert url_filter.mine_rules(pages, labels(9)) == []
    assert url_filter.mine_rules(pages, labels(10)) == [["host1=site0"]]


def test_digest_of_normal_text(spark):
    row = exact_dedup.exact_duplicates(docs(spark, [" a\r\n b "])).first()
    assert bytes(row.digest).hex() == hashlib.sha256(b" a b ").hexdigest()
