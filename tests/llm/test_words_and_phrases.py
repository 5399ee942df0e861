"""Spelling variants, collocations and SentencePiece ids against brute force and the library itself.

All words and texts here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib
from collections import Counter

import pytest

from graphloom.llm import collocations, pieces, queries, spelling

ODD = "doc_id long, text string, lang string, form string, n string, words string"


def odd_documents(spark):
    """Nulls in every column, empty and repeated rows, a long text, and columns named like those used inside."""
    long = "New York City Hall " * 8000
    rows = [(1, None, None), (2, "", "en"), (3, "New  York City.\nNew York", "en"), (3, "New  York City.\nNew York", "en"),
            (None, "new york, New\tYork city", None), (4, long, "en"), (5, "x" * 30_000, "de")]
    return spark.createDataFrame([(*r, "a", None, "b") for r in rows], ODD)


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


def expected_phrases(rows, top, least, longest=4):
    counts, totals, out = {}, Counter(), []
    for lang, text in rows:
        lang = "und" if lang is None else lang
        own = counts.setdefault(lang, Counter())
        for piece in re.split("[.,;:!?\x0a-\x0d]", lower(text or "")):
            words = re.findall("[^\x20\x09]+", piece)
            totals[lang] += len(words)
            own.update(tuple(words[i:i + k]) for k in range(1, longest + 1) for i in range(len(words) - k + 1))
    for lang, own in counts.items():
        frequent = {p: a for p, a in own.items() if len(p) > 1 and a >= least}
        inside = lambda p, q: len(q) > len(p) and any(q[i:i + len(p)] == p for i in range(len(q)))
        ranked = []
        for p, a in frequent.items():
            score, k = min((2_000_000 * a // (own[p[:k]] + own[p[k:]]), k) for k in range(1, len(p)))
            if not any(100 * b >= 80 * a and inside(p, q) for q, b in frequent.items()):
                ranked.append((-score, -a, " ".join(p).encode(), own[p[:k]], own[p[k:]]))
        out += [(lang, i, p.decode(), -a, l, r, totals[lang], -score)
                for i, (score, a, p, l, r) in enumerate(sorted(ranked)[:top], 1)]
    return sorted(out)


@pytest.mark.parametrize(("top", "least"), [(2000, 30), (7, 5)])
def test_collocations_match_brute_force(spark, top, least):
    rng = random.Random(2)
    parts = ["A", "b", "the", "Of", "\t", " ", "\n", ". ", ", ", "É", "x", "y", "new", "york", "city", "\x00", "\r"]
    rows = [(rng.choice(["en", "de", None, ""]), rng.choice([None, "", " ".join(rng.choice(parts) for _ in range(60)),
                                                              "new york city hall"])) for _ in range(900)]
    found = collocations.collocations(spark.createDataFrame(rows, "lang string, text string").repartition(3), top=top, least=least)
    assert sorted(map(tuple, found.collect())) == expected_phrases(rows, top, least)


def test_words_that_share_a_hash_are_told_apart():
    class Blind(collocations.Polynomial):
        def __call__(self, values, start, end):
            return super().__call__(values, start, end) % 3

    own = collocations.Slice(["aa bb aa cc", "dd ee  ff aa"], Blind())
    number = own.numbered()
    words = "aa bb aa cc dd ee ff aa".split()
    assert [[a == b for b in number] for a in number] == [[a == b for b in words] for a in words]


def test_fingerprints_are_shuffled_short(spark):
    rows = [("en", f"w{i} w{i + 1}") for i in range(50)]
    found = collocations._frequent(spark.createDataFrame(rows, "lang string, text string"), 1, 1, []).collect()
    assert len(found) == 51 and all(r["print"] % (1 << 24) == 0 for r in found)


def test_collocations_of_odd_rows(spark):
    odd = odd_documents(spark)
    rows = [(r.lang, r.text) for r in odd.collect()]
    assert sorted(map(tuple, collocations.collocations(odd, least=2).collect())) == expected_phrases(rows, 2000, 2)
    assert collocations.collocations(odd.limit(0)).count() == 0


def expected_variants(counts):
    near = {w: set() for w in counts}
    gaps = {}
    for w in counts:
        for i in range(len(w)):
            gaps.setdefault((w[:i], w[i + 1:]), set()).add(w)
            if w[:i] + w[i + 1:] in counts:
                near[w].add(w[:i] + w[i + 1:])
                near[w[:i] + w[i + 1:]].add(w)
    for own in gaps.values():
        for w in own:
            near[w] |= own - {w}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda x: (-counts[x], x), default=None)
        if best and counts[best] >= 2 * counts[w]:
            form[w] = best
    out = []
    for w, n in counts.items():
        root = w
        while root in form:
            root = form[root]
        out.append((w, form.get(w), root, n, len(near[w]), counts[form[w]] if w in form else None))
    return sorted(out, key=str)


def test_spelling_variants_match_brute_force(spark):
    rng = random.Random(1)
    counts = {"".join(rng.choice("abcdeéÿ") for _ in range(rng.randrange(1, 8))): int(3 * 1.5 ** rng.randrange(20)) for _ in range(2000)}
    counts |= {"x" * 3000: 3, "x" * 2999: 9}
    words = spark.createDataFrame(list(counts.items()), "word string, n long")
    assert sorted(map(tuple, spelling.spelling_variants(words).collect()), key=str) == expected_variants(counts)
    assert spelling.spelling_variants(words.limit(0)).count() == 0


def test_near_words_bring_no_table_to_one_machine(spark, tmp_path, broadcasts):
    spark.createDataFrame([("letter", 9), ("leter", 3)], "word string, n long").write.parquet(f"{tmp_path}/words")
    assert broadcasts(spelling.spelling_variants(spark.read.parquet(f"{tmp_path}/words"))) == 0
    assert broadcasts(spelling.near_words(spark.read.parquet(f"{tmp_path}/words"))) == 0


def test_letter_runs_of_odd_rows(spark):
    found = Counter((r["id"], r["run"]) for r in spelling.letter_runs(odd_documents(spark), least=4).collect())
    assert found[3, "york"] == 4 and found[None, "york"] == 2 and found[4, "hall"] == 8000 and found[5, "x" * 30_000] == 1
    assert not any(i in (1, 2) for i, _ in found)
    row = spark.createDataFrame([(1, "ÉCOLE Straße×x a1b")], "doc_id long, text string")
    assert sorted(r["run"] for r in spelling.letter_runs(row).collect()) == ["a", "b", "straße×x", "École"]


def test_word_spellings_count_all_documents(spark, sf001):
    counts = Counter()
    for row in spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text").collect():
        for word in map(lower, re.findall("[A-Za-zÀ-ÿ]+", row.text or "")):
            h = zlib.crc32(f"{row.doc_id}:{word}".encode())
            counts[word if h % 97 else word[:h % len(word)] + word[h % len(word) + 1:]] += 1
    counts = {w: n for w, n in counts.items() if n >= 3 and len(w) >= 5}
    assert sorted(map(tuple, queries.word_spellings(spark, sf001).collect()), key=str) == expected_variants(counts)


@pytest.fixture(scope="module")
def piece_model():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_pieces_equal_those_of_the_library(piece_model):
    import sentencepiece

    library = sentencepiece.SentencePieceProcessor(model_file=piece_model)
    table = pieces.ChunkTable(piece_model, limit=50)  # so small that it is emptied often
    rng = random.Random(5)
    parts = ["a", "b", "the", " ", "  ", "\n", "\t", "▁", "é", "é", "漢", "😀", "<s>", "</s>", "<unk>", "<0x0A>", "\x00", "12", ".", " " * 20,
             " ", "ż", "œuvre", "ầ"]
    for _ in range(3000):
        text = "".join(rng.choice(parts) for _ in range(rng.randrange(12)))
        ids = library.encode(text, add_eos=True)
        assert table.encode(text).tolist() == ids
        assert table.decode(table.encode(text)) == library.decode(ids)


def test_pieces_of_odd_rows(spark, piece_model):
    import sentencepiece

    library = sentencepiece.SentencePieceProcessor(model_file=piece_model)
    odd = odd_documents(spark)
    texts = Counter((r.doc_id, tuple(library.encode(r.text or "", add_eos=True)), r.text or "") for r in odd.collect())
    found = pieces.encode_pieces(odd, piece_model)
    assert Counter((r["id"], tuple(r["ids"]), r["decoded"]) for r in found.collect()) == texts
    assert pieces.encode_pieces(odd.limit(0), piece_model).count() == 0


def test_digests_of_pieces(spark, sf001, piece_model):
    import sentencepiece

    library = sentencepiece.SentencePieceProcessor(model_file=piece_model)
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    want = set()
    for row in spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text").collect():
        ids = library.encode(row.text or "", add_eos=True)
        want.add((row.doc_id, len(ids), digest(" ".join(map(str, ids))), digest(library.decode(ids))))
    assert set(map(tuple, queries.sentence_piece_documents(spark, sf001).collect())) == want
