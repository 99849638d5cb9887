"""Byte pair encoding, ranked search and periodic runs against tiktoken and plain evaluations."""

import os
import random
import re
from collections import Counter
from math import floor, log

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from lotledger.llm import byte_pairs, periodic_runs, ranked_search

SCHEMA = "doc_id long, text string, ids string, best string"
TEXTS = [None, "", "  ", "one", "It's 12 o'clock,  isn't it?\n\n  Yes … <|endoftext|>", "Éa ß 中文字 \x1c\x85 x", "=" * 5000, "na " * 3000, "the" * 700, "word " * 250_000]


@pytest.fixture(scope="module")
def odd(spark):
    """NULLs, empty and long texts, a repeated row, a row without id, and columns named like results."""
    rows = [(i, t, "x", "y") for i, t in enumerate(TEXTS)]
    return spark.createDataFrame([*rows, rows[4], (None, "no id", None, None)], SCHEMA)


@pytest.fixture(scope="module")
def tokens():
    return byte_pairs.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


@pytest.fixture(scope="module")
def known(tokens):
    return tiktoken.Encoding("known", pat_str=byte_pairs.PIECE.pattern, mergeable_ranks={t: i for i, t in enumerate(tokens)}, special_tokens={})


def test_texts_are_encoded_as_tiktoken_does_and_decoded_whole(odd, tokens, known):
    found = byte_pairs.decode_ids(byte_pairs.encode_texts(odd, tokens), tokens).collect()
    assert len(found) == odd.count()
    for r in found:
        text = "no id" if r.doc_id is None else TEXTS[r.doc_id] or ""
        assert np.frombuffer(r.ids, "<u4").tolist() == known.encode_ordinary(text) and r.n_tokens == len(r.ids) // 4
        assert r.decoded == text.encode()
    assert sorted(map(tuple, byte_pairs.round_trip(odd, tokens).collect()), key=str) == sorted(map(tuple, found), key=str)
    assert byte_pairs.decode_ids(byte_pairs.encode_texts(odd.limit(0), tokens), tokens).count() == 0


def test_random_text_is_encoded_as_tiktoken_does(tokens, known):
    dice = random.Random(1)
    parts = ["  ", " ", "\n", "a", "the", "é", "'s", "1", "…", "==", " b", "\t", "　", "in", "g", "\x00"]
    encoder = byte_pairs._Encoder(tokens)
    for _ in range(100):
        text = "".join(dice.choices(parts, k=200))
        units = [unit for _, some in byte_pairs._units([text]) for unit in some]
        assert encoder.encode(units)[0].tolist() == known.encode_ordinary(text)


def plain_search(docs, items, top):
    def terms(text):
        return [w.translate({c: c + 32 for c in range(65, 91)}) for w in re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text or "")]

    counts = [(doc, Counter(terms(text))) for doc, text in docs if doc is not None and terms(text)]
    total, words = len(counts), sum(c.total() for _, c in counts)
    held = Counter(t for _, c in counts for t in c)
    rows = set()
    for item, text in set(items):
        scores = []
        for doc, c in counts:
            m = 10 + 90 * c.total() * total // words
            scores.append((-sum(floor(1000 * log((2 * total + 2) / (2 * held[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m)) for t in set(terms(text))), doc))
        rows |= {(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:top], 1) if score}
    return rows


def test_search_finds_what_scoring_every_document_finds(spark, monkeypatch):
    dice = random.Random(3)
    words = [f"w{int(dice.paretovariate(0.7))}" for _ in range(3000)]
    docs = [(i, " ".join(dice.choices(words, k=dice.choice([0, 1, 5, 40, 300])))) for i in range(1500)]
    docs += [(i + 2000, docs[i % 7][1]) for i in range(60)] + [(5000, None), (5001, "É, W1!"), (None, "w1 w2")]
    items = [(i, " ".join(dice.choices(words, k=dice.choice([1, 3, 12])))) for i in range(40)] + [(90, None), (91, ""), (92, "é w1"), (92, "é w1"), (None, "w2")]
    documents = spark.createDataFrame(docs, "doc_id long, text string").repartition(3)
    asked = spark.createDataFrame(items, "item_id long, text string")
    expected = plain_search(docs, items, 10)
    for segment, query_bytes in ((100, 1 << 20), (8192, 600)):
        monkeypatch.setattr(ranked_search, "SEGMENT", segment)
        monkeypatch.setattr(ranked_search, "QUERY_BYTES", query_bytes)
        found = ranked_search.search_documents(documents, asked).collect()
        assert {tuple(r) for r in found} == expected and len(found) == len(expected)


def test_search_of_odd_and_empty_tables(spark, odd):
    asked = spark.createDataFrame([(1, "one word"), (2, "nothing like it")], "item_id long, text string")
    assert {(r.item_id, r.doc_id) for r in ranked_search.search_documents(odd, asked).collect()} == {(1, 3), (1, 9), (2, 4)}
    assert ranked_search.search_documents(odd.limit(0), asked).count() == 0
    assert ranked_search.search_documents(odd, asked.limit(0)).count() == 0


def plain_runs(words, shortest):
    found = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        while start < len(words) - period:
            stop = start
            while stop < len(words) - period and words[stop] == words[stop + period]:
                stop += 1
            if stop - start + period >= max(shortest, 2 * period):
                found.setdefault((start, stop - start + period), period)
            start = max(stop, start + 1)
    return sorted((start, length, period) for (start, length), period in found.items())


def test_runs_are_those_found_by_comparing_all_words():
    dice = random.Random(2)
    for case in range(1500):
        words = [dice.choice("ab" if case % 3 else "abcdefgh").encode() for _ in range(dice.randint(0, 60))]
        if case % 5 == 0:
            period = dice.randint(1, 9)
            words = [words[i % period] if i > 12 else word for i, word in enumerate(words)]
        shortest = dice.choice([2, 4, 12])
        assert sorted(map(tuple, periodic_runs.word_runs(words, shortest).tolist())) == plain_runs(words, shortest)


def test_one_period_of_each_run_remains(spark, odd):
    rows = {r.doc_id: r for r in periodic_runs.collapse_runs(odd).collect()}
    assert [tuple(r) for r in rows[7].runs] == [(0, 3000, 1)] and rows[7].collapsed == "na"
    assert rows[9].collapsed == "word" and rows[9].n_words == 250_000
    assert (rows[0].n_words, rows[0].runs, rows[0].collapsed) == (0, [], "") and rows[None].collapsed == "no id"
    text = "start " + "a b\tc\n" * 5 + "a end"
    found = periodic_runs.collapse_runs(spark.createDataFrame([(1, text)], "doc_id long, text string"))
    assert found.first().collapsed == "start a b c end"
    report = periodic_runs.run_report(found).first()
    assert (report.n_runs, report.start, report.length, report.period, report.exponent_milli) == (1, 1, 16, 3, 5333)
    assert report.runs_sha256 == spark.range(1).select(F.sha2(F.lit("1,16,3\n"), 256)).first()[0]
    none = periodic_runs.run_report(periodic_runs.collapse_runs(odd.where("doc_id = 0"))).first()
    assert (none.n_runs, none.start, none.length, none.period, none.exponent_milli) == (0, None, None, None, None)
    assert periodic_runs.collapse_runs(odd.limit(0)).count() == 0
