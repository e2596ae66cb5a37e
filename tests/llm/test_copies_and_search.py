"""Exact copies, lexical search and hard negatives against brute force; all rows are made up."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from tablewright.llm import exact_copies as copies
from tablewright.llm.hard_negatives import Anchors, Walk, hard_negatives
from tablewright.llm.lexical_search import search
from tablewright.session import run_folder

ODD = [None, "", " \t", "a", "A b", "a  b", "a\nb", " a b ", "Ünïcödé ß, 漢字 12.5%", "\x00\x01 control", "long words " * 30_000]


def documents(spark, rows):
    """Documents from ``(doc_id, text)``, with extra columns named like those that operators add."""
    return spark.createDataFrame([(i, t, i, 0) for i, t in rows], "doc_id long, text string, keep_id long, score long")


# -- exact copies ---------------------------------------------------------------


def test_filter_holds_its_keys_and_few_others():
    made = np.random.default_rng(3)
    others = made.integers(-(2**63), 2**63 - 1, 50_000)
    for n in (0, 1, 2, 3, 17, 400, 60_000):
        keys = np.unique(made.integers(-(2**63), 2**63 - 1, n))
        own = copies.FuseFilter.build(keys)
        assert own.may_hold(keys).all() and own.may_hold(others).mean() < 0.01
    assert len(own.marks) < 1.25 * len(keys)


def same_text(text):
    return re.sub(r"[ \t-\r]+", " ", text or "")


def test_copies_in_a_delivery_and_of_stored_texts(spark):
    made = random.Random(5)
    first = [(i, t) for i, t in enumerate(ODD * 2)] + [(None, "a"), (3, "a"), (None, "no id"), (None, "no id")]
    second = [(i, made.choice([*ODD, "new", "new ", "other"])) for i in range(1000, 1400)]
    path = run_folder(spark, "snapshot")
    stored = copies.exact_copies(documents(spark, first), add_to=path).collect()
    kept = {}
    for i, text in sorted(first, key=lambda r: (r[0] is None, r[0])):
        kept.setdefault(same_text(text), i)
    digests = {hashlib.sha256(text.encode()).digest(): i for text, i in kept.items()}
    assert len(stored) == len(first) and all(r.keep_id == digests[bytes(r.digest)] for r in stored)
    assert Counter(bytes(r.digest) for r in stored if r.kept) == Counter(list(digests))

    later = copies.exact_copies(documents(spark, second), [path]).collect()
    for i, text in second:
        kept.setdefault(same_text(text), i)
    assert {r.doc_id: (r.keep_id, r.kept) for r in later} == {i: (kept[same_text(t)], kept[same_text(t)] == i) for i, t in second}


def test_texts_with_the_same_digest_are_told_apart(spark):
    weak = lambda text: F.encode(F.length(text).cast("string"), "UTF-8")
    rows = [(1, "aa"), (2, "bb"), (3, "aa"), (4, "ccc"), (5, "bb"), (6, "d")]
    path = run_folder(spark, "snapshot")
    found = copies.exact_copies(documents(spark, rows), add_to=path, digest=weak).collect()
    assert {r.doc_id: r.keep_id for r in found} == {1: 1, 2: 2, 3: 1, 4: 4, 5: 2, 6: 6}
    found = copies.exact_copies(documents(spark, [(7, "bb"), (8, "cc"), (9, "ccd"), (10, "cc")]), [path], digest=weak).collect()
    assert {r.doc_id: r.keep_id for r in found} == {7: 2, 8: 8, 9: 9, 10: 8}


def test_empty_deliveries_and_snapshots(spark):
    path, nothing = run_folder(spark, "snapshot"), documents(spark, [(1, "a")]).limit(0)
    assert copies.exact_copies(nothing, add_to=path).count() == 0
    found = copies.exact_copies(documents(spark, [(1, "a"), (2, "a")]), [path])
    assert found.where("kept").count() == 1 and copies.exact_copies(nothing, [path]).count() == 0


# -- lexical search ---------------------------------------------------------------


def terms(text):
    lower = re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lower)


def ranked(docs, items, k):
    counts = [Counter(terms(t)) for _, t in docs]
    documents, total = sum(bool(c) for c in counts), sum(c.total() for c in counts)
    held = Counter(t for c in counts for t in c)
    out = []
    for item, text in items:
        scores = []
        for (doc_id, _), count in zip(docs, counts):
            spread = 75 + 25 * count.total() * documents // max(total, 1)
            weight = lambda t: math.floor(1000 * math.log((2 * documents + 2) / (2 * held[t] + 1)))
            score = sum(weight(t) * (10**9 * count[t] // (1000 * count[t] + 12 * spread)) for t in terms(text) if t in count)
            scores += [(-score, doc_id is None, doc_id)] if score else []
        out += [(item, rank + 1, doc_id, -score) for rank, (score, _, doc_id) in enumerate(sorted(scores, key=lambda s: s[:2] + (s[2] or 0,))[:k])]
    return out


def test_search_against_brute_force(spark):
    made = random.Random(6)
    words = [f"w{int(made.paretovariate(0.7))}" for _ in range(4000)] + ["É", "É", "WORD", "word"]
    docs = [(i, " ".join(made.choices(words, k=made.choice([1, 5, 40, 400])))) for i in range(600)]
    docs += [(1000 + i, t) for i, t in enumerate(ODD)] + [(2000 + i, "w1 w2 a copy") for i in range(100)] + [(None, "w3 É")]
    items = [(i, " ".join(made.choices(words, k=30))) for i in range(40)] + [(50, None), (51, "-"), (52, "unseen"), (53, "a a Copy"), (54, "long É")]
    asked = spark.createDataFrame([*items, (None, "w1")], "item_id long, text string")
    found = search(documents(spark, docs), asked, k=7).collect()
    assert sorted(map(tuple, found), key=lambda r: r[:2]) == ranked(docs, items, 7)


def test_search_in_parts_and_without_rows(spark, monkeypatch):
    docs, items = [(1, "a b"), (2, "b c c"), (3, "x")], [(1, "a b"), (2, "c"), (3, "x y")]
    monkeypatch.setattr("tablewright.llm.lexical_search._PART_BYTES", 3)
    docs_table, asked = documents(spark, docs), spark.createDataFrame(items, "item_id long, text string")
    assert sorted(map(tuple, search(docs_table, asked).collect())) == ranked(docs, items, 20)
    assert search(docs_table.limit(0), asked).count() == search(docs_table, asked.limit(0)).count() == 0


# -- hard negatives ---------------------------------------------------------------


def mined(rows, every, positives=5, negatives=5, percent=80):
    ids, labels = np.array([r[0] for r in rows]), np.array([r[2] for r in rows])
    own = np.floor(256 * np.array([r[1] for r in rows])).astype("i8")
    out = []
    for a in np.flatnonzero(ids % every == 0):
        scores = own @ own[a]
        order = [i for i in np.lexsort((ids, -scores)) if i != a]
        far = [i for i in order if labels[i] != labels[a]]
        for p in [i for i in order if labels[i] == labels[a]][:positives]:
            fits = [n for n in far if percent * scores[p] <= 100 * scores[n] <= 100 * scores[p]][:negatives]
            out += [(ids[a], ids[p], rank + 1, ids[n], scores[p], scores[n]) for rank, n in enumerate(fits)]
    return sorted(out)


def test_hard_negatives_against_brute_force(spark, monkeypatch):
    monkeypatch.setattr("tablewright.llm.hard_negatives._SAMPLE_ROWS", 300)
    made = np.random.default_rng(8)
    vectors = made.normal(size=(12, 8))[made.integers(0, 12, 3000)] + made.normal(scale=0.3, size=(3000, 8))
    vectors[200:900] = vectors[200]  # one vector that many rows share
    vectors[1000] = 0
    rows = [(i, v.tolist(), int(label)) for i, (v, label) in enumerate(zip(vectors, made.integers(0, 4, 3000)))]
    bad = [(9000, None, 1), (9020, [1.0] * 8, None), (9040, [None] + [1.0] * 7, 1), (9060, [math.inf] * 8, 1), (9080, [1.0], 1), (None, [1.0] * 8, 1)]
    table = spark.createDataFrame(rows + bad + [rows[0], rows[7]], "vec_id long, embedding array<double>, label int").withColumn("rank", F.lit(1))
    expected = mined(rows, 20)
    assert sorted(map(tuple, hard_negatives(table, F.col("vec_id") % 20 == 0).collect())) == expected and len(expected) > 1000
    monkeypatch.setattr("tablewright.llm.hard_negatives._PART_BYTES", 50_000)
    assert sorted(map(tuple, hard_negatives(table, F.col("vec_id") % 20 == 0).collect())) == expected
    assert hard_negatives(table.limit(0), F.lit(True)).count() == hard_negatives(table, F.lit(False)).count() == 0


def test_walks_end_early_where_rows_lie_in_groups():
    made = np.random.default_rng(9)
    group = made.integers(0, 30, 20_000)
    vectors = np.floor(256 * (made.normal(size=(30, 32))[group] + made.normal(scale=0.05, size=(20_000, 32))))
    ids = np.arange(20_000)
    walk = Walk(Anchors.clustered(ids[::100], group[::100], vectors[::100]), 5, True)
    for at in range(0, 20_000, 4000):
        walk.meet(ids[at : at + 4000], group[at : at + 4000], vectors[at : at + 4000])
    assert walk.compared < 0.5 * 200 * 20_000
