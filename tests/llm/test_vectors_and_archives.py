"""Nearest neighbours against brute force, and archives converted and read back; all data is made up."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from tablewright.llm import neighbours
from tablewright.llm.neighbours import nearest_neighbours
from tablewright.llm.web_archives import arc_records, parse_arc, read_warc, write_warc
from tablewright.session import run_folder


def test_neighbours_against_brute_force(spark):
    made = np.random.default_rng(1)
    vectors = made.normal(size=(3000, 16)) * made.uniform(0.5, 2, (3000, 1))
    vectors[100:400] = vectors[100]  # one vector that many rows share
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(5000, None), (5020, [0.0] * 16), (5040, [None] * 16), (5060, [float("nan")] * 16), (5080, [1.0]), (0, rows[0][1])]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    found = nearest_neighbours(table, F.col("vec_id") % 20 == 0).orderBy("query_id", "rank").collect()
    hits = 0
    for n, query in enumerate(range(0, 3000, 20)):
        own = found[20 * n : 20 * n + 20]
        scores = vectors @ vectors[query]
        best = [i for i in np.lexsort((np.arange(3000), -np.round(scores, 9))) if i != query][:20]
        assert [r.rank for r in own] == list(range(1, 21)) and {r.query_id for r in own} == {query}
        assert [r.score for r in own] == pytest.approx([scores[r.vec_id] for r in own])
        hits += len({r.vec_id for r in own} & set(best))
    assert hits / (150 * 20) >= 0.9 and len(found) == 3000
    few = nearest_neighbours(table.where("vec_id < 5"), F.col("vec_id") == 0)
    assert few.count() == 4 and nearest_neighbours(table.limit(0), F.lit(True)).count() == 0


@pytest.mark.parametrize("list_size,recall", [(20, 0.95), (6, 0.9)])  # 1,000 and 3,334 lists, as tables of 0.4 and 1.3 million vectors have
def test_neighbours_are_found_among_very_many_lists(spark, list_size, recall):
    vectors = np.random.default_rng(2).normal(size=(20_000, 64))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    found = {(r.query_id, r.vec_id) for r in nearest_neighbours(table, F.col("vec_id") % 50 == 0, list_size=list_size).collect()}
    scores = vectors[::50] @ vectors.T
    scores[np.arange(400), np.arange(0, 20_000, 50)] = -2
    best = {(50 * q, int(i)) for q, row in enumerate(np.argsort(-scores)[:, :20]) for i in row}
    assert len(found) == 8_000 and len(found & best) / 8_000 >= recall


def test_the_walk_meets_the_nearest_centroids():
    made = np.random.default_rng(3)
    for lists in (1, 5, 100):
        centroids, vectors = made.normal(size=(lists, 8)).astype("f4"), made.normal(size=(40, 8)).astype("f4")
        found, away = neighbours.CentroidGraph.build(centroids).nearest(vectors, min(lists, 4))
        exact = ((vectors[:, None] - centroids) ** 2).sum(2)
        assert (found == np.argsort(exact, 1)[:, :4]).all() and np.allclose(away, np.sort(exact, 1)[:, :4], atol=1e-4)


def arc(version: int, records: list[tuple[str, bytes]]) -> bytes:
    about = b"%d 0 Example\nURL and so on\n" % version
    out = b"filedesc://x.arc 0.0.0.0 20010203040506 text/plain %d\n%s\n" % (len(about), about)
    for url, body in records:
        more = b"200 - - 0 x.arc " if version == 2 else b""
        out += b"%s 192.0.2.1 20010203040506 text/html %s%d\n%s\n" % (url.encode(), more, len(body), body)
    return out


def test_archives_keep_every_payload(spark):
    tricky = b"\r\n\r\nWARC/1.1\r\n\r\n" * 80
    head = b"HTTP/1.1 200 OK\r\nContent-Type: text/html\r\n\r\n"
    one = arc(1, [("http://a.example/x y", head + tricky), ("http://b.example/", b""), ("http://c.example/", b"\xff\x00raw")])
    two = arc(2, [("http://d.example/", head + tricky), ("http://e.example/", b"short"), ("http://f.example/", b"short")])
    arcs = spark.createDataFrame([("1.arc", one), ("2.arc", two), ("3.arc", None)], "path string, content binary")
    path = f"{run_folder(spark, 'test')}/warc"
    write_warc(arc_records(arcs), path, key="url")
    found = {r.url: r for r in read_warc(spark, path).collect()}
    assert len(found) == 6 and {r.date for r in found.values()} == {"2001-02-03T04:05:06Z"}
    again, kept = found["http://a.example/x y"], found["http://d.example/"]
    assert (again.record_type, again.refers_to, again.payload) == ("revisit", kept.record_id, None)
    assert again.payload_digest == kept.payload_digest == hashlib.sha1(tricky).hexdigest()
    assert kept.payload == tricky and found["http://c.example/"].payload == b"\xff\x00raw"
    assert found["http://e.example/"].record_type == found["http://f.example/"].record_type == "response"


def test_broken_archives_are_refused():
    with pytest.raises(ValueError):
        list(parse_arc("x", b"no archive\n"))
    with pytest.raises(ValueError):
        list(parse_arc("x", arc(1, [("http://a.example/", b"cut off")])[:-4]))
