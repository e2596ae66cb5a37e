"""Ranked lexical search: the documents that score highest for each item of a query set.

A document is a vector with an impact for each term, which grows with the term's count and
sinks with the document's length. An item is a vector with a weight for each of its terms, which is
high for rare ones. The score is their inner product.

Document vectors are ordered by length and read in buckets of like length. A bucket whose
longest vector, times the item's length, stays below the item's lowest wanted score is passed over.
Inside a bucket, a few of the item's heaviest coordinates are multiplied out, and the rest is bounded
by the lengths of what is left of both vectors. Documents that may still reach the wanted score
are scored exactly, in whole numbers. What is wanted starts from the best scores among the
longest vectors and rises while a task reads on.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablewright.llm.tokens import releasing, slices
from tablewright.session import materialize
from tablewright.sources.tables import read_table

#: Items are searched in parts with about so many bytes of text, each with its own pass over the documents.
_PART_BYTES = 250_000
_LONGEST_FIRST = 4096
#: Numbers in a bucket's table of impacts.
_BUCKET_CELLS = 4_000_000
#: The share of an item's length that its coordinates outside the first check may have.
_REST = 0.2
_NO_ID = np.iinfo("i8").max
_END = b"\x01"
#: Bytes of terms stay, with A-Z in lower case; the other ASCII bytes separate.
_LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))


def terms_of(text: str | None) -> list[bytes]:
    """The terms of a text: runs of digits, letters and all characters outside ASCII."""
    return text.encode().translate(_LETTERS).split() if text else []


@dataclass
class Items:
    """A part of the query set: for each item its terms, as numbers, and their weights; the scores wanted at least."""

    ids: np.ndarray
    terms: list[np.ndarray]
    weights: list[np.ndarray]
    wanted: np.ndarray
    vocabulary: int


def _counted(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """Each document's number of terms, and those in ``vocabulary`` with their counts; a row a task tells how many documents have each."""
    shared, names = docs.sparkSession.sparkContext.broadcast(vocabulary), ["doc_id", "n", "terms", "counts", "held"]

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, width = shared.value, len(shared.value)
        number, held = known | {_END: -2}, np.zeros(width, "i8")
        for batch in batches:
            for part in slices(batch, "text"):
                texts = [(t or b"").translate(_LETTERS) for t in part.column("text").cast(pa.binary()).to_pylist()]
                words = b" \x01 ".join([*texts, b""]).split()
                found = np.fromiter((number.get(w, -1) for w in words), "i8", len(words))
                ends = np.flatnonzero(found == -2)
                n = np.diff(ends, prepend=-1) - 1
                at = np.flatnonzero(found >= 0)
                pairs, counts = np.unique(np.searchsorted(ends, at) * width + found[at], return_counts=True)
                held += np.bincount(pairs % width, minlength=width) if width else 0
                cut = np.searchsorted(pairs, np.arange(len(n) + 1) * width)
                terms, counts = (pairs % width).astype("<i4") if width else pairs.astype("<i4"), counts.astype("<i4")
                lists = [pa.array([x[a:b].tobytes() for a, b in zip(cut, cut[1:])], pa.binary()) for x in (terms, counts)]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(n), *lists, pa.nulls(len(n), pa.binary())], names)
        total = [pa.nulls(1, kind) for kind in (pa.int64(), pa.int64(), pa.binary(), pa.binary())]
        yield pa.RecordBatch.from_arrays([*total, pa.array([held.tobytes()], pa.binary())], names)

    schema = "doc_id long, n long, terms binary, counts binary, held binary"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(releasing(each), schema)


def _documents_with(held: DataFrame, vocabulary: int) -> np.ndarray:
    """How many documents have each term."""

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for counts in batch.column(0):
                total = np.frombuffer(counts.as_buffer(), "i8")
                used = np.flatnonzero(total)
                yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["term", "n"])

    found = held.mapInArrow(each, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).toArrow()
    out = np.zeros(vocabulary, "i8")
    out[found.column("term").to_numpy()] = found.column("n").to_numpy()
    return out


def _impacts(counted: DataFrame, documents: int, all_terms: int) -> DataFrame:
    """Document vectors with their length, longest first; documents without any of the terms are left out."""
    names = ["doc_id", "length", "terms", "impacts"]

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            count = [np.frombuffer(c, "<i4").astype("i8") for c in batch.column("counts").to_pylist()]
            if not count:
                continue
            size = np.fromiter(map(len, count), "i8", len(count))
            spread = 75 + 25 * batch.column("n").to_numpy() * documents // all_terms
            count = np.concatenate(count)
            impact = 1_000_000_000 * count // (1000 * count + 12 * np.repeat(spread, size))
            # Every document here has a term, so no run is empty.
            cut = np.concatenate([[0], np.cumsum(size)])
            length = np.sqrt(np.add.reduceat(impact.astype("f8") ** 2, cut[:-1]))
            rows = pa.array([impact[a:b].astype("<i4").tobytes() for a, b in zip(cut, cut[1:])], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(length), batch.column("terms"), rows], names)

    some = counted.where(F.octet_length("terms") > 0).select("doc_id", "n", "terms", "counts")
    rows = some.mapInArrow(releasing(each), "doc_id long, length double, terms binary, impacts binary")
    # Equal lengths are dealt by id, so copies of one text don't meet in one task.
    spread = F.xxhash64("doc_id")
    return rows.repartitionByRange(F.desc("length"), spread).sortWithinPartitions(F.desc("length"), spread)


class Search:
    """The best ``k`` documents met so far for each item."""

    def __init__(self, items: Items, k: int):
        self.items, self.k, self.wanted = items, k, items.wanted.copy()
        self.best = [np.zeros((0, 2), "i8") for _ in items.ids]
        self.heavy = []
        for weights in items.weights:
            square = np.cumsum((weights.astype("f8") ** 2)[::-1])[::-1]
            first = int((square > _REST**2 * square[:1]).sum())
            self.heavy.append((first, np.sqrt(square[0]) if len(square) else 0.0, np.sqrt(square[first]) if first < len(square) else 0.0))

    def meet(self, ids: np.ndarray, length: np.ndarray, impacts: np.ndarray) -> None:
        """Score a bucket: ``impacts`` has a row for each term and a column for each document."""
        longest = length.max()
        for i, (first, whole, rest) in enumerate(self.heavy):
            if not whole * longest * (1 + 1e-9) >= self.wanted[i]:
                continue
            terms, weights = self.items.terms[i], self.items.weights[i]
            part = impacts[terms[:first]].astype("f8")
            left = np.sqrt(np.maximum(0, length**2 * (1 + 1e-9) - (part**2).sum(0)))
            may = np.flatnonzero((weights[:first] @ part + rest * left) * (1 + 1e-9) >= self.wanted[i])
            if not len(may):
                continue
            score = (weights[:, None] * impacts[terms[:, None], may]).sum(0)
            good = score >= self.wanted[i]
            if good.any():
                own = np.concatenate([self.best[i], np.column_stack([score[good], ids[may[good]]])])
                self.best[i] = own = own[np.lexsort((own[:, 1], -own[:, 0]))][: self.k]
                if len(own) == self.k:
                    self.wanted[i] = own[-1, 0]


def _best(vectors: DataFrame, items: Items, k: int) -> DataFrame:
    """``(item_id, doc_id, score, rank)`` of the best ``k`` documents of each item."""
    shared = vectors.sparkSession.sparkContext.broadcast(items)

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        search, width = Search(shared.value, k), shared.value.vocabulary
        at_once = max(16, _BUCKET_CELLS // max(width, 1))
        for batch in batches:
            for at in range(0, len(batch), at_once):
                part = batch.slice(at, at_once)
                terms, impacts = (part.column(c).to_pylist() for c in ("terms", "impacts"))
                table = np.zeros((width, len(part)), "i8")
                column = np.repeat(np.arange(len(part)), [len(t) // 4 for t in terms])
                table[np.frombuffer(b"".join(terms), "<i4"), column] = np.frombuffer(b"".join(impacts), "<i4")
                search.meet(part.column("doc_id").fill_null(_NO_ID).to_numpy(), part.column("length").to_numpy(), table)
        found = np.concatenate([*search.best, np.zeros((0, 2), "i8")])
        item = np.repeat(shared.value.ids, [len(b) for b in search.best])
        yield pa.RecordBatch.from_arrays([pa.array(item), pa.array(found[:, 1].copy()), pa.array(found[:, 0].copy())], ["item_id", "doc_id", "score"])

    found = vectors.mapInArrow(releasing(each), "item_id long, doc_id long, score long")
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def search(docs: DataFrame, items: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` documents with the highest scores above 0 for each item.

    Reads ``doc_id`` and ``text`` of ``docs``, and ``item_id`` and ``text`` of ``items``; other columns don't matter.
    Returns ``item_id``, ``rank`` (from 1), ``doc_id`` and ``score``, equal scores by ascending ``doc_id`` and rows
    without one last. Texts of any length are read whole. Null texts and texts without terms are found by no item; such items
    find nothing. Every row of ``docs`` counts on its own, also if it is repeated. Items without an id take no part, and
    of several with the same id the smallest text does. Without documents or items, the result is empty.
    """
    spark, results = docs.sparkSession, []
    items = materialize(items.where("item_id is not null").groupBy(F.col("item_id").cast("long")).agg(F.min("text").alias("text")), "items")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = -(-size // _PART_BYTES)
    for part in range(parts):
        own = items.where(F.pmod(F.xxhash64("item_id"), F.lit(parts)) == part).toArrow().sort_by("item_id")
        texts = [terms_of(t) for t in own.column("text").to_pylist()]
        vocabulary = {term: i for i, term in enumerate(sorted({term for text in texts for term in text}))}
        counted = materialize(_counted(docs, vocabulary), "counted")
        documents, all_terms = counted.agg(F.count_if(F.col("n") > 0), F.sum("n")).first()
        if not all_terms or not vocabulary:
            continue
        held = _documents_with(counted.where("held is not null").select("held"), len(vocabulary))
        weight = np.floor(1000 * np.log((2 * documents + 2) / (2 * held + 1))).astype("i8")
        asked = [np.unique([vocabulary[t] for t in text], return_counts=True) if text else (np.zeros(0, "i8"),) * 2 for text in texts]
        # The heaviest coordinates come first.
        asked = [(t[o], (n * weight[t])[o]) for t, n in asked for o in [np.argsort(-n * weight[t], kind="stable")]]
        wanted = np.ones(len(texts), "i8")
        part_items = Items(own.column("item_id").to_numpy(), [t for t, _ in asked], [w for _, w in asked], wanted, len(vocabulary))
        vectors = materialize(_impacts(counted, documents, all_terms), "vectors")
        offered = _best(vectors.orderBy(F.desc("length")).limit(_LONGEST_FIRST), part_items, k).where(F.col("rank") == k).toArrow()
        wanted = wanted.copy()
        wanted[np.searchsorted(part_items.ids, offered.column("item_id").to_numpy())] = offered.column("score").to_numpy()
        results.append(_best(vectors, replace(part_items, wanted=wanted), k))
    out = spark.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    for found in results:
        out = out.unionByName(found.withColumn("doc_id", F.when(F.col("doc_id") != _NO_ID, F.col("doc_id"))))
    return out


def benchmark_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 20 documents that score highest for each benchmark item."""
    return search(read_table(spark, source_dir, "documents"), read_table(spark, source_dir, "benchmark"), k=20)
