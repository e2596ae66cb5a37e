"""Hard negatives: rows of other labels that score almost as high as an anchor's nearest rows of its own label.

Anchors are clustered by direction. Each cluster puts the rows it is compared with in one
order that all its members share: by the highest inner product that any vector within the
cluster's angle can have with them. A member walks down that order, and stops where even this
bound is below the scores it still wants, so that nothing further down can matter. The rows are
walked where Spark reads them, one run of rows after the other, and only the best scores leave a task.

Components become whole numbers, so scores are exact. What each anchor wants starts from
its best scores in a small sample of the rows, which only saves work: the sample's rows are
walked again with all others.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablewright.llm.neighbours import balanced_centroids
from tablewright.session import materialize
from tablewright.sources.tables import read_table

_SAMPLE_ROWS = 8192
_ROWS_AT_ONCE = 4096
_STEP = 512
_CLUSTER_SIZE = 64
#: Anchors are handled in parts whose vectors and best scores take about so many bytes in each task.
_PART_BYTES = 64_000_000
_LEAST, _MOST = np.iinfo("i8").min, np.iinfo("i8").max


@dataclass
class Anchors:
    """Anchors, the ranges of scores that each one wants, and its clusters' directions and angles."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    low: np.ndarray
    high: np.ndarray
    cluster: np.ndarray
    directions: np.ndarray
    angles: np.ndarray

    @classmethod
    def clustered(cls, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> "Anchors":
        """Anchors in clusters of about ``_CLUSTER_SIZE``, each wanting the highest scores there are."""
        length = np.linalg.norm(vectors, axis=1, keepdims=True)
        unit = vectors / np.maximum(length, 1)
        middle = balanced_centroids(unit, -(-len(ids) // _CLUSTER_SIZE))
        middle /= np.maximum(np.linalg.norm(middle, axis=1, keepdims=True), 1e-12)
        near = unit @ middle.T
        cluster = near.argmax(1)
        # An anchor of length 0 scores 0 with every row, whatever the angle.
        apart = np.where(length[:, 0] > 0, np.arccos(np.clip(near.max(1), -1, 1)), 0)
        angles = np.zeros(len(middle))
        np.maximum.at(angles, cluster, apart)
        every = np.ones((len(ids), 1), "i8")
        return cls(ids, labels, vectors, every * _LEAST, every * _MOST, cluster, middle, angles)


def _read(batch: pa.RecordBatch, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ids, labels and whole-number vectors of the rows that have all three, without null or non-finite components."""
    there = pc.and_(pc.is_valid(batch.column("vec_id")), pc.is_valid(batch.column("label")))
    there = pc.and_(there, pc.fill_null(pc.equal(pc.list_value_length(batch.column("embedding")), width), False))
    batch = batch.filter(there)
    vectors = batch.column("embedding").flatten().to_numpy(zero_copy_only=False).astype("f8").reshape(len(batch), width)
    vectors = np.floor(256 * vectors)
    kept = np.isfinite(vectors).all(1)
    return batch.column("vec_id").to_numpy()[kept], batch.column("label").to_numpy()[kept], vectors[kept]


class Walk:
    """The best ``k`` rows met so far in each range of scores that an anchor wants.

    ``same_label`` says whether the rows must have the anchor's label or another one.
    """

    def __init__(self, anchors: Anchors, k: int, same_label: bool):
        self.anchors, self.k, self.same_label = anchors, k, same_label
        self.low = anchors.low.copy()
        self.length = np.linalg.norm(anchors.vectors, axis=1)
        self.members = [np.flatnonzero(anchors.cluster == c) for c in range(len(anchors.directions))]
        self.found = np.zeros((*self.low.shape, k, 2), "i8")
        self.count = np.zeros(self.low.shape, "i8")
        self.compared = 0

    def meet(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> None:
        """Let every cluster walk these rows in its own order."""
        length = np.linalg.norm(vectors, axis=1)
        cosine = vectors @ self.anchors.directions.T / np.maximum(length, 1)[:, None]
        angle = np.maximum(0, np.arccos(np.clip(cosine, -1, 1)) - self.anchors.angles)
        bound = length[:, None] * np.cos(angle) + 1e-9 * length.max(initial=1)
        exact = "f8" if length.max(initial=0) * self.length.max(initial=0) < 2**53 else "i8"
        vectors, own = vectors.astype(exact), self.anchors.vectors.astype(exact)
        for cluster, members in enumerate(self.members):
            order = np.argsort(-bound[:, cluster], kind="stable")
            for at in range(0, len(order), _STEP):
                wanted = self.low[members].min(1)
                members = members[self.length[members] * bound[order[at], cluster] >= wanted]
                if not len(members):
                    break
                rows = order[at : at + _STEP]
                scores = (own[members] @ vectors[rows].T).astype("i8")
                self.compared += scores.size
                fits = (labels[rows] == self.anchors.labels[members, None]) == self.same_label
                fits &= (ids[rows] != self.anchors.ids[members, None]) & (scores >= self.low[members].min(1)[:, None])
                for i in np.flatnonzero(fits.any(1)):
                    self._keep(members[i], ids[rows][fits[i]], scores[i][fits[i]])

    def _keep(self, anchor: int, ids: np.ndarray, scores: np.ndarray) -> None:
        for want in range(self.low.shape[1]):
            fits = (scores >= self.low[anchor, want]) & (scores <= self.anchors.high[anchor, want])
            if not fits.any():
                continue
            held = self.found[anchor, want, : self.count[anchor, want]]
            own = np.concatenate([held, np.column_stack([scores[fits], ids[fits]])])
            own = own[np.lexsort((own[:, 1], -own[:, 0]))]
            own = own[np.sort(np.unique(own[:, 1], return_index=True)[1])][: self.k]
            self.found[anchor, want, : len(own)], self.count[anchor, want] = own, len(own)
            if len(own) == self.k:
                self.low[anchor, want] = own[-1, 0]

    def rows(self) -> pa.RecordBatch:
        anchor, want, place = np.nonzero(np.arange(self.k) < self.count[:, :, None])
        score, vec_id = self.found[anchor, want, place].T
        columns = [self.anchors.ids[anchor], want.astype("i4"), np.ascontiguousarray(vec_id), np.ascontiguousarray(score)]
        return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["anchor_id", "want", "vec_id", "score"])


def _best(rows: DataFrame, anchors: Anchors, k: int, same_label: bool) -> DataFrame:
    """``(anchor_id, want, vec_id, score, rank)``: the best ``k`` of ``rows`` in each wanted range, ties to the smaller id."""
    shared, width = rows.sparkSession.sparkContext.broadcast(anchors), anchors.vectors.shape[1]

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        walk = Walk(shared.value, k, same_label)
        for batch in batches:
            for at in range(0, len(batch), _ROWS_AT_ONCE):
                walk.meet(*_read(batch.slice(at, _ROWS_AT_ONCE), width))
        yield walk.rows()

    found = rows.mapInArrow(each, "anchor_id long, want int, vec_id long, score long")
    found = found.groupBy("anchor_id", "want", "vec_id").agg(F.max("score").alias("score"))
    order = Window.partitionBy("anchor_id", "want").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def _search(rows: DataFrame, sample: DataFrame, anchors: Anchors, k: int, same_label: bool) -> DataFrame:
    """``_best`` of all ``rows``, wanting at least the scores that the ``sample`` offers; written to the shared folder."""
    offered = _best(sample, anchors, k, same_label).where(F.col("rank") == k).toArrow()
    at = np.searchsorted(anchors.ids, offered.column("anchor_id").to_numpy())
    low = anchors.low.copy()
    low[at, offered.column("want").to_numpy()] = offered.column("score").to_numpy()
    return materialize(_best(rows, replace(anchors, low=low), k, same_label), "scores")


def hard_negatives(
    vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, least_percent: int = 80
) -> DataFrame:
    """For each anchor and each of its best ``positives``, up to ``negatives`` rows of other labels that score nearly as high.

    Reads ``vec_id``, ``embedding`` and a whole-number ``label``; other columns don't matter. Each component x counts as
    ``floor(256 * x)`` and a score is the inner product with the anchor. Positives are the best
    other rows of the anchor's label. A negative's score is at most the positive's, and at least ``least_percent``
    per cent of it. Higher scores come first, ties by the smaller ``vec_id``.

    Returns ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``, ``positive_score`` and
    ``negative_score``. Rows without an id, label or vector, with a null or non-finite component, or with another
    length than most take no part. Rows that share an id count as one, with its best score; an anchor that
    is repeated takes its smallest label and vector. Scores must fit in 64 bits. An empty table gives an empty result.
    """
    spark = vectors.sparkSession
    rows = vectors.select(F.col("vec_id").cast("long"), F.col("label").cast("long"), F.col("embedding").cast("array<double>"), is_anchor.alias("asks"))
    sizes = rows.where("vec_id is not null and label is not null and embedding is not null").groupBy(F.size("embedding").alias("n"))
    sizes = sizes.agg(F.count(F.lit(1)).alias("rows"), F.count_if("asks").alias("anchors")).orderBy(F.desc("rows"), "n").first()
    schema = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    if sizes is None or not sizes["n"]:
        return spark.createDataFrame([], schema)
    width, rows, asking = sizes["n"], rows.drop("asks"), rows.where("asks").drop("asks")
    share = min(1.0, _SAMPLE_ROWS / sizes["rows"])
    sample = materialize(rows.where(F.shiftrightunsigned(F.xxhash64("vec_id"), 12) <= int(share * (1 << 52))), "sample")
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    asking = asking.where("label is not null").where((F.size("embedding") == width) & finite)
    asking = materialize(asking.groupBy("vec_id").agg(F.min(F.struct("label", "embedding")).alias("row")).select("vec_id", "row.*"), "anchors")

    parts = -(-sizes["anchors"] * 8 * (width + 4 * positives * negatives) // _PART_BYTES)
    results = []
    for part in range(parts):
        own = asking.where(F.pmod(F.xxhash64("vec_id"), F.lit(parts)) == part).toArrow().sort_by("vec_id").combine_chunks()
        if not len(own):
            continue
        anchors = Anchors.clustered(*_read(own.to_batches()[0], width))
        near = _search(rows, sample, anchors, positives, True)
        best = near.toArrow()
        at, place = np.searchsorted(anchors.ids, best.column("anchor_id").to_numpy()), best.column("rank").to_numpy() - 1
        low, high = (np.full((len(anchors.ids), positives), x) for x in (_MOST, _LEAST))
        high[at, place] = score = best.column("score").to_numpy()
        low[at, place] = np.where(score >= 0, -(-score * least_percent // 100), _MOST)
        wanting = replace(anchors, low=low, high=high)
        far = _search(rows, sample, wanting, negatives, False).select(
            "anchor_id", (F.col("want") + 1).alias("place"), "rank", F.col("vec_id").alias("negative_id"), F.col("score").alias("negative_score")
        )
        near = near.select("anchor_id", F.col("rank").alias("place"), F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"))
        results.append(near.join(far, ["anchor_id", "place"]).select(*[c.split()[0] for c in schema.split(", ")]))
    out = spark.createDataFrame([], schema)
    for result in results:
        out = out.unionByName(result)
    return out


def embedding_hard_negatives(spark: SparkSession, source_dir: str) -> DataFrame:
    """Hard negatives of the embeddings whose ``vec_id`` is divisible by 100.

    Every seventh embedding is taken for the next label, as if it had been labelled wrongly.
    """
    rows = read_table(spark, source_dir, "embeddings")
    moved = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return hard_negatives(rows.withColumn("label", moved), F.col("vec_id") % 100 == 0)
