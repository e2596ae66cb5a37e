"""Nearest neighbours by inner product with balanced posting lists.

Vectors are clustered into lists of like size. A vector near a border is kept in several
lists, so a search has to open fewer of them. The lists' centroids form a graph in memory,
and a walk over it finds the centroids near a vector. A search opens the lists whose
centroid is not much farther than the nearest one, and compares their vectors in full.
How many lists that takes depends on the vectors and grows with the table, so it is
measured: for a few of the queries all vectors are compared, and searches open as many
lists as the same walk needs to find nearly all neighbours of these.

For the walk, inner products are turned into distances: vectors get one more coordinate
that makes them all equally long. Equal vectors are one entry with their smallest ids,
so a vector that very many rows share costs no more than any other.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablewright.session import materialize
from tablewright.sources.tables import read_table

_SAMPLE_PER_LIST = 24
#: Lists are fitted on a sample of at most about so many bytes, with 8 vectors a list at least.
_SAMPLE_BYTES = 64_000_000
_PART_SIZE = 4_000
_MEASURED = 256


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.maximum(0, (a**2).sum(1)[:, None] + (b**2).sum(1) - 2 * a @ b.T)


def balanced_centroids(vectors: np.ndarray, lists: int, seed: int = 4) -> np.ndarray:
    """Split ``vectors`` in two by two-means, at the middle of the order between the two means, until there are ``lists``."""
    random, waiting, done = np.random.default_rng(seed), [(vectors, lists)], []
    while waiting:
        own, parts = waiting.pop()
        if parts == 1 or len(own) < 2:
            done.append(own.mean(0))
            continue
        means = own[random.choice(len(own), 2, replace=False)]
        for _ in range(8):
            lean = own @ (means[0] - means[1])
            order = np.argsort(lean, kind="stable")
            cut = len(own) * (parts // 2) // parts
            means = np.array([own[order[cut:]].mean(0), own[order[:cut]].mean(0)]) if 0 < cut < len(own) else means
        waiting += [(own[order[:cut]], parts // 2), (own[order[cut:]], parts - parts // 2)] if cut else [(own, 1)]
    return np.array(done)


@dataclass
class CentroidGraph:
    """Centroids, each linked to its nearest ones and to a few at random."""

    centroids: np.ndarray
    links: np.ndarray
    entries: np.ndarray

    @classmethod
    def build(cls, centroids: np.ndarray, near: int = 24, far: int = 8, seed: int = 5) -> "CentroidGraph":
        n, random = len(centroids), np.random.default_rng(seed)
        near = min(near, n)
        links = [np.argpartition(_distances(centroids[i : i + 1024], centroids), near - 1)[:, :near] for i in range(0, n, 1024)]
        links = np.column_stack([np.concatenate(links), random.integers(0, n, (n, far))])
        return cls(centroids, links, random.choice(n, min(n, 64), replace=False))

    def nearest(self, vectors: np.ndarray, most: int, beam: int = 24, at_once: int = 4) -> tuple[np.ndarray, np.ndarray]:
        """For each vector, ``most`` near centroids and their squared distances, nearest first.

        All vectors walk at once, each with the nearest centroids it has met, ``beam`` at least. A step follows the links
        of the nearest ones whose links it has not followed, and a walk ends when there are none. Places that the
        walk has not filled are infinitely far.
        """
        width, square = max(beam, most), (vectors**2).sum(1)[:, None]
        met = np.zeros((len(vectors), len(self.centroids) + 1), bool)
        near = np.tile(self.entries, (len(vectors), 1))
        met[:, self.entries] = True
        away, followed = _distances(vectors, self.centroids[self.entries]), np.zeros(near.shape, bool)
        lists, distance = np.zeros((len(vectors), most), "i8"), np.full((len(vectors), most), np.inf, "f4")
        walking = np.arange(len(vectors))
        while True:
            order = np.argsort(away, 1, kind="stable")[:, :width]
            near, away, followed = (np.take_along_axis(x, order, 1) for x in (near, away, followed))
            open_ = ~followed & (away < np.inf)
            done = ~open_.any(1)
            if done.any():
                kept = min(most, near.shape[1])
                lists[walking[done], :kept], distance[walking[done], :kept] = near[done, :kept], away[done, :kept]
                walking, near, away, followed, open_, met, square = (x[~done] for x in (walking, near, away, followed, open_, met, square))
            if not len(walking):
                return lists, distance
            rows = np.arange(len(walking))[:, None]
            place = np.argsort(~open_, 1, kind="stable")[:, :at_once]
            real = np.take_along_axis(open_, place, 1)
            np.put_along_axis(followed, place, True, 1)
            # Centroids met before, or twice in this step, count as the one past the last.
            to = np.where(real[:, :, None], self.links[near[rows, place]], len(self.centroids)).reshape(len(walking), -1)
            to = np.sort(np.where(met[rows, to], len(self.centroids), to), 1)
            to[:, 1:][to[:, 1:] == to[:, :-1]] = len(self.centroids)
            new = to < len(self.centroids)
            met[rows, to] = True
            found = np.take(self.centroids, to, axis=0, mode="clip")
            far = square + (found**2).sum(2) - 2 * np.matmul(found, vectors[walking][:, :, None])[:, :, 0]
            near, away = np.column_stack([near, to]), np.column_stack([away, np.where(new, np.maximum(0, far), np.inf)])
            followed = np.column_stack([followed, ~new])


def usable(embedding: Column) -> Column:
    """True for vectors that are not null or zero and hold only finite numbers."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    return F.coalesce(F.forall(embedding, finite) & F.exists(embedding, lambda x: x != 0), F.lit(False))


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype("f8").reshape(len(column), -1)


def _lengthened(own: np.ndarray, longest: float, query: bool) -> np.ndarray:
    """Vectors with one more coordinate: all are ``longest`` long, and a query's new one is 0."""
    square = (own**2).sum(1, keepdims=True)
    extra = np.zeros_like(square) if query else np.sqrt(np.maximum(0, longest**2 - square))
    return np.column_stack([own * (longest / np.sqrt(square)) if query else own, extra]).astype("f4")


def _lists_of(rows: DataFrame, graph, longest: float, most: int, ratio: float, query: bool) -> DataFrame:
    """``(list, node, embedding)``: the lists for each row whose distance is at most ``ratio`` times the nearest one's."""
    at_once = min(512, max(8, 32_768 // most))

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), at_once):
                part = batch.slice(at, at_once)
                lists, away = graph.value.nearest(_lengthened(_matrix(part.column("embedding")), longest, query), most)
                row, place = np.nonzero(away <= ratio**2 * away[:, :1] + 1e-12)
                kept = part.select(["node", "embedding"]).take(pa.array(row))
                yield pa.RecordBatch.from_arrays([pa.array(lists[row, place], pa.int32()), *kept.columns], ["list", "node", "embedding"])

    return rows.select("node", "embedding").mapInArrow(each, "list int, node long, embedding array<double>")


def _width_for(recall: float, least: int, asking: DataFrame, entries: DataFrame, kept: DataFrame, graph, longest: float, k: int) -> tuple[int, float]:
    """How many lists, and up to what ratio of distances, searches must open to find the share ``recall`` of all neighbours.

    Measured on ``_MEASURED`` of the queries, whose neighbours are found by comparing all vectors. The
    lists are those that a search's own walk finds, at first the ``least`` number of them, then ever more.
    """
    sample = asking.select("node", "embedding").orderBy(F.xxhash64("node"), "node").limit(_MEASURED).toArrow()
    if not len(sample):
        return 1, 1.0
    nodes, own = sample.column("node").to_numpy(), _matrix(sample.column("embedding").combine_chunks())

    def best_of_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        score, node = np.empty((len(own), 0)), np.empty((len(own), 0), "i8")
        for batch in batches:
            if len(batch):
                score = np.column_stack([score, own @ _matrix(batch.column("embedding")).T])
                node = np.column_stack([node, np.broadcast_to(batch.column("node").to_numpy(), (len(own), len(batch)))])
                most = min(k + 1, score.shape[1])
                best = np.argpartition(-score, most - 1)[:, :most]
                score, node = np.take_along_axis(score, best, 1), np.take_along_axis(node, best, 1)
        query = np.repeat(np.arange(len(own), dtype="i4"), score.shape[1])
        yield pa.RecordBatch.from_arrays([pa.array(query), pa.array(node.ravel()), pa.array(score.ravel())], ["query", "node", "score"])

    near = entries.select("node", "embedding").mapInArrow(best_of_all, "query int, node long, score double")
    place = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "node"))
    near = near.withColumn("place", place).where(F.col("place") <= k + 1)
    held = kept.select("list", "node").join(F.broadcast(near), "node").select("query", "node", "list").toPandas()
    held = held[held["node"].to_numpy() != nodes[held["query"]]]
    if held.empty:
        return 1, 1.0
    pairs, lists = held.groupby(["query", "node"]).ngroup().to_numpy(), len(graph.value.centroids)
    ratio, most = np.empty((len(own), lists)), least
    while True:
        most = min(most, lists)
        near, away = graph.value.nearest(_lengthened(own, longest, True), most)
        ratio[:] = np.inf
        np.put_along_axis(ratio, near, np.sqrt(away / np.maximum(away[:, :1], 1e-12)), 1)
        # A neighbour is found by the nearest of its lists.
        needed = np.full(pairs.max() + 1, np.inf)
        np.minimum.at(needed, pairs, ratio[held["query"], held["list"]])
        reach = np.quantile(needed, recall, method="higher")
        if reach < np.inf or most == lists:
            return most, float(reach)
        most *= 2


def nearest_neighbours(
    vectors: DataFrame, is_query: Column, k: int = 20, copies: int = 4, border: float = 1.1, probes: int = 48, reach: float = 1.4, recall: float = 0.97,
    list_size: int = 400,
) -> DataFrame:
    """The ``k`` rows with the largest inner product for each row of ``vectors`` where ``is_query`` holds.

    Reads ``vec_id`` and ``embedding``; returns ``query_id``, ``rank`` (from 1), ``vec_id``
    and ``score``, ties to the smaller ``vec_id``. A row is no neighbour of itself. Rows
    whose vector is not ``usable``, has another length than most, or that have no id take
    no part; of repeated rows one counts. An empty table gives an empty result.

    ``copies`` and ``border`` say in how many lists a vector is kept, and how much farther
    than the nearest one their centroids may be; ``probes`` and ``reach`` say the same of
    the lists that a search opens at least. Both are raised to what it takes to find the
    share ``recall`` of the neighbours of a sample of the queries. There is a list for each ``list_size`` vectors, as long as
    a sample of ``_SAMPLE_BYTES`` has 8 vectors for each; in larger tables lists are longer. Every vector is indexed.
    """
    spark = vectors.sparkSession
    rows = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>"), is_query.alias("is_query"))
    rows = rows.where(usable(F.col("embedding")) & F.col("vec_id").isNotNull()).dropDuplicates(["vec_id"])
    sizes = rows.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    if sizes is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    rows = materialize(rows.where(F.size("embedding") == sizes["n"]), "vectors")
    first = F.row_number().over(Window.partitionBy("embedding").orderBy("vec_id")) <= k + 1
    # A vector's smallest k + 1 ids are all that can ever be among k neighbours.
    entries = rows.withColumn("first", first).where("first").groupBy("embedding").agg(F.sort_array(F.collect_list("vec_id")).alias("ids"))
    entries = materialize(entries.withColumn("node", F.col("ids")[0]), "entries")

    length = F.sqrt(F.aggregate("embedding", F.lit(0.0), lambda a, x: a + x * x))
    count, longest = entries.agg(F.count(F.lit(1)), F.max(length)).first()
    sampled = _SAMPLE_BYTES // (8 * (sizes["n"] + 1))
    lists = min(max(1, sampled // 8), -(-count // list_size))
    share = min(1.0, min(sampled, lists * _SAMPLE_PER_LIST * 1.2) / count)
    sample = entries.where(F.shiftrightunsigned(F.xxhash64("node"), 12) <= int(share * (1 << 52))).select("node", "embedding").toArrow().sort_by("node")
    fit = _matrix(sample.column("embedding").combine_chunks())
    fit = np.column_stack([fit, np.sqrt(np.maximum(0, longest**2 - (fit**2).sum(1)))]).astype("f4")
    graph = spark.sparkContext.broadcast(CentroidGraph.build(balanced_centroids(fit, lists)))

    kept = materialize(_lists_of(entries, graph, longest, copies, border, False), "lists")
    parts = kept.groupBy("list").agg(F.ceil(F.count(F.lit(1)) / _PART_SIZE).cast("int").alias("parts"))
    asking = rows.where("is_query").select("embedding").distinct().join(entries, "embedding")
    if lists > 1:
        needed = _width_for(recall, probes, asking, entries, kept, graph, longest, k)
        probes, reach = max(probes, needed[0]), max(reach, needed[1])
    asked = _lists_of(asking, graph, longest, probes, reach, True).join(parts, "list")
    asked = asked.withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).drop("parts")
    kept = kept.join(parts, "list").withColumn("part", F.pmod(F.xxhash64("node"), F.col("parts")).cast("int")).drop("parts")

    def compare(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        out, most = [], min(k + 1, len(right))
        own = np.stack(right["embedding"]) if len(right) else None
        for at in range(0, len(left) if most else 0, 1000):
            score = np.stack(left["embedding"].iloc[at : at + 1000]) @ own.T
            best = np.argpartition(-score, most - 1)[:, :most]
            query = np.repeat(left["node"].to_numpy()[at : at + 1000], most)
            out.append(pd.DataFrame({"query": query, "node": right["node"].to_numpy()[best.ravel()], "score": np.take_along_axis(score, best, 1).ravel()}))
        return pd.concat(out) if out else pd.DataFrame({"query": [], "node": [], "score": []})

    pairs = asked.groupBy("list", "part").cogroup(kept.groupBy("list", "part")).applyInPandas(compare, "query long, node long, score double")
    pairs = pairs.groupBy("query", "node").agg(F.max("score").alias("score"))
    order = Window.partitionBy("query").orderBy(F.desc("score"), "node")
    pairs = pairs.withColumn("place", F.row_number().over(order)).where(F.col("place") <= k + 1)
    pairs = pairs.join(entries.select("node", "ids"), "node").select("query", "score", F.explode("ids").alias("vec_id"))
    best = pairs.withColumn("place", F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "vec_id"))).where(F.col("place") <= k + 1)
    best = best.groupBy("query").agg(F.sort_array(F.collect_list(F.struct("place", "vec_id", "score"))).alias("found"))
    named = best.join(entries.select(F.col("node").alias("query"), "embedding"), "query")
    asking = rows.where("is_query").select(F.col("vec_id").alias("query_id"), "embedding").join(named, "embedding")
    others = F.slice(F.filter("found", lambda x: x["vec_id"] != F.col("query_id")), 1, k)
    ranked = asking.select("query_id", F.posexplode(others).alias("rank", "hit"))
    return ranked.select("query_id", (F.col("rank") + 1).alias("rank"), "hit.vec_id", "hit.score")


def embedding_neighbours(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 20 nearest embeddings for each embedding whose ``vec_id`` is divisible by 20."""
    return nearest_neighbours(read_table(spark, source_dir, "embeddings"), F.col("vec_id") % 20 == 0)
