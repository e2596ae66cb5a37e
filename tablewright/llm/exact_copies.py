"""Exact copies across deliveries: texts that equal one stored before, or another one of the same delivery.

What a delivery adds is stored as a snapshot that never changes. Its texts lie in buckets by
digest, and each bucket has a static binary-fuse filter: a little over a byte for each text,
which says whether a digest may be in the bucket. A new delivery's digests are screened
by the filters of every snapshot. Only those that pass are looked up in the buckets, and there
the texts themselves are compared. Copies within the delivery are grouped apart from
that, and their texts compared in the same way, so no result rests on digests alone.

Equal texts are combined within each task before they are shuffled, so a text that very many
rows share costs one row for each task.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.operators.screening import mark_possible
from tablewright.session import materialize, run_folder
from tablewright.sources.tables import read_table

#: Most texts of a bucket, and most digests screened at once.
_BUCKET_TEXTS = 1_000_000


def _mixed(keys: np.ndarray, seed: int) -> np.ndarray:
    """Well-mixed 64-bit hashes of 64-bit keys."""
    h = keys.view("<u8") + np.uint64(seed * 0x9E3779B97F4A7C15 % 2**64)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        h = (h ^ (h >> np.uint64(shift))) * np.uint64(factor)
    return h ^ (h >> np.uint64(31))


class FuseFilter:
    """A binary-fuse filter: three places in neighbouring segments for each key, whose bytes combine to its mark.

    It never misses a key that it was built from, and passes about one in 256 of the others.
    """

    def __init__(self, seed: int, segment: int, segments: int, marks: np.ndarray):
        self.seed, self.segment, self.segments, self.marks = seed, segment, segments, marks

    def _places(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each key's three places and its mark."""
        h = _mixed(keys, self.seed)
        start = ((h >> np.uint64(32)) * np.uint64(self.segments) >> np.uint64(32)).astype("i8") * self.segment
        within = [(h >> np.uint64(s)).astype("i8") & (self.segment - 1) for s in (0, 16)]
        third = _mixed(h.view("i8"), 1)
        within.append(third.astype("i8") & (self.segment - 1))
        places = np.column_stack([start + i * self.segment + w for i, w in enumerate(within)])
        return places, (third >> np.uint64(56)).astype("u1")

    @classmethod
    def build(cls, keys: np.ndarray) -> "FuseFilter":
        """The filter of distinct 64-bit integers.

        Places that only one key has are given to it, again and again, until every key has one of
        its own. If some keys are left over, another seed is tried.
        """
        n = max(len(keys), 2)
        segment = min(1 << 16, 1 << int(np.log(n) / np.log(3.33) + 2.25))
        size = n * max(1.125, 0.875 + 0.25 * np.log(1e6) / np.log(n))
        segments = max(1, int(np.ceil(size / segment)) - 2)
        for seed in range(1, 1000):
            own = cls(seed, segment, segments, np.zeros((segments + 2) * segment, "u1"))
            if own._fill(keys):
                return own
            segments += seed // 8
        raise ValueError("the keys are not distinct")

    def _fill(self, keys: np.ndarray) -> bool:
        places, marks = self._places(keys)
        count = np.bincount(places.ravel(), minlength=len(self.marks))
        # The sum of the keys at a place is the key itself where only one is left.
        held = np.bincount(places.ravel(), np.repeat(np.arange(len(keys)), 3), len(self.marks)).astype("i8")
        free, given = np.flatnonzero(count == 1), []
        while len(free):
            key, first = np.unique(held[free], return_index=True)
            given.append((key, free[first]))
            gone = places[key].ravel()
            np.subtract.at(count, gone, 1)
            np.subtract.at(held, gone, np.repeat(key, 3))
            free = np.unique(gone)
            free = free[count[free] == 1]
        for key, place in reversed(given):
            self.marks[place] = 0
            self.marks[place] = marks[key] ^ np.bitwise_xor.reduce(self.marks[places[key]], axis=1)
        return sum(len(key) for key, _ in given) == len(keys)

    def may_hold(self, keys: np.ndarray) -> np.ndarray:
        """True for every key of the filter, and for few others."""
        places, marks = self._places(keys)
        return np.bitwise_xor.reduce(self.marks[places], axis=1) == marks


def normalised(text: Column) -> Column:
    """``text`` with each run of ASCII white space as one space; null counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def sha256(text: Column) -> Column:
    return F.unhex(F.sha2(text, 256))


def add_snapshot(texts: DataFrame, path: str) -> None:
    """Store distinct ``text`` values with their ``digest`` and ``keep_id`` as a snapshot in the new folder ``path``."""
    spark, key = texts.sparkSession, F.xxhash64("digest")
    buckets = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-texts.count() // _BUCKET_TEXTS))
    texts = texts.select(F.pmod(key, F.lit(buckets)).alias("bucket"), key.alias("key"), "digest", "keep_id", "text")
    texts.repartition(buckets, "bucket").write.option("compression", "zstd").partitionBy("bucket").parquet(f"{path}/texts")

    def each(bucket: tuple, rows: pa.Table) -> pa.Table:
        own = FuseFilter.build(np.unique(rows.column("key").to_numpy()))
        values = [bucket[0].as_py(), buckets, own.seed, own.segment, own.segments, own.marks.tobytes()]
        return pa.table({name: [value] for name, value in zip(["bucket", "buckets", "seed", "segment", "segments", "marks"], values)})

    schema = "bucket long, buckets long, seed long, segment long, segments long, marks binary"
    stored(spark, path).select("bucket", "key").groupBy("bucket").applyInArrow(each, schema).write.parquet(f"{path}/filters")


def stored(spark: SparkSession, path: str) -> DataFrame:
    """The texts of the snapshot at ``path``, by bucket."""
    return spark.read.schema("key long, digest binary, keep_id long, text string, bucket long").parquet(f"{path}/texts")


def screened(digests: DataFrame, path: str) -> DataFrame:
    """The distinct ``digest`` values that the filters of the snapshot at ``path`` let pass."""
    filters = digests.sparkSession.read.parquet(f"{path}/filters")
    first = filters.select("buckets").first()
    if first is None:
        return digests.select("digest").limit(0)
    # In a large delivery, several tasks screen a bucket's digests, each with its own copy of the filter.
    buckets, key = first["buckets"], F.xxhash64("digest")
    parts = -(-digests.count() // (buckets * _BUCKET_TEXTS)) or 1
    asked = digests.select("digest", key.alias("key"), F.pmod(key, F.lit(buckets)).alias("bucket"), F.pmod(F.xxhash64(key), F.lit(parts)).alias("part"))
    filters = filters.withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(parts - 1).cast("long"))))

    def each(asked: pa.Table, held: pa.Table) -> pa.Table:
        found = np.zeros(len(asked), bool)
        for row in held.to_pylist():
            own = FuseFilter(row["seed"], row["segment"], row["segments"], np.frombuffer(row["marks"], "u1"))
            found = own.may_hold(asked.column("key").to_numpy())
        return asked.select(["digest"]).filter(pa.array(found))

    return asked.groupBy("bucket", "part").cogroup(filters.groupBy("bucket", "part")).applyInArrow(each, "digest binary")


def exact_copies(
    docs: DataFrame, snapshots: Sequence[str] = (), add_to: str | None = None, digest: Callable[[Column], Column] = sha256
) -> DataFrame:
    """Find the rows of a delivery whose text equals one in ``snapshots`` or another one of the delivery.

    Reads ``doc_id`` and ``text``; other columns don't matter. Texts are equal if they are the same after ``normalised``;
    so null and empty texts are equal. Returns one row for each row: ``doc_id``, ``digest`` (of the normalised
    text), ``keep_id`` and ``kept``. A stored text stays, and all rows equal to it go; else the row with the
    smallest ``doc_id`` stays, one of them if several share it, and one without an id only if none has one.
    Texts of any length are compared whole. An empty table gives an empty result.

    With ``add_to``, the texts that stay become a new snapshot in that folder. ``digest`` may be any
    function of a text: where it is the same for different texts, these are told apart by their bytes.
    """
    spark, text = docs.sparkSession, normalised(F.col("text"))
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long"), text.alias("text"))
    rows = _written(rows.withColumn("digest", digest(F.col("text"))))
    counts = materialize(rows.groupBy("digest").agg(F.count(F.lit(1)).alias("n")), "digests")
    doubtful = counts.where("n > 1").select("digest")
    for path in snapshots:
        doubtful = doubtful.unionByName(screened(counts, path))
    doubtful = materialize(doubtful.distinct(), "doubtful")
    texts = _among(rows.select("digest", "text"), doubtful)
    texts = materialize(texts.join(doubtful, "digest", "left_semi").distinct(), "texts")

    # A text's name is its digest, followed by the text itself where others have the same digest.
    shared = texts.groupBy("digest").agg((F.count(F.lit(1)) > 1).alias("shared")).where("shared")
    name, rows_named, texts_named = F.col("digest"), rows, texts
    if not shared.isEmpty():
        name = F.when(F.col("shared"), F.concat("digest", F.encode("text", "UTF-8"))).otherwise(F.col("digest"))
        rows_named, texts_named = (table.join(shared, "digest", "left") for table in (rows, texts))
    texts_named = texts_named.select(name.alias("name"), "digest", "text")
    earlier = spark.createDataFrame([], "name binary, stored_id long")
    for path in snapshots:
        bucket = F.pmod(F.xxhash64("digest"), F.lit(_buckets(spark, path))).alias("bucket")
        same = texts_named.select("*", bucket).join(_among(stored(spark, path), texts), ["bucket", "digest", "text"])
        earlier = earlier.unionByName(same.select("name", F.col("keep_id").alias("stored_id")))
    earlier = earlier.groupBy("name").agg(F.min(F.struct("stored_id")).alias("stored"))

    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row")
    named = rows_named.select(name.alias("name"), "digest", "doc_id", "row")
    groups = named.groupBy("name").agg(F.min(order).alias("first")).join(earlier, "name", "left")
    found = named.join(groups, "name").select(
        "doc_id", "digest", F.when(F.col("stored").isNull(), F.col("first.doc_id")).otherwise(F.col("stored.stored_id")).alias("keep_id"),
        (F.col("stored").isNull() & (F.col("row") == F.col("first.row"))).alias("kept"), "row",
    )
    found = materialize(found, "copies")
    if add_to is not None:
        gone = found.where("not kept").select("row")
        marked = mark_possible(rows, ["row"], gone)
        new = marked.where("not possible").unionByName(marked.where("possible").join(gone, "row", "left_anti"))
        add_snapshot(new.select("digest", F.col("doc_id").alias("keep_id"), "text"), add_to)
    return found.drop("row")


def _buckets(spark: SparkSession, path: str) -> int:
    first = spark.read.parquet(f"{path}/filters").select("buckets").first()
    return first["buckets"] if first else 1


def _among(texts: DataFrame, digests: DataFrame) -> DataFrame:
    """``texts`` without most of those whose digest is not among ``digests``, so that these are not shuffled."""
    return mark_possible(texts, ["digest"], digests).where("possible").drop("possible")


def _written(rows: DataFrame) -> DataFrame:
    """``materialize`` for whole texts, packed more tightly."""
    path = f"{run_folder(rows.sparkSession, 'rows')}/data"
    rows.write.option("compression", "zstd").parquet(path)
    return rows.sparkSession.read.parquet(path)


def document_exact_copies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which documents are exact copies, taken as two deliveries: first the smaller half of the ids, then the rest."""
    docs, path = read_table(spark, source_dir, "documents"), run_folder(spark, "snapshot")
    middle = docs.agg(F.percentile_approx("doc_id", 0.5)).first()[0]
    early = F.coalesce(F.col("doc_id") <= F.lit(middle), F.lit(False))
    found = exact_copies(docs.where(early), add_to=path).unionByName(exact_copies(docs.where(~early), [path]))
    sizes = found.groupBy("digest", "keep_id").agg(F.count(F.lit(1)).alias("group_size"))
    sizes = sizes.select(F.col("digest").alias("of"), F.col("keep_id").alias("id"), "group_size")
    found = found.join(sizes, (F.col("digest") == F.col("of")) & F.col("keep_id").eqNullSafe(F.col("id")))
    return found.select("doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))
