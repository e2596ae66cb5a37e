"""Mix sources to target weights by Pareto order sampling.

Each source is due a number of words, and each of its documents an expected number of copies,
which is higher for longer ones. The whole part of it is certain. For the rest, documents are ranked
by random odds divided by the odds of their inclusion, and the
first in that order are taken as long as the source's words last. A document that is
longer than the words left is passed over, and drawing goes on with those after it until
none fits; one more is taken if that comes nearer to the due. So documents are included with unequal
probabilities, and the size of each source's sample is fixed in words.

A source may hold a large share of all documents, so it is never sorted as a whole.
Its words are summed over narrow bands of the rank; only the documents of the one band
in which the due is reached are put in order, and that yields the last rank to take.
The same is repeated for the words left and the later documents that are short enough.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablewright.llm.words import count_words
from tablewright.session import materialize
from tablewright.sources.tables import read_table

MOST_COPIES = 3
_BANDS = 1 << 14
#: Expected copies grow with this power of a document's size, rounded to a power of two.
_LEAN = 0.25


@dataclass
class Mix:
    """How much to take of each source, and of which later documents one more.

    ``sources`` has ``source``, ``source_size``, ``target``, ``shares`` (for each size class the certain ``copies``, and
    the ``chance`` of one more) and ``last_rank`` (the greatest rank up to which all get one
    more). ``fills`` has the ``source`` and ``rank`` of the later documents that get one too.
    """

    sources: DataFrame
    fills: DataFrame


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = (1, 2, 3)) -> DataFrame:
    """Words due to each source of ``sizes`` (``source``, ``source_size``): adds ``target``.

    Sources by code point, null last, take ``weights`` in turn, and share all words in
    proportion. None is due more than ``MOST_COPIES`` times its size; what it leaves goes
    to the others by weight. There is one row for each source, so one window holds them.
    """
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weighed = sizes.withColumn("weight", F.get(F.array(*map(F.lit, weights)), turn % len(weights)).cast("double"))
    most = MOST_COPIES * F.col("source_size")
    level = _level(F.sum("source_size").over(Window.partitionBy()), most, F.col("weight"), [])
    due = weighed.withColumn("level", level).withColumn("level", F.max("level").over(Window.partitionBy()))
    return due.select("source", "source_size", F.least(most, F.col("level") * F.col("weight")).alias("target"))


def _level(total: Column, most: Column, weight: Column, within: list[str]) -> Column:
    """What a unit of weight gets of ``total`` if just the rows that are full before this one, at ``most``, are full.

    Its greatest value among the rows that share ``total``, those with the same ``within``, is what each unit gets.
    """
    full_first = Window.partitionBy(*within).orderBy(F.try_divide(most, weight).asc_nulls_first())
    before, after = full_first.rowsBetween(Window.unboundedPreceding, -1), full_first.rowsBetween(0, Window.unboundedFollowing)
    return F.try_divide(total - F.coalesce(F.sum(most).over(before), F.lit(0)), F.sum(weight).over(after))


def _size_class(size: Column) -> Column:
    """The number of binary digits of a size."""
    return F.length(F.bin(size))


def document_shares(sized: DataFrame) -> DataFrame:
    """What each source of ``sized`` is due, and how it is shared among its documents by their size class.

    Expected copies are ``MOST_COPIES`` at most. Returns ``source``, ``source_size``, ``target``, ``shares`` (see ``Mix``) and
    ``rest``, the words to draw.
    """
    classes = sized.groupBy("source", _size_class(F.col("size")).alias("class")).agg(F.sum("size").alias("words"))
    classes = materialize(classes, "classes")
    due = source_targets(classes.groupBy("source").agg(F.sum("words").alias("source_size")))
    shared = _with_source(classes, due).withColumn("lean", F.pow(F.lit(2.0), _LEAN * F.col("class")))
    shared = shared.withColumn("level", _level(F.col("target"), MOST_COPIES * F.col("words"), F.col("lean") * F.col("words"), ["source"]))
    level = F.coalesce(F.max("level").over(Window.partitionBy("source")), F.lit(0.0))
    shared = shared.withColumn("expected", F.least(F.lit(float(MOST_COPIES)), level * F.col("lean")))
    copies = F.floor(F.col("expected") + 1e-12)
    shared = shared.withColumn("copies", copies).withColumn("chance", F.greatest(F.col("expected") - copies, F.lit(0.0)))
    # There are at most 64 classes.
    by_class = F.map_from_entries(F.collect_list(F.struct("class", F.struct("copies", "chance"))))
    return shared.groupBy("source", "source_size", "target").agg(by_class.alias("shares"), F.sum(F.col("chance") * F.col("words")).alias("rest"))


def _draw(seed: int) -> Column:
    """A random number between 0 and 1 for each ``doc_id``, the same in every run."""
    return (F.shiftrightunsigned(F.xxhash64("doc_id", F.lit(seed)), 12) + 0.5) / float(1 << 52)


def _share() -> Column:
    """The ``copies`` and ``chance`` of a row, by its ``size`` and its source's ``shares``."""
    return F.try_element_at("shares", _size_class(F.col("size")))


def _rank(seed: int) -> Column:
    """Random odds over inclusion odds."""
    drawn, chance = _draw(seed), _share()["chance"]
    return F.when((chance > 0) & (chance < 1), drawn / (1 - drawn) * (1 - chance) / chance)


def _with_source(rows: DataFrame, sources: DataFrame, how: str = "left") -> DataFrame:
    """``rows`` with the columns of their source; null is a source."""
    named = sources.withColumnRenamed("source", "__source")
    return rows.join(named, rows["source"].eqNullSafe(named["__source"]), how).drop("__source")


def _reach(ranked: DataFrame) -> DataFrame:
    """How far the ``rest`` of each source goes down its ranking, up to the first rank that does not fit.

    Reads ``source``, ``rest``, ``size``, ``rank`` and ``band``; returns ``source``, ``last_rank``
    (infinite if all fit) and ``left``, the words that remain.
    """
    in_order = Window.partitionBy("source").orderBy("band")
    bands = ranked.groupBy("source", "rest", "band").agg(F.sum("size").alias("words"))
    bands = materialize(bands.withColumn("before", F.sum("words").over(in_order) - F.col("words")), "bands")
    last = bands.where("before <= rest and before + words > rest").select("source", F.col("band").alias("last_band"), "before")
    inside = _with_source(ranked, last, "inner").where("band = last_band")
    inside = inside.groupBy("source", "rest", "last_band", "before", "rank").agg(F.sum("size").alias("size"))
    reached = F.col("before") + F.sum("size").over(Window.partitionBy("source").orderBy("rank"))
    fits = F.when(reached <= F.col("rest"), F.struct("rank", reached.alias("words")))
    cut = inside.withColumn("fits", fits).groupBy("source", "rest", "last_band", "before").agg(F.max("fits").alias("fits"))
    # Where no document of the band fits, the last rank is the end of the band before it.
    edge = F.col("last_band") / _BANDS
    last_rank = F.coalesce("fits.rank", edge / (1 - edge) * (1 - 1e-12)).alias("last_rank")
    cut = cut.select("source", last_rank, (F.col("rest") - F.coalesce("fits.words", "before")).alias("left"))
    whole = bands.groupBy("source", "rest").agg(F.sum("words").alias("words")).where("words <= rest")
    whole = whole.select("source", F.lit(float("inf")).alias("last_rank"), (F.col("rest") - F.col("words")).alias("left"))
    return materialize(cut.unionByName(whole), "cut")


def _fills(ranked: DataFrame, cut: DataFrame) -> DataFrame:
    """``source`` and ``rank`` of the documents after ``last_rank`` that are taken for the words ``left``."""
    later = _with_source(ranked.drop("rest"), cut, "inner").where("rank > last_rank")
    later = later.groupBy("source", "rank", "band", "left").agg(F.sum("size").alias("size")).where("size > 0 and size < 2 * left")
    later, taken = materialize(later.drop("left"), "later"), []
    while True:
        fitting = _with_source(later, cut, "inner").where("rank > last_rank and size <= left")
        fitting = fitting.select("source", F.col("left").alias("rest"), "size", "rank", "band")
        # The first one always fits, so the words left shrink each time.
        further = _reach(fitting)
        if further.isEmpty():
            break
        taken.append(materialize(_with_source(fitting, further, "inner").where("rank <= last_rank").select("source", "rank"), "taken"))
        further = further.select("source", F.col("last_rank").alias("next_rank"), F.col("left").alias("next_left"))
        cut = _with_source(cut, further).select("source", F.coalesce("next_rank", "last_rank").alias("last_rank"), F.coalesce("next_left", "left").alias("left"))
        cut = materialize(cut, "cut")
    fills = reduce(DataFrame.unionByName, taken, later.select("source", "rank").limit(0))
    # All that remain are longer than what is left; the shortest is taken if that is nearer than none.
    gone = fills.select(F.col("source").alias("__source"), F.col("rank").alias("__rank"))
    others = later.join(gone, later["source"].eqNullSafe(gone["__source"]) & (later["rank"] == gone["__rank"]), "left_anti")
    nearest = _with_source(others, cut, "inner").where("size < 2 * left").groupBy("source").agg(F.min(F.struct("size", "rank"))["rank"].alias("rank"))
    return fills.unionByName(nearest)


def plan_mix(sized: DataFrame, seed: int = 11) -> Mix:
    """How much to take of each source of ``sized`` (``doc_id``, ``source``, ``size``)."""
    due = materialize(document_shares(sized), "due")
    ranked = _with_source(sized, due).withColumn("rank", _rank(seed)).where("rank is not null")
    ranked = ranked.select("source", "rest", "size", "rank", F.floor(F.col("rank") / (1 + F.col("rank")) * _BANDS).alias("band"))
    cut = _reach(ranked)
    return Mix(materialize(_with_source(due, cut).drop("rest", "left"), "mix"), materialize(_fills(ranked, cut), "fills"))


def copies_of(docs: DataFrame, mix: Mix, seed: int = 11) -> DataFrame:
    """``docs`` (``doc_id``, ``source``, ``size``) with ``source_size``, ``target`` and ``n_copies``, how often the mix takes each row."""
    ranked = _with_source(docs, mix.sources).withColumn("__rank", _rank(seed))
    fills = mix.fills.select(F.col("source").alias("__source"), F.col("rank").alias("__fill")).distinct()
    ranked = ranked.join(fills, ranked["source"].eqNullSafe(fills["__source"]) & (ranked["__rank"] == fills["__fill"]), "left")
    extra = (F.coalesce(F.col("__rank") <= F.col("last_rank"), F.lit(False)) | F.col("__fill").isNotNull()).cast("int")
    return ranked.withColumn("n_copies", (_share()["copies"] + extra).cast("int")).drop("__rank", "__source", "__fill", "shares", "last_rank")


def sized_documents(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``source`` and ``size`` in words of every row, written once for the passes that need them."""
    return materialize(docs.select("doc_id", "source", count_words(F.col("text")).alias("size")), "sizes")


def mix_sources(docs: DataFrame, seed: int = 11) -> DataFrame:
    """``docs`` mixed to the sources' weights: each row as often as the mix takes it.

    Null texts have no words and a null source is a source. Rows that share a ``doc_id``
    and source are taken or left together. An empty table stays empty.
    """
    mix = plan_mix(sized_documents(docs), seed)
    names = [f"c{i}" for i in range(len(docs.columns))]
    plain = docs.select("doc_id", "source", count_words(F.col("text")).alias("size"), F.struct(*[docs[c].alias(n) for c, n in zip(docs.columns, names)]).alias("row"))
    taken = copies_of(plain, mix, seed).select("row", F.explode(F.array_repeat(F.lit(1), F.col("n_copies"))))
    return taken.select(*[F.col("row")[n].alias(c) for c, n in zip(docs.columns, names)])


def document_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """For every document, its size, its source's size and target, and the words that the mix takes of it."""
    sized = sized_documents(read_table(spark, source_dir, "documents"))
    taken = (F.col("size") * F.col("n_copies")).alias("taken")
    return copies_of(sized, plan_mix(sized)).select("doc_id", "size", "source_size", "target", taken)
