"""Near copies by SimHash: texts whose 64-bit fingerprints differ in few bits.

Fingerprints are looked up by multi-index hashing. Each is cut into two halves.
If two fingerprints differ in at most two bits, then either one of the halves is
equal, or both halves differ in one bit. So each fingerprint looks for others under
its own two halves and under the Hamming ball of radius one around its first half,
and each one found is compared in full.

Where very many fingerprints share a half, as a large group of near copies does,
comparing all of them would cost the square of the group. There, fingerprints meet
at the values one bit away instead: two that differ in at most two bits have such a
value in common, and no pairs are formed. Either way gives the same links.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tablewright.llm.tokens import releasing
from tablewright.operators.graph import connected_components
from tablewright.session import materialize
from tablewright.sources.tables import read_table

_SEED = 42
_SHINGLES_AT_ONCE = 200_000


def fingerprint(text: str | None, shingle_words: int) -> int:
    """The SimHash of a text's word shingles: a bit is 1 if over half their hashes have it.

    A text with fewer words has its whole sequence as one shingle; one with none, or null, is 0.
    """
    words = text.encode().lower().split() if text else []
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), "i8", len(words)) + 1)
    starts = [0, *ends[:-1].tolist()]
    stops = (ends[min(shingle_words, len(words)) - 1 :] - 1).tolist()
    ones = np.zeros(64, "i8")
    for at in range(0, len(stops), _SHINGLES_AT_ONCE):
        part = zip(starts[at : at + _SHINGLES_AT_ONCE], stops[at : at + _SHINGLES_AT_ONCE])
        hashes = np.array([xxh64_intdigest(line[a:b], _SEED) for a, b in part], "<u8")
        ones += np.unpackbits(hashes.view("u1").reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype="i8")
    return int(np.packbits(2 * ones > len(stops), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    """``(doc_id, fingerprint)`` of every row; the fingerprint is a signed 64-bit integer."""
    rows = docs.select("doc_id", "text")

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [fingerprint(text.as_py(), shingle_words) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.int64())], ["doc_id", "fingerprint"])

    return rows.mapInArrow(releasing(each), f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, fingerprint long")


def _one_bit_away(value: F.Column, bits: int, only_cleared: bool = False) -> F.Column:
    """``value`` and the values one bit from it; ``only_cleared`` leaves out those that set a bit."""
    flipped = F.array(F.lit(0).cast("long"), *[F.lit(1 << b if b < 63 else -(1 << 63)) for b in range(bits)])
    if only_cleared:
        flipped = F.filter(flipped, lambda bit: value.bitwiseAND(bit) == bit)
    return F.transform(flipped, lambda bit: value.bitwiseXOR(bit))


def links(prints: DataFrame, max_bits: int = 2, crowd: int = 64) -> DataFrame:
    """Where distinct ``fingerprint`` values meet: ``(fingerprint, meeting)``, for at most two bits.

    Two fingerprints within ``max_bits`` of each other share a ``meeting`` or are
    joined by a chain of such. A half held by more than ``crowd`` fingerprints is
    worked by common neighbours instead of comparisons.
    """
    if max_bits not in (1, 2):
        raise ValueError("max_bits must be 1 or 2")
    fp = F.col("fingerprint")
    first, second = F.shiftrightunsigned(fp, 32), fp.bitwiseAND(F.lit(0xFFFFFFFF))
    kept = prints.select(fp.alias("other"), F.posexplode(F.array(first, second)).alias("half", "value"))
    # A difference in one bit is found from the side that has the bit set.
    asked = prints.select(fp, F.lit(0).alias("half"), F.explode(_one_bit_away(first, 32, True)).alias("value")).unionByName(
        prints.select(fp, F.lit(1).alias("half"), second.alias("value"))
    )
    crowded = materialize(kept.groupBy("half", "value").count().where(F.col("count") > crowd).select("half", "value"), "crowded")
    near = F.bit_count(fp.bitwiseXOR(F.col("other")))
    few = kept.join(crowded, ["half", "value"], "left_anti")
    pairs = asked.join(few, ["half", "value"]).where((fp != F.col("other")) & (near <= max_bits))
    met = F.explode(F.array("fingerprint", "other"))
    pairs = pairs.select(met.alias("fingerprint"), F.least("fingerprint", "other").alias("a"), F.greatest("fingerprint", "other").alias("b"))
    pairs = pairs.select("fingerprint", F.struct("a", "b").alias("meeting"))
    if crowded.isEmpty():
        return pairs
    many = asked.join(crowded, ["half", "value"], "left_semi").select("fingerprint").distinct()
    if max_bits == 2:
        at = F.explode(_one_bit_away(fp, 64)).alias("a")
        return pairs.unionByName(many.select("fingerprint", at).select("fingerprint", F.struct("a", F.col("a").alias("b")).alias("meeting")))
    # One bit: the side with the bit set names the pair, the other side is named by it.
    ends = many.select(fp.alias("b"), F.explode(_one_bit_away(fp, 64, True)).alias("a")).where("a != b")
    ends = ends.join(many.select(fp.alias("a")), "a", "left_semi")
    return pairs.unionByName(ends.select(F.explode(F.array("a", "b")).alias("fingerprint"), F.struct("a", "b").alias("meeting")))


def near_copies(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """Group ``docs`` whose fingerprints are linked, directly or by way of others.

    Reads ``doc_id`` and ``text``; other columns don't matter. Returns one row for
    each row: ``doc_id``, ``fingerprint`` (signed 64-bit) and ``component_id``, the
    smallest ``doc_id`` of the group. Null and empty texts have fingerprint 0 and are
    linked like any other; rows without a ``doc_id`` get the group of their text. An
    empty table gives an empty result.
    """
    return _grouped(docs.select(F.col("doc_id").cast("long"), "text"), shingle_words, max_bits)


def _grouped(docs: DataFrame, shingle_words: int, max_bits: int) -> DataFrame:
    """``near_copies`` for a ``doc_id`` of any type that has an order."""
    prints = materialize(fingerprints(docs, shingle_words), "fingerprints")
    distinct = materialize(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "distinct")
    groups = materialize(connected_components(links(distinct, max_bits), "fingerprint", "meeting"), "groups")
    found = distinct.join(groups, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))
    smallest = found.groupBy("component").agg(F.min("first_id").alias("component_id"))
    found = found.join(smallest, "component").select("fingerprint", "component_id")
    return prints.join(found, "fingerprint").select("doc_id", "fingerprint", "component_id")


def drop_near_copies(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """One row of ``docs`` for each group of near copies: one with the smallest ``doc_id``, or without an id if none has one.

    Rows are numbered in a written table, so repeated rows and rows without an id are told apart.
    """
    numbered = materialize(docs.withColumn("__row", F.monotonically_increasing_id()), "numbered")
    doc_id = F.col("doc_id").cast("long")
    key = F.struct(doc_id.isNull().alias("unnamed"), doc_id.alias("id"), F.col("__row").alias("row"))
    found = _grouped(numbered.select(key.alias("doc_id"), "text"), shingle_words, max_bits)
    gone = found.where("doc_id.row != component_id.row").select(F.col("doc_id.row").alias("__row"))
    return numbered.join(materialize(gone, "copies"), "__row", "left_anti").select(docs.columns)


def document_near_copies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's fingerprint as 16 hexadecimal digits, and its group of near copies."""
    found = near_copies(read_table(spark, source_dir, "documents"), shingle_words=3, max_bits=2)
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))
