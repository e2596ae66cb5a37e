"""Pack tokenised documents into sequences of fixed capacity by the sum-of-squares rule.

A sequence that is still open has a residual gap. Each piece goes where it leaves the
sum of the squared numbers of open sequences per gap smallest. That keeps many
different gaps at hand, so later pieces find one that they fill exactly.

The tokens are written once and stay where they are. Only the pieces' lengths are
dealt into groups of a fixed expected size, and each group is packed by one task.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.llm.tokens import COLUMN, WordEncoder, read_tokenizer, releasing, slices
from tablewright.session import materialize
from tablewright.sources.tables import read_table

_PIECES_A_GROUP = 10_000


def place(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """For each length (1 to ``capacity``), the index of its sequence's first piece, and its offset there.

    Longer pieces are placed first, equal ones in the given order.
    """
    count = np.zeros(capacity + 1)
    open_at: list[list[int]] = [[] for _ in range(capacity + 1)]
    first, offset = np.zeros(len(lengths), "i8"), np.zeros(len(lengths), "i8")
    for i in np.argsort(-lengths, kind="stable").tolist():
        size = int(lengths[i])
        # Moving a sequence from gap g to g - size changes the sum by 2 * (count[g - size] - count[g]) + 2;
        # a filled one just leaves. An empty sequence is opened only if no open one has room.
        change = count[: capacity + 1 - size] - count[size:] + 1
        change[0] = 0.5 - count[size]
        change[count[size:] == 0] = np.inf
        gap = size + int(change.argmin())
        if change[gap - size] == np.inf:
            gap, home = capacity, i
        else:
            home = open_at[gap].pop()
            count[gap] -= 1
        first[i], offset[i] = home, capacity - gap
        if gap > size:
            open_at[gap - size].append(home)
            count[gap - size] += 1
    return first, offset


def token_pieces(docs: DataFrame, tokenizer_json: str, capacity: int, end_id: int) -> DataFrame:
    """The pieces of every document's tokens, written to the shared folder.

    Returns ``row`` (unique), ``doc_id``, ``piece``, ``start``, ``length`` and ``ids``
    (32-bit little-endian). Documents over ``capacity`` are cut so that only the first
    piece may be shorter.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_json)
    names = ["doc_id", "piece", "start", "length", "ids"]

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordEncoder.shared(shared.value)
        for batch in batches:
            for part in slices(batch, "text", *COLUMN):
                ids, at = encoder.encode(part.column("text"))
                ids = np.insert(ids, at[1:], end_id)
                at = at + np.arange(len(at))
                rows = []
                for doc, a, b in zip(part.column("doc_id").to_pylist(), at.tolist(), at[1:].tolist()):
                    cuts = [a, *range(a + ((b - a) % capacity or capacity), b + 1, capacity)]
                    rows += [(doc, n, c - a, d - c, ids[c:d].tobytes()) for n, (c, d) in enumerate(zip(cuts, cuts[1:]))]
                yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows), types)], names)

    types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary()]
    schema = "doc_id long, piece int, start long, length long, ids binary"
    pieces = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(releasing(each), schema)
    return materialize(pieces.withColumn("row", F.monotonically_increasing_id()), "pieces")


def place_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Where each piece goes: ``row``, ``sequence_id`` (the row of the sequence's first piece) and ``offset``."""
    part = pieces.where(F.col("length") < capacity).select("row", "length")
    groups = -(-part.count() // _PIECES_A_GROUP)

    def pack(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("row")
        rows = group["row"].to_numpy()
        first, offset = place(group["length"].to_numpy(), capacity)
        return pd.DataFrame({"row": rows, "sequence_id": rows[first], "offset": offset})

    dealt = part.withColumn("group", F.pmod(F.xxhash64("row"), F.lit(max(1, groups))))
    packed = dealt.groupBy("group").applyInPandas(pack, "row long, sequence_id long, offset long")
    full = pieces.where(F.col("length") == capacity)
    return packed.unionByName(full.select("row", F.col("row").alias("sequence_id"), F.lit(0).cast("long").alias("offset")))


def pack_documents(docs: DataFrame, tokenizer_json: str, capacity: int = 2048, end_id: int = 0) -> tuple[DataFrame, DataFrame]:
    """Tokenise ``docs`` (``doc_id``, ``text``) and pack them: the pieces with their ids, and their places.

    The two tables join on ``row``. Each document ends with ``end_id``, so null and empty
    texts are one token long; repeated rows are packed as often as they occur; other
    columns are not read; an empty table gives two empty ones.
    """
    pieces = token_pieces(docs, tokenizer_json, capacity, end_id)
    return pieces, materialize(place_pieces(pieces, capacity), "places")


def pack_to_sequences(spark: SparkSession, docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Each piece of ``docs`` with a checksum of its ids, its sequence and its offset there."""
    pieces, places = pack_documents(docs, read_tokenizer(spark, tokenizer_path))
    summed = pieces.select("row", "doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    return summed.join(places, "row").drop("row")


def document_sequences(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return pack_to_sequences(spark, read_table(spark, source_dir, "documents"), tokenizer)
