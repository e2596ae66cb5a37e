"""A compact store of token ids: frequency ranks in a byte-aligned variable-length code.

The ids of the whole corpus are ranked by how often they occur, so the most frequent
ones are the smallest numbers. A number takes one to four bytes. Control bytes, kept
apart from the data, say how long: two bits for each number, four numbers a byte.
Looking a control byte up in a table gives four lengths at once, so whole blocks are
decoded with array operations.

A store is a folder of two Parquet tables. ``blocks`` holds documents in ascending
``doc_id`` order, many to a block: their ids and token counts, how many tokens of the same
part come before, the control bytes and the data bytes. ``ranks`` lists the token ids by
rank. Parquet files can be written to any store that Spark reaches, and a task that is
run again replaces its own file.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tablewright.llm.tokens import COLUMN, WordEncoder, read_tokenizer, releasing, slices
from tablewright.session import run_folder
from tablewright.sources.tables import read_table

_BLOCK_BYTES = 4_000_000
_BLOCK_ROWS = 10_000
#: For each control byte, the bytes of its four numbers.
_LENGTHS = (np.arange(256)[:, None] >> np.array([0, 2, 4, 6]) & 3) + 1


def encode(numbers: np.ndarray) -> tuple[bytes, bytes]:
    """The control bytes and the data bytes of 32-bit numbers."""
    more = (numbers > 0xFF).astype("u1") + (numbers > 0xFFFF) + (numbers > 0xFFFFFF)
    codes = np.pad(more, (0, -len(more) % 4)).reshape(-1, 4)
    control = codes[:, 0] | codes[:, 1] << 2 | codes[:, 2] << 4 | codes[:, 3] << 6
    kept = np.arange(4) <= more[:, None]
    return control.astype("u1").tobytes(), numbers.astype("<u4").view("u1").reshape(-1, 4)[kept].tobytes()


def decode(control: bytes, data: bytes, count: int) -> np.ndarray:
    """The ``count`` numbers that ``encode`` wrote."""
    length = _LENGTHS[np.frombuffer(control, "u1")].reshape(-1)[:count]
    out = np.zeros((count, 4), "u1")
    out[np.arange(4) < length[:, None]] = np.frombuffer(data, "u1")
    return out.view("<u4").reshape(-1)


def _token_ids(docs: DataFrame, tokenizer_json: str, end_id: int, kind: str) -> DataFrame:
    """``(doc_id, ids)`` of every row, and a row for each task with the ``counts`` of all its ids."""
    shared, names = docs.sparkSession.sparkContext.broadcast(tokenizer_json), ["doc_id", "ids", "counts"]

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, total = WordEncoder.shared(shared.value), np.zeros(1, "i8")
        for batch in batches:
            for part in slices(batch, "text", *COLUMN):
                ids, at = encoder.encode(part.column("text"))
                ids = np.insert(ids, at[1:], end_id)
                own = np.bincount(ids)
                total = np.pad(total, (0, max(0, len(own) - len(total))))
                total[: len(own)] += own
                at, ids = at + np.arange(len(at)), ids.astype(kind)
                rows = pa.array([ids[a:b].tobytes() for a, b in zip(at, at[1:])], pa.binary())
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), rows, pa.nulls(len(rows), pa.binary())], names)
        counts = pa.array([total.astype("<i8").tobytes()], pa.binary())
        yield pa.RecordBatch.from_arrays([pa.nulls(1, pa.int64()), pa.nulls(1, pa.binary()), counts], names)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(releasing(each), "doc_id long, ids binary, counts binary")


def _by_frequency(counts: DataFrame) -> list[int]:
    """All token ids of the corpus, most frequent first; there are no more than the vocabulary has."""

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for counts in batch.column(0):
                total = np.frombuffer(counts.as_buffer(), "<i8")
                used = np.flatnonzero(total)
                yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["id", "n"])

    counted = counts.mapInArrow(releasing(each), "id long, n long").groupBy("id").agg(F.sum("n").alias("n"))
    return [row["id"] for row in counted.orderBy(F.desc("n"), "id").collect()]


def write_tokens(docs: DataFrame, tokenizer_json: str, path: str, end_id: int = 1) -> None:
    """Tokenise ``docs`` (``doc_id``, ``text``) and write them as a store to the new folder ``path``.

    Each document ends with ``end_id``, so null and empty texts are one token long. Rows
    without a ``doc_id`` come first; rows that share one are in order of their ids' bytes.
    Other columns are not read; an empty table makes an empty store.
    """
    spark = docs.sparkSession
    staged = f"{path}/staged"
    kind = "<u2" if Tokenizer.from_str(tokenizer_json).get_vocab_size() <= 1 << 16 else "<u4"
    _token_ids(docs, tokenizer_json, end_id, kind).write.option("compression", "zstd").parquet(staged)
    tokens = spark.read.parquet(staged).where("ids is not null").select("doc_id", "ids")
    ids = _by_frequency(spark.read.parquet(staged).where("counts is not null").select("counts"))
    spark.createDataFrame(pa.table({"rank": pa.array(range(len(ids)), pa.int64()), "id": pa.array(ids, pa.int64())})).coalesce(1).write.parquet(f"{path}/ranks")
    rank = np.zeros(max(ids, default=0) + 1, "<u4")
    rank[ids] = np.arange(len(ids))
    shared = spark.sparkContext.broadcast(rank)
    fields = ["part", "before", "doc_ids", "counts", "control", "data"]
    kinds = [pa.int32(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary(), pa.binary()]

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before, width = 0, np.dtype(kind).itemsize
        for batch in batches:
            for part in slices(batch, "ids", _BLOCK_BYTES, _BLOCK_ROWS):
                rows = part.column("ids").to_pylist()
                numbers = shared.value[np.frombuffer(b"".join(rows), kind)]
                row = [TaskContext.get().partitionId(), before, part.column("doc_id").to_pylist(), [len(r) // width for r in rows], *encode(numbers)]
                yield pa.RecordBatch.from_arrays([pa.array([x], kind) for x, kind in zip(row, kinds)], fields)
                before += len(numbers)

    ordered = tokens.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "ids")
    schema = "part int, before long, doc_ids array<long>, counts array<long>, control binary, data binary"
    ordered.mapInArrow(releasing(blocks), schema).write.parquet(f"{path}/blocks")


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Every document of a store: ``doc_id``, ``start`` (tokens of all documents before it) and ``ids``.

    ``ids`` are 32-bit little-endian.
    """
    blocks = spark.read.parquet(f"{path}/blocks")
    ids = np.array([r["id"] for r in spark.read.parquet(f"{path}/ranks").orderBy("rank").collect()], "<u4")
    shared = spark.sparkContext.broadcast(ids)
    total = F.aggregate("counts", F.lit(0).cast("long"), lambda a, b: a + b)
    # One row for each part, of which there are as many as there were tasks.
    parts = blocks.groupBy("part").agg(F.sum(total).alias("n"))
    parts = parts.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("part_start"))

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, docs, counts, control, data in zip(*(batch.column(i) for i in range(5))):
                counts = np.array(counts.as_py(), "i8")
                at = np.concatenate([[0], np.cumsum(counts)])
                own = shared.value[decode(control.as_py(), data.as_py(), at[-1])]
                rows = [own[a:b].tobytes() for a, b in zip(at, at[1:])]
                columns = [docs.values, pa.array(start.as_py() + at[:-1]), pa.array(rows, pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "ids"])

    placed = blocks.join(parts, "part").select((F.col("before") + F.col("part_start")).alias("start"), "doc_ids", "counts", "control", "data")
    return placed.mapInArrow(releasing(each), "doc_id long, start long, ids binary")


def document_tokens(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write all documents to a new token store, read it back, and give each one's place, length and checksum."""
    path = run_folder(spark, "tokens")
    tokenizer = read_tokenizer(spark, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    write_tokens(read_table(spark, source_dir, "documents"), tokenizer, path, end_id=1)
    length = F.expr("octet_length(ids) div 4").alias("n_tokens")
    return read_tokens(spark, path).select("doc_id", "start", length, F.crc32("ids").alias("ids_crc32"))
