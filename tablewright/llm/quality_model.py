"""Quality classifier: random-indexing word vectors, pooled by text, and a small network.

Every word has a random index vector of a few +1 and -1. Its word vector is the sum of
the index vectors of the words that stand within two places of it, anywhere in the
corpus, so words used alike get like vectors. A text is described by the mean and the
spread of its words' vectors and by how alike neighbours are, and a two-layer network
turns that into the probability that the text is good. A temperature, fitted on labels that the network has not learned
from, calibrates the probabilities.

Words are hashed to a fixed number of vectors, which bounds the model for any corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.llm.folds import fold, sample_by_id
from tablewright.llm.tokens import releasing, slices
from tablewright.session import materialize
from tablewright.sources.tables import read_table

_WORDS = 1 << 15
_SIZE = 32
_REACH = 2
_BLOCK = 1 << 10
_WORDS_AT_ONCE = 10_000


def index_vectors(seed: int = 1) -> tuple[np.ndarray, np.ndarray]:
    """For each hashed word, the two places of its index vector that aren't 0, and their signs."""
    random = np.random.default_rng(seed)
    return random.integers(0, _SIZE, (2, _WORDS)), random.choice([-1.0, 1.0], (2, _WORDS))


def word_ids(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The hashed words of all texts in one array, and where each text's begin; signs are words of their own."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    split = pc.utf8_split_whitespace(pc.replace_substring_regex(texts, r"([^\pL\pN\s]+)", r" \1 "))
    coded = split.values.dictionary_encode()
    hashed = [crc32(w.encode()) % (_WORDS - 1) + 1 if w else 0 for w in coded.dictionary.to_pylist()]
    return np.array(hashed, "i8")[coded.indices.to_numpy()], split.offsets.to_numpy()


def train_word_vectors(docs: DataFrame) -> np.ndarray:
    """Word vectors of unit length from the texts of all ``docs``.

    Each task sums over its own rows; the sums are added up block by block.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place, sign = index_vectors()
        total = np.zeros(_WORDS * _SIZE)
        for batch in batches:
            for part in slices(batch, "text"):
                ids, at = word_ids(part.column(0))
                text = np.repeat(np.arange(len(at) - 1), np.diff(at))
                for step in range(1, _REACH + 1):
                    same = (text[step:] == text[:-step]) & (ids[step:] > 0) & (ids[:-step] > 0)
                    left, right = ids[:-step][same], ids[step:][same]
                    for word, near in ((left, right), (right, left)):
                        for k in range(2):
                            total += np.bincount(word * _SIZE + place[k][near], sign[k][near], len(total))
        blocks = total.astype("f4").reshape(-1, _BLOCK * _SIZE)
        used = np.flatnonzero(blocks.any(1))
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int32()), pa.array([blocks[i].tobytes() for i in used], pa.binary())], ["block", "sums"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for block, part in zip(batch.column(0).to_pylist(), batch.column(1)):
                sums[block] = sums.get(block, 0) + np.frombuffer(part.as_buffer(), "f4").astype("f8")
        yield pa.RecordBatch.from_arrays([pa.array(sums, pa.int32()), pa.array([s.astype("f4").tobytes() for s in sums.values()], pa.binary())], ["block", "sums"])

    schema = "block int, sums binary"
    rows = docs.select("text").mapInArrow(releasing(count), schema).repartition("block").mapInArrow(releasing(add), schema).collect()
    vectors = np.zeros((_WORDS // _BLOCK, _BLOCK * _SIZE), "f4")
    for block, sums in rows:
        vectors[block] = np.frombuffer(sums, "f4")
    vectors = vectors.reshape(_WORDS, _SIZE)
    return vectors / np.maximum(1e-9, np.linalg.norm(vectors, axis=1, keepdims=True))


def describe(vectors: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Mean and spread of the words' vectors, and the mean product of neighbouring ones; zeros without words."""
    sums = np.zeros((3, _SIZE), "f4")
    for at in range(0, len(ids), _WORDS_AT_ONCE):
        own = vectors[ids[at : at + _WORDS_AT_ONCE + 1]]
        one = own[:_WORDS_AT_ONCE]
        sums += one.sum(0), np.einsum("ij,ij->j", one, one), np.einsum("ij,ij->j", own[:-1], own[1:])
    mean, square, beside = sums / max(1, len(ids))
    return np.concatenate([mean, np.sqrt(np.maximum(0, square - mean**2)), beside])


def pool(docs: DataFrame, vectors: np.ndarray) -> DataFrame:
    """``(doc_id, pooled)``: the description of each text by its word vectors, as 32-bit floats."""
    shared = docs.sparkSession.sparkContext.broadcast(vectors)

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vectors = shared.value
        for batch in batches:
            for part in slices(batch, "text"):
                ids, at = word_ids(part.column("text"))
                out = np.array([describe(vectors, ids[a:b]) for a, b in zip(at, at[1:])])
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array([x.tobytes() for x in out], pa.binary())], ["doc_id", "pooled"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(releasing(each), "doc_id long, pooled binary")


@dataclass
class Network:
    """Two layers: ``tanh`` units, then the logit of a good text, divided by a temperature."""

    shift: np.ndarray
    scale: np.ndarray
    first: np.ndarray
    second: np.ndarray
    temperature: float = 1.0

    def hidden(self, x: np.ndarray) -> np.ndarray:
        x = (x - self.shift) / self.scale
        return np.tanh(np.column_stack([x, np.ones(len(x))]) @ self.first)

    def probability(self, x: np.ndarray) -> np.ndarray:
        h = self.hidden(x)
        logit = np.column_stack([h, np.ones(len(h))]) @ self.second / self.temperature
        return 1 / (1 + np.exp(-np.clip(logit, -50, 50)))


def fit_network(x: np.ndarray, good: np.ndarray, units: int = 32, steps: int = 1500, seed: int = 2) -> Network:
    """Train on four fifths of the rows by Adam; fit the temperature on the others."""
    random = np.random.default_rng(seed)
    apart = random.permutation(len(x)) < len(x) // 5
    net = Network(x.mean(0), x.std(0) + 1e-6, random.normal(0, 0.1, (x.shape[1] + 1, units)), np.zeros(units + 1))
    inputs, target = (x[~apart] - net.shift) / net.scale, good[~apart]
    inputs = np.column_stack([inputs, np.ones(len(inputs))])
    layers = [net.first, net.second]
    mean, spread = [np.zeros_like(a) for a in layers], [np.zeros_like(a) for a in layers]
    for step in range(1, steps + 1):
        rows = random.integers(0, len(inputs), 256)
        h = np.tanh(inputs[rows] @ net.first)
        h1 = np.column_stack([h, np.ones(len(h))])
        error = (1 / (1 + np.exp(-np.clip(h1 @ net.second, -50, 50))) - target[rows]) / len(rows)
        back = np.outer(error, net.second[:-1]) * (1 - h**2)
        for k, slope in enumerate((inputs[rows].T @ back + 1e-4 * net.first, h1.T @ error + 1e-4 * net.second)):
            mean[k] = 0.9 * mean[k] + 0.1 * slope
            spread[k] = 0.999 * spread[k] + 0.001 * slope**2
            layers[k] -= 0.005 * (mean[k] / (1 - 0.9**step)) / (np.sqrt(spread[k] / (1 - 0.999**step)) + 1e-8)
    if apart.any():

        def loss(temperature: float) -> float:
            net.temperature = temperature
            p = np.clip(net.probability(x[apart]), 1e-9, 1 - 1e-9)
            return -np.mean(good[apart] * np.log(p) + (1 - good[apart]) * np.log(1 - p))

        net.temperature = min(np.geomspace(0.25, 8, 61), key=loss)
    return net


def score_quality(docs: DataFrame, labels: DataFrame, most: int = 20_000) -> DataFrame:
    """``(doc_id, score)`` for every row of ``docs``: how likely its text is a good one, from 0 to 1.

    Learns from about ``most`` rows of ``labels`` (``doc_id``, ``quality`` 0 or 1); rows with
    another or no quality are left out. Only the text makes a score, and texts without
    words, null ones too, share one. Without any label every score is 0.5. Repeated rows
    are scored alike.
    """
    pooled = materialize(pool(docs, train_word_vectors(docs)), "pooled")
    usable = labels.where("quality in (0, 1)").select(F.col("doc_id").cast("long"), "quality")
    known = pooled.join(sample_by_id(usable, most), "doc_id").orderBy("doc_id", "quality").toArrow()
    x = np.frombuffer(b"".join(known.column("pooled").to_pylist()), "f4").reshape(-1, 3 * _SIZE)
    net = fit_network(x.astype("f8"), known.column("quality").to_numpy().astype("f8")) if len(x) else None
    shared = docs.sparkSession.sparkContext.broadcast(net)

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = np.frombuffer(b"".join(batch.column(1).to_pylist()), "f4").reshape(-1, 3 * _SIZE)
            score = shared.value.probability(x) if shared.value else np.full(len(x), 0.5)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(score)], ["doc_id", "score"])

    return pooled.mapInArrow(releasing(each), "doc_id long, score double")


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each document's quality score; a fifth of the documents is held out from training."""
    held_out = fold(5) == 0
    labels = read_table(spark, source_dir, "labels").where(~held_out)
    scored = score_quality(read_table(spark, source_dir, "documents"), labels)
    predicted = (F.col("score") >= 0.3).cast("int").alias("predicted")
    return scored.select("doc_id", held_out.alias("held_out"), "score", predicted)
