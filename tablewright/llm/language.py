"""Language identification by error-correcting output codes.

Each language has a codeword of bits. For each bit a logistic regression over hashed
byte n-grams tells the languages with a 1 from those with a 0. A text gets the language
whose codeword costs least, each bit's loss weighted by how well its classifier does;
a few wrong bits do not change the answer. A text whose two best languages cost nearly
the same is flagged as ambiguous.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.llm.folds import fold, sample_of_each
from tablewright.llm.tokens import releasing, slices
from tablewright.sources.tables import read_table

NO_LANGUAGE = "und"
_GRAMS = 4096
_SPACE = 32
#: Lower-case letters and bytes of other scripts stay, everything else in ASCII is a space.
_LETTERS = np.array([b if b >= 128 or 97 <= b <= 122 else _SPACE for b in range(256)], "u4")


def gram_shares(texts: pa.Array) -> np.ndarray:
    """For each text, the shares of its hashed two- and three-byte sequences, square-rooted."""
    lower = pc.utf8_lower(pc.fill_null(texts.cast(pa.large_string()), ""))
    out = np.zeros((len(lower), _GRAMS), "f4")
    for i, text in enumerate(lower):
        b = _LETTERS[np.frombuffer(b"  " + text.as_buffer().to_pybytes() + b"  ", "u1")]
        # Runs of spaces count once, so digits and symbols leave no trace.
        b = b[np.append(True, (b[1:] != _SPACE) | (b[:-1] != _SPACE))]
        two = b[:-1] * 257 + b[1:]
        three = two[:-1] * 263 + b[2:]
        grams = np.concatenate([two * np.uint32(2654435761), three * np.uint32(2246822519)]) >> np.uint32(20)
        counts = np.bincount(grams, minlength=_GRAMS)
        out[i] = np.sqrt(counts / max(1, counts.sum()))
    return out


def codewords(languages: int, seed: int = 3) -> np.ndarray:
    """A codeword of +1 and -1 for each language, far apart, with no constant bit."""
    bits = max(7, 4 * int(np.ceil(np.log2(max(2, languages)))) + 3)
    random, best, best_gap = np.random.default_rng(seed), None, -1
    for _ in range(200):
        code = random.choice([-1.0, 1.0], (languages, bits))
        code[0] = np.where(np.abs(code.sum(0)) == languages, -code[0], code[0]) if languages > 1 else code[0]
        gap = min((np.sum(a != b) for i, a in enumerate(code) for b in code[:i]), default=bits)
        if gap > best_gap:
            best, best_gap = code, gap
    return best


@dataclass
class LanguageModel:
    languages: list[str]
    code: np.ndarray
    weights: np.ndarray
    bias: np.ndarray
    trust: np.ndarray

    def decode(self, shares: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For each text: the index of its language, that one's probability, and the next best one's."""
        margins = shares @ self.weights + self.bias
        loss = np.logaddexp(0, -margins[:, None, :] * self.code[None]) @ self.trust
        odds = np.exp(loss.min(1, keepdims=True) - loss)
        chance = odds / odds.sum(1, keepdims=True)
        best = chance.argmax(1)
        ranked = np.sort(np.pad(chance, ((0, 0), (1, 0))), 1)
        return best, ranked[:, -1], ranked[:, -2]


def fit_languages(shares: np.ndarray, names: list[str], steps: int = 300) -> LanguageModel:
    """Train one logistic regression for each bit of the codewords, all in one matrix."""
    languages = sorted(set(names))
    index = np.searchsorted(languages, names)
    code = codewords(len(languages))
    target = code[index]
    # Each language weighs the same, however many samples it has.
    weight = (1 / np.bincount(index, minlength=len(languages)))[index, None] / len(languages)
    w, b = np.zeros((shares.shape[1], code.shape[1]), "f4"), np.zeros(code.shape[1], "f4")
    moved, speed = np.zeros_like(w), np.float32(20)
    for _ in range(steps):
        pull = (weight * target / (1 + np.exp(np.clip(target * (shares @ w + b), -50, 50)))).astype("f4")
        moved = 0.9 * moved + shares.T @ pull - 1e-5 * w
        w, b = w + speed * moved, b + speed * pull.sum(0)
    right = (np.sign(shares @ w + b) == target).mean(0)
    return LanguageModel(languages, code, w, b, right / right.sum() * len(right))


def train_languages(labelled: DataFrame, most: int = 4000) -> LanguageModel | None:
    """Learn from at most about ``most`` rows of ``labelled`` (``doc_id``, ``text``, ``lang``), some of every language; None without any."""

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                shares = [x.tobytes() for x in gram_shares(part.column("text")).astype("f2")]
                yield pa.RecordBatch.from_arrays([part.column("lang"), pa.array(shares, pa.binary())], ["lang", "shares"])

    usable = labelled.where("lang is not null and text is not null").select("doc_id", "lang", "text")
    rows = sample_of_each(usable, "lang", most).select("lang", "text").mapInArrow(releasing(each), "lang string, shares binary").toArrow()
    if not len(rows):
        return None
    order = np.lexsort([rows.column("shares").to_pylist(), rows.column("lang").to_pylist()])
    shares = np.frombuffer(b"".join(rows.column("shares").to_pylist()), "f2").reshape(len(rows), -1).astype("f4")
    return fit_languages(shares[order], [rows.column("lang")[i].as_py() for i in order.tolist()])


def _judge(model: LanguageModel | None, texts: pa.Array, least_lead: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Language, probability and ambiguity of each text."""
    known = pc.fill_null(pc.match_substring_regex(texts, r"\pL"), False).to_numpy(zero_copy_only=False) & (model is not None)
    lang, score, ambiguous = np.full(len(texts), NO_LANGUAGE, object), np.zeros(len(texts)), ~known
    if known.any():
        best, first, second = model.decode(gram_shares(texts.filter(pa.array(known))))
        lang[known] = np.array(model.languages, object)[best]
        score[known], ambiguous[known] = np.minimum(first, 1), first - second < least_lead
    return lang, score, ambiguous


def identify(docs: DataFrame, model: LanguageModel | None, least_lead: float = 0.1) -> DataFrame:
    """``doc_id``, ``lang_pred``, ``score`` (0 to 1) and ``ambiguous`` for every row of ``docs``, by its ``text``.

    A text that is null or has no letter is ``und`` with score 0, as is every text when
    there is no model. ``ambiguous`` marks these, and texts whose language leads the next
    by less than ``least_lead`` in probability. Other columns are not read, repeated rows
    are judged alike, and an empty table gives an empty result.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                lang, score, ambiguous = _judge(shared.value, part.column("text"), least_lead)
                columns = [part.column("doc_id"), pa.array(lang, pa.string()), pa.array(score), pa.array(ambiguous)]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "lang_pred", "score", "ambiguous"])

    schema = "doc_id long, lang_pred string, score double, ambiguous boolean"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(releasing(each), schema)


def keep_identified(docs: DataFrame, model: LanguageModel | None, least_lead: float = 0.1) -> DataFrame:
    """The rows of ``docs``, with all their columns, whose language is clear; see ``identify``."""
    shared, at = docs.sparkSession.sparkContext.broadcast(model), docs.columns.index("text")

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                yield part.filter(pa.array(~_judge(shared.value, part.column(at), least_lead)[2]))

    return docs.mapInArrow(releasing(each), docs.schema)


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each document's predicted language; a quarter of the documents is held out from training."""
    docs = read_table(spark, source_dir, "documents")
    held_out = fold(4) == 2
    model = train_languages(docs.where(~held_out))
    found = identify(docs, model)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "ambiguous")
