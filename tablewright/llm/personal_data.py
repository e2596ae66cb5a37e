"""Find and redact personal data: generous candidates, judged by boosted trees.

E-mail and IP addresses, card and phone numbers in their plain forms are always found,
by pattern and checksum. Further candidates come from generators that would rather
propose too much: spelled-out e-mail addresses, digits in groups, and long keys. They may
overlap. Boosted trees judge each by its format and the words around it, and the
threshold of each kind is the lowest that keeps nearly all its picks right.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.llm.boosting import BoostedTrees
from tablewright.llm.tokens import releasing, slices
from tablewright.sources.tables import read_table

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "secret")
Span = tuple[str, int, int]

_LOCAL_CHARS = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

_AT = re.compile(r" ?[\[({] ?at ?[\])}] ?| at (?=[\w-]+ ?(?:dot |[\[({] ?dot))", re.I)
_HOST = re.compile(r"[\w-]+(?:(?:\.| ?[\[({] ?dot ?[\])}] ?| dot )[\w-]+)+", re.I)
_DIGITS = re.compile(r"(?<![\w.+-])\(?[0-9](?:[ ()./-]{0,2}[0-9]){7,24}(?![\w%])")
#: How keys of well-known services begin, as these publish it.
KEY_STARTS = (
    "AKIA", "ASIA", "AIza", "ghp_", "gho_", "ghu_", "ghs_", "ghr_", "github_pat_", "glpat-", "hf_", "npm_",
    "rk_live_", "sk-", "sk_live_", "xoxa-", "xoxb-", "xoxp-", "xoxr-", "xoxs-",
)
_KEY = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}+={0,2}(?![A-Za-z0-9+/_-])")

#: Words before a candidate that speak for one kind, and words that speak against all. Names like API_TOKEN are several words.
_CUES = {
    "email": "mail email contact write courriel correo",
    "card": "card visa mastercard credit debit carte karte tarjeta",
    "phone": "phone tel call mobile fax telefon téléphone teléfono whatsapp",
    "secret": "token key secret password passwd apikey bearer pwd credential",
    "none": "order invoice isbn commit page version item ref sha md5 checksum article no nr serial",
}
_CUES = {kind: frozenset(words.split()) for kind, words in _CUES.items()}
_WORD = re.compile(r"[^\W_]+")


def luhn(digits: str) -> bool:
    """True if the last digit is the right check digit."""
    return sum(int(d) if i % 2 == 0 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def base_spans(text: str) -> list[Span]:
    """The plain forms, by kind and place."""
    found, last, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > last and text[start - 1] in _LOCAL_CHARS:
            start -= 1
        if start < at and (domain := _DOMAIN.match(text, at + 1)):
            found.append(("email", start, last := domain.end()))
        at = text.find("@", max(at + 1, last))
    for m in _IP.finditer(text):
        if all(len(n := part.lstrip("0")) <= 3 and int(n or 0) <= 255 for part in m[0].split(".")):
            found.append(("ip", *m.span()))
    for m in _CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "") if len(m[0]) < 40 else ""
        if 13 <= len(digits) <= 19 and luhn(digits):
            found.append(("card", *m.span()))
    for m in _PHONE.finditer(text):
        if 9 <= sum(c.isdigit() for c in m[0]) <= 15:
            found.append(("phone", *m.span()))
    return found


def candidates(text: str) -> list[Span]:
    """Spans that may be personal data in another form; they may overlap."""
    found = []
    for m in _AT.finditer(text):
        start, host = m.start(), _HOST.match(text, m.end())
        while host and start and (text[start - 1].isalnum() or text[start - 1] in "_.+-"):
            start -= 1
        if host and start < m.start():
            found.append(("email", start, host.end()))
    for m in _DIGITS.finditer(text):
        found += [("phone", *m.span()), ("card", *m.span())]
    found += [("secret", *m.span()) for m in _KEY.finditer(text) if m[0].startswith(KEY_STARTS) or any(map(str.isdigit, m[0]))]
    return found


def features(text: str, span: Span) -> list[float]:
    """Numbers about a candidate's format and the words around it."""
    kind, start, end = span
    own = text[start:end]
    digits = "".join(c for c in own if c.isdigit())
    groups = [len(g) for g in re.split(r"[^0-9]+", own) if g] or [0]
    before = _WORD.findall(text[max(0, start - 40) : start].lower())[-5:]
    return [
        KINDS.index(kind), len(own), len(digits), len(groups), groups[0], groups[-1], max(groups),
        own.count("-"), own.count(" "), own.count("."), own.count("/"), own[0] == "(", own[0] == "0",
        len(set(own)) / len(own), sum(c.isupper() for c in own) / len(own), sum(c in "abcdef" for c in own) / len(own),
        luhn(digits) if digits else 0, any(w in _CUES[kind] for w in before), any(w in _CUES["none"] for w in before),
        text[end : end + 1] in "\"'", text[start - 1 : start] in "\"'=:" if start else 0,
        own.startswith(KEY_STARTS), sum(c.isalpha() for c in own) / len(own), own.count("_"),
    ]


def training_examples(count: int = 8000, seed: int = 6) -> tuple[np.ndarray, np.ndarray]:
    """Features and labels of candidates in made-up snippets, half of them personal data.

    The others look like it: order numbers, dates, checksums of files, numbered articles, encoded
    images, names in addresses of pages. Some snippets of either sort lack the words that
    would tell, or have misleading ones, so no kind can be judged without error.
    """
    random = np.random.default_rng(seed)
    digits = lambda n: "".join(map(str, random.integers(0, 10, n)))
    pick = lambda items: items[random.integers(len(items))]
    letters = lambda n, of="abcdefghijklmnopqrstuvwxyz": "".join(pick(of) for _ in range(n))
    filler = lambda: " ".join(letters(random.integers(2, 9)) for _ in range(random.integers(1, 5)))
    key_chars = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789"

    def cue(kind: str, known: float) -> str:
        """A word that speaks for ``kind``, alone or in a name, in the share ``known`` of cases."""
        if random.random() >= known:
            return filler()
        word = pick(sorted(_CUES[kind]))
        return pick([word, word.upper(), word.capitalize(), f"{letters(5).upper()}_{word.upper()}", f"{letters(3)}_{word}_id", f"{letters(6)}-{word}"])

    def card() -> str:
        body = digits(15)
        return next(body + d for d in "0123456789" if luhn(body + d))

    def encoded(least: int, most: int) -> str:
        return "".join(random.choice(list(key_chars + "+/"), random.integers(least, most))) + pick(["", "=", "=="])

    def email(real: bool) -> tuple[str, str]:
        if not real:
            return cue("none", 0.3), f"{letters(4)} at {letters(5)} dot {pick([letters(7), letters(7), letters(3)])}"
        dot = pick([" dot ", "(dot)", "[dot]", "."])
        return cue("email", 0.5), f"{letters(6)}{pick(['(at)', '[at]', ' at '])}{letters(7)}{dot}{pick(['com', 'org', 'net', 'de'])}"

    def card_number(real: bool) -> tuple[str, str]:
        number = card() if real or random.random() < 0.1 else digits(16)
        split = pick([".", "/", "  "]).join(number[i : i + 4] for i in range(0, 16, 4))
        return (cue("card", 0.9), split) if real else (cue("none", 0.8), pick([split, number]))

    def phone(real: bool) -> tuple[str, str]:
        groups = pick(["({0}) {1}-{2}", "{0}-{1}-{2}", "{0} {1} {2}", "{0}.{1}.{2}", "0{0} {1}{2}"]).format(digits(3), digits(3), digits(4))
        if real:
            return cue("phone", 0.95), groups
        other = [digits(8), digits(10), digits(16), f"20{digits(2)}-{digits(2)}-{digits(2)} {digits(2)}", f"{digits(3)}-{digits(1)}-{digits(5)}-{digits(3)}-{digits(1)}"]
        return cue("none", 0.5), groups if random.random() < 0.1 else pick(other)

    def secret(real: bool) -> tuple[str, str]:
        plain = [letters(40, "0123456789abcdef"), letters(32, key_chars), letters(24, key_chars), encoded(100, 2500)]
        if real:
            if random.random() < 0.4:
                return cue("secret", 0.6), pick(KEY_STARTS) + letters(pick([16, 24, 36]), key_chars)
            return cue("secret", 0.97), pick(plain)
        slug = "-".join(letters(5) for _ in range(5)) + digits(1)
        path = f"{letters(5)}/20{digits(2)}/{digits(2)}/{letters(8)}_{letters(6)}"
        image = "data:image/png;base64," + encoded(100, 5000)
        return (cue("secret", 0.3), pick([slug, path])) if random.random() < 0.2 else (cue("none", 0.7), pick([*plain[:3], slug, path, digits(24), image]))

    x, y = [], []
    while len(y) < count:
        kind, make = pick([("email", email), ("card", card_number), ("phone", phone), ("secret", secret)])
        real = bool(random.integers(2))
        name, text = make(real)
        joint = pick([" = \"", "=\"", ": ", "=", " = ", " "]) if kind == "secret" else pick([" ", " ", ": "])
        snippet = f"{filler()} {name}{joint}{text}{'\"' if joint.endswith('\"') else ''} {filler()}"
        for span in candidates(snippet):
            x.append(features(snippet, span))
            y.append(real and span[0] == kind)
    return np.array(x, "f8"), np.array(y, "f8")


@cache
def span_judge(least_right: float = 0.98) -> tuple[BoostedTrees, np.ndarray]:
    """The trees, and for each of ``KINDS`` the lowest threshold at which ``least_right`` of the picks are right.

    Thresholds are set on examples that the trees have not learned from.
    """
    trees = BoostedTrees().fit(*training_examples())
    x, y = training_examples(seed=7)
    chance, limits = trees.probability(x), np.ones(len(KINDS))
    for k in range(len(KINDS)):
        own = x[:, 0] == k
        if own.any():
            order = np.argsort(-chance[own], kind="stable")
            right = np.cumsum(y[own][order]) / np.arange(1, own.sum() + 1)
            good = np.flatnonzero(right >= least_right)
            limits[k] = chance[own][order][good[-1]] if len(good) else 1.1
    return trees, limits


def find_spans(texts: list[str | None], judge: tuple[BoostedTrees, np.ndarray]) -> list[tuple[list[Span], list[Span]]]:
    """For each text, its base spans and the added ones, which overlap no other span."""
    trees, limits = judge
    base = [base_spans(text) if text else [] for text in texts]
    offered = [(i, span) for i, text in enumerate(texts) if text for span in candidates(text)]
    added: list[list[Span]] = [[] for _ in texts]
    taken = {i: bytearray(len(texts[i])) for i in {i for i, _ in offered}}
    for i, own in taken.items():
        for _, start, end in base[i]:
            own[start:end] = b"\1" * (end - start)
    if offered:
        x = np.array([features(texts[i], span) for i, span in offered], "f8")
        chance = trees.probability(x)
        for at in np.argsort(-chance, kind="stable").tolist():
            i, (kind, start, end) = offered[at]
            if chance[at] >= limits[int(x[at, 0])] and 1 not in taken[i][start:end]:
                added[i].append((kind, start, end))
                taken[i][start:end] = b"\1" * (end - start)
    return list(zip(base, added))


def written(spans: list[Span]) -> str:
    """``kind:start:end`` of each span, by kind as listed in ``KINDS``, then place."""
    return ",".join(f"{k}:{a}:{b}" for k, a, b in sorted(spans, key=lambda s: (KINDS.index(s[0]), s[1])))


def redacted(text: str, spans: list[Span]) -> str:
    """``text`` with each run of overlapping spans replaced by the kind of its first."""
    out, last = [], 0
    for kind, start, end in sorted(spans, key=lambda s: (s[1], -s[2])):
        if start >= last:
            out += [text[last:start], f"[{kind.upper()}]"]
        last = max(last, end)
    return "".join([*out, text[last:]])


def find_personal_data(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``base_spans`` and ``spans`` (all of them) for every row of ``docs``, by its ``text``.

    Spans are given as text, see ``written``; places count characters, and ends are
    exclusive. Null and empty texts have none. Other columns are not read, repeated rows
    are treated alike, and an empty table gives an empty result.
    """
    judge = docs.sparkSession.sparkContext.broadcast(span_judge())

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                found = find_spans(part.column("text").to_pylist(), judge.value)
                spans = [pa.array([written(a) for a, _ in found], pa.string()), pa.array([written(a + b) for a, b in found], pa.string())]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), *spans], ["doc_id", "base_spans", "spans"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(releasing(each), "doc_id long, base_spans string, spans string")


def redact(docs: DataFrame) -> DataFrame:
    """``docs`` with the personal data in ``text`` replaced by its kind; null texts stay null, other columns stay."""
    judge, at = docs.sparkSession.sparkContext.broadcast(span_judge()), docs.columns.index("text")

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                texts = part.column(at).to_pylist()
                clean = [text and redacted(text, a + b) for text, (a, b) in zip(texts, find_spans(texts, judge.value))]
                yield part.set_column(at, part.schema.field(at), pa.array(clean, part.schema.field(at).type))

    return docs.mapInArrow(releasing(each), docs.schema)


def document_personal_data(spark: SparkSession, source_dir: str) -> DataFrame:
    """How much personal data each document holds, and where."""
    found = find_personal_data(read_table(spark, source_dir, "documents"))
    counts = [F.regexp_count("base_spans", F.lit(f"{k}:")).cast("long").alias(f"n_{k}") for k in BASE_KINDS]
    every = F.when(F.col("spans") == "", 0).otherwise(F.regexp_count("spans", F.lit(",")) + 1).cast("long").alias("n_spans")
    return found.select("doc_id", *counts, F.sha2("base_spans", 256).alias("base_sha256"), "spans", every)
