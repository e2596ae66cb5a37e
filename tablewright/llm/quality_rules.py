"""Rule-based quality filter: ratios of a text held against a table of thresholds.

``RULES`` lists a ratio with the least and greatest value that a good text has. The
table is compiled into one projection over measures that Spark computes with its own
array and string functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.llm.words import words
from tablewright.sources.tables import read_table

#: Frequent words of English, French, German and Spanish.
STOP_WORDS = [
    "the", "of", "and", "to", "in", "is", "that", "it", "was", "for", "on", "are", "as", "with", "be", "this", "by",
    "le", "la", "les", "de", "des", "du", "et", "en", "un", "une", "est", "que", "qui", "dans", "pour", "sur", "par",
    "der", "die", "das", "und", "den", "von", "zu", "mit", "ist", "nicht", "ein", "eine", "im", "dem", "sich", "auf",
    "el", "los", "las", "y", "se", "del", "una", "con", "no", "por", "para", "es", "al",
]

#: Ratio, least value, greatest value, and the number of words from which it is held against a text.
RULES = [
    ("word_length", 1.5, 18.0, 10),
    ("symbols_per_word", None, 0.2, 10),
    ("stop_word_share", 0.02, None, 50),
    ("repeated_line_share", None, 0.3, 10),
    ("exclaimed_word_share", None, 0.5, 10),
]

#: Each ratio's two measures; see ``measure``.
RATIOS = {
    "word_length": ("word_chars", "n_words"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "stop_word_share": ("n_stop_words", "n_words"),
    "repeated_line_share": ("n_dup_lines", "n_lines"),
    "exclaimed_word_share": ("n_exclaimed", "n_words"),
}

_WINDOW = 5
_MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_stop_words", "n_exclaimed"]


def _count(items: Column, test) -> Column:
    return F.size(F.filter(items, test))


def measure(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with a struct column ``measures`` of whole numbers about each text.

    Words that occur again are found by the hashes of five-word windows: windows are
    sorted by hash only where a text has equal ones.
    """
    w, body = F.col("__words"), F.coalesce(F.col(text), F.lit(""))
    out = docs.withColumn("__words", words(F.col(text)))
    hashes = F.transform(
        F.sequence(F.lit(0), F.size(w) - _WINDOW), lambda i: F.xxhash64(*[F.get(w, i + k) for k in range(_WINDOW)])
    )
    out = out.withColumn("__windows", F.when(F.size(w) >= _WINDOW, hashes).otherwise(F.array().cast("array<bigint>")))
    h = F.col("__windows")
    placed = F.sort_array(F.transform(h, lambda x, i: F.struct(x.alias("h"), i.alias("i"))))
    out = out.withColumn("__sorted", F.when(F.size(F.array_distinct(h)) < F.size(h), placed))
    s = F.col("__sorted")
    again = F.filter(
        s, lambda x, k: F.get(s, k - 1)["h"].eqNullSafe(x["h"]) | F.get(s, k + 1)["h"].eqNullSafe(x["h"])
    )
    out = out.withColumn("__at", F.sort_array(F.transform(again, lambda x: x["i"])))
    at = F.col("__at")
    covered = F.transform(at, lambda p, k: F.least(F.lit(_WINDOW), F.coalesce(F.get(at, k + 1) - p, F.lit(_WINDOW))))
    lines = F.filter(F.split(body, "\n"), lambda line: line.rlike("[^\\x20\\x09-\\x0D]"))
    out = out.withColumn("__lines", lines)
    numbers = {
        "n_words": F.size(w),
        "word_chars": F.length(F.array_join(w, "")),
        "n_symbols": F.regexp_count(body, F.lit("[#*$%&|<>]")),
        "n_dup_lines": F.size("__lines") - F.size(F.array_distinct("__lines")),
        "n_repeat_words": F.coalesce(F.aggregate(covered, F.lit(0), lambda a, b: a + b), F.lit(0)),
        "n_lines": F.size("__lines"),
        "n_stop_words": _count(w, lambda x: F.lower(x).isin(STOP_WORDS)),
        "n_exclaimed": _count(w, lambda x: F.endswith(x, F.lit("!"))),
    }
    measures = F.struct(*[numbers[k].cast("long").alias(k) for k in _MEASURES])
    return out.withColumn("measures", measures).drop("__words", "__windows", "__sorted", "__at", "__lines")


def verdict(rules: list[tuple] = RULES) -> Column:
    """True if the measures break no rule of the table."""
    good = F.lit(True)
    for ratio, least, most, from_words in rules:
        value = F.try_divide(*map(F.col, RATIOS[ratio]))
        held = F.lit(True) if least is None else value >= least
        held = held if most is None else held & (value <= most)
        good = good & ((F.col("n_words") < from_words) | F.coalesce(held, F.lit(True)))
    return good


def apply_quality_rules(docs: DataFrame, text: str = "text", rules: list[tuple] = RULES) -> DataFrame:
    """Judge every row of ``docs``: ``doc_id``, the measures, ``base_failed`` and ``kept``.

    A text fails at once (``base_failed``) with under 10 words, or with over 20% of its
    words in five-word windows that occur again; the others are kept if they break no
    rule. A null text has no words, and so fails. Repeated rows are judged alike; other
    columns are not read; an empty table gives an empty result.
    """
    measured = measure(docs.select("doc_id", F.col(text).alias("text"))).select("doc_id", "measures.*")
    base = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return measured.withColumn("base_failed", base).withColumn("kept", ~F.col("base_failed") & verdict(rules))


def document_quality_rules(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which documents the quality rules keep, with the measures they were judged by."""
    judged = apply_quality_rules(read_table(spark, source_dir, "documents"))
    measures = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return judged.select("doc_id", *measures, "base_failed", "kept")
