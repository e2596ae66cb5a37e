"""Words of a text column: runs of anything but ASCII white space."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_SPACE = " \t\n\x0b\f\r"


def words(text: Column) -> Column:
    """The words of ``text`` in order; null and blank texts have none."""
    inner = F.btrim(text, F.lit(_SPACE))
    return F.when(F.length(inner) > 0, F.split(inner, "[\\x20\\x09-\\x0D]+")).otherwise(F.array().cast("array<string>"))


def count_words(text: Column) -> Column:
    """The number of words of ``text``; 0 for null."""
    return F.size(words(text)).cast("long")
