"""Text cleansing expressions used across the loads.

All are built-in Spark expressions, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Sentinel codes of the product catalog and the labels they decode to.
SENTINEL_LABELS: dict[str, str] = {
    "-1": "NAO IDENTIFICADO",
    "-2": "NAO SE APLICA",
    "-3": "INDETERMINADO",
    "-4": "NAO EXISTE",
}

# Value written for a missing attribute.
UNKNOWN = "-1"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def digits_only(c: Column | str) -> Column:
    """Remove every character other than ASCII 0-9; stays text so leading zeros survive."""
    return F.regexp_replace(_col(c), "[^0-9]", "")


def trim_spaces(c: Column | str) -> Column:
    """Remove leading and trailing U+0020 spaces; tabs and other whitespace stay."""
    return F.trim(_col(c))


def normalize_code(c: Column | str) -> Column:
    """A code compared ignoring outer spaces and case: trimmed, then upper-cased."""
    return F.upper(F.trim(_col(c)))


def zero_pad_right(c: Column | str, width: int = 6) -> Column:
    """The last ``width`` characters of ``width`` zeros followed by the value.

    Unlike ``lpad``, a value longer than ``width`` keeps its last characters,
    so '37', '000037' and '1000037' all give '000037'.
    """
    return F.right(F.concat(F.lit("0" * width), _col(c)), F.lit(width))


def blank_fill(c: Column | str, fill: str = UNKNOWN) -> Column:
    """``fill`` when the value is NULL or empty; otherwise the value, spaces kept."""
    c = _col(c)
    return F.when(c.isNull() | (c == ""), F.lit(fill)).otherwise(c)


def decode_sentinel(c: Column | str, labels: Mapping[str, str] = SENTINEL_LABELS) -> Column:
    """Trim spaces, then map each sentinel code to its label; other values pass trimmed, NULL stays NULL."""
    trimmed = F.trim(_col(c))
    expr = None
    for code, label in labels.items():
        expr = (F.when(trimmed == code, F.lit(label)) if expr is None
                else expr.when(trimmed == code, F.lit(label)))
    return trimmed if expr is None else expr.otherwise(trimmed)


def ilike_pattern(c: Column | str, pattern: str) -> Column:
    """Case-insensitive match of the whole value, using Unicode lower-casing.

    ``%`` stands for any run of characters; every other character stands for itself.
    """
    return _col(c).ilike(pattern.replace("\\", "\\\\").replace("_", "\\_"))


def starts_with_ignore_case(c: Column | str, prefix: str) -> Column:
    return ilike_pattern(c, prefix + "%")


def contains_ignore_case(c: Column | str, word: str) -> Column:
    return ilike_pattern(c, "%" + word + "%")


def is_blank(c: Column | str) -> Column:
    """Non-empty and made only of spaces and tabs."""
    c = _col(c)
    return (c != "") & c.rlike(r"\A[ \t]+\z")


def is_sentinel(c: Column | str, codes: Mapping[str, str] = SENTINEL_LABELS) -> Column:
    return F.trim(_col(c)).isin(list(codes))
