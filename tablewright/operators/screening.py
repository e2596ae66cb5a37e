"""A small, bounded filter that keeps rows out of a shuffle when their key cannot be in a set.

The keys' hashes set bits in a table of 2**26 bits, which is at most about a million rows of one
64-bit word each, however many keys there are. So it can always be broadcast. A row whose
bit is not set has a key outside the set for certain. Other rows may have one inside and
need an exact join. The more keys, the more rows pass; the result of the join stays the same.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def mark_possible(rows: DataFrame, columns: Sequence[str], keys: DataFrame, flag: str = "possible") -> DataFrame:
    """``rows`` with a boolean column ``flag``: false only where no row of ``keys`` has the same ``columns``."""
    place = F.xxhash64(*columns)
    word, bit = F.shiftrightunsigned(place, 44), F.shiftrightunsigned(place, 38).bitwiseAND(F.lit(63)).cast("int")
    keys = keys.select([F.col(c).cast(rows.schema[c].dataType).alias(c) for c in columns])
    bits = F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), bit)).alias("__bits")
    words = keys.groupBy(word.alias("__word")).agg(bits)
    marked = rows.withColumn("__at", word).join(F.broadcast(words), F.col("__at") == F.col("__word"), "left")
    return marked.withColumn(flag, F.coalesce(F.getbit("__bits", bit) == 1, F.lit(False))).drop("__at", "__word", "__bits")
