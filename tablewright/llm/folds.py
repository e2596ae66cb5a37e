"""Which labelled rows a model may learn from, and a bounded sample of them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(folds: int) -> Column:
    """The fold of a row, from 0: the checksum of its ``doc_id`` as text, modulo ``folds``."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % folds, F.lit(0))


def sample_of_each(rows: DataFrame, column: str, most: int, least: int = 20) -> DataFrame:
    """About ``most`` of ``rows``, or all if there are no more, with every value of ``column`` among them.

    Values share the sample evenly, and what a rare one leaves goes to the others. Each
    has about ``least`` rows or all of its own, even if that makes more than ``most``.
    """
    counts = {r[0]: r[1] for r in rows.groupBy(column).count().collect()}
    left, each = most, float(least)
    for n, count in enumerate(sorted(counts.values())):
        each = max(least, left / (len(counts) - n))
        left -= min(count, each)
    limits = [(value, int(min(1.0, each / count) * (1 << 52))) for value, count in counts.items()]
    limits = rows.sparkSession.createDataFrame(limits, f"{column} string, __limit long")
    chosen = F.shiftrightunsigned(F.xxhash64("doc_id", F.lit(5)), 12) <= F.col("__limit")
    return rows.join(F.broadcast(limits), column).where(chosen).select(rows.columns)


def sample_by_id(rows: DataFrame, most: int) -> DataFrame:
    """About ``most`` of ``rows``, or all if there are no more, chosen by a hash of ``doc_id``."""
    share = min(1.0, most / max(1, rows.count()))
    return rows.where(F.shiftrightunsigned(F.xxhash64("doc_id", F.lit(5)), 12) <= int(share * (1 << 52)))
