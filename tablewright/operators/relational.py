"""Relational building blocks: latest row per key, labelled extremes, numbering, top-k.

They are written so that one key holding a large share of the rows never
lands whole in one task: per-key choices are partial aggregates (combined on
the map side before the shuffle), and global numbering uses range
partitioning rather than a window with no partition.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from tablewright.session import materialize


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """The row with the greatest ``order`` tuple for each key; keeps all of ``df``'s columns.

    ``keys`` are column names of ``df`` (add a computed key as a column first).
    ``order`` is compared left to right with NULLs lowest, so list enough
    columns to break ties; equal tuples must mean interchangeable rows. This is
    ``ROW_NUMBER() OVER (PARTITION BY keys ORDER BY order DESC) = 1`` written as
    a ``max`` over a struct, which Spark combines within each task before the
    shuffle: a hot key costs one row per task, not its whole group.
    """
    packed = F.struct(*[o.alias(f"__o{i}") for i, o in enumerate(order)],
                      F.struct(*[F.col("`" + c + "`") for c in df.columns]).alias("__row"))
    best = df.groupBy(*keys).agg(F.max(packed).alias("__best"))
    return best.select("__best.__row.*")


def max_with_label(df: DataFrame, value: str, label: str) -> DataFrame:
    """One row: the greatest non-NULL ``value`` and the ``label`` of a row holding it.

    Ties go to the greatest label. NULL values are ignored; both columns are
    NULL when no value exists. The struct ``(value, label)`` makes this one
    aggregate with no second pass.
    """
    picked = df.where(F.col(value).isNotNull())
    best = F.max(F.struct(F.col(value).alias("v"), F.col(label).alias("l")))
    return picked.agg(best.alias("b")).select(F.col("b.l").alias(label), F.col("b.v").alias(value))


def min_with_label(df: DataFrame, value: str, label: str) -> DataFrame:
    """One row: the smallest non-NULL ``value`` and the smallest ``label`` among rows holding it."""
    picked = df.where(F.col(value).isNotNull())
    best = F.min(F.struct(F.col(value).alias("v"), F.col(label).alias("l")))
    return picked.agg(best.alias("b")).select(F.col("b.l").alias(label), F.col("b.v").alias(value))


def number_rows(df: DataFrame, order: Sequence[Column], name: str = "row_pos") -> DataFrame:
    """Add consecutive numbers 1, 2, ... following the total order ``order``.

    A window with no partition would move every row into one task. Instead
    the rows are range-partitioned on ``order`` and sorted within partitions;
    each row's number is its position inside its partition plus the row count
    of all earlier partitions. Only the per-partition counts (one row per
    partition) are gathered and broadcast. The numbered rows are checkpointed
    to the shared folder so both uses see the same partitioning.

    ``order`` must be a total order (end it with a unique column).
    """
    ranged = df.repartitionByRange(*order).sortWithinPartitions(*order)
    ranged = materialize(ranged.withColumn("__mid", F.monotonically_increasing_id()), "numbered")
    part = F.shiftright(F.col("__mid"), 33)
    counts = ranged.groupBy(part.alias("__part")).agg(F.count(F.lit(1)).alias("__n"))
    offsets = counts.select(
        "__part",
        F.coalesce(
            F.sum("__n").over(Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("__offset"),
    )
    local = F.col("__mid").bitwiseAND(F.lit((1 << 33) - 1))
    return (
        ranged.join(F.broadcast(offsets), part == F.col("__part"))
        .withColumn(name, F.col("__offset") + local + 1)
        .drop("__mid", "__part", "__offset")
    )


def top_k(df: DataFrame, order: Sequence[Column], k: int, name: str = "row_pos") -> DataFrame:
    """The first ``k`` rows in ``order``, numbered 1..k.

    Spark plans ``orderBy().limit(k)`` as a per-task top-k followed by a merge
    of at most ``k`` rows per task, so no full sort happens; numbering then
    works on at most ``k`` rows.
    """
    best = df.orderBy(*order).limit(k)
    return best.withColumn(name, F.row_number().over(Window.orderBy(*order)))


def high_water_mark(df: DataFrame, date_col: str, floor: dt.date = dt.date(1900, 1, 1)) -> dt.date:
    """The latest value of ``date_col`` (as a date), or ``floor`` when there is none.

    Returned as a Python value so a later filter on it is a literal that
    reaches the Parquet scan.
    """
    row = df.agg(F.max(F.col(date_col).cast("date")).alias("m")).collect()[0]
    return row["m"] if row["m"] is not None else floor
