"""Primary- and foreign-key checks as DataFrame jobs.

Spark does not enforce keys on Parquet tables, so each check is a query that
returns the violating keys or rows; an empty result means the key holds.
Guards run a check and raise before a write.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.operators.screening import mark_possible


class KeyViolation(ValueError):
    """Raised when a write would break a primary or foreign key."""


def _any_null(cols: Sequence[str]) -> Column:
    cond = F.lit(False)
    for c in cols:
        cond = cond | F.col(c).isNull()
    return cond


def primary_key_violations(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per key value that is NULL in some part or held by more than one row.

    ``row_count`` counts the rows with that value, all NULL parts grouped as
    equal; ``reason`` is 'null_key' or 'duplicate_key'. The grouping is a
    partial (map-side) aggregate, so a hot key costs one row per task.
    """
    keys = list(keys)
    counted = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("row_count"))
    nulls = _any_null(keys)
    return (
        counted.where(nulls | (F.col("row_count") > 1))
        .withColumn("reason", F.when(nulls, F.lit("null_key")).otherwise(F.lit("duplicate_key")))
    )


def require_primary_key(df: DataFrame, keys: Sequence[str], what: str = "table") -> None:
    """Raise :class:`KeyViolation` if ``keys`` is NULL or repeated anywhere in ``df``."""
    bad = primary_key_violations(df, keys).limit(1).collect()
    if bad:
        raise KeyViolation(f"{what}: key {list(keys)} violated by {bad[0].asDict()}")


def new_key_conflicts(existing: DataFrame, batch: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keys of ``batch`` that already exist in ``existing`` (the clash an append would create).

    Stored keys that cannot be in the batch are left out while they are read, so only
    few of a large table's keys are shuffled for the exact comparison.
    """
    keys = list(keys)
    possible = mark_possible(existing.select(*keys), keys, batch).where("possible").select(*keys)
    return batch.select(*keys).distinct().join(possible.distinct(), keys, "left_semi")


def foreign_key_orphans(
    child: DataFrame,
    child_key: str,
    parent: DataFrame,
    parent_key: str,
) -> DataFrame:
    """Child rows whose non-NULL ``child_key`` matches no ``parent_key``; NULL references pass.

    The child's distinct key values are compared with the parent first, so the
    large child table is only matched against the (usually tiny) set of missing
    keys. Spark broadcasts that set when its measured size is small and falls
    back to a shuffle join, with adaptive skew splitting, when it is not.
    """
    present = child.where(F.col(child_key).isNotNull())
    keys = present.select(F.col(child_key).alias("__key")).distinct()
    parents = parent.select(F.col(parent_key).alias("__key")).where(F.col("__key").isNotNull()).distinct()
    missing = keys.join(parents, "__key", "left_anti")
    return present.join(missing, present[child_key] == missing["__key"], "left_semi")


def reference_counts(
    child: DataFrame,
    child_key: Column,
    parent: DataFrame,
    parent_key: Column,
) -> DataFrame:
    """Counts of child rows whose reference is missing (NULL) or finds no parent.

    Returns one row (``orphan_rows``, ``null_rows``). The child is first reduced
    to one row per reference value with its row count, so the join works on
    distinct values and never on a hot key's raw rows.
    """
    per_key = child.groupBy(child_key.alias("__ref")).agg(F.count(F.lit(1)).alias("__n"))
    parents = parent.select(parent_key.alias("__ref")).where(F.col("__ref").isNotNull()).distinct()
    parents = parents.withColumn("__found", F.lit(True))
    joined = per_key.join(parents, "__ref", "left")
    return joined.agg(
        F.coalesce(F.sum(F.when(F.col("__ref").isNotNull() & F.col("__found").isNull(), F.col("__n"))), F.lit(0))
        .cast("bigint").alias("orphan_rows"),
        F.coalesce(F.sum(F.when(F.col("__ref").isNull(), F.col("__n"))), F.lit(0)).cast("bigint").alias("null_rows"),
    )


def referenced_keys(child: DataFrame, child_key: str, keys: DataFrame, key: str) -> DataFrame:
    """Values of ``keys[key]`` that some child row still refers to."""
    return keys.select(F.col(key).alias("__key")).distinct().join(
        child.select(F.col(child_key).alias("__key")).where(F.col("__key").isNotNull()).distinct(),
        "__key",
        "left_semi",
    )


def mark_orphans(
    child: DataFrame,
    child_key: str,
    parent: DataFrame,
    parent_key: str,
    flag: str = "__orphan",
) -> DataFrame:
    """``child`` with a boolean column ``flag``: true when the non-NULL key finds no parent.

    Only the child's distinct missing keys are joined back, so the large
    child side is matched against a small set (broadcast when its measured
    size allows) instead of against the whole parent.
    """
    keys = child.select(F.col(child_key).alias("__key")).where(F.col("__key").isNotNull()).distinct()
    parents = parent.select(F.col(parent_key).alias("__key")).where(F.col("__key").isNotNull()).distinct()
    missing = keys.join(parents, "__key", "left_anti").withColumn(flag, F.lit(True))
    joined = child.join(missing, child[child_key] == missing["__key"], "left")
    return joined.drop("__key").withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))
