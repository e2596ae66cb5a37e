"""Insert, update, delete and merge as functions from a table's state to its next state.

Spark's Parquet tables do not accept row-level ``UPDATE``, ``DELETE`` or
``MERGE``, so each statement is a DataFrame plan that yields the next state;
:class:`tablewright.sources.Warehouse` then writes it in one overwrite.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tablewright.operators.constraints import KeyViolation
from tablewright.sources.warehouse import BUCKETS, Warehouse


#: How values of a type are written in text batches; a cast alone would accept more.
WRITTEN_FORMS = {name: r"\A-?[0-9]+\z" for name in ("long", "integer", "short", "byte")}
WRITTEN_FORMS["date"] = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


class BadBatch(ValueError):
    """Raised when a batch holds a value that does not convert to the table's type."""


# -- insert -------------------------------------------------------------------


def conversion_failures(batch: DataFrame, schema: StructType) -> DataFrame:
    """Rows of a text batch with a value that does not convert to ``schema``'s type.

    A value fails when it is not NULL and ``try_cast`` gives NULL, or when a whole
    number is not written in digits or a date not as ``yyyy-MM-dd``. Columns are
    bound by name.
    """
    lower = {c.lower(): c for c in batch.columns}
    bad = F.lit(False)
    for field in schema.fields:
        src = F.col("`" + lower[field.name.lower()] + "`")
        form = WRITTEN_FORMS.get(field.dataType.typeName(), "")
        bad = bad | (src.isNotNull() & (src.try_cast(field.dataType).isNull() | ~src.rlike(form)))
    return batch.where(bad)


def coerce_batch(batch: DataFrame, schema: StructType) -> DataFrame:
    """Convert a batch given as text to ``schema`` by column name, refusing bad values.

    Raises :class:`BadBatch` naming one failing row; NULL text stays NULL.
    """
    failing = conversion_failures(batch, schema).limit(1).collect()
    if failing:
        raise BadBatch(f"batch value does not convert: {failing[0].asDict()}")
    lower = {c.lower(): c for c in batch.columns}
    return batch.select(
        [F.col("`" + lower[f.name.lower()] + "`").cast(f.dataType).alias(f.name) for f in schema.fields]
    )


# -- update and delete -----------------------------------------------------------


def update_where(df: DataFrame, condition: Column, assignments: Mapping[str, Column]) -> DataFrame:
    """``UPDATE t SET c = v, ... WHERE condition`` as a single projection.

    All assignments read the old row, so ``SET a = b, b = a`` swaps. Rows whose
    condition is NULL keep their values.
    """
    hit = F.coalesce(condition, F.lit(False))
    return df.withColumns({name: F.when(hit, value).otherwise(F.col(name)) for name, value in assignments.items()})


def delete_where(df: DataFrame, condition: Column) -> DataFrame:
    """``DELETE FROM t WHERE condition``: rows whose condition is NULL stay."""
    return df.where(~F.coalesce(condition, F.lit(False)))


# -- merge ----------------------------------------------------------------------


#: What a merge does to a row: 'updated', 'deleted', 'inserted' or NULL.
CHANGE = "__change"
COUNTS = ("num_affected_rows", "num_updated", "num_deleted", "num_inserted")
#: Rows of both sides that one task of a large merge gets on average, and from how many source rows a merge is large.
ROWS_A_TASK = 250_000
SMALL_SOURCE = 250_000


@dataclass
class MergePlan:
    """The next state of a merge target and the counts that describe it."""

    state: DataFrame
    metrics: DataFrame


def source_key_violations(source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Source keys that are NULL in some part or repeated; a merge refuses such a source."""
    from tablewright.operators.constraints import primary_key_violations

    return primary_key_violations(source, keys)


def require_mergeable_source(source: DataFrame, keys: Sequence[str]) -> None:
    bad = source_key_violations(source, keys).limit(1).collect()
    if bad:
        raise KeyViolation(f"merge source key {list(keys)} is NULL or repeated: {bad[0].asDict()}")


def _all_present(cols: Sequence[str]) -> Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return cond


def merge(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    *,
    delete_if_target: Column | None = None,
    delete_if_source: Column | None = None,
) -> MergePlan:
    """``MERGE INTO target USING source ON keys`` with update-all and insert-all.

    - A target row matches when every key part is equal and non-NULL.
    - Each matched target row (every copy of a repeated row) takes all of the
      source row's values, NULLs included, unless a delete condition holds, in
      which case it is removed. ``delete_if_target`` reads target columns and
      ``delete_if_source`` reads source columns.
    - Each unmatched source row is inserted once, unless ``delete_if_source`` holds.
    - Every other target row, including rows with NULL key parts, is unchanged.

    The source must supply every target column (bound by name) and is expected
    to have unique, non-NULL keys (see :func:`require_mergeable_source`).

    Plan: see :func:`merge_changes`. The counts are a job of their own; :func:`merge_into` takes
    them while it writes.
    """
    options = {"delete_if_target": delete_if_target, "delete_if_source": delete_if_source}
    changes = merge_changes(target, source, keys, **options)
    state = changes.where(F.col(CHANGE).isNull() | (F.col(CHANGE) != "deleted")).drop(CHANGE)
    return MergePlan(state=state, metrics=merge_metrics(target, source, keys, **options))


def merge_changes(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    *,
    delete_if_target: Column | None = None,
    delete_if_source: Column | None = None,
    tasks: int | None = None,
) -> DataFrame:
    """The rows of :func:`merge`, those that it removes included, with ``CHANGE``: what it does to each.

    The target is left-joined to the source, which Spark can split when
    one key is skewed, and new rows come from an anti-join of the source against
    the target's distinct keys; no full outer join of raw rows is needed. The
    source is read twice, so callers pass a checkpointed or cheap source.

    With ``tasks``, both sides are dealt by key to so many tasks, which bounds what each has to sort. Rows
    with a NULL key part match nothing and stay out of that.
    """
    keys = list(keys)
    columns = target.columns
    src_names = {c: f"__s_{c}" for c in columns}
    src_flag = F.coalesce(delete_if_source, F.lit(False)) if delete_if_source is not None else F.lit(False)
    src = source.select(
        [F.col(c).cast(target.schema[c].dataType).alias(src_names[c]) for c in columns]
        + [src_flag.alias("__s_delete"), F.lit(True).alias("__s_hit")]
    )

    tgt_flag = F.coalesce(delete_if_target, F.lit(False)) if delete_if_target is not None else F.lit(False)
    keyless = target.where(~_all_present(keys)).withColumn(CHANGE, F.lit(None).cast("string"))
    if tasks:
        target = target.where(_all_present(keys)).repartition(tasks, *keys)
        src = src.repartition(tasks, *[src_names[k] for k in keys])
    tgt = target.withColumn("__t_delete", tgt_flag)

    cond = None
    for k in keys:
        term = tgt[k] == src[src_names[k]]
        cond = term if cond is None else cond & term
    joined = tgt.join(src, cond, "left")
    matched = F.col("__s_hit").isNotNull()
    removed = F.col("__t_delete") | F.col("__s_delete")
    change = F.when(matched, F.when(removed, F.lit("deleted")).otherwise(F.lit("updated")))
    kept = joined.select(
        [F.when(matched, F.col(src_names[c])).otherwise(F.col(c)).alias(c) for c in columns] + [change.alias(CHANGE)]
    )

    target_keys = target.where(_all_present(keys)).select(*keys).distinct()
    renamed_keys = target_keys.select([F.col(k).alias(src_names[k]) for k in keys])
    inserts = (
        src.join(renamed_keys, [src_names[k] for k in keys], "left_anti")
        .where(~F.col("__s_delete"))
        .select([F.col(src_names[c]).alias(c) for c in columns] + [F.lit("inserted").alias(CHANGE)])
    )
    changes = kept.unionByName(inserts)
    return changes.unionByName(keyless) if tasks else changes


def merge_tasks(target: DataFrame, source: DataFrame) -> int | None:
    """How many tasks a merge of stored rows is dealt to; None for a small source, which Spark can send to the target's tasks.

    Keys compress well, so tasks sized by their shuffled bytes would have to sort millions of rows.
    """
    rows = source.count()
    return None if rows < SMALL_SOURCE else -(-(rows + target.count()) // ROWS_A_TASK)


def merge_into(
    warehouse: Warehouse,
    table: str,
    source: DataFrame,
    keys: Sequence[str],
    bucket_by: Sequence[str],
    *,
    buckets: int = BUCKETS,
    delete_if_target: Column | None = None,
    delete_if_source: Column | None = None,
) -> tuple[dict, dict[str, int]]:
    """Write the next state of ``table`` after a :func:`merge`, and count its changes while writing.

    The table is kept in hash buckets of ``bucket_by``, which are among the ``keys``: only those that the source's keys fall
    in are read and written. The first merge into a table that is in no buckets yet writes all
    of it. Returns the written state for ``Warehouse.switch``, and ``COUNTS``.
    """
    touched = warehouse.buckets_holding(table, source)
    target = warehouse.read(table, touched)
    changes = merge_changes(
        target, source, keys, delete_if_target=delete_if_target, delete_if_source=delete_if_source,
        tasks=merge_tasks(target, source),
    )
    # Rows are counted in the tasks that write them, each of which counts once however often it is tried.
    seen, change = Observation(), F.col(CHANGE)
    counted = warehouse.in_buckets(table, changes, bucket_by, buckets).observe(
        seen, *[F.count_if(change == what).alias(f"num_{what}") for what in ("updated", "deleted", "inserted")]
    )
    rows = counted.where(change.isNull() | (change != "deleted")).drop(CHANGE)
    state = warehouse.write(table, rows, bucket_by=bucket_by, buckets=buckets, only=touched)
    counts = seen.get
    return state, {"num_affected_rows": sum(counts.values())} | counts


def update_rows(
    warehouse: Warehouse, table: str, condition: Column, assignments: Mapping[str, Column], bucket_by: Sequence[str]
) -> DataFrame:
    """``UPDATE`` a stored table (see :func:`update_where`), reading and writing only the buckets that hold such rows.

    The first change of a table that is in no buckets yet puts all of it into hash buckets of ``bucket_by``.
    """
    touched = warehouse.buckets_holding(table, warehouse.read(table).where(condition))
    if touched == []:
        return warehouse.read(table)
    return warehouse.commit(table, update_where(warehouse.read(table, touched), condition, assignments), bucket_by=bucket_by, only=touched)


def replaced_rows(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    stamp: Column,
    *,
    stamp_name: str = "replaced_on",
    delete_if_target: Column | None = None,
) -> DataFrame:
    """The target rows a :func:`merge` of ``source`` overwrites or removes: the versions it replaces.

    Rows match as in the merge (every key part equal and non-NULL). A matched
    row whose values all equal the source row's (NULLs equal) is left out, as
    the merge does not change it; a matched row that ``delete_if_target``
    removes is always kept. Each row carries ``stamp``, evaluated on the
    matching source row (for instance its load date), as ``stamp_name``.
    The target is joined to the source on the keys, so the rows come from
    one shuffle join that adaptive execution can split on a skewed key.
    """
    keys = list(keys)
    columns = target.columns
    src = source.select(
        [F.col(k).cast(target.schema[k].dataType).alias(f"__s_{k}") for k in keys]
        + [F.struct(*[F.col(c).cast(target.schema[c].dataType).alias(c) for c in columns]).alias("__new"),
           stamp.alias("__stamp")]
    )
    cond = None
    for k in keys:
        term = target[k] == src[f"__s_{k}"]
        cond = term if cond is None else cond & term
    joined = target.join(src, cond, "inner")
    changed = ~F.struct(*[F.col(c) for c in columns]).eqNullSafe(F.col("__new"))
    if delete_if_target is not None:
        changed = changed | F.coalesce(delete_if_target, F.lit(False))
    return joined.where(changed).select(*columns, F.col("__stamp").alias(stamp_name))


def merge_metrics(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    *,
    delete_if_target: Column | None = None,
    delete_if_source: Column | None = None,
) -> DataFrame:
    """Counts of a merge, computed from the state before it.

    One row: ``num_affected_rows``, ``num_updated`` (target rows replaced,
    copies counted separately), ``num_deleted`` and ``num_inserted`` (source
    rows that matched nothing and were added). The target is reduced to one
    row per key with its counts before the join, so only key columns are read
    and a repeated key costs one row.
    """
    keys = list(keys)
    tflag = F.coalesce(delete_if_target, F.lit(False)) if delete_if_target is not None else F.lit(False)
    per_key = (
        target.where(_all_present(keys))
        .withColumn("__del", tflag)
        .groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("__rows"), F.count_if(F.col("__del")).alias("__flagged"))
    )
    sflag = F.coalesce(delete_if_source, F.lit(False)) if delete_if_source is not None else F.lit(False)
    src = source.select(*keys, sflag.alias("__sdel")).withColumn("__src", F.lit(True))
    joined = src.join(per_key, keys, "left")
    matched = F.col("__rows").isNotNull()
    deleted = F.when(matched, F.when(F.col("__sdel"), F.col("__rows")).otherwise(F.col("__flagged")))
    updated = F.when(matched, F.when(F.col("__sdel"), F.lit(0)).otherwise(F.col("__rows") - F.col("__flagged")))
    inserted = F.when(~matched & ~F.col("__sdel"), F.lit(1))
    out = joined.agg(
        F.coalesce(F.sum(updated), F.lit(0)).cast("bigint").alias("num_updated"),
        F.coalesce(F.sum(deleted), F.lit(0)).cast("bigint").alias("num_deleted"),
        F.coalesce(F.sum(inserted), F.lit(0)).cast("bigint").alias("num_inserted"),
    )
    return out.select(
        (F.col("num_updated") + F.col("num_deleted") + F.col("num_inserted")).alias("num_affected_rows"),
        "num_updated",
        "num_deleted",
        "num_inserted",
    )
