"""Health-product catalog loads: service code maps, product staging, upserts and the dimension.

The service load conforms the raw service feed to the 22-column product
layout (one row per trimmed service code, newest load first), attaches a
billing code, and merges the result into ``product_target`` on
(product code, origin, source system code). The dimension refresh cleanses
``product_master``, enriches names from the medicine lookup, decodes the
sentinel codes and replaces the product dimension in one overwrite.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    IntegerType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from tablewright.functions import (
    UNKNOWN,
    blank_fill,
    decode_sentinel,
    is_blank,
    is_sentinel,
    load_timestamp,
    normalize_code,
    shift_hours,
    trim_spaces,
    zero_pad_right,
)
from tablewright.operators.constraints import primary_key_violations
from tablewright.operators.graph import component_sizes, connected_components
from tablewright.operators.mutations import COUNTS, merge_into, merge_metrics, replaced_rows, require_mergeable_source
from tablewright.operators.relational import high_water_mark
from tablewright.sources.tables import read_table, table_path
from tablewright.sources.warehouse import Warehouse
from tablewright.session import materialize

SERVICE_ORIGIN = "SVC"
SERVICE_CLASS = "PROCEDIMENTO"
MERGE_KEYS = ["product_code", "origin", "source_system_code"]
# Product tables are kept in hash buckets of the code, apart for each origin.
BUCKET_BY = ["origin", "product_code"]

# Columns of the conformed product table, in table order.
PRODUCT_COLUMNS = [
    "source_system_code", "product_code", "product_name", "cleaned_name", "active_ingredient",
    "product_class", "product_grouping", "product_family", "administration_route", "product_unit",
    "erp_code", "erp_description", "erp_type", "erp_species", "erp_maker", "erp_unit",
    "billing_code", "origin", "load_date", "delete_flag", "ean_code", "billing_code_alt",
]
# Product columns a service load fills with the unknown marker.
SERVICE_FILLER_COLUMNS = [
    "cleaned_name", "active_ingredient", "product_grouping", "product_family", "administration_route",
    "product_unit", "erp_code", "erp_description", "erp_type", "erp_species", "erp_maker", "erp_unit",
]

PRODUCT_SCHEMA = StructType(
    [StructField(c, StringType()) for c in PRODUCT_COLUMNS[:18]]
    + [StructField("load_date", DateType()), StructField("delete_flag", IntegerType()),
       StructField("ean_code", StringType()), StructField("billing_code_alt", StringType())]
)

# The extra column of the product history table: the load date of the replacing row.
HISTORY_STAMP = StructField("replaced_on", DateType())

# The product dimension, in its 14-column positional layout.
DIMENSION_COLUMNS = [
    "product_sk", "product_pk", "product_code", "product_description", "product_type", "stock_unit",
    "generic_material_code", "stock_material_code", "erp_code", "source_system_code", "cleaned_name",
    "active_ingredient", "source_system_name", "load_ts",
]
DIMENSION_SCHEMA = StructType(
    [StructField(c, StringType()) for c in DIMENSION_COLUMNS[:13]] + [StructField("load_ts", TimestampType())]
)
MASTER_COLUMNS = [
    "product_pk", "product_code", "product_description", "product_type", "stock_unit",
    "generic_material_code", "stock_material_code", "erp_code", "source_system_code",
    "cleaned_name", "active_ingredient", "origin",
]
LOOKUP_ATTRIBUTES = [
    "administration_route", "product_type", "internal_class", "therapeutic_group", "substance", "product_name",
]
# Run clock of the registered refresh, fixed so reruns write the same rows.
DEFAULT_RUN_CLOCK = dt.datetime(2025, 1, 1, 6, 0, 0)


def _feed(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "service_feed")


def _codes(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "service_codes")


# -- service code maps ----------------------------------------------------------------


def code_map_raw(feed: DataFrame, codes: DataFrame) -> DataFrame:
    """Distinct (feed service code, billing code) pairs matched byte for byte on the code.

    Both sides are reduced to distinct values before the join, so the feed's
    hot codes (one code can hold a tenth of the rows) arrive as single rows.
    """
    feed_codes = feed.select("service_code").where(F.col("service_code").isNotNull()).distinct()
    pairs = codes.where(F.col("billing_code").isNotNull()).select("service_code", "billing_code").distinct()
    return feed_codes.join(pairs, "service_code").select("service_code", "billing_code")


def service_code_map_raw(spark: SparkSession, source_dir: str) -> DataFrame:
    """Preview of distinct service and billing code pairs matched on the raw code."""
    return code_map_raw(_feed(spark, source_dir), _codes(spark, source_dir))


SERVICE_CODE_MAP_RAW_SQL = """
SELECT DISTINCT f.service_code, c.billing_code
FROM service_feed f JOIN service_codes c ON f.service_code = c.service_code
WHERE c.billing_code IS NOT NULL
"""


def code_map(feed: DataFrame, codes: DataFrame) -> DataFrame:
    """Distinct (feed service code as stored, billing code) pairs matched on the trimmed,
    upper-cased code. Each side is reduced to distinct values first."""
    feed_codes = (
        feed.select("service_code").where(F.col("service_code").isNotNull()).distinct()
        .withColumn("norm", normalize_code("service_code"))
    )
    pairs = (
        codes.where(F.col("billing_code").isNotNull())
        .select(normalize_code("service_code").alias("norm"), "billing_code")
        .distinct()
    )
    return feed_codes.join(pairs, "norm").select("service_code", "billing_code")


def service_code_map(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct service and billing code pairs matched ignoring outer spaces and case."""
    return code_map(_feed(spark, source_dir), _codes(spark, source_dir))


SERVICE_CODE_MAP_SQL = """
SELECT DISTINCT f.service_code, c.billing_code
FROM service_feed f JOIN service_codes c
  ON upper(trim(f.service_code, ' ')) = upper(trim(c.service_code, ' '))
WHERE c.billing_code IS NOT NULL
"""


# -- staging ----------------------------------------------------------------------------


def billing_by_code(codes: DataFrame) -> DataFrame:
    """One billing code per normalised service code: the greatest non-NULL one."""
    return (
        codes.where(F.col("billing_code").isNotNull())
        .groupBy(normalize_code("service_code").alias("norm"))
        .agg(F.max("billing_code").alias("billing_code"))
    )


def feed_rows(feed: DataFrame, also: Sequence[str] = ()) -> DataFrame:
    """Feed rows with a code, as (trimmed code, load instant, cleaned upper-case name) after the columns ``also``."""
    return feed.where(F.col("service_code").isNotNull()).select(
        *also,
        trim_spaces("service_code").alias("code"),
        F.col("loaded_at"),
        F.upper(F.trim(F.coalesce(F.col("service_name").cast("string"), F.lit(UNKNOWN)))).alias("product_name"),
    )


def newest_load(c: str = "loaded_at", name: str = "product_name") -> F.Column:
    """The ordering that picks a code's kept row: latest instant, then greatest cleaned name."""
    return F.struct(F.col(c).alias("loaded_at"), F.col(name).alias("product_name"))


def conform_products(
    kept: DataFrame, codes: DataFrame, origin: str = SERVICE_ORIGIN, also: Sequence[str] = (), together: Sequence[str] = ()
) -> DataFrame:
    """Product-layout rows from one kept (code, loaded_at, product_name) row per code; ``also`` names columns to keep.

    Rows equal in the columns ``together`` are put into few tasks, before the layout's constant columns widen them.
    """
    billing = billing_by_code(codes)
    joined = kept.join(billing, F.upper(kept["code"]) == billing["norm"], "left")
    joined = joined.hint("rebalance", *together) if together else joined
    values = {
        "source_system_code": F.col("code"),
        "product_code": F.col("code"),
        "product_name": F.col("product_name"),
        "product_class": F.lit(SERVICE_CLASS),
        "billing_code": F.coalesce(F.col("billing_code"), F.lit(UNKNOWN)),
        "origin": F.lit(origin),
        "load_date": F.col("loaded_at").cast("date"),
        "delete_flag": F.lit(0).cast("int"),
        "ean_code": F.lit(None).cast("string"),
        "billing_code_alt": F.lit(None).cast("string"),
    }
    for c in SERVICE_FILLER_COLUMNS:
        values[c] = F.lit(UNKNOWN)
    return joined.select(*also, *[values[c].alias(c) for c in PRODUCT_COLUMNS])


def stage_products(feed: DataFrame, codes: DataFrame, origin: str = SERVICE_ORIGIN) -> DataFrame:
    """Conform feed rows to the product layout, one row per trimmed service code.

    The kept row has the latest load instant (so its calendar day is the
    latest), NULL instants only when a code has nothing else; equal instants
    are settled by the cleaned name, so reruns pick the same row. The choice
    is a per-code maximum that Spark combines within each task, so a code
    holding a large share of the feed never gathers in one task. The billing
    code is the greatest code mapped to the same normalised service code
    (what the case- and space-insensitive code map yields for it), or '-1'.
    """
    rows = feed_rows(feed)
    kept = rows.groupBy("code").agg(F.max(newest_load()).alias("best")).select("code", "best.*")
    return conform_products(kept, codes, origin)


def quarantine_null_codes(warehouse: Warehouse, feed: DataFrame, table: str = "service_feed_quarantine") -> None:
    """Put feed rows with no service code, with a reason, into a quarantine table; a rerun adds none twice."""
    bad = feed.where(F.col("service_code").isNull()).withColumn("reason", F.lit("null_service_code"))
    warehouse.create_if_missing(table, bad.schema)
    warehouse.put(table, bad)


def stage_service_products(spark: SparkSession, source_dir: str, origin: str = SERVICE_ORIGIN) -> DataFrame:
    """Staged service products; feed rows without a code go to a quarantine table."""
    feed = _feed(spark, source_dir)
    quarantine_null_codes(Warehouse.for_run(spark, "stage"), feed)
    return stage_products(feed, _codes(spark, source_dir), origin)


STAGE_SERVICE_PRODUCTS_SQL = """
WITH f AS (
  SELECT trim(service_code, ' ') AS code, loaded_at,
         upper(trim(coalesce(service_name, '-1'), ' ')) AS product_name
  FROM service_feed WHERE service_code IS NOT NULL),
k AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY code ORDER BY loaded_at DESC NULLS LAST, product_name DESC) AS rn
    FROM f) WHERE rn = 1),
b AS (
  SELECT upper(trim(service_code, ' ')) AS norm, max(billing_code) AS billing_code
  FROM service_codes WHERE billing_code IS NOT NULL GROUP BY 1)
SELECT k.code AS source_system_code, k.code AS product_code, k.product_name,
       '-1' AS cleaned_name, '-1' AS active_ingredient, 'PROCEDIMENTO' AS product_class,
       '-1' AS product_grouping, '-1' AS product_family, '-1' AS administration_route, '-1' AS product_unit,
       '-1' AS erp_code, '-1' AS erp_description, '-1' AS erp_type, '-1' AS erp_species, '-1' AS erp_maker,
       '-1' AS erp_unit, coalesce(b.billing_code, '-1') AS billing_code, 'SVC' AS origin,
       CAST(k.loaded_at AS DATE) AS load_date, CAST(0 AS INTEGER) AS delete_flag,
       CAST(NULL AS VARCHAR) AS ean_code, CAST(NULL AS VARCHAR) AS billing_code_alt
FROM k LEFT JOIN b ON upper(k.code) = b.norm
"""


# -- the service load ------------------------------------------------------------------


# Counts of every load, one row each.
LOAD_LOG = "load_log"


@dataclass
class LoadResult:
    """A finished load: the table's new state and the merge counts."""

    state: DataFrame
    metrics: DataFrame


def feed_since(feed: DataFrame, mark: dt.date) -> DataFrame:
    """Feed rows loaded on or after ``mark`` (NULL instants dropped).

    The bound is a literal timestamp, so it reaches the Parquet scan and skips
    row groups whose instants all fall before the mark.
    """
    bound = F.lit(dt.datetime.combine(mark, dt.time()).isoformat(sep=" ")).cast("timestamp_ntz")
    return feed.where(F.col("loaded_at") >= bound)


def prepare_service_load(
    warehouse: Warehouse,
    feed: DataFrame,
    codes: DataFrame,
    *,
    table: str = "product_target",
    origin: str = SERVICE_ORIGIN,
    remove_flagged: bool = False,
    history_table: str | None = None,
) -> tuple[dict[str, dict], DataFrame]:
    """Stage ``feed``, merge it into ``table`` and write the next states, without making them current.

    Returns the written states for ``Warehouse.switch`` and the merge counts.

    Steps: feed rows without a code are quarantined; the staged products are
    checkpointed (they are read by the key check and the merge); a source with NULL or
    repeated keys is refused before anything is written; the merge's counts are taken
    while it writes and logged in the table ``load_log``, which changes together with
    ``table``. The table is kept in hash buckets of the code, apart for each origin. After the
    first load, a load reads and rewrites only the buckets that its codes fall in, and all
    other files stay as they are. With ``remove_flagged``, matched
    target rows whose ``delete_flag`` is 1 are removed instead of replaced.
    With ``history_table``, the target rows the load replaces with different
    values or removes are appended there first, each with the replacing
    row's load date (``replaced_on``), so earlier versions stay auditable.
    A rerun after a stop recomputes from the unchanged table, and rerunning a
    finished load changes nothing (matched rows take the same values, so no
    history is added); a stop between the history append and the commit
    repeats those history rows as exact copies on the rerun.
    """
    quarantine_null_codes(warehouse, feed)
    staged = materialize(stage_products(feed, codes, origin), "staged")
    require_mergeable_source(staged, MERGE_KEYS)
    flagged = (F.col("delete_flag") == 1) if remove_flagged else None
    if history_table is not None:
        target = warehouse.read(table, warehouse.buckets_holding(table, staged))
        replaced = replaced_rows(target, staged, MERGE_KEYS, F.col("load_date"), delete_if_target=flagged)
        warehouse.create_if_missing(history_table, StructType(PRODUCT_SCHEMA.fields + [HISTORY_STAMP]))
        warehouse.append(history_table, replaced)
    state, counts = merge_into(warehouse, table, staged, MERGE_KEYS, BUCKET_BY, delete_if_target=flagged)
    metrics = counts_row(warehouse.spark, counts)
    return {table: state, LOAD_LOG: logged(warehouse, table, metrics)}, metrics


def counts_row(spark: SparkSession, counts: dict[str, int]) -> DataFrame:
    """The counts of one merge as a row."""
    return spark.createDataFrame([tuple(counts[c] for c in COUNTS)], ", ".join(f"{c} bigint" for c in COUNTS))


def logged(warehouse: Warehouse, table: str, metrics: DataFrame) -> dict:
    """The written next state of the load log, with the counts of one more load of ``table``."""
    entry = metrics.select(F.lit(table).alias("table_name"), F.current_timestamp().alias("logged_at"), "*")
    warehouse.create_if_missing(LOAD_LOG, entry.schema)
    return warehouse.write(LOAD_LOG, warehouse.read(LOAD_LOG).unionByName(entry).coalesce(1))


def load_service_products(warehouse: Warehouse, feed: DataFrame, codes: DataFrame, *, table: str = "product_target",
                          **options) -> LoadResult:
    """Merge the staged ``feed`` into ``table``; see ``prepare_service_load`` for the steps and options."""
    states, metrics = prepare_service_load(warehouse, feed, codes, table=table, **options)
    warehouse.switch(states)
    return LoadResult(state=warehouse.read(table).select(*PRODUCT_COLUMNS), metrics=metrics)


def _service_load(spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None, **kwargs) -> LoadResult:
    wh = warehouse or Warehouse.for_run(spark, "catalog")
    wh.attach("product_target", table_path(source_dir, "product_target"))
    return load_service_products(wh, _feed(spark, source_dir), _codes(spark, source_dir), **kwargs)


def product_upsert(spark: SparkSession, source_dir: str, origin: str = SERVICE_ORIGIN,
                   warehouse: Warehouse | None = None) -> DataFrame:
    """The whole service load: ``product_target`` after merging the staged feed.

    With ``warehouse``, the load builds on the table that earlier loads left there.
    """
    return _service_load(spark, source_dir, warehouse, origin=origin).state


_MERGED_SQL = """
WITH s AS ({stage}),
t AS (SELECT * FROM product_target),
kept AS (
  SELECT {kept_cols}
  FROM t LEFT JOIN s ON t.product_code = s.product_code AND t.origin = s.origin
                     AND t.source_system_code = s.source_system_code
  {kept_filter}),
ins AS (
  SELECT s.* FROM s WHERE NOT EXISTS (
    SELECT 1 FROM t WHERE t.product_code = s.product_code AND t.origin = s.origin
                      AND t.source_system_code = s.source_system_code))
SELECT * FROM kept UNION ALL SELECT * FROM ins
"""


def _merged_sql(stage_sql: str, remove_flagged: bool) -> str:
    kept_cols = ", ".join(
        f"CASE WHEN s.product_code IS NOT NULL THEN s.{c} ELSE t.{c} END AS {c}" for c in PRODUCT_COLUMNS
    )
    kept_filter = "WHERE NOT (s.product_code IS NOT NULL AND coalesce(t.delete_flag = 1, false))" if remove_flagged else ""
    return _MERGED_SQL.format(stage=stage_sql, kept_cols=kept_cols, kept_filter=kept_filter)


PRODUCT_UPSERT_SQL = _merged_sql(STAGE_SERVICE_PRODUCTS_SQL, remove_flagged=False)


def product_upsert_metrics(spark: SparkSession, source_dir: str, origin: str = SERVICE_ORIGIN) -> DataFrame:
    """How many target rows the service load would update and how many it would insert."""
    staged = stage_products(_feed(spark, source_dir), _codes(spark, source_dir), origin)
    target = read_table(spark, source_dir, "product_target")
    return merge_metrics(target, staged, MERGE_KEYS)


PRODUCT_UPSERT_METRICS_SQL = f"""
WITH s AS ({STAGE_SERVICE_PRODUCTS_SQL}),
u AS (SELECT count(*) AS n FROM product_target t JOIN s ON t.product_code = s.product_code
        AND t.origin = s.origin AND t.source_system_code = s.source_system_code),
i AS (SELECT count(*) AS n FROM s WHERE NOT EXISTS (SELECT 1 FROM product_target t
        WHERE t.product_code = s.product_code AND t.origin = s.origin AND t.source_system_code = s.source_system_code))
SELECT CAST(u.n + i.n AS BIGINT) AS num_affected_rows, CAST(u.n AS BIGINT) AS num_updated,
       CAST(0 AS BIGINT) AS num_deleted, CAST(i.n AS BIGINT) AS num_inserted
FROM u, i
"""


def product_incremental_upsert(spark: SparkSession, source_dir: str, origin: str = SERVICE_ORIGIN,
                               warehouse: Warehouse | None = None) -> DataFrame:
    """Service load of only the feed rows loaded on or after the last stored load date.

    The mark is the latest ``load_date`` of the target's rows of this origin
    (1900-01-01 when there are none). Late feed rows dated before the mark
    are left for a full load. With ``warehouse``, the load builds on the table
    that earlier loads left there.
    """
    wh = warehouse or Warehouse.for_run(spark, "catalog")
    wh.attach("product_target", table_path(source_dir, "product_target"))
    mark = high_water_mark(wh.read("product_target").where(F.col("origin") == origin), "load_date")
    feed = feed_since(_feed(spark, source_dir), mark)
    return load_service_products(wh, feed, _codes(spark, source_dir), origin=origin).state


def _incremental_stage_sql() -> str:
    mark = ("(SELECT coalesce(max(load_date), DATE '1900-01-01') FROM product_target WHERE origin = 'SVC')")
    return STAGE_SERVICE_PRODUCTS_SQL.replace(
        "FROM service_feed WHERE service_code IS NOT NULL",
        f"FROM service_feed WHERE service_code IS NOT NULL AND CAST(loaded_at AS DATE) >= {mark}",
    )


PRODUCT_INCREMENTAL_UPSERT_SQL = _merged_sql(_incremental_stage_sql(), remove_flagged=False)


def incremental_skipped_feed_rows(spark: SparkSession, source_dir: str, origin: str = SERVICE_ORIGIN) -> DataFrame:
    """Feed rows an incremental load leaves out, per trimmed service code.

    These are rows with a code whose load instant is NULL or falls before the
    stored mark (the latest ``load_date`` of the origin's target rows). They
    are the late arrivals only a full load picks up. Reports ``skipped_rows``
    and the newest skipped instant per code, so an operator can decide when a
    full reload is due.
    """
    target = read_table(spark, source_dir, "product_target").where(F.col("origin") == origin)
    mark = high_water_mark(target, "load_date")
    bound = F.lit(dt.datetime.combine(mark, dt.time()).isoformat(sep=" ")).cast("timestamp_ntz")
    feed = _feed(spark, source_dir).where(F.col("service_code").isNotNull())
    skipped = feed.where(F.col("loaded_at").isNull() | (F.col("loaded_at") < bound))
    return skipped.groupBy(trim_spaces("service_code").alias("service_code")).agg(
        F.count(F.lit(1)).alias("skipped_rows"), F.max("loaded_at").alias("newest_skipped_at")
    )


INCREMENTAL_SKIPPED_FEED_ROWS_SQL = """
SELECT trim(service_code, ' ') AS service_code, count(*) AS skipped_rows, max(loaded_at) AS newest_skipped_at
FROM service_feed
WHERE service_code IS NOT NULL
  AND (loaded_at IS NULL OR CAST(loaded_at AS DATE) <
       (SELECT coalesce(max(load_date), DATE '1900-01-01') FROM product_target WHERE origin = 'SVC'))
GROUP BY 1
"""


def product_merge_with_delete(spark: SparkSession, source_dir: str, origin: str = SERVICE_ORIGIN,
                              warehouse: Warehouse | None = None) -> DataFrame:
    """Service load whose merge removes matched target rows flagged for deletion."""
    return _service_load(spark, source_dir, warehouse, origin=origin, remove_flagged=True).state


PRODUCT_MERGE_WITH_DELETE_SQL = _merged_sql(STAGE_SERVICE_PRODUCTS_SQL, remove_flagged=True)


def product_target_history(spark: SparkSession, source_dir: str, origin: str = SERVICE_ORIGIN) -> DataFrame:
    """The service load, keeping history: the ``product_target`` rows it replaced with different values.

    Each row is the old version as it stood before the load, with
    ``replaced_on``, the load date of the staged row that replaced it.
    """
    wh = Warehouse.for_run(spark, "catalog")
    wh.attach("product_target", table_path(source_dir, "product_target"))
    load_service_products(wh, _feed(spark, source_dir), _codes(spark, source_dir), origin=origin,
                          history_table="product_target_history")
    return wh.read("product_target_history")


PRODUCT_TARGET_HISTORY_SQL = f"""
WITH s AS ({STAGE_SERVICE_PRODUCTS_SQL})
SELECT t.*, s.load_date AS replaced_on
FROM product_target t JOIN s ON t.product_code = s.product_code AND t.origin = s.origin
                            AND t.source_system_code = s.source_system_code
WHERE {" OR ".join(f"t.{c} IS DISTINCT FROM s.{c}" for c in PRODUCT_COLUMNS)}
"""


def product_target_key_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merge-key values of ``product_target`` that have a NULL part or several rows."""
    target = read_table(spark, source_dir, "product_target")
    return primary_key_violations(target, MERGE_KEYS).select(*MERGE_KEYS, "row_count", "reason")


PRODUCT_TARGET_KEY_CHECK_SQL = """
SELECT product_code, origin, source_system_code, count(*) AS row_count,
       CASE WHEN product_code IS NULL OR origin IS NULL OR source_system_code IS NULL
            THEN 'null_key' ELSE 'duplicate_key' END AS reason
FROM product_target GROUP BY 1, 2, 3
HAVING count(*) > 1 OR product_code IS NULL OR origin IS NULL OR source_system_code IS NULL
"""


# -- dimension refresh ----------------------------------------------------------------


def collapse_lookup(lookup: DataFrame) -> DataFrame:
    """One row per zero-padded ERP code with the greatest value of each attribute.

    Codes are padded before grouping, so '37' and '000037' fall together. The
    maxima are independent and may come from different rows.
    """
    return (
        lookup.where(F.col("erp_code").isNotNull())
        .groupBy(zero_pad_right("erp_code", 6).alias("erp_code"))
        .agg(*[F.max(c).alias(c) for c in LOOKUP_ATTRIBUTES])
    )


def medicine_lookup_collapse(spark: SparkSession, source_dir: str) -> DataFrame:
    """The medicine lookup collapsed to one row per six-character ERP code."""
    return collapse_lookup(read_table(spark, source_dir, "medicine_lookup"))


MEDICINE_LOOKUP_COLLAPSE_SQL = """
SELECT right('000000' || erp_code, 6) AS erp_code,
       max(administration_route) AS administration_route, max(product_type) AS product_type,
       max(internal_class) AS internal_class, max(therapeutic_group) AS therapeutic_group,
       max(substance) AS substance, max(product_name) AS product_name
FROM medicine_lookup WHERE erp_code IS NOT NULL GROUP BY 1
"""


def lookup_conflicts(lookup: DataFrame) -> DataFrame:
    """Attributes on which rows of one padded ERP code disagree: the value that ``collapse_lookup`` takes beside the most frequent one.

    Repeated rows count once. Values are counted first, so a code costs one row for each value it has.
    """
    rows = lookup.where(F.col("erp_code").isNotNull()).select("erp_code", *LOOKUP_ATTRIBUTES).distinct()
    rows = rows.select(zero_pad_right("erp_code", 6).alias("erp_code"), *LOOKUP_ATTRIBUTES)
    values = rows.unpivot("erp_code", LOOKUP_ATTRIBUTES, "attribute", "value").where(F.col("value").isNotNull())
    counts = values.groupBy("erp_code", "attribute", "value").agg(F.count(F.lit(1)).alias("rows"))
    found = counts.groupBy("erp_code", "attribute").agg(
        F.count(F.lit(1)).alias("value_count"), F.max(F.struct("value", "rows")).alias("used"), F.max(F.struct("rows", "value")).alias("main")
    )
    return found.where("value_count >= 2").select(
        "erp_code", "attribute", "value_count", F.col("used.value").alias("used_value"), F.col("used.rows").alias("used_rows"),
        F.col("main.value").alias("main_value"), F.col("main.rows").alias("main_rows"),
    )


def medicine_lookup_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Where the medicine lookup's rows contradict each other; see ``lookup_conflicts``."""
    return lookup_conflicts(read_table(spark, source_dir, "medicine_lookup"))


MEDICINE_LOOKUP_CONFLICTS_SQL = f"""
WITH l AS (SELECT right('000000' || erp_code, 6) AS erp_code, * EXCLUDE (erp_code)
           FROM (SELECT DISTINCT * FROM medicine_lookup WHERE erp_code IS NOT NULL)),
v AS (SELECT erp_code, attribute, value, count(*) AS n
      FROM (UNPIVOT l ON {", ".join(LOOKUP_ATTRIBUTES)} INTO NAME attribute VALUE value) GROUP BY 1, 2, 3)
SELECT erp_code, attribute, count(*) AS value_count, max(value) AS used_value, arg_max(n, value) AS used_rows,
       max({{'n': n, 'value': value}}).value AS main_value, max(n) AS main_rows
FROM v GROUP BY 1, 2 HAVING count(*) >= 2
"""


def dimension_rows(master: DataFrame, lookup: DataFrame, now: dt.datetime | None = None) -> DataFrame:
    """Cleansed, enriched and decoded product dimension rows, one per master row.

    The lookup is collapsed to one name per padded ERP code before the join,
    so the join adds at most one row per master row; the master's ERP code is
    matched as stored.
    """
    names = collapse_lookup(lookup).select(F.col("erp_code").alias("lookup_key"),
                                           F.col("product_name").alias("lookup_name"))
    joined = master.join(names, master["erp_code"] == names["lookup_key"], "left")
    return joined.select(
        F.col("product_pk").alias("product_sk"),
        "product_pk",
        "product_code",
        "product_description",
        "product_type",
        blank_fill("stock_unit").alias("stock_unit"),
        blank_fill("generic_material_code").alias("generic_material_code"),
        blank_fill("stock_material_code").alias("stock_material_code"),
        decode_sentinel("erp_code").alias("erp_code"),
        trim_spaces("source_system_code").alias("source_system_code"),
        decode_sentinel(F.coalesce(F.col("lookup_name"), F.col("cleaned_name"))).alias("cleaned_name"),
        decode_sentinel("active_ingredient").alias("active_ingredient"),
        F.col("origin").alias("source_system_name"),
        load_timestamp(now).alias("load_ts"),
    )


def refresh_dimension(
    warehouse: Warehouse,
    master: DataFrame,
    lookup: DataFrame,
    now: dt.datetime | None = None,
    table: str = "product_dimension",
) -> DataFrame:
    """Create the dimension if missing, then replace all its rows in one positional overwrite."""
    warehouse.create_if_missing(table, DIMENSION_SCHEMA)
    return warehouse.commit(table, dimension_rows(master, lookup, now), by="position")


def product_dimension_refresh(
    spark: SparkSession, source_dir: str, now: dt.datetime = DEFAULT_RUN_CLOCK, warehouse: Warehouse | None = None
) -> DataFrame:
    """The product dimension after a full refresh from ``product_master`` at clock ``now``.

    With ``warehouse``, the dimension that earlier runs left there is refreshed.
    """
    wh = warehouse or Warehouse.for_run(spark, "dimension")
    return refresh_dimension(
        wh, read_table(spark, source_dir, "product_master"), read_table(spark, source_dir, "medicine_lookup"), now
    )


def _decode_sql(x: str) -> str:
    t = f"trim({x}, ' ')"
    return (f"CASE {t} WHEN '-1' THEN 'NAO IDENTIFICADO' WHEN '-2' THEN 'NAO SE APLICA' "
            f"WHEN '-3' THEN 'INDETERMINADO' WHEN '-4' THEN 'NAO EXISTE' ELSE {t} END")


def _fill_sql(x: str) -> str:
    return f"CASE WHEN {x} IS NULL OR {x} = '' THEN '-1' ELSE {x} END"


PRODUCT_DIMENSION_REFRESH_SQL = f"""
WITH l AS (SELECT right('000000' || erp_code, 6) AS k, max(product_name) AS name
           FROM medicine_lookup WHERE erp_code IS NOT NULL GROUP BY 1)
SELECT m.product_pk AS product_sk, m.product_pk, m.product_code, m.product_description, m.product_type,
       {_fill_sql('m.stock_unit')} AS stock_unit,
       {_fill_sql('m.generic_material_code')} AS generic_material_code,
       {_fill_sql('m.stock_material_code')} AS stock_material_code,
       {_decode_sql('m.erp_code')} AS erp_code,
       trim(m.source_system_code, ' ') AS source_system_code,
       {_decode_sql('coalesce(l.name, m.cleaned_name)')} AS cleaned_name,
       {_decode_sql('m.active_ingredient')} AS active_ingredient,
       m.origin AS source_system_name,
       TIMESTAMP '2025-01-01 03:00:00' AS load_ts
FROM product_master m LEFT JOIN l ON m.erp_code = l.k
"""


def dimension_changes(old: DataFrame, new: DataFrame, key: str = "product_pk",
                      ignore: tuple[str, ...] = ("load_ts",)) -> DataFrame:
    """Keys added, removed or changed between two states of a table keyed by ``key``.

    Columns are compared NULL-safely; ``ignore`` columns (the load stamp) are
    left out. Keys are unique on each side, so the full outer join pairs at
    most one row with one row.
    """
    cols = [c for c in old.columns if c != key and c not in ignore]
    o = old.select(F.col(key).alias("__k"), *[F.col(c).alias(f"o_{c}") for c in cols], F.lit(True).alias("__o"))
    n = new.select(F.col(key).alias("__k"), *[F.col(c).alias(f"n_{c}") for c in cols], F.lit(True).alias("__n"))
    j = o.join(n, "__k", "full")
    same = F.lit(True)
    for c in cols:
        same = same & F.col(f"o_{c}").eqNullSafe(F.col(f"n_{c}"))
    change = (
        F.when(F.col("__o").isNull(), F.lit("added"))
        .when(F.col("__n").isNull(), F.lit("removed"))
        .when(~same, F.lit("changed"))
    )
    return j.select(F.col("__k").alias(key), change.alias("change")).where(F.col("change").isNotNull())


# -- catalog run ----------------------------------------------------------------------


def run_catalog_load(
    warehouse: Warehouse,
    feed: DataFrame,
    codes: DataFrame,
    master: DataFrame,
    lookup: DataFrame,
    *,
    origin: str = SERVICE_ORIGIN,
    now: dt.datetime | None = None,
) -> DataFrame:
    """Run the service upsert and the dimension refresh; report the resulting table sizes.

    Both tables' next states are written first and then become current
    together, so a failure in either step leaves both as they were. A rerun
    with the same inputs and clock reaches the same tables.
    """
    spark = warehouse.spark
    states, _ = prepare_service_load(warehouse, feed, codes, origin=origin)
    warehouse.create_if_missing("product_dimension", DIMENSION_SCHEMA)
    rows = dimension_rows(master, lookup, now)
    warehouse.switch(states | {"product_dimension": warehouse.write("product_dimension", rows, by="position")})
    target, dimension = warehouse.read("product_target"), warehouse.read("product_dimension")
    sizes = [("product_target", target.count()), ("product_dimension", dimension.count())]
    return spark.createDataFrame(sizes, "table_name string, row_count bigint")


def catalog_load_run(
    spark: SparkSession, source_dir: str, origin: str = SERVICE_ORIGIN, now: dt.datetime = DEFAULT_RUN_CLOCK,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """One catalog run for ``origin`` at clock ``now``: upsert, refresh, table sizes.

    With ``warehouse``, the run builds on the tables that earlier runs left there.
    """
    wh = warehouse or Warehouse.for_run(spark, "catalog-run")
    wh.attach("product_target", table_path(source_dir, "product_target"))
    return run_catalog_load(
        wh, _feed(spark, source_dir), _codes(spark, source_dir),
        read_table(spark, source_dir, "product_master"), read_table(spark, source_dir, "medicine_lookup"),
        origin=origin, now=now,
    )


CATALOG_LOAD_RUN_SQL = f"""
SELECT 'product_target' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM ({PRODUCT_UPSERT_SQL})
UNION ALL
SELECT 'product_dimension', CAST(count(*) AS BIGINT) FROM product_master
"""


# -- profiles and code reports --------------------------------------------------------


def blank_profile(df: DataFrame) -> DataFrame:
    """Per column: counts of NULL, empty, blank, sentinel and other values.

    All counts come from one aggregation over the table (one pass, one
    single-row result), then are unpivoted to one row per column.
    """
    aggs = []
    for c in df.columns:
        x = F.col("`" + c + "`").cast("string")
        aggs += [
            F.count_if(x.isNull()).alias(f"{c}__null"),
            F.count_if(x == "").alias(f"{c}__empty"),
            F.count_if(is_blank(x)).alias(f"{c}__blank"),
            F.count_if((x != "") & ~is_blank(x) & is_sentinel(x)).alias(f"{c}__sentinel"),
            F.count(F.lit(1)).alias(f"{c}__rows"),
        ]
    wide = df.agg(*aggs)
    parts = []
    for c in df.columns:
        parts += [f"'{c}'", f"`{c}__null`", f"`{c}__empty`", f"`{c}__blank`", f"`{c}__sentinel`",
                  f"`{c}__rows` - `{c}__null` - `{c}__empty` - `{c}__blank` - `{c}__sentinel`"]
    stacked = wide.selectExpr(
        f"stack({len(df.columns)}, {', '.join(parts)}) AS "
        "(column_name, null_count, empty_count, blank_count, sentinel_count, other_count)"
    )
    return stacked.select("column_name", *[F.col(c).cast("bigint").alias(c) for c in
                                           ["null_count", "empty_count", "blank_count", "sentinel_count", "other_count"]])


def product_master_blank_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Value classes of every ``product_master`` column."""
    return blank_profile(read_table(spark, source_dir, "product_master"))


PRODUCT_MASTER_BLANK_PROFILE_SQL = " UNION ALL ".join(
    f"""SELECT '{c}' AS column_name,
  count(*) FILTER (WHERE {c} IS NULL) AS null_count,
  count(*) FILTER (WHERE {c} = '') AS empty_count,
  count(*) FILTER (WHERE {c} <> '' AND regexp_full_match({c}, '[ \t]+')) AS blank_count,
  count(*) FILTER (WHERE {c} <> '' AND NOT regexp_full_match({c}, '[ \t]+')
                   AND trim({c}, ' ') IN ('-1', '-2', '-3', '-4')) AS sentinel_count,
  count(*) FILTER (WHERE {c} IS NOT NULL AND {c} <> '' AND NOT regexp_full_match({c}, '[ \t]+')
                   AND trim({c}, ' ') NOT IN ('-1', '-2', '-3', '-4')) AS other_count
FROM product_master"""
    for c in MASTER_COLUMNS
)


def service_feed_duplicate_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Feed rows that occur more than once (NULLs equal), with their number of copies."""
    feed = _feed(spark, source_dir)
    return (
        feed.groupBy("service_code", "service_name", "loaded_at")
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
    )


SERVICE_FEED_DUPLICATE_REPORT_SQL = """
SELECT service_code, service_name, loaded_at, count(*) AS copies
FROM service_feed GROUP BY ALL HAVING count(*) > 1
"""


def service_code_spellings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Normalised service codes written in two or more raw spellings, with row counts.

    Rows are first counted per (normalised, raw) pair, which collapses a hot
    code to a few rows per task; the second aggregate counts spellings.
    """
    feed = _feed(spark, source_dir).where(F.col("service_code").isNotNull())
    per_spelling = feed.groupBy(normalize_code("service_code").alias("normalized_code"), "service_code").agg(
        F.count(F.lit(1)).alias("n")
    )
    return (
        per_spelling.groupBy("normalized_code")
        .agg(F.count(F.lit(1)).alias("spellings"), F.sum("n").cast("bigint").alias("feed_rows"))
        .where(F.col("spellings") >= 2)
    )


SERVICE_CODE_SPELLINGS_SQL = """
SELECT upper(trim(service_code, ' ')) AS normalized_code, count(DISTINCT service_code) AS spellings,
       count(*) AS feed_rows
FROM service_feed WHERE service_code IS NOT NULL GROUP BY 1 HAVING count(DISTINCT service_code) >= 2
"""


def service_code_pair_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each service code row with a text key 'service-billing' (NULL if either part is NULL)."""
    codes = _codes(spark, source_dir)
    return codes.select("service_code", "billing_code",
                        F.concat("service_code", F.lit("-"), "billing_code").alias("pair_key"))


SERVICE_CODE_PAIR_KEYS_SQL = """
SELECT service_code, billing_code, service_code || '-' || billing_code AS pair_key FROM service_codes
"""


def service_feed_local_time(spark: SparkSession, source_dir: str, hours: int = -3) -> DataFrame:
    """Each feed row's load instant shifted by a whole number of hours."""
    feed = _feed(spark, source_dir)
    return feed.select("service_code", "loaded_at", shift_hours("loaded_at", hours).alias("shifted_at"))


SERVICE_FEED_LOCAL_TIME_SQL = """
SELECT service_code, loaded_at, loaded_at + INTERVAL '-3 hours' AS shifted_at FROM service_feed
"""


def service_feed_load_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Feed rows per raw service code and calendar load date (NULLs are groups)."""
    feed = _feed(spark, source_dir)
    return feed.groupBy("service_code", F.col("loaded_at").cast("date").alias("load_date")).agg(
        F.count(F.lit(1)).alias("row_count")
    )


SERVICE_FEED_LOAD_DATES_SQL = """
SELECT service_code, CAST(loaded_at AS DATE) AS load_date, count(*) AS row_count FROM service_feed GROUP BY 1, 2
"""


# -- graph and sketches ---------------------------------------------------------------


def service_billing_components(spark: SparkSession, source_dir: str) -> DataFrame:
    """Services grouped into components linked through shared billing codes."""
    codes = _codes(spark, source_dir)
    edges = codes.select(normalize_code("service_code").alias("entity"), F.col("billing_code").alias("attribute"))
    labels = connected_components(edges)
    sized = component_sizes(labels)
    return sized.select(F.col("entity").alias("service_code"), F.col("component").alias("component_id"),
                        F.col("component_size").cast("bigint"))


def heavy_service_codes(feed: DataFrame, share: float = 0.01, slack: float = 0.9) -> DataFrame:
    """Normalised codes holding at least ``share`` of all feed rows, with their row counts.

    One pass finds candidates with Spark's frequent-items sketch at support
    ``share * slack`` (every code above the support is kept; a few below may
    slip in). A second pass counts the candidates exactly, together with the
    total row count, and keeps those at or above ``share``. Both passes hold
    at most ``1 / (share * slack)`` counters per task, whatever the number of
    distinct codes; NULL codes count toward the total but are never reported.
    """
    norm = normalize_code("service_code").alias("code")
    coded = feed.select(norm)
    sketch = coded.stat.freqItems(["code"], support=share * slack).collect()[0][0]
    candidates = sorted(c for c in sketch if c is not None)
    counted = coded.groupBy(F.when(F.col("code").isin(candidates), F.col("code")).alias("code")).agg(
        F.count(F.lit(1)).alias("n")
    )
    # ``counted`` has at most one row per candidate plus one for the rest, so a
    # window over all of it stays small.
    total = F.sum("n").over(Window.partitionBy())
    return (
        counted.withColumn("total", total)
        .where(F.col("code").isNotNull())
        .where(F.col("n") >= F.col("total") * F.lit(share))
        .select(F.col("code").alias("service_code"), F.col("n").cast("double").alias("approx_rows"))
    )


def approx_heavy_service_codes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Service codes holding at least one percent of feed rows."""
    return heavy_service_codes(_feed(spark, source_dir))


def approx_distinct_billing_codes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct billing codes per normalised service code.

    Service codes carry a handful of billing codes each, across very many
    codes, so the count is exact: pairs are de-duplicated by a partial
    aggregate, then counted per code. A sketch per code (HyperLogLog++ keeps
    thousands of registers per group) would cost more memory than the pairs
    themselves and still be approximate.
    """
    codes = _codes(spark, source_dir).where(F.col("billing_code").isNotNull())
    pairs = codes.select(normalize_code("service_code").alias("service_code"), "billing_code").distinct()
    return pairs.groupBy("service_code").agg(F.count(F.lit(1)).cast("double").alias("approx_billing_codes"))


APPROX_DISTINCT_BILLING_CODES_SQL = """
SELECT upper(trim(service_code, ' ')) AS service_code, CAST(count(DISTINCT billing_code) AS DOUBLE) AS approx_billing_codes
FROM service_codes WHERE billing_code IS NOT NULL GROUP BY 1
"""
