"""How services arrive and change: name history, late deliveries, monthly loads and ERP code suggestions.

One service code may hold a large share of all rows. Where rows are compared in order
of time, they are ordered within a code's day, and days are carried forward by one row
each, so that no task has to sort a whole code.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tablewright.functions import SENTINEL_LABELS, trim_spaces, zero_pad_right
from tablewright.operators.relational import latest_per_key
from tablewright.plans.catalog import BUCKET_BY, PRODUCT_COLUMNS, PRODUCT_SCHEMA, conform_products, feed_rows, newest_load
from tablewright.session import materialize, run_folder
from tablewright.sources.tables import read_table
from tablewright.sources.warehouse import BUCKET, Warehouse

_MONTHLY_LOG = (
    "load_month string, load_mark date, rows_arrived bigint, rows_kept bigint,"
    " num_updated bigint, num_inserted bigint, target_rows bigint"
)


def with_neighbour(rows: DataFrame, key: str, at: str, value: str, name: str, later: bool = False) -> DataFrame:
    """Add, as ``name``, the ``value`` of the row before (or after) each row of the same ``key`` by time ``at``.

    ``value`` has no NULLs and ``at`` no ties within a key; the first (or last) row gets NULL.
    ``rows`` is read twice.
    """
    order, edge = (F.desc, F.min_by) if later else (F.asc, F.max_by)
    rows = rows.withColumn("__day", F.col(at).cast("date"))
    days = rows.groupBy(key, "__day").agg(edge(value, at).alias("__edge"))
    days = days.select(key, "__day", F.lag("__edge").over(Window.partitionBy(key).orderBy(order("__day"))).alias("__edge"))
    within = F.lag(value).over(Window.partitionBy(key, "__day").orderBy(order(at)))
    placed = rows.withColumn(name, within).join(days, [key, "__day"])
    return placed.withColumn(name, F.coalesce(name, "__edge")).drop("__day", "__edge")


def service_name_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """The names each service has had, with the load instants from and to which each was valid.

    Names are compared without outer spaces and in upper case. Of several names at one
    instant the greatest holds. Rows with a NULL are left out.
    """
    feed = read_table(spark, source_dir, "service_feed").select("service_code", "service_name", "loaded_at").dropna()
    names = feed.groupBy(trim_spaces("service_code").alias("service_code"), "loaded_at").agg(
        F.max(F.upper(trim_spaces("service_name"))).alias("service_name")
    )
    named = with_neighbour(materialize(names, "names"), "service_code", "loaded_at", "service_name", "__before")
    starts = named.where(F.col("__before").isNull() | (F.col("__before") != F.col("service_name")))
    starts = materialize(starts.select("service_code", "service_name", F.col("loaded_at").alias("valid_from")), "periods")
    periods = with_neighbour(starts, "service_code", "valid_from", "valid_from", "valid_to", later=True)
    return periods.select("service_code", "service_name", "valid_from", "valid_to")


SERVICE_NAME_HISTORY_SQL = """
WITH f AS (
  SELECT trim(service_code, ' ') AS code, loaded_at, max(upper(trim(service_name, ' '))) AS name
  FROM service_feed WHERE service_code IS NOT NULL AND service_name IS NOT NULL AND loaded_at IS NOT NULL
  GROUP BY 1, 2),
p AS (SELECT *, lag(name) OVER (PARTITION BY code ORDER BY loaded_at) AS before FROM f)
SELECT code AS service_code, name AS service_name, loaded_at AS valid_from,
       lead(loaded_at) OVER (PARTITION BY code ORDER BY loaded_at) AS valid_to
FROM p WHERE before IS DISTINCT FROM name
"""


def service_feed_late_arrivals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Deliveries older than one that had already arrived for the same service, and by how many seconds."""
    rows = read_table(spark, source_dir, "service_arrivals").where("service_code is not null and loaded_at is not null")
    rows = rows.select(
        "arrival_id", "received_at", trim_spaces("service_code").alias("service_code"), "loaded_at",
        F.col("received_at").cast("date").alias("day"),
    )
    earlier = (Window.unboundedPreceding, -1)
    days = rows.groupBy("service_code", "day").agg(F.max("loaded_at").alias("newest"))
    carried = F.max("newest").over(Window.partitionBy("service_code").orderBy("day").rowsBetween(*earlier))
    same_day = Window.partitionBy("service_code", "day").orderBy("received_at", "arrival_id").rowsBetween(*earlier)
    placed = rows.withColumn("newest_today", F.max("loaded_at").over(same_day)).join(
        days.select("service_code", "day", carried.alias("newest_before")), ["service_code", "day"]
    )
    newest = F.greatest("newest_today", "newest_before")
    late = placed.withColumn("newest_loaded_at", newest).where("newest_loaded_at > loaded_at")
    seconds = (F.col("newest_loaded_at") - F.col("loaded_at")).cast("interval second").cast("bigint")
    return late.select("arrival_id", "received_at", "service_code", "loaded_at", "newest_loaded_at", seconds.alias("late_seconds"))


SERVICE_FEED_LATE_ARRIVALS_SQL = """
WITH a AS (
  SELECT arrival_id, received_at, trim(service_code, ' ') AS service_code, loaded_at
  FROM service_arrivals WHERE service_code IS NOT NULL AND loaded_at IS NOT NULL),
n AS (
  SELECT *, max(loaded_at) OVER (PARTITION BY service_code ORDER BY received_at, arrival_id
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest_loaded_at FROM a)
SELECT *, (epoch_us(newest_loaded_at) - epoch_us(loaded_at)) // 1000000 AS late_seconds
FROM n WHERE newest_loaded_at > loaded_at
"""


def service_month_end_restatements(spark: SparkSession, source_dir: str) -> DataFrame:
    """Services whose name at a month's end was known differently then than now, because deliveries arrived late.

    A delivery counts for all month ends after its load instant: now at once, then only from the first month end
    by which it had arrived. Names are reduced to one per service and month in which either view may change, and
    only months in which the views differ are spelled out.
    """
    number = lambda at: F.year(at) * 12 + F.month(at) - 1
    rows = read_table(spark, source_dir, "service_arrivals").select(
        trim_spaces("service_code").alias("service_code"), F.upper(trim_spaces("service_name")).alias("name"), "loaded_at", "received_at"
    ).where("service_code is not null and name is not null and loaded_at is not null")
    first, last = rows.agg(F.min(number("received_at")), F.max(number("received_at"))).first()
    # What arrives at the very instant of a month's end is still known then.
    arrived = F.greatest(number("loaded_at"), number(F.col("received_at") - F.expr("interval 1 microsecond")))
    named = F.struct("loaded_at", "name")
    nothing = F.lit(None).cast("struct<loaded_at:timestamp_ntz,name:string>")
    views = F.array(
        F.struct(number("loaded_at").alias("month"), named.alias("now"), nothing.alias("then")),
        F.struct(arrived.alias("month"), nothing.alias("now"), named.alias("then")),
    )
    changes = rows.select("service_code", F.inline(views)).groupBy("service_code", "month").agg(F.max("now").alias("now"), F.max("then").alias("then"))
    months = Window.partitionBy("service_code").orderBy("month")
    so_far = months.rowsBetween(Window.unboundedPreceding, 0)
    known = changes.select(
        "service_code", F.greatest("month", F.lit(first)).alias("begin"),
        F.least(F.lead("month").over(months) - 1, F.lit(last)).alias("end"),
        F.max("then").over(so_far)["name"].alias("name_then"), F.max("now").over(so_far)["name"].alias("name_now"),
    )
    differing = known.where(~F.col("name_then").eqNullSafe(F.col("name_now")) & (F.col("begin") <= F.col("end")))
    spelled = differing.withColumn("month", F.explode(F.sequence("begin", "end")))
    label = F.format_string("%04d-%02d", F.floor(F.col("month") / 12), F.col("month") % 12 + 1)
    return spelled.select(label.alias("month"), "service_code", "name_then", "name_now")


SERVICE_MONTH_END_RESTATEMENTS_SQL = """
WITH r AS (
  SELECT trim(service_code, ' ') AS service_code, upper(trim(service_name, ' ')) AS name, loaded_at, received_at
  FROM service_arrivals WHERE service_code IS NOT NULL AND service_name IS NOT NULL AND loaded_at IS NOT NULL),
m AS (
  SELECT unnest(generate_series(date_trunc('month', min(received_at)), date_trunc('month', max(received_at)), INTERVAL 1 MONTH)) AS first
  FROM r),
k AS (
  SELECT first, service_code, max({'at': loaded_at, 'name': name}) FILTER (WHERE received_at <= first + INTERVAL 1 MONTH) AS t,
         max({'at': loaded_at, 'name': name}) AS n
  FROM m JOIN r ON loaded_at < first + INTERVAL 1 MONTH GROUP BY 1, 2)
SELECT strftime(first, '%Y-%m') AS month, service_code, t.name AS name_then, n.name AS name_now
FROM k WHERE t.name IS DISTINCT FROM n.name
"""


def stage_months(arrivals: DataFrame, codes: DataFrame) -> tuple[DataFrame, list[tuple]]:
    """What each month's load of ``arrivals`` merges, as product rows with their ``load_month``, and the log of all loads.

    A load takes the rows loaded on or after the latest date stored before it. Stored dates never
    fall, so this mark is the latest date of all earlier months, and one pass stages every month.
    Each row has the month whose load replaces it as ``replaced_in``, NULL if none does.
    """
    spark, month = arrivals.sparkSession, F.date_format("received_at", "yyyy-MM")
    coded = F.when(F.col("service_code").isNotNull(), F.col("loaded_at").cast("date"))
    months = arrivals.groupBy(month.alias("load_month")).agg(F.count(F.lit(1)), F.max(coded)).orderBy("load_month").collect()
    marks, mark = [], dt.date(1900, 1, 1)
    for label, arrived, newest in months:
        marks.append((label, mark, arrived))
        mark = max(mark, newest or mark)
    marked = spark.createDataFrame(marks, "load_month string, load_mark date, rows_arrived bigint")
    rows = feed_rows(arrivals.withColumn("load_month", month), also=["load_month"]).join(marked, "load_month")
    newest = rows.where(F.col("loaded_at") >= F.col("load_mark").cast("timestamp_ntz")).groupBy("load_month", "code").agg(
        F.max(newest_load()).alias("best"), F.count(F.lit(1)).alias("rows_kept")
    )
    path = f"{run_folder(spark, 'staged')}/data"
    # A code has one row a month, so no window is large.
    loads = Window.partitionBy("code").orderBy("load_month")
    placed = newest.select(
        "load_month", "code", "rows_kept", "best.*",
        F.lead("load_month").over(loads).alias("replaced_in"), F.lag("load_month").over(loads).isNull().alias("is_new"),
    )
    # Rows that one load writes and another replaces lie together, so that a load can store them as they are.
    staged = conform_products(
        placed, codes, also=["load_month", "rows_kept", "replaced_in", "is_new"], together=["load_month", "replaced_in"]
    )
    staged.write.partitionBy("load_month").parquet(path)
    staged = spark.read.schema(staged.schema).parquet(path)

    merged = staged.groupBy("load_month").agg(F.sum("rows_kept"), F.count(F.lit(1)), F.count_if("is_new")).collect()
    kept, log, stored = {label: counts for label, *counts in merged}, [], 0
    for label, mark, arrived in marks:
        rows, services, new = kept.get(label, (0, 0, 0))
        stored += new
        log.append((label, mark, arrived, rows, services - new, new, stored))
    return staged, log


def load_by_month(
    warehouse: Warehouse, arrivals: DataFrame, codes: DataFrame, table: str = "service_products", log: str = "monthly_loads"
) -> DataFrame:
    """Merge each month's deliveries into ``table``, one incremental load a month, and return the log of all loads.

    ``arrivals`` holds all deliveries so far. The table and its log change together, so a run that stops
    goes on with the first month that isn't loaded, and a later run adds only new months. If a month
    has more deliveries than it had when it was loaded, the loads are taken back to the month
    before it, and go on from there.

    Rows are stored apart by the load that will replace them. So a load writes only its own rows and drops
    the folders of those it replaces; rows stored by earlier runs are sorted into such folders once.
    """
    warehouse.create_if_missing(log, StructType.fromDDL(_MONTHLY_LOG))
    if fresh := not warehouse.exists(table):
        warehouse.commit(table, warehouse.spark.createDataFrame([], PRODUCT_SCHEMA), bucket_by=BUCKET_BY)
    staged, loads = stage_months(arrivals, codes)
    # The log has one row a month.
    done = sorted(map(tuple, warehouse.read(log).collect()))
    report = materialize(warehouse.spark.createDataFrame(loads, _MONTHLY_LOG).coalesce(1), "log")
    right = next((i for i, (a, b) in enumerate(zip(done, loads)) if a != b), min(len(done), len(loads)))
    labels = [load[0] for load in loads]

    def folder(months, replaced_by):
        """The number of the folder for rows written by the load that makes ``months`` loads, and replaced by a later one (0: none)."""
        return -1 - months * (len(loads) + 1) - replaced_by

    def written(rows: DataFrame | None, months: int, only: list[int] | None = None) -> None:
        state = {}
        if rows is not None:
            number = folder(months, F.coalesce(F.array_position(F.lit(labels), F.col("replaced_in")), F.lit(0)))
            placed = rows.select(*PRODUCT_COLUMNS, number.cast("int").alias(BUCKET))
            state = {table: warehouse.write(table, placed, only=only)}
        finished = report.where(F.col("load_month").isin(labels[:months]))
        warehouse.switch(state | {log: warehouse.write(log, finished)})
        warehouse.sweep()

    if right < len(done):
        before = staged.where(F.col("load_month") < done[right][0])
        written(latest_per_key(before, ["product_code"], [F.col("load_month")]).hint("rebalance", "replaced_in"), right)
    elif right < len(loads) and not fresh:
        coming = staged.where(F.col("load_month") >= labels[right]).groupBy("product_code").agg(F.min("load_month").alias("replaced_in"))
        written(warehouse.read(table).join(coming, "product_code", "left").hint("rebalance", "replaced_in"), right)
    for i in range(right, len(loads)):
        month = staged.where(F.col("load_month") == labels[i]) if loads[i][3] else None
        written(month, i + 1, [folder(earlier, i + 1) for earlier in range(right, i + 1)])
    return warehouse.read(log)


def product_monthly_loads(spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """What each month's incremental load of all service deliveries updated and inserted.

    With ``warehouse``, the loads go on from the table that earlier runs left there.
    """
    arrivals = read_table(spark, source_dir, "service_arrivals")
    return load_by_month(warehouse or Warehouse.for_run(spark, "monthly"), arrivals, read_table(spark, source_dir, "service_codes"))


def product_erp_code_suggestions(spark: SparkSession, source_dir: str) -> DataFrame:
    """ERP codes for master products whose own code the medicine lookup doesn't have, found by name.

    A code is suggested only if the name leads to no other.
    """
    lookup = read_table(spark, source_dir, "medicine_lookup").where(F.col("erp_code").isNotNull())
    lookup = lookup.select(zero_pad_right("erp_code", 6).alias("code"), F.upper(trim_spaces("product_name")).alias("name"))
    by_name = lookup.where(F.col("name").isNotNull() & F.col("code").rlike(r"\A[0-9]{6}\z")).distinct()
    by_name = by_name.groupBy("name").agg(F.count(F.lit(1)).alias("n"), F.min("code").alias("code"))
    products = read_table(spark, source_dir, "product_master").select("product_pk", "erp_code", "cleaned_name")
    known = lookup.select(F.col("code").alias("erp_code")).distinct()
    name = F.upper(trim_spaces("cleaned_name"))
    unknown = products.join(known, "erp_code", "left_anti").withColumn("name", F.when(~name.isin("", *SENTINEL_LABELS), name))
    return unknown.join(by_name, "name", "left").select(
        "product_pk", "erp_code", F.coalesce("n", F.lit(0)).cast("bigint").alias("candidate_count"),
        F.when(F.col("n") == 1, F.col("code")).alias("suggested_erp_code"),
    )


PRODUCT_ERP_CODE_SUGGESTIONS_SQL = """
WITH l AS (
  SELECT DISTINCT right('000000' || erp_code, 6) AS code, upper(trim(product_name, ' ')) AS name
  FROM medicine_lookup WHERE erp_code IS NOT NULL),
c AS (SELECT name, count(DISTINCT code) AS n, min(code) AS code FROM l
      WHERE regexp_full_match(code, '[0-9]{6}') GROUP BY name)
SELECT m.product_pk, m.erp_code, coalesce(c.n, 0) AS candidate_count,
       CASE WHEN c.n = 1 THEN c.code END AS suggested_erp_code
FROM product_master m LEFT JOIN c ON upper(trim(m.cleaned_name, ' ')) = c.name
  AND trim(m.cleaned_name, ' ') NOT IN ('', '-1', '-2', '-3', '-4')
WHERE m.erp_code IS NULL OR m.erp_code NOT IN (SELECT code FROM l)
"""
