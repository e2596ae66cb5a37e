"""Structured Streaming jobs over the service feed.

Each job reads the feed as a file stream, keeps its state in the stream's
checkpoint (so a restart resumes where it stopped), and writes to a sink
with exactly-once results: the Parquet file sink, or a ``foreachBatch``
that commits an idempotent next state of a warehouse table (replaying a
micro-batch writes the same state again).

The number of state partitions is fixed by ``spark.sql.shuffle.partitions``
when a query first starts; size it for the cluster before the first run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions import trim_spaces
from tablewright.operators.mutations import merge_into, require_mergeable_source
from tablewright.plans.catalog import (
    BUCKET_BY,
    MERGE_KEYS,
    PRODUCT_COLUMNS,
    SERVICE_ORIGIN,
    conform_products,
    feed_rows,
    newest_load,
)
from tablewright.sources.tables import read_table, table_path
from tablewright.sources.warehouse import Warehouse
from tablewright.streaming.runner import require_table_of, run_available, table_stream

FEED = "service_feed"


def dedup_feed(stream: DataFrame) -> DataFrame:
    """Each distinct feed row once, however far apart its copies arrive (NULLs equal).

    The state holds every distinct row seen, which exactness requires; a
    watermark would bound it but let late copies through again.
    """
    return stream.dropDuplicates(["service_code", "service_name", "loaded_at"])


def service_feed_stream_dedup(spark: SparkSession, source_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Distinct feed rows, passed on exactly once to a Parquet sink."""
    stream = table_stream(spark, source_dir, FEED, max_files_per_trigger)
    return run_available(dedup_feed(stream), "feed-dedup")


def latest_by_code(stream: DataFrame) -> DataFrame:
    """Per space-trimmed code, the newest load seen so far and its name.

    The greatest (instant, name) pair per code is a streaming aggregate, so
    arrival order does not change the result and late rows are handled.
    """
    rows = stream.where(F.col("service_code").isNotNull()).select(
        trim_spaces("service_code").alias("service_code"), "loaded_at", "service_name"
    )
    best = F.max(F.struct(F.col("loaded_at"), F.col("service_name")))
    return rows.groupBy("service_code").agg(best.alias("b")).select(
        "service_code", F.col("b.service_name").alias("service_name"), F.col("b.loaded_at").alias("loaded_at")
    )


def maintain_latest(
    stream: DataFrame, warehouse: Warehouse, table: str = "service_latest", checkpoint: str | None = None
) -> DataFrame:
    """Keep ``table`` equal to the newest load per trimmed code seen on ``stream``.

    Each micro-batch carries the codes whose newest row changed; they replace
    their old rows in one commit. A replayed batch writes the same rows.
    """
    latest = latest_by_code(stream)
    require_table_of(checkpoint, warehouse, table)
    warehouse.create_if_missing(table, latest.schema)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        current = warehouse.read(table)
        unchanged = current.join(batch.select("service_code"), "service_code", "left_anti")
        warehouse.commit(table, unchanged.unionByName(batch))
        batch.unpersist()

    run_available(latest, "feed-latest", foreach_batch=write, output_mode="update", checkpoint=checkpoint)
    return warehouse.read(table)


def service_feed_stream_latest(spark: SparkSession, source_dir: str, max_files_per_trigger: int | None = None,
                               warehouse: Warehouse | None = None, checkpoint: str | None = None) -> DataFrame:
    """The newest load per trimmed service code, kept current in a warehouse table.

    Give the same ``warehouse`` and ``checkpoint`` again to go on from where a run stopped.
    """
    stream = table_stream(spark, source_dir, FEED, max_files_per_trigger)
    return maintain_latest(stream, warehouse or Warehouse.for_run(spark, "feed-latest"), checkpoint=checkpoint)


def staged_updates(stream: DataFrame) -> DataFrame:
    """Per trimmed code, the row a service load keeps (same choice as the batch staging)."""
    rows = feed_rows(stream)
    return rows.groupBy("code").agg(F.max(newest_load()).alias("best")).select("code", "best.*")


def stream_service_upsert(
    spark: SparkSession,
    stream: DataFrame,
    codes: DataFrame,
    warehouse: Warehouse,
    table: str = "product_target",
    origin: str = SERVICE_ORIGIN,
    checkpoint: str | None = None,
) -> DataFrame:
    """Merge staged products into ``table`` micro-batch by micro-batch.

    The streaming aggregate holds each code's newest row, so a late feed row
    older than one already applied never replaces it. Each micro-batch's
    changed codes are conformed (billing codes from the static ``codes``
    table), checked for key violations and merged; replaying a batch merges
    the same values again and changes nothing.
    """
    require_table_of(checkpoint, warehouse, table)
    updates = staged_updates(stream)

    def write(batch: DataFrame, batch_id: int) -> None:
        staged = conform_products(batch, codes, origin).persist()
        require_mergeable_source(staged, MERGE_KEYS)
        state, _ = merge_into(warehouse, table, staged, MERGE_KEYS, BUCKET_BY)
        warehouse.switch({table: state})
        staged.unpersist()

    run_available(updates, "feed-upsert", foreach_batch=write, output_mode="update", checkpoint=checkpoint)
    return warehouse.read(table).select(*PRODUCT_COLUMNS)


def service_feed_stream_upsert(spark: SparkSession, source_dir: str, max_files_per_trigger: int | None = None,
                               warehouse: Warehouse | None = None, checkpoint: str | None = None) -> DataFrame:
    """``product_target`` after streaming the whole feed into it.

    Give the same ``warehouse`` and ``checkpoint`` again to go on from where a run stopped.
    """
    wh = warehouse or Warehouse.for_run(spark, "feed-upsert")
    wh.attach("product_target", table_path(source_dir, "product_target"))
    stream = table_stream(spark, source_dir, FEED, max_files_per_trigger)
    return stream_service_upsert(spark, stream, read_table(spark, source_dir, "service_codes"), wh, checkpoint=checkpoint)


def hourly_loads(stream: DataFrame, lateness: str = "2 hours") -> DataFrame:
    """Feed loads per hour of load time; an hour closes once the watermark passes it.

    Rows arriving after their hour has closed (older than the newest instant
    seen minus ``lateness``) are dropped, which bounds the state to the open
    hours. Rows without an instant are not counted.
    """
    timed = stream.where(F.col("loaded_at").isNotNull()).withColumn("event_time", F.col("loaded_at").cast("timestamp"))
    counted = timed.withWatermark("event_time", lateness).groupBy(F.window("event_time", "1 hour")).agg(
        F.count(F.lit(1)).alias("loads")
    )
    return counted.select(
        F.col("window.start").cast("timestamp_ntz").alias("hour_start"),
        F.col("window.end").cast("timestamp_ntz").alias("hour_end"),
        "loads",
    )


def service_feed_stream_hourly_watermarked(
    spark: SparkSession, source_dir: str, lateness: str = "2 hours", max_files_per_trigger: int | None = None
) -> DataFrame:
    """Closed hours of feed loads with their counts, written once each to a Parquet sink."""
    stream = table_stream(spark, source_dir, FEED, max_files_per_trigger)
    return run_available(hourly_loads(stream, lateness), "feed-hourly")


SERVICE_FEED_STREAM_DEDUP_SQL = "SELECT DISTINCT service_code, service_name, loaded_at FROM service_feed"

SERVICE_FEED_STREAM_LATEST_SQL = """
SELECT service_code, service_name, loaded_at FROM (
  SELECT trim(service_code, ' ') AS service_code, service_name, loaded_at,
         row_number() OVER (PARTITION BY trim(service_code, ' ')
                            ORDER BY loaded_at DESC NULLS LAST, service_name DESC NULLS LAST) AS rn
  FROM service_feed WHERE service_code IS NOT NULL) WHERE rn = 1
"""
