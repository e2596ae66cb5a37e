"""Streaming jobs fed file by file, compared with their batch results, including restarts."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from tablewright.plans import catalog, retail_loads
from tablewright.sources.tables import read_table, table_path
from tablewright.sources.warehouse import Warehouse
from tablewright.streaming import orders as order_streams
from tablewright.streaming import service_feed as feed_streams
from tablewright.streaming.runner import folder_stream, run_available
from tests.compare import assert_same, spark_rows
from tests.conftest import duck


def _landing(spark, source_dir: str, table: str, parts: int, folder: str | None = None) -> str:
    """Copy a table into ``parts`` files (rows spread round-robin), as a landing folder."""
    folder = folder or tempfile.mkdtemp(prefix="run-landing-", dir="/tmp") + "/in"
    read_table(spark, source_dir, table).repartition(parts).write.mode("append").parquet(folder)
    return folder


def _stream(spark, folder, source_dir, table):
    return folder_stream(spark, folder, table_path(source_dir, table), max_files_per_trigger=1)


def test_dedup_across_batches_and_restart(spark, sf_small):
    feed = read_table(spark, sf_small, "service_feed")
    halves = feed.randomSplit([0.5, 0.5], seed=7)
    base = tempfile.mkdtemp(prefix="run-dedup-", dir="/tmp")
    folder, sink, ck = f"{base}/in", f"{base}/sink", f"{base}/ck"
    halves[0].repartition(3).write.parquet(folder)
    run_available(feed_streams.dedup_feed(_stream(spark, folder, sf_small, "service_feed")), "t",
                  sink=sink, checkpoint=ck)
    halves[1].repartition(3).write.mode("append").parquet(folder)
    out = run_available(feed_streams.dedup_feed(_stream(spark, folder, sf_small, "service_feed")), "t",
                        sink=sink, checkpoint=ck)
    assert_same(out, duck(sf_small), feed_streams.SERVICE_FEED_STREAM_DEDUP_SQL)
    again = run_available(feed_streams.dedup_feed(_stream(spark, folder, sf_small, "service_feed")), "t",
                          sink=sink, checkpoint=ck)
    assert again.count() == out.count()


def test_latest_matches_batch(spark, sf_small):
    folder = _landing(spark, sf_small, "service_feed", 4)
    wh = Warehouse.for_run(spark, "test")
    out = feed_streams.maintain_latest(_stream(spark, folder, sf_small, "service_feed"), wh)
    assert_same(out, duck(sf_small), feed_streams.SERVICE_FEED_STREAM_LATEST_SQL)


def test_stream_upsert_equals_batch_upsert(spark, sf_small):
    folder = _landing(spark, sf_small, "service_feed", 4)
    wh = Warehouse.for_run(spark, "test")
    wh.attach("product_target", table_path(sf_small, "product_target"))
    out = feed_streams.stream_service_upsert(
        spark, _stream(spark, folder, sf_small, "service_feed"), read_table(spark, sf_small, "service_codes"), wh
    )
    assert_same(out, duck(sf_small), catalog.PRODUCT_UPSERT_SQL)


def test_daily_totals_with_restart(spark, sf_small):
    base = tempfile.mkdtemp(prefix="run-daily-", dir="/tmp")
    folder, ck = f"{base}/in", f"{base}/ck"
    orders = read_table(spark, sf_small, "purchase_orders")
    first, second = orders.randomSplit([0.6, 0.4], seed=3)
    wh = Warehouse.for_run(spark, "test")
    first.repartition(2).write.parquet(folder)
    order_streams.maintain_daily_totals(_stream(spark, folder, sf_small, "purchase_orders"), wh, checkpoint=ck)
    # Copies of already-seen orders arrive again in the second part.
    second.unionByName(first.limit(50)).repartition(2).write.mode("append").parquet(folder)
    out = order_streams.maintain_daily_totals(_stream(spark, folder, sf_small, "purchase_orders"), wh, checkpoint=ck)
    assert_same(out, duck(sf_small), order_streams.ORDERS_STREAM_DAILY_TOTALS_SQL)


def test_quarantine_stream_equals_batch_validation(spark, sf_small):
    base = tempfile.mkdtemp(prefix="run-routed-", dir="/tmp")
    folder, ck = f"{base}/in", f"{base}/ck"
    customers = read_table(spark, sf_small, "shop_customers")
    first, second = read_table(spark, sf_small, "purchase_orders").randomSplit([0.6, 0.4], seed=3)
    wh = Warehouse.for_run(spark, "test")
    route = lambda: order_streams.route_stream(_stream(spark, folder, sf_small, "purchase_orders"), customers, wh, checkpoint=ck)
    first.repartition(2).write.parquet(folder)
    route()
    # Copies of already-seen orders arrive again in the second part.
    second.unionByName(first.limit(50)).repartition(2).write.mode("append").parquet(folder)
    assert_same(route(), duck(sf_small), retail_loads.ORDER_VALIDATION_QUARANTINE_SQL)
    # As after a stop between the tables' change and the stream's own note of it: the last batch comes again.
    last = max(map(int, (n for n in os.listdir(f"{ck}/commits") if n.isdigit())))
    for name in (str(last), f".{last}.crc"):
        if os.path.exists(f"{ck}/commits/{name}"):
            os.remove(f"{ck}/commits/{name}")
    assert_same(route(), duck(sf_small), retail_loads.ORDER_VALIDATION_QUARANTINE_SQL)


def test_hourly_watermark_drops_late_rows(spark):
    # Made-up feed rows: three on-time hours, then a row far behind the watermark.
    start = dt.datetime(2024, 3, 1, 8, 0)
    on_time = [("S1", "A", start + dt.timedelta(minutes=20 * i)) for i in range(12)]
    late = [("S2", "B", start + dt.timedelta(minutes=5))]
    schema = "service_code string, service_name string, loaded_at timestamp_ntz"
    base = tempfile.mkdtemp(prefix="run-hourly-", dir="/tmp")
    spark.createDataFrame(on_time, schema).coalesce(1).write.parquet(f"{base}/in")
    stream = folder_stream(spark, f"{base}/in", f"{base}/in", max_files_per_trigger=1)
    first = run_available(feed_streams.hourly_loads(stream, "30 minutes"), "t",
                          sink=f"{base}/sink", checkpoint=f"{base}/ck")
    spark.createDataFrame(late, schema).coalesce(1).write.mode("append").parquet(f"{base}/in")
    stream = folder_stream(spark, f"{base}/in", f"{base}/in", max_files_per_trigger=1)
    out = run_available(feed_streams.hourly_loads(stream, "30 minutes"), "t",
                        sink=f"{base}/sink", checkpoint=f"{base}/ck")
    got = {r["hour_start"]: r["loads"] for r in out.collect()}
    # Watermark = 11:40 - 30 min = 11:10: hours 08, 09 and 10 are closed, 11 is still open.
    assert got == {start: 3, start + dt.timedelta(hours=1): 3, start + dt.timedelta(hours=2): 3}
    assert first.count() == 3
