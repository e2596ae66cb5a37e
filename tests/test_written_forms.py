"""Cases that a plain cast, pattern or commit would get wrong, with made-up values."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from tablewright.functions import contains_ignore_case, ilike_pattern, is_blank, load_timestamp
from tablewright.operators.mutations import BadBatch, coerce_batch
from tablewright.sources.tables import read_table
from tablewright.sources.warehouse import Warehouse
from tablewright.streaming import orders as order_streams
from tablewright.streaming import service_feed as feed_streams
from tests.compare import assert_same
from tests.conftest import duck


def test_only_the_percent_sign_is_special_in_matches(spark):
    rows = spark.createDataFrame([("a_b",), ("axb",), ("A\\B",)], "name string")
    names = lambda test: {r.name for r in rows.where(test).collect()}
    assert names(contains_ignore_case("name", "a_b")) == {"a_b"}
    assert names(ilike_pattern("name", "a\\b")) == {"A\\B"}
    assert names(ilike_pattern("name", "a%b")) == {"a_b", "axb", "A\\B"}


@pytest.mark.parametrize("number, day", [(" 7 ", "2023-08-01"), ("+8", "2023-08-01"), ("7", "2023"), ("7", "2023-08"), ("7\n", "2023-08-01")])
def test_text_in_another_form_fails_the_batch(spark, number, day):
    batch = spark.createDataFrame([(number, day)], "id string, day string")
    schema = spark.createDataFrame([], "id long, day date").schema
    with pytest.raises(BadBatch):
        coerce_batch(batch, schema)
    good = coerce_batch(spark.createDataFrame([("-7", "2023-08-01")], "id string, day string"), schema)
    assert tuple(good.first()) == (-7, dt.date(2023, 8, 1))


def test_blank_means_spaces_and_tabs_alone(spark):
    rows = spark.createDataFrame([(" \t",), (" \n",), ("",)], "v string")
    assert [r.b for r in rows.select(is_blank("v").alias("b")).collect()] == [True, False, False]


def test_the_run_clock_is_in_the_sessions_zone(spark):
    shown = load_timestamp(dt.datetime(2025, 1, 1, 6), -3).cast("string").alias("t")
    assert spark.range(1).select(shown).first().t == "2025-01-01 03:00:00"


@pytest.mark.parametrize("query, sql", [
    (feed_streams.service_feed_stream_dedup, feed_streams.SERVICE_FEED_STREAM_DEDUP_SQL),
    (order_streams.orders_stream_daily_totals, order_streams.ORDERS_STREAM_DAILY_TOTALS_SQL),
])
def test_streams_read_tables_that_are_folders(spark, sf_small, query, sql):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for table in ("service_feed", "purchase_orders"):
        read_table(spark, sf_small, table).repartition(3).write.parquet(f"{folder}/{table}.parquet")
    assert_same(query(spark, folder), duck(sf_small), sql)


def test_rows_put_twice_are_stored_once(spark):
    warehouse = Warehouse.for_run(spark, "test")
    rows = spark.createDataFrame([(1, None), (1, None), (2, "x")], "id long, reason string")
    warehouse.create_if_missing("rejected", rows.schema)
    warehouse.put("rejected", rows)
    warehouse.put("rejected", rows)
    assert warehouse.read("rejected").count() == 3
