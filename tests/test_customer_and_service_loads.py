"""Merged registrations, feeds with few columns, and monthly loads, on rows made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tablewright.operators.mutations import merge_into
from tablewright.plans.catalog import BUCKET_BY, MERGE_KEYS
from tablewright.plans.retail import identity_clusters, merge_registrations
from tablewright.plans.retail_loads import insert_named_columns
from tablewright.plans.services import load_by_month
from tablewright.session import materialize
from tablewright.sources.warehouse import Warehouse

CUSTOMERS = "customer_id long, customer_name string, contact_info string, address string, tax_id string, signup_date date"


def test_each_detail_comes_from_the_newest_registration_that_has_it(spark):
    rows = [
        (1, "Ana", "ana@example.test", "Old street", "111.111.111-11", dt.date(2020, 1, 1)),
        (2, "Ana B", " ANA@example.test", "  ", "N/A", dt.date(2021, 1, 1)),
        (3, "Ana C", None, None, "11111111111", None),
        (4, "Bo", "", None, None, None),
    ]
    customers = spark.createDataFrame(rows, CUSTOMERS)
    merged = {tuple(r) for r in merge_registrations(customers, identity_clusters(customers)).collect()}
    assert merged == {
        (1, 3, "Ana B", " ANA@example.test", "Old street", "11111111111", dt.date(2020, 1, 1)),
        (4, 1, "Bo", None, None, None, None),
    }


def test_a_feed_may_leave_out_columns_but_not_the_key(spark):
    wh = Warehouse.for_run(spark, "partial")
    wh.create_if_missing("people", spark.createDataFrame([], CUSTOMERS).schema)
    for batch in (spark.createDataFrame([("x",)], "address string"), spark.createDataFrame([(1, 2)], "customer_id long, age int")):
        with pytest.raises(ValueError):
            insert_named_columns(wh, "people", batch, ["customer_id"])
    assert wh.read("people").count() == 0
    insert_named_columns(wh, "people", spark.createDataFrame([("x", 1)], "address string, customer_id long"), ["customer_id"])
    wh.add_column("people", "note", "string")
    insert_named_columns(wh, "people", spark.createDataFrame([(2, "y")], "customer_id long, address string"), ["customer_id"])
    found = {tuple(r) for r in wh.read("people").select("customer_id", "address", "tax_id", "note").collect()}
    assert found == {(1, "x", None, None), (2, "y", None, None)}


def test_monthly_loads_go_on_from_the_table_left_before(spark):
    at = lambda *day: dt.datetime(*day, 12)
    arrivals = [
        (1, at(2023, 1, 5), "S1", "one", at(2023, 1, 4)),
        (2, at(2023, 1, 6), " S1", "uno", at(2023, 1, 5)),
        (3, at(2023, 1, 7), None, "none", at(2023, 1, 6)),
        (4, at(2023, 2, 1), "S2", "two", at(2023, 1, 5)),
        (5, at(2023, 2, 2), "S1", "late", at(2023, 1, 4)),
        (6, at(2023, 4, 2), "S1", "ein", at(2023, 4, 1)),
    ]
    names = "arrival_id long, received_at timestamp_ntz, service_code string, service_name string, loaded_at timestamp_ntz"
    arrivals = spark.createDataFrame(arrivals, names)
    codes = spark.createDataFrame([("s1", "123456789")], "service_code string, billing_code string")
    wh = Warehouse.for_run(spark, "monthly")
    assert load_by_month(wh, arrivals.where("arrival_id <= 3"), codes).count() == 1
    log = load_by_month(wh, arrivals, codes).orderBy("load_month").collect()
    assert [tuple(r) for r in log] == [
        ("2023-01", dt.date(1900, 1, 1), 3, 2, 0, 1, 1),
        ("2023-02", dt.date(2023, 1, 5), 2, 1, 0, 1, 2),
        ("2023-04", dt.date(2023, 1, 5), 1, 1, 1, 0, 2),
    ]
    stored = {(r["product_code"], r["product_name"], r["billing_code"]) for r in wh.read("service_products").collect()}
    assert stored == {("S1", "EIN", "123456789"), ("S2", "TWO", "-1")}


def test_a_month_that_has_grown_is_loaded_again(spark, monkeypatch):
    at = lambda *day: dt.datetime(*day, 12)
    arrivals = [
        (1, at(2023, 1, 5), "S1", "one", at(2023, 1, 4)),
        (2, at(2023, 2, 1), "S1", "two", at(2023, 1, 30)),
        (3, at(2023, 2, 2), "S3", "three", at(2023, 1, 10)),
        (4, at(2023, 3, 2), "S4", "four", at(2023, 3, 1)),
        (5, at(2023, 1, 31), "S2", "late", at(2023, 1, 20)),
    ]
    names = "arrival_id long, received_at timestamp_ntz, service_code string, service_name string, loaded_at timestamp_ntz"
    arrivals = spark.createDataFrame(arrivals, names)
    codes = spark.createDataFrame([], "service_code string, billing_code string")
    again, once = Warehouse.for_run(spark, "monthly"), Warehouse.for_run(spark, "monthly")
    load_by_month(again, arrivals.where("arrival_id < 5"), codes)
    switch, calls = Warehouse.switch, []

    def stopped(self, states):
        calls.append(states)
        if len(calls) == 3:
            raise KeyboardInterrupt
        switch(self, states)

    with monkeypatch.context() as patch:
        patch.setattr(Warehouse, "switch", stopped)
        with pytest.raises(KeyboardInterrupt):
            load_by_month(again, arrivals, codes)
    tables = []
    for wh in (again, once):
        log = sorted(map(tuple, load_by_month(wh, arrivals, codes).collect()))
        tables.append((log, sorted((r["product_code"], r["product_name"]) for r in wh.read("service_products").collect())))
    assert tables[0] == tables[1]
    # S3's delivery is older than S2's, which counts for January now.
    assert tables[0][1] == [("S1", "TWO"), ("S2", "LATE"), ("S4", "FOUR")] and tables[0][0][0][2:] == (2, 2, 0, 2, 2)


def test_a_monthly_load_writes_only_its_own_rows(spark, monkeypatch):
    # Made up for the test: 40 services delivered in January, of which one comes again each month.
    at = lambda month: dt.datetime(2023, month, 5, 12)
    rows = [(i, at(1), f"S{i}", "first", at(1)) for i in range(40)] + [(40 + m, at(m), f"S{m}", "again", at(m)) for m in range(2, 7)]
    arrivals = spark.createDataFrame(rows, "arrival_id long, received_at timestamp_ntz, service_code string, service_name string, loaded_at timestamp_ntz")
    codes = spark.createDataFrame([], "service_code string, billing_code string")
    wh, write, written, shuffled = Warehouse.for_run(spark, "monthly"), Warehouse.write, [], []

    def counted(self, table, rows, *args, **options):
        if table == "service_products":
            written.append(rows.count())
            shuffled.append("Exchange" in rows._jdf.queryExecution().executedPlan().toString())
        return write(self, table, rows, *args, **options)

    with monkeypatch.context() as patch:
        patch.setattr(Warehouse, "write", counted)
        load_by_month(wh, arrivals.where("received_at < '2023-05-01'"), codes)
        assert written == [0, 40, 1, 1, 1]
        # A later run sorts the stored rows once.
        log = load_by_month(wh, arrivals, codes)
        assert written == [0, 40, 1, 1, 1, 40, 1, 1]
        # Only that takes a shuffle; a month's rows are stored as they were staged.
        assert shuffled == [False] * 5 + [True] + [False] * 2
    assert [tuple(r)[4:] for r in log.orderBy("load_month").collect()] == [(0, 40, 40)] + [(1, 0, 40)] * 5
    names = lambda: sorted(r["product_name"] for r in wh.read("service_products").collect())
    assert names() == ["AGAIN"] * 5 + ["FIRST"] * 35
    # A merge of one row puts the table back into buckets and keeps all others.
    one = materialize(wh.read("service_products").where("product_code = 'S9'").withColumn("product_name", F.lit("MERGED")))
    for _ in range(2):
        state, counts = merge_into(wh, "service_products", one, MERGE_KEYS, BUCKET_BY)
        wh.switch({"service_products": state})
        assert counts["num_updated"] == 1 and names() == ["AGAIN"] * 5 + ["FIRST"] * 34 + ["MERGED"]
    assert len(wh.buckets_holding("service_products", one)) == 1
