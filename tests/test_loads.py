"""Maintenance jobs against their SQL statements, and the laws they promise."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tablewright.operators import mutations
from tablewright.plans import catalog, retail_loads
from tablewright.sources.tables import read_table, table_path
from tablewright.sources.warehouse import Warehouse
from tests.compare import assert_same, spark_rows
from tests.conftest import duck

JOBS = [
    (retail_loads.gold_orders_load, retail_loads.GOLD_ORDERS_LOAD_SQL),
    (retail_loads.gold_orders_refresh, retail_loads.GOLD_ORDERS_REFRESH_SQL),
    (retail_loads.customer_column_add, retail_loads.CUSTOMER_COLUMN_ADD_SQL),
    (retail_loads.customer_key_check, retail_loads.CUSTOMER_KEY_CHECK_SQL),
    (retail_loads.customer_contact_update, retail_loads.CUSTOMER_CONTACT_UPDATE_SQL),
    (retail_loads.order_status_update, retail_loads.ORDER_STATUS_UPDATE_SQL),
    (retail_loads.order_validation_quarantine, retail_loads.ORDER_VALIDATION_QUARANTINE_SQL),
    (retail_loads.order_customer_reference_check, retail_loads.ORDER_CUSTOMER_REFERENCE_CHECK_SQL),
    (retail_loads.product_reference_check, retail_loads.PRODUCT_REFERENCE_CHECK_SQL),
    (retail_loads.referential_orphan_report, retail_loads.REFERENTIAL_ORPHAN_REPORT_SQL),
    (retail_loads.supplier_country_delete, retail_loads.SUPPLIER_COUNTRY_DELETE_SQL),
    (retail_loads.supplier_id_range_delete, retail_loads.SUPPLIER_ID_RANGE_DELETE_SQL),
]


@pytest.mark.parametrize("which", ["sf_mid", "odd_dir"])
@pytest.mark.parametrize("job,sql", JOBS, ids=[j[0].__name__ for j in JOBS])
def test_job_matches_sql(spark, request, which, job, sql):
    folder = request.getfixturevalue(which)
    assert_same(job(spark, folder), duck(folder), sql)


def test_gold_refresh_twice_equals_once(spark, sf_small):
    wh = Warehouse.for_run(spark, "test")
    orders = read_table(spark, sf_small, "purchase_orders")
    customers = read_table(spark, sf_small, "shop_customers")
    once = sorted(spark_rows(retail_loads.refresh_gold_orders(wh, orders, customers)))
    twice = sorted(spark_rows(retail_loads.refresh_gold_orders(wh, orders, customers)))
    assert once == twice and len(once) > 0


def test_gold_load_refuses_stored_keys(spark, sf_small):
    wh = Warehouse.for_run(spark, "test")
    orders = read_table(spark, sf_small, "purchase_orders")
    customers = read_table(spark, sf_small, "shop_customers")
    first = retail_loads.load_gold_orders(wh, orders, customers).count()
    with pytest.raises(ValueError):
        retail_loads.load_gold_orders(wh, orders, customers)
    assert wh.read("gold_orders").count() == first


def test_upsert_twice_equals_once(spark, sf_small):
    wh = Warehouse.for_run(spark, "test")
    wh.attach("product_target", table_path(sf_small, "product_target"))
    feed = read_table(spark, sf_small, "service_feed")
    codes = read_table(spark, sf_small, "service_codes")
    first = catalog.load_service_products(wh, feed, codes)
    once = sorted(spark_rows(first.state), key=repr)
    second = catalog.load_service_products(wh, feed, codes)
    assert sorted(spark_rows(second.state), key=repr) == once
    counts = second.metrics.collect()[0]
    assert counts["num_inserted"] == 0


def test_upsert_leaves_other_origins(spark, sf_small):
    target = read_table(spark, sf_small, "product_target")
    after = catalog.product_upsert(spark, sf_small)
    def others(df):
        return sorted(spark_rows(df.where(F.col("origin").isNull() | (F.col("origin") != "SVC"))), key=repr)

    assert others(after) == others(target)


def _places(spark, wh, table):
    """The folder of each bucket."""
    files = spark.table(wh.qualified(table)).select("hash_bucket", F.regexp_replace(F.input_file_name(), "/[^/]*$", "")).distinct()
    return dict(map(tuple, files.collect()))


def test_second_load_rewrites_only_its_origin(spark, sf_small):
    wh = Warehouse.for_run(spark, "test")
    wh.attach("product_target", table_path(sf_small, "product_target"))
    feed = read_table(spark, sf_small, "service_feed")
    codes = read_table(spark, sf_small, "service_codes")
    first = sorted(spark_rows(catalog.load_service_products(wh, feed, codes).state), key=repr)
    origins = dict(map(tuple, spark.table(wh.qualified("product_target")).select("hash_bucket", "origin").distinct().collect()))
    before = _places(spark, wh, "product_target")
    second = sorted(spark_rows(catalog.load_service_products(wh, feed, codes).state), key=repr)
    after = _places(spark, wh, "product_target")
    assert first == second and set(origins.values()) == {"SVC", "LAB", "PHARMA", "SUPPLY"}
    assert any(after[b] != before[b] for b in before)
    assert all(after[b] == before[b] for b in before if origins[b] != "SVC")


def test_a_small_load_leaves_other_buckets_and_empty_origins(spark, sf_small):
    wh = Warehouse.for_run(spark, "test")
    target = read_table(spark, sf_small, "product_target")
    # Made up for the test: rows whose origin is empty or missing.
    changed = F.when(F.col("origin") == "LAB", "").when(F.col("origin") != "SUPPLY", F.col("origin"))
    wh.commit("product_target", target.withColumn("origin", changed))
    feed = read_table(spark, sf_small, "service_feed")
    codes = read_table(spark, sf_small, "service_codes")
    catalog.load_service_products(wh, feed, codes)
    before, rows = _places(spark, wh, "product_target"), wh.read("product_target").count()
    few = [r[0] for r in feed.select("service_code").dropna().distinct().orderBy("service_code").limit(3).collect()]
    counts = catalog.load_service_products(wh, feed.where(F.col("service_code").isin(few)), codes).metrics.first()
    after = _places(spark, wh, "product_target")
    assert 1 <= sum(after[b] != before[b] for b in before) <= 3 and counts["num_updated"] >= 1
    assert wh.read("product_target").count() == rows
    kept = {r["origin"]: r["count"] for r in wh.read("product_target").groupBy("origin").count().collect()}
    raw = {r["origin"]: r["count"] for r in target.groupBy("origin").count().collect()}
    assert (kept[""], kept[None], kept["PHARMA"]) == (raw["LAB"], raw["SUPPLY"], raw["PHARMA"])
    none = catalog.load_service_products(wh, feed.limit(0), codes).metrics.first()
    assert none["num_affected_rows"] == 0 and _places(spark, wh, "product_target") == after


def test_changing_one_customer_rewrites_one_bucket(spark, sf_small):
    wh = Warehouse.for_run(spark, "test")
    wh.attach("shop_customers", table_path(sf_small, "shop_customers"))
    ids = [r[0] for r in wh.read("shop_customers").select("customer_id").orderBy("customer_id").limit(2).collect()]
    retail_loads.update_customer_contact(wh, ids[0], "a@example.test", "here")
    before = _places(spark, wh, "shop_customers")
    out = retail_loads.update_customer_contact(wh, ids[1], "b@example.test", "there")
    after = _places(spark, wh, "shop_customers")
    assert sum(after[b] != before[b] for b in before) == 1
    found = {r["customer_id"]: r["address"] for r in out.collect()}
    assert (found[ids[0]], found[ids[1]], len(found)) == ("here", "there", read_table(spark, sf_small, "shop_customers").count())
    retail_loads.update_customer_contact(wh, -1, "c@example.test", "nowhere")
    assert _places(spark, wh, "shop_customers") == after


def test_a_large_order_batch_is_merged_in_small_tasks(spark, monkeypatch):
    dealt, merge_changes = [], mutations.merge_changes
    monkeypatch.setattr(mutations, "ROWS_A_TASK", 100)
    monkeypatch.setattr(mutations, "SMALL_SOURCE", 100)
    monkeypatch.setattr(mutations, "merge_changes", lambda *a, **k: dealt.append(k["tasks"]) or merge_changes(*a, **k))
    order = "id as order_id, date'2024-01-01' as order_date, '{}' as status, 5.00bd as order_total, id as customer_id, cast(null as date) as est_ship_date"
    wh = Warehouse.for_run(spark, "test")
    wh.commit("purchase_orders", spark.range(1000).selectExpr(*order.format("Pending").split(", ")))
    result = retail_loads.merge_order_batch(wh, spark.range(900, 1200).selectExpr(*order.format("Delivered").split(", ")))
    assert dealt == [13] and tuple(result.metrics.first()) == (300, 100, 0, 200)
    assert dict(map(tuple, result.state.groupBy("status").count().collect())) == {"Pending": 900, "Delivered": 300}


def test_refreshes_leave_a_set_number_of_old_copies(spark, sf_small):
    wh = Warehouse.for_run(spark, "test")
    orders = read_table(spark, sf_small, "purchase_orders")
    customers = read_table(spark, sf_small, "shop_customers")
    for _ in range(5):
        rows = retail_loads.refresh_gold_orders(wh, orders, customers).count()
        wh.sweep(keep=1)
    assert len(os.listdir(f"{wh.location.removeprefix('file:')}/gold_orders")) == 2
    assert wh.read("gold_orders").count() == rows > 0


def test_named_jobs_build_on_a_lasting_warehouse(spark, sf_small):
    wh = Warehouse.for_run(spark, "test")
    shipped = retail_loads.order_status_update(spark, sf_small, warehouse=wh).where("status = 'Shipped'").count()
    delivered = retail_loads.order_status_update(spark, sf_small, "Shipped", "Delivered", warehouse=wh)
    assert delivered.where("status = 'Shipped'").count() == 0 and shipped > 0
    assert delivered.where("status = 'Delivered'").count() >= shipped
    retail_loads.customer_contact_update(spark, sf_small, contact="a@example.test", warehouse=wh)
    retail_loads.customer_column_add(spark, sf_small, warehouse=wh)
    customers = wh.read("shop_customers")
    assert customers.where("contact_info = 'a@example.test' and loyalty_note is null").count() == 1
    first = catalog.product_dimension_refresh(spark, sf_small, warehouse=wh).count()
    sizes = {r["table_name"]: r["row_count"] for r in catalog.catalog_load_run(spark, sf_small, warehouse=wh).collect()}
    assert sizes["product_dimension"] == first
    assert catalog.catalog_load_run(spark, sf_small, warehouse=wh).where("table_name = 'product_target'").first()["row_count"] == sizes["product_target"]
