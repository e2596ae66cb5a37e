"""Repeated maintenance runs, runs that stop, and erased people, on rows made up for the tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from tablewright.operators.constraints import KeyViolation
from tablewright.plans.catalog import LOOKUP_ATTRIBUTES, MASTER_COLUMNS
from tablewright.plans.maintenance import ORDER_SCHEMA, compare_states, erase_people, maintain_tables, start_tables
from tablewright.plans.retail import quantile_scores
from tablewright.plans.retail_loads import load_gold_orders
from tablewright.sources.warehouse import Warehouse

CUSTOMERS = "customer_id long, customer_name string, contact_info string, address string, tax_id string, signup_date date"
DAY = dt.date(2024, 1, 1)


def _orders(spark, *rows):
    """Orders given as (order id, status, total, customer id)."""
    return spark.createDataFrame([(i, DAY, status, Decimal(total), customer, DAY) for i, status, total, customer in rows], ORDER_SCHEMA)


def _deliveries(spark):
    master = spark.createDataFrame([("p1",) + ("x",) * 11], ", ".join(f"{c} string" for c in MASTER_COLUMNS))
    lookup = spark.createDataFrame([], ", ".join(f"{c} string" for c in ["erp_code", *LOOKUP_ATTRIBUTES]))
    return spark.createDataFrame([(1,)], "supplier_id int"), master, lookup


def test_a_stopped_run_goes_on_with_its_first_unfinished_step(spark, monkeypatch):
    orders = _orders(spark, (1, "Pending", 500, 1), (1, "Pending", 500, 1), (2, "Shipped", 10, None), (3, None, 900, 8))
    wh = Warehouse.for_run(spark, "maintenance")
    suppliers = spark.createDataFrame([(1, "a"), (451, "b")], "supplier_id int, supplier_name string")
    start_tables(wh, spark.createDataFrame([(1, "Ana", None, None, None, None), (2, "Bo", None, None, None, None)], CUSTOMERS), suppliers)
    switch, calls = Warehouse.switch, []

    def stopped(self, states):
        calls.append(states)
        if len(calls) == 3:
            raise KeyboardInterrupt
        switch(self, states)

    with monkeypatch.context() as patch:
        patch.setattr(Warehouse, "switch", stopped)
        with pytest.raises(KeyboardInterrupt):
            maintain_tables(wh, 1, orders, *_deliveries(spark))
    assert wh.read("maintenance_log").count() == 2 and wh.read("orders").where("status = 'Pending'").count() == 1
    maintain_tables(wh, 1, orders, *_deliveries(spark))
    log = maintain_tables(wh, 2, orders.unionByName(_orders(spark, (4, "Pending", 1, 2))), *_deliveries(spark))
    assert sorted(map(tuple, log.collect())) == [
        (1, 1, "orders", 0, 3, 0, 0, 3), (1, 2, "gold_orders", 0, 1, 0, 0, 1), (1, 3, "orders", 3, 0, 0, 1, 3),
        (1, 4, "customers", 2, 0, 0, 1, 2), (1, 5, "suppliers", 2, 0, 1, 0, 1), (1, 6, "product_dimension", 0, 1, 0, 0, 1),
        (2, 1, "orders", 3, 1, 0, 0, 4), (2, 2, "gold_orders", 1, 0, 0, 1, 1), (2, 3, "orders", 4, 0, 0, 1, 4),
        (2, 4, "customers", 2, 0, 0, 0, 2), (2, 5, "suppliers", 1, 0, 0, 0, 1), (2, 6, "product_dimension", 1, 0, 0, 0, 1),
    ]
    products, master, lookup = _deliveries(spark)
    with pytest.raises(KeyViolation):
        maintain_tables(wh, 3, orders, products, master.unionByName(master), lookup)
    assert wh.read("product_dimension").count() == 1


def test_an_append_leaves_stored_orders_as_they_are(spark):
    orders = lambda ids, status: _orders(spark, *[(i, status, 5, 1) for i in ids for _ in range(2)])
    wh = Warehouse.for_run(spark, "maintenance")
    start_tables(wh, spark.createDataFrame([(1, "Ana", None, None, None, None)], CUSTOMERS), spark.createDataFrame([(1, "a")], "supplier_id int, supplier_name string"))
    first = orders(range(40), "Pending")
    maintain_tables(wh, 1, first, *_deliveries(spark))
    stored = set(wh.read("orders").inputFiles())
    second = first.unionByName(orders(range(40, 80), "Shipped"))
    log = maintain_tables(wh, 2, second, *_deliveries(spark))
    assert stored < set(wh.read("orders").inputFiles())
    assert [tuple(r)[3:] for r in log.where("run_no = 2 and table_name = 'orders'").orderBy("step_no").collect()] == [(40, 40, 0, 0, 80), (80, 0, 0, 0, 80)]
    with pytest.raises(KeyViolation):
        maintain_tables(wh, 3, orders([None, 80], "Shipped"), *_deliveries(spark))
    log = maintain_tables(wh, 3, second.unionByName(orders([80], "Pending")), *_deliveries(spark))
    assert [tuple(r)[3:] for r in log.where("run_no = 3 and table_name = 'orders'").orderBy("step_no").collect()] == [(80, 1, 0, 0, 81), (81, 0, 0, 1, 81)]
    assert sorted(r["order_id"] for r in wh.read("orders").where("status = 'Shipped'").collect()) == list(range(81))


def test_states_are_compared_by_key(spark):
    before = spark.createDataFrame([(1, "a", 1), (2, None, 1), (3, "c", 1)], "id int, v string, at int")
    after = spark.createDataFrame([(1, "a", 2), (2, "b", 1), (4, None, 1), (4, None, 1), (None, "x", 1)], "id int, v string, at int")
    assert compare_states(before, after, "id", ("at",)) == {"added": 2, "removed": 1, "changed": 1, "invalid": 2}
    assert compare_states(before, after, "id", sized=True)["rows_before"] == 3
    assert compare_states(before.limit(0), after, "id", sized=True)["rows_before"] == 0
    assert compare_states(before.limit(0), before.limit(0), "id") == {"added": 0, "removed": 0, "changed": 0, "invalid": 0}


def test_a_whole_person_is_erased_and_orders_stay(spark):
    people = [
        (1, "Ana", "ana@example.test", None, "111", None), (2, "Ana B", "ANA@example.test ", None, None, None),
        (3, "A", None, None, "1-11", None), (4, "Bo", None, None, None, None), (5, "Cy", "", None, "", None),
    ]
    wh = Warehouse.for_run(spark, "erasure")
    wh.commit("shop_customers", spark.createDataFrame(people, CUSTOMERS))
    wh.commit("purchase_orders", _orders(spark, (1, "x", 500, 2), (1, "x", 500, 2), (2, None, 5, 3), (3, "x", 700, 4), (4, "x", 900, None), (5, "x", 1, 9)))
    load_gold_orders(wh, wh.read("purchase_orders"), wh.read("shop_customers"))
    requests = spark.createDataFrame([(3,), (3,), (5,), (77,), (None,)], "customer_id long")
    expected = [(1, 1, 3, 2, 1), (5, 1, 1, 0, 0)]
    for _ in range(2):
        assert sorted(map(tuple, erase_people(wh, requests).collect())) == expected
        assert [r["customer_id"] for r in wh.read("shop_customers").collect()] == [4]
        kept = wh.read("purchase_orders").select("order_id", "order_total", "customer_id")
        assert sorted(map(str, map(tuple, kept.collect()))) == sorted(map(str, [
            (1, Decimal("500.00"), None), (1, Decimal("500.00"), None), (2, Decimal("5.00"), None),
            (3, Decimal("700.00"), 4), (4, Decimal("900.00"), None), (5, Decimal("1.00"), 9),
        ]))
        gold = wh.read("gold_orders").select("gold_order_id", "gold_customer_id")
        assert {tuple(r) for r in gold.collect()} == {(1, None), (3, 4), (4, None)}


@pytest.mark.parametrize("values", [[], [7], [1, 1, 1, 1, 9], [3, 1, 2, 2, 5, 8, 8, 8, 9, 4, 4, 0]])
def test_scores_follow_the_share_of_smaller_values(spark, values):
    rows = spark.createDataFrame(list(enumerate(values)), "id int, v int")
    found = {r["v"]: r["score"] for r in quantile_scores(rows, "id", {"score": "v"}).collect()}
    assert found == {v: 1 + 5 * sum(w < v for w in values) // len(values) for v in values}
