"""Approximate, graph and model jobs checked against exact brute-force answers."""

from __future__ import annotations

import math
import datetime as dt
import random

import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from tablewright.operators.modeling import cancellation_features, held_out_auc, split_by_key, train_cancellation_model
from tablewright.plans import catalog, retail
from tests.conftest import duck
from tests.test_operators import _brute_components


@pytest.mark.parametrize("which", ["sf_mid", "odd_dir"])
def test_distinct_customers_by_month_within_5_percent(spark, request, which):
    folder = request.getfixturevalue(which)
    exact = dict(duck(folder).execute(
        "SELECT strftime(order_date, '%Y-%m'), count(DISTINCT customer_id) FROM purchase_orders GROUP BY 1"
    ).fetchall())
    got = {r.month: r.approx_customers for r in retail.approx_distinct_customers_by_month(spark, folder).collect()}
    assert set(got) == set(exact)
    for m, n in exact.items():
        assert abs(got[m] - n) <= 0.05 * n, (m, got[m], n)


@pytest.mark.parametrize("which", ["sf_mid", "odd_dir"])
def test_order_total_quantiles_within_2_percent(spark, request, which):
    folder = request.getfixturevalue(which)
    groups = {}
    for status, total in duck(folder).execute(
        "SELECT status, CAST(order_total AS DOUBLE) FROM (SELECT DISTINCT * FROM purchase_orders) "
        "WHERE order_total IS NOT NULL AND status IS NOT NULL"
    ).fetchall():
        groups.setdefault(status, []).append(total)
    got = {r.status: r for r in retail.approx_order_total_quantiles(spark, folder).collect()}
    assert set(got) == set(groups)
    for status, values in groups.items():
        values.sort()
        for q, col in [(0.5, "p50_total"), (0.9, "p90_total"), (0.99, "p99_total")]:
            exact = values[max(0, math.ceil(q * len(values)) - 1)]
            assert abs(got[status][col] - exact) <= 0.02 * abs(exact) + 1e-9, (status, q, got[status][col], exact)


@pytest.mark.parametrize("which", ["sf_mid", "odd_dir"])
def test_heavy_service_codes_bounds(spark, request, which):
    folder = request.getfixturevalue(which)
    con = duck(folder)
    n = con.execute("SELECT count(*) FROM service_feed").fetchone()[0]
    exact = dict(con.execute(
        "SELECT upper(trim(service_code, ' ')), count(*) FROM service_feed WHERE service_code IS NOT NULL GROUP BY 1"
    ).fetchall())
    got = {r.service_code: r.approx_rows for r in catalog.approx_heavy_service_codes(spark, folder).collect()}
    for code, c in exact.items():
        if c >= 0.01 * n:
            assert code in got
        if c < 0.009 * n:
            assert code not in got
    for code, v in got.items():
        assert abs(v - exact[code]) <= 0.001 * n


@pytest.mark.parametrize("which", ["sf_mid", "odd_dir"])
def test_distinct_billing_codes_within_5_percent(spark, request, which):
    folder = request.getfixturevalue(which)
    exact = dict(duck(folder).execute(
        "SELECT upper(trim(service_code, ' ')), count(DISTINCT billing_code) FROM service_codes "
        "WHERE billing_code IS NOT NULL GROUP BY 1"
    ).fetchall())
    got = {r.service_code: r.approx_billing_codes for r in catalog.approx_distinct_billing_codes(spark, folder).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[k] - v) <= 0.05 * v for k, v in exact.items())


def test_service_components_match_union_find(spark, sf_mid):
    edges = duck(sf_mid).execute(
        "SELECT upper(trim(service_code, ' ')), billing_code FROM service_codes"
    ).fetchall()
    want = _brute_components(edges)
    got = {r.service_code: (r.component_id, r.component_size)
           for r in catalog.service_billing_components(spark, sf_mid).collect()}
    assert got == want


def test_identity_clusters_match_union_find(spark, odd_dir):
    rows = duck(odd_dir).execute(
        "SELECT customer_id, regexp_replace(tax_id, '[^0-9]', '', 'g'), lower(trim(contact_info, ' ')) "
        "FROM shop_customers"
    ).fetchall()
    edges = [(cid, "tax:" + t) for cid, t, _ in rows if t] + [(cid, "contact:" + c) for cid, _, c in rows if c]
    linked = _brute_components(edges)
    want = {cid: linked.get(cid, (cid, 1)) for cid, _, _ in rows}
    got = {r.customer_id: (r.cluster_id, r.cluster_size)
           for r in retail.customer_identity_clusters(spark, odd_dir).collect()}
    assert got == want


@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_survivor_orders_repoint_to_smallest_cluster_id(spark, request, which):
    folder = request.getfixturevalue(which)
    con = duck(folder)
    rows = con.execute(
        "SELECT customer_id, regexp_replace(tax_id, '[^0-9]', '', 'g'), lower(trim(contact_info, ' ')) "
        "FROM shop_customers"
    ).fetchall()
    edges = [(cid, "tax:" + t) for cid, t, _ in rows if t] + [(cid, "contact:" + c) for cid, _, c in rows if c]
    linked = _brute_components(edges)
    survivor = {cid: linked.get(cid, (cid, 1))[0] for cid, _, _ in rows}
    orders = con.execute("SELECT DISTINCT order_id, customer_id FROM purchase_orders").fetchall()
    want = sorted((oid, cid, survivor.get(cid, cid)) for oid, cid in orders)
    got = retail.customer_survivor_orders(spark, folder)
    assert got.columns == ["order_id", "order_date", "status", "order_total", "customer_id", "survivor_customer_id"]
    got = sorted((r.order_id, r.customer_id, r.survivor_customer_id) for r in got.collect())
    assert got == want


@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_cluster_order_summary_matches_brute_force(spark, request, which):
    folder = request.getfixturevalue(which)
    con = duck(folder)
    rows = con.execute(
        "SELECT customer_id, regexp_replace(tax_id, '[^0-9]', '', 'g'), lower(trim(contact_info, ' ')) "
        "FROM shop_customers"
    ).fetchall()
    edges = [(cid, "tax:" + t) for cid, t, _ in rows if t] + [(cid, "contact:" + c) for cid, _, c in rows if c]
    linked = _brute_components(edges)
    cluster = {cid: linked.get(cid, (cid, 1))[0] for cid, _, _ in rows}
    want = {}
    for cid in cluster.values():
        want.setdefault(cid, [0, 0, None, None, None])
    for cid in cluster:
        want[cluster[cid]][0] += 1
    orders = con.execute(
        "SELECT DISTINCT order_id, customer_id, order_total, order_date FROM purchase_orders "
        "WHERE customer_id IS NOT NULL"
    ).fetchall()
    for _, cid, total, day in orders:
        if cid not in cluster:
            continue
        w = want[cluster[cid]]
        w[1] += 1
        if total is not None:
            w[2] = total if w[2] is None else w[2] + total
        w[3] = day if w[3] is None else min(w[3], day)
        w[4] = day if w[4] is None else max(w[4], day)
    got = {r.cluster_id: [r.cluster_size, r.order_count, r.total_spent, r.first_order_date, r.last_order_date]
           for r in retail.customer_cluster_order_summary(spark, folder).collect()}
    assert got == want


def test_survivor_orders_on_built_rows(spark):
    # Made-up customers: 1, 2 and 4 share a taxpayer number or a contact; 3 stands alone.
    customers = spark.createDataFrame(
        [(1, "a", "x@e.test", "Rua 1", "111.222", "2020-01-01"),
         (2, "b", " X@E.test ", "Rua 2", None, "2020-01-01"),
         (3, "c", None, "Rua 3", "", "2020-01-01"),
         (4, "d", "y@e.test", "Rua 4", "111-222", "2020-01-01")],
        "customer_id long, customer_name string, contact_info string, address string, tax_id string, "
        "signup_date string",
    )
    orders = spark.createDataFrame(
        [(10, "2024-01-01", "Shipped", 5.0, 4), (10, "2024-01-01", "Shipped", 5.0, 4),
         (11, "2024-01-02", "Pending", 7.0, 2), (12, "2024-01-03", "Pending", 1.0, 3),
         (13, "2024-01-04", "Pending", 2.0, None), (14, "2024-01-05", "Pending", 3.0, 99)],
        "order_id long, order_date string, status string, order_total double, customer_id long",
    )
    got = sorted((r.order_id, r.customer_id, r.survivor_customer_id)
                 for r in retail.survivor_orders(orders, retail.identity_clusters(customers)).collect())
    assert got == [(10, 4, 1), (11, 2, 1), (12, 3, 3), (13, None, None), (14, 99, 99)]


def test_cancellation_model_beats_chance_on_held_out_orders(spark):
    # Made-up orders whose cancellation depends on the total and on the customer's habits.
    rnd = random.Random(1)
    orders, customers = [], [(c, "2019-01-01") for c in range(60)]
    for i in range(3000):
        cust = rnd.randint(0, 59)
        total = rnd.uniform(-50, 2000)
        risky = cust < 15 or total < 100
        status = "Cancelled" if rnd.random() < (0.7 if risky else 0.05) else "Delivered"
        day = dt.date(2023, 1, 1) + dt.timedelta(days=i // 10)
        orders.append((i, str(day), status, round(total, 2), cust, str(day + dt.timedelta(days=8))))
    o = spark.createDataFrame(orders, "order_id long, order_date string, status string, order_total double, "
                                      "customer_id long, est_ship_date string")
    o = o.selectExpr("order_id", "CAST(order_date AS DATE) AS order_date", "status",
                     "CAST(order_total AS DECIMAL(10,2)) AS order_total", "customer_id",
                     "CAST(est_ship_date AS DATE) AS est_ship_date")
    c = spark.createDataFrame(customers, "customer_id long, signup_date string").selectExpr(
        "customer_id", "CAST(signup_date AS DATE) AS signup_date")
    # A session that has observed a query must still be able to score.
    seen = Observation()
    o.observe(seen, F.count(F.lit(1)).alias("n")).collect()
    assert seen.get["n"] == 3000
    features = cancellation_features(o, c)
    train, held = split_by_key(features, "order_id")
    assert held_out_auc(train_cancellation_model(train), held) > 0.8
