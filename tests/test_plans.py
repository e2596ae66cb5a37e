"""Physical plans: filters reach the scan, columns are pruned, and no plan pairs rows or runs Python."""

from __future__ import annotations

import contextlib
import io

import pytest

from tablewright.plans import catalog, hr, retail, retail_loads, revenue


def plan_of(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


REPORTS = [
    retail.customer_order_summary, retail.monthly_order_revenue, retail.category_price_summary,
    retail.supplier_country_product_counts, retail.latest_order_per_customer,
    retail.customer_duplicates_by_tax_id, retail.order_ship_lead_days, retail.orders_min_total,
    retail.approx_order_total_quantiles, retail.approx_distinct_customers_by_month,
    hr.employee_current_job, hr.department_salary_summary, hr.top_salaries_ended_jobs,
    revenue.revenue_trend_fit, revenue.peak_revenue_month,
    catalog.service_code_map, catalog.service_code_map_raw, catalog.stage_service_products,
    catalog.product_upsert_metrics, catalog.product_target_key_check, catalog.medicine_lookup_collapse,
    catalog.product_master_blank_profile, catalog.service_code_spellings,
    retail_loads.order_customer_reference_check, retail_loads.product_reference_check,
    retail_loads.referential_orphan_report,
    retail.customer_identity_clusters, retail.customer_survivor_orders, catalog.service_billing_components,
    retail.customer_cluster_order_summary,
]
FORBIDDEN = ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"]


@pytest.mark.parametrize("report", REPORTS, ids=[r.__name__ for r in REPORTS])
def test_no_pairs_or_python(spark, sf_small, report):
    plan = plan_of(report(spark, sf_small))
    for word in FORBIDDEN:
        assert word not in plan, word


def test_filters_reach_the_scan(spark, sf_small):
    plan = plan_of(retail.orders_pending_min_total(spark, sf_small))
    assert "GreaterThanOrEqual(order_total,200.00)" in plan and "EqualTo(status,Pending)" in plan
    plan = plan_of(hr.jobs_role_in_list(spark, sf_small))
    assert "PushedFilters: [In(role, [Analyst,Engineer,Manager])]" in plan


def test_incremental_mark_is_pushed(spark, sf_small):
    import datetime as dt

    feed = catalog.feed_since(spark.read.parquet(f"{sf_small}/service_feed.parquet"), dt.date(2024, 6, 1))
    assert "GreaterThanOrEqual(loaded_at,2024-06-01T00:00)" in plan_of(feed)


def test_columns_are_pruned(spark, sf_small):
    plan = plan_of(retail.category_price_summary(spark, sf_small))
    assert "ReadSchema: struct<category_id:int,purchase_price:decimal(10,2)>" in plan
    plan = plan_of(catalog.product_upsert_metrics(spark, sf_small))
    assert "ReadSchema: struct<source_system_code:string,product_code:string,origin:string>" in plan
