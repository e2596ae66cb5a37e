"""Read-only reports against their SQL statements, on sampled tables and on the odd tables."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from tablewright.plans import catalog, company, hr, retail, retail_loads, revenue, services
from tests.compare import assert_same
from tests.conftest import duck

REPORTS = [
    (retail.customers_full_scan, retail.CUSTOMERS_FULL_SCAN_SQL),
    (retail.customers_name_after_letter, retail.CUSTOMERS_NAME_AFTER_LETTER_SQL),
    (retail.customers_name_prefix, retail.CUSTOMERS_NAME_PREFIX_SQL),
    (retail.orders_pending_or_shipped, retail.ORDERS_PENDING_OR_SHIPPED_SQL),
    (retail.orders_not_pending, retail.ORDERS_NOT_PENDING_SQL),
    (retail.orders_after_date, retail.ORDERS_AFTER_DATE_SQL),
    (retail.orders_ship_window, retail.ORDERS_SHIP_WINDOW_SQL),
    (retail.orders_min_total, retail.ORDERS_MIN_TOTAL_SQL),
    (retail.orders_pending_min_total, retail.ORDERS_PENDING_MIN_TOTAL_SQL),
    (retail.orders_for_status_param, retail.ORDERS_FOR_STATUS_PARAM_SQL),
    (retail.products_price_range_by_name, retail.PRODUCTS_PRICE_RANGE_BY_NAME_SQL),
    (retail.products_price_range_by_supplier, retail.PRODUCTS_PRICE_RANGE_BY_SUPPLIER_SQL),
    (retail.products_name_exact, retail.PRODUCTS_NAME_EXACT_SQL),
    (retail.products_name_contains, retail.PRODUCTS_NAME_CONTAINS_SQL),
    (retail.products_name_unit_pairs, retail.PRODUCTS_NAME_UNIT_PAIRS_SQL),
    (retail.customer_order_summary, retail.CUSTOMER_ORDER_SUMMARY_SQL),
    (retail.monthly_order_revenue, retail.MONTHLY_ORDER_REVENUE_SQL),
    (retail.category_price_summary, retail.CATEGORY_PRICE_SUMMARY_SQL),
    (retail.supplier_country_product_counts, retail.SUPPLIER_COUNTRY_PRODUCT_COUNTS_SQL),
    (retail.latest_order_per_customer, retail.LATEST_ORDER_PER_CUSTOMER_SQL),
    (retail.customer_duplicates_by_tax_id, retail.CUSTOMER_DUPLICATES_BY_TAX_ID_SQL),
    (retail.customer_tax_id_digits, retail.CUSTOMER_TAX_ID_DIGITS_SQL),
    (retail.distinct_order_customers, retail.DISTINCT_ORDER_CUSTOMERS_SQL),
    (retail.distinct_customer_status_pairs, retail.DISTINCT_CUSTOMER_STATUS_PAIRS_SQL),
    (retail.customer_order_sequence, retail.CUSTOMER_ORDER_SEQUENCE_SQL),
    (retail.customer_cohort_retention, retail.CUSTOMER_COHORT_RETENTION_SQL),
    (retail.supplier_price_comparison, retail.SUPPLIER_PRICE_COMPARISON_SQL),
    (retail.daily_order_backlog, retail.DAILY_ORDER_BACKLOG_SQL),
    (retail.customer_rfm_scores, retail.CUSTOMER_RFM_SCORES_SQL),
    (hr.employment_periods, hr.EMPLOYMENT_PERIODS_SQL),
    (services.service_month_end_restatements, services.SERVICE_MONTH_END_RESTATEMENTS_SQL),
    (catalog.medicine_lookup_conflicts, catalog.MEDICINE_LOOKUP_CONFLICTS_SQL),
    (retail_loads.retail_warehouse_load, retail_loads.RETAIL_WAREHOUSE_LOAD_SQL),
    (company.monthly_business_report, company.MONTHLY_BUSINESS_REPORT_SQL),
    (services.service_name_history, services.SERVICE_NAME_HISTORY_SQL),
    (services.service_feed_late_arrivals, services.SERVICE_FEED_LATE_ARRIVALS_SQL),
    (services.product_erp_code_suggestions, services.PRODUCT_ERP_CODE_SUGGESTIONS_SQL),
    (retail.order_ship_lead_days, retail.ORDER_SHIP_LEAD_DAYS_SQL),
    (revenue.mean_expenses, revenue.MEAN_EXPENSES_SQL),
    (revenue.yearly_new_customers, revenue.YEARLY_NEW_CUSTOMERS_SQL),
    (revenue.peak_revenue_month, revenue.PEAK_REVENUE_MONTH_SQL),
    (revenue.lowest_revenue_month, revenue.LOWEST_REVENUE_MONTH_SQL),
    (revenue.revenue_trend_fit, revenue.REVENUE_TREND_FIT_SQL),
    (hr.jobs_role_ended, hr.JOBS_ROLE_ENDED_SQL),
    (hr.jobs_role_either, hr.JOBS_ROLE_EITHER_SQL),
    (hr.jobs_role_in_list, hr.JOBS_ROLE_IN_LIST_SQL),
    (hr.jobs_role_not_in_list, hr.JOBS_ROLE_NOT_IN_LIST_SQL),
    (hr.jobs_ongoing, hr.JOBS_ONGOING_SQL),
    (hr.jobs_ended, hr.JOBS_ENDED_SQL),
    (hr.department_jobs, hr.DEPARTMENT_JOBS_SQL),
    (hr.ended_jobs_count, hr.ENDED_JOBS_COUNT_SQL),
    (hr.top_salaries_ended_jobs, hr.TOP_SALARIES_ENDED_JOBS_SQL),
    (hr.role_counts, hr.ROLE_COUNTS_SQL),
    (hr.department_salary_summary, hr.DEPARTMENT_SALARY_SUMMARY_SQL),
    (hr.employee_current_job, hr.EMPLOYEE_CURRENT_JOB_SQL),
    (hr.job_history_role_delete, hr.JOB_HISTORY_ROLE_DELETE_SQL),
    (hr.job_history_truncate, hr.JOB_HISTORY_TRUNCATE_SQL),
]


@pytest.mark.parametrize("which", ["sf_mid", "odd_dir"])
@pytest.mark.parametrize("report,sql", REPORTS, ids=[r[0].__name__ for r in REPORTS])
def test_report_matches_sql(spark, request, which, report, sql):
    folder = request.getfixturevalue(which)
    assert_same(report(spark, folder), duck(folder), sql, rel=1e-9)


def test_orders_are_numbered_after_one_read_and_with_odd_rows(spark, tmp_path):
    day = lambda month, day=1: dt.date(2024, month, day)
    # Made up for the test: copies, and orders without an id, customer, date or total.
    rows = [(None, 1, day(1), Decimal(5)), (7, 1, day(1, 3), None), (8, 1, day(3), Decimal(2)), (8, 1, day(3), Decimal(2)),
            (9, None, day(1), Decimal(1)), (10, 1, None, Decimal(1)), (11, 2, day(2), None)]
    orders = spark.createDataFrame(rows, "order_id long, customer_id long, order_date date, order_total decimal(10,2)")
    orders.write.parquet(f"{tmp_path}/purchase_orders.parquet")
    numbered = retail.customer_order_sequence(spark, str(tmp_path))
    assert {tuple(r) for r in numbered.collect()} == {
        (1, None, day(1), 1, None, Decimal(5)), (1, 7, day(1, 3), 2, 2, Decimal(5)), (1, 8, day(3), 3, 58, Decimal(7)),
        (2, 11, day(2), 1, None, None),
    } and numbered.count() == 4
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = retail.customer_order_sequence(spark, str(tmp_path))._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    assert plan.count("FileScan") == 1 and plan.count("ReusedExchange") == 1
