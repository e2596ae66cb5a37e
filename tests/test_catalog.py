"""Catalog loads and reports against their SQL statements."""

from __future__ import annotations

import pytest

from tablewright.plans import catalog
from tests.compare import assert_same, spark_rows
from tests.conftest import duck

REPORTS = [
    (catalog.service_code_map_raw, catalog.SERVICE_CODE_MAP_RAW_SQL),
    (catalog.service_code_map, catalog.SERVICE_CODE_MAP_SQL),
    (catalog.stage_service_products, catalog.STAGE_SERVICE_PRODUCTS_SQL),
    (catalog.product_upsert, catalog.PRODUCT_UPSERT_SQL),
    (catalog.product_upsert_metrics, catalog.PRODUCT_UPSERT_METRICS_SQL),
    (catalog.product_target_history, catalog.PRODUCT_TARGET_HISTORY_SQL),
    (catalog.product_incremental_upsert, catalog.PRODUCT_INCREMENTAL_UPSERT_SQL),
    (catalog.product_merge_with_delete, catalog.PRODUCT_MERGE_WITH_DELETE_SQL),
    (catalog.incremental_skipped_feed_rows, catalog.INCREMENTAL_SKIPPED_FEED_ROWS_SQL),
    (catalog.approx_distinct_billing_codes, catalog.APPROX_DISTINCT_BILLING_CODES_SQL),
    (catalog.product_target_key_check, catalog.PRODUCT_TARGET_KEY_CHECK_SQL),
    (catalog.medicine_lookup_collapse, catalog.MEDICINE_LOOKUP_COLLAPSE_SQL),
    (catalog.product_dimension_refresh, catalog.PRODUCT_DIMENSION_REFRESH_SQL),
    (catalog.catalog_load_run, catalog.CATALOG_LOAD_RUN_SQL),
    (catalog.product_master_blank_profile, catalog.PRODUCT_MASTER_BLANK_PROFILE_SQL),
    (catalog.service_feed_duplicate_report, catalog.SERVICE_FEED_DUPLICATE_REPORT_SQL),
    (catalog.service_code_spellings, catalog.SERVICE_CODE_SPELLINGS_SQL),
    (catalog.service_code_pair_keys, catalog.SERVICE_CODE_PAIR_KEYS_SQL),
    (catalog.service_feed_local_time, catalog.SERVICE_FEED_LOCAL_TIME_SQL),
    (catalog.service_feed_load_dates, catalog.SERVICE_FEED_LOAD_DATES_SQL),
]


@pytest.mark.parametrize("which", ["sf_mid", "odd_dir"])
@pytest.mark.parametrize("report,sql", REPORTS, ids=[r[0].__name__ for r in REPORTS])
def test_catalog_matches_sql(spark, request, which, report, sql):
    folder = request.getfixturevalue(which)
    assert_same(report(spark, folder), duck(folder), sql)


def test_history_records_replaced_versions_once(spark, odd_dir):
    from tablewright.sources.tables import table_path
    from tablewright.sources.warehouse import Warehouse

    wh = Warehouse.for_run(spark, "history-test")
    wh.attach("product_target", table_path(odd_dir, "product_target"))
    feed, codes = catalog._feed(spark, odd_dir), catalog._codes(spark, odd_dir)
    cols = catalog.PRODUCT_COLUMNS
    before = {tuple(r) for r in wh.read("product_target").select(*cols).collect()}
    catalog.load_service_products(wh, feed, codes, history_table="history")
    first = wh.read("history").select(*cols).collect()
    assert first
    # Every recorded row is a version the table held before the load and no longer holds.
    after = {tuple(r) for r in wh.read("product_target").select(*cols).collect()}
    for r in first:
        assert tuple(r) in before and tuple(r) not in after
    # A second identical load replaces nothing, so the history does not grow.
    catalog.load_service_products(wh, feed, codes, history_table="history")
    assert wh.read("history").count() == len(first)
