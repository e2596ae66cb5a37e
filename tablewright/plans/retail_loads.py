"""Retail table maintenance: gold-order loads, inserts, updates, merges, deletes and key checks.

Every job that changes a table writes the table's next state through
:class:`tablewright.sources.Warehouse`, so a failed job leaves the table as it
was. The functions of ``(spark, source_dir)`` run each job in a fresh
warehouse whose tables start as the raw tables under ``source_dir``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DecimalType, LongType, StringType, StructField, StructType

from tablewright.operators.constraints import (
    KeyViolation,
    foreign_key_orphans,
    mark_orphans,
    new_key_conflicts,
    primary_key_violations,
    reference_counts,
    referenced_keys,
    require_primary_key,
)
from tablewright.operators.relational import latest_per_key
from tablewright.operators.mutations import (
    coerce_batch,
    delete_where,
    merge_into,
    require_mergeable_source,
    update_rows,
    update_where,
)
from tablewright.plans.catalog import LOAD_LOG, LoadResult, collapse_lookup, counts_row, logged
from tablewright.plans.retail import ORDER_COLUMNS, distinct_orders, identity_clusters, merge_registrations
from tablewright.functions import normalize_code
from tablewright.sources.tables import read_table, table_path
from tablewright.sources.warehouse import Warehouse, align_columns
from tablewright.session import materialize

GOLD_SCHEMA = StructType([
    StructField("gold_order_id", LongType()),
    StructField("gold_order_date", DateType()),
    StructField("gold_status", StringType()),
    StructField("gold_order_total", DecimalType(10, 2)),
    StructField("gold_customer_id", LongType()),
    StructField("gold_est_ship_date", DateType()),
])
# Order statuses a valid order may carry, spelled exactly.
ORDER_STATUSES = ["Pending", "Shipped", "Delivered", "Cancelled"]
# Stand-in values written by the registered contact update.
DEFAULT_CONTACT = "contato.atualizado@example.test"
DEFAULT_ADDRESS = "Rua das Palmeiras, 200"


# -- gold orders -------------------------------------------------------------------------


def gold_candidates(orders: DataFrame, customers: DataFrame, threshold: float) -> DataFrame:
    """Distinct orders at or above ``threshold``, flagged ``__orphan`` when the customer is unknown."""
    candidates = distinct_orders(orders).where(F.col("order_total") >= F.lit(threshold))
    return mark_orphans(candidates, "customer_id", customers, "customer_id")


def _as_gold(rows: DataFrame) -> DataFrame:
    return rows.select([F.col(src).alias(dst.name) for src, dst in zip(ORDER_COLUMNS, GOLD_SCHEMA.fields)])


def load_gold_orders(
    warehouse: Warehouse,
    orders: DataFrame,
    customers: DataFrame,
    threshold: float = 400,
    table: str = "gold_orders",
    rejected: str = "gold_orders_rejected",
) -> DataFrame:
    """Append qualifying orders to the keyed gold table under its own column names.

    The gold table is created if missing. Orders whose customer is unknown fail
    the foreign key and go to a rejected table with a reason. The primary key is
    checked over the table as it will be after the append (within the new rows
    and against stored ones) before anything is written.
    """
    warehouse.create_if_missing(table, GOLD_SCHEMA)
    marked = materialize(gold_candidates(orders, customers, threshold), "gold-candidates")
    orphans = marked.where(F.col("__orphan")).select(*ORDER_COLUMNS).withColumn("reason", F.lit("unknown_customer"))
    warehouse.create_if_missing(rejected, orphans.schema)
    gold = _as_gold(marked.where(~F.col("__orphan")))
    require_primary_key(gold, ["gold_order_id"], "gold orders")
    clash = new_key_conflicts(warehouse.read(table), gold, ["gold_order_id"]).limit(1).collect()
    if clash:
        raise KeyViolation(f"gold orders: key already stored: {clash[0].asDict()}")
    warehouse.put(rejected, orphans)
    return warehouse.append(table, gold)


def gold_orders_load(spark: SparkSession, source_dir: str, threshold: float = 400,
                     warehouse: Warehouse | None = None) -> DataFrame:
    """The gold orders table after one load into an empty table."""
    wh = warehouse or Warehouse.for_run(spark, "gold")
    return load_gold_orders(wh, read_table(spark, source_dir, "purchase_orders"),
                            read_table(spark, source_dir, "shop_customers"), threshold)


GOLD_ORDERS_LOAD_SQL = """
SELECT DISTINCT o.order_id AS gold_order_id, o.order_date AS gold_order_date, o.status AS gold_status,
       o.order_total AS gold_order_total, o.customer_id AS gold_customer_id, o.est_ship_date AS gold_est_ship_date
FROM purchase_orders o
WHERE o.order_total >= 400
  AND (o.customer_id IS NULL OR o.customer_id IN (SELECT customer_id FROM shop_customers))
"""


def refresh_gold_orders(
    warehouse: Warehouse,
    orders: DataFrame,
    customers: DataFrame,
    threshold: float = 400,
    table: str = "gold_orders",
) -> DataFrame:
    """Replace all gold rows with the currently qualifying orders, binding columns by position."""
    warehouse.create_if_missing(table, GOLD_SCHEMA)
    marked = gold_candidates(orders, customers, threshold)
    rows = marked.where(~F.col("__orphan")).select(*ORDER_COLUMNS)
    return warehouse.commit(table, rows, by="position")


def gold_orders_refresh(spark: SparkSession, source_dir: str, threshold: float = 400,
                        warehouse: Warehouse | None = None) -> DataFrame:
    """The gold orders table after a full positional refresh."""
    wh = warehouse or Warehouse.for_run(spark, "gold")
    return refresh_gold_orders(wh, read_table(spark, source_dir, "purchase_orders"),
                               read_table(spark, source_dir, "shop_customers"), threshold)


GOLD_ORDERS_REFRESH_SQL = GOLD_ORDERS_LOAD_SQL


# -- customers -----------------------------------------------------------------------------


def _attached(spark: SparkSession, source_dir: str, warehouse: Warehouse | None, *tables: str) -> Warehouse:
    """The lasting ``warehouse``, or a new one; tables that it lacks start as the raw ones."""
    wh = warehouse or Warehouse.for_run(spark, "retail")
    for t in tables:
        wh.attach(t, table_path(source_dir, t))
    return wh


def customer_column_add(spark: SparkSession, source_dir: str, column: str = "loyalty_note",
                        data_type: str = "string",
                        warehouse: Warehouse | None = None) -> DataFrame:
    """The customer table after adding a nullable column (stored rows read it as NULL)."""
    wh = _attached(spark, source_dir, warehouse, "shop_customers")
    wh.add_column("shop_customers", column, data_type)
    return wh.read("shop_customers")


CUSTOMER_COLUMN_ADD_SQL = "SELECT *, CAST(NULL AS VARCHAR) AS loyalty_note FROM shop_customers"


def customer_key_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer ids that are NULL or used by more than one row, with their row counts."""
    customers = read_table(spark, source_dir, "shop_customers")
    return primary_key_violations(customers, ["customer_id"]).select("customer_id", "row_count")


CUSTOMER_KEY_CHECK_SQL = """
SELECT customer_id, count(*) AS row_count FROM shop_customers
GROUP BY customer_id HAVING customer_id IS NULL OR count(*) > 1
"""


def insert_text_batch(warehouse: Warehouse, table: str, batch: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Append a batch given as text, converting each field to the table's type.

    Columns are bound by name. A value that does not convert refuses the whole
    batch; so does a key that is NULL, repeated in the batch or already
    stored. Nothing is written unless every check passes.
    """
    return _append_checked(warehouse, table, coerce_batch(batch, warehouse.schema(table)), keys)


def insert_named_columns(warehouse: Warehouse, table: str, batch: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Append a batch that names only some of the table's columns, in any order; the others become NULL.

    A batch that leaves out a key column or names a column that the table lacks is refused
    as a whole, and so is one whose keys are NULL, repeated or already stored.
    """
    schema, named = warehouse.schema(table), {c.lower() for c in batch.columns}
    if missing := [k for k in keys if k.lower() not in named]:
        raise ValueError(f"{table}: the batch leaves out the key columns {missing}")
    absent = [F.lit(None).cast(f.dataType).alias(f.name) for f in schema.fields if f.name.lower() not in named]
    return _append_checked(warehouse, table, align_columns(batch.select("*", *absent), schema), keys)


def _append_checked(warehouse: Warehouse, table: str, rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    rows = materialize(rows, "batch")
    require_primary_key(rows, keys, "batch")
    clash = new_key_conflicts(warehouse.read(table), rows, keys).limit(1).collect()
    if clash:
        raise KeyViolation(f"{table}: key already stored: {clash[0].asDict()}")
    return warehouse.append(table, rows)


def customer_master_merge(spark: SparkSession, source_dir: str,
                          warehouse: Warehouse | None = None) -> DataFrame:
    """The written table of merged customers, one row per person; see ``merge_registrations``."""
    wh, customers = warehouse or Warehouse.for_run(spark, "customers"), read_table(spark, source_dir, "shop_customers")
    return wh.commit("customer_master", merge_registrations(customers, identity_clusters(customers)))


def update_customer_contact(warehouse: Warehouse, customer_id: int, contact: str, address: str,
                            table: str = "shop_customers") -> DataFrame:
    """Set contact info and address of one customer in one change; see ``update_rows`` for what is written."""
    values = {"contact_info": F.lit(contact), "address": F.lit(address)}
    return update_rows(warehouse, table, F.col("customer_id") == F.lit(customer_id), values, ["customer_id"])


def customer_contact_update(
    spark: SparkSession,
    source_dir: str,
    customer_id: int | None = None,
    contact: str = DEFAULT_CONTACT,
    address: str = DEFAULT_ADDRESS,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """The customer table after changing one customer's contact and address (default: the smallest id)."""
    wh = _attached(spark, source_dir, warehouse, "shop_customers")
    if customer_id is None:
        customer_id = wh.read("shop_customers").agg(F.min("customer_id")).collect()[0][0]
    return update_customer_contact(wh, customer_id, contact, address)


CUSTOMER_CONTACT_UPDATE_SQL = f"""
SELECT customer_id, customer_name,
       CASE WHEN customer_id = (SELECT min(customer_id) FROM shop_customers) THEN '{DEFAULT_CONTACT}'
            ELSE contact_info END AS contact_info,
       CASE WHEN customer_id = (SELECT min(customer_id) FROM shop_customers) THEN '{DEFAULT_ADDRESS}'
            ELSE address END AS address,
       tax_id, signup_date
FROM shop_customers
"""


# -- orders ----------------------------------------------------------------------------------


def order_status_update(spark: SparkSession, source_dir: str, old: str = "Pending", new: str = "Shipped",
                        warehouse: Warehouse | None = None) -> DataFrame:
    """The order table after setting status ``old`` (exact match) to ``new``."""
    wh = _attached(spark, source_dir, warehouse, "purchase_orders")
    nxt = update_where(wh.read("purchase_orders"), F.col("status") == old, {"status": F.lit(new)})
    return wh.commit("purchase_orders", nxt)


ORDER_STATUS_UPDATE_SQL = """
SELECT order_id, order_date, CASE WHEN status = 'Pending' THEN 'Shipped' ELSE status END AS status,
       order_total, customer_id, est_ship_date
FROM purchase_orders
"""


def merge_order_batch(
    warehouse: Warehouse,
    batch: DataFrame,
    table: str = "purchase_orders",
    cancel_status: str | None = None,
) -> LoadResult:
    """Upsert ``batch`` into the order table on ``order_id`` and write the next state.

    A batch with NULL or repeated order ids is refused. With ``cancel_status``,
    matched orders whose batch status equals it are deleted, and such batch
    rows that match nothing are not inserted. Counts (updated, inserted,
    deleted) are taken during the write and logged in the table ``load_log``.
    The table is kept in hash buckets of ``order_id``; see ``merge_into``.
    """
    batch = materialize(batch, "order-batch")
    require_mergeable_source(batch, ["order_id"])
    cancelled = (F.col("status") == cancel_status) if cancel_status is not None else None
    state, counts = merge_into(warehouse, table, batch, ["order_id"], ["order_id"], delete_if_source=cancelled)
    metrics = counts_row(warehouse.spark, counts)
    warehouse.switch({table: state, LOAD_LOG: logged(warehouse, table, metrics)})
    return LoadResult(state=warehouse.read(table), metrics=metrics)


def broken_rule(unknown_customer: Column) -> Column:
    """The first validation rule that an order fails, or NULL when it is valid.

    Rules, in order: null_customer, unknown_customer, null_total,
    non_positive_total, ship_before_order, bad_status.
    """
    return (
        F.when(F.col("customer_id").isNull(), F.lit("null_customer"))
        .when(unknown_customer, F.lit("unknown_customer"))
        .when(F.col("order_total").isNull(), F.lit("null_total"))
        .when(F.col("order_total") <= 0, F.lit("non_positive_total"))
        .when(F.col("est_ship_date") < F.col("order_date"), F.lit("ship_before_order"))
        .when(F.col("status").isNull() | ~F.col("status").isin(ORDER_STATUSES), F.lit("bad_status"))
    )


def classify_orders(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Distinct orders with ``reason``, see ``broken_rule``."""
    marked = mark_orphans(distinct_orders(orders), "customer_id", customers, "customer_id")
    return marked.select(*ORDER_COLUMNS, broken_rule(F.col("__orphan")).alias("reason"))


def route_orders(warehouse: Warehouse, classified: DataFrame,
                 clean: str = "orders_clean", quarantine: str = "orders_quarantine") -> DataFrame:
    """Write valid orders to ``clean`` and failing ones, with reason, to ``quarantine``.

    The classification is checkpointed once so both writes read the same rows.
    Returns the union of both tables.
    """
    classified = materialize(classified, "classified")
    good = classified.where(F.col("reason").isNull()).drop("reason")
    bad = classified.where(F.col("reason").isNotNull())
    warehouse.create_if_missing(clean, good.schema)
    warehouse.create_if_missing(quarantine, bad.schema)
    warehouse.put(clean, good)
    warehouse.put(quarantine, bad)
    return warehouse.read(clean).withColumn("reason", F.lit(None).cast("string")).unionByName(warehouse.read(quarantine))


def order_validation_quarantine(spark: SparkSession, source_dir: str,
                                warehouse: Warehouse | None = None) -> DataFrame:
    """Every distinct order with the first validation rule it fails (NULL when valid)."""
    wh = warehouse or Warehouse.for_run(spark, "validation")
    classified = classify_orders(read_table(spark, source_dir, "purchase_orders"),
                                 read_table(spark, source_dir, "shop_customers"))
    return route_orders(wh, classified)


ORDER_VALIDATION_QUARANTINE_SQL = """
SELECT o.*,
  CASE WHEN o.customer_id IS NULL THEN 'null_customer'
       WHEN o.customer_id NOT IN (SELECT customer_id FROM shop_customers WHERE customer_id IS NOT NULL)
            THEN 'unknown_customer'
       WHEN o.order_total IS NULL THEN 'null_total'
       WHEN o.order_total <= 0 THEN 'non_positive_total'
       WHEN o.est_ship_date < o.order_date THEN 'ship_before_order'
       WHEN o.status IS NULL OR o.status NOT IN ('Pending', 'Shipped', 'Delivered', 'Cancelled') THEN 'bad_status'
  END AS reason
FROM (SELECT DISTINCT * FROM purchase_orders) o
"""


# -- key checks --------------------------------------------------------------------------


def order_customer_reference_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders whose non-NULL customer id matches no customer (repeated rows kept)."""
    return foreign_key_orphans(read_table(spark, source_dir, "purchase_orders"), "customer_id",
                               read_table(spark, source_dir, "shop_customers"), "customer_id")


ORDER_CUSTOMER_REFERENCE_CHECK_SQL = """
SELECT * FROM purchase_orders o
WHERE o.customer_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM shop_customers c WHERE c.customer_id = o.customer_id)
"""


def product_reference_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Catalog products whose category or supplier id names no existing row."""
    products = read_table(spark, source_dir, "catalog_products")
    checks = [("category", "category_id", read_table(spark, source_dir, "product_categories")),
              ("supplier", "supplier_id", read_table(spark, source_dir, "product_suppliers"))]
    parts = [
        foreign_key_orphans(products, key, parent, key).select(
            "product_id", F.lit(name).alias("reference"), F.col(key).cast("int").alias("missing_id"))
        for name, key, parent in checks
    ]
    return parts[0].unionByName(parts[1])


PRODUCT_REFERENCE_CHECK_SQL = """
SELECT product_id, 'category' AS reference, category_id AS missing_id FROM catalog_products p
WHERE category_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM product_categories c WHERE c.category_id = p.category_id)
UNION ALL
SELECT product_id, 'supplier', supplier_id FROM catalog_products p
WHERE supplier_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM product_suppliers s WHERE s.supplier_id = p.supplier_id)
"""


def referential_orphan_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """For each cross-table reference: child rows pointing nowhere, and child rows with no reference."""
    def t(name: str) -> DataFrame:
        return read_table(spark, source_dir, name)

    feed_codes = t("service_feed").select(normalize_code("service_code").alias("code"))
    relations = [
        ("order_customer", t("purchase_orders"), F.col("customer_id"), t("shop_customers"), F.col("customer_id")),
        ("product_category", t("catalog_products"), F.col("category_id"), t("product_categories"), F.col("category_id")),
        ("product_supplier", t("catalog_products"), F.col("supplier_id"), t("product_suppliers"), F.col("supplier_id")),
        ("code_service", t("service_codes"), normalize_code("service_code"), feed_codes, F.col("code")),
        ("master_lookup", t("product_master"), F.col("erp_code"), collapse_lookup(t("medicine_lookup")),
         F.col("erp_code")),
    ]
    parts = [reference_counts(child, ck, parent, pk).select(F.lit(name).alias("relation"), "*")
             for name, child, ck, parent, pk in relations]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


REFERENTIAL_ORPHAN_REPORT_SQL = """
SELECT 'order_customer' AS relation,
  count(*) FILTER (WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM shop_customers WHERE customer_id IS NOT NULL)) AS orphan_rows,
  count(*) FILTER (WHERE customer_id IS NULL) AS null_rows FROM purchase_orders
UNION ALL
SELECT 'product_category',
  count(*) FILTER (WHERE category_id IS NOT NULL AND category_id NOT IN (SELECT category_id FROM product_categories WHERE category_id IS NOT NULL)),
  count(*) FILTER (WHERE category_id IS NULL) FROM catalog_products
UNION ALL
SELECT 'product_supplier',
  count(*) FILTER (WHERE supplier_id IS NOT NULL AND supplier_id NOT IN (SELECT supplier_id FROM product_suppliers WHERE supplier_id IS NOT NULL)),
  count(*) FILTER (WHERE supplier_id IS NULL) FROM catalog_products
UNION ALL
SELECT 'code_service',
  count(*) FILTER (WHERE upper(trim(service_code, ' ')) NOT IN (SELECT upper(trim(service_code, ' ')) FROM service_feed WHERE service_code IS NOT NULL)),
  count(*) FILTER (WHERE service_code IS NULL) FROM service_codes
UNION ALL
SELECT 'master_lookup',
  count(*) FILTER (WHERE erp_code IS NOT NULL AND erp_code NOT IN (SELECT right('000000' || erp_code, 6) FROM medicine_lookup WHERE erp_code IS NOT NULL)),
  count(*) FILTER (WHERE erp_code IS NULL) FROM product_master
"""


# -- guarded deletes ----------------------------------------------------------------------


def delete_unreferenced(
    warehouse: Warehouse,
    table: str,
    condition: Column,
    key: str,
    children: Sequence[tuple[DataFrame, str]],
) -> tuple[DataFrame, bool]:
    """Delete rows matching ``condition`` unless a child row still refers to one of them.

    Returns ``(table state, deleted)``. When any deleted key is referenced by
    a child (``children`` lists child tables and their key columns), the
    whole delete is refused and the table is left unchanged. The reference
    check reads only distinct keys and stops at the first hit.
    """
    current = warehouse.read(table)
    doomed = current.where(F.coalesce(condition, F.lit(False))).select(key)
    for child, child_key in children:
        if referenced_keys(child, child_key, doomed, key).limit(1).collect():
            return current, False
    return warehouse.commit(table, delete_where(current, condition)), True


def supplier_country_delete(spark: SparkSession, source_dir: str, country: str = "Chile",
                            warehouse: Warehouse | None = None) -> DataFrame:
    """Suppliers after deleting those of one country, unless products still refer to them."""
    wh = _attached(spark, source_dir, warehouse, "product_suppliers")
    products = read_table(spark, source_dir, "catalog_products")
    state, _ = delete_unreferenced(wh, "product_suppliers", F.col("country_of_origin") == country,
                                   "supplier_id", [(products, "supplier_id")])
    return state


SUPPLIER_COUNTRY_DELETE_SQL = """
SELECT * FROM product_suppliers s
WHERE EXISTS (SELECT 1 FROM catalog_products p JOIN product_suppliers d ON p.supplier_id = d.supplier_id
              WHERE d.country_of_origin = 'Chile')
   OR s.country_of_origin IS NULL OR s.country_of_origin <> 'Chile'
"""


def supplier_id_range_delete(spark: SparkSession, source_dir: str, threshold: int = 450,
                             warehouse: Warehouse | None = None) -> DataFrame:
    """Suppliers after deleting ids above ``threshold``, unless products still refer to them."""
    wh = _attached(spark, source_dir, warehouse, "product_suppliers")
    products = read_table(spark, source_dir, "catalog_products")
    state, _ = delete_unreferenced(wh, "product_suppliers", F.col("supplier_id") > threshold,
                                   "supplier_id", [(products, "supplier_id")])
    return state


SUPPLIER_ID_RANGE_DELETE_SQL = """
SELECT * FROM product_suppliers s
WHERE EXISTS (SELECT 1 FROM catalog_products p JOIN product_suppliers d ON p.supplier_id = d.supplier_id
              WHERE d.supplier_id > 450)
   OR s.supplier_id IS NULL OR s.supplier_id <= 450
"""


# -- the whole warehouse ------------------------------------------------------------------------


#: Tables in load order, parents first: the key, and the parent that each reference names.
RETAIL_TABLES = {
    "product_categories": ("category_id", {}),
    "product_suppliers": ("supplier_id", {}),
    "shop_customers": ("customer_id", {}),
    "catalog_products": ("product_id", {"category_id": "product_categories", "supplier_id": "product_suppliers"}),
    "purchase_orders": ("order_id", {"customer_id": "shop_customers"}),
}
_LOAD_REPORT = "load_no int, table_name string, rows_read bigint, copies_dropped bigint, rows_rejected bigint, rows_loaded bigint"


def retail_warehouse_load(spark: SparkSession, source_dir: str, threshold: float = 400,
                          warehouse: Warehouse | None = None) -> DataFrame:
    """Load the retail tables, parents before children, then the gold orders; report each table's rows.

    One row per key is loaded. Rows that refer to nothing loaded go to the table
    ``<name>_rejected`` with the columns that failed. Each table is replaced as a whole, so
    a second run leaves the same tables.
    """
    wh, report = warehouse or Warehouse.for_run(spark, "retail"), []
    for name, (key, references) in RETAIL_TABLES.items():
        raw = read_table(spark, source_dir, name)
        rows = latest_per_key(raw, [key], [])
        for column, parent in references.items():
            rows = mark_orphans(rows, column, wh.read(parent), column, f"__{column}")
        failed = F.concat_ws(", ", *[F.when(F.col(f"__{c}"), F.lit(c)) for c in references])
        rows = materialize(rows.select(*raw.columns, failed.alias("failed_reference")), name)
        good, bad = rows.where("failed_reference = ''").drop("failed_reference"), rows.where("failed_reference != ''")
        require_primary_key(good, [key], name)
        wh.switch({name: wh.write(name, good), f"{name}_rejected": wh.write(f"{name}_rejected", bad)})
        read, kept, rejected = raw.count(), rows.count(), wh.read(f"{name}_rejected").count()
        report.append((len(report) + 1, name, read, read - kept, rejected, kept - rejected))
    gold = _as_gold(wh.read("purchase_orders").where(F.col("order_total") >= F.lit(threshold)))
    require_primary_key(gold, ["gold_order_id"], "gold_orders")
    loaded = wh.commit("gold_orders", gold).count()
    return spark.createDataFrame([*report, (len(report) + 1, "gold_orders", loaded, 0, 0, loaded)], _LOAD_REPORT)


RETAIL_WAREHOUSE_LOAD_SQL = """
WITH p AS (
  SELECT product_id, bool_or(category_id IS NOT NULL AND category_id NOT IN (SELECT category_id FROM product_categories)
                             OR supplier_id IS NOT NULL AND supplier_id NOT IN (SELECT supplier_id FROM product_suppliers)) AS bad
  FROM catalog_products GROUP BY 1),
o AS (
  SELECT order_id, max(order_total) AS total,
         bool_or(customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM shop_customers)) AS bad
  FROM purchase_orders GROUP BY 1),
t AS (
  SELECT 1 AS load_no, 'product_categories' AS table_name, count(*) AS rows_read, count(DISTINCT category_id) AS kept, 0 AS rejected
  FROM product_categories
  UNION ALL SELECT 2, 'product_suppliers', count(*), count(DISTINCT supplier_id), 0 FROM product_suppliers
  UNION ALL SELECT 3, 'shop_customers', count(*), count(DISTINCT customer_id), 0 FROM shop_customers
  UNION ALL SELECT 4, 'catalog_products', (SELECT count(*) FROM catalog_products), count(*), count(*) FILTER (WHERE bad) FROM p
  UNION ALL SELECT 5, 'purchase_orders', (SELECT count(*) FROM purchase_orders), count(*), count(*) FILTER (WHERE bad) FROM o
  UNION ALL SELECT 6, 'gold_orders', count(*), count(*), 0 FROM o WHERE NOT bad AND total >= 400)
SELECT load_no, table_name, rows_read, rows_read - kept AS copies_dropped, rejected AS rows_rejected, kept - rejected AS rows_loaded
FROM t
"""
