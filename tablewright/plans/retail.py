"""Retail reports over customers, orders, catalog products, categories and suppliers.

Each public function of ``(spark, source_dir, ...)`` reads the raw tables
under ``source_dir`` and returns the report as a lazy DataFrame. Parameters
have the defaults the reports are normally run with. The ``*_SQL`` constants
state the same results in DuckDB SQL over views named after the tables, and
the tests compare the two.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablewright.functions import contains_ignore_case, digits_only, ilike_pattern, starts_with_ignore_case
from tablewright.operators.relational import latest_per_key, number_rows
from tablewright.session import materialize
from tablewright.sources.tables import read_table, table_path

ORDER_COLUMNS = ["order_id", "order_date", "status", "order_total", "customer_id", "est_ship_date"]
CUSTOMER_COLUMNS = ["customer_id", "customer_name", "contact_info", "address", "tax_id", "signup_date"]
PRODUCT_COLUMNS = ["product_id", "product_name", "product_description", "category_id",
                   "purchase_price", "unit", "supplier_id", "added_on"]


def _orders(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "purchase_orders")


def _customers(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "shop_customers")


def _products(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "catalog_products")


def distinct_orders(orders: DataFrame, *columns: str) -> DataFrame:
    """Orders with repeated rows collapsed, all columns or ``order_id`` and the named ones.

    Rows sharing an order id are exact copies, so a distinct (a hash aggregate) over any
    columns with the id is the same as keeping one per id; the others are not read.
    """
    return (orders.select("order_id", *columns) if columns else orders).distinct()


def month_of(c: str) -> F.Column:
    return F.date_format(F.col(c), "yyyy-MM")


# -- scans and filters ---------------------------------------------------------------


def customers_full_scan(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every customer row and column as stored."""
    return _customers(spark, source_dir)


CUSTOMERS_FULL_SCAN_SQL = "SELECT * FROM shop_customers"


def customers_name_after_letter(spark: SparkSession, source_dir: str, letter: str = "C") -> DataFrame:
    """Customers whose name sorts after ``letter`` in binary (UTF-8 byte) order."""
    return _customers(spark, source_dir).where(F.col("customer_name") > F.lit(letter))


CUSTOMERS_NAME_AFTER_LETTER_SQL = "SELECT * FROM shop_customers WHERE customer_name > 'C'"


def customers_name_prefix(spark: SparkSession, source_dir: str, prefix: str = "Ara") -> DataFrame:
    """Customers whose name starts with ``prefix``, ignoring case (LIKE 'prefix%')."""
    return _customers(spark, source_dir).where(starts_with_ignore_case("customer_name", prefix))


CUSTOMERS_NAME_PREFIX_SQL = "SELECT * FROM shop_customers WHERE lower(customer_name) LIKE lower('Ara') || '%'"


def orders_pending_or_shipped(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders whose status is exactly 'Pending' or 'Shipped'."""
    s = F.col("status")
    return _orders(spark, source_dir).where((s == "Pending") | (s == "Shipped"))


ORDERS_PENDING_OR_SHIPPED_SQL = (
    "SELECT * FROM purchase_orders WHERE status = 'Pending' OR status = 'Shipped'"
)


def orders_not_pending(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders whose status is known and is not exactly 'Pending'."""
    return _orders(spark, source_dir).where(~(F.col("status") == "Pending"))


ORDERS_NOT_PENDING_SQL = "SELECT * FROM purchase_orders WHERE NOT status = 'Pending'"


def orders_after_date(spark: SparkSession, source_dir: str, day: dt.date = dt.date(2023, 9, 19)) -> DataFrame:
    """Orders placed strictly after ``day``."""
    return _orders(spark, source_dir).where(F.col("order_date") > F.lit(day))


ORDERS_AFTER_DATE_SQL = "SELECT * FROM purchase_orders WHERE order_date > DATE '2023-09-19'"


def orders_ship_window(
    spark: SparkSession,
    source_dir: str,
    first: dt.date = dt.date(2023, 8, 1),
    last: dt.date = dt.date(2023, 9, 1),
) -> DataFrame:
    """Orders whose estimated ship date lies in ``[first, last]``, both ends included."""
    return _orders(spark, source_dir).where(F.col("est_ship_date").between(F.lit(first), F.lit(last)))


ORDERS_SHIP_WINDOW_SQL = (
    "SELECT * FROM purchase_orders WHERE est_ship_date BETWEEN DATE '2023-08-01' AND DATE '2023-09-01'"
)


def orders_min_total(spark: SparkSession, source_dir: str, threshold: float = 200) -> DataFrame:
    """Orders whose total is at least ``threshold``."""
    return _orders(spark, source_dir).where(F.col("order_total") >= F.lit(threshold))


ORDERS_MIN_TOTAL_SQL = "SELECT * FROM purchase_orders WHERE order_total >= 200"


def orders_pending_min_total(spark: SparkSession, source_dir: str, threshold: float = 200) -> DataFrame:
    """Pending orders whose total is at least ``threshold``."""
    return _orders(spark, source_dir).where(
        (F.col("order_total") >= F.lit(threshold)) & (F.col("status") == "Pending")
    )


ORDERS_PENDING_MIN_TOTAL_SQL = (
    "SELECT * FROM purchase_orders WHERE order_total >= 200 AND status = 'Pending'"
)


def orders_for_status_param(
    spark: SparkSession,
    source_dir: str,
    table: str = "purchase_orders",
    status: str = "Pending",
) -> DataFrame:
    """Orders of one status, with table name and status bound as query parameters.

    The table is exposed as a temporary view and named through ``IDENTIFIER``;
    neither value is spliced into the query text.
    """
    spark.read.parquet(table_path(source_dir, table)).createOrReplaceTempView(table)
    return spark.sql(
        "SELECT * FROM IDENTIFIER(:table) WHERE status = :status",
        args={"table": table, "status": status},
    )


ORDERS_FOR_STATUS_PARAM_SQL = "SELECT * FROM purchase_orders WHERE status = 'Pending'"


def _price_range(spark: SparkSession, source_dir: str, low: float, high: float) -> DataFrame:
    return _products(spark, source_dir).where(F.col("purchase_price").between(F.lit(low), F.lit(high)))


def products_price_range_by_name(
    spark: SparkSession, source_dir: str, low: float = 200, high: float = 600
) -> DataFrame:
    """Products priced in ``[low, high]``, numbered by name (binary order), then id."""
    return number_rows(
        _price_range(spark, source_dir, low, high),
        [F.col("product_name").asc(), F.col("product_id").asc()],
    ).withColumn("row_pos", F.col("row_pos").cast("int"))


PRODUCTS_PRICE_RANGE_BY_NAME_SQL = """
SELECT *, CAST(ROW_NUMBER() OVER (ORDER BY product_name, product_id) AS INTEGER) AS row_pos
FROM catalog_products WHERE purchase_price BETWEEN 200 AND 600
"""


def products_price_range_by_supplier(
    spark: SparkSession, source_dir: str, low: float = 200, high: float = 600
) -> DataFrame:
    """Products priced in ``[low, high]``, numbered by supplier id descending (NULL last), then id."""
    return number_rows(
        _price_range(spark, source_dir, low, high),
        [F.col("supplier_id").desc_nulls_last(), F.col("product_id").asc()],
    ).withColumn("row_pos", F.col("row_pos").cast("int"))


PRODUCTS_PRICE_RANGE_BY_SUPPLIER_SQL = """
SELECT *, CAST(ROW_NUMBER() OVER (ORDER BY supplier_id DESC NULLS LAST, product_id) AS INTEGER) AS row_pos
FROM catalog_products WHERE purchase_price BETWEEN 200 AND 600
"""


def products_name_exact(spark: SparkSession, source_dir: str, name: str | None = None) -> DataFrame:
    """Products whose whole name matches ``name`` ignoring case.

    Without ``name``, the lower-cased name of the product with the smallest id is used.
    """
    products = _products(spark, source_dir)
    if name is None:
        name = products.agg(F.lower(F.min_by("product_name", "product_id"))).collect()[0][0]
        if name is None:
            return products.limit(0)
    return products.where(ilike_pattern("product_name", name))


PRODUCTS_NAME_EXACT_SQL = """
SELECT * FROM catalog_products
WHERE lower(product_name) LIKE (SELECT lower(product_name) FROM catalog_products ORDER BY product_id LIMIT 1)
"""


def products_name_contains(spark: SparkSession, source_dir: str, word: str = "gear") -> DataFrame:
    """Products whose name contains ``word`` anywhere, ignoring case."""
    return _products(spark, source_dir).where(contains_ignore_case("product_name", word))


PRODUCTS_NAME_CONTAINS_SQL = "SELECT * FROM catalog_products WHERE lower(product_name) LIKE '%gear%'"


def products_name_unit_pairs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Red products sold by the kg or blue products sold by the box."""
    name, unit = F.col("product_name"), F.col("unit")
    return _products(spark, source_dir).where(
        (starts_with_ignore_case(name, "red") & (unit == "kg"))
        | (starts_with_ignore_case(name, "blue") & (unit == "box"))
    )


PRODUCTS_NAME_UNIT_PAIRS_SQL = """
SELECT * FROM catalog_products
WHERE (lower(product_name) LIKE 'red%' AND unit = 'kg') OR (lower(product_name) LIKE 'blue%' AND unit = 'box')
"""


# -- aggregates -------------------------------------------------------------------------


def customer_order_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per customer: order count, total spent and first and last order dates.

    Orders are collapsed and aggregated per customer before the join, so the
    join sees one row per customer on each side; the per-customer aggregate is
    combined within each task, so a customer with a large share of the
    orders does not overload one task.
    """
    orders = distinct_orders(_orders(spark, source_dir), "customer_id", "order_total", "order_date").where(F.col("customer_id").isNotNull())
    per_customer = orders.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("order_count"),
        F.sum("order_total").alias("total_spent"),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
    )
    customers = _customers(spark, source_dir).select("customer_id", "customer_name")
    return customers.join(per_customer, "customer_id", "left").select(
        "customer_id",
        "customer_name",
        F.coalesce(F.col("order_count"), F.lit(0)).cast("bigint").alias("order_count"),
        F.col("total_spent").cast("decimal(20,2)").alias("total_spent"),
        "first_order_date",
        "last_order_date",
    )


CUSTOMER_ORDER_SUMMARY_SQL = """
WITH o AS (SELECT DISTINCT * FROM purchase_orders WHERE customer_id IS NOT NULL),
a AS (SELECT customer_id, count(*) AS n, sum(order_total) AS s, min(order_date) AS f, max(order_date) AS l
      FROM o GROUP BY customer_id)
SELECT c.customer_id, c.customer_name, CAST(coalesce(a.n, 0) AS BIGINT) AS order_count,
       CAST(a.s AS DECIMAL(20,2)) AS total_spent, a.f AS first_order_date, a.l AS last_order_date
FROM shop_customers c LEFT JOIN a ON c.customer_id = a.customer_id
"""


def monthly_order_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per order month: orders, gross total and customers whose first order falls in it.

    First-order dates do not need the copies removed (a minimum ignores them),
    so only the count and total read the de-duplicated orders.
    """
    raw = _orders(spark, source_dir)
    months = distinct_orders(raw, "order_date", "order_total").groupBy(month_of("order_date").alias("month")).agg(
        F.count(F.lit(1)).alias("order_count"),
        F.sum("order_total").cast("decimal(20,2)").alias("gross_revenue"),
    )
    firsts = (
        raw.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.min("order_date").alias("first_date"))
        .groupBy(month_of("first_date").alias("month"))
        .agg(F.count(F.lit(1)).alias("new_customers"))
    )
    return months.join(firsts, "month", "left").select(
        "month", "order_count", "gross_revenue",
        F.coalesce(F.col("new_customers"), F.lit(0)).cast("bigint").alias("new_customers"),
    )


MONTHLY_ORDER_REVENUE_SQL = """
WITH o AS (SELECT DISTINCT * FROM purchase_orders),
m AS (SELECT strftime(order_date, '%Y-%m') AS month, count(*) AS order_count,
             CAST(sum(order_total) AS DECIMAL(20,2)) AS gross_revenue FROM o GROUP BY 1),
f AS (SELECT strftime(min(order_date), '%Y-%m') AS month FROM purchase_orders
      WHERE customer_id IS NOT NULL GROUP BY customer_id),
n AS (SELECT month, count(*) AS new_customers FROM f GROUP BY month)
SELECT m.month, m.order_count, m.gross_revenue, CAST(coalesce(n.new_customers, 0) AS BIGINT) AS new_customers
FROM m LEFT JOIN n ON m.month = n.month
"""


def category_price_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per category id of the catalog: product count and min, max and mean price, with the name.

    The catalog is aggregated first; the category table (a fixed, small
    dimension) is joined to one row per category.
    """
    products = _products(spark, source_dir)
    per_category = products.groupBy("category_id").agg(
        F.count(F.lit(1)).alias("product_count"),
        F.min("purchase_price").alias("min_price"),
        F.max("purchase_price").alias("max_price"),
        F.avg("purchase_price").cast("decimal(14,6)").alias("avg_price"),
    )
    categories = read_table(spark, source_dir, "product_categories").select("category_id", "category_name")
    return per_category.join(categories, "category_id", "left").select(
        "category_id", "category_name", "product_count", "min_price", "max_price", "avg_price"
    )


CATEGORY_PRICE_SUMMARY_SQL = """
WITH p AS (
  SELECT category_id, count(*) AS product_count, min(purchase_price) AS min_price,
         max(purchase_price) AS max_price, sum(purchase_price) AS s, count(purchase_price) AS n
  FROM catalog_products GROUP BY category_id)
SELECT p.category_id, c.category_name, p.product_count, p.min_price, p.max_price,
       CASE WHEN p.n = 0 THEN NULL ELSE CAST(
         CAST((CAST(p.s * 100 AS HUGEINT) * 20000 + p.n * sign(p.s)) // (2 * p.n) AS DECIMAL(20,0))
         * CAST(0.000001 AS DECIMAL(7,6)) AS DECIMAL(14,6)) END AS avg_price
FROM p LEFT JOIN product_categories c ON p.category_id = c.category_id
"""


def supplier_country_product_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Catalog products per supplier country, country spelled upper-case without outer spaces."""
    products = _products(spark, source_dir).select("product_id", "supplier_id")
    suppliers = read_table(spark, source_dir, "product_suppliers").select(
        F.col("supplier_id").alias("s_id"), F.upper(F.trim("country_of_origin")).alias("country")
    )
    joined = products.join(suppliers, products["supplier_id"] == suppliers["s_id"], "left")
    return joined.groupBy("country").agg(
        F.count(F.lit(1)).alias("product_count"),
        F.countDistinct("supplier_id").alias("supplier_count"),
    )


SUPPLIER_COUNTRY_PRODUCT_COUNTS_SQL = """
SELECT upper(trim(s.country_of_origin, ' ')) AS country, count(*) AS product_count,
       count(DISTINCT p.supplier_id) AS supplier_count
FROM catalog_products p LEFT JOIN product_suppliers s ON p.supplier_id = s.supplier_id
GROUP BY 1
"""


def latest_order_per_customer(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each ordering customer's most recent order (latest date, then greatest order id)."""
    orders = _orders(spark, source_dir).where(F.col("customer_id").isNotNull())
    return latest_per_key(orders, ["customer_id"], [F.col("order_date"), F.col("order_id")]).select(
        *ORDER_COLUMNS
    )


LATEST_ORDER_PER_CUSTOMER_SQL = """
SELECT DISTINCT order_id, order_date, status, order_total, customer_id, est_ship_date FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY customer_id ORDER BY order_date DESC, order_id DESC) AS rn
  FROM purchase_orders WHERE customer_id IS NOT NULL) WHERE rn = 1
"""


def customer_duplicates_by_tax_id(spark: SparkSession, source_dir: str) -> DataFrame:
    """Taxpayer numbers (digits only) held by two or more customers, with their ids."""
    digits = digits_only("tax_id")
    people = _customers(spark, source_dir).select("customer_id", digits.alias("tax_id_digits"))
    people = people.where(F.col("tax_id_digits").isNotNull() & (F.col("tax_id_digits") != ""))
    return (
        people.groupBy("tax_id_digits")
        .agg(
            F.count(F.lit(1)).alias("customer_count"),
            F.array_sort(F.collect_list("customer_id")).alias("customer_ids"),
            F.min("customer_id").alias("kept_customer_id"),
        )
        .where(F.col("customer_count") >= 2)
    )


CUSTOMER_DUPLICATES_BY_TAX_ID_SQL = """
SELECT regexp_replace(tax_id, '[^0-9]', '', 'g') AS tax_id_digits, count(*) AS customer_count,
       list_sort(list(customer_id)) AS customer_ids, min(customer_id) AS kept_customer_id
FROM shop_customers
WHERE tax_id IS NOT NULL AND regexp_replace(tax_id, '[^0-9]', '', 'g') <> ''
GROUP BY 1 HAVING count(*) >= 2
"""


def customer_tax_id_digits(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each customer's taxpayer number with every non-digit removed."""
    return _customers(spark, source_dir).select("customer_id", "tax_id", digits_only("tax_id").alias("tax_id_digits"))


CUSTOMER_TAX_ID_DIGITS_SQL = """
SELECT customer_id, tax_id, regexp_replace(tax_id, '[^0-9]', '', 'g') AS tax_id_digits FROM shop_customers
"""


def distinct_order_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """The distinct customer ids on orders, NULL included."""
    return _orders(spark, source_dir).select("customer_id").distinct()


DISTINCT_ORDER_CUSTOMERS_SQL = "SELECT DISTINCT customer_id FROM purchase_orders"


def distinct_customer_status_pairs(spark: SparkSession, source_dir: str) -> DataFrame:
    """The distinct (customer id, status) pairs on orders."""
    return _orders(spark, source_dir).select("customer_id", "status").distinct()


DISTINCT_CUSTOMER_STATUS_PAIRS_SQL = "SELECT DISTINCT customer_id, status FROM purchase_orders"


def order_ship_lead_days(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per order month: orders with both dates, mean and maximum lead days, and negative leads."""
    orders = distinct_orders(_orders(spark, source_dir), "order_date", "est_ship_date").where(
        F.col("order_date").isNotNull() & F.col("est_ship_date").isNotNull()
    )
    lead = F.datediff("est_ship_date", "order_date")
    return (
        orders.select(month_of("order_date").alias("month"), lead.alias("lead"))
        .groupBy("month")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.avg("lead").alias("avg_lead_days"),
            F.max("lead").cast("int").alias("max_lead_days"),
            F.count_if(F.col("lead") < 0).alias("negative_leads"),
        )
    )


ORDER_SHIP_LEAD_DAYS_SQL = """
WITH o AS (SELECT DISTINCT * FROM purchase_orders WHERE order_date IS NOT NULL AND est_ship_date IS NOT NULL)
SELECT strftime(order_date, '%Y-%m') AS month, count(*) AS orders,
       avg(date_diff('day', order_date, est_ship_date)) AS avg_lead_days,
       CAST(max(date_diff('day', order_date, est_ship_date)) AS INTEGER) AS max_lead_days,
       count(*) FILTER (WHERE est_ship_date < order_date) AS negative_leads
FROM o GROUP BY 1
"""


def customer_order_sequence(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each customer's orders numbered by date, with the days since the one before and the running total.

    Orders are put in order within a customer's month, and months are carried forward by
    their counts and sums, so a customer with very many orders is not sorted in one task.
    """
    orders = distinct_orders(_orders(spark, source_dir), "customer_id", "order_date", "order_total")
    orders = orders.withColumn("month", F.trunc("order_date", "month")).where("customer_id is not null and month is not null")
    # Numbering orders and summing up months read the same rows, order_id included, so both share this shuffle.
    orders = orders.repartition("customer_id", "month")
    in_month = Window.partitionBy("customer_id", "month").orderBy("order_date", "order_id")
    before = Window.partitionBy("customer_id").orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    months = orders.groupBy("customer_id", "month").agg(
        (F.count("order_id") + F.count_if(F.col("order_id").isNull())).alias("n"),
        F.sum("order_total").alias("total"), F.max("order_date").alias("last"),
    )
    months = months.select(
        "customer_id", "month", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("n_before"),
        F.sum("total").over(before).alias("total_before"), F.max("last").over(before).alias("last_before"),
    )
    placed = orders.select(
        "customer_id", "month", "order_id", "order_date", F.row_number().over(in_month).alias("n"),
        F.lag("order_date").over(in_month).alias("previous"), F.sum("order_total").over(in_month).alias("total"),
    )
    total = F.coalesce(F.col("total_before") + F.col("total"), "total_before", "total")
    return placed.join(months, ["customer_id", "month"]).select(
        "customer_id", "order_id", "order_date", (F.col("n_before") + F.col("n")).alias("order_no"),
        F.datediff("order_date", F.coalesce("previous", "last_before")).alias("days_since_previous"),
        total.cast("decimal(20,2)").alias("running_total"),
    )


CUSTOMER_ORDER_SEQUENCE_SQL = """
SELECT customer_id, order_id, order_date, row_number() OVER w AS order_no,
       CAST(date_diff('day', lag(order_date) OVER w, order_date) AS INTEGER) AS days_since_previous,
       CAST(sum(order_total) OVER w AS DECIMAL(20,2)) AS running_total
FROM (SELECT DISTINCT * FROM purchase_orders WHERE customer_id IS NOT NULL)
WINDOW w AS (PARTITION BY customer_id ORDER BY order_date, order_id)
"""


def supplier_price_comparison(spark: SparkSession, source_dir: str) -> DataFrame:
    """What each supplier asks for items that several suppliers offer, and how much that is above the cheapest.

    Items are equal if their names, upper-cased and without outer spaces, and their units are. Offers are
    first reduced to one row per item and supplier, so an item is compared over at most as many rows as there are suppliers.
    """
    item = ["item_name", "unit"]
    offers = _products(spark, source_dir).where("purchase_price is not null and unit is not null and product_name is not null")
    offers = offers.groupBy(F.upper(F.trim("product_name")).alias("item_name"), "unit", "supplier_id").agg(
        F.min("purchase_price").alias("price"), F.count(F.lit(1)).alias("offer_count")
    )
    suppliers = read_table(spark, source_dir, "product_suppliers").select("supplier_id", "supplier_name")
    same_item = Window.partitionBy(*item)
    compared = offers.join(suppliers, "supplier_id").select(
        *item, "supplier_id", "supplier_name", "price", "offer_count", F.count(F.lit(1)).over(same_item).alias("suppliers"),
        F.rank().over(same_item.orderBy("price")).alias("price_rank"),
        (F.col("price") - F.min("price").over(same_item)).cast("decimal(11,2)").alias("extra_cost"),
    )
    return compared.where("suppliers >= 2").drop("suppliers")


SUPPLIER_PRICE_COMPARISON_SQL = """
WITH o AS (
  SELECT upper(trim(product_name, ' ')) AS item_name, unit, supplier_id, min(purchase_price) AS price, count(*) AS offer_count
  FROM catalog_products WHERE purchase_price IS NOT NULL AND unit IS NOT NULL GROUP BY 1, 2, 3)
SELECT item_name, unit, o.supplier_id, supplier_name, price, offer_count,
       CAST(rank() OVER (PARTITION BY item_name, unit ORDER BY price) AS INTEGER) AS price_rank,
       CAST(price - min(price) OVER (PARTITION BY item_name, unit) AS DECIMAL(11,2)) AS extra_cost
FROM o JOIN product_suppliers s ON o.supplier_id = s.supplier_id
QUALIFY count(*) OVER (PARTITION BY item_name, unit) >= 2
"""


def daily_order_backlog(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders placed, due and still open in the evening, and the value of the open ones, for every calendar day.

    Cancelled orders and those without a usable ship date are left out. Orders are summed by their
    two dates before they are carried forward, so only one row a day is put in order.
    """
    orders = distinct_orders(_orders(spark, source_dir), "order_date", "est_ship_date", "status", "order_total")
    cancelled = F.coalesce(F.lower(F.trim("status")) == "cancelled", F.lit(False))
    orders = orders.where(~cancelled & (F.col("est_ship_date") >= F.col("order_date")))
    dates = orders.groupBy("order_date", "est_ship_date").agg(
        F.count(F.lit(1)).alias("n"), F.coalesce(F.sum("order_total"), F.lit(0)).cast("decimal(20,2)").alias("total")
    )
    none = F.lit(0).cast("bigint")
    moves = F.array(
        F.struct(F.col("order_date").alias("day"), F.col("n").alias("placed"), none.alias("due"), F.col("total").alias("value")),
        F.struct(F.col("est_ship_date").alias("day"), none.alias("placed"), F.col("n").alias("due"), (-F.col("total")).alias("value")),
    )
    moved = materialize(dates.select(F.inline(moves)).groupBy("day").agg(*[F.sum(c).alias(c) for c in ("placed", "due", "value")]), "backlog")
    days = moved.agg(F.min("day").alias("first"), F.max("day").alias("last")).select(F.explode(F.sequence("first", "last")).alias("day"))
    counts = days.join(moved, "day", "left").select("day", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("placed", "due", "value")])
    so_far = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return counts.select(
        "day", "placed", "due", F.sum(F.col("placed") - F.col("due")).over(so_far).alias("open_orders"),
        F.sum("value").over(so_far).cast("decimal(20,2)").alias("open_value"),
    )


DAILY_ORDER_BACKLOG_SQL = """
WITH o AS (
  SELECT DISTINCT * FROM purchase_orders
  WHERE est_ship_date >= order_date AND lower(trim(status, ' ')) IS DISTINCT FROM 'cancelled'),
d AS (SELECT CAST(unnest(generate_series(min(order_date), max(est_ship_date), INTERVAL 1 DAY)) AS DATE) AS day FROM o)
SELECT day, count(*) FILTER (WHERE order_date = day) AS placed, count(*) FILTER (WHERE est_ship_date = day) AS due,
       count(*) FILTER (WHERE est_ship_date > day) AS open_orders,
       CAST(coalesce(sum(order_total) FILTER (WHERE est_ship_date > day), 0) AS DECIMAL(20,2)) AS open_value
FROM d JOIN o ON order_date <= day AND est_ship_date >= day GROUP BY day
UNION ALL
SELECT day, 0, 0, 0, 0 FROM d WHERE NOT EXISTS (SELECT 1 FROM o WHERE order_date <= day AND est_ship_date >= day)
"""


def quantile_scores(rows: DataFrame, key: str, values: dict[str, str], groups: int = 5) -> DataFrame:
    """Add a score from 1 to ``groups`` for each of ``values`` (score name to column), by the share of rows with a smaller value.

    A row's score rises by one at each of ``groups - 1`` exact order statistics below its value. These are
    looked up in numbered rows, so no task sees all of them. ``key`` is unique, and the values are never NULL.
    """
    rows = materialize(rows, "scored")
    total, scores = rows.count(), {}
    places = sorted({-(-total * i // groups) for i in range(1, groups)})
    for name, column in values.items():
        ordered = number_rows(rows.select(column, key), [F.col(column), F.col(key)], "place")
        limits = dict(ordered.where(F.col("place").isin(places)).select("place", column).collect())
        score = F.lit(1)
        for i in range(1, groups) if total else ():
            score = score + (F.col(column) > F.lit(limits[-(-total * i // groups)])).cast("int")
        scores[name] = score
    return rows.withColumns(scores)


def customer_rfm_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every ordering customer scored from 1 to 5 on how recently, how often and for how much they order."""
    orders = distinct_orders(_orders(spark, source_dir), "customer_id", "order_date", "order_total").where(F.col("customer_id").isNotNull())
    customers = orders.groupBy("customer_id").agg(
        F.max("order_date").alias("last_order_date"), F.count(F.lit(1)).alias("order_count"),
        F.coalesce(F.sum("order_total"), F.lit(0)).cast("decimal(20,2)").alias("total_spent"),
    )
    rated = {"recency_score": "last_order_date", "frequency_score": "order_count", "monetary_score": "total_spent"}
    return quantile_scores(customers, "customer_id", rated)


CUSTOMER_RFM_SCORES_SQL = """
WITH c AS (
  SELECT customer_id, max(order_date) AS last_order_date, count(*) AS order_count,
         CAST(coalesce(sum(order_total), 0) AS DECIMAL(20,2)) AS total_spent
  FROM (SELECT DISTINCT * FROM purchase_orders WHERE customer_id IS NOT NULL) GROUP BY 1)
SELECT *, CAST(1 + 5 * (rank() OVER (ORDER BY last_order_date) - 1) // count(*) OVER () AS INTEGER) AS recency_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY order_count) - 1) // count(*) OVER () AS INTEGER) AS frequency_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY total_spent) - 1) // count(*) OVER () AS INTEGER) AS monetary_score
FROM c
"""


# -- approximate aggregates ---------------------------------------------------------------


def approx_distinct_customers_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct ordering customers per order month (HyperLogLog++, 1% error).

    The sketch is merged across tasks, so the cost does not grow with the
    number of customers in a month and repeated rows need no removal.
    """
    return (
        _orders(spark, source_dir)
        .groupBy(month_of("order_date").alias("month"))
        .agg(F.approx_count_distinct("customer_id", rsd=0.01).cast("double").alias("approx_customers"))
    )


def approx_order_total_quantiles(spark: SparkSession, source_dir: str, accuracy: int = 100_000) -> DataFrame:
    """Estimated 50th, 90th and 99th percentile of order totals per status.

    ``percentile_approx`` keeps a bounded-size quantile summary per status and
    task (rank error at most 1/``accuracy``), merged after the shuffle.
    """
    orders = distinct_orders(_orders(spark, source_dir), "order_total", "status").where(
        F.col("order_total").isNotNull() & F.col("status").isNotNull()
    )
    q = F.percentile_approx(F.col("order_total").cast("double"), [0.5, 0.9, 0.99], accuracy)
    return orders.groupBy("status").agg(q.alias("q")).select(
        "status",
        F.col("q")[0].alias("p50_total"),
        F.col("q")[1].alias("p90_total"),
        F.col("q")[2].alias("p99_total"),
    )


# -- identity resolution ---------------------------------------------------------------------


def identity_links(customers: DataFrame) -> DataFrame:
    """(customer, attribute) links: taxpayer digits, and contact trimmed and lower-cased.

    Empty values link nothing. The attribute kind is part of the value, so a
    contact never matches a taxpayer number.
    """
    digits = digits_only("tax_id")
    contact = F.lower(F.trim("contact_info"))
    tax_links = customers.select(
        F.col("customer_id").alias("entity"),
        F.when(digits != "", F.concat(F.lit("tax:"), digits)).alias("attribute"),
    )
    contact_links = customers.select(
        F.col("customer_id").alias("entity"),
        F.when(contact != "", F.concat(F.lit("contact:"), contact)).alias("attribute"),
    )
    return tax_links.unionByName(contact_links).where(F.col("attribute").isNotNull())


def identity_clusters(customers: DataFrame) -> DataFrame:
    """Each customer with the smallest id of its identity cluster and the cluster's size.

    Customers are linked transitively through equal taxpayer digits or equal
    normalised contacts; the clusters are connected components of those
    links, so no pairs of customers are ever formed. Unlinked customers
    form clusters of one. ``customers`` holds one row per customer id.
    """
    from tablewright.operators.graph import component_sizes, connected_components

    labels = connected_components(identity_links(customers))
    everyone = customers.select("customer_id").join(
        labels.select(F.col("entity").alias("customer_id"), "component"), "customer_id", "left"
    )
    clustered = everyone.select("customer_id", F.coalesce("component", "customer_id").alias("cluster_id"))
    sized = component_sizes(clustered, "customer_id", "cluster_id")
    return sized.select("customer_id", "cluster_id", F.col("component_size").cast("bigint").alias("cluster_size"))


def customer_identity_clusters(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each customer with the smallest id of its identity cluster and the cluster's size."""
    return identity_clusters(_customers(spark, source_dir))


def survivor_orders(orders: DataFrame, clusters: DataFrame) -> DataFrame:
    """Orders with ``survivor_customer_id``: the kept (smallest) id of their customer's cluster.

    Duplicate registrations of one person split that person's order history
    over several ids; re-pointing every order to the cluster's smallest id
    joins the history up again. Repeated order rows (exact copies) are
    collapsed; an order whose customer id names no customer keeps that id,
    and one with no customer id keeps NULL. The join is a left join on the
    customer id, so a customer holding a large share of the orders is a
    skewed key that adaptive execution splits, not a broadcast of the
    customer table.
    """
    survivors = clusters.select("customer_id", F.col("cluster_id").alias("__survivor"))
    # Rows sharing an order id are copies, so projecting before the distinct
    # keeps the same rows and leaves unused columns out of the scan.
    wanted = orders.select("order_id", "order_date", "status", "order_total", "customer_id")
    joined = distinct_orders(wanted).join(survivors, "customer_id", "left")
    return joined.select(
        "order_id",
        "order_date",
        "status",
        "order_total",
        "customer_id",
        F.coalesce(F.col("__survivor"), F.col("customer_id")).alias("survivor_customer_id"),
    )


def cluster_order_summary(orders: DataFrame, clusters: DataFrame) -> DataFrame:
    """Per identity cluster: members, distinct orders, total spent, first and last order dates.

    Orders are collapsed and aggregated per customer first (combined within
    each task), so the join to the clusters sees one row per customer on
    each side, and only those per-customer rows are regrouped by cluster;
    the raw orders are never shuffled by cluster, so a cluster holding a
    large share of the orders costs one row per customer. Clusters whose
    customers have no orders report 0 orders and NULL totals and dates.
    """
    wanted = orders.select("order_id", "customer_id", "order_total", "order_date")
    per_customer = distinct_orders(wanted).where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("order_total").alias("spent"),
        F.min("order_date").alias("first"),
        F.max("order_date").alias("last"),
    )
    members = clusters.select("customer_id", "cluster_id").join(per_customer, "customer_id", "left")
    return members.groupBy("cluster_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("cluster_size"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("order_count"),
        F.sum("spent").cast("decimal(20,2)").alias("total_spent"),
        F.min("first").alias("first_order_date"),
        F.max("last").alias("last_order_date"),
    )


def customer_cluster_order_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order history per identity cluster, so one person's duplicate registrations count once."""
    return cluster_order_summary(_orders(spark, source_dir), identity_clusters(_customers(spark, source_dir)))


def customer_survivor_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every distinct order re-pointed to the smallest customer id of its customer's identity cluster."""
    return survivor_orders(_orders(spark, source_dir), identity_clusters(_customers(spark, source_dir)))


def merge_registrations(customers: DataFrame, clusters: DataFrame) -> DataFrame:
    """One record per identity cluster, each detail taken from the newest registration that has it.

    Newest is the latest signup date, then the greatest id. Empty details and details of
    spaces only don't count. The choices are maxima, combined before the shuffle.
    """
    details = {c: F.col(c) for c in ("customer_name", "contact_info", "address")} | {"tax_id_digits": digits_only("tax_id")}
    newest = {
        name: F.max(F.when(F.trim(value) != "", F.struct("signup_date", "customer_id", value.alias("value"))))["value"].alias(name)
        for name, value in details.items()
    }
    members = customers.join(clusters.select("customer_id", "cluster_id").distinct(), "customer_id")
    merged = members.groupBy("cluster_id").agg(
        F.count(F.lit(1)).alias("record_count"), *newest.values(), F.min("signup_date").alias("first_signup_date")
    )
    return merged.select(F.col("cluster_id").alias("customer_id"), "record_count", *newest, "first_signup_date")


def customer_cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers by the month of their first order: how many order in each later month, and for how much.

    Orders are first counted per customer and month, so a customer has at most one row a month.
    """
    orders = distinct_orders(_orders(spark, source_dir), "customer_id", "order_date", "order_total").where(F.col("customer_id").isNotNull())
    months = orders.groupBy("customer_id", F.trunc("order_date", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("order_total").alias("total")
    )
    months = months.withColumn("cohort", F.min("month").over(Window.partitionBy("customer_id")))
    since = (F.year("month") - F.year("cohort")) * 12 + F.month("month") - F.month("cohort")
    active = months.groupBy("cohort", since.alias("months_since")).agg(
        F.count(F.lit(1)).alias("active_customers"), F.sum("n").alias("order_count"), F.sum("total").cast("decimal(20,2)").alias("revenue")
    )
    # In its first month, every customer of a cohort has an order.
    size = F.max(F.when(F.col("months_since") == 0, F.col("active_customers"))).over(Window.partitionBy("cohort"))
    return active.withColumn("cohort_size", size).select(
        month_of("cohort").alias("cohort_month"), "months_since", "cohort_size", "active_customers", "order_count", "revenue",
        (F.col("active_customers") / F.col("cohort_size")).alias("retention"),
    )


CUSTOMER_COHORT_RETENTION_SQL = """
WITH o AS (SELECT DISTINCT * FROM purchase_orders WHERE customer_id IS NOT NULL),
f AS (SELECT *, date_trunc('month', min(order_date) OVER (PARTITION BY customer_id)) AS cohort FROM o),
s AS (SELECT cohort, count(DISTINCT customer_id) AS cohort_size FROM f GROUP BY cohort),
a AS (SELECT cohort, CAST(date_diff('month', cohort, order_date) AS INTEGER) AS months_since,
             count(DISTINCT customer_id) AS active_customers, count(*) AS order_count,
             CAST(sum(order_total) AS DECIMAL(20,2)) AS revenue FROM f GROUP BY 1, 2)
SELECT strftime(a.cohort, '%Y-%m') AS cohort_month, months_since, cohort_size, active_customers, order_count, revenue,
       active_customers / cohort_size AS retention
FROM a JOIN s ON a.cohort = s.cohort
"""
