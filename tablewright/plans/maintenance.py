"""Lasting tables maintained in repeated runs, and people erased from them on request.

Each step writes a table's next state beside the current one and switches to it together with the step's
entry in a log. A run that stops therefore leaves no step half done, and goes on with the first
one that the log lacks.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from tablewright.operators.constraints import KeyViolation, referenced_keys
from tablewright.operators.mutations import delete_where, update_where
from tablewright.operators.relational import latest_per_key
from tablewright.plans.catalog import DEFAULT_RUN_CLOCK, DIMENSION_SCHEMA, dimension_rows
from tablewright.plans.retail import ORDER_COLUMNS, distinct_orders, identity_clusters
from tablewright.plans.retail_loads import DEFAULT_ADDRESS, DEFAULT_CONTACT, GOLD_SCHEMA, gold_candidates
from tablewright.session import materialize
from tablewright.sources.warehouse import BUCKET, Warehouse, align_columns

ORDER_SCHEMA = StructType([StructField(name, field.dataType) for name, field in zip(ORDER_COLUMNS, GOLD_SCHEMA.fields)])
MAINTENANCE_LOG = "maintenance_log"
_MAINTENANCE = (
    "run_no int, step_no int, table_name string, rows_before bigint, rows_added bigint, rows_removed bigint,"
    " rows_changed bigint, rows_after bigint"
)
ERASURE_LOG = "erasure_log"
_ERASED = ("request_count", "registrations_deleted", "orders_detached", "gold_orders_detached")


def compare_states(before: DataFrame, after: DataFrame, key: str, ignore: tuple[str, ...] = (), sized: bool = False) -> dict[str, int]:
    """Keys added, removed and changed (in columns other than ``ignore``) between two states of a table.

    ``invalid`` counts the keys that are NULL or repeated in the later state. NULLs are equal. Each key's rows
    meet in one grouping. With ``sized``, ``rows_before`` counts the rows of the earlier state in the same pass.
    """
    values = F.struct(*[c for c in after.columns if c != key and c not in ignore]).alias("values")
    rows = before.select(key, F.lit(False).alias("new"), values).unionByName(after.select(key, F.lit(True).alias("new"), values))
    new = F.col("new")
    keys = rows.groupBy(key).agg(
        F.count_if(~new).alias("n_old"), F.count_if(new).alias("n_new"),
        F.max(F.when(~new, F.col("values"))).alias("old"), F.max(F.when(new, F.col("values"))).alias("now"),
    )
    old, now = F.col("n_old") > 0, F.col("n_new") > 0
    size = [F.coalesce(F.sum("n_old"), F.lit(0)).alias("rows_before")] if sized else []
    return keys.agg(
        F.count_if(now & ~old).alias("added"), F.count_if(old & ~now).alias("removed"),
        F.count_if(old & now & ~F.col("old").eqNullSafe(F.col("now"))).alias("changed"),
        F.count_if((F.col("n_new") > 1) | (now & F.col(key).isNull())).alias("invalid"), *size,
    ).first().asDict()


def replace_logged(
    warehouse: Warehouse, run_no: int, step_no: int, table: str, key: str, rows: DataFrame,
    only: list[int] | None = None, ignore: tuple[str, ...] = (),
) -> None:
    """Replace ``table``, or its buckets ``only``, with ``rows``, and log what that changes; both take effect together.

    The written rows are checked first: a NULL or repeated key leaves the table as it was.
    """
    state = warehouse.write(table, rows, only=only)
    schema = warehouse.schema(table)
    written = warehouse.spark.read.schema(schema).parquet(state["path"]).select(*schema.names)
    counts = compare_states(warehouse.read(table, only), written, key, ignore, sized=True)
    if counts["invalid"]:
        raise KeyViolation(f"{table}: {counts['invalid']} values of {key} are NULL or repeated")
    stored = counts["rows_before"] + (0 if only is None else warehouse.read(table, besides=only).count())
    entry = (run_no, step_no, table, stored, counts["added"], counts["removed"], counts["changed"], stored + counts["added"] - counts["removed"])
    log = warehouse.read(MAINTENANCE_LOG).unionByName(warehouse.spark.createDataFrame([entry], _MAINTENANCE))
    warehouse.switch({table: state, MAINTENANCE_LOG: warehouse.write(MAINTENANCE_LOG, log.coalesce(1))})
    warehouse.sweep()


def start_tables(warehouse: Warehouse, customers: DataFrame, suppliers: DataFrame) -> None:
    """Create the lasting tables that the warehouse lacks: customers and suppliers as given, the others empty."""
    # Orders and customers are changed in parts, so they are kept in hash buckets of their keys.
    if not warehouse.exists("customers"):
        warehouse.commit("customers", customers, bucket_by=["customer_id"])
    if not warehouse.exists("orders"):
        warehouse.commit("orders", warehouse.spark.createDataFrame([], ORDER_SCHEMA), bucket_by=["order_id"])
    if not warehouse.exists("suppliers"):
        warehouse.commit("suppliers", suppliers)
    warehouse.create_if_missing("gold_orders", GOLD_SCHEMA)
    warehouse.create_if_missing("product_dimension", DIMENSION_SCHEMA)
    warehouse.create_if_missing(MAINTENANCE_LOG, StructType.fromDDL(_MAINTENANCE))


def maintain_tables(
    warehouse: Warehouse, run_no: int, orders: DataFrame, products: DataFrame, master: DataFrame, lookup: DataFrame, *,
    gold_threshold: float = 400, customer_id: int | None = None, contact: str = DEFAULT_CONTACT, address: str = DEFAULT_ADDRESS,
    supplier_threshold: int = 450, now: dt.datetime = DEFAULT_RUN_CLOCK,
) -> DataFrame:
    """One maintenance run over the lasting tables (see ``start_tables``); returns the log of all runs.

    In order: new ``orders`` are appended in a folder of their own, the gold orders rebuilt, pending orders set to shipped, one customer's
    contact (default: the smallest id) updated, suppliers above a threshold deleted unless ``products`` refer to them, and the product
    dimension rebuilt from ``master`` and ``lookup``. A change that knows its keys rewrites only the buckets these fall in.
    Calling it again with a ``run_no`` that stopped does only the steps that are missing.
    """

    def append_orders():
        stored = warehouse.read("orders").select("order_id")
        new = latest_per_key(orders.select(*ORDER_COLUMNS), ["order_id"], []).join(stored, "order_id", "left_anti")
        # No stored order has a new one's id, so stored orders are neither written nor compared again.
        return new.withColumn(BUCKET, F.lit(warehouse.free_folder("orders"))), []

    def refresh_gold():
        marked = gold_candidates(warehouse.read("orders").select(*ORDER_COLUMNS), warehouse.read("customers"), gold_threshold)
        return align_columns(marked.where(~F.col("__orphan")).select(*ORDER_COLUMNS), GOLD_SCHEMA, by="position"), None

    def ship_pending():
        return _updated(warehouse, "orders", F.col("status") == "Pending", {"status": F.lit("Shipped")})

    def update_contact():
        chosen = customer_id if customer_id is not None else warehouse.read("customers").agg(F.min("customer_id")).first()[0]
        values = {"contact_info": F.lit(contact), "address": F.lit(address)}
        return _updated(warehouse, "customers", F.col("customer_id") == F.lit(chosen), values)

    def delete_suppliers():
        stored, condition = warehouse.read("suppliers"), F.col("supplier_id") > supplier_threshold
        used = referenced_keys(products, "supplier_id", stored.where(condition).select("supplier_id"), "supplier_id")
        return (stored if used.limit(1).collect() else delete_where(stored, condition)), None

    def refresh_products():
        return align_columns(dimension_rows(master, lookup, now), DIMENSION_SCHEMA, by="position"), None

    steps = [
        ("orders", "order_id", append_orders), ("gold_orders", "gold_order_id", refresh_gold), ("orders", "order_id", ship_pending),
        ("customers", "customer_id", update_contact), ("suppliers", "supplier_id", delete_suppliers),
        ("product_dimension", "product_pk", refresh_products),
    ]
    done = {row["step_no"] for row in warehouse.read(MAINTENANCE_LOG).where(F.col("run_no") == run_no).collect()}
    for step_no, (table, key, next_state) in enumerate(steps, 1):
        if step_no not in done:
            rows, only = next_state()
            replace_logged(warehouse, run_no, step_no, table, key, rows, only, ignore=("load_ts",))
    return warehouse.read(MAINTENANCE_LOG)


def _updated(warehouse: Warehouse, table: str, condition: F.Column, assignments: dict[str, F.Column]) -> tuple[DataFrame, list[int] | None]:
    """The rows of the buckets that an update touches, after it, and those buckets."""
    touched = warehouse.buckets_holding(table, warehouse.read(table).where(condition))
    return update_where(warehouse.read(table, touched), condition, assignments), touched


# -- erasure ---------------------------------------------------------------------------------


def erase_people(
    warehouse: Warehouse, requests: DataFrame, customers: str = "shop_customers", orders: str = "purchase_orders", gold: str = "gold_orders"
) -> DataFrame:
    """Erase the people behind the requested ``customer_id``s, and return the log of everyone erased so far.

    A person is a whole identity cluster: all of its registrations are deleted. Orders stay, in both order
    tables, without their customer id. All tables and the log change in one switch: a run that stops before it has erased nothing, and
    is simply repeated. Requested ids without a registration are passed over, so repeating requests erases nothing more.
    Versions of the tables that this ``warehouse`` object wrote before are removed; those of earlier runs are left to the storage's retention.
    """
    people, wanted = warehouse.read(customers), requests.select("customer_id").distinct()
    clusters = identity_clusters(people.select("customer_id", "tax_id", "contact_info").dropDuplicates(["customer_id"]))
    asked = clusters.join(wanted, "customer_id", "left_semi").select(F.col("cluster_id").alias("person_id")).distinct()
    members = clusters.select("customer_id", F.col("cluster_id").alias("person_id")).join(asked, "person_id", "left_semi")
    members = materialize(members, "erased")

    def counted(name: str, rows: DataFrame) -> DataFrame:
        counts = rows.join(members, "customer_id").groupBy("person_id").agg(F.count(F.lit(1)).alias("n"))
        return counts.select("person_id", *[(F.col("n") if c == name else F.lit(0)).cast("bigint").alias(c) for c in _ERASED])

    bought, golden = warehouse.read(orders), warehouse.read(gold)
    log = counted("request_count", wanted)
    log = log.unionByName(counted("registrations_deleted", people.select("customer_id")))
    log = log.unionByName(counted("orders_detached", distinct_orders(bought, "customer_id")))
    log = log.unionByName(counted("gold_orders_detached", golden.select("gold_order_id", F.col("gold_customer_id").alias("customer_id")).distinct()))
    log = log.groupBy("person_id").agg(*[F.sum(c).alias(c) for c in _ERASED])
    warehouse.create_if_missing(ERASURE_LOG, log.schema)

    def detached(rows: DataFrame, column: str) -> DataFrame:
        gone = members.select(F.col("customer_id").alias("__gone"))
        kept = F.when(F.col("__gone").isNull(), F.col(column)).alias(column)
        return rows.join(gone, F.col(column) == F.col("__gone"), "left").select(*[kept if c == column else F.col(c) for c in rows.columns])

    warehouse.switch({
        customers: warehouse.write(customers, people.join(members.select("customer_id"), "customer_id", "left_anti")),
        orders: warehouse.write(orders, detached(bought, "customer_id")),
        gold: warehouse.write(gold, detached(golden, "gold_customer_id")),
        ERASURE_LOG: warehouse.write(ERASURE_LOG, warehouse.read(ERASURE_LOG).unionByName(log)),
    })
    warehouse.sweep(keep=0)
    return warehouse.read(ERASURE_LOG)
