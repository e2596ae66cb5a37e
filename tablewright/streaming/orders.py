"""Structured Streaming jobs over orders: running daily totals and streaming validation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from tablewright.plans.retail import ORDER_COLUMNS
from tablewright.plans.retail_loads import classify_orders
from tablewright.session import materialize
from tablewright.sources.tables import read_table
from tablewright.sources.warehouse import Warehouse
from tablewright.streaming.runner import require_table_of, run_available, table_stream

ORDERS = "purchase_orders"


def daily_totals(stream: DataFrame) -> DataFrame:
    """Per order date: distinct orders and their total, with copies counted once.

    Order ids already seen are kept in the deduplication state, so a copy
    arriving in a later micro-batch is dropped before it reaches the totals.
    """
    orders = stream.dropDuplicates(["order_id"])
    return orders.groupBy("order_date").agg(
        F.count(F.lit(1)).alias("order_count"),
        F.sum("order_total").cast("decimal(20,2)").alias("total"),
    )


def maintain_daily_totals(
    stream: DataFrame, warehouse: Warehouse, table: str = "daily_totals", checkpoint: str | None = None
) -> DataFrame:
    """Keep ``table`` equal to the daily totals of the orders seen on ``stream``."""
    totals = daily_totals(stream)
    require_table_of(checkpoint, warehouse, table)
    warehouse.create_if_missing(table, totals.schema)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        current = warehouse.read(table)
        unchanged = current.join(batch.select("order_date"), "order_date", "left_anti")
        warehouse.commit(table, unchanged.unionByName(batch))
        batch.unpersist()

    run_available(totals, "orders-daily", foreach_batch=write, output_mode="update", checkpoint=checkpoint)
    return warehouse.read(table)


def orders_stream_daily_totals(spark: SparkSession, source_dir: str, max_files_per_trigger: int | None = None,
                               warehouse: Warehouse | None = None, checkpoint: str | None = None) -> DataFrame:
    """Daily order counts and totals, maintained in a warehouse table as orders stream in.

    Give the same ``warehouse`` and ``checkpoint`` again to go on from where a run stopped.
    """
    stream = table_stream(spark, source_dir, ORDERS, max_files_per_trigger)
    return maintain_daily_totals(stream, warehouse or Warehouse.for_run(spark, "orders-daily"), checkpoint=checkpoint)


def route_stream(
    stream: DataFrame,
    customers: DataFrame,
    warehouse: Warehouse,
    clean: str = "orders_clean",
    quarantine: str = "orders_quarantine",
    checkpoint: str | None = None,
) -> DataFrame:
    """Write valid orders to the table ``clean`` and failing ones, with a reason, to ``quarantine``; return both.

    The stream is read once, and one state of seen order ids feeds both tables. Each micro-batch is
    checked by the rules of the batch validation and becomes a partition of both tables in one
    change, so a batch that is run again after a stop takes its own place.
    """
    for table in (clean, quarantine):
        require_table_of(checkpoint, warehouse, table)
        if not warehouse.exists(table):
            columns = StructType([*stream.schema.fields, StructField("reason", StringType()), StructField("batch", LongType())])
            warehouse.commit(table, warehouse.spark.createDataFrame([], columns), partition_by=["batch"])

    def write(batch: DataFrame, batch_id: int) -> None:
        rows = materialize(classify_orders(batch, customers).withColumn("batch", F.lit(batch_id).cast("long")), "classified")
        parts = {clean: rows.where("reason is null"), quarantine: rows.where("reason is not null")}
        warehouse.switch({table: warehouse.write(table, part, only=[batch_id]) for table, part in parts.items()})

    run_available(stream.dropDuplicates(["order_id"]), "orders-routed", foreach_batch=write, checkpoint=checkpoint)
    return warehouse.read(clean).unionByName(warehouse.read(quarantine)).select(*ORDER_COLUMNS, "reason")


def orders_stream_quarantine(spark: SparkSession, source_dir: str, max_files_per_trigger: int | None = None,
                             warehouse: Warehouse | None = None, checkpoint: str | None = None) -> DataFrame:
    """Streamed orders routed to a clean table and a quarantine table; returns both, with reasons.

    Give the same ``warehouse`` and ``checkpoint`` again to go on from where a run stopped.
    """
    stream = table_stream(spark, source_dir, ORDERS, max_files_per_trigger)
    customers = read_table(spark, source_dir, "shop_customers")
    return route_stream(stream, customers, warehouse or Warehouse.for_run(spark, "orders-routed"), checkpoint=checkpoint)


ORDERS_STREAM_DAILY_TOTALS_SQL = """
SELECT order_date, count(*) AS order_count, CAST(sum(order_total) AS DECIMAL(20,2)) AS total
FROM (SELECT DISTINCT * FROM purchase_orders) GROUP BY order_date
"""
