"""Warehouse table maintenance and analytics on Spark.

The package rebuilds a retail, HR and health-product-catalog warehouse's
loads and reports as Spark jobs: filters, joins, aggregates, ranking and
text cleansing; insert, update, delete and merge over Parquet tables with
key checks; and the batch and streaming loads built from them.

Sub-packages:

- ``sources``: reading the raw tables and the warehouse that holds written tables.
- ``functions``: column expressions (cleansing, decoding, time shifts).
- ``operators``: reusable DataFrame operators (merge, key checks, latest row
  per key, global numbering, connected components, sketches, models).
- ``plans``: the named jobs, one function of ``(spark, source_dir)`` each.
- ``streaming``: Structured Streaming versions of the loads.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
