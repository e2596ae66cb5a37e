"""Commits that stop half-way, and warehouses opened again, as after a new start."""

from __future__ import annotations

import tempfile
import uuid

import pytest
from pyspark.sql import functions as F

from tablewright.plans import catalog
from tablewright.sources.tables import read_table, table_path
from tablewright.sources.warehouse import Warehouse
from tablewright.streaming import service_feed as feed_streams
from tablewright.streaming.runner import folder_stream
from tests.compare import assert_same, spark_rows
from tests.conftest import duck


def _opened_again(warehouse: Warehouse) -> Warehouse:
    """The same folder under a database that knows none of its tables, as a new session's catalog would."""
    return Warehouse(warehouse.spark, f"again_{uuid.uuid4().hex[:8]}", warehouse.location)


@pytest.mark.parametrize("partition_by", [[], ["kind"]])
@pytest.mark.parametrize("step,rows_after", [("write", 1), ("switch", 1), ("_register", 4), ("_registered_version", 4)])
def test_a_stop_at_any_step_leaves_the_old_or_the_new_state(spark, monkeypatch, partition_by, step, rows_after):
    warehouse = Warehouse.for_run(spark, "test")
    rows = spark.range(4).select("id", (F.col("id") % 2).cast("string").alias("kind"))
    warehouse.create_if_missing("t", rows.schema)
    warehouse.commit("t", rows.limit(1), partition_by=partition_by)
    state = warehouse.write("t", rows)

    def stopped(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch:
        patch.setattr(Warehouse, step, stopped)
        with pytest.raises(KeyboardInterrupt):
            warehouse.commit("t", rows) if step == "write" else warehouse.switch({"t": state})
    assert warehouse.read("t").count() == rows_after
    assert _opened_again(warehouse).read("t").count() == rows_after
    assert sorted(spark_rows(warehouse.commit("t", rows).select("id", "kind"))) == sorted(spark_rows(rows))


def test_partitions_written_apart_are_found_again(spark):
    warehouse = Warehouse.for_run(spark, "test")
    rows = spark.createDataFrame([(1, "a"), (2, "it's")], "id long, kind string")
    warehouse.create_if_missing("t", rows.schema)
    warehouse.commit("t", rows, partition_by=["kind"])
    warehouse.commit("t", spark.createDataFrame([(3, "it's")], rows.schema), only=["it's"])
    for held in (warehouse, _opened_again(warehouse)):
        assert sorted(spark_rows(held.read("t").select("id", "kind"))) == [(1, "a"), (3, "it's")]


def test_a_failing_refresh_leaves_both_tables(spark, sf_small):
    warehouse = Warehouse.for_run(spark, "test")
    warehouse.attach("product_target", table_path(sf_small, "product_target"))
    before = warehouse.read("product_target").count()
    tables = [read_table(spark, sf_small, t) for t in ("service_feed", "service_codes", "product_master", "medicine_lookup")]
    broken = tables[2].withColumn("origin", F.raise_error(F.lit("unreadable")).cast("string"))
    with pytest.raises(Exception, match="unreadable"):
        catalog.run_catalog_load(warehouse, *tables[:2], broken, tables[3])
    assert warehouse.read("product_target").count() == before
    assert warehouse.read("product_dimension").count() == 0
    assert warehouse.read(catalog.LOAD_LOG).count() == 0
    catalog.run_catalog_load(warehouse, *tables)
    counts = warehouse.read(catalog.LOAD_LOG).first()
    assert warehouse.read("product_target").count() == before + counts["num_inserted"] > before


def test_named_loads_build_on_a_lasting_warehouse(spark, sf_small):
    warehouse = Warehouse.for_run(spark, "test")
    catalog.product_incremental_upsert(spark, sf_small, warehouse=warehouse)
    catalog.product_upsert(spark, sf_small, warehouse=_opened_again(warehouse))
    log = _opened_again(warehouse).read(catalog.LOAD_LOG).orderBy("logged_at").collect()
    assert len(log) == 2 and log[1]["num_updated"] >= log[0]["num_inserted"] > 0


def test_a_stream_goes_on_in_a_new_session(spark, sf_small):
    base = tempfile.mkdtemp(prefix="run-resume-", dir="/tmp")
    first, second = read_table(spark, sf_small, "service_feed").randomSplit([0.5, 0.5], seed=5)
    warehouse = Warehouse.for_run(spark, "test")
    stream = lambda: folder_stream(spark, f"{base}/in", table_path(sf_small, "service_feed"))
    first.write.parquet(f"{base}/in")
    feed_streams.maintain_latest(stream(), warehouse, checkpoint=f"{base}/ck")
    second.write.mode("append").parquet(f"{base}/in")
    with pytest.raises(ValueError, match="belongs to a run"):
        feed_streams.maintain_latest(stream(), Warehouse.for_run(spark, "test"), checkpoint=f"{base}/ck")
    out = feed_streams.maintain_latest(stream(), _opened_again(warehouse), checkpoint=f"{base}/ck")
    assert_same(out, duck(sf_small), feed_streams.SERVICE_FEED_STREAM_LATEST_SQL)
