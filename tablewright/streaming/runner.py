"""Starting file streams and running them over all available input."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tablewright.session import run_folder
from tablewright.sources.tables import table_path
from tablewright.sources.warehouse import Warehouse


def table_stream(
    spark: SparkSession,
    source_dir: str,
    table: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream the Parquet files of ``table`` in ``source_dir`` as they arrive.

    The table may be one file or a folder of part files. A file stream takes a
    single file only from a pattern, so the name is written as one that nothing
    else matches. The schema comes from the files already there.
    """
    schema = spark.read.parquet(table_path(source_dir, table)).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(table_path(source_dir, table).removesuffix("t") + "[t]")


def folder_stream(
    spark: SparkSession,
    folder: str,
    like: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream every Parquet file landing in ``folder``, with the schema of the data at ``like``."""
    schema = spark.read.parquet(like).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def require_table_of(checkpoint: str | None, warehouse: Warehouse, table: str) -> None:
    """Refuse to go on from a ``checkpoint`` whose ``table`` is gone: what it had written would be missing."""
    if checkpoint and not warehouse.exists(table):
        path = warehouse.spark._jvm.org.apache.hadoop.fs.Path(f"{checkpoint}/offsets")
        if path.getFileSystem(warehouse.spark._jsc.hadoopConfiguration()).exists(path):
            raise ValueError(f"{checkpoint} belongs to a run whose table {table} is not in {warehouse.location}")


def run_available(
    result: DataFrame,
    kind: str,
    *,
    foreach_batch: Callable[[DataFrame, int], None] | None = None,
    output_mode: str = "append",
    sink: str | None = None,
    checkpoint: str | None = None,
) -> DataFrame | None:
    """Process all input available now, in as many micro-batches as needed, then stop.

    Without ``foreach_batch`` the rows go to a Parquet file sink (exactly once,
    through the sink's commit log) and the sink is returned as a DataFrame.
    ``sink`` and ``checkpoint`` default to new folders under the shared root;
    pass the same ones again to resume a stopped run.
    """
    spark = result.sparkSession
    base = run_folder(spark, kind)
    checkpoint = checkpoint or f"{base}/checkpoint"
    writer = result.writeStream.option("checkpointLocation", checkpoint).outputMode(output_mode)
    writer = writer.trigger(availableNow=True)
    if foreach_batch is not None:
        query = writer.foreachBatch(foreach_batch).start()
    else:
        sink = sink or f"{base}/sink"
        query = writer.format("parquet").option("path", sink).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"stream {kind} failed: {query.exception()}")
    if foreach_batch is not None:
        return None
    return spark.read.schema(result.schema).parquet(sink)
