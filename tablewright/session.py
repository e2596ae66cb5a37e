"""Session helpers: the shared work folder and a local session for tests and scripts."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this setting names storage that every executor can reach,
    so written tables, stream checkpoints and ``DataFrame.checkpoint()``
    all go there; a cluster session without it is refused rather than
    given a folder on one machine's disk. Only a local session with no
    setting gets a fresh local folder, registered as its checkpoint folder.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; set it to a folder every executor can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tablewright-"))
        root = sc.getCheckpointDir()
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def run_folder(spark: SparkSession, kind: str) -> str:
    """A new, unique folder under the shared root for one run of a job."""
    return f"{shared_root(spark)}/tablewright/{kind}-{uuid.uuid4().hex[:12]}"


def local_session(cores: int = 8, app: str = "tablewright") -> SparkSession:
    """A local session configured the way the jobs expect: AQE on, UI off, UTC clock."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(cores))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", os.environ.get("TABLEWRIGHT_DRIVER_MEMORY", "8g"))
    )
    return builder.getOrCreate()


def materialize(df, kind: str = "step"):
    """Write ``df`` once to a Parquet table in the shared folder and read it back.

    This cuts the lineage like ``DataFrame.checkpoint()`` but computes the rows
    only once (an eager checkpoint of an unpersisted plan computes it twice),
    stores them columnar, and survives the loss of any executor. Use it for a
    result that several later steps read, or to end an iteration's lineage.
    """
    spark = df.sparkSession
    path = f"{run_folder(spark, kind)}/data"
    df.write.parquet(path)
    return spark.read.parquet(path)
