"""A warehouse of Parquet tables kept in the Spark session catalog.

Each table is a catalog table (``USING parquet``) whose files live under the
warehouse folder. Every change that rewrites a table writes its next state to a
new folder first. One small file in the warehouse folder, ``tables.json``, says
which folder each table's current state is in; replacing that file is the only
step that makes a change take effect, and the catalog follows it. That gives
the properties the loads rely on:

- a job that stops before the switch leaves every table exactly as it was, and
  one that stops after it has finished its change;
- several tables can change together, or not at all;
- a new session that opens the same folder finds the tables as they were left,
  also where the catalog only lives as long as the session;
- a next state computed from the table itself never overwrites the files it
  is reading;
- a table can start out attached to raw input files it must never modify;
  the first rewrite moves it into the warehouse folder.

Appends to a table that already lives in the warehouse folder add files in
place through ``INSERT INTO``. One job at a time may change a warehouse.

A table may be kept in hash buckets of its key, each in a folder of its own. A change
that knows its keys then reads and writes only the buckets these fall in, and all
other buckets keep their files. Rows are read without their bucket's number. A load that knows when its
rows will be replaced may put them into folders with numbers below zero, to drop these as a whole later, and
an append of rows with new keys may put them there to leave all buckets as they are. Rows there belong to any
bucket, so the next merge or update reads the whole table and puts it back into buckets.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable, Sequence
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from tablewright.session import run_folder

#: The partition column of tables in buckets, and the usual number of buckets.
BUCKET = "hash_bucket"
BUCKETS = 16
_GROUPS = 1009


def _quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def bucket_number(schema: StructType, bucket_by: Sequence[str], buckets: int) -> Column:
    """The bucket of a row of a table with ``schema``, by the hash of the last of its columns ``bucket_by``.

    Rows that differ in the columns before that one lie in other buckets.
    """
    *groups, last = [F.col(_quote(c)).cast(schema[c].dataType) for c in bucket_by]
    number = F.pmod(F.xxhash64(last), F.lit(buckets))
    return (number + F.pmod(F.xxhash64(*groups), F.lit(_GROUPS)) * buckets if groups else number).cast("int")


def align_columns(df: DataFrame, schema: StructType, by: str = "name") -> DataFrame:
    """Bind ``df``'s columns to ``schema`` by name or by position, casting each to its type.

    By name, every target column must be present in ``df`` (in any order);
    extra columns are an error. By position, ``df`` must have exactly as many
    columns as the target, and its names are ignored.
    """
    if by == "position":
        if len(df.columns) != len(schema.fields):
            raise ValueError(
                f"positional write needs {len(schema.fields)} columns, got {len(df.columns)}"
            )
        return df.select(
            [F.col(_quote(src)).cast(f.dataType).alias(f.name) for src, f in zip(df.columns, schema.fields)]
        )
    if by != "name":
        raise ValueError("by must be 'name' or 'position'")
    lower = {c.lower(): c for c in df.columns}
    missing = [f.name for f in schema.fields if f.name.lower() not in lower]
    extra = sorted(set(lower) - {f.name.lower() for f in schema.fields})
    if missing or extra:
        raise ValueError(f"columns do not match the table: missing {missing}, unexpected {extra}")
    return df.select([F.col(_quote(lower[f.name.lower()])).cast(f.dataType).alias(f.name) for f in schema.fields])


class Warehouse:
    """Tables of one Spark database whose data lives under ``location``."""

    def __init__(self, spark: SparkSession, database: str, location: str):
        self.spark = spark
        self.database = database
        self.location = location.rstrip("/")
        self._made: list[str] = []
        #: The versions that the catalog is known to be at.
        self._current: dict[str, str] = {}
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {_quote(database)} LOCATION '{self.location}'")
        for table in self._states():
            self.exists(table)

    @classmethod
    def for_run(cls, spark: SparkSession, kind: str = "run") -> "Warehouse":
        """A new, empty warehouse under the session's shared folder."""
        folder = run_folder(spark, kind)
        database = "tw_" + folder.rsplit("-", 1)[-1]
        return cls(spark, database, folder)

    # -- names and metadata -------------------------------------------------

    def qualified(self, table: str) -> str:
        return f"{_quote(self.database)}.{_quote(table)}"

    def exists(self, table: str) -> bool:
        """True if the table is there; the catalog is brought up to its current state first."""
        state = self._states().get(table)
        if state and self._current.get(table) == state["version"]:
            return True
        known = self.spark.catalog.tableExists(f"{self.database}.{table}")
        if state and not (known and self._registered_version(table) == state["version"]):
            self._register(table, state)
        if state:
            self._current[table] = state["version"]
        return known or state is not None

    def read(self, table: str, only: Iterable[int] | None = None, besides: Iterable[int] | None = None) -> DataFrame:
        """The table's rows; with ``only``, those of some buckets, and with ``besides``, those of all others."""
        self.exists(table)
        rows = self.spark.table(self.qualified(table))
        rows = rows if only is None else rows.where(F.col(BUCKET).isin(list(only)))
        return (rows if besides is None else rows.where(~F.col(BUCKET).isin(list(besides)))).drop(BUCKET)

    def schema(self, table: str) -> StructType:
        return self.read(table).schema

    def table_location(self, table: str) -> str:
        rows = self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.qualified(table)}").collect()
        for row in rows:
            if row[0] == "Location":
                return row[1]
        raise ValueError(f"table {table} has no location")

    def _inside(self, path: str) -> bool:
        plain = path.removeprefix("file:")
        return plain.startswith(self.location.removeprefix("file:") + "/")

    # -- current states -----------------------------------------------------

    def _pointer(self):
        """The file that says where each table's current state is, and its file system."""
        hadoop = self.spark._jvm.org.apache.hadoop.fs
        path = hadoop.Path(f"{self.location}/tables.json")
        files = path.getFileSystem(self.spark._jsc.hadoopConfiguration())
        return hadoop, files, files.makeQualified(path)

    def _states(self) -> dict[str, dict]:
        _, files, path = self._pointer()
        if not files.exists(path):
            return {}
        stream = files.open(path)
        try:
            return json.loads(self.spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
        finally:
            stream.close()

    def switch(self, states: dict[str, dict]) -> None:
        """Make written states (see ``write`` and ``write_partitions``) the current ones, all at once."""
        hadoop, files, path = self._pointer()
        draft = hadoop.Path(path.getParent(), f"tables-{uuid.uuid4().hex}.json")
        stream = files.create(draft)
        stream.write(bytearray(json.dumps(self._states() | states).encode()))
        stream.close()
        replace = self.spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
        replace[0] = hadoop.Options.Rename.OVERWRITE
        conf = self.spark._jsc.hadoopConfiguration()
        hadoop.FileContext.getFileContext(files.getUri(), conf).rename(draft, path, replace)
        for table in states:
            self.exists(table)

    def _registered_version(self, table: str) -> str | None:
        rows = self.spark.sql(f"SHOW TBLPROPERTIES {self.qualified(table)}").collect()
        return next((row["value"] for row in rows if row["key"] == "version"), None)

    def _register(self, table: str, state: dict) -> None:
        """Point the catalog at a state. Every table is external, so no files are removed."""
        name, by = self.qualified(table), state["partition_by"]
        parts = f"PARTITIONED BY ({', '.join(map(_quote, by))})" if by else ""
        self.spark.sql(f"DROP TABLE IF EXISTS {name}")
        self.spark.sql(f"CREATE TABLE {name} ({state['columns']}) USING parquet {parts} LOCATION '{state['path']}'")
        if state["folders"]:
            quoted = lambda text: "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
            places = [f"PARTITION ({_quote(by[0])} = {quoted(value)}) LOCATION {quoted(folder)}" for value, folder in state["folders"].items()]
            self.spark.sql(f"ALTER TABLE {name} ADD {' '.join(places)}")
        # Set last: a table without its version is registered anew.
        self.spark.sql(f"ALTER TABLE {name} SET TBLPROPERTIES ('version' = '{state['version']}')")
        self.spark.catalog.refreshTable(name)

    @staticmethod
    def _state(schema: StructType, path: str, partition_by: list[str], folders: dict[str, str], bucket_by: Sequence[str] = (), buckets: int = 0) -> dict:
        last = [schema[c] for c in partition_by]
        columns = StructType([f for f in schema.fields if f.name not in partition_by] + last).toDDL()
        return {
            "version": uuid.uuid4().hex, "columns": columns, "path": path, "partition_by": partition_by, "folders": folders,
            "bucket_by": list(bucket_by), "buckets": buckets,
        }

    def _folders(self, path: str, partition_by: list[str]) -> dict[str, str]:
        """The folder of each value of the partition column under ``path``."""
        if not partition_by:
            return {}
        hadoop, files, _ = self._pointer()
        names = [status.getPath().getName() for status in files.listStatus(hadoop.Path(path))]
        return {unquote(name.split("=", 1)[1]): f"{path}/{name}" for name in names if "=" in name}

    # -- definition ---------------------------------------------------------

    def attach(self, table: str, path: str) -> str:
        """Register existing Parquet data as ``table``; the data itself is never written."""
        if not self.exists(table):
            self.spark.sql(f"CREATE TABLE {self.qualified(table)} USING parquet LOCATION '{path}'")
        return self.qualified(table)

    def create_if_missing(self, table: str, schema: StructType) -> bool:
        """Create an empty table with ``schema`` unless one exists; True when created."""
        if self.exists(table):
            return False
        path = self._new_version_path(table)
        self.spark.createDataFrame([], schema).write.parquet(path)
        self.switch({table: self._state(schema, path, [], {})})
        return True

    def add_column(self, table: str, column: str, data_type: str) -> None:
        """Append a nullable column; rows already stored read it as NULL."""
        added, held = StructType.fromDDL(f"{_quote(column)} {data_type}"), self._states().get(table)
        schema = StructType([*self.spark.table(self.qualified(table)).schema.fields, *added.fields])
        if held is None:
            state = self._state(schema, self.table_location(table), [], {})
        else:
            state = self._state(schema, held["path"], held["partition_by"], held["folders"], held["bucket_by"], held["buckets"])
        self.switch({table: state})

    # -- writes -------------------------------------------------------------

    def _new_version_path(self, table: str) -> str:
        path = f"{self.location}/{table}/v-{uuid.uuid4().hex[:12]}"
        self._made.append(path)
        return path

    def sweep(self, keep: int = 2) -> None:
        """Remove the folders written through this object that no table uses any more, except the ``keep`` newest.

        DataFrames read before the last changes of a table can't be computed after that.
        """
        states = self._states().values()
        used = {state["path"] for state in states} | {f.rsplit("/", 1)[0] for state in states for f in state["folders"].values()}
        hadoop, files, _ = self._pointer()
        unused = [path for path in self._made if path not in used]
        for path in unused[: max(0, len(unused) - keep)]:
            files.delete(hadoop.Path(path), True)
            self._made.remove(path)

    def partition_columns(self, table: str) -> list[str]:
        return [c.name for c in self.spark.catalog.listColumns(f"{self.database}.{table}") if c.isPartition]

    def bucket(self, table: str) -> Column | None:
        """The number of a row's bucket in ``table``; None if it is not kept in buckets."""
        held = self._states().get(table) or {}
        return bucket_number(self.schema(table), held["bucket_by"], held["buckets"]) if held.get("buckets") else None

    def buckets_holding(self, table: str, keys: DataFrame) -> list[int] | None:
        """The buckets of ``table`` that rows with these ``keys`` fall in; None if it is not kept in buckets."""
        number = self.bucket(table)
        if number is None:
            return None
        found, held = {row[0] for row in keys.select(number).distinct().collect()}, set(map(int, self._states()[table]["folders"]))
        return sorted(found | held if found and held and min(held) < 0 else found)

    def free_folder(self, table: str) -> int:
        """A number below zero that no folder of ``table`` has, for rows that are kept apart from its buckets."""
        return min([0, *map(int, self._states()[table]["folders"])]) - 1

    def in_buckets(self, table: str, rows: DataFrame, bucket_by: Sequence[str], buckets: int = BUCKETS) -> DataFrame:
        """``rows`` with the numbers of their buckets, each bucket in few tasks; ``write`` takes them as they are.

        The buckets are those that the table has, or the given ones if it has none yet.
        """
        held = self._states().get(table) or {}
        if held.get("buckets"):
            bucket_by, buckets = held["bucket_by"], held["buckets"]
        schema = self.schema(table) if self.exists(table) else rows.schema
        return rows.withColumn(BUCKET, bucket_number(schema, bucket_by, buckets)).hint("rebalance", BUCKET)

    def write(
        self, table: str, next_state: DataFrame, by: str = "name", partition_by: list[str] | None = None,
        bucket_by: Sequence[str] = (), buckets: int = BUCKETS, only: Iterable | None = None,
    ) -> dict:
        """Write ``next_state`` to a new folder; the table stays as it is until ``switch`` gets the result.

        ``partition_by`` sets (or changes) the table's partition column. With ``bucket_by``, a table
        that is in no buckets yet is put into hash buckets of these columns. A table that isn't there yet
        gets the columns of ``next_state``. With ``only``, ``next_state`` holds all rows of just these
        buckets, or values of the partition column, and the others keep their files.
        """
        there, held = self.exists(table), self._states().get(table) or {}
        schema = self.schema(table) if there else StructType([f for f in next_state.schema.fields if f.name != BUCKET])
        if held.get("buckets") and partition_by is None:
            bucket_by, buckets = held["bucket_by"], held["buckets"]
        if bucket_by:
            schema, parts = StructType([*schema.fields, StructField(BUCKET, IntegerType())]), [BUCKET]
            if BUCKET not in next_state.columns:
                placed = align_columns(next_state, StructType(schema.fields[:-1]), by=by)
                next_state, by = self.in_buckets(table, placed, bucket_by, buckets), "name"
        else:
            buckets, parts = 0, self.partition_columns(table) if there and partition_by is None else list(partition_by or [])
        aligned, path = align_columns(next_state, schema, by=by), self._new_version_path(table)
        (aligned.write.partitionBy(*parts) if parts else aligned.write).parquet(path)
        folders = self._folders(path, parts)
        if only is not None:
            gone = set(map(str, only))
            folders = {value: folder for value, folder in held["folders"].items() if value not in gone} | folders
        return self._state(schema, path, parts, folders, bucket_by, buckets)

    def commit(self, table: str, next_state: DataFrame, **layout) -> DataFrame:
        """Replace the whole table, or a part of it, with ``next_state``, which may read what it replaces; see ``write``."""
        self.switch({table: self.write(table, next_state, **layout)})
        return self.read(table)

    def append(self, table: str, rows: DataFrame, by: str = "name") -> DataFrame:
        """Add ``rows`` to the table.

        A table stored in the warehouse folder gets new files in place. A table
        still attached to outside data is first moved: its current rows and the
        new ones are committed together as a new version.
        """
        schema = self.schema(table)
        aligned = align_columns(rows, schema, by=by)
        held = self._states().get(table) or {}
        if held.get("buckets"):
            touched = self.buckets_holding(table, aligned)
            return self.commit(table, self.read(table, touched).unionByName(aligned), only=touched)
        if self._inside(self.table_location(table)):
            aligned.write.insertInto(self.qualified(table))
            if parts := held.get("partition_by"):
                self.switch({table: held | {"version": uuid.uuid4().hex, "folders": self._folders(held["path"], parts) | held["folders"]}})
            self.spark.catalog.refreshTable(self.qualified(table))
            return self.read(table)
        return self.commit(table, self.read(table).unionByName(aligned))

    def put(self, table: str, rows: DataFrame) -> DataFrame:
        """Add ``rows`` in place of stored rows equal to them, so that a rerun adds nothing."""
        held, aligned = self.read(table), align_columns(rows, self.schema(table))
        new = aligned.select([F.col(_quote(c)).alias(f"__{c}") for c in held.columns]).distinct()
        same = [held[_quote(c)].eqNullSafe(new[_quote(f"__{c}")]) for c in held.columns]
        return self.commit(table, held.join(new, same, "left_anti").unionByName(aligned))

    def truncate(self, table: str) -> DataFrame:
        """Remove every row, keeping the table and its schema."""
        schema = self.schema(table)
        return self.commit(table, self.spark.createDataFrame([], schema))
