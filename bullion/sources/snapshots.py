"""Landed snapshots and warehouse tables: written aside, then swapped in.

Readers see either the previous version of a table or the new one, never a
half-written folder, and a failed or empty write leaves the previous version
in place. Landing snapshots (one table per source, so thousands of them) are
named through a pointer table appended once per run; the few warehouse
tables are catalog tables whose location is repointed in one catalog call.
"""

from __future__ import annotations

import functools
import json
import re
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bullion.session import read_if_written, shared_dir, written_once


class MissingTable(LookupError):
    """A required landing table is not available; the message lists those that are."""


def _quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _sql_path(path: str) -> str:
    return path.replace("\\", "\\\\").replace("'", "\\'")


def ensure_namespace(spark: SparkSession, namespace: str) -> None:
    """Create the namespace if missing, with its folder under the shared folder."""
    if not spark.catalog.databaseExists(namespace):
        location = f"{shared_dir(spark)}/catalog/{namespace}.db"
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {_quote(namespace)} LOCATION '{_sql_path(location)}'")


def point_table(spark: SparkSession, namespace: str, table: str, location: str,
                existing: set[str] | None = None, schema=None) -> None:
    """Make ``namespace.table`` read the Parquet folder at ``location`` (create or repoint).

    ``existing`` is the namespace's lower-cased table names when the caller
    already listed them; repointing a location also drops cached file listings.
    """
    ensure_namespace(spark, namespace)
    full = f"{_quote(namespace)}.{_quote(table)}"
    present = table.lower() in existing if existing is not None else spark.catalog.tableExists(full)
    if present:
        spark.sql(f"ALTER TABLE {full} SET LOCATION '{_sql_path(location)}'")
    else:
        columns = ""
        if schema is not None:
            # Declaring the columns spares the catalog from reading files to infer them.
            columns = "(" + ", ".join(f"{_quote(f.name)} {f.dataType.simpleString()}" for f in schema.fields) + ") "
        spark.sql(f"CREATE TABLE {full} {columns}USING parquet LOCATION '{_sql_path(location)}'")


def replace_table(df: DataFrame, namespace: str, table: str, root: str | None = None) -> DataFrame:
    """Truncate and reload ``namespace.table`` with ``df``; returns the table as loaded.

    The rows are written to a new version folder first; only a completed
    write is swapped in, so readers never see a half-loaded table and a
    failed load keeps the earlier content.
    """
    spark = df.sparkSession
    base = root or f"{shared_dir(spark)}/warehouse"
    location = f"{base}/{namespace}/{table}/v={uuid.uuid4().hex}"
    df.write.mode("errorifexists").parquet(location)
    point_table(spark, namespace, table, location, schema=df.schema)
    return spark.table(f"{namespace}.{table}")


POINTERS = T.StructType([
    T.StructField("target_table", T.StringType()),
    T.StructField("version", T.StringType()),
    T.StructField("folder", T.StringType()),
    T.StructField("schema_json", T.StringType()),
    T.StructField("source_id", T.StringType()),
    T.StructField("fetched_at", T.TimestampNTZType()),
    T.StructField("rows", T.LongType()),
])


class LandingStore:
    """Landing snapshots under one shared folder, named through a pointer table.

    Each write puts the new rows of every table it touches into a fresh
    version folder (sorted by table, in one job), then appends one
    pointer row per written table, (target_table, version, folder, ...), to
    the store's pointer table in a second, small job. A table name reads its
    rows from the folder of its newest pointer, where Parquet statistics let it skip
    those of other tables. The number of files follows the rows, not the
    tables, so thousands of sources land as cheaply as ten.

    A failed or empty write appends no pointer, so readers keep the previous
    snapshot; a half-written version folder is never pointed at.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.pointer_path = f"{self.root}/_pointers"

    def write(self, df: DataFrame, fetched_col: str = "ingested_at") -> DataFrame:
        """Write one snapshot per ``target_table`` of ``df`` and point each name at it.

        Returns one row per written table: target_table, source_id,
        fetched_at (greatest ``fetched_col``), rows.
        """
        spark = self.spark
        version = f"{time.time_ns():020d}-{uuid.uuid4().hex}"
        folder = f"{self.root}/v={version}"
        rows = df.where(F.col("target_table").isNotNull())
        # Rebalance by table: adaptive execution keeps a table's rows in few files,
        # splitting a table whose rows would overload one task.
        together = rows.hint("rebalance", "target_table").sortWithinPartitions("target_table")
        together.write.mode("errorifexists").parquet(folder)
        schema = T.StructType([f for f in rows.schema.fields if f.name != "target_table"])
        written = spark.read.schema(rows.schema).parquet(folder)
        # By source first: numbers alone are aggregated without sorting the rows.
        sources = written.groupBy("target_table", "source_id").agg(
            F.max(F.col(fetched_col).cast("timestamp_ntz")).alias("fetched_at"), F.count(F.lit(1)).alias("rows")
        )
        pointers = sources.groupBy("target_table").agg(
            F.lit(version).alias("version"),
            F.lit(folder).alias("folder"),
            F.lit(schema.json()).alias("schema_json"),
            F.min("source_id").alias("source_id"),
            F.max("fetched_at").alias("fetched_at"),
            F.sum("rows").alias("rows"),
        )
        # Each run's pointers go to their own version folder, so a run reads back only its own.
        run_pointers = f"{self.pointer_path}/version={version}"
        data_fields = [c for c in POINTERS.fieldNames() if c != "version"]
        pointers.select(*data_fields).coalesce(1).write.mode("errorifexists").parquet(run_pointers)
        return (
            self.spark.read.schema(T.StructType([POINTERS[c] for c in data_fields])).parquet(run_pointers)
            .select("target_table", "source_id", "fetched_at", "rows")
        )

    def _pointer_rows(self) -> DataFrame:
        pointers = read_if_written(self.spark, self.pointer_path, POINTERS)
        return self.spark.createDataFrame([], POINTERS) if pointers is None else pointers

    def current(self) -> DataFrame:
        """The newest pointer of every landed table."""
        newest = F.max_by(F.struct(*[c for c in POINTERS.fieldNames() if c != "target_table"]), F.col("version"))
        return self._pointer_rows().groupBy("target_table").agg(newest.alias("p")).select("target_table", "p.*")

    def superseded(self) -> DataFrame:
        """target_table, version and folder of every snapshot in a folder that no table reads any longer.

        A folder holds all tables of its run, so it stays in use until the last of them is
        replaced. Readers that started earlier may still use those listed; clear them by a rule of the
        storage once no such reader can be left.
        """
        used = self.current().select("folder")
        return self._pointer_rows().join(used, "folder", "left_anti").select("target_table", "version", "folder")

    def _found(self, names: list[str]) -> dict[str, tuple[str, T.StructType]]:
        """The version folder and the columns of the current snapshot of each of ``names`` that was landed."""
        chosen = self.current().where(F.col("target_table").isin(names))
        return {r["target_table"]: (f"{self.root}/v={r['version']}", T.StructType.fromJson(json.loads(r["schema_json"])))
                for r in chosen.select("target_table", "version", "schema_json").collect()}

    def _read(self, name: str, folder: str, schema: T.StructType) -> DataFrame:
        rows = self.spark.read.schema(T.StructType([*schema.fields, POINTERS["target_table"]])).parquet(folder)
        return rows.where(F.col("target_table") == F.lit(name)).select(*map(_quote, schema.fieldNames()))

    def table(self, name: str) -> DataFrame:
        """The current snapshot of ``name``; MissingTable if it was never landed."""
        found = self._found([name])
        if not found:
            raise MissingTable(f"landing table {name!r} has no snapshot")
        return self._read(name, *found[name])

    def tables(self, names: list[str], schema) -> DataFrame:
        """The current snapshots of ``names`` stacked (names never landed are skipped)."""
        parts = [self._read(name, *where) for name, where in sorted(self._found(names).items())]
        if not parts:
            return self.spark.createDataFrame([], schema)
        return functools.reduce(lambda a, b: a.unionByName(b), parts)

    def stacked(self, tables: DataFrame, schema: T.StructType) -> DataFrame:
        """The current snapshots of all tables that ``tables`` names in ``target_table``, with that column.

        They are read by version folder, of which there is one for each run that left a
        current snapshot, so thousands of tables cost no more than ten. Names never landed are skipped.
        Which snapshots are current is settled once, so their rows needn't be shuffled to pick them.
        """
        newest = self.current().join(tables.select("target_table"), "target_table", "left_semi")
        # Stores of earlier releases have a folder for each table below the version folder; Spark reads the two kinds apart.
        split = F.col("folder").contains("/target_table=").alias("split")
        newest = written_once(newest.select("target_table", F.col("version").alias("v"), split), "current")
        parts = T.StructType([*schema.fields, *(T.StructField(c, T.StringType()) for c in ("v", "target_table"))])
        versions = newest.select("v", "split").distinct().collect()
        rows = self.spark.createDataFrame([], parts)
        for kind in {row["split"] for row in versions}:
            folders = [f"{self.root}/v={row['v']}" for row in versions if row["split"] == kind]
            rows = rows.unionByName(self.spark.read.option("basePath", self.root).schema(parts).parquet(*folders))
        return rows.join(newest, ["v", "target_table"], "left_semi").select(*schema.fieldNames(), "target_table")

    def register(self, name: str, namespace: str = "landing") -> DataFrame:
        """Make ``namespace.name`` a catalog view reading the current snapshot of ``name``.

        The catalog holds only names of ASCII letters, digits and underscores. Any other
        name becomes a view of the session, under exactly that name.
        """
        if not re.fullmatch(r"\w+", name, re.ASCII):
            self.table(name).createOrReplaceTempView(_quote(name))
            return self.spark.table(_quote(name))
        found = self._found([name])
        if not found:
            raise MissingTable(f"landing table {name!r} has no snapshot")
        folder, schema = found[name]
        ensure_namespace(self.spark, namespace)
        full = f"{_quote(namespace)}.{_quote(name)}"
        if self.spark.catalog.tableExists(full) and self.spark.catalog.getTable(full).tableType != "VIEW":
            # Earlier releases registered a table over the snapshot's files; dropping its name leaves them.
            self.spark.sql(f"DROP TABLE {full}")
        columns = ", ".join(map(_quote, schema.fieldNames()))
        self.spark.sql(f"CREATE OR REPLACE VIEW {full} AS SELECT {columns} FROM parquet.{_quote(folder)} WHERE target_table = '{name}'")
        return self.spark.table(full)


def require_table(table: str, available: DataFrame) -> None:
    """Raise MissingTable naming every available table unless ``table`` is among them.

    ``available`` has a ``target_table`` column; names match exactly, case
    included. Only a missing name brings the list of names to the driver.
    """
    if available.where(F.col("target_table") == F.lit(table)).limit(1).count():
        return
    names = sorted(r["target_table"] for r in available.select("target_table").distinct().collect())
    raise MissingTable(f"landing table {table!r} is not available; available tables: {names}")


def write_partitioned_by_month(df: DataFrame, path: str, month_col: str = "month") -> DataFrame:
    """Store a monthly table partitioned by month, sorted by month inside each file.

    The rows go to a folder of their own, and one small write then makes it the
    table's current version. So no stale month survives, and a failed write leaves the earlier
    table. Returns the table read back with the input's schema, so a month-range filter on
    it prunes partitions.
    """
    version = f"{time.time_ns():020d}-{uuid.uuid4().hex}"
    rows = df.hint("rebalance", month_col).sortWithinPartitions(month_col)
    rows.write.partitionBy(month_col).parquet(f"{path}/versions/{version}")
    df.sparkSession.createDataFrame([(version,)], "version string").coalesce(1).write.mode("append").parquet(f"{path}/current")
    return read_partitioned(df.sparkSession, path, df.schema)


def read_partitioned(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The current version of a table that write_partitioned_by_month stored; empty if there is none."""
    versions = read_if_written(spark, f"{path}/current", "version string")
    newest = versions and versions.agg(F.max("version")).first()[0]
    if not newest:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{path}/versions/{newest}").select(*schema.fieldNames())


def write_by_table(df: DataFrame, path: str) -> DataFrame:
    """Write rows under one folder per ``target_table`` (NULL for unlisted sources) and read them back."""
    df.hint("rebalance", "target_table").write.mode("errorifexists").partitionBy("target_table").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)
