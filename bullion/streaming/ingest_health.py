"""Per-source landing health kept current from the audit log read as a stream.

A streaming aggregation keeps per-source state (attempts, failures, last
success and the latest status) in the state store, checkpointed so that a
restart resumes it. Each micro-batch's changed sources replace their rows in
a stored table, which is written aside and swapped in.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bullion.plans.audit import log_summary
from bullion.session import read_if_written

HEALTH_COLUMNS = ["source_id", "attempts", "failures", "last_success", "last_status"]
POINTER = "version long, folder string"


class HealthTable:
    """The stored per-source health table.

    Every update writes a complete new version folder and then appends one
    row (version, folder) to a pointer log; readers take the folder of the
    greatest version. A stop before the pointer row is written leaves the
    previous version current, and a replayed batch writes the same content.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self.pointer_path = f"{self.path}/_versions"

    def _current(self) -> tuple[int, str | None]:
        log = read_if_written(self.spark, self.pointer_path, POINTER)
        best = log.agg(F.max(F.struct("version", "folder")).alias("b")).collect()[0]["b"] if log else None
        return tuple(best) if best else (0, None)

    def read(self) -> DataFrame:
        current = self._current()[1]
        if current is None:
            empty = "source_id string, attempts bigint, failures bigint, last_success timestamp_ntz, last_status string"
            return self.spark.createDataFrame([], empty)
        return self.spark.read.parquet(current).select(*HEALTH_COLUMNS)

    def replace_rows(self, changed: DataFrame) -> None:
        """Replace the rows of the changed sources; the other sources' rows stay."""
        kept = self.read().join(changed.select("source_id"), "source_id", "left_anti")
        folder = f"{self.path}/v={uuid.uuid4().hex}"
        kept.unionByName(changed.select(*HEALTH_COLUMNS)).write.mode("errorifexists").parquet(folder)
        pointer = self.spark.createDataFrame([(self._current()[0] + 1, folder)], POINTER)
        pointer.coalesce(1).write.mode("append").parquet(self.pointer_path)


def start_ingest_health(log_stream: DataFrame, table: HealthTable, checkpoint: str, available_now: bool = True):
    """Start the streaming health aggregation; returns the StreamingQuery."""
    health = log_summary(log_stream)

    def update(batch: DataFrame, batch_id: int) -> None:
        table.replace_rows(batch)

    writer = (
        health.writeStream.outputMode("update")
        .foreachBatch(update)
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


