"""Streaming reads of feed tables with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bullion.schemas import RAW_TABLES


def read_stream(spark: SparkSession, root: str, name: str, files_per_batch: int = 1000) -> DataFrame:
    """Stream ``root/name.parquet``, a file or a folder that files arrive in.

    It is addressed through a pattern that only it matches, since a stream source
    can list a folder or a pattern but not a single file.
    """
    path = f"{root.rstrip('/')}/{name}.parque[t]"
    return (
        spark.readStream.schema(RAW_TABLES[name])
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(path)
    )
