"""Reading the raw feed tables with their declared schemas."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from bullion.schemas import RAW_TABLES


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read ``root/name.parquet`` (a file or a folder of files) with its declared schema."""
    try:
        schema = RAW_TABLES[name]
    except KeyError:
        raise ValueError(f"unknown raw table {name!r}; known: {sorted(RAW_TABLES)}") from None
    return spark.read.schema(schema).parquet(f"{root.rstrip('/')}/{name}.parquet")


@dataclass(frozen=True)
class Feeds:
    """The raw feed tables under one folder, read lazily on access."""

    spark: SparkSession
    root: str

    @property
    def bars(self) -> DataFrame:
        return read_table(self.spark, self.root, "price_bars")

    @property
    def series(self) -> DataFrame:
        return read_table(self.spark, self.root, "macro_observations")

    @property
    def manifest(self) -> DataFrame:
        return read_table(self.spark, self.root, "source_manifest")

    @property
    def log(self) -> DataFrame:
        return read_table(self.spark, self.root, "ingest_log")

    @property
    def workbooks(self) -> DataFrame:
        return read_table(self.spark, self.root, "workbook_files")
