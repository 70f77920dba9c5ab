"""Daily price bars: landing, merging repeated fetches, legacy text landing."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bullion.functions.dates import bar_day
from bullion.functions.numeric import nan_to_null
from bullion.operators.joins import lookup_join, spread
from bullion.schemas import BAR_HISTORY_COLUMNS

PRICE_COLUMNS = ["Open", "High", "Low", "Close", "Volume", "Dividends"]


def only_sources(df: DataFrame, sources: Iterable[str] | None) -> DataFrame:
    """Restrict to some source ids; the predicate reaches the Parquet scan."""
    if sources is None:
        return df
    return df.where(F.col("source_id").isin(list(sources)))


def ingest_daily_bars(bars: DataFrame, manifest: DataFrame) -> DataFrame:
    """Land raw bars: every row kept, Date reduced to its local calendar day.

    The manifest's target_table is attached (NULL for unlisted sources). The
    manifest is a lookup table: Spark broadcasts it if it is small, and then the
    most-fetched instrument never lands in a single join task.
    """
    landed = bars.select(
        "source_id",
        bar_day("Date").alias("Date"),
        *PRICE_COLUMNS,
        "ingested_at",
    )
    targets = manifest.select("source_id", "target_table").dropDuplicates(["source_id"])
    out = lookup_join(landed, targets, "source_id", "left")
    return out.select("source_id", "target_table", "Date", *PRICE_COLUMNS, "ingested_at")


def merge_bar_history(bars: DataFrame, sources: Iterable[str] | None = None) -> DataFrame:
    """Upsert every fetch into one history per instrument.

    For each (source_id, bar day) the rows of the latest fetch carrying that
    day win; older fetches' rows for the day are dropped, and a day carried
    only by an older fetch stays. Repeated rows of the winning fetch and
    NULL/NaN values stay. The result is independent of fetch order and
    idempotent. One shuffle on (source_id, day): a hot instrument is spread
    over its days, and each day holds at most one row per fetch and repeat.
    """
    b = only_sources(bars, sources).withColumn("day", bar_day("Date"))
    return latest_per_day(b).select(*BAR_HISTORY_COLUMNS)


def latest_per_day(rows: DataFrame, key: str = "source_id") -> DataFrame:
    """The rows of the latest fetch (greatest ingested_at) for each ``key`` and day."""
    latest = F.max("ingested_at").over(Window.partitionBy(key, "day"))
    return spread(rows, key, "day").withColumn("_latest", latest).where(F.col("ingested_at") == F.col("_latest")).drop("_latest")


def bars_as_strings(bars: DataFrame) -> DataFrame:
    """Legacy all-text landing: ISO date text, decimal texts, NULL for NULL and NaN.

    Doubles are written with Spark's shortest round-trip form, so each text
    reads back as exactly the same double.
    """
    def text(c: str):
        return nan_to_null(F.col(c)).cast("string")

    return bars.select(
        "source_id",
        F.substring("Date", 1, 10).alias("Date"),
        text("Open").alias("Open"),
        text("High").alias("High"),
        text("Low").alias("Low"),
        text("Close").alias("Close"),
        F.col("Volume").cast("string").alias("Volume"),
        text("Dividends").alias("Dividends"),
    )
