"""Economic series: latest-fetch snapshots, period parsing, legacy text landing."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bullion.functions.dates import period_date
from bullion.functions.numeric import nan_to_null
from bullion.operators.joins import lookup_join
from bullion.sources.bars import only_sources


def latest_fetch(series: DataFrame, sources: Iterable[str] | None = None) -> DataFrame:
    """The rows of each series' latest fetch (greatest ingested_at), all columns.

    Every fetch carries the whole history, so the latest one is the series'
    snapshot; a period it lacks is absent even if an older fetch had it.
    The per-series maximum is a partial aggregate; the semi-join then matches
    on (source_id, ingested_at), so no task holds more than one fetch.
    """
    s = only_sources(series, sources)
    newest = s.groupBy("source_id").agg(F.max("ingested_at").alias("ingested_at"))
    return s.join(newest, ["source_id", "ingested_at"], "left_semi")


def current_series(series: DataFrame, sources: Iterable[str] | None = None) -> DataFrame:
    """Latest-fetch rows with the period label parsed to its first day."""
    return latest_fetch(series, sources).select(
        "source_id",
        "period",
        period_date("period").alias("period_date"),
        "value",
        "frequency",
        "ingested_at",
    )


def ingest_macro_series(series: DataFrame, manifest: DataFrame) -> DataFrame:
    """Land each series' latest fetch as its snapshot, with period dates and target table."""
    snap = latest_fetch(series).select(
        "source_id", period_date("period").alias("period"), "value", "ingested_at"
    )
    targets = manifest.select("source_id", "target_table").dropDuplicates(["source_id"])
    return lookup_join(snap, targets, "source_id", "left").select(
        "source_id", "target_table", "period", "value", "ingested_at"
    )


def series_as_strings(series: DataFrame) -> DataFrame:
    """Legacy text landing with positional column names col_0..col_4.

    Values use Spark's round-trip decimal text and timestamps print as
    ``yyyy-MM-dd HH:mm:ss`` with the fraction only when it is non-zero.
    NULL and NaN become NULL.
    """
    return series.select(
        F.col("source_id").alias("col_0"),
        F.col("period").alias("col_1"),
        nan_to_null("value").cast("string").alias("col_2"),
        F.col("frequency").alias("col_3"),
        F.col("ingested_at").cast("string").alias("col_4"),
    )
