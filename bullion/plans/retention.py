"""Keeping stored feeds from growing without end, and what each landing run left behind."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bullion.operators.joins import attach_stats, lookup_join
from bullion.sources.snapshots import LandingStore

FEED = "price_bars"


def without_replaced_bars(bars: DataFrame, keep_days: int = 90) -> DataFrame:
    """``bars`` without old rows that newer fetches have replaced.

    Rows fetched within ``keep_days`` days (of 24 hours) of the newest fetch stay. An older row
    stays only if no later fetch of its source has a row for the same day, whatever the values. So
    the merged history of what is left equals that of the whole feed. Only old rows are
    shuffled; recent ones pass through.
    """
    columns = bars.columns
    cutoff = bars.agg((F.max("ingested_at") - F.expr(f"interval '{keep_days * 24}' hour")).alias("_cutoff"))
    rows = attach_stats(bars.withColumn("_day", F.substring("Date", 1, 10)), cutoff)
    newest = rows.groupBy("source_id", "_day").agg(F.max("ingested_at").alias("ingested_at"))
    old = rows.where("ingested_at < _cutoff").join(newest, ["source_id", "_day", "ingested_at"], "left_semi")
    return rows.where("ingested_at >= _cutoff").select(columns).unionByName(old.select(columns))


def compact_feed(bars: DataFrame, store: LandingStore, keep_days: int = 90) -> DataFrame:
    """Replace the stored feed by ``bars`` without replaced rows; returns it as stored.

    The new feed is written whole beside the old one, and one small write then makes
    readers take it; a stop at any point leaves the old feed or the new one. An empty feed is left as it is.
    The folders that no table reads any longer are listed by ``store.superseded()``.
    """
    store.write(without_replaced_bars(bars, keep_days).withColumn("target_table", F.lit(FEED)))
    return store.tables([FEED], bars.schema)


def landing_versions(bars: DataFrame, series: DataFrame, manifest: DataFrame) -> DataFrame:
    """Every version of each landing table, newest first: what its fetch brought, and the table's rows after it.

    A fetch of bars adds its rows and takes away those it replaces, day by day; the sums of these
    changes are the row counts of all versions, without merging the history once for each.
    """
    days = bars.groupBy("source_id", F.substring("Date", 1, 10).alias("day"), "ingested_at").agg(F.count("*").alias("n"))
    replaced = F.lag("n", 1, 0).over(Window.partitionBy("source_id", "day").orderBy("ingested_at"))
    changed = days.withColumn("change", F.col("n") - replaced).groupBy("source_id", "ingested_at")
    changed = changed.agg(F.sum("n").alias("fetched_rows"), F.sum("change").alias("change")).withColumn("kind", F.lit("bars"))
    whole = series.groupBy("source_id", "ingested_at").agg(F.count("*").alias("fetched_rows"))
    whole = whole.withColumn("change", F.lit(None).cast("long")).withColumn("kind", F.lit("series"))
    listed = manifest.select("source_id", "kind", "target_table")
    fetches = lookup_join(changed.unionByName(whole), listed, ["source_id", "kind"], "inner")
    by_time = Window.partitionBy("source_id").orderBy("ingested_at")
    return fetches.select(
        "target_table",
        "source_id",
        F.row_number().over(by_time).cast("long").alias("version"),
        F.col("ingested_at").alias("fetched_at"),
        "fetched_rows",
        F.when(F.col("kind") == "bars", F.sum("change").over(by_time)).otherwise(F.col("fetched_rows")).alias("rows"),
        F.lead("ingested_at").over(by_time).isNull().alias("is_current"),
    ).orderBy(F.desc("fetched_at"), "target_table")
