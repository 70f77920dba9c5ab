"""Finding what a bar feed lacks or got wrong, and keeping it out of the history."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bullion.functions.dates import bar_day
from bullion.functions.numeric import nan_to_null
from bullion.operators.joins import attach_stats
from bullion.session import remove_own_folder
from bullion.sources.bars import merge_bar_history
from bullion.sources.history import FETCH, BarHistoryStore


def judged_bars(bars: DataFrame) -> DataFrame:
    """``bars`` with ``reason``: why a row can't be right, or NULL if nothing speaks against it.

    Each row is judged by its own values. Comparisons with a missing number don't count, and negative
    prices are valid.
    """
    opened, high, low, close = (nan_to_null(c) for c in ("Open", "High", "Low", "Close"))
    dated = F.col("Date").rlike("^[0-9]{4}-[0-9]{2}-[0-9]{2}") & bar_day("Date").isNotNull()
    outside = [high < low, opened > high, opened < low, close > high, close < low]
    wrong = F.lit(False)
    for test in outside:
        wrong = wrong | F.coalesce(test, F.lit(False))
    reason = (
        F.when(~F.coalesce(dated, F.lit(False)), "bad_date")
        .when(close.isNull(), "missing_close")
        .when(wrong, "outside_range")
        .when(F.col("Volume") < 0, "negative_volume")
    )
    return bars.withColumn("reason", reason)


def quarantine_bars(bars: DataFrame, quarantine_path: str, history_path: str) -> DataFrame:
    """Write the rows that can't be right to one folder and the history merged from all others to another.

    Returns the quarantined rows as stored. A day whose newest rows are all bad keeps those of the
    newest fetch with an accepted row.
    """
    judged = judged_bars(bars)
    judged.where("reason is not null").write.mode("errorifexists").parquet(quarantine_path)
    accepted = judged.where("reason is null").drop("reason")
    merge_bar_history(accepted).write.mode("errorifexists").parquet(history_path)
    return bars.sparkSession.read.schema(judged.schema).parquet(quarantine_path)


def fetch_plan(manifest: DataFrame, bars: DataFrame) -> DataFrame:
    """The runs of trading days that each listed instrument still lacks, for the next run to fetch.

    A trading day is one on which any instrument has a bar. Trading days are numbered, so what a source
    lacks lies between the numbers of the days it holds: only these gaps are made, not a row for each day
    and source. A source lacks nothing before its first bar; one without bars lacks every trading day.
    """
    rows = bars.select("source_id", bar_day("Date").alias("day"), "ingested_at", nan_to_null("Close").alias("close"))
    rows = rows.where("day is not null")
    calendar = rows.select("day").distinct().withColumn("number", F.row_number().over(Window.orderBy("day")))
    ends = calendar.agg(F.max("number").alias("last_number"))
    # The newest fetch of a day decides whether it has a close.
    fetched = rows.groupBy("source_id", "day", "ingested_at").agg(F.count("close").alias("closes"))
    days = fetched.groupBy("source_id", "day").agg(F.max_by("closes", "ingested_at").alias("closes")).join(calendar, "day")
    first = days.groupBy("source_id").agg((F.min("number") - 1).alias("number"))
    held = days.where("closes > 0").select("source_id", "number").unionByName(first)
    listed = manifest.where("kind = 'bars'").select("source_id", "target_table").distinct()
    marks = attach_stats(listed.join(held, "source_id", "left").fillna(0, ["number"]), ends)
    following = F.lead("number").over(Window.partitionBy("source_id", "target_table").orderBy("number"))
    gaps = marks.withColumn("next", F.coalesce(following, F.col("last_number") + 1)).where("next - number > 1")
    start, end = (calendar.select(F.col("number").alias(n), F.col("day").alias(d)) for n, d in (("a", "from_day"), ("b", "to_day")))
    gaps = gaps.withColumns({"a": F.col("number") + 1, "b": F.col("next") - 1})
    return gaps.join(start, "a").join(end, "b").select(
        "source_id", "target_table", "from_day", "to_day", (F.col("b") - F.col("a") + 1).cast("long").alias("trading_days")
    )


def confirmed_fetches(bars: DataFrame, log: DataFrame) -> DataFrame:
    """source_id and ingested_at of every fetch in ``bars`` that the audit log confirms.

    The first success logged after a fetch and before the source's next one has to count as many rows
    as the fetch brought. Each log row finds its fetch as the newest one before it, in one pass over the
    fetches and log rows of a source.
    """
    fetches = bars.groupBy("source_id", F.col("ingested_at").alias("at")).agg(F.count("*").alias("n"))
    fetches = fetches.select("source_id", "at", F.lit(0).alias("logged"), F.struct("at", "n").alias("fetch"), F.lit(None).cast("long").alias("row_count"))
    logged = log.where("status = 'SUCCESS'").select(
        "source_id", F.col("last_updated").alias("at"), F.lit(1).alias("logged"), F.lit(None).cast(fetches.schema["fetch"].dataType).alias("fetch"), "row_count"
    )
    so_far = Window.partitionBy("source_id").orderBy("at", "logged").rowsBetween(Window.unboundedPreceding, 0)
    events = fetches.unionByName(logged).withColumn("fetch", F.last("fetch", ignorenulls=True).over(so_far))
    differs = F.coalesce(F.col("row_count") != F.col("fetch.n"), F.lit(True))
    first = events.where("logged = 1 and fetch is not null").groupBy("source_id", F.col("fetch.at").alias("ingested_at"))
    confirmed = first.agg(F.min(F.struct("at", differs.alias("differs"))).alias("first")).where("not first.differs")
    return confirmed.select(*FETCH)


def confirmed_bars(bars: DataFrame, log: DataFrame) -> DataFrame:
    """The rows of ``bars`` whose fetch the audit log confirms."""
    return bars.join(confirmed_fetches(bars, log), FETCH, "left_semi").select(bars.columns)


def roll_back_fetches(store: BarHistoryStore, bars: DataFrame, log: DataFrame) -> DataFrame:
    """Take fetches that the log doesn't confirm out of the stored history; returns what is stored then.

    Days that such a fetch had replaced get the rows of the newest confirmed fetch back. Updates that
    also follow ``confirmed_bars`` don't apply the withdrawn fetches again. The confirmed fetches are
    written once: read back, their size is known, and Spark needn't shuffle the feed to match them.
    """
    confirmed, path = store.staged(confirmed_fetches(bars, log))
    store.follow(bars.join(confirmed, FETCH, "left_semi").select(bars.columns))
    remove_own_folder(store.spark, path)
    return store.read()
