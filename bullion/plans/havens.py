"""Whether gold held its worth when other markets fell, and when it moved against the real rate."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bullion.functions.numeric import nan_to_null
from bullion.plans import staging as stg


def correlation_regimes(correlations: DataFrame) -> DataFrame:
    """Spells in which gold moved against each area's real rate ('inverse') or not ('decoupled').

    ``correlations`` has one row per source and month. Successive rows of one kind make a spell; a
    month without a row doesn't end it.
    """
    by_month = Window.partitionBy("source_id").orderBy("month")
    kind = F.when(F.col("corr") < 0, "inverse").otherwise("decoupled")
    rows = correlations.withColumn("regime", kind)
    turns = F.when(F.col("regime") != F.lag("regime").over(by_month), 1).otherwise(0)
    rows = rows.withColumn("turns", turns).withColumn("spell", F.sum("turns").over(by_month))
    spells = rows.groupBy("source_id", "spell").agg(
        F.first("area").alias("area"),
        F.min("month").alias("start_month"),
        F.max("month").alias("end_month"),
        F.first("regime").alias("regime"),
        F.count("*").alias("months"),
        F.avg("corr").alias("mean_corr"),
        F.min_by("avg_price", "month").alias("p1"),
        F.max_by("avg_price", "month").alias("p2"),
    )
    later = F.lead("spell").over(Window.partitionBy("source_id").orderBy("spell"))
    return spells.select(
        "source_id", "area", "start_month", "end_month", "regime", "months", "mean_corr",
        (100 * (F.try_divide("p2", "p1") - 1)).alias("gold_change_pct"),
        later.isNull().alias("is_current"),
    )


def drawdowns_vs_gold(bars: DataFrame, gold: str = stg.GOLD) -> DataFrame:
    """Every fall of every instrument from a peak until its close is back there, and gold's change meanwhile.

    A fall belongs to the last day that reached the highest close so far, so one running maximum
    tells all falls of a source apart. Gold's change is NULL where gold has no close by the peak, or
    none on or after the trough.
    """
    closes = bars.groupBy("source_id", "day").agg(F.max(nan_to_null("Close")).alias("close")).where("close is not null")
    by_day = Window.partitionBy("source_id").orderBy("day")
    days = closes.where(F.col("source_id") != gold).withColumn("highest", F.max("close").over(by_day))
    reached = F.when(F.col("close") == F.col("highest"), F.col("day"))
    days = days.withColumn("peak_day", F.max(reached).over(by_day))
    falls = days.groupBy("source_id", "peak_day").agg(
        F.max("highest").alias("peak"),
        F.min(F.when(F.col("day") > F.col("peak_day"), F.struct("close", "day"))).alias("trough"),
    )
    # The next day at or above the peak is the next one to reach the highest close so far.
    falls = falls.withColumn("recovery_day", F.lead("peak_day").over(Window.partitionBy("source_id").orderBy("peak_day")))
    falls = falls.where("trough is not null and peak > 0").withColumn("trough_day", F.col("trough.day"))

    prices = closes.where(F.col("source_id") == gold).select("day", F.col("close").alias("price"))
    # Each close of gold holds until the day before the next one.
    until = F.date_sub(F.lead("day").over(Window.orderBy("day")), 1)
    known = prices.withColumn("until", F.coalesce(until, "day")).withColumn("day", F.explode(F.sequence("day", "until")))
    first, last = (known.select(F.col("day").alias(d), F.col("price").alias(g)) for d, g in (("peak_day", "g1"), ("trough_day", "g2")))
    return falls.join(first, "peak_day", "left").join(last, "trough_day", "left").select(
        "source_id", "peak_day", "trough_day", "recovery_day",
        (100 * (F.col("trough.close") / F.col("peak") - 1)).alias("fall_pct"),
        (100 * (F.try_divide("g2", "g1") - 1)).alias("gold_change_pct"),
    )
