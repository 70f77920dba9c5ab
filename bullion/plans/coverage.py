"""How much of the trading calendar each instrument's stored history covers."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bullion.functions.dates import bar_day, period_start


def _by_month(spans: DataFrame, months: DataFrame, name: str) -> DataFrame:
    """source_id, month and the trading days that each source's spans (first, last; none overlap) have in it."""
    month = F.explode(F.sequence(period_start("first_day"), period_start("last_day"), F.expr("interval 1 month")))
    days = F.least("last", "month_last") - F.greatest("first", "month_first") + 1
    pieces = spans.withColumn("month", month).join(months, "month")
    return pieces.groupBy("source_id", "month").agg(F.sum(days).cast("long").alias(name))


def bar_history_by_day_count(bars: DataFrame) -> DataFrame:
    """Per instrument and month: trading days, those its fetches covered, and those its history holds.

    A trading day is one on which any instrument has a bar. A fetch covers the trading days from
    its first to its last bar. Trading days are numbered, so the days in a span are the difference of two
    numbers, and overlapping fetches are first joined to spans that share no day.
    """
    rows = bars.select("source_id", "ingested_at", bar_day("Date").alias("day")).where("day is not null")
    calendar = rows.select("day").distinct()
    calendar = calendar.withColumn("number", F.row_number().over(Window.orderBy("day")))
    months = calendar.groupBy(period_start("day").alias("month")).agg(
        F.min("number").alias("month_first"), F.max("number").alias("month_last")
    )
    fetches = rows.groupBy("source_id", "ingested_at").agg(F.min("day").alias("first_day"), F.max("day").alias("last_day"))
    fetches = fetches.select("source_id", "first_day", "last_day").distinct()

    by_start = Window.partitionBy("source_id").orderBy("first_day", "last_day")
    reached = F.max("last_day").over(by_start.rowsBetween(Window.unboundedPreceding, -1))
    starts = F.when(reached.isNull() | (F.col("first_day") > reached), 1).otherwise(0)
    joined = fetches.withColumn("starts", starts).withColumn("span", F.sum("starts").over(by_start.rowsBetween(Window.unboundedPreceding, 0)))
    spans = joined.groupBy("source_id", "span").agg(F.min("first_day").alias("first_day"), F.max("last_day").alias("last_day"))
    whole = fetches.groupBy("source_id").agg(F.min("first_day").alias("first_day"), F.max("last_day").alias("last_day"))

    def numbered(found: DataFrame) -> DataFrame:
        first, last = (calendar.select(F.col("day").alias(f"{end}_day"), F.col("number").alias(end)) for end in ("first", "last"))
        return found.join(first, "first_day").join(last, "last_day")

    held = rows.select("source_id", "day").distinct().groupBy("source_id", period_start("day").alias("month")).agg(F.count("*").alias("bar_days"))
    found = _by_month(numbered(whole), months, "trading_days")
    found = found.join(_by_month(numbered(spans), months, "covered_days"), ["source_id", "month"], "left")
    return found.join(held, ["source_id", "month"], "left").fillna(0, ["covered_days", "bar_days"])
