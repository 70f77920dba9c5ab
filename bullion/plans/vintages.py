"""Valuation scores as each past day's run would have published them.

A fetch holds from its day until the day of the next fetch that replaces it. So every
monthly value gets the days between which it was known, and a day's fetches change only the months
they touch. The scores of all vintages then come from one pass over these monthly values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bullion.functions.dates import bar_day, period_date, period_start
from bullion.functions.numeric import OZ_PER_TONNE, usable
from bullion.operators.joins import align, align_left, attach_stats
from bullion.operators.rolling import rolling_pearson
from bullion.plans import staging as stg
from bullion.plans.marts import valuation_index
from bullion.sources.bars import only_sources


def _until(*keys: str):
    """The day on which the next row of the same keys replaces this one; NULL for the last."""
    return F.lead("since").over(Window.partitionBy(*keys).orderBy("since"))


def gold_months(bars: DataFrame, source: str = stg.GOLD) -> DataFrame:
    """month, avg_price, since, until: the monthly mean gold price and when it was known.

    Only the last fetch of each calendar day counts, so what is kept grows with the
    calendar and not with the number of fetches.
    """
    fetched = only_sources(bars, [source]).groupBy(bar_day("Date").alias("day"), "ingested_at").agg(
        F.sum(F.when(usable("Close"), F.col("Close"))).alias("total"), F.count_if(usable("Close")).alias("n")
    )
    days = fetched.groupBy("day", F.to_date("ingested_at").alias("since")).agg(
        F.max_by(F.struct("total", "n"), "ingested_at").alias("held")
    )
    days = days.select(period_start("day").alias("month"), "day", "since", _until("day").alias("until"), "held.*")
    changes = days.select("month", F.col("since").alias("changed")).distinct()
    known = (F.col("since") <= F.col("changed")) & (F.col("until").isNull() | (F.col("until") > F.col("changed")))
    months = days.join(changes, "month").where(known).groupBy("month", F.col("changed").alias("since"))
    months = months.agg((F.try_divide(F.sum("total"), F.sum("n"))).alias("avg_price"))
    return months.withColumn("until", _until("month")).where(F.col("avg_price").isNotNull())


def series_months(series: DataFrame) -> DataFrame:
    """source_id, month, mean, tonnes, since, until: each fetch of a series replaces all of the one before."""
    fetches = series.groupBy("source_id", F.to_date("ingested_at").alias("since")).agg(F.max("ingested_at").alias("ingested_at"))
    fetches = fetches.withColumn("until", _until("source_id"))
    month = period_start(period_date("period")).alias("month")
    rows = series.where(usable("value")).join(fetches, ["source_id", "ingested_at"])
    return rows.groupBy("source_id", month, "since", "until").agg(
        F.avg("value").alias("mean"), F.sum(F.col("value") * 1_000_000.0 / F.lit(OZ_PER_TONNE)).alias("tonnes")
    )


def on_each_vintage(values: DataFrame, vintages: DataFrame) -> DataFrame:
    """One row for each vintage at which a row of ``values`` was known."""
    values = attach_stats(values, vintages.agg(F.max("vintage").alias("last")))
    days = F.explode(F.sequence("since", F.coalesce(F.date_sub("until", 1), "last")))
    return values.withColumn("vintage", days).drop("since", "until", "last").join(vintages, "vintage", "left_semi")


def valuation_vintages(bars: DataFrame, series: DataFrame, rows: int = 12) -> DataFrame:
    """vintage, month, avg_gold_price_usd and valuation_score for every day with a fetch of the score's sources.

    Each vintage uses only what had been fetched by the end of its day: its merge of fetches, its
    correlations and its scaling bounds. Fetches of later days never change it.
    """
    series = only_sources(series, stg.SERIES_SOURCES)
    fetched = only_sources(bars, [stg.GOLD]).select("ingested_at").union(series.select("ingested_at"))
    vintages = fetched.select(F.to_date("ingested_at").alias("vintage")).distinct()
    keys = ["vintage"]
    price = on_each_vintage(gold_months(bars), vintages)
    known = on_each_vintage(series_months(series), vintages)

    def of(source: str, column: str, name: str) -> DataFrame:
        return known.where(F.col("source_id") == source).select("vintage", "month", F.col(column).alias(name))

    joined = align(price, of(stg.REAL_RATE, "mean", "avg_rate"), "month", keys)
    correlation = rolling_pearson(joined, "avg_price", "avg_rate", "month", "rolling_corr_12m", keys, rows)
    summary = align_left(
        price.withColumnRenamed("avg_price", "avg_gold_price_usd"),
        [of(stg.WORLD_RESERVES, "tonnes", "total_gold_reserves_tonnes"), of(stg.USD_PER_EUR, "mean", "avg_fx_usd_eur"),
         correlation.select("vintage", "month", "rolling_corr_12m")],
        "month", keys,
    )
    return valuation_index(summary, keys=keys)
