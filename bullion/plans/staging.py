"""Staging models: typed, renamed and unit-converted views of single sources.

Bar-based models read a source's current bars (the merged history with a
``day`` column); series-based models read the latest-fetch rows with a parsed
``period_date``. No staging model deduplicates: repeated rows stay and are
reported by the data checks instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bullion.functions.numeric import OZ_PER_TONNE, nan_to_null, usable
from bullion.sources.bars import only_sources

# Source ids of the feeds the analytical tables are built from.
GOLD = "AUX=F"
DOLLAR_INDEX = "USDX.IDX"
EQUITY_INDEX = "^SPQ"
YIELD_10Y = "^TNY"
CRUDE_OIL = "CLX=F"
GOLD_FUND = "GLDX"
WORLD_RESERVES = "XMF/IFS/M.W00.GOLDRES_MOZ"
REAL_RATE = "FRX/H15/M.RR10Y.TIPS"
USD_PER_EUR = "ECX/EXR/M.USD.EUR.SP"

BAR_SOURCES = (GOLD, DOLLAR_INDEX, EQUITY_INDEX, YIELD_10Y, CRUDE_OIL, GOLD_FUND)
SERIES_SOURCES = (WORLD_RESERVES, REAL_RATE, USD_PER_EUR)


def stg_prices(bars: DataFrame, source: str = GOLD) -> DataFrame:
    """Daily USD closes of the gold future with a per-tonne price; rows without a close dropped."""
    b = only_sources(bars, [source]).where(usable("Close"))
    return b.select(
        F.col("day").alias("price_date"),
        F.lit("USD").alias("currency"),
        F.col("Close").alias("price_usd_per_oz"),
        (F.col("Close") * F.lit(OZ_PER_TONNE)).alias("price_usd_per_ton"),
    )


def _series_values(series: DataFrame, source: str) -> DataFrame:
    return only_sources(series, [source]).where(usable("value"))


def stg_reserves(series: DataFrame, source: str = WORLD_RESERVES) -> DataFrame:
    """Official gold reserves, from million troy ounces to ounces and tonnes."""
    ounces = F.col("value") * F.lit(1_000_000.0)
    return _series_values(series, source).select(
        F.col("period_date").alias("observation_date"),
        ounces.alias("gold_reserves_ozt"),
        (ounces / F.lit(OZ_PER_TONNE)).alias("gold_reserves_tonnes"),
        F.lit(source).alias("source"),
    )


def stg_real_rates(series: DataFrame, source: str = REAL_RATE) -> DataFrame:
    """Monthly 10-year real rate in percent; negative rates kept."""
    return _series_values(series, source).select(
        F.col("period_date").alias("observation_date"),
        F.col("value").alias("real_rate_10y"),
        F.lit(source).alias("source"),
    )


def stg_fx(series: DataFrame, source: str = USD_PER_EUR) -> DataFrame:
    """Monthly US dollars per euro."""
    return _series_values(series, source).select(
        F.col("period_date").alias("observation_date"),
        F.col("value").alias("usd_per_eur"),
        F.lit(source).alias("source"),
    )


def _daily_close(bars: DataFrame, source: str, date_name: str, value_name: str) -> DataFrame:
    return only_sources(bars, [source]).select(
        F.col("day").alias(date_name), nan_to_null("Close").alias(value_name)
    )


def stg_dxy(bars: DataFrame, source: str = DOLLAR_INDEX) -> DataFrame:
    """Dollar index closes, missing closes kept as NULL."""
    return _daily_close(bars, source, "market_date", "dxy_close")


def stg_sp500(bars: DataFrame, source: str = EQUITY_INDEX) -> DataFrame:
    """Equity index closes, missing closes kept as NULL."""
    return _daily_close(bars, source, "market_date", "sp500_close")


def stg_yield_10y(bars: DataFrame, source: str = YIELD_10Y) -> DataFrame:
    """Ten-year yield closes, missing closes kept as NULL."""
    return _daily_close(bars, source, "market_date", "yield_10y")


def stg_etf_flows(bars: DataFrame, source: str = GOLD_FUND) -> DataFrame:
    """The gold fund's volume and close relabelled as flow measures, unconverted."""
    return only_sources(bars, [source]).select(
        F.col("day").alias("flow_date"),
        F.lit(source).alias("ticker"),
        F.col("Volume").cast("double").alias("flow_tonnes"),
        nan_to_null("Close").alias("flow_usd_mn"),
    )


def stg_mining(spark: SparkSession, first_year: int = 2010, last_year: int = 2026,
               base_year: int = 2010, base_tonnes: float = 3500.0, slope_tonnes: float = 20.0,
               region: str = "WORLD") -> DataFrame:
    """Yearly world mine output stand-in: a straight line over the chosen years."""
    years = spark.range(first_year, last_year + 1)
    return years.select(
        F.col("id").cast("int").alias("production_year"),
        F.lit(region).alias("region_or_country"),
        (F.lit(base_tonnes) + F.lit(slope_tonnes) * (F.col("id") - F.lit(base_year))).cast("double")
        .alias("production_tonnes"),
    )


def stg_demand(prices: DataFrame, seed: str = "42") -> DataFrame:
    """Quarterly demand stand-in: one row per quarter with a gold price.

    The value is repeatable: u is the first eight hex digits of
    md5(seed || '|' || quarter_date) read as an unsigned integer over 2^32,
    and demand is 1100 + 100 u tonnes, so it lies in [1100, 1200).
    """
    quarters = prices.select(F.trunc("price_date", "quarter").alias("quarter_date")).distinct()
    digest = F.md5(F.concat(F.lit(seed), F.lit("|"), F.date_format("quarter_date", "yyyy-MM-dd")))
    u = F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") / F.lit(4294967296.0)
    return quarters.select(
        "quarter_date",
        F.lit("Total Demand").alias("demand_category"),
        (F.lit(1100.0) + F.lit(100.0) * u).alias("demand_tonnes"),
    )
