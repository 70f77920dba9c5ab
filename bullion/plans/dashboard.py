"""The dashboard's reads: headline labels, range filters, chart series and ordering."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bullion.functions import text
from bullion.functions.numeric import usable


def kpi_labels(kpi: DataFrame) -> DataFrame:
    """The headline numbers as display text."""
    return kpi.select(
        text.dollars(F.col("latest_price"), 2).alias("price_text"),
        text.percent(F.col("change_pct"), 1).alias("change_text"),
        text.fixed(F.col("latest_correlation"), 2).alias("correlation_text"),
        text.fixed(F.col("latest_score"), 1).alias("score_text"),
        text.grouped(F.col("latest_reserves"), 0).alias("reserves_text"),
    )


def date_range(df: DataFrame, date_col: str, start: str | dt.date, end: str | dt.date) -> DataFrame:
    """Rows whose date lies between start and end, both inclusive, in date order.

    Monthly tables compare on the month's first day, so a mid-month start
    drops that month. The predicate is on the stored column, so it reaches a
    partitioned or Parquet scan.
    """
    lo, hi = F.lit(start).cast("date"), F.lit(end).cast("date")
    return df.where(F.col(date_col).between(lo, hi)).orderBy(date_col)


def since_filter(drivers: DataFrame, etf_since: str = "2005-01-01", dxy_since: str = "1971-01-01") -> DataFrame:
    """The two driver chart series from their cut-offs, as (series, market_month, value) rows."""
    etf = drivers.where(F.col("market_month") >= F.lit(etf_since).cast("date")).select(
        F.lit("etf").alias("series"), "market_month", F.col("total_etf_flow_usd_mn").alias("value")
    )
    dxy = drivers.where(F.col("market_month") >= F.lit(dxy_since).cast("date")).select(
        F.lit("dxy").alias("series"), "market_month", F.col("avg_dxy").alias("value")
    )
    return etf.unionByName(dxy)


def date_bounds(prices: DataFrame) -> DataFrame:
    """First and last price dates (one row; both NULL for no prices)."""
    return prices.agg(F.min("price_date").alias("min_date"), F.max("price_date").alias("max_date"))


def newest_first(df: DataFrame, time_col: str) -> DataFrame:
    """A table ordered by its time key, newest first, for reading."""
    return df.orderBy(F.col(time_col).desc_nulls_last())


def valid_rows(df: DataFrame, columns) -> DataFrame:
    """Rows whose listed columns are neither NULL nor NaN, unchanged."""
    cond = F.lit(True)
    for c in columns:
        cond = cond & usable(c)
    return df.where(cond)
