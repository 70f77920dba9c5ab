"""Analytical tables: correlation, market summary, valuation score, drivers, mining, KPIs.

Each table is built from staging models by aggregating first and joining
second: every series is reduced to one row per month (or year) before any
join, which keeps the joins small and prevents row fan-out.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bullion.functions.numeric import minmax_scale, safe_divide, usable, weighted_score
from bullion.operators.joins import align, align_left, attach_stats
from bullion.operators.resample import resample
from bullion.operators.rolling import rolling_moments, rolling_pearson
from bullion.plans import staging as stg
from bullion.session import shared_dir
from bullion.sources.bars import merge_bar_history
from bullion.sources.series import current_series
from bullion.sources.tables import Feeds


def monthly_price(prices: DataFrame) -> DataFrame:
    """Mean gold price per month: every staging row weighs once."""
    return resample(prices, "price_date", "month", {
        "avg_price": F.avg("price_usd_per_oz"),
        "avg_price_ton": F.avg("price_usd_per_ton"),
    })


def monthly_rate(rates: DataFrame) -> DataFrame:
    return resample(rates, "observation_date", "month", {"avg_rate": F.avg("real_rate_10y")})


def price_rate_monthly(prices: DataFrame, rates: DataFrame) -> DataFrame:
    """Monthly mean price and real rate, inner-joined on month."""
    return align(monthly_price(prices).select("month", "avg_price"), monthly_rate(rates), "month")


def price_rate_correlation(prices: DataFrame, rates: DataFrame, rows: int = 12) -> DataFrame:
    """Rolling correlation of the monthly price with the monthly real rate.

    The frame is the month's joined row and up to ``rows - 1`` preceding
    joined rows; months whose correlation is undefined are dropped.
    """
    joined = price_rate_monthly(prices, rates)
    return (
        rolling_pearson(joined, "avg_price", "avg_rate", "month", out="rolling_corr_12m", rows=rows)
        .where(F.col("rolling_corr_12m").isNotNull())
        .select("month", "avg_price", "avg_rate", "rolling_corr_12m")
    )


def price_rate_moments(prices: DataFrame, rates: DataFrame, rows: int = 12) -> DataFrame:
    """The moment sums behind the correlation, for every joined month."""
    joined = price_rate_monthly(prices, rates)
    return rolling_moments(joined, "avg_price", "avg_rate", "month", rows=rows).select(
        "month", "n", "sum_x", "sum_y", "sum_xx", "sum_yy", "sum_xy"
    )


def market_summary(prices: DataFrame, reserves: DataFrame, fx: DataFrame, correlation: DataFrame) -> DataFrame:
    """One row per gold price month with reserves, exchange rate, correlation and euro price.

    The monthly price aggregate is itself the month spine. Gaps stay NULL;
    nothing is carried forward.
    """
    spine = monthly_price(prices).select(
        "month",
        F.col("avg_price").alias("avg_gold_price_usd"),
        F.col("avg_price_ton").alias("avg_gold_price_usd_ton"),
    )
    res = resample(reserves, "observation_date", "month",
                   {"total_gold_reserves_tonnes": F.sum("gold_reserves_tonnes")})
    rate = resample(fx, "observation_date", "month", {"avg_fx_usd_eur": F.avg("usd_per_eur")})
    corr = correlation.select("month", "rolling_corr_12m")
    out = align_left(spine, [res, rate, corr], "month")
    return out.select(
        "month",
        "avg_gold_price_usd",
        "avg_gold_price_usd_ton",
        "total_gold_reserves_tonnes",
        "avg_fx_usd_eur",
        "rolling_corr_12m",
        safe_divide("avg_gold_price_usd", "avg_fx_usd_eur").alias("gold_price_eur"),
    )


VALUATION_INPUTS = ("rolling_corr_12m", "avg_fx_usd_eur", "total_gold_reserves_tonnes")


def valid_rows(df: DataFrame, columns=VALUATION_INPUTS) -> DataFrame:
    """Rows whose listed columns are neither NULL nor NaN."""
    cond = F.lit(True)
    for c in columns:
        cond = cond & usable(c)
    return df.where(cond)


def valuation_kept(summary: DataFrame) -> DataFrame:
    """Summary months that carry every score input (NULL filter, as the score defines it)."""
    cond = F.lit(True)
    for c in VALUATION_INPUTS:
        cond = cond & F.col(c).isNotNull()
    return summary.where(cond).withColumn("inv_fx", safe_divide(F.lit(1.0), "avg_fx_usd_eur"))


def valuation_bounds(summary: DataFrame, keys=()) -> DataFrame:
    """Minimum and maximum of reserves and of 1 / fx over the kept months: one row, or one for each key."""
    return valuation_kept(summary).groupBy(*keys).agg(
        F.min("total_gold_reserves_tonnes").alias("min_res"),
        F.max("total_gold_reserves_tonnes").alias("max_res"),
        F.min("inv_fx").alias("min_eur"),
        F.max("inv_fx").alias("max_eur"),
    )


def valuation_index(summary: DataFrame, weights=(0.4, 0.3, 0.3), fallback: float = 0.5, keys=()) -> DataFrame:
    """0-100 valuation score per kept month (and key, if several summaries are stacked under ``keys``).

    Reserves and 1 / fx are min-max scaled over all kept months (so new
    history can move old scores); the correlation enters as (1 - r) / 2.
    """
    kept = valuation_kept(summary)
    scored = attach_stats(kept, valuation_bounds(summary, keys), keys).select(
        *keys,
        "month",
        "avg_gold_price_usd",
        weighted_score(
            minmax_scale("total_gold_reserves_tonnes", "min_res", "max_res", fallback),
            minmax_scale("inv_fx", "min_eur", "max_eur", fallback),
            "rolling_corr_12m",
            weights,
        ).alias("valuation_score"),
    )
    return scored.where(usable("valuation_score"))


def market_drivers(prices: DataFrame, etf: DataFrame, dxy: DataFrame, yields: DataFrame) -> DataFrame:
    """Monthly gold price beside summed fund closes, mean dollar index and mean yield."""
    spine = resample(prices, "price_date", "month", {"gold_price_usd": F.avg("price_usd_per_oz")},
                     period_col="market_month")
    flows = resample(etf, "flow_date", "month", {"total_etf_flow_usd_mn": F.sum("flow_usd_mn")},
                     period_col="market_month")
    dollar = resample(dxy, "market_date", "month", {"avg_dxy": F.avg("dxy_close")}, period_col="market_month")
    rate = resample(yields, "market_date", "month", {"avg_yield_10y": F.avg("yield_10y")},
                    period_col="market_month")
    return align_left(spine, [flows, dollar, rate], "market_month").select(
        "market_month", "gold_price_usd", "total_etf_flow_usd_mn", "avg_dxy", "avg_yield_10y"
    )


def mining_vs_price(mining: DataFrame, prices: DataFrame) -> DataFrame:
    """Yearly mine output beside the yearly mean price (a mean over days)."""
    output = mining.groupBy(F.col("production_year").alias("market_year")).agg(
        F.sum("production_tonnes").alias("total_mining_production_tonnes")
    )
    price = prices.groupBy(F.year("price_date").cast("int").alias("market_year")).agg(
        F.avg("price_usd_per_oz").alias("avg_gold_price_usd")
    )
    return align(output, price, "market_year").select(
        "market_year", "total_mining_production_tonnes", "avg_gold_price_usd"
    )


def latest_values(df: DataFrame, order_col: str, outputs: dict[str, str]) -> DataFrame:
    """One row: for each value column, its value at the greatest ``order_col`` among rows
    where it is non-NULL, else 0. Each column is taken independently, in one pass over ``df``.

    ``outputs`` maps value columns to output names.
    """
    def best(value_col: str):
        v = F.col(value_col)
        return F.max(F.when(v.isNotNull(), F.struct(F.col(order_col).alias("o"), v.alias("v"))))["v"]

    return df.agg(*[F.coalesce(best(c), F.lit(0.0)).alias(out) for c, out in outputs.items()])


def latest_price_change(prices: DataFrame) -> DataFrame:
    """One row: the last price in (date, price) order and its percent change from the row before.

    A distributed top-2 (each task keeps its own two best rows) feeds a
    one-row aggregate. The change is 0 with one row and NULL when the
    previous price is 0.
    """
    top2 = prices.select("price_date", "price_usd_per_oz").orderBy(
        F.desc("price_date"), F.desc("price_usd_per_oz")
    ).limit(2)
    row = F.struct("price_date", "price_usd_per_oz")
    agg = top2.agg(
        F.max(row)["price_usd_per_oz"].alias("last"),
        F.min(row)["price_usd_per_oz"].alias("prev"),
        F.count(F.lit(1)).alias("n"),
    )
    change = (
        F.when(F.col("n") < 2, F.lit(0.0))
        .otherwise(safe_divide(F.lit(100.0) * (F.col("last") - F.col("prev")), F.col("prev")))
    )
    return agg.select(
        F.coalesce(F.col("last"), F.lit(0.0)).alias("latest_price"),
        F.when(F.col("n") == 0, F.lit(0.0)).otherwise(change).alias("change_pct"),
    )


def kpi_snapshot(prices: DataFrame, summary: DataFrame, valuation: DataFrame) -> DataFrame:
    """The headline numbers, each taken independently from the unfiltered tables."""
    parts = [
        latest_price_change(prices),
        latest_values(summary, "month", {"rolling_corr_12m": "latest_correlation",
                                         "total_gold_reserves_tonnes": "latest_reserves"}),
        latest_values(valuation, "month", {"valuation_score": "latest_score"}),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.crossJoin(F.broadcast(p))
    return out.select("latest_price", "change_pct", "latest_correlation", "latest_score", "latest_reserves")


class GoldModels:
    """All staging models and analytical tables of one build, shared lazily.

    ``bars`` is the merged bar history (with ``day``) and ``series`` the
    latest-fetch series rows (with ``period_date``). Each property is a lazy
    DataFrame; Catalyst reuses shared subplans within one action.
    """

    def __init__(self, spark: SparkSession, bars: DataFrame, series: DataFrame,
                 mining_years: tuple[int, int] = (2010, 2026), demand_seed: str = "42"):
        self.spark = spark
        self.bars = bars
        self.series = series
        self.mining_years = mining_years
        self.demand_seed = demand_seed

    @classmethod
    def from_feeds(cls, feeds: Feeds, materialize: bool = False, **kwargs) -> "GoldModels":
        """Build from raw feeds: bars merged per day, series reduced to their latest fetch.

        With ``materialize`` the merged inputs are written once to the
        session's checkpoint folder, which suits jobs that read many models
        (the data checks, the headline numbers): every model then scans the
        small merged inputs instead of re-merging the raw feeds.
        """
        bars = merge_bar_history(feeds.bars, stg.BAR_SOURCES)
        series = current_series(feeds.series, stg.SERIES_SOURCES)
        if materialize:
            shared_dir(feeds.spark)
            bars, series = bars.checkpoint(), series.checkpoint()
        return cls(feeds.spark, bars, series, **kwargs)

    @cached_property
    def stg_prices(self) -> DataFrame:
        return stg.stg_prices(self.bars)

    @cached_property
    def stg_reserves(self) -> DataFrame:
        return stg.stg_reserves(self.series)

    @cached_property
    def stg_real_rates(self) -> DataFrame:
        return stg.stg_real_rates(self.series)

    @cached_property
    def stg_fx(self) -> DataFrame:
        return stg.stg_fx(self.series)

    @cached_property
    def stg_dxy(self) -> DataFrame:
        return stg.stg_dxy(self.bars)

    @cached_property
    def stg_sp500(self) -> DataFrame:
        return stg.stg_sp500(self.bars)

    @cached_property
    def stg_yield_10y(self) -> DataFrame:
        return stg.stg_yield_10y(self.bars)

    @cached_property
    def stg_etf_flows(self) -> DataFrame:
        return stg.stg_etf_flows(self.bars)

    @cached_property
    def stg_mining(self) -> DataFrame:
        first, last = self.mining_years
        return stg.stg_mining(self.spark, first, last)

    @cached_property
    def stg_demand(self) -> DataFrame:
        return stg.stg_demand(self.stg_prices, self.demand_seed)

    @cached_property
    def price_rate_correlation(self) -> DataFrame:
        return price_rate_correlation(self.stg_prices, self.stg_real_rates)

    @cached_property
    def rolling_moments(self) -> DataFrame:
        return price_rate_moments(self.stg_prices, self.stg_real_rates)

    @cached_property
    def market_summary(self) -> DataFrame:
        return market_summary(self.stg_prices, self.stg_reserves, self.stg_fx, self.price_rate_correlation)

    @cached_property
    def valuation_index(self) -> DataFrame:
        return valuation_index(self.market_summary)

    @cached_property
    def valuation_bounds(self) -> DataFrame:
        return valuation_bounds(self.market_summary)

    @cached_property
    def market_drivers(self) -> DataFrame:
        return market_drivers(self.stg_prices, self.stg_etf_flows, self.stg_dxy, self.stg_yield_10y)

    @cached_property
    def mining_vs_price(self) -> DataFrame:
        return mining_vs_price(self.stg_mining, self.stg_prices)

    @cached_property
    def kpi_snapshot(self) -> DataFrame:
        return kpi_snapshot(self.stg_prices, self.market_summary, self.valuation_index)

    STAGING = ("stg_prices", "stg_reserves", "stg_real_rates", "stg_fx", "stg_dxy", "stg_sp500",
               "stg_yield_10y", "stg_etf_flows", "stg_mining", "stg_demand")
    MARTS = ("price_rate_correlation", "market_summary", "valuation_index", "market_drivers",
             "mining_vs_price")

    def use(self, name: str, df: DataFrame) -> None:
        """Serve model ``name`` from ``df`` (for example its written table) from now on."""
        self.table(name)
        self.__dict__[name] = df

    def table(self, name: str) -> DataFrame:
        if name not in self.STAGING + self.MARTS + ("rolling_moments", "valuation_bounds", "kpi_snapshot"):
            raise KeyError(name)
        return getattr(self, name)
