"""Analytics over every instrument's current bars and every macro series at once.

All of these are keyed by ``source_id``: each series is aggregated to one
row per (source, period) before it is joined, and rolling windows are
partitioned by source, so the work spreads across sources and no task sees
more than one source's monthly rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bullion.functions.dates import bar_day, period_date, year_of
from bullion.functions.numeric import OZ_PER_TONNE, nan_to_null, safe_divide, usable
from bullion.operators.joins import lookup_join
from bullion.operators.latest import latest_by_key, latest_change_by_key
from bullion.operators.resample import resample
from bullion.operators.revisions import revisions
from bullion.operators.rolling import rolling_pearson
from bullion.plans import staging as stg
from bullion.plans.marts import monthly_price, monthly_rate


def monthly_bars_by_source(bars: DataFrame) -> DataFrame:
    """Per (source, month): mean close ignoring NULL/NaN, summed volume, bar count."""
    return resample(bars, "day", "month", {
        "avg_close": F.avg(nan_to_null("Close")),
        "total_volume": F.sum("Volume"),
        "bars": F.count(F.lit(1)),
    }, keys=["source_id"])


def yearly_bars_by_source(bars: DataFrame) -> DataFrame:
    """Per (source, calendar year): a mean over the days, not over monthly means."""
    return bars.groupBy("source_id", year_of("day").alias("year")).agg(
        F.avg(nan_to_null("Close")).alias("avg_close"),
        F.sum("Volume").alias("total_volume"),
        F.count(F.lit(1)).alias("bars"),
    )


def _monthly_closes(bars: DataFrame) -> DataFrame:
    return monthly_bars_by_source(bars).where(F.col("avg_close").isNotNull()).select(
        "source_id", "month", "avg_close"
    )


def _single_series(monthly: DataFrame) -> DataFrame:
    # One row per calendar month of one series: a few hundred rows for any
    # history, so broadcasting it is bounded by the calendar, not the data.
    return F.broadcast(monthly)


def instrument_rate_correlation(bars: DataFrame, rates: DataFrame, rows: int = 12) -> DataFrame:
    """Per instrument, rolling correlation of its monthly mean close with the monthly real rate."""
    joined = _monthly_closes(bars).join(_single_series(monthly_rate(rates)), "month")
    return (
        rolling_pearson(joined, "avg_close", "avg_rate", "month", out="corr", keys=["source_id"], rows=rows)
        .where(F.col("corr").isNotNull())
        .select("source_id", "month", "avg_close", "avg_rate", "corr")
    )


def gold_cross_correlation(bars: DataFrame, prices: DataFrame, gold: str = stg.GOLD, rows: int = 12) -> DataFrame:
    """Per non-gold instrument, rolling correlation of its monthly close with the monthly gold price."""
    others = _monthly_closes(bars.where(F.col("source_id") != F.lit(gold)))
    gold_month = monthly_price(prices).select("month", F.col("avg_price").alias("avg_gold"))
    joined = others.join(_single_series(gold_month), "month")
    return (
        rolling_pearson(joined, "avg_close", "avg_gold", "month", out="corr", keys=["source_id"], rows=rows)
        .where(F.col("corr").isNotNull())
        .select("source_id", "month", "avg_close", "avg_gold", "corr")
    )


def series_of_measure(series: DataFrame, manifest: DataFrame, measure: str,
                      frequency: str | None = None) -> DataFrame:
    """Latest-fetch rows with usable values of the manifest's series of one measure, with area."""
    chosen = manifest.where(F.col("measure") == F.lit(measure)).select("source_id", "area").dropDuplicates(
        ["source_id"]
    )
    rows = series.where(usable("value"))
    if frequency is not None:
        rows = rows.where(F.col("frequency") == F.lit(frequency))
    return lookup_join(rows, chosen, "source_id", "inner")


def price_rate_correlation_by_area(series: DataFrame, manifest: DataFrame, prices: DataFrame,
                                   rows: int = 12) -> DataFrame:
    """The gold price against every area's monthly real rate, one rolling correlation per series."""
    rates = series_of_measure(series, manifest, "real_rate", "monthly")
    monthly = rates.groupBy("source_id", "area", F.col("period_date").alias("month")).agg(
        F.avg("value").alias("avg_rate")
    )
    gold_month = monthly_price(prices).select("month", "avg_price")
    joined = monthly.join(_single_series(gold_month), "month")
    return (
        rolling_pearson(joined, "avg_price", "avg_rate", "month", out="corr", keys=["source_id"], rows=rows)
        .where(F.col("corr").isNotNull())
        .select("source_id", "area", "month", "avg_price", "avg_rate", "corr")
    )


def reserves_by_area(series: DataFrame, manifest: DataFrame) -> DataFrame:
    """Official reserves of every area in tonnes per period, from each series' latest fetch."""
    res = series_of_measure(series, manifest, "reserves")
    return res.groupBy("source_id", "area", F.col("period_date").alias("observation_date")).agg(
        F.max("frequency").alias("frequency"),
        F.sum(F.col("value") * F.lit(1_000_000.0) / F.lit(OZ_PER_TONNE)).alias("reserves_tonnes"),
    ).select("source_id", "area", "frequency", "observation_date", "reserves_tonnes")


def reserve_accumulation(reserves: DataFrame) -> DataFrame:
    """Per reserves series and year: the last holding of the year, and its change since the year before and since the first.

    ``reserves`` are the rows of reserves_by_area, of any frequency. A year without a holding leaves the next
    year's change unknown; nothing is carried forward.
    """
    years = reserves.groupBy("source_id", year_of("observation_date").alias("year")).agg(
        F.max("area").alias("area"),
        F.max("observation_date").alias("last_period"),
        F.max_by("reserves_tonnes", "observation_date").alias("holding_tonnes"),
    )
    by_year = Window.partitionBy("source_id").orderBy("year")
    before = F.when(F.lag("year").over(by_year) == F.col("year") - 1, F.lag("holding_tonnes").over(by_year))
    return years.withColumns({
        "change_tonnes": F.col("holding_tonnes") - before,
        "accumulated_tonnes": F.col("holding_tonnes") - F.first("holding_tonnes").over(by_year),
    })


def gold_price_in_currencies(series: DataFrame, manifest: DataFrame, prices: DataFrame) -> DataFrame:
    """Monthly gold price in every currency with a monthly USD-per-unit series."""
    fx = series_of_measure(series, manifest, "fx", "monthly")
    monthly = fx.groupBy("source_id", "area", F.trunc("period_date", "month").alias("month")).agg(
        F.avg("value").alias("avg_usd_per_unit")
    )
    gold_month = monthly_price(prices).select("month", F.col("avg_price").alias("avg_gold_price_usd"))
    joined = monthly.join(_single_series(gold_month), "month")
    return joined.select(
        "source_id", "area", "month", "avg_gold_price_usd", "avg_usd_per_unit",
        safe_divide("avg_gold_price_usd", "avg_usd_per_unit").alias("gold_price_local"),
    )


def latest_values_by_source(bars: DataFrame) -> DataFrame:
    """Most recent usable close of every instrument, with its day."""
    return latest_by_key(bars.where(usable("Close")), ["source_id"], "day", "Close", "last_day", "last_close")


def latest_change_by_source(bars: DataFrame) -> DataFrame:
    """Latest usable close of every instrument and its percent change from the row before."""
    return latest_change_by_key(bars.where(usable("Close")), ["source_id"], "day", "Close")


def latest_values_by_series(series: DataFrame) -> DataFrame:
    """Most recent usable value of every series snapshot, with its period."""
    rows = series.where(usable("value"))
    best = F.max(F.struct(F.col("period_date").alias("p"), F.col("value").alias("v"), F.col("frequency")))
    return rows.groupBy("source_id").agg(best.alias("_b")).select(
        "source_id",
        F.col("_b.frequency").alias("frequency"),
        F.col("_b.p").alias("last_period"),
        F.col("_b.v").alias("last_value"),
    )


def bar_revisions(raw_bars: DataFrame) -> DataFrame:
    """Bar days whose close changed between fetches: first and latest fetched values."""
    rows = raw_bars.where(usable("Close")).select("source_id", bar_day("Date").alias("day"), "ingested_at", "Close")
    return revisions(rows, ["source_id", "day"], "Close", value_name="close")


def macro_series_revisions(raw_series: DataFrame) -> DataFrame:
    """Series periods whose value changed between fetches: first and latest fetched values."""
    rows = raw_series.where(usable("value")).select(
        "source_id", period_date("period").alias("period"), "ingested_at", "value"
    )
    return revisions(rows, ["source_id", "period"], "value", value_name="value")


def bar_quality_by_source(bars: DataFrame) -> DataFrame:
    """Per instrument: rows, missing and negative closes, days with several rows, day span."""
    per_day = bars.groupBy("source_id", "day").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(~usable("Close")).alias("missing"),
        F.count_if(F.col("Close") < 0).alias("negative"),
    )
    return per_day.groupBy("source_id").agg(
        F.sum("n").alias("rows"),
        F.sum("missing").alias("missing_close"),
        F.sum("negative").alias("negative_close"),
        F.count_if(F.col("n") > 1).alias("duplicate_days"),
        F.min("day").alias("first_day"),
        F.max("day").alias("last_day"),
    )


def series_quality_by_source(series: DataFrame) -> DataFrame:
    """Per series snapshot: rows, missing and negative values, periods with several rows, span."""
    per_period = series.groupBy("source_id", "period_date").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(~usable("value")).alias("missing"),
        F.count_if(F.col("value") < 0).alias("negative"),
    )
    return per_period.groupBy("source_id").agg(
        F.sum("n").alias("rows"),
        F.sum("missing").alias("missing_values"),
        F.sum("negative").alias("negative_values"),
        F.count_if(F.col("n") > 1).alias("duplicate_periods"),
        F.min("period_date").alias("first_period"),
        F.max("period_date").alias("last_period"),
    )
