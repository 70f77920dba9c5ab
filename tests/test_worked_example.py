"""A small month-by-month example worked out by hand from the definitions."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from bullion.plans import marts
from bullion.plans.marts import GoldModels
from bullion.schemas import BAR_HISTORY

D = dt.date


def bar(source, day, close):
    return (source, day, None, None, None, close, 1, 0.0, dt.datetime(2021, 1, 1))


@pytest.fixture(scope="module")
def models(spark):
    rows = [
        bar("AUX=F", D(2020, 1, 2), 990.0), bar("AUX=F", D(2020, 1, 3), 1010.0), bar("AUX=F", D(2020, 1, 6), None),
        bar("AUX=F", D(2020, 2, 3), 1100.0), bar("AUX=F", D(2020, 3, 2), 1300.0), bar("AUX=F", D(2020, 4, 1), 1200.0),
        bar("AUX=F", D(2020, 5, 1), 1480.0), bar("AUX=F", D(2020, 5, 4), 1520.0),
        bar("GLDX", D(2020, 1, 2), 150.0), bar("GLDX", D(2020, 1, 3), 152.0),
        bar("USDX.IDX", D(2020, 1, 2), 96.0), bar("USDX.IDX", D(2020, 1, 3), 98.0), bar("USDX.IDX", D(2020, 2, 3), None),
        bar("^TNY", D(2020, 1, 2), 1.8),
    ]
    bars = spark.createDataFrame(rows, BAR_HISTORY)
    series_rows = []
    for m, v in [(1, 2.0), (2, 1.5), (3, 1.0), (4, 1.75), (5, 0.5)]:
        series_rows.append(("FRX/H15/M.RR10Y.TIPS", D(2020, m, 1), v))
    for m, v in [(2, 1000.0), (3, 1010.0), (4, 1030.0)]:
        series_rows.append(("XMF/IFS/M.W00.GOLDRES_MOZ", D(2020, m, 1), v))
    for m, v in [(2, 1.0), (3, 1.25), (4, 1.6)]:
        series_rows.append(("ECX/EXR/M.USD.EUR.SP", D(2020, m, 1), v))
    series = spark.createDataFrame(series_rows, "source_id string, period_date date, value double")
    return GoldModels(spark, bars, series, mining_years=(2020, 2020))


def by_month(df, col="month"):
    return {r[col]: r for r in df.collect()}


def test_summary(models):
    got = by_month(models.market_summary)
    assert sorted(got) == [D(2020, m, 1) for m in range(1, 6)]
    jan, feb, mar, apr, may = (got[D(2020, m, 1)] for m in range(1, 6))
    assert jan.avg_gold_price_usd == pytest.approx(1000.0)
    assert jan.avg_gold_price_usd_ton == pytest.approx(32150700.0)
    assert jan.total_gold_reserves_tonnes is None and jan.rolling_corr_12m is None and jan.gold_price_eur is None
    assert feb.total_gold_reserves_tonnes == pytest.approx(31103.521852, abs=1e-6)
    assert mar.total_gold_reserves_tonnes == pytest.approx(31414.557070, abs=1e-6)
    assert apr.total_gold_reserves_tonnes == pytest.approx(32036.627507, abs=1e-6)
    assert [feb.rolling_corr_12m, mar.rolling_corr_12m, apr.rolling_corr_12m, may.rolling_corr_12m] == pytest.approx(
        [-1.0, -0.981981, -0.831522, -0.939019], abs=1e-6)
    assert [feb.gold_price_eur, mar.gold_price_eur, apr.gold_price_eur] == pytest.approx([1100, 1040, 750])
    assert may.gold_price_eur is None


def test_valuation(models):
    got = by_month(models.valuation_index)
    assert sorted(got) == [D(2020, 2, 1), D(2020, 3, 1), D(2020, 4, 1)]
    assert [got[k].valuation_score for k in sorted(got)] == pytest.approx([60.0, 57.063041, 67.472828], abs=1e-6)


def test_drivers_and_mining(models):
    got = by_month(models.market_drivers, "market_month")
    jan = got[D(2020, 1, 1)]
    assert (jan.gold_price_usd, jan.total_etf_flow_usd_mn, jan.avg_dxy, jan.avg_yield_10y) == pytest.approx(
        (1000, 302, 97, 1.8))
    for m in range(2, 6):
        r = got[D(2020, m, 1)]
        assert r.total_etf_flow_usd_mn is None and r.avg_dxy is None and r.avg_yield_10y is None
    (row,) = models.mining_vs_price.collect()
    assert (row.market_year, row.total_mining_production_tonnes) == (2020, 3700.0)
    assert row.avg_gold_price_usd == pytest.approx(1228.571429, abs=1e-6)


def test_kpis_and_demand(models):
    (k,) = models.kpi_snapshot.collect()
    assert k.latest_price == 1520.0
    assert k.change_pct == pytest.approx(2.702703, abs=1e-6)
    assert k.latest_correlation == pytest.approx(-0.939019, abs=1e-6)
    assert k.latest_score == pytest.approx(67.472828, abs=1e-6)
    assert k.latest_reserves == pytest.approx(32036.627507, abs=1e-6)
    demand = models.stg_demand.orderBy("quarter_date").collect()
    assert [r.quarter_date for r in demand] == [D(2020, 1, 1), D(2020, 4, 1)]
    assert all(1100 <= r.demand_tonnes < 1200 for r in demand)


def test_reserves_for_february_only(spark, models):
    series = models.series.where(~((F.col("source_id") == "XMF/IFS/M.W00.GOLDRES_MOZ")
                                   & (F.col("period_date") > D(2020, 2, 1))))
    only_feb = GoldModels(spark, models.bars, series)
    (row,) = only_feb.valuation_index.collect()
    assert row.valuation_score == pytest.approx(65.0)


def test_zero_fx_keeps_the_month(spark, models):
    series = models.series.withColumn(
        "value", F.when((F.col("source_id") == "ECX/EXR/M.USD.EUR.SP") & (F.col("period_date") == D(2020, 3, 1)),
                        F.lit(0.0)).otherwise(F.col("value")))
    m = GoldModels(spark, models.bars, series)
    summary = by_month(m.market_summary)
    assert summary[D(2020, 3, 1)].gold_price_eur is None
    assert D(2020, 3, 1) in by_month(m.valuation_index)


def test_single_price_row_has_zero_change(spark):
    prices = spark.createDataFrame([(D(2020, 1, 2), 5.0)], "price_date date, price_usd_per_oz double")
    (row,) = marts.latest_price_change(prices).collect()
    assert (row.latest_price, row.change_pct) == (5.0, 0.0)


def test_no_values_give_zero_kpis(spark):
    prices = spark.createDataFrame([], "price_date date, price_usd_per_oz double")
    summary = spark.createDataFrame([], "month date, rolling_corr_12m double, total_gold_reserves_tonnes double")
    valuation = spark.createDataFrame([], "month date, valuation_score double")
    (row,) = marts.kpi_snapshot(prices, summary, valuation).collect()
    assert tuple(row) == (0.0, 0.0, 0.0, 0.0, 0.0)
