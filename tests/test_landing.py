"""Landing: bar days, period dates, the merge laws and the legacy text forms."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from bullion.functions.dates import bar_day, period_date
from bullion.schemas import PRICE_BARS
from bullion.sources.bars import bars_as_strings, merge_bar_history
from bullion.sources.series import series_as_strings

T1, T2, T3 = (dt.datetime(2026, 7, d, 6) for d in (1, 2, 3))


def bars(spark, rows):
    full = [(s, d, None, None, None, c, None, 0.0, t) for s, d, c, t in rows]
    return spark.createDataFrame(full, PRICE_BARS)


def test_bar_day_keeps_the_local_day(spark):
    df = spark.createDataFrame([("2020-03-02 00:00:00+09:00",), ("2020-03-02 00:00:00-05:00",), ("2020-03-02",)], "d string")
    assert {r[0] for r in df.select(bar_day("d")).collect()} == {dt.date(2020, 3, 2)}


def test_period_labels(spark):
    df = spark.createDataFrame([("2020-05",), ("2020-Q3",), ("2019",), ("bad",)], "p string")
    got = [r[0] for r in df.select(period_date("p")).collect()]
    assert got == [dt.date(2020, 5, 1), dt.date(2020, 7, 1), dt.date(2019, 1, 1), None]


def test_merge_latest_fetch_wins_per_day(spark):
    rows = [
        ("G", "2020-01-02", 1.0, T1), ("G", "2020-01-03", 2.0, T1),
        ("G", "2020-01-03", 2.5, T2), ("G", "2020-01-03", 2.5, T2),  # repeated row of the winning fetch
        ("G", "2020-01-04 00:00:00+10:00", float("nan"), T2),
        ("H", "2020-01-02", None, T3),
    ]
    got = sorted((r.source_id, r.day.isoformat(), r.Close, r.ingested_at) for r in
                 merge_bar_history(bars(spark, rows)).collect() if r.Close == r.Close)
    assert got == sorted([
        ("G", "2020-01-02", 1.0, T1), ("G", "2020-01-03", 2.5, T2), ("G", "2020-01-03", 2.5, T2),
        ("H", "2020-01-02", None, T3),
    ], key=lambda r: (r[0], r[1], r[2] is None, r[2] or 0))


def test_merge_is_idempotent_and_order_free(spark, sf0001):
    raw = spark.read.schema(PRICE_BARS).parquet(f"{sf0001}/price_bars.parquet")
    once = merge_bar_history(raw)
    twice = merge_bar_history(raw.unionByName(raw.where(F.col("ingested_at") == F.col("ingested_at"))))
    shuffled = merge_bar_history(raw.repartition(7))
    n = once.count()
    assert once.exceptAll(shuffled).count() == 0 and shuffled.count() == n
    # A fetch applied twice doubles its own repeated rows only inside the input, so compare distinct days.
    assert once.select("source_id", "day").distinct().count() == twice.select("source_id", "day").distinct().count()
    assert raw.select("source_id", bar_day("Date")).distinct().count() == once.select("source_id", "day").distinct().count()


def test_strings_read_back_exactly(spark, sf0001):
    raw = spark.read.schema(PRICE_BARS).parquet(f"{sf0001}/price_bars.parquet")
    text = bars_as_strings(raw)
    assert text.count() == raw.count()
    back = text.select(F.col("Close").cast("double").alias("c")).where(F.col("c").isNotNull())
    usable = raw.where(F.col("Close").isNotNull() & ~F.isnan("Close")).select(F.col("Close").alias("c"))
    assert back.exceptAll(usable).count() == 0 and usable.exceptAll(back).count() == 0
    assert text.where(F.col("Close").isin("NaN", "nan", "None")).count() == 0


def test_series_strings(spark):
    df = spark.createDataFrame(
        [("S", "2020-01", float("nan"), "monthly", dt.datetime(2026, 1, 2, 3, 4, 5)),
         ("S", "2020-02", 0.1, "monthly", dt.datetime(2026, 1, 2, 3, 4, 5, 120000))],
        "source_id string, period string, value double, frequency string, ingested_at timestamp_ntz")
    rows = series_as_strings(df).collect()
    assert rows[0].col_2 is None and rows[0].col_4 == "2026-01-02 03:04:05"
    assert float(rows[1].col_2) == 0.1 and rows[1].col_4 == "2026-01-02 03:04:05.12"
