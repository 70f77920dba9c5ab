"""Regimes, falls, spreadsheet series, quarantine, fetch plans and rollbacks, on small feeds made up for the tests."""

import datetime as dt

import pytest

from bullion.plans.havens import correlation_regimes, drawdowns_vs_gold
from bullion.plans.published import spreadsheet_series_vs_price
from bullion.plans.repairs import confirmed_bars, fetch_plan, quarantine_bars, roll_back_fetches
from bullion.schemas import BAR_HISTORY, PRICE_BARS
from bullion.sources.bars import merge_bar_history
from bullion.sources.history import BarHistoryStore

NAN = float("nan")
LOG = "source_id string, last_updated timestamp_ntz, row_count long, status string"


def day(text):
    return dt.date.fromisoformat(text)


def at(number):
    return dt.datetime(2026, 7, number)


def bar(source, date, close, fetched=1, opened=None, high=None, low=None, volume=None):
    return (source, date, opened, high, low, close, volume, 0.0, at(fetched))


def test_regimes_span_missing_months_and_alternate(spark):
    rows = [
        ("R", "X", day("2020-01-01"), 100.0, -0.5), ("R", "X", day("2020-03-01"), 110.0, -0.1),
        ("R", "X", day("2020-04-01"), 0.0, 0.0), ("R", "X", day("2020-05-01"), 50.0, 0.4),
        ("R", "X", day("2020-06-01"), 60.0, -1.0), ("S", "Y", day("2020-01-01"), 9.0, 0.2),
    ]
    table = spark.createDataFrame(rows, "source_id string, area string, month date, avg_price double, corr double")
    found = [tuple(r) for r in correlation_regimes(table).orderBy("source_id", "start_month").collect()]
    assert found == [
        ("R", "X", day("2020-01-01"), day("2020-03-01"), "inverse", 2, pytest.approx(-0.3), pytest.approx(10), False),
        ("R", "X", day("2020-04-01"), day("2020-05-01"), "decoupled", 2, pytest.approx(0.2), None, False),
        ("R", "X", day("2020-06-01"), day("2020-06-01"), "inverse", 1, -1.0, 0.0, True),
        ("S", "Y", day("2020-01-01"), day("2020-01-01"), "decoupled", 1, 0.2, 0.0, True),
    ]
    assert correlation_regimes(table.limit(0)).count() == 0


def test_falls_end_where_the_peak_is_reached_again(spark):
    closes = {
        "A": [-5, -7, 10, 8, 6, 6, 10, 10, 9, 12, 11],  # below zero there is no peak
        "AUX=F": [None, None, 50, None, 100, 75, 80, 80, 60, 60, None],
    }
    rows = [
        (s, day(f"2020-01-{i + 1:02}"), None, None, None, None if c is None else float(c), None, 0.0, at(1))
        for s, of in closes.items() for i, c in enumerate(of)
    ]
    found = drawdowns_vs_gold(spark.createDataFrame(rows + rows[:3], BAR_HISTORY)).orderBy("peak_day").collect()
    assert [tuple(r) for r in found] == [
        ("A", day("2020-01-03"), day("2020-01-05"), day("2020-01-07"), pytest.approx(-40), pytest.approx(100)),
        ("A", day("2020-01-08"), day("2020-01-09"), day("2020-01-10"), pytest.approx(-10), pytest.approx(-25)),
        ("A", day("2020-01-10"), day("2020-01-11"), None, pytest.approx(-100 / 12), None),
    ]


def test_spreadsheet_values_meet_the_price_of_their_month_or_quarter(spark):
    prices = [(day("2020-01-05"), 10.0), (day("2020-01-06"), 20.0), (day("2020-02-01"), 30.0), (day("2020-04-01"), 7.0)]
    values = [
        ("f", 2, "Flow", "2020-01", day("2020-01-01"), 1.0), ("f", 2, "Flow", "2020-02", day("2020-02-01"), 3.0),
        ("f", 2, "Flow", "2020-03", day("2020-03-01"), 9.0), ("f", 2, "Flow", "note", None, 9.0),
        ("f", 3, None, "Q1'20", day("2020-01-01"), 5.0), ("f", 3, None, "Q2'20", day("2020-04-01"), 4.0),
        ("f", 4, "Flow", "2020-01", day("2020-01-01"), 2.0), ("f", 4, "Flow", "2020-02", day("2020-02-01"), 2.0),
        ("f", 5, "Gone", "2020-03", day("2020-03-01"), 2.0),
    ]
    found = spreadsheet_series_vs_price(
        spark.createDataFrame(values, "path string, column_no int, series string, label string, period date, value double"),
        spark.createDataFrame(prices, "price_date date, price_usd_per_oz double"),
    )
    assert [tuple(r) for r in found.orderBy("column_no").collect()] == [
        ("f", 2, "Flow", 2, day("2020-01-01"), day("2020-02-01"), pytest.approx(1)),
        ("f", 3, None, 2, day("2020-01-01"), day("2020-04-01"), pytest.approx(1)),
        ("f", 4, "Flow", 2, day("2020-01-01"), day("2020-02-01"), None),
    ]


def test_bad_bars_never_replace_good_ones(spark, scratch):
    good = [bar("A", "2020-01-02", 5.0), bar("A", "2020-01-03", -5.0, high=NAN, low=-6.0), bar("B", "2020-01-03 00:00:00+11:00", 1.0)]
    bad = [
        (bar("A", "2020-02-30", None), "bad_date"), (bar("A", "2020-1-3", 1.0), "bad_date"), (bar("A", None, 1.0), "bad_date"),
        (bar("A", "2020-01-02", NAN, 2, volume=-1), "missing_close"), (bar("A", "2020-01-02", 7.0, 2, high=6.0), "outside_range"),
        (bar("A", "2020-01-02", 7.0, 3, high=1.0, low=2.0), "outside_range"), (bar("A", "2020-01-02", 7.0, 3, opened=1.0, low=2.0), "outside_range"),
        (bar("B", "2020-01-03", 7.0, 3, volume=-1), "negative_volume"), (bar("B", "2020-01-03", 7.0, 3, volume=-1), "negative_volume"),
    ]
    feed = spark.createDataFrame(good + [row for row, _ in bad], PRICE_BARS)
    found = quarantine_bars(feed, f"{scratch}/bad", f"{scratch}/history")
    assert found.columns == [*feed.columns, "reason"]
    text = lambda row: str(tuple(row))
    assert sorted(map(text, found.collect())) == sorted(text((*row, reason)) for row, reason in bad)
    kept = spark.read.parquet(f"{scratch}/history").select("source_id", "day", "Close").collect()
    assert sorted(map(tuple, kept)) == [("A", day("2020-01-02"), 5.0), ("A", day("2020-01-03"), -5.0), ("B", day("2020-01-03"), 1.0)]


def test_fetch_plan_lists_the_gaps(spark):
    every = [f"2020-01-{d:02}" for d in (2, 3, 6, 7, 8, 9)]
    rows = [bar("other", d, 1.0) for d in every] + [
        bar("A", every[1], 1.0), bar("A", every[2], NAN), bar("A", every[4], 1.0), bar("A", every[4], 1.0),
        bar("B", every[0], None), bar("B", every[1], 1.0, 1), bar("B", every[1], None, 2), bar("B", every[5], 2.0),
    ]
    listed = [("A", "a", "bars"), ("B", "b", "bars"), ("none", "n", "bars"), ("S", "s", "series"), ("other", "o", "bars")]
    plan = fetch_plan(
        spark.createDataFrame(listed, "source_id string, target_table string, kind string"), spark.createDataFrame(rows, PRICE_BARS)
    )
    assert sorted(map(tuple, plan.collect())) == [
        ("A", "a", day(every[2]), day(every[3]), 2),
        ("A", "a", day(every[5]), day(every[5]), 1),
        ("B", "b", day(every[0]), day(every[4]), 5),
        ("none", "n", day(every[0]), day(every[5]), 6),
    ]


def test_unconfirmed_fetches_leave_the_history(spark, scratch):
    rows = [
        bar("A", "2020-01-02", 1.0, 1), bar("A", "2020-01-03", 1.0, 1), bar("A", "2020-01-03", 2.0, 3), bar("A", "2020-01-04", 2.0, 3),
        bar("A", "2020-01-02", 3.0, 5), bar("A", "2020-01-02", 3.0, 5), bar("B", "2020-01-02", 4.0, 1), bar("C", "2020-01-02", 5.0, 1),
    ]
    log = [
        ("A", at(1), 2, "SUCCESS"), ("A", at(1), 9, "SUCCESS"), ("A", at(2), 9, "SUCCESS"),
        ("A", at(4), 1, "SUCCESS"), ("A", at(4) + dt.timedelta(hours=1), 2, "SUCCESS"), ("A", at(3), 2, "FAILED"),
        ("A", at(6), 2, "SUCCESS"), ("A", at(6), 2, "SUCCESS"), ("C", at(1), None, "SUCCESS"),
    ]
    feed, log = spark.createDataFrame(rows, PRICE_BARS), spark.createDataFrame(log, LOG)
    store = BarHistoryStore(spark, f"{scratch}/store")
    store.follow(feed)
    assert store.read().count() == merge_bar_history(feed).count() == 6
    wanted = [("A", day("2020-01-02"), 3.0), ("A", day("2020-01-02"), 3.0), ("A", day("2020-01-03"), 1.0)]
    for _ in range(2):  # a second run changes nothing
        left = roll_back_fetches(store, feed, log).select("source_id", "day", "Close").collect()
        assert sorted(map(tuple, left)) == wanted
    assert confirmed_bars(feed, log.limit(0)).count() == 0
