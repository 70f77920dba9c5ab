"""Past scores, feed compaction and landing versions, on feeds that the tests make up and on samples."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from bullion import jobs
from bullion.plans import retention
from bullion.plans.marts import GoldModels
from bullion.plans.vintages import valuation_vintages
from bullion.schemas import MACRO_OBSERVATIONS, PRICE_BARS, SOURCE_MANIFEST
from bullion.sources.bars import merge_bar_history
from bullion.sources.snapshots import LandingStore
from bullion.sources.tables import Feeds


def at(day, hour=6):
    return dt.datetime(2026, 7, 1, hour) + dt.timedelta(days=day)


def bars(spark, rows):
    return spark.createDataFrame([(s, d, None, None, None, c, None, 0.0, t) for s, d, c, t in rows], PRICE_BARS)


class Known:
    """The feeds as they were at the end of one day."""

    def __init__(self, feeds, day):
        known = F.to_date("ingested_at") <= F.lit(day)
        self.spark, self.bars, self.series = feeds.spark, feeds.bars.where(known), feeds.series.where(known)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_each_vintage_equals_a_run_on_that_day(spark, folder, sf0001, odd):
    feeds = Feeds(spark, sf0001 if folder == "sf0.001" else odd)
    found = {}
    for row in jobs.valuation_vintages(spark, feeds.root).collect():
        found.setdefault(row.vintage, {})[row.month] = row[2:]
    days = sorted(found)
    assert len(days) > 3
    for day in (days[0], days[len(days) // 3], days[len(days) // 2], days[-1]):
        wanted = {row.month: row[1:] for row in GoldModels.from_feeds(Known(feeds, day)).valuation_index.collect()}
        assert wanted.keys() == found[day].keys()
        for month, values in wanted.items():
            assert found[day][month] == pytest.approx(values, rel=1e-9, abs=1e-7)


def test_vintages_follow_revisions_and_gaps(spark):
    gold = [("AUX=F", f"2026-0{m}-05", 100.0 + m * m, at(0)) for m in range(1, 6)]
    gold += [("AUX=F", "2026-02-05", 150.0, at(2)), ("AUX=F", "2026-02-05", 120.0, at(2, 9)), ("AUX=F", "2026-05-05", None, at(4))]
    series = [(s, f"2026-0{m}", 1.0 + m, "monthly", at(1)) for s in ("XMF/IFS/M.W00.GOLDRES_MOZ", "FRX/H15/M.RR10Y.TIPS", "ECX/EXR/M.USD.EUR.SP") for m in range(1, 6)]
    found = valuation_vintages(bars(spark, gold), spark.createDataFrame(series, MACRO_OBSERVATIONS)).collect()
    price = {(r.vintage.day, r.month.month): r.avg_gold_price_usd for r in found}
    # Nothing can be scored before the series arrive; the first month never has a correlation.
    assert {day for day, _ in price} == {2, 3, 5}
    assert price[2, 2] == 104.0 and price[3, 2] == price[5, 2] == 120.0
    assert (2, 5) in price and (3, 5) in price and (5, 5) not in price


def test_compaction_drops_only_old_replaced_rows(spark, scratch):
    rows = [
        ("G", "2026-01-02 00:00:00+09:00", 1.0, at(0)),  # replaced within the kept days
        ("G", "2026-01-03", 2.0, at(0)), ("G", "2026-01-03", 2.0, at(0)),  # never replaced, repeated
        ("G", "2026-01-04", 3.0, at(0)), ("G", "2026-01-04", None, at(5)),  # replaced by a missing value
        ("G", "2026-01-02", float("nan"), at(95)), ("G", "2026-01-02", 5.0, at(100)),
        ("H", "2026-01-02", 1.0, at(10)), ("H", "2026-01-02", 1.5, at(10, 5)),  # one is exactly as old as may be
    ]
    feed = bars(spark, rows)
    kept = retention.compact_feed(feed, LandingStore(spark, scratch))
    gone = {(r.source_id, r.Date, r.ingested_at) for r in feed.exceptAll(kept).collect()}
    assert gone == {("G", rows[0][1], at(0)), ("G", "2026-01-04", at(0)), ("H", "2026-01-02", at(10, 5))}
    assert kept.columns == feed.columns and kept.count() == 6


def test_compaction_keeps_the_merged_history_and_settles(spark, scratch, sf0001):
    feed, store = Feeds(spark, sf0001).bars, LandingStore(spark, scratch)
    once = retention.compact_feed(feed, store, keep_days=30)
    assert 0 < once.count() < feed.count()
    left, whole = merge_bar_history(once), merge_bar_history(feed)
    assert left.exceptAll(whole).isEmpty() and whole.exceptAll(left).isEmpty()
    assert retention.compact_feed(once, store, keep_days=30).count() == once.count()
    assert store.superseded().count() == 1
    assert retention.compact_feed(feed.where("false"), store).count() == once.count()


def test_versions_count_what_each_fetch_added_and_replaced(spark):
    feed = bars(spark, [
        ("G", "2026-01-02", 1.0, at(0)), ("G", "2026-01-03", 1.0, at(0)), ("G", "2026-01-03", 1.0, at(0)),
        ("G", "2026-01-03", 2.0, at(1)), ("G", "2026-01-04", 2.0, at(1)), ("G", "2026-01-02", 2.0, at(2)), ("X", "2026-01-02", 2.0, at(2)),
    ])
    series = [("R", "2026-01", 1.0, "monthly", at(1)), ("R", "2026-01", 1.0, "monthly", at(3)), ("R", "2026-02", 1.0, "monthly", at(3))]
    manifest = [("G", "gold", "bars", "", ""), ("R", "rate", "series", "", ""), ("N", "none", "bars", "", "")]
    found = retention.landing_versions(feed, spark.createDataFrame(series, MACRO_OBSERVATIONS), spark.createDataFrame(manifest, SOURCE_MANIFEST))
    assert [(r.target_table, r.version, r.fetched_rows, r.rows, r.is_current) for r in found.collect()] == [
        ("rate", 2, 2, 2, True), ("gold", 3, 1, 3, True), ("gold", 2, 2, 3, False), ("rate", 1, 1, 1, False), ("gold", 1, 3, 3, False),
    ]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_current_versions_equal_the_landed_snapshots(spark, folder, sf0001, odd):
    root = sf0001 if folder == "sf0.001" else odd
    found = jobs.landing_versions(spark, root).where("is_current").select("target_table", "source_id", "fetched_at", "rows")
    landed = jobs.snapshot_write(spark, root)
    assert found.exceptAll(landed).isEmpty() and landed.exceptAll(found).isEmpty()
