"""Work over large feeds stays in small parts: nothing grows with the number of sources or fills one task."""

import datetime as dt

from pyspark.sql import functions as F

from bullion.plans.instruments import bar_revisions
from bullion.plans.landing import land_replies
from bullion.plans.returns import close_days
from bullion.plans.repairs import roll_back_fetches
from bullion.schemas import BAR_HISTORY, MACRO_OBSERVATIONS, PRICE_BARS
from bullion.sources.bars import merge_bar_history
from bullion.sources.history import BarHistoryStore
from bullion.sources.snapshots import LandingStore


def feed(spark):
    """Bars made up for the test: 20 sources with 30 days, each day fetched twice with a new close."""
    rows = [(f"S{s}", f"2026-01-{d:02d}", float(d + f), dt.datetime(2026, 2, 1 + f)) for s in range(20) for d in range(1, 31) for f in range(2)]
    found = spark.createDataFrame(rows, "source_id string, Date string, Close double, ingested_at timestamp_ntz")
    return found.select(*(F.col(f.name) if f.name in found.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in PRICE_BARS))


def partitions(spark):
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_merged_history_is_dealt_to_all_partitions(spark):
    merged = merge_bar_history(feed(spark))
    assert merged.count() == 600
    assert merged.rdd.getNumPartitions() == partitions(spark)


def test_revisions_are_sought_in_all_partitions(spark):
    found = bar_revisions(feed(spark))
    assert found.where("first_close = last_close - 1 and fetches = 2").count() == 600
    assert "REPARTITION_BY_NUM" in found._jdf.queryExecution().executedPlan().toString()


def test_close_days_are_dealt_to_all_partitions(spark):
    days = close_days(merge_bar_history(feed(spark)))
    assert days.count() == 600
    assert days.rdd.getNumPartitions() == partitions(spark)


class Followed(BarHistoryStore):
    """Keeps the plan by which it is told to follow a feed."""

    def follow(self, bars):
        self.plan = bars._jdf.queryExecution().executedPlan().toString()
        super().follow(bars)


def test_fetches_are_confirmed_once_before_the_history_follows(spark, scratch):
    bars = feed(spark)
    logged = bars.where("ingested_at < '2026-02-02'").groupBy("source_id", F.col("ingested_at").alias("last_updated"))
    log = logged.agg(F.count("*").alias("row_count")).withColumn("status", F.lit("SUCCESS"))
    store = Followed(spark, f"{scratch}/store")
    assert roll_back_fetches(store, bars, log).where("Close = day(day)").count() == 600
    assert "Window" not in store.plan


class Planned(LandingStore):
    """Keeps the plan of every write."""

    plans = ()

    def write(self, df):
        self.plans = (*self.plans, df._jdf.queryExecution().executedPlan().toString())
        return super().write(df)


def test_replies_and_snapshots_are_merged_in_one_shuffle(spark, scratch):
    bars, series = feed(spark), spark.createDataFrame([], MACRO_OBSERVATIONS)
    manifest = bars.select("source_id", F.lower("source_id").alias("target_table"), F.lit("bars").alias("kind")).distinct()
    store = Planned(spark, f"{scratch}/store")
    land_replies(bars.where("ingested_at < '2026-02-02'"), series, manifest, store)
    land_replies(bars.where("ingested_at > '2026-02-01' and Date > '2026-01-10'"), series, manifest, store)
    landed = store.stacked(manifest, BAR_HISTORY)
    assert landed.count() == landed.where("Close = day(day) + if(day(day) > 10, 1, 0)").count() == 600
    merged = store.plans[2]
    assert merged.count("REPARTITION_BY_NUM") == 1 and "SortMergeJoin" not in merged
