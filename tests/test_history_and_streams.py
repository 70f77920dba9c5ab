"""Incremental upserts and streaming merges end equal to the batch merge."""

import datetime
import os
import shutil

import pytest
from pyspark.sql import functions as F

from bullion.schemas import INGEST_LOG, PRICE_BARS
from bullion.plans.audit import log_summary
from bullion.sources.bars import merge_bar_history
from bullion.sources.history import BarHistoryStore
from bullion.streaming.bar_merge import start_bar_merge
from bullion.streaming.ingest_health import HealthTable, start_ingest_health
from bullion.streaming.sources import read_stream


def same_rows(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@pytest.fixture(scope="module")
def raw(spark, sf0001):
    return spark.read.schema(PRICE_BARS).parquet(f"{sf0001}/price_bars.parquet").cache()


@pytest.mark.parametrize("fraction", [0.0, 0.3, 0.9])
def test_any_cut_gives_the_full_merge(spark, raw, scratch, fraction):
    lo, hi = raw.agg(F.min("ingested_at"), F.max("ingested_at")).collect()[0]
    cut = lo + (hi - lo) * fraction
    store = BarHistoryStore(spark, f"{scratch}/store")
    store.apply_new_fetches(raw.where(F.col("ingested_at") <= F.lit(cut)))
    store.apply_new_fetches(raw)
    assert same_rows(store.read(), merge_bar_history(raw))
    assert store.apply_new_fetches(raw) == 0
    assert same_rows(store.read(), merge_bar_history(raw))
    # Staged copies are removed once applied, so the store does not grow with every run.
    staging = os.path.join(scratch, "store", "staging")
    assert not os.path.exists(staging) or os.listdir(staging) == []


def test_replayed_upsert_changes_nothing(spark, raw, scratch):
    store = BarHistoryStore(spark, f"{scratch}/store")
    store.apply_new_fetches(raw)
    # A stop after the history write but before the ledger append: the same rows are applied again.
    store.upsert(raw, "run-again", whole_fetches=True)
    assert same_rows(store.read(), merge_bar_history(raw))


def split_feed(raw, folder, parts=4):
    """Write the feed as several files, each fetch spread over all of them, so batches split fetches."""
    raw.repartition(parts).write.parquet(folder)


def test_stream_merge_with_restart(spark, raw, scratch):
    feed = f"{scratch}/feed/price_bars.parquet"
    split_feed(raw, feed)
    store = BarHistoryStore(spark, f"{scratch}/store")
    checkpoint = f"{scratch}/checkpoint"
    first = start_bar_merge(read_stream(spark, f"{scratch}/feed", "price_bars", files_per_batch=1), store, checkpoint)
    first.awaitTermination()
    # Restart from the same checkpoint: nothing new arrives and the table stays the same.
    again = start_bar_merge(read_stream(spark, f"{scratch}/feed", "price_bars"), store, checkpoint)
    again.awaitTermination()
    assert same_rows(store.read(), merge_bar_history(raw))


def test_stream_health_matches_batch(spark, sf0001, scratch):
    table = HealthTable(spark, f"{scratch}/health")
    q = start_ingest_health(read_stream(spark, sf0001, "ingest_log"), table, f"{scratch}/ck")
    q.awaitTermination()
    log = spark.read.schema(INGEST_LOG).parquet(f"{sf0001}/ingest_log.parquet")
    expected = log_summary(log).select("source_id", "attempts", "failures", "last_success", "last_status")
    assert same_rows(table.read(), expected)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_year_partitioned_store_gives_the_full_merge(spark, scratch, folder):
    root = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    bars = spark.read.schema(PRICE_BARS).parquet(f"{root}/price_bars.parquet")
    lo, hi = bars.agg(F.min("ingested_at"), F.max("ingested_at")).collect()[0]
    store = BarHistoryStore(spark, f"{scratch}/by_year", buckets=4, by_year=True)
    store.apply_new_fetches(bars.where(F.col("ingested_at") <= F.lit(lo + (hi - lo) / 2)))
    store.apply_new_fetches(bars)
    assert same_rows(store.read(), merge_bar_history(bars))
    # Reopened with other settings, the store keeps those it was created with.
    again = BarHistoryStore(spark, f"{scratch}/by_year", buckets=9)
    assert (again.buckets, again.by_year) == (4, True)
    again.upsert(bars, "again:0", whole_fetches=True)
    assert same_rows(again.read(), merge_bar_history(bars))


def test_late_rows_of_an_applied_fetch_arrive(spark, raw, scratch):
    store = BarHistoryStore(spark, f"{scratch}/store")
    store.apply_new_fetches(raw.where("pmod(hash(Date), 3) > 0"))
    assert store.apply_new_fetches(raw) > 0
    assert same_rows(store.read(), merge_bar_history(raw))


def test_stop_before_the_pointers_leaves_the_old_history(spark, raw, scratch):
    store = BarHistoryStore(spark, f"{scratch}/store")
    early = raw.where("ingested_at < timestamp_ntz '2026-10-01'")
    store.apply_new_fetches(early)
    shutil.copytree(f"{scratch}/store/pointers", f"{scratch}/before")
    store.apply_new_fetches(raw)
    stopped = BarHistoryStore(spark, f"{scratch}/stopped")
    shutil.copytree(f"{scratch}/before", f"{scratch}/stopped/pointers")
    assert same_rows(stopped.read(), merge_bar_history(early))


def test_new_checkpoint_on_an_old_store_repeats_nothing(spark, raw, scratch):
    split_feed(raw, f"{scratch}/feed/price_bars.parquet")
    store = BarHistoryStore(spark, f"{scratch}/store")
    for checkpoint, files in (("one", 1000), ("two", 2)):
        stream = read_stream(spark, f"{scratch}/feed", "price_bars", files)
        start_bar_merge(stream, store, f"{scratch}/{checkpoint}").awaitTermination()
        assert same_rows(store.read(), merge_bar_history(raw))


def test_store_follows_a_feed_that_was_replaced(spark, raw, scratch):
    store = BarHistoryStore(spark, f"{scratch}/store", buckets=4, by_year=True)
    fetches = raw.groupBy("source_id").agg(F.max("ingested_at").alias("ingested_at"))
    without_latest = raw.join(fetches, ["source_id", "ingested_at"], "left_anti")
    without_gold = raw.where("source_id <> 'AUX=F' and pmod(hash(Date), 3) > 0")
    for feed in (raw, without_latest, raw, without_gold, raw.limit(1), raw.limit(0), raw):
        store.follow(feed)
        assert same_rows(store.read(), merge_bar_history(feed))
        assert store.apply_new_fetches(feed) == 0


def test_late_row_from_a_stream_joins_its_fetch(spark, scratch):
    at = datetime.datetime(2026, 7, 1)
    rows = [("G", "2026-01-02", None, None, None, close, None, 0.0, at) for close in (1.0, 2.0, 2.0, 3.0, float("nan"))]
    bars = lambda *picked: spark.createDataFrame([rows[i] for i in picked], PRICE_BARS)
    store = BarHistoryStore(spark, f"{scratch}/store")
    store.upsert(bars(0, 1), "run-a:0", whole_fetches=True)
    steps = [
        ("one:0", (3,), "1.0 2.0 3.0"),  # a late row
        ("one:0", (3,), "1.0 2.0 3.0"),  # the same batch again
        ("one:1", (2,), "1.0 2.0 3.0"),  # known from the first run
        ("one:2", (1,), "1.0 2.0 2.0 3.0"),  # but this writer has now brought it twice
        ("two:0", (0, 1, 4), "1.0 2.0 2.0 3.0 nan"),  # another writer starts from the beginning
        ("two:1", (2, 3), "1.0 2.0 2.0 3.0 nan"),
    ]
    for batch, picked, closes in steps:
        store.upsert(bars(*picked), batch, whole_fetches=False)
        assert " ".join(sorted(str(r.Close) for r in store.read().collect())) == closes


def test_replaced_versions_go_after_the_next_upsert(spark, raw, scratch):
    store = BarHistoryStore(spark, f"{scratch}/store", buckets=1)
    for number in range(5):
        before = store.read() if number else None
        store.upsert(raw.where("source_id = 'AUX=F'"), f"run-{number}:0", whole_fetches=True)
        assert before is None or before.count() > 0
    assert len(os.listdir(f"{scratch}/store/versions")) <= 3


def test_stream_stopped_midway_goes_on_where_it_was(spark, raw, scratch):
    split_feed(raw, f"{scratch}/feed/price_bars.parquet")

    class Stopped(RuntimeError):
        pass

    class Failing(BarHistoryStore):
        """Stops once, after the third batch's history was written but before the stream knows."""

        def upsert(self, bars, batch, whole_fetches):
            super().upsert(bars, batch, whole_fetches)
            if batch.endswith(":2"):
                raise Stopped("made up for the test")

    stream = lambda: read_stream(spark, f"{scratch}/feed", "price_bars", files_per_batch=1)
    with pytest.raises(Exception, match="made up for the test"):
        start_bar_merge(stream(), Failing(spark, f"{scratch}/store"), f"{scratch}/checkpoint").awaitTermination()
    store = BarHistoryStore(spark, f"{scratch}/store")
    assert not same_rows(store.read(), merge_bar_history(raw))
    start_bar_merge(stream(), store, f"{scratch}/checkpoint").awaitTermination()
    assert same_rows(store.read(), merge_bar_history(raw))
