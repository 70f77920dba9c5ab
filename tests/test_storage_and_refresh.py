"""Snapshots, warehouse reloads, partitioned writes and the scheduled run."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from bullion import jobs
from bullion.plans import audit
from bullion.plans.refresh import daily_refresh
from bullion.schemas import INGEST_LOG
from bullion.sources import snapshots
from bullion.sources.tables import Feeds


def test_snapshot_swap_keeps_old_on_failure_and_empty(spark, scratch):
    store = snapshots.LandingStore(spark, f"{scratch}/snap")
    first = spark.createDataFrame([("s", "t_keep", 1, dt.datetime(2026, 1, 1))],
                                  "source_id string, target_table string, v int, ingested_at timestamp_ntz")
    summary = store.write(first).collect()
    assert [(r.target_table, r.rows) for r in summary] == [("t_keep", 1)]
    assert store.table("t_keep").count() == 1
    empty = first.where(F.lit(False))
    assert store.write(empty).count() == 0
    assert store.table("t_keep").count() == 1
    # The failure is made up for the test: every row raises while being written.
    failing = first.withColumn("v", F.raise_error(F.lit("made-up write failure")).cast("int"))
    with pytest.raises(Exception):
        store.write(failing)
    assert store.table("t_keep").collect()[0]["v"] == 1


def test_newest_snapshot_wins_and_untouched_tables_keep_theirs(spark, scratch):
    store = snapshots.LandingStore(spark, f"{scratch}/snap_versions")
    schema = "source_id string, target_table string, v int, ingested_at timestamp_ntz"
    t0 = dt.datetime(2026, 1, 1)
    store.write(spark.createDataFrame([("a", "t_a", 1, t0), ("a", "t_a", 1, t0), ("b", "t_b", 2, t0)], schema))
    store.write(spark.createDataFrame([("a", "t_a", 3, t0 + dt.timedelta(days=1))], schema))
    assert [r.v for r in store.table("t_a").collect()] == [3]
    assert [r.v for r in store.table("t_b").collect()] == [2]
    both = store.tables(["t_a", "t_b", "t_never"], "source_id string, v int, ingested_at timestamp_ntz")
    assert sorted(r.v for r in both.collect()) == [2, 3]
    assert store.current().count() == 2
    registered = store.register("t_b", "snap_versions_test")
    assert spark.table("snap_versions_test.t_b").count() == registered.count() == 1
    with pytest.raises(snapshots.MissingTable):
        store.table("t_never")


def test_files_of_a_landing_follow_its_rows_not_its_tables(spark, scratch):
    store = snapshots.LandingStore(spark, f"{scratch}/snap_many")
    names = F.format_string("t_%03d", F.col("id") % 300)
    rows = spark.range(900).select(names.alias("source_id"), names.alias("target_table"), "id", F.localtimestamp().alias("ingested_at"))
    assert {r.rows for r in store.write(rows).collect()} == {3}
    files = spark.read.parquet(f"{store.root}/v={store.current().first()['version']}").inputFiles()
    assert len(files) <= 8
    assert sorted(r.id for r in store.table("t_007").collect()) == [7, 307, 607]
    # One table's newer snapshot leaves the shared folder in use; only replacing all frees it.
    store.write(rows.where("id = 7"))
    assert [r.id for r in store.table("t_007").collect()] == [7] and store.superseded().isEmpty()
    store.write(rows)
    assert store.superseded().count() == 301


def test_missing_table_lists_available_tables(spark):
    available = spark.createDataFrame([("t_a",), ("t_b",)], "target_table string")
    snapshots.require_table("t_a", available)
    with pytest.raises(snapshots.MissingTable, match="t_a"):
        snapshots.require_table("T_A", available)


def test_replace_table_twice_leaves_the_same_rows(spark, scratch):
    df = spark.createDataFrame([(1,), (2,)], "x int")
    snapshots.replace_table(df, "wh_test", "t", f"{scratch}/wh")
    out = snapshots.replace_table(df, "wh_test", "t", f"{scratch}/wh")
    assert sorted(r.x for r in out.collect()) == [1, 2]


def test_partitioned_write_prunes_and_replaces(spark, scratch):
    rows = [(dt.date(2020, m, 1), float(m)) for m in range(1, 7)]
    df = spark.createDataFrame(rows, "month date, v double")
    path = f"{scratch}/by_month"
    snapshots.write_partitioned_by_month(df, path)
    back = snapshots.write_partitioned_by_month(df.where(F.col("month") > dt.date(2020, 2, 1)), path)
    assert back.count() == 4
    ranged = back.where(F.col("month").between(dt.date(2020, 3, 1), dt.date(2020, 4, 1)))
    assert ranged.count() == 2
    assert "PartitionFilters: [isnotnull(month" in ranged._jdf.queryExecution().executedPlan().toString()


def test_refresh_is_repeatable_and_matches_the_jobs(spark, sf0001, scratch):
    feeds = Feeds(spark, sf0001)
    first = {r.table_name: r.rows for r in daily_refresh(feeds, f"{scratch}/run").collect()}
    second = {r.table_name: r.rows for r in daily_refresh(feeds, f"{scratch}/run").collect()}
    assert first == second
    assert first["market_summary"] == jobs.market_summary(spark, sf0001).count()
    assert first["valuation_index"] == jobs.valuation_index(spark, sf0001).count()
    assert first["quality_report"] == 38
    log = spark.read.parquet(f"{scratch}/run/audit_log")
    listed = feeds.manifest.count()
    assert log.count() == 2 * listed


def test_scan_job_lands_one_table_and_rejects_unknown_names(spark, sf0001):
    got = jobs.snapshot_scan(spark, sf0001, "gold_prices_api")
    assert spark.table("landing.gold_prices_api").count() == got.count()
    assert got.count() == jobs.stg_prices(spark, sf0001).count() + got.where(
        F.col("Close").isNull() | F.isnan("Close")).count()
    with pytest.raises(snapshots.MissingTable, match="gold_prices_api"):
        jobs.snapshot_scan(spark, sf0001, "GOLD_PRICES_API")


def test_landing_jobs_write_and_log(spark, sf0001):
    from bullion.session import shared_dir

    log_path = f"{shared_dir(spark)}/bullion/audit_log"

    def log_rows():
        try:
            return spark.read.parquet(log_path).count()
        except Exception:
            return 0

    before = log_rows()
    rows = jobs.landing_audit_rows(spark, sf0001)
    after_fetches = log_rows()
    assert after_fetches - before == rows.count()
    landed = jobs.ingest_macro_series(spark, sf0001)
    listed = Feeds(spark, sf0001).manifest.where("kind = 'series'").count()
    assert log_rows() - after_fetches == listed
    assert jobs.landing_store(spark).table("gold_reserves_api").count() == landed.where(
        "target_table = 'gold_reserves_api'").count()
    raw = Feeds(spark, sf0001).bars
    assert jobs.ingest_daily_bars(spark, sf0001).count() == raw.count()


def test_history_job_is_a_noop_on_rerun(spark, sf0001):
    first = jobs.bar_history_merge(spark, sf0001)
    n = first.count()
    second = jobs.bar_history_merge(spark, sf0001)
    assert second.count() == n and first.exceptAll(second).count() == 0


def test_failed_partitioned_write_leaves_the_old_table(spark, scratch):
    months = spark.createDataFrame([(dt.date(2020, m, 1), float(m)) for m in (1, 2, 3)], "month date, value double")
    snapshots.write_partitioned_by_month(months, scratch)
    broken = months.withColumn("value", F.when(F.col("value") < 3, F.col("value")).otherwise(F.raise_error(F.lit("made up for the test")).cast("double")))
    with pytest.raises(Exception, match="made up for the test"):
        snapshots.write_partitioned_by_month(broken, scratch)
    assert sorted(r.value for r in snapshots.read_partitioned(spark, scratch, months.schema).collect()) == [1.0, 2.0, 3.0]


def test_each_fetch_is_logged_once(spark, scratch):
    at = dt.datetime(2026, 7, 1)
    rows = [(s, "t", at + dt.timedelta(days=d), 5, "SUCCESS", None) for s in "ab" for d in (0, 1)]
    schema = "source_id string, target_table string, fetched_at timestamp_ntz, row_count long, status string, error_message string"
    outcomes = [("a", "t", 0, "FAILED", "gone")]
    fetch = ["source_id", "fetched_at"]
    audit.append_to_log(spark.createDataFrame(rows[:3], schema), f"{scratch}/log", fetch)
    audit.append_to_log(spark.createDataFrame(outcomes, "source_id string, target_table string, row_count long, status string, error_message string"), f"{scratch}/log")
    for _ in range(2):
        audit.append_to_log(spark.createDataFrame(rows, schema), f"{scratch}/log", fetch)
    log = spark.read.schema(INGEST_LOG).parquet(f"{scratch}/log")
    assert log.count() == 5 and log.where("status = 'SUCCESS'").count() == 4 and log.where("last_updated is null").count() == 0
