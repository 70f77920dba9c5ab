"""Runnable jobs: each takes a SparkSession and the folder holding the raw feed
tables, and returns the job's result as a lazy DataFrame.

These are the entry points a scheduler or notebook calls; the logic lives in
``bullion.sources``, ``bullion.operators`` and ``bullion.plans``.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bullion.operators import resample as resample_ops
from bullion.plans import audit, checks, coverage, havens, landing, published, refresh, repairs, retention, returns, vintages
from bullion.plans import dashboard as dash
from bullion.plans import instruments as inst
from bullion.plans.marts import VALUATION_INPUTS, GoldModels
from bullion.sources import bars as bars_src
from bullion.sources import series as series_src
from bullion.sources import snapshots, workbooks
from bullion.sources.bars import merge_bar_history
from bullion.sources.series import current_series
from bullion.schemas import BAR_HISTORY_COLUMNS
from bullion.session import run_dir, shared_dir
from bullion.sources.history import BarHistoryStore
from bullion.streaming.bar_merge import start_bar_merge
from bullion.streaming.ingest_health import HealthTable, start_ingest_health
from bullion.streaming.sources import read_stream
from bullion.sources.tables import Feeds


def _models(spark: SparkSession, root: str, materialize: bool = False) -> GoldModels:
    return GoldModels.from_feeds(Feeds(spark, root), materialize=materialize)


# Staging models.

def stg_prices(spark: SparkSession, root: str) -> DataFrame:
    """Daily gold closes in USD per ounce and per tonne."""
    return _models(spark, root).stg_prices


def stg_reserves(spark: SparkSession, root: str) -> DataFrame:
    """World official gold reserves in ounces and tonnes."""
    return _models(spark, root).stg_reserves


def stg_real_rates(spark: SparkSession, root: str) -> DataFrame:
    """Monthly 10-year real interest rate."""
    return _models(spark, root).stg_real_rates


def stg_fx(spark: SparkSession, root: str) -> DataFrame:
    """Monthly US dollars per euro."""
    return _models(spark, root).stg_fx


def stg_dxy(spark: SparkSession, root: str) -> DataFrame:
    """Daily dollar index closes."""
    return _models(spark, root).stg_dxy


def stg_sp500(spark: SparkSession, root: str) -> DataFrame:
    """Daily equity index closes."""
    return _models(spark, root).stg_sp500


def stg_yield_10y(spark: SparkSession, root: str) -> DataFrame:
    """Daily ten-year yield closes."""
    return _models(spark, root).stg_yield_10y


def stg_etf_flows(spark: SparkSession, root: str) -> DataFrame:
    """Daily gold fund volume and close as flow labels."""
    return _models(spark, root).stg_etf_flows


def stg_demand(spark: SparkSession, root: str) -> DataFrame:
    """Quarterly demand stand-in for every quarter with a gold price."""
    return _models(spark, root).stg_demand


# Analytical tables.

def price_rate_correlation(spark: SparkSession, root: str) -> DataFrame:
    """12-row rolling correlation of the monthly gold price with the real rate."""
    return _models(spark, root).price_rate_correlation


def rolling_moments(spark: SparkSession, root: str) -> DataFrame:
    """Moment sums behind the rolling correlation, short frames kept."""
    return _models(spark, root).rolling_moments


def market_summary(spark: SparkSession, root: str) -> DataFrame:
    """Monthly price, reserves, exchange rate, correlation and euro price."""
    return _models(spark, root).market_summary


def valuation_index(spark: SparkSession, root: str) -> DataFrame:
    """Monthly 0-100 valuation score."""
    return _models(spark, root).valuation_index


def valuation_vintages(spark: SparkSession, root: str) -> DataFrame:
    """Monthly valuation scores as known on each past day with a fetch."""
    feeds = Feeds(spark, root)
    return vintages.valuation_vintages(feeds.bars, feeds.series)


def valuation_bounds(spark: SparkSession, root: str) -> DataFrame:
    """Global scaling bounds of the valuation score."""
    return _models(spark, root).valuation_bounds


def market_drivers(spark: SparkSession, root: str) -> DataFrame:
    """Monthly gold price beside fund closes, dollar index and yield."""
    return _models(spark, root).market_drivers


def mining_vs_price(spark: SparkSession, root: str) -> DataFrame:
    """Yearly mine output beside the yearly mean gold price."""
    return _models(spark, root).mining_vs_price


def kpi_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Dashboard headline numbers."""
    return _models(spark, root).kpi_snapshot


# Every instrument and every series at once.

def _all_bars(spark: SparkSession, root: str) -> DataFrame:
    return merge_bar_history(Feeds(spark, root).bars)


def _all_series(spark: SparkSession, root: str) -> DataFrame:
    return current_series(Feeds(spark, root).series)


def bar_history_merge(spark: SparkSession, root: str) -> DataFrame:
    """Every bar fetch upserted into the stored merged history; returns the stored history.

    The store belongs to the feed folder: each fetch of the feed not yet
    applied is upserted (only the touched buckets are rewritten), so a rerun
    on an unchanged feed applies nothing. Fetches that the feed has lost since leave the
    history too. So the result always equals the merge of the feed's fetches.
    """
    feed_key = hashlib.sha1(root.rstrip("/").encode()).hexdigest()[:16]
    store = BarHistoryStore(spark, f"{shared_dir(spark)}/bullion/bar_history/{feed_key}")
    store.follow(Feeds(spark, root).bars)
    return store.read()


def monthly_bars_by_source(spark: SparkSession, root: str) -> DataFrame:
    """Monthly mean close, volume and bar count of every instrument."""
    return inst.monthly_bars_by_source(_all_bars(spark, root))


def yearly_bars_by_source(spark: SparkSession, root: str) -> DataFrame:
    """Yearly mean close, volume and bar count of every instrument."""
    return inst.yearly_bars_by_source(_all_bars(spark, root))


def instrument_rate_correlation(spark: SparkSession, root: str) -> DataFrame:
    """Rolling correlation of every instrument with the real rate."""
    models = _models(spark, root)
    return inst.instrument_rate_correlation(_all_bars(spark, root), models.stg_real_rates)


def gold_cross_correlation(spark: SparkSession, root: str) -> DataFrame:
    """Rolling correlation of every other instrument with gold."""
    models = _models(spark, root)
    return inst.gold_cross_correlation(_all_bars(spark, root), models.stg_prices)


def price_rate_correlation_by_area(spark: SparkSession, root: str) -> DataFrame:
    """Rolling correlation of gold with every area's monthly real rate."""
    feeds = Feeds(spark, root)
    return inst.price_rate_correlation_by_area(
        _all_series(spark, root), feeds.manifest, _models(spark, root).stg_prices
    )


def reserves_by_area(spark: SparkSession, root: str) -> DataFrame:
    """Official gold reserves of every area in tonnes."""
    return inst.reserves_by_area(_all_series(spark, root), Feeds(spark, root).manifest)


def gold_price_in_currencies(spark: SparkSession, root: str) -> DataFrame:
    """Monthly gold price in every currency with a monthly rate series."""
    feeds = Feeds(spark, root)
    return inst.gold_price_in_currencies(
        _all_series(spark, root), feeds.manifest, _models(spark, root).stg_prices
    )


def reserve_accumulation(spark: SparkSession, root: str) -> DataFrame:
    """Yearly change of every area's official gold reserves, and since its records began."""
    return inst.reserve_accumulation(reserves_by_area(spark, root))


def driver_sensitivities(spark: SparkSession, root: str) -> DataFrame:
    """How every instrument moves with the dollar, equities, the ten-year yield and the real rate together."""
    return returns.driver_sensitivities(_all_bars(spark, root), _models(spark, root).stg_real_rates)


def yearly_total_returns(spark: SparkSession, root: str) -> DataFrame:
    """Yearly return of every instrument with dividends reinvested, beside gold's."""
    return returns.yearly_total_returns(_all_bars(spark, root))


def bar_history_by_day_count(spark: SparkSession, root: str) -> DataFrame:
    """Trading days, fetched days and stored days of every instrument and month."""
    return coverage.bar_history_by_day_count(Feeds(spark, root).bars)


def latest_values_by_source(spark: SparkSession, root: str) -> DataFrame:
    """Latest usable close of every instrument."""
    return inst.latest_values_by_source(_all_bars(spark, root))


def latest_change_by_source(spark: SparkSession, root: str) -> DataFrame:
    """Latest close and percent change of every instrument."""
    return inst.latest_change_by_source(_all_bars(spark, root))


def latest_values_by_series(spark: SparkSession, root: str) -> DataFrame:
    """Latest usable value of every series."""
    return inst.latest_values_by_series(_all_series(spark, root))


def bar_revisions(spark: SparkSession, root: str) -> DataFrame:
    """Bar days whose close changed between fetches."""
    return inst.bar_revisions(Feeds(spark, root).bars)


def macro_series_revisions(spark: SparkSession, root: str) -> DataFrame:
    """Series periods whose value changed between fetches."""
    return inst.macro_series_revisions(Feeds(spark, root).series)


def bar_quality_by_source(spark: SparkSession, root: str) -> DataFrame:
    """Data checks on every instrument's current bars."""
    return inst.bar_quality_by_source(_all_bars(spark, root))


def series_quality_by_source(spark: SparkSession, root: str) -> DataFrame:
    """Data checks on every series snapshot."""
    return inst.series_quality_by_source(_all_series(spark, root))


# Dashboard reads.

def kpi_labels(spark: SparkSession, root: str) -> DataFrame:
    """Headline numbers as display text."""
    return dash.kpi_labels(_models(spark, root).kpi_snapshot)


def dashboard_range(spark: SparkSession, root: str, start: str = "2020-01-15", end: str = "2024-06-30") -> DataFrame:
    """Monthly summary rows for a date range, both ends inclusive."""
    return dash.date_range(_models(spark, root).market_summary, "month", start, end)


def since_filter(spark: SparkSession, root: str) -> DataFrame:
    """Fund sums since 2005 and the dollar index since 1971 as chart series."""
    return dash.since_filter(_models(spark, root).market_drivers)


def date_bounds(spark: SparkSession, root: str) -> DataFrame:
    """First and last gold price dates."""
    return dash.date_bounds(_models(spark, root).stg_prices)


def ordered_series(spark: SparkSession, root: str) -> DataFrame:
    """Market drivers newest month first."""
    return dash.newest_first(_models(spark, root).market_drivers, "market_month")


def period_spine(spark: SparkSession, root: str) -> DataFrame:
    """Distinct months of the gold price data."""
    return resample_ops.period_spine(_models(spark, root).stg_prices, "price_date", "month")


def valid_rows(spark: SparkSession, root: str) -> DataFrame:
    """Summary months carrying every valuation input."""
    return dash.valid_rows(_models(spark, root).market_summary, VALUATION_INPUTS)


# Data checks.

def check_not_null(spark: SparkSession, root: str) -> DataFrame:
    """NULL counts for the not-null rules."""
    return checks.check_not_null(_models(spark, root, materialize=True).table)


def check_unique(spark: SparkSession, root: str) -> DataFrame:
    """Duplicated values for the uniqueness rules."""
    return checks.check_unique(_models(spark, root, materialize=True).table)


def check_range(spark: SparkSession, root: str) -> DataFrame:
    """Out-of-bounds counts for the range rules."""
    return checks.check_range(_models(spark, root, materialize=True).table)


def quality_report(spark: SparkSession, root: str, fail_on_error: bool = False) -> DataFrame:
    """All data checks with pass state; raises ChecksFailed if asked to and any rule failed."""
    report = checks.quality_report(_models(spark, root, materialize=True).table)
    if fail_on_error:
        checks.enforce(report.collect(), fail_on_error)
    return report


# Landing audit.

def ingest_health(spark: SparkSession, root: str) -> DataFrame:
    """Failed attempts over the whole audit log."""
    return audit.ingest_health(Feeds(spark, root).log)


def ingest_history(spark: SparkSession, root: str) -> DataFrame:
    """The audit log, newest first."""
    return audit.ingest_history(Feeds(spark, root).log)


def audit_log(spark: SparkSession) -> str:
    """Where landing runs log their outcomes."""
    return f"{shared_dir(spark)}/bullion/audit_log"


def landing_audit_rows(spark: SparkSession, root: str) -> DataFrame:
    """SUCCESS audit rows for every landed fetch; those of the feed not logged before are appended to the audit log."""
    feeds = Feeds(spark, root)
    rows = audit.landing_audit_rows(feeds.bars, feeds.series, feeds.manifest)
    audit.append_to_log(rows.withColumn("feed", F.lit(root)), audit_log(spark), ["feed", "source_id", "fetched_at"])
    return rows


def audit_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Landed fetches against their audit rows."""
    feeds = Feeds(spark, root)
    return audit.audit_reconciliation(feeds.bars, feeds.series, feeds.log)


def source_health(spark: SparkSession, root: str) -> DataFrame:
    """Landing status of every listed source."""
    feeds = Feeds(spark, root)
    return audit.source_health(feeds.manifest, feeds.bars, feeds.series, feeds.log)


def missing_sources(spark: SparkSession, root: str) -> DataFrame:
    """Listed sources that never landed a row."""
    feeds = Feeds(spark, root)
    return audit.missing_sources(feeds.manifest, feeds.bars, feeds.series, feeds.log)


# Landing.

def ingest_daily_bars(spark: SparkSession, root: str) -> DataFrame:
    """Raw bars with local bar days, written under each source's target table and read back."""
    feeds = Feeds(spark, root)
    landed = bars_src.ingest_daily_bars(feeds.bars, feeds.manifest)
    return snapshots.write_by_table(landed, run_dir(spark, "ingest_daily_bars"))


def ingest_macro_series(spark: SparkSession, root: str) -> DataFrame:
    """Latest-fetch series snapshots: each listed table swapped in, one audit row per source.

    Returns every landed row (unlisted series included, with a NULL target table).
    """
    feeds = Feeds(spark, root)
    landed = series_src.ingest_macro_series(feeds.series, feeds.manifest)
    summary = landing_store(spark).write(landing.series_snapshots(feeds.series, feeds.manifest))
    listed = feeds.manifest.where(F.col("kind") == F.lit("series"))
    audit.append_to_log(audit.source_outcomes(listed, summary), audit_log(spark))
    return landed


def bars_as_strings(spark: SparkSession, root: str) -> DataFrame:
    """Legacy all-text bars."""
    return bars_src.bars_as_strings(Feeds(spark, root).bars)


def series_as_strings(spark: SparkSession, root: str) -> DataFrame:
    """Legacy positional text series."""
    return series_src.series_as_strings(Feeds(spark, root).series)


def feed_compaction(spark: SparkSession, root: str) -> DataFrame:
    """Store the bar feed without old rows that newer fetches have replaced, and return it."""
    store = snapshots.LandingStore(spark, run_dir(spark, "feeds"))
    return retention.compact_feed(Feeds(spark, root).bars, store)


def landing_versions(spark: SparkSession, root: str) -> DataFrame:
    """Every version of each landing table with its row count, newest first."""
    feeds = Feeds(spark, root)
    return retention.landing_versions(feeds.bars, feeds.series, feeds.manifest)


def correlation_regimes(spark: SparkSession, root: str) -> DataFrame:
    """Spells in which gold moved against each area's real rate, and those in which it didn't."""
    return havens.correlation_regimes(price_rate_correlation_by_area(spark, root))


def drawdowns_vs_gold(spark: SparkSession, root: str) -> DataFrame:
    """Every fall of every instrument from a peak, and what gold did meanwhile."""
    return havens.drawdowns_vs_gold(_all_bars(spark, root))


def fetch_plan(spark: SparkSession, root: str) -> DataFrame:
    """The trading days every listed instrument still lacks, as ranges to fetch."""
    feeds = Feeds(spark, root)
    return repairs.fetch_plan(feeds.manifest, feeds.bars)


def bar_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Bars that can't be right, each with a reason; all others are merged into a clean history beside them."""
    base = run_dir(spark, "bar_quarantine")
    return repairs.quarantine_bars(Feeds(spark, root).bars, f"{base}/quarantine", f"{base}/history")


def fetch_rollback(spark: SparkSession, root: str) -> DataFrame:
    """The stored bar history after fetches that the audit log doesn't confirm were taken out."""
    feeds = Feeds(spark, root)
    store = BarHistoryStore(spark, run_dir(spark, "fetch_rollback"))
    store.follow(feeds.bars)
    return repairs.roll_back_fetches(store, feeds.bars, feeds.log)


# Snapshots and warehouse tables.

def landing_store(spark: SparkSession) -> snapshots.LandingStore:
    """The session's landing snapshots, kept under the shared folder."""
    return snapshots.LandingStore(spark, f"{shared_dir(spark)}/bullion/landing")


def snapshot_write(spark: SparkSession, root: str) -> DataFrame:
    """Replace every listed source's landing snapshot; one row per written table."""
    feeds = Feeds(spark, root)
    summary = landing.land_snapshots(feeds.bars, feeds.series, feeds.manifest, landing_store(spark))
    return summary.select("target_table", "source_id", "fetched_at", "rows")


def snapshot_scan(spark: SparkSession, root: str, table: str = "gold_prices_api") -> DataFrame:
    """Expose one landing table by name, landing its snapshot; unknown names list the available ones.

    The snapshot is registered in the catalog as ``landing.<table>``.
    """
    feeds = Feeds(spark, root)
    snapshots.require_table(table, landing.landed_tables(feeds.bars, feeds.series, feeds.manifest))
    store = landing_store(spark)
    landing.land_one(feeds.bars, feeds.series, feeds.manifest, table, store)
    landed = store.register(table, "landing")
    return landed.select(*BAR_HISTORY_COLUMNS) if set(BAR_HISTORY_COLUMNS) <= set(landed.columns) else landed


def table_replace(spark: SparkSession, root: str) -> DataFrame:
    """Reload the warehouse market_summary table and return its content."""
    return snapshots.replace_table(_models(spark, root).market_summary, "warehouse", "market_summary")


def partitioned_summary_write(spark: SparkSession, root: str) -> DataFrame:
    """Store market_summary partitioned by month and read it back."""
    path = f"{shared_dir(spark)}/bullion/market_summary_by_month"
    return snapshots.write_partitioned_by_month(_models(spark, root).market_summary, path)


# Incremental and streaming maintenance of the merged history.

def _store_dir(spark: SparkSession, job: str) -> str:
    return run_dir(spark, job)


def incremental_bar_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Store the merge of fetches up to a cut time, apply the later fetches, return the stored table.

    The cut is the midpoint of the feed's fetch times, so both runs apply
    fetches; any cut gives the same final table.
    """
    bars = Feeds(spark, root).bars
    span = bars.agg(F.min("ingested_at").alias("lo"), F.max("ingested_at").alias("hi")).collect()[0]
    store = BarHistoryStore(spark, _store_dir(spark, "incremental_bar_upsert"))
    if span["lo"] is not None:
        cut = span["lo"] + (span["hi"] - span["lo"]) / 2
        store.apply_new_fetches(bars.where(F.col("ingested_at") <= F.lit(cut)))
        store.apply_new_fetches(bars)
    return store.read()


def stream_bar_merge(spark: SparkSession, root: str) -> DataFrame:
    """Stream the bar feed into the stored merged history; return the history once caught up."""
    base = _store_dir(spark, "stream_bar_merge")
    store = BarHistoryStore(spark, f"{base}/store")
    query = start_bar_merge(read_stream(spark, root, "price_bars"), store, f"{base}/checkpoint")
    query.awaitTermination()
    return store.read()


def stream_ingest_health(spark: SparkSession, root: str) -> DataFrame:
    """Stream the audit log into per-source health; return the table once caught up."""
    base = _store_dir(spark, "stream_ingest_health")
    table = HealthTable(spark, f"{base}/table")
    query = start_ingest_health(read_stream(spark, root, "ingest_log"), table, f"{base}/checkpoint")
    query.awaitTermination()
    return table.read()


# Downloaded workbooks.

def ingest_workbooks(spark: SparkSession, root: str) -> DataFrame:
    """Every sheet row of every readable downloaded workbook as raw text cells."""
    return workbooks.sheet_rows(workbooks.parse_workbooks(Feeds(spark, root).workbooks))


def workbook_values(spark: SparkSession, root: str) -> DataFrame:
    """Typed values of every downloaded workbook, with their series and periods."""
    return workbooks.workbook_values(ingest_workbooks(spark, root))


def spreadsheet_series_vs_price(spark: SparkSession, root: str) -> DataFrame:
    """Which published spreadsheet series move with the gold price."""
    return published.spreadsheet_series_vs_price(workbook_values(spark, root), stg_prices(spark, root))


def workbook_load_report(spark: SparkSession, root: str) -> DataFrame:
    """Per downloaded file: loaded or not, sheet, rows and reason."""
    return workbooks.load_report(workbooks.parse_workbooks(Feeds(spark, root).workbooks))


# The scheduled run.

def daily_refresh(spark: SparkSession, root: str, fail_on_error: bool = False) -> DataFrame:
    """Land every source, log, rebuild, write and check; one row per written table."""
    return refresh.daily_refresh(Feeds(spark, root), f"{shared_dir(spark)}/bullion", fail_on_error)
