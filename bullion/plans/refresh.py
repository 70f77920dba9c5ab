"""The scheduled end-to-end run: land, log, rebuild, write and check.

1. Land every listed source as its snapshot table (write aside, then swap).
2. Append one audit row per listed source: SUCCESS with the landed rows, or
   FAILED with 0 and the reason.
3. Build the staging models from the landed tables, write each, then build
   the analytical tables from the written staging tables in dependency order
   and write them; market_summary is also stored partitioned by month.
4. Run the data checks on the written tables; fail only when asked.

Every table is replaced, never appended to, so a rerun (or a rerun after a
stop) leaves the same tables; only the audit log grows, by that run's rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from bullion.plans import checks
from bullion.plans.audit import append_to_log, source_outcomes
from bullion.plans import staging as stg
from bullion.plans.marts import GoldModels
from bullion.schemas import BAR_HISTORY
from bullion.sources import snapshots
from bullion.sources.snapshots import LandingStore
from bullion.plans.landing import land_snapshots
from bullion.sources.tables import Feeds

MART_ORDER = ("price_rate_correlation", "market_summary", "valuation_index", "market_drivers", "mining_vs_price")
SERIES_LANDED = "source_id string, period date, value double, ingested_at timestamp_ntz"


def _landed(store: LandingStore, manifest: DataFrame, landed: DataFrame, sources, schema) -> DataFrame:
    """The snapshots this run landed for the named sources (a fixed, short list)."""
    tables = (
        manifest.where(F.col("source_id").isin(list(sources)))
        .join(landed.select("target_table"), "target_table", "left_semi")
        .select("target_table").distinct().collect()
    )
    return store.tables([r["target_table"] for r in tables], schema)


def daily_refresh(feeds: Feeds, base: str, fail_on_error: bool = False, models_ns: str = "models") -> DataFrame:
    """Run the whole refresh; returns (table_name, rows) for every table the run wrote."""
    spark = feeds.spark
    manifest = feeds.manifest
    store = LandingStore(spark, f"{base}/landing")
    summary = land_snapshots(feeds.bars, feeds.series, manifest, store)

    append_to_log(source_outcomes(manifest, summary), f"{base}/audit_log")

    bars = _landed(store, manifest, summary, stg.BAR_SOURCES, BAR_HISTORY)
    series = _landed(store, manifest, summary, stg.SERIES_SOURCES, SERIES_LANDED).select(
        "source_id", F.col("period").alias("period_date"), "value", "ingested_at"
    )
    models = GoldModels(spark, bars, series)

    # Landed tables are counted on the executors; only the fixed model tables are counted here.
    written: dict[str, int] = {}
    for name in GoldModels.STAGING + MART_ORDER:
        # The row count is observed while the table is written, not by reading it back.
        rows = Observation(f"rows_{name}")
        counted = getattr(models, name).observe(rows, F.count(F.lit(1)).alias("n"))
        table = snapshots.replace_table(counted, models_ns, name, f"{base}/models")
        models.use(name, table)
        written[name] = rows.get["n"]
        if name == "market_summary":
            snapshots.write_partitioned_by_month(table, f"{base}/market_summary_by_month")

    report = checks.quality_report(models.table)
    report_table = snapshots.replace_table(report, models_ns, "quality_report", f"{base}/models")
    report_rows = report_table.collect()
    written["quality_report"] = len(report_rows)
    checks.enforce(report_rows, fail_on_error)
    built = spark.createDataFrame(sorted(written.items()), "table_name string, rows bigint")
    return summary.select(F.col("target_table").alias("table_name"), "rows").unionByName(built).orderBy("table_name")
