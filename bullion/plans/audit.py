"""The landing audit: health of the log, reconciliation with landed fetches, per-source status.

A fetch is one (source_id, ingested_at) in the bar or series feeds. The work
here is per fetch and per log row, never per data row: fetches are counted
with a partial aggregate first, so a source holding a third of all bars
contributes only its fetch count to the windows below.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bullion.operators.joins import lookup_join
from bullion.session import read_if_written

FAILED = "FAILED"
SUCCESS = "SUCCESS"


def fetch_counts(bars: DataFrame, series: DataFrame) -> DataFrame:
    """(source_id, ingested_at, landed_rows) for every fetch in either feed, repeats counted."""
    b = bars.groupBy("source_id", "ingested_at").agg(F.count(F.lit(1)).alias("landed_rows"))
    s = series.groupBy("source_id", "ingested_at").agg(F.count(F.lit(1)).alias("landed_rows"))
    return b.unionByName(s).groupBy("source_id", "ingested_at").agg(F.sum("landed_rows").alias("landed_rows"))


def landing_audit_rows(bars: DataFrame, series: DataFrame, manifest: DataFrame) -> DataFrame:
    """The SUCCESS rows a landing run appends: one per landed fetch, with its row count."""
    targets = manifest.select("source_id", "target_table").dropDuplicates(["source_id"])
    fetched = lookup_join(fetch_counts(bars, series), targets, "source_id", "left")
    return fetched.select(
        "source_id",
        "target_table",
        F.col("ingested_at").alias("fetched_at"),
        F.col("landed_rows").alias("row_count"),
        F.lit(SUCCESS).alias("status"),
        F.lit(None).cast("string").alias("error_message"),
    )


def append_to_log(rows: DataFrame, log_path: str, once_per: Sequence[str] = ()) -> None:
    """Append audit rows to the log at ``log_path``; the log is only ever appended to.

    Rows without ``last_updated`` are stamped with the time they are logged. ``once_per``
    names columns that tell what a row is about, such as its fetch: they are logged too, and rows about
    something that the log already has are left out, so a run can be repeated.
    """
    columns = ["source_id", "target_table", "last_updated", "row_count", "status", "error_message"]
    if "last_updated" not in rows.columns:
        rows = rows.withColumn("last_updated", F.localtimestamp())
    if once_per:
        logged = read_if_written(rows.sparkSession, log_path, rows.select(*once_per).schema)
        rows = rows if logged is None else rows.join(logged.dropna(), [*once_per], "left_anti")
    rows.select(*columns, *(c for c in once_per if c not in columns)).write.mode("append").parquet(log_path)


def source_outcomes(manifest: DataFrame, landed: DataFrame) -> DataFrame:
    """One audit row per listed source of a landing run: SUCCESS with its rows, else FAILED with 0.

    ``landed`` holds (source_id, rows) for the sources that landed rows.
    """
    joined = manifest.select("source_id", "target_table").join(
        landed.select("source_id", F.col("rows").alias("row_count")), "source_id", "left"
    )
    ok = F.col("row_count").isNotNull() & (F.col("row_count") > 0)
    return joined.select(
        "source_id",
        "target_table",
        F.localtimestamp().alias("last_updated"),
        F.when(ok, F.col("row_count")).otherwise(F.lit(0)).cast("long").alias("row_count"),
        F.when(ok, F.lit(SUCCESS)).otherwise(F.lit(FAILED)).alias("status"),
        F.when(ok, F.lit(None)).otherwise(F.lit("no rows landed for this source")).cast("string")
        .alias("error_message"),
    )


def ingest_health(log: DataFrame) -> DataFrame:
    """One row over the whole log: failed attempts, and whether there are none."""
    return log.agg(F.count_if(F.col("status") == F.lit(FAILED)).alias("failed_jobs")).select(
        "failed_jobs", (F.col("failed_jobs") == 0).alias("healthy")
    )


def ingest_history(log: DataFrame) -> DataFrame:
    """The whole audit log, newest attempt first."""
    return log.orderBy(F.col("last_updated").desc_nulls_last())


def log_summary(log: DataFrame) -> DataFrame:
    """Per source: attempts, failures, last success and the status of the latest attempt.

    On equal times a failure counts as the latest status.
    """
    latest = F.max(F.struct(
        F.col("last_updated").alias("t"), (F.col("status") == F.lit(FAILED)).alias("failed"), F.col("status")
    ))
    return log.groupBy("source_id").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count_if(F.col("status") == F.lit(FAILED)).alias("failures"),
        F.max(F.when(F.col("status") == F.lit(SUCCESS), F.col("last_updated"))).alias("last_success"),
        latest["status"].alias("last_status"),
    )


def source_health(manifest: DataFrame, bars: DataFrame, series: DataFrame, log: DataFrame) -> DataFrame:
    """Per listed source: whether it landed, its last fetch, and how its attempts went."""
    landed = fetch_counts(bars, series).groupBy("source_id").agg(F.max("ingested_at").alias("last_fetch"))
    out = (
        manifest.select("source_id", "target_table", "kind")
        .join(landed, "source_id", "left")
        .join(log_summary(log), "source_id", "left")
    )
    return out.select(
        "source_id", "target_table", "kind",
        F.col("last_fetch").isNotNull().alias("landed"),
        "last_fetch",
        F.coalesce("attempts", F.lit(0)).cast("long").alias("attempts"),
        F.coalesce("failures", F.lit(0)).cast("long").alias("failures"),
        "last_status",
    )


def missing_sources(manifest: DataFrame, bars: DataFrame, series: DataFrame, log: DataFrame) -> DataFrame:
    """Listed sources with no landed row in their own feed, with failed attempts and latest error."""
    bar_ids = bars.select("source_id").distinct().withColumn("kind", F.lit("bars"))
    series_ids = series.select("source_id").distinct().withColumn("kind", F.lit("series"))
    landed = bar_ids.unionByName(series_ids)
    missing = manifest.select("source_id", "target_table", "kind").join(landed, ["source_id", "kind"], "left_anti")
    failed = log.where(F.col("status") == F.lit(FAILED)).groupBy("source_id").agg(
        F.count(F.lit(1)).alias("failed_attempts"),
        F.max(F.struct(F.col("last_updated").alias("t"), F.col("error_message").alias("e")))["e"].alias("last_error"),
    )
    return missing.join(failed, "source_id", "left").select(
        "source_id", "target_table", "kind",
        F.coalesce("failed_attempts", F.lit(0)).cast("long").alias("failed_attempts"),
        "last_error",
    )


def audit_reconciliation(bars: DataFrame, series: DataFrame, log: DataFrame) -> DataFrame:
    """Match landed fetches with SUCCESS log rows and report every problem.

    A fetch's log row is its source's SUCCESS row with the smallest
    last_updated at or after the fetch and before the source's next fetch.
    Each log row therefore belongs to the latest fetch at or before it (an
    as-of match done with a running ``last`` over the source's fetches and
    log rows). In each fetch's interval the fetch comes first, the row after
    it is its match and the rest are orphans. Identical repeated log rows
    count once.
    """
    logs = log.where(F.col("status") == F.lit(SUCCESS)).distinct()
    null_ts = F.lit(None).cast("timestamp_ntz")
    null_long = F.lit(None).cast("long")
    events = fetch_counts(bars, series).select(
        "source_id", F.col("ingested_at").alias("t"), F.lit(0).alias("kind"),
        F.col("ingested_at").alias("fetched_at"), "landed_rows", null_ts.alias("logged_at"), null_long.alias("logged_rows"),
    ).unionByName(logs.select(
        "source_id", F.col("last_updated").alias("t"), F.lit(1).alias("kind"), null_ts.alias("fetched_at"),
        null_long.alias("landed_rows"), F.col("last_updated").alias("logged_at"), F.col("row_count").alias("logged_rows"),
    ))
    running = Window.partitionBy("source_id").orderBy("t", "kind").rowsBetween(Window.unboundedPreceding, 0)
    interval = Window.partitionBy("source_id", "owner").orderBy("kind", "logged_at", "logged_rows")
    has_owner = F.col("owner").isNotNull()
    ranked = events.withColumn("owner", F.last("fetched_at", ignorenulls=True).over(running)).select(
        "*",
        F.row_number().over(interval).alias("place"),
        F.when(has_owner, F.lead(F.struct("logged_at", "logged_rows")).over(interval)).alias("match"),
    )
    is_fetch = F.col("kind") == 0
    matched_rows = F.col("match.logged_rows")
    issue = (
        F.when(~is_fetch, F.when(~has_owner | (F.col("place") > 2), F.lit("orphan_log")))
        .when(F.col("match").isNull(), F.lit("missing_log"))
        .when(matched_rows.isNull() | (matched_rows != F.col("landed_rows")), F.lit("count_mismatch"))
    )
    return ranked.select(
        "source_id",
        "fetched_at",
        F.when(is_fetch, F.col("match.logged_at")).otherwise(F.col("logged_at")).alias("logged_at"),
        "landed_rows",
        F.when(is_fetch, matched_rows).otherwise(F.col("logged_rows")).alias("logged_rows"),
        issue.alias("issue"),
    ).where(F.col("issue").isNotNull())
