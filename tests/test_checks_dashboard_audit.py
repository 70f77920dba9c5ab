"""Data checks on dirty rows, display text, date ranges and the audit reconciliation."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from bullion.plans import audit, checks, dashboard
from bullion.plans.marts import GoldModels
from bullion.schemas import BAR_HISTORY, INGEST_LOG, MACRO_OBSERVATIONS, PRICE_BARS

D = dt.date
T0 = dt.datetime(2026, 7, 1, 6)


def test_dirty_prices_fail_one_rule_each(spark):
    rows = [
        ("AUX=F", D(2020, 1, 2), None, None, None, 10.0, 1, 0.0, T0),
        ("AUX=F", D(2020, 1, 2), None, None, None, 10.0, 1, 0.0, T0),  # repeated day
        ("AUX=F", None, None, None, None, 11.0, 1, 0.0, T0),  # missing day
        ("AUX=F", D(2020, 1, 3), None, None, None, -1.0, 1, 0.0, T0),  # negative close
    ]
    bars = spark.createDataFrame(rows, BAR_HISTORY)
    series = spark.createDataFrame([], "source_id string, period_date date, value double")
    models = GoldModels(spark, bars, series)
    report = {(r.model, r.column_name, r.check): r.failures for r in checks.quality_report(models.table).collect()}
    assert len(report) == 38
    assert report[("stg_prices", "price_date", "not_null")] == 1
    assert report[("stg_prices", "price_date", "unique")] == 1
    assert report[("stg_prices", "price_usd_per_oz", "accepted_range")] == 1
    assert report[("stg_reserves", "observation_date", "not_null")] == 0
    dupes = checks.check_unique(models.table).where(F.col("model") == "stg_prices").collect()
    assert [(r.value, r.occurrences) for r in dupes] == [("2020-01-02", 2)]
    with pytest.raises(checks.ChecksFailed):
        checks.enforce(checks.quality_report(models.table).collect(), fail_on_error=True)
    checks.enforce(checks.quality_report(models.table).collect(), fail_on_error=False)


def test_kpi_labels_round_half_away_from_zero(spark):
    kpi = spark.createDataFrame(
        [(1520.0, 2.702703, -0.939019, 67.472828, 32036.627507),
         (1234567.005, -0.04, 0.005, 0.05, 999.5),
         (1.0, None, 0.0, 0.0, 0.0)],
        "latest_price double, change_pct double, latest_correlation double, latest_score double, "
        "latest_reserves double")
    rows = [tuple(r) for r in dashboard.kpi_labels(kpi).collect()]
    assert rows[0] == ("$1,520.00", "2.7%", "-0.94", "67.5", "32,037")
    assert rows[1] == ("$1,234,567.01", "0.0%", "0.01", "0.1", "1,000")
    assert rows[2][1] is None


def test_date_range_compares_month_starts(spark):
    df = spark.createDataFrame([(D(2020, m, 1),) for m in range(1, 7)], "month date")
    got = [r.month for r in dashboard.date_range(df, "month", "2020-01-15", "2020-06-30").collect()]
    assert got == [D(2020, m, 1) for m in range(2, 7)]
    assert dashboard.date_range(df, "month", "2020-06-30", "2020-01-15").count() == 0


def bars_of(spark, fetches):
    rows = [("S", f"2020-01-{d:02d}", None, None, None, 1.0, 1, 0.0, t) for t, days in fetches for d in days]
    return spark.createDataFrame(rows, PRICE_BARS)


def test_reconciliation_cases(spark):
    t1, t2, t3 = T0, T0 + dt.timedelta(days=1), T0 + dt.timedelta(days=2)
    bars = bars_of(spark, [(t1, [1, 2]), (t2, [3]), (t3, [4, 5, 6])])
    series = spark.createDataFrame([], MACRO_OBSERVATIONS)
    minute = dt.timedelta(minutes=1)
    log = spark.createDataFrame([
        ("S", "t", t1 - minute, 9, "SUCCESS", None),  # before any fetch: orphan
        ("S", "t", t1 + minute, 2, "SUCCESS", None),  # matches fetch 1
        ("S", "t", t1 + minute, 2, "SUCCESS", None),  # identical repeat counts once
        ("S", "t", t1 + 2 * minute, 2, "SUCCESS", None),  # second row in fetch 1's interval: orphan
        ("S", "t", t3 + minute, 5, "SUCCESS", None),  # fetch 3 with a wrong count
        ("S", "t", t2 + minute, 0, "FAILED", "made-up error"),  # failures are not matched
    ], INGEST_LOG)
    def key(r):
        return tuple((v is None, str(v)) for v in r)

    got = sorted(((r.issue, r.fetched_at, r.logged_at, r.landed_rows, r.logged_rows)
                  for r in audit.audit_reconciliation(bars, series, log).collect()), key=key)
    assert got == sorted([
        ("orphan_log", None, t1 - minute, None, 9),
        ("orphan_log", None, t1 + 2 * minute, None, 2),
        ("missing_log", t2, None, 1, None),
        ("count_mismatch", t3, t3 + minute, 3, 5),
    ], key=key)
