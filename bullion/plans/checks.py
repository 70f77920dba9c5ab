"""The data checks run after a build: not-null, uniqueness and accepted-range rules.

Each check reads the model as built and returns one row per rule (or per
duplicated value), so the report is itself a small DataFrame. All counting is
done with partial aggregates; nothing is collected.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import groupby

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# (model, column) pairs that must never be NULL.
NOT_NULL_RULES = [
    ("stg_prices", "price_date"),
    ("stg_reserves", "observation_date"),
    ("stg_real_rates", "observation_date"),
    ("stg_fx", "observation_date"),
    ("stg_dxy", "market_date"),
    ("stg_sp500", "market_date"),
    ("stg_yield_10y", "market_date"),
    ("stg_etf_flows", "flow_date"),
    ("stg_mining", "production_year"),
    ("stg_demand", "quarter_date"),
    ("price_rate_correlation", "month"),
    ("price_rate_correlation", "avg_price"),
    ("price_rate_correlation", "avg_rate"),
    ("price_rate_correlation", "rolling_corr_12m"),
    ("market_summary", "month"),
    ("market_summary", "avg_gold_price_usd"),
    ("valuation_index", "month"),
    ("valuation_index", "avg_gold_price_usd"),
    ("valuation_index", "valuation_score"),
    ("market_drivers", "market_month"),
    ("mining_vs_price", "market_year"),
    ("mining_vs_price", "total_mining_production_tonnes"),
]

# (model, column) pairs whose non-NULL values must occur once.
UNIQUE_RULES = [
    ("stg_prices", "price_date"),
    ("stg_real_rates", "observation_date"),
    ("stg_dxy", "market_date"),
    ("stg_sp500", "market_date"),
    ("stg_yield_10y", "market_date"),
    ("price_rate_correlation", "month"),
    ("market_summary", "month"),
    ("valuation_index", "month"),
    ("market_drivers", "market_month"),
    ("mining_vs_price", "market_year"),
]

# (model, column, lower bound, upper bound); bounds are inclusive, None is open.
RANGE_RULES = [
    ("stg_prices", "price_usd_per_oz", 0.0, None),
    ("stg_reserves", "gold_reserves_tonnes", 0.0, None),
    ("stg_fx", "usd_per_eur", 0.0, None),
    ("price_rate_correlation", "rolling_corr_12m", -1.01, 1.01),
    ("valuation_index", "valuation_score", 0.0, 100.0),
    ("mining_vs_price", "total_mining_production_tonnes", 0.0, None),
]

Models = Callable[[str], DataFrame]


def _rules_as_rows(agg: DataFrame, model: str, columns: list[str]) -> DataFrame:
    """Turn a one-row aggregate with one column per rule into one row per rule."""
    rows = F.array(*[
        F.struct(F.lit(model).alias("model"), F.lit(c).alias("column_name"), F.col(f"`{c}`").alias("failures"))
        for c in columns
    ])
    return agg.select(F.explode(rows).alias("r")).select("r.*")


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def check_not_null(models: Models, rules=NOT_NULL_RULES) -> DataFrame:
    """One row per rule: rows of the model where the column is NULL (NaN is not NULL)."""
    parts = []
    for model, group in groupby(rules, key=lambda r: r[0]):
        cols = [c for _, c in group]
        agg = models(model).agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
        parts.append(_rules_as_rows(agg, model, cols))
    return _union(parts)


def _out_of_range(c: str, lo: float | None, hi: float | None):
    x = F.col(c)
    bad = F.isnan(x)
    if lo is not None:
        bad = bad | (x < F.lit(lo))
    if hi is not None:
        bad = bad | (x > F.lit(hi))
    return x.isNotNull() & bad


def check_range(models: Models, rules=RANGE_RULES) -> DataFrame:
    """One row per rule: non-NULL values outside the inclusive bounds (NaN fails)."""
    parts = []
    for model, column, lo, hi in rules:
        agg = models(model).agg(F.count_if(_out_of_range(column, lo, hi)).alias(column))
        parts.append(_rules_as_rows(agg, model, [column]))
    return _union(parts)


def _duplicates(df: DataFrame, column: str) -> DataFrame:
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(F.col(column).cast("string").alias("value"))
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .where(F.col("occurrences") > 1)
    )


def check_unique(models: Models, rules=UNIQUE_RULES) -> DataFrame:
    """One row per rule and non-NULL value occurring more than once, with its count."""
    parts = [
        _duplicates(models(model), column).select(
            F.lit(model).alias("model"), F.lit(column).alias("column_name"), "value", "occurrences"
        )
        for model, column in rules
    ]
    return _union(parts)


def _counted_rules(models: Models) -> DataFrame:
    """Not-null and range rules, counted with one aggregate per model.

    Rules on the same model share one pass over it, so each model is built
    once for all of its counting rules.
    """
    by_model: dict[str, list] = {}
    for model, column in NOT_NULL_RULES:
        by_model.setdefault(model, []).append(("not_null", column, F.col(column).isNull()))
    for model, column, lo, hi in RANGE_RULES:
        by_model.setdefault(model, []).append(("accepted_range", column, _out_of_range(column, lo, hi)))
    parts = []
    for model, rules in by_model.items():
        agg = models(model).agg(*[F.count_if(bad).alias(f"_r{i}") for i, (_, _, bad) in enumerate(rules)])
        rows = F.array(*[
            F.struct(F.lit(model).alias("model"), F.lit(column).alias("column_name"), F.lit(check).alias("check"),
                     F.col(f"_r{i}").alias("failures"))
            for i, (check, column, _) in enumerate(rules)
        ])
        parts.append(agg.select(F.explode(rows).alias("r")).select("r.*"))
    return _union(parts)


def quality_report(models: Models) -> DataFrame:
    """All checks, one row per rule: failures and whether the rule passed.

    For uniqueness rules the failures are the number of distinct duplicated
    values. Every rule reports, even on an empty model.
    """
    unique_parts = []
    for model, column in UNIQUE_RULES:
        agg = _duplicates(models(model), column).agg(F.count(F.lit(1)).alias(column))
        unique_parts.append(_rules_as_rows(agg, model, [column]))
    unique = _union(unique_parts).withColumn("check", F.lit("unique"))
    report = _counted_rules(models).unionByName(unique)
    return report.select("model", "column_name", "check", "failures", (F.col("failures") == 0).alias("passed"))


class ChecksFailed(Exception):
    """Raised when a build's data checks fail and the caller asked to stop."""


def enforce(report_rows: list, fail_on_error: bool) -> None:
    """Raise when asked and any rule failed; ``report_rows`` are collected report rows (38 at most)."""
    failed = [r for r in report_rows if not r["passed"]]
    if failed and fail_on_error:
        names = ", ".join(f"{r['check']}({r['model']}.{r['column_name']})={r['failures']}" for r in failed)
        raise ChecksFailed(f"{len(failed)} data checks failed: {names}")
