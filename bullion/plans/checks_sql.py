"""DuckDB statements of the data checks, one SELECT per rule over the models restated in SQL.

The models are the SQL restatements of the staging and analytical tables;
the rules are the check lists the Spark jobs use, so these statements check
the counting, NULL and NaN handling of every rule on a second engine.
"""

from __future__ import annotations

from bullion.plans.checks import NOT_NULL_RULES, RANGE_RULES, UNIQUE_RULES
from bullion.plans.marts_sql import DEMAND, DRIVERS, VALUATION

MODELS = "WITH " + DRIVERS + VALUATION + """,
stg_demand AS (""" + DEMAND + """),
price_rate_correlation AS (SELECT month, avg_price, avg_rate, rolling_corr_12m FROM correlation),
market_summary AS (SELECT * FROM summary),
valuation_index AS (SELECT * FROM valuation),
market_drivers AS (SELECT * FROM drivers),
mining_vs_price AS (SELECT * FROM mining_price)
"""


def _not_null(model: str, column: str) -> str:
    return (f"SELECT '{model}' AS model, '{column}' AS column_name, "
            f"count(*) FILTER (WHERE {column} IS NULL) AS failures FROM {model}")


def _out_of_range(model: str, column: str, lo, hi) -> str:
    outside = [f"isnan({column})"]
    if lo is not None:
        outside.append(f"{column} < {lo!r}")
    if hi is not None:
        outside.append(f"{column} > {hi!r}")
    return (f"SELECT '{model}' AS model, '{column}' AS column_name, "
            f"count(*) FILTER (WHERE {column} IS NOT NULL AND ({' OR '.join(outside)})) AS failures FROM {model}")


def _duplicates(model: str, column: str) -> str:
    return (f"SELECT '{model}' AS model, '{column}' AS column_name, CAST({column} AS VARCHAR) AS value, "
            f"count(*) AS occurrences FROM {model} WHERE {column} IS NOT NULL GROUP BY {column} HAVING count(*) > 1")


CHECK_NOT_NULL = MODELS + "\nUNION ALL\n".join(_not_null(m, c) for m, c in NOT_NULL_RULES)
CHECK_RANGE = MODELS + "\nUNION ALL\n".join(_out_of_range(m, c, lo, hi) for m, c, lo, hi in RANGE_RULES)
CHECK_UNIQUE = MODELS + "\nUNION ALL\n".join(_duplicates(m, c) for m, c in UNIQUE_RULES)

QUALITY_REPORT = MODELS + """,
not_null AS (""" + "\nUNION ALL\n".join(_not_null(m, c) for m, c in NOT_NULL_RULES) + """),
ranges AS (""" + "\nUNION ALL\n".join(_out_of_range(m, c, lo, hi) for m, c, lo, hi in RANGE_RULES) + """),
unique_counts AS (""" + "\nUNION ALL\n".join(
    f"SELECT '{m}' AS model, '{c}' AS column_name, (SELECT count(*) FROM ({_duplicates(m, c)})) AS failures"
    for m, c in UNIQUE_RULES) + """),
report AS (
  SELECT model, column_name, 'not_null' AS "check", failures FROM not_null
  UNION ALL SELECT model, column_name, 'unique', failures FROM unique_counts
  UNION ALL SELECT model, column_name, 'accepted_range', failures FROM ranges
)
SELECT model, column_name, "check", failures, failures = 0 AS passed FROM report
"""

STATEMENTS = {
    "check_not_null": CHECK_NOT_NULL,
    "check_range": CHECK_RANGE,
    "check_unique": CHECK_UNIQUE,
    "quality_report": QUALITY_REPORT,
}
