"""Independent DuckDB statements of what jobs return, collected by job name.

Each statement runs over the raw feed tables registered as views under their
own names (price_bars, macro_observations, source_manifest, ingest_log). They
restate the jobs' definitions in plain SQL so tests can compare the Spark
plans with a second engine.
"""

from __future__ import annotations

from bullion.plans import audit_sql, checks_sql, instruments_sql, marts_sql


def all_sql() -> dict[str, str]:
    out = dict(marts_sql.STATEMENTS)
    out.update(instruments_sql.STATEMENTS)
    out.update(audit_sql.STATEMENTS)
    out.update(checks_sql.STATEMENTS)
    return out
