"""Helpers that compare a Spark result with a DuckDB result as multisets of rows."""

from __future__ import annotations

import datetime
import math
import os

import duckdb
import pyarrow as pa

FEEDS = ("price_bars", "macro_observations", "source_manifest", "ingest_log", "workbook_files")


def duck(root: str, sql: str) -> pa.Table:
    con = duckdb.connect()
    for name in FEEDS:
        path = os.path.join(root, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW \"{name}\" AS SELECT * FROM read_parquet('{path}')")
    return con.sql(sql).to_arrow_table()


def _close(a, b, rel=1e-9, abs_=1e-9):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        try:
            if math.isnan(a) or math.isnan(b):
                return math.isnan(a) and math.isnan(b)
            return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
        except (TypeError, ValueError):
            return False
    if isinstance(a, datetime.date) and isinstance(b, datetime.date) and type(a) is not type(b):
        return str(a)[:10] == str(b)[:10]
    return a == b


def rows_of(table: pa.Table) -> list[tuple]:
    return [tuple(row.values()) for row in table.to_pylist()]


def sort_key(row):
    return tuple((v is None, str(v) if not isinstance(v, float) else f"{v:.6e}") for v in row)


def assert_same_rows(spark_df, expected: pa.Table, rel=1e-9):
    """Spark DataFrame and Arrow table hold the same rows (any order), floats within tolerance; NaN isn't NULL."""
    columns = spark_df.columns
    assert expected.column_names == columns, (expected.column_names, columns)
    a = sorted(rows_of(spark_df.toArrow()), key=sort_key)
    b = sorted(rows_of(expected), key=sort_key)
    assert len(a) == len(b), f"row counts differ: spark {len(a)} vs expected {len(b)}"
    for i, (x, y) in enumerate(zip(a, b)):
        for c, u, v in zip(columns, x, y):
            assert _close(u, v, rel=rel), f"row {i} column {c}: spark {u!r} vs expected {v!r}\n{x}\n{y}"
