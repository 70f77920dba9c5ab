"""Fetching every manifest source from its external service, spread over Spark tasks.

The manifest is split across tasks; each task calls the supplied fetcher
for its sources, retrying a failed call with growing waits (2 s, then 4 s by
default). An empty result fails at once, without retry. One failing source
never stops the others. The task emits the fetched rows and one status row
per source in a single output, which the caller writes once and then splits,
so re-reading the result never calls the service again.
"""

from __future__ import annotations

import datetime as dt
import sys
import time
from collections.abc import Callable

import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bullion.schemas import MACRO_OBSERVATIONS, PRICE_BARS

# Output of a fetch task: status rows (record = 'status') and data rows
# (record = 'bars' or 'series') share one schema.
FETCH_SCHEMA = (
    "record string, source_id string, target_table string, status string, attempts int, "
    "row_count long, error_message string, fetched_at timestamp_ntz, "
    "Date string, Open double, High double, Low double, Close double, Volume long, Dividends double, "
    "period string, value double, frequency string"
)

# Called with a source_id and its kind. In a pandas reply NaN stands for a missing value; an Arrow table tells them apart.
Fetcher = Callable[[str, str], pd.DataFrame | pa.Table]


class EmptyFetch(RuntimeError):
    """The service answered with no rows."""


def fetch_with_retry(fetcher: Fetcher, source_id: str, kind: str, attempts: int = 3, base_delay: float = 2.0,
                     sleep: Callable[[float], None] = time.sleep) -> tuple[pd.DataFrame | pa.Table | None, int, str | None]:
    """Call ``fetcher`` up to ``attempts`` times; returns (rows or None, calls made, last error)."""
    error = None
    for attempt in range(1, attempts + 1):
        try:
            rows = fetcher(source_id, kind)
            if rows is None or len(rows) == 0:
                raise EmptyFetch(f"No data for {source_id}")
            return rows, attempt, None
        except EmptyFetch as exc:
            return None, attempt, str(exc)
        except Exception as exc:
            error = f"{type(exc).__name__}: {exc}"
            if attempt < attempts:
                sleep(base_delay * 2 ** (attempt - 1))
    return None, attempts, error


# What each row of a reply has to name: the day or period it belongs to.
PLACES = {"bars": ("Date", r"^\d{4}-\d\d-\d\d"), "series": ("period", r"^\d{4}(-\d\d|-Q[1-4])?$")}
ARROW_TYPES = {
    "string": pa.string(), "int": pa.int32(), "long": pa.int64(), "double": pa.float64(), "timestamp_ntz": pa.timestamp("us"),
}
OUTPUT = pa.schema([(name, ARROW_TYPES[kind]) for name, kind in (part.split() for part in FETCH_SCHEMA.split(","))])


def _outputs(rows: pa.Table, **constants) -> pa.Table:
    """``rows`` with every output column in its own type; those missing are null."""
    columns = []
    for field in OUTPUT:
        if field.name in constants:
            columns.append(pa.repeat(pa.scalar(constants[field.name], field.type), len(rows)))
        elif field.name in rows.column_names:
            columns.append(rows[field.name].cast(field.type))
        else:
            columns.append(pa.nulls(len(rows), field.type))
    return pa.table(columns, schema=OUTPUT)


def read_reply(reply: pd.DataFrame | pa.Table, kind: str, **constants) -> pa.Table:
    """A reply as output rows; raises if a value has the wrong type or a row names no day or period."""
    rows = reply if isinstance(reply, pa.Table) else pa.Table.from_pandas(reply, preserve_index=False)
    place, form = PLACES[kind]
    if place not in rows.column_names:
        raise ValueError(f"the reply has no column {place}")
    named = pc.match_substring_regex(rows[place].cast(pa.string()), form).fill_null(False)
    if not pc.all(named).as_py():
        odd = rows[place].filter(pc.invert(named))[0]
        raise ValueError(f"{place} {odd.as_py()!r} names no {'day' if kind == 'bars' else 'period'}")
    if "ingested_at" in rows.column_names:
        rows = rows.append_column("fetched_at", rows["ingested_at"])
        constants.pop("fetched_at")
    return _outputs(rows, record=kind, **constants)


def _fetch_partitions(fetcher: Fetcher, attempts: int, base_delay: float, sleep):
    def run(batches):
        for batch in batches:
            for source in batch.to_pylist():
                kind, names = source["kind"], {c: source[c] for c in ("source_id", "target_table")}
                started = dt.datetime.now()
                reply, calls, error = fetch_with_retry(fetcher, source["source_id"], kind, attempts, base_delay, sleep)
                rows = None
                if reply is not None:
                    try:
                        rows = read_reply(reply, kind, fetched_at=started, **names)
                    except Exception as exc:  # a malformed reply fails its own source only
                        error = f"unreadable reply: {type(exc).__name__}: {exc}"
                outcome = {"attempts": calls, "row_count": 0 if rows is None else len(rows), "error_message": error}
                status = "FAILED" if rows is None else "SUCCESS"
                one = pa.table({"n": [1]})
                yield from _outputs(one, record="status", status=status, fetched_at=started, **names, **outcome).to_batches()
                if rows is not None:
                    yield from rows.to_batches()
    return run


def fetch_sources(manifest: DataFrame, fetcher: Fetcher, out_path: str, attempts: int = 3,
                  base_delay: float = 2.0, sleep: Callable[[float], None] = time.sleep,
                  tasks: int | None = None) -> DataFrame:
    """Fetch every manifest source once, write the output to ``out_path``, return it read back.

    Filter the result on ``record``: 'status' rows give one outcome per
    source, 'bars' and 'series' rows are the fetched data.
    """
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    spark = manifest.sparkSession
    listing = manifest.select("source_id", "target_table", "kind")
    n = tasks or max(1, spark.sparkContext.defaultParallelism)
    fetched = listing.repartition(n, "source_id").mapInArrow(
        _fetch_partitions(fetcher, attempts, base_delay, sleep), FETCH_SCHEMA
    )
    fetched.write.mode("errorifexists").parquet(out_path)
    return spark.read.schema(FETCH_SCHEMA).parquet(out_path)


def fetch_status(fetched: DataFrame) -> DataFrame:
    """One outcome per source: status, calls made, rows and the last error."""
    return fetched.where(F.col("record") == "status").select(
        "source_id", "target_table", "status", "attempts", "row_count", "error_message", "fetched_at"
    )


def fetched_rows(fetched: DataFrame, kind: str) -> DataFrame:
    """The fetched data rows of one kind ('bars' or 'series')."""
    return fetched.where(F.col("record") == kind)


def fetched_feed(fetched: DataFrame, kind: str) -> DataFrame:
    """The fetched rows of one kind in the shape of the raw feed of that kind."""
    feed = {"bars": PRICE_BARS, "series": MACRO_OBSERVATIONS}[kind]
    rows = fetched_rows(fetched, kind).withColumn("ingested_at", F.col("fetched_at"))
    return rows.select(*feed.fieldNames())
