"""Joins of a large table with a lookup table, and alignment of resampled series."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def lookup_join(big: DataFrame, small: DataFrame, on: str | Sequence[str], how: str = "left") -> DataFrame:
    """Join a lookup table onto a large one.

    Spark broadcasts the lookup side if its size in bytes allows it; otherwise both
    are shuffled, and adaptive execution splits the partition of a hot key.
    """
    return big.join(small, on, how)


def spread(rows: DataFrame, *keys: str) -> DataFrame:
    """``rows`` dealt by ``keys`` to all of the session's shuffle partitions.

    Left alone, adaptive execution merges partitions by their compressed size, and rows that
    compress well then fill a task's memory when they are sorted. Windows and aggregates
    over the same keys need no further shuffle.
    """
    return rows.repartition(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)


def align(
    left: DataFrame,
    right: DataFrame,
    period: str,
    keys: Sequence[str] = (),
    how: str = "inner",
) -> DataFrame:
    """Join two resampled series on their period (and series keys).

    Inputs are already aggregated to one row per period, so the join cannot
    fan rows out; gaps stay NULL in an outer join and nothing is carried forward.
    """
    return left.join(right, [*keys, period], how)


def align_left(spine: DataFrame, others: Sequence[DataFrame], period: str, keys: Sequence[str] = ()) -> DataFrame:
    """Left-join several resampled series onto a spine of periods."""
    out = spine
    for other in others:
        out = out.join(other, [*keys, period], "left")
    return out


def attach_stats(table: DataFrame, stats: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Attach per-key (or global, one-row) statistics to every row.

    A global aggregate always has exactly one row, so broadcasting it is safe.
    With keys, the statistics hold one row per key and are joined on them.
    """
    if not keys:
        return table.crossJoin(F.broadcast(stats))
    return table.join(stats, list(keys), "left")
