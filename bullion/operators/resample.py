"""Resampling daily rows to months, quarters or years."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bullion.functions.dates import period_start


def resample(
    df: DataFrame,
    date_col: str,
    grain: str,
    aggs: Mapping[str, Column],
    keys: Sequence[str] = (),
    period_col: str = "month",
) -> DataFrame:
    """One row per (keys, period) that has rows, with the given aggregates.

    Means and sums ignore NULLs; a period whose values are all NULL gets a
    NULL aggregate. Yearly means are taken over the daily rows, not over
    monthly means. Aggregation is partial on the map side, so a hot key only
    sends one partial row per task to the shuffle.
    """
    return df.groupBy(*keys, period_start(date_col, grain).alias(period_col)).agg(
        *[c.alias(name) for name, c in aggs.items()]
    )


def resample_mean(df: DataFrame, date_col: str, value_col: str, grain: str = "month",
                  out: str | None = None, keys: Sequence[str] = (), period_col: str = "month") -> DataFrame:
    """Unweighted mean per period, ignoring NULLs."""
    return resample(df, date_col, grain, {out or value_col: F.avg(value_col)}, keys, period_col)


def resample_sum(df: DataFrame, date_col: str, value_col: str, grain: str = "month",
                 out: str | None = None, keys: Sequence[str] = (), period_col: str = "month") -> DataFrame:
    """Sum per period; repeated rows add up and an all-NULL period gives NULL."""
    return resample(df, date_col, grain, {out or value_col: F.sum(value_col)}, keys, period_col)


def period_spine(df: DataFrame, date_col: str, grain: str = "month", period_col: str = "month",
                 keys: Sequence[str] = ()) -> DataFrame:
    """The distinct periods that occur in the data; not a dense calendar."""
    return df.select(*keys, period_start(date_col, grain).alias(period_col)).distinct()
