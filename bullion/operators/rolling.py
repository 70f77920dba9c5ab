"""Rolling moment sums and the rolling Pearson correlation over a row frame."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from bullion.functions.numeric import clamp_unit

ROLLING_ROWS = 12
ROUNDING = 1e-12


def row_frame(order_col: str, keys: Sequence[str] = (), rows: int = ROLLING_ROWS) -> WindowSpec:
    """The current row and up to ``rows - 1`` preceding rows, per key, in time order.

    The frame counts rows, not calendar periods, so a missing period stretches
    the span. Apply it to aggregated series: without keys it runs in a single
    partition.
    """
    return Window.partitionBy(*keys).orderBy(order_col).rowsBetween(-(rows - 1), 0)


def rolling_moments(df: DataFrame, x: str, y: str, order_col: str, keys: Sequence[str] = (),
                    rows: int = ROLLING_ROWS) -> DataFrame:
    """Adds n, sum_x, sum_y, sum_xx, sum_yy and sum_xy over the frame; short leading frames kept."""
    w = row_frame(order_col, keys, rows)
    cx, cy = F.col(x), F.col(y)
    return df.withColumns({
        "n": F.count(F.lit(1)).over(w),
        "sum_x": F.sum(cx).over(w),
        "sum_y": F.sum(cy).over(w),
        "sum_xx": F.sum(cx * cx).over(w),
        "sum_yy": F.sum(cy * cy).over(w),
        "sum_xy": F.sum(cx * cy).over(w),
    })


def rolling_pearson(df: DataFrame, x: str, y: str, order_col: str, out: str = "corr",
                    keys: Sequence[str] = (), rows: int = ROLLING_ROWS) -> DataFrame:
    """Adds the Pearson correlation of x and y over the frame.

    Computed from centred moments (covariance over the product of standard
    deviations), which avoids the cancellation of raw power sums. It is NULL
    when the frame has one row or either side has zero variance, never an
    error, and is clamped to [-1, 1] against rounding. A deviation that is no
    more than the rounding of the side's own mean counts as zero.
    """
    w = row_frame(order_col, keys, rows)

    def deviation(side: str):
        found = F.stddev_pop(side).over(w)
        return F.when(found > ROUNDING * F.abs(F.avg(side).over(w)), found)

    r = F.try_divide(F.covar_pop(x, y).over(w), deviation(x) * deviation(y))
    return df.withColumn(out, clamp_unit(r))
