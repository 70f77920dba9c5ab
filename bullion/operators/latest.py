"""Latest values and changes per key, without sorting whole groups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bullion.functions.numeric import safe_divide


def latest_by_key(df: DataFrame, keys: Sequence[str], order_col: str, value_col: str,
                  order_out: str, value_out: str, extra: Sequence[str] = ()) -> DataFrame:
    """Per key, the greatest ``order_col`` and its value (the greatest value on ties).

    A max over a struct is an ordinary partial aggregate, so a key holding a
    large share of the rows still reduces on the map side.
    """
    best = F.max(F.struct(F.col(order_col).alias("o"), F.col(value_col).alias("v"),
                          *[F.col(c) for c in extra]))
    out = df.groupBy(*keys).agg(best.alias("_best"))
    return out.select(*keys, *[F.col("_best")[c].alias(c) for c in extra],
                      F.col("_best.o").alias(order_out), F.col("_best.v").alias(value_out))


def latest_change_by_key(df: DataFrame, keys: Sequence[str], order_col: str, value_col: str,
                         order_out: str = "last_day", value_out: str = "last_close",
                         change_out: str = "change_pct") -> DataFrame:
    """Per key, the last row in (order, value) order and its percent change from the row before.

    The change is 0 when the key has one row and NULL when the previous value
    is 0. The row_number <= 2 filter lets Spark keep only each task's two best
    rows per key before the shuffle, so a hot key sends two rows per task.
    """
    w = Window.partitionBy(*keys).orderBy(F.desc(order_col), F.desc(value_col))
    top2 = df.select(*keys, order_col, value_col).withColumn("_rank", F.row_number().over(w)).where(
        F.col("_rank") <= 2
    )
    agg = top2.groupBy(*keys).agg(
        F.max(F.when(F.col("_rank") == 1, F.col(order_col))).alias(order_out),
        F.max(F.when(F.col("_rank") == 1, F.col(value_col))).alias("_last"),
        F.max(F.when(F.col("_rank") == 2, F.col(value_col))).alias("_prev"),
        F.count(F.lit(1)).alias("_n"),
    )
    change = F.when(F.col("_n") == 1, F.lit(0.0)).otherwise(
        safe_divide(F.lit(100.0) * (F.col("_last") - F.col("_prev")), F.col("_prev"))
    )
    return agg.select(*keys, order_out, F.col("_last").alias(value_out), change.alias(change_out))
