"""Values that changed between fetches of the same observation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bullion.operators.joins import spread


def revisions(df: DataFrame, keys: Sequence[str], value_col: str, fetch_col: str = "ingested_at",
              value_name: str = "close") -> DataFrame:
    """Per observation key whose rows hold more than one distinct value.

    Reports how many fetches carried it, how many distinct values it had, the
    earliest fetch with its smallest value and the latest fetch with its
    greatest value. Rows must already exclude NULL and NaN values. Keys whose value never
    changed are dropped before anything is counted.
    """
    of_key = Window.partitionBy(*keys)
    df = spread(df, *keys).withColumns({"_least": F.min(value_col).over(of_key), "_most": F.max(value_col).over(of_key)})
    df = df.where("_least < _most").drop("_least", "_most")
    first = F.min(F.struct(F.col(fetch_col).alias("f"), F.col(value_col).alias("v")))
    last = F.max(F.struct(F.col(fetch_col).alias("f"), F.col(value_col).alias("v")))
    plural = f"{value_name}s" if not value_name.endswith("s") else value_name
    out = df.groupBy(*keys).agg(
        F.countDistinct(fetch_col).alias("fetches"),
        F.countDistinct(value_col).alias(f"distinct_{plural}"),
        first.alias("_first"),
        last.alias("_last"),
    )
    return out.where(F.col(f"distinct_{plural}") > 1).select(
        *keys,
        "fetches",
        f"distinct_{plural}",
        F.col("_first.f").alias("first_fetch"),
        F.col("_first.v").alias(f"first_{value_name}"),
        F.col("_last.f").alias("last_fetch"),
        F.col("_last.v").alias(f"last_{value_name}"),
    )
