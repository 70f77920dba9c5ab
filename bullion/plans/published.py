"""Published spreadsheet series beside the gold price."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def spreadsheet_series_vs_price(values: DataFrame, prices: DataFrame) -> DataFrame:
    """How each column of the downloaded workbooks moves with the gold price of the same month or quarter.

    ``values`` are those of workbook_values. Values for a time without a price don't count. The
    correlation is NULL with one pair, or if either side never varies.
    """
    means = [
        prices.groupBy(F.trunc("price_date", unit).cast("date").alias("period")).agg(F.avg("price_usd_per_oz").alias("price"))
        .withColumn("unit", F.lit(unit))
        for unit in ("month", "quarter")
    ]
    unit = F.when(F.col("label").startswith("Q"), "quarter").otherwise("month")
    known = values.where("period is not null and value is not null").withColumn("unit", unit)
    pairs = known.join(means[0].unionByName(means[1]), ["unit", "period"])
    varies = (F.min("value") < F.max("value")) & (F.min("price") < F.max("price"))
    together = F.try_divide(F.covar_pop("value", "price"), F.stddev_pop("value") * F.stddev_pop("price"))
    corr = F.greatest(F.lit(-1.0), F.least(F.lit(1.0), together))
    return pairs.groupBy("path", "column_no").agg(
        F.first("series").alias("series"),
        F.count("*").alias("pairs"),
        F.min("period").alias("first_period"),
        F.max("period").alias("last_period"),
        F.when(varies, corr).alias("corr"),
    )
