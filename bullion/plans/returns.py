"""Returns and sensitivities of every instrument, from its monthly and daily closes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bullion.functions.dates import year_of
from bullion.functions.numeric import nan_to_null
from bullion.operators.joins import spread
from bullion.plans import staging as stg
from bullion.plans.instruments import monthly_bars_by_source
from bullion.plans.marts import monthly_rate

DRIVERS = {stg.DOLLAR_INDEX: "dollar", stg.EQUITY_INDEX: "equity", stg.YIELD_10Y: "yield", stg.REAL_RATE: "real_rate"}
IN_POINTS = (stg.YIELD_10Y, stg.REAL_RATE)  # rates move by differences, all else by shares
LEAST_SPREAD = 1e-10  # of a scaled moment matrix; below it, coefficients aren't unique


def monthly_moves(levels: DataFrame) -> DataFrame:
    """source_id, month, move: each level's change from the calendar month before, where both exist."""
    by_month = Window.partitionBy("source_id").orderBy("month")
    before = F.when(F.lag("month").over(by_month) == F.add_months("month", -1), F.lag("level").over(by_month))
    change = F.col("level") - before
    move = F.when(F.col("source_id").isin(*IN_POINTS), change).otherwise(F.try_divide(change, before))
    return levels.select("source_id", "month", move.alias("move")).where("move is not null")


def driver_sensitivities(bars: DataFrame, rates: DataFrame, least_months: int = 12) -> DataFrame:
    """How each instrument's monthly moves follow those of the dollar, equities, the yield and the real rate.

    An ordinary least-squares fit with an intercept over the months in which the instrument
    and all four drivers moved. Sources with fewer than ``least_months`` such months, a move
    that never varies or coefficients that aren't unique give no row. Spark reduces each
    source to its centred moments; only these few numbers reach the solver.
    """
    closes = monthly_bars_by_source(bars).select("source_id", "month", F.col("avg_close").alias("level"))
    rate = monthly_rate(rates).select(F.lit(stg.REAL_RATE).alias("source_id"), "month", F.col("avg_rate").alias("level"))
    moves = monthly_moves(closes.where("level is not null").unionByName(rate))
    names = list(DRIVERS.values())
    drivers = moves.where(F.col("source_id").isin(*DRIVERS)).groupBy("month").agg(
        *(F.max(F.when(F.col("source_id") == source, F.col("move"))).alias(name) for source, name in DRIVERS.items())
    ).dropna(subset=names)
    joined = moves.where(~F.col("source_id").isin(*DRIVERS)).join(drivers, "month")
    sides = [*names, "move"]
    moments = joined.groupBy("source_id").agg(
        F.count("*").alias("months"), F.max(F.abs("move")).alias("largest"),
        F.array(*(F.covar_pop(a, b) for a in sides for b in sides)).alias("moments"),
    ).where(F.col("months") >= least_months)

    def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for row in batch.to_pylist():
                matrix = np.array(row["moments"]).reshape(len(sides), len(sides))
                spread = np.sqrt(np.diag(matrix))
                if spread[-1] <= 1e-12 * row["largest"] or not spread.all():
                    continue
                scaled = matrix / np.outer(spread, spread)
                if np.linalg.eigvalsh(scaled[:-1, :-1])[0] < LEAST_SPREAD:
                    continue
                share = np.linalg.solve(scaled[:-1, :-1], scaled[:-1, -1])
                betas = share * spread[-1] / spread[:-1]
                found.append((row["source_id"], row["months"], *betas.tolist(), min(1.0, float(share @ scaled[:-1, -1]))))
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(column) for column in zip(*found)], columns)

    columns = ["source_id", "months", *(f"beta_{name}" for name in names), "r_squared"]
    return moments.mapInArrow(solve, "source_id string, months long, " + ", ".join(f"{c} double" for c in columns[2:]))


def close_days(bars: DataFrame) -> DataFrame:
    """source_id, day, close, dividend, year: each day with a known close, and the dividends paid since the one before."""
    days = bars.groupBy("source_id", "day").agg(
        F.max(nan_to_null("Close")).alias("close"), F.coalesce(F.max(nan_to_null("Dividends")), F.lit(0.0)).alias("paid")
    )
    by_day = Window.partitionBy("source_id").orderBy("day")
    days = spread(days, "source_id").withColumn("so_far", F.sum("paid").over(by_day)).where("close is not null")
    paid = F.col("so_far") - F.lag("so_far", 1, 0.0).over(by_day)
    return days.select("source_id", "day", "close", paid.alias("dividend"), year_of("day").alias("year"))


def yearly_total_returns(bars: DataFrame, gold: str = stg.GOLD) -> DataFrame:
    """Each instrument's return for each calendar year, dividends reinvested, beside gold's over the same days.

    A year runs from the last close before it, or its own first one, to its last close.
    """
    by_day = Window.partitionBy("source_id").orderBy("day")
    days = close_days(bars).withColumns({"last_day": F.lag("day").over(by_day), "last_close": F.lag("close").over(by_day)})
    growth = F.try_divide(F.col("close") + F.col("dividend"), F.col("last_close"))
    years = days.groupBy("source_id", "year").agg(
        F.coalesce(F.min("last_day"), F.min("day")).alias("from_day"),
        F.max("day").alias("to_day"),
        F.count_if(F.col("last_close") == 0).alias("undefined"),
        F.product(growth).alias("product"),
    ).where("from_day <> to_day")
    prices = days.where(F.col("source_id") == gold).select("day", F.col("close").alias("price"))
    # The price of gold on or before a day holds from its close until the day before the next.
    until = F.date_sub(F.lead("day").over(Window.orderBy("day")), 1)
    known = prices.withColumn("until", F.coalesce(until, "day")).withColumn("day", F.explode(F.sequence("day", "until")))
    start, end = (known.select(F.col("day").alias(d), F.col("price").alias(g)) for d, g in (("from_day", "g1"), ("to_day", "g2")))
    return years.join(start, "from_day", "left").join(end, "to_day", "left").select(
        "source_id",
        "year",
        "from_day",
        "to_day",
        F.when(F.col("undefined") == 0, 100 * (F.col("product") - 1)).alias("total_return_pct"),
        (100 * (F.try_divide("g2", "g1") - 1)).alias("gold_return_pct"),
    )
