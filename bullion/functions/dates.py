"""Date columns: bar days, period labels and calendar buckets."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def bar_day(date_text: Column | str) -> Column:
    """The local calendar day written in the first ten characters of a bar's Date.

    Feeds write ``YYYY-MM-DD 00:00:00+HH:MM`` (local exchange midnight) or
    ``YYYY-MM-DD``. Converting the text to a UTC instant would move bars with
    a positive offset to the previous day, so only the written day is read.
    Unparseable text gives NULL.
    """
    c = F.col(date_text) if isinstance(date_text, str) else date_text
    return F.try_to_date(F.substring(c, 1, 10), "yyyy-MM-dd")


def period_date(period: Column | str) -> Column:
    """First day of a period label: ``YYYY-MM`` month, ``YYYY-Qn`` quarter, ``YYYY`` year.

    Quarter n starts in month 3n - 2. Other labels give NULL.
    """
    p = F.trim(F.col(period) if isinstance(period, str) else period)
    quarter_month = F.lpad(
        (F.regexp_extract(p, r"^\d{4}-Q([1-4])$", 1).cast("int") * 3 - 2).cast("string"), 2, "0"
    )
    fmt = "yyyy-MM-dd"
    return (
        F.when(p.rlike(r"^\d{4}-\d{2}$"), F.try_to_date(F.concat(p, F.lit("-01")), fmt))
        .when(
            p.rlike(r"^\d{4}-Q[1-4]$"),
            F.try_to_date(F.concat(F.substring(p, 1, 4), F.lit("-"), quarter_month, F.lit("-01")), fmt),
        )
        .when(p.rlike(r"^\d{4}$"), F.try_to_date(F.concat(p, F.lit("-01-01")), fmt))
    )


def period_start(day: Column | str, grain: str = "month") -> Column:
    """First day (DATE) of the month, quarter or year containing ``day``."""
    if grain not in ("month", "quarter", "year"):
        raise ValueError(f"unknown grain {grain!r}")
    c = F.col(day) if isinstance(day, str) else day
    return F.trunc(c, grain)


def year_of(day: Column | str) -> Column:
    """Calendar year of a date, as INT."""
    c = F.col(day) if isinstance(day, str) else day
    return F.year(c).cast("int")
