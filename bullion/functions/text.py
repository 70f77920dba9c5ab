"""Display text for metrics: fixed decimals, thousands separators, currency and percent."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _rounded(c: Column, decimals: int) -> Column:
    # round() on a double is half away from zero on its decimal text; adding
    # 0.0 turns a rounded negative zero into zero so it prints without a sign.
    return F.round(c, decimals) + F.lit(0.0)


def fixed(c: Column, decimals: int) -> Column:
    """Decimal text with ``decimals`` places and no separators; NULL stays NULL."""
    return F.when(c.isNotNull(), F.format_string(f"%.{decimals}f", _rounded(c, decimals)))


def grouped(c: Column, decimals: int) -> Column:
    """Decimal text with comma thousands separators; NULL stays NULL."""
    return F.when(c.isNotNull(), F.format_number(_rounded(c, decimals), decimals))


def dollars(c: Column, decimals: int = 2) -> Column:
    return F.when(c.isNotNull(), F.concat(F.lit("$"), grouped(c, decimals)))


def percent(c: Column, decimals: int = 1) -> Column:
    return F.when(c.isNotNull(), F.concat(fixed(c, decimals), F.lit("%")))


def iso_date(c: Column) -> Column:
    """yyyy-MM-dd text of a date."""
    return F.date_format(c, "yyyy-MM-dd")
