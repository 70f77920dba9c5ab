"""Column-level functions: Column in, Column out, all JVM-side built-ins."""

from bullion.functions.dates import bar_day, period_date, period_start, year_of
from bullion.functions.numeric import (
    OZ_PER_TONNE,
    clamp_unit,
    minmax_scale,
    nan_to_null,
    ounces_to_tonnes,
    safe_divide,
    usable,
    weighted_score,
)

__all__ = [
    "OZ_PER_TONNE",
    "bar_day",
    "clamp_unit",
    "minmax_scale",
    "nan_to_null",
    "ounces_to_tonnes",
    "period_date",
    "period_start",
    "safe_divide",
    "usable",
    "weighted_score",
    "year_of",
]
