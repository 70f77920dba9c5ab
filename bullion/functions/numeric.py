"""Numeric columns: NaN handling, guarded division, scaling and scores."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Troy ounces in one metric tonne, the conversion the reports use.
OZ_PER_TONNE = 32150.7


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: Column | str) -> Column:
    """NaN becomes NULL, so later NULL filters and aggregates treat it as missing."""
    return F.nanvl(_col(c), F.lit(None).cast("double"))


def usable(c: Column | str) -> Column:
    """True when a double is neither NULL nor NaN."""
    x = _col(c)
    return x.isNotNull() & ~F.isnan(x)


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Floating division that is NULL for a zero or NULL divisor, whatever the ANSI mode."""
    return F.try_divide(_col(numerator).cast("double"), _col(denominator).cast("double"))


def ounces_to_tonnes(ounces: Column | str) -> Column:
    return _col(ounces) / F.lit(OZ_PER_TONNE)


def clamp_unit(c: Column | str) -> Column:
    """Clamp to [-1, 1] while keeping NULL as NULL (greatest/least would turn it into a bound)."""
    x = _col(c)
    return F.when(x > 1.0, F.lit(1.0)).when(x < -1.0, F.lit(-1.0)).otherwise(x)


def minmax_scale(v: Column | str, lo: Column | str, hi: Column | str, fallback: float = 0.5) -> Column:
    """(v - lo) / (hi - lo), or ``fallback`` when the range is zero or v is NULL."""
    x, a, b = _col(v), _col(lo), _col(hi)
    return F.coalesce(F.try_divide(x - a, b - a), F.lit(float(fallback)))


def weighted_score(
    reserves_scaled: Column | str,
    eur_scaled: Column | str,
    correlation: Column | str,
    weights: tuple[float, float, float] = (0.4, 0.3, 0.3),
) -> Column:
    """0-100 score: 100 x (w1 reserves + w2 eur + w3 (1 - r) / 2).

    A correlation of -1 (price moving against the real rate) maps to 1 and a
    correlation of +1 maps to 0.
    """
    w1, w2, w3 = weights
    r = _col(correlation)
    return F.lit(100.0) * (
        F.lit(w1) * _col(reserves_scaled)
        + F.lit(w2) * _col(eur_scaled)
        + F.lit(w3) * (F.lit(1.0) - r) / F.lit(2.0)
    )
