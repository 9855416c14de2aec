"""Exact money arithmetic.

Spark divides decimals at a fixed result scale, so ``round(a / b, 2)``
rounds twice and can be a cent off (10,001 units at 1.00 plus 10,000 at
1.01 average to 1.00, not 1.01). These helpers keep amounts as whole
counts of cents or hundredths in ``decimal(38,0)`` and divide with
integral division, which is exact.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WIDE = "decimal(38,0)"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def as_units(amount: Column, scale: int = 2) -> Column:
    """An amount with at most ``scale`` decimals as a whole number of 10^-scale units."""
    return (amount * F.lit(10 ** scale)).cast(WIDE)


def _idiv(a: Column, b: Column) -> Column:
    """Integral division of non-negative whole numbers (bigint result)."""
    return F.call_function("div", a.cast(WIDE), b.cast(WIDE))


def div_half_up(numerator: Column | str, denominator: Column | str) -> Column:
    """numerator / denominator of whole numbers, rounded half away from zero.

    Returns a bigint; NULL when either side is NULL or the denominator is 0.
    """
    n = _c(numerator).cast(WIDE)
    d = _c(denominator).cast(WIDE)
    mag = _idiv(F.abs(n) * 2 + F.abs(d), F.abs(d) * 2)
    return F.when(d != 0, F.when(F.signum(n) * F.signum(d) < 0, -mag).otherwise(mag))


def div_trunc(numerator: Column | str, denominator: Column | str) -> Column:
    """numerator / denominator of whole numbers, truncated toward zero (bigint)."""
    n = _c(numerator).cast(WIDE)
    d = _c(denominator).cast(WIDE)
    mag = _idiv(F.abs(n), F.abs(d))
    return F.when(d != 0, F.when(F.signum(n) * F.signum(d) < 0, -mag).otherwise(mag))


def from_units(units: Column, dtype: str = "decimal(10,2)", scale: int = 2, safe: bool = False) -> Column:
    """Whole 10^-scale units back to a decimal amount (exact).

    A value too wide for ``dtype`` fails the job, or is NULL with ``safe``.
    """
    value = units.cast(WIDE) / F.lit(10 ** scale)
    return value.try_cast(dtype) if safe else value.cast(dtype)


def ratio_half_up(numerator: Column, denominator: Column, dtype: str = "decimal(10,2)") -> Column:
    """numerator / denominator as an amount rounded half-up to cents, exactly.

    Both sides may be decimals with at most two places or integers.
    """
    return from_units(div_half_up(as_units(numerator, 4), as_units(denominator, 2)), dtype)


def apply_markup(amount: Column, markup_pct: Column, dtype: str = "decimal(10,2)") -> Column:
    """amount * (1 + markup_pct / 100), rounded half-up to cents, exactly.

    ``amount`` and ``markup_pct`` have at most two decimals; a negative
    markup gives a discount.
    """
    cents = as_units(amount, 2)
    factor = as_units(markup_pct, 2) + F.lit(10000)
    return from_units(div_half_up(cents * factor, F.lit(10000)), dtype)


def half_up_sql(numerator: str, denominator: str) -> str:
    """SQL text of numerator / denominator (whole numbers) rounded half away from zero."""
    n = f"CAST(({numerator}) AS HUGEINT)"
    d = f"CAST(({denominator}) AS HUGEINT)"
    return (f"(CASE WHEN {d} = 0 THEN NULL ELSE sign({n}) * sign({d}) * "
            f"((2 * abs({n}) + abs({d})) // (2 * abs({d}))) END)")


def trunc_div_sql(numerator: str, denominator: str) -> str:
    """SQL text of numerator / denominator (whole numbers) truncated toward zero."""
    n = f"CAST(({numerator}) AS HUGEINT)"
    d = f"CAST(({denominator}) AS HUGEINT)"
    return f"(CASE WHEN {d} = 0 THEN NULL ELSE sign({n}) * sign({d}) * (abs({n}) // abs({d})) END)"


def cents_sql(units: str, dtype: str = "DECIMAL(10,2)", scale: int = 2) -> str:
    """SQL text turning whole 10^-scale units into a decimal amount."""
    return f"CAST(CAST(({units}) AS DECIMAL(38,0)) * {10.0 ** -scale:.{scale}f} AS {dtype})"
