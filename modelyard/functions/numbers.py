"""Numeric parsing and guarding expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number as text: optional sign, digits, optional fraction.
DECIMAL_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?$"


def _col(c) -> Column:
    return c if isinstance(c, Column) else F.col(c)


def is_decimal(c) -> Column:
    """True when the trimmed text is a plain decimal number (null gives false)."""
    return F.coalesce(F.trim(_col(c)).rlike(DECIMAL_PATTERN), F.lit(False))


def decimal_integer(c) -> Column:
    """Integer part of a decimal text, truncated toward zero, as a 64-bit id.

    Null when the text is not a decimal number or its integer part does not
    fit 64 bits, so ``"7.9"`` and ``" 7 "`` both give 7.
    """
    trimmed = F.trim(_col(c))
    whole = F.regexp_extract(trimmed, r"^([+-]?[0-9]+)", 1)
    return F.when(is_decimal(c), whole.try_cast("bigint"))


def finite_decimal(c) -> Column:
    """The trimmed text as a double when it is a plain decimal number, else null."""
    value = F.trim(_col(c)).try_cast("double")
    return F.when(is_decimal(c) & ~F.isnan(value) & (F.abs(value) < F.lit(float("inf"))), value)


def clamp(c, lo: float, hi: float) -> Column:
    """Clip to [lo, hi]; null and NaN give null rather than a bound."""
    x = _col(c)
    return F.when(x.isNull() | F.isnan(x), F.lit(None).cast("double")).otherwise(
        F.greatest(F.least(x.cast("double"), F.lit(float(hi))), F.lit(float(lo))))


def clamp_unit(c) -> Column:
    """Clip to [0, 1]; null and NaN give null."""
    return clamp(c, 0.0, 1.0)


def safe_ratio(num, den, zero=0.0) -> Column:
    """num / den as a double, ``zero`` when the denominator is 0 or null."""
    n, d = _col(num), _col(den)
    fallback = F.lit(zero).cast("double") if zero is not None else F.lit(None).cast("double")
    return F.when(d.isNull() | (d == 0), fallback).otherwise(n.cast("double") / d.cast("double"))
