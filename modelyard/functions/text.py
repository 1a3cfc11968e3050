"""Rendering numbers as text the way report files expect."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return c if isinstance(c, Column) else F.col(c)


def double_text(c) -> Column:
    """Shortest decimal text of a double with at least one fractional digit.

    Spark's cast gives ``1.0E7`` for large values; this keeps plain notation
    (``10000000.0``) for magnitudes up to 1e15 and falls back to the cast beyond.
    """
    x = _col(c).cast("double")
    plain = x.cast("string")
    whole = F.format_string("%.1f", x)
    return (F.when(x.isNull(), F.lit(None).cast("string"))
            .when(F.isnan(x) | (F.abs(x) >= F.lit(1e15)), plain)
            .when(plain.contains("E") & (x == F.floor(x)), whole)
            .when(plain.contains("E"), F.regexp_replace(F.format_string("%.15f", x), "0+$", ""))
            .otherwise(plain))


def number_text(c) -> Column:
    """Integral doubles as plain integers (``1``), others as shortest decimals."""
    x = _col(c).cast("double")
    return F.when(x.isNull(), F.lit(None).cast("string")).when(
        ~F.isnan(x) & (x == F.floor(x)) & (F.abs(x) < F.lit(9.0e18)),
        x.cast("bigint").cast("string")).otherwise(double_text(x))
