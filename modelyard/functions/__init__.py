"""Column expressions shared by the operators; all are built-in Spark SQL functions."""

from modelyard.functions.keys import key_fraction, key_hash
from modelyard.functions.numbers import (
    clamp,
    clamp_unit,
    decimal_integer,
    finite_decimal,
    is_decimal,
    safe_ratio,
)
from modelyard.functions.text import double_text, number_text

__all__ = [
    "clamp",
    "clamp_unit",
    "decimal_integer",
    "double_text",
    "finite_decimal",
    "is_decimal",
    "key_fraction",
    "key_hash",
    "number_text",
    "safe_ratio",
]
