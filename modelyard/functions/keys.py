"""Repeatable pseudo-random fractions from a key.

``randomSplit`` and ``rand`` depend on how rows are partitioned, so the same
input can split differently on another cluster. A hash of the key does not:
the first 8 hex digits of ``md5(seed + ':' + key)`` read as an integer below
2^32, divided by 2^32, give a fraction in [0, 1) that every engine computes
alike.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _text(parts) -> Column:
    cols = [p if isinstance(p, Column) else F.col(p) for p in parts]
    pieces = []
    for i, c in enumerate(cols):
        if i:
            pieces.append(F.lit(":"))
        pieces.append(c.cast("string"))
    return F.concat(*pieces)


def key_hash(*parts, seed: str = "11") -> Column:
    """Integer in [0, 2^32) from the MD5 of ``seed:part1:part2...``."""
    text = F.concat(F.lit(f"{seed}:"), _text(parts))
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint")


def key_fraction(*parts, seed: str = "11") -> Column:
    """Fraction in [0, 1) from the key hash, stable across partitionings."""
    return key_hash(*parts, seed=seed) / F.lit(4294967296.0)
