"""Positions and running totals in a global order, without one task per group.

A window ``partitionBy(group).orderBy(x)`` sends a whole group to one task. A
group can hold a third of a table (one run, one class, one education code),
so these helpers cut every group into ranges of the sort order first:

1. a bottom-k sample of the sort keys -- the k rows with the smallest hash of
   their key, found by a bounded top-k (k rows per task, k on the driver;
   64 per range, at most 100,000) --
   gives ``n_ranges - 1`` boundary keys, one range for each shuffle partition.
   Because the order includes a unique
   tie-breaker, a hot group or a hot tie inside it is cut as well;
2. each row's range is found by a binary search (a fixed number of halving
   steps, each a column, over a literal array of boundaries), so it is a pure function of
   the row: every branch of the plan and every recomputation after a lost
   executor agrees on it, and the expression stays small for any range count;
3. a window over (group, range) numbers or sums rows inside one range only;
4. per (group, range) totals form a table of at most ``ranges + groups``
   rows; a short window turns them into offsets (and group totals), which
   are joined back on (group, range). Those keys are spread evenly, and
   adaptive execution broadcasts the small side after measuring it.

The order must be total inside a group (add a unique tie-breaker) so that
positions are deterministic. Sampling balances the ranges only; results are
exact whatever the sample.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

_RANGE, _KEY = "_range", "_range_key"
SAMPLE_PER_RANGE = 64
MAX_SAMPLE = 100_000


class Key:
    """One sort key: a column name and a direction (descending needs a numeric column)."""

    def __init__(self, name: str, ascending: bool = True):
        self.name = name
        self.ascending = ascending

    def sort(self) -> Column:
        c = F.col(self.name)
        return c.asc_nulls_first() if self.ascending else c.desc_nulls_last()


def asc(name: str) -> Key:
    return Key(name, True)


def desc(name: str) -> Key:
    return Key(name, False)


def _range_count(df: DataFrame, n_ranges: int | None) -> int:
    if n_ranges:
        return int(n_ranges)
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _key_fields(df: DataFrame, keys: Sequence[Key]):
    """Spark columns and Python functions that encode keys so that plain ascending
    struct comparison equals the requested order (nulls first when ascending,
    last when descending)."""
    fields, encoders = [], []
    for i, k in enumerate(keys):
        dtype = df.schema[k.name].dataType
        c = F.col(k.name)
        numeric = isinstance(dtype, T.NumericType)
        if not k.ascending and not numeric:
            raise ValueError(f"descending order needs a numeric column: {k.name}")
        null_rank = F.when(c.isNull(), 0 if k.ascending else 1).otherwise(0 if not k.ascending else 1)
        if numeric:
            # Spark orders NaN above every number: last when ascending, first when descending.
            x = c.cast("double")
            is_nan = F.coalesce(F.isnan(x), F.lit(False))
            nan_rank = F.when(is_nan, 1 if k.ascending else 0).otherwise(0 if k.ascending else 1)
            # Never null, as the boundaries are: else each comparison converts all of them to the row's type.
            value = F.coalesce(F.when(~is_nan, x if k.ascending else -x), F.lit(0.0))
        else:
            nan_rank = F.lit(0)
            value = F.coalesce(c.cast("string"), F.lit(""))
        fields += [null_rank.alias(f"n{i}"), nan_rank.alias(f"a{i}"), value.alias(f"v{i}")]

        def enc(v, numeric=numeric, ascending=k.ascending):
            if v is None:
                return (0 if ascending else 1, 0, 0.0 if numeric else "")
            if numeric:
                x = float(v)
                if math.isnan(x):
                    return (1 if ascending else 0, 1 if ascending else 0, 0.0)
                return (1 if ascending else 0, 0 if ascending else 1, (x if ascending else -x) + 0.0)
            return (1 if ascending else 0, 0, str(v))
        encoders.append((enc, numeric))
    return fields, encoders


def _literal_key(values, encoders) -> Column:
    parts = []
    for i, (v, (enc, numeric)) in enumerate(zip(values, encoders)):
        n, a, x = enc(v)
        parts.append(F.lit(n).alias(f"n{i}"))
        parts.append(F.lit(a).alias(f"a{i}"))
        parts.append((F.lit(float(x)) if numeric else F.lit(str(x))).alias(f"v{i}"))
    return F.struct(*parts)


def with_range(df: DataFrame, keys: Sequence[Key], n_ranges: int | None = None) -> DataFrame:
    """Add each row's range 0..n-1 of the order ``keys`` as ``_range``.

    Boundaries come from a bottom-k hash sample of the keys. Unless
    ``n_ranges`` fixes it, there are as many ranges as the session has shuffle
    partitions; adaptive execution merges small ones.
    """
    n = _range_count(df, n_ranges)
    if n <= 1:
        return df.withColumn(_RANGE, F.lit(0))
    names = [k.name for k in keys]
    k_sample = min(n * SAMPLE_PER_RANGE, MAX_SAMPLE)
    sample = (df.select(*names, F.xxhash64(*[F.col(c) for c in names]).alias("_h")).orderBy("_h", *names)
              .limit(k_sample).collect())
    sample = [r[:-1] for r in sample]
    fields, encoders = _key_fields(df, keys)
    encoded = sorted(sample, key=lambda r: tuple(x for (enc, _), v in zip(encoders, r) for x in enc(v)))
    if len(encoded) < 2:
        return df.withColumn(_RANGE, F.lit(0))
    step = len(encoded) / n
    bounds, seen = [], set()
    for i in range(1, n):
        row = encoded[min(int(i * step), len(encoded) - 1)]
        marker = tuple(x for (enc, _), v in zip(encoders, row) for x in enc(v))
        if marker not in seen:
            seen.add(marker)
            bounds.append(row)
    edges = F.array(*[_literal_key(b, encoders) for b in bounds])

    # The range is the number of boundaries below the key. Each halving step is a column of its own,
    # which Spark compiles; as one nested expression or a lambda the search costs many times as much.
    out = df.withColumns({_KEY: F.struct(*fields), _RANGE: F.lit(0)})
    for power in reversed(range(len(bounds).bit_length())):
        ahead = F.col(_RANGE) + (1 << power)
        below = (ahead <= len(bounds)) & (F.get(edges, ahead - 1) < F.col(_KEY))
        out = out.withColumn(_RANGE, F.when(below, ahead).otherwise(F.col(_RANGE)))
    return out.drop(_KEY)


def _join_null_safe(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Inner equi-join on ``keys`` where null keys match null keys."""
    renamed = right.select(*[F.col(c).alias(f"_r{c}") if c in keys else F.col(c) for c in right.columns])
    cond = [left[k].eqNullSafe(renamed[f"_r{k}"]) for k in keys]
    return left.join(renamed, cond, "inner").drop(*[f"_r{k}" for k in keys])


def position_in_group(df: DataFrame, group_cols: Sequence[str], order: Sequence[Key],
                      position_col: str = "position", size_col: str | None = None,
                      n_ranges: int | None = None) -> DataFrame:
    """Add the 1-based position of each row within its group, in ``order``.

    ``size_col``, when given, receives the number of rows of the row's group.
    """
    group_cols = list(group_cols)
    keys = [asc(c) for c in group_cols] + list(order)
    ranged = with_range(df, keys, n_ranges)
    local_w = Window.partitionBy(*group_cols, _RANGE).orderBy(*[k.sort() for k in order])
    local = ranged.withColumn("_local", F.row_number().over(local_w))

    totals = ranged.groupBy(*group_cols, _RANGE).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*group_cols).orderBy(_RANGE).rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.withColumn("_before", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    keep = [*group_cols, _RANGE, "_before"]
    if size_col:
        totals = totals.withColumn(size_col, F.sum("_n").over(Window.partitionBy(*group_cols)))
        keep.append(size_col)
    out = _join_null_safe(local, totals.select(*keep), [*group_cols, _RANGE])
    return out.withColumn(position_col, (F.col("_local") + F.col("_before")).cast("long")).drop(
        "_local", "_before", _RANGE)


def running_sums(df: DataFrame, group_cols: Sequence[str], order: Sequence[Key],
                 value_cols: Sequence[str], prefix: str = "cum_", total_prefix: str | None = None,
                 n_ranges: int | None = None) -> DataFrame:
    """Add inclusive running sums of ``value_cols`` within each group, in ``order``.

    ``cum_<v>`` is the sum of ``v`` over the rows up to and including this one.
    With ``total_prefix``, ``<total_prefix><v>`` carries the group's total.
    """
    group_cols = list(group_cols)
    keys = [asc(c) for c in group_cols] + list(order)
    ranged = with_range(df, keys, n_ranges)
    local_w = (Window.partitionBy(*group_cols, _RANGE).orderBy(*[k.sort() for k in order])
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    local = ranged.select("*", *[F.sum(v).over(local_w).alias(f"_loc_{v}") for v in value_cols])

    totals = ranged.groupBy(*group_cols, _RANGE).agg(*[F.sum(v).alias(f"_tot_{v}") for v in value_cols])
    before = Window.partitionBy(*group_cols).orderBy(_RANGE).rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*group_cols)
    cols = [*group_cols, _RANGE]
    for v in value_cols:
        cols.append(F.coalesce(F.sum(f"_tot_{v}").over(before), F.lit(0)).alias(f"_off_{v}"))
        if total_prefix:
            cols.append(F.sum(f"_tot_{v}").over(whole).alias(f"{total_prefix}{v}"))
    offsets = totals.select(*cols)
    out = _join_null_safe(local, offsets, [*group_cols, _RANGE])
    for v in value_cols:
        out = out.withColumn(f"{prefix}{v}", F.col(f"_loc_{v}") + F.col(f"_off_{v}"))
    return out.drop(_RANGE, *[f"_loc_{v}" for v in value_cols], *[f"_off_{v}" for v in value_cols])


def ntile_of_position(position: Column, size: Column, tiles: int = 10) -> Column:
    """Tile (1..tiles) of a 1-based position among ``size`` rows, equal to SQL ``ntile``.

    With q, m = divmod(size, tiles), the first m tiles hold q + 1 rows and the
    rest q rows.
    """
    q = F.floor(size / tiles)
    m = size - q * tiles
    head = m * (q + 1)
    return F.when(position <= head, F.floor((position - 1) / (q + 1)) + 1).otherwise(
        m + F.floor((position - 1 - head) / q) + 1).cast("int")
