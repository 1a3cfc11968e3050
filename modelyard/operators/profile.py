"""Profiling: value counts, distinct values, extremes, quantiles and box plots.

Exact quantiles use the value at rank max(1, ceil(p * n)) of the ascending
values, without interpolation. Rows are first counted per (group, value) --
a map-side partial aggregate, so a value repeated a billion times becomes one
row -- and running counts over the distinct values come from
``ordered.running_sums``. Nothing holds a group's values in one task, unlike
``percentile_disc``.

Box plots: iqr = q3 - q1, fences q1 - 1.5 iqr and q3 + 1.5 iqr; the whiskers
are the extreme values strictly inside the fences (both null when iqr = 0),
and a value on a fence is neither whisker nor outlier. Only groups with more
than ``min_rows`` values are summarised; null groups and null values are left
out.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from modelyard.operators.ordered import asc, running_sums

QUARTILES = (0.25, 0.5, 0.75)


def value_counts(df: DataFrame, col: str, name: str = "n") -> DataFrame:
    """One row per distinct value of ``col`` (null included) with its row count."""
    return df.groupBy(col).agg(F.count(F.lit(1)).alias(name))


def distinct_values(df: DataFrame, col: str) -> DataFrame:
    """Distinct values (null counted as one value) and, on every row, how many there are.

    The count is a single number computed by one aggregate and attached as a
    literal, so no window or join spans the distinct values.
    """
    values = df.select(col).distinct()
    n = values.count()
    return values.withColumn("n_values", F.lit(n).cast("long"))


def crosstab(df: DataFrame, a: str, b: str, values=None) -> DataFrame:
    """Contingency table: one row per value of ``a``, one zero-filled count column per value of ``b``.

    The first column is named ``<a>_<b>``. Pivot values are the distinct
    values of ``b`` (fetched once, as Spark's pivot would) unless given, and
    are listed in ascending order; null values of ``b`` are left out.
    """
    from modelyard.functions import number_text
    numeric = not isinstance(df.schema[b].dataType, (T.StringType,))
    key = number_text(b) if numeric else F.col(b)
    staged = df.select(F.col(a).alias(f"{a}_{b}"), key.alias("_pivot"))
    if values is None:
        values = [r[0] for r in df.select(b).where(F.col(b).isNotNull()).distinct().orderBy(b).collect()]
    names = [str(v) for v in values]
    if numeric:
        names = [r[0] for r in df.sparkSession.createDataFrame([(float(v),) for v in values], "v double")
                 .select(number_text("v")).collect()]
    counts = staged.groupBy(f"{a}_{b}").pivot("_pivot", names).agg(F.count(F.lit(1)))
    # Names such as 2.5 are no paths into a struct, so they are quoted.
    cells = [F.coalesce(F.col("`" + n.replace("`", "``") + "`"), F.lit(0)).alias(n) for n in names]
    return counts.select(F.col(f"`{a}_{b}`"), *cells)


def group_min_max(df: DataFrame, group: str, value: str, lo=None, hi=None) -> DataFrame:
    """Per group (null is a group): n, min and max of ``value`` within [lo, hi]."""
    rows = df.where(F.col(value).isNotNull())
    if lo is not None:
        rows = rows.where(F.col(value) >= lo)
    if hi is not None:
        rows = rows.where(F.col(value) <= hi)
    return rows.groupBy(group).agg(F.count(F.lit(1)).alias("n"), F.min(value).alias(f"min_{value}"),
                                   F.max(value).alias(f"max_{value}"))


def _value_table(df: DataFrame, group_cols: Sequence[str], value: str) -> DataFrame:
    return df.groupBy(*group_cols, F.col(value).alias("_v")).agg(F.count(F.lit(1)).alias("_c"))


def _quartile_cols(probs):
    return {p: f"_q{int(round(p * 1000))}" for p in probs}


def exact_quantiles_by_group(df: DataFrame, group_cols: Sequence[str], value: str,
                             probs: Sequence[float] = QUARTILES, min_rows: int = 0,
                             keep_null_groups: bool = True) -> DataFrame:
    """Per group: n and the exact p-quantiles as columns ``_q250``, ``_q500``... (p * 1000).

    Null values are left out; groups with ``min_rows`` values or fewer are dropped.
    """
    group_cols = list(group_cols)
    rows = df.where(F.col(value).isNotNull())
    if not keep_null_groups:
        for g in group_cols:
            rows = rows.where(F.col(g).isNotNull())
    vt = _value_table(rows, group_cols, value)
    cum = running_sums(vt, group_cols, [asc("_v")], ["_c"], prefix="cum", total_prefix="tot")
    names = _quartile_cols(probs)
    aggs = [F.first("tot_c").alias("n")]
    for p, name in names.items():
        target = F.greatest(F.lit(1), F.ceil(F.lit(p) * F.col("tot_c")))
        aggs.append(F.min(F.when(F.col("cum_c") >= target, F.col("_v"))).alias(name))
    q = cum.groupBy(*group_cols).agg(*aggs) if group_cols else cum.agg(*aggs)
    return q.where(F.col("n") > min_rows)


def _fenced(q: DataFrame) -> DataFrame:
    iqr = F.col("_q750") - F.col("_q250")
    return q.withColumn("_lo_fence", F.col("_q250") - 1.5 * iqr).withColumn(
        "_hi_fence", F.col("_q750") + 1.5 * iqr).withColumn("_iqr", iqr)


def boxplot(df: DataFrame, group_cols: Sequence[str], value: str, min_rows: int = 5) -> DataFrame:
    """Per group: n, low, q1, median, q3, high (doubles), for groups of more than ``min_rows`` rows.

    With no group columns the quartiles are one row; they are fetched as
    literals and the whiskers come from one more aggregate, so no join is needed.
    """
    group_cols = list(group_cols)
    rows = df.where(F.col(value).isNotNull())
    for g in group_cols:
        rows = rows.where(F.col(g).isNotNull())
    vt = _value_table(rows, group_cols, value)
    q = _fenced(exact_quantiles_by_group(rows, group_cols, value, QUARTILES, min_rows))
    if not group_cols:
        return _global_boxplot(vt, q)
    joined = vt.join(q, group_cols, "inner")
    inside_low = F.col("_v") > F.col("_lo_fence")
    inside_high = F.col("_v") < F.col("_hi_fence")
    w = joined.groupBy(*group_cols).agg(F.min(F.when(inside_low, F.col("_v"))).alias("_low"),
                                        F.max(F.when(inside_high, F.col("_v"))).alias("_high"))
    out = q.join(w, group_cols, "inner")
    has_spread = F.col("_iqr") != 0
    return out.select(*group_cols, F.col("n").cast("long").alias("n"),
                      F.when(has_spread, F.col("_low")).cast("double").alias("low"),
                      F.col("_q250").cast("double").alias("q1"), F.col("_q500").cast("double").alias("median"),
                      F.col("_q750").cast("double").alias("q3"),
                      F.when(has_spread, F.col("_high")).cast("double").alias("high"))


def _global_boxplot(vt: DataFrame, q: DataFrame) -> DataFrame:
    found = q.collect()
    if not found:
        return vt.select(F.lit(None).cast("long").alias("n"), *[F.lit(None).cast("double").alias(c) for c in
                                                                ("low", "q1", "median", "q3", "high")]).limit(0)
    r = found[0]
    lo, hi, spread = float(r["_lo_fence"]), float(r["_hi_fence"]), float(r["_iqr"]) != 0
    w = vt.agg(F.min(F.when(F.col("_v") > F.lit(lo), F.col("_v"))).alias("_low"),
               F.max(F.when(F.col("_v") < F.lit(hi), F.col("_v"))).alias("_high"))
    return w.select(F.lit(int(r["n"])).cast("long").alias("n"),
                    (F.col("_low") if spread else F.lit(None)).cast("double").alias("low"),
                    F.lit(float(r["_q250"])).alias("q1"), F.lit(float(r["_q500"])).alias("median"),
                    F.lit(float(r["_q750"])).alias("q3"),
                    (F.col("_high") if spread else F.lit(None)).cast("double").alias("high"))


def iqr_outliers(df: DataFrame, group_cols: Sequence[str], value: str, min_rows: int = 5) -> DataFrame:
    """Input rows whose value lies strictly beyond a fence of its group, with ``side`` low or high."""
    group_cols = list(group_cols)
    rows = df.where(F.col(value).isNotNull())
    for g in group_cols:
        rows = rows.where(F.col(g).isNotNull())
    q = _fenced(exact_quantiles_by_group(rows, group_cols, value, QUARTILES, min_rows)).select(
        *group_cols, "_lo_fence", "_hi_fence")
    joined = rows.join(q, group_cols, "inner")
    side = F.when(F.col(value) < F.col("_lo_fence"), "low").when(F.col(value) > F.col("_hi_fence"), "high")
    return joined.withColumn("side", side).where(F.col("side").isNotNull()).drop("_lo_fence", "_hi_fence")


def exact_quantiles(df: DataFrame, value: str, probs: Sequence[float] = QUARTILES) -> DataFrame:
    """Rows (p, value): exact quantiles of a column over all non-null values; none when empty."""
    q = exact_quantiles_by_group(df, [], value, probs)
    names = _quartile_cols(probs)
    rows = [F.struct(F.lit(float(p)).alias("p"), F.col(name).cast("double").alias("value"))
            for p, name in names.items()]
    return q.select(F.explode(F.array(*rows)).alias("r")).select("r.p", "r.value")


def approx_quantiles_by_group(df: DataFrame, group: str, value: str, probs: Sequence[float] = QUARTILES,
                              accuracy: int = 10000) -> DataFrame:
    """Rows (group, p, value) from ``percentile_approx``: memory per group is bounded by
    ``accuracy`` and the rank error is at most n / accuracy."""
    rows = df.where(F.col(value).isNotNull())
    q = rows.groupBy(group).agg(F.percentile_approx(value, list(probs), accuracy).alias("_q"))
    return q.select(group, F.posexplode("_q").alias("_i", "value")).select(
        group, F.element_at(F.array(*[F.lit(float(p)) for p in probs]), F.col("_i") + 1).alias("p"),
        F.col("value").cast("double").alias("value"))
