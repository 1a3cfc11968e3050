"""Range-split positions and running sums equal single-window results, hot groups and ties included."""

from __future__ import annotations

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from modelyard.operators.ordered import asc, desc, position_in_group, running_sums


def _skewed(spark, n=3000, seed=7):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        g = "hot" if i % 3 else rnd.choice(["a", "b", None])
        score = 0.5 if i % 4 == 0 else round(rnd.random(), 2)
        rows.append((g, i, score, rnd.randint(0, 3)))
    return spark.createDataFrame(rows, "g string, id long, score double, w long")


def test_positions_equal_row_number(spark):
    df = _skewed(spark)
    ours = position_in_group(df, ["g"], [desc("score"), asc("id")], "pos", "size", n_ranges=16)
    w = Window.partitionBy("g").orderBy(F.desc("score"), F.asc("id"))
    ref = df.select("id", F.row_number().over(w).alias("rn"), F.count("*").over(Window.partitionBy("g")).alias("sz"))
    joined = ours.join(ref, "id")
    assert joined.count() == df.count()
    assert joined.where((F.col("pos") != F.col("rn")) | (F.col("size") != F.col("sz"))).count() == 0


def test_running_sums_equal_window(spark):
    base = _skewed(spark).groupBy("g", "score").agg(F.sum("w").alias("w"))
    ours = running_sums(base, ["g"], [desc("score")], ["w"], total_prefix="tot_", n_ranges=12)
    w = Window.partitionBy("g").orderBy(F.desc("score")).rowsBetween(Window.unboundedPreceding, 0)
    ref = base.select("g", "score", F.sum("w").over(w).alias("ref"),
                      F.sum("w").over(Window.partitionBy("g")).alias("ref_tot"))
    joined = ours.join(ref, [ours.g.eqNullSafe(ref.g), ours.score == ref.score])
    assert joined.count() == base.count()
    assert joined.where((F.col("cum_w") != F.col("ref")) | (F.col("tot_w") != F.col("ref_tot"))).count() == 0


def test_no_single_task_window_over_rows(spark):
    df = _skewed(spark)
    plan = position_in_group(df, ["g"], [desc("score"), asc("id")], "pos")._jdf.queryExecution().executedPlan()
    text = plan.toString()
    assert "_range" in text
    assert "PythonUDF" not in text and "ArrowEvalPython" not in text


def test_range_search_is_compiled_and_converts_no_boundaries(spark):
    df = _skewed(spark)
    plan = position_in_group(df, ["g"], [desc("score"), asc("id")], "pos", n_ranges=16)._jdf.queryExecution().executedPlan()
    text = plan.toString()
    assert "lambdafunction" not in text  # interpreted for each row
    assert "cast([[" not in text  # all boundaries converted for each row


def test_positions_with_nan_and_null_keys(spark):
    rows = [(i % 2, i, float("nan") if i % 7 == 0 else (None if i % 11 == 0 else float(i % 13))) for i in range(400)]
    df = spark.createDataFrame(rows, "g int, id long, x double")
    for order in ([asc("x"), asc("id")], [desc("x"), asc("id")]):
        ours = position_in_group(df, ["g"], order, "pos", n_ranges=9)
        w = Window.partitionBy("g").orderBy(*[k.sort() for k in order])
        ref = df.select("id", F.row_number().over(w).alias("rn"))
        joined = ours.join(ref, "id")
        assert joined.count() == 400 and joined.where(F.col("pos") != F.col("rn")).count() == 0
