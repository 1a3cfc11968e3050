"""Gain and lift tables.

Score deciles: for each run and class c, rows are ranked by probability[c]
descending, row_id ascending, and cut into ten tiles exactly as SQL
``ntile(10)``. Ranking uses ``ordered.position_in_group``, which splits a
(run, class) group -- and any large tie among forest scores -- over many
tasks. Per-tile counts are then a ten-row table per group, where the running
sums are cheap windows.

* gain = 100 * cumulative response / total response; lift = gain / (10 k);
  both null when the total response is 0.
* The response counts true positives (label = prediction = c) by default, or
  actual members of the class (label = c) with ``response='label'``.
* Random tenths come from a hash of the row id, not from ``randomSplit``, so
  they are repeatable on any partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from modelyard.functions import safe_ratio
from modelyard.operators.ordered import asc, desc, ntile_of_position, position_in_group
from modelyard.operators.scored import RUN, ROW, class_rows, distinct_rows, tenth_of

TILES = 10


def _tile_grid(groups: DataFrame, name: str = "bucket") -> DataFrame:
    return groups.select("*", F.explode(F.sequence(F.lit(1), F.lit(TILES))).alias(name))


def class_probabilities(scored: DataFrame) -> DataFrame:
    """One row per eligible row and class: run_id, row_id, class, p, label, prediction."""
    rows = class_rows(scored)
    return rows.select(RUN, ROW, "label", "prediction",
                       F.posexplode("probability").alias("class", "p")).withColumn("class", F.col("class").cast("int"))


def _gain_lift(counts: DataFrame, group_cols, order_col: str) -> DataFrame:
    w = Window.partitionBy(*group_cols).orderBy(order_col).rowsBetween(Window.unboundedPreceding, 0)
    total = F.sum("response").over(Window.partitionBy(*group_cols))
    out = counts.withColumn("_cum", F.sum("response").over(w)).withColumn("_total", total)
    gain = F.when(F.col("_total") > 0, 100.0 * F.col("_cum") / F.col("_total"))
    return out.withColumn("gain", gain).withColumn("lift", F.col("gain") / (10.0 * F.col(order_col))).drop(
        "_cum", "_total")


def class_gain_lift(scored: DataFrame, response: str = "prediction") -> DataFrame:
    """run_id, class, bucket (score decile 1..10), response, gain, lift."""
    cp = class_probabilities(scored)
    ranked = position_in_group(cp, [RUN, "class"], [desc("p"), asc(ROW)],
                               position_col="_pos", size_col="_size")
    ranked = ranked.withColumn("bucket", ntile_of_position(F.col("_pos"), F.col("_size"), TILES))
    hit = F.col("label").cast("double") == F.col("class").cast("double")
    if response == "prediction":
        hit = hit & (F.col("prediction") == F.col("class").cast("double"))
    counts = ranked.groupBy(RUN, "class", "bucket").agg(F.sum(hit.cast("long")).alias("response"))
    grid = _tile_grid(counts.select(RUN, "class").distinct())  # every class has rows in some decile
    filled = grid.join(counts, [RUN, "class", "bucket"], "left").withColumn(
        "response", F.coalesce("response", F.lit(0)).cast("long"))
    return _gain_lift(filled, [RUN, "class"], "bucket").select(
        RUN, "class", F.col("bucket").cast("int"), "response", "gain", "lift")


def lift_report(scored: DataFrame) -> DataFrame:
    """Per run and class: rows, true_positives, the ten gains in decile order, top_lift."""
    table = class_gain_lift(scored)
    rows = class_rows(scored).groupBy(RUN).agg(F.count(F.lit(1)).alias("rows"))
    per_class = table.groupBy(RUN, "class").agg(
        F.sum("response").alias("true_positives"),
        F.array_sort(F.collect_list(F.struct("bucket", "gain", "lift"))).alias("_t"))
    out = per_class.join(rows, RUN)
    return out.select(RUN, "class", F.col("rows").cast("long"), F.col("true_positives").cast("long"),
                      F.when(F.col("true_positives") > 0, F.transform("_t", lambda x: x["gain"])).alias("gains"),
                      F.when(F.col("true_positives") > 0, F.col("_t")[0]["lift"]).alias("top_lift"))


def bucket_true_positives(scored: DataFrame) -> DataFrame:
    """run_id, class, bucket (random tenth), tp: rows with label = prediction = class, zero-filled."""
    rows = class_rows(scored).withColumn("bucket", tenth_of(F.col(ROW)))
    classes = rows.select(RUN, F.posexplode("probability").alias("class", "_p")).select(
        RUN, F.col("class").cast("int")).distinct()
    hits = rows.where(F.col("label").cast("double") == F.col("prediction")).groupBy(
        RUN, F.col("prediction").cast("int").alias("class"), "bucket").agg(F.count(F.lit(1)).alias("tp"))
    grid = _tile_grid(classes)
    return grid.join(hits, [RUN, "class", "bucket"], "left").select(
        RUN, "class", F.col("bucket").cast("int"), F.coalesce("tp", F.lit(0)).cast("long").alias("tp"))


def random_tenth_gain_lift(scored: DataFrame) -> DataFrame:
    """run_id, class, k, bucket, response, gain, lift: tenths reordered by tp descending."""
    tp = bucket_true_positives(scored).withColumnRenamed("tp", "response")
    order = Window.partitionBy(RUN, "class").orderBy(F.col("response").desc(), F.col("bucket").asc())
    ranked = tp.withColumn("k", F.row_number().over(order))
    return _gain_lift(ranked, [RUN, "class"], "k").select(
        RUN, "class", F.col("k").cast("int"), "bucket", "response", "gain", "lift")


def tenth_class_counts(scored: DataFrame) -> DataFrame:
    """run_id, bucket, prediction, n: the counts of the classes that each random tenth predicts."""
    rows = distinct_rows(scored).where(F.col("prediction").isNotNull()).select(
        RUN, F.col("prediction").cast("double").alias("prediction"), tenth_of(F.col(ROW)).cast("int").alias("bucket"))
    return rows.groupBy(RUN, "bucket", "prediction").agg(F.count(F.lit(1)).alias("n"))


def bucket_class_counts(scored: DataFrame) -> DataFrame:
    """run_id, bucket, prediction, n: predicted-class counts per random tenth, zero-filled."""
    counts = tenth_class_counts(scored)
    grid = _tile_grid(counts.select(RUN, "prediction").distinct())
    return grid.join(counts, [RUN, "bucket", "prediction"], "left").select(
        RUN, F.col("bucket").cast("int"), "prediction", F.coalesce("n", F.lit(0)).cast("long").alias("n"))


def response_table(scored: DataFrame) -> DataFrame:
    """Per run and predicted class, tenths ranked by count: population, baseline,
    cumulative, gain = cumulative / baseline and lift = count / B, with
    B = total div 10 and a zero denominator giving null."""
    return response_table_from_counts(bucket_class_counts(scored))


def response_table_from_counts(counts: DataFrame) -> DataFrame:
    """The response table from (run_id, bucket, prediction, n) counts of every tenth."""
    totals = counts.groupBy(RUN).agg(F.sum("n").alias("_total"))
    t = counts.join(totals, RUN).withColumn("_b", F.floor(F.col("_total") / 10).cast("long"))
    order = Window.partitionBy(RUN, "prediction").orderBy(F.col("n").desc(), F.col("bucket").asc())
    t = t.withColumn("k", F.row_number().over(order))
    t = t.withColumn("cumulative", F.sum("n").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    baseline = F.floor(F.col("_b") / 10).cast("long") * F.col("k")
    return t.select(RUN, "prediction", F.col("k").cast("int"), "bucket", F.col("n").alias("count"),
                    (F.col("_b") * F.col("k")).cast("long").alias("population"), baseline.alias("baseline"),
                    F.col("cumulative").cast("long"), safe_ratio("cumulative", baseline, None).alias("gain"),
                    safe_ratio("n", "_b", None).alias("lift"))


def probability_columns(scored: DataFrame, width: int = 5, col: str = "probability") -> DataFrame:
    """Split the vector into ``<col>_0 .. <col>_{width-1}``; missing entries are null."""
    others = [c for c in scored.columns if c != col]
    return scored.select(*others, *[F.get(F.col(col), i).cast("double").alias(f"{col}_{i}") for i in range(width)])
