"""Threshold counts, ROC and precision-recall curves, areas and threshold metrics.

Every curve derives from one table with a row per run and distinct score t:
``tp`` and ``fp`` count rows scoring >= t. Rows are first grouped by score
(map-side partial aggregation), then running sums in descending score order
come from the range-split prefix sums of ``ordered.running_sums``, so no run
is ever funnelled through one task. The previous curve point of a threshold is
its running total minus its own counts, so areas need no ``lag``.

* ROC: (0, 0), then (fp/N, tp/P) by t descending, then (1, 1) always.
* PR: (0, precision of the first point), then (tp/P, tp/(tp+fp)).
* Areas use the trapezoid rule; the PR area is not average precision.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from modelyard.functions import safe_ratio
from modelyard.operators.ordered import desc, running_sums
from modelyard.operators.scored import RUN, curve_rows


def threshold_table(rows: DataFrame) -> DataFrame:
    """From (run_id, score, positive) rows: one row per run and distinct score.

    Columns: run_id, threshold, tp_at, fp_at (rows at exactly t), tp, fp (rows
    at >= t), p, n (run totals), point (1-based position, t descending) and
    points (distinct thresholds of the run).
    """
    per_score = rows.groupBy(RUN, F.col("score").alias("threshold")).agg(
        F.sum(F.col("positive").cast("long")).alias("tp_at"),
        F.sum((~F.col("positive")).cast("long")).alias("fp_at"),
        F.lit(1).cast("long").alias("one"))
    cum = running_sums(per_score, [RUN], [desc("threshold")], ["tp_at", "fp_at", "one"],
                       prefix="cum_", total_prefix="tot_")
    return cum.select(RUN, "threshold", "tp_at", "fp_at",
                      F.col("cum_tp_at").alias("tp"), F.col("cum_fp_at").alias("fp"),
                      F.col("tot_tp_at").alias("p"), F.col("tot_fp_at").alias("n"),
                      F.col("cum_one").alias("point"), F.col("tot_one").alias("points"))


def threshold_counts(scored: DataFrame, score: str = "probability") -> DataFrame:
    """run_id, threshold, tp, fp, p, n for every distinct score of every binary run."""
    return threshold_table(curve_rows(scored, score)).select(RUN, "threshold", "tp", "fp", "p", "n")


def roc_points(scored: DataFrame, score: str = "probability") -> DataFrame:
    """run_id, point, threshold, fpr, tpr: (0,0), one point per threshold, then (1,1)."""
    t = threshold_table(curve_rows(scored, score))
    inner = t.select(RUN, F.col("point").cast("int"), "threshold",
                     safe_ratio("fp", "n").alias("fpr"), safe_ratio("tp", "p").alias("tpr"))
    runs = t.where(F.col("point") == 1)
    first = runs.select(RUN, F.lit(0).alias("point"), F.lit(None).cast("double").alias("threshold"),
                        F.lit(0.0).alias("fpr"), F.lit(0.0).alias("tpr"))
    last = runs.select(RUN, (F.col("points") + 1).cast("int").alias("point"),
                       F.lit(None).cast("double").alias("threshold"), F.lit(1.0).alias("fpr"),
                       F.lit(1.0).alias("tpr"))
    return first.unionByName(inner).unionByName(last)


def pr_points(scored: DataFrame, score: str = "probability") -> DataFrame:
    """run_id, point, threshold, recall, precision: (0, first precision), then one per threshold."""
    t = threshold_table(curve_rows(scored, score))
    inner = t.select(RUN, F.col("point").cast("int"), "threshold", safe_ratio("tp", "p").alias("recall"),
                     safe_ratio("tp", F.col("tp") + F.col("fp")).alias("precision"))
    first = inner.where(F.col("point") == 1).select(
        RUN, F.lit(0).alias("point"), F.lit(None).cast("double").alias("threshold"),
        F.lit(0.0).alias("recall"), "precision")
    return first.unionByName(inner)


def _areas(t: DataFrame) -> DataFrame:
    tp0, fp0 = F.col("tp") - F.col("tp_at"), F.col("fp") - F.col("fp_at")
    fpr, tpr = safe_ratio("fp", "n"), safe_ratio("tp", "p")
    fpr0, tpr0 = safe_ratio(fp0, "n"), safe_ratio(tp0, "p")
    roc_seg = (fpr - fpr0) * (tpr + tpr0) / 2.0
    precision = safe_ratio("tp", F.col("tp") + F.col("fp"))
    prev_precision = F.when(F.col("point") == 1, precision).otherwise(safe_ratio(tp0, tp0 + fp0))
    pr_seg = (tpr - tpr0) * (precision + prev_precision) / 2.0
    last_x = F.when(F.col("n") > 0, 1.0).otherwise(0.0)
    last_y = F.when(F.col("p") > 0, 1.0).otherwise(0.0)
    closing = F.when(F.col("point") == F.col("points"), (1.0 - last_x) * (last_y + 1.0) / 2.0).otherwise(0.0)
    return t.groupBy(RUN).agg(
        (F.sum(roc_seg) + F.sum(closing)).alias("area_under_roc"), F.sum(pr_seg).alias("area_under_pr"),
        F.first("p").alias("positives"), F.first("n").alias("negatives"),
        F.first("points").alias("thresholds"),
        F.max(F.when(F.col("point") == 1, precision)).alias("top_precision"))


def curve_areas(scored: DataFrame, score: str = "probability") -> DataFrame:
    """run_id, area_under_roc, area_under_pr by trapezoids over the curves above."""
    return _areas(threshold_table(curve_rows(scored, score))).select(RUN, "area_under_roc", "area_under_pr")


def roc_report(scored: DataFrame) -> DataFrame:
    """Per binary run: rows, positives, negatives, thresholds, both areas, top_precision."""
    a = _areas(threshold_table(curve_rows(scored)))
    return a.select(RUN, (F.col("positives") + F.col("negatives")).alias("rows"), "positives", "negatives",
                    "thresholds", "area_under_roc", "area_under_pr", "top_precision")


def f_beta(precision, recall, beta: float):
    """(1 + b^2) p r / (b^2 p + r), 0 when p and r are both 0."""
    b2 = beta * beta
    den = F.lit(b2) * precision + recall
    return F.when(den == 0, 0.0).otherwise((1.0 + b2) * precision * recall / den)


def threshold_metrics(scored: DataFrame) -> DataFrame:
    """run_id, threshold, precision, recall, f1, f05 at every distinct threshold."""
    t = threshold_table(curve_rows(scored))
    p = safe_ratio("tp", F.col("tp") + F.col("fp"))
    r = safe_ratio("tp", "p")
    return t.select(RUN, "threshold", p.alias("precision"), r.alias("recall"),
                    f_beta(p, r, 1.0).alias("f1"), f_beta(p, r, 0.5).alias("f05"))


def areas_from_scores(rows: DataFrame) -> DataFrame:
    """Both areas for any (run_id, score, positive) table, e.g. a model's test rows."""
    return _areas(threshold_table(rows)).select(RUN, "area_under_roc", "area_under_pr", "positives", "negatives")
