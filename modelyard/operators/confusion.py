"""Confusion matrices and the metrics derived from them.

All counts come from one aggregate, ``groupBy(run, label, prediction).count()``
with map-side partial aggregation; everything after it works on a table of
at most classes^2 rows per run. The classes of a run are the union of its
labels and predictions. Undefined precision, recall and F are 0.

* Macro F is the harmonic mean of macro precision and macro recall, not the
  mean of the per-class F1.
* Weighted metrics weight each class by its share of actual labels; a class
  seen only among predictions has weight 0.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from modelyard.functions import number_text, safe_ratio
from modelyard.operators.curves import f_beta
from modelyard.operators.scored import RUN, binary_rows, labelled_rows


def cell_counts(scored: DataFrame) -> DataFrame:
    """run_id, label, prediction, n over distinct labelled rows (non-zero cells only)."""
    return labelled_rows(scored).groupBy(RUN, "label", "prediction").agg(F.count(F.lit(1)).alias("n"))


def run_classes(cells: DataFrame) -> DataFrame:
    """run_id, class: the union of labels and predictions of each run."""
    return (cells.select(RUN, F.col("label").alias("class"))
            .union(cells.select(RUN, F.col("prediction").alias("class"))).distinct())


def confusion_matrix(scored: DataFrame) -> DataFrame:
    """run_id, label, prediction, n on the zero-filled grid of each run's classes."""
    cells = cell_counts(scored)
    classes = run_classes(cells)
    grid = classes.select(RUN, F.col("class").alias("label")).join(
        classes.select(RUN, F.col("class").alias("prediction")), RUN)
    return grid.join(cells, [RUN, "label", "prediction"], "left").select(
        RUN, "label", "prediction", F.coalesce("n", F.lit(0)).cast("long").alias("n"))


def per_label_metrics(scored: DataFrame) -> DataFrame:
    """run_id, label, tp, fp, fn, tn, precision, recall, f1: one-versus-rest per class."""
    cells = cell_counts(scored)
    classes = run_classes(cells)
    actual = cells.groupBy(RUN, F.col("label").alias("class")).agg(F.sum("n").alias("_actual"))
    predicted = cells.groupBy(RUN, F.col("prediction").alias("class")).agg(F.sum("n").alias("_pred"))
    diag = cells.where(F.col("label") == F.col("prediction")).select(
        RUN, F.col("label").alias("class"), F.col("n").alias("_tp"))
    rows = cells.groupBy(RUN).agg(F.sum("n").alias("_rows"))
    t = (classes.join(actual, [RUN, "class"], "left").join(predicted, [RUN, "class"], "left")
         .join(diag, [RUN, "class"], "left").join(rows, RUN, "left").fillna(0, ["_actual", "_pred", "_tp"]))
    tp, fp, fn = F.col("_tp"), F.col("_pred") - F.col("_tp"), F.col("_actual") - F.col("_tp")
    tn = F.col("_rows") - tp - fp - fn
    p, r = safe_ratio(tp, tp + fp), safe_ratio(tp, tp + fn)
    return t.select(RUN, F.col("class").alias("label"), tp.cast("long").alias("tp"), fp.cast("long").alias("fp"),
                    fn.cast("long").alias("fn"), tn.cast("long").alias("tn"), p.alias("precision"),
                    r.alias("recall"), f_beta(p, r, 1.0).alias("f1"),
                    F.col("_actual").cast("long").alias("actual"), F.col("_rows").cast("long").alias("rows"))


def _summary(scored: DataFrame) -> DataFrame:
    m = per_label_metrics(scored)
    weight = safe_ratio("actual", "rows")
    s = m.groupBy(RUN).agg(
        F.first("rows").alias("rows"), F.count(F.lit(1)).cast("int").alias("classes"),
        F.sum("tp").alias("_tp"), F.sum("fp").alias("_fp"), F.sum("fn").alias("_fn"),
        F.avg("precision").alias("macro_precision"), F.avg("recall").alias("macro_recall"),
        F.sum(weight * F.col("f1")).alias("weighted_f1"),
        F.sum(weight * F.col("precision")).alias("weighted_precision"),
        F.sum(weight * F.col("recall")).alias("weighted_recall"))
    micro_p = safe_ratio("_tp", F.col("_tp") + F.col("_fp"))
    micro_r = safe_ratio("_tp", F.col("_tp") + F.col("_fn"))
    return s.select("*", micro_p.alias("micro_precision"), micro_r.alias("micro_recall"),
                    f_beta(micro_p, micro_r, 1.0).alias("micro_f"),
                    f_beta(F.col("macro_precision"), F.col("macro_recall"), 1.0).alias("macro_f"),
                    safe_ratio("_tp", "rows").alias("accuracy"))


def micro_averages(scored: DataFrame) -> DataFrame:
    """run_id, precision, recall, f from summed one-versus-rest counts."""
    return _summary(scored).select(RUN, F.col("micro_precision").alias("precision"),
                                   F.col("micro_recall").alias("recall"), F.col("micro_f").alias("f"))


def macro_averages(scored: DataFrame) -> DataFrame:
    """run_id, precision, recall (unweighted class means) and f, their harmonic mean."""
    return _summary(scored).select(RUN, F.col("macro_precision").alias("precision"),
                                   F.col("macro_recall").alias("recall"), F.col("macro_f").alias("f"))


def multiclass_report(scored: DataFrame) -> DataFrame:
    """One row per run: rows, classes, accuracy, micro F, macro averages and weighted F1."""
    return _summary(scored).select(RUN, F.col("rows").cast("long"), "classes", "accuracy", "micro_f",
                                   "macro_precision", "macro_recall", "macro_f", "weighted_f1")


def accuracy_error(scored: DataFrame) -> DataFrame:
    """run_id, rows, accuracy, error: the share of right and wrong predictions."""
    rows = labelled_rows(scored)
    agg = rows.groupBy(RUN).agg(F.count(F.lit(1)).alias("rows"),
                                F.sum((F.col("label") == F.col("prediction")).cast("long")).alias("_right"))
    acc = safe_ratio("_right", "rows")
    return agg.select(RUN, F.col("rows").cast("long"), acc.alias("accuracy"), (1.0 - acc).alias("error"))


def binary_confusion(scored: DataFrame) -> DataFrame:
    """run_id, tp, fp, fn, tn of binary runs; label 1 and prediction 1 are positive."""
    rows = binary_rows(scored).where(F.col("label").isNotNull() & F.col("prediction").isNotNull())
    actual = F.col("label").cast("double") == 1.0
    pred = F.col("prediction").cast("double") == 1.0

    def count_if(c):
        return F.sum(c.cast("long"))
    return rows.groupBy(RUN).agg(count_if(actual & pred).alias("tp"), count_if(~actual & pred).alias("fp"),
                                 count_if(actual & ~pred).alias("fn"), count_if(~actual & ~pred).alias("tn"))


def binary_summary(scored: DataFrame) -> DataFrame:
    """run_id, precision, recall, accuracy of binary runs from their 2x2 counts."""
    c = binary_confusion(scored)
    total = F.col("tp") + F.col("fp") + F.col("fn") + F.col("tn")
    return c.select(RUN, safe_ratio("tp", F.col("tp") + F.col("fp")).alias("precision"),
                    safe_ratio("tp", F.col("tp") + F.col("fn")).alias("recall"),
                    safe_ratio(F.col("tp") + F.col("tn"), total).alias("accuracy"))


def confusion_report(scored: DataFrame) -> DataFrame:
    """Per run, the matrix as text lines: rowid 1 is 'label,' + classes, then one line per actual class.

    Classes are ascending, except that a two-class run containing 1 lists 1
    first, so its lines read (TP, FN) and (FP, TN).
    """
    m = confusion_matrix(scored)
    classes = m.select(RUN, F.col("label").alias("class")).distinct()
    info = classes.groupBy(RUN).agg(F.count(F.lit(1)).alias("_k"),
                                    F.max((F.col("class") == 1.0).cast("int")).alias("_has1"))
    one_first = (F.col("_k") == 2) & (F.col("_has1") == 1)

    def order_key(c):
        return F.when(one_first & (F.col(c) == 1.0), F.lit(float("-inf"))).otherwise(F.col(c))

    m = m.join(info, RUN).withColumn("_lk", order_key("label")).withColumn("_pk", order_key("prediction"))
    lines = m.groupBy(RUN, "label", "_lk").agg(
        F.array_sort(F.collect_list(F.struct(F.col("_pk"), F.col("n").cast("string").alias("t")))).alias("_cells"))
    counts_text = F.array_join(F.transform("_cells", lambda c: c["t"]), ",")
    lines = lines.select(RUN, "_lk", F.concat_ws(",", number_text("label"), counts_text).alias("text"))
    header = m.select(RUN, "prediction", "_pk").distinct().groupBy(RUN).agg(
        F.array_sort(F.collect_list(F.struct(F.col("_pk"), number_text("prediction").alias("t")))).alias("_cells"))
    header = header.select(RUN, F.concat(F.lit("label,"), F.array_join(
        F.transform("_cells", lambda c: c["t"]), ",")).alias("row_values"), F.lit(1).alias("rowid"))
    from pyspark.sql import Window
    body = lines.select(RUN, (F.row_number().over(Window.partitionBy(RUN).orderBy("_lk")) + 1).alias("rowid"),
                        F.col("text").alias("row_values"))
    return header.select(RUN, F.col("rowid").cast("int"), "row_values").unionByName(
        body.select(RUN, F.col("rowid").cast("int"), "row_values"))


def named_metric(scored: DataFrame) -> DataFrame:
    """run_id, metric, value: both areas for binary runs; accuracy and weighted
    f1, precision and recall for the others."""
    from modelyard.operators.curves import curve_areas
    from modelyard.operators.scored import binary_run_ids
    areas = curve_areas(scored)
    binary = areas.select(RUN, F.explode(F.array(
        F.struct(F.lit("areaUnderROC").alias("metric"), F.col("area_under_roc").alias("value")),
        F.struct(F.lit("areaUnderPR").alias("metric"), F.col("area_under_pr").alias("value")))).alias("m"))
    s = _summary(scored).join(binary_run_ids(scored), RUN, "left_anti")
    multi = s.select(RUN, F.explode(F.array(
        F.struct(F.lit("accuracy").alias("metric"), F.col("accuracy").alias("value")),
        F.struct(F.lit("f1").alias("metric"), F.col("weighted_f1").alias("value")),
        F.struct(F.lit("weightedPrecision").alias("metric"), F.col("weighted_precision").alias("value")),
        F.struct(F.lit("weightedRecall").alias("metric"), F.col("weighted_recall").alias("value")))).alias("m"))
    return binary.unionByName(multi).select(RUN, F.col("m.metric").alias("metric"),
                                            F.col("m.value").cast("double").alias("value"))
