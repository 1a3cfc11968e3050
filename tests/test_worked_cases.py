"""Small worked cases with known answers, built in the test."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from modelyard.operators import confusion, curves, gate, lift, profile, ranking

SCORED = "run_id string, row_id long, label int, prediction double, probability array<double>"


def approx(x, y, tol=1e-6):
    return x is not None and abs(x - y) <= tol


def binary_scored(spark, pairs, run="r"):
    rows = [(run, i, lab, 1.0 if s >= 0.5 else 0.0, [1 - s, s]) for i, (s, lab) in enumerate(pairs)]
    return spark.createDataFrame(rows, SCORED)


def test_ranking_metrics_worked_case(spark):
    lists = [(1, it, r + 1) for r, it in enumerate([1, 2, 3, 4, 5])]
    lists += [(2, it, r + 1) for r, it in enumerate([2, 1])]
    lists += [(3, it, r + 1) for r, it in enumerate([1, 2, 3])]
    rel = [(1, i) for i in (1, 3, 5, 9)] + [(2, 1), (2, 7)]
    out = ranking.ranking_metrics(spark.createDataFrame(lists, "user_id long, item_id long, rank int"),
                                  spark.createDataFrame(rel, "user_id long, item_id long"))
    got = {(r["metric"], r["k"]): r["value"] for r in out.collect()}
    want = {("precision", 1): 0.333333, ("precision", 3): 0.333333, ("precision", 5): 0.266667,
            ("ndcg", 1): 0.333333, ("ndcg", 3): 0.363590, ("ndcg", 5): 0.374481, ("map", None): 0.272222}
    assert set(got) == set(want)
    for k, v in want.items():
        assert approx(got[k], v), (k, got[k], v)


def test_regression_metrics_worked_case(spark):
    df = spark.createDataFrame([(2.0, 1.0), (2.0, 2.0), (4.0, 3.0), (6.0, 4.0)], "prediction double, rating double")
    r = ranking.error_metrics(df).first()
    assert approx(r["rmse"], 1.224745) and approx(r["r2"], -0.2) and r["n"] == 4


CURVE_CASE = [(.9, 1), (.9, 0), (.8, 1), (.6, 1), (.4, 0), (.3, 1), (.2, 0), (.1, 0)]


def test_roc_points_and_areas(spark):
    s = binary_scored(spark, CURVE_CASE)
    pts = [(r["fpr"], r["tpr"]) for r in curves.roc_points(s).orderBy("point").collect()]
    want = [(0, 0), (.25, .25), (.25, .5), (.25, .75), (.5, .75), (.5, 1), (.75, 1), (1, 1), (1, 1)]
    assert len(pts) == len(want)
    for (a, b), (c, d) in zip(pts, want):
        assert approx(a, c) and approx(b, d)
    areas = curves.curve_areas(s).first()
    assert approx(areas["area_under_roc"], 0.71875)
    assert approx(areas["area_under_pr"], 0.60625)


def test_pr_starts_at_first_precision_and_f_half(spark):
    s = binary_scored(spark, CURVE_CASE)
    first = curves.pr_points(s).orderBy("point").first()
    assert first["recall"] == 0.0 and approx(first["precision"], 0.5)
    f = {round(r["threshold"], 2): r["f05"] for r in curves.threshold_metrics(s).collect()}
    assert approx(f[0.9], 0.416667) and approx(f[0.6], 0.75)


def test_threshold_counts_laws(spark):
    s = binary_scored(spark, CURVE_CASE)
    rows = curves.threshold_counts(s).orderBy(F.col("threshold").desc()).collect()
    tps = [r["tp"] for r in rows]
    assert tps == sorted(tps)
    assert rows[-1]["tp"] == rows[-1]["p"] == 4 and rows[-1]["fp"] == rows[-1]["n"] == 4


CONFUSION = [(0, 0)] * 3 + [(0, 1)] * 2 + [(1, 1)] * 2 + [(2, 0), (2, 1), (2, 2)]


def _multi(spark):
    rows = [("m", i, a, float(p), [0.2, 0.3, 0.5]) for i, (a, p) in enumerate(CONFUSION)]
    return spark.createDataFrame(rows, SCORED)


def test_confusion_and_averages(spark):
    s = _multi(spark)
    m = {(r["label"], r["prediction"]): r["n"] for r in confusion.confusion_matrix(s).collect()}
    assert m[(0.0, 0.0)] == 3 and m[(0.0, 1.0)] == 2 and m[(0.0, 2.0)] == 0 and m[(2.0, 2.0)] == 1
    assert sum(m.values()) == len(CONFUSION)
    per = {r["label"]: r for r in confusion.per_label_metrics(s).collect()}
    assert (per[0.0]["tp"], per[0.0]["fp"], per[0.0]["fn"], per[0.0]["tn"]) == (3, 1, 2, 4)
    assert (per[1.0]["tp"], per[1.0]["fp"], per[1.0]["fn"], per[1.0]["tn"]) == (2, 3, 0, 5)
    assert approx(per[2.0]["recall"], 0.333333) and per[2.0]["precision"] == 1.0
    rep = confusion.multiclass_report(s).first()
    assert approx(rep["accuracy"], 0.6) and approx(rep["micro_f"], 0.6)
    assert approx(rep["macro_precision"], 0.716667) and approx(rep["macro_recall"], 0.644444)
    assert approx(rep["macro_f"], 0.678639) and approx(rep["weighted_f1"], 0.597619)


def test_binary_report_puts_positive_first(spark):
    s = binary_scored(spark, CURVE_CASE)
    lines = [r["row_values"] for r in confusion.confusion_report(s).orderBy("rowid").collect()]
    assert lines[0] == "label,1,0"
    assert lines[1].startswith("1,") and lines[2].startswith("0,")


BOXES = {1: list(range(1, 9)) + [100], 2: list(range(1, 9)) + [13], 3: [5] * 6, 4: [1, 2, 3, 4, 5]}


def _boxes(spark):
    rows = [(g, v) for g, vs in BOXES.items() for v in vs] + [(None, 7)] * 8 + [(1, None)]
    return spark.createDataFrame(rows, "g long, v long")


def test_boxplot_worked_cases(spark):
    got = {r["g"]: r for r in profile.boxplot(_boxes(spark), ["g"], "v").collect()}
    assert set(got) == {1, 2, 3}
    assert [got[1][c] for c in ("low", "q1", "median", "q3", "high")] == [1, 3, 5, 7, 8]
    assert [got[2][c] for c in ("low", "q1", "median", "q3", "high")] == [1, 3, 5, 7, 8]
    assert [got[3][c] for c in ("low", "q1", "median", "q3", "high")] == [None, 5, 5, 5, None]


def test_outliers_are_strictly_beyond_fences(spark):
    out = profile.iqr_outliers(_boxes(spark), ["g"], "v").collect()
    assert [(r["g"], r["v"], r["side"]) for r in out] == [(1, 100, "high")]


def test_global_boxplot_needs_more_than_five_values(spark):
    few = spark.createDataFrame([(float(i),) for i in range(5)], "v double")
    assert profile.boxplot(few, [], "v").count() == 0
    many = spark.createDataFrame([(float(i),) for i in list(range(1, 9)) + [100]], "v double")
    r = many.transform(lambda d: profile.boxplot(d, [], "v")).first()
    assert (r["low"], r["q1"], r["median"], r["q3"], r["high"]) == (1, 3, 5, 7, 8)


def test_gain_and_lift_worked_case(spark):
    tps = [30, 20, 15, 10, 8, 6, 5, 3, 2, 1]
    rows, i = [], 0
    for decile, tp in enumerate(tps):
        for j in range(100):
            score = 1.0 - (decile * 100 + j) / 1000.0
            hit = j < tp
            rows.append(("g", i, 1 if hit else 0, 1.0 if hit else 0.0, [1 - score, score]))
            i += 1
    s = spark.createDataFrame(rows, SCORED)
    t = {r["bucket"]: r for r in lift.class_gain_lift(s).where("class = 1").collect()}
    gains = [t[k]["gain"] for k in range(1, 11)]
    lifts = [t[k]["lift"] for k in range(1, 11)]
    assert [round(g, 6) for g in gains] == [30, 50, 65, 75, 83, 89, 94, 97, 99, 100]
    want = [3, 2.5, 2.166667, 1.875, 1.66, 1.483333, 1.342857, 1.2125, 1.1, 1]
    assert all(approx(a, b) for a, b in zip(lifts, want))


def test_deciles_follow_ntile_for_every_size(spark):
    for n in [1, 2, 9, 10, 11, 19, 23, 37]:
        rows = [("t", i, 1, 1.0, [0.5, (i % 7) / 7.0]) for i in range(n)]
        s = spark.createDataFrame(rows, SCORED)
        cp = lift.class_probabilities(s).where("class = 1")
        from modelyard.operators.ordered import asc, desc, ntile_of_position, position_in_group
        ours = position_in_group(cp, ["run_id"], [desc("p"), asc("row_id")], "pos", "size").withColumn(
            "tile", ntile_of_position(F.col("pos"), F.col("size"), 10))
        from pyspark.sql import Window
        ref = cp.withColumn("ref", F.ntile(10).over(Window.partitionBy("run_id").orderBy(F.desc("p"), "row_id")))
        joined = ours.join(ref.select("row_id", "ref"), "row_id")
        assert joined.where("tile != ref").count() == 0


def test_response_table_worked_case(spark):
    counts = [("r", 1, 1.0, 45), ("r", 2, 1.0, 30)] + [("r", b, 1.0, 10) for b in range(3, 11)]
    counts += [("r", b, 0.0, 85) for b in range(1, 11)]
    df = spark.createDataFrame(counts, "run_id string, bucket int, prediction double, n long")
    t = lift.response_table_from_counts(df).where("prediction = 1.0").orderBy("k").collect()
    assert (t[0]["population"], t[1]["population"]) == (100, 200)
    assert (t[0]["baseline"], t[1]["baseline"]) == (10, 20)
    assert approx(t[0]["gain"], 4.5) and approx(t[1]["gain"], 3.75)
    assert approx(t[0]["lift"], 0.45) and approx(t[1]["lift"], 0.3)


GATE = [(None, 0.75, True), (None, 0.625, False), (0.5, 0.625, True), (0.5, 0.5625, False),
        (0.0, 0.125, True), (0.0, 0.0, False), (0.5, float("nan"), False), (None, float("nan"), False)]


def test_gate_rule_worked_cases(spark):
    df = spark.createDataFrame([(p, v, want) for p, v, want in GATE], "previous double, value double, want boolean")
    decided = df.select("want", gate.decide(F.col("value"), F.col("previous"), F.lit(0.75), F.lit(25.0),
                                            F.lit("accuracy"), F.lit(True)).alias("got"))
    for r in decided.collect():
        assert r["got"] == r["want"]


def test_gate_without_name_accepts_and_unknown_name_is_undecided(spark):
    df = spark.createDataFrame([(1,)], "x int")
    r = df.select(gate.decide(F.lit(0.1), F.lit(0.9), F.lit(0.75), F.lit(25.0), F.lit(None).cast("string"),
                              F.lit(False)).alias("a"),
                  gate.decide(F.lit(0.1), F.lit(0.9), F.lit(0.75), F.lit(25.0), F.lit("f1weighted"),
                              F.lit(False)).alias("b")).first()
    assert r["a"] is True and r["b"] is None


@pytest.mark.parametrize("value,expect", [(float("nan"), True), (7.0, False)])
def test_clamp_guards_null_and_nan(spark, value, expect):
    from modelyard.functions import clamp
    r = spark.createDataFrame([(value,)], "x double").select(clamp("x", 1, 5).alias("c")).first()
    assert (r["c"] is None) == expect
    if not expect:
        assert r["c"] == 5.0 and not math.isnan(r["c"])
