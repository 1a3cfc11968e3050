"""Results without reference SQL, checked against MLlib evaluators or a plain Python version."""

from __future__ import annotations

import math
import os
import re

import pandas as pd
from pyspark.ml.evaluation import BinaryClassificationEvaluator, MulticlassClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from modelyard.operators import scored as S
from modelyard.plans import classification, evaluation, profiling


def test_named_metric_matches_mllib(spark, sf001):
    rows = S.labelled_rows(spark.read.parquet(os.path.join(sf001, "scored_rows.parquet")))
    got = {(r["run_id"], r["metric"]): r["value"] for r in evaluation.named_metric(spark, sf001).collect()}
    binary = {r["run_id"] for r in S.binary_run_ids(spark.read.parquet(os.path.join(sf001, "scored_rows.parquet")))
              .collect()}
    for run in {k[0] for k in got}:
        part = rows.where(F.col("run_id") == run)
        if run in binary:
            curve = part.where(F.col("probability").isNotNull() & ~F.isnan(F.get("probability", 1)))
            curve = curve.select((F.col("label") == 1).cast("double").alias("label"),
                                 array_to_vector("probability").alias("raw"))
            for metric in ("areaUnderROC", "areaUnderPR"):
                ev = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="raw", metricName=metric,
                                                   numBins=0)
                assert abs(ev.evaluate(curve) - got[(run, metric)]) < 1e-9, (run, metric)
        else:
            for metric in ("accuracy", "f1", "weightedPrecision", "weightedRecall"):
                ev = MulticlassClassificationEvaluator(labelCol="label", predictionCol="prediction", metricName=metric)
                assert abs(ev.evaluate(part) - got[(run, metric)]) < 1e-9, (run, metric)


def _parse_line(line):
    t = line.strip()
    if not t or t.startswith("#"):
        return "skip"
    tok = re.split(" +", t)
    number = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"
    if not re.fullmatch(number, tok[0]):
        return None
    idx, val, prev = [], [], 0
    for x in tok[1:]:
        if not re.fullmatch(r"[+-]?[0-9]+:" + number, x):
            return None
        i, v = x.split(":")
        i = int(i)
        if i < 1 or i <= prev:
            return None
        prev = i
        idx.append(i - 1)
        val.append(float(v))
    return float(tok[0]), idx, val


def test_svm_points_match_a_plain_parser(spark, sf001):
    lines = pd.read_parquet(os.path.join(sf001, "svm_lines.parquet"))
    want = {}
    for pid, line in zip(lines["point_id"], lines["line"]):
        p = _parse_line(line)
        if p not in ("skip", None):
            want[int(pid)] = p
    size = max((max(i) + 1 for _, i, _ in want.values() if i), default=0)
    got = classification.svm_points(spark, sf001).collect()
    assert len(got) == len(want)
    for r in got:
        label, idx, val = want[r["point_id"]]
        assert r["label"] == label and list(r["indices"]) == idx and list(r["values"]) == val and r["size"] == size


def test_approx_quartiles_are_within_rank_bound(spark, sf001):
    credit = pd.read_parquet(os.path.join(sf001, "credit_accounts.parquet"))
    credit["education"] = credit["education"].astype("object")
    got = profiling.approx_group_quartiles(spark, sf001).collect()
    assert got
    for r in got:
        key = r["education"]
        vals = credit.loc[credit["education"].isna() if key is None else credit["education"] == key, "limit_bal"]
        vals = sorted(v for v in vals if not math.isnan(v))
        n = len(vals)
        target = max(1, math.ceil(r["p"] * n))
        ranks = [i + 1 for i, v in enumerate(vals) if v == r["value"]]
        assert ranks and min(abs(k - target) for k in ranks) <= max(1, 0.01 * n)
    by_group = {}
    for r in got:
        by_group.setdefault(r["education"], []).append((r["p"], r["value"]))
    for lst in by_group.values():
        lst.sort()
        assert [v for _, v in lst] == sorted(v for _, v in lst)


def test_row_maps_render_numbers_as_text(spark, sf001):
    rows = profiling.credit_row_maps(spark, sf001).collect()
    credit = pd.read_parquet(os.path.join(sf001, "credit_accounts.parquet"))
    first = credit.iloc[0]
    r = [x for x in rows if x["id"] == int(first["id"])][0]["attrs"]
    assert set(r) == {"limit_bal", "education", "marriage", "age"}
    assert r["limit_bal"] == repr(float(first["limit_bal"])) and r["age"] == str(int(first["age"]))
    assert any(x["attrs"]["limit_bal"] is None or "." in x["attrs"]["limit_bal"] for x in rows)
