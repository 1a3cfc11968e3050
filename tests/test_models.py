"""Fitted-model invariants: top-N lists, score bounds, reloads and classifier sanity."""

from __future__ import annotations

import os
import tempfile
from pathlib import Path

import numpy as np
import pytest
from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.ml.recommendation import ALS
from pyspark.sql import functions as F

from modelyard.sources import history, publications
from modelyard.operators import ratings as R
from modelyard.plans import classification, recommend, recommendation


@pytest.fixture(scope="module")
def planted(spark):
    """A seeded rank-3 preference matrix with a little noise, ids beyond 32 bits."""
    rng = np.random.default_rng(3)
    users, items = rng.normal(size=(40, 3)), rng.normal(size=(30, 3))
    rows = []
    for u in range(40):
        for i in range(30):
            if rng.random() < 0.6:
                rows.append((10_000_000_000 + u, 500 + i, float(3 + users[u] @ items[i] + rng.normal(0, 0.05))))
    return spark.createDataFrame(rows, "user_id long, item_id long, rating double")


@pytest.fixture(scope="module")
def model(planted):
    return recommend.fit_factor_model(planted, rank=5, max_iter=10, reg_param=0.01)


def test_top_n_is_the_factor_dot_product(model):
    users = {r["user_id"]: r["user_ix"] for r in model.users.collect()}
    items = {r["item_id"]: r["item_ix"] for r in model.items.collect()}
    uf = {r["id"]: np.array(r["features"]) for r in model.als.userFactors.collect()}
    itf = {r["id"]: np.array(r["features"]) for r in model.als.itemFactors.collect()}
    recs = recommend.recommend_items(model, n=5, bounds=(-1e9, 1e9)).collect()
    by_user = {}
    for r in recs:
        by_user.setdefault(r["user_id"], []).append((r["rank"], r["item_id"], r["score"]))
    assert len(by_user) == len(users)
    for u, lst in by_user.items():
        lst.sort()
        assert [x[0] for x in lst] == [1, 2, 3, 4, 5]
        scores = {i: float(uf[users[u]] @ itf[ix]) for i, ix in items.items()}
        best = sorted(scores.values(), reverse=True)[:5]
        assert np.allclose([x[2] for x in lst], best, atol=1e-4)


def test_scores_are_clamped_after_ranking(model):
    recs = recommend.recommend_users(model, n=7).collect()
    assert all(1.0 <= r["score"] <= 5.0 for r in recs)
    by_item = {}
    for r in recs:
        by_item.setdefault(r["item_id"], []).append((r["rank"], r["score"]))
    for lst in by_item.values():
        lst.sort()
        assert [s for _, s in lst] == sorted([s for _, s in lst], reverse=True)
        assert len(lst) == 7


def test_fit_beats_a_constant_predictor(model, planted):
    pred = recommend.predict_ratings(model, planted)
    from modelyard.operators.ranking import error_metrics
    r = error_metrics(pred).first()
    assert r["r2"] > 0.9 and r["n"] == planted.count()


def test_reloaded_model_predicts_the_same(spark, model, planted):
    path = os.path.join(tempfile.mkdtemp(prefix="modelyard-test-"), "m")
    model.save(path)
    again = recommend.FactorModel.load(spark, path)
    a = recommend.predict_ratings(model, planted.select("user_id", "item_id"))
    b = recommend.predict_ratings(again, planted.select("user_id", "item_id")).withColumnRenamed("prediction", "p2")
    j = a.join(b, ["user_id", "item_id"])
    assert j.where(F.col("prediction") != F.col("p2")).count() == 0


def test_user_job_lists_and_outputs(spark, sf0001):
    out = os.path.join(tempfile.mkdtemp(prefix="modelyard-test-"), "job")
    recs = recommendation.user_top_items(spark, sf0001, out)
    valid = R.normalize_ratings(spark.read.parquet(os.path.join(sf0001, "user_affinity.parquet")))
    n_items = valid.select("item_id").distinct().count()
    per_user = recs.groupBy("user_id").agg(F.count("*").alias("n"), F.countDistinct("item_id").alias("d"),
                                           F.max("rank").alias("m"))
    assert per_user.count() == valid.select("user_id").distinct().count()
    assert per_user.where((F.col("n") != min(25, n_items)) | (F.col("d") != F.col("n")) |
                          (F.col("m") != F.col("n"))).count() == 0
    out = publications.current_folder(spark, out)
    metrics = spark.read.parquet(os.path.join(out, "metrics"))
    assert {r["metric"] for r in metrics.collect()} == {"precision", "ndcg", "map", "rmse", "r2"}
    assert spark.read.parquet(os.path.join(out, "quarantine")).count() > 0
    assert spark.read.text(os.path.join(out, "counts")).count() == per_user.count()


def test_credit_forest_scores_are_probabilities(spark, sf001):
    s = classification.credit_forest_scores(spark, sf001).collect()
    assert s
    for r in s:
        assert abs(sum(r["probability"]) - 1.0) < 1e-9
        assert r["prediction"] == float(int(np.argmax(r["probability"])))


def test_logistic_model_ranks_better_than_chance(spark, sf001):
    r = classification.svm_logistic_roc(spark, sf001).first()
    assert r["test_rows"] > 0 and r["area_under_roc"] > 0.7


def test_forest_test_error_is_a_ratio(spark, sf001):
    r = classification.svm_forest_test_error(spark, sf001).first()
    assert r["test_rows"] > 0 and 0 <= r["test_error"] < 0.5
    assert r["errors"] == round(r["test_error"] * r["test_rows"])


def test_keyed_split_is_stable_under_repartitioning(spark, sf001):
    v = R.normalize_ratings(spark.read.parquet(os.path.join(sf001, "user_affinity.parquet")))
    a = R.keyed_split(v, ["user_id", "item_id"])
    b = R.keyed_split(v.repartition(13, "rating"), ["user_id", "item_id"])
    assert a.exceptAll(b).count() == 0
    sides = a.groupBy("user_id", "item_id").agg(F.countDistinct("split").alias("s"))
    assert sides.where("s > 1").count() == 0
    share = a.where("split = 'train'").count() / a.count()
    assert 0.6 < share < 0.8


def test_credit_job_from_csv_gates_and_records(spark, sf001, tmp_path):
    """Accepted without a metric name, on retry, and twice; rejected by an unreachable minimum."""
    csv, branch = str(tmp_path / "csv"), ("ann", "007", "b1")
    spark.read.parquet(os.path.join(sf001, "credit_accounts.parquet")).write.csv(csv, header=True)
    credit = classification.read_credit_csv(spark, csv)
    runs = spark.read.parquet(os.path.join(sf001, "run_metrics.parquet"))
    last = runs.agg(F.max("run_id")).first()[0]

    def run(metric, first_min, out="job", run_id=None):
        settings = spark.createDataFrame([(*branch, metric, first_min, -100.0, None)], "user_name string, pipeline_id string, "
                                         "branch_id string, metric_name string, first_min double, min_gain_pct double, "
                                         "updated_at timestamp").withColumn("updated_at", F.current_timestamp())
        rows = classification.credit_forest_job(spark, credit, runs, settings, str(tmp_path / out), branch, run_id).collect()
        assert rows and all(0.0 <= r["score"] <= 1.0 and r["prediction"] in (0.0, 1.0) for r in rows)
        past = tmp_path / out / "history"
        return sorted(r.run_id for r in spark.read.parquet(str(past)).collect()) if past.exists() else []

    assert run("AreaUnderROCData", 2.0, "strict") == []
    assert not list((tmp_path / "strict").glob("*/model"))
    assert run(None, 2.0) == [last + 1]
    assert run(None, 2.0, run_id=last + 1) == [last + 1]
    assert run("AreaUnderROCData", 2.0) == [last + 1, last + 2]  # no first run any more: compared with the one before
    record = spark.read.schema(history.HISTORY_SCHEMA).parquet(str(tmp_path / "job" / "history")).first()
    assert record.pipeline_id == "007" and 0 < record.area_under_roc <= 1


def test_forest_reports_follow_from_held_out_rows(spark, sf001):
    scores = classification.credit_forest_scores(spark, sf001).collect()
    n = lambda label, predicted: sum(r.label == label and r.prediction == predicted for r in scores)
    assert [tuple(r) for r in classification.forest_confusion_report(spark, sf001).orderBy("rowid").collect()] == [
        (1, "label,1,0"), (2, f"1,{n(1, 1)},{n(1, 0)}"), (3, f"0,{n(0, 1)},{n(0, 0)}")]
    report = classification.svm_forest_report(spark, sf001).first()
    error = classification.svm_forest_test_error(spark, sf001).first()
    assert report.rows == error.test_rows and abs(report.accuracy + error.test_error - 1) < 1e-9
    assert abs(report.micro_f - report.accuracy) < 1e-9


def test_all_accounts_are_scored_by_the_saved_forest(spark, odd_dir):
    credit = spark.read.parquet(os.path.join(odd_dir, "credit_accounts.parquet"))
    rows = {r.id: r for r in classification.score_all_accounts(spark, odd_dir).collect()}
    labels = {r.id: r.default_payment_next_month for r in credit.collect()}
    assert {i: r.label for i, r in rows.items()} == labels and None in labels.values()
    assert all(0.0 <= r.score <= 1.0 and r.prediction == float(r.score > 0.5) for r in rows.values())
    held_out = classification.credit_forest_scores(spark, odd_dir).collect()
    assert held_out and all(abs(rows[r.id].score - r.probability[1]) < 1e-12 for r in held_out)


def test_tuned_forest_is_kept_and_scores_held_out_accounts(spark, sf001, tmp_path):
    grid = {"max_bins": (32,), "max_depth": (1, 4), "impurity": ("gini",), "num_trees": (3,), "subsample": (1.0,)}
    rows = classification.tuned_forest_scores(spark, sf001, grid, str(tmp_path)).collect()
    held_out = {r.id: r.label for r in classification.credit_forest_scores(spark, sf001).collect()}
    assert {r.id: r.label for r in rows} == held_out and len(rows) == len(held_out)
    assert all(abs(sum(r.probability) - 1) < 1e-9 and r.prediction == float(r.probability[1] > r.probability[0]) for r in rows)
    run = Path(publications.current_folder(spark, str(tmp_path)))
    report = sorted(spark.read.parquet(str(run / "grid")).collect(), key=lambda r: r.max_depth)
    assert [r.max_depth for r in report] == [1, 4]
    best, = [r for r in report if r.best]
    assert best.mean_auc == max(r.mean_auc for r in report)
    model = RandomForestClassificationModel.load(str(run / "model"))
    assert model.getOrDefault("maxDepth") == best.max_depth


def test_relevance_of_held_out_ratings(spark, sf0001):
    rows = recommendation.relevance_predictions(spark, sf0001).collect()
    split = recommendation.keyed_rating_split(spark, sf0001).collect()
    users, items = ({r[side] for r in split if r.split == "train"} for side in ("user_id", "item_id"))
    want = [(r.user_id, r.item_id, float(r.rating > 2.5)) for r in split
            if r.split == "test" and r.user_id in users and r.item_id in items]
    assert sorted((r.user_id, r.item_id, r.relevant) for r in rows) == sorted(want)
    assert all(0.0 <= r.score <= 1.0 for r in rows)
    assert len({(r.user_id, r.item_id, r.score) for r in rows}) == len({(r.user_id, r.item_id) for r in rows})
    mean = lambda relevant: np.mean([r.score for r in rows if r.relevant == relevant])
    assert mean(1.0) > mean(0.0)


def test_als_cross_validation_reports_every_point_and_one_best(spark, sf0001):
    rows = recommendation.als_cross_validation(spark, sf0001).collect()
    assert len(rows) == 8 and len({(r["rank"], r["max_iter"], r["reg_param"]) for r in rows}) == 8
    best = [r for r in rows if r["best"]]
    assert len(best) == 1 and best[0]["mean_rmse"] == min(r["mean_rmse"] for r in rows)


def test_forest_grid_search_reports_every_point_and_one_best(spark, sf0001):
    rows = classification.forest_grid_search(spark, sf0001).collect()
    assert len(rows) == 32
    best = [r for r in rows if r["best"]]
    assert len(best) == 1 and best[0]["mean_auc"] == max(r["mean_auc"] for r in rows)
    assert all(0.0 <= r["mean_auc"] <= 1.0 for r in rows)


def test_cross_validation_cuts_the_lineage_at_each_iteration(spark, sf0001, monkeypatch):
    """Only then does a fit drop the shuffle files of its earlier iterations."""
    fit, intervals = ALS.fit, []
    monkeypatch.setattr(ALS, "fit", lambda self, *args: intervals.append(self.getCheckpointInterval()) or fit(self, *args))
    monkeypatch.setattr(recommendation, "CV_GRID", {"rank": (2,), "max_iter": (2,), "reg_param": (0.1,)})
    assert recommendation.als_cross_validation(spark, sf0001).count() == 1
    assert intervals and set(intervals) == {1}


def test_holdout_metrics_score_the_lists_once(spark, sf0001, tmp_path):
    recommendation.user_top_items_holdout_metrics(spark, sf0001, str(tmp_path))
    lists = spark.read.parquet(str(next(tmp_path.glob("run-*/lists"))))
    assert lists.groupBy("user_id").count().where("count > 25").isEmpty() and not lists.isEmpty()
