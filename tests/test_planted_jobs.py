"""Model jobs and crosstabs on small planted data, against plain Python results.

Each rating is a user's taste times an item's appeal, so every item's best
users are those of the strongest taste.
"""

from __future__ import annotations

import math

import pytest

from modelyard.operators import lift
from modelyard.operators.profile import crosstab
from modelyard.plans import recommend, recommendation
from modelyard.sources import publications

USERS, ITEMS = range(10), range(6)


def taste(user, dataset):
    return 1.2 + 0.08 * (user if dataset == "north" else 9 - user)


def appeal(item):
    return 1.3 + 0.12 * item


def table(spark, folder, datasets, rated=lambda user, item: True):
    rows = [(str(u), str(i), repr(taste(u, d) * appeal(i)), d) for d in datasets for u in USERS for i in ITEMS if rated(u, i)]
    spark.createDataFrame(rows, "user_id string, item_id string, affinity string, dataset string").write.parquet(
        f"{folder}/user_affinity.parquet")
    return str(folder)


def test_best_users_of_each_item(spark, tmp_path):
    root = table(spark, tmp_path, ["north"])
    got = recommendation.item_top_users(spark, root, str(tmp_path / "out"), n=4).collect()
    assert {(r.item_id, r.rank, r.user_id) for r in got} == {(i, k, 10 - k) for i in ITEMS for k in range(1, 5)}
    assert len(got) == 24
    assert all(abs(r.score - taste(r.user_id, "north") * appeal(r.item_id)) < 0.4 for r in got)


def test_each_dataset_has_its_own_model(spark, tmp_path):
    root = table(spark, tmp_path, ["north", "south"])
    got = recommendation.recommendations_per_dataset(spark, root, str(tmp_path / "out"), n=3).collect()
    want = {("north", i, k, 10 - k) for i in ITEMS for k in (1, 2, 3)} | {("south", i, k, k - 1) for i in ITEMS for k in (1, 2, 3)}
    assert {(r.dataset, r.item_id, r.rank, r.user_id) for r in got} == want and len(got) == len(want)


def test_lists_of_datasets_are_read_as_stored_not_parsed(spark, tmp_path):
    root = table(spark, tmp_path, ["north", "south"])
    got = recommendation.recommendations_per_dataset(spark, root, str(tmp_path / "out"), n=3)
    assert got.inputFiles() and all("/ranked/" in file for file in got.inputFiles())


@pytest.mark.parametrize("job,key,other", [(recommendation.user_top_items_metrics, "user_id", "item_id"),
                                           (recommendation.item_top_users_metrics, "item_id", "user_id")])
def test_quality_of_the_written_lists(spark, tmp_path, job, key, other):
    rated = lambda user, item: (user + item) % 4 > 0 and user != item
    root, out = table(spark, tmp_path, ["north"], rated), str(tmp_path / "out")
    got = {(r.metric, r.k): r.value for r in job(spark, root, out).collect()}
    lists, scores = {}, {}
    for r in spark.read.csv(f"{publications.current_folder(spark, out)}/lists", header=True, inferSchema=True).collect():
        lists.setdefault(r[key], {})[r["rank"]] = r[other]
        scores[r.user_id, r.item_id] = r.score
    want = {}
    hits = {x: [rated(*((x, row[k]) if key == "user_id" else (row[k], x))) for k in sorted(row)] for x, row in lists.items()}
    mean = lambda values: sum(values) / len(lists)
    gain = lambda flags: sum(hit / math.log2(k + 2) for k, hit in enumerate(flags))
    for k in (1, 3, 5):
        want["precision", k] = mean([sum(h[:k]) / k for h in hits.values()])
        want["ndcg", k] = mean([gain(h[:k]) / gain([1] * min(sum(h), k)) for h in hits.values()])
    want["map", None] = mean([sum(sum(h[:k + 1]) / (k + 1) for k, hit in enumerate(h) if hit) / sum(h) for h in hits.values()])
    true = {(u, i): taste(u, "north") * appeal(i) for u in USERS for i in ITEMS if rated(u, i)}
    squares = sum((scores[pair] - value) ** 2 for pair, value in true.items())
    middle = sum(true.values()) / len(true)
    want["rmse", None] = math.sqrt(squares / len(true))
    want["r2", None] = 1 - squares / sum((v - middle) ** 2 for v in true.values())
    assert got == pytest.approx(want, abs=1e-5)


def test_crosstab_counts(spark):
    rows = [("x", 1.0), ("x", 1.0), ("x", 10.0), ("y", 2.5), (None, 2.5), ("z", None), ("x", 2.5)]
    got = crosstab(spark.createDataFrame(rows, "a string, b double"), "a", "b")
    assert got.columns == ["a_b", "1", "2.5", "10"]
    assert {tuple(r) for r in got.collect()} == {("x", 2, 1, 1), ("y", 0, 1, 0), (None, 0, 1, 0), ("z", 0, 0, 0)}
    named = crosstab(spark.createDataFrame(rows, "a string, b double"), "b", "a")
    assert named.columns == ["b_a", "x", "y", "z"]
    assert {tuple(r) for r in named.collect()} == {(1.0, 2, 0, 0), (10.0, 1, 0, 0), (2.5, 1, 1, 0), (None, 0, 0, 1)}


def test_gain_of_actual_members_finds_ranges_by_compiled_code(spark):
    rows = [("r", i, i % 2, float(i % 3 == 0), [1 - i / 400, i / 400]) for i in range(400)]
    scored = spark.createDataFrame(rows, "run_id string, row_id long, label int, prediction double, probability array<double>")
    table = lift.class_gain_lift(scored, response="label")
    plan = table._jdf.queryExecution().executedPlan().toString().splitlines()
    assert not [line for line in plan if "AS _range" in line and "lambdafunction" in line]  # interpreted for each row
    assert {r.response for r in table.collect()} == {20}


@pytest.mark.parametrize("job", [recommendation.relevance_predictions, recommendation.model_save_reload,
                                 recommendation.user_top_items_holdout_metrics, recommendation.new_user_recommendations])
def test_ratings_are_parsed_once_for_a_fit(spark, tmp_path, monkeypatch, job):
    plans, fit = [], recommend.fit_factor_model

    def watched(ratings, *args, **kwargs):
        plans.append(ratings._jdf.queryExecution().withCachedData().toString())
        return fit(ratings, *args, **kwargs)

    monkeypatch.setattr(recommend, "fit_factor_model", watched)
    job(spark, table(spark, tmp_path, ["north"]), str(tmp_path / "out"))
    assert len(plans) == 1 and "InMemoryRelation" in plans[0]
