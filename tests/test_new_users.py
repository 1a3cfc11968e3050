"""Exact top-N by inner product, and vectors of users that a saved model has not seen."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from modelyard.plans import recommend
from modelyard.operators.top_products import _Best, all_products, top_products


def frame(spark, name, ids, vectors):
    return spark.createDataFrame([(int(i), v.tolist()) for i, v in zip(ids, vectors)], f"{name} long, vector array<double>")


@pytest.mark.parametrize("block_items", [7, 4096])
def test_top_products_equal_a_full_sort(spark, block_items):
    rng = np.random.default_rng(2)
    items = rng.integers(-2, 3, (90, 4)) * rng.choice([0.1, 1, 5], (90, 1))  # many equal scores, and lengths far apart
    queries = np.vstack([rng.normal(size=(40, 4)), np.zeros((1, 4))])
    got = top_products(frame(spark, "query_id", range(41), queries), frame(spark, "item_id", range(100, 190), items), 5, block_items)
    rows = sorted(map(tuple, got.collect()), key=lambda r: (r[0], r[2]))
    assert len(rows) == 41 * 5
    for q in range(41):
        scores = queries[q] @ items.T
        best = sorted(range(90), key=lambda i: (-round(scores[i], 9), i))[:5]
        mine = [r for r in rows if r[0] == q]
        assert [r[2] for r in mine] == [1, 2, 3, 4, 5]
        assert np.allclose([r[3] for r in mine], scores[best])
        assert np.allclose([scores[r[1] - 100] for r in mine], [r[3] for r in mine])


@pytest.mark.parametrize("n, kept_scores", [(5, 1 << 23), (5, 20), (200, 1 << 23)])
def test_all_products_equal_a_full_sort(spark, n, kept_scores):
    rng = np.random.default_rng(7)
    items, queries = rng.normal(size=(150, 6)), rng.normal(size=(41, 6))
    asked, passing = frame(spark, "query_id", range(41), queries), frame(spark, "item_id", range(100, 250), items)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 16)  # so that better items arrive later
    try:
        rows = sorted(map(tuple, all_products(asked, passing, n, kept_scores).collect()), key=lambda r: (r[0], r[2]))
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    scores = queries @ items.T
    best = np.argsort(-scores, 1)[:, :n]
    assert [r[:3] for r in rows] == [(q, int(i) + 100, k) for q in range(41) for k, i in enumerate(best[q], 1)]
    assert np.allclose([r[3] for r in rows], np.take_along_axis(scores, best, 1).ravel(), atol=1e-5)


def test_items_too_short_for_the_best_list_are_not_scored():
    best = _Best(np.array([7]), np.ones((1, 2), np.float32), np.array([2 ** 0.5]), n=2)
    best.meet(np.arange(60), np.linspace(9, 8, 120, dtype=np.float32).reshape(60, 2), np.full(60, 12.7))
    best.vectors = None  # another product would fail
    best.meet(np.arange(60, 90), np.ones((30, 2), np.float32), np.full(30, 2 ** 0.5))
    assert [r["item_id"] for rows in best.rows() for r in rows.to_pylist()] == [0, 1]


def test_few_items_and_no_queries(spark):
    items = frame(spark, "item_id", [5, 6], np.eye(2))
    assert top_products(frame(spark, "query_id", [1], np.ones((1, 2))), items, 25).count() == 2
    assert top_products(frame(spark, "query_id", [1], np.ones((1, 2))).limit(0), items, 25).count() == 0
    assert top_products(items.withColumnRenamed("item_id", "query_id"), items.limit(0), 25).count() == 0


def test_new_users_get_least_squares_vectors(spark):
    rng = np.random.default_rng(5)
    known = [(u, i, float(rng.integers(1, 6))) for u in range(30) for i in range(20) if rng.random() < 0.6]
    model = recommend.fit_factor_model(spark.createDataFrame(known, "user_id long, item_id long, rating double"), rank=4)
    new = [(u, int(i), float(rng.integers(1, 6))) for u in (100, 101) for i in rng.integers(0, 25, 15)]
    new += [(102, i, r) for u, i, r in new if u == 101] + [(103, 999, 4.0)]
    rows = spark.createDataFrame(new, "user_id long, item_id long, rating double")
    factors = {r.item_id: np.array(r.vector) for r in recommend.item_vectors(model).collect()}
    got = {r.user_id: np.array(r.vector) for r in recommend.fold_in_users(model, rows).collect()}
    assert set(got) == {100, 101, 102}
    for user in (100, 101):
        rated = [(factors[i], r) for u, i, r in new if u == user and i in factors]
        v, r = np.array([x for x, _ in rated]), np.array([x for _, x in rated])
        padded = np.vstack([v, np.sqrt(0.1 * len(v)) * np.eye(4)])
        assert np.allclose(got[user], np.linalg.lstsq(padded, np.append(r, np.zeros(4)))[0])
    lists = recommend.recommend_to_new_users(model, rows, 5).collect()
    same = {u: sorted((r.rank, r.item_id, r.score) for r in lists if r.user_id == u) for u in (101, 102)}
    assert np.allclose(same[101], same[102]) and len(same[101]) == 5


def test_two_models_predict_in_one_pass_over_the_rows(spark):
    rng = np.random.default_rng(3)
    known = [(u, i, float(rng.integers(1, 6))) for u in range(20) for i in range(10) if rng.random() < 0.6]
    ratings = spark.createDataFrame(known, "user_id long, item_id long, rating double")
    first, second = (recommend.fit_factor_model(ratings, rank=3, seed=seed) for seed in (1, 2))
    rows = ratings.unionAll(ratings.limit(5)).withColumn("mark", F.rand()).unionAll(spark.sql("SELECT 999L, 1L, 3D, 0D"))
    both = recommend.predict_by({"a": first, "b": second}, rows)
    assert both._jdf.queryExecution().analyzed().toString().count("AS mark") == 1
    got = both.collect()
    assert len(got) == len(known) + 5 and both.columns == [*rows.columns, "a", "b"]
    for name, model in (("a", first), ("b", second)):
        want = model.als.transform(ratings.join(model.users, "user_id").join(model.items, "item_id"))
        want = {(r.user_id, r.item_id): r.prediction for r in want.collect()}
        assert [r[name] for r in got] == [want[r.user_id, r.item_id] for r in got]
