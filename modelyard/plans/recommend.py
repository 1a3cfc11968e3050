"""Factor-model recommenders: fit, top-N in both directions, predictions, metrics.

``pyspark.ml.recommendation.ALS`` needs 32-bit ids while ratings carry 64-bit
ids, so both sides go through a dense index (0..n-1) built in a global id
order by range-partitioned ranking, never by a single-task window. The fitted
``FactorModel`` keeps the ALS model with both index tables; top-N scoring
multiplies blocks of factors and never materialises all user-item pairs.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from modelyard.functions import clamp
from modelyard.operators.ordered import asc, position_in_group
from modelyard.operators.top_products import all_products, top_products
from modelyard.session import owns, work_root, write_mode

DEFAULT_RANK = 30
DEFAULT_ITERATIONS = 5
DEFAULT_REG = 0.1
DEFAULT_SEED = 42
SCORE_BOUNDS = (1.0, 5.0)


@dataclass
class FactorModel:
    """An ALS model with the id indexes that translate 64-bit ids to its 32-bit ones."""

    als: ALSModel
    users: DataFrame  # user_id bigint, user_ix int
    items: DataFrame  # item_id bigint, item_ix int

    def save(self, path: str) -> None:
        """Write the model and both indexes below ``path``.

        A model already there is replaced only inside this run's own folders.
        """
        writer = self.als.write()
        (writer.overwrite() if owns(path) else writer).save(f"{path}/als")
        self.users.write.mode(write_mode(path)).parquet(f"{path}/users")
        self.items.write.mode(write_mode(path)).parquet(f"{path}/items")

    def release(self) -> None:
        """Drop the cached id indexes; later use recomputes them from their (deterministic) lineage."""
        self.users.unpersist()
        self.items.unpersist()

    @classmethod
    def load(cls, spark, path: str) -> FactorModel:
        """Read a model written by ``save``."""
        return cls(ALSModel.load(f"{path}/als"), spark.read.parquet(f"{path}/users"),
                   spark.read.parquet(f"{path}/items"))


def dense_index(ids: DataFrame, id_col: str, ix_col: str) -> DataFrame:
    """Distinct ids numbered 0..n-1 in ascending id order."""
    distinct = ids.select(id_col).where(F.col(id_col).isNotNull()).distinct()
    ranked = position_in_group(distinct, [], [asc(id_col)], position_col="_pos")
    return ranked.select(id_col, (F.col("_pos") - 1).cast("int").alias(ix_col))


def fit_factor_model(ratings: DataFrame, rank: int = DEFAULT_RANK, max_iter: int = DEFAULT_ITERATIONS,
                     reg_param: float = DEFAULT_REG, seed: int = DEFAULT_SEED,
                     num_blocks: int | None = None) -> FactorModel:
    """Explicit-feedback matrix factorisation on (user_id, item_id, rating).

    Repeated pairs count as separate ratings. The indexed ratings are cached
    for the iterations and released once the model is fitted. The shared
    checkpoint folder is resolved first, so each iteration stores its item
    factors there and drops the shuffle files of the one before.
    """
    work_root(ratings.sparkSession)
    users = dense_index(ratings, "user_id", "user_ix").persist()
    items = dense_index(ratings, "item_id", "item_ix").persist()
    indexed = (ratings.join(users, "user_id").join(items, "item_id")
               .select("user_ix", "item_ix", F.col("rating").cast("float").alias("rating")))
    als = ALS(rank=rank, maxIter=max_iter, regParam=reg_param, seed=seed, implicitPrefs=False,
              userCol="user_ix", itemCol="item_ix", ratingCol="rating", nonnegative=False,
              coldStartStrategy="drop", checkpointInterval=1)
    if num_blocks:
        als = als.setNumUserBlocks(num_blocks).setNumItemBlocks(num_blocks)
    indexed = indexed.persist()
    try:
        model = als.fit(indexed)
    finally:
        indexed.unpersist()
    return FactorModel(model, users, items)


def recommend_items(model: FactorModel, n: int = 25, bounds=SCORE_BOUNDS) -> DataFrame:
    """Top ``n`` items per user by predicted rating: user_id, item_id, rank, score.

    Already-rated items may appear. ``score`` is the prediction clamped to
    ``bounds`` after ranking, so it never increases with rank.
    """
    best = all_products(user_vectors(model).withColumnRenamed("user_id", "query_id"), item_vectors(model), n)
    return best.select(F.col("query_id").alias("user_id"), "item_id", "rank", _clamped_score(bounds))


def recommend_users(model: FactorModel, n: int = 1000, bounds=SCORE_BOUNDS) -> DataFrame:
    """Top ``n`` users per item by predicted rating: item_id, user_id, rank, score."""
    best = all_products(item_vectors(model).withColumnRenamed("item_id", "query_id"),
                        user_vectors(model).withColumnRenamed("user_id", "item_id"), n)
    return best.select(F.col("query_id").alias("item_id"), F.col("item_id").alias("user_id"), "rank", _clamped_score(bounds))


def _clamped_score(bounds):
    return clamp(F.col("score").cast("double"), *bounds).alias("score")


def ranked_lists(model: FactorModel, n: int, key: str = "user_id", other: str = "item_id") -> DataFrame:
    """The lists of ``recommend_items``, or by ``item_id`` those of ``recommend_users``, one row each.

    Returns the key, ``ranked`` (ids in rank order) and ``scores`` (unclamped).
    A list so takes a third of the room of its rows and is never regrouped.
    """
    vectors = {"user_id": user_vectors(model), "item_id": item_vectors(model)}
    best = all_products(vectors[key].withColumnRenamed(key, "query_id"), vectors[other].withColumnRenamed(other, "item_id"), n,
                        as_lists=True)
    return best.select(F.col("query_id").alias(key), F.col("item_ids").alias("ranked"), "scores")


def list_rows(lists: DataFrame, key: str = "user_id", other: str = "item_id", bounds=SCORE_BOUNDS) -> DataFrame:
    """The rows of ``ranked_lists``: key, other, rank and the score clamped after ranking."""
    return (lists.select(key, "scores", F.posexplode("ranked").alias("at", other))
            .select(key, other, (F.col("at") + 1).alias("rank"), F.get("scores", F.col("at")).alias("score"))
            .select(key, other, "rank", _clamped_score(bounds)))


def predict_ratings(model: FactorModel, rows: DataFrame) -> DataFrame:
    """Add an unclamped ``prediction`` to each (user_id, item_id) row.

    One prediction per input row; rows whose user or item the model never
    saw are dropped.
    """
    return predict_by({"prediction": model}, rows)


def predict_by(models: dict[str, FactorModel], rows: DataFrame) -> DataFrame:
    """``predict_ratings`` by several models at once, each into the column of its name.

    A row meets the factors of all models in two joins. The items come first:
    they are fewer than the users and some are rated very often, so their
    factors repeat from row to row and compress well on the way to the users.
    """
    def factors(id_col: str, ix_col: str, side: str, index: str) -> DataFrame:
        found = None
        for name, model in models.items():
            known = getattr(model.als, side).where(~F.exists("features", F.isnan))
            vectors = known.select(F.col("id").alias(ix_col), F.col("features").alias(f"_{id_col}_{name}")).join(getattr(model, index), ix_col).drop(ix_col)
            found = vectors if found is None else found.join(vectors, id_col)
        return found

    met = (rows.join(factors("item_id", "item_ix", "itemFactors", "items"), "item_id")
           .join(factors("user_id", "user_ix", "userFactors", "users"), "user_id"))
    return met.select(*rows.columns, *[_product(f"_user_id_{name}", f"_item_id_{name}").alias(name) for name in models])


def _product(first: str, second: str):
    """The inner product of two factor columns, in single precision as the fitted model computes it."""
    terms = F.zip_with(first, second, lambda x, y: x * y)
    return F.aggregate(terms, F.lit(0.0).cast("float"), lambda total, x: total + x).cast("double")


def item_vectors(model: FactorModel) -> DataFrame:
    """The factors of each item under its own id: item_id, vector."""
    factors = model.als.itemFactors.select(F.col("id").alias("item_ix"), F.col("features").cast("array<double>").alias("vector"))
    return factors.join(model.items, "item_ix").select("item_id", "vector")


def user_vectors(model: FactorModel) -> DataFrame:
    """The factors of each user under its own id: user_id, vector."""
    factors = model.als.userFactors.select(F.col("id").alias("user_ix"), F.col("features").cast("array<double>").alias("vector"))
    return factors.join(model.users, "user_ix").select("user_id", "vector")


def fold_in_users(model: FactorModel, rows: DataFrame, reg_param: float = DEFAULT_REG) -> DataFrame:
    """Vectors for users whom the model has not seen, from their own (user_id, item_id, rating) rows.

    With the item factors fixed, a user's vector is a regularised least-squares
    solution over the user's ratings of known items; repeated pairs count each
    time. Users without such a rating are left out. Returns user_id, vector.
    """
    rated = rows.join(item_vectors(model), "item_id").select("user_id", F.col("rating").cast("double").alias("rating"), "vector")

    def solve(batches):
        user, sums = None, None
        for batch in batches:
            users = batch.column("user_id").to_numpy()
            vectors = batch.column("vector").flatten().to_numpy().reshape(len(users), -1)
            both = np.column_stack([vectors, batch.column("rating").to_numpy()])
            cuts = [0, *(np.flatnonzero(users[1:] != users[:-1]) + 1).tolist(), len(users)]
            done = []
            for start, end in zip(cuts, cuts[1:]):
                part = both[start:end]
                if start < end and users[start] != user:
                    if sums is not None:
                        done.append((user, _solved(*sums, reg_param)))
                    user, sums = users[start], (0, 0)
                if start < end:
                    sums = sums[0] + end - start, sums[1] + part.T @ part
            yield _vector_rows(done)
        if sums is not None:
            yield _vector_rows([(user, _solved(*sums, reg_param))])

    return rated.repartition("user_id").sortWithinPartitions("user_id").mapInArrow(solve, "user_id long, vector array<double>")


def _solved(count: int, products: np.ndarray, reg_param: float) -> np.ndarray:
    """The vector from the sums of products of item factors, with the ratings as the last row and column."""
    size = len(products) - 1
    return np.linalg.solve(products[:size, :size] + reg_param * count * np.eye(size), products[:size, size])


def _vector_rows(rows: list) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([int(user) for user, _ in rows], pa.int64()),
                                       pa.array([vector for _, vector in rows], pa.list_(pa.float64()))], ["user_id", "vector"])


def recommend_to_new_users(model: FactorModel, rows: DataFrame, n: int = 25, bounds=SCORE_BOUNDS) -> DataFrame:
    """Top ``n`` items of users whom the model has not seen: user_id, item_id, rank, score clamped after ranking."""
    users = fold_in_users(model, rows).withColumnRenamed("user_id", "query_id")
    return top_products(users, item_vectors(model), n).select(
        F.col("query_id").alias("user_id"), "item_id", "rank", clamp("score", *bounds).alias("score"))
