"""Preparing raw ratings for factor models and ranking metrics.

Raw ratings arrive as text: every field a string, with spaces, ``.0``
suffixes, fractions, junk and nulls. A row is valid when the trimmed user and
item are decimal numbers whose integer part fits 64 bits and the trimmed
rating is a finite decimal. Ids are truncated toward zero, so ``"7"``,
``" 7 "`` and ``"7.9"`` are the same id. Invalid rows are set aside with the
first failing field instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from modelyard.functions import decimal_integer, finite_decimal, key_fraction

RATING_SCALE = (1.0, 5.0)


def parse_ratings(raw: DataFrame, user: str = "user_id", item: str = "item_id",
                  rating: str = "affinity") -> DataFrame:
    """Add typed ``_user``, ``_item``, ``_rating`` and the failure ``reason`` (null when valid)."""
    u, i, r = decimal_integer(user), decimal_integer(item), finite_decimal(rating)
    reason = (F.when(u.isNull(), F.lit("user_id")).when(i.isNull(), F.lit("item_id"))
              .when(r.isNull(), F.lit("affinity")))
    return raw.select("*", u.alias("_user"), i.alias("_item"), r.alias("_rating"), reason.alias("reason"))


def normalize_ratings(raw: DataFrame, user: str = "user_id", item: str = "item_id",
                      rating: str = "affinity", keep: tuple[str, ...] = ("dataset",)) -> DataFrame:
    """Valid rows as ``user_id bigint, item_id bigint, rating double`` plus ``keep`` columns.

    Repeated rows and repeated pairs stay; the rating range is not checked.
    """
    parsed = parse_ratings(raw, user, item, rating).where(F.col("reason").isNull())
    extra = [c for c in keep if c in raw.columns]
    return parsed.select(F.col("_user").alias("user_id"), F.col("_item").alias("item_id"),
                         F.col("_rating").alias("rating"), *extra)


def quarantine_ratings(raw: DataFrame, user: str = "user_id", item: str = "item_id",
                       rating: str = "affinity") -> DataFrame:
    """Raw rows that fail validation, unchanged, with the first failing field as ``reason``."""
    parsed = parse_ratings(raw, user, item, rating).where(F.col("reason").isNotNull())
    return parsed.select(*raw.columns, "reason")


def binarize_ratings(ratings: DataFrame, threshold: float = 0.0, col: str = "rating",
                     out: str = "relevant") -> DataFrame:
    """``out`` = 1.0 when the rating exceeds ``threshold``, else 0.0."""
    return ratings.withColumn(out, F.when(F.col(col) > F.lit(float(threshold)), 1.0).otherwise(0.0))


def midpoint_threshold(lo: float = RATING_SCALE[0], hi: float = RATING_SCALE[1]) -> float:
    """The scale midpoint ``(hi - lo + 1) / 2``; 2.5 on a 1-5 scale."""
    return (hi - lo + 1.0) / 2.0


def relevant_pairs(ratings: DataFrame, key: str = "user_id", other: str = "item_id",
                   threshold: float = 0.0) -> DataFrame:
    """Distinct (key, other) pairs with a rating above ``threshold``."""
    return ratings.where(F.col("rating") > F.lit(float(threshold))).select(key, other).distinct()


def relevant_item_sets(ratings: DataFrame, threshold: float = 0.0) -> DataFrame:
    """Per user, the ascending distinct items rated above ``threshold``; empty when none.

    Pairs are de-duplicated before grouping, so a user's list is built from
    distinct items only.
    """
    users = ratings.select("user_id").distinct()
    pairs = relevant_pairs(ratings, threshold=threshold)
    lists = pairs.groupBy("user_id").agg(F.sort_array(F.collect_list("item_id")).alias("items"))
    out = users.join(lists, "user_id", "left").select(
        "user_id", F.coalesce("items", F.array().cast("array<bigint>")).alias("items"))
    return out.withColumn("n_items", F.size("items").cast("int"))


def keyed_split(df: DataFrame, key_cols, train_fraction: float = 0.7, seed: str = "11",
                out: str = "split") -> DataFrame:
    """Label rows 'train' or 'test' by a hash of their key, independent of partitioning."""
    h = key_fraction(*key_cols, seed=seed)
    return df.withColumn(out, F.when(h < F.lit(train_fraction), "train").otherwise("test"))


def rating_summary(ratings: DataFrame) -> DataFrame:
    """One row: valid ratings, distinct users and distinct items."""
    return ratings.agg(F.count(F.lit(1)).alias("ratings"),
                       F.countDistinct("user_id").alias("users"),
                       F.countDistinct("item_id").alias("items"))


def popular_items(ratings: DataFrame, n: int = 25) -> DataFrame:
    """The ``n`` most-rated items (repeats count), ties by smaller id, with rank 1..n.

    The top-n selection keeps n rows per partition and merges them, so only
    ``n`` rows ever reach one task.
    """
    counts = ratings.groupBy("item_id").agg(F.count(F.lit(1)).alias("n_ratings"))
    top = counts.orderBy(F.col("n_ratings").desc(), F.col("item_id").asc()).limit(n)
    return top


def popularity_lists(ratings: DataFrame, n: int = 25) -> DataFrame:
    """Every user gets the ``n`` most-rated items, scored ``(n + 1 - rank) / 4``.

    A model-free ranked list for exercising ranking metrics and sinks. The top
    list has at most ``n`` entries, so it is fetched as a literal array and
    exploded per user; no join pairs users with items.
    """
    top = popular_items(ratings, n).collect()
    ranked = sorted(top, key=lambda r: (-r["n_ratings"], r["item_id"]))
    entries = [F.struct(F.lit(int(r["item_id"])).cast("bigint").alias("item_id"),
                        F.lit(pos + 1).alias("rank")) for pos, r in enumerate(ranked)]
    users = ratings.select("user_id").distinct()
    if not entries:
        return users.select("user_id", F.lit(None).cast("bigint").alias("item_id"),
                            F.lit(None).cast("int").alias("rank"),
                            F.lit(None).cast("double").alias("score")).limit(0)
    listed = users.select("user_id", F.explode(F.array(*entries)).alias("e"))
    return listed.select("user_id", F.col("e.item_id").alias("item_id"), F.col("e.rank").cast("int").alias("rank"),
                         ((F.lit(n + 1) - F.col("e.rank")) / F.lit(4.0)).alias("score"))


def item_mean_predictions(ratings: DataFrame) -> DataFrame:
    """Stand-in predictor: each row's prediction is its item's mean rating."""
    means = ratings.groupBy("item_id").agg(F.avg("rating").alias("prediction"))
    return ratings.join(means, "item_id", "inner")
