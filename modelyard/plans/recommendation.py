"""Recommendation jobs over raw ratings (``user_affinity``).

The whole jobs (``user_top_items``, ``item_top_users``, per dataset) validate
raw ratings, set invalid rows aside, fit an explicit-feedback factor model on
every valid row, write the ranked lists as Parquet and as header CSV, the list
lengths as text lines and the quality metrics as Parquet, and return the lists
read back from their output. ``*_SQL`` constants state model-free results in
plain SQL over views named after the tables.
"""

from __future__ import annotations

from dataclasses import dataclass
from multiprocessing.pool import ThreadPool

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from modelyard.functions import clamp, clamp_unit, double_text, key_fraction
from modelyard.operators import ranking, ratings
from modelyard.plans import recommend
from modelyard.session import output_folder, read_table, run_folder, work_root, write_mode
from modelyard.sources import files, history, publications

RECS_SCHEMA = {"user": T.StructType([T.StructField("user_id", T.LongType()), T.StructField("item_id", T.LongType()),
                                     T.StructField("rank", T.IntegerType()), T.StructField("score", T.DoubleType())]),
               "item": T.StructType([T.StructField("item_id", T.LongType()), T.StructField("user_id", T.LongType()),
                                     T.StructField("rank", T.IntegerType()), T.StructField("score", T.DoubleType())])}
RAW_COLUMNS = ["user_id", "item_id", "affinity", "dataset"]
TRAIN_FRACTION = 0.7
KNOWN_FRACTION = 0.9
CV_GRID = {"rank": (10, 30), "max_iter": (5, 10), "reg_param": (0.01, 0.1)}
CV_FOLDS = 3
CV_SEED = "12345"


def _raw(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "user_affinity")


def _valid(spark: SparkSession, root: str) -> DataFrame:
    return ratings.normalize_ratings(_raw(spark, root))


def read_raw_ratings(spark: SparkSession, path: str) -> DataFrame:
    """Raw ratings from header CSV files, every field kept as text.

    Columns are found by name, in any order and spelled like ``user_id`` or
    ``UserId``; quoted fields may hold commas, quotes and line breaks.
    """
    rows = spark.read.csv(path, header=True, multiLine=True, escape='"')
    found = {c.replace("_", "").lower(): F.col(c).cast("string") for c in rows.columns}
    return rows.select(*[found.get(c.replace("_", ""), F.lit(None).cast("string")).alias(c) for c in RAW_COLUMNS])


# ---------------------------------------------------------------- model-free queries

def normalized_ratings(spark: SparkSession, root: str) -> DataFrame:
    """Valid ratings with 64-bit ids and double ratings; repeats kept."""
    return _valid(spark, root)


def rating_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Raw rows that fail validation, with the first failing field."""
    return ratings.quarantine_ratings(_raw(spark, root))


def binarized_ratings(spark: SparkSession, root: str, threshold: float = 0.0) -> DataFrame:
    """Valid ratings marked relevant (1.0) above the threshold."""
    return ratings.binarize_ratings(_valid(spark, root).drop("dataset"), threshold)


def midpoint_relevant_ratings(spark: SparkSession, root: str) -> DataFrame:
    """Valid ratings marked relevant above the scale midpoint (2.5 on 1 to 5)."""
    t = ratings.midpoint_threshold()
    out = ratings.binarize_ratings(_valid(spark, root).drop("dataset"), t)
    return out.select("user_id", "item_id", "rating", F.lit(t).alias("threshold"), "relevant")


def relevant_item_sets(spark: SparkSession, root: str) -> DataFrame:
    """Per user, the ascending items rated above zero."""
    return ratings.relevant_item_sets(_valid(spark, root))


def keyed_rating_split(spark: SparkSession, root: str) -> DataFrame:
    """Valid ratings split 70/30 by a hash of the (user, item) pair."""
    v = _valid(spark, root).drop("dataset")
    return ratings.keyed_split(v, ["user_id", "item_id"], TRAIN_FRACTION)


def rating_summary(spark: SparkSession, root: str) -> DataFrame:
    """Valid ratings, distinct users and distinct items."""
    return ratings.rating_summary(_valid(spark, root))


def popularity_lists(spark: SparkSession, root: str, n: int = 25) -> DataFrame:
    """Every user's list of the 25 most-rated items."""
    return ratings.popularity_lists(_valid(spark, root), n)


def ranking_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Precision, NDCG at 1, 3, 5 and MAP of the popularity lists."""
    v = _valid(spark, root)
    lists = ratings.popularity_lists(v)
    return ranking.ranking_metrics(lists, ratings.relevant_pairs(v))


def rating_error_metrics(spark: SparkSession, root: str) -> DataFrame:
    """RMSE and R squared of the item-mean predictor, one prediction per rating row."""
    scored = ratings.item_mean_predictions(_valid(spark, root))
    return ranking.error_metrics(scored)


def render_lines(lists: DataFrame, key: str = "user_id", other: str = "item_id", bounds=(1.0, 5.0)) -> DataFrame:
    """One text line per key: ``[key,other,score],...`` in rank order with clamped scores."""
    entry = F.concat(F.lit("["), F.col(key).cast("string"), F.lit(","), F.col(other).cast("string"), F.lit(","),
                     F.coalesce(double_text(clamp("score", *bounds)), F.lit("null")), F.lit("]"))
    per_key = lists.groupBy(key).agg(F.array_sort(F.collect_list(F.struct("rank", entry.alias("t")))).alias("_e"))
    return per_key.select(key, F.array_join(F.transform("_e", lambda e: e["t"]), ",").alias("line"),
                          F.size("_e").cast("int").alias("n"))


def recommendation_lines(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Popularity lists rendered as one text line per user, written as CSV and count lines."""
    out_dir = output_folder(spark, "recommendation-lines", out_dir)
    lines = render_lines(ratings.popularity_lists(_valid(spark, root)))
    files.write_csv(lines.select("user_id", "line"), f"{out_dir}/lines")
    files.write_lines(lines, f"{out_dir}/counts", ["user_id", "n"])
    written = spark.read.csv(f"{out_dir}/lines", header=True, schema="user_id long, line string")
    counts = spark.read.text(f"{out_dir}/counts").select(
        F.split("value", ",")[0].cast("long").alias("user_id"), F.split("value", ",")[1].cast("int").alias("n"))
    return written.join(counts, "user_id").select("user_id", "line", "n")


def stage_snapshots(spark: SparkSession, root: str, run_key: str = "run-1", stage: str = "normalized",
                    snapshot_root: str | None = None) -> DataFrame:
    """Normalized ratings saved as a (run, stage, dataset) snapshot and read back."""
    snapshot_root = snapshot_root or run_folder(spark, "snapshots")
    history.write_snapshot(_valid(spark, root), snapshot_root, run_key, stage)
    back = history.read_snapshot(spark, snapshot_root, run_key, stage)
    return back.select("run_key", "stage", "dataset", "user_id", "item_id", "rating")


def item_ratings(spark: SparkSession, root: str) -> DataFrame:
    """Per item its valid ratings, distinct users and mean rating."""
    return rated_items(_valid(spark, root))


def rated_items(valid: DataFrame) -> DataFrame:
    """Per item the number of rating rows, the distinct users and the mean rating."""
    return valid.groupBy("item_id").agg(F.count(F.lit(1)).alias("ratings"), F.countDistinct("user_id").alias("users"),
                                        F.avg("rating").alias("mean_rating"))


def rating_text_records(spark: SparkSession, lines: DataFrame, quarantine_path: str,
                        col: str = "value") -> DataFrame:
    """Typed ratings from comma-joined ``user,item,rating`` lines.

    Lines that do not split into exactly three valid fields are written with
    their text and reason to ``quarantine_path`` instead of failing the job.
    """
    accepted, rejected = files.parse_rating_lines(lines, col)
    rejected.write.mode(write_mode(quarantine_path)).parquet(quarantine_path)
    return accepted


# ---------------------------------------------------------------- model jobs

@dataclass
class RecommendationRun:
    """Where a recommendation job wrote its outputs."""

    ranked: str  # one row per list
    lists: str
    counts: str
    metrics: str
    quarantine: str
    model: str


def _quality(model, lists: DataFrame, valid: DataFrame, key: str, other: str) -> DataFrame:
    relevant = ratings.relevant_pairs(valid, key=key, other=other)
    rank_rows = ranking.ranked_list_metrics(lists, relevant, key=key, item=other)
    preds = recommend.predict_ratings(model, valid.select("user_id", "item_id", "rating"))
    return rank_rows.unionByName(ranking.metric_rows(ranking.error_metrics(preds)))


def recommendation_job(spark: SparkSession, raw: DataFrame, out_dir: str, by: str = "user", n: int = 25,
                       rank: int = recommend.DEFAULT_RANK, max_iter: int = recommend.DEFAULT_ITERATIONS,
                       reg_param: float = recommend.DEFAULT_REG) -> RecommendationRun:
    """Validate raw ratings, fit on all valid rows, write ranked lists, counts and metrics.

    ``by='user'`` lists the n best items per user; ``by='item'`` the n best
    users per item, keyed by item throughout (lists and relevant sets alike).
    """
    key, other = ("user_id", "item_id") if by == "user" else ("item_id", "user_id")
    run = RecommendationRun(f"{out_dir}/ranked", f"{out_dir}/lists", f"{out_dir}/counts", f"{out_dir}/metrics",
                            f"{out_dir}/quarantine", f"{out_dir}/model")
    ratings.quarantine_ratings(raw).write.mode(write_mode(run.quarantine)).parquet(run.quarantine)
    valid = ratings.normalize_ratings(raw).persist()
    try:
        model = recommend.fit_factor_model(valid, rank, max_iter, reg_param)
        # The expensive scoring runs once: all later steps read the stored lists, one row each, so a
        # lost executor does not recompute it and nobody parses the CSV to count or rate the lists.
        recommend.ranked_lists(model, n, key, other).write.mode(write_mode(run.ranked)).parquet(run.ranked)
        ranked = spark.read.parquet(run.ranked)
        files.write_csv(recommend.list_rows(ranked, key, other), run.lists)
        files.write_lines(ranked.select(key, F.size("ranked").alias("n")), run.counts, [key, "n"])
        _quality(model, ranked, valid, key, other).write.mode(write_mode(run.metrics)).parquet(run.metrics)
        model.save(run.model)
        model.release()
    finally:
        valid.unpersist()
    return run


def user_top_items(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Each user's 25 best items from a model fitted on every valid rating."""
    out = output_folder(spark, "user-top-items", out_dir)
    run = recommendation_job(spark, _raw(spark, root), out, "user", 25)
    publications.finish(spark, out, out_dir)
    return spark.read.csv(run.lists, header=True, schema=RECS_SCHEMA["user"])


def user_top_items_from_csv(spark: SparkSession, path: str, out_dir: str | None = None) -> DataFrame:
    """Each user's 25 best items, from header CSV files of raw ratings to the written lists."""
    out = output_folder(spark, "user-top-items", out_dir)
    run = recommendation_job(spark, read_raw_ratings(spark, path), out, "user", 25)
    publications.finish(spark, out, out_dir)
    return spark.read.csv(run.lists, header=True, schema=RECS_SCHEMA["user"])


def item_top_users(spark: SparkSession, root: str, out_dir: str | None = None, n: int = 1000) -> DataFrame:
    """Each item's 1000 most likely users, keyed by item."""
    out = output_folder(spark, "item-top-users", out_dir)
    run = recommendation_job(spark, _raw(spark, root), out, "item", n)
    publications.finish(spark, out, out_dir)
    return spark.read.csv(run.lists, header=True, schema=RECS_SCHEMA["item"])


def user_top_items_metrics(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """In-sample quality of the per-user job."""
    out = output_folder(spark, "user-top-items", out_dir)
    run = recommendation_job(spark, _raw(spark, root), out, "user", 25)
    publications.finish(spark, out, out_dir)
    return spark.read.parquet(run.metrics)


def item_top_users_metrics(spark: SparkSession, root: str, out_dir: str | None = None, n: int = 1000) -> DataFrame:
    """In-sample quality of the per-item job."""
    out = output_folder(spark, "item-top-users", out_dir)
    run = recommendation_job(spark, _raw(spark, root), out, "item", n)
    publications.finish(spark, out, out_dir)
    return spark.read.parquet(run.metrics)


def _train_and_test(valid: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The ratings with their split, cached as a fit reads them several times, then the two parts."""
    split = ratings.keyed_split(valid, ["user_id", "item_id"], TRAIN_FRACTION).persist()
    return split, split.where(F.col("split") == "train"), split.where(F.col("split") == "test")


def relevance_predictions(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """How relevant held-out items are to their users, predicted between 0 and 1, beside the actual relevance.

    A rating above the scale midpoint is relevant (1.0), any other is not. The
    factor model learns that on a keyed 70% of the ratings; held-out ratings
    whose user or item it never saw are left out.
    """
    valid = ratings.binarize_ratings(_valid(spark, root), ratings.midpoint_threshold())
    split, train, test = _train_and_test(valid.select("user_id", "item_id", "relevant"))
    model = recommend.fit_factor_model(train.withColumnRenamed("relevant", "rating"))
    path = f"{output_folder(spark, 'relevance', out_dir)}/predictions"
    recommend.predict_ratings(model, test).select(
        "user_id", "item_id", "relevant", clamp_unit("prediction").alias("score")).write.parquet(path)
    model.release()
    split.unpersist()
    return spark.read.parquet(path)


def user_top_items_holdout_metrics(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Fit on a keyed 70% of the ratings; rank and error metrics on the other 30%."""
    split, train, test = _train_and_test(_valid(spark, root))
    model = recommend.fit_factor_model(train)
    out = output_folder(spark, "holdout", out_dir)
    # The metrics read the lists twice; stored, they are scored once.
    recommend.recommend_items(model, 25).write.parquet(f"{out}/lists")
    lists = spark.read.parquet(f"{out}/lists")
    ranked = ranking.ranking_metrics(lists, ratings.relevant_pairs(test), require_relevant=True)
    preds = recommend.predict_ratings(model, test.select("user_id", "item_id", "rating"))
    path = f"{out}/metrics"
    ranked.unionByName(ranking.metric_rows(ranking.error_metrics(preds), {"test_rows": "n"})).write.parquet(path)
    model.release()
    split.unpersist()
    return spark.read.parquet(path)


def model_save_reload(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Predictions of the fitted model and of its saved-and-reloaded copy, per valid pair."""
    under, path = path, output_folder(spark, "factor-model", path)
    valid = _valid(spark, root).select("user_id", "item_id", "rating").persist()
    model = recommend.fit_factor_model(valid)
    model.save(path)
    reloaded = recommend.FactorModel.load(spark, path)
    pairs = valid.select("user_id", "item_id").distinct()
    both = recommend.predict_by({"prediction": model, "reloaded_prediction": reloaded}, pairs)
    both.write.parquet(f"{path}/predictions")
    publications.finish(spark, path, under)
    model.release()
    valid.unpersist()
    return spark.read.parquet(f"{path}/predictions")


def new_user_recommendations(spark: SparkSession, root: str, out_dir: str | None = None,
                             known_fraction: float = KNOWN_FRACTION) -> DataFrame:
    """The 25 best items of users whom the saved model has never seen, from their own ratings.

    The model is fitted on a keyed share of the users, saved and loaded again;
    the others are served without another fit.
    """
    out = output_folder(spark, "new-users", out_dir)
    valid = _valid(spark, root).withColumn("known", key_fraction("user_id") < known_fraction).persist()
    fitted = recommend.fit_factor_model(valid.where("known"))
    fitted.save(f"{out}/model")
    fitted.release()
    model = recommend.FactorModel.load(spark, f"{out}/model")
    recommend.recommend_to_new_users(model, valid.where("not known")).write.parquet(f"{out}/lists")
    valid.unpersist()
    publications.finish(spark, out, out_dir)
    return spark.read.parquet(f"{out}/lists")


def recommendations_per_dataset(spark: SparkSession, root: str, out_dir: str | None = None,
                                n: int = 1000, parallelism: int = 4) -> DataFrame:
    """The per-item job run independently for every dataset value, results tagged by dataset.

    Dataset names are a short list fetched once; each dataset is a filter of
    the same scan, gets its own model and writes under its own folder. Up to
    ``parallelism`` datasets run side by side, so that the many short steps of
    one fit leave no cores idle.
    """
    out_dir = output_folder(spark, "per-dataset", out_dir)
    raw = _raw(spark, root)
    names = sorted(r["dataset"] for r in raw.select("dataset").distinct().collect() if r["dataset"] is not None)

    def lists(i: int) -> DataFrame:
        run = recommendation_job(spark, raw.where(F.col("dataset") == names[i]), f"{out_dir}/{i}", "item", n)
        rows = recommend.list_rows(spark.read.parquet(run.ranked), "item_id", "user_id")
        return rows.select(F.lit(names[i]).alias("dataset"), "item_id", "user_id", "rank", "score")

    with ThreadPool(parallelism) as pool:
        parts = pool.map(inheritable_thread_target(spark)(lists), range(len(names)), chunksize=1)
    if not parts:
        return spark.createDataFrame([], "dataset string, item_id long, user_id long, rank int, score double")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def als_cross_validation(spark: SparkSession, root: str, model_path: str | None = None,
                         parallelism: int = 4) -> DataFrame:
    """Pick rank, iterations and regularisation by 3-fold cross-validated RMSE.

    Folds come from a hash of the (user, item) pair (``foldCol``), so they are
    disjoint, cover every valid row and do not depend on partitioning. Ids are
    indexed once for all fits; a held-out pair the fold's model never saw is
    left out of that fold's error. MLlib's cross-validator fits grid points
    in parallel and refits the best point on all rows, which is saved.
    """
    from pyspark.ml.evaluation import RegressionEvaluator
    from pyspark.ml.recommendation import ALS
    from pyspark.ml.tuning import CrossValidator
    valid = _valid(spark, root)
    users = recommend.dense_index(valid, "user_id", "user_ix").persist()
    items = recommend.dense_index(valid, "item_id", "item_ix").persist()
    fold = F.floor(key_fraction("user_id", "item_id", seed=CV_SEED) * CV_FOLDS).cast("int")
    indexed = (valid.join(users, "user_id").join(items, "item_id")
               .select("user_ix", "item_ix", F.col("rating").cast("float").alias("rating"), fold.alias("fold")))
    work_root(spark)  # with a checkpoint folder, a fit drops its shuffle files as it goes
    als = ALS(seed=recommend.DEFAULT_SEED, userCol="user_ix", itemCol="item_ix", ratingCol="rating",
              coldStartStrategy="drop", checkpointInterval=1)
    points, maps = [], []
    for r in CV_GRID["rank"]:
        for it in CV_GRID["max_iter"]:
            for reg in CV_GRID["reg_param"]:
                points.append((r, it, reg))
                maps.append({als.rank: r, als.maxIter: it, als.regParam: reg})
    evaluator = RegressionEvaluator(metricName="rmse", labelCol="rating", predictionCol="prediction")
    cv = CrossValidator(estimator=als, estimatorParamMaps=maps, evaluator=evaluator, foldCol="fold",
                        numFolds=CV_FOLDS, parallelism=parallelism, seed=int(CV_SEED))
    indexed = indexed.persist()
    try:
        fitted = cv.fit(indexed)
    finally:
        indexed.unpersist()
    means = list(fitted.avgMetrics)
    best = min(range(len(points)), key=lambda i: (means[i], *points[i]))
    best_model = recommend.FactorModel(fitted.bestModel, users, items)
    best_model.save(output_folder(spark, "cv-best-model", model_path))
    best_model.release()
    rows = [(r, it, reg, float(m), i == best) for i, ((r, it, reg), m) in enumerate(zip(points, means))]
    return spark.createDataFrame(rows, "rank int, max_iter int, reg_param double, mean_rmse double, best boolean")


# ---------------------------------------------------------------- reference SQL

_SQL_VALID = """
v AS (SELECT TRY_CAST(regexp_extract(trim(user_id), '^[+-]?[0-9]+') AS BIGINT) AS user_id,
             TRY_CAST(regexp_extract(trim(item_id), '^[+-]?[0-9]+') AS BIGINT) AS item_id,
             TRY_CAST(trim(affinity) AS DOUBLE) AS rating, dataset,
             regexp_full_match(trim(user_id), '[+-]?[0-9]+(\\.[0-9]+)?') AS u_ok,
             regexp_full_match(trim(item_id), '[+-]?[0-9]+(\\.[0-9]+)?') AS i_ok,
             regexp_full_match(trim(affinity), '[+-]?[0-9]+(\\.[0-9]+)?') AS r_ok,
             user_id AS raw_user, item_id AS raw_item, affinity AS raw_affinity
      FROM user_affinity),
ok AS (SELECT user_id, item_id, rating, dataset FROM v
       WHERE u_ok AND user_id IS NOT NULL AND i_ok AND item_id IS NOT NULL AND r_ok AND rating IS NOT NULL
         AND isfinite(rating))"""

NORMALIZED_RATINGS_SQL = "WITH" + _SQL_VALID + "\nSELECT user_id, item_id, rating, dataset FROM ok"

RATING_QUARANTINE_SQL = "WITH" + _SQL_VALID + """
SELECT raw_user AS user_id, raw_item AS item_id, raw_affinity AS affinity, dataset,
       CASE WHEN NOT COALESCE(u_ok AND user_id IS NOT NULL, FALSE) THEN 'user_id'
            WHEN NOT COALESCE(i_ok AND item_id IS NOT NULL, FALSE) THEN 'item_id' ELSE 'affinity' END AS reason
FROM v WHERE NOT COALESCE(u_ok AND user_id IS NOT NULL AND i_ok AND item_id IS NOT NULL AND r_ok
                          AND rating IS NOT NULL AND isfinite(rating), FALSE)"""

BINARIZED_RATINGS_SQL = "WITH" + _SQL_VALID + """
SELECT user_id, item_id, rating, CASE WHEN rating > 0 THEN 1.0 ELSE 0.0 END AS relevant FROM ok"""

MIDPOINT_RELEVANT_RATINGS_SQL = "WITH" + _SQL_VALID + """
SELECT user_id, item_id, rating, 2.5 AS threshold, CASE WHEN rating > 2.5 THEN 1.0 ELSE 0.0 END AS relevant FROM ok"""

RELEVANT_ITEM_SETS_SQL = "WITH" + _SQL_VALID + """
SELECT user_id, COALESCE(list_sort(list_distinct(list(item_id) FILTER (WHERE rating > 0))), []::BIGINT[]) AS items,
       CAST(len(COALESCE(list_distinct(list(item_id) FILTER (WHERE rating > 0)), [])) AS INTEGER) AS n_items
FROM ok GROUP BY user_id"""

KEYED_RATING_SPLIT_SQL = "WITH" + _SQL_VALID + """
SELECT user_id, item_id, rating,
       CASE WHEN CAST(concat('0x', substr(md5(concat('11:', CAST(user_id AS VARCHAR), ':', CAST(item_id AS VARCHAR))),
                                        1, 8)) AS BIGINT) / 4294967296.0 < 0.7 THEN 'train' ELSE 'test' END AS split
FROM ok"""

RATING_SUMMARY_SQL = "WITH" + _SQL_VALID + """
SELECT CAST(COUNT(*) AS BIGINT) AS ratings, CAST(COUNT(DISTINCT user_id) AS BIGINT) AS users,
       CAST(COUNT(DISTINCT item_id) AS BIGINT) AS items FROM ok"""

_SQL_POPULAR = _SQL_VALID + """,
top AS (SELECT item_id, ROW_NUMBER() OVER (ORDER BY COUNT(*) DESC, item_id) AS rank FROM ok GROUP BY item_id
        ORDER BY rank LIMIT 25),
lists AS (SELECT u.user_id, top.item_id, CAST(top.rank AS INTEGER) AS rank, (26 - top.rank) / 4.0 AS score
          FROM (SELECT DISTINCT user_id FROM ok) u, top)"""

POPULARITY_LISTS_SQL = "WITH" + _SQL_POPULAR + "\nSELECT user_id, item_id, rank, score FROM lists"

RANKING_METRICS_SQL = "WITH" + _SQL_POPULAR + """,
rel AS (SELECT DISTINCT user_id, item_id FROM ok WHERE rating > 0),
nrel AS (SELECT user_id, COUNT(*) AS n FROM rel GROUP BY 1),
h AS (SELECT l.user_id, l.rank, CASE WHEN rel.item_id IS NULL THEN 0 ELSE 1 END AS hit
      FROM lists l LEFT JOIN rel ON l.user_id = rel.user_id AND l.item_id = rel.item_id),
c AS (SELECT *, SUM(hit) OVER (PARTITION BY user_id ORDER BY rank) AS cum FROM h),
per AS (SELECT c.user_id, COALESCE(MAX(nrel.n), 0) AS n,
               SUM(CASE WHEN hit = 1 THEN cum / rank ELSE 0 END) AS ap_sum,
               SUM(CASE WHEN rank <= 1 THEN hit ELSE 0 END) AS h1, SUM(CASE WHEN rank <= 3 THEN hit ELSE 0 END) AS h3,
               SUM(CASE WHEN rank <= 5 THEN hit ELSE 0 END) AS h5,
               SUM(CASE WHEN rank <= 1 AND hit = 1 THEN 1 / log2(rank + 1) ELSE 0 END) AS d1,
               SUM(CASE WHEN rank <= 3 AND hit = 1 THEN 1 / log2(rank + 1) ELSE 0 END) AS d3,
               SUM(CASE WHEN rank <= 5 AND hit = 1 THEN 1 / log2(rank + 1) ELSE 0 END) AS d5
        FROM c LEFT JOIN nrel USING (user_id) GROUP BY c.user_id),
idcg AS (SELECT *, (SELECT SUM(1 / log2(i + 1)) FROM range(1, LEAST(n, 1) + 1) t(i)) AS i1,
                   (SELECT SUM(1 / log2(i + 1)) FROM range(1, LEAST(n, 3) + 1) t(i)) AS i3,
                   (SELECT SUM(1 / log2(i + 1)) FROM range(1, LEAST(n, 5) + 1) t(i)) AS i5 FROM per)
SELECT 'precision' AS metric, 1 AS k, AVG(h1 / 1.0) AS value FROM idcg
UNION ALL SELECT 'precision', 3, AVG(h3 / 3.0) FROM idcg
UNION ALL SELECT 'precision', 5, AVG(h5 / 5.0) FROM idcg
UNION ALL SELECT 'ndcg', 1, AVG(CASE WHEN n > 0 THEN d1 / i1 ELSE 0 END) FROM idcg
UNION ALL SELECT 'ndcg', 3, AVG(CASE WHEN n > 0 THEN d3 / i3 ELSE 0 END) FROM idcg
UNION ALL SELECT 'ndcg', 5, AVG(CASE WHEN n > 0 THEN d5 / i5 ELSE 0 END) FROM idcg
UNION ALL SELECT 'map', NULL, AVG(CASE WHEN n > 0 THEN ap_sum / n ELSE 0 END) FROM idcg"""

RATING_ERROR_METRICS_SQL = "WITH" + _SQL_VALID + """,
m AS (SELECT item_id, AVG(rating) AS mean FROM ok GROUP BY 1),
e AS (SELECT (m.mean - ok.rating) AS err, ok.rating FROM ok JOIN m USING (item_id))
SELECT sqrt(AVG(err * err)) AS rmse,
       CASE WHEN var_pop(rating) > 0 THEN 1 - AVG(err * err) / var_pop(rating) END AS r2,
       CAST(COUNT(*) AS BIGINT) AS n FROM e"""

RECOMMENDATION_LINES_SQL = "WITH" + _SQL_POPULAR + """
SELECT user_id, string_agg('[' || CAST(user_id AS VARCHAR) || ',' || CAST(item_id AS VARCHAR) || ','
                           || CAST(LEAST(GREATEST(score, 1.0), 5.0) AS VARCHAR) || ']', ',' ORDER BY rank) AS line,
       CAST(COUNT(*) AS INTEGER) AS n
FROM lists GROUP BY user_id"""

STAGE_SNAPSHOTS_SQL = "WITH" + _SQL_VALID + """
SELECT 'run-1' AS run_key, 'normalized' AS stage, dataset, user_id, item_id, rating FROM ok"""

ITEM_RATINGS_SQL = f"""
SELECT item_id, count(*) AS ratings, count(DISTINCT user_id) AS users, avg(rating) AS mean_rating
FROM ({NORMALIZED_RATINGS_SQL}) GROUP BY item_id"""
