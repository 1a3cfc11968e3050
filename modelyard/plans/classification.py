"""Classification jobs: random forests and logistic regression with their evaluation.

Training and scoring are ``pyspark.ml`` estimators, distributed by MLlib.
Splits and folds come from a hash of each row's id, not from ``randomSplit``,
so they are the same on any cluster and partitioning. Scored test rows feed
the DataFrame curve and confusion operators of this package.
"""

from __future__ import annotations

from itertools import product

from pyspark.ml.classification import (LogisticRegression, RandomForestClassificationModel,
                                       RandomForestClassifier)
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import vector_to_array
from pyspark.ml.tuning import CrossValidator, CrossValidatorModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from modelyard.functions import key_fraction
from modelyard.operators import confusion, curves, features, gate
from modelyard.plans.profiling import AGE_SPLITS, CREDIT_FEATURES, LABEL
from modelyard.session import output_folder, owns, read_if_written, read_table, run_folder, write_mode
from modelyard.sources import files, history, publications, libsvm

SEED = 42
CV_SEED = "12345"
FOREST_DEFAULTS = dict(numTrees=3, maxDepth=4, maxBins=32, impurity="gini", featureSubsetStrategy="auto")
PIPELINE_FOREST = dict(numTrees=3, maxDepth=5, maxBins=5, impurity="gini", minInfoGain=0.01,
                       minInstancesPerNode=4, subsamplingRate=0.1)
GRID = {"max_bins": (5, 32), "max_depth": (4, 5), "impurity": ("gini", "entropy"), "num_trees": (3, 10),
        "subsample": (0.1, 1.0)}
GRID_PARAMS = {"max_bins": "maxBins", "max_depth": "maxDepth", "impurity": "impurity", "num_trees": "numTrees",
               "subsample": "subsamplingRate"}


def _split(df: DataFrame, key: str, train_fraction: float):
    h = key_fraction(F.col(key))
    return df.where(h < train_fraction), df.where(h >= train_fraction)


def fit_cached(estimator, data: DataFrame, train: DataFrame):
    """Fit ``estimator`` on ``train`` while ``data`` (its source) is persisted.

    Tree and L-BFGS fits pass over their input several times; persisting the
    prepared features keeps parsing and assembling to one pass. The cache is
    released once the model is fitted.
    """
    data.persist()
    try:
        return estimator.fit(train)
    finally:
        data.unpersist()


def _save_model(model, path: str) -> None:
    """Save a fitted model; an existing one is replaced only inside this run's own folders."""
    writer = model.write()
    (writer.overwrite() if owns(path) else writer).save(path)


def forest(**params) -> RandomForestClassifier:
    """A random forest with the job's defaults, overridden by ``params``."""
    settings = dict(FOREST_DEFAULTS)
    settings.update(params)
    return RandomForestClassifier(featuresCol="features", labelCol="label", seed=SEED, **settings)


# ---------------------------------------------------------------- LIBSVM points

def _svm(spark: SparkSession, root: str):
    return libsvm.parse_points(read_table(spark, root, "svm_lines"))


def svm_points(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Well-formed LIBSVM lines as label and 0-based sparse indices and values.

    Malformed lines are written with their id, text and reason to ``quarantine``
    in the run's output folder.
    """
    points, rejected = _svm(spark, root)
    out = output_folder(spark, "svm-points", out_dir)
    rejected.write.parquet(f"{out}/quarantine")
    publications.finish(spark, out, out_dir)
    return points


def _svm_forest(spark: SparkSession, root: str, path: str) -> DataFrame:
    """The held-out points, scored by a forest that was fitted on the others, saved at ``path`` and loaded again."""
    points, _ = _svm(spark, root)
    train, test = _split(libsvm.to_vectors(points), "point_id", 0.7)
    _save_model(forest().fit(train), path)
    return RandomForestClassificationModel.load(path).transform(test)


def svm_forest_test_error(spark: SparkSession, root: str, model_dir: str | None = None) -> DataFrame:
    """Forest on 70% of the points; test error on the rest, scored by the reloaded model."""
    out = output_folder(spark, "svm-forest", model_dir)
    scored = _svm_forest(spark, root, out)
    publications.finish(spark, out, model_dir)
    return scored.agg(F.count(F.lit(1)).alias("test_rows"),
                      F.sum((F.col("prediction") != F.col("label")).cast("long")).alias("errors")).select(
        "test_rows", F.coalesce("errors", F.lit(0)).cast("long").alias("errors"),
        F.when(F.col("test_rows") > 0, F.col("errors") / F.col("test_rows")).alias("test_error"))


def svm_forest_report(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Accuracy, averages and weighted F1 of a forest on the points it was not fitted on.

    The confusion matrix and the metrics per label go to the run's output folder.
    """
    out = output_folder(spark, "svm-forest-report", out_dir)
    scored = _svm_forest(spark, root, f"{out}/model").select(
        F.lit("svm").alias("run_id"), F.col("point_id").alias("row_id"), F.col("label").cast("int").alias("label"),
        "prediction", vector_to_array("probability").alias("probability"))
    scored.write.parquet(f"{out}/scored")
    scored = spark.read.parquet(f"{out}/scored")
    confusion.confusion_matrix(scored).write.parquet(f"{out}/confusion")
    confusion.per_label_metrics(scored).write.parquet(f"{out}/labels")
    publications.finish(spark, out, out_dir)
    return confusion.multiclass_report(scored).drop("run_id")


def _logistic(spark: SparkSession, root: str) -> DataFrame:
    points, _ = _svm(spark, root)
    data = libsvm.to_vectors(points)
    train, test = _split(data, "point_id", 0.6)
    lr = LogisticRegression(featuresCol="features", labelCol="label", fitIntercept=False, regParam=0.0,
                            maxIter=100, tol=1e-6, family="binomial")
    model = fit_cached(lr, data, train)
    return model.transform(test).select("point_id", "label",
                                        vector_to_array("probability")[1].alias("score"))


def logistic_scores(spark: SparkSession, root: str) -> DataFrame:
    """Probability of label 1 for each held-out point, from a logistic model without intercept."""
    return _logistic(spark, root)


def svm_logistic_roc(spark: SparkSession, root: str) -> DataFrame:
    """Test rows and the ROC and PR areas of the logistic model."""
    scores = _logistic(spark, root)
    rows = scores.select(F.lit("svm").alias("run_id"), "point_id", "score", (F.col("label") == 1.0).alias("positive"))
    areas = curves.areas_from_scores(rows)
    return areas.select((F.col("positives") + F.col("negatives")).cast("long").alias("test_rows"),
                        "area_under_roc", "area_under_pr")


# ---------------------------------------------------------------- credit accounts

def credit_rows(credit: DataFrame, with_age_bucket: bool = False, unlabelled: bool = False) -> DataFrame:
    """Accounts once each, with an ML ``features`` vector (nulls as 0); only labelled ones unless told otherwise."""
    rows = (credit if unlabelled else credit.where(F.col(LABEL).isNotNull())).dropDuplicates(["id"])
    cols = list(CREDIT_FEATURES)
    if with_age_bucket:
        rows = features.bucketize(rows, "age", AGE_SPLITS, out="age_bucket")
        cols.append("age_bucket")
    return features.assemble(rows, cols, LABEL, keep=["id"], unlabelled=unlabelled)


def _scored_accounts(model: RandomForestClassificationModel, accounts: DataFrame) -> DataFrame:
    return model.transform(accounts).select("id", F.col("label").cast("int").alias("label"), "prediction",
                                            vector_to_array("probability").alias("probability"))


def credit_forest_scores(spark: SparkSession, root: str) -> DataFrame:
    """Held-out accounts scored by the default forest: label, prediction, probabilities."""
    data = credit_rows(read_table(spark, root, "credit_accounts"))
    train, test = _split(data, "id", 0.7)
    return _scored_accounts(fit_cached(forest(), data, train), test)


def default_risk(credit: DataFrame, model_path: str) -> DataFrame:
    """Every account's probability of default by the forest saved at ``model_path``, its outcome known or not."""
    model = RandomForestClassificationModel.load(model_path)
    score = F.col("probability")[1]
    return _scored_accounts(model, credit_rows(credit, unlabelled=True)).select(
        "id", "label", score.alias("score"), (score > 0.5).cast("double").alias("prediction"))


def score_all_accounts(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Probability of default of all accounts, those without a known outcome among them.

    The default forest is fitted on the training accounts and saved; scoring
    loads it from there. Model and scores lie in the run's output folder.
    """
    out = output_folder(spark, "account-scores", out_dir)
    credit = read_table(spark, root, "credit_accounts")
    data = credit_rows(credit)
    _save_model(fit_cached(forest(), data, _split(data, "id", 0.7)[0]), f"{out}/model")
    default_risk(credit, f"{out}/model").write.parquet(f"{out}/scores")
    publications.finish(spark, out, out_dir)
    return spark.read.parquet(f"{out}/scores")


def forest_confusion_report(spark: SparkSession, root: str) -> DataFrame:
    """The forest's hits and misses on held-out accounts as three text lines, class 1 first."""
    scored = credit_forest_scores(spark, root)
    count = lambda label, predicted: F.count_if((F.col("label") == label) & (F.col("prediction") == predicted)).cast("string")
    counts = scored.agg(*[count(a, b).alias(f"n{a}{b}") for a in (1, 0) for b in (1, 0)])
    lines = [F.lit("label,1,0"), F.concat_ws(",", F.lit("1"), "n11", "n10"), F.concat_ws(",", F.lit("0"), "n01", "n00")]
    return counts.select(F.inline(F.array(*[
        F.struct(F.lit(i + 1).alias("rowid"), line.alias("row_values")) for i, line in enumerate(lines)])))


def _binary_metrics(scored: DataFrame) -> DataFrame:
    """accuracy and both areas of a scored test set, as (metric, value) rows."""
    rows = scored.select(F.lit("run").alias("run_id"), vector_to_array("probability")[1].alias("score"),
                         (F.col("label") == 1.0).alias("positive"), "label", "prediction")
    areas = curves.areas_from_scores(rows.select("run_id", "score", "positive"))
    acc = rows.agg(F.avg((F.col("label") == F.col("prediction")).cast("double")).alias("accuracy"))
    a = areas.select(F.explode(F.array(
        F.struct(F.lit("area_under_roc").alias("metric"), F.col("area_under_roc").alias("value")),
        F.struct(F.lit("area_under_pr").alias("metric"), F.col("area_under_pr").alias("value")))).alias("m"))
    b = acc.select(F.struct(F.lit("accuracy").alias("metric"), F.col("accuracy").alias("value")).alias("m"))
    return b.unionByName(a).select("m.metric", F.col("m.value").cast("double").alias("value"))


def forest_per_dataset(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """One forest per dataset (credit accounts, LIBSVM points), each with its own model and results."""
    out = output_folder(spark, "forest-per-dataset", out_dir)
    credit = credit_rows(read_table(spark, root, "credit_accounts"))
    points, _ = _svm(spark, root)
    datasets = {"credit": (credit, "id"), "svm": (libsvm.to_vectors(points), "point_id")}
    parts = []
    for name, (data, key) in datasets.items():
        train, test = _split(data, key, 0.7)
        model = fit_cached(forest(), data, train)
        _save_model(model, f"{out}/{name}/model")
        metrics = _binary_metrics(model.transform(test))
        metrics.write.mode(write_mode(f"{out}/{name}/metrics")).parquet(f"{out}/{name}/metrics")
        parts.append(spark.read.parquet(f"{out}/{name}/metrics").select(F.lit(name).alias("dataset"), "*"))
    publications.finish(spark, out, out_dir)
    return parts[0].unionByName(parts[1])


def tune_forest(train: DataFrame, grid: dict[str, tuple] | None = None, folds: int = 4,
                parallelism: int = 4) -> tuple[CrossValidatorModel, DataFrame]:
    """Choose a forest by k-fold cross-validated areaUnderROC on accounts with ``id``, ``label`` and ``features``.

    ``grid`` lists values under the names of GRID; a name left out keeps the
    values listed there. Folds come from a hash of the account id
    (``foldCol``); MLlib fits the grid points of a fold in parallel and refits
    the best one, the first of equals, on all of ``train``. Returns the fitted
    search and a report with one row per grid point.
    """
    values = GRID | (grid or {})
    points = list(product(*(values[name] for name in GRID)))
    rf = forest(minInfoGain=0.01, minInstancesPerNode=4)
    maps = [{rf.getParam(GRID_PARAMS[name]): value for name, value in zip(GRID, point)} for point in points]
    evaluator = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="probability",
                                              metricName="areaUnderROC", numBins=0)
    cv = CrossValidator(estimator=rf, estimatorParamMaps=maps, evaluator=evaluator, foldCol="fold",
                        numFolds=folds, parallelism=parallelism, seed=int(CV_SEED))
    folded = train.withColumn("fold", F.floor(key_fraction(F.col("id"), seed=CV_SEED) * folds).cast("int"))
    search = fit_cached(cv, folded, folded)
    means = list(search.avgMetrics)
    best = means.index(max(means))
    rows = [(*point, float(mean), i == best) for i, (point, mean) in enumerate(zip(points, means))]
    return search, train.sparkSession.createDataFrame(
        rows, "max_bins int, max_depth int, impurity string, num_trees int, subsample double, mean_auc double, best boolean")


def forest_grid_search(spark: SparkSession, root: str, grid: dict[str, tuple] | None = None) -> DataFrame:
    """k-fold search over bins, depth, impurity, trees and subsampling on the credit training rows."""
    train, _ = _split(credit_rows(read_table(spark, root, "credit_accounts")), "id", 0.7)
    return tune_forest(train, grid)[1]


def tuned_forest_scores(spark: SparkSession, root: str, grid: dict[str, tuple] | None = None,
                        out_dir: str | None = None) -> DataFrame:
    """Held-out accounts scored by the forest that cross-validation chose on the others.

    The run's output folder keeps the winner (``model``), which is loaded from
    there to score, and every grid point with its mean area (``grid``).
    """
    out = output_folder(spark, "tuned-forest", out_dir)
    train, test = _split(credit_rows(read_table(spark, root, "credit_accounts")), "id", 0.7)
    search, report = tune_forest(train, grid)
    _save_model(search.bestModel, f"{out}/model")
    report.write.parquet(f"{out}/grid")
    publications.finish(spark, out, out_dir)
    return _scored_accounts(RandomForestClassificationModel.load(f"{out}/model"), test)


def read_credit_csv(spark: SparkSession, path: str) -> DataFrame:
    """Credit accounts from header CSV files, numeric types inferred."""
    return files.read_inferred_csv(spark, path)


def credit_forest_job(spark: SparkSession, credit: DataFrame, runs: DataFrame, settings: DataFrame,
                      out_dir: str, branch: tuple[str, str, str] | None = None, run_id: int | None = None) -> DataFrame:
    """The whole credit-default job on a table of accounts.

    Bucketizes age, assembles features, fits the pipeline forest on the 70%
    hash split and scores the other 30%. The feature and scored tables are
    snapshots in a new folder below ``out_dir``. The run's areaUnderROC on the
    test rows goes through the promotion gate of ``branch`` (by default the
    first binomial branch of ``runs``), where it is compared with the branch's
    latest run in ``runs`` or in the job's own history, ``out_dir``/history. An
    accepted run saves its model, is added to that history and becomes the
    current version under ``out_dir``; a retry under the same ``run_id`` adds
    nothing to the history. Returns id, label, prediction and score.
    """
    folder, past = output_folder(spark, "credit-forest", out_dir), f"{out_dir}/history"
    snapshots = f"{folder}/snapshots"
    data = credit_rows(credit, with_age_bucket=True)
    history.write_snapshot(data.select("id", "label", vector_to_array("features").alias("features"))
                           .withColumn("dataset", F.lit("credit")), snapshots, "credit-forest", "features")
    train, test = _split(data, "id", 0.7)
    model = fit_cached(forest(**PIPELINE_FOREST), data, train)
    scored = model.transform(test).select("id", "label", "prediction",
                                          vector_to_array("probability")[1].alias("score"))
    history.write_snapshot(scored.withColumn("dataset", F.lit("credit")), snapshots, "credit-forest", "scored")
    result = history.read_snapshot(spark, snapshots, "credit-forest", "scored").select(
        "id", F.col("label").cast("int").alias("label"), "prediction", "score")
    branch = branch or _first_binomial_branch(runs)
    columns = [*gate.BRANCH, "run_id", "recorded_at", "area_under_roc"]
    known = runs.select(columns).unionByName(read_if_written(spark, history.HISTORY_SCHEMA, past).select(columns))
    if run_id is None:
        run_id = int(known.agg(F.max("run_id")).first()[0] or 0) + 1
    earlier = known.where(_branch_filter(branch) & (F.col("run_id") != run_id))
    area = _test_area(result)
    if _gate_accepts(area, earlier, settings.where(_branch_filter(branch))):
        _save_model(model, f"{folder}/model")
        history.append_runs(spark, _run_document(run_id, result, area, branch), past)
        publications.finish(spark, folder, out_dir)
    return result


def credit_forest_training(spark: SparkSession, csv_path: str, root: str, out_dir: str | None = None,
                           branch: tuple[str, str, str] | None = None, run_id: int | None = None) -> DataFrame:
    """The credit-default job on accounts from header CSV files, gated by the tables in ``root``."""
    return credit_forest_job(spark, read_credit_csv(spark, csv_path), read_table(spark, root, "run_metrics"),
                             read_table(spark, root, "gate_settings"), out_dir or run_folder(spark, "credit-forest"),
                             branch, run_id)


def _first_binomial_branch(runs: DataFrame) -> tuple[str, str, str]:
    first = runs.where(F.col("task") == "binomial").select(*gate.BRANCH).orderBy(*gate.BRANCH).first()
    return tuple(first) if first else ("", "", "")


def _branch_filter(branch):
    return ((F.col("user_name") == branch[0]) & (F.col("pipeline_id") == branch[1])
            & (F.col("branch_id") == branch[2]))


def _test_area(scored: DataFrame) -> float | None:
    rows = scored.select(F.lit("run").alias("run_id"), "score", (F.col("label") == 1).alias("positive"))
    area = curves.areas_from_scores(rows).select("area_under_roc").first()
    return area[0] if area else None


def _gate_accepts(area: float | None, earlier: DataFrame, settings: DataFrame) -> bool:
    """The gate rule for a run's area. A branch without a metric name accepts every run, one with an unknown name none."""
    setting = gate.current_settings(settings).first()
    name = setting["metric_name"] if setting else None
    latest = earlier.orderBy(F.col("recorded_at").desc(), F.col("run_id").desc()).select("area_under_roc").first()
    value, previous, first_min, min_gain = (F.lit(x).cast("double") for x in (
        area, latest[0] if latest else None, setting["first_min"] if setting else None,
        setting["min_gain_pct"] if setting else None))
    name = F.lit(name).cast("string")
    passed = gate.decide(value, previous, first_min, min_gain, name, gate.known_metric(F.lit("binomial"), gate.metric_name(name)))
    return bool(settings.sparkSession.range(1).select(passed).first()[0])


def _run_document(run_id: int, scored: DataFrame, area: float | None, branch) -> DataFrame:
    """The history record of a run: id, branch, size, parameters and test metrics."""
    params = ";".join(f"{k}={v}" for k, v in PIPELINE_FOREST.items())
    doc = scored.agg(F.count(F.lit(1)).alias("dataset_rows"),
                     F.avg((F.col("label").cast("double") == F.col("prediction")).cast("double")).alias("accuracy"))
    return doc.select(F.lit(run_id).cast("long").alias("run_id"), F.lit(branch[0]).alias("user_name"),
                      F.lit(branch[1]).alias("pipeline_id"), F.lit(branch[2]).alias("branch_id"),
                      F.current_timestamp().alias("recorded_at"),
                      F.lit("RandomForestClassification").alias("algorithm"),
                      F.lit("binomial").alias("task"), F.col("dataset_rows").cast("long"), F.lit(False).alias("tuned"),
                      F.lit(params).alias("params"), "accuracy", F.lit(area).cast("double").alias("area_under_roc"))


def credit_csv_round_trip(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Write the credit table as header CSV into a new output folder and read it back with inferred types."""
    path = output_folder(spark, "credit-csv", out_dir)
    files.write_csv(read_table(spark, root, "credit_accounts"), path)
    publications.finish(spark, path, out_dir)
    return files.read_inferred_csv(spark, path)


CREDIT_CSV_ROUND_TRIP_SQL = """
SELECT id, limit_bal, CAST(education AS INTEGER) AS education, CAST(marriage AS INTEGER) AS marriage,
       CAST(age AS INTEGER) AS age, bill_amt1, bill_amt2, bill_amt3, bill_amt4, bill_amt5, pay_amt1, pay_amt2,
       pay_amt4, CAST(default_payment_next_month AS INTEGER) AS default_payment_next_month
FROM credit_accounts"""

_SQL_NUMBER = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"

SVM_POINTS_SQL = """
WITH k AS (SELECT point_id, string_split_regex(trim(line), ' +') AS tok FROM svm_lines
           WHERE trim(line) <> '' AND NOT starts_with(trim(line), '#')),
p AS (SELECT point_id, tok[1] AS label_text,
             list_transform(tok[2:], lambda x: {'ok': regexp_full_match(x, '[+-]?[0-9]+:""" + _SQL_NUMBER + """'),
                                                'i': TRY_CAST(split_part(x, ':', 1) AS INTEGER),
                                                'v': TRY_CAST(split_part(x, ':', 2) AS DOUBLE)}) AS f
      FROM k),
good AS (SELECT * FROM p
         WHERE regexp_full_match(label_text, '""" + _SQL_NUMBER + """')
           AND COALESCE(list_bool_and(list_transform(f, lambda x: x.ok AND x.i IS NOT NULL AND x.v IS NOT NULL
                                                                 AND x.i >= 1)), TRUE)
           AND COALESCE(list_bool_and(list_transform(range(2, len(f) + 1), lambda j: f[j].i > f[j - 1].i)), TRUE))
SELECT point_id, CAST(label_text AS DOUBLE) AS label,
       CAST((SELECT COALESCE(MAX(f[len(f)].i), 0) FROM good WHERE len(f) > 0) AS INTEGER) AS size,
       list_transform(f, lambda x: x.i - 1) AS indices, list_transform(f, lambda x: x.v) AS "values"
FROM good"""
