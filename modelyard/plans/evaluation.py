"""Evaluation jobs over a table of scored rows (``scored_rows``).

Each job takes a session and the folder holding the tables and returns a
DataFrame. The ``*_SQL`` constants state the same results in plain SQL over
views named after the tables; the test suite runs them in DuckDB and compares.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from modelyard.operators import confusion, curves, lift, scored
from modelyard.session import read_table


def _scored(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "scored_rows")


def positive_scores(spark: SparkSession, root: str) -> DataFrame:
    """Score (positive-class probability) and label pairs of binary runs."""
    return scored.positive_scores(_scored(spark, root))


def threshold_counts(spark: SparkSession, root: str) -> DataFrame:
    """True and false positives at every distinct score of every binary run."""
    return curves.threshold_counts(_scored(spark, root))


def threshold_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Precision, recall, F1 and F0.5 at every threshold."""
    return curves.threshold_metrics(_scored(spark, root))


def roc_points(spark: SparkSession, root: str) -> DataFrame:
    """ROC curve points of every binary run."""
    return curves.roc_points(_scored(spark, root))


def pr_points(spark: SparkSession, root: str) -> DataFrame:
    """Precision-recall curve points of every binary run."""
    return curves.pr_points(_scored(spark, root))


def curve_areas(spark: SparkSession, root: str) -> DataFrame:
    """Trapezoid areas under ROC and PR per binary run."""
    return curves.curve_areas(_scored(spark, root))


def roc_report(spark: SparkSession, root: str) -> DataFrame:
    """Evaluation summary per binary run."""
    return curves.roc_report(_scored(spark, root))


def hard_prediction_areas(spark: SparkSession, root: str) -> DataFrame:
    """Areas computed from hard predictions instead of probabilities."""
    return curves.curve_areas(_scored(spark, root), score="prediction")


def binary_confusion(spark: SparkSession, root: str) -> DataFrame:
    """2x2 counts per binary run."""
    return confusion.binary_confusion(_scored(spark, root))


def binary_summary(spark: SparkSession, root: str) -> DataFrame:
    """Precision, recall and accuracy per binary run."""
    return confusion.binary_summary(_scored(spark, root))


def confusion_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Zero-filled confusion matrix per run."""
    return confusion.confusion_matrix(_scored(spark, root))


def confusion_report(spark: SparkSession, root: str) -> DataFrame:
    """Confusion matrix as text lines per run."""
    return confusion.confusion_report(_scored(spark, root))


def per_label_metrics(spark: SparkSession, root: str) -> DataFrame:
    """One-versus-rest metrics per run and class."""
    return confusion.per_label_metrics(_scored(spark, root)).drop("actual", "rows")


def micro_averages(spark: SparkSession, root: str) -> DataFrame:
    """Micro-averaged precision, recall and F per run."""
    return confusion.micro_averages(_scored(spark, root))


def macro_averages(spark: SparkSession, root: str) -> DataFrame:
    """Macro-averaged precision, recall and their harmonic mean per run."""
    return confusion.macro_averages(_scored(spark, root))


def accuracy_error(spark: SparkSession, root: str) -> DataFrame:
    """Accuracy and error per run."""
    return confusion.accuracy_error(_scored(spark, root))


def multiclass_report(spark: SparkSession, root: str) -> DataFrame:
    """One-row evaluation summary per run."""
    return confusion.multiclass_report(_scored(spark, root))


def named_metric(spark: SparkSession, root: str) -> DataFrame:
    """Metrics chosen by name: areas for binary runs, weighted metrics otherwise."""
    return confusion.named_metric(_scored(spark, root))


def class_gain_lift(spark: SparkSession, root: str) -> DataFrame:
    """Score-decile gain and lift per run and class, true positives as response."""
    return lift.class_gain_lift(_scored(spark, root))


def class_gain_lift_actual(spark: SparkSession, root: str) -> DataFrame:
    """Score-decile gain and lift counting actual class members."""
    return lift.class_gain_lift(_scored(spark, root), response="label")


def lift_report(spark: SparkSession, root: str) -> DataFrame:
    """Per run and class decile gains with totals."""
    return lift.lift_report(_scored(spark, root))


def random_tenths(spark: SparkSession, root: str) -> DataFrame:
    """Hash-based tenth of every distinct scored row."""
    return scored.random_tenths(_scored(spark, root))


def bucket_true_positives(spark: SparkSession, root: str) -> DataFrame:
    """True positives per run, class and random tenth."""
    return lift.bucket_true_positives(_scored(spark, root))


def random_tenth_gain_lift(spark: SparkSession, root: str) -> DataFrame:
    """Gain and lift over random tenths reordered by true positives."""
    return lift.random_tenth_gain_lift(_scored(spark, root))


def bucket_class_counts(spark: SparkSession, root: str) -> DataFrame:
    """Predicted-class counts per run and random tenth."""
    return lift.bucket_class_counts(_scored(spark, root))


def bucket_response_union(spark: SparkSession, root: str) -> DataFrame:
    """Predicted-class counts of the ten random tenths of each run, stacked in one table."""
    return lift.tenth_class_counts(_scored(spark, root)).select("run_id", "bucket", "prediction", "n")


def response_table(spark: SparkSession, root: str) -> DataFrame:
    """Response table per run and predicted class."""
    return lift.response_table(_scored(spark, root))


def probability_columns(spark: SparkSession, root: str) -> DataFrame:
    """Probability vectors split into one column per class."""
    return lift.probability_columns(_scored(spark, root))


def scored_row_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows and distinct rows per run, with a final 'all' row stacked underneath by a union."""
    rows = _scored(spark, root)
    per_run = rows.groupBy("run_id").agg(F.count(F.lit(1)).alias("rows"),
                                         F.countDistinct("row_id").alias("distinct_rows"))
    total = rows.agg(F.count(F.lit(1)).alias("rows"), F.countDistinct("run_id", "row_id").alias("distinct_rows"))
    return per_run.unionByName(total.select(F.lit("all").alias("run_id"), "rows", "distinct_rows"))


def label_prediction_crosstab(spark: SparkSession, root: str) -> DataFrame:
    """Per run and actual label, the count of each predicted class (zero-filled), as one wide row."""
    from modelyard.operators import profile
    rows = scored.labelled_rows(_scored(spark, root)).withColumn(
        "run_label", F.concat_ws(":", "run_id", F.col("label").cast("int").cast("string")))
    return profile.crosstab(rows, "run_label", "prediction")


# Shared SQL building blocks: distinct rows, binary runs and curve rows.
_SQL_DISTINCT = """
d AS (SELECT * FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY run_id, row_id ORDER BY row_id) AS rn
                     FROM scored_rows) WHERE rn = 1),
br AS (SELECT run_id FROM scored_rows WHERE probability IS NOT NULL GROUP BY run_id
       HAVING MIN(len(probability)) = 2 AND MAX(len(probability)) = 2)"""

_SQL_CURVE_ROWS = """,
c AS (SELECT d.run_id, probability[2] AS score, CASE WHEN label = 1 THEN 1 ELSE 0 END AS pos
      FROM d JOIN br USING (run_id)
      WHERE label IS NOT NULL AND probability IS NOT NULL AND NOT isnan(probability[2])),"""
_SQL_HARD_ROWS = """,
c AS (SELECT d.run_id, prediction AS score, CASE WHEN label = 1 THEN 1 ELSE 0 END AS pos
      FROM d JOIN br USING (run_id)
      WHERE label IS NOT NULL AND prediction IS NOT NULL AND NOT isnan(prediction)),"""
_SQL_CURVE_TAIL = """
s AS (SELECT run_id, score AS threshold, SUM(pos) AS tp_at, SUM(1 - pos) AS fp_at FROM c GROUP BY 1, 2),
t AS (SELECT run_id, threshold, tp_at, fp_at,
             SUM(tp_at) OVER (PARTITION BY run_id ORDER BY threshold DESC) AS tp,
             SUM(fp_at) OVER (PARTITION BY run_id ORDER BY threshold DESC) AS fp,
             SUM(tp_at) OVER (PARTITION BY run_id) AS p, SUM(fp_at) OVER (PARTITION BY run_id) AS n,
             ROW_NUMBER() OVER (PARTITION BY run_id ORDER BY threshold DESC) AS point,
             COUNT(*) OVER (PARTITION BY run_id) AS points
      FROM s)"""
_SQL_CURVE = _SQL_DISTINCT + _SQL_CURVE_ROWS + _SQL_CURVE_TAIL

THRESHOLD_COUNTS_SQL = "WITH" + _SQL_CURVE + """
SELECT run_id, threshold, CAST(tp AS BIGINT) AS tp, CAST(fp AS BIGINT) AS fp,
       CAST(p AS BIGINT) AS p, CAST(n AS BIGINT) AS n FROM t"""

THRESHOLD_METRICS_SQL = "WITH" + _SQL_CURVE + """,
m AS (SELECT run_id, threshold, tp / (tp + fp) AS pr, CASE WHEN p = 0 THEN 0 ELSE tp / p END AS re FROM t)
SELECT run_id, threshold, pr AS precision, re AS recall,
       CASE WHEN pr + re = 0 THEN 0 ELSE 2 * pr * re / (pr + re) END AS f1,
       CASE WHEN 0.25 * pr + re = 0 THEN 0 ELSE 1.25 * pr * re / (0.25 * pr + re) END AS f05
FROM m"""

ROC_POINTS_SQL = "WITH" + _SQL_CURVE + """
SELECT run_id, CAST(point AS INTEGER) AS point, threshold,
       CASE WHEN n = 0 THEN 0 ELSE fp / n END AS fpr, CASE WHEN p = 0 THEN 0 ELSE tp / p END AS tpr FROM t
UNION ALL SELECT DISTINCT run_id, 0, NULL, 0.0, 0.0 FROM t
UNION ALL SELECT DISTINCT run_id, CAST(points + 1 AS INTEGER), NULL, 1.0, 1.0 FROM t"""

PR_POINTS_SQL = "WITH" + _SQL_CURVE + """
SELECT run_id, CAST(point AS INTEGER) AS point, threshold,
       CASE WHEN p = 0 THEN 0 ELSE tp / p END AS recall, tp / (tp + fp) AS precision FROM t
UNION ALL SELECT run_id, 0, NULL, 0.0, tp / (tp + fp) FROM t WHERE point = 1"""

_SQL_AREAS_TAIL = """,
roc AS (SELECT run_id, point, CASE WHEN n = 0 THEN 0 ELSE fp / n END AS x,
               CASE WHEN p = 0 THEN 0 ELSE tp / p END AS y FROM t
        UNION ALL SELECT DISTINCT run_id, 0, 0.0, 0.0 FROM t
        UNION ALL SELECT DISTINCT run_id, points + 1, 1.0, 1.0 FROM t),
pr AS (SELECT run_id, point, CASE WHEN p = 0 THEN 0 ELSE tp / p END AS x, tp / (tp + fp) AS y FROM t
       UNION ALL SELECT run_id, 0, 0.0, tp / (tp + fp) FROM t WHERE point = 1),
ra AS (SELECT run_id, SUM(seg) AS a FROM (
         SELECT run_id, (x - LAG(x) OVER w) * (y + LAG(y) OVER w) / 2 AS seg FROM roc
         WINDOW w AS (PARTITION BY run_id ORDER BY point)) GROUP BY 1),
pa AS (SELECT run_id, SUM(seg) AS a FROM (
         SELECT run_id, (x - LAG(x) OVER w) * (y + LAG(y) OVER w) / 2 AS seg FROM pr
         WINDOW w AS (PARTITION BY run_id ORDER BY point)) GROUP BY 1)"""

_SQL_AREAS = "WITH" + _SQL_CURVE + _SQL_AREAS_TAIL

CURVE_AREAS_SQL = _SQL_AREAS + """
SELECT run_id, ra.a AS area_under_roc, pa.a AS area_under_pr FROM ra JOIN pa USING (run_id)"""

ROC_REPORT_SQL = _SQL_AREAS + """,
tot AS (SELECT run_id, MAX(p) AS positives, MAX(n) AS negatives, COUNT(*) AS thresholds,
               MAX(CASE WHEN point = 1 THEN tp / (tp + fp) END) AS top_precision FROM t GROUP BY 1)
SELECT run_id, CAST(positives + negatives AS BIGINT) AS rows, CAST(positives AS BIGINT) AS positives,
       CAST(negatives AS BIGINT) AS negatives, CAST(thresholds AS BIGINT) AS thresholds,
       ra.a AS area_under_roc, pa.a AS area_under_pr, top_precision
FROM tot JOIN ra USING (run_id) JOIN pa USING (run_id)"""

POSITIVE_SCORES_SQL = "WITH" + _SQL_DISTINCT + """
SELECT d.run_id, row_id, probability[2] AS score, CAST(label AS DOUBLE) AS label,
       CASE WHEN label IS NULL THEN NULL ELSE label = 1 END AS positive
FROM d JOIN br USING (run_id)"""

BINARY_CONFUSION_SQL = "WITH" + _SQL_DISTINCT + """
SELECT d.run_id,
       CAST(COUNT(*) FILTER (WHERE label = 1 AND prediction = 1) AS BIGINT) AS tp,
       CAST(COUNT(*) FILTER (WHERE label <> 1 AND prediction = 1) AS BIGINT) AS fp,
       CAST(COUNT(*) FILTER (WHERE label = 1 AND prediction <> 1) AS BIGINT) AS fn,
       CAST(COUNT(*) FILTER (WHERE label <> 1 AND prediction <> 1) AS BIGINT) AS tn
FROM d JOIN br USING (run_id) WHERE label IS NOT NULL AND prediction IS NOT NULL GROUP BY 1"""

BINARY_SUMMARY_SQL = "WITH b AS (" + BINARY_CONFUSION_SQL + """)
SELECT run_id, CASE WHEN tp + fp = 0 THEN 0 ELSE tp / (tp + fp) END AS precision,
       CASE WHEN tp + fn = 0 THEN 0 ELSE tp / (tp + fn) END AS recall,
       (tp + tn) / (tp + fp + fn + tn) AS accuracy FROM b"""

_SQL_CELLS_TAIL = """,
l AS (SELECT run_id, CAST(label AS DOUBLE) AS label, prediction FROM d
      WHERE label IS NOT NULL AND prediction IS NOT NULL),
cls AS (SELECT run_id, label AS c FROM l UNION SELECT run_id, prediction FROM l),
cells AS (SELECT run_id, label, prediction, COUNT(*) AS n FROM l GROUP BY ALL),
pl AS (SELECT cls.run_id, cls.c AS label,
              COALESCE((SELECT SUM(n) FROM cells x WHERE x.run_id = cls.run_id AND x.label = cls.c
                        AND x.prediction = cls.c), 0) AS tp,
              COALESCE((SELECT SUM(n) FROM cells x WHERE x.run_id = cls.run_id AND x.prediction = cls.c), 0) AS pc,
              COALESCE((SELECT SUM(n) FROM cells x WHERE x.run_id = cls.run_id AND x.label = cls.c), 0) AS ac,
              (SELECT SUM(n) FROM cells x WHERE x.run_id = cls.run_id) AS rows
       FROM cls),
m AS (SELECT run_id, label, tp, pc - tp AS fp, ac - tp AS fn, rows - pc - ac + tp AS tn, ac, rows,
             CASE WHEN pc = 0 THEN 0 ELSE tp / pc END AS pr, CASE WHEN ac = 0 THEN 0 ELSE tp / ac END AS re
      FROM pl),
m2 AS (SELECT *, CASE WHEN pr + re = 0 THEN 0 ELSE 2 * pr * re / (pr + re) END AS f1 FROM m)"""
_SQL_CELLS = "WITH" + _SQL_DISTINCT + _SQL_CELLS_TAIL

CONFUSION_MATRIX_SQL = _SQL_CELLS + """
SELECT a.run_id, a.c AS label, b.c AS prediction, CAST(COALESCE(cells.n, 0) AS BIGINT) AS n
FROM cls a JOIN cls b USING (run_id)
LEFT JOIN cells ON cells.run_id = a.run_id AND cells.label = a.c AND cells.prediction = b.c"""

PER_LABEL_METRICS_SQL = _SQL_CELLS + """
SELECT run_id, label, CAST(tp AS BIGINT) AS tp, CAST(fp AS BIGINT) AS fp, CAST(fn AS BIGINT) AS fn,
       CAST(tn AS BIGINT) AS tn, pr AS precision, re AS recall, f1 FROM m2"""

MICRO_AVERAGES_SQL = _SQL_CELLS + """,
s AS (SELECT run_id, SUM(tp) AS tp, SUM(fp) AS fp, SUM(fn) AS fn FROM m2 GROUP BY 1),
r AS (SELECT run_id, CASE WHEN tp + fp = 0 THEN 0 ELSE tp / (tp + fp) END AS p,
             CASE WHEN tp + fn = 0 THEN 0 ELSE tp / (tp + fn) END AS r FROM s)
SELECT run_id, p AS precision, r AS recall, CASE WHEN p + r = 0 THEN 0 ELSE 2 * p * r / (p + r) END AS f FROM r"""

MACRO_AVERAGES_SQL = _SQL_CELLS + """,
r AS (SELECT run_id, AVG(pr) AS p, AVG(re) AS r FROM m2 GROUP BY 1)
SELECT run_id, p AS precision, r AS recall, CASE WHEN p + r = 0 THEN 0 ELSE 2 * p * r / (p + r) END AS f FROM r"""

MULTICLASS_REPORT_SQL = _SQL_CELLS + """,
r AS (SELECT run_id, MAX(rows) AS rows, COUNT(*) AS classes, SUM(tp) / MAX(rows) AS accuracy,
             SUM(tp) AS tp, SUM(fp) AS fp, SUM(fn) AS fn,
             AVG(pr) AS mp, AVG(re) AS mr, SUM(f1 * ac / rows) AS wf1 FROM m2 GROUP BY 1)
SELECT run_id, CAST(rows AS BIGINT) AS rows, CAST(classes AS INTEGER) AS classes, accuracy,
       CASE WHEN tp = 0 THEN 0 ELSE 2 * (tp / (tp + fp)) * (tp / (tp + fn)) / ((tp / (tp + fp)) + (tp / (tp + fn))) END
         AS micro_f,
       mp AS macro_precision, mr AS macro_recall,
       CASE WHEN mp + mr = 0 THEN 0 ELSE 2 * mp * mr / (mp + mr) END AS macro_f, wf1 AS weighted_f1
FROM r"""

ACCURACY_ERROR_SQL = "WITH" + _SQL_DISTINCT + """
SELECT run_id, CAST(COUNT(*) AS BIGINT) AS rows, AVG(CASE WHEN label = prediction THEN 1.0 ELSE 0.0 END) AS accuracy,
       1 - AVG(CASE WHEN label = prediction THEN 1.0 ELSE 0.0 END) AS error
FROM d WHERE label IS NOT NULL AND prediction IS NOT NULL GROUP BY 1"""

_SQL_TENTH = ("CAST(FLOOR(10 * CAST(CONCAT('0x', SUBSTR(MD5(CONCAT('11:', CAST(row_id AS VARCHAR))), 1, 8)) AS BIGINT)"
              " / 4294967296.0) + 1 AS INTEGER)")

RANDOM_TENTHS_SQL = "WITH" + _SQL_DISTINCT + f"""
SELECT run_id, row_id, {_SQL_TENTH} AS bucket FROM d"""

BUCKET_CLASS_COUNTS_SQL = "WITH" + _SQL_DISTINCT + f""",
r AS (SELECT run_id, prediction, {_SQL_TENTH} AS bucket FROM d WHERE prediction IS NOT NULL),
g AS (SELECT DISTINCT run_id, prediction, b.bucket FROM r, range(1, 11) b(bucket))
SELECT g.run_id, CAST(g.bucket AS INTEGER) AS bucket, g.prediction,
       CAST((SELECT COUNT(*) FROM r WHERE r.run_id = g.run_id AND r.prediction = g.prediction
             AND r.bucket = g.bucket) AS BIGINT) AS n
FROM g"""

_SQL_CLASS_ROWS = "WITH" + _SQL_DISTINCT + """,
e AS (SELECT * FROM d WHERE label IS NOT NULL AND prediction IS NOT NULL AND probability IS NOT NULL
      AND len(list_filter(probability, lambda x: isnan(x) OR x IS NULL)) = 0),
cp AS (SELECT run_id, row_id, label, prediction, CAST(g.i - 1 AS INTEGER) AS class, probability[g.i] AS p
       FROM e, LATERAL (SELECT UNNEST(range(1, len(e.probability) + 1)) AS i) g)"""

BUCKET_TRUE_POSITIVES_SQL = _SQL_CLASS_ROWS + f""",
grid AS (SELECT DISTINCT run_id, class, b.bucket FROM cp, range(1, 11) b(bucket)),
hits AS (SELECT run_id, CAST(prediction AS INTEGER) AS class, {_SQL_TENTH} AS bucket, COUNT(*) AS tp
         FROM e WHERE label = prediction GROUP BY ALL)
SELECT grid.run_id, grid.class, CAST(grid.bucket AS INTEGER) AS bucket, CAST(COALESCE(tp, 0) AS BIGINT) AS tp
FROM grid LEFT JOIN hits USING (run_id, class, bucket)"""

RANDOM_TENTH_GAIN_LIFT_SQL = "WITH btp AS (" + BUCKET_TRUE_POSITIVES_SQL + """),
k AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY run_id, class ORDER BY tp DESC, bucket) AS k FROM btp),
c AS (SELECT *, SUM(tp) OVER (PARTITION BY run_id, class ORDER BY k) AS cum,
             SUM(tp) OVER (PARTITION BY run_id, class) AS total FROM k)
SELECT run_id, class, CAST(k AS INTEGER) AS k, bucket, tp AS response,
       CASE WHEN total > 0 THEN 100.0 * cum / total END AS gain,
       CASE WHEN total > 0 THEN 100.0 * cum / total / (10.0 * k) END AS lift
FROM c"""


def _class_gain_lift_sql(response: str) -> str:
    return _SQL_CLASS_ROWS + f""",
rk AS (SELECT *, NTILE(10) OVER (PARTITION BY run_id, class ORDER BY p DESC, row_id) AS bucket FROM cp),
cnt AS (SELECT run_id, class, bucket, SUM(CASE WHEN {response} THEN 1 ELSE 0 END) AS response
        FROM rk GROUP BY ALL),
grid AS (SELECT DISTINCT run_id, class, b.bucket FROM cp, range(1, 11) b(bucket)),
f AS (SELECT grid.run_id, grid.class, grid.bucket, COALESCE(response, 0) AS response
      FROM grid LEFT JOIN cnt USING (run_id, class, bucket)),
c AS (SELECT *, SUM(response) OVER (PARTITION BY run_id, class ORDER BY bucket) AS cum,
             SUM(response) OVER (PARTITION BY run_id, class) AS total FROM f)
SELECT run_id, class, CAST(bucket AS INTEGER) AS bucket, CAST(response AS BIGINT) AS response,
       CASE WHEN total > 0 THEN 100.0 * cum / total END AS gain,
       CASE WHEN total > 0 THEN 100.0 * cum / total / (10.0 * bucket) END AS lift
FROM c"""


CLASS_GAIN_LIFT_SQL = _class_gain_lift_sql("label = class AND prediction = class")
CLASS_GAIN_LIFT_ACTUAL_SQL = _class_gain_lift_sql("label = class")

RESPONSE_TABLE_SQL = "WITH bc AS (" + BUCKET_CLASS_COUNTS_SQL + """),
tot AS (SELECT run_id, SUM(n) // 10 AS b FROM bc GROUP BY 1),
k AS (SELECT bc.*, tot.b, ROW_NUMBER() OVER (PARTITION BY bc.run_id, prediction ORDER BY n DESC, bucket) AS k
      FROM bc JOIN tot USING (run_id)),
c AS (SELECT *, SUM(n) OVER (PARTITION BY run_id, prediction ORDER BY k) AS cum FROM k)
SELECT run_id, prediction, CAST(k AS INTEGER) AS k, bucket, n AS count, CAST(b * k AS BIGINT) AS population,
       CAST((b // 10) * k AS BIGINT) AS baseline, CAST(cum AS BIGINT) AS cumulative,
       CASE WHEN (b // 10) * k = 0 THEN NULL ELSE cum / ((b // 10) * k) END AS gain,
       CASE WHEN b = 0 THEN NULL ELSE n / b END AS lift
FROM c"""

PROBABILITY_COLUMNS_SQL = """
SELECT run_id, row_id, label, prediction,
       probability[1] AS probability_0, probability[2] AS probability_1, probability[3] AS probability_2,
       probability[4] AS probability_3, probability[5] AS probability_4
FROM scored_rows"""

SCORED_ROW_COUNTS_SQL = """
SELECT run_id, CAST(COUNT(*) AS BIGINT) AS rows, CAST(COUNT(DISTINCT row_id) AS BIGINT) AS distinct_rows
FROM scored_rows GROUP BY 1
UNION ALL
SELECT 'all', CAST(COUNT(*) AS BIGINT), CAST((SELECT COUNT(*) FROM (SELECT DISTINCT run_id, row_id FROM scored_rows))
                                            AS BIGINT) FROM scored_rows"""

HARD_PREDICTION_AREAS_SQL = ("WITH" + _SQL_DISTINCT + _SQL_HARD_ROWS + _SQL_CURVE_TAIL + _SQL_AREAS_TAIL + """
SELECT run_id, ra.a AS area_under_roc, pa.a AS area_under_pr FROM ra JOIN pa USING (run_id)""")

LIFT_REPORT_SQL = "WITH g AS (" + CLASS_GAIN_LIFT_SQL + """),
er AS (SELECT run_id, COUNT(*) AS rows FROM (""" + _SQL_CLASS_ROWS + """ SELECT DISTINCT run_id, row_id FROM e)
       GROUP BY 1)
SELECT g.run_id, g.class, CAST(MAX(er.rows) AS BIGINT) AS rows, CAST(SUM(response) AS BIGINT) AS true_positives,
       CASE WHEN SUM(response) > 0 THEN list(gain ORDER BY bucket) END AS gains,
       CASE WHEN SUM(response) > 0 THEN MAX(CASE WHEN bucket = 1 THEN lift END) END AS top_lift
FROM g JOIN er USING (run_id) GROUP BY g.run_id, g.class"""

NAMED_METRIC_SQL = ("WITH" + _SQL_DISTINCT + _SQL_CURVE_ROWS + _SQL_CURVE_TAIL + _SQL_AREAS_TAIL + _SQL_CELLS_TAIL + """,
mm AS (SELECT * FROM m2 WHERE run_id NOT IN (SELECT run_id FROM br))
SELECT run_id, 'areaUnderROC' AS metric, a AS value FROM ra
UNION ALL SELECT run_id, 'areaUnderPR', a FROM pa
UNION ALL SELECT run_id, 'accuracy', SUM(tp) / MAX(rows) FROM mm GROUP BY 1
UNION ALL SELECT run_id, 'f1', SUM(f1 * ac / rows) FROM mm GROUP BY 1
UNION ALL SELECT run_id, 'weightedPrecision', SUM(pr * ac / rows) FROM mm GROUP BY 1
UNION ALL SELECT run_id, 'weightedRecall', SUM(re * ac / rows) FROM mm GROUP BY 1""")

CONFUSION_REPORT_SQL = _SQL_CELLS + """,
k AS (SELECT run_id, COUNT(*) AS nk, MAX(CASE WHEN c = 1 THEN 1 ELSE 0 END) AS has1 FROM cls GROUP BY 1),
o AS (SELECT cls.run_id, c, CASE WHEN nk = 2 AND has1 = 1 AND c = 1 THEN -1e300 ELSE c END AS ok,
             CASE WHEN c = floor(c) THEN CAST(CAST(c AS BIGINT) AS VARCHAR) ELSE CAST(c AS VARCHAR) END AS txt
      FROM cls JOIN k USING (run_id)),
g AS (SELECT a.run_id, a.c AS lc, a.ok AS lok, a.txt AS ltxt, b.ok AS pok,
             CAST(COALESCE(cells.n, 0) AS VARCHAR) AS cnt
      FROM o a JOIN o b USING (run_id)
      LEFT JOIN cells ON cells.run_id = a.run_id AND cells.label = a.c AND cells.prediction = b.c)
SELECT run_id, 1 AS rowid, 'label,' || string_agg(txt, ',' ORDER BY ok) AS row_values FROM o GROUP BY run_id
UNION ALL
SELECT run_id, CAST(1 + ROW_NUMBER() OVER (PARTITION BY run_id ORDER BY lok) AS INTEGER),
       ltxt || ',' || line FROM (SELECT run_id, lok, ltxt, string_agg(cnt, ',' ORDER BY pok) AS line
                                 FROM g GROUP BY run_id, lok, ltxt)"""
