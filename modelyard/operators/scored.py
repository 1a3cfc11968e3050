"""Preparing classifier output (scored rows) for evaluation.

A scored table has ``run_id, row_id, label, prediction, probability`` where
``probability`` is an array (or ML vector) with one entry per class. The same
(run_id, row_id) may be delivered more than once; copies are identical, so
evaluation counts each once. A run is *binary* when all its non-null
probability vectors have exactly two entries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from modelyard.functions import key_hash

RUN, ROW = "run_id", "row_id"


def as_array(df: DataFrame, col: str = "probability") -> DataFrame:
    """Turn an ML vector column into ``array<double>``; arrays pass through."""
    from pyspark.ml.linalg import VectorUDT
    from pyspark.ml.functions import vector_to_array
    if isinstance(df.schema[col].dataType, VectorUDT):
        return df.withColumn(col, vector_to_array(col))
    return df


def distinct_rows(scored: DataFrame) -> DataFrame:
    """One row per (run_id, row_id)."""
    return scored.dropDuplicates([RUN, ROW])


def binary_run_ids(scored: DataFrame, prob: str = "probability") -> DataFrame:
    """Runs whose non-null probability vectors all have two entries."""
    sizes = scored.where(F.col(prob).isNotNull()).groupBy(RUN).agg(
        F.min(F.size(prob)).alias("_lo"), F.max(F.size(prob)).alias("_hi"))
    return sizes.where((F.col("_lo") == 2) & (F.col("_hi") == 2)).select(RUN)


def binary_rows(scored: DataFrame) -> DataFrame:
    """Distinct rows of binary runs only."""
    return distinct_rows(scored).join(binary_run_ids(scored), RUN, "left_semi")


def positive_scores(scored: DataFrame) -> DataFrame:
    """Score and label pairs of binary runs: score is the positive-class probability.

    ``positive`` is true for label 1 and false for any other non-null label
    (0 or -1); null labels and null vectors stay null, NaN scores stay NaN.
    """
    rows = binary_rows(scored)
    label = F.col("label").cast("double")
    return rows.select(RUN, ROW, F.get(F.col("probability"), 1).cast("double").alias("score"),
                       label.alias("label"), (label == 1.0).alias("positive"))


def curve_rows(scored: DataFrame, score: str = "probability") -> DataFrame:
    """Eligible rows for curves: ``run_id, row_id, score, positive`` (positive = label 1).

    ``score='probability'`` takes the second probability entry and leaves out
    null vectors and NaN scores; ``score='prediction'`` scores by the hard
    prediction instead and leaves out null predictions.
    """
    rows = binary_rows(scored).where(F.col("label").isNotNull())
    if score == "probability":
        s = F.get(F.col("probability"), 1).cast("double")
        rows = rows.where(F.col("probability").isNotNull())
    else:
        s = F.col(score).cast("double")
    out = rows.select(RUN, ROW, s.alias("score"), (F.col("label").cast("double") == 1.0).alias("positive"))
    return out.where(F.col("score").isNotNull() & ~F.isnan("score"))


def labelled_rows(scored: DataFrame) -> DataFrame:
    """Distinct rows with a label and a prediction, label and prediction as doubles."""
    rows = distinct_rows(scored).where(F.col("label").isNotNull() & F.col("prediction").isNotNull())
    return rows.withColumn("label", F.col("label").cast("double")).withColumn(
        "prediction", F.col("prediction").cast("double"))


def class_rows(scored: DataFrame) -> DataFrame:
    """Rows usable for per-class ranking: label, prediction and a NaN-free vector present."""
    rows = distinct_rows(scored).where(
        F.col("label").isNotNull() & F.col("prediction").isNotNull() & F.col("probability").isNotNull())
    return rows.where(~F.exists("probability", lambda x: F.isnan(x) | x.isNull()))


def tenth_of(row_key, seed: str = "11"):
    """Pseudo-random part 1..10 from a hash of the row key."""
    return (F.floor(key_hash(row_key, seed=seed) * 10 / F.lit(4294967296)) + 1).cast("int")


def random_tenths(scored: DataFrame) -> DataFrame:
    """Each distinct (run_id, row_id) with its part 1..10; a row id has one part in every run."""
    return distinct_rows(scored).select(RUN, ROW, tenth_of(F.col(ROW)).alias("bucket"))
