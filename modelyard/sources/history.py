"""The run-history table and stage snapshots.

The history is an append-only Parquet table partitioned by pipeline and
branch, the index the promotion gate reads. Appends skip run ids already
recorded (a left-anti join against the table), so a retried job adds nothing.

Stage snapshots save an intermediate table per run, stage and dataset. A rerun
publishes a new version of the datasets it writes; readers get the newest
complete version of each dataset, and other runs and stages stay as they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from modelyard.session import read_if_written
from modelyard.sources import publications

HISTORY_COLUMNS = ["run_id", "user_name", "pipeline_id", "branch_id", "recorded_at", "algorithm", "task",
                   "dataset_rows", "tuned", "params", "accuracy"]
HISTORY_PARTITIONS = ["pipeline_id", "branch_id"]
# Declared so that partition values (pipeline ids are digits as text) are not re-typed on read.
HISTORY_SCHEMA = ("run_id long, user_name string, recorded_at timestamp, algorithm string, task string, "
                  "dataset_rows long, tuned boolean, params string, accuracy double, area_under_roc double, "
                  "pipeline_id string, branch_id string")


def read_history(spark: SparkSession, path: str) -> DataFrame:
    """The history table with its columns in their usual order."""
    return spark.read.schema(HISTORY_SCHEMA).parquet(path).select(*HISTORY_COLUMNS)


def append_runs(spark: SparkSession, runs: DataFrame, path: str) -> int:
    """Append runs whose id is not yet in the history; returns how many were new."""
    existing = read_if_written(spark, HISTORY_SCHEMA, path).select("run_id")
    fresh = runs.dropDuplicates(["run_id"]).join(existing, "run_id", "left_anti")
    fresh = fresh.select(*HISTORY_COLUMNS, "area_under_roc").persist()
    try:
        n = fresh.count()
        if n:
            # A branch's runs come together first, so an append adds one file to a branch and not one from each task.
            tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
            fresh.repartition(tasks, *HISTORY_PARTITIONS).write.mode("append").partitionBy(*HISTORY_PARTITIONS).parquet(path)
    finally:
        fresh.unpersist()
    return n


def write_snapshot(df: DataFrame, root: str, run_key: str, stage: str) -> None:
    """Save ``df`` under ``root`` as the (run_key, stage) snapshot, partitioned by ``dataset``.

    Datasets in ``df`` replace those of an earlier snapshot; its others remain.
    """
    publications.publish(df, _stage_folder(root, run_key, stage), ("dataset",))


def _folder_name(value: str) -> str:
    """A partition value as Spark writes it in a folder's name."""
    return "".join(f"%{ord(c):02X}" if c < " " or c in "\"#%'*/:=?\\\x7f{[]^" else c for c in value)


def _stage_folder(root: str, run_key: str, stage: str) -> str:
    return f"{root.rstrip('/')}/run_key={_folder_name(run_key)}/stage={_folder_name(stage)}"


def read_snapshot(spark: SparkSession, root: str, run_key: str, stage: str) -> DataFrame:
    """Rows of one run and stage, each dataset in its newest version, with all partition values as text."""
    folder = _stage_folder(root, run_key, stage)
    paths = [f"{folder}/{version}" for version in publications.versions(spark, folder)]
    if not paths:
        raise FileNotFoundError(f"no snapshot {run_key}/{stage} under {root}")
    reader = spark.read.option("basePath", folder).option("mergeSchema", True)
    as_text = T.StructType([T.StructField(f.name, T.StringType()) if f.name in ("dataset", "version") else f
                            for f in reader.parquet(*paths).schema])
    rows = reader.schema(as_text).parquet(*paths)
    if len(paths) > 1:
        newest = rows.groupBy("dataset").agg(F.max("version").alias("newest"))
        rows = rows.join(newest.withColumnRenamed("dataset", "of"),
                         F.col("dataset").eqNullSafe(F.col("of")) & (F.col("version") == F.col("newest"))).drop("of", "newest")
    return rows.drop("version").withColumns({"run_key": F.lit(run_key), "stage": F.lit(stage)})
