"""Published outputs: each run adds a version, and a manifest names the complete ones.

A reader who knows only the output's path gets the newest complete version. A
version is entered in the manifest after its last file is written, so a run
that breaks off changes nothing for readers, and no earlier version is touched.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from modelyard.session import read_if_written

MANIFEST_SCHEMA = "version string, completed_at timestamp"


def _manifest(root: str) -> str:
    return f"{root.rstrip('/')}/manifest"


def new_version() -> str:
    """A folder name; names sort by the time they are made."""
    return f"version={time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def complete(spark: SparkSession, root: str, version: str) -> None:
    """Enter a version whose files are all written."""
    spark.range(1).select(F.lit(version).alias("version"), F.current_timestamp().alias("completed_at")).coalesce(
        1).write.mode("append").parquet(_manifest(root))


def finish(spark: SparkSession, folder: str, under: str | None) -> None:
    """Enter a job's output folder in the manifest of the path that its caller gave, if any."""
    if under is not None:
        complete(spark, under, folder.rstrip("/").rsplit("/", 1)[1])


def versions(spark: SparkSession, root: str) -> list[str]:
    """The complete versions, oldest first; there is one for each run."""
    return sorted(row.version for row in read_if_written(spark, MANIFEST_SCHEMA, _manifest(root)).collect())


def current_folder(spark: SparkSession, root: str) -> str:
    """The folder of the newest complete version."""
    found = versions(spark, root)
    if not found:
        raise FileNotFoundError(f"nothing complete is published under {root}")
    return f"{root.rstrip('/')}/{found[-1]}"


def publish(df: DataFrame, root: str, partition_by: tuple[str, ...] = ()) -> str:
    """Write ``df`` as a new version and make it the current one; returns its name."""
    version = new_version()
    df.write.partitionBy(*partition_by).parquet(f"{root.rstrip('/')}/{version}")
    complete(df.sparkSession, root, version)
    return version


def read_published(spark: SparkSession, root: str, version: str | None = None) -> DataFrame:
    """The current table under ``root``, or a given earlier version of it."""
    return spark.read.parquet(f"{root.rstrip('/')}/{version}" if version else current_folder(spark, root))
