"""Session helpers: a recommended session configuration and the shared work folder.

Jobs that must write intermediate or output tables (checkpoints, stream state,
saved models, CSV round trips) write below the folder the cluster names in
``spark.checkpoint.dir``, each run in a fresh folder of its own. Writers only
ever replace what lies inside such a folder made by the same process; any
other path is written with Spark's default ``errorifexists`` mode. On a local
session without that setting a fresh folder is created and registered, so
tests and laptops work out of the box; on a cluster the setting is required.
"""

from __future__ import annotations

import tempfile
import time
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(master: str = "local[*]", app_name: str = "modelyard",
                  shuffle_partitions: int = 8, conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with adaptive execution and UTC time."""
    builder = SparkSession.builder.master(master).appName(app_name)
    settings = dict(RECOMMENDED_CONF)
    settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def work_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job outputs.

    Read from the session (``spark.checkpoint.dir`` or a checkpoint folder
    already registered on the context). A local session without one gets a
    fresh folder; a cluster session without one is an error, because a
    machine-local folder would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir")
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="modelyard-work-"))
        return sc.getCheckpointDir()
    raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")


_OWNED: set[str] = set()


def run_folder(spark: SparkSession, name: str) -> str:
    """A new, unique folder below the work root for one run of a job.

    The folder is recorded as made by this process: only such folders (and
    what lies inside them) may be replaced by the library's writers.
    """
    path = f"{work_root(spark).rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"
    _OWNED.add(path)
    return path


def output_folder(spark: SparkSession, name: str, under: str | None = None) -> str:
    """A new folder for one run's outputs, below ``under`` or else below the work root.

    Jobs can so run again and again with the same ``under``: each run adds a
    folder, names sort by time, and the last one holds the current output.
    """
    if under is None:
        return run_folder(spark, name)
    path = f"{under.rstrip('/')}/run-{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    _OWNED.add(path)
    return path


def read_if_written(spark: SparkSession, schema, path: str):
    """The Parquet table at ``path``, or an empty one where nothing has been written yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def owns(path: str) -> bool:
    """True when ``path`` lies inside a folder ``run_folder`` made in this process."""
    path = path.rstrip("/")
    return any(path == root or path.startswith(root + "/") for root in _OWNED)


def write_mode(path: str) -> str:
    """``overwrite`` for paths inside this run's own folders, else Spark's ``errorifexists``.

    Library code never deletes a folder it did not make in the same run.
    """
    return "overwrite" if owns(path) else "errorifexists"


def table_path(root: str, name: str) -> str:
    """Path of a named Parquet table inside a folder of tables."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str):
    """Read the named Parquet table from a folder of tables."""
    return spark.read.parquet(table_path(root, name))
