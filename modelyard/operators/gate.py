"""The promotion gate: decide from a metric history whether a model run is promoted.

A branch is (user_name, pipeline_id, branch_id). Its setting names the metric
that decides promotion, a minimum for the branch's first run (``first_min``)
and a minimum percentage gain over the previous value (``min_gain_pct``);
the setting with the latest ``updated_at`` is in force. Runs are ordered by
``recorded_at``, then ``run_id``; a run document delivered twice counts once.

The rule for a run with metric value v and previous value prev:

* no metric name configured (null or empty): accepted;
* a name unknown for the run's task: undecided (null);
* v null or NaN: rejected;
* no previous value: accepted when v >= first_min (rejected if first_min is null);
* otherwise accepted when 100 (v - prev) / prev >= min_gain_pct, where
  prev = 0 passes any positive v and fails v = 0, and a NaN prev fails.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import isnan

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from modelyard.operators.ordered import desc, position_in_group

BRANCH = ["user_name", "pipeline_id", "branch_id"]

# Metric names (lower case) the gate knows, per task, and the history column each reads.
METRIC_COLUMNS = {
    "multinomial": {
        "fmeasuremicro": "fmeasure_micro",
        "fmeasuremacro": "fmeasure_macro",
        "precisionmicro": "precision_micro",
        "precisionmacro": "precision_macro",
        "recallmicro": "recall_micro",
        "recallmacro": "recall_macro",
        "accuracy": "accuracy",
    },
    "binomial": {
        "areaunderrocdata": "area_under_roc",
        "areaunderpr": "area_under_pr",
        "precision": "precision",
        "recall": "recall",
        "accuracy": "accuracy",
    },
}


def current_settings(settings: DataFrame) -> DataFrame:
    """The setting in force per branch: the row with the latest ``updated_at``.

    ``max_by`` is a plain aggregate, so it combines map-side and needs no window.
    """
    latest = settings.groupBy(*BRANCH).agg(F.max_by(F.struct("metric_name", "first_min", "min_gain_pct"),
                                                    "updated_at").alias("_s"))
    return latest.select(*BRANCH, "_s.metric_name", "_s.first_min", "_s.min_gain_pct")


def distinct_runs(runs: DataFrame) -> DataFrame:
    """One document per run_id (repeated documents are copies)."""
    return runs.dropDuplicates(["run_id"])


def metric_name(settings_name) -> F.Column:
    return F.lower(settings_name)


def known_metric(task, name) -> F.Column:
    """Whether a lower-case metric name is one that runs of this task record."""
    cond = F.lit(False)
    for t, names in METRIC_COLUMNS.items():
        cond = cond | ((task == t) & name.isin(list(names)))
    return cond


def metric_value(task, name) -> F.Column:
    """The run's value of the named metric (null for an unknown name)."""
    expr = None
    for t, names in METRIC_COLUMNS.items():
        for n, col in names.items():
            cond = (task == t) & (name == n)
            expr = F.when(cond, F.col(col)) if expr is None else expr.when(cond, F.col(col))
    return expr.cast("double")


def runs_with_metric(runs: DataFrame, settings: DataFrame) -> DataFrame:
    """Distinct runs joined to their branch's current setting, with ``metric``,
    ``known`` (a name this task understands) and ``value``."""
    r = distinct_runs(runs).join(current_settings(settings), BRANCH, "left")
    name = metric_name(F.col("metric_name"))
    return r.withColumn("metric", name).withColumn("known", known_metric(F.col("task"), name)).withColumn(
        "value", metric_value(F.col("task"), name))


def decide(value, previous, first_min, min_gain_pct, name, known) -> F.Column:
    """The gate rule as one column expression."""
    no_name = name.isNull() | (F.trim(name) == "")
    ratio = F.when(previous == 0, F.when(value > 0, F.lit(float("inf"))).when(value == 0, F.lit(float("nan")))
                   .otherwise(F.lit(float("-inf")))).otherwise(100.0 * (value - previous) / previous)
    gain_ok = F.when(F.isnan(previous) | F.isnan(ratio), False).otherwise(ratio >= min_gain_pct)
    return (F.when(no_name, True)
            .when(~known, F.lit(None).cast("boolean"))
            .when(value.isNull() | F.isnan(value), False)
            .when(previous.isNull(), F.coalesce(value >= first_min, F.lit(False)))
            .otherwise(F.coalesce(gain_ok, F.lit(False))))


def ranked_runs(runs: DataFrame, settings: DataFrame) -> DataFrame:
    """Runs with metric values and ``recency`` = 1 for a branch's latest run, 2 for the one before..."""
    r = runs_with_metric(runs, settings).withColumn("_t", F.unix_micros("recorded_at").cast("double"))
    return position_in_group(r, BRANCH, [desc("_t"), desc("run_id")], position_col="recency").drop("_t")


def previous_metric(runs: DataFrame, settings: DataFrame) -> DataFrame:
    """Per branch with runs and a known metric name: its latest run and that run's value."""
    r = ranked_runs(runs, settings).where((F.col("recency") == 1) & F.col("known"))
    return r.select(*BRANCH, "metric", "run_id", "value")


def promotion_decisions(runs: DataFrame, settings: DataFrame) -> DataFrame:
    """Per branch: is its newest run promoted over the run before it (or the first-run minimum)?"""
    r = ranked_runs(runs, settings).where(F.col("recency") <= 2)
    prev = r.where(F.col("recency") == 2).select(*BRANCH, F.col("value").alias("previous"))
    cand = r.where(F.col("recency") == 1).join(prev, BRANCH, "left")
    no_name = F.col("metric").isNull() | (F.trim(F.col("metric")) == "")
    value = F.when(no_name | ~F.col("known"), F.lit(None).cast("double")).otherwise(F.col("value"))
    previous = F.when(no_name | ~F.col("known"), F.lit(None).cast("double")).otherwise(F.col("previous"))
    cand = cand.withColumn("value", value).withColumn("previous", previous)
    passed = decide(F.col("value"), F.col("previous"), F.col("first_min"), F.col("min_gain_pct"),
                    F.col("metric"), F.col("known"))
    return cand.select(*BRANCH, "run_id", "metric", "value", "previous", passed.alias("passed"))


REPLAY_SCHEMA = ("run_id long, user_name string, pipeline_id string, branch_id string, value double, previous double, "
                 "passed boolean")


def promotion_replay(runs: DataFrame, settings: DataFrame) -> DataFrame:
    """Replay each branch's history through the gate, in order.

    The reference value moves only when a run is accepted, so each decision
    depends on all earlier ones: a sequential fold per branch. Spark brings a
    branch's runs together and sorts them; the fold then reads them batch by
    batch and remembers one value, so a branch may be of any length. Branches
    whose decisions do not depend on order (no metric name, or a name unknown
    for the task) are settled in Spark.
    """
    r = runs_with_metric(runs, settings)
    no_name = F.col("metric").isNull() | (F.trim(F.col("metric")) == "")
    known = F.coalesce(F.col("known"), F.lit(False))
    value = F.when(no_name, F.lit(None).cast("double")).otherwise(F.col("value"))
    # Without a metric name every run is accepted, and with a name unknown for the task none is
    # decided; either way the reference never moves, so no fold is needed.
    settled = r.where(no_name | ~known).select(
        "run_id", *BRANCH, value.alias("value"), F.lit(None).cast("double").alias("previous"),
        F.when(no_name, F.lit(True)).otherwise(F.lit(None).cast("boolean")).alias("passed"))
    ordered = (r.where(~no_name & known).select("run_id", *BRANCH, "value", "recorded_at", "first_min", "min_gain_pct")
               .repartition(*BRANCH).sortWithinPartitions(*BRANCH, "recorded_at", "run_id").drop("recorded_at"))
    return settled.unionByName(ordered.mapInArrow(replay_batches, REPLAY_SCHEMA))


def replay_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add ``previous`` and ``passed`` to runs that come sorted by branch and time.

    Each run is compared with the latest accepted run of its branch, which is
    carried from one batch to the next.
    """
    branch = reference = None
    for batch in batches:
        previous, passed = [], []
        for *key, value, first_min, min_gain in zip(*(batch.column(c).to_pylist() for c in (
                *BRANCH, "value", "first_min", "min_gain_pct"))):
            if key != branch:
                branch, reference = key, None
            previous.append(reference)
            if value is None or isnan(value):
                accepted = False
            elif reference is None:
                accepted = first_min is not None and value >= first_min
            elif reference == 0:
                accepted = value > 0
            else:
                accepted = min_gain is not None and 100.0 * (value - reference) / reference >= min_gain
            passed.append(accepted)
            if accepted:
                reference = value
        kept = batch.select(["run_id", *BRANCH, "value"])
        yield pa.RecordBatch.from_arrays([*kept.columns, pa.array(previous, pa.float64()), pa.array(passed, pa.bool_())],
                                         [*kept.schema.names, "previous", "passed"])


def accepted_runs(runs: DataFrame, settings: DataFrame) -> DataFrame:
    """Distinct runs the replay accepts, with their full documents."""
    ok = promotion_replay(runs, settings).where(F.col("passed")).select("run_id")
    return distinct_runs(runs).join(ok, "run_id", "left_semi")


def run_params(runs: DataFrame) -> DataFrame:
    """One row per run and parameter: ``key=value`` pairs split on ';', trimmed,
    empty pairs skipped; a name repeated in one string keeps its last value."""
    pairs = distinct_runs(runs).select("run_id", F.posexplode(F.split("params", ";")).alias("_pos", "_pair"))
    pairs = pairs.where(F.trim("_pair") != "")
    eq = F.instr("_pair", "=")
    name = F.trim(F.when(eq > 0, F.expr("substring(_pair, 1, instr(_pair, '=') - 1)")).otherwise(F.col("_pair")))
    value = F.when(eq > 0, F.trim(F.expr("substring(_pair, instr(_pair, '=') + 1)"))).otherwise(F.lit(""))
    kv = pairs.select("run_id", "_pos", name.alias("name"), value.alias("value"))
    return kv.groupBy("run_id", "name").agg(F.max_by("value", "_pos").alias("value"))

