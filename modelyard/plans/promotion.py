"""Promotion-gate jobs over the run history (``run_metrics``) and its settings (``gate_settings``).

``*_SQL`` constants state the results in plain SQL over views named after the tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from modelyard.operators import gate
from modelyard.session import read_table, run_folder
from modelyard.sources import history


def _inputs(spark: SparkSession, root: str):
    return read_table(spark, root, "run_metrics"), read_table(spark, root, "gate_settings")


def previous_metric(spark: SparkSession, root: str) -> DataFrame:
    """Per branch, the configured metric's value in its latest recorded run."""
    return gate.previous_metric(*_inputs(spark, root))


def promotion_decisions(spark: SparkSession, root: str) -> DataFrame:
    """Per branch, whether its newest run is promoted."""
    return gate.promotion_decisions(*_inputs(spark, root))


def promotion_replay(spark: SparkSession, root: str) -> DataFrame:
    """Every run's decision when each branch's history is replayed in order."""
    return gate.promotion_replay(*_inputs(spark, root))


def run_params(spark: SparkSession, root: str) -> DataFrame:
    """Each run's parameter string as (name, value) rows."""
    runs, _ = _inputs(spark, root)
    return gate.run_params(runs)


def run_history_append(spark: SparkSession, root: str, history_path: str | None = None) -> DataFrame:
    """Append the accepted runs to a history table and return the table.

    The table is partitioned by pipeline and branch, and run ids already
    recorded are skipped, so repeating the job adds nothing.
    """
    runs, settings = _inputs(spark, root)
    path = history_path or run_folder(spark, "run-history")
    history.append_runs(spark, gate.accepted_runs(runs, settings), path)
    return history.read_history(spark, path)


_SQL_RUNS = """
s AS (SELECT user_name, pipeline_id, branch_id, arg_max(metric_name, updated_at) AS metric_name,
             arg_max(first_min, updated_at) AS first_min, arg_max(min_gain_pct, updated_at) AS min_gain_pct
      FROM gate_settings GROUP BY ALL),
d AS (SELECT * EXCLUDE (rn) FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY run_id ORDER BY run_id) AS rn
                                  FROM run_metrics) WHERE rn = 1),
r AS (SELECT d.*, lower(s.metric_name) AS metric, s.first_min, s.min_gain_pct,
             CASE WHEN task = 'multinomial' THEN CASE lower(s.metric_name)
                    WHEN 'fmeasuremicro' THEN fmeasure_micro WHEN 'fmeasuremacro' THEN fmeasure_macro
                    WHEN 'precisionmicro' THEN precision_micro WHEN 'precisionmacro' THEN precision_macro
                    WHEN 'recallmicro' THEN recall_micro WHEN 'recallmacro' THEN recall_macro
                    WHEN 'accuracy' THEN accuracy END
                  WHEN task = 'binomial' THEN CASE lower(s.metric_name)
                    WHEN 'areaunderrocdata' THEN area_under_roc WHEN 'areaunderpr' THEN area_under_pr
                    WHEN 'precision' THEN "precision" WHEN 'recall' THEN recall WHEN 'accuracy' THEN accuracy END
             END AS mvalue,
             (task = 'multinomial' AND lower(s.metric_name) IN ('fmeasuremicro', 'fmeasuremacro', 'precisionmicro',
                'precisionmacro', 'recallmicro', 'recallmacro', 'accuracy'))
             OR (task = 'binomial' AND lower(s.metric_name) IN ('areaunderrocdata', 'areaunderpr', 'precision',
                'recall', 'accuracy')) AS known,
             ROW_NUMBER() OVER (PARTITION BY d.user_name, d.pipeline_id, d.branch_id
                                ORDER BY recorded_at DESC, run_id DESC) AS recency
      FROM d LEFT JOIN s USING (user_name, pipeline_id, branch_id))"""

PREVIOUS_METRIC_SQL = "WITH" + _SQL_RUNS + """
SELECT user_name, pipeline_id, branch_id, metric, run_id, mvalue AS value FROM r WHERE recency = 1 AND known"""

PROMOTION_DECISIONS_SQL = "WITH" + _SQL_RUNS + """,
c AS (SELECT a.*, CASE WHEN a.metric IS NULL OR trim(a.metric) = '' OR NOT a.known THEN NULL ELSE a.mvalue END AS v,
             CASE WHEN a.metric IS NULL OR trim(a.metric) = '' OR NOT a.known THEN NULL ELSE b.mvalue END AS prev
      FROM r a LEFT JOIN r b ON a.user_name = b.user_name AND a.pipeline_id = b.pipeline_id
                             AND a.branch_id = b.branch_id AND b.recency = 2
      WHERE a.recency = 1)
SELECT user_name, pipeline_id, branch_id, run_id, metric, v AS value, prev AS previous,
       CASE WHEN metric IS NULL OR trim(metric) = '' THEN TRUE
            WHEN NOT known THEN NULL
            WHEN v IS NULL OR isnan(v) THEN FALSE
            WHEN prev IS NULL THEN COALESCE(v >= first_min, FALSE)
            WHEN isnan(prev) THEN FALSE
            WHEN prev = 0 THEN v > 0
            ELSE 100 * (v - prev) / prev >= min_gain_pct END AS passed
FROM c"""

RUN_PARAMS_SQL = """
WITH d AS (SELECT * FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY run_id ORDER BY run_id) AS rn
                          FROM run_metrics) WHERE rn = 1),
p AS (SELECT run_id, g.i AS pos, string_split(params, ';')[g.i] AS pair
      FROM d, LATERAL (SELECT UNNEST(range(1, len(string_split(params, ';')) + 1)) AS i) g),
kv AS (SELECT run_id, pos,
              trim(CASE WHEN strpos(pair, '=') > 0 THEN substr(pair, 1, strpos(pair, '=') - 1) ELSE pair END) AS name,
              CASE WHEN strpos(pair, '=') > 0 THEN trim(substr(pair, strpos(pair, '=') + 1)) ELSE '' END AS value
       FROM p WHERE trim(pair) <> '')
SELECT run_id, name, arg_max(value, pos) AS value FROM kv GROUP BY run_id, name"""

_SQL_RULE = """CASE WHEN {m} IS NULL OR trim({m}) = '' THEN TRUE
            WHEN NOT COALESCE({k}, FALSE) THEN NULL
            WHEN {v} IS NULL OR isnan({v}) THEN FALSE
            WHEN {p} IS NULL THEN COALESCE({v} >= {fm}, FALSE)
            WHEN isnan({p}) THEN FALSE
            WHEN {p} = 0 THEN {v} > 0
            ELSE 100 * ({v} - {p}) / {p} >= {g} END"""

PROMOTION_REPLAY_SQL = "WITH RECURSIVE" + _SQL_RUNS + """,
o AS (SELECT run_id, user_name, pipeline_id, branch_id, metric, known, first_min, min_gain_pct,
             CASE WHEN metric IS NULL OR trim(metric) = '' THEN NULL ELSE mvalue END AS v,
             ROW_NUMBER() OVER (PARTITION BY user_name, pipeline_id, branch_id ORDER BY recorded_at, run_id) AS rn
      FROM r),
walk AS (
  SELECT o.*, CAST(NULL AS DOUBLE) AS previous, """ + _SQL_RULE.format(
    m="metric", k="known", v="v", p="CAST(NULL AS DOUBLE)", fm="first_min", g="min_gain_pct") + """ AS passed
  FROM o WHERE rn = 1
  UNION ALL
  SELECT o.*, ref.previous, """ + _SQL_RULE.format(
    m="o.metric", k="o.known", v="o.v", p="ref.previous", fm="o.first_min", g="o.min_gain_pct") + """ AS passed
  FROM (SELECT w.user_name, w.pipeline_id, w.branch_id, w.rn,
               CASE WHEN w.passed THEN w.v ELSE w.previous END AS previous FROM walk w) ref
  JOIN o ON o.user_name = ref.user_name AND o.pipeline_id = ref.pipeline_id AND o.branch_id = ref.branch_id
        AND o.rn = ref.rn + 1)
SELECT run_id, user_name, pipeline_id, branch_id, v AS value, previous, passed FROM walk"""

RUN_HISTORY_APPEND_SQL = "WITH rep AS (" + PROMOTION_REPLAY_SQL + """),
docs AS (SELECT * FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY run_id ORDER BY run_id) AS rn FROM run_metrics)
         WHERE rn = 1)
SELECT run_id, user_name, pipeline_id, branch_id, recorded_at, algorithm, task, dataset_rows, tuned, params, accuracy
FROM docs WHERE run_id IN (SELECT run_id FROM rep WHERE passed)"""
