"""The replay of run histories equals a plain Python walk over the same rows."""

from __future__ import annotations

import os
import subprocess
import sys

import pandas as pd
import pytest
from pyspark import cloudpickle

from modelyard.operators import gate
from modelyard.operators.gate import METRIC_COLUMNS
from modelyard.plans import promotion


def brute_force(runs: pd.DataFrame, settings: pd.DataFrame) -> dict:
    runs = runs.drop_duplicates("run_id")
    latest = settings.sort_values("updated_at").groupby(["user_name", "pipeline_id", "branch_id"]).tail(1)
    conf = {(r.user_name, r.pipeline_id, r.branch_id): r for r in latest.itertuples()}
    out = {}
    for key, grp in runs.groupby(["user_name", "pipeline_id", "branch_id"]):
        s = conf.get(key)
        name = None if s is None or s.metric_name is None else str(s.metric_name).lower()
        ref = None
        for r in grp.sort_values(["recorded_at", "run_id"]).itertuples():
            col = METRIC_COLUMNS.get(r.task, {}).get(name) if name else None
            v = getattr(r, col) if col else None
            if not name or not name.strip():
                ok = True
            elif col is None:
                ok = None
            elif v is None or pd.isna(v):
                ok = False
            elif ref is None:
                ok = bool(not pd.isna(s.first_min) and v >= s.first_min)
            elif ref == 0:
                ok = v > 0
            else:
                ok = 100 * (v - ref) / ref >= s.min_gain_pct
            out[r.run_id] = (ref, ok)
            if ok is True:
                ref = None if (v is None or pd.isna(v)) else v
    return out


@pytest.mark.parametrize("tables,batch_rows", [("sf0.01", 10_000), ("sf0.01", 3), ("odd", 3)])
def test_replay_matches_brute_force(spark, data_dir, tables, batch_rows):
    """Also where a branch's runs are spread over many small batches."""
    root = os.path.join(data_dir, tables)
    runs = pd.read_parquet(os.path.join(root, "run_metrics.parquet"))
    settings = pd.read_parquet(os.path.join(root, "gate_settings.parquet"))
    want = brute_force(runs, settings)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch_rows)
    try:
        rows = promotion.promotion_replay(spark, root).collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    got = {r["run_id"]: (r["previous"], r["passed"]) for r in rows}
    assert len(rows) == len(want) and set(got) == set(want)
    for k, (prev, ok) in want.items():
        gp, gok = got[k]
        assert gok == ok, (k, got[k], want[k])
        assert (prev is None and gp is None) or (prev is not None and gp is not None and abs(prev - gp) < 1e-12)


def test_package_functions_run_where_the_package_is_missing(tmp_path):
    """Workers get the functions themselves, not references to modules that they may lack."""
    code = "import pickle, sys; print(list(pickle.load(sys.stdin.buffer)([])))"
    sent = cloudpickle.dumps(gate.replay_batches)
    env = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    done = subprocess.run([sys.executable, "-c", code], input=sent, capture_output=True, cwd=tmp_path, env=env)
    assert done.stdout.strip() == b"[]", done.stderr.decode()
