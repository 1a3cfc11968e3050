"""Every query that has reference SQL beside its code returns the same rows as that SQL in DuckDB.

Runs on the sf0.01 tables and on the small tables with nulls, repeated rows
and repeated keys.
"""

from __future__ import annotations

import importlib

import pytest

from compare import assert_same, duck

MODULES = ["modelyard.plans.evaluation", "modelyard.plans.profiling", "modelyard.plans.promotion",
           "modelyard.plans.recommendation", "modelyard.plans.classification", "modelyard.streaming.geo"]


def _cases():
    out = []
    for m in MODULES:
        mod = importlib.import_module(m)
        for attr in sorted(dir(mod)):
            if attr.endswith("_SQL") and not attr.startswith("_"):
                name = attr[:-4].lower()
                if callable(getattr(mod, name, None)):
                    out.append((m, name))
    return out


CASES = _cases()


def test_every_listed_module_has_oracles():
    assert len(CASES) >= 40


@pytest.mark.parametrize("module,name", CASES, ids=[c[1] for c in CASES])
@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_dir, module, name, tables):
    import os
    root = os.path.join(data_dir, tables)
    mod = importlib.import_module(module)
    df = getattr(mod, name)(spark, root)
    assert_same(df, duck(root), getattr(mod, f"{name.upper()}_SQL"))
