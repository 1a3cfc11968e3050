"""Small shared steps: lineage cuts, ASCII lower-casing and column expressions."""

from __future__ import annotations

import sys
from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from modelyard.session import run_folder


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared work folder and read it back.

    Later steps then start from files that outlive any executor. The table
    stays there, because the DataFrames a job returns still read it.
    """
    path = run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def loaded_once(kind: str, path: str, load: Callable):
    """``load(path)``, kept for all later tasks of the same worker process.

    Functions reach a worker anew with each task, and their modules' variables
    with them, so what is to stay is kept beside the interpreter's own state.
    """
    kept = vars(sys).setdefault("_modelyard_loaded", {})
    if (kind, path) not in kept:
        kept[kind, path] = load(path)
    return kept[kind, path]


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z and nothing else."""
    plain = F.octet_length(text) == F.length(text)
    return F.when(plain, F.lower(text)).otherwise(F.translate(text, ascii_uppercase, ascii_lowercase))


def column(name: str) -> Column:
    """The column of that very name, dots and all."""
    return F.col("`" + name.replace("`", "``") + "`")


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once."""
    return F.element_at(F.transform(F.array(value), use), 1)


def packed(df: DataFrame, *left_out: str) -> Column:
    """The row's columns as one struct, so that no working column can clash with them."""
    kept = [column(c).alias(c) for c in df.columns if c not in left_out]
    return F.struct(*kept) if kept else F.struct(F.lit(None).cast("int").alias("_none"))


def distinct(values: np.ndarray) -> np.ndarray:
    """The distinct values in order; for integers a sort is much faster than ``np.unique``."""
    values = np.sort(values)
    return values[np.append(True, values[1:] != values[:-1])] if len(values) else values
