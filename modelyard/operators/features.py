"""Feature preparation for classifiers and simple derived columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from modelyard.functions import double_text

INF = float("inf")


def parse_bounds(values: Sequence) -> list[float]:
    """Split points where an empty or missing outer bound means -inf or +inf."""
    out = []
    for i, v in enumerate(values):
        if v is None or (isinstance(v, str) and not v.strip()):
            out.append(-INF if i == 0 else INF)
        else:
            out.append(float(v))
    return out


def bucketize(df: DataFrame, col: str, splits: Sequence, out: str = "bucket") -> DataFrame:
    """Bins closed on the left, [a, b); a null value gives a null bucket."""
    bounds = parse_bounds(splits)
    tmp = f"_{col}_double"
    staged = df.withColumn(tmp, F.col(col).cast("double"))
    b = Bucketizer(splits=bounds, inputCol=tmp, outputCol=f"_{out}", handleInvalid="keep")
    binned = b.transform(staged)
    return binned.withColumn(out, F.when(F.col(tmp).isNull() | F.isnan(tmp), F.lit(None).cast("double"))
                             .otherwise(F.col(f"_{out}"))).drop(tmp, f"_{out}")


def cast_double(df: DataFrame, cols: Sequence[str], fill: float | None = None) -> DataFrame:
    """Cast columns to double, optionally replacing null with ``fill``."""
    exprs = {}
    for c in cols:
        x = F.col(c).cast("double")
        exprs[c] = F.coalesce(x, F.lit(float(fill))) if fill is not None else x
    return df.withColumns(exprs)


def drop_ordinals(df: DataFrame, ordinals: Sequence[int]) -> DataFrame:
    """Drop columns by 1-based position."""
    names = [df.columns[i - 1] for i in ordinals]
    return df.drop(*names)


def feature_columns(df: DataFrame, exclude: Sequence[str]) -> list[str]:
    """Every column not excluded, in table order."""
    skip = set(exclude)
    return [c for c in df.columns if c not in skip]


def feature_array(df: DataFrame, features: Sequence[str], label: str, keep: Sequence[str] = (),
                  fill: float = 0.0) -> DataFrame:
    """``keep`` columns, label as double (null labels dropped) and ``features`` as array<double>."""
    rows = df.where(F.col(label).isNotNull())
    arr = F.array(*[F.coalesce(F.col(c).cast("double"), F.lit(float(fill))) for c in features])
    return rows.select(*keep, F.col(label).cast("double").alias("label"), arr.alias("features"))


def assemble(df: DataFrame, features: Sequence[str], label: str, keep: Sequence[str] = (),
             fill: float = 0.0, unlabelled: bool = False) -> DataFrame:
    """``keep`` columns, ``label`` double and an ML ``features`` vector; nulls become ``fill``.

    Rows without a label are left out unless ``unlabelled`` is set.
    """
    rows = cast_double(df if unlabelled else df.where(F.col(label).isNotNull()), features, fill)
    rows = rows.withColumn("label", F.col(label).cast("double"))
    va = VectorAssembler(inputCols=list(features), outputCol="features", handleInvalid="keep")
    return va.transform(rows).select(*keep, "label", "features")


def credit_derived_columns(df: DataFrame) -> DataFrame:
    """Totals of bills and payments, next year's age and a prefixed education code."""
    bills = [f"bill_amt{i}" for i in range(1, 6)]
    pays = ["pay_amt1", "pay_amt2", "pay_amt4"]

    def total(cols):
        acc = F.col(cols[0])
        for c in cols[1:]:
            acc = acc + F.col(c)
        return acc.cast("double")
    return df.select("id", total(bills).alias("bill_total"), total(pays).alias("pay_total"),
                     (F.col("age") + 1).cast("long").alias("age_next"),
                     F.when(F.col("education").isNotNull(),
                            F.concat(F.lit("edu_"), F.col("education").cast("long").cast("string"))).alias("segment"))


def row_map(df: DataFrame, cols: Sequence[str], key: str = "id", out: str = "attrs") -> DataFrame:
    """``key`` and a map from each chosen column name to its value as text (null stays null)."""
    from pyspark.sql.types import FloatType, DoubleType
    pairs = []
    for c in cols:
        dtype = df.schema[c].dataType
        text = double_text(c) if isinstance(dtype, (FloatType, DoubleType)) else F.col(c).cast("string")
        pairs += [F.lit(c), text]
    return df.select(key, F.create_map(*pairs).alias(out))
