"""CSV and text readers and writers.

* Header CSV with an all-string schema (raw ratings): declaring the schema
  skips the inference pass and keeps ids such as ``" 7 "`` intact.
* Header CSV with inferred types, and headerless positional CSV (``_c0``...).
* Writers write a header into every part file, so each part is a valid CSV
  on its own. They replace the target only when it lies inside a folder this
  run made (``session.write_mode``); otherwise an existing target is an error.
* Comma-joined text lines split into typed fields, with lines that fail
  set aside instead of failing the job.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from modelyard.functions import decimal_integer, finite_decimal
from modelyard.session import write_mode


def read_string_csv(spark: SparkSession, path: str, columns: Sequence[str]) -> DataFrame:
    """Header CSV read with every listed column as a string."""
    schema = T.StructType([T.StructField(c, T.StringType(), True) for c in columns])
    return spark.read.csv(path, header=True, schema=schema, enforceSchema=False)


def read_inferred_csv(spark: SparkSession, path: str) -> DataFrame:
    """Header CSV with column types inferred from the data (one extra pass)."""
    return spark.read.csv(path, header=True, inferSchema=True)


def read_headerless_csv(spark: SparkSession, path: str, sep: str = ",") -> DataFrame:
    """Headerless CSV read positionally as ``_c0, _c1, ...`` strings."""
    return spark.read.csv(path, header=False, sep=sep)


def write_csv(df: DataFrame, path: str, header: bool = True, sep: str = ",") -> None:
    """Write CSV with the header in each part file; replaces ``path`` only inside this run's folders."""
    df.write.mode(write_mode(path)).csv(path, header=header, sep=sep)


def write_lines(df: DataFrame, path: str, cols: Sequence[str], sep: str = ",") -> None:
    """Write one text line per row: the columns joined by ``sep`` (null as empty)."""
    text = F.concat_ws(sep, *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in cols])
    df.select(text.alias("value")).write.mode(write_mode(path)).text(path)


def parse_rating_lines(lines: DataFrame, col: str = "value", sep: str = ","):
    """Split comma-joined ``user,item,rating`` lines.

    Returns (accepted, rejected): accepted lines as user_id, item_id, rating;
    rejected lines with their text and the reason. A line needs exactly three
    fields, decimal ids whose integer part fits 64 bits and a finite decimal
    rating.
    """
    parts = F.split(F.col(col), sep, -1)
    parsed = lines.select(F.col(col).alias("line"), parts.alias("_f")).select(
        "line", F.size("_f").alias("_n"),
        decimal_integer(F.get("_f", 0)).alias("user_id"), decimal_integer(F.get("_f", 1)).alias("item_id"),
        finite_decimal(F.get("_f", 2)).alias("rating"))
    reason = (F.when(F.col("line").isNull() | (F.col("_n") != 3), "fields").when(F.col("user_id").isNull(), "user_id")
              .when(F.col("item_id").isNull(), "item_id").when(F.col("rating").isNull(), "rating"))
    tagged = parsed.withColumn("reason", reason)
    accepted = tagged.where(F.col("reason").isNull()).select("user_id", "item_id", "rating")
    rejected = tagged.where(F.col("reason").isNotNull()).select("line", "reason")
    return accepted, rejected


def read_ordinal_features(spark: SparkSession, path: str, sep: str, drop: Sequence[int]) -> DataFrame:
    """Read a headerless file positionally, drop columns by 1-based ordinal and cast the rest to double.

    Empty fields read as null.
    """
    from modelyard.operators.features import cast_double, drop_ordinals
    table = drop_ordinals(read_headerless_csv(spark, path, sep), drop)
    return cast_double(table, table.columns)
