"""Exact duplicates by most-significant-digit radix partitioning.

Texts are split by their length and leading characters, each group again by
the characters that follow, and so on with ever wider digits, until a group
holds one text alone or its texts have ended. Members of an ended group agree
in every character, so equality rests on the texts themselves and not on a
digest.

Only groups with several members go on to the next round, and a digit covers
sixteen times the characters of the one before: a few rounds reach the end of
any text. Group sizes come from partial aggregates, and members meet them in a
plain equi-join, whose hot keys adaptive execution splits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from modelyard.llm.tables import ascii_lower, column, packed, stored
from modelyard.session import read_table

FIRST_DIGIT = 32
DIGIT_GROWTH = 16


def mark_exact_duplicates(df: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          keep_text: bool = True) -> DataFrame:
    """Add ``keep_id``, ``group_size`` and ``kept`` to every row of ``df``.

    Texts are equal when identical after lower-casing A-Z; a null text equals
    an empty one. Of equal texts the row with the largest id is kept, a null id
    being the smallest; of repeated rows with that id, exactly one is kept.
    An empty table gives an empty result. Columns of ``df`` that carry one of
    the three added names are replaced. ``keep_text=False`` leaves the text
    column out of the result and spares writing it.
    """
    added = ("keep_id", "group_size", "kept")
    body = F.coalesce(column(text_col), F.lit(""))
    rows = df.select(packed(df, text_col, *added).alias("row"), column(id_col).alias("id"),
                     column(text_col).alias("text"), F.length(body).alias("size"),
                     ascii_lower(F.substring(body, 1, FIRST_DIGIT)).alias("digit"))
    shared = rows.groupBy("size", "digit").agg(F.count(F.lit(1)).alias("members")).where("members > 1")
    first = rows.join(shared, ["size", "digit"], "left").withColumn("open", F.col("members").isNotNull())
    text = F.col("text") if keep_text else F.when(F.col("open"), F.col("text"))
    level = stored(first.select("row", "id", text.alias("text"), "size", "digit", "open",
                                F.monotonically_increasing_id().alias("seq")), "radix")
    result = ["row", "text", F.col("keep").alias("keep_id"), F.col("members").alias("group_size"), "kept"]
    finished = [level.where("not open").select("row", "text", F.col("id").alias("keep_id"),
                                               F.lit(1).cast("long").alias("group_size"), F.lit(True).alias("kept"))]
    rest, group, offset, width = level.where("open"), ["size", "digit"], FIRST_DIGIT, FIRST_DIGIT * DIGIT_GROWTH
    while not rest.isEmpty():
        body = F.coalesce(F.col("text"), F.lit(""))
        split = rest.select(*dict.fromkeys(["row", "id", "text", "size", "seq", *group])).withColumn("next", ascii_lower(F.substring(body, offset + 1, width)))
        groups = split.groupBy(*group, "next").agg(
            F.count(F.lit(1)).alias("members"), F.min("seq").alias("first"), F.max(F.struct("id", "seq")).alias("last"))
        open_ = (F.col("members") > 1) & (F.col("size") > offset + width)
        text = F.col("text") if keep_text else F.when(open_, F.col("text"))
        level = stored(split.join(groups, [*group, "next"]).select(
            "row", "id", text.alias("text"), "size", "seq", F.col("first").alias("node"), "members", F.col("last.id").alias("keep"),
            (F.col("seq") == F.col("last.seq")).alias("kept"), open_.alias("open")), "radix")
        finished.append(level.where("not open").select(*result))
        rest, group, offset, width = level.where("open"), ["node"], offset + width, width * DIGIT_GROWTH
    out = finished[0]
    for part in finished[1:]:
        out = out.unionAll(part)
    kept_columns = [c for c in df.columns if c not in added and (keep_text or c != text_col)]
    return out.select(*[F.col("text").alias(c) if c == text_col else F.col("row")[c].alias(c) for c in kept_columns],
                      *added)


def exact_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Every document with the one that stays of its equal texts, and the text's SHA-256."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    digest = F.sha2(ascii_lower(F.coalesce("text", F.lit(""))), 256)
    return mark_exact_duplicates(docs.withColumn("text_sha256", digest), keep_text=False).select(
        "doc_id", "keep_id", "group_size", "kept", "text_sha256")


#: States the result of ``exact_duplicates`` with a window over whole texts.
EXACT_DUPLICATES_SQL = """
with t as (
  select doc_id, translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') as body
  from documents)
select doc_id, max(doc_id) over (partition by body) as keep_id, count(*) over (partition by body) as group_size,
       doc_id = max(doc_id) over (partition by body) as kept, sha256(body) as text_sha256
from t
"""
