"""Exact duplicates against a dictionary of whole texts."""

import hashlib
from collections import defaultdict

from pyspark.sql import functions as F

from modelyard.llm import exact_dedup

A_TO_Z = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
SCHEMA = "doc_id long, text string, kept string, row struct<x:int>, size int"


def expected(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[(text or "").translate(A_TO_Z)].append(doc_id)
    return sorted((i, max(ids), len(ids)) for ids in groups.values() for i in ids)


def test_groups_of_whole_documents_match_a_dictionary(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text").collect()
    got = exact_dedup.exact_duplicates(spark, sf001).collect()
    assert sorted((r.doc_id, r.keep_id, r.group_size) for r in got) == expected(docs)
    digests = {r.doc_id: hashlib.sha256((r.text or "").translate(A_TO_Z).encode()).hexdigest() for r in docs}
    assert all(r.text_sha256 == digests[r.doc_id] and r.kept == (r.doc_id == r.keep_id) for r in got)


def test_odd_rows_and_long_shared_beginnings(spark):
    long = "Ab é" * 5000
    texts = [None, "", " ", "É", "é", "A", "a", long, long.upper().replace("É", "é"), long + "x", long + "y", "a" * 32,
             "a" * 33, "A" * 33, "\U0001f600x", "\U0001f600X"]
    rows = list(enumerate(texts))
    df = spark.createDataFrame([(i, t, "mine", (1,), 7) for i, t in rows], SCHEMA)
    got = exact_dedup.mark_exact_duplicates(df)
    assert set(got.columns) == {"doc_id", "text", "row", "size", "keep_id", "group_size", "kept"}
    out = got.collect()
    assert sorted((r.doc_id, r.keep_id, r.group_size) for r in out) == expected(rows)
    assert {r.doc_id: r.text for r in out} == dict(rows)


def test_one_of_repeated_rows_stays(spark):
    df = spark.createDataFrame([(3, "x"), (3, "X"), (None, "x"), (None, "only"), (None, "only")], "doc_id long, text string")
    got = exact_dedup.mark_exact_duplicates(df)
    assert got.where("kept").groupBy(F.lower("text").alias("text")).count().collect() == [("x", 1), ("only", 1)] or \
        sorted(map(tuple, got.where("kept").groupBy(F.lower("text")).count().collect())) == [("only", 1), ("x", 1)]


def test_empty_table(spark):
    df = spark.createDataFrame([], "doc_id long, text string")
    assert exact_dedup.mark_exact_duplicates(df).count() == 0
