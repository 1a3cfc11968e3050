"""Readers and writers: CSV round trips, LIBSVM lines, rating lines, snapshots and history."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from modelyard.plans import classification, recommendation
from modelyard.session import run_folder
from modelyard.sources import files, history


def fresh_dir() -> str:
    return tempfile.mkdtemp(prefix="modelyard-test-")


def test_credit_csv_round_trip_keeps_rows_and_types(spark, sf001):
    back = classification.credit_csv_round_trip(spark, sf001)
    types = dict(back.dtypes)
    assert types["id"] == "bigint" and types["education"] == "int" and types["limit_bal"] == "double"
    assert types["default_payment_next_month"] == "int"
    original = spark.read.parquet(os.path.join(sf001, "credit_accounts.parquet"))
    cols = original.columns
    assert back.columns == cols
    assert back.select(*cols).exceptAll(original.select([F.col(c).cast(t) for c, t in back.dtypes])).count() == 0
    assert original.count() == back.count()


def test_outputs_stand_beside_what_a_folder_holds(spark, sf001):
    path = os.path.join(fresh_dir(), "credit")
    os.makedirs(path)
    with open(os.path.join(path, "keep.csv"), "w") as fh:
        fh.write("a,b\n1,2\n")
    accounts = spark.read.parquet(os.path.join(sf001, "credit_accounts.parquet"))
    with pytest.raises(AnalysisException):
        files.write_csv(accounts, path)
    first, second = (classification.credit_csv_round_trip(spark, sf001, path) for _ in range(2))
    assert first.count() == second.count() == accounts.count()
    assert sum(name.startswith("run-") for name in os.listdir(path)) == 2 and os.path.exists(os.path.join(path, "keep.csv"))


def test_rating_lines_need_exactly_three_fields(spark):
    # Made-up rating lines: a comma inside the rating makes four fields.
    lines = [(" 7 ,1000.0,4",), ("7,1000,4,5",), ("x,1,2",), ("1,2,NaN",), ("99999999999999999999,1,2",)]
    accepted, rejected = files.parse_rating_lines(spark.createDataFrame(lines, "value string"))
    assert [tuple(r) for r in accepted.collect()] == [(7, 1000, 4.0)]
    assert rejected.count() == 4


def test_rating_text_job_quarantines(spark):
    lines = spark.createDataFrame([("1,2,3",), ("1,2",)], "value string")
    q = os.path.join(fresh_dir(), "q")
    out = recommendation.rating_text_records(spark, lines, q)
    assert out.count() == 1 and spark.read.parquet(q).count() == 1


def test_snapshots_replace_only_their_partitions(spark):
    root = run_folder(spark, "snap")
    a = spark.createDataFrame([("d1", 1), ("d2", 2)], "dataset string, x int")
    history.write_snapshot(a, root, "run-a", "s")
    history.write_snapshot(a, root, "run-b", "s")
    history.write_snapshot(a.where("dataset = 'd1'"), root, "run-a", "s")
    assert history.read_snapshot(spark, root, "run-b", "s").count() == 2
    assert history.read_snapshot(spark, root, "run-a", "s").count() == 2
    history.write_snapshot(a.withColumn("x", F.lit(9)), root, "run-a", "s")
    assert sorted(r["x"] for r in history.read_snapshot(spark, root, "run-a", "s").collect()) == [9, 9]


def test_snapshots_are_replaced_under_any_root(spark):
    root = os.path.join(fresh_dir(), "snap")
    a = spark.createDataFrame([("d1", 1), (None, 2)], "dataset string, x int")
    history.write_snapshot(a, root, "run-a", "s")
    history.write_snapshot(a, root, "run-b", "s")
    history.write_snapshot(a.withColumn("x", F.col("x") + 10), root, "run-a", "s")
    assert sorted(r.x for r in history.read_snapshot(spark, root, "run-a", "s").collect()) == [11, 12]
    assert sorted(r.x for r in history.read_snapshot(spark, root, "run-b", "s").collect()) == [1, 2]
    with pytest.raises(FileNotFoundError):
        history.read_snapshot(spark, root, "run-c", "s")


def test_snapshot_keys_stay_text(spark):
    root = run_folder(spark, "snap")
    rows = spark.createDataFrame([("01", 1)], "dataset string, x int")
    for key in ("007", "2027-01-09", "a:b=c/d%"):
        history.write_snapshot(rows, root, key, "s")
        assert [(r.run_key, r.stage, r.dataset, r.x) for r in history.read_snapshot(spark, root, key, "s").collect()] == [
            (key, "s", "01", 1)]


def test_history_append_is_idempotent(spark, sf001):
    from modelyard.plans import promotion
    path = os.path.join(fresh_dir(), "history")
    first = promotion.run_history_append(spark, sf001, path).count()
    again = promotion.run_history_append(spark, sf001, path)
    assert again.count() == first
    assert again.select("run_id").distinct().count() == first
    accepted = promotion.promotion_replay(spark, sf001).where("passed").select("run_id").distinct().count()
    assert first == accepted


def test_header_csv_reader_keeps_text(spark):
    path = os.path.join(fresh_dir(), "raw")
    os.makedirs(path)
    with open(os.path.join(path, "part.csv"), "w") as fh:
        fh.write("user_id,item_id,affinity,dataset\n 7 ,1000.0,4,main\n")
    raw = recommendation.read_raw_ratings(spark, path)
    assert raw.first()["user_id"] == " 7 "
    from modelyard.operators.ratings import normalize_ratings
    assert tuple(normalize_ratings(raw).first())[:3] == (7, 1000, 4.0)


def test_history_append_adds_one_file_to_a_branch(spark, sf001, tmp_path):
    path = str(tmp_path / "history")
    runs = spark.read.parquet(os.path.join(sf001, "run_metrics.parquet")).repartition(8)
    history.append_runs(spark, runs, path)
    files_of = spark.read.parquet(path).select("pipeline_id", "branch_id", F.input_file_name().alias("file")).distinct()
    assert files_of.groupBy("pipeline_id", "branch_id").count().where("count > 1").isEmpty() and not files_of.isEmpty()
