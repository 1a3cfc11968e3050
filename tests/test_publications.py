"""Published outputs: what readers get after reruns and interrupted runs."""

import os
import subprocess
import sys
import tempfile

import pytest
from pyspark.sql import functions as F

from modelyard.plans import classification
from modelyard.sources import publications


def test_readers_get_the_newest_complete_version(spark):
    root = os.path.join(tempfile.mkdtemp(), "table")
    with pytest.raises(FileNotFoundError):
        publications.read_published(spark, root)
    first = publications.publish(spark.range(3), root)
    publications.publish(spark.range(10, 15), root)
    broken = spark.range(20, 30, 1, 10).select(F.when(F.col("id") == 29, F.raise_error("cut off")).otherwise(F.col("id")).alias("id"))
    with pytest.raises(Exception, match="cut off"):
        publications.publish(broken, root)
    assert sorted(r.id for r in publications.read_published(spark, root).collect()) == list(range(10, 15))
    assert publications.read_published(spark, root, first).count() == 3
    assert len(publications.versions(spark, root)) == 2


READ = """
import sys
from modelyard.session import build_session
from modelyard.sources import publications
print("rows", publications.read_published(build_session("local[1]"), sys.argv[1]).count())
"""


def test_another_process_reads_a_rerun_job(spark, sf0001):
    root = os.path.join(tempfile.mkdtemp(), "credit")
    for _ in range(2):
        rows = classification.credit_csv_round_trip(spark, sf0001, root).count()
    assert spark.read.csv(publications.current_folder(spark, root), header=True).count() == rows
    table = os.path.join(tempfile.mkdtemp(), "table")
    publications.publish(spark.range(4), table)
    publications.publish(spark.range(7), table)
    out = subprocess.run([sys.executable, "-c", READ, table], capture_output=True, text=True, timeout=120,
                         env=os.environ | {"PYTHONPATH": os.pathsep.join(sys.path)})
    assert "rows 7" in out.stdout, out.stderr
