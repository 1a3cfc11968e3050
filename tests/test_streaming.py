"""The streaming jobs equal their batch form, whatever the order of delivery."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from modelyard.streaming import geo


def same(got, want):
    return got.count() == want.count() and got.exceptAll(want).count() == 0


def test_stream_equals_batch(spark, sf001, tmp_path):
    batch = geo.located_posts_batch(spark, sf001)
    assert same(geo.located_posts(spark, sf001, str(tmp_path / "a")), batch)
    grid = geo.post_density_grid(spark, sf001, str(tmp_path / "b"))
    assert same(grid, geo.cell_counts(batch))


@pytest.mark.parametrize("later_first", [False, True])
def test_late_and_repeated_posts_across_restarts(spark, sf001, tmp_path, later_first):
    """A folder gets the two halves by arrival, in either order, then all posts again."""
    posts = spark.read.parquet(f"{sf001}/geo_posts.parquet")
    cut = posts.selectExpr("percentile_disc(0.5) WITHIN GROUP (ORDER BY unix_micros(received_at))").first()[0]
    early = F.unix_micros("received_at") <= cut
    source, out, counts, checkpoint = (str(tmp_path / x) for x in ("posts.parquet", "out", "counts", "checkpoint"))
    sizes = []
    for part in (~early if later_first else early, early if later_first else ~early, F.lit(True)):
        posts.where(part).repartition(2).write.mode("append").parquet(source)
        geo.run_located_posts(spark, source, out, checkpoint, counts, max_files_per_trigger=1)
        sizes.append(geo.written_posts(spark, out).count())
    batch = geo.located_posts_batch(spark, sf001)
    assert 0 < sizes[0] < sizes[1] == sizes[2]
    assert same(geo.written_posts(spark, out), batch)
    assert same(geo.density_totals(spark, counts), geo.cell_counts(batch))


def test_a_repeated_batch_adds_nothing(spark, sf001, tmp_path):
    """Losing the checkpoint makes the stream repeat its batches under the same numbers."""
    source, out, counts = f"{sf001}/geo_posts.parquet", str(tmp_path / "out"), str(tmp_path / "counts")
    for attempt in "ab":
        geo.run_located_posts(spark, source, out, str(tmp_path / attempt), counts)
    batch = geo.located_posts_batch(spark, sf001)
    assert same(geo.written_posts(spark, out), batch)
    assert same(geo.density_totals(spark, counts), geo.cell_counts(batch))


def test_nothing_written_yet(spark, tmp_path):
    assert geo.written_posts(spark, str(tmp_path / "no")).count() == 0
    assert geo.density_totals(spark, str(tmp_path / "no")).count() == 0
