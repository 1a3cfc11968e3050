"""Located posts from a stream of social posts, and their density per grid cell.

The streaming job reads the posts with a declared schema, keeps those that
carry a latitude and a longitude, and appends each post once to a Parquet
table, however late it arrives. A redelivered post repeats with identical
values, so it can only lie in the table's folder of its own arrival day: a
micro-batch is compared with the folders of its days and with nothing else.

Every micro-batch can be repeated. Posts that an interrupted attempt has
written are found in the table and not added again, and the batch's counts per
cell are then taken from the table. A repeated count is a new attempt beside
the old one, and readers take the latest. Nothing is replaced.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from modelyard.session import read_if_written, run_folder, table_path

POST_SCHEMA = T.StructType([
    T.StructField("post_id", T.LongType()),
    T.StructField("posted_at", T.TimestampType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("user_name", T.StringType()),
    T.StructField("post_text", T.StringType()),
    T.StructField("loc", T.StructType([T.StructField("lat", T.DoubleType()), T.StructField("lon", T.DoubleType())])),
])
LOCATED_SCHEMA = ("post_id long, ts timestamp, user_name string, post_text string, loc struct<lat:double,lon:double>, "
                  "received_on date, batch long")
COUNTS_SCHEMA = "cell_lat long, cell_lon long, n long, batch long, attempt string"
POST_COLUMNS = ["post_id", "ts", "user_name", "post_text", "loc"]


def read_post_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The posts at ``path`` as a stream: one Parquet file, or a folder of them to which more may come."""
    reader = spark.readStream.schema(POST_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{path[:-1]}[{path[-1]}]")  # a stream takes a single file only as a pattern


def located(posts: DataFrame) -> DataFrame:
    """Posts with a location, each post once."""
    kept = posts.where(F.col("loc.lat").isNotNull() & F.col("loc.lon").isNotNull()).dropDuplicates(["post_id"])
    return kept.select("post_id", F.col("posted_at").alias("ts"), "user_name", "post_text",
                       F.struct(F.col("loc.lat").alias("lat"), F.col("loc.lon").alias("lon")).alias("loc"),
                       F.to_date("received_at").alias("received_on"))


def cell_counts(located_posts: DataFrame, cell_degrees: float = 1.0) -> DataFrame:
    """Posts per (cell_lat, cell_lon) among in-range coordinates."""
    lat, lon = F.col("loc.lat"), F.col("loc.lon")
    in_range = (lat >= -90) & (lat <= 90) & (lon >= -180) & (lon <= 180)
    return (located_posts.where(in_range)
            .groupBy(F.floor(lat / cell_degrees).cast("long").alias("cell_lat"),
                     F.floor(lon / cell_degrees).cast("long").alias("cell_lon"))
            .agg(F.count(F.lit(1)).alias("n")))


def run_located_posts(spark: SparkSession, path: str, output: str, checkpoint: str, counts: str | None = None,
                      cell_degrees: float = 1.0, max_files_per_trigger: int | None = None) -> None:
    """Process every post available now, resuming from the checkpoint.

    New posts go to the table ``output``; their counts per cell go to
    ``counts``, if given.
    """
    def add(posts: DataFrame, batch: int) -> None:
        posts = located(posts).persist()
        try:
            days = [r[0] for r in posts.select("received_on").distinct().collect()]  # as many as a batch spans
            known = read_if_written(spark, LOCATED_SCHEMA, output).where(F.col("received_on").isin(days)).select("post_id")
            new = posts.join(known, "post_id", "left_anti").withColumn("batch", F.lit(batch).cast("long"))
            new.write.mode("append").partitionBy("received_on", "batch").parquet(output)
        finally:
            posts.unpersist()
        if counts:
            added = read_if_written(spark, LOCATED_SCHEMA, output).where(F.col("batch") == batch)
            cell_counts(added, cell_degrees).write.parquet(f"{counts}/batch={batch}/attempt=a{time.time_ns():020d}")

    stream = read_post_stream(spark, path, max_files_per_trigger)
    (stream.writeStream.foreachBatch(add).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
     .awaitTermination())


def written_posts(spark: SparkSession, output: str) -> DataFrame:
    """The located posts that the stream has written so far."""
    return read_if_written(spark, LOCATED_SCHEMA, output).select(*POST_COLUMNS)


def density_totals(spark: SparkSession, counts: str) -> DataFrame:
    """Posts per cell over all micro-batches so far."""
    written = read_if_written(spark, COUNTS_SCHEMA, counts)
    latest = written.groupBy("batch").agg(F.max("attempt").alias("attempt"))
    return (written.join(latest, ["batch", "attempt"], "left_semi").groupBy("cell_lat", "cell_lon")
            .agg(F.sum("n").alias("n")))


def located_posts(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Located posts of the table, produced by the streaming job and read from its output."""
    work = work or run_folder(spark, "located-posts")
    run_located_posts(spark, table_path(root, "geo_posts"), f"{work}/output", f"{work}/checkpoint")
    return written_posts(spark, f"{work}/output")


def post_density_grid(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Posts per one-degree cell, from the counts that the streaming job wrote."""
    work = work or run_folder(spark, "post-density")
    run_located_posts(spark, table_path(root, "geo_posts"), f"{work}/output", f"{work}/checkpoint", f"{work}/counts")
    return density_totals(spark, f"{work}/counts")


def located_posts_batch(spark: SparkSession, root: str) -> DataFrame:
    """The same filter run on the table in batch, for comparison with the stream."""
    return located(spark.read.schema(POST_SCHEMA).parquet(table_path(root, "geo_posts"))).select(*POST_COLUMNS)


_SQL_LOCATED = """
SELECT DISTINCT post_id, posted_at AS ts, user_name, post_text, {'lat': loc.lat, 'lon': loc.lon} AS loc
FROM geo_posts WHERE loc IS NOT NULL AND loc.lat IS NOT NULL AND loc.lon IS NOT NULL"""

LOCATED_POSTS_SQL = _SQL_LOCATED

POST_DENSITY_GRID_SQL = """
SELECT CAST(floor(loc.lat) AS BIGINT) AS cell_lat, CAST(floor(loc.lon) AS BIGINT) AS cell_lon,
       CAST(COUNT(*) AS BIGINT) AS n
FROM (""" + _SQL_LOCATED + """)
WHERE loc.lat BETWEEN -90 AND 90 AND loc.lon BETWEEN -180 AND 180 GROUP BY 1, 2"""
