"""The items of highest inner product with each query vector, exactly and without scoring all pairs.

Items are packed into blocks by falling length. A query is first scored against
the block of the longest items, whose n-th best score is a floor. No item of a
block scores above the query's length times the block's greatest length, so a
block whose bound lies below the floor is never visited.

Where many queries face many items, as in a fitted model, ``all_products`` works
by matrix products: a task holds a part of the queries with their best items so
far, and all items pass by, the longest first. Lengths are measured in
coordinates that make both sides alike. A query whose length times that of the
items at hand lies below its n-th best score is done.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from modelyard.session import run_folder

BLOCK_ITEMS = 4096
#: Queries that one task scores against a block.
PART_QUERIES = 1 << 16
#: Scores that a task keeps for its part of the queries.
KEPT_SCORES = 1 << 24
#: Size of one matrix product, whose scores fit a processor's cache.
QUERIES_AT_ONCE, ITEMS_AT_ONCE = 128, 2048
#: Stands for a score that is no number while scores are compared.
LOWEST = np.finfo(np.float32).min
#: The bound is computed in another order than the scores.
ROUNDING = 1 + 1e-9
SINGLE_ROUNDING = 1 + 1e-4


def top_products(queries: DataFrame, items: DataFrame, n: int, block_items: int = BLOCK_ITEMS) -> DataFrame:
    """For each of ``queries`` (``query_id``, ``vector``) its ``n`` best ``items`` (``item_id``, ``vector``).

    Returns query_id, item_id, rank (from 1) and score. Equal scores rank by
    item id. Vectors are arrays of one length; ids are long and distinct.
    """
    spark = queries.sparkSession
    path = run_folder(spark, "item-blocks")
    items.transform(_blocks, max(1, -(-items.count() // block_items))).write.parquet(path)
    blocks = spark.read.parquet(path)
    bounds = blocks.select("block", "longest").orderBy(F.desc("longest"), "block").collect()  # one row for thousands of items
    if not bounds:
        return spark.createDataFrame([], "query_id long, item_id long, rank int, score double")
    lead = blocks.where(F.col("block") == bounds[0].block).first()
    first = spark.sparkContext.broadcast((np.frombuffer(lead.ids, np.int64), np.frombuffer(lead.vectors)))

    def start(batches):
        for batch in batches:
            yield from _scored(batch, *first.value, n)

    path = run_folder(spark, "first-scores")
    queries.select("query_id", "vector").mapInArrow(start, SCORED).write.parquet(path)
    scored = spark.read.schema(SCORED).parquet(path)
    found = scored.select("query_id", F.inline("best"))
    if len(bounds) > 1:
        others = F.array(*[F.struct(F.lit(b.block).alias("block"), F.lit(b.longest).alias("longest")) for b in bounds[1:]])
        length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x))
        open_ = F.filter(others, lambda b: b["longest"] * F.col("length") * ROUNDING >= F.col("floor"))
        visits = scored.withColumn("length", length).select("query_id", "vector", F.explode(open_["block"]).alias("block"))
        found = found.unionAll(_visited(visits, blocks, n, max(1, -(-scored.count() // PART_QUERIES))))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "item_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n).select(
        "query_id", "item_id", "rank", "score")


SCORED = "query_id long, vector array<double>, floor double, best array<struct<item_id: long, score: double>>"


def _blocks(items: DataFrame, count: int) -> DataFrame:
    """One row for each range of lengths, the vectors packed into it."""
    def pack(batches):
        held = [batch for batch in batches if batch.num_rows]
        if held:
            rows = pa.Table.from_batches(held)
            ids, lengths = rows.column("item_id").to_numpy(), rows.column("length").to_numpy()
            vectors = rows.column("vector").combine_chunks().flatten().to_numpy(zero_copy_only=False)
            yield pa.RecordBatch.from_arrays([pa.array([int(ids.min())]), pa.array([float(lengths.max())]),
                                              pa.array([ids.tobytes()]), pa.array([vectors.tobytes()])],
                                             ["block", "longest", "ids", "vectors"])

    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x))
    return (items.select("item_id", F.col("vector").cast("array<double>").alias("vector")).withColumn("length", length)
            .repartitionByRange(count, F.desc("length"), "item_id")
            .mapInArrow(pack, "block long, longest double, ids binary, vectors binary"))


def _scored(queries: pa.RecordBatch, ids: np.ndarray, vectors: np.ndarray, n: int):
    """The best ``n`` items of one block for each query, and the score of the last."""
    vectors = vectors.reshape(len(ids), -1)
    for at in range(0, queries.num_rows, 512):
        part = queries.slice(at, 512)
        asked = part.column("vector").flatten().to_numpy(zero_copy_only=False).astype(float).reshape(part.num_rows, -1)
        scores = asked @ vectors.T
        best = [np.lexsort((ids, -row))[:n] if len(row) <= 4 * n else _best(row, ids, n) for row in scores]
        floor = [float(row[x[-1]]) if len(x) == n else -np.inf for row, x in zip(scores, best)]
        pairs = [[{"item_id": int(ids[i]), "score": float(row[i])} for i in x] for row, x in zip(scores, best)]
        yield pa.RecordBatch.from_arrays(
            [part.column("query_id"), pa.array(list(asked), pa.list_(pa.float64())), pa.array(floor, pa.float64()),
             pa.array(pairs, pa.list_(pa.struct([("item_id", pa.int64()), ("score", pa.float64())])))],
            ["query_id", "vector", "floor", "best"])


def _best(row: np.ndarray, ids: np.ndarray, n: int) -> np.ndarray:
    """As a full sort by score and id, which only looks at what reaches the n-th score."""
    high = np.flatnonzero(row >= np.partition(row, len(row) - n)[len(row) - n])
    return high[np.lexsort((ids[high], -row[high]))[:n]]


def _visited(visits: DataFrame, blocks: DataFrame, n: int, parts: int) -> DataFrame:
    """Scores of the queries against the other blocks; each task reads a block and then its queries."""
    nothing = F.lit(None)
    held = blocks.select("block", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("part"), F.lit(0).alias("kind"),
                         nothing.cast("long").alias("query_id"), nothing.cast("array<double>").alias("vector"), "ids", "vectors")
    asked = visits.select("block", F.pmod(F.xxhash64("query_id"), F.lit(parts)).cast("int").alias("part"), F.lit(1).alias("kind"),
                          "query_id", "vector", nothing.cast("binary").alias("ids"), nothing.cast("binary").alias("vectors"))

    def score(batches):
        ids = vectors = None
        for batch in batches:
            heads = np.flatnonzero(batch.column("kind").to_numpy() == 0).tolist()
            for start, end in zip([0, *heads], [*heads, batch.num_rows]):
                rows = batch.slice(start, end - start)
                if start in heads and start < end:
                    ids = np.frombuffer(rows.column("ids")[0].as_py(), np.int64)
                    vectors = np.frombuffer(rows.column("vectors")[0].as_py())
                    rows = rows.slice(1)
                if rows.num_rows:
                    for found in _scored(rows.select(["query_id", "vector"]), ids, vectors, n):
                        yield found.select(["query_id", "best"])

    keys = ["block", "part"]
    return (held.unionAll(asked).repartition(*keys).sortWithinPartitions(*keys, "kind")
            .mapInArrow(score, "query_id long, best array<struct<item_id: long, score: double>>")
            .select("query_id", F.inline("best")))


def all_products(queries: DataFrame, items: DataFrame, n: int, kept_scores: int = KEPT_SCORES,
                 as_lists: bool = False) -> DataFrame:
    """For each of ``queries`` (``query_id``, ``vector``) its ``n`` best ``items`` (``item_id``, ``vector``), in single precision.

    Returns query_id, item_id, rank (from 1) and score, or with ``as_lists``
    one row per query, its item_ids and scores in rank order. Vectors are
    arrays of one length; ids are long and distinct.
    """
    spark = queries.sparkSession
    found = LISTS if as_lists else ROWS
    (count, asked_moments), (item_count, item_moments) = _moments(queries), _moments(items)
    if not count or not item_count:
        return spark.createDataFrame([], found)
    parts = max(spark.sparkContext.defaultParallelism, -(-count * _room(n) // kept_scores))
    for_queries, for_items = _balanced(asked_moments / count, item_moments / item_count)
    asked = _measured(queries, "query_id", for_queries).select(
        F.pmod(F.xxhash64("id"), F.lit(parts)).cast("int").alias("part"), F.lit(0).alias("kind"), "id", "vector", "length")
    passing = _measured(items, "item_id", for_items).select(
        F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("part"), F.lit(1).alias("kind"), "id", "vector", "length")

    def score(batches):
        part, held, best = None, [], None
        for batch in batches:
            keys = batch.column("part").to_numpy() * 2 + batch.column("kind").to_numpy()
            cuts = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1).tolist(), len(keys)]
            for start, end in zip(cuts, cuts[1:]):
                if start == end:
                    continue
                if part is not None and keys[start] // 2 != part:
                    if best:
                        yield from best.lists() if as_lists else best.rows()
                    held, best = [], None
                part = keys[start] // 2
                rows = batch.slice(start, end - start)
                vectors = rows.column("id").to_numpy(), _matrix(rows), rows.column("length").to_numpy()
                if keys[start] % 2 == 0:
                    held.append(vectors)
                elif held:
                    best = best or _Best(*map(np.concatenate, zip(*held)), n)
                    best.meet(*vectors)
        if best:
            yield from best.lists() if as_lists else best.rows()

    return (asked.unionAll(passing).repartitionById(parts, F.col("part"))
            .sortWithinPartitions("part", "kind", F.desc("length"))
            .mapInArrow(score, found))


ROWS = "query_id long, item_id long, rank int, score float"
LISTS = "query_id long, item_ids array<long>, scores array<float>"


def _matrix(rows: pa.RecordBatch) -> np.ndarray:
    return rows.column("vector").flatten().to_numpy().reshape(rows.num_rows, -1)


def _moments(table: DataFrame) -> tuple[int, np.ndarray | None]:
    """The number of vectors and the sum of their outer products."""
    def add(batches):
        count, total = 0, 0
        for batch in batches:
            if batch.num_rows:
                vectors = _matrix(batch)
                count, total = count + len(vectors), total + vectors.T @ vectors
        if count:
            yield pa.RecordBatch.from_arrays([pa.array([count]), pa.array([total.ravel()], pa.list_(pa.float64()))],
                                             ["count", "total"])

    vector = F.col("vector").cast("array<double>").alias("vector")
    sums = table.select(vector).mapInArrow(add, "count long, total array<double>").collect()  # one row for each task
    if not sums:
        return 0, None
    total = np.sum([row.total for row in sums], axis=0)
    return sum(row["count"] for row in sums), total.reshape(int(len(total) ** 0.5), -1)


def _balanced(first: np.ndarray, second: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Two matrices that leave all products of a first and a second vector as they are and make both sides alike.

    Directions in which one side is long and the other short no longer add to
    the lengths, so the product of two lengths is a close bound.
    """
    size = len(first)
    same = np.eye(size), np.eye(size)
    scale = np.trace(first) / size, np.trace(second) / size
    if not all(1e-30 < x < 1e30 for x in scale):
        return same
    first, second = (m / x + 1e-3 * np.eye(size) for m, x in zip((first, second), scale))
    root = np.linalg.cholesky(first)
    values, axes = np.linalg.eigh(root.T @ second @ root)
    stretch = np.maximum(values, 1e-9)[:, None] ** 0.25
    return stretch * (axes.T @ np.linalg.inv(root)), axes.T @ root.T / stretch


def _measured(table: DataFrame, id_col: str, matrix: np.ndarray) -> DataFrame:
    """Each vector with its length after multiplication by the matrix."""
    def measure(batches):
        for batch in batches:
            if batch.num_rows:
                lengths = np.linalg.norm(_matrix(batch).astype(float) @ matrix.T, axis=1)
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(lengths)], ["id", "vector", "length"])

    vector = F.col("vector").cast("array<float>").alias("vector")
    return table.select(F.col(id_col).alias("id"), vector).mapInArrow(measure, "id long, vector array<float>, length double")


def _room(n: int) -> int:
    """Places for the best ``n`` items of a query and for new ones before the worst are dropped."""
    return n + max(n // 4, 25)


class _Best:
    """The best items so far of many queries, which meet the items by falling length."""

    def __init__(self, queries: np.ndarray, vectors: np.ndarray, lengths: np.ndarray, n: int):
        self.queries, self.vectors, self.lengths, self.n = queries, vectors, lengths, n
        self.longest = float(np.abs(vectors).max(initial=0)) * vectors.shape[1]
        self.ids = np.zeros((len(queries), _room(n)), np.int64)
        self.scores = np.full(self.ids.shape, -np.inf, np.float32)
        self.counts = np.zeros(len(queries), np.int64)
        self.floor = np.full(len(queries), -np.inf, np.float32)

    def meet(self, ids: np.ndarray, vectors: np.ndarray, lengths: np.ndarray) -> None:
        finite = self.longest * float(np.abs(vectors).max()) < np.finfo(np.float32).max
        for at in range(0, len(ids), ITEMS_AT_ONCE):
            some, some_ids = vectors[at:at + ITEMS_AT_ONCE].T, ids[at:at + ITEMS_AT_ONCE]
            open_ = np.flatnonzero(~(self.lengths * lengths[at] * SINGLE_ROUNDING < self.floor))
            for start in range(0, len(open_), QUERIES_AT_ONCE):
                rows = open_[start:start + QUERIES_AT_ONCE]
                scores = self.vectors[rows] @ some
                if not finite:  # a model of huge ratings; its lists are still whole
                    scores = np.nan_to_num(scores, nan=LOWEST, neginf=np.nextafter(LOWEST, np.float32(0)))
                floor = self.floor[rows]
                if len(some_ids) > self.n and floor.min() == -np.inf:  # the n-th best of these items alone is a floor
                    least = np.partition(scores, len(some_ids) - self.n, 1)[:, len(some_ids) - self.n]
                    floor, later = np.maximum(floor, np.nextafter(least, np.float32(-np.inf))), np.maximum(floor, least)
                else:
                    later = floor
                found = np.flatnonzero(scores > floor[:, None])
                if len(found):
                    row, col = np.divmod(found, len(some_ids))
                    self._keep(rows[row], some_ids[col], scores.ravel()[found])
                    self.floor[rows] = np.maximum(self.floor[rows], later)

    def _keep(self, row: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        """Add items to the queries ``row``, given in rising order; full rows drop all but their best."""
        while len(row):
            first = np.flatnonzero(np.append(True, row[1:] != row[:-1]))
            times = np.diff(np.append(first, len(row)))
            place = np.arange(len(row)) - np.repeat(first - self.counts[row[first]], times)
            fits = place < self.ids.shape[1]
            self.ids[row[fits], place[fits]], self.scores[row[fits], place[fits]] = ids[fits], scores[fits]
            asked = row[first]
            self.counts[asked] = np.minimum(self.counts[asked] + times, self.ids.shape[1])
            full = asked[self.counts[asked] == self.ids.shape[1]]
            if len(full):
                top = np.argpartition(-self.scores[full], self.n - 1, 1)[:, :self.n]
                self.ids[full, :self.n] = np.take_along_axis(self.ids[full], top, 1)
                best = np.take_along_axis(self.scores[full], top, 1)
                self.scores[full, :self.n], self.scores[full, self.n:] = best, -np.inf
                self.counts[full], self.floor[full] = self.n, best.min(1)
            rest = ~fits & (scores > self.floor[row])
            row, ids, scores = row[rest], ids[rest], scores[rest]

    def rows(self):
        for at in range(0, len(self.queries), 512):
            scores, ids, counts = self.scores[at:at + 512], self.ids[at:at + 512], np.minimum(self.counts[at:at + 512], self.n)
            order = np.lexsort((ids, -scores), axis=1)[:, :self.n]
            kept = np.arange(order.shape[1]) < counts[:, None]
            scores = np.take_along_axis(scores, order, 1)[kept]
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.repeat(self.queries[at:at + 512], counts)), pa.array(np.take_along_axis(ids, order, 1)[kept]),
                 pa.array((np.nonzero(kept)[1] + 1).astype(np.int32)),
                 pa.array(np.where(scores == LOWEST, np.float32(np.nan), scores))], ["query_id", "item_id", "rank", "score"])

    def lists(self):
        """The same as ``rows``, each query's items and scores in one row."""
        for rows in self.rows():
            if rows.num_rows:
                queries = rows.column("query_id").to_numpy()
                first = np.flatnonzero(np.append(True, queries[1:] != queries[:-1]))
                cuts = pa.array(np.append(first, len(queries)).astype(np.int32))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(queries[first]), *[pa.ListArray.from_arrays(cuts, rows.column(c)) for c in ("item_id", "score")]],
                    ["query_id", "item_ids", "scores"])
