"""Documents whose sets of word shingles overlap, by a metric-space join.

One minus the Jaccard similarity of two sets is a metric. Most texts share no
shingle and so lie at distance one from each other, where no pivot can tell
them apart. Hence pivots are found through what texts share: two sets that are
similar enough have one of their rarest shingles in common. The set with the
smallest number among those that hold such an anchor is its pivot, and
everything with that anchor belongs to the pivot's region, so both members of a
similar pair meet in one region at least.

Most members of a region are not similar all the same, so they are compared by
sketches first: the parity of the shingles that fall on each of a sketch's bits.
Two sketches never differ in more bits than their sets in shingles, so what they
keep apart cannot link. What they leave together forms groups, and a set's
shingles travel once, to its group.

Within a group further pivots create Voronoi cells. By the triangle inequality
a set can have partners in a foreign cell only if it lies almost as near to that
cell's pivot as to its own; only such sets are copied across the border. Cells
are cut again until their members are joined. Members that known links connect
already are never compared, so a dense heap of near copies does not need all its
pairs. Groups that exceed one task are cut into cells by the cluster first.

Shingles and sets are compared by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from modelyard.llm.components import component_roots
from modelyard.llm.dense_counts import summed_counts
from modelyard.llm.tables import column, distinct, loaded_once, stored
from modelyard.session import read_table

SHINGLE_WORDS = 4
PERCENT = 85
#: Shingles are ranked by how often those with the same leading bits occur.
BUCKET_BITS = 18
LOW_BITS = np.uint64(64 - BUCKET_BITS)
#: Shingles that a task joins at once.
CAPACITY = 1 << 22
#: Bits of a sketch at least, and of the short one that is compared first.
SKETCH_BITS = 2048
SHORT_BITS = 256
#: Sketches that a task compares at once; larger regions are compared in pairs of parts.
SKETCHES = 1 << 15
#: Pivots that cut a group too large for one task.
PIVOTS = 64
#: Nodes that a task remembers in order to pass over copies.
SEEN_NODES = 300_000
BASE = 0x5851F42D4C957F2D
#: Places of the filter that tells which texts are in a group.
FILTER = 1 << 21
ROWS_AT_ONCE = 256
SLACK = 1e-9


class Powers:
    """Powers of an odd number and of its inverse modulo 2**64, for as many bytes as a text has met."""

    def __init__(self):
        self.up = self.down = np.ones(1, np.uint64)

    def reach(self, size: int) -> None:
        if size > len(self.up):
            self.up, self.down = (np.cumprod(np.full(2 * size, factor, np.uint64)) for factor in (BASE, pow(BASE, -1, 2**64)))


def shingles(text: bytes | None, powers: Powers, shingle_words: int = SHINGLE_WORDS) -> np.ndarray:
    """The distinct shingles of a UTF-8 text in order. A text with fewer words is one shingle, one without words has none.

    A shingle's hash is a polynomial of its bytes, read off running sums over the text.
    """
    words = (text or b"").lower().split()
    if not words:
        return np.empty(0, np.uint64)
    joined = np.frombuffer(b" ".join([*words, b""]), np.uint8)
    powers.reach(len(joined))
    sums = np.zeros(len(joined) + 1, np.uint64)
    np.cumsum((joined + np.uint64(1)) * powers.up[:len(joined)], out=sums[1:])
    ends = np.flatnonzero(joined == 32)
    size = min(shingle_words, len(words))
    last = ends[size - 1:]
    first = np.append(0, ends[:len(last) - 1] + 1)
    mixed = (sums[last] - sums[first]) * powers.down[first]
    mixed = (mixed ^ mixed >> np.uint64(32)) * np.uint64(0x9E3779B97F4A7C15)
    return distinct(mixed ^ mixed >> np.uint64(29))


def shingle_sets(batches: Iterator[pa.RecordBatch], shingle_words: int) -> Iterator[tuple[pa.RecordBatch, list[np.ndarray], list]]:
    """Small parts of the batches with each text's shingles and its node, a hash of the whole set that is null for an empty one."""
    powers = loaded_once("powers", "", lambda _: Powers())
    for batch in batches:
        for at in range(0, batch.num_rows, ROWS_AT_ONCE):
            part = batch.slice(at, ROWS_AT_ONCE)
            sets = [shingles(text.as_py(), powers, shingle_words) for text in part.column("text")]
            yield part, sets, [xxhash.xxh64_intdigest(x.tobytes()) - 2**63 if len(x) else None for x in sets]


def sketch(values: np.ndarray) -> bytes:
    """For each bit, whether an odd number of the shingles falls on it.

    There are as many bits as shingles or more, or long texts would all look alike.
    The number is a power of two, so that halves laid on each other give the shorter sketch.
    """
    bits = max(SKETCH_BITS, 1 << (len(values) - 1).bit_length())
    return np.packbits((np.bincount((values % bits).astype(np.int64), minlength=bits) & 1).astype(bool)).tobytes()


def _first_seen(nodes: list, seen: set) -> list[int]:
    """Where a node comes that the task has not met lately; copies of a text give the same node."""
    if len(seen) > SEEN_NODES:
        seen.clear()
    return [i for i, node in enumerate(nodes) if node is not None and node not in seen and not seen.add(node)]


def similar_groups(df: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = SHINGLE_WORDS,
                   percent: int = PERCENT, capacity: int = CAPACITY) -> DataFrame:
    """The id, ``n_shingles`` and ``component_id`` of every row of ``df``.

    Rows link when the shingles they share are at least ``percent`` percent of
    the shingles that either has. ``component_id`` is the smallest id reachable
    over links, the row's own included. Texts that are null or have no words
    link with nothing. Rows that repeat an id are repeated in the result. A row
    without an id takes part and gets its group's smallest id, if any.
    """
    texts = df.select(column(id_col).alias("id"), column(text_col).cast("binary").alias("text"))

    def name(batches):
        counts, seen = np.zeros(1 << BUCKET_BITS, np.int64), set()
        for part, sets, nodes in shingle_sets(batches, shingle_words):
            for values in sets:
                np.add.at(counts, (values >> LOW_BITS).astype(np.int64), 1)
            sketches = [None] * part.num_rows
            for i in _first_seen(nodes, seen):
                sketches[i] = sketch(sets[i])
            yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(map(len, sets), pa.int64()), pa.array(nodes, pa.int64()),
                                              pa.array(sketches, pa.binary()), pa.nulls(part.num_rows, pa.binary())], names)
        yield pa.RecordBatch.from_arrays([pa.nulls(1, id_field.type), pa.nulls(1, pa.int64()), pa.nulls(1, pa.int64()),
                                          pa.nulls(1, pa.binary()), pa.array([counts.tobytes()], pa.binary())], names)

    def add(counts, batch):
        for part in batch.column("counts"):
            counts += np.frombuffer(part.as_buffer(), np.int64)

    names, id_type = ["id", "n_shingles", "node", "sketch", "counts"], texts.schema["id"].dataType
    id_field = to_arrow_schema(texts.select("id").schema).field(0)
    rows = stored(texts.mapInArrow(name, f"id {id_type.simpleString()}, n_shingles long, node long, sketch binary, counts binary"), "nodes")
    counts = summed_counts(rows.where("counts is not null").select("counts"), 1 << BUCKET_BITS, add)
    docs = rows.where("counts is null").select("id", "n_shingles", "node")
    sketches = rows.where("sketch is not null").select("node", "sketch").dropDuplicates(["node"])
    known = docs.groupBy("node").agg(F.min("id").alias("least")).where("node is not null")
    roots = component_roots(similar_links(texts.select("text"), sketches, counts, shingle_words, percent, capacity))
    members = roots.unionAll(roots.select(F.col("root").alias("node"), "root").distinct())
    linked = members.join(known, "node")
    smallest = linked.groupBy("root").agg(F.min("least").alias("component"))
    groups = linked.join(smallest, "root").select("node", "component")
    known = known.join(groups, "node", "left").select("node", F.coalesce("component", "least").alias("component"))
    own = F.when(F.col("node").isNull(), F.col("id")).otherwise(F.col("component"))
    return docs.join(known, "node", "left").select(F.col("id").alias(id_col), "n_shingles", own.alias("component_id"))


def similar_links(texts: DataFrame, sketches: DataFrame, counts: np.ndarray, shingle_words: int = SHINGLE_WORDS,
                  percent: int = PERCENT, capacity: int = CAPACITY) -> DataFrame:
    """Links (``a``, ``b``) that connect the nodes of all similar ones of the texts (a binary ``text``).

    ``sketches`` has the ``sketch`` of each ``node``. ``counts`` tells how many shingles of all texts begin with the same bits.
    Shingles take twice the room of their text, so each step finds them anew and none stores them all.
    """
    regions = stored(_with_partners(pivot_regions(texts, counts, shingle_words, percent), percent), "regions")
    groups = stored(alike_groups(regions, sketches, percent), "groups")

    def mark(counts, batch):
        counts[batch.column("node").to_numpy() & (FILTER - 1)] = 1

    # Most texts are in no group, and a filter by part of the node spares sending their shingles to the join.
    wanted = texts.sparkSession.sparkContext.broadcast(summed_counts(groups.select("node"), FILTER, mark) > 0)

    def encode(batches):
        seen: set[int] = set()
        for _, sets, nodes in shingle_sets(batches, shingle_words):
            new = [i for i in _first_seen(nodes, seen) if wanted.value[nodes[i] & (FILTER - 1)]]
            yield pa.RecordBatch.from_arrays([pa.array([nodes[i] for i in new], pa.int64()),
                                              pa.array([sets[i].tobytes() for i in new], pa.binary())], ["node", "shingles"])

    needed = texts.mapInArrow(encode, "node long, shingles binary").dropDuplicates(["node"])
    large = stored(groups.groupBy("region").agg(F.sum("size").alias("weight"), F.count(F.lit(1)).alias("sets"))
                   .where(F.col("weight") > capacity), "large")
    small = groups.join(large, "region", "left_anti").join(needed, "node")
    links = _joined(small.select(F.col("region").alias("task"), "node", F.col("node").alias("label"), "shingles"), percent)
    if large.isEmpty():
        return links
    members = groups.select("region", "node").join(large, "region").join(needed, "node")
    return links.unionAll(_large_links(stored(members, "members"), percent, capacity))


def pivot_regions(texts: DataFrame, counts: np.ndarray, shingle_words: int = SHINGLE_WORDS, percent: int = PERCENT) -> DataFrame:
    """The members (``node``, ``size`` of the set) of each ``region``, which is named by its pivot."""
    def anchors(batches):
        ranks, low, seen = shared.value, (np.uint64(1) << LOW_BITS) - np.uint64(1), set()
        for _, sets, nodes in shingle_sets(batches, shingle_words):
            new, found = _first_seen(nodes, seen), [np.empty(0, np.uint64)]
            for i in new:
                values = ranks[sets[i] >> LOW_BITS] << LOW_BITS | sets[i] & low  # a number of its own for each, the rare ones first
                size = _anchor_count(len(values), percent)
                found.append(np.partition(values, size - 1)[:size])
            times = [len(x) for x in found[1:]]
            owners = np.repeat(np.array([nodes[i] for i in new], np.int64), times)
            sizes = np.repeat(np.array([len(sets[i]) for i in new], np.int32), times)
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(found).view(np.int64)), pa.array(owners), pa.array(sizes)],
                                             ["anchor", "node", "size"])

    ranks = np.empty(len(counts), np.uint64)
    ranks[np.argsort(counts, kind="stable")] = np.arange(len(counts), dtype=np.uint64)
    shared = texts.sparkSession.sparkContext.broadcast(ranks)
    # Both uses below filter alike, so that they share one exchange.
    anchored = (texts.mapInArrow(anchors, "anchor long, node long, size int").where("anchor is not null and node is not null")
                .repartition("anchor"))
    # Different sets that link share at least percent / (100 - percent) shingles, so groups of smaller ones are left out.
    pivots = (anchored.groupBy("anchor").agg(F.min("node").alias("region"), F.max("node").alias("last"), F.max("size").alias("largest"))
              .where((F.col("region") < F.col("last")) & (F.col("largest") * (100 - percent) >= percent)))
    return anchored.join(pivots, "anchor").select("region", "node", "size").distinct()


def _with_partners(regions: DataFrame, percent: int) -> DataFrame:
    """The members whose region holds another set of a size that could be similar."""
    by_size = Window.partitionBy("region").orderBy("size")
    sizes = regions.withColumn("smaller", F.lag("size").over(by_size)).withColumn("larger", F.lead("size").over(by_size))
    return sizes.where((F.col("smaller") * 100 >= F.col("size") * percent) | (F.col("size") * 100 >= F.col("larger") * percent)).select(
        "region", "node", "size")


def alike_groups(regions: DataFrame, sketches: DataFrame, percent: int = PERCENT, at_once: int = SKETCHES) -> DataFrame:
    """The members (``node``, ``size``) of each group that sketches leave together, named (``region``) by its smallest node.

    Sets of one region that link are in one group. Each set is in one group at most.
    """
    def compare(batches):
        for rows in _tasks(batches):
            nodes = rows.column("node").to_numpy()
            held = [np.frombuffer(x.as_buffer(), np.uint64) for x in rows.column("sketch")]
            links = alike(held, rows.column("size").to_numpy().astype(np.int64), percent)
            if links:
                a, b = np.array(links).T
                yield pa.RecordBatch.from_arrays([pa.array(nodes[a]), pa.array(nodes[b])], ["a", "b"])

    crowded = regions.groupBy("region").agg(F.ceil(F.count(F.lit(1)) / at_once).alias("parts")).where("parts > 1")
    own, other = F.pmod(F.xxhash64("node"), F.col("parts")), F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1))
    placed = (regions.join(crowded, "region", "left").withColumn("parts", F.coalesce("parts", F.lit(1).cast("long")))
              .withColumn("own", own).withColumn("other", other)
              .select(F.xxhash64("region", F.least("own", "other"), F.greatest("own", "other")).alias("task"), "node", "size"))
    links = (placed.join(sketches, "node").select("task", "node", "size", "sketch").repartition("task").sortWithinPartitions("task")
             .mapInArrow(compare, "a long, b long"))
    roots = component_roots(links)
    named = roots.select("node", F.col("root").alias("region")).unionAll(
        roots.select(F.col("root").alias("node"), F.col("root").alias("region")).distinct())
    return named.join(regions.select("node", "size").distinct(), "node").select("region", "node", "size")


def _folded(sketches: list[np.ndarray]) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each length in use, the short one first, the sketches cut to it and each one's row there, -1 for those below it."""
    words, found = np.array([len(x) for x in sketches]), []
    for size in [SHORT_BITS // 64, *np.unique(words).tolist()]:
        places = np.flatnonzero(words >= size)
        rows = np.full(len(words), -1)
        rows[places] = np.arange(len(places))
        found.append((rows, np.stack([np.bitwise_xor.reduce(sketches[i].reshape(-1, size), 0) for i in places])))
    return found


def alike(sketches: list[np.ndarray], sizes: np.ndarray, percent: int = PERCENT) -> list[tuple[int, int]]:
    """Links between positions that connect all sets whose sketches and sizes allow enough similarity.

    Every set outside the largest connected part is compared with what it is not connected to yet.
    """
    lengths = _folded(sketches)
    labels, done, links = np.arange(len(sizes)), np.zeros(len(sizes), bool), []
    largest = 0
    for at in range(1, len(sizes)):
        waiting = [at]
        while waiting:
            pivot = waiting.pop()
            if done[pivot] or labels[pivot] == largest:
                continue
            done[pivot] = True
            size = sizes[pivot]
            others = np.flatnonzero((labels != labels[pivot]) & (100 * sizes >= percent * size) & (100 * size >= percent * sizes))
            for rows, held in lengths:
                if rows[pivot] < 0 or not len(others):
                    break
                apart = np.where(rows[others] < 0, 0, np.bitwise_count(held[rows[others]] ^ held[rows[pivot]]).sum(1, dtype=np.int64))
                others = others[apart * (100 + percent) <= (100 - percent) * (sizes[others] + size)]
            if not len(others):
                continue
            joined, first = np.unique(labels[others], return_index=True)
            links += [(pivot, int(i)) for i in others[first]]
            labels[np.isin(labels, joined)] = labels[pivot]
            now = int(np.bincount(labels).argmax())
            if now != largest:  # what was passed over as part of the largest may have to be compared after all
                waiting = np.flatnonzero(~done[:at + 1] & (labels[:at + 1] != now)).tolist()
                largest = now
    return links


def _anchor_count(size: int, percent: int) -> int:
    """Among so many of its shingles, in any common order, a set has one of every similar set's first ones."""
    return size - -(-size * percent // 100) + 1


def _joined(members: DataFrame, percent: int) -> DataFrame:
    """Join the sets of each ``task``; those with one ``label`` are connected already."""
    def join(batches):
        for rows in _tasks(batches):
            nodes, first = np.unique(rows.column("node").to_numpy(), return_index=True)
            rows = rows.take(first)
            links = join_region(_sets(rows), rows.column("label").to_numpy(), percent)
            if links:
                a, b = np.array(links).T
                yield pa.RecordBatch.from_arrays([pa.array(nodes[a]), pa.array(nodes[b])], ["a", "b"])

    return (members.select("task", "node", "label", "shingles").repartition("task").sortWithinPartitions("task")
            .mapInArrow(join, "a long, b long"))


def _tasks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows of each task, which come one after the other."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        task = batch.column("task").to_numpy()
        cuts = [0, *(np.flatnonzero(task[1:] != task[:-1]) + 1).tolist(), len(task)]
        for start, end in zip(cuts, cuts[1:]):
            if held and start < end and held[-1].column("task")[0].as_py() != task[start]:
                yield pa.Table.from_batches(held).combine_chunks()
                held = []
            held.append(batch.slice(start, end - start))
    if held:
        yield pa.Table.from_batches(held).combine_chunks()


def _sets(rows: pa.Table) -> list[np.ndarray]:
    return [np.frombuffer(held.as_buffer(), np.uint64) for held in rows.column("shingles")]


def join_region(sets: list[np.ndarray], labels: np.ndarray, percent: int = PERCENT) -> list[tuple[int, int]]:
    """Links between positions that connect all similar sets, those of one label being connected already.

    Each step takes two pivots from outside the largest connected part, finds
    all their links, and parts the others by the nearer pivot where that helps.
    """
    values, numbers = np.unique(np.concatenate(sets), return_inverse=True)
    sizes, held, links = np.array([len(x) for x in sets]), np.zeros(len(values), bool), []
    labels = np.unique(labels, return_inverse=True)[1]
    window = 2 * (1 - percent / 100) + SLACK
    open_ = [(np.arange(len(sets)), numbers)]
    while open_:
        members, numbers = open_.pop()
        names, counts = np.unique(labels[members], return_counts=True)
        if len(names) < 2:
            continue
        pivots = np.flatnonzero(labels[members] != names[counts.argmax()])[:2]
        size = sizes[members]
        starts = np.cumsum(size) - size
        apart = []
        for pivot in pivots:
            own = numbers[starts[pivot]:starts[pivot] + size[pivot]]
            held[own] = True
            both = np.add.reduceat(held[numbers], starts, dtype=np.int64)
            held[own] = False
            either = size + size[pivot] - both
            near = members[100 * both >= percent * either]
            joined, first = np.unique(labels[near], return_index=True)
            links += [(int(members[pivot]), int(i)) for i in near[first] if labels[i] != labels[members[pivot]]]
            labels[np.isin(labels, joined)] = joined[0]
            apart.append(1 - both / either)
        rest = np.ones(len(members), bool)
        rest[pivots] = False
        cells = [rest]
        if len(pivots) == 2:
            lean = apart[0] - apart[1]
            parted = [rest & (lean <= window), rest & (lean > 0)]
            if sum(part.sum() ** 2 for part in parted) < 0.7 * len(members) ** 2:  # else the copies cost more than they spare
                cells = parted
        open_ += [(members[cell], numbers[np.repeat(cell, size)]) for cell in cells]
    return links


def _large_links(members: DataFrame, percent: int, capacity: int) -> DataFrame:
    """Links of regions that exceed one task.

    All members are measured against the region's pivots and get a home cell.
    Most are then connected. Only the others visit the cells in whose window they
    lie; home cells and visitors are cut into parts that fit a task.
    """
    part = F.pmod(F.xxhash64("node"), F.ceil(F.col("weight") / capacity))
    chosen = (F.pmod(F.xxhash64("node", F.lit(1)), F.lit(1 << 20)) < F.lit(PIVOTS << 20) / F.col("sets")) | (F.col("node") == F.col("region"))
    everywhere = F.explode(F.sequence(F.lit(0), F.ceil(F.col("weight") / capacity) - 1))
    rows = members.select("region", "node", "shingles", part.cast("long").alias("part"), F.lit(1).alias("rank")).unionAll(
        members.where(chosen).select("region", "node", "shingles", everywhere.alias("part"), F.lit(0).alias("rank")))
    window = 2 * (1 - percent / 100) + SLACK

    def measure(batches):
        for group in _tasks(batches):
            nodes, sets = group.column("node").to_numpy(), _sets(group)
            pivots = int((group.column("rank").to_numpy() == 0).sum())
            sizes = np.array([len(x) for x in sets])
            starts, flat = np.cumsum(sizes) - sizes, np.concatenate(sets)
            both = np.stack([np.add.reduceat(np.isin(flat, pivot), starts, dtype=np.int64) for pivot in sets[:pivots]], 1)
            either = sizes[:, None] + sizes[:pivots] - both
            apart, near = 1 - both / either, 100 * both >= percent * either
            inside = apart <= apart.min(1)[:, None] + window
            yield pa.RecordBatch.from_arrays(
                [pa.array(group.column("region").to_numpy()[pivots:]), pa.array(nodes[pivots:]),
                 pa.array(nodes[:pivots][apart.argmin(1)[pivots:]]),
                 pa.array([nodes[:pivots][x] for x in inside[pivots:]], pa.list_(pa.int64())),
                 pa.array([nodes[:pivots][x] for x in near[pivots:]], pa.list_(pa.int64()))],
                ["region", "node", "home", "cells", "near"])

    measured = stored(rows.withColumn("task", F.xxhash64("region", "part")).repartition("task").sortWithinPartitions("task", "rank")
                      .mapInArrow(measure, "region long, node long, home long, cells array<long>, near array<long>"), "measured")
    links = measured.select(F.col("node").alias("a"), F.explode("near").alias("b"))
    roots = component_roots(links)
    measured = measured.join(roots, "node", "left").withColumn("label", F.coalesce("root", "node"))
    largest = (measured.groupBy("region", "label").agg(F.count(F.lit(1)).alias("n"))
               .groupBy("region").agg(F.max_by("label", F.struct("n", "label")).alias("largest")))
    labelled = stored(measured.join(largest, "region").join(members.select("region", "node", "shingles"), ["region", "node"])
                      .withColumn("size", F.octet_length("shingles") / 8), "labelled")
    visits = labelled.where("label <> largest").withColumn("cell", F.explode("cells"))
    parts = lambda df, cell, name: df.groupBy("region", cell).agg(F.ceil(F.sum("size") / capacity).alias(name))
    cells = parts(labelled, "home", "homes").withColumnRenamed("home", "cell").join(parts(visits, "cell", "guests"), ["region", "cell"])
    own = lambda n: F.pmod(F.xxhash64("node"), F.col(n))
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    at_home = labelled.withColumn("cell", F.col("home")).join(cells, ["region", "cell"]).withColumn("i", own("homes")).withColumn("j", every("guests"))
    visiting = visits.join(cells, ["region", "cell"]).withColumn("j", own("guests")).withColumn("i", every("homes"))
    task = F.xxhash64("region", "cell", "i", "j").alias("task")
    return links.unionAll(_joined(at_home.select(task, "node", "label", "shingles").unionAll(
        visiting.select(task, "node", "label", "shingles")), percent))


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """Shingle count and group of similar texts of every document."""
    return similar_groups(read_table(spark, root, "documents"))
