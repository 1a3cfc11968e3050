"""Near duplicates: SimHash fingerprints joined with themselves in binary tries.

Two fingerprints that differ in at most ``max_bits`` bits agree in one of
``max_bits + 1`` blocks. For each block the fingerprints are rotated so that it
leads, and dealt out by its value: the subtrees of a trie that a pair with no
error in the leading block can share. Within a subtree a task visits pairs of
trie nodes together, adds up the bits in which they differ and drops a pair
once that exceeds the budget.

A subtree with far more than its share of fingerprints is cut into parts whose
pairs become tasks of their own. Tasks report the links that join their
fingerprints into groups, never all pairs within a group, and the groups grow
together in ``components``.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from modelyard.llm.components import component_roots
from modelyard.llm.tables import column, stored
from modelyard.session import read_table

SEED = 42
SHINGLE_WORDS = 4
MAX_BITS = 4
HASHES_AT_ONCE = 1 << 16
#: Fingerprints that a task joins at once; a subtree's part holds at least so many.
PART_ROWS = 1 << 14
BUFFER_ROWS = 1 << 17
#: Node pairs compared bit by bit once they hold so few combinations, and how many are held at a time.
DIRECT_PAIRS = 1 << 10
PAIRS_AT_ONCE = 1 << 19
NODES_AT_ONCE = 1 << 15


def fingerprint(text: bytes | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of a UTF-8 text: each bit is the majority among the shingles' XXH64 values.

    Words are separated by ASCII white space and A-Z lower-cased. A shorter text
    is one shingle; a text without words has fingerprint 0.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    last = ends[shingle_words - 1:] if len(words) >= shingle_words else ends[-1:]
    votes = np.zeros(64, np.int64)
    for at in range(0, len(last), HASHES_AT_ONCE):
        stop = last[at:at + HASHES_AT_ONCE].tolist()
        shingles = [joined[a:b] for a, b in zip(starts[at:at + len(stop)].tolist(), stop)]
        values = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), ">u8", len(shingles))
        votes += np.unpackbits(values.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(votes * 2 > len(last)).tobytes(), "big")


def fingerprints(df: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``id`` and ``bits``, the fingerprint as a signed 64-bit number, for every row."""
    docs = df.select(column(id_col).alias("id"), column(text_col).cast("binary").alias("text"))

    def encode(batches):
        for batch in batches:
            values = np.fromiter((fingerprint(x.as_py(), shingle_words) for x in batch.column("text")), np.uint64,
                                 batch.num_rows)
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(values.view(np.int64))], ["id", "bits"])

    return docs.mapInArrow(encode, f"id {docs.schema['id'].dataType.simpleString()}, bits long")


def near_duplicate_groups(df: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """The id, ``fingerprint`` (16 hex digits) and ``component_id`` of every row of ``df``.

    Rows link when their fingerprints differ in at most ``max_bits`` bits;
    ``component_id`` is the smallest id reachable over links. Null texts count
    as empty; all texts without words share one fingerprint. Rows that repeat
    an id are repeated in the result. A row without an id takes part and gets
    its group's smallest id, null if no member has one.
    """
    docs = stored(fingerprints(df, id_col, text_col, shingle_words), "fingerprints")
    distinct = docs.groupBy("bits").agg(F.min("id").alias("least"))
    roots = component_roots(close_links(distinct.select("bits"), max_bits))
    members = roots.unionAll(roots.select(F.col("root").alias("node"), "root").distinct())
    linked = members.join(distinct, members.node == distinct.bits).select("node", "root", "least")
    smallest = linked.groupBy("root").agg(F.min("least").alias("component"))
    groups = linked.join(smallest, "root").select(F.col("node").alias("bits"), "component")
    known = distinct.join(groups, "bits", "left").select("bits", F.coalesce("component", "least").alias("component"))
    hexadecimal = F.lower(F.lpad(F.hex("bits"), 16, "0"))
    return docs.join(known, "bits").select(F.col("id").alias(id_col), hexadecimal.alias("fingerprint"),
                                           F.col("component").alias("component_id"))


def close_links(distinct: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links (``a``, ``b``) that connect all distinct fingerprints within ``max_bits`` of each other."""
    distinct = stored(distinct, "distinct")
    blocks = max_bits + 1
    width = 64 // blocks
    turned = []
    for block in range(blocks):
        lead = F.shiftleft("bits", block * width).bitwiseOR(F.shiftrightunsigned("bits", 64 - block * width))
        turned.append(F.struct(F.lit(block).alias("block"), (lead if block else F.col("bits")).alias("turned")))
    rows = distinct.select("bits", F.inline(F.array(*turned)))
    rows = rows.withColumn("lead", F.shiftrightunsigned("turned", 64 - width) if width < 64 else F.col("turned"))
    # Parts hold four times the mean or more, so there are at most blocks * 2**width / 4 large subtrees: 2**width
    # is 4,096 for four bits, and with fewer bits the row count bounds them.
    part = max(PART_ROWS, 4 * distinct.count() >> width)
    large = (rows.groupBy("block", "lead").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > part)
             .select("block", "lead", F.ceil(F.col("n") / part).cast("int").alias("parts")))
    own = F.pmod(F.xxhash64("bits"), F.col("parts")).cast("int")
    dealt = rows.join(F.broadcast(large), ["block", "lead"], "left").withColumn("own", F.coalesce(own, F.lit(0)))
    others = F.filter(F.sequence(F.lit(0), F.coalesce("parts", F.lit(1)) - 1),
                      lambda x: F.col("parts").isNull() | (x != F.col("own")))
    dealt = dealt.withColumn("other", F.explode(others)).select(
        "block", "lead", F.least("own", "other").alias("p"), F.greatest("own", "other").alias("q"), "turned", "bits")
    keys = ["block", "lead", "p", "q"]

    def join(batches):
        for table in _whole_groups(batches, keys):
            yield _joined(table, keys, width, max_bits)

    return (dealt.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(join, "a long, b long"))


def _whole_groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """Tables of about BUFFER_ROWS rows that never cut a group; the rows come sorted by group."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(x.num_rows for x in held) < BUFFER_ROWS:
            continue
        table = pa.Table.from_batches(held)
        starts = _starts(table, keys)
        if len(starts) > 1:
            yield table.slice(0, int(starts[-1]))
            table = table.slice(int(starts[-1]))
        held = table.combine_chunks().to_batches()
    if held:
        yield pa.Table.from_batches(held)


def _starts(table: pa.Table, keys: list[str]) -> np.ndarray:
    new = np.zeros(table.num_rows, bool)
    new[:1] = True
    for key in keys:
        values = table.column(key).to_numpy()
        new[1:] |= values[1:] != values[:-1]
    return np.flatnonzero(new)


def _joined(table: pa.Table, keys: list[str], depth: int, budget: int) -> pa.RecordBatch:
    starts = _starts(table, keys)
    group = np.repeat(np.arange(len(starts)), np.diff(np.append(starts, table.num_rows)))
    turned = table.column("turned").to_numpy().view(np.uint64)
    order = np.lexsort((turned, group))
    label = trie_join(turned[order], starts, depth, budget)
    bits = table.column("bits").to_numpy()[order]
    moved = np.flatnonzero(label != np.arange(len(label)))
    return pa.RecordBatch.from_arrays([pa.array(bits[moved]), pa.array(bits[label[moved]])], ["a", "b"])


def trie_join(bits: np.ndarray, starts: np.ndarray, depth: int, budget: int) -> np.ndarray:
    """For each fingerprint the first position of its group of close ones.

    ``bits`` is sorted and free of repeats within each subtree, which begins at
    one of ``starts`` and whose members share their first ``depth`` bits. A trie
    node is a range of positions; pairs of nodes are visited a level at a time.
    """
    label = np.arange(len(bits))
    ends = np.append(starts[1:], len(bits))
    ones: dict[int, np.ndarray] = {}
    visits = [(depth, np.stack([starts, ends, starts, ends, np.zeros_like(starts)]))]
    while visits:
        depth, nodes = visits.pop()
        if nodes.shape[1] > NODES_AT_ONCE:
            visits += [(depth, nodes[:, NODES_AT_ONCE:]), (depth, nodes[:, :NODES_AT_ONCE])]
            continue
        nodes = nodes[:, ~_joined_before(label, nodes)]
        few = ((nodes[1] - nodes[0]) * (nodes[3] - nodes[2]) <= DIRECT_PAIRS) | (depth == 64)
        _compare(bits, label, nodes[:, few], budget)
        nodes = nodes[:, ~few]
        if not nodes.shape[1]:
            continue
        if depth not in ones:
            ones[depth] = np.concatenate(([0], np.cumsum(bits >> np.uint64(63 - depth) & np.uint64(1), dtype=np.int64)))
        count = ones[depth]
        a, a_end, b, b_end, errors = nodes
        a_mid, b_mid = a_end - count[a_end] + count[a], b_end - count[b_end] + count[b]
        other = a != b
        apart = [np.stack([a, a_mid, b_mid, b_end, errors + 1]),
                 np.stack([a_mid, a_end, b, b_mid, errors + 1])[:, other]]
        alike = [np.stack([a, a_mid, b, b_mid, errors]), np.stack([a_mid, a_end, b_mid, b_end, errors])]
        for children in (*apart, *alike):  # the last are visited first: close pairs join early and spare others
            children = children[:, (children[0] < children[1]) & (children[2] < children[3]) & (children[4] <= budget)]
            if children.shape[1]:
                visits.append((depth + 1, children))
    return label


def _joined_before(label: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    """Node pairs whose fingerprints are one group already, single ones paired with themselves among them."""
    ends = np.flatnonzero(np.append(label[1:] != label[:-1], True)) + 1
    a, a_end, b, b_end, _ = nodes
    one = (ends[np.searchsorted(ends, a, "right")] >= a_end) & (ends[np.searchsorted(ends, b, "right")] >= b_end)
    return one & (label[a] == label[b])


def _compare(bits: np.ndarray, label: np.ndarray, nodes: np.ndarray, budget: int) -> None:
    """Join the fingerprints of each node pair that differ in at most ``budget`` bits."""
    a, a_end, b, b_end, _ = nodes
    size = (a_end - a) * (b_end - b)
    total = np.cumsum(size)
    cuts = np.searchsorted(total, np.arange(PAIRS_AT_ONCE, total[-1] + PAIRS_AT_ONCE, PAIRS_AT_ONCE)) if len(total) else []
    low = 0
    for high in (min(int(c) + 1, len(size)) for c in cuts):
        if high <= low:
            continue
        of = np.repeat(np.arange(low, high), size[low:high])
        at = np.arange(len(of)) - np.repeat(total[low:high] - size[low:high] - (total[low] - size[low]), size[low:high])
        wide = (b_end - b)[of]
        i, j = a[of] + at // wide, b[of] + at % wide
        close = np.bitwise_count(bits[i] ^ bits[j]) <= budget
        _unite(label, i[close], j[close])
        low = high


def _unite(label: np.ndarray, i: np.ndarray, j: np.ndarray) -> None:
    """Give linked positions the smallest position of their group as label."""
    while True:
        a, b = label[i], label[j]
        new = a != b
        if not new.any():
            return
        i, j, a, b = i[new], j[new], a[new], b[new]
        np.minimum.at(label, np.maximum(a, b), np.minimum(a, b))
        while True:
            up = label[label]
            if np.array_equal(up, label):
                break
            label[:] = up


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return near_duplicate_groups(read_table(spark, root, "documents"))
