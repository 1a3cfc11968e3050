"""SimHash fingerprints and groups against plain Python over all pairs."""

import random

import numpy as np
import xxhash

from modelyard.llm import components, near_dedup


def plain_fingerprint(text):
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    for space in "\t\n\x0b\x0c\r":
        lowered = lowered.replace(space, " ")
    words = [w for w in lowered.split(" ") if w]
    shingles = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def plain_groups(bits, budget):
    root = list(range(len(bits)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i
    for i in range(len(bits)):
        for j in range(i):
            if (bits[i] ^ bits[j]).bit_count() <= budget:
                a, b = sorted((find(i), find(j)))
                root[b] = a
    return [find(i) for i in range(len(bits))]


def test_groups_of_whole_documents(spark, sf0001):
    docs = sorted(spark.read.parquet(f"{sf0001}/documents.parquet").select("doc_id", "text").collect())
    bits = [plain_fingerprint(d.text) for d in docs]
    want = [(d.doc_id, f"{b:016x}", docs[g].doc_id) for d, b, g in zip(docs, bits, plain_groups(bits, 4))]
    got = near_dedup.near_duplicates(spark, sf0001)
    assert sorted(map(tuple, got.collect())) == want


def test_trie_join_finds_every_group():
    """Chains, dense balls and strangers, whole tries and subtrees."""
    rng = random.Random(5)
    bits = {rng.getrandbits(64) for _ in range(300)}
    for centre in list(bits)[:6]:
        for _ in range(60):
            near = centre
            for b in rng.sample(range(64), rng.randint(1, 5)):
                near ^= 1 << b
            bits.add(near)
    bits = sorted(bits)
    for budget in (0, 3, 4):
        label = near_dedup.trie_join(np.array(bits, np.uint64), np.array([0]), 0, budget)
        assert label.tolist() == plain_groups(bits, budget)


def test_large_subtrees_are_cut_into_parts(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "PART_ROWS", 8)
    rng = random.Random(1)
    bits = sorted({(1 << b | 1 << c) - 2**63 for b in range(0, 60, 3) for c in range(60)} |
                  {rng.getrandbits(63) for _ in range(50)})
    links = near_dedup.close_links(spark.createDataFrame([(b,) for b in bits], "bits long"))
    roots = {r.node: r.root for r in components.component_roots(links).collect()}
    want = plain_groups([b % 2**64 for b in bits], 4)
    assert [roots.get(b, b) for b in bits] == [bits[g] for g in want]


def test_odd_rows(spark):
    rows = [(1, None), (2, ""), (3, " \n"), (4, "One two"), (4, "one TWO"), (5, "three four five six seven"), (None, "one two")]
    got = near_dedup.near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.component_id) for r in got) == [(0, 4), (1, 1), (2, 1), (3, 1), (4, 4), (4, 4), (5, 5)]
    assert near_dedup.near_duplicate_groups(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_component_roots_of_a_long_chain(spark):
    edges = [(i, i + 1) for i in range(60)] + [(200, 100), (200, 150), (7, 7), (None, 3)]
    got = components.component_roots(spark.createDataFrame(edges, "a long, b long")).collect()
    assert {r.node: r.root for r in got} == {**{i: 0 for i in range(1, 61)}, 150: 100, 200: 100}
