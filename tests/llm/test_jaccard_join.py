"""Groups of similar shingle sets against plain Python over all pairs."""

import random
import re

import numpy as np
import pytest

from modelyard.llm import jaccard_join


def plain_set(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    return {tuple(words[i:i + 4]) for i in range(max(1, len(words) - 3))} if words else set()


def plain_groups(sets, percent=85):
    root = list(range(len(sets)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i
    for i, a in enumerate(sets):
        for j in range(i):
            b = sets[j]
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                low, high = sorted((find(i), find(j)))
                root[high] = low
    return [find(i) for i in range(len(sets))]


def edited(words, rng, edits):
    words = list(words)
    for _ in range(edits):
        words[rng.randrange(len(words))] = str(rng.random())
    return words


def texts_with_heaps(rng):
    """Heaps of near copies around the threshold, chains of small edits, and texts that share a passage."""
    passage = [f"p{i}" for i in range(40)]
    texts = []
    for heap in range(4):
        base = [f"{heap}w{rng.randrange(400)}" for _ in range(rng.choice((30, 120, 300)))]
        texts += [edited(base, rng, rng.randint(0, len(base) // 25 + 1)) for _ in range(40)]
        for _ in range(15):
            texts.append(base := edited(base, rng, 1 + len(base) // 60))
    texts += [[*passage, *(str(rng.random()) for _ in range(rng.randint(0, 80)))] for _ in range(60)]
    texts += [[rng.choice("ab") for _ in range(rng.randint(0, 9))] for _ in range(60)]
    rng.shuffle(texts)
    return [" ".join(t) for t in texts]


@pytest.mark.parametrize("capacity", [1 << 22, 2000])
def test_heaps_and_chains(spark, capacity):
    texts = texts_with_heaps(random.Random(capacity))
    sets = [plain_set(t) for t in texts]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    got = sorted(jaccard_join.similar_groups(df, capacity=capacity).collect())
    assert [tuple(r) for r in got] == [(i, len(s), g) for i, (s, g) in enumerate(zip(sets, plain_groups(sets)))]


def test_join_region_finds_every_group():
    rng = random.Random(8)
    for percent in (60, 85, 100):
        sets = [frozenset(t) for t in map(plain_set, texts_with_heaps(rng)) if t]
        number = {s: i for i, s in enumerate(sorted({x for s in sets for x in s}))}
        arrays = [np.array(sorted(number[x] for x in s), np.uint64) for s in sets]
        links = jaccard_join.join_region(arrays, np.arange(len(sets)), percent)
        root = list(range(len(sets)))
        for a, b in links:
            assert 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])
            low, high = sorted((root[a], root[b]))
            root = [low if r == high else r for r in root]
        assert root == plain_groups(sets, percent)


def test_whole_documents(spark, sf0001):
    docs = sorted(spark.read.parquet(f"{sf0001}/documents.parquet").select("doc_id", "text").collect())
    sets = [plain_set(d.text) for d in docs]
    want = [(d.doc_id, len(s), docs[g].doc_id) for d, s, g in zip(docs, sets, plain_groups(sets))]
    assert sorted(map(tuple, jaccard_join.similar_documents(spark, sf0001).collect())) == want


def test_odd_rows(spark):
    rows = [(1, None), (2, ""), (3, " \n"), (4, "One two"), (4, "one TWO"), (5, "one"), (None, "one two"), (None, None)]
    df = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, node int")
    got = jaccard_join.similar_groups(df).collect()
    assert sorted((r.doc_id or 0, r.n_shingles, r.component_id or 0) for r in got) == [
        (0, 0, 0), (0, 1, 4), (1, 0, 1), (2, 0, 2), (3, 0, 3), (4, 1, 4), (4, 1, 4), (5, 1, 5)]
    assert jaccard_join.similar_groups(df.limit(0)).count() == 0


def test_sketches_keep_apart_only_what_cannot_link():
    rng = random.Random(5)
    for percent in (60, 85, 100):
        sets = [frozenset(t) for t in map(plain_set, texts_with_heaps(rng)) if t]
        arrays = [np.array([hash(x) % 2**64 for x in s], np.uint64) for s in sets]
        sketches = [np.frombuffer(jaccard_join.sketch(x), np.uint64) for x in arrays]
        root = list(range(len(sets)))
        for a, b in jaccard_join.alike(sketches, np.array(list(map(len, sets))), percent):
            low, high = sorted((root[a], root[b]))
            root = [low if r == high else r for r in root]
        linked = plain_groups(sets, percent)
        assert all(root[i] == root[j] for i, j in enumerate(linked))
        assert len(set(root)) > len(sets) // 5


@pytest.mark.parametrize("at_once", [1 << 15, 7])
def test_texts_that_share_a_passage_only_are_in_no_group(spark, at_once):
    """Their shingles never travel, however many regions hold them."""
    rng = random.Random(6)
    passage = [f"p{i}" for i in range(40)]
    texts = [[*passage, *(str(rng.random()) for _ in range(60))] for _ in range(30)]
    sets = [np.array(sorted(hash(x) % 2**64 for x in plain_set(" ".join(t))), np.uint64) for t in [*texts, edited(texts[0], rng, 1)]]
    regions = spark.createDataFrame([(r, i, len(x)) for r in (1, 2) for i, x in enumerate(sets)], "region long, node long, size int")
    sketches = spark.createDataFrame([(i, jaccard_join.sketch(x)) for i, x in enumerate(sets)], "node long, sketch binary")
    got = jaccard_join.alike_groups(regions, sketches, at_once=at_once).collect()
    assert sorted((r.region, r.node) for r in got) == [(0, 0), (0, 30)]


def test_sketches_tell_long_texts_apart():
    rng = np.random.default_rng(4)
    sets = [rng.integers(0, 2**63, size, np.uint64) for size in (8000, 8100, 8200, 9000)]
    sets.append(np.append(sets[2], sets[0][:100]))  # beyond 8192, so its sketch is twice as long
    sketches = [np.frombuffer(jaccard_join.sketch(x), np.uint64) for x in [*sets, sets[1][:8000]]]
    links = jaccard_join.alike(sketches, np.array([*map(len, sets), 8000]))
    assert sorted(map(sorted, links)) == [[1, 5], [2, 4]]
