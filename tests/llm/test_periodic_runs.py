"""Runs of repeating words against a search by definition."""

import hashlib
import random

import pytest

from modelyard.llm import periodic_runs


def plain_runs(words, least_periods=4, least_words=6):
    """Every maximal stretch with a period, kept if the period is its smallest."""
    def period_of(stretch):
        return next(p for p in range(1, len(stretch) + 1) if stretch[p:] == stretch[:-p] or p == len(stretch))
    found = []
    for p in range(1, len(words) // least_periods + 1):
        i = 0
        while i + p < len(words):
            end = i
            while end + p < len(words) and words[end] == words[end + p]:
                end += 1
            length = end + p - i
            if end > i and length >= max(least_words, least_periods * p) and period_of(words[i:i + length]) == p:
                found.append((i, length, p))
            i = end + 1
    return sorted(found)


def plain_collapsed(words, runs):
    dropped = {i for start, length, p in runs for i in range(start + p, start + length)}
    return [w for i, w in enumerate(words) if i not in dropped]


def random_words(rng):
    words = [rng.choice("abcd"[:rng.randint(1, 4)]) for _ in range(rng.randint(0, 12))]
    for _ in range(rng.randint(0, 4)):
        root = [rng.choice("abcd"[:rng.randint(1, 4)]) for _ in range(rng.randint(1, 7))]
        words += (root * rng.randint(1, 7))[:rng.randint(1, 60)]
        if rng.random() < 0.3:
            words = words * rng.randint(1, 5)
    return words[:400]


@pytest.mark.parametrize("least_periods, least_words", [(4, 6), (3, 1), (5, 20)])
def test_random_texts(least_periods, least_words):
    rng = random.Random(least_periods)
    for _ in range(3000):
        words = random_words(rng)
        runs = periodic_runs.runs_of(words, least_periods, least_words)
        assert runs == plain_runs(words, least_periods, least_words), words
        assert periodic_runs.collapsed(words, runs) == plain_collapsed(words, runs)


def test_groups_hold_the_longest_lyndon_words():
    rng = random.Random(3)
    for _ in range(500):
        text = [rng.randint(1, 3) for _ in range(rng.randint(1, 25))]
        number = {s: i for i, s in enumerate(sorted(set(text)), 1)}
        text = [number[s] for s in text]
        group_of, lengths = periodic_runs.lyndon_groups([0, *text])
        for i in range(len(text)):
            lyndon = max(n for n in range(1, len(text) - i + 1)
                         if all(text[i:i + n] < text[i + k:i + n] for k in range(1, n)))
            assert lengths[group_of[i + 1]] == lyndon


def test_long_texts_take_linear_time():
    assert periodic_runs.runs_of(["a"] * 300_000) == [(0, 300_000, 1)]
    root = list(range(50_000))
    assert periodic_runs.runs_of(root * 5 + [7]) == [(0, 250_000, 50_000)]


def test_rows(spark):
    texts = {1: "x a b a b a b a b y", 2: None, 3: "", 4: " \n\t", 5: "é " * 9, 6: "a a a a a a b b b b b b", 7: "one two"}
    rows = [(i, t, "z") for i, t in texts.items()] + [(None, "q " * 6, "z"), (7, "one two", "z")]
    df = spark.createDataFrame(rows, "doc_id long, text string, runs string")
    got = {r.doc_id: r for r in periodic_runs.run_report(df).collect()}
    sha = lambda s: hashlib.sha256(s.encode()).hexdigest()
    assert tuple(got[1])[1:] == (1, 1, 8, 2, 4000, sha("1,8,2\n"), sha("x a b y"))
    assert tuple(got[6])[1:] == (2, 0, 6, 1, 6000, sha("0,6,1\n6,6,1\n"), sha("a b"))
    assert tuple(got[5])[1:] == (1, 0, 9, 1, 9000, sha("0,9,1\n"), sha("é"))
    assert tuple(got[None])[1:6] == (1, 0, 6, 1, 6000)
    for i in (2, 3, 4):
        assert tuple(got[i])[1:] == (0, None, None, None, None, sha(""), sha(""))
    assert tuple(got[7])[1:] == (0, None, None, None, None, sha(""), sha("one two"))
    assert periodic_runs.find_runs(df).count() == len(rows) and periodic_runs.find_runs(df.limit(0)).count() == 0
    with pytest.raises(ValueError):
        periodic_runs.find_runs(df, least_periods=2)
