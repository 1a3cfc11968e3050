"""Quality rules: counts against plain Python, verdicts against the corpus and its labels."""

import re
from collections import Counter

from modelyard.llm import quality

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, kept int, n_words string"


def counts(text):
    words = WORD.findall(text or "")
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    often = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
    lines = [x for x in (text or "").split("\n") if WORD.search(x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)),
            len(covered), len(words) < 50 or 100 * len(covered) > 50 * len(words))


def test_documents(spark, odd_dir):
    docs = {r.doc_id: r for r in spark.read.parquet(f"{odd_dir}/documents.parquet").collect()}
    got = quality.judged_documents(spark, odd_dir).collect()
    assert {r.doc_id: tuple(r)[1:7] for r in got} == {i: counts(d.text) for i, d in docs.items()}
    assert not any(r.kept and r.base_failed for r in got)
    passed = [r for r in got if not r.base_failed]
    assert sum(r.kept for r in passed) / len(passed) > 0.9


def test_labels(spark, sf001):
    labels = {r.doc_id: r.quality for r in spark.read.parquet(f"{sf001}/labels.parquet").collect()}
    got = {r.doc_id: r for r in quality.judged_documents(spark, sf001).collect()}
    good = [got[i].kept for i, q in labels.items() if q and not got[i].base_failed]
    bad = [got[i].kept for i, q in labels.items() if not q]
    assert sum(good) / len(good) > 0.97
    assert sum(bad) / len(bad) < 0.2


def test_odd_rows(spark):
    texts = [None, "", " \n\t", "a b c", "a b c a b c", "é  é\n\né é é\r\n" * 40, "x y\n x y\nx y", "\x0bword\x1cword #<>\n"]
    df = spark.createDataFrame([(i, t, None, "s", 1, "x") for i, t in enumerate(texts)] * 2, SCHEMA)
    got = quality.judge(df).collect()
    assert sorted({tuple(r[c] for c in ("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                                        "base_failed")) for r in got}) == [(i, *counts(t)) for i, t in enumerate(texts)]
    assert len(got) == 2 * len(texts)
    assert quality.judge(df.limit(0)).count() == 0


def test_thresholds_follow_the_source(spark):
    """Code-like text full of symbols is normal in one source and an outlier in the other."""
    prose = " ".join(f"w{i}" for i in range(60))
    code = " ".join(f"w{i}$&" for i in range(60))
    rows = [(i, code if i % 150 == 0 or i >= 300 else prose, "en", "prose" if i < 300 else "code", 0, "") for i in range(600)]
    got = quality.judge(spark.createDataFrame(rows, SCHEMA)).collect()
    assert [r.doc_id for r in sorted(got) if not r.kept] == [0, 150]


def test_small_sources_are_judged_by_their_own_texts(spark):
    """Code-like text is normal in sources of every size, whatever the rest of the language looks like."""
    prose, code = (" ".join(f"w{i}{end}" for i in range(60)) for end in ("", "$&"))
    sizes = {"one": 1, "few": 5, "below": 99, "hundred": 100}
    rows = [(i, prose, "en", "prose", 0, "") for i in range(1000)]
    rows += [(i, code, "en", source, 0, "") for source, size in sizes.items() for i in range(size)]
    rows += [(-1, code, "en", "small prose", 0, "")] + [(i, prose, "en", "small prose", 0, "") for i in range(9)]
    got = quality.judge(spark.createDataFrame(rows, SCHEMA)).collect()
    assert [(r.source, r.doc_id) for r in got if not r.kept] == [("small prose", -1)]
