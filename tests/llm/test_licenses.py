"""License scans against a search of every block and every place."""

import random
import re
import time

from modelyard.llm import licenses

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words_of(text):
    return WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def plain_blocks(text, threshold=0.8):
    words, found = words_of(text), set()
    for label, notice in licenses.NOTICES:
        wanted = words_of(notice)
        for start in range(0, max(1, len(words)), len(wanted)):
            block = words[start:start + 2 * len(wanted)]
            share = len({*block} & {*wanted}) / len({*wanted})
            if share >= threshold - 1e-9:
                found.add((label, start, len(block), round(share, 9)))
    return found


def plain_places(text):
    words = words_of(text)
    return sorted((label, i) for phrase, label in licenses.PHRASES.items() for i in range(len(words))
                  if words[i:i + len(phrase.split())] == phrase.split())


def test_documents(spark, odd_dir):
    docs = {r.doc_id: r.text for r in spark.read.parquet(f"{odd_dir}/documents.parquet").collect()}
    got = licenses.document_licenses(spark, odd_dir).collect()
    assert len(got) == len(docs)
    for r in got:
        text = docs[r.doc_id]
        places, blocks = plain_places(text), plain_blocks(text)
        starts = [s for _, s in places]
        assert (r.n_words, r.n_base, r.first_word, r.last_word) == (
            len(words_of(text)), len(places), min(starts, default=None), max(starts, default=None))
        assert r.base_labels == ",".join(sorted({x for x, _ in places}))
        assert r.labels == ",".join(sorted({x for x, _ in places} | {b[0] for b in blocks}))
        assert 0 <= r.score <= 1 and (r.score > 0) == bool(r.labels)
    assert {"mit", "gpl", "apache-2", "cc-by-nc"} <= {r.labels for r in got}


def test_every_block_is_found(spark):
    rng = random.Random(4)
    texts = [None, "", "\x7f{}`", "CC BY-NC cc by nc-cc By Nc", "É" * 100_000]
    for _, notice in licenses.NOTICES * 25:
        words = ["filler"] * rng.randint(0, 40) + notice.split() + ["mit"] * rng.randint(0, 9)
        for _ in range(rng.randint(0, 12)):
            words[rng.randrange(len(words))] = rng.choice(["the", "license", "under", "x", "\n"])
        texts.append(" ".join(words))
    df = spark.createDataFrame([(i, t, "own") for i, t in enumerate(texts)] * 2, "doc_id long, text string, places string")
    got = licenses.scan(df).collect()
    assert len(got) == 2 * len(texts)
    for r in got:
        assert {(b.label, b.start, b.words, round(b.containment, 9)) for b in r.blocks} == plain_blocks(texts[r.doc_id])
        assert sorted(map(tuple, r.places)) == plain_places(texts[r.doc_id])
    assert licenses.scan(df.limit(0)).count() == 0


def test_many_phrases_in_one_text():
    words = licenses.words_of(b"cc by nc " * 400_000)
    started = time.process_time()
    places = licenses.phrase_places(words, licenses.PHRASES)
    assert [at for _, at in places] == list(range(0, len(words), 3))
    assert time.process_time() - started < 20
