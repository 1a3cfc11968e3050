"""Packing: every token once, gapless sequences, the tokenizer's own ids."""

import os
import random
import zlib
from array import array
from collections import Counter, defaultdict

import pytest
from tokenizers import Tokenizer

from modelyard.llm import packing

PATH = os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER_FILE)


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(PATH)


def check(rows, ids, max_tokens=2048):
    """``ids``: the tokens of each document by id."""
    documents, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        documents[r.doc_id].append(r)
        sequences[r.sequence_id].append(r)
    assert documents.keys() == ids.keys()
    for doc_id, cut in documents.items():
        at = 0
        for r in sorted(cut, key=lambda r: r.start):
            part = ids[doc_id][r.start:r.start + r.length]
            assert r.start == at and r.doc_tokens == len(ids[doc_id])
            assert r.ids_crc32 == zlib.crc32(array("I", part).tobytes())
            at += r.length
        assert at == len(ids[doc_id])
    for packed in sequences.values():
        at = 0
        for r in sorted(packed, key=lambda r: r.offset):
            assert r.offset == at
            at += r.length
        assert at <= max_tokens
    return sum(map(len, ids.values())) / (max_tokens * len(sequences))


def test_documents(spark, sf001, tokenizer):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").collect()
    ids = {d.doc_id: tokenizer.encode(d.text, add_special_tokens=False).ids + [1] for d in docs}
    assert check(packing.packed_documents(spark, sf001).collect(), ids) > 0.98


def test_odd_texts_have_the_tokenizers_ids(spark, tokenizer):
    texts = [None, "", " ", "\n\n a \t b\x1cc\u00a0d\u2028e", "It's we'll can't O'S ''s", "e\u0301 É́ ﬁ İstanbul ΣΑΣ ß×÷ª",
             "a_b x<|endoftext|>y <|endoftext|>", "1234 ½ 3rd v2.0", "日本語 テスト\U0001f600", "word" * 20_000, "hi!!! ***%%% [x]",
             "word " * 5000, "straße.Über,naïve"]
    rows = list(enumerate(texts)) + [(50, "same")]
    ids = {i: tokenizer.encode(t or "", add_special_tokens=False).ids + [1] for i, t in rows}
    df = spark.createDataFrame([(i, t, 5) for i, t in rows], "doc_id long, text string, length int")
    check(packing.pack(df, PATH).collect(), ids)
    assert packing.pack(df.limit(0), PATH).count() == 0
    assert packing.pack(df.where("doc_id = 50").unionAll(df.where("doc_id = 50")), PATH).count() == 2


def test_plan_places_every_piece_once():
    rng = random.Random(3)
    for histogram in ({3: 10_000}, {2048: 5, 1: 7}, {}, Counter(min(2048, int(rng.expovariate(1 / 500)) + 1) for _ in range(30_000))):
        places, filled = Counter(), Counter()
        for length, first, pieces, sequence, offset in packing.plan_packs(histogram):
            for i in range(pieces):
                places[length, first + i] += 1
                filled[sequence + i] += length
        assert places == {(length, i): 1 for length, n in histogram.items() for i in range(n)}
        assert not filled or sum(filled.values()) / (2048 * (len(filled) - 1) or 2048 * 5) > 0.97
