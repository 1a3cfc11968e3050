"""Token alignment against the tokenizers' own libraries and plain Python."""

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from modelyard.llm import token_alignment
from modelyard.llm.packing import WordTokens
from modelyard.llm.perfect_hash import PerfectHash

PATHS = [os.path.join(os.environ["TOKENIZER_DIR"], x) for x in (token_alignment.BYTE_FILE, token_alignment.PIECE_FILE)]


@pytest.fixture(scope="module")
def libraries():
    first = Tokenizer.from_file(PATHS[0])
    first.encode_special_tokens = True
    return first, SentencePieceProcessor(model_file=PATHS[1])


def plain_tokens(text, libraries):
    """Both rows of (id, first byte, end), or nothing where the bytes differ."""
    if not text:
        return [], []
    first, second = libraries
    byte_of = {letter: byte for byte, letter in WordTokens.letters.items()}
    a = [(i, bytes(byte_of[c] for c in first.id_to_token(i))) for i in first.encode(" " + text, add_special_tokens=False).ids]
    b = [(i, bytes([int(p[3:5], 16)]) if second.is_byte(i) else p.replace("▁", " ").encode())
         for i in second.encode(text) for p in [second.id_to_piece(i)]]
    if not b"".join(x for _, x in a) == b"".join(x for _, x in b) == (" " + text).encode():
        return [], []
    rows = []
    for tokens in (a, b):
        ends = np.cumsum([len(x) for _, x in tokens]).tolist()
        rows.append([(i, end - len(x), end) for (i, x), end in zip(tokens, ends)])
    return rows


def plain_alignment(texts, libraries):
    tokens = [plain_tokens(t, libraries) for t in texts]
    links = [[(i, j) for i, s, e in a for j, t, f in b if s < f and t < e] for a, b in tokens]
    count = Counter(pair for pairs in links for pair in set(pairs))
    highest = {}
    for (i, _), n in count.items():
        highest[i] = max(n, highest.get(i, 0))
    rows = []
    for (a, b), pairs in zip(tokens, links):
        groups, start = [], 0
        for end in sorted({e for _, _, e in a} & {e for _, _, e in b}):
            groups.append("|".join(",".join(str(i) for i, s, e in row if start <= s and e <= end) for row in (a, b)))
            start = end
        rows.append((len(a), len(b), len(groups), len(pairs), sum(count[p] == highest[p[0]] for p in pairs),
                     sum(count[p] for p in pairs), ";".join(groups)))
    return rows


COLUMNS = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups"]


@pytest.mark.parametrize("pairs_at_once", [1 << 22, 300])
def test_odd_texts(spark, libraries, pairs_at_once):
    rng = random.Random(4)
    texts = [None, "", " ", "  ", " a", "a ", "a  b \n c\n\n  d\t e", "a▁b", "▁", "<|endoftext|> <s> </s><unk> <0x41>",
             "日本語 \U0001f600\U0001f600 é é ½", "don't we'll 12345 !!! x\r\ny", "\x00\x01 \x1c \x85 x　 y᠎ z", "ab" * 500]
    texts += ["".join(rng.choice("aaabehinorst  .,é\n'1") for _ in range(rng.randint(1, 60))) for _ in range(150)]
    texts += texts[:20]
    df = spark.createDataFrame([(i, t, 3) for i, t in enumerate(texts)], "doc_id long, text string, pair int").repartition(3)
    got = token_alignment.align(df, *PATHS, pairs_at_once=pairs_at_once).select("doc_id", *COLUMNS).collect()
    for r, want in zip(sorted(got), plain_alignment(texts, libraries), strict=True):
        assert tuple(r)[1:] == want, texts[r.doc_id]
    assert token_alignment.align(df.limit(0), *PATHS).count() == 0


def test_documents(spark, sf0001, libraries):
    docs = [r for r in sorted(spark.read.parquet(f"{sf0001}/documents.parquet").select("doc_id", "text").collect())
            if len(r.text or "") < 4000]
    df = spark.createDataFrame(docs, "doc_id long, text string")
    got = sorted(token_alignment.align(df, *PATHS).select("doc_id", *COLUMNS).collect())
    assert [tuple(r)[1:] for r in got] == plain_alignment([d.text for d in docs], libraries)
    rows = token_alignment.aligned_documents(spark, sf0001)
    assert rows.count() == spark.read.parquet(f"{sf0001}/documents.parquet").count()
    some = rows.where("n_a > 0").first()
    assert len(some.groups_sha256) == len(hashlib.sha256().hexdigest())


def test_perfect_hash():
    rng = np.random.default_rng(1)
    for size in (0, 1, 2, 1000, 100_000):
        keys = np.unique(rng.integers(0, 1 << 45, size))
        numbers = PerfectHash(keys).numbers(keys)
        assert sorted(numbers.tolist()) == list(range(len(keys)))


def test_each_text_is_aligned_once(spark, tmp_path, monkeypatch):
    class Noted(token_alignment.Words):
        def of(self, text):
            with open(tmp_path / "aligned", "a") as file:
                file.write(text + "\n")
            return super().of(text)

    monkeypatch.setattr(token_alignment, "Words", Noted)
    monkeypatch.setattr(token_alignment, "loaded_once", lambda kind, paths, load: load(paths))
    df = spark.createDataFrame([(i, f"text number {i}") for i in range(5)], "doc_id long, text string")
    assert token_alignment.align(df, *PATHS, pairs_at_once=4, digest=True).count() == 5
    assert sorted((tmp_path / "aligned").read_text().splitlines()) == [f"text number {i}" for i in range(5)]
