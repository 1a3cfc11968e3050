"""Encoding and decoding against the sentencepiece library."""

import hashlib
import os
import random

import pytest
from sentencepiece import SentencePieceProcessor

from modelyard.llm import word_pieces

PATH = os.path.join(os.environ["TOKENIZER_DIR"], word_pieces.MODEL_FILE)


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=PATH)


def test_documents(spark, sf001, library):
    sha = lambda s: hashlib.sha256(s.encode()).hexdigest()
    want = {}
    for r in spark.read.parquet(f"{sf001}/documents.parquet").collect():
        ids = library.encode(r.text, add_eos=True)
        want[r.doc_id] = (len(ids), sha(" ".join(map(str, ids))), sha(library.decode(ids)))
    assert {r.doc_id: tuple(r)[1:] for r in word_pieces.encoded_documents(spark, sf001).collect()} == want


def test_odd_texts(spark, library):
    rng = random.Random(2)
    texts = [None, "", " ", "  ", "   a", "a  ", " a", "\n\n x\t y", "1 22 333", "日本 \U0001f600\U0001f600 é é", "▁", "a▁b ▁",
             "<s> </s> <unk> <0x41>", " " * 100, "\x00\x01", "ab" * 30_000, "word  " * 3000]
    texts += ["".join(rng.choice("aaabehinorst  .,é\n") for _ in range(rng.randint(1, 60))) for _ in range(500)]
    df = spark.createDataFrame([(i, t, 3) for i, t in enumerate(texts)] * 2, "doc_id long, text string, ids int")
    got = word_pieces.encode(df, PATH).collect()
    assert len(got) == 2 * len(texts)
    for r in got:
        ids = library.encode(texts[r.doc_id] or "", add_eos=True)
        assert (r.n_tokens, r.ids, r.decoded) == (len(ids), " ".join(map(str, ids)), library.decode(ids)), texts[r.doc_id]
    assert word_pieces.encode(df.limit(0), PATH).count() == 0


def test_both_agendas_agree():
    vocabulary, rng = word_pieces.Vocabulary(PATH), random.Random(6)
    words = [rng.choice(["▁", ""]) + "".join(rng.choice("aaeehinorsté,0日") for _ in range(rng.randint(1, 60))) for _ in range(2000)]
    assert vocabulary.encode_words(words) == [vocabulary.encode_word(word) for word in words]


def test_the_library_check_finds_wrong_ids_and_wrong_text(monkeypatch):
    words = word_pieces.WordPieces(PATH)
    words.encode(["some words, known."])
    words.check()
    words.new.append(("▁some", [5, 6], " some"))
    with pytest.raises(ValueError, match="some"):
        words.check()
    monkeypatch.setattr(words.vocabulary, "decode_word", lambda ids: " wrong")
    words.encode(["other"])
    with pytest.raises(ValueError, match="other"):
        words.check()
