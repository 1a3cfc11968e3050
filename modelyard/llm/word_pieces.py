"""SentencePiece encoding and decoding for merge-type vocabularies.

A text is a row of symbols. An agenda holds each adjacent pair that forms a
vocabulary piece; the pair with the best score merges first, the leftmost among
equals, and brings new pairs with its neighbours. What is in no piece falls
back to bytes.

No piece of such a vocabulary runs over the start of a word, so each distinct
word is encoded once and remembered. New words are encoded together: their
agendas are the rows of a matrix, and each step merges the best pair of every
row. In each Arrow batch the ids and the decoded text of new words are checked
against the sentencepiece library.
"""

from __future__ import annotations

import hashlib
import os
import re
from heapq import heapify, heappop, heappush
from itertools import groupby
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from modelyard.llm.tables import column, loaded_once
from modelyard.session import read_table

MODEL_FILE = "piece_bpe_32k.model"
SPACE = "▁"
#: Stands where a word ends; no piece holds two zero characters.
BEYOND = "\0\0"
#: A word with the spaces before it.
WORD = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")
#: Words whose pieces a worker remembers, and how long they may be.
CACHED_WORDS = 600_000
CACHED_LENGTH = 64
#: Symbols are numbers: a piece's place in the order of scores, or this plus the code point of any other character.
OTHER = 1 << 21
#: Stands for no symbol and comes after all of them.
NOTHING = (1 << 22) - 1
MERGED = -1


class Pairs:
    """What adjacent symbols merge to: a hash table whose few colliding pairs go on to a smaller one."""

    def __init__(self, merged: dict[tuple[int, int], int]):
        pairs = np.array([left << 22 | right for left, right in merged], np.uint64)
        values, self.levels = np.array([*merged.values()], np.int64), []
        while len(pairs):
            shift = np.uint64(61 - len(pairs).bit_length())
            slots, first = np.unique(self._slots(pairs, shift), return_index=True)
            keys, found = np.zeros(1 << 64 - int(shift), np.uint64), np.full(1 << 64 - int(shift), NOTHING)
            keys[slots], found[slots] = pairs[first], values[first]
            self.levels.append((shift, keys, found))
            pairs, values = np.delete(pairs, first), np.delete(values, first)

    @staticmethod
    def _slots(pairs: np.ndarray, shift: np.uint64) -> np.ndarray:
        return (pairs ^ pairs >> np.uint64(15)) * np.uint64(0x9E3779B97F4A7C15) >> shift

    def merge(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The symbol of each pair, ``NOTHING`` where the two form no piece."""
        pairs = (left << 22 | right).astype(np.uint64)
        merged = np.full(pairs.shape, NOTHING)
        for shift, keys, found in self.levels:
            slots = self._slots(pairs, shift)
            merged = np.where(keys[slots] == pairs, found[slots], merged)
        return merged


class Vocabulary:
    """The pieces of a model file, with scores, and the library's processor for checks."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor
        self.library = library = SentencePieceProcessor(model_file=path)
        self.pieces, self.ranks, self.bytes = {}, {}, {}
        for i in range(library.get_piece_size()):
            piece = library.id_to_piece(i)
            if library.is_byte(i):
                self.bytes[int(piece[3:5], 16)] = i
            elif not (library.is_control(i) or library.is_unknown(i) or library.is_unused(i)):
                self.pieces[piece] = i
                self.ranks[piece] = -library.get_score(i)
        self.end = library.eos_id()
        self.names = {i: piece.replace(SPACE, " ") for piece, i in self.pieces.items()}
        self.byte_values = {i: bytes([value]) for value, i in self.bytes.items()}
        if any(SPACE in piece.lstrip(SPACE) for piece in self.pieces):
            raise ValueError("pieces run over the start of a word")
        ordered = sorted(self.pieces, key=self.ranks.get)
        scores = [self.ranks[piece] for piece in ordered if piece.strip(SPACE)]
        if len(set(scores)) < len(scores):
            raise ValueError("pieces other than runs of spaces share a score")
        self.ids = np.array([self.pieces[piece] for piece in ordered])
        numbers = {piece: number for number, piece in enumerate(ordered)}
        self.characters = np.arange(OTHER, OTHER + 0x110000)
        for piece in ordered:
            if len(piece) == 1:
                self.characters[ord(piece)] = numbers[piece]
        number = lambda part: int(self.characters[ord(part)]) if len(part) == 1 else numbers.get(part)
        halves = ((number(piece[:i]), number(piece[i:]), n) for piece, n in numbers.items() for i in range(1, len(piece)))
        self.pairs = Pairs({(left, right): n for left, right, n in halves if left is not None and right is not None})

    def encode_word(self, word: str) -> list[int]:
        """The ids of the symbols that are left once no adjacent pair forms a piece."""
        return [i for symbol in self.merge_long(word) for i in (
            [self.pieces[symbol]] if symbol in self.pieces else [self.bytes[b] for b in symbol.encode()])]

    def encode_words(self, words: list[str]) -> list[list[int]]:
        """``encode_word`` of many short words at once, none with two spaces, since runs of spaces share one score."""
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        width = int(sizes.max()) + 2  # a place without a symbol at both ends
        places = np.arange(width)
        inside = (places > 0) & (places <= sizes[:, None])
        symbols = np.full(inside.shape, NOTHING)
        symbols[inside] = self.characters[np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)]
        agenda = np.full(inside.shape, NOTHING)
        agenda[:, :-1] = self.pairs.merge(symbols[:, :-1], symbols[:, 1:])
        symbol, rank = symbols.reshape(-1), agenda.reshape(-1)
        after, before, rows = np.arange(1, symbol.size + 1), np.arange(-1, symbol.size - 1), np.arange(len(words))
        while len(rows):
            left = agenda[rows].argmin(1) + rows * width
            open_ = rank[left] < NOTHING
            rows, left = rows[open_], left[open_]
            right, last, new = after[left], before[left], rank[left]
            next_ = after[right]
            symbol[left], symbol[right], rank[right] = new, MERGED, NOTHING
            after[left], before[next_] = next_, left
            rank[left], rank[last] = self.pairs.merge(new, symbol[next_]), self.pairs.merge(symbol[last], new)
        kept = inside & (symbols != MERGED)
        ends, symbol = np.cumsum(kept.sum(1)), symbols[kept]
        ids = self.ids[np.minimum(symbol, len(self.ids) - 1)].tolist()
        bounds = [0, *ends.tolist()]
        found = [ids[start:end] for start, end in zip(bounds, bounds[1:])]
        for row in np.unique(np.searchsorted(ends, np.flatnonzero(symbol >= OTHER), "right")).tolist():
            found[row] = [i for s in symbol[bounds[row]:bounds[row + 1]].tolist() for i in (
                [int(self.ids[s])] if s < OTHER else [self.bytes[b] for b in chr(s - OTHER).encode()])]
        return found

    def merge_long(self, word: str) -> list[str]:
        """Merge the pairs of one word; its agenda is a heap, whose cost does not grow with the square of the length."""
        rank_of, size = self.ranks.get, len(word)
        symbols = [*word, BEYOND]  # also the last symbol's successor and, at -1, the first one's predecessor
        after, before = list(range(1, size + 2)), list(range(-1, size))
        agenda = [(rank, i, pair) for i, pair in enumerate(map(add, word, word[1:])) if (rank := rank_of(pair)) is not None]
        heapify(agenda)
        while agenda:
            _, left, pair = heappop(agenda)
            right = after[left]
            # A symbol that has merged since then makes the pair outdated.
            if not symbols[left] or symbols[left] + symbols[right] != pair:
                continue
            symbols[left], symbols[right] = pair, ""
            after[left] = next_ = after[right]
            before[next_] = left
            if (rank := rank_of(new := pair + symbols[next_])) is not None:
                heappush(agenda, (rank, left, new))
            if (rank := rank_of(new := symbols[last := before[left]] + pair)) is not None:
                heappush(agenda, (rank, last, new))
        return [symbol for symbol in symbols[:-1] if symbol]

    def decode_word(self, ids: list[int]) -> str:
        """The text of a word's ids, its leading space included."""
        try:
            return "".join([self.names[i] for i in ids])
        except KeyError:
            return b"".join(self.byte_values.get(i) or self.names[i].encode() for i in ids).decode("utf-8", "replace")


class WordPieces(dict):
    """For each word its number of ids, the ids in decimal, and the decoded text."""

    def __init__(self, path: str):
        super().__init__()
        self.vocabulary = Vocabulary(path)
        self.decimal = [*map(str, range(self.vocabulary.library.get_piece_size()))]
        self.new: list[tuple[str, list[int], str]] = []

    def __missing__(self, word: str) -> tuple[int, str, str]:
        """A word too long to remember."""
        return self._entry(word, self.vocabulary.encode_word(word))

    def _entry(self, word: str, ids: list[int]) -> tuple[int, str, str]:
        text = self.vocabulary.decode_word(ids)
        self.new.append((word, ids, text))
        return len(ids), " ".join([self.decimal[i] for i in ids]), text

    def learn(self, words: set[str]) -> None:
        """Encode and remember the words that are new, those of about the same length together."""
        new = words.difference(self)
        if len(self) + len(new) > CACHED_WORDS:
            self.clear()
            new = words
        short = sorted((word for word in new if len(word) <= CACHED_LENGTH), key=len)
        indented = [word for word in short if word[:2] == SPACE * 2]
        self.update(zip(indented, map(self._entry, indented, map(self.vocabulary.encode_word, indented))))
        for _, group in groupby((word for word in short if word[:2] != SPACE * 2), lambda word: len(word).bit_length()):
            group = [*group]
            self.update(zip(group, map(self._entry, group, self.vocabulary.encode_words(group))))

    def encode(self, texts: list[str]) -> list[tuple[int, str, str]]:
        """For each text the number of ids with the end id, all ids in decimal, and the decoded text."""
        split = [WORD.findall(SPACE + text.replace(" ", SPACE)) if text else [] for text in texts]
        self.learn(set().union(*split))
        found, end = [], str(self.vocabulary.end)
        for words in split:
            words = [self[word] for word in words]
            found.append((sum([w[0] for w in words]) + 1, " ".join([*[w[1] for w in words], end]),
                          "".join([w[2] for w in words])[1:]))
        return found

    def check(self) -> None:
        """Compare the ids and the decoded text of the words encoded since the last check with the library."""
        new, self.new = self.new, []
        # The library puts a space before each text, which stands for the word's own first one.
        new, library = [entry for entry in new if len(entry[0]) > 1], self.vocabulary.library
        wanted = library.encode([word[1:].replace(SPACE, " ") for word, _, _ in new], num_threads=1)
        for (word, ids, text), want, back in zip(new, wanted, library.decode(wanted, num_threads=1)):
            if ids != want or text[1:] != back:
                raise ValueError(f"{word!r} gives {ids} and {text!r}, and by the sentencepiece library {want} and {back!r}")


def encode(df: DataFrame, model_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode every text, decode it again, and return ``ids`` as decimal text and ``decoded``.

    The ids equal those of the library with an end id and without sampling. A
    null text counts as empty and has the end id alone. Every row gives one row.
    """
    def run(batches):
        for batch, found in _encoded(batches, model_path):
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), *(pa.array(values, kind) for values, kind in
                                       zip(zip(*found), (pa.int64(), pa.string(), pa.string())))],
                [id_col, "n_tokens", "ids", "decoded"])
    return _rows(df, id_col, text_col).mapInArrow(run, f"{_id_field(df, id_col)}, n_tokens long, ids string, decoded string")


def encode_digests(df: DataFrame, model_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """As ``encode``, with SHA-256 digests in place of the ids and the decoded text."""
    def run(batches):
        for batch, found in _encoded(batches, model_path):
            counts = pa.array([n for n, _, _ in found], pa.int64())
            digests = [pa.array([hashlib.sha256(x[at].encode()).hexdigest() for x in found], pa.string()) for at in (1, 2)]
            yield pa.RecordBatch.from_arrays([batch.column("id"), counts, *digests],
                                             [id_col, "n_tokens", "ids_sha256", "decoded_sha256"])
    return _rows(df, id_col, text_col).mapInArrow(
        run, f"{_id_field(df, id_col)}, n_tokens long, ids_sha256 string, decoded_sha256 string")


def _rows(df: DataFrame, id_col: str, text_col: str) -> DataFrame:
    return df.select(column(id_col).alias("id"), column(text_col).alias("text"))


def _id_field(df: DataFrame, id_col: str) -> str:
    return f"`{id_col}` {df.schema[id_col].dataType.simpleString()}"


def _encoded(batches, model_path: str):
    words = loaded_once("pieces", model_path, WordPieces)
    for batch in batches:
        for at in range(0, batch.num_rows, 256):  # ids take several times the room of their text
            part = batch.slice(at, 256)
            yield part, words.encode([text or "" for text in part.column("text").to_pylist()])
        words.check()


def encoded_documents(spark: SparkSession, root: str) -> DataFrame:
    """Token counts and digests of every document, by the model in the folder TOKENIZER_DIR."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)
    return encode_digests(read_table(spark, root, "documents"), model)
