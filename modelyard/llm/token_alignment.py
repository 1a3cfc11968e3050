"""Alignment of two tokenizers over a corpus: which tokens of one cover which of the other.

Both encode the same bytes. Where tokens of both end at the same byte, the text
is cut into groups, and tokens whose bytes overlap are linked. Each text is
aligned once and its links are stored. They tell in how many texts each pair of
ids is linked. The distinct pairs get a minimal perfect hash, under which the
counts of all tasks are summed as dense vectors. Then the stored links are read
again to look up how common each of them is.

No token of either vocabulary runs over a space that follows another character,
so texts are aligned word by word and words are remembered.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from array import array
from collections.abc import Iterator
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from modelyard.llm.dense_counts import summed_counts
from modelyard.llm.packing import WordTokens
from modelyard.llm.perfect_hash import PerfectHash
from modelyard.llm.tables import column, distinct, loaded_once, stored
from modelyard.session import read_table

BYTE_FILE, PIECE_FILE = "byte_bpe_50k.json", "piece_bpe_32k.model"
SPACE = "▁"
#: How byte-level vocabularies split a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Spaces where a text can be cut: the ones after a character that is surely no white space.
CUT = re.compile(r"(?<=[^\s\u180e]) ")
AFTER_SPACE = re.compile(r"[\s\u180e] ")
CACHED_WORDS = 600_000
CACHED_LENGTH = 64
ROWS_AT_ONCE = 64
#: Signs that often follow a word, and which byte-level vocabularies split from letters.
SIGNS = ",.;:!?"
#: Distinct pairs whose counts are summed, broadcast and looked up together. More pairs take more passes.
PAIRS_AT_ONCE = 1 << 22
#: A pair of ids is one number: the first id times this, plus the second.
PAIR = 1 << 24
PAIR_BYTES = 6


class Words(dict):
    """For each word its tokens' numbers, its number of groups, the groups as text and its links as packed pairs.

    A word stands for itself with a space before it. One that either tokenizer
    does not give back byte for byte has no entry but None.
    """

    def __init__(self, paths: tuple[str, str]):
        from sentencepiece import SentencePieceProcessor
        from tiktoken import Encoding
        super().__init__()
        with open(paths[0], encoding="utf-8") as file:
            settings = json.load(file)
        special = {token["content"] for token in settings["added_tokens"]}
        byte_of = {letter: byte for byte, letter in WordTokens.letters.items()}
        ranks = {bytes(map(byte_of.__getitem__, token)): i for token, i in settings["model"]["vocab"].items()
                 if token not in special}
        merged = [settings["model"]["vocab"]["".join(m.split(" ") if isinstance(m, str) else m)]
                  for m in settings["model"]["merges"]]
        if merged != sorted(merged):
            raise ValueError(f"{paths[0]}: ids do not follow the order of merges")
        self.first = Encoding("alignment", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
        self.first_bytes = {i: token for token, i in ranks.items()}
        library = SentencePieceProcessor(model_file=paths[1])
        self.second, self.second_bytes, self.space = library.encode, {}, [library.piece_to_id(SPACE)]
        self.neighbours, self.signs = set(), {}
        for i in range(library.get_piece_size()):
            piece = library.id_to_piece(i)
            if SPACE in piece.lstrip(SPACE):
                raise ValueError(f"{paths[1]}: {piece!r} runs over the start of a word")
            self.second_bytes[i] = (bytes([int(piece[3:5], 16)]) if library.is_byte(i)
                                    else piece.replace(SPACE, " ").encode())
            self.neighbours.update(map(add, piece, piece[1:]))
        for sign in SIGNS:
            first, second = self.first(sign), [library.piece_to_id(sign)]
            if self.second_bytes[second[0]] == sign.encode() and len(first) == 1:
                self.signs[sign] = _aligned(first, [1], second, [1])

    def __missing__(self, word: str) -> tuple[int, int, int, str, bytes] | None:
        if len(word) > 1 and word[-1] in self.signs and word[-2].isalpha() and word[-2:] not in self.neighbours:
            # Both tokenizers cut before the sign, and the word without it is known, or will be met again.
            found = self[word[:-1]]
            if found:
                a, b, groups, text, links = self.signs[word[-1]]
                found = found[0] + a, found[1] + b, found[2] + groups, f"{found[3]};{text}", found[4] + links
        else:
            found = self._align(word)
        if len(word) <= CACHED_LENGTH:
            if len(self) >= CACHED_WORDS:
                self.clear()
            self[word] = found
        return found

    def learn(self, texts: list[str | None]) -> None:
        """Align the new words of these texts, with one call of the piece library for all of them."""
        new = {word.rstrip(SIGNS) for text in texts if text for word in text.split(" ")}.difference(self)
        new = [word for word in new if word and len(word) <= CACHED_LENGTH]
        if len(self) + len(new) > CACHED_WORDS:
            self.clear()
        self.update(zip(new, map(self._align, new, self.second(new, num_threads=1))))

    def _align(self, word: str, second: list[int] | None = None) -> tuple[int, int, int, str, bytes] | None:
        text = " " + word
        first, second = self.first(text), second or (self.second(word) if word else self.space)
        first_bytes, second_bytes = [self.first_bytes[i] for i in first], [self.second_bytes[i] for i in second]
        same = b"".join(first_bytes) == b"".join(second_bytes) == text.encode()
        return _aligned(first, [*map(len, first_bytes)], second, [*map(len, second_bytes)]) if same else None

    def of_all(self, texts: pa.Array) -> Iterator[list]:
        """``of`` each text, a few at a time."""
        for at in range(0, len(texts), ROWS_AT_ONCE):
            part = texts.slice(at, ROWS_AT_ONCE).to_pylist()
            self.learn(part)
            yield from map(self.of, part)

    def of(self, text: str | None) -> list:
        """The entries of a text's words, none if the text cannot be aligned."""
        if not text:
            return []
        words = CUT.split(text) if text[0] == " " or AFTER_SPACE.search(text) else text.split(" ")
        found = [self[word] for word in words]
        return [] if None in found else found


def _aligned(first: list[int], first_sizes: list[int], second: list[int],
             second_sizes: list[int]) -> tuple[int, int, int, str, bytes]:
    """Walk over both rows of tokens at once; each step links the two at hand and moves on behind the shorter."""
    links, groups, i, j, i_from, j_from = array("q"), [], 0, 0, 0, 0
    i_left, j_left = first_sizes[0], second_sizes[0]
    while True:
        links.append(first[i] * PAIR + second[j])
        step = min(i_left, j_left)
        i_left -= step
        j_left -= step
        if not i_left:
            i += 1
        if not j_left:
            j += 1
        if not i_left and not j_left:
            a = first[i_from] if i == i_from + 1 else ",".join(map(str, first[i_from:i]))
            b = second[j_from] if j == j_from + 1 else ",".join(map(str, second[j_from:j]))
            groups.append(f"{a}|{b}")
            if i == len(first):
                return i, j, len(groups), ";".join(groups), links.tobytes()
            i_from, j_from = i, j
        if not i_left:
            i_left = first_sizes[i]
        if not j_left:
            j_left = second_sizes[j]


class PairCounts:
    """Counts of distinct pairs under their perfect hash, with the keys to check what is looked up."""

    def __init__(self, pairs: np.ndarray):
        self.hash = PerfectHash(pairs)
        self.pairs = np.zeros(len(pairs), np.int64)
        self.pairs[self.hash.numbers(pairs)] = pairs
        self.counts = self.best = None

    def numbers(self, pairs: np.ndarray) -> np.ndarray:
        """The number of each pair, -1 for strangers."""
        numbers = self.hash.numbers(pairs)
        return np.where(self.pairs[numbers] == pairs, numbers, -1) if len(self.pairs) else numbers

    def complete(self, counts: np.ndarray) -> None:
        """Take the counts and mark the pairs that are the most common ones of their first id."""
        highest = np.zeros(int(self.pairs.max(initial=0)) // PAIR + 1, np.int64)
        np.maximum.at(highest, self.pairs // PAIR, counts)
        self.counts, self.best = counts, counts == highest[self.pairs // PAIR]


def linked_texts(df: DataFrame, first_path: str, second_path: str, id_col: str = "doc_id", text_col: str = "text",
                 digest: bool = False) -> DataFrame:
    """Each text's ``n_a``, ``n_b``, ``n_groups``, ``n_links``, ``groups`` (or their SHA-256) and ``links`` packed as bytes."""
    def run(batches):
        words = loaded_once("alignment", (first_path, second_path), Words)
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS_AT_ONCE):
                part = batch.slice(at, ROWS_AT_ONCE)
                texts = [*words.of_all(part.column("text"))]
                links = [b"".join([entry[4] for entry in entries]) for entries in texts]
                groups = [";".join([entry[3] for entry in entries]) for entries in texts]
                if digest:
                    groups = [text and hashlib.sha256(text.encode()).hexdigest() for text in groups]
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), *(pa.array([sum([entry[i] for entry in entries]) for entries in texts], pa.int64())
                                          for i in (0, 1, 2)),
                     pa.array([len(x) // 8 for x in links], pa.int64()), pa.array(groups, pa.string()),
                     pa.array(map(_packed, links), pa.binary())],
                    ["id", "n_a", "n_b", "n_groups", "n_links", "groups", "links"])

    id_type = df.schema[id_col].dataType.simpleString()
    return df.select(column(id_col).alias("id"), column(text_col).alias("text")).mapInArrow(
        run, f"id {id_type}, n_a long, n_b long, n_groups long, n_links long, groups string, links binary")


def _packed(links: bytes) -> bytes:
    """Pairs without their two highest bytes, which are zero."""
    return np.frombuffer(links, np.uint8).reshape(-1, 8)[:, :PAIR_BYTES].tobytes()


def _unpacked(links: bytes) -> np.ndarray:
    pairs = np.zeros((len(links) // PAIR_BYTES, 8), np.uint8)
    pairs[:, :PAIR_BYTES] = np.frombuffer(links, np.uint8).reshape(-1, PAIR_BYTES)
    return pairs.view(np.int64).ravel()


def linked_pairs(texts: DataFrame) -> DataFrame:
    """How many texts of each task link a ``pair`` of ids; a pair comes once or more for each task."""
    def count(batches):
        held, size = [], 0
        for batch in batches:
            for links in batch.column("links"):
                held.append((distinct(_unpacked(links.as_py())), None))
                size += len(held[-1][0])
                if size > PAIRS_AT_ONCE:
                    held = [_added(held)]
                    if len(held[0][0]) > PAIRS_AT_ONCE // 2:
                        yield _pair_rows(*held.pop())
                    size = sum(len(pairs) for pairs, _ in held)
        if held:
            yield _pair_rows(*_added(held))

    return texts.select("links").mapInArrow(count, "pair long, texts long")


def _added(counted: list[tuple[np.ndarray, np.ndarray | None]]) -> tuple[np.ndarray, np.ndarray]:
    pairs, at = np.unique(np.concatenate([pairs for pairs, _ in counted]), return_inverse=True)
    texts = np.concatenate([np.ones(len(pairs), np.int64) if n is None else n for pairs, n in counted])
    total = np.zeros(len(pairs), np.int64)
    np.add.at(total, at, texts)
    return pairs, total


def _pair_rows(pairs: np.ndarray, texts: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(texts)], ["pair", "texts"])


def _counted(linked: DataFrame) -> PairCounts:
    """Sum the tasks' counts of these pairs."""
    spark = linked.sparkSession
    pairs = linked.select("pair").distinct().toArrow().column("pair").to_numpy()
    table = PairCounts(pairs)
    shared = spark.sparkContext.broadcast(table)

    def count(counts, batch):
        np.add.at(counts, shared.value.numbers(batch.column("pair").to_numpy()), batch.column("texts").to_numpy())

    table.complete(summed_counts(linked, len(pairs), count))
    return table


def align(df: DataFrame, first_path: str, second_path: str, id_col: str = "doc_id", text_col: str = "text",
          pairs_at_once: int = PAIRS_AT_ONCE, digest: bool = False) -> DataFrame:
    """Align each text's tokens by a byte-level vocabulary with those by a merge-type piece vocabulary.

    Returns the id, ``n_a``, ``n_b`` (tokens), ``n_groups``, ``n_links``,
    ``n_best`` (links that no other link of the first id exceeds in count),
    ``count_sum`` (the counts of all links) and ``groups``, written like
    ``1,2|7;3|8,9``. A link's count is the number of rows of ``df`` that hold its
    two ids linked. Texts are encoded with a space before them and without
    special tokens. Null and empty texts and those that a tokenizer does not
    give back byte for byte have zeros and no groups. Repeated rows each count.
    With ``digest``, ``groups`` holds the SHA-256 of that text, which takes less
    room on disk; no groups stay an empty string.

    The pairs are looked up in parts of about ``pairs_at_once``, which bounds what
    the driver and each worker hold; each part reads the stored links once more.
    """
    texts = stored(linked_texts(df, first_path, second_path, id_col, text_col, digest), "linked-texts")
    linked = stored(linked_pairs(texts), "linked-pairs")
    parts = max(1, -(-linked.select("pair").distinct().count() // pairs_at_once))
    texts = texts.withColumns({"n_best": F.lit(0).cast("long"), "count_sum": F.lit(0).cast("long")})
    for part in range(parts):
        own = F.pmod(F.floor(F.col("pair") / PAIR), F.lit(parts)) == part
        if part:
            texts = stored(texts, "aligned")
        texts = _looked_up(texts, _counted(linked.where(own)), part == parts - 1)
    return texts.drop("links").withColumnRenamed("id", id_col)


def _looked_up(texts: DataFrame, table: PairCounts, last: bool) -> DataFrame:
    """Add the counts of the links that the table knows; after the last table the links are no longer needed."""
    shared = texts.sparkSession.sparkContext.broadcast(table)

    def look_up(batches):
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS_AT_ONCE):
                part = batch.slice(at, ROWS_AT_ONCE)
                columns = dict(zip(part.schema.names, part.columns))
                columns |= zip(("n_best", "count_sum"), _sums(part, shared.value))
                if last:
                    columns["links"] = pa.nulls(part.num_rows, pa.binary())
                yield pa.RecordBatch.from_arrays([*columns.values()], [*columns])

    return texts.mapInArrow(look_up, texts.schema)


def _sums(rows: pa.RecordBatch, table: PairCounts) -> Iterator[pa.Array]:
    """The columns ``n_best`` and ``count_sum``, raised by what the table says of each text's links."""
    numbers = table.numbers(_unpacked(b"".join(rows.column("links").to_pylist())))
    known = numbers >= 0
    ends = np.cumsum(rows.column("n_links").to_numpy())
    for name, values in (("n_best", table.best), ("count_sum", table.counts)):
        total = np.zeros(len(numbers) + 1, np.int64)
        total[1:][known] = values[numbers[known]]
        total = np.cumsum(total)[np.append(0, ends)]
        yield pa.array(rows.column(name).to_numpy() + np.diff(total))


def aligned_documents(spark: SparkSession, root: str) -> DataFrame:
    """Token alignment of every document, by the vocabularies in the folder TOKENIZER_DIR."""
    folder = os.environ["TOKENIZER_DIR"]
    found = align(read_table(spark, root, "documents"), os.path.join(folder, BYTE_FILE), os.path.join(folder, PIECE_FILE),
                  digest=True)
    return found.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum",
                        F.col("groups").alias("groups_sha256"))
