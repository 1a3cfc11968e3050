"""Packing of tokenized documents into training sequences, shortest pack first.

Documents are tokenized and cut where they exceed a sequence. The pieces'
lengths form a histogram of at most ``max_tokens`` bins, on which the packing
is planned: lengths are placed longest first, each into the shortest pack that
has room, and packs that hold the same lengths are one pattern with a count. The
plan gives every rank within a length its place, and a join on length and rank
brings the places back to the pieces.
"""

from __future__ import annotations

import os
import re
import zlib
from array import array
from collections import defaultdict

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from modelyard.llm.tables import column, loaded_once, stored
from modelyard.session import read_table

MAX_TOKENS = 2048
END_ID = 1
TOKENIZER_FILE = "word_bpe_49k.json"
#: Words whose tokens a worker remembers, and how long they may be.
CACHED_WORDS = 600_000
CACHED_LENGTH = 64
#: Letters that normalization only lower-cases, then ASCII signs without the apostrophe, which starts endings like 's.
PLAIN_WORD = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([!-&(-/:-@[-`{-~]*)")
#: Ranks are counted within so many hash buckets of each length, so that a frequent length is no single task.
RANK_BUCKETS = 1024


def _byte_letters() -> dict[int, str]:
    """The printable character by which the vocabulary writes each byte: itself, or the next free one from U+0100."""
    own = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = (b for b in range(256) if b not in own)
    return {b: chr(b) for b in own} | {b: chr(256 + i) for i, b in enumerate(others)}


class WordTokens(dict):
    """The little-endian 32-bit token ids of each word, as the tokenizer encodes it alone.

    The tokenizer splits at white space before it merges, so a text's tokens are
    those of its words in a row. It also splits letters from the signs after
    them; for plain letters, normalizing means lower-casing, and the merging
    model can be asked at once.
    """

    letters = _byte_letters()

    def __init__(self, path: str):
        from tokenizers import Tokenizer
        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model

    def __missing__(self, word: str) -> bytes:
        plain = PLAIN_WORD.fullmatch(word)
        if not plain:
            ids = array("I", self.tokenizer.encode(word, add_special_tokens=False).ids).tobytes()
        elif plain[2]:
            ids = self[plain[1].lower()] + self[plain[2]]
        else:
            written = word.lower().encode().decode("latin-1").translate(self.letters)
            ids = array("I", [token.id for token in self.model.tokenize(written)]).tobytes()
        if len(word) <= CACHED_LENGTH:
            if len(self) >= CACHED_WORDS:
                self.clear()
            self[word] = ids
        return ids

    def encode(self, text: str) -> bytes:
        return b"".join(map(self.__getitem__, text.replace("\n", " ").split(" ")))


def pieces(df: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text",
           max_tokens: int = MAX_TOKENS) -> DataFrame:
    """Each document's tokens and an end id, cut into pieces of at most ``max_tokens``."""
    docs = df.select(column(id_col).alias("id"), column(text_col).alias("text"))

    def cut(batches):
        words = loaded_once("tokens", tokenizer_path, WordTokens)
        end, step = array("I", [END_ID]).tobytes(), 4 * max_tokens
        for batch in batches:
            row, out = array("q"), [array("q") for _ in range(4)]
            for i, text in enumerate(batch.column("text")):
                ids = words.encode(text.as_py() or "") + end
                for at in range(0, len(ids), step):
                    piece = ids[at:at + step]
                    row.append(i)
                    for values, value in zip(out, (at // 4, len(piece) // 4, zlib.crc32(piece), len(ids) // 4)):
                        values.append(value)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").take(pa.array(row)), *map(pa.array, out)],
                ["id", "start", "length", "ids_crc32", "doc_tokens"])

    id_type = docs.schema["id"].dataType.simpleString()
    return docs.mapInArrow(cut, f"id {id_type}, start long, length long, ids_crc32 long, doc_tokens long")


def plan_packs(histogram: dict[int, int], max_tokens: int = MAX_TOKENS) -> list[tuple[int, int, int, int, int]]:
    """Places for ``histogram[length]`` pieces of each length, as runs of ranks.

    A run (length, first rank, pieces, first sequence, offset) puts the pieces
    of consecutive ranks at one offset of consecutive sequences.
    """
    room: dict[int, list[tuple[int, tuple]]] = defaultdict(list)  # by free tokens: how many packs, and their lengths
    for length in sorted(histogram, reverse=True):
        left = histogram[length]
        while left:
            free = max((f for f in room if f >= length), default=0)
            if not free:
                each = max_tokens // length
                for count, size in ((left // each, each), (1, left % each)):
                    if count and size:
                        room[max_tokens - size * length].append((count, (length,) * size))
                break
            count, pattern = room[free].pop()
            if not room[free]:
                del room[free]
            fit = min(left, count)
            if fit < count:
                room[free].append((count - fit, pattern))
            room[free - length].append((fit, (*pattern, length)))
            left -= fit
    runs, ranks, sequence = [], dict.fromkeys(histogram, 0), 0
    for _, packs in sorted(room.items()):
        for count, pattern in packs:
            offset = 0
            for length in pattern:
                runs.append((length, ranks[length], count, sequence, offset))
                ranks[length] += count
                offset += length
            sequence += count
    return runs


def pack(df: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text",
         max_tokens: int = MAX_TOKENS) -> DataFrame:
    """One row per piece: its document, place in it, checksum, and place in a sequence.

    A null text counts as empty and has the end id alone. Repeated rows and rows
    without an id are packed like any other. An empty table gives an empty result.
    """
    cut = stored(pieces(df, tokenizer_path, id_col, text_col, max_tokens)
                 .withColumn("bucket", F.pmod(F.xxhash64("id", "start"), F.lit(RANK_BUCKETS))), "pieces")
    counts = cut.groupBy("length", "bucket").agg(F.count(F.lit(1)).alias("n"))
    before = Window.partitionBy("length").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.select("length", "bucket", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    within = Window.partitionBy("length", "bucket").orderBy("id", "start", "ids_crc32")
    ranked = (cut.withColumn("within", F.row_number().over(within)).join(counts, ["length", "bucket"])
              .withColumn("rank", F.col("before") + F.col("within") - 1))
    histogram = {r.length: r.n for r in cut.groupBy("length").agg(F.count(F.lit(1)).alias("n")).collect()}
    runs = df.sparkSession.createDataFrame(
        plan_packs(histogram, max_tokens), "length long, first long, pieces long, sequence long, offset long")
    # The plan depends on the histogram's bins and not on the number of documents.
    placed = ranked.join(F.broadcast(runs.withColumnRenamed("length", "of")), (F.col("length") == F.col("of")) &
                         (F.col("rank") >= F.col("first")) & (F.col("rank") < F.col("first") + F.col("pieces")))
    return placed.select(F.col("id").alias(id_col), "start", "length", "ids_crc32", "doc_tokens",
                         (F.col("sequence") + F.col("rank") - F.col("first")).alias("sequence_id"), "offset")


def default_tokenizer() -> str:
    """The tokenizer file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents in sequences of at most 2,048 tokens."""
    return pack(read_table(spark, root, "documents"), default_tokenizer())
