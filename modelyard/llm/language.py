"""Language identification by compression.

A text is compressed with one zstandard dictionary per language, each a sample
of that language's text, and belongs to the language whose dictionary gives
the fewest bytes. Where the two best sizes lie close together the answer is
marked as rejected.
"""

from __future__ import annotations

import re

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from modelyard.llm.tables import column
from modelyard.session import read_table

#: The sample that a dictionary is made of: documents per language, characters of each, and bytes in all.
SAMPLE_DOCUMENTS = 120
SAMPLE_CHARACTERS = 1000
DICTIONARY_BYTES = 1 << 16
#: Text is compressed in blocks, so that the dictionary and not the text's own beginning predicts the rest.
BLOCK_BYTES = 2048
LEVEL = 6
#: The best size must lie below the second best by this share.
MIN_MARGIN = 0.01
UNKNOWN = "und"
NOT_LETTERS = re.compile(r"[\W\d_]+")


def in_held_out_fold(doc_id: Column) -> Column:
    """The third of documents that training leaves alone, by a hash of the id."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 3 == 1, F.lit(False))


def letters(text: str | None) -> bytes:
    """The text's words in lower case, with one space for whatever stands between them."""
    words = NOT_LETTERS.sub(" ", (text or "").lower()).strip()
    return words.encode() if any(map(str.isalpha, words)) else b""  # signs like ½ and ③ are word characters too


def learn_dictionaries(labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       lang_col: str = "lang") -> dict[str, bytes]:
    """A sample of letters per language, at most DICTIONARY_BYTES each.

    Takes the documents with the smallest id hashes; rows without text or
    language are left out. The ranking moves ids only, and only the sample's
    texts come to the driver.
    """
    rows = labelled.select(column(id_col).alias("id"), column(lang_col).alias("lang"), column(text_col).alias("text"))
    rows = rows.where("lang is not null and text is not null").withColumn("hash", F.xxhash64("id"))
    order = Window.partitionBy("lang").orderBy("hash", "id")
    chosen = (rows.select("lang", "hash", "id").withColumn("rank", F.row_number().over(order))
              .where(F.col("rank") <= SAMPLE_DOCUMENTS).select("lang", "hash", "id").distinct())
    # At most SAMPLE_DOCUMENTS ids per language, and languages are few: small enough to broadcast.
    sample = (rows.join(F.broadcast(chosen), ["lang", "hash", "id"], "left_semi")
              .select("lang", "hash", F.substring("text", 1, SAMPLE_CHARACTERS).alias("text"))
              .withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy("hash", "text")))
              .where(F.col("rank") <= SAMPLE_DOCUMENTS).collect())
    texts: dict[str, list[bytes]] = {}
    for row in sorted(sample):
        texts.setdefault(row.lang, []).append(letters(row.text))
    return {lang: b" ".join(parts)[:DICTIONARY_BYTES] for lang, parts in sorted(texts.items()) if any(parts)}


class Classifier:
    """Chooses the language whose dictionary compresses a text best."""

    def __init__(self, dictionaries: dict[str, bytes]):
        self.compressors = {}
        for lang, content in dictionaries.items():
            # zstandard takes dictionaries of eight bytes and more.
            known = zstandard.ZstdCompressionDict(content.ljust(8), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            known.precompute_compress(level=LEVEL)
            self.compressors[lang] = zstandard.ZstdCompressor(
                level=LEVEL, dict_data=known, write_content_size=False, write_checksum=False, write_dict_id=False)

    def predict(self, text: str | None) -> tuple[str, float]:
        """The language and by what share its size lies below the second best."""
        body = letters(text)
        if not body or not self.compressors:
            return UNKNOWN, 0.0
        blocks = [body[at:at + BLOCK_BYTES] for at in range(0, len(body), BLOCK_BYTES)]
        sizes = sorted((sum(len(c.compress(b)) for b in blocks), lang) for lang, c in self.compressors.items())
        return sizes[0][1], 1 - sizes[0][0] / sizes[1][0] if len(sizes) > 1 else 1.0


def identify(df: DataFrame, dictionaries: dict[str, bytes], text_col: str = "text") -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``accepted`` to every row of ``df``.

    ``score`` is the margin between the two smallest sizes, from 0 to 1, and
    ``accepted`` says whether it reaches MIN_MARGIN. A text that is null or has
    no letter is ``und`` with score 0 and rejected. Columns of ``df`` under
    those names are replaced.
    """
    added = {"lang_pred": pa.string(), "score": pa.float64(), "accepted": pa.bool_()}
    kept = df.select(*[column(c) for c in df.columns if c not in added])
    at, names = kept.columns.index(text_col), [*kept.columns, *added]

    def classify(batches):
        classifier = Classifier(dictionaries)
        for batch in batches:
            found = [classifier.predict(x.as_py()) for x in batch.column(at)]
            langs, scores = [x[0] for x in found], [x[1] for x in found]
            accepted = [lang != UNKNOWN and score >= MIN_MARGIN for lang, score in found]
            columns = [pa.array(v, t) for v, t in zip((langs, scores, accepted), added.values())]
            yield pa.RecordBatch.from_arrays([*batch.columns, *columns], names)

    schema = T.StructType([*kept.schema.fields, T.StructField("lang_pred", T.StringType()),
                           T.StructField("score", T.DoubleType()), T.StructField("accepted", T.BooleanType())])
    return kept.mapInArrow(classify, schema)


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learned from the labels outside the held-out fold."""
    docs = read_table(spark, root, "documents")
    known = learn_dictionaries(docs.where(~in_held_out_fold(F.col("doc_id"))))
    found = identify(docs.select("doc_id", "text"), known)
    return found.select("doc_id", in_held_out_fold(F.col("doc_id")).alias("held_out"), "lang_pred", "score", "accepted")
