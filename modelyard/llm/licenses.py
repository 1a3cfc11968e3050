"""License scan: an exact set-similarity join of text blocks with license notices.

A block matches a notice when it holds at least MIN_CONTAINMENT of the notice's
distinct words. A notice of n words is compared with blocks of 2n words that
start every n words, so any n words in a row lie within one of them.

The notices' words are ordered by how many texts of the corpus have them,
rarest first. A matching block must share one of a notice's first words in that
order, which few blocks do; length and position then bound how many words can
still agree, and only what passes is counted out. No match is missed. Some
set phrases are looked up word for word besides.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from modelyard.llm.tables import column
from modelyard.session import read_table

MIN_CONTAINMENT = 0.8

#: Phrases that name a license wherever they stand.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

#: The customary notices of well-known licenses.
NOTICES = [
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
            "documentation files (the \"Software\"), to deal in the Software without restriction"),
    ("apache-2", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in "
                 "compliance with the License"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
            "the following conditions are met"),
    ("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
            "granted"),
    ("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
            "Public License as published by the Free Software Foundation"),
    ("gpl", "licensed under the GNU General Public License, version 3"),
    ("mpl-2", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("cc-by", "licensed under a Creative Commons Attribution 4.0 International License"),
    ("unlicense", "This is free and unencumbered software released into the public domain"),
]

#: Maps bytes of UTF-8 text to lower-case words and spaces: words are ASCII letters and digits and all that is not ASCII.
_WORD_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()


def words_of(text: bytes | None) -> list[bytes]:
    return (text or b"").translate(_WORD_BYTES).split()


class Notices:
    """The notices with their words in corpus order, indexed by the first ones."""

    def __init__(self, notices: list[tuple[str, str]], frequency: dict[bytes, int], threshold: float):
        words = [words_of(text.encode()) for _, text in notices]
        order = sorted({w for ws in words for w in ws}, key=lambda w: (frequency.get(w, 0), w))
        self.rank = {w: i for i, w in enumerate(order)}
        self.notices, self.first_words = [], defaultdict(list)
        for (label, _), all_words in zip(notices, words):
            ranks = sorted({self.rank[w] for w in all_words})
            needed = max(1, math.ceil(threshold * len(ranks) - 1e-9))
            for place in range(len(ranks) - needed + 1):
                self.first_words[order[ranks[place]]].append((len(self.notices), place))
            self.notices.append((label, len(all_words), ranks, needed))

    def find(self, words: list[bytes]) -> list[tuple[str, int, int, float]]:
        """Label, first word, number of words and containment of every matching block."""
        if self.first_words.keys().isdisjoint(words):
            return []
        candidates = {}
        for at, word in enumerate(words):
            for notice, place in self.first_words.get(word, ()):
                step = self.notices[notice][1]
                for block in {max(0, at // step - 1), at // step}:
                    candidates[notice, block] = min(place, candidates.get((notice, block), place))
        found = []
        for (notice, block), place in sorted(candidates.items()):
            label, step, ranks, needed = self.notices[notice]
            body = words[block * step:(block + 2) * step]
            shared = sorted({self.rank[w] for w in body if w in self.rank})
            # No more than all of the block's words can agree, nor more than those from the first shared word on.
            if len(shared) < needed:
                continue
            after = sum(r >= ranks[place] for r in shared)
            if min(len(ranks) - place, after) < needed:
                continue
            both = len({*shared} & {*ranks})
            if both >= needed:
                found.append((label, block * step, len(body), both / len(ranks)))
        return found


def phrase_places(words: list[bytes], phrases: dict[str, str]) -> list[tuple[str, int]]:
    """The label and first word of every place where a phrase's words stand in a row."""
    text, found = b" " + b" ".join(words) + b" ", []
    for phrase, label in phrases.items():
        sought = b" " + phrase.encode() + b" "
        word = counted = 0
        at = text.find(sought)
        while at >= 0:
            word += text.count(b" ", counted, at)
            found.append((label, word))
            counted, at = at, text.find(sought, at + 1)
    return found


def text_frequencies(texts: DataFrame, words: set[bytes]) -> dict[bytes, int]:
    """In how many rows of the single binary column ``text`` each of ``words`` occurs."""
    def count(batches):
        seen: Counter = Counter()
        for batch in batches:
            for text in batch.column(0):
                seen.update(words.intersection(words_of(text.as_py())))
        yield pa.RecordBatch.from_arrays([pa.array(list(seen), pa.binary()), pa.array(list(seen.values()), pa.int64())],
                                         ["word", "n"])
    counts = texts.mapInArrow(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return {bytes(r.word): r.n for r in counts.collect()}


def scan(df: DataFrame, id_col: str = "doc_id", text_col: str = "text", notices: list[tuple[str, str]] = NOTICES,
         phrases: dict[str, str] = PHRASES, threshold: float = MIN_CONTAINMENT) -> DataFrame:
    """Per row its number of words, ``places`` of phrases and ``blocks`` that contain a notice.

    Words are runs of letters and digits in lower case, any character beyond
    ASCII counting as a letter. A null text has no words. Every row gives one row.
    """
    docs = df.select(column(id_col).alias("id"), column(text_col).cast("binary").alias("text"))
    vocabulary = {w for _, text in notices for w in words_of(text.encode())}
    frequency = text_frequencies(docs.select("text"), vocabulary)
    place = pa.struct([("label", pa.string()), ("start", pa.int64())])
    block = pa.struct([("label", pa.string()), ("start", pa.int64()), ("words", pa.int64()), ("containment", pa.float64())])

    def find(batches):
        index = Notices(notices, frequency, threshold)
        for batch in batches:
            counts, places, blocks = [], [], []
            for text in batch.column("text"):
                words = words_of(text.as_py())
                counts.append(len(words))
                places.append([dict(zip(("label", "start"), x)) for x in phrase_places(words, phrases)])
                blocks.append([dict(zip(("label", "start", "words", "containment"), x)) for x in index.find(words)])
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(counts, pa.int64()), pa.array(places, pa.list_(place)),
                 pa.array(blocks, pa.list_(block))], [id_col, "n_words", "places", "blocks"])

    return docs.mapInArrow(find, f"`{id_col}` {docs.schema['id'].dataType.simpleString()}, n_words long, "
                                 "places array<struct<label:string,start:long>>, "
                                 "blocks array<struct<label:string,start:long,words:long,containment:double>>")


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """The licenses that each document names, by phrase and by notice."""
    found = scan(read_table(spark, root, "documents"))
    starts, phrase_labels = F.col("places.start"), F.col("places.label")
    joined = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    score = F.when(F.size("places") > 0, 1.0).otherwise(F.coalesce(F.array_max("blocks.containment"), F.lit(0.0)))
    return found.select(
        "doc_id", "n_words", F.size("places").cast("long").alias("n_base"), F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"), joined(phrase_labels).alias("base_labels"),
        joined(F.concat(phrase_labels, F.col("blocks.label"))).alias("labels"), score.alias("score"))
