"""Runs of repeating words, found by Baier grouping.

A run is a stretch of words that repeats with a period and cannot be extended:
boilerplate pasted over and over, stuck generators, tables of equal rows. The
first phase of Baier's suffix sorter groups the suffixes of a text by their
longest Lyndon prefix. Its groups therefore give the Lyndon array at once, and
under one of the two orders of the words every run consists of equal Lyndon
words, its roots. Roots in a row share a group; from the first and last of them
a run extends by less than one period to either side.

All of a word's repeats in a run lie one period apart, so a word that occurs
less often than the run has periods is in no run. Texts are first cut at such
words, again and again, and only what is left is grouped.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from modelyard.llm.tables import column

LEAST_PERIODS = 4
LEAST_WORDS = 6
RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
ROWS_AT_ONCE = 256


def lyndon_groups(symbols: list[int]) -> tuple[list[int], list[int]]:
    """For each position the group of its suffix, and for each group its Lyndon word's length.

    ``symbols`` begins with 0, a barrier below all others, which are numbered
    from 1 without gaps. Groups are taken from the highest down. Each member
    adds its Lyndon word to the nearest suffix before it that is still lower,
    which so moves to a new group just above its old one.
    """
    highest = max(symbols)
    group_of, members = symbols[:], [[] for _ in range(highest + 1)]
    for i, symbol in enumerate(symbols):
        members[symbol].append(i)
    lengths, below, above = [1] * (highest + 1), list(range(-1, highest)), list(range(1, highest + 2))
    above[highest] = -1
    before = [-1] * len(symbols)  # for a suffix whose group was taken: one before it, to look further from
    group = highest
    while group:
        taken = [i for i in members[group] if group_of[i] == group]
        for i in taken:
            before[i] = i - 1
        found: dict[int, int] = {}
        for i in taken:
            lower = before[i]
            while (further := before[lower]) >= 0:
                before[i] = lower = further
            if lower:
                found[lower] = found.get(lower, 0) + 1
        moves: dict[tuple[int, int], list[int]] = {}
        for i, times in found.items():
            moves.setdefault((times, group_of[i]), []).append(i)
        for times, old in sorted(moves, reverse=True):
            new, upper = len(members), above[old]
            members.append(moves[times, old])
            lengths.append(lengths[old] + times * lengths[group])
            below.append(old)
            above.append(upper)
            below[upper] = above[old] = new
            for i in members[new]:
                group_of[i] = new
        group = below[group]
    return group_of, lengths


def runs_of(words: list, least_periods: int = LEAST_PERIODS, least_words: int = LEAST_WORDS) -> list[tuple[int, int, int]]:
    """All runs of a text as (start, length, period), in that order.

    A run has the smallest period it can have, at least ``least_periods``
    periods and at least ``least_words`` words.
    """
    found: set[tuple[int, int, int]] = set()
    for start, end in _stretches(words, least_periods, max(least_words, least_periods)):
        stretch = words[start:end]
        number = {word: i for i, word in enumerate(dict.fromkeys(stretch), 1)}
        symbols = [0, *map(number.__getitem__, stretch), 0]
        for order in (symbols, [s and len(number) + 1 - s for s in symbols]):
            found.update((start + first - 1, length, period) for first, length, period in _runs(order)
                         if length >= max(least_words, least_periods * period))
    return sorted(found)


def _stretches(words: list, least_periods: int, least_words: int) -> Iterator[tuple[int, int]]:
    """Stretches in which every word occurs at least ``least_periods`` times."""
    pattern, open_ = re.compile(b"\1{%d,}" % least_words), [(0, len(words))]
    while open_:
        start, end = open_.pop()
        stretch = words[start:end]
        frequent = {word for word, n in Counter(stretch).items() if n >= least_periods}
        parts = [(start + m.start(), start + m.end())
                 for m in pattern.finditer(bytes(map(frequent.__contains__, stretch)))]
        if parts == [(start, end)]:
            yield start, end
        else:
            open_ += parts


def _runs(symbols: list[int]) -> Iterator[tuple[int, int, int]]:
    """Runs that hold two equal Lyndon words in a row under the order of the symbols."""
    group_of, lengths = lyndon_groups(symbols[:-1])
    size = len(group_of)
    for i in range(1, size):
        group = group_of[i]
        period = lengths[group]
        end = i + period
        if end >= size or group_of[end] != group or (i > period and group_of[i - period] == group):
            continue
        while end < size and group_of[end] == group:
            end += period
        while symbols[end] == symbols[end - period]:
            end += 1
        start = i
        while symbols[start - 1] == symbols[start - 1 + period]:
            start -= 1
        yield start, end - start, period


def collapsed(words: list, runs: list[tuple[int, int, int]]) -> list:
    """The words without those that a run repeats after its first period."""
    kept, at = [], 0
    for first, end in sorted((start + period, start + length) for start, length, period in runs):
        kept += words[at:first]
        at = max(at, end)
    return kept + words[at:]


def find_runs(df: DataFrame, id_col: str = "doc_id", text_col: str = "text", least_periods: int = LEAST_PERIODS,
              least_words: int = LEAST_WORDS) -> DataFrame:
    """The id, ``n_words``, ``runs`` and ``collapsed`` text of every row of ``df``.

    Words are separated by ASCII white space. ``runs`` lists start, length and
    period in words, by start and then period. ``collapsed`` holds the words
    that are left when each run keeps its first period only, joined by single
    spaces. A null text has no words, and repeated rows stay repeated.
    ``least_periods`` must be 3 or more, so that every run has two whole roots.
    """
    if least_periods < 3:
        raise ValueError(f"least_periods is {least_periods}, not 3 or more")
    docs = df.select(column(id_col).alias("id"), column(text_col).cast("binary").alias("text"))

    def search(batches):
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS_AT_ONCE):
                part = batch.slice(at, ROWS_AT_ONCE)
                counts, runs, texts = [], [], []
                for text in part.column("text"):
                    words = (text.as_py() or b"").split()
                    found = runs_of(words, least_periods, least_words)
                    counts.append(len(words))
                    runs.append([dict(zip(("start", "length", "period"), run)) for run in found])
                    texts.append(b" ".join(collapsed(words, found) if found else words).decode("utf-8", "replace"))
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), pa.array(counts, pa.int64()), pa.array(runs, pa.list_(RUN)), pa.array(texts, pa.string())],
                    ["id", "n_words", "runs", "collapsed"])

    id_type = docs.schema["id"].dataType.simpleString()
    found = docs.mapInArrow(search, f"id {id_type}, n_words long, runs array<struct<start long, length long, period long>>, "
                                    "collapsed string")
    return found.withColumnRenamed("id", id_col)


def run_report(df: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """For each row the number of its runs, the longest one, and digests of all runs and of the collapsed text.

    Among equally long runs the first counts, then the one of smaller period.
    ``exponent_milli`` is the number of periods in thousandths. Rows without a
    run have nulls for the longest one.
    """
    best = F.array_min(F.transform("runs", lambda r: F.struct(
        (-r["length"]).alias("shortness"), r["start"].alias("start"), r["period"].alias("period"))))
    lines = F.transform("runs", lambda r: F.concat(r["start"].cast("string"), F.lit(","), r["length"].cast("string"),
                                                   F.lit(","), r["period"].cast("string"), F.lit("\n")))
    found = find_runs(df, id_col, text_col).withColumn("best", best)
    start, period, length = F.col("best.start"), F.col("best.period"), -F.col("best.shortness")
    return found.select(
        column(id_col), F.size("runs").cast("long").alias("n_runs"), start.alias("start"), length.alias("length"),
        period.alias("period"), F.floor(length * 1000 / period).cast("long").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
