"""Quality rules whose thresholds come from the corpus.

Every text is measured once. The measures of the texts that pass two fixed
rules go into one quantile sketch per language and source; a text is kept when
none of its measures lies far outside the middle half of its own source. That
holds for sources of any size, so what is normal in a small source is kept too.

All of it is Spark SQL functions. Sketches are partial aggregates, so a hot
source costs no more than another, and only measures are joined, not texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from modelyard.llm.tables import column, let, packed, stored
from modelyard.session import read_table

SPACE = " \t\n\x0b\f\r"
SYMBOLS = r"[#*$%&|<>]"
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
#: A measure may lie so many times the middle half's width beyond it, a width below the listed one counting as that.
REACH = 3.0
LEAST_WIDTH = {"word_length": 0.5, "symbols_per_word": 0.1, "repeated_lines": 0.15, "repeated_words": 0.1}
MEASURES = {
    "word_length": ("word_chars", "n_words"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "repeated_lines": ("n_dup_lines", "n_lines"),
    "repeated_words": ("n_repeat_words", "n_words"),
}


def repeated_words(words: Column) -> Column:
    """How many words lie in three-word windows that occur more than once."""
    def windows(words: Column) -> Column:
        return F.transform(F.sequence(F.lit(1), F.greatest(F.size(words) - 2, F.lit(1))), lambda i: F.struct(
            F.xxhash64(F.get(words, i - 1), F.get(words, i), F.get(words, i + 1)).alias("hash"), i.alias("at")))

    def repeated(found: Column) -> Column:
        # Equal windows stand side by side once sorted.
        same = F.filter(found, lambda w, i: (F.get(found, i - 1)["hash"] == w["hash"]) |
                        F.coalesce(F.get(found, i + 1)["hash"] == w["hash"], F.lit(False)))
        return let(same["at"], lambda at: F.size(F.array_distinct(F.concat(
            at, F.transform(at, lambda x: x + 1), F.transform(at, lambda x: x + 2)))))

    return F.when(F.size(words) < 4, 0).otherwise(let(F.sort_array(let(words, windows)), repeated))


def measure(text: Column) -> list[Column]:
    """A text's words, its lines that have a word, and its number of symbols; null counts as empty."""
    body = F.coalesce(text, F.lit(""))
    trimmed = F.trim(body, F.lit(SPACE))
    words = F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, f"[{SPACE}]+"))
    lines = F.filter(F.split(body, "\n"), lambda line: F.trim(line, F.lit(SPACE)) != "")
    return [words.alias("words"), lines.alias("lines"),
            (F.length(body) - F.length(F.regexp_replace(body, SYMBOLS, ""))).cast("long").alias("n_symbols")]


def judge(df: DataFrame, text_col: str = "text", lang_col: str = "lang", source_col: str = "source") -> DataFrame:
    """Add the counts, ``base_failed`` and ``kept`` to the columns of ``df`` other than the text.

    ``base_failed`` marks texts with fewer than MIN_WORDS words or with more than
    half their words in repeated windows; they are not kept and teach nothing.
    Null languages and sources form groups of their own. Repeated rows count
    each. Columns of ``df`` under one of the added names are replaced.
    """
    added = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    rows = df.select(packed(df, text_col, *added).alias("row"), column(lang_col).alias("lang"),
                     column(source_col).alias("source"), *measure(column(text_col)))
    counted = rows.select(
        "row", "lang", "source", F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"), "n_symbols",
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        repeated_words(F.col("words")).cast("long").alias("n_repeat_words"))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    measured = stored(counted.withColumn("base_failed", failed), "measures")
    limits = thresholds(measured.where("not base_failed"))
    within = F.lit(True)
    for name, parts in MEASURES.items():
        within = within & F.try_divide(*parts).between(F.col(f"low_{name}"), F.col(f"high_{name}"))
    same_group = measured["lang"].eqNullSafe(limits["of_lang"]) & measured["source"].eqNullSafe(limits["of_source"])
    judged = measured.join(limits, same_group, "left")
    kept_columns = [c for c in df.columns if c not in added and c != text_col]
    return judged.select(*[F.col("row")[c].alias(c) for c in kept_columns], *added[:-1],
                         (~F.col("base_failed") & F.coalesce(within, F.lit(False))).alias("kept"))


def thresholds(measured: DataFrame) -> DataFrame:
    """The lowest and highest allowed value of each measure, for every language and source."""
    values = measured.select("lang", "source", *[F.try_divide(*parts).alias(name) for name, parts in MEASURES.items()])
    sources = values.groupBy("lang", "source").agg(*[F.kll_sketch_agg_double(name).alias(name) for name in MEASURES])
    sources = stored(sources, "sketches")
    limits = []
    for name in MEASURES:
        low, high = (F.kll_sketch_get_quantile_double(F.col(name), F.lit(rank)) for rank in (0.25, 0.75))
        reach = REACH * F.greatest(high - low, F.lit(LEAST_WIDTH[name]))
        limits += [(low - reach).alias(f"low_{name}"), (high + reach).alias(f"high_{name}")]
    return sources.select(F.col("lang").alias("of_lang"), F.col("source").alias("of_source"), *limits)


def judged_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document's counts and whether its text is worth keeping."""
    docs = read_table(spark, root, "documents").select("doc_id", "text", "lang", "source")
    return judge(docs).drop("lang", "source")
