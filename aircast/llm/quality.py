"""Rule-based quality filtering of texts, in SQL functions alone."""

from __future__ import annotations

import time
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = r"[\x20\x09-\x0D]+"
NOT_SPACE = r"[^\x20\x09-\x0D]"


@dataclass(frozen=True)
class Rule:
    """A named SQL condition over the columns of ``measure``; a document that meets it goes."""

    name: str
    rejects: str


# Web junk: strings of symbols and tables, repeated lines, gibberish without spaces, shouting,
# and texts built from a handful of words.
WEB_RULES = (
    Rule("symbols", "10 * n_symbols > n_words"),
    Rule("repeated lines", "10 * n_dup_lines > 4 * n_lines"),
    Rule("word length", "word_chars < 2 * n_words OR word_chars > 15 * n_words"),
    Rule("capitals", "2 * length(regexp_replace(text, '[^A-Z]+', '')) > word_chars"),
    Rule("few words", "20 * size(array_distinct(words)) < n_words"),
)


def word_windows(words: Column) -> Column:
    """A hash of each three words in a row."""
    return F.slice(F.transform(words, lambda w, i: F.xxhash64(w, F.get(words, i + 1), F.get(words, i + 2))),
                   1, F.greatest(F.size(words) - 2, F.lit(0)))


def sorted_windows(windows: Column) -> Column:
    """Windows with their places, equal ones side by side; null where all differ."""
    places = F.sequence(F.lit(0), F.size(windows) - 1)
    return F.when(F.size(F.array_distinct(windows)) < F.size(windows),
                  F.sort_array(F.arrays_zip(windows.alias("h"), places.alias("i"))))


def repeated_words(hashes: Column, places: Column) -> Column:
    """How many words lie in a window found twice or more, given the sorted windows."""
    again = F.filter(places, lambda i, k: F.get(hashes, k).eqNullSafe(F.get(hashes, k - 1))
                     | F.get(hashes, k).eqNullSafe(F.get(hashes, k + 1)))
    return F.coalesce(F.size(F.array_distinct(F.flatten(
        F.transform(again, lambda i: F.array(i, i + 1, i + 2))))), F.lit(0))


def measure(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Columns row (all columns of ``docs``), text, words and the measures that rules use.

    word_chars counts code points in words, n_dup_lines the lines with a word that equal an
    earlier line, n_repeat_words the words in windows of three words that occur again. A null
    text counts as empty; each row is measured by itself, so repeated rows and ids do not matter.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    split = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"), text.alias("text"),
                        F.array_remove(F.split(text, SPACE), "").alias("words"),
                        F.filter(F.split(text, "\n"), lambda line: line.rlike(NOT_SPACE)).alias("lines"))
    # Windows and their order are columns of their own, so that each is found once for a text.
    ordered = (split.select("*", word_windows(F.col("words")).alias("windows"))
               .select("row", "text", "words", "lines", sorted_windows(F.col("windows")).alias("sorted"))
               .select("row", "text", "words", "lines", F.col("sorted.h").alias("hashes"), F.col("sorted.i").alias("places")))
    # A generator row: filters on these columns stay above it and read them, instead of being pushed
    # down to the text with each measure written out in full.
    return ordered.select(F.inline(F.array(F.struct(
        "row", "text", "words", F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.regexp_count("text", F.lit("[#*$%&|<>]")).cast("long").alias("n_symbols"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        repeated_words(F.col("hashes"), F.col("places")).cast("long").alias("n_repeat_words")))))


def base_failed() -> Column:
    """Too short, or mostly repeated: such a document needs no further rule."""
    return (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))


def order_rules(docs: DataFrame, rules: tuple[Rule, ...], text_col: str = "text",
                sample_rows: int = 2000) -> list[Rule]:
    """Rules by the share of documents that they reject per second, best first.

    Cost and selectivity are taken on the first ``sample_rows`` texts of under 64 KiB, which Spark
    finds without reading all partitions. They only decide the order in which rules run: every
    document meets the same rules whatever the order.
    """
    short = docs.select(F.col(text_col).alias("text")).where(F.octet_length("text") < 1 << 16)
    texts = docs.sparkSession.createDataFrame(short.take(sample_rows), short.schema)
    sample = measure(texts).drop("row").persist()
    try:
        sample.count()
        value = {}
        for rule in rules:
            began = time.perf_counter()
            share = sample.agg(F.avg(F.expr(rule.rejects).cast("int"))).first()[0] or 0.0
            value[rule] = share / (time.perf_counter() - began)
    finally:
        sample.unpersist()
    return sorted(rules, key=lambda r: -value[r])


def rejected_by(rules: list[Rule]) -> Column:
    """Name of the first rule in this order that rejects the row, else null.

    A rule runs only on rows that all rules before it let pass.
    """
    out = F.when(base_failed(), "base")
    for rule in rules:
        out = out.when(F.expr(rule.rejects), rule.name)
    return out


def judge(docs: DataFrame, text_col: str = "text", rules: tuple[Rule, ...] = WEB_RULES) -> DataFrame:
    """``measure`` with rejected_by: the rule that a document fails, null for those to keep."""
    order = order_rules(docs, rules, text_col)
    return measure(docs, text_col).withColumn("rejected_by", rejected_by(order))
