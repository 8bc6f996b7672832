"""Prepare documents for training: filter, deduplicate three ways, and pack into sequences.

Each stage takes (spark, docs, root) and returns a DataFrame; ``run`` writes it to the shared
folder and reads it again for the next, so a lost executor costs one stage's tasks at most.

In every stage a null text counts as empty, and an empty table gives an empty result. Rows alike
in id and text are one document after the second stage; of equal or similar documents, ties go by
id as each stage says. All columns are kept until the last stage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aircast.llm import exact_dedup, ngram_join, packing, quality, repeats
from aircast.llm.encoding import tokenizer_spec
from aircast.session import new_run_dir


def quality_rules(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that a quality rule rejects; each row is judged by itself."""
    return quality.judge(docs).where("rejected_by IS NULL").select("row.*")


def exact_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each distinct text: that of the largest id, null ids last."""
    return exact_dedup.drop_copies(docs)


def near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group that shares four fifths of its five-word shingles."""
    return ngram_join.drop_near_copies(docs, n=5, percent=80)


def whole_characters(text: Column) -> Column:
    """``text`` without the remains of characters that were cut in half.

    These become U+FFFD, which is then removed; those that stood in the text are marked meanwhile."""
    marks = [("\x01", "\x01a"), ("\ufffd", "\x01b")]
    marked = text
    for plain, mark in marks:
        marked = F.replace(marked, F.lit(plain), F.lit(mark))
    marked = F.replace(F.make_valid_utf8(marked), F.lit("\ufffd"), F.lit(""))
    for plain, mark in reversed(marks):
        marked = F.replace(marked, F.lit(mark), F.lit(plain))
    return F.coalesce(F.try_validate_utf8(text), marked)


def repeated_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Cut passages that stand in an earlier document; characters cut in half go whole."""
    others = [c for c in docs.columns if c not in ("text", "n_chars")]
    cut = repeats.remove_repeats(docs, others)
    whole = whole_characters(F.col("kept").cast("string"))
    cleaned = cut.select("row.*", whole.alias("text"), F.length(whole).cast("long").alias("n_chars"))
    return cleaned.select(docs.columns)


def packed_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token ids of all documents, placed in training sequences of 4096."""
    return packing.pack_documents(docs, tokenizer_spec("word_bpe_49k.json"), end_id=2)


STAGES = [
    ("quality rules", quality_rules),
    ("exact copies", exact_copies),
    ("near copies", near_copies),
    ("repeated passages", repeated_passages),
    ("packed sequences", packed_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the table of documents below ``root``."""
    folder = new_run_dir(spark, "corpus")
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, root).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
