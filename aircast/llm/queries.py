"""Corpus jobs over the landed tables, each with its production settings.

All take ``(spark, root)``, read whole tables and return a DataFrame.
"""

from __future__ import annotations

import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aircast.llm import (bpe, exact_dedup, merkle, mixing, ngram_join, packing, quality, records, repeats, resampling,
                         sharding, url_rules)
from aircast.llm.encoding import tokenizer_spec
from aircast.llm.token_counts import count_tokens as count
from aircast.session import new_run_dir

BYTE_BPE, BYTE_BPE_RANKS, WORD_BPE = "byte_bpe_50k.json", "byte_bpe_50k.tiktoken", "word_bpe_49k.json"
# English pages of the .com sites, and none of the Spanish and French sections of the .net sites.
SITE_RULES = [("allow", "com/"), ("block", "example.com/en/"), ("allow", "www.example.com/en/"),
              ("block", "net/es/"), ("block", "net/fr/")]
SHARD_BYTES = 64 << 20


def documents(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root}/documents.parquet")


def count_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Tokens of every document, and which exceed a context of 512."""
    return count(documents(spark, root), tokenizer_spec(BYTE_BPE))


def pack_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Where every document's tokens lie in training sequences of 4096."""
    packed = packing.pack_documents(documents(spark, root), tokenizer_spec(WORD_BPE), end_id=2)
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")


def cut_repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document without passages of 100 bytes that stand earlier."""
    cut = repeats.remove_repeats(documents(spark, root), ["doc_id"])
    return cut.select("row.doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256")


def shard_documents(spark: SparkSession, root: str) -> DataFrame:
    """Write all documents to shards of at most 64 MiB of text, and list what the files hold."""
    folder, docs = new_run_dir(spark, "shards"), documents(spark, root)
    sharding.write_shards(docs, folder, SHARD_BYTES)
    return sharding.read_shards(spark, folder, docs.schema).select("doc_id", "n_bytes", "depth", "shard")


def write_token_records(spark: SparkSession, root: str) -> DataFrame:
    """Write all documents' token ids to binary record files, and list what the files hold."""
    folder = new_run_dir(spark, "token-records")
    records.write_records(documents(spark, root), folder, tokenizer_spec(BYTE_BPE), end_id=0)
    return records.read_records(spark, folder).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def judge_page_urls(spark: SparkSession, root: str) -> DataFrame:
    """Which page URLs the site rules allow, and the rule that decided."""
    return url_rules.judge_urls(spark.read.parquet(f"{root}/pages.parquet"), SITE_RULES)


def find_exact_copies(spark: SparkSession, root: str) -> DataFrame:
    """Documents of identical text, and which one of each group stays."""
    return exact_dedup.find_copies(documents(spark, root))


def encode_and_decode(spark: SparkSession, root: str) -> DataFrame:
    """Digests of every document's token ids and of the text that they decode to."""
    ranks = bpe.rank_table(BYTE_BPE_RANKS)
    decoded = bpe.decode_corpus(bpe.encode_corpus(documents(spark, root), ranks), ranks)
    return decoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                          F.sha2(F.array_join("ids", " "), 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"))


def link_similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word shingles."""
    return ngram_join.link_near_copies(documents(spark, root), n=3, percent=90)


def judge_quality(spark: SparkSession, root: str) -> DataFrame:
    """Text measures of every document and whether the quality rules keep it."""
    return quality.judge(documents(spark, root)).select(
        "row.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        quality.base_failed().alias("base_failed"), F.col("rejected_by").isNull().alias("kept"))


def draw_like_benchmark(spark: SparkSession, root: str) -> DataFrame:
    """The tenth of all documents whose words are most like those of the benchmark, by rank."""
    return resampling.resample(documents(spark, root), spark.read.parquet(f"{root}/benchmark.parquet"), percent=10)


def mix_by_source(spark: SparkSession, root: str) -> DataFrame:
    """Words of each document in a mix of one and a half times the corpus, weighted by source."""
    return mixing.mix_sources(documents(spark, root), weights=[5, 2, 1], percent=150)[1]


def verify_documents(spark: SparkSession, root: str) -> DataFrame:
    """Manifest of all documents, and which rows of a copy it finds changed.

    The copy is the table itself with every fifth text or so in lower case."""
    fields = ["doc_id", "source", "lang", "n_chars", "text"]
    docs = documents(spark, root)
    lower = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    text = F.when(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, lower).otherwise(F.col("text"))
    leaves = docs.select("doc_id", "source", merkle.row_digest([F.col(c) for c in fields]).alias("leaf"),
                         merkle.row_digest([*map(F.col, fields[:-1]), text]).alias("received"))
    proven = merkle.manifest(leaves, "doc_id", "source", "leaf").withColumn(
        "folded_root", merkle.folded(F.col("received"), F.col("proof")))
    siblings = F.array_join(F.transform("proof", lambda s: F.concat(s["left"], s["right"])), "")
    return proven.select("doc_id", "leaf", "subroot", "root", F.sha2(siblings, 256).alias("proof_sha256"), "folded_root",
                         (F.col("folded_root") == F.col("root")).alias("verified"))
