"""Importance resampling: draw the documents whose words are distributed as in a target set.

Words are hashed to buckets, and a bucket weighs as much as it is more frequent in the target.
A document's weight is the sum over its words; with Gumbel noise added, the highest scores are
a draw without replacement in proportion to the exponential of the weights.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aircast.llm.encoding import text_blocks
from aircast.llm.hashing import text_bytes
from aircast.llm.ranking import place_rows
from aircast.sources.sinks import stage

BLOCK_BYTES = 4 << 20
# Weights and noise are whole numbers of thousandths.
SCALE = 1000


# What each byte becomes: A-Z are lower-cased, and what separates words is 0.
LETTERS = np.array([b if b > 127 else ord(chr(b).lower()) if chr(b).isalnum() else 0 for b in range(256)], np.uint8)


def words_of(texts: pa.Array) -> tuple[list[bytes], np.ndarray, np.ndarray]:
    """(distinct words, code of each word in order, number of the text that it stands in)."""
    data, ends = text_bytes(texts)
    data = LETTERS[data]
    inside = data > 0
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    begins = ends[:-1][ends[:-1] < len(data)]
    first[begins] = inside[begins]
    starts = np.flatnonzero(first)
    if not len(starts):
        return [], np.zeros(0, np.int64), np.zeros(0, np.int64)
    offsets = np.zeros(len(starts) + 1, np.int32)
    np.cumsum(np.add.reduceat(inside, starts, dtype=np.int32), out=offsets[1:])
    coded = pa.Array.from_buffers(pa.binary(), len(starts), [
        None, pa.py_buffer(offsets), pa.py_buffer(data[inside])]).dictionary_encode()
    owner = np.repeat(np.arange(len(texts)), np.diff(np.searchsorted(starts, ends)))
    return coded.dictionary.to_pylist(), coded.indices.to_numpy().astype(np.int64), owner


def features(texts: pa.Array, longest: int, buckets: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For runs of 1, 2, ... ``longest`` words: (text of each run, its bucket)."""
    words, codes, owner = words_of(texts)
    places, runs, sums = np.arange(len(codes)), codes, np.array([crc32(w) for w in words], np.int64)
    for more in range(longest):
        if more:
            on = places < len(codes) - more
            on[on] = owner[places[on] + more] == owner[places[on]]
            places = places[on]
            pairs, runs = np.unique(runs[on] * len(words) + codes[places + more], return_inverse=True)
            sums = np.array([crc32(b" " + words[p % len(words)], int(sums[p // len(words)])) for p in pairs.tolist()],
                            np.int64)
        yield owner[places], sums[runs] % buckets


def bucket_counts(docs: DataFrame, text_col: str, longest: int, buckets: int) -> np.ndarray:
    """How many features of all texts fall in each bucket."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for _, texts, _ in text_blocks(batch, 0, BLOCK_BYTES, whole=True):
                for _, found in features(texts, longest, buckets):
                    total += np.bincount(found, minlength=buckets)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(buckets)), pa.array(total)], ["bucket", "n"])

    counted = docs.select(text_col).mapInArrow(count, "bucket long, n long")
    out = np.zeros(buckets, np.int64)
    for bucket, n in counted.groupBy("bucket").agg(F.sum("n")).collect():
        out[bucket] = n
    return out


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Logarithm of how much more frequent each bucket is in the target, one added to each count."""
    whole, wanted = float(source.sum() + len(source)), float(target.sum() + len(target))
    return np.array([math.floor(SCALE * math.log((t + 1.0) * whole / ((s + 1.0) * wanted)))
                     for s, t in zip(source.tolist(), target.tolist())], np.int64)


def weigh(docs: DataFrame, gains: np.ndarray, id_col: str, text_col: str, longest: int) -> DataFrame:
    """Columns id, n_words, n_features and weight of each row."""
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, texts, _ in text_blocks(batch, 1, BLOCK_BYTES, whole=True):
                found = list(features(texts, longest, len(gains)))
                n_words = np.bincount(found[0][0], minlength=len(texts))
                n_features = sum(np.bincount(owner, minlength=len(texts)) for owner, _ in found)
                weight = sum(np.bincount(owner, gains[b], len(texts)) for owner, b in found).astype(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(row, len(texts)), *map(pa.array, (n_words, n_features, weight))],
                    ["id", "n_words", "n_features", "weight"])

    longs = [T.StructField(c, T.LongType()) for c in ("n_words", "n_features", "weight")]
    return docs.select(id_col, text_col).mapInArrow(
        score, T.StructType([T.StructField("id", docs.schema[id_col].dataType), *longs]))


def gumbel_noise(id_: Column, seed: int) -> Column:
    """The same noise for an id in every run."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(id_.cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / float(1 << 32)
    return F.floor(-SCALE * F.log(-F.log(uniform)))


def resample(docs: DataFrame, target: DataFrame, percent: int, id_col: str = "doc_id", text_col: str = "text",
             least_words: int = 20, longest: int = 1, buckets: int = 10_000, seed: int = 2024) -> DataFrame:
    """Draw ``percent`` of the documents with ``least_words`` words, those most like ``target``.

    Features are runs of up to ``longest`` words of letters and digits. Returns ``id_col``,
    n_features, weight, score and rank for every row; rank counts from 1 at the highest score
    and is null for rows not drawn. Ties go to the smaller id, null ids first. A null text
    has no words. Repeated rows are drawn one by one; other columns are not read, and an empty
    table gives an empty result. Only the counts of ``buckets`` buckets and the samples of the
    sort reach the driver.
    """
    gains = bucket_gains(bucket_counts(docs, text_col, longest, buckets),
                         bucket_counts(target, text_col, longest, buckets))
    score = F.col("weight") + gumbel_noise(F.col("id"), seed)
    scored = stage(weigh(docs, gains, id_col, text_col, longest)
                   .select("*", score.alias("score"), (-score).alias("fall")), "scores")
    enough = F.col("n_words") >= least_words
    placed = place_rows(scored.where(enough), ["fall", "id"])
    rank = F.when(F.col("place") < F.floor(F.col("group_rows") * percent / 100), F.col("place") + 1)
    columns = [F.col("id").alias(id_col), "n_features", "weight", "score"]
    return placed.select(*columns, rank.alias("rank")).unionByName(
        scored.where(~enough).select(*columns, F.lit(None).cast("long").alias("rank")))
