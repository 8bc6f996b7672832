"""Byte-level BPE over a whole corpus, encoding each distinct word once.

Texts are exploded to words with positions, block by block. The distinct words of all blocks go to
the task that has their part of the vocabulary, which encodes each once, and the ids come back to
the blocks, where they are put in order. The positions do not pass through the vocabulary: the
texts are split a second time for them. Rows carry many words at a time, packed, so that the
shuffles stay small.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import lru_cache
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aircast.llm.encoding import (BYTE_LEVEL_PATTERN, gather, has_double_spaces, split_at_spaces,
                                  split_with_care, text_blocks)

# Words that a task of the vocabulary remembers; with more in its part, some are encoded again.
KNOWN_WORDS = 1_000_000


def rank_table(name: str, folder: str | None = None) -> str:
    """The text of a rank file; ``folder`` defaults to TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="ascii") as f:
        return f.read()


def token_bytes(ranks: str) -> dict[bytes, int]:
    return {base64.b64decode(token): int(rank) for token, rank in map(str.split, ranks.splitlines())}


@lru_cache(maxsize=2)
def encoding(ranks: str) -> tiktoken.Encoding:
    return tiktoken.Encoding("corpus", pat_str=BYTE_LEVEL_PATTERN, mergeable_ranks=token_bytes(ranks),
                             special_tokens={})


@lru_cache(maxsize=2)
def token_table(ranks: str) -> pa.Array:
    """Bytes of each token, by rank."""
    table = token_bytes(ranks)
    out: list[bytes | None] = [None] * (max(table.values()) + 1)
    for token, rank in table.items():
        out[rank] = token
    return pa.array(out, pa.binary())


def pack(numbers: np.ndarray) -> bytes:
    """Compress small numbers: their low bytes together, then the next, and so on."""
    planes = numbers.astype("<u4").view(np.uint8).reshape(-1, 4).T
    return len(numbers).to_bytes(8, "little") + pa.compress(planes.tobytes(), "zstd", asbytes=True)


def unpack(data: bytes) -> np.ndarray:
    n = int.from_bytes(data[:8], "little")
    planes = np.frombuffer(pa.decompress(data[8:], n * 4, "zstd", asbytes=True), np.uint8)
    return planes.reshape(4, n).T.copy().view("<u4").reshape(-1)


def pack_text(text: bytes) -> bytes:
    return len(text).to_bytes(8, "little") + pa.compress(text, "zstd", asbytes=True)


def unpack_text(data: bytes) -> bytes:
    return pa.decompress(data[8:], int.from_bytes(data[:8], "little"), "zstd", asbytes=True)


def encode_corpus(docs: DataFrame, ranks: str, id_col: str = "doc_id", text_col: str = "text",
                  buckets: int | None = None, block_bytes: int = 8 << 20) -> DataFrame:
    """Encode every text by the ranks of a byte-level BPE, without special tokens.

    Returns ``id_col`` and ids (array of int), one row for each row. A null or empty text has no
    ids, repeated rows are encoded each, a null id stays null, and other columns are not read.
    The vocabulary is dealt to ``buckets`` tasks (the session's shuffle partitions by default).
    ``docs`` is read twice and must give the same rows in the same partitions each time, as a
    written table does; the job fails if it does not.
    """
    buckets = buckets or int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    id_type = docs.schema[id_col].dataType
    # A row holds either a block's documents (words null) or some of its words. Both have a
    # checksum of all words of the block.
    rows = T.StructType([T.StructField("block", T.LongType()), T.StructField("bucket", T.IntegerType()),
                         T.StructField("check", T.LongType()), T.StructField("keys", T.ArrayType(id_type)),
                         T.StructField("codes", T.BinaryType()), T.StructField("sizes", T.BinaryType()),
                         T.StructField("words", T.BinaryType())])

    def explode(make_rows):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            n = 0
            for batch in batches:
                for row, texts, _ in text_blocks(batch, 1, block_bytes, whole=True):
                    keys = batch.column(0).slice(row, len(texts))
                    odd = has_double_spaces(texts)
                    for some, split in ((~odd, split_at_spaces), (odd, split_with_care)):
                        if some.any():
                            words, codes, offsets = split(texts.filter(pa.array(some)))
                            spelled = [w.encode() for w in words]
                            check = crc32(b"\xff".join(spelled))
                            block = (batch.column(2)[0].as_py() << 33) + n
                            yield make_rows(block, check, keys.filter(pa.array(some)), spelled, codes, offsets)
                            n += 1
        return run

    def document_rows(block: int, check: int, keys: pa.Array, spelled: list[bytes], codes: np.ndarray,
                      offsets: np.ndarray) -> pa.RecordBatch:
        return pa.record_batch([
            pa.array([block]), pa.array([None], pa.int32()), pa.array([check]),
            pa.ListArray.from_arrays(pa.array([0, len(keys)], pa.int32()), keys), pa.array([pack(codes)], pa.binary()),
            pa.array([pack(np.diff(offsets))], pa.binary()), pa.array([None], pa.binary())], names=rows.names)

    def word_rows(block: int, check: int, keys: pa.Array, spelled: list[bytes], codes: np.ndarray,
                  offsets: np.ndarray) -> pa.RecordBatch:
        bucket = np.fromiter(map(crc32, spelled), np.int64, len(spelled)) % buckets
        order = np.argsort(bucket, kind="stable")
        starts = np.searchsorted(bucket[order], np.arange(buckets + 1))
        parts = {i: order[a:b] for i, (a, b) in enumerate(zip(starts[:-1], starts[1:])) if b > a}
        sizes = np.fromiter(map(len, spelled), np.int64, len(spelled))
        n = len(parts)
        return pa.record_batch([
            pa.array([block] * n), pa.array(list(parts), pa.int32()), pa.array([check] * n),
            pa.array([None] * n, pa.list_(keys.type)), pa.array([pack(p) for p in parts.values()], pa.binary()),
            pa.array([pack(sizes[p]) for p in parts.values()], pa.binary()),
            pa.array([pack_text(b"".join([spelled[j] for j in p])) for p in parts.values()], pa.binary())],
            names=rows.names)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Replace the words of one part of the vocabulary by their ids."""
        bpe, known = encoding(ranks), {}
        for batch in batches:
            all_sizes, all_ids = [], []
            for sizes, words in zip(batch.column("sizes"), batch.column("words")):
                text, ends, out = unpack_text(words.as_py()), np.cumsum(unpack(sizes.as_py())).tolist(), []
                for word in map(text.__getitem__, map(slice, [0, *ends[:-1]], ends)):
                    if (ids := known.get(word)) is None:
                        ids = np.array(bpe.encode_ordinary(word.decode()), "<u4").tobytes()
                        if len(known) >= KNOWN_WORDS:
                            known.clear()
                        if len(word) < 256:
                            known[word] = ids
                    out.append(ids)
                all_sizes.append(pack(np.fromiter(map(len, out), np.int64, len(out)) // 4))
                all_ids.append(pack(np.frombuffer(b"".join(out), "<u4")))
            yield pa.record_batch([*batch.columns[:5], pa.array(all_sizes, pa.binary()), pa.array(all_ids, pa.binary())],
                                  names=rows.names)

    def reassemble(group: pa.Table) -> pa.Table:
        """Put the ids of one block's words where the words stood."""
        own, places, lengths, values = None, [], [], []
        if len(group["check"].unique()) > 1 or group["words"].null_count != 1:
            raise ValueError("the texts changed between two reads; write them to a table first")
        for row in range(group.num_rows):
            codes, sizes = unpack(group["codes"][row].as_py()), unpack(group["sizes"][row].as_py())
            if (ids := group["words"][row].as_py()) is None:
                own = group["keys"][row].values, codes, sizes
            else:
                places.append(codes)
                lengths.append(sizes)
                values.append(unpack(ids))
        keys, codes, counts = own
        at = np.empty(sum(map(len, places)), np.int64)
        place = np.concatenate(places)
        at[place] = np.arange(len(place))
        n, ids = gather(np.concatenate(values), np.concatenate(lengths).astype(np.int64), at[codes],
                        np.concatenate([[0], np.cumsum(counts)]).astype(np.int64))
        ends = np.concatenate([[0], np.cumsum(n)]).astype(np.int32)
        return pa.table([keys, pa.ListArray.from_arrays(pa.array(ends), pa.array(ids.astype(np.int32)))],
                        names=[id_col, "ids"])

    out = T.StructType([docs.schema[id_col], T.StructField("ids", T.ArrayType(T.IntegerType()))])
    texts = docs.select(id_col, text_col, F.spark_partition_id().alias("part"))
    words = texts.mapInArrow(explode(word_rows), rows).repartitionById(buckets, "bucket").mapInArrow(encode, rows)
    return (words.unionByName(texts.mapInArrow(explode(document_rows), rows))
            .groupBy("block").applyInArrow(reassemble, out))


def decode_corpus(encoded: DataFrame, ranks: str, ids_col: str = "ids") -> DataFrame:
    """``encoded`` with decoded: the bytes of its tokens, end to end.

    Joins the table of token bytes, which has one row for each token of the vocabulary. A null
    list gives null, an empty one no bytes; an id outside the table is an error.
    """
    schema = T.StructType([*encoded.schema.fields, T.StructField("decoded", T.BinaryType())])
    at = encoded.columns.index(ids_col)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = token_table(ranks)
        for batch in batches:
            ids = batch.column(at)
            tokens = pa.ListArray.from_arrays(
                pc.subtract(ids.offsets, ids.offsets[0]), table.take(ids.flatten()), mask=ids.is_null())
            yield pa.record_batch([*batch.columns, pc.binary_join(tokens, b"")], names=schema.names)

    return encoded.mapInArrow(decode, schema)
