"""Pack tokenised documents into training sequences of equal length and similar cost."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from aircast.llm.encoding import encoded_texts

# Attention over n tokens costs about n + n * n / QUADRATIC: the dense layers dominate short
# documents, the attention matrix those beyond some thousand tokens.
QUADRATIC = 4096.0


def attention_cost(tokens: np.ndarray | int) -> np.ndarray | float:
    """Estimated training cost of one document of so many tokens, in units of one token."""
    return tokens + np.square(np.asarray(tokens, float)) / QUADRATIC


def pack_lengths(lengths: np.ndarray, capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Place documents of these lengths into as few sequences as their total needs.

    Whole sequences are cut from documents that fill them. The rest go in descending length to
    the cheapest sequence with room; one that fits nowhere fills the roomiest and goes on in
    others. Returns (document, start, length, sequence, offset) for each piece; equal lengths
    keep their order, and only the last capacity's worth of tokens is padding.
    """
    pieces, full = [], 0
    rests = []
    for doc, length in enumerate(lengths.tolist()):
        for start in range(0, length - capacity + 1, capacity):
            pieces.append((doc, start, capacity, full, 0))
            full += 1
        if length % capacity:
            rests.append((length % capacity, doc, length - length % capacity))
    n = -(-sum(r[0] for r in rests) // capacity)
    cost, room = np.zeros(n), np.full(n, capacity)
    for length, doc, start in sorted(rests, key=lambda r: -r[0]):
        while length:
            at = int(np.argmin(np.where(room >= length, cost, np.inf)))
            if room[at] < length:
                at = int(np.argmax(room))
            part = min(length, int(room[at]))
            pieces.append((doc, start, part, full + at, capacity - int(room[at])))
            cost[at] += attention_cost(part)
            room[at] -= part
            start, length = start + part, length - part
    return pieces


def pack_documents(docs: DataFrame, spec: str, end_id: int, capacity: int = 4096, id_col: str = "doc_id",
                   text_col: str = "text", block_tokens: int = 1 << 21) -> DataFrame:
    """Encode documents, end each with ``end_id`` and pack them into sequences of ``capacity``.

    Each task packs its documents in blocks of about ``block_tokens``, so nothing is shuffled
    and a block wastes less than one sequence. Returns one row for each piece: ``id_col``, start
    (the document's ids before it), length, doc_tokens, sequence_id, offset in the sequence and
    ids (little-endian unsigned 32-bit). A null or empty text is the end id alone, repeated rows
    are packed each, a null id stays null, and other columns are not read.
    """
    longs = ["start", "length", "doc_tokens", "sequence_id", "offset"]
    schema = T.StructType([docs.schema[id_col], *(T.StructField(c, T.LongType()) for c in longs),
                           T.StructField("ids", T.BinaryType())])

    def packed(keys: list, texts: list[np.ndarray], first: int) -> pa.RecordBatch:
        lengths = np.array([len(t) for t in texts])
        pieces = pack_lengths(lengths, capacity)
        doc, start, length, sequence, offset = (np.array(c, np.int64) for c in zip(*pieces))
        ids = [texts[d][s:s + n].tobytes() for d, s, n, _, _ in pieces]
        return pa.record_batch([pa.concat_arrays(keys).take(pa.array(doc)), *map(pa.array, (
            start, length, lengths[doc], sequence + first, offset)), pa.array(ids, pa.binary())], names=schema.names)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, size = TaskContext.get().partitionId() << 33, 0
        keys, texts = [], []
        for batch in batches:
            for row, counts, ids in encoded_texts(batch, 1, spec):
                ends = np.cumsum(counts)
                keys.append(batch.column(0).slice(row, len(counts)))
                texts += [np.append(ids[e - n:e], np.uint32(end_id)) for e, n in zip(ends, counts)]
                size += len(ids) + len(counts)
                if size >= block_tokens:
                    yield (out := packed(keys, texts, first))
                    first = max(out.column(4).to_pylist()) + 1
                    keys, texts, size = [], [], 0
        if texts:
            yield packed(keys, texts, first)

    return docs.select(id_col, text_col).mapInArrow(pack, schema)
