"""Token ids in length-delimited binary files, with a separate index for shuffled reads.

Each record of a file is

    length of the data      unsigned 64 bits, little-endian
    checksum of the length  unsigned 32 bits
    data                    a byte 1 and the signed 64-bit document id (0 and zeros for a null
                            id), then the ids as unsigned 16- or 32-bit numbers
    checksum of the data    unsigned 32 bits

Checksums are CRC-32, rotated and shifted by a constant, so that data which holds checksums
itself is still checked well. Files are named for their place in the order of document ids.
The index is a Parquet table of (part, file, doc_id, offset, n_tokens) beside them. A task that
is run again writes a new file; only files that the index names belong to the table.
"""

from __future__ import annotations

import struct
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aircast.llm.encoding import block_encoder, encoded_texts

INDEX_SCHEMA = "part int, file string, width int, doc_id long, offset long, n_tokens long"
RECORD_SCHEMA = "doc_id long, start long, n_tokens long, ids binary"
BATCH_BYTES = 8 << 20


def masked_crc(data: bytes) -> int:
    """CRC-32, rotated right by 15 bits, plus a constant."""
    crc = zlib.crc32(data)
    return ((crc >> 15 | crc << 17) + 0xA282EAD8) & 0xFFFFFFFF


def frame(doc_id: int | None, ids: bytes) -> bytes:
    """One record."""
    data = struct.pack("<?q", doc_id is not None, doc_id or 0) + ids
    length = struct.pack("<Q", len(data))
    return b"".join((length, struct.pack("<I", masked_crc(length)), data, struct.pack("<I", masked_crc(data))))


def read_frame(stream: pa.NativeFile, file: str) -> tuple[int | None, bytes] | None:
    """(document id, ids as written) of the next record; None at the end of the file."""
    head = stream.read(12)
    if not head:
        return None
    if len(head) < 12 or masked_crc(head[:8]) != struct.unpack("<I", head[8:])[0]:
        raise ValueError(f"{file}: a record's length is damaged")
    data = stream.read(struct.unpack("<Q", head[:8])[0])
    if masked_crc(data) != int.from_bytes(stream.read(4), "little"):
        raise ValueError(f"{file}: a record's data are damaged")
    known, doc_id = struct.unpack_from("<?q", data)
    return doc_id if known else None, data[9:]


def located(folder: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a folder given as a path or URI."""
    if folder.startswith("file:"):
        folder = "/" + folder[5:].lstrip("/")
    return fs.FileSystem.from_uri(folder)


def write_records(docs: DataFrame, folder: str, spec: str, end_id: int, id_col: str = "doc_id",
                  text_col: str = "text") -> None:
    """Encode documents, end each with ``end_id`` and write them to a new ``folder`` by id.

    ``folder`` must be reachable from every executor. Rows of equal id are ordered by a hash of
    their text; null ids come first. A null text is the end id alone, repeated rows are written
    each, and other columns are not read. Ids take 16 bits where the whole vocabulary fits.
    """
    key = F.col(id_col).cast("long").alias("doc_id")
    rows = docs.select(key, F.col(text_col).alias("text"))
    order = ["doc_id", F.xxhash64("text")]

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        width = 2 if max(block_encoder(spec).full.get_vocab_size(), end_id + 1) <= 1 << 16 else 4
        part = TaskContext.get().partitionId()
        store, root = located(folder)
        store.create_dir(root, recursive=True)
        file, offset = f"ids-{part:06d}-{uuid.uuid4().hex[:8]}.bin", 0
        with store.open_output_stream(f"{root}/{file}") as out:
            for batch in batches:
                for row, counts, ids in encoded_texts(batch, 1, spec):
                    keys = batch.column(0).slice(row, len(counts)).to_pylist()
                    offsets, start = [], 0
                    for key, count in zip(keys, counts.tolist()):
                        text = np.append(ids[start:start + count], end_id).astype(f"<u{width}")
                        offsets.append(offset)
                        out.write(record := frame(key, text.tobytes()))
                        offset, start = offset + len(record), start + count
                    n = len(keys)
                    yield pa.record_batch([
                        pa.array([part] * n, pa.int32()), pa.array([file] * n), pa.array([width] * n, pa.int32()),
                        pa.array(keys, pa.int64()), pa.array(offsets, pa.int64()), pa.array(counts + 1)],
                        names=["part", "file", "width", "doc_id", "offset", "n_tokens"])

    (rows.repartitionByRange(*order).sortWithinPartitions(*order)
     .mapInArrow(write, INDEX_SCHEMA).write.parquet(f"{folder}/index"))


def as_batch(rows: list[tuple]) -> pa.RecordBatch:
    doc_id, start, ids = zip(*rows)
    return pa.record_batch([pa.array(doc_id, pa.int64()), pa.array(start, pa.int64()),
                            pa.array([len(i) // 4 for i in ids], pa.int64()), pa.array(ids, pa.binary())],
                           names=["doc_id", "start", "n_tokens", "ids"])


def read_records(spark: SparkSession, folder: str) -> DataFrame:
    """All records of a folder, each file read from end to end and every checksum tested.

    Returns doc_id, start (ids of all records before it), n_tokens and ids (little-endian
    unsigned 32-bit). The running total that gives ``start`` is over one row for each file.
    """
    files = spark.read.parquet(f"{folder}/index").groupBy("part", "file", "width").agg(F.sum("n_tokens").alias("n"))
    before = F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    starts = files.select("file", "width", F.coalesce(before, F.lit(0)).alias("start"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = located(folder)
        for batch in batches:
            for row in batch.to_pylist():
                rows, size, start = [], 0, row["start"]
                with store.open_input_stream(f"{root}/{row['file']}", buffer_size=1 << 20) as stream:
                    while record := read_frame(stream, row["file"]):
                        ids = np.frombuffer(record[1], f"<u{row['width']}").astype("<u4").tobytes()
                        rows.append((record[0], start, ids))
                        start, size = start + len(ids) // 4, size + len(ids)
                        if size >= BATCH_BYTES:
                            yield as_batch(rows)
                            rows, size = [], 0
                if rows:
                    yield as_batch(rows)

    return starts.repartition(max(1, files.count())).mapInArrow(read, RECORD_SCHEMA)


def fetch_records(picked: DataFrame, folder: str) -> DataFrame:
    """The records that rows of the index name, in the order in which the rows come.

    Shuffle or sample ``spark.read.parquet(f"{folder}/index")`` and pass it here: each task seeks
    to its records' offsets. ``start`` is null, as it belongs to the written order.
    """
    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = located(folder)
        for batch in batches:
            streams, rows, size = {}, [], 0
            for row in batch.to_pylist():
                if row["file"] not in streams:
                    if len(streams) >= 64:
                        streams.pop(next(iter(streams))).close()
                    streams[row["file"]] = store.open_input_file(f"{root}/{row['file']}")
                streams[row["file"]].seek(row["offset"])
                doc_id, ids = read_frame(streams[row["file"]], row["file"])
                rows.append((doc_id, None, np.frombuffer(ids, f"<u{row['width']}").astype("<u4").tobytes()))
                size += len(ids)
                if size >= BATCH_BYTES:
                    yield as_batch(rows)
                    rows, size = [], 0
            for stream in streams.values():
                stream.close()
            if rows:
                yield as_batch(rows)

    return picked.select("file", "width", "offset").mapInArrow(fetch, RECORD_SCHEMA)
