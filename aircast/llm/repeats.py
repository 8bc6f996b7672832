"""Remove passages that stand earlier in the corpus, byte for byte, by prefix-free parsing.

A rolling hash puts a trigger into every window of ``length`` bytes: its least hashed substring.
Windows in a row with the same trigger form a phrase. Where a trigger stands in a window depends
on the window's bytes alone, so equal windows lie in phrases with equal triggers, however their
surroundings differ. Most phrases of a corpus have a trigger of their own and need no more work.

The others form a dictionary. A phrase that is in it already repeats as a whole. Between different
phrases of one trigger, the suffixes that start their windows are put in order, equal ones by
their place in the corpus: all but the first of equal suffixes repeat.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aircast.llm.encoding import text_blocks
from aircast.llm.hashing import RollingHash, text_bytes
from aircast.llm.ranking import place_rows
from aircast.sources.sinks import stage

TRIGGER = 24
# Phrases of one trigger beyond so many are compared in several tasks.
GROUP_PHRASES = 1 << 14
# A place packs the first byte (from bit 32), 16 bits of the text's hash and the windows (16 bits).
LONGEST = (1 << 16) - 1 + TRIGGER - 1
NO_ID = -(1 << 63)


def parse(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """(text, first byte in it, windows, trigger's hash, phrase's hash) of every phrase."""
    if len(data) < length:
        return tuple(np.zeros(0, np.int64) for _ in range(5))
    rolling = RollingHash(data)
    bits = np.uint64((1 << len(data).bit_length()) - 1)
    least = rolling.windows(TRIGGER)
    least = least & ~bits | np.arange(len(least), dtype=np.uint64)
    span, size = length - TRIGGER + 1, 1
    while size * 2 <= span:
        least, size = np.minimum(least[:-size], least[size:]), size * 2
    if size < span:
        least = np.minimum(least[:size - span], least[span - size:])
    whole = np.ones(len(least), bool)
    for end in offsets[1:-1].tolist():
        whole[max(0, end - length + 1):end] = False
    at = np.flatnonzero(whole)
    trigger = (least[at] & bits).astype(np.int64)
    new = np.ones(len(at), bool)
    new[1:] = (np.diff(trigger) != 0) | (np.diff(at) != 1)
    firsts = np.flatnonzero(new)
    windows = np.diff(np.append(firsts, len(at)))
    start, trigger = at[firsts], trigger[firsts]
    text = np.searchsorted(offsets, start, side="right") - 1
    return (text, start - offsets[text], windows, rolling(trigger, trigger + TRIGGER).view(np.int64),
            rolling(start, start + windows + length - 1).view(np.int64))


def repeated_suffixes(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Windows that repeat, from phrases sorted by trigger, part and place.

    Equal windows share a trigger, so only those of the trigger at hand are remembered.
    """
    seen, last = np.zeros(0, np.uint64), None
    for batch in batches:
        if not batch.num_rows:
            continue
        trigger, parts, part, doc, place = (batch.column(i).to_numpy() for i in range(5))
        data, offsets = text_bytes(batch.column(5))
        row = np.repeat(np.arange(len(trigger)), np.diff(offsets) - length + 1)
        counts = np.diff(offsets) - length + 1
        inner = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
        start = offsets[row] + inner
        hashed = RollingHash(data)(start, start + length)
        mine = (hashed % parts[row].astype(np.uint64)).astype(np.int64) == part[row]
        row, inner, hashed = row[mine], inner[mine], hashed[mine]
        order = np.argsort(hashed, kind="stable")
        again = np.zeros(len(row), bool)
        again[order[1:]] = hashed[order[1:]] == hashed[order[:-1]]
        if last == (trigger[0], part[0]):
            again |= np.isin(hashed, seen)
        else:
            seen = seen[:0]
        same = (trigger[row] == trigger[-1]) & (part[row] == part[-1])
        if last != (trigger[-1], part[-1]):
            seen = seen[:0]
        seen, last = np.union1d(seen, hashed[same]), (trigger[-1], part[-1])
        found = np.flatnonzero(again)
        if len(found):
            new = np.ones(len(found), bool)
            new[1:] = (np.diff(row[found]) != 0) | (np.diff(inner[found]) != 1)
            a = found[new]
            b = found[np.append(np.flatnonzero(new)[1:] - 1, len(found) - 1)]
            first = (place[row[a]] >> 32) + inner[a]
            yield pa.record_batch([pa.array(doc[row[a]]), pa.array(place[row[a]] >> 16 & 0xFFFF), pa.array(first),
                                   pa.array(first + inner[b] - inner[a] + length)], names=["doc", "kind", "first", "end"])


def number_texts(keyed: DataFrame) -> DataFrame:
    """``keyed`` with a doc of its own for each text, where different texts share an id or have none.

    Texts of one id follow each other in the order of their hashes. Unique ids stay as they are."""
    texts = keyed.select("doc", "hash").distinct()
    if texts.groupBy("doc").count().where("count > 1").isEmpty():
        return keyed
    numbers = place_rows(stage(texts, "text-ids"), ["doc", "hash"]).select("doc", "hash", "place")
    return keyed.join(numbers, ["doc", "hash"]).withColumn("doc", F.col("place")).select(*keyed.columns)


def remove_repeats(docs: DataFrame, carry: list[str], length: int = 100, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """Cut every byte that lies in a string of ``length`` bytes that also starts earlier.

    Earlier is in a text of smaller id, or before in the same text; matches never cross texts, and
    all are judged on the texts as given. Returns row (the columns ``carry``), n_bytes, n_removed,
    n_spans (removed runs), kept (UTF-8 bytes) and kept_sha256, one row for each row. A null text
    counts as empty, and a null id comes before all others. Rows alike in id and text are one
    text and get the same result; texts that only share an id are told apart, and one of them is
    the earlier. ``length`` is from 24 to 65558 bytes.
    """
    if not TRIGGER <= length <= LONGEST:
        raise ValueError(f"length must be from {TRIGGER} to {LONGEST}, not {length}")
    text = F.coalesce(F.col(text_col), F.lit(""))
    keyed = number_texts(docs.select(
        F.coalesce(F.col(id_col).cast("long"), F.lit(NO_ID)).alias("doc"), F.xxhash64(text).alias("hash"),
        text.alias("text"), F.struct(*[docs[c] for c in carry]).alias("row")))
    keyed = keyed.select("doc", F.col("hash").bitwiseAND(0xFFFF).alias("kind"), "text", "row")

    def phrases(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc, kind = batch.column(0).to_numpy(), batch.column(1).to_numpy()
            for row, texts, _ in text_blocks(batch, 2, 1 << 20, whole=True):
                at, start, windows, trigger, phrase = parse(*text_bytes(texts), length)
                place = start << 32 | kind[row + at] << 16 | windows
                yield pa.record_batch([pa.array(trigger), pa.array(phrase), pa.array(doc[row + at]), pa.array(place)],
                                      names=["trigger", "phrase", "doc", "place"])

    found = keyed.select("doc", "kind", "text").mapInArrow(phrases, "trigger long, phrase long, doc long, place long")
    common = found.groupBy("trigger").count().where("count > 1").select("trigger").checkpoint()
    found = found.join(common, "trigger", "left_semi").checkpoint()
    dictionary = found.groupBy("trigger", "phrase").agg(F.min(F.struct("doc", "place")).alias("first"))

    start, kind = F.expr("shiftright(place, 32)"), F.expr("shiftright(place, 16) & 65535")
    whole = (found.join(dictionary, ["trigger", "phrase"]).where(F.struct("doc", "place") != F.col("first"))
             .select("doc", kind.alias("kind"), start.alias("first"),
                     (start + F.expr("place & 65535") + length - 1).alias("end")))

    rivals = dictionary.groupBy("trigger").count().where("count > 1").select(
        "trigger", F.ceil(F.col("count") / GROUP_PHRASES).alias("parts"))
    inside = (dictionary.join(rivals, "trigger").select("first.*", "trigger", "parts").withColumn("kind", kind)
              .groupBy("doc", "kind").agg(F.collect_list(F.struct("trigger", "parts", "place")).alias("phrases")))

    def cut_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The bytes of each phrase to compare, once for each part of its group."""
        for batch in batches:
            for doc, text, wanted in zip(batch["doc"].to_pylist(), batch["text"], batch["phrases"].to_pylist()):
                data, out = text.as_buffer().to_pybytes(), []
                for p in wanted:
                    first = p["place"] >> 32
                    piece = data[first:first + (p["place"] & 0xFFFF) + length - 1]
                    out += [(p["trigger"], p["parts"], part, doc, p["place"], piece) for part in range(p["parts"])]
                columns = list(zip(*out))
                yield pa.record_batch([*(pa.array(c, pa.int64()) for c in columns[:5]), pa.array(columns[5], pa.binary())],
                                      names=["trigger", "parts", "part", "doc", "place", "piece"])

    everything = ["doc", "kind", "text", "row"]
    # A text that has several rows sends its phrases once, so that they do not repeat each other.
    texts = keyed.join(inside, ["doc", "kind"]).select(*everything, "phrases").dropDuplicates(["doc", "kind"])
    pieces = texts.mapInArrow(cut_out, "trigger long, parts long, part long, doc long, place long, piece binary")
    partly = (pieces.repartition("trigger", "part").sortWithinPartitions("trigger", "part", "doc", "place")
              .mapInArrow(lambda batches: repeated_suffixes(batches, length), "doc long, kind long, first long, end long"))
    spans = whole.unionByName(partly).groupBy("doc", "kind").agg(F.collect_set(F.struct("first", "end")).alias("spans"))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, spans in zip(batch["text"], batch["spans"]):
                data = np.frombuffer(text.as_buffer() or b"", np.uint8)
                edge = np.zeros(len(data) + 1, np.int32)
                if spans.is_valid:
                    np.add.at(edge, spans.values.field("first").to_numpy(), 1)
                    np.add.at(edge, spans.values.field("end").to_numpy(), -1)
                gone = np.cumsum(edge[:-1]) > 0
                runs = int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum())
                kept = data[~gone].tobytes()
                rows.append((len(data), len(data) - len(kept), runs, kept, hashlib.sha256(kept).hexdigest()))
            columns = list(zip(*rows)) or [()] * 5
            yield pa.record_batch([batch["row"], *(pa.array(c, pa.int64()) for c in columns[:3]),
                                   pa.array(columns[3], pa.binary()), pa.array(columns[4], pa.string())],
                                  names=["row", "n_bytes", "n_removed", "n_spans", "kept", "kept_sha256"])

    row_type = keyed.schema["row"].dataType.simpleString()
    return keyed.join(spans, ["doc", "kind"], "left").select(*everything, "spans").mapInArrow(
        remove, f"row {row_type}, n_bytes long, n_removed long, n_spans long, kept binary, kept_sha256 string")
