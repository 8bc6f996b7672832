"""Link documents whose sets of word n-grams are nearly equal, by a join over prefix trees.

1. All n-grams have one order, rare ones first. Two sets as similar as asked must share one of
   the first few n-grams of each, so texts that share none of these are never compared.
2. Each set has a sketch of about one bit an n-gram, the parity of its hashes. Two sets differ in at
   least as many n-grams as their sketches in bits, which rules out nearly all texts that met by
   chance. Those left form families, through others too; no link leaves a family.
3. Each family is cut into chunks. The sets of a chunk form a prefix tree that starts with their
   commonest n-grams; all sets of another chunk walk it together, count their overlap once for
   each shared branch, and leave a branch when what remains below is too short for a link.
4. Each pair of chunks reports its components, not its links, and these are joined at the end.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aircast.llm.components import connected_components
from aircast.llm.encoding import text_blocks
from aircast.llm.hashing import BASE, RollingHash, mixed, text_bytes

# White space becomes a space, A-Z lower case.
FOLD = np.arange(256, dtype=np.uint8)
FOLD[9:14] = 32
FOLD[65:91] += 32
# N-grams are counted by hash in so many slots; the counts only decide their order.
SLOTS = 1 << 16
# A chunk's sets hold about so many n-grams together, and it has about so many sets at most.
CHUNK_NGRAMS, CHUNK_SETS = 1 << 16, 1 << 10
# Sets that share one rare n-gram are compared in groups of about so many, two groups at a time.
GROUP_SETS = 1 << 13


def shingle_sets(texts: pa.Array, n: int) -> list[np.ndarray]:
    """Sorted hashes of the distinct n-grams of each text; of all its words, if they are fewer."""
    data, offsets = text_bytes(texts)
    data = FOLD[data]
    word = data != 32
    begins = word & ~np.concatenate([[False], word[:-1]])
    inner = offsets[:-1][offsets[:-1] < len(data)]
    begins[inner] = word[inner]
    finishes = word & ~np.concatenate([word[1:], [False]])
    last = offsets[1:][offsets[1:] > 0] - 1
    finishes[last] = word[last]
    starts = np.flatnonzero(begins)
    words = RollingHash(data)(starts, np.flatnonzero(finishes) + 1)
    first = np.searchsorted(starts, offsets)
    grams = np.zeros(max(0, len(words) - n + 1), np.uint64)
    for i in range(n):
        grams = mixed(grams * np.uint64(BASE) + words[i:len(words) - n + 1 + i]) if len(grams) else grams
    out = []
    for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
        if b - a >= n:
            out.append(np.unique(grams[a:b - n + 1]))
        elif b > a:
            out.append(np.array([hash_few(words[a:b])], np.uint64))
        else:
            out.append(np.zeros(0, np.uint64))
    return out


def hash_few(words: np.ndarray) -> np.uint64:
    """Hash of a whole text of fewer words than an n-gram has."""
    out = np.array([len(words)], np.uint64)
    for w in words:
        out = mixed(out * np.uint64(BASE) + w)
    return out[0]


def identity(grams: np.ndarray) -> tuple[int, int]:
    """128 bits that tell a set from others."""
    return (int(np.bitwise_xor.reduce(mixed(grams)).view(np.int64)),
            int(mixed(grams + np.uint64(BASE)).sum().view(np.int64)))


def sketch(grams: np.ndarray) -> bytes:
    """Parity of the n-grams that fall on each of 64 bits or more, a power of two of at least their number."""
    bits = max(64, 1 << (len(grams) - 1).bit_length()) if len(grams) else 64
    places = (mixed(grams) & np.uint64(bits - 1)).astype(np.int64)
    return np.packbits(np.bincount(places, minlength=bits).astype(np.uint8) & 1, bitorder="little").tobytes()


def meet(nodes: np.ndarray, sizes: np.ndarray, sketches: list[bytes], percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join the sets which their sketches do not tell apart: (node, first of its group)."""
    labels, words = np.arange(len(nodes)), np.array([len(s) // 8 for s in sketches])
    for width in np.unique(words):
        # Sets that link differ in size by 100 / percent at most, so their sketches by less than twice
        # that; the larger sketch of two is folded to the smaller.
        near = np.flatnonzero((words >= width) & (percent * words < 200 * width))
        maps = np.stack([np.bitwise_xor.reduce(np.frombuffer(sketches[i], np.uint64).reshape(-1, width)) for i in near])
        for i in np.flatnonzero(words[near] == width):
            differ = np.bitwise_count(maps ^ maps[i]).sum(axis=1, dtype=np.int64)
            close = near[(100 + percent) * differ <= (100 - percent) * (sizes[near] + sizes[near[i]])]
            found = np.unique(labels[close])
            if len(found) > 1:
                labels[np.isin(labels, found)] = found[0]
    joined = np.flatnonzero(labels != np.arange(len(nodes)))
    return nodes[joined], nodes[labels[joined]]


def meetings(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """meet() for rows sorted by their first three columns, each run of equal ones a group."""
    waiting: list[pa.RecordBatch] = []

    def finish(rows: pa.Table) -> pa.RecordBatch:
        keys = np.stack([rows.column(i).to_numpy() for i in range(3)])
        cuts = np.flatnonzero(np.append(True, (keys[:, 1:] != keys[:, :-1]).any(axis=0)))
        nodes, sizes, sketches = rows["node"].to_numpy(), rows["n"].to_numpy(), rows["sketch"].to_pylist()
        found = [meet(nodes[a:b], sizes[a:b], sketches[a:b], percent) for a, b in zip(cuts, [*cuts[1:], len(nodes)])]
        return pa.record_batch([pa.array(np.concatenate(side)) for side in zip(*found)], names=["a", "b"])

    for batch in batches:
        if not batch.num_rows:
            continue
        keys = np.stack([batch.column(i).to_numpy() for i in range(3)])
        ends = np.flatnonzero((keys != keys[:, -1:]).any(axis=0))
        cut = int(ends[-1]) + 1 if len(ends) else 0
        if waiting and (cut or any(waiting[-1].column(i)[-1] != batch.column(i)[0] for i in range(3))):
            yield finish(pa.Table.from_batches([*waiting, batch.slice(0, cut)]))
            waiting = []
        elif cut:
            yield finish(pa.Table.from_batches([batch.slice(0, cut)]))
        waiting.append(batch.slice(cut))
    if waiting:
        yield finish(pa.Table.from_batches(waiting))


def slot(grams: np.ndarray) -> np.ndarray:
    return (grams >> np.uint64(48)).astype(np.int64)


def slot_counts(docs: DataFrame, text_col: str, n: int) -> np.ndarray:
    """How many n-grams of all texts fall in each slot: a fixed number of counts."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(SLOTS, np.int64)
        for batch in batches:
            for _, texts, _ in text_blocks(batch, 0, 1 << 20, whole=True):
                total += np.bincount(slot(np.concatenate(shingle_sets(texts, n))), minlength=SLOTS)
        used = np.flatnonzero(total)
        yield pa.record_batch([pa.array(used), pa.array(total[used])], names=["slot", "n"])

    counted = docs.select(text_col).mapInArrow(count, "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n"))
    out = np.zeros(SLOTS, np.int64)
    for row in counted.toArrow().to_batches():
        out[row.column(0).to_numpy()] = row.column(1).to_numpy()
    return out


def components_within(own: list[np.ndarray], others: list[np.ndarray] | None, weights: np.ndarray,
                      percent: int) -> np.ndarray:
    """Component labels of sets after linking ``own`` with ``others``, or among themselves.

    Labels index own and then others. Sets link when 100 * intersection >= percent * union.
    """
    tree = own if others is None else others
    everything = own if others is None else own + others
    labels, first = np.arange(len(everything)), len(everything) - len(tree)
    grams, counts = np.unique(np.concatenate(everything), return_counts=True)
    shared = grams[counts > 1]
    if not len(shared):
        return labels
    rank = np.empty(len(shared), np.int64)
    rank[np.lexsort((shared, -weights[slot(shared)], -counts[counts > 1]))] = np.arange(len(shared))

    def ranks(grams: np.ndarray) -> np.ndarray:
        at = np.minimum(np.searchsorted(shared, grams), len(shared) - 1)
        return np.sort(rank[at[shared[at] == grams]])

    has = np.zeros((len(shared), len(own)), bool)
    for i, s in enumerate(own):
        has[ranks(s), i] = True
    size = np.array([len(s) for s in own])
    # N-grams found in one set alone add to its length, not to the tree.
    leaves = sorted(((ranks(s).tolist(), first + i, len(s)) for i, s in enumerate(tree)))
    paths = [leaf[0] for leaf in leaves]
    common = [0]
    for a, b in zip(paths, paths[1:]):
        n = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
        common.append(n)
    common = np.array(common)
    lengths = np.array([leaf[2] for leaf in leaves])
    stack = [(0, len(leaves), 0, np.arange(len(own)), np.zeros(len(own), np.int64))]
    while stack:
        low, high, depth, who, overlap = stack.pop()
        end = len(paths[low]) if high == low + 1 else int(common[low + 1:high].min())
        if end > depth:
            overlap = overlap + has[paths[low][depth:end]][:, who].sum(axis=0)
        # Of the lengths below, the best for a link is one whose rest would complete the walker.
        wanted = np.clip(size[who] - overlap + end, lengths[low:high].min(), lengths[low:high].max())
        reach = np.minimum(overlap + wanted - end, size[who])
        able = (100 + percent) * reach >= percent * (size[who] + wanted)
        who, overlap = who[able], overlap[able]
        if not len(who):
            continue
        if high == low + 1:
            near = who[(100 + percent) * overlap >= percent * (size[who] + lengths[low])]
            found = np.unique(labels[np.append(near, leaves[low][1])])
            if len(found) > 1:
                labels[np.isin(labels, found)] = found[0]
            continue
        cuts = [low, *(np.flatnonzero(common[low + 1:high] == end) + low + 1).tolist(), high]
        stack += [(a, b, end, who, overlap) for a, b in zip(cuts, cuts[1:])]
    return labels


def find_leaders(docs: DataFrame, n: int, percent: int, id_col: str, text_col: str) -> DataFrame:
    """Each row's id, hashed (its text), n (n-grams) and leader: the first id and hashed of its component.

    Nodes are sets of n-grams, numbered, so that different texts under one id stay apart. A row
    without n-grams, or without an id and equal to none that has one, has no leader.
    """
    if not 1 <= percent <= 100:
        raise ValueError(f"percent must be from 1 to 100, not {percent}")
    key = F.col(id_col).cast("long").alias("id")
    docs = docs.select(key, F.col(text_col).alias("text"), F.xxhash64(text_col).alias("hashed"))
    weights = slot_counts(docs, "text", n)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Size, 128-bit identity and rarest n-grams of each set."""
        for batch in batches:
            for row, texts, _ in text_blocks(batch, 1, 1 << 20, whole=True):
                sets = shingle_sets(texts, n)
                a, b = zip(*map(identity, sets))
                rare = []
                for s in sets:
                    needed = len(s) - -(-percent * len(s) // 100) + 1 if len(s) else 0
                    rare.append(s[np.lexsort((s, weights[slot(s)]))[:needed]].view(np.int64))
                yield pa.record_batch([batch.column(0).slice(row, len(texts)), batch.column(2).slice(row, len(texts)),
                                       pa.array([len(s) for s in sets], pa.int64()),
                                       pa.array(a, pa.int64()), pa.array(b, pa.int64()),
                                       pa.array(rare, pa.list_(pa.int64())), pa.array(map(sketch, sets), pa.binary())],
                                      names=["id", "hashed", "n", "a", "b", "rare", "sketch"])

    described = docs.mapInArrow(
        describe, "id long, hashed long, n long, a long, b long, rare array<long>, sketch binary").checkpoint()
    # One set of each kind stands for its copies: the one of least id. Its number holds once it is written.
    classes = (described.where("n > 0 AND id IS NOT NULL").groupBy("a", "b", "n")
               .agg(F.min(F.struct("id", "hashed")).alias("first"), F.first("rare").alias("rare"),
                    F.first("sketch").alias("sketch"))
               .withColumn("node", F.monotonically_increasing_id()).checkpoint())
    grams = classes.select("node", F.explode("rare").alias("gram"))
    meeting = (grams.groupBy("gram").agg(F.ceil(F.count("node") / GROUP_SETS).alias("parts"), F.count("node").alias("sets"))
               .where("sets > 1").drop("sets"))
    part = F.pmod(F.xxhash64("node"), "parts")
    met = (grams.join(meeting, "gram").withColumn("part", part)
           .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
           .select("gram", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"), "node")
           .join(classes.select("node", "n", "sketch"), "node").select("gram", "low", "high", "node", "n", "sketch"))
    group = ["gram", "low", "high"]
    families = connected_components(met.repartition(*group).sortWithinPartitions(*group, "node").mapInArrow(
        lambda batches: meetings(batches, percent), "a long, b long"))
    members = families.join(classes.select("node", F.col("first.id").alias("id"), "n", "a", "b"), "node")
    chunks = members.groupBy("component").agg(
        F.ceil(F.greatest(F.sum("n") / CHUNK_NGRAMS, F.count("n") / CHUNK_SETS)).alias("chunks"))
    placed = members.join(chunks, "component").select(
        "id", "node", "component", "a", "b", "chunks",
        F.pmod(F.xxhash64("node"), "chunks").alias("chunk"))

    def sets_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The sets that stand for their kind; other texts under the same id are left out."""
        for batch in batches:
            for row, texts, _ in text_blocks(batch, 1, 1 << 20, whole=True):
                sets = shingle_sets(texts, n)
                place = batch.slice(row, len(texts))
                own = [identity(s) == (a, b) for s, a, b in zip(sets, place["a"].to_pylist(), place["b"].to_pylist())]
                grams = pa.array([s.tobytes() for s in sets], pa.binary())
                yield pa.record_batch([place["node"], place["component"], place["chunks"], place["chunk"], grams],
                                      names=["node", "component", "chunks", "chunk", "grams"]).filter(pa.array(own))

    sets = docs.join(placed, "id").select("node", "text", "component", "chunks", "chunk", "a", "b").mapInArrow(
        sets_of, "node long, component long, chunks long, chunk long, grams binary")
    pairs = sets.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1))).select(
        "node", "component", F.least("chunk", "other").alias("low"), F.greatest("chunk", "other").alias("high"),
        "chunk", "grams")

    def link(key: tuple, group: pa.Table) -> pa.Table:
        nodes, chunk = group["node"].to_numpy(), group["chunk"].to_numpy()
        sets = [np.frombuffer(g, np.uint64) for g in group["grams"].to_pylist()]
        order = np.lexsort((nodes, chunk))
        own = [sets[i] for i in order if chunk[i] == key[1].as_py()]
        others = [sets[i] for i in order if chunk[i] != key[1].as_py()]
        nodes = nodes[order]
        if key[1] == key[2] or (own and others):
            labels = components_within(own, others or None, weights, percent)
        else:
            labels = np.arange(len(nodes))
        joined = labels != np.arange(len(nodes))
        return pa.table({"a": nodes[joined], "b": nodes[labels[joined]]})

    links = pairs.groupBy("component", "low", "high").applyInArrow(link, "a long, b long")
    linked = connected_components(links).join(classes.select("node", "first"), "node")
    leaders = linked.groupBy("component").agg(F.min("first").alias("leader"))
    linked = linked.join(leaders, "component").select("node", "leader")
    named = classes.select("a", "b", "n", "node", "first").join(linked, "node", "left").select(
        "a", "b", "n", F.coalesce("leader", "first").alias("leader"))
    return (described.select("id", "hashed", "n", "a", "b").join(named, ["a", "b", "n"], "left")
            .select("id", "hashed", "n", "leader"))


def link_near_copies(docs: DataFrame, n: int = 5, percent: int = 80, id_col: str = "doc_id",
                     text_col: str = "text") -> DataFrame:
    """The component of each document under links of near-equal n-gram sets.

    Two documents link when their sets of distinct word n-grams overlap in at least ``percent``
    of their union. Words are runs without white space, A-Z folded. Returns ``id_col`` (long),
    n_shingles and component_id, the least id reachable by links, one row for each row. A text of
    fewer than n words is one n-gram; a null or empty one has none and links with nothing.
    Different texts under one id do not link by it; a null id stays null and never names a
    component that has others. Other columns are not read. ``percent`` is from 1 to 100.
    """
    return find_leaders(docs, n, percent, id_col, text_col).select(
        F.col("id").alias(id_col), F.col("n").alias("n_shingles"), F.coalesce("leader.id", "id").alias("component_id"))


def drop_near_copies(docs: DataFrame, n: int = 5, percent: int = 80, id_col: str = "doc_id",
                     text_col: str = "text") -> DataFrame:
    """``docs`` with the document of least id of each component, all columns kept.

    Documents without an id, and those that link with nothing, stay. If a component
    has different texts under its least id, one of them stays; rows alike in id and text stay or go
    together.
    """
    found = find_leaders(docs, n, percent, id_col, text_col)
    gone = (found.where("id IS NOT NULL AND struct(id, hashed) <> leader")
            .select(F.col("id").alias("_gone"), F.col("hashed").alias("_hashed")).distinct())
    same = (docs[id_col].cast("long") == gone["_gone"]) & (F.xxhash64(docs[text_col]) == gone["_hashed"])
    return docs.join(gone, same, "left_anti")
