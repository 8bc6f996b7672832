"""Resampling, mixing and the manifest against plain versions, on small made-up rows with odd cases."""

import random
import zlib
from collections import Counter, defaultdict

import pytest
from plain_manifests import drawn, leaf, manifest, n_words, targets
from pyspark.sql import functions as F

from aircast.llm import merkle, mixing, queries, ranking, resampling
from aircast.session import new_run_dir


def made_up_rows(n=900):
    """Null and repeated ids, null sources, one source with a third of all rows, copies, empty texts."""
    rng = random.Random(11)
    words = ["".join(rng.choices("abcXYZ019é日", k=rng.randint(1, 6))) for _ in range(300)]
    write = lambda k: "".join(w + rng.choice([" ", "  ", "\n", ", ", "-"]) for w in rng.choices(words, k=k))
    rows = [(i, write(rng.choice([0, 3, 19, 20, 21, 60])), rng.choice(["a", "b", "é", "Z", None]) if i % 3 else "hot")
            for i in range(n)]
    return rows + [(n, None, None), (n + 1, "", "empty"), (n + 2, write(20_000), "long"), rows[5], rows[5],
                   (None, rows[8][1], "a"), (None, None, "a"), (None, "one", None)]


ROWS = made_up_rows()
TARGET = [ROWS[1][1], ROWS[8][1], None, ""]


@pytest.fixture(scope="module", params=["rows", "empty"])
def case(request, spark):
    """Rows, and a table with extra columns whose names clash with those of results."""
    rows = ROWS if request.param == "rows" else []
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows],
                                 "doc_id long, text string, source string, rank int, target string")
    return rows, docs.repartition(5).checkpoint()


def same(found, expected):
    assert Counter(map(tuple, found.collect())) == Counter(expected)


@pytest.mark.parametrize("longest", [1, 3])
def test_resampling(spark, case, longest):
    rows, docs = case
    target = spark.createDataFrame([(t,) for t in TARGET], "text string")
    found = resampling.resample(docs, target, 10, longest=longest)
    same(found, drawn([r[:2] for r in rows], TARGET, 10, longest=longest))


def test_places_in_groups(spark, case):
    rows, docs = case
    placed = ranking.place_rows(docs.select("source", "doc_id"), ["source", "doc_id"], within=1, ranges=7)
    groups = defaultdict(list)
    for i, _, source in rows:
        groups[source].append(i)
    order = sorted(groups, key=lambda g: (g is not None, g))
    same(placed, [(g, i, place, len(groups[g]), number) for number, g in enumerate(order)
                  for place, i in enumerate(sorted(groups[g], key=lambda i: (i is not None, i or 0)))])


@pytest.mark.parametrize("block", [7, 4096])
def test_mix_meets_its_targets(case, block):
    rows, docs = case
    mixed, taken = mixing.mix_sources(docs, [5, 2, 1], 150, block=block)
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += n_words(text)
    expected = targets(sizes, [5, 2, 1], 150, 2) if rows else {}
    found = taken.collect()
    same(taken.select("doc_id", "size", "source_size"), [(i, n_words(t), sizes[s]) for i, t, s in rows])
    assert all(0 <= r.taken <= 2 * r.size for r in found)
    by_target = Counter()
    for r in found:
        by_target[round(r.target, 6)] += r.taken
    wanted = Counter()
    for words in expected.values():
        wanted[round(words, 6)] += round(words)
    assert by_target == wanted
    # Pieces lie inside their documents, fill no slot twice, and are what the summary counts.
    pieces = mixed.collect()
    assert sum(p.n_words for p in pieces) == sum(r.taken for r in found)
    assert all(p.first_word >= 0 and p.n_words > 0 for p in pieces)
    slots = Counter()
    for p in pieces:
        slots[p.slot] += p.n_words
    assert all(n <= block for n in slots.values())
    same(mixing.mix_sources(docs.repartition(2), [5, 2, 1], 150, block=block)[0], map(tuple, pieces))


def test_every_stretch_of_the_mix_has_the_same_shares(spark):
    sources = spark.createDataFrame([("a", 60_000, 0, 60_000.0), ("b", 30_000, 1, 30_000.0), ("c", 10_000, 2, 10_000.0)],
                                    "source string, source_size long, source_number long, target double")
    slots = {r.slot: r.source_number for r in mixing.schedule(sources, 100).collect()}
    assert sorted(slots) == list(range(1000))
    for start in range(0, 1000, 100):
        shares = Counter(slots[i] for i in range(start, start + 100))
        assert all(abs(shares[s] - n) <= 3 for s, n in enumerate((60, 30, 10)))


@pytest.mark.parametrize("height", [1, 3])
def test_manifest(case, height):
    rows, docs = case
    leaves = docs.select("doc_id", "source", merkle.row_digest([F.col("doc_id"), F.col("text")]).alias("leaf"))
    found = merkle.manifest(leaves, "doc_id", "source", "leaf", height)
    expected = manifest([(i, s, leaf(i, t)) for i, t, s in rows]) if rows else []
    got = [(r.doc_id, r.leaf, r.subroot, r.root, tuple(map(tuple, r.proof))) for r in found.collect()]
    assert Counter(got) == Counter((*r[:4], tuple(r[4])) for r in expected)
    assert found.where(merkle.folded(F.col("leaf"), F.col("proof")) != F.col("root")).isEmpty()


def test_changed_rows_fail_the_manifest(spark):
    folder = new_run_dir(spark, "manifest-test")
    rows = [(i, f"Text {i}" if i % 2 else f"text {i}", "en", f"s{i % 3}", 6) for i in range(50)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(
        f"{folder}/documents.parquet")
    same(queries.verify_documents(spark, folder).select("doc_id", "verified"),
         [(i, not (i % 2 and zlib.crc32(str(i).encode()) % 5 == 0)) for i, *_ in rows])
