"""Every operator against its plain version, on small made-up rows with odd cases."""

import random

import pytest
from plain_versions import (byte_bpe, check_packing, copies, measures, records, repeats, similar, token_counts,
                            urls)
from pyspark.sql import functions as F

from aircast.llm import bpe, exact_dedup, ngram_join, packing, quality, sharding, token_counts as counting, url_rules
from aircast.llm import queries, records as record_files
from aircast.llm import repeats as passages
from aircast.llm.encoding import BYTE_LEVEL_PATTERN, tokenizer_spec
from aircast.session import new_run_dir

RULES = [("allow", "com/"), ("block", "example.com/en/"), ("allow", "www.example.com/en/"), ("block", "net/es/")]


def made_up_texts():
    """Nulls, empty and long texts, exact and near copies, shared passages and odd characters."""
    rng = random.Random(7)
    words = ["".join(rng.choices("abcdeéßñ", k=rng.randint(1, 9))) for _ in range(400)]
    write = lambda n: " ".join(rng.choices(words, k=n))
    passage, near = write(60), write(300).split(" ")
    texts = [None, "", " ", None, "one", "One", "a  b \n c", "x\n y\n  z", "<|endoftext|> and <|endoftext|>b", "日本 語 \t fin",
             "a" * 900, "ab" * 500, write(3000), passage, passage, f"{write(20)} {passage} {write(20)}",
             f"{write(90)}\n{passage}\n{write(9)}", "line one\nline one\n\n" * 9, "### $$$ %%% " * 30]
    for i in range(8):
        copy = list(near)
        for at in rng.sample(range(300), i):
            copy[at] = "changed"
        texts.append(" ".join(copy))
    return list(enumerate(texts + [write(rng.randint(40, 200)) for _ in range(20)]))


ROWS = made_up_texts()


@pytest.fixture(scope="module", params=["rows", "empty"])
def case(request, spark):
    """Rows, and a table with extra columns whose names clash with those of results."""
    rows = ROWS if request.param == "rows" else []
    table = spark.createDataFrame([(i, t, None, "x") for i, t in rows],
                                  "doc_id long, text string, n_tokens int, kept string")
    return rows, table.repartition(3).checkpoint()


def same(found, expected):
    assert sorted(map(tuple, found.collect()), key=repr) == sorted(expected, key=repr)


def test_token_counts_with_texts_cut_in_blocks(case):
    rows, docs = case
    same(counting.count_tokens(docs, tokenizer_spec("byte_bpe_50k.json"), block_bytes=2000), token_counts(rows))


def test_packing_keeps_every_id(case):
    rows, docs = case
    packed = packing.pack_documents(docs, tokenizer_spec("word_bpe_49k.json"), 2, capacity=256)
    pieces = packed.select("doc_id", "start", "length", F.crc32("ids"), "doc_tokens", "sequence_id", "offset").collect()
    if rows:
        assert check_packing(rows, pieces, "word_bpe_49k.json", 2, 256) > 0.9
    else:
        assert pieces == []


def test_repeated_passages(case):
    rows, docs = case
    cut = passages.remove_repeats(docs, ["doc_id", "kept"])
    same(cut.select("row.doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"), repeats(rows))


def test_rows_of_one_text_are_not_repeats_of_each_other(spark):
    docs = spark.createDataFrame(ROWS * 2, "doc_id long, text string").repartition(3)
    cut = passages.remove_repeats(docs, ["doc_id"])
    same(cut.select("row.doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"), repeats(ROWS) * 2)


def test_thousands_of_texts_without_an_id_or_with_the_same(spark):
    clean = [" ".join(f"{n}x{i}" for i in range(k)) for n in range(1500) for k in (2, 40)]
    passage = " ".join(f"again{i}" for i in range(30))
    rows = [(n % 2 or None, text) for n, text in enumerate(clean)] + [(7, f"{passage} one"), (8, f"two {passage}")]
    cut = passages.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string").repartition(3), ["doc_id"])
    assert {(r.row.doc_id, r.n_removed) for r in cut.where("n_removed > 0").collect()} == {(8, len(passage))}
    assert cut.count() == len(rows)


def test_long_repeated_passages(spark):
    docs = spark.createDataFrame(ROWS, "doc_id long, text string").repartition(3)
    cut = passages.remove_repeats(docs, ["doc_id"], length=700)
    same(cut.select("row.doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"), repeats(ROWS, 700))
    with pytest.raises(ValueError, match="length"):
        passages.remove_repeats(docs, ["doc_id"], length=1 << 17)


def test_shards_fit_their_limit(case):
    rows, docs = case
    found = sharding.assign_shards(docs, limit=6000).select("row.doc_id", "n_bytes", "depth", "shard").collect()
    assert sorted(r[0] for r in found) == [i for i, _ in rows]
    for shard in {r.shard for r in found}:
        inside = [r for r in found if r.shard == shard]
        assert sum(r.n_bytes for r in inside) <= 6000 or len(inside) == 1
        assert not any(r.shard.startswith(shard) and r.shard != shard for r in found)


def test_shards_are_written_and_read(spark, case):
    rows, docs = case
    folder = new_run_dir(spark, "shard-test")
    sharding.write_shards(docs, f"{folder}/shards", limit=6000)
    read = sharding.read_shards(spark, f"{folder}/shards", docs.schema)
    same(read.select("doc_id", "text"), rows)
    same(read.select("doc_id", "n_bytes", "depth", "shard"),
         map(tuple, sharding.assign_shards(docs, limit=6000).select("row.doc_id", "n_bytes", "depth", "shard").collect()))
    docs.write.parquet(f"{folder}/documents.parquet")
    listed = queries.shard_documents(spark, folder)
    assert listed.count() == len(rows)
    assert all("/_shard=b" in name for name in listed.inputFiles())


def test_records_round_trip_and_shuffled_reads(spark, case):
    rows, docs = case
    folder = new_run_dir(spark, "record-test")
    record_files.write_records(docs, folder, tokenizer_spec("byte_bpe_50k.json"), 0)
    read = record_files.read_records(spark, folder)
    same(read.select("doc_id", "start", "n_tokens", F.crc32("ids")), records(rows))
    index = spark.read.parquet(f"{folder}/index").orderBy(F.rand(3))
    shuffled = record_files.fetch_records(index, folder).select("doc_id", "n_tokens", F.crc32("ids"))
    same(shuffled, [(i, n, c) for i, _, n, c in records(rows)])


def test_exact_copies(case):
    rows, docs = case
    same(exact_dedup.find_copies(docs), copies(rows))


@pytest.mark.parametrize("common", [1000, 4])
def test_a_third_of_all_rows_are_copies(spark, monkeypatch, common):
    monkeypatch.setattr(exact_dedup, "COMMON", common)
    rows = [(i, ("same " * 500, None, f"text {i}", f"pair {i // 6}", "")[i % 5 if i % 3 else 0]) for i in range(300)]
    rows += rows[:4] + [(None, "text 2"), (None, "alone")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    same(exact_dedup.find_copies(docs), copies(rows))
    assert exact_dedup.find_copies(docs.limit(0)).count() == 0


def test_an_ambiguous_chunk_identifier_stops_the_job(spark, monkeypatch):
    monkeypatch.setattr(exact_dedup, "chunk_id", lambda chunk: F.struct(F.length(chunk).alias("a"), F.lit(1).alias("b")))
    docs = spark.createDataFrame([(1, "one"), (2, "two")], "doc_id long, text string")
    with pytest.raises(Exception, match="ambiguous"):
        exact_dedup.find_copies(docs).select("keep_id").collect()


def test_byte_bpe_round_trip(case):
    rows, docs = case
    ranks = bpe.rank_table("byte_bpe_50k.tiktoken")
    decoded = bpe.decode_corpus(bpe.encode_corpus(docs, ranks, buckets=3, block_bytes=4000), ranks)
    same(decoded.select("doc_id", F.size("ids"), F.sha2(F.array_join("ids", " "), 256), F.sha2("decoded", 256)),
         byte_bpe(rows, ranks, BYTE_LEVEL_PATTERN))


@pytest.mark.parametrize("n,percent", [(3, 90), (5, 80)])
def test_near_copies(case, n, percent):
    rows, docs = case
    same(ngram_join.link_near_copies(docs, n, percent), similar(rows, n, percent))


def test_near_copies_of_very_different_length(spark):
    words = [f"word{i}" for i in range(300)]
    rows = [(1, " ".join(words[:100])), (2, " ".join(words)), (3, " ".join(words[200:250]))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    same(ngram_join.link_near_copies(docs, 3, 30), similar(rows, 3, 30))
    with pytest.raises(ValueError, match="percent"):
        ngram_join.link_near_copies(docs, 3, 0)


def test_different_texts_under_one_id(spark):
    text = lambda name: " ".join(f"{name}{i}" for i in range(100))
    near = lambda name: f"{text(name)} end"
    rows = [(1, text("a")), (2, near("a")), (2, text("b")), (3, near("b")), (4, text("c")), (4, near("c")), (5, text("d"))]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    same(ngram_join.link_near_copies(docs), similar(rows, 5, 80))
    kept = [tuple(r) for r in ngram_join.drop_near_copies(docs).collect()]
    assert {(1, text("a")), (2, text("b")), (5, text("d"))} < set(kept)
    assert sorted(i for i, _ in kept) == [1, 2, 4, 5]

    rows = [(1, "one"), (2, "one"), (1, "two"), (3, None), (3, ""), (None, "two"), (None, "four")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    kept = [(i, t or "") for i, t in exact_dedup.drop_copies(docs).collect()]
    assert sorted(kept, key=repr) == sorted([(2, "one"), (1, "two"), (3, ""), (None, "four")], key=repr)


def test_quality_measures(case):
    rows, docs = case
    found = quality.judge(docs)
    same(found.select("row.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                      quality.base_failed()), measures(rows))


@pytest.mark.parametrize("row_rules", [0, 256])
def test_url_rules(spark, monkeypatch, row_rules):
    monkeypatch.setattr(url_rules, "ROW_RULES", row_rules)
    pages = list(enumerate([None, "", "no scheme.com/", "http://example.com", "HTTP://A.Example.COM/en/x?q#f", "http://www.example.com/en/",
                            "ftp://b.net/es/1#/es/", "http://notexample.com/en/", "http://b.net/ES/", "http://b.net/es", "http://b.net/es/"]))
    table = spark.createDataFrame([(i, u, "h") for i, u in pages], "page_id long, url string, host string")
    same(url_rules.judge_urls(table, RULES), urls(pages, RULES))
    again = pages[:6] * 3 + [(None, pages[5][1])]
    repeated = spark.createDataFrame([(i, u, "h") for i, u in again], "page_id long, url string, host string")
    same(url_rules.judge_urls(repeated, RULES), urls(again, RULES))
    assert url_rules.judge_urls(table.limit(0), RULES).count() == 0
