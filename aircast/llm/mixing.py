"""A training mix that takes a set share of words from each source, in SQL functions alone.

Each source's documents are shuffled and laid end to end, and the line is cut into blocks of
equal length. A golden-ratio sequence deals the slots of the mix to the sources, so that every
stretch of it has nearly the same shares; the slots of a source take its blocks in turn.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aircast.sources.sinks import stage

WORD = r"[^\x20\x09-\x0D]++"
# Rows summed up in one task; results do not depend on it.
PART_ROWS = 100_000
HASHES = 1 << 62


def source_targets(sizes: DataFrame, weights: list[int], percent: int, most: int) -> DataFrame:
    """Words to take from each source: ``percent`` of all words, shared by weight.

    ``sizes`` has source and source_size. The sources, in order and null last, get ``weights``
    in turn. No target exceeds ``most`` times its source; what is over goes to the others by
    weight. Adds source_number and target. The sources are numbered and compared in one task,
    one row each.
    """
    number = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    turn = F.element_at(F.array(*map(F.lit, weights)), (number % len(weights) + 1).cast("int"))
    limited = sizes.select("*", number.cast("long").alias("source_number"), turn.alias("weight"),
                           (F.col("source_size") * most).alias("limit"))
    # Sources reach their limits in this order. The level, in words for each unit of weight, is
    # the highest that results when the sources before any one are held at their limits.
    rising = Window.orderBy(F.col("limit") / F.col("weight"), "source_number")
    everything = Window.partitionBy(F.lit(0))
    held = F.sum("limit").over(rising) - F.col("limit")
    others = F.sum("weight").over(everything) - F.sum("weight").over(rising) + F.col("weight")
    level = (F.sum("source_size").over(everything) * percent / 100 - held) / others
    return (limited.withColumn("level", level)
            .withColumn("target", F.least(F.col("limit").cast("double"),
                                          F.col("weight") * F.max("level").over(everything)))
            .select("source", "source_size", "source_number", "target"))


def with_starts(rows: DataFrame, line: str, part: Column, order: list[str], size: Column) -> DataFrame:
    """Add start: the sum of ``size`` over the rows before, in each ``line``.

    ``part`` must rise with ``order``. Each part is summed on its own and the sums of whole
    parts are added, so that no line passes through one task.
    """
    rows = rows.select("*", part.alias("_part"), size.cast("long").alias("_size"))
    sums = rows.groupBy(line, "_part").agg(F.sum("_size").alias("_sum"))
    before = F.sum("_sum").over(Window.partitionBy(line).orderBy("_part")) - F.col("_sum")
    sums = sums.select(F.col(line).alias("_line"), F.col("_part").alias("_p"), before.alias("_before"))
    inner = F.sum("_size").over(Window.partitionBy(line, "_part").orderBy(*order)
                                .rowsBetween(Window.unboundedPreceding, 0)) - F.col("_size")
    return (rows.withColumn("_inner", inner)
            .join(sums, F.col(line).eqNullSafe(F.col("_line")) & (F.col("_part") == F.col("_p")))
            .withColumn("start", F.col("_before") + F.col("_inner"))
            .drop("_part", "_size", "_inner", "_line", "_p", "_before"))


def lay_out(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """Shuffle each source's documents and lay them end to end, by a hash of id and text.

    Columns id, source, size (words; none for a null text), start and hash, one row each.
    """
    sized = stage(docs.select(
        F.col(id_col).alias("id"), F.col(source_col).alias("source"),
        F.regexp_count(F.coalesce(F.col(text_col), F.lit("")), F.lit(WORD)).cast("long").alias("size"),
        F.shiftrightunsigned(F.xxhash64(id_col, text_col), 2).alias("hash")), "sizes")
    parts = sized.count() // PART_ROWS + 1
    part = F.expr(f"hash div {HASHES // parts + 1}")
    return stage(with_starts(sized, "source", part, ["hash", "id", "size"], F.col("size")), "lines")


def golden_step(n: int) -> int:
    """The number nearest below n over the golden ratio that has no divisor in common with n."""
    step = max(1, int(n * (math.sqrt(5) - 1) / 2))
    while math.gcd(step, n) > 1:
        step -= 1
    return step


def schedule(sources: DataFrame, block: int) -> DataFrame:
    """The slots of the mix: slot, source_number, number (of the block), turn and until.

    Multiples of the golden ratio, taken over all slots, fall into the sources' shares; a
    source's slots take its blocks in order and begin again after the last. ``until`` is where
    in the source's line a slot ends; the last slot of a source stops at its target.
    """
    words, size = F.round("target").cast("long"), F.col("source_size")
    blocks = F.ceil(size / block)
    needed = F.expr("words div source_size") * blocks + F.ceil(F.expr("words % source_size") / block)
    shares = sources.where(size > 0).withColumn("words", words).select(
        "source_number", "words", "source_size", blocks.alias("blocks"), needed.alias("slots"))
    shares = stage(shares.withColumn("first", F.sum("slots").over(Window.orderBy("source_number")) - F.col("slots"))
                   .where("slots > 0"), "shares")
    n, n_sources = shares.agg(F.coalesce(F.sum("slots"), F.lit(0)), F.count(F.lit(1))).first()
    # Shares are found by the cell that a point lies in; all cells hold as many points.
    cell = n // max(n_sources, 1) + 1
    cells = shares.withColumn("cell", F.explode(F.sequence(
        F.expr(f"first div {cell}"), F.expr(f"(first + slots - 1) div {cell}"))))
    point = (F.col("id").cast("decimal(19,0)") * F.lit(golden_step(n) if n else 1).cast("decimal(19,0)")
             % F.lit(max(n, 1)).cast("decimal(19,0)")).cast("long")
    slots = (shares.sparkSession.range(n).select(F.col("id").alias("slot"), point.alias("point"))
             .withColumn("cell", F.expr(f"point div {cell}")).join(cells, "cell")
             .where("point >= first AND point < first + slots"))
    ranked = with_starts(slots, "source_number", F.expr(f"slot div {PART_ROWS}"), ["slot"], F.lit(1))
    return (ranked.withColumn("turn", F.expr("start div blocks")).withColumn("number", F.expr("start % blocks"))
            .withColumn("until", F.least((F.col("number") + 1) * block, "source_size",
                                         F.col("words") - F.col("turn") * F.col("source_size")))
            .select("slot", "source_number", "number", "turn", "until"))


def mix(laid: DataFrame, targets: DataFrame, block: int) -> DataFrame:
    """What stands in each slot: slot, turn, id, source_number, start (of the document in its
    source's line), first_word (of the document) and n_words, one row for each piece of a document.
    """
    placed = laid.where("size > 0").join(targets.select(F.col("source").alias("_source"), "source_number"),
                                         F.col("source").eqNullSafe(F.col("_source")))
    pieces = placed.select("id", "source_number", "start", "size", F.explode(F.sequence(
        F.expr(f"start div {block}"), F.expr(f"(start + size - 1) div {block}"))).alias("number"))
    pieces = pieces.withColumn("begin", F.greatest("start", F.col("number") * block))
    end = F.least(F.col("start") + F.col("size"), "until")
    return schedule(targets, block).join(pieces, ["source_number", "number"]).where("begin < until").select(
        "slot", "turn", "id", "source_number", "start", (F.col("begin") - F.col("start")).alias("first_word"),
        (end - F.col("begin")).alias("n_words"))


def mix_sources(docs: DataFrame, weights: list[int], percent: int, most: int = 2, block: int = 4096,
                id_col: str = "doc_id", text_col: str = "text",
                source_col: str = "source") -> tuple[DataFrame, DataFrame]:
    """(the mix, what it takes of each document).

    The mix has ``percent`` of all words in slots of ``block`` words; see ``source_targets`` for
    the shares and ``mix`` for its columns. The second frame has ``id_col``, size, source_size,
    target and taken (words, repeats counted) for every row. No document is taken more than
    ``most`` times. A null text has no words and is never taken; null sources form a source of
    their own; repeated rows count one by one; other columns are not read. Equal inputs give
    equal mixes, however they are partitioned.
    """
    laid = lay_out(docs, id_col, text_col, source_col)
    targets = stage(source_targets(laid.groupBy("source").agg(F.sum("size").alias("source_size")),
                                   weights, percent, most), "targets")
    mixed = stage(mix(laid, targets, block), "mix")
    taken = mixed.groupBy("source_number", "start").agg(F.sum("n_words").alias("_taken")).select(
        F.col("source_number").alias("_number"), F.col("start").alias("_start"), "_taken")
    rows = laid.join(targets.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source")))
    worded = rows.where("size > 0").join(
        taken, (F.col("source_number") == F.col("_number")) & (F.col("start") == F.col("_start")), "left")
    columns = [F.col("id").alias(id_col), "size", "source_size", "target"]
    return mixed, worded.select(*columns, F.coalesce("_taken", F.lit(0)).alias("taken")).unionByName(
        rows.where("size = 0").select(*columns, F.lit(0).cast("long").alias("taken")))
