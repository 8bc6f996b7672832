"""Exact deduplication of documents by lists of content-defined chunks, in SQL functions alone."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aircast.sources.sinks import stage

# A text is common if over one in so many rows hold it, so there are fewer common texts than that.
COMMON = 1000
# Rows of common texts are dealt over so many keys.
SPREAD = 1 << 16
# A chunk ends at the first sentence or line end after its first 1024 characters, or after 8192.
CHUNK = r"(?s).{1024,8191}?[.!?\n]|.{1,8192}"


def chunk_id(chunk: Column) -> Column:
    """Identifier of 128 bits."""
    return F.struct(F.xxhash64(chunk).alias("a"), F.xxhash64(F.lit(1), chunk).alias("b"))


def recipes(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Each row's id, chunks, and recipe: the ordered identifiers of its chunks."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    chunks = docs.select(F.col(id_col), text.alias("text"),
                         F.regexp_extract_all(text, F.lit(CHUNK), F.lit(0)).alias("chunks"))
    return chunks.withColumn("recipe", F.transform("chunks", chunk_id))


def ambiguous_chunks(listed: DataFrame) -> DataFrame:
    """Identifiers that stand for different chunks: one row, how many there are.

    Each distinct chunk is moved once, however many documents hold it.
    """
    distinct = listed.select(F.explode("chunks").alias("chunk")).withColumn("id", chunk_id(F.col("chunk"))).distinct()
    return distinct.groupBy("id").count().agg(F.count_if(F.col("count") > 1))


def find_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """For each row, which of the rows with an identical text stays: the one of largest id.

    Returns ``id_col``, keep_id, group_size (rows), kept and text_sha256, one row for each row.
    Texts are equal when their recipes are; the job fails if an identifier stood for two chunks.
    A null text counts as empty. Rows that repeat both id and text are marked alike, null ids lose
    to others, and other columns are not read.
    """
    listed = recipes(docs, id_col, text_col)
    rows = listed.select(F.col(id_col).alias("id"), "recipe", F.sha2("text", 256).alias("text_sha256"))
    groups = stage(rows.groupBy("recipe").agg(F.max("id").alias("keep_id"), F.count(F.lit(1)).alias("group_size")),
                   "copy-groups")
    total = groups.agg(F.sum("group_size")).first()[0] or 0
    # Rows of common texts find their group in a broadcast; in the join of the others they match
    # nothing, and their keys spread them over all tasks.
    common = groups.where(F.col("group_size") * COMMON > total).select(
        "recipe", F.struct("keep_id", "group_size").alias("common"))
    dealt = F.xxhash64("id", F.spark_partition_id()).bitwiseAND(SPREAD - 1) + 1
    rows = rows.join(F.broadcast(common), "recipe", "left").withColumn(
        "part", F.when(F.col("common").isNull(), F.lit(0).cast("long")).otherwise(dealt))
    rest = groups.select("recipe", F.lit(0).cast("long").alias("part"), F.struct("keep_id", "group_size").alias("rest"))
    ambiguous = F.when(ambiguous_chunks(listed).scalar() > 0, F.raise_error(F.lit("a chunk identifier is ambiguous")))
    group = F.coalesce("common", "rest")
    return rows.join(rest, ["recipe", "part"], "left").where(ambiguous.cast("boolean").isNull()).select(
        F.col("id").alias(id_col), group["keep_id"].alias("keep_id"), group["group_size"].alias("group_size"),
        F.col("id").eqNullSafe(group["keep_id"]).alias("kept"), "text_sha256")


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row for each distinct text, all columns kept."""
    stay = find_copies(docs, id_col, text_col).where("kept").select(
        F.col(id_col).alias("_stays"), F.col("text_sha256").alias("_sha256")).distinct()
    hashed = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"), docs[id_col].alias("id"),
                         F.sha2(F.coalesce(docs[text_col], F.lit("")), 256).alias("sha256"))
    same = F.col("id").eqNullSafe(F.col("_stays")) & (F.col("sha256") == F.col("_sha256"))
    return hashed.join(stay, same, "left_semi").dropDuplicates(["id", "sha256"]).select("row.*")
