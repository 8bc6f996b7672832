"""Shards of bounded size by extendible hashing."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

BITS = 62
# Sizes are first taken for buckets so many bits finer than shards of equal size would need.
SPARE_BITS = 8


def prefix(depth: Column) -> Column:
    """The first ``depth`` bits of the column ``hashed``."""
    return F.call_function("shiftright", F.col("hashed"), (F.lit(BITS) - depth).cast("int"))


def split_depths(buckets: DataFrame, coarsest: int, finest: int, limit: int) -> DataFrame:
    """How many bits each bucket's shard needs, from ``coarsest`` up to ``finest`` + 1.

    ``buckets`` has hashed, n_bytes, and its least and greatest hash. A prefix is split on the
    next bit while its bytes exceed ``limit`` and it holds more than one hash.
    """
    levels = buckets.select("*", F.explode(F.sequence(F.lit(coarsest), F.lit(finest))).alias("bits"))
    levels = levels.withColumn("prefix", prefix(F.col("bits")))
    crowded = (levels.groupBy("bits", "prefix")
               .agg(F.sum("n_bytes").alias("total"), F.min("least").alias("least"), F.max("greatest").alias("greatest"))
               .where((F.col("total") > limit) & (F.col("least") < F.col("greatest"))).select("bits", "prefix"))
    return levels.join(crowded, ["bits", "prefix"]).groupBy("hashed").agg((F.max("bits") + 1).alias("depth"))


def assign_shards(docs: DataFrame, limit: int = 256 << 20, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Give each row the shard that its hash leads to, no shard holding over ``limit`` bytes.

    Shards are named by the leading bits of the rows' hashes. All start as one; only those over
    the limit split, on one more bit at a time. Returns row (all columns of ``docs``), n_bytes,
    depth and shard. The hash covers id and text, so rows of one id still spread; only rows
    alike in both, or a single larger text, can fill a shard beyond the limit. A null text has no
    bytes.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"),
                       F.octet_length(text).cast("long").alias("n_bytes"),
                       F.xxhash64(id_col, text).bitwiseAND((1 << BITS) - 1).alias("hashed"))
    total = rows.agg(F.sum("n_bytes")).first()[0] or 0
    fine = min(BITS - 1, max(0, math.ceil(math.log2(max(1, total / limit)))) + SPARE_BITS)
    at = prefix(F.lit(fine))
    least, greatest = F.min("hashed").alias("least"), F.max("hashed").alias("greatest")
    buckets = (rows.groupBy(at.alias("bucket")).agg(F.sum("n_bytes").alias("n_bytes"), least, greatest)
               .withColumn("hashed", F.col("least")))
    depths = split_depths(buckets, 0, fine, limit).select(at.alias("bucket"), F.col("depth").alias("coarse"))
    # Texts so large that even a fine bucket exceeds the limit are told apart by their own hashes.
    large = depths.where(F.col("coarse") > fine).select("bucket")
    single = (rows.withColumn("bucket", at).join(large, "bucket", "left_semi").groupBy("hashed")
              .agg(F.sum("n_bytes").alias("n_bytes"))
              .withColumns({"least": F.col("hashed"), "greatest": F.col("hashed")}))
    deep = split_depths(single, fine, BITS, limit)
    depth = F.coalesce("depth", "coarse", F.lit(0))
    # Both tables are small, some hundred rows a shard, and the texts need not move to meet them.
    return (rows.withColumn("bucket", at).join(F.broadcast(depths), "bucket", "left")
            .join(F.broadcast(deep), "hashed", "left")
            .select("row", "n_bytes", depth.alias("depth"),
                    F.substring(F.lpad(F.bin("hashed"), BITS, "0"), F.lit(1), depth).alias("shard")))


def write_shards(docs: DataFrame, folder: str, limit: int = 256 << 20, id_col: str = "doc_id",
                 text_col: str = "text") -> None:
    """Write all columns of ``docs`` to a new Parquet ``folder``, one sub-folder a shard."""
    shards = assign_shards(docs, limit, id_col, text_col).select("row.*", F.concat(F.lit("b"), "shard").alias("_shard"))
    shards.repartition("_shard").write.partitionBy("_shard").parquet(folder)


def read_shards(spark: SparkSession, folder: str, schema: StructType, text_col: str = "text") -> DataFrame:
    """Rows of the shards in ``folder``, written from a table of ``schema``, with n_bytes, depth and shard."""
    files = spark.read.schema(StructType([*schema.fields, StructField("_shard", StringType())])).parquet(folder)
    shard = F.expr("substring(_shard, 2)")
    n_bytes = F.octet_length(F.coalesce(F.col(text_col), F.lit(""))).cast("long")
    return files.select(*[files[c] for c in schema.names], n_bytes.alias("n_bytes"),
                        F.length(shard).alias("depth"), shard.alias("shard"))
