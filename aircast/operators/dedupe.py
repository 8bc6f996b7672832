"""Keep one row per key by an explicit order, as aggregates.

Both helpers are ``min``/``max`` over a struct whose leading fields are the order.
``latest_wins`` combines rows in the tasks that read them, so a key holding a large share
of all rows is reduced there; ``first_wins`` serves keys that hardly repeat and deals rows first.
Struct comparison is field by field with NULL lowest, which gives "NULL first".
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def dealt_parts(spark: SparkSession) -> int:
    """Shuffle partitions, but no more than Spark writes row by row: beyond that, a task keeps
    all its rows in memory until they are sorted by partition."""
    unsorted = spark.sparkContext.getConf().get("spark.shuffle.sort.bypassMergeThreshold", "200")
    return max(1, min(int(spark.conf.get("spark.sql.shuffle.partitions")), int(unsorted)))


def first_wins(df: DataFrame, keys: Sequence[str], order: Sequence[str],
               values: Sequence[str]) -> DataFrame:
    """One row per key: the smallest by ``order`` (ascending), carrying ``values``.

    Rows are dealt by key before they are sorted and compared. Nearly every row has a key of its
    own, so combining them in the tasks that read the files would hold whole files in memory."""
    packed = F.min(F.struct(*[F.col(c) for c in [*order, *values]])).alias("_w")
    return (df.repartition(dealt_parts(df.sparkSession), *keys).groupBy(*keys).agg(packed)
            .select(*keys, *[F.col("_w")[c].alias(c) for c in [*order, *values]]))


def latest_wins(df: DataFrame, keys: Sequence[str], latest: Sequence[str],
                tie_break: Sequence[str]) -> DataFrame:
    """One row per key: greatest ``latest`` (descending), then smallest ``tie_break``
    (ascending, NULL first). Identical rows collapse to one."""
    inner = F.min(F.struct(*[F.col(c) for c in tie_break])).alias("_t")
    step = df.groupBy(*keys, *latest).agg(inner)
    outer = F.max(F.struct(*[F.col(c) for c in latest], F.col("_t"))).alias("_w")
    return (step.groupBy(*keys).agg(outer)
            .select(*keys, *[F.col("_w")[c].alias(c) for c in latest],
                    *[F.col("_w")["_t"][c].alias(c) for c in tie_break]))
