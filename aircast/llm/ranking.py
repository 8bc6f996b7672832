"""Exact places of rows in a global order, by parallel sorting with regular samples."""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aircast.sources.sinks import stage

# Regular samples taken for each range; a range then holds few more rows than its share.
SAMPLES = 64


def sort_keys(columns: Sequence[list]) -> list[tuple]:
    """One tuple a row that sorts as Spark does: nulls first, text by its UTF-8 bytes."""
    return list(zip(*[[(v is not None, v) for v in column] for column in columns]))


def splitters(rows: DataFrame, order: Sequence[str], ranges: int) -> list[tuple]:
    """``ranges - 1`` keys that cut the order into ranges of about equal size.

    Every partition is sorted where it lies and gives each ``step``-th row. The driver receives
    some ``SAMPLES`` keys for each range, however many rows there are.
    """
    step = rows.count() // (SAMPLES * ranges) + 1
    place = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))
    runs = rows.select(*order).sortWithinPartitions(*order).withColumn("_at", place)
    samples = runs.where(F.col("_at") % step == step // 2).select(*order).collect()
    keys = sorted(sort_keys(list(zip(*samples)))) if samples else []
    return [keys[len(keys) * i // ranges] for i in range(1, ranges)] if keys else []


def place_rows(rows: DataFrame, order: Sequence[str], within: int = 0, ranges: int | None = None) -> DataFrame:
    """``rows`` with the place of each in the ascending order of the columns ``order``.

    The first ``within`` of these columns form groups, and places count from 0 in each. Adds
    place, group_rows (rows of the group) and group_number (groups before it), all long. Nulls
    come first; rows equal in all of ``order`` get neighbouring places. ``rows`` should be a
    written table, since it is read three times. No group needs to fit in one task.
    """
    ranges = ranges or int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cuts, names = splitters(rows, order, ranges), list(order)

    def exchange(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = sort_keys([batch.column(c).to_pylist() for c in names])
            segments = pa.array([bisect_right(cuts, key) for key in keys], pa.int32())
            yield pa.RecordBatch.from_arrays([*batch.columns, segments], [*batch.schema.names, "_segment"])

    schema = T.StructType([*rows.schema.fields, T.StructField("_segment", T.IntegerType())])
    groups = names[:within]
    merged = Window.partitionBy("_segment", *groups).orderBy(*names[within:])
    local = stage(rows.mapInArrow(exchange, schema).repartitionById(ranges, "_segment")
                  .withColumn("_local", F.row_number().over(merged) - 1), "sorted-ranges")
    # One row for each range and group in it.
    counts = local.groupBy("_segment", *groups).agg(F.count(F.lit(1)).alias("_n"))
    whole = Window.partitionBy(*(groups or [F.lit(0)]))
    firsts = counts.select(
        F.col("_segment").alias("_s"), *[F.col(c).alias(f"_g{i}") for i, c in enumerate(groups)],
        F.coalesce(F.sum("_n").over(whole.orderBy("_segment").rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("_first"),
        F.sum("_n").over(whole).alias("group_rows"),
        (F.dense_rank().over(Window.orderBy(*(groups or [F.lit(0)]))) - 1).cast("long").alias("group_number"))
    same = F.col("_segment") == F.col("_s")
    for i, c in enumerate(groups):
        same = same & local[c].eqNullSafe(F.col(f"_g{i}"))
    return local.join(firsts, same).select(
        *[local[c] for c in rows.columns], (F.col("_first") + F.col("_local")).alias("place"), "group_rows",
        "group_number")
