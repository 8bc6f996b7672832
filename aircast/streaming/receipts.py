"""Live count of delivery receipts per minute and status.

A streaming aggregation keyed by (minute, status) keeps its counts in checkpointed
state and emits, per trigger, the counts of the keys that changed. No watermark is
set, so a late callback of any age still updates its minute; the state holds one
entry per minute and status. Each trigger's updates land in their own folder, and
the current counts are the latest update per key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from aircast.streaming.ingest import start_with_partitions


def per_minute_counts(receipts_stream: DataFrame) -> DataFrame:
    return (receipts_stream.filter(F.col("delivery_ts").isNotNull())
            .groupBy(F.date_trunc("minute", "delivery_ts").alias("minute"), "delivery_status")
            .agg(F.count(F.lit(1)).alias("n")))


def start_minute_counts(receipts_stream: DataFrame, updates_path: str, checkpoint: str,
                        trigger: str | None = None, partitions: int | None = None) -> StreamingQuery:
    def run(batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn("batch_id", F.lit(batch_id).cast("long"))
         .write.mode("overwrite").parquet(f"{updates_path.rstrip('/')}/batch={batch_id}"))

    writer = (per_minute_counts(receipts_stream).writeStream.outputMode("update")
              .foreachBatch(run).option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if trigger is None else writer.trigger(processingTime=trigger)
    return start_with_partitions(receipts_stream.sparkSession, partitions, writer.start)


def read_minute_counts(spark: SparkSession, updates_path: str) -> DataFrame:
    """Current counts: per key, the update of the latest trigger."""
    updates = spark.read.parquet(updates_path).drop("batch")
    return (updates.groupBy("minute", "delivery_status")
            .agg(F.max_by("n", "batch_id").alias("n")))
