"""Append the new rows of one table to the next, as an exactly-once file stream.

Used for the bronze step: landed files are read once each and appended, with their
lineage, to a bronze Parquet table; the file sink's own log makes the append
exactly once across restarts. Later steps read the bronze folder as a stream.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery


def append_stream(stream: DataFrame, target: str, checkpoint: str,
                  transform: Callable[[DataFrame], DataFrame] | None = None,
                  trigger: str | None = None, partition_by: tuple[str, ...] = ()) -> StreamingQuery:
    """Start appending ``transform(stream)`` to the Parquet table at ``target``."""
    out = transform(stream) if transform else stream
    writer = (out.writeStream.format("parquet").outputMode("append")
              .option("path", target).option("checkpointLocation", checkpoint))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer = writer.trigger(availableNow=True) if trigger is None else writer.trigger(processingTime=trigger)
    return writer.start()


def read_stream_folder(spark: SparkSession, folder: str, schema) -> DataFrame:
    """Stream the rows a file sink has committed to ``folder`` (its log is honoured)."""
    return spark.readStream.schema(schema).parquet(folder)
