"""Batch and streaming readers of the landed tables under one root folder.

Every table is one Parquet dataset ``<root>/<name>.parquet``. Landed feeds hold
every value as text plus lineage columns; the jobs type them later. Readers select
only the columns a job needs so the scan reads no others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

S, TS, I, D, DT = T.StringType(), T.TimestampType(), T.IntegerType(), T.DoubleType(), T.DateType()


def _schema(*fields) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# Declared schemas of every table; feeds are all-string plus lineage.
SCHEMAS = {
    "ward_readings": _schema(
        ("ward_id", S), ("ward_name", S), ("reading_date", S), ("pm25_ugm3", S),
        ("no2_ugm3", S), ("o3_ugm3", S), ("station_id", S), ("_source_file", S),
        ("_line", I), ("_ingested_at", TS)),
    "resident_feed": _schema(
        ("resident_id", S), ("ward_id", S), ("phone_e164", S), ("preferred_language", S),
        ("_source_file", S), ("_ingested_at", TS)),
    "subscription_feed": _schema(
        ("subscription_id", S), ("resident_id", S), ("ward_id", S), ("opt_in_status", S),
        ("daqi_threshold", S), ("opt_in_at", S), ("_source_file", S), ("_ingested_at", TS)),
    "alert_ledger": _schema(
        ("alert_key", S), ("subscription_id", S), ("resident_id", S), ("ward_id", S),
        ("forecast_date", DT), ("yhat_pm25", D), ("daqi_band", I), ("daqi_label", S),
        ("phone_e164", S), ("phone_masked", S), ("preferred_language", S), ("created_at", TS)),
    "delivery_receipts": _schema(
        ("audit_id", S), ("alert_key", S), ("message_id", S), ("delivery_status", S),
        ("delivery_ts", TS), ("latency_ms", I), ("failure_reason", S), ("sent_at", TS)),
    "send_log": _schema(
        ("run_id", S), ("alert_key", S), ("dry_run", T.BooleanType()), ("action", S), ("reason", S), ("logged_at", TS)),
    "model_runs": _schema(
        ("run_id", S), ("run_name", S), ("start_time", TS), ("model", S), ("ward_id", S),
        ("run_owner", S), ("branch", S), ("git_commit", S), ("run_purpose", S), ("error", S),
        ("horizon_days", I), ("backtest_days", I), ("n_train", I), ("smape", D), ("mae", D)),
    "model_versions": _schema(
        ("name", S), ("version", I), ("alias", S), ("model_family", S),
        ("smape_backtest", S), ("run_id", S), ("created_at", TS)),
    "band_scale": _schema(
        ("pollutant", S), ("band", I), ("upper_ugm3", D), ("label", S)),
}

LEDGER_COLUMNS = [f.name for f in SCHEMAS["alert_ledger"].fields]
AUDIT_COLUMNS = [f.name for f in SCHEMAS["delivery_receipts"].fields]
RUN_COLUMNS = [f.name for f in SCHEMAS["model_runs"].fields]


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Batch scan of one table with its declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(root, name))


def stream_table(spark: SparkSession, root: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming scan of one landed table: new files are read once each, in arrival order.

    A table may be one file or a folder of part files; parts that land later are read by the
    next run. A stream without a declared schema is refused, so the declared one is always used.
    """
    from aircast.sources.sinks import is_folder

    if is_folder(spark, table_path(root, name)):
        return stream_folder(spark, table_path(root, name), name, max_files_per_trigger)
    reader = (spark.readStream.schema(SCHEMAS[name])
              .option("pathGlobFilter", f"{name}.parquet")
              .option("latestFirst", "false"))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(root)


def stream_folder(spark: SparkSession, folder: str, name: str,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming scan of a landing folder (and its subfolders) of files sharing one schema."""
    reader = (spark.readStream.schema(SCHEMAS[name]).option("latestFirst", "false")
              .option("recursiveFileLookup", "true"))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)
