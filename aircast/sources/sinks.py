"""Writers of the job's own tables, as path-based Parquet datasets.

A standing table is a folder that holds one sub-folder for each version, the rows appended
since, and ``_current``, which names the version in force. A refresh writes a whole new version
and then switches to it, so readers see the old table or the new one, a failed job leaves the
old one whole, and a job may read the table that it replaces. Old versions stay until an
operator clears them.

Inserting once (``insert_new``) is an anti-join on the key followed by an append: a rerun on the
same inputs appends nothing. Run one writer of a table at a time.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aircast.session import new_run_dir


def _file_system(spark: SparkSession, path: str):
    """(Hadoop file system of ``path``, the path for it)."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _file_system(spark, path)
    return fs.exists(p)


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, p = _file_system(spark, path)
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def ensure_table(spark: SparkSession, path: str, schema: T.StructType,
                 partition_by: Sequence[str] = ()) -> None:
    """Create an empty table with the declared schema if none exists at ``path``."""
    if path_exists(spark, path):
        return
    writer = spark.createDataFrame([], schema).write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def switches(spark: SparkSession, path: str) -> list[str]:
    """Names of the versions that were in force at ``path``, as ``<number>-<version>``, oldest first."""
    fs, p = _file_system(spark, f"{path}/_current")
    return sorted(f.getPath().getName() for f in fs.listStatus(p)) if fs.exists(p) else []


def current_version(spark: SparkSession, path: str) -> str | None:
    names = switches(spark, path)
    return names[-1].split("-", 1)[1] if names else None


def appended_path(spark: SparkSession, path: str) -> str:
    """Where rows go that are added to the version in force."""
    return f"{path}/added-to-{current_version(spark, path) or 'none'}"


def write_snapshot(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Replace the standing table at ``path`` by ``df``, which may read that table; return it."""
    spark, version = df.sparkSession, uuid.uuid4().hex
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(f"{path}/{version}")
    # The new version counts from the moment that this empty file exists.
    fs, p = _file_system(spark, f"{path}/_current/{len(switches(spark, path)):08d}-{version}")
    fs.create(p, False).close()
    return spark.read.schema(df.schema).parquet(f"{path}/{version}").select(*df.columns)


def read_current(spark: SparkSession, path: str) -> DataFrame:
    """The version in force of a standing table that jobs replace as a whole."""
    return spark.read.parquet(f"{path}/{current_version(spark, path)}")


def read_standing(spark: SparkSession, path: str, schema: T.StructType, first: DataFrame | None = None) -> DataFrame:
    """The standing table at ``path``: its version in force and the rows appended since.

    ``first`` stands in until the table is first replaced, for tables that begin with landed rows."""
    version, added = current_version(spark, path), appended_path(spark, path)
    parts = [first] if first is not None and version is None else []
    parts += [spark.read.schema(schema).parquet(folder)
              for folder in ([f"{path}/{version}"] if version else []) + [added] if path_exists(spark, folder)]
    out = parts[0].select(*schema.names) if parts else spark.createDataFrame([], schema)
    for part in parts[1:]:
        out = out.unionByName(part.select(*schema.names))
    return out


def stage(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to a fresh folder under the shared folder and read it back."""
    path = new_run_dir(df.sparkSession, name)
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def one_per_key(df: DataFrame, key: str) -> DataFrame:
    """One row per key, chosen deterministically (smallest remaining values)."""
    rest = [c for c in df.columns if c != key]
    return (df.groupBy(key).agg(F.min(F.struct(*rest)).alias("_r"))
            .select(key, *[F.col("_r")[c].alias(c) for c in rest]))


def insert_new(df: DataFrame, target: str, key: str = "alert_key", first: DataFrame | None = None,
               within: str | None = None) -> DataFrame:
    """Append the rows of ``df`` whose key the standing table ``target`` lacks, once per key.

    ``first`` gives the landed rows that the table begins with; they are looked up, not copied.
    ``within`` names a column that a key determines, such as a date: the table is partitioned by
    it, and only the range of values that ``df`` holds is searched. ``df`` is written once before
    that, so a step that acts on the outside world runs once. Returns the appended rows."""
    spark = df.sparkSession
    batch = stage(one_per_key(df, key).select(*df.columns), "insert-batch")
    known = read_standing(spark, target, df.schema, first)
    if within:
        low, high = batch.agg(F.min(within), F.max(within)).first()
        known = known.where(F.col(within).between(F.lit(low), F.lit(high)) | F.col(within).isNull())
    # Few of the recorded keys are in the batch, so these are found first, by a join that
    # broadcasts the batch's keys when they are measured small.
    seen = known.select(key).join(batch.select(key), key, "left_semi").distinct()
    new = stage(batch.join(seen, key, "left_anti").select(*df.columns), "insert-staging")
    writer = (new.hint("rebalance", within) if within else new).write.mode("append")
    if within:
        writer = writer.partitionBy(within)
    writer.parquet(appended_path(spark, target))
    return new


def append_partitioned(df: DataFrame, target: str, partition_by: str) -> None:
    """Append rows to a table partitioned by a copy of ``partition_by``; columns match by name.

    Folder names cannot tell an empty text from a null, nor ``01`` from 1, so the column itself
    stays in the files as written."""
    folder = f"{partition_by}_folder"
    rows = df.withColumn(folder, F.col(partition_by))
    ensure_table(df.sparkSession, target, rows.schema, [folder])
    rows.write.mode("append").partitionBy(folder).parquet(target)


def save_table(df: DataFrame, name: str, partition_by: Sequence[str] = (),
               comment: str | None = None, properties: dict[str, str] | None = None) -> DataFrame:
    """Refresh a catalog table: overwrite it, optionally partitioned, then set its
    comment and properties. For deployments that keep gold tables in a catalog."""
    spark = df.sparkSession
    writer = df.write.mode("overwrite").format("parquet")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.saveAsTable(name)
    if comment is not None:
        text = comment.replace("'", "\\'")
        spark.sql(f"ALTER TABLE {name} SET TBLPROPERTIES ('comment' = '{text}')")
    if properties:
        pairs = ", ".join(f"'{k}' = '{v}'" for k, v in properties.items())
        spark.sql(f"ALTER TABLE {name} SET TBLPROPERTIES ({pairs})")
    return spark.table(name)
