"""Spark session settings and shared-folder helpers.

Jobs never pick a machine-local folder on their own: any state they write (stream
checkpoints, tables written to cut lineage, send logs) goes below the shared folder
the cluster names in ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import os
import shutil
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: no web UI, UTC wall time, adaptive execution with
# skew-join splitting and partition coalescing, Arrow batches for the grouped maps,
# one BLAS thread per Python task and the RocksDB state store for streaming counts.
RECOMMENDED_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "10000",
    "spark.executorEnv.OPENBLAS_NUM_THREADS": "1",
    "spark.executorEnv.OMP_NUM_THREADS": "1",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str | None = None, app_name: str = "aircast",
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create or get a session with the recommended settings applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(extra or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    ship_package(spark)
    return spark


def ship_package(spark: SparkSession) -> None:
    """Make the package importable on executors started outside this source tree.

    Spark sends the zip from the driver to every executor, so no shared folder is needed."""
    flag = "aircast.shipped"
    if spark.conf.get(flag, "false") == "true":
        return
    source = os.path.dirname(os.path.abspath(__file__))
    archive = os.path.join(tempfile.mkdtemp(dir=spark.sparkContext._temp_dir), "aircast")
    spark.sparkContext.addPyFile(shutil.make_archive(archive, "zip", os.path.dirname(source), os.path.basename(source)))
    spark.conf.set(flag, "true")


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for state, taken from ``spark.checkpoint.dir``.

    When the session names none, a folder below the session's warehouse (the storage
    every executor already reaches) becomes the checkpoint folder."""
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
        spark.sparkContext.setCheckpointDir(f"{warehouse}/_aircast_state")
        path = spark.sparkContext.getCheckpointDir()
    return path.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder under the shared folder for one run of ``job``."""
    return f"{shared_dir(spark)}/aircast/{job}-{uuid.uuid4().hex[:12]}"
