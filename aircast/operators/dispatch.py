"""Sending alert payloads from the executors.

Payloads are serialised to JSON in Spark, cut into bounded requests and posted by a grouped map.
The send log holds what each run means to send (``planned``) and what became of each request
(``outcomes``), so a refused request neither stops the others nor sends them again. Delivery is
at least once: a task that is lost after posting posts again, and every alert carries its
``alert_key`` so that the receiver can drop the repeat. Raw phones are never logged.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aircast.operators.alerts import assign_batches, payload_json
from aircast.session import ship_package
from aircast.sources.sinks import path_exists

OUTCOME_SCHEMA = ("run_id string, request_key string, alert_key string, to_masked string, accepted boolean, "
                  "error string, logged_at timestamp")


class SendFailed(RuntimeError):
    """Some requests were refused; their alerts stay due, all others are logged as accepted."""


class HttpSender:
    """POST ``{"alerts": [...], "source": ...}`` to a gateway URL; raise on an HTTP error."""

    def __init__(self, url: str, source: str = "aircast", timeout: float = 10.0):
        self.url, self.source, self.timeout = url, source, timeout

    def __call__(self, alerts: list[dict]) -> None:
        import urllib.request

        body = json.dumps({"alerts": alerts, "source": self.source}).encode("utf-8")
        req = urllib.request.Request(self.url, data=body, method="POST",
                                     headers={"Content-Type": "application/json"})
        with urllib.request.urlopen(req, timeout=self.timeout) as resp:
            if resp.status >= 400:
                raise RuntimeError(f"gateway answered {resp.status}")


class OutboxSender:
    """Write each request as one JSON file to a folder that a relay posts from.

    The files hold raw phones. On a cluster the folder must be mounted on every executor."""

    def __init__(self, folder: str, source: str = "aircast"):
        self.folder, self.source = folder, source

    def __call__(self, alerts: list[dict]) -> None:
        import os

        os.makedirs(self.folder, exist_ok=True)
        path = os.path.join(self.folder, f"batch-{uuid.uuid4().hex}.json")
        with open(path, "w", encoding="utf-8") as fh:
            json.dump({"alerts": alerts, "source": self.source}, fh)


def _post(sender: Callable[[list[dict]], None], run_id: str):
    def run(request: pd.DataFrame) -> pd.DataFrame:
        alerts = [json.loads(text) for text in request["json"]]
        error = None
        try:
            sender(alerts)
        except Exception as exc:
            # The message may quote the request, so only the kind of error is kept.
            error = type(exc).__name__
        return pd.DataFrame({
            "run_id": run_id, "request_key": request["alert_key"].min(), "alert_key": request["alert_key"],
            "to_masked": [a.get("to_masked") for a in alerts], "accepted": error is None, "error": error,
            "logged_at": pd.Timestamp.now(tz="UTC").tz_localize(None)})
    return run


def dispatch(payloads: DataFrame, sender: Callable[[list[dict]], None] | None,
             send_log: str | None, dry_run: bool = True, batch_size: int = 60) -> DataFrame:
    """Send payloads in requests of at most ``batch_size``; return the outcome of each alert.

    A dry run (the default) composes only: it returns the payloads and logs nothing. Otherwise
    every request is posted once and its outcome logged; if the gateway refused any, SendFailed
    is raised after that."""
    if dry_run:
        return payloads
    if sender is None or send_log is None:
        raise ValueError("a live send needs a sender and a send log")
    spark, run_id = payloads.sparkSession, uuid.uuid4().hex
    ship_package(spark)
    docs = payload_json(payloads)
    planned = f"{send_log}/planned"
    (assign_batches(docs.select("alert_key"), batch_size).withColumn("run_id", F.lit(run_id))
     .write.mode("append").parquet(planned))
    # A fixed number of tasks, as requests are small but slow.
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    requests = (spark.read.parquet(planned).where(F.col("run_id") == run_id).join(docs, "alert_key")
                .repartition(tasks, "batch_id").groupBy("batch_id"))
    requests.applyInPandas(_post(sender, run_id), OUTCOME_SCHEMA).write.mode("append").parquet(f"{send_log}/outcomes")
    sent = outcomes(spark, send_log).where(F.col("run_id") == run_id)
    refused, all_ = sent.agg(F.count_distinct(F.when(~F.col("accepted"), F.col("request_key"))),
                             F.count_distinct("request_key")).first()
    if refused:
        raise SendFailed(f"{refused} of {all_} requests were refused; their alerts stay due")
    return sent


def outcomes(spark: SparkSession, send_log: str) -> DataFrame:
    """What became of every alert in every live run, one row per alert and request."""
    folder = f"{send_log}/outcomes"
    if not path_exists(spark, folder):
        return spark.createDataFrame([], OUTCOME_SCHEMA)
    return spark.read.schema(OUTCOME_SCHEMA).parquet(folder)


def accepted(spark: SparkSession, send_log: str | None) -> DataFrame | None:
    """Outcomes of the alerts that the gateway has accepted, or None without a log."""
    return outcomes(spark, send_log).where("accepted") if send_log else None


def unresolved(spark: SparkSession, send_log: str) -> DataFrame:
    """Alerts that a run meant to send but logged no outcome for, as it was stopped: run_id, alert_key.

    The gateway may have them or not; the next run sends those again that are still due."""
    planned = spark.read.parquet(f"{send_log}/planned").select("run_id", "alert_key")
    return planned.join(outcomes(spark, send_log), ["run_id", "alert_key"], "left_anti")
