"""State and sinks: restarts admit no repeat, reruns append nothing, sends happen once."""

import datetime as dt
import json
import os

from aircast.operators import alerts, dispatch
from aircast.session import new_run_dir
from aircast.sources import sinks
from aircast.sources.tables import SCHEMAS, stream_folder
from aircast.streaming import receipts as receipt_stream

T0 = dt.datetime(2025, 3, 1, 5, 0, 0)


def land(spark, folder, name, rows):
    """Write one landed file of made-up readings rows."""
    df = spark.createDataFrame(rows, SCHEMAS["ward_readings"])
    df.coalesce(1).write.mode("errorifexists").parquet(f"{folder}/{name}")


def reading(ward, day, pm25, file, line, at, name="Ward"):
    return (ward, name, day, pm25, "20", "30", "ST1", file, line, at)


def ledger_rows(spark, keys_bands):
    rows = [(f"k-{s}-{b}", s, "R1", "W1", dt.date(2026, 1, 2), 50.0, b, "Moderate", "+447700900123",
             "+447700900***", "en") for s, b in keys_bands]
    cols = [c for c in SCHEMAS["alert_ledger"].fieldNames() if c != "created_at"]
    return spark.createDataFrame(rows, cols)


def test_insert_once_per_key(spark):
    target = f"{new_run_dir(spark, 'test-ledger')}/alert_ledger"
    batch = alerts.stamp(ledger_rows(spark, [("S1", 4), ("S1", 4), ("S2", 5)]), "2026-01-01 12:00:00")
    assert sinks.insert_new(batch, target).count() == 2
    assert sinks.insert_new(batch, target).count() == 0
    changed = alerts.stamp(ledger_rows(spark, [("S1", 6)]), "2026-01-01 13:00:00")
    assert sinks.insert_new(changed, target).count() == 1
    assert sinks.read_standing(spark, target, batch.schema).count() == 3


def test_audit_append_by_name_keeps_everything(spark):
    target = f"{new_run_dir(spark, 'test-audit')}/audit"
    rows = [("a1", "k1", "m1", "DELIVERED", T0, 500, None, T0),
            ("a1", "k1", "m1", "DELIVERED", T0, 500, None, T0),
            ("a2", "k2", None, None, T0, None, "CARRIER_REJECT", None),
            ("a3", "k3", None, "EXPIRED", T0, -1, None, T0)]
    df = spark.createDataFrame(rows, SCHEMAS["delivery_receipts"])
    sinks.append_partitioned(df.select(*reversed(df.columns)), target, "delivery_status")
    back = spark.read.parquet(target)
    assert back.count() == 4
    assert sorted((r.delivery_status or "-") for r in back.collect()) == ["-", "DELIVERED", "DELIVERED", "EXPIRED"]


def test_dispatch_sends_each_key_once(spark, tmp_path):
    run = new_run_dir(spark, "test-dispatch")
    ledger = alerts.stamp(ledger_rows(spark, [(f"S{i}", 4) for i in range(130)]), "2026-01-01 12:00:00")
    receipts = spark.createDataFrame([("a", "k-S0-4", None, "FAILED", T0, 1, "x", T0)], SCHEMAS["delivery_receipts"])
    sender = dispatch.OutboxSender(str(tmp_path / "posted"))
    log = f"{run}/send_log"

    def payloads():
        return alerts.build_payloads(alerts.due_alerts(ledger, receipts, dispatch.accepted(spark, log),
                                                       "2026-01-01 12:00:00"))

    dry = dispatch.dispatch(payloads(), sender, log, dry_run=True)
    assert dry.count() == 129 and not os.path.exists(tmp_path / "posted")
    sent = dispatch.dispatch(payloads(), sender, log, dry_run=False)
    assert sent.count() == 129
    posted = [json.load(open(tmp_path / "posted" / f))["alerts"] for f in os.listdir(tmp_path / "posted")]
    assert sorted(len(b) for b in posted) == [9, 60, 60]
    assert all(a["to"].startswith("+44") and "daqi" in a for b in posted for a in b)
    assert "to" not in dispatch.outcomes(spark, log).columns
    assert payloads().count() == 0


def test_receipt_minute_counts_survive_restart(spark):
    run = new_run_dir(spark, "test-minutes")
    landing = f"{run}/landing"

    def land_receipts(name, rows):
        spark.createDataFrame(rows, SCHEMAS["delivery_receipts"]).coalesce(1).write.parquet(f"{landing}/{name}")

    base = dt.datetime(2026, 1, 1, 11, 0, 10)
    land_receipts("r1", [("a1", "k", None, "DELIVERED", base, 1, None, base),
                         ("a2", "k", None, "DELIVERED", base, 1, None, base),
                         ("a3", "k", None, None, base, 1, None, base),
                         ("a4", "k", None, "FAILED", None, 1, None, base)])

    def run_once():
        q = receipt_stream.start_minute_counts(stream_folder(spark, landing, "delivery_receipts", 1),
                                               f"{run}/updates", f"{run}/ck")
        q.awaitTermination()
        return {(r.delivery_status, r.n) for r in receipt_stream.read_minute_counts(spark, f"{run}/updates").collect()}

    assert run_once() == {("DELIVERED", 2), (None, 1)}
    # A very late callback for the same minute still counts.
    land_receipts("r2", [("a5", "k", None, "DELIVERED", base, 1, None, base)])
    assert run_once() == {("DELIVERED", 3), (None, 1)}


def test_catalog_table_with_comment_and_properties(spark):
    df = spark.createDataFrame([("W1", 1.0), ("W2", 2.0)], "ward_id string, y double")
    out = sinks.save_table(df, "gold_test_series", ["ward_id"], comment="Each ward's daily series",
                           properties={"quality": "gold"})
    assert out.count() == 2
    props = {r.key: r.value for r in spark.sql("SHOW TBLPROPERTIES gold_test_series").collect()}
    info = {r.col_name: r.data_type for r in spark.sql("DESCRIBE TABLE EXTENDED gold_test_series").collect()}
    assert props.get("quality") == "gold" and info.get("Comment") == "Each ward's daily series"
    sinks.save_table(df.limit(1), "gold_test_series")
    assert spark.table("gold_test_series").count() == 1


def test_latest_messages_skip_orphans_and_keep_ties(spark):
    from aircast.operators import delivery

    ledger = alerts.stamp(ledger_rows(spark, [("S1", 4), ("S1", 4), ("S2", 5)]), "2026-01-01 12:00:00")
    hour = dt.timedelta(hours=1)
    receipts = spark.createDataFrame(
        [("a0", "unknown", None, "DELIVERED", T0 + 3 * hour, 1, None, T0), ("a1", "k-S1-4", "m2", "FAILED", T0 + hour, 1, None, T0),
         ("a1", "k-S1-4", "m1", "DELIVERED", T0 + hour, 1, None, T0), ("a2", "k-S2-5", "m3", None, None, 1, None, T0)],
        SCHEMAS["delivery_receipts"])
    assert [r.message_id for r in delivery.audit_log(receipts, ledger, 3).orderBy("rank").collect()] == ["m1", "m1", "m2"]
    assert [r.message_id for r in delivery.audit_log(receipts, ledger, 9).orderBy("rank").collect()] == [
        "m1", "m1", "m2", "m2", "m3"]
