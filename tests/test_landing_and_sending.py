"""Families registered by a caller, landed folders, single sends and statuses kept as written."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from aircast.families import FAMILIES, Family, register_family
from aircast.operators import dispatch, fitting
from aircast.session import new_run_dir
from aircast.sources import sinks, tables


def test_registered_family_fits_and_extends_its_state_on_executors(spark):
    register_family(Family("Mean", lambda y, h, ds: ([float(y.mean())] * h, {"mean": y.mean()}),
                           lambda state, h: [state["mean"]] * h))
    try:
        ts = spark.createDataFrame([("w", dt.date(2025, 1, d), 4.0) for d in (1, 2, 3)], "ward_id string, ds date, y double")
        fits = fitting.fit_series(fitting.with_models(fitting.pack_series(ts, 2), ["Mean", "Unheard"]))
        found = {r.model: (r.yhat, r.error) for r in fits.collect()}
        assert found["Mean"] == ([4.0, 4.0], None)
        assert found["Unheard"] == (None, "ValueError: unknown forecast family: 'Unheard'")
        assert [r.yhat for r in fitting.forecast_states(fitting.states_of(fits), 3).collect()] == [4.0] * 3
    finally:
        del FAMILIES["Mean"]


def test_one_refused_request_neither_stops_nor_repeats_the_others(spark):
    log = f"{new_run_dir(spark, 'refusal')}/send_log"
    payloads = spark.createDataFrame([(f"k{i}", f"+44770090012{i}", "+447700900***") for i in range(8)],
                                     "alert_key string, to string, to_masked string")

    def due():
        return payloads.join(dispatch.accepted(spark, log), "alert_key", "left_anti")

    def refuse_k3(alerts):
        if any(a["alert_key"] == "k3" for a in alerts):
            raise ConnectionError(f"refused {alerts}")

    with pytest.raises(dispatch.SendFailed, match="1 of 4"):
        dispatch.dispatch(due(), refuse_k3, log, dry_run=False, batch_size=2)
    left = {r.alert_key for r in due().collect()}
    assert "k3" in left and len(left) == 2
    assert {r.alert_key for r in dispatch.dispatch(due(), lambda alerts: None, log, dry_run=False).collect()} == left
    assert due().isEmpty() and dispatch.unresolved(spark, log).isEmpty()
    logged = [str(r) for r in dispatch.outcomes(spark, log).collect()]
    assert len(logged) == 10 and not any("+4477009001" in r for r in logged)


def test_insert_runs_its_batch_once_when_the_target_holds_rows(spark):
    target, schema = new_run_dir(spark, "insert-once"), "alert_key string, n int"
    ran = spark.sparkContext.accumulator(0)

    def act(batches):
        for batch in batches:
            ran.add(batch.num_rows)
            yield batch

    for keys in (["a", "b"], ["b", "c"]):
        df = spark.createDataFrame([(k, 1) for k in keys], schema).mapInArrow(
            act, schema)
        sinks.insert_new(df, target)
    assert ran.value == 4
    assert sorted(r[0] for r in sinks.read_standing(spark, target, df.schema).collect()) == ["a", "b", "c"]


def test_statuses_stay_as_written(spark):
    target = new_run_dir(spark, "statuses")
    statuses = ["", None, "01", "1", "delivered"]
    sinks.append_partitioned(spark.createDataFrame([(s,) for s in statuses], "status string"), target, "status")
    read = [r[0] for r in spark.read.parquet(target).select("status").collect()]
    assert sorted(read, key=repr) == sorted(statuses, key=repr)


def test_stream_reads_parts_that_land_later(spark, sf001):
    root, state = new_run_dir(spark, "landing"), new_run_dir(spark, "stream")
    rows = tables.read_table(spark, sf001, "delivery_receipts").limit(10)
    for expected in (10, 20):
        rows.write.mode("append").parquet(f"{root}/delivery_receipts.parquet")
        (tables.stream_table(spark, root, "delivery_receipts").writeStream.format("parquet")
         .option("checkpointLocation", f"{state}/checkpoint").trigger(availableNow=True)
         .start(f"{state}/out").awaitTermination())
        assert spark.read.parquet(f"{state}/out").agg(F.count("*")).first()[0] == expected
