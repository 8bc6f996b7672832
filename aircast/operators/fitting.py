"""Forecast fits of many series at once: one packed row and one shuffle for each series.

Each series is packed into one row: its training values and, in a backtest, its holdout rows.
All families of a series are fitted on that row. A fit's row keeps what it takes to score it, to
date it, or to fall back on the naive forecast, so nothing is joined afterwards, and no series is
lost when a fit fails.
"""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aircast.families import FAMILIES, Family
from aircast.families.threads import single_thread_blas
from aircast.session import ship_package

BASELINE, SEASON = "SeasonalNaive", 7
# Series fitted at once, where a family can: enough to save calls, few enough for a core's cache.
TOGETHER = 8
# What a fit's row keeps of its series.
KEPT = ("ward_id", "origin", "n_train", "horizon", "tail", "test")
STATE_COLUMNS = ("ward_id", "family", "origin", "n_train", "train_tail", "frozen_forecast", "fitted", "error")


def pack_series(ts: DataFrame, horizon: int = 7, partitions: int | None = None) -> DataFrame:
    """One row per series of ``ts`` (ward_id, ds, y and, for a backtest, is_train).

    Columns ward_id, days and y (training rows, oldest first), origin (the last of these days),
    n_train, tail (the last season), test (holdout rows) and horizon: days to forecast, enough to
    reach the last holdout row. Null values are left out, but their series stays. The number of
    tasks is fixed, as adaptive execution would fold small rows that are slow to fit into one task.
    """
    n = partitions or int(ts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    train = F.col("is_train") if "is_train" in ts.columns else F.lit(True)
    day = F.struct("ds", "y")
    series = ts.repartition(n, "ward_id").groupBy("ward_id").agg(
        F.array_sort(F.collect_list(F.when(F.col("y").isNotNull() & train, day))).alias("_train"),
        F.array_sort(F.collect_list(F.when(F.col("y").isNotNull() & ~train, day))).alias("test"))
    origin = F.get("_train.ds", F.size("_train") - 1)
    last = F.get("test.ds", F.size("test") - 1)
    return series.select(
        "ward_id", F.col("_train.ds").alias("days"), F.col("_train.y").alias("y"), origin.alias("origin"),
        F.size("_train").alias("n_train"),
        F.slice("_train.y", F.greatest(F.size("_train") - SEASON + 1, F.lit(1)), SEASON).alias("tail"), "test",
        F.greatest(F.lit(horizon), F.datediff(last, origin)).alias("horizon"))


def tiled(season: Column, horizon: Column) -> Column:
    """The season repeated over ``horizon`` steps; null for an empty one."""
    return F.when(F.size(season) > 0, F.transform(
        F.sequence(F.lit(1), horizon), lambda step: F.get(season, (step - 1) % F.size(season))))


def fit_together(known: dict[str, Family], rows: list[tuple]) -> dict[tuple[int, str], np.ndarray | dict]:
    """States by row and model, or forecasts without ``predict``, of families that fit several series at once.

    A group that fails is left out: its series are then fitted one by one, each with its own error."""
    alike, found = defaultdict(list), {}
    for i, (models, _, y, horizon) in enumerate(rows):
        for model in models:
            family = known.get(model)
            if family and family.raw_fit_many and len(y) >= family.min_obs:
                alike[model, len(y), horizon].append(i)
    for (model, _, horizon), at in alike.items():
        for start in range(0, len(at), TOGETHER):
            some = at[start:start + TOGETHER]
            try:
                found.update(zip([(i, model) for i in some], known[model].fit_many([rows[i][2] for i in some], horizon)))
            except Exception:
                continue
    return found


def fit_one(known: dict[str, Family], model: str | None, days: list, y: list[float], horizon: int,
            ready: np.ndarray | dict | None = None) -> tuple:
    """(model, forecast, state as text, error) of one family on one series.

    ``ready`` is what ``fit_together`` found for it, if anything."""
    try:
        if model not in known:
            raise ValueError(f"unknown forecast family: {model!r}")
        family = known[model]
        if len(y) < family.min_obs:
            raise ValueError(f"too few training rows: {len(y)}, need {family.min_obs}")
        if ready is None:
            yhat, state = family.fit(np.array(y), horizon, np.array(days, "datetime64[D]"))
        else:
            yhat, state = (family.predict(ready, horizon), ready) if family.predict else (ready, None)
        yhat = np.asarray(yhat, dtype=float)
        if len(yhat) != horizon or not np.all(np.isfinite(yhat)):
            raise ValueError("forecast is not finite")
        return model, yhat.tolist(), json.dumps(state) if family.predict else None, None
    except Exception as exc:
        return model, None, None, f"{type(exc).__name__}: {exc}"


def fit_series(packed: DataFrame) -> DataFrame:
    """Fit each row's ``models``: one row per series and model, with yhat, fitted (state) and error.

    Families that the caller has registered travel with the tasks. A failed fit keeps its row."""
    ship_package(packed.sparkSession)
    known = dict(FAMILIES)
    added = {"model": pa.string(), "yhat": pa.list_(pa.float64()), "fitted": pa.string(), "error": pa.string()}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        single_thread_blas()
        for batch in batches:
            rows = list(zip(*[batch.column(c).to_pylist() for c in ("models", "days", "y", "horizon")]))
            ready = fit_together(known, rows)
            fits = [(i, *fit_one(known, model, *series, ready.get((i, model))))
                    for i, (models, *series) in enumerate(rows) for model in models]
            at, *found = zip(*fits) if fits else [()] * 5
            kept = batch.select(list(KEPT)).take(pa.array(at, pa.int64()))
            yield pa.RecordBatch.from_arrays(
                [*kept.columns, *[pa.array(v, kind) for v, kind in zip(found, added.values())]], [*KEPT, *added])

    text, numbers = T.StringType(), T.ArrayType(T.DoubleType())
    schema = T.StructType([packed.schema[c] for c in KEPT] + [
        T.StructField(name, numbers if name == "yhat" else text) for name in added])
    return packed.mapInArrow(run, schema)


def naive_fits(packed: DataFrame) -> DataFrame:
    """The seasonal-naive fits of ``fit_series``, in SQL."""
    return packed.select(
        *KEPT, F.lit(BASELINE).alias("model"), tiled(F.col("tail"), F.col("horizon")).alias("yhat"),
        F.lit(None).cast("string").alias("fitted"),
        F.when(F.size("tail") == 0, F.lit("no training rows")).alias("error"))


def with_models(packed: DataFrame, models: Sequence[str]) -> DataFrame:
    """The same families for every series."""
    return packed.withColumn("models", F.array(*map(F.lit, models)).cast("array<string>"))


def forecast_days(fits: DataFrame, horizon: int | Column) -> DataFrame:
    """One row per fit and day ahead: ward_id, model, ds, step, yhat (null where the fit failed), error."""
    steps = F.sequence(F.lit(1), horizon if isinstance(horizon, Column) else F.lit(horizon))
    return fits.withColumn("step", F.explode(steps)).select(
        "ward_id", "model", F.date_add("origin", F.col("step")).alias("ds"), "step",
        F.get("yhat", F.col("step") - 1).alias("yhat"), "error")


def or_naive(fits: DataFrame) -> DataFrame:
    """Give failed fits the seasonal-naive forecast, under its name; series without values go."""
    failed = F.col("error").isNotNull()
    return fits.where(F.size("tail") > 0).withColumns({
        "yhat": F.when(failed, tiled(F.col("tail"), F.col("horizon"))).otherwise(F.col("yhat")),
        "model": F.when(failed, F.lit(BASELINE)).otherwise(F.col("model")),
        "error": F.lit(None).cast("string")})


def held_days() -> Column:
    """Days from the last training row to the last holdout row; null without either."""
    return F.datediff(F.get("test.ds", F.size("test") - 1), F.col("origin"))


def holdout_pairs() -> Column:
    """Holdout rows of a fit as structs of step, y and yhat."""
    step = lambda t: F.datediff(t["ds"], F.col("origin"))
    return F.transform("test", lambda t: F.struct(
        step(t).alias("step"), t["y"].alias("y"), F.get("yhat", step(t) - 1).alias("yhat")))


def score_fits(fits: DataFrame) -> DataFrame:
    """Backtest errors of each fit: +Infinity and a message where it failed.

    sMAPE runs from 0 to 200; a zero denominator counts as 1. The naive family needs a whole
    season. Series without any value are left out."""
    def mean(error) -> Column:
        return F.aggregate("_pairs", F.lit(0.0), lambda total, p: total + error(p)) / F.size("_pairs")

    def relative(p: Column) -> Column:
        size = (F.abs(p["y"]) + F.abs(p["yhat"])) / 2
        return F.abs(p["y"] - p["yhat"]) / F.when(size == 0, F.lit(1.0)).otherwise(size)

    short = (F.col("model") == BASELINE) & (F.col("n_train") < SEASON)
    reason = (F.when(short, F.format_string("too few training rows: %d, need %d", "n_train", F.lit(SEASON)))
              .when(F.col("error").isNotNull(), F.col("error"))
              .when(F.size("test") == 0, F.lit("no holdout rows")))
    checked = fits.where("n_train + size(test) > 0").withColumns({"error": reason, "_pairs": holdout_pairs()})
    failed, worst = F.col("error").isNotNull(), F.lit(float("inf"))
    return checked.select(
        "ward_id", "model", F.when(failed, worst).otherwise(100 * mean(relative)).alias("smape_backtest"),
        F.when(failed, worst).otherwise(mean(lambda p: F.abs(p["y"] - p["yhat"]))).alias("mae_backtest"),
        F.when(failed, F.lit(0)).otherwise(held_days()).alias("horizon"), "n_train",
        F.size("test").alias("n_test"), "error")


def states_of(fits: DataFrame) -> DataFrame:
    """What each fit learned, in the one column that its kind of family uses.

    train_tail is a season to repeat, frozen_forecast a forecast from the day after ``origin``,
    and fitted the text from which the family's own ``predict`` forecasts any horizon."""
    good, naive = F.col("error").isNull(), F.col("model") == BASELINE
    return fits.select(
        "ward_id", F.col("model").alias("family"), "origin", "n_train",
        F.when(good & naive, F.col("tail")).alias("train_tail"),
        F.when(good & ~naive & F.col("fitted").isNull(), F.col("yhat")).alias("frozen_forecast"), "fitted", "error")


def forecast_states(states: DataFrame, horizon: int) -> DataFrame:
    """Forecast ``horizon`` days from stored states, without fitting: one row per state and day.

    A season repeats, a frozen forecast is cut or goes on with its last value, and fitted text is
    extended by its family, which must be registered. Failed fits give no rows."""
    ship_package(states.sparkSession)
    known = dict(FAMILIES)

    def extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        single_thread_blas()
        for batch in batches:
            found = [np.asarray(known[family].predict(json.loads(state), horizon), dtype=float).tolist()
                     for family, state in zip(*[batch.column(c).to_pylist() for c in ("family", "fitted")])]
            yield pa.RecordBatch.from_arrays(
                [*batch.select(["ward_id", "family", "origin"]).columns, pa.array(found, pa.list_(pa.float64()))],
                ["ward_id", "family", "origin", "yhat"])

    frozen = F.transform(F.sequence(F.lit(1), F.lit(horizon)), lambda step: F.get(
        "frozen_forecast", F.least(step, F.size("frozen_forecast")) - 1))
    stored = states.where("fitted IS NULL AND error IS NULL").select(
        "ward_id", "family", "origin", F.coalesce(tiled(F.col("train_tail"), F.lit(horizon)), frozen).alias("yhat"))
    fitted = states.where("fitted IS NOT NULL").select("ward_id", "family", "origin", "fitted").mapInArrow(
        extend, "ward_id string, family string, origin date, yhat array<double>")
    return forecast_days(stored.unionByName(fitted).select("ward_id", F.col("family").alias("model"), "origin", "yhat",
                                                           F.lit(None).cast("string").alias("error")), horizon)
