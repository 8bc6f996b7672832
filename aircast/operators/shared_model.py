"""One linear model shared by all series: each step ahead is a weighted sum of the last values.

The weights minimise the squared error over the windows of all series plus a ridge penalty. Every
task adds up the products of its windows' columns, so what leaves a task, and what the driver
solves, has a fixed size however many series there are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aircast.functions.daqi import daqi_struct
from aircast.operators.fitting import BASELINE, SEASON, tiled
from aircast.operators.forecast import season_arrays
from aircast.operators.series import lag_windows

LAG = 28
WEIGHTS = "step int, intercept double, weights array<double>"


def window_products(windows: DataFrame, width: int) -> np.ndarray:
    """Sums over all windows of the products of each two columns: one, the lags, the targets."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width))
        for batch in batches:
            values = [batch.column(c).flatten().to_numpy().reshape(batch.num_rows, -1) for c in ("lags", "targets")]
            table = np.hstack([np.ones((batch.num_rows, 1)), *values]) if batch.num_rows else np.zeros((0, width))
            total += table.T @ table
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(width * width)), pa.array(total.ravel())], ["cell", "value"])

    sums = windows.select("lags", "targets").mapInArrow(run, "cell long, value double")
    out = np.zeros(width * width)
    for cell, value in sums.groupBy("cell").agg(F.sum("value")).collect():
        out[cell] = value
    return out.reshape(width, width)


def fit_weights(ts: DataFrame, horizon: int = 7, lag: int = LAG, penalty: float = 1.0) -> DataFrame:
    """Intercept and weights (oldest lag first) of each step ahead; no rows if no series has a window."""
    products = window_products(lag_windows(ts, lag, horizon), 1 + lag + horizon)
    spark, inputs = ts.sparkSession, slice(0, 1 + lag)
    if products[0, 0] == 0:
        return spark.createDataFrame([], WEIGHTS)
    ridge = np.diag([0.0] + [penalty] * lag)
    solved = np.linalg.solve(products[inputs, inputs] + ridge, products[inputs, 1 + lag:])
    return spark.createDataFrame([(i + 1, float(w[0]), w[1:].tolist()) for i, w in enumerate(solved.T)], WEIGHTS)


def forecast_with_weights(ts: DataFrame, weights: DataFrame, horizon: int = 7, lag: int = LAG) -> DataFrame:
    """``horizon`` days for every series, banded. Series too short for the model repeat their last week."""
    season = F.slice("_season", F.greatest(F.size("_season") - SEASON + 1, F.lit(1)), SEASON)
    days = season_arrays(ts, lag).withColumn("_naive", tiled(season, F.lit(horizon))).withColumn(
        "step", F.explode(F.sequence(F.lit(1), F.lit(horizon))))
    yhat, model = F.get("_naive", F.col("step") - 1), F.lit(BASELINE)
    # One row of weights for each step ahead.
    rows = weights.orderBy("step").collect()
    if rows:
        of_step = F.get(F.array(*[F.array(*map(F.lit, [r.intercept, *r.weights])) for r in rows]), F.col("step") - 1)
        products = F.zip_with(F.concat(F.array(F.lit(1.0)), "_season"), of_step, lambda y, w: y * w)
        full = F.col("_k") == lag
        yhat = F.when(full, F.aggregate(products, F.lit(0.0), lambda a, b: a + b)).otherwise(yhat)
        model = F.when(full, F.lit("GlobalLinear")).otherwise(model)
    return days.select("ward_id", F.date_add("_last", F.col("step")).alias("ds"), "step", yhat.alias("yhat_pm25"),
                       model.alias("model")).withColumn("daqi", daqi_struct(F.col("yhat_pm25")))
