"""How well the linear glucose forecast would have done, week after week."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quillon.functions.calendar import calendar_columns
from quillon.operators.regression import gram_matrices, group_prediction, solve_gram
from quillon.plans.common import DEVICE, device_series, readings_r
from quillon.session import stage_table

LAGS = range(4, 17)
FEATURES = [*[f"lag_{k}" for k in LAGS], "hour", "wday"]


def weekly_frame(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings with glucose and every lag, their calendar fields and the Monday of their week."""
    r = readings_r(spark, tables_dir).select("reading_id", DEVICE, "ts", "g")
    lagged = device_series(r, offsets={f"lag_{k}": ("g", k) for k in LAGS}, position=None)
    return lagged.dropna(subset=["g", *[f"lag_{k}" for k in LAGS]]).select(
        F.date_trunc("week", "ts").cast("timestamp_ntz").alias("week_start"),
        "g", *[f"lag_{k}" for k in LAGS], *calendar_columns("ts", ["hour", "wday"]),
    )


def glucose_rolling_backtest(spark: SparkSession, tables_dir: str, min_train: int = 100) -> DataFrame:
    """For each calendar week, the error of a least-squares forecast fitted on all earlier weeks.

    Each week is reduced to one cross-product matrix; their running sum holds
    everything a refit needs, so no reading is summed twice however many weeks
    there are.  Only these matrices, one for each week, reach the driver.
    Errors are null for weeks with fewer than ``min_train`` earlier readings.
    """
    frame = stage_table(weekly_frame(spark, tables_dir), "glucose_rolling_backtest")
    seen, n_seen, fits = np.zeros((len(FEATURES) + 2,) * 2), 0, []
    for week, n, gram in gram_matrices(frame, "g", FEATURES, key="week_start"):
        coef = solve_gram(seen, n_seen, FEATURES).estimate if n_seen >= min_train else None
        fits.append((week, n_seen, coef))
        seen, n_seen = seen + gram, n_seen + n
    fitted = spark.createDataFrame(fits, "week_start timestamp_ntz, n_train bigint, coef array<double>")
    error = F.col("g") - group_prediction(FEATURES)
    scored = frame.join(fitted, "week_start").withColumn("e", error)
    sse, sst = F.sum(F.col("e") * F.col("e")), F.var_pop("g") * F.count("g")
    return scored.groupBy("week_start", "n_train").agg(
        F.count("g").alias("n_test"),
        F.sqrt(F.avg(F.col("e") * F.col("e"))).alias("rmse"),
        F.avg(F.abs("e")).alias("mae"),
        F.when(F.min("g") < F.max("g"), 1 - F.try_divide(sse, sst)).alias("r2"),
        F.sqrt(F.avg(F.pow(F.col("g") - F.col("lag_4"), 2))).alias("persistence_rmse"),
    )
