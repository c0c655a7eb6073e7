"""Fitted glucose forecasts side by side, and forecasts of the next hour from a saved model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quillon.operators.regression import fit_ols
from quillon.operators.trees import read_boosted, save_boosted, staged_prediction
from quillon.plans.common import DEVICE, device_series, readings_r
from quillon.plans.glucose_boosting import LAGS_4_16, BoostConfig, assemble, boost_frame
from quillon.plans.glucose_series import last_share_split
from quillon.session import run_folder, stage_table

TEST_SHARE = 0.1
LAGS = [f"lag_{k}" for k in LAGS_4_16]
CLOCK = ["hour", "wday"]

# --------------------------------------------------------------------------- comparison


def forecast_scores(predictions: DataFrame) -> DataFrame:
    """Accuracy of each model on each split, from ``(model, split, g, prediction, g_before)`` rows.

    ``g_before`` is the reading before in the same split, null for a device's first.
    ``mape`` leaves out readings of 0; ``mase`` is the mean absolute error over that of
    repeating ``g_before``; ``rsq`` is the squared correlation.  One aggregation scores all.
    """
    e = F.col("g") - F.col("prediction")
    naive = F.avg(F.abs(F.col("g") - F.col("g_before")))
    sxx, syy = F.regr_sxx("g", "prediction"), F.regr_syy("g", "prediction")
    return predictions.groupBy("model", "split").agg(
        F.count("*").alias("n"),
        F.avg(F.abs(e)).alias("mae"),
        F.sqrt(F.avg(e * e)).alias("rmse"),
        (100 * F.avg(F.when(F.col("g") != 0, F.abs(e / F.col("g"))))).alias("mape"),
        F.when(naive > 0, F.avg(F.abs(e)) / naive).alias("mase"),
        F.when((sxx > 0) & (syy > 0), F.pow(F.regr_sxy("g", "prediction"), 2) / (sxx * syy)).alias("rsq"),
    )


def model_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Glucose and its forecast by four models, one row for each reading and model.

    'persistence' repeats the value four readings earlier.  The others are fitted on each
    device's first nine tenths: 'linear' on lags, hour and weekday, 'flags' and 'boosted'
    also on every event flag 4 and 8 readings earlier.
    """
    frame, features = boost_frame(spark, tables_dir, flag_lags=True)
    split = last_share_split(TEST_SHARE, size="size")
    first_test = F.col("size") - F.ceil(F.col("size") * F.lit(TEST_SHARE)) + 1
    before = F.when(F.col("position") != first_test, F.col("g_before"))
    # Several fits and the scoring pass over these rows.
    rows = stage_table(frame.select("reading_id", "g", *features, split.alias("split"), before.alias("g_before")), "forecast-comparison")
    train = rows.where(F.col("split") == "train")
    linear, flags = fit_ols(train, "g", [*LAGS, *CLOCK]), fit_ols(train, "g", features)
    trees = BoostConfig(rate=0.3, depth=6, max_rounds=15).fit(train, features)
    forecasts = {"persistence": F.col("lag_4"), "linear": linear.prediction(), "flags": flags.prediction(), "boosted": F.col("prediction")}
    cells = [F.struct(F.lit(name).alias("model"), p.alias("prediction")) for name, p in forecasts.items()]
    return trees.transform(assemble(rows, features)).select("split", "g", "g_before", F.inline(F.array(*cells)))


def glucose_forecast_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train and test accuracy of the persistence, linear, event-flag and boosted glucose forecasts."""
    scores = forecast_scores(model_predictions(spark, tables_dir))
    return scores.select("model", "split", "n", "mae", "rmse", "mape", "mase", "rsq")


# --------------------------------------------------------------------------- next hour

STEPS = 4
STEP_MINUTES = 15


def glucose_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings with glucose, their lags among those, and their places from a device's last (0) back."""
    r = readings_r(spark, tables_dir).select("reading_id", DEVICE, "ts", "g").where(F.col("g").isNotNull())
    s = device_series(r, offsets={f"lag_{k}": ("g", k) for k in LAGS_4_16}, size="size")
    return s.withColumn("back", F.col("size") - F.col("position"))


def next_steps(series: DataFrame, withheld: int = 0) -> DataFrame:
    """One row for each device and each of its next ``STEPS`` readings, with the features of a forecast.

    The last ``withheld`` readings of a device count as not yet made; ``actual`` is what they
    turned out to be.  Readings are expected every quarter of an hour.
    """
    known = F.col("back") - withheld
    longest = max(LAGS_4_16)
    ends = series.where(known < longest).groupBy(DEVICE).agg(
        F.map_from_entries(F.collect_list(F.struct(known, "g"))).alias("g_back"),
        F.max(F.when(known == 0, F.col("ts"))).alias("last_ts"),
    )
    steps = ends.where(F.col("last_ts").isNotNull()).withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(STEPS))))
    ahead = F.make_dt_interval(mins=F.col("step") * STEP_MINUTES)
    at = lambda back: F.try_element_at("g_back", back.cast("long"))
    steps = steps.withColumns({"ts": F.col("last_ts") + ahead, "actual": at(-F.col("step")), **{f"lag_{k}": at(k - F.col("step")) for k in LAGS_4_16}})
    return steps.select(DEVICE, "step", "ts", "actual", *LAGS, *_clock())


def _clock():
    return F.hour("ts").cast("double").alias("hour"), F.dayofweek("ts").cast("double").alias("wday")


def _fit(rows: DataFrame):
    return BoostConfig(rate=0.3, depth=6, max_rounds=15).fit(rows.select("reading_id", "g", *LAGS, *_clock()), [*LAGS, *CLOCK])


def save_next_hour_model(spark: SparkSession, series: DataFrame, path: str) -> None:
    """Fit boosted trees on all readings that have every lag, and save them under ``path``.

    The saved error is that of the same fit without each device's last four readings,
    when it forecasts those.  It is null if no device has enough readings.
    """
    complete = series.where("position > " + str(max(LAGS_4_16)))
    earlier, error = complete.where(F.col("back") >= STEPS), None
    if not earlier.isEmpty():
        held_out = next_steps(series, withheld=STEPS).dropna(subset=["actual", *LAGS])
        scored = _fit(earlier).transform(assemble(held_out, [*LAGS, *CLOCK]))
        error = scored.agg(F.sqrt(F.avg(F.pow(F.col("actual") - F.col("prediction"), 2)))).first()[0]
    save_boosted(spark, _fit(complete), [*LAGS, *CLOCK], path, rmse=error)


def forecast_next_hour(spark: SparkSession, series: DataFrame, path: str, z: float = 1.96) -> DataFrame:
    """Each device's next four quarter-hours of glucose by the model saved under ``path``, with a 95% band."""
    trees, about = read_boosted(spark, path)
    keep = [DEVICE, "step", "ts", "lag_4"]
    steps = next_steps(series).withColumn("complete", F.forall(F.array(*LAGS), lambda lag: lag.isNotNull()))
    scored = staged_prediction(steps, trees, about["features"], [*keep, "complete"], len(trees.trees))
    scored = scored.select(*keep, F.when(F.col("complete"), F.col("prediction")).alias("prediction"))
    band = F.lit(about["rmse"]).cast("double") * z
    return scored.select("*", (F.col("prediction") - band).alias("lo"), (F.col("prediction") + band).alias("hi")).select(
        DEVICE, "step", "ts", "lag_4", "prediction", "lo", "hi"
    )


def glucose_next_hour_forecast(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Fit and save a boosted glucose model, then load it and forecast each device's next hour."""
    path = (output_dir or run_folder(spark, "glucose_next_hour_forecast")) + "/model"
    series = stage_table(glucose_series(spark, tables_dir), "glucose_next_hour_forecast")
    save_next_hour_model(spark, series, path)
    return forecast_next_hour(spark, series, path)
