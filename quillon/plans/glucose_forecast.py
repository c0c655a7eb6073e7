"""Glucose forecasting with linear models: features, fits, residuals and accuracy.

Series features come from :func:`quillon.operators.sequence.sequence`; every fit
is one distributed Gram-matrix aggregation (:mod:`quillon.operators.regression`),
and every metric one aggregation over the scored rows.
"""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quillon.functions.calendar import calendar_columns, epoch_seconds
from quillon.functions.numeric import bernstein_terms
from quillon.operators.quantiles import exact_quantiles
from quillon.operators.regression import fit_ols, fit_ols_by_group, group_prediction
from quillon.plans.common import DEVICE, READINGS_SQL, all_present, device_series, readings_r
from quillon.plans.glucose_series import GLUCOSE_LAGS, last_share_split
from quillon.plans.readings_tables import flags_in_priority, inverse_frequency_weights
from quillon.session import run_folder
from quillon.sources.readings import flag_columns

TEST_SHARE = 0.1
ALL_LAGS = tuple(range(4, 17))

# --------------------------------------------------------------------------- lag-4 regression


def _lag4_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    r = readings_r(spark, tables_dir).select("reading_id", DEVICE, "ts", "g")
    s = device_series(r, offsets={"lag_4": ("g", 4)}, position=None)
    return s.where(F.col("g").isNotNull() & F.col("lag_4").isNotNull())


def glucose_lag_regression(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Least-squares line of glucose on its value four readings earlier, pooled over devices."""
    fit = fit_ols(_lag4_rows(spark, tables_dir), "g", ["lag_4"])
    rows = fit.coefficient_rows()
    ranked = sorted(rows, key=lambda r: (r[1] is None, r[1] if r[1] is not None else 0.0, r[0]))
    data = [(t, b, se, tv, pv, fit.n, i + 1) for i, (t, b, se, tv, pv) in enumerate(ranked)]
    return spark.createDataFrame(
        data, "term string, estimate double, std_error double, t_value double, p_value double, n bigint, rank int"
    )


def glucose_fit_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """R-squared, adjusted R-squared, residual SE and quartiles and F of glucose on its lag-4 value."""
    rows = _lag4_rows(spark, tables_dir)
    fit = fit_ols(rows, "g", ["lag_4"])
    resid = rows.select("reading_id", (F.col("g") - fit.prediction()).alias("resid"))
    q = exact_quantiles(resid, "resid", [0.0, 0.25, 0.5, 0.75, 1.0])
    n = fit.n
    r2 = fit.r2
    adj = 1 - (1 - r2) * (n - 1) / (n - 2) if r2 is not None and n > 2 else None
    f_stat = (fit.sst - fit.sse) / (fit.sse / (n - 2)) if fit.sse and n > 2 else None
    return spark.createDataFrame(
        [(n, r2, adj, fit.sigma, *q, f_stat)],
        "n bigint, r2 double, adj_r2 double, sigma double, resid_min double, resid_q1 double, "
        "resid_median double, resid_q3 double, resid_max double, f_stat double",
    )


# --------------------------------------------------------------------------- persistence forecast


def persistence_rows(spark: SparkSession, tables_dir: str, test_share: float = TEST_SHARE) -> DataFrame:
    """Readings with glucose, their lag-4 prediction ``p``, a train/test split and the previous reading's glucose.

    ``g_prev`` is kept only where the previous reading is also a test reading,
    which is what a scaled error needs.
    """
    r = readings_r(spark, tables_dir).select("reading_id", DEVICE, "ts", "g").where(F.col("g").isNotNull())
    s = device_series(r, offsets={"p": ("g", 4), "_prev": ("g", 1)}, size="_m")
    # Every reading but a device's first four has a prediction, so its place among those is known.
    s = s.where("position > 4").withColumns({"position": F.col("position") - 4, "_m": F.col("_m") - 4})
    split = last_share_split(test_share)
    first_test = F.col("_m") - F.ceil(F.col("_m") * F.lit(test_share)) + 1
    return s.select(
        "reading_id", DEVICE, "ts", "g", "p", split.alias("split"),
        F.when(F.col("position") > first_test, F.col("_prev")).alias("g_prev"),
    )


def forecast_residuals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Actual, persistence prediction and residual for every test reading."""
    t = persistence_rows(spark, tables_dir).where(F.col("split") == "test")
    return t.select(
        F.lit("persistence").alias("model_id"), "reading_id", DEVICE, "ts",
        F.col("g").alias("actual"), F.col("p").alias("prediction"), (F.col("g") - F.col("p")).alias("residual"),
    )


_PERSISTENCE_SQL = f"""
WITH {READINGS_SQL},
a AS (SELECT reading_id, device_id, ts, g, lag(g, 4) OVER (PARTITION BY device_id ORDER BY ts, reading_id) AS p
      FROM r WHERE g IS NOT NULL),
b AS (SELECT *, row_number() OVER w AS k, count(*) OVER (PARTITION BY device_id) AS m,
             lag(g, 1) OVER w AS g_before FROM a WHERE p IS NOT NULL
      WINDOW w AS (PARTITION BY device_id ORDER BY ts, reading_id)),
s AS (SELECT *, CASE WHEN k > m - ceil(m * 0.1) THEN 'test' ELSE 'train' END AS split,
             CASE WHEN k > m - ceil(m * 0.1) + 1 THEN g_before END AS g_prev FROM b)
"""

PERSISTENCE_RESIDUALS_SQL = _PERSISTENCE_SQL + """
SELECT 'persistence' AS model_id, reading_id, device_id, ts, g AS actual, p AS prediction, g - p AS residual
FROM s WHERE split = 'test'
"""


def regression_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per device: R-squared (1 - SSE/SST), MAE, MAPE, RMSE and MASE of the persistence forecast on test readings."""
    t = persistence_rows(spark, tables_dir).where(F.col("split") == "test").withColumn("e", F.col("g") - F.col("p"))
    m = t.groupBy(DEVICE).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.col("e") * F.col("e")).alias("sse"),
        F.avg("g").alias("_mean"),
        F.sum(F.col("g") * F.col("g")).alias("_sgg"),
        F.avg(F.abs("e")).alias("mae"),
        F.avg(F.when(F.col("g") != 0, F.abs(F.col("e") / F.col("g")))).alias("_ape"),
        F.avg(F.abs(F.col("g") - F.col("g_prev"))).alias("_naive"),
    )
    sst = F.col("_sgg") - F.col("n") * F.col("_mean") * F.col("_mean")
    r2 = F.when(sst > 1e-12 * F.col("_sgg"), 1 - F.col("sse") / sst)
    return m.select(
        DEVICE, "n",
        F.bround(r2, 4).alias("r2"),
        F.bround("mae", 4).alias("mae"),
        F.bround(100 * F.col("_ape"), 4).alias("mape"),
        F.bround(F.sqrt(F.col("sse") / F.col("n")), 4).alias("rmse"),
        F.bround(F.when(F.col("_naive") > 0, F.col("mae") / F.col("_naive")), 4).alias("mase"),
    )


REGRESSION_METRICS_SQL = _PERSISTENCE_SQL + """
, t AS (SELECT *, g - p AS e FROM s WHERE split = 'test')
SELECT device_id, count(*) AS n,
  round_even(CASE WHEN sum((g - mg) * (g - mg)) > 0 THEN 1 - sum(e * e) / sum((g - mg) * (g - mg)) END, 4) AS r2,
  round_even(avg(abs(e)), 4) AS mae, round_even(100 * avg(CASE WHEN g <> 0 THEN abs(e / g) END), 4) AS mape,
  round_even(sqrt(avg(e * e)), 4) AS rmse,
  round_even(CASE WHEN avg(abs(g - g_prev)) > 0 THEN avg(abs(e)) / avg(abs(g - g_prev)) END, 4) AS mase
FROM (SELECT *, avg(g) OVER (PARTITION BY device_id) AS mg FROM t) GROUP BY device_id
"""


def forecast_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pooled accuracy of the persistence forecast: MAE, MAPE, MASE, SMAPE, RMSE and squared correlation."""
    t = persistence_rows(spark, tables_dir).where(F.col("split") == "test").withColumn("e", F.col("g") - F.col("p"))
    denom = F.abs("g") + F.abs("p")
    m = t.agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(F.abs("e")).alias("mae"),
        F.avg(F.when(F.col("g") != 0, F.abs(F.col("e") / F.col("g")))).alias("_ape"),
        F.avg(F.abs(F.col("g") - F.col("g_prev"))).alias("_naive"),
        F.avg(F.when(denom > 0, 2 * F.abs("e") / denom)).alias("_sape"),
        F.avg(F.col("e") * F.col("e")).alias("_mse"),
        F.regr_sxy("g", "p").alias("_sxy"), F.regr_sxx("g", "p").alias("_spp"), F.regr_syy("g", "p").alias("_sgg"),
    )
    rsq = F.when((F.col("_spp") > 0) & (F.col("_sgg") > 0), F.col("_sxy") * F.col("_sxy") / (F.col("_spp") * F.col("_sgg")))
    return m.select(
        F.lit("persistence").alias("model_id"), "n", "mae", (100 * F.col("_ape")).alias("mape"),
        F.when(F.col("_naive") > 0, F.col("mae") / F.col("_naive")).alias("mase"),
        (100 * F.col("_sape")).alias("smape"), F.sqrt("_mse").alias("rmse"), rsq.alias("rsq"),
    )


FORECAST_ACCURACY_SQL = _PERSISTENCE_SQL + """
, t AS (SELECT *, g - p AS e FROM s WHERE split = 'test')
SELECT 'persistence' AS model_id, count(*) AS n, avg(abs(e)) AS mae, 100 * avg(CASE WHEN g <> 0 THEN abs(e / g) END) AS mape,
  CASE WHEN avg(abs(g - g_prev)) > 0 THEN avg(abs(e)) / avg(abs(g - g_prev)) END AS mase,
  100 * avg(CASE WHEN abs(g) + abs(p) > 0 THEN 2 * abs(e) / (abs(g) + abs(p)) END) AS smape,
  sqrt(avg(e * e)) AS rmse,
  CASE WHEN regr_sxx(g, p) > 0 AND regr_syy(g, p) > 0 THEN regr_sxy(g, p) * regr_sxy(g, p) / (regr_sxx(g, p) * regr_syy(g, p)) END AS rsq
FROM t
"""


def forecast_band_table(spark: SparkSession, tables_dir: str, z: float = 1.96) -> DataFrame:
    """History as 'actual' rows stacked with test-period predictions and a band of z times the device's test RMSE."""
    s = persistence_rows(spark, tables_dir)
    rmse = s.where(F.col("split") == "test").groupBy(DEVICE).agg(
        F.sqrt(F.avg((F.col("g") - F.col("p")) * (F.col("g") - F.col("p")))).alias("_rmse")
    )
    actual = s.select(
        "reading_id", DEVICE, "ts", F.lit("actual").alias("kind"), F.col("g").alias("value"),
        F.lit(None).cast("double").alias("lo"), F.lit(None).cast("double").alias("hi"),
    )
    pred = s.where(F.col("split") == "test").join(rmse, DEVICE).select(
        "reading_id", DEVICE, "ts", F.lit("prediction").alias("kind"), F.col("p").alias("value"),
        (F.col("p") - z * F.col("_rmse")).alias("lo"), (F.col("p") + z * F.col("_rmse")).alias("hi"),
    )
    return actual.unionByName(pred)


FORECAST_BAND_SQL = _PERSISTENCE_SQL + """
, e AS (SELECT device_id, sqrt(avg((g - p) * (g - p))) AS rmse FROM s WHERE split = 'test' GROUP BY 1)
SELECT reading_id, device_id, ts, 'actual' AS kind, g AS value, NULL::DOUBLE AS lo, NULL::DOUBLE AS hi FROM s
UNION ALL
SELECT reading_id, s.device_id, ts, 'prediction', p, p - 1.96 * rmse, p + 1.96 * rmse FROM s JOIN e USING (device_id) WHERE split = 'test'
"""

# --------------------------------------------------------------------------- trend fit per device

TREND_TERMS = [f"b{k}" for k in range(1, 7)] + ["hour", "wday"]


def glucose_trend_fit(spark: SparkSession, tables_dir: str, min_rows: int = 10) -> DataFrame:
    """Per-device least squares of glucose on a degree-6 time basis plus hour and weekday; in-sample fitted values."""
    r = readings_r(spark, tables_dir).select("reading_id", DEVICE, "ts", "g").where(F.col("g").isNotNull())
    r = r.withColumn("_s", epoch_seconds("ts"))
    span = r.groupBy(DEVICE).agg(F.min("_s").alias("_lo"), F.max("_s").alias("_hi"))
    u = F.when(F.col("_hi") > F.col("_lo"), (F.col("_s") - F.col("_lo")) / (F.col("_hi") - F.col("_lo"))).otherwise(0.0)
    x = r.join(span, DEVICE).withColumn("u", u.cast("double"))
    x = x.select("reading_id", DEVICE, "ts", "g", *bernstein_terms(F.col("u")), F.hour("ts").alias("hour"), F.dayofweek("ts").alias("wday"))
    coefs = fit_ols_by_group(x, [DEVICE], "g", TREND_TERMS, min_rows=min_rows)
    return x.join(coefs, DEVICE, "left").select(
        "reading_id", DEVICE, "ts", F.col("g").alias("actual"), group_prediction(TREND_TERMS).alias("fitted")
    )


# --------------------------------------------------------------------------- feature table

FEATURE_CALENDAR = ["hour", "wday", "day", "qday", "week", "week2", "week3", "week4", "hour12", "mweek"]


@dataclass
class GlucoseScaling:
    """Fitted z-score state for glucose and its 4-reading change."""

    mean: dict = field(default_factory=dict)
    sd: dict = field(default_factory=dict)

    @classmethod
    def fit(cls, df: DataFrame, cols=("g", "change_4")) -> "GlucoseScaling":
        row = df.agg(*[F.avg(c).alias(f"m_{c}") for c in cols], *[F.stddev_samp(c).alias(f"s_{c}") for c in cols]).first()
        return cls({c: row[f"m_{c}"] for c in cols}, {c: row[f"s_{c}"] for c in cols})

    def z(self, c: str):
        m, s = self.mean.get(c), self.sd.get(c)
        if m is None or not s:
            return F.lit(None).cast("double")
        return (F.col(c) - F.lit(m)) / F.lit(s)

    def save(self, spark: SparkSession, path: str) -> None:
        spark.createDataFrame([(json.dumps(asdict(self)),)], "state string").coalesce(1).write.mode("overwrite").text(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "GlucoseScaling":
        return cls(**json.loads(spark.read.text(path).first()[0]))


def _change_series(spark: SparkSession, tables_dir: str, extra_offsets=None) -> DataFrame:
    r = readings_r(spark, tables_dir).select("reading_id", DEVICE, "ts", "g").where(F.col("g").isNotNull())
    offsets = {f"_lag_{k}": ("g", k) for k in GLUCOSE_LAGS}
    offsets.update(extra_offsets or {})
    s = device_series(r, offsets=offsets, size="_m")
    return s.select("*", *[F.coalesce(F.col("g") - F.col(f"_lag_{k}"), F.lit(0.0)).alias(f"change_{k}") for k in GLUCOSE_LAGS])


def _with_z_lags(df: DataFrame, scaling: GlucoseScaling, lags=GLUCOSE_LAGS) -> DataFrame:
    scored = df.withColumn("g_z", scaling.z("g")).withColumn("change4_z", scaling.z("change_4"))
    return device_series(scored, offsets={f"lag_{k}": ("g_z", k) for k in lags}, position=None)


def build_feature_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-reading modelling table (see :func:`glucose_feature_build`), not yet written."""
    s = _change_series(spark, tables_dir)
    scaling = GlucoseScaling.fit(s)
    out = _with_z_lags(s, scaling)
    return out.select(
        "reading_id", DEVICE, "ts", "g", *[f"change_{k}" for k in GLUCOSE_LAGS], "g_z", "change4_z",
        *[f"lag_{k}" for k in GLUCOSE_LAGS], *calendar_columns("ts", FEATURE_CALENDAR),
    )


def glucose_feature_build(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write the per-reading modelling table (changes, z-scores, lags, calendar fields) and read it back.

    The table is written as Parquet partitioned by nothing but split into files
    by Spark's tasks, under ``output_dir`` or a fresh folder of the session's
    work root; downstream model jobs read it instead of recomputing the windows.
    """
    path = (output_dir or run_folder(spark, "glucose_feature_build")) + "/features"
    build_feature_table(spark, tables_dir).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


FEATURE_TABLE_SQL = f"""
WITH {READINGS_SQL},
a AS (SELECT reading_id, device_id, ts, g,
  coalesce(g - lag(g, 4) OVER w, 0.0) AS change_4, coalesce(g - lag(g, 8) OVER w, 0.0) AS change_8,
  coalesce(g - lag(g, 12) OVER w, 0.0) AS change_12, coalesce(g - lag(g, 16) OVER w, 0.0) AS change_16
  FROM r WHERE g IS NOT NULL WINDOW w AS (PARTITION BY device_id ORDER BY ts, reading_id)),
st AS (SELECT avg(g) mg, stddev_samp(g) sg, avg(change_4) mc, stddev_samp(change_4) sc FROM a),
z AS (SELECT a.*, (g - mg) / nullif(sg, 0) AS g_z, (change_4 - mc) / nullif(sc, 0) AS change4_z FROM a, st),
c AS (SELECT *, CAST((dayofyear(ts) - 1) // 7 + 1 AS INT) AS week, CAST(dayofweek(ts) + 1 AS INT) AS wday FROM z)
SELECT reading_id, device_id, ts, g, change_4, change_8, change_12, change_16, g_z, change4_z,
  lag(g_z, 4) OVER w AS lag_4, lag(g_z, 8) OVER w AS lag_8, lag(g_z, 12) OVER w AS lag_12, lag(g_z, 16) OVER w AS lag_16,
  CAST(hour(ts) AS INT) AS hour, wday, CAST(day(ts) AS INT) AS day,
  CAST(date_diff('day', date_trunc('quarter', ts), ts) + 1 AS INT) AS qday, week,
  week % 2 AS week2, week % 3 AS week3, week % 4 AS week4, CAST(hour(ts) % 12 AS INT) AS hour12,
  CAST((day(ts) + dayofweek(date_trunc('month', ts)) + 1 - 2) // 7 + 1 AS INT) AS mweek
FROM c WINDOW w AS (PARTITION BY device_id ORDER BY ts, reading_id)
"""


def glucose_feature_replay(spark: SparkSession, tables_dir: str, train_fraction: float = 0.8, output_dir: str | None = None) -> DataFrame:
    """Fit the glucose scaling on each device's first 80% of readings, save it, reload it and apply it to every reading.

    The later 20% never influence the statistics; the saved state is what is
    applied, so replaying it on new data gives the same features.  Output: one
    row per reading with glucose, split, g_z, change4_z and z-scored lags 4 to 16.
    """
    s = _change_series(spark, tables_dir)
    s = s.withColumn("split", F.when(F.col("position") <= F.floor(F.col("_m") * F.lit(train_fraction)), "train").otherwise("later"))
    path = (output_dir or run_folder(spark, "glucose_feature_replay")) + "/scaling_state"
    GlucoseScaling.fit(s.where(F.col("split") == "train")).save(spark, path)
    scaling = GlucoseScaling.load(spark, path)
    out = _with_z_lags(s, scaling)
    return out.select("reading_id", DEVICE, "ts", "split", "g", "g_z", "change4_z", *[f"lag_{k}" for k in GLUCOSE_LAGS])


# --------------------------------------------------------------------------- linear forecasts


def _z_lag_frame(
    spark: SparkSession, tables_dir: str, lags=ALL_LAGS, *, glucose_only: bool = False, flag_lags: dict | None = None, carry=()
) -> DataFrame:
    """Readings with standardized glucose ``z``, its lags, any flag lags and a split by time, per device.

    Lags count all readings, or with ``glucose_only`` those that have glucose.  Readings
    without glucose or one of its lags are dropped; of the others, each device's last
    tenth is 'test'.
    """
    r = readings_r(spark, tables_dir)
    flags = {c for c, _ in (flag_lags or {}).values()}
    r = r.select("reading_id", DEVICE, "ts", "g", *sorted(flags | set(carry)))
    if glucose_only:
        r = r.where(F.col("g").isNotNull())
    mean, sd = r.agg(F.avg("g"), F.stddev_samp("g")).first()
    offsets = {f"lag_{k}": ("g", k) for k in lags}
    series = device_series(r, offsets={**offsets, **(flag_lags or {})}, where=all_present(["g", *offsets]), size="_m")
    z = {name: (F.col(c) - F.lit(mean)) / F.lit(sd) for name, c in {"z": "g", **{c: c for c in offsets}}.items()} if sd else {"z": F.lit(None)}
    return series.withColumns(z).where(F.col("z").isNotNull()).withColumn("split", last_share_split(TEST_SHARE))


def _coefficient_frame(spark: SparkSession, fit) -> DataFrame:
    return spark.createDataFrame(fit.coefficient_rows(), "term string, estimate double, std_error double, t_value double, p_value double")


LINEAR_FEATURES = [f"lag_{k}" for k in ALL_LAGS] + ["hour", "wday", "day", "week"]


def glucose_linear_forecast(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Least-squares forecast of standardized glucose from lags 4..16 and calendar fields; test-period predictions.

    The fitted coefficients (with standard errors) are written as a table, which
    is the saved model, and predictions are made from the saved table.
    """
    f = _z_lag_frame(spark, tables_dir).withColumns(
        {"hour": F.hour("ts"), "wday": F.dayofweek("ts"), "day": F.dayofmonth("ts"),
         "week": (F.floor((F.dayofyear("ts") - 1) / 7) + 1).cast("int")}
    )
    fit = fit_ols(f.where(F.col("split") == "train"), "z", LINEAR_FEATURES)
    folder = output_dir or run_folder(spark, "glucose_linear_forecast")
    _coefficient_frame(spark, fit).coalesce(1).write.mode("overwrite").parquet(folder + "/coefficients")
    saved = {r["term"]: r["estimate"] for r in spark.read.parquet(folder + "/coefficients").collect()}
    pred = F.lit(saved["intercept"] or 0.0)
    for term in LINEAR_FEATURES:
        if saved.get(term) is not None:
            pred = pred + F.lit(saved[term]) * F.col(term)
    test = f.where(F.col("split") == "test")
    return test.select("reading_id", DEVICE, "ts", F.col("z").alias("actual"), pred.alias("prediction")).withColumn(
        "residual", F.col("actual") - F.col("prediction")
    )


WEIGHTED_FEATURES = [f"lag_{k}" for k in ALL_LAGS] + ["hour", "wday"]


def glucose_weighted_forecast(spark: SparkSession, tables_dir: str, other_share: float = 0.001) -> DataFrame:
    """Linear glucose forecast fitted by weighted least squares with inverse-flag-frequency reading weights.

    A reading weighs as its first set flag (catalog priority); readings with no
    flag set weigh ``other_share`` times the mean flag weight.  The weight is
    never a predictor.
    """
    flags = flags_in_priority(spark, tables_dir)
    weights = inverse_frequency_weights(readings_r(spark, tables_dir), flags)
    seen = [w for w in weights.values() if w is not None]
    default = other_share * (sum(seen) / len(seen)) if seen else other_share
    weight = F.lit(default)
    for flag in reversed(flags):
        if weights.get(flag) is not None:
            weight = F.when(F.col(flag) == 1, F.lit(weights[flag])).otherwise(weight)
    f = _z_lag_frame(spark, tables_dir, glucose_only=True, carry=flags)
    f = f.withColumns({"hour": F.hour("ts"), "wday": F.dayofweek("ts"), "weight": weight})
    fit = fit_ols(f.where(F.col("split") == "train"), "z", WEIGHTED_FEATURES, weight="weight")
    test = f.where(F.col("split") == "test")
    return test.select("reading_id", F.col("z").alias("actual"), fit.prediction().alias("prediction"), "weight")


def glucose_flag_lag_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Coefficients of standardized glucose on its lags 4 and 8 plus every event flag 4 and 8 readings earlier."""
    raw_flags = [c for c in flag_columns(readings_r(spark, tables_dir)) if c != "flag_none"]
    flag_offsets = {f"_{c}_lag_{k}": (c, k) for c in raw_flags for k in (4, 8)}
    f = _z_lag_frame(spark, tables_dir, lags=(4, 8), flag_lags=flag_offsets)
    terms = ["lag_4", "lag_8"] + [f"{c}_lag_{k}" for c in raw_flags for k in (4, 8)]
    f = f.withColumns({f"{c}_lag_{k}": F.coalesce(F.col(f"_{c}_lag_{k}"), F.lit(0)) for c in raw_flags for k in (4, 8)})
    fit = fit_ols(f.where(F.col("split") == "train"), "z", terms)
    return _coefficient_frame(spark, fit)
