from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from quillon.operators.regression import fit_ols, fit_ols_by_group
from quillon.plans import glucose_forecast as gf
from quillon.plans.common import READINGS_SQL
from tests.conftest import assert_matches_sql, duck

CASES = [
    (gf.forecast_residuals, gf.PERSISTENCE_RESIDUALS_SQL),
    (gf.regression_metrics, gf.REGRESSION_METRICS_SQL),
    (gf.forecast_accuracy, gf.FORECAST_ACCURACY_SQL),
    (gf.forecast_band_table, gf.FORECAST_BAND_SQL),
    (gf.glucose_feature_build, gf.FEATURE_TABLE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_job_matches_sql(spark, request, which, job, sql):
    d = request.getfixturevalue(which)
    assert_matches_sql(job(spark, d), d, sql)


def test_ols_matches_lstsq_and_drops_aliased(spark):
    rng = np.random.default_rng(7)
    x = rng.normal(size=(200, 3))
    y = 1.5 + x @ np.array([2.0, -1.0, 0.5]) + rng.normal(scale=0.1, size=200)
    rows = [(float(y[i]), float(x[i, 0]), float(x[i, 1]), float(x[i, 2]), 2 * float(x[i, 0]), 0.0) for i in range(200)]
    df = spark.createDataFrame(rows, "y double, a double, b double, c double, a2 double, zero double")
    fit = fit_ols(df, "y", ["a", "a2", "b", "zero", "c"])
    design = np.column_stack([np.ones(200), x])
    beta, *_ = np.linalg.lstsq(design, y, rcond=None)
    est = dict(zip(fit.terms, fit.estimate))
    assert est["a2"] is None and est["zero"] is None
    assert np.allclose([est["intercept"], est["a"], est["b"], est["c"]], beta, atol=1e-9)
    resid = y - design @ beta
    sigma2 = resid @ resid / (200 - 4)
    se = np.sqrt(np.diag(sigma2 * np.linalg.inv(design.T @ design)))
    assert np.allclose([s for s in fit.std_error if s is not None], se, rtol=1e-6)


def test_weighted_ols_equals_repeated_rows(spark):
    rows = [(1.0, 0.0, 1.0), (2.0, 1.0, 3.0), (2.5, 2.0, 2.0), (4.5, 3.0, 1.0)]
    df = spark.createDataFrame(rows, "y double, x double, w double")
    repeated = spark.createDataFrame([(y, x) for y, x, w in rows for _ in range(int(w))], "y double, x double")
    a = fit_ols(df, "y", ["x"], weight="w").estimate
    b = fit_ols(repeated, "y", ["x"]).estimate
    assert np.allclose(a, b)


def test_per_group_fit(spark):
    rows = [(k, float(i), 3.0 * k + (k + 1) * float(i)) for k in range(3) for i in range(12)]
    df = spark.createDataFrame(rows, "k int, x double, y double")
    coefs = {r["k"]: r["coef"] for r in fit_ols_by_group(df, ["k"], "y", ["x"]).collect()}
    for k in range(3):
        assert np.allclose(coefs[k], [3.0 * k, k + 1.0])


def test_lag_regression_and_summary(spark, small_dir):
    coef = {r["term"]: r for r in gf.glucose_lag_regression(spark, small_dir).collect()}
    summary = gf.glucose_fit_summary(spark, small_dir).first()
    assert coef["lag_4"]["rank"] in (1, 2) and coef["intercept"]["n"] == summary["n"]
    assert 0 < summary["r2"] <= 1 and summary["resid_min"] <= summary["resid_median"] <= summary["resid_max"]
    assert summary["f_stat"] > 0 and coef["lag_4"]["p_value"] < 0.05
    rows = duck(small_dir).execute(f"""WITH {READINGS_SQL}, l AS (SELECT g, lag(g, 4) OVER (PARTITION BY device_id ORDER BY ts, reading_id) AS p FROM r)
        SELECT p, g FROM l WHERE g IS NOT NULL AND p IS NOT NULL""").fetchnumpy()
    slope, intercept = np.polyfit(rows["p"], rows["g"], 1)
    assert (coef["lag_4"]["estimate"], coef["intercept"]["estimate"]) == pytest.approx((slope, intercept))
    assert summary["r2"] == pytest.approx(np.corrcoef(rows["p"], rows["g"])[0, 1] ** 2)


def test_linear_forecasts_meet_quality_bar(spark, small_dir):
    out = gf.glucose_linear_forecast(spark, small_dir)
    stats = out.agg(
        F.sum(F.col("residual") ** 2).alias("sse"), F.var_pop("actual").alias("v"), F.count(F.lit(1)).alias("n")
    ).first()
    r2 = 1 - stats["sse"] / (stats["v"] * stats["n"])
    assert r2 >= 0.5
    weighted = gf.glucose_weighted_forecast(spark, small_dir)
    w = weighted.agg(F.sum((F.col("actual") - F.col("prediction")) ** 2), F.var_pop("actual"), F.count(F.lit(1))).first()
    assert 1 - w[0] / (w[1] * w[2]) >= 0.5


def test_trend_fit_matches_numpy(spark, small_dir):
    out = gf.glucose_trend_fit(spark, small_dir).toPandas()
    days = (out.ts - out.ts.min()).dt.total_seconds()
    for _, grp in out.groupby("device_id"):
        if len(grp) < 10:
            assert grp["fitted"].isna().all()
            continue
        u = days[grp.index] - days[grp.index].min()
        u = (u / max(u.max(), 1)).to_numpy()
        # Any basis of the polynomials of degree 6 gives the same fitted values.
        x = np.column_stack([np.polynomial.legendre.legvander(2 * u - 1, 6), grp.ts.dt.hour, (grp.ts.dt.dayofweek + 1) % 7 + 1])
        want = x @ np.linalg.lstsq(x, grp.actual.to_numpy(), rcond=None)[0]
        assert np.allclose(grp.fitted, want, atol=1e-4)
