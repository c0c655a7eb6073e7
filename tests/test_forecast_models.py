from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F
from quillon.plans import forecast_models as fm
from quillon.plans import glucose_forecast as gf
from quillon.plans.common import READINGS_SQL
from tests.conftest import duck

ALL_LAGS = [f"lag_{k}" for k in range(4, 17)]


def lagged_readings(tables_dir, flags=False):
    """Lags over all readings of a device, rows with a null dropped, its last tenth marked as test."""
    con = duck(tables_dir)
    names = [r[0] for r in con.execute("DESCRIBE sensor_readings").fetchall() if r[0].startswith("flag_") and r[0] != "flag_none"] if flags else []
    lags = {f"lag_{k}": f"lag(g, {k})" for k in range(4, 17)} | {f"{c}_lag_{k}": f"lag({c}, {k})" for c in names for k in (4, 8)}
    sql = f"""
    WITH {READINGS_SQL},
    l AS (SELECT reading_id, device_id, ts, g, {", ".join(f"{v} OVER s AS {k}" for k, v in lags.items())},
                 hour(ts) AS hour, dayofweek(ts) + 1 AS wday, day(ts) AS day, (dayofyear(ts) - 1) // 7 + 1 AS week
          FROM r WINDOW s AS (PARTITION BY device_id ORDER BY ts, reading_id)),
    k AS (SELECT * FROM l WHERE g IS NOT NULL AND {" AND ".join(f"{c} IS NOT NULL" for c in lags)})
    SELECT *, row_number() OVER s > count(*) OVER (PARTITION BY device_id) - ceil(0.1 * count(*) OVER (PARTITION BY device_id)) AS test,
           lag(g) OVER s AS before, lag(device_id) OVER s AS same
    FROM k WINDOW s AS (PARTITION BY device_id ORDER BY ts, reading_id) ORDER BY device_id, ts, reading_id"""
    moments = con.execute(f"WITH {READINGS_SQL} SELECT avg(g), stddev_samp(g) FROM r").fetchone()
    return con.execute(sql).df(), list(lags), moments


def least_squares(rows, y, features):
    """Fit on the rows before the test period; predictions of all rows."""
    x = np.column_stack([np.ones(len(rows)), rows[features].to_numpy(float)])
    train = ~rows.test.to_numpy()
    return x @ np.linalg.lstsq(x[train], y[train], rcond=None)[0]


def test_linear_forecast_matches_numpy(spark, odd_dir, tmp_path):
    rows, lags, (mean, sd) = lagged_readings(odd_dir)
    rows[["g", *lags]] = (rows[["g", *lags]] - mean) / sd
    predicted = least_squares(rows, rows.g.to_numpy(), [*lags, "hour", "wday", "day", "week"])
    want = {i: (z, p) for i, z, p, test in zip(rows.reading_id, rows.g, predicted, rows.test) if test}
    got = {r.reading_id: r for r in gf.glucose_linear_forecast(spark, odd_dir, output_dir=str(tmp_path)).collect()}
    assert set(got) == set(want)
    for i, (z, p) in want.items():
        assert (got[i].actual, got[i].prediction, got[i].residual) == pytest.approx((z, p, z - p), abs=1e-6)
    sse, sst = sum(r.residual**2 for r in got.values()), np.var([r.actual for r in got.values()]) * len(got)
    assert 1 - sse / sst >= 0.5
    saved = spark.read.parquet(str(tmp_path / "coefficients"))
    assert saved.count() == 18 and saved.filter("std_error is null").count() == 0


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_comparison_scores_match_numpy(spark, request, which):
    d = request.getfixturevalue(which)
    rows, features, _ = lagged_readings(d, flags=True)
    g, test = rows.g.to_numpy(), rows.test.to_numpy()
    first_test = test & ~np.append(False, test[:-1] & (rows.device_id.to_numpy()[1:] == rows.device_id.to_numpy()[:-1]))
    before = np.where(first_test, np.nan, rows.before.to_numpy(float))
    predicted = {
        "persistence": rows.lag_4.to_numpy(),
        "linear": least_squares(rows, g, [*ALL_LAGS, "hour", "wday"]),
        "flags": least_squares(rows, g, [*features, "hour", "wday"]),
    }
    got = {(r.model, r.split): r for r in fm.glucose_forecast_comparison(spark, d).collect()}
    assert len(got) == 8
    for model, p in predicted.items():
        for split, at in (("train", ~test), ("test", test)):
            if model == "flags" and split == "test":
                continue  # an event that never occurred in training has no coefficient here and any in numpy
            e, r = (g - p)[at], got[model, split]
            mae = np.abs(e).mean()
            naive = np.nanmean(np.abs(g - before)[at])
            mape = 100 * np.abs(e / np.where(g[at] == 0, np.nan, g[at]))
            want = len(e), mae, np.sqrt((e**2).mean()), np.nanmean(mape), mae / naive, np.corrcoef(g[at], p[at])[0, 1] ** 2
            assert (r.n, r.mae, r.rmse, r.mape, r.mase, r.rsq) == pytest.approx(want, rel=1e-6)
    assert got["boosted", "test"].rmse < got["persistence", "test"].rmse


def test_next_steps_of_short_series(spark):
    rows = [(1, f"2024-01-01 00:{i:02}:00", float(i), i, 20 - i) for i in range(1, 21)] + [(2, "2024-01-01 23:50:00", 5.0, 1, 0)]
    series = spark.createDataFrame(rows, "device_id long, ts string, g double, position int, back long").withColumn("ts", F.col("ts").cast("timestamp_ntz"))
    steps = {(r.device_id, r.step): r for r in fm.next_steps(series).collect()}
    assert len(steps) == 8 and steps[1, 1].lag_4 == 17 and steps[1, 4].lag_16 == 8 and steps[1, 1].actual is None
    assert steps[2, 4].lag_4 == 5 and steps[2, 1].lag_4 is None and steps[2, 1].hour == 0
    held = {(r.device_id, r.step): r for r in fm.next_steps(series, withheld=4).collect()}
    assert set(held) == {(1, s) for s in range(1, 5)} and held[1, 2].actual == 18 and held[1, 2].lag_4 == 14


def test_flag_lag_forecast_matches_numpy(spark, odd_dir):
    """Flags missing before a series starts count as not set."""
    got = {r.term: r.estimate for r in gf.glucose_flag_lag_forecast(spark, odd_dir).collect()}
    con = duck(odd_dir)
    flags = [r[0] for r in con.execute("DESCRIBE sensor_readings").fetchall() if r[0].startswith("flag_") and r[0] != "flag_none"]
    taken = [f"coalesce(lag({c}, {k}) OVER s, 0) AS {c}_lag_{k}" for c in flags for k in (4, 8)]
    rows = con.execute(f"""
        WITH {READINGS_SQL}, m AS (SELECT avg(g) AS mean, stddev_samp(g) AS sd FROM r),
        l AS (SELECT device_id, ts, reading_id, (g - mean) / sd AS z, (lag(g, 4) OVER s - mean) / sd AS lag_4,
                     (lag(g, 8) OVER s - mean) / sd AS lag_8, {", ".join(taken)} FROM r, m WINDOW s AS (PARTITION BY device_id ORDER BY ts, reading_id))
        SELECT * EXCLUDE (ts, reading_id), row_number() OVER (PARTITION BY device_id ORDER BY ts, reading_id) > count(*) OVER (PARTITION BY device_id)
               - ceil(0.1 * count(*) OVER (PARTITION BY device_id)) AS test
        FROM l WHERE z IS NOT NULL AND lag_4 IS NOT NULL AND lag_8 IS NOT NULL""").df()
    kept = [t for t, b in got.items() if b is not None and t != "intercept"]
    train = rows[~rows.test]
    x = np.column_stack([np.ones(len(train)), train[kept].to_numpy(float)])
    want = np.linalg.lstsq(x, train.z.to_numpy(), rcond=None)[0]
    assert [got["intercept"], *(got[t] for t in kept)] == pytest.approx(want.tolist(), abs=1e-6)
