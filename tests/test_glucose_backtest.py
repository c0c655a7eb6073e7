from __future__ import annotations

import numpy as np
import pytest

from quillon.plans.common import READINGS_SQL
from quillon.plans.glucose_backtest import FEATURES, glucose_rolling_backtest, weekly_frame
from tests.conftest import duck

ROWS_SQL = f"""
WITH {READINGS_SQL},
l AS (SELECT date_trunc('week', ts) AS week, g, {", ".join(f"lag(g, {k}) OVER s AS lag_{k}" for k in range(4, 17))},
      hour(ts) AS hour, dayofweek(ts) + 1 AS wday FROM r WINDOW s AS (PARTITION BY device_id ORDER BY ts, reading_id))
SELECT week, g, {", ".join(FEATURES)} FROM l
WHERE g IS NOT NULL AND {" AND ".join(f"lag_{k} IS NOT NULL" for k in range(4, 17))}
"""


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_every_week_matches_a_fit_on_all_earlier_weeks(spark, request, which):
    d = request.getfixturevalue(which)
    rows = duck(d).execute(ROWS_SQL).df()
    x = np.column_stack([np.ones(len(rows)), rows[FEATURES].to_numpy(float)])
    y, week = rows["g"].to_numpy(), rows["week"].to_numpy()
    got = {np.datetime64(r.week_start): r for r in glucose_rolling_backtest(spark, d).collect()}
    assert set(got) == set(week.astype("datetime64[us]"))
    for start, row in got.items():
        train, test = week < start, week == start
        assert (row.n_train, row.n_test) == (train.sum(), test.sum())
        assert row.persistence_rmse == pytest.approx(np.sqrt(np.mean((y[test] - x[test, 1]) ** 2)))
        if train.sum() < 100:
            assert row.rmse is None and row.mae is None and row.r2 is None
            continue
        e = y[test] - x[test] @ np.linalg.lstsq(x[train], y[train], rcond=None)[0]
        assert row.rmse == pytest.approx(np.sqrt(np.mean(e**2)), rel=1e-6)
        assert row.mae == pytest.approx(np.mean(np.abs(e)), rel=1e-6)
        sst = np.sum((y[test] - y[test].mean()) ** 2)
        assert row.r2 == (pytest.approx(1 - np.sum(e**2) / sst, rel=1e-5, abs=1e-6) if sst > 0 else None)


def test_readings_without_glucose_count_as_places(spark, odd_dir):
    assert weekly_frame(spark, odd_dir).count() == len(duck(odd_dir).execute(ROWS_SQL).fetchall())
