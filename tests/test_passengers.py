from __future__ import annotations

import pytest

from quillon.operators.stats import t_quantile, t_two_sided_p
from quillon.plans import passenger_profile as pp
from tests.conftest import duck


def test_t_distribution_known_values():
    # two-sided 5% critical values of Student t
    assert abs(t_quantile(0.975, 10) - 2.228139) < 1e-5
    assert abs(t_quantile(0.975, 1000) - 1.962339) < 1e-5
    assert abs(t_two_sided_p(2.228139, 10) - 0.05) < 1e-6


def test_trendline_matches_closed_form(spark, small_dir):
    rows = {r["age"]: r for r in pp.age_fare_trendline(spark, small_dir).collect()}
    con = duck(small_dir)
    n, b, a, r2, mx, sxx, syy, sxy = con.execute(
        "SELECT regr_count(fare, age), regr_slope(fare, age), regr_intercept(fare, age), regr_r2(fare, age), "
        "avg(age), regr_sxx(fare, age), regr_syy(fare, age), regr_sxy(fare, age) FROM passengers "
        "WHERE age IS NOT NULL AND fare IS NOT NULL"
    ).fetchone()
    s = ((syy - sxy * sxy / sxx) / (n - 2)) ** 0.5
    tq = t_quantile(0.975, n - 2)
    for age, row in rows.items():
        fit = a + b * age
        half = tq * s * (1 / n + (age - mx) ** 2 / sxx) ** 0.5
        assert row["n"] == n and abs(row["slope"] - b) < 1e-9 and abs(row["r2"] - r2) < 1e-9
        assert abs(row["fitted"] - fit) < 1e-6 and abs(row["band_high"] - (fit + half)) < 1e-6


def test_classification_report_edge_case(spark):
    # actual 0, 0, 1, 1 with every prediction 0
    cells = spark.createDataFrame([(0, 0, 2), (0, 1, 0), (1, 0, 2), (1, 1, 0)], "actual int, predicted int, n bigint")
    rep = {r["label"]: r for r in pp.classification_report(cells).collect()}
    assert rep["0"]["precision"] == 0.5 and rep["0"]["recall"] == 1.0 and abs(rep["0"]["f1"] - 2 / 3) < 1e-12
    assert rep["1"]["precision"] == 0.0 and rep["1"]["recall"] == 0.0 and rep["1"]["f1"] == 0.0
