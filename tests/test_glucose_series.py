from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from quillon.operators.sequence import sequence
from quillon.plans import glucose_series as gs
from quillon.plans import readings_tables as rt
from tests.conftest import assert_matches_sql

CASES = [
    (gs.device_timestamp_parse, gs.PARSED_DEVICE_TIMESTAMPS_SQL),
    (gs.readings_time_order, gs.READING_POSITIONS_SQL),
    (gs.glucose_lags, gs.GLUCOSE_LAGS_SQL),
    (gs.glucose_leads, gs.GLUCOSE_LEADS_SQL),
    (gs.glucose_changes, gs.GLUCOSE_CHANGES_SQL),
    (gs.series_holdout_last_n, gs.LAST_N_HOLDOUT_SQL),
    (gs.series_split_by_fraction, gs.FRACTION_SPLIT_SQL),
    (gs.split_plan_summary, gs.SPLIT_SUMMARY_SQL),
    (gs.calendar_features, gs.CALENDAR_SIGNATURE_SQL),
    (gs.glucose_standardize, gs.GLUCOSE_Z_SQL),
    (gs.glucose_normalize_fitted, gs.FITTED_NORMALIZE_SQL),
    (gs.glucose_spline_basis, gs.SPLINE_BASIS_SQL),
    (gs.glucose_training_sample, gs.TRAINING_SAMPLE_SQL),
    (gs.glucose_histogram, gs.GLUCOSE_HISTOGRAM_SQL),
    (gs.glucose_loess_trend, gs.LOESS_TREND_SQL),
    (rt.flags_long, rt.FLAGS_LONG_SQL),
    (rt.flag_frequencies, rt.FLAG_FREQUENCIES_SQL),
    (rt.flag_inverse_weights, rt.FLAG_WEIGHTS_SQL),
    (rt.readings_with_device, rt.READINGS_WITH_DEVICE_SQL),
    (rt.reading_column_profile, rt.READING_COLUMN_PROFILE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_job_matches_sql(spark, request, which, job, sql):
    d = request.getfixturevalue(which)
    assert_matches_sql(job(spark, d), d, sql)


def test_series_over_many_partitions_equal_plain_windows(spark, odd_dir):
    """Series cut into many partitions and blocks give the positions and offsets of a plain window."""
    r = gs.readings_r(spark, odd_dir).select("reading_id", "device_id", "ts", "g")
    offsets = {"lag4": ("g", 4), "lag16": ("g", 16), "lead12": ("g", -12)}
    cols = ["reading_id", "position", "n", "lag4", "lag16", "lead12"]

    def plain(keys, lags):
        w = Window.partitionBy(*keys).orderBy("ts", "reading_id")
        taken = [(F.lag("g", k) if k > 0 else F.lead("g", -k)).over(w).alias(c) for c, (_, k) in lags.items()]
        return r.select("*", F.row_number().over(w).alias("position"), F.count("*").over(Window.partitionBy(*keys)).alias("n"), *taken)

    one = plain(["device_id"], offsets).select(cols)
    chunked = sequence(r, ["device_id"], ["ts", "reading_id"], offsets=offsets, size="n", block_rows=300).select(cols)
    assert sorted(map(tuple, one.collect())) == sorted(map(tuple, chunked.collect()))
    glob1 = plain([], {"lag4": ("g", 4)}).select("reading_id", "position", "lag4")
    glob2 = sequence(r, [], ["ts", "reading_id"], offsets={"lag4": ("g", 4)}, block_rows=1000).select("reading_id", "position", "lag4")
    assert sorted(map(tuple, glob1.collect())) == sorted(map(tuple, glob2.collect()))


def test_quartiles_approx_rank_error(spark, small_dir):
    out = gs.glucose_quartiles_approx(spark, small_dir).collect()
    g = gs.readings_r(spark, small_dir).select("device_id", "g").where(F.col("g").isNotNull()).collect()
    import math

    for row in out:
        vals = sorted(x["g"] for x in g if row["device_id"] is None or x["device_id"] == row["device_id"])
        assert row["n"] == len(vals)
        for p, name in [(0.1, "p10"), (0.25, "p25"), (0.5, "p50"), (0.75, "p75"), (0.9, "p90")]:
            target = math.ceil(p * len(vals))
            v = row[name]
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * len(vals) + 1


def test_smoothed_values_match_numpy(spark, small_dir):
    """Every grid hour with 3 or more reading times has the value of a local quadratic fit."""
    readings = gs.readings_r(spark, small_dir).select("device_id", "ts", "g").where("g IS NOT NULL").toPandas()
    by_device = {k: (v["ts"].to_numpy(), v["g"].to_numpy()) for k, v in readings.groupby("device_id")}
    for row in gs.glucose_loess_trend(spark, small_dir).collect():
        ts, g = by_device[row.device_id]
        d = (ts - np.datetime64(row.t)) / np.timedelta64(1, "s") / 43200
        near = np.abs(d) < 1
        d, g = d[near], g[near]
        assert row.n_used == len(d)
        if len(set(d)) < 3:
            assert row.smooth is None
            continue
        root, mid = np.sqrt((1 - np.abs(d) ** 3) ** 3), d.mean()
        scale = np.abs(d - mid).max()
        design = np.vander((d - mid) / scale, 3)
        coef = np.linalg.lstsq(design * root[:, None], g * root, rcond=None)[0]
        assert row.smooth == pytest.approx(np.polyval(coef, -mid / scale), rel=1e-5, abs=1e-5)


def test_filtered_series_number_what_is_left(spark):
    """Offsets count all rows; positions, sizes and previous values those that the filter keeps."""
    rng = np.random.default_rng(9)
    rows = [(int(k), int(i), None if rng.random() < 0.3 else float(rng.integers(50))) for k in range(3) for i in range([400, 7, 1][k])]
    df = spark.createDataFrame(rows, "k long, i long, v double").repartition(5)
    kept = F.col("v").isNotNull() & F.col("lag_2").isNotNull()
    got = sequence(df, ["k"], ["i"], offsets={"lag_2": ("v", 2)}, where=kept, previous={"before": "v"}, size="size", block_rows=16)
    want = []
    for k in range(3):
        values = [v for key, _, v in rows if key == k]
        left = [i for i, v in enumerate(values) if i > 1 and v is not None and values[i - 2] is not None]
        want += [(k, i, values[i], values[i - 2], values[left[n - 1]] if n else None, n + 1, len(left)) for n, i in enumerate(left)]
    assert sorted(map(tuple, got.select("k", "i", "v", "lag_2", "before", "position", "size").collect())) == want
