from __future__ import annotations

from datetime import datetime, timedelta

import pytest

from quillon.operators.smoothing import BLOCK_HOURS, hourly_loess, in_blocks


def _minutes(spark, days: int):
    start = datetime(2024, 1, 8)
    rows = [(k, start + timedelta(minutes=15 * i + k), 1 + i % 2, (1 + i % 2) * (5.0 + i % 7)) for k in (1, 2) for i in range(96 * days)]
    return spark.createDataFrame(rows, "k long, ts timestamp_ntz, n long, sum_g double")


def test_few_copies_of_a_reading_are_shuffled(spark):
    """A reading takes part in 24 fits but is sent to the blocks of hours it reaches, mostly one."""
    minutes = _minutes(spark, 60)
    assert in_blocks(minutes, 12 * 3600, BLOCK_HOURS).count() < 1.1 * minutes.count()


def test_blocks_do_not_change_the_fits(spark):
    minutes = _minutes(spark, 5)
    whole, cut = (
        {(r.k, r.t): (r.n_used, r.smooth) for r in hourly_loess(minutes, "k", 12.0, block_hours=b).collect()} for b in (BLOCK_HOURS, 7)
    )
    assert whole.keys() == cut.keys() and len(whole) == 2 * (5 * 24 + 23)
    for at, (n_used, smooth) in whole.items():
        assert cut[at] == (n_used, pytest.approx(smooth))
