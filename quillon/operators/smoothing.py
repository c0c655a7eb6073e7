"""Local quadratic regression (loess) of series over time, at every whole hour.

Every reading takes part in the fits of all hours within the bandwidth.  A series is
therefore cut into blocks of hours: a reading goes to the few blocks it can reach, and is
paired with the hours only inside the task that fits a block, so that the pairs are never
shuffled.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quillon.functions.calendar import epoch_seconds
from quillon.session import ship_package

HOUR = 3600
BLOCK_HOURS = 28 * 24


def in_blocks(minutes: DataFrame, reach_seconds: int, block_hours: int) -> DataFrame:
    """``minutes`` with ``_s``, the seconds of ``ts``, copied to each ``_block`` of hours within reach."""
    block = lambda seconds: F.floor(seconds / (HOUR * block_hours))
    placed = minutes.withColumn("_s", epoch_seconds("ts"))
    return placed.withColumn("_block", F.explode(F.sequence(block(F.col("_s") - reach_seconds), block(F.col("_s") + reach_seconds))))


def fit_hours(seconds: np.ndarray, n: np.ndarray, total: np.ndarray, reach: float, hours: range) -> tuple[np.ndarray, ...]:
    """Fit a parabola around each of ``hours`` that has readings nearer than ``reach`` seconds.

    ``n`` readings at each of ``seconds`` add up to ``total``.  Returns the hours, the readings
    used and the fitted values (NaN with fewer than 3 distinct times or a singular fit).
    """
    first = np.maximum(np.floor((seconds - reach) / HOUR).astype(np.int64) + 1, hours.start)
    last = np.minimum(np.ceil((seconds + reach) / HOUR).astype(np.int64) - 1, hours.stop - 1)
    copies = np.maximum(last - first + 1, 0)
    row = np.repeat(np.arange(len(seconds)), copies)
    at = np.arange(len(row)) - np.repeat(np.cumsum(copies) - copies - first, copies) - hours.start
    add = lambda values=None: np.bincount(at, values, len(hours))

    d = (seconds[row] - HOUR * (at + hours.start)) / reach
    w = (1 - np.abs(d) ** 3) ** 3
    wn = w * n[row]
    times, s0 = add(), add(wn)
    with np.errstate(divide="ignore", invalid="ignore"):
        # Centred on the weighted mean time, the first moment is zero, and readings close
        # together but far from the hour still give an exact fit.
        mid = add(wn * d) / s0
        u = d - mid[at]
        s2, s3, s4 = (add(wn * u**p) for p in (2, 3, 4))
        spread = s4 - s2 * s2 / s0 - s3 * s3 / s2
        constant = slope = curve = np.zeros(len(hours))
        # The second time the parabola of what the first one left is added, which makes up for rounding.
        for _ in range(2):
            left = w * (total[row] - n[row] * (constant[at] + slope[at] * u + curve[at] * u * u))
            t0, t1, t2 = add(left), add(left * u), add(left * u * u)
            more = (t2 - s2 * t0 / s0 - s3 * t1 / s2) / spread
            constant, slope, curve = constant + (t0 - s2 * more) / s0, slope + (t1 - s3 * more) / s2, curve + more
        smooth = constant - slope * mid + curve * mid * mid
    smooth[(times < 3) | (s2 == 0) | (spread == 0)] = np.nan
    used = np.flatnonzero(times)
    return used + hours.start, add(n[row])[used].astype(np.int64), smooth[used]


def hourly_loess(minutes: DataFrame, key: str, bandwidth_hours: float, block_hours: int = BLOCK_HOURS) -> DataFrame:
    """``(key, t, n_used, smooth)`` for every whole hour ``t`` within the bandwidth of a reading.

    ``minutes`` has one row ``(key, ts, n, sum_g)`` for each series and time.
    """
    ship_package(minutes.sparkSession)
    reach = bandwidth_hours * HOUR

    def fit(block: pa.Table) -> pa.Table:
        block = block.sort_by("_s")
        seconds, n, total = (block.column(c).to_numpy() for c in ("_s", "n", "sum_g"))
        start = block.column("_block")[0].as_py() * block_hours
        hour, used, smooth = fit_hours(seconds, n, total, reach, range(start, start + block_hours))
        series = block.column(key).combine_chunks().take(pa.array(np.zeros(len(hour), np.int64)))
        t = pa.array(hour * HOUR * 1_000_000).cast(pa.timestamp("us"))
        return pa.table([series, t, pa.array(used), pa.array(smooth, mask=np.isnan(smooth))], [key, "t", "n_used", "smooth"])

    copies = in_blocks(minutes, int(np.ceil(reach)), block_hours).select(key, "_block", "_s", "n", "sum_g")
    key_type = minutes.schema[key].dataType.simpleString()
    return copies.groupBy(key, "_block").applyInArrow(fit, f"`{key}` {key_type}, t timestamp_ntz, n_used long, smooth double")
