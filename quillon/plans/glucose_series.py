"""Per-device reading series: parsing, ordering, offsets, splits and calendar fields.

Every job starts from the typed readings (one row per ``reading_id``, parsed
``ts``, ``g`` = historic glucose with NaN as null).  Row offsets and positions
come from :func:`quillon.operators.sequence.sequence`, which stays balanced
when one device holds a large share of all readings.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quillon.functions.calendar import calendar_columns
from quillon.functions.timeparse import parse_day_first
from quillon.operators.sequence import sequence
from quillon.operators.smoothing import hourly_loess
from quillon.plans.common import DEVICE, ORDER, READINGS_SQL, device_series, readings_r
from quillon.sources.readings import raw_readings

# --------------------------------------------------------------------------- parsing


def device_timestamp_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw day-first text and its parsed minute (null when not a real minute), per reading."""
    raw = raw_readings(spark, tables_dir)
    return raw.select(
        "reading_id",
        F.col("device_timestamp").alias("raw"),
        parse_day_first("device_timestamp").alias("ts"),
    ).dropDuplicates(["reading_id"])


PARSED_DEVICE_TIMESTAMPS_SQL = r"""
SELECT DISTINCT ON (reading_id) reading_id, device_timestamp AS raw,
  CASE WHEN regexp_full_match(trim(device_timestamp), '\d{1,2}-\d{1,2}-\d{4} \d{1,2}:\d{2}')
         OR regexp_full_match(trim(device_timestamp), '\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{2}')
       THEN try_strptime(replace(trim(device_timestamp), '/', '-'), '%d-%m-%Y %H:%M') END AS ts
FROM sensor_readings
"""

# --------------------------------------------------------------------------- order and offsets


def readings_time_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Position of each reading in its device's time order and across all devices."""
    r = readings_r(spark, tables_dir).select("reading_id", DEVICE, "ts")
    per_device = device_series(r, position="position")
    return sequence(per_device, [], ORDER, position="global_position").select(
        "reading_id", DEVICE, "ts", "position", "global_position"
    )


READING_POSITIONS_SQL = f"""
WITH {READINGS_SQL}
SELECT reading_id, device_id, ts,
  row_number() OVER (PARTITION BY device_id ORDER BY ts, reading_id) AS position,
  row_number() OVER (ORDER BY ts, reading_id) AS global_position
FROM r
"""

GLUCOSE_LAGS = (4, 8, 12, 16)
FLAG_LAGS = (4, 8)


def glucose_lags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Glucose 4, 8, 12 and 16 readings earlier; walk and tablet flags 4 and 8 readings earlier."""
    r = readings_r(spark, tables_dir).select("reading_id", DEVICE, "ts", "g", "flag_walk", "flag_med_tablet")
    offsets = {f"g_lag_{k}": ("g", k) for k in GLUCOSE_LAGS}
    offsets.update({f"walk_lag_{k}": ("flag_walk", k) for k in FLAG_LAGS})
    offsets.update({f"med_lag_{k}": ("flag_med_tablet", k) for k in FLAG_LAGS})
    return device_series(r, offsets=offsets, position=None).select("reading_id", "g", *offsets)


GLUCOSE_LAGS_SQL = f"""
WITH {READINGS_SQL}
SELECT reading_id, g,
  lag(g, 4) OVER w AS g_lag_4, lag(g, 8) OVER w AS g_lag_8, lag(g, 12) OVER w AS g_lag_12, lag(g, 16) OVER w AS g_lag_16,
  lag(flag_walk, 4) OVER w AS walk_lag_4, lag(flag_walk, 8) OVER w AS walk_lag_8,
  lag(flag_med_tablet, 4) OVER w AS med_lag_4, lag(flag_med_tablet, 8) OVER w AS med_lag_8
FROM r WINDOW w AS (PARTITION BY device_id ORDER BY ts, reading_id)
"""


def glucose_leads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Glucose 4, 8 and 12 readings ahead."""
    r = readings_r(spark, tables_dir).select("reading_id", DEVICE, "ts", "g")
    offsets = {f"g_lead_{k}": ("g", -k) for k in (4, 8, 12)}
    return device_series(r, offsets=offsets, position=None).select("reading_id", "g", *offsets)


GLUCOSE_LEADS_SQL = f"""
WITH {READINGS_SQL}
SELECT reading_id, g, lead(g, 4) OVER w AS g_lead_4, lead(g, 8) OVER w AS g_lead_8, lead(g, 12) OVER w AS g_lead_12
FROM r WINDOW w AS (PARTITION BY device_id ORDER BY ts, reading_id)
"""


def with_changes(series: DataFrame, value: str = "g", steps=GLUCOSE_LAGS, prefix: str = "change_") -> DataFrame:
    """``value`` minus its lag columns ``_lag_k``; 0 when either side is missing."""
    return series.select(
        "*", *[F.coalesce(F.col(value) - F.col(f"_lag_{k}"), F.lit(0.0)).alias(f"{prefix}{k}") for k in steps]
    ).drop(*[f"_lag_{k}" for k in steps])


def glucose_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Change in glucose over the last 4, 8, 12 and 16 readings (1 to 4 hours), missing as 0."""
    r = readings_r(spark, tables_dir).select("reading_id", DEVICE, "ts", "g")
    lagged = device_series(r, offsets={f"_lag_{k}": ("g", k) for k in GLUCOSE_LAGS}, position=None)
    return with_changes(lagged).select("reading_id", "g", *[f"change_{k}" for k in GLUCOSE_LAGS])


GLUCOSE_CHANGES_SQL = f"""
WITH {READINGS_SQL}
SELECT reading_id, g,
  coalesce(g - lag(g, 4) OVER w, 0.0) AS change_4, coalesce(g - lag(g, 8) OVER w, 0.0) AS change_8,
  coalesce(g - lag(g, 12) OVER w, 0.0) AS change_12, coalesce(g - lag(g, 16) OVER w, 0.0) AS change_16
FROM r WINDOW w AS (PARTITION BY device_id ORDER BY ts, reading_id)
"""

# --------------------------------------------------------------------------- splits


def last_n_split(series: DataFrame, n: int, position: str = "position", size: str = "_m") -> F.Column:
    """'test' for the last ``n`` positions of a series, else 'train'."""
    return F.when(F.col(position) > F.col(size) - F.lit(n), "test").otherwise("train")


def last_share_split(share: float, position: str = "position", size: str = "_m") -> F.Column:
    """'test' for the last ``ceil(share * m)`` positions of a series of ``m`` rows."""
    return F.when(F.col(position) > F.col(size) - F.ceil(F.col(size) * F.lit(share)), "test").otherwise("train")


def series_holdout_last_n(spark: SparkSession, tables_dir: str, n: int = 1870) -> DataFrame:
    """The last ``n`` readings of each device are 'test', the rest 'train'."""
    r = readings_r(spark, tables_dir).select("reading_id", DEVICE, "ts")
    s = device_series(r, size="_m")
    return s.select("reading_id", DEVICE, "position", last_n_split(s, n).alias("split"))


LAST_N_HOLDOUT_SQL = f"""
WITH {READINGS_SQL},
s AS (SELECT reading_id, device_id, row_number() OVER w AS position, count(*) OVER (PARTITION BY device_id) AS m
      FROM r WINDOW w AS (PARTITION BY device_id ORDER BY ts, reading_id))
SELECT reading_id, device_id, position, CASE WHEN position > m - 1870 THEN 'test' ELSE 'train' END AS split FROM s
"""


def series_split_by_fraction(spark: SparkSession, tables_dir: str, fraction: float = 0.8) -> DataFrame:
    """The first ``floor(fraction * m)`` readings of each device are 'train', the rest 'validation'."""
    r = readings_r(spark, tables_dir).select("reading_id", DEVICE, "ts")
    s = device_series(r, size="_m")
    split = F.when(F.col("position") <= F.floor(F.col("_m") * F.lit(fraction)), "train").otherwise("validation")
    return s.select("reading_id", DEVICE, "position", split.alias("split"))


FRACTION_SPLIT_SQL = f"""
WITH {READINGS_SQL},
s AS (SELECT reading_id, device_id, row_number() OVER w AS position, count(*) OVER (PARTITION BY device_id) AS m
      FROM r WINDOW w AS (PARTITION BY device_id ORDER BY ts, reading_id))
SELECT reading_id, device_id, position, CASE WHEN position <= floor(m * 0.8) THEN 'train' ELSE 'validation' END AS split FROM s
"""


def split_plan_summary(spark: SparkSession, tables_dir: str, n: int = 1870) -> DataFrame:
    """Rows, first and last reading time and mean glucose of each device's train and test side."""
    r = readings_r(spark, tables_dir).select("reading_id", DEVICE, "ts", "g")
    s = device_series(r, size="_m")
    return (
        s.withColumn("split", last_n_split(s, n))
        .groupBy(DEVICE, "split")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
            F.avg("g").alias("mean_g"),
        )
    )


SPLIT_SUMMARY_SQL = f"""
WITH {READINGS_SQL},
s AS (SELECT device_id, ts, g, row_number() OVER w AS position, count(*) OVER (PARTITION BY device_id) AS m
      FROM r WINDOW w AS (PARTITION BY device_id ORDER BY ts, reading_id))
SELECT device_id, CASE WHEN position > m - 1870 THEN 'test' ELSE 'train' END AS split,
       count(*) AS n, min(ts) AS first_ts, max(ts) AS last_ts, avg(g) AS mean_g
FROM s GROUP BY ALL
"""

# --------------------------------------------------------------------------- calendar

CALENDAR_FIELDS = [
    "index_num", "year", "quarter", "month", "day", "qday", "yday", "hour", "minute", "hour12",
    "am_pm", "wday", "week", "week_iso", "week2", "week3", "week4", "mweek",
]


def calendar_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calendar signature of each reading time."""
    r = readings_r(spark, tables_dir).select("reading_id", "ts")
    return r.select("reading_id", *calendar_columns("ts", CALENDAR_FIELDS))


CALENDAR_SIGNATURE_SQL = f"""
WITH {READINGS_SQL},
c AS (SELECT reading_id, ts, CAST(dayofyear(ts) AS INT) AS yday, CAST(dayofweek(ts) + 1 AS INT) AS wday,
             CAST((dayofyear(ts) - 1) // 7 + 1 AS INT) AS week FROM r)
SELECT reading_id, CAST(epoch(ts) AS BIGINT) AS index_num, CAST(year(ts) AS INT) AS year,
  CAST(quarter(ts) AS INT) AS quarter, CAST(month(ts) AS INT) AS month, CAST(day(ts) AS INT) AS day,
  CAST(date_diff('day', date_trunc('quarter', ts), ts) + 1 AS INT) AS qday, yday,
  CAST(hour(ts) AS INT) AS hour, CAST(minute(ts) AS INT) AS minute, CAST(hour(ts) % 12 AS INT) AS hour12,
  CASE WHEN hour(ts) < 12 THEN 1 ELSE 2 END AS am_pm, wday, week, CAST(weekofyear(ts) AS INT) AS week_iso,
  week % 2 AS week2, week % 3 AS week3, week % 4 AS week4,
  CAST((day(ts) + dayofweek(date_trunc('month', ts)) + 1 - 2) // 7 + 1 AS INT) AS mweek
FROM c
"""

# --------------------------------------------------------------------------- scaling


def _mean_sd(df: DataFrame, cols: list[str]) -> dict[str, tuple[float | None, float | None]]:
    row = df.agg(*[F.avg(c).alias(f"m_{c}") for c in cols], *[F.stddev_samp(c).alias(f"s_{c}") for c in cols]).first()
    return {c: (row[f"m_{c}"], row[f"s_{c}"]) for c in cols}


def z_score(col: str, mean: float | None, sd: float | None) -> F.Column:
    """``(col - mean) / sd``; null when the scale is missing or zero."""
    if mean is None or sd is None or sd == 0 or (isinstance(sd, float) and math.isnan(sd)):
        return F.lit(None).cast("double")
    return (F.col(col) - F.lit(mean)) / F.lit(sd)


def glucose_standardize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Glucose and ln(1 + glucose) as z-scores over all readings (sample SD)."""
    r = readings_r(spark, tables_dir).select("reading_id", "g").withColumn("lg", F.log1p("g"))
    stats = _mean_sd(r.where(F.col("g").isNotNull()), ["g", "lg"])
    return r.select("reading_id", "g", z_score("g", *stats["g"]).alias("g_z"), z_score("lg", *stats["lg"]).alias("lg_z"))


GLUCOSE_Z_SQL = f"""
WITH {READINGS_SQL},
x AS (SELECT reading_id, g, ln(1 + g) AS lg FROM r),
s AS (SELECT avg(g) mg, stddev_samp(g) sg, avg(lg) ml, stddev_samp(lg) sl FROM x WHERE g IS NOT NULL)
SELECT reading_id, g, (g - mg) / nullif(sg, 0) AS g_z, (lg - ml) / nullif(sl, 0) AS lg_z FROM x, s
"""


def glucose_normalize_fitted(spark: SparkSession, tables_dir: str, test_share: float = 0.1) -> DataFrame:
    """Glucose z-scored with each device's training mean and SD; the last 10% of readings are test."""
    r = readings_r(spark, tables_dir).select("reading_id", DEVICE, "ts", "g")
    s = device_series(r, size="_m")
    s = s.withColumn("split", last_share_split(test_share))
    stats = (
        s.where((F.col("split") == "train") & F.col("g").isNotNull())
        .groupBy(DEVICE)
        .agg(F.avg("g").alias("_mean"), F.stddev_samp("g").alias("_sd"))
    )
    z = F.when(F.col("_sd") > 0, (F.col("g") - F.col("_mean")) / F.col("_sd"))
    return s.join(stats, DEVICE, "left").select("reading_id", DEVICE, "split", "g", z.alias("z"))


FITTED_NORMALIZE_SQL = f"""
WITH {READINGS_SQL},
s AS (SELECT reading_id, device_id, g, row_number() OVER w AS position, count(*) OVER (PARTITION BY device_id) AS m
      FROM r WINDOW w AS (PARTITION BY device_id ORDER BY ts, reading_id)),
t AS (SELECT *, CASE WHEN position > m - ceil(m * 0.1) THEN 'test' ELSE 'train' END AS split FROM s),
st AS (SELECT device_id, avg(g) AS mu, stddev_samp(g) AS sd FROM t WHERE split = 'train' AND g IS NOT NULL GROUP BY 1)
SELECT reading_id, t.device_id, split, g, CASE WHEN sd > 0 THEN (g - mu) / sd END AS z
FROM t LEFT JOIN st USING (device_id)
"""

# --------------------------------------------------------------------------- spline basis


def glucose_spline_basis(spark: SparkSession, tables_dir: str, degree: int = 6) -> DataFrame:
    """Reading time scaled to [0, 1] over the table and expanded in the degree-6 Bernstein basis."""
    from quillon.functions.calendar import epoch_seconds
    from quillon.functions.numeric import bernstein_terms

    r = readings_r(spark, tables_dir).select("reading_id", epoch_seconds("ts").alias("_s"))
    lo, hi = r.agg(F.min("_s"), F.max("_s")).first()
    span = (hi - lo) if lo is not None else 0
    u = ((F.col("_s") - F.lit(lo)) / F.lit(float(span))) if span else F.lit(0.0)
    with_u = r.select("reading_id", u.cast("double").alias("u"))
    return with_u.select("reading_id", "u", *bernstein_terms(F.col("u"), degree))


SPLINE_BASIS_SQL = f"""
WITH {READINGS_SQL},
x AS (SELECT reading_id, epoch(ts) AS s FROM r),
b AS (SELECT min(s) lo, max(s) hi FROM x),
u AS (SELECT reading_id, CASE WHEN hi > lo THEN (s - lo) / (hi - lo) ELSE 0.0 END AS u FROM x, b)
SELECT reading_id, u, 6 * u * pow(1 - u, 5) AS b1, 15 * pow(u, 2) * pow(1 - u, 4) AS b2,
  20 * pow(u, 3) * pow(1 - u, 3) AS b3, 15 * pow(u, 4) * pow(1 - u, 2) AS b4, 6 * pow(u, 5) * (1 - u) AS b5,
  pow(u, 6) AS b6
FROM u
"""

# --------------------------------------------------------------------------- sampling and distribution


def glucose_training_sample(spark: SparkSession, tables_dir: str, seed: int = 123, n: int = 1000) -> DataFrame:
    """Exactly ``n`` readings, the smallest by a seeded hash of reading_id (a top-n, not a full sort)."""
    from quillon.functions.hashing import seeded_hash

    r = readings_r(spark, tables_dir).select("reading_id", "g")
    return r.select("reading_id", seeded_hash(seed, "reading_id").alias("hash"), "g").orderBy("hash", "reading_id").limit(n)


TRAINING_SAMPLE_SQL = f"""
WITH {READINGS_SQL}
SELECT reading_id, CAST(('0x' || substr(md5('123:' || CAST(reading_id AS VARCHAR)), 1, 8))::UBIGINT AS BIGINT) AS hash, g
FROM r ORDER BY hash, reading_id LIMIT 1000
"""


def glucose_quartiles_approx(spark: SparkSession, tables_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate deciles and quartiles of glucose per device and overall (device_id null).

    ``percentile_approx`` keeps a bounded sketch per group and merges partial
    sketches, so a device with a large share of readings does not need its
    values in one place.
    """
    probs = [0.1, 0.25, 0.5, 0.75, 0.9]
    r = readings_r(spark, tables_dir).select(DEVICE, "g").where(F.col("g").isNotNull())
    q = F.percentile_approx("g", probs, accuracy)
    out = r.rollup(DEVICE).agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return out.select(DEVICE, "n", *[F.col("_q")[i].alias(f"p{int(p * 100)}") for i, p in enumerate(probs)])


def glucose_histogram(spark: SparkSession, tables_dir: str, bins: int = 10) -> DataFrame:
    """Counts of glucose in ``bins`` equal-width bins from min to max; the last bin holds the max."""
    g = readings_r(spark, tables_dir).select("g").where(F.col("g").isNotNull())
    lo, hi = g.agg(F.min("g"), F.max("g")).first()
    edges = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    if lo is None:
        return edges.select("bin", F.lit(None).cast("double").alias("lo"), F.lit(None).cast("double").alias("hi"), F.lit(0).cast("bigint").alias("n"))
    width = (hi - lo) / bins
    if width > 0:
        # compared with the very edges that are returned
        reached = [(F.col("g") >= F.lit(lo) + F.lit(i) * F.lit(width)).cast("int") for i in range(1, bins)]
        b = sum(reached, F.lit(1))
    else:
        b = F.lit(1)
    counts = g.groupBy(b.alias("bin")).agg(F.count(F.lit(1)).alias("_n"))
    return edges.join(counts, "bin", "left").select(
        "bin",
        (F.lit(lo) + (F.col("bin") - 1) * F.lit(width)).alias("lo"),
        (F.lit(lo) + F.col("bin") * F.lit(width)).alias("hi"),
        F.coalesce("_n", F.lit(0)).cast("bigint").alias("n"),
    )


GLUCOSE_HISTOGRAM_SQL = f"""
WITH {READINGS_SQL},
x AS (SELECT g FROM r WHERE g IS NOT NULL),
b AS (SELECT min(g) lo, (max(g) - min(g)) / 10 AS w FROM x),
e AS (SELECT CAST(range AS INT) AS bin FROM range(1, 11)),
c AS (SELECT bin, count(*) AS n FROM x, b, e
      WHERE CASE WHEN w > 0 THEN g >= lo + (bin - 1) * w AND (g < lo + bin * w OR bin = 10) ELSE bin = 1 END GROUP BY 1)
SELECT e.bin, lo + (e.bin - 1) * w AS lo, lo + e.bin * w AS hi, CAST(coalesce(n, 0) AS BIGINT) AS n
FROM e CROSS JOIN b LEFT JOIN c USING (bin)
"""

# --------------------------------------------------------------------------- smoothing


def glucose_loess_trend(spark: SparkSession, tables_dir: str, bandwidth_hours: float = 12.0) -> DataFrame:
    """Local quadratic fit of each device's glucose at every whole hour of its span.

    Readings are summed per device and minute before :func:`hourly_loess` fits them.
    Null with fewer than 3 distinct reading times.
    """
    x = (
        readings_r(spark, tables_dir).select(DEVICE, "ts", "g").where(F.col("g").isNotNull())
        .groupBy(DEVICE, "ts").agg(F.count("g").alias("n"), F.sum("g").alias("sum_g"))
    )
    fitted = hourly_loess(x, DEVICE, bandwidth_hours)

    hour = F.expr("INTERVAL 1 HOUR")
    span = x.groupBy(DEVICE).agg(F.min("ts").alias("_lo"), F.max("ts").alias("_hi"))
    start = F.when(F.date_trunc("hour", "_lo") == F.col("_lo"), F.date_trunc("hour", "_lo")).otherwise(F.date_trunc("hour", "_lo") + hour)
    grid = span.select(DEVICE, F.explode(F.sequence(start.cast("timestamp_ntz"), F.date_trunc("hour", "_hi").cast("timestamp_ntz"), hour)).alias("t"))
    return grid.join(fitted, [DEVICE, "t"], "left").select(
        DEVICE, "t", F.coalesce("n_used", F.lit(0)).cast("bigint").alias("n_used"), "smooth"
    )


LOESS_TREND_SQL = f"""
WITH {READINGS_SQL},
x AS (SELECT device_id, ts, g FROM r WHERE g IS NOT NULL),
b AS (SELECT device_id, min(ts) lo, max(ts) hi FROM x GROUP BY 1),
grid AS (SELECT device_id, unnest(generate_series(
           CASE WHEN date_trunc('hour', lo) = lo THEN lo ELSE date_trunc('hour', lo) + INTERVAL 1 HOUR END,
           date_trunc('hour', hi), INTERVAL 1 HOUR)) AS t FROM b),
p AS (SELECT grid.device_id, grid.t, x.ts, x.g, date_diff('second', grid.t, x.ts) / 43200.0 AS d
      FROM grid JOIN x ON x.device_id = grid.device_id AND abs(date_diff('second', grid.t, x.ts)) < 43200),
w AS (SELECT *, pow(1 - pow(abs(d), 3), 3) AS w FROM p),
u AS (SELECT *, d - mid AS u FROM (
        SELECT *, sum(w * d) OVER (PARTITION BY device_id, t) / sum(w) OVER (PARTITION BY device_id, t) AS mid FROM w)),
m AS (SELECT device_id, t, count(*) AS n_used, count(DISTINCT ts) AS k, any_value(mid) AS mid,
        sum(w) s0, sum(w * u * u) s2, sum(w * u * u * u) s3, sum(w * u * u * u * u) s4,
        sum(w * g) t0, sum(w * u * g) t1, sum(w * u * u * g) t2 FROM u GROUP BY ALL),
c AS (SELECT *, (t2 - s2 * t0 / s0 - s3 * t1 / s2) / (s4 - s2 * s2 / s0 - s3 * s3 / s2) AS c FROM m WHERE k >= 3),
f AS (SELECT *, (t0 - s2 * c) / s0 AS a, (t1 - s3 * c) / s2 AS b FROM c),
-- the same fit of what is left makes up for rounding
e AS (SELECT device_id, t, sum(w * e) e0, sum(w * u * e) e1, sum(w * u * u * e) e2
      FROM (SELECT device_id, t, w, u, g - a - b * u - c * u * u AS e FROM u JOIN f USING (device_id, t)) GROUP BY ALL),
d AS (SELECT *, (e2 - s2 * e0 / s0 - s3 * e1 / s2) / (s4 - s2 * s2 / s0 - s3 * s3 / s2) AS d FROM f JOIN e USING (device_id, t)),
s AS (SELECT device_id, t, a + (e0 - s2 * d) / s0 - (b + (e1 - s3 * d) / s2) * mid + (c + d) * mid * mid AS smooth FROM d)
SELECT grid.device_id, grid.t, CAST(coalesce(n_used, 0) AS BIGINT) AS n_used, smooth
FROM grid LEFT JOIN m USING (device_id, t) LEFT JOIN s USING (device_id, t)
"""
