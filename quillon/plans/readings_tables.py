"""Readings as tables: reshaping, flag counts and weights, device attributes, profiling."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quillon.operators.profile import column_profile
from quillon.plans.common import DEVICE, READINGS_SQL, readings_r
from quillon.sources.readings import flag_columns, raw_readings
from quillon.sources.tables import read_table


def flags_long(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per reading and flag column with the flag's value (nulls kept)."""
    r = readings_r(spark, tables_dir)
    flags = flag_columns(r)
    return r.select("reading_id", *flags).unpivot("reading_id", flags, "flag_name", "value")


FLAGS_LONG_SQL = f"""
WITH {READINGS_SQL},
x AS (UNPIVOT (SELECT reading_id, coalesce(COLUMNS('flag_.*'), -1) FROM r) ON COLUMNS('flag_.*') INTO NAME flag_name VALUE v)
SELECT reading_id, flag_name, CASE WHEN v <> -1 THEN v END AS value FROM x
"""


def flag_counts(r: DataFrame, flags: list[str]) -> DataFrame:
    """``(flag_name, n_set, n_null)`` from one aggregation over the readings."""
    agg = r.agg(
        *[F.count_if(F.col(c) == 1).alias(f"s_{i}") for i, c in enumerate(flags)],
        *[F.count_if(F.col(c).isNull()).alias(f"z_{i}") for i, c in enumerate(flags)],
    )
    pairs = [F.struct(F.lit(c).alias("flag_name"), F.col(f"s_{i}").alias("n_set"), F.col(f"z_{i}").alias("n_null")) for i, c in enumerate(flags)]
    return agg.select(F.explode(F.array(*pairs)).alias("_p")).select("_p.*")


def flag_frequencies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each catalogued flag is set (and null) over the readings."""
    r = readings_r(spark, tables_dir)
    catalog = read_table(spark, tables_dir, "flag_catalog")
    counts = flag_counts(r, flag_columns(r))
    return catalog.join(counts, "flag_name", "left").select(
        "flag_name", "kind", "priority",
        F.coalesce("n_set", F.lit(0)).cast("bigint").alias("n_set"),
        F.coalesce("n_null", F.lit(0)).cast("bigint").alias("n_null"),
    )


FLAG_FREQUENCIES_SQL = f"""
WITH {READINGS_SQL},
l AS (UNPIVOT (SELECT reading_id, coalesce(COLUMNS('flag_.*'), -1) FROM r) ON COLUMNS('flag_.*') INTO NAME flag_name VALUE v),
c AS (SELECT flag_name, count(*) FILTER (WHERE v = 1) AS n_set, count(*) FILTER (WHERE v = -1) AS n_null FROM l GROUP BY 1)
SELECT k.flag_name, k.kind, k.priority, CAST(coalesce(n_set, 0) AS BIGINT) AS n_set, CAST(coalesce(n_null, 0) AS BIGINT) AS n_null
FROM flag_catalog k LEFT JOIN c USING (flag_name)
"""


def inverse_frequency_weights(r: DataFrame, flags_by_priority: list[str]) -> dict[str, float | None]:
    """``w_f = (1 / n_f) / sum over seen flags of (1 / n_g)``; None for a flag never set."""
    counts = {row["flag_name"]: row["n_set"] for row in flag_counts(r, flags_by_priority).collect()}
    total = sum(1.0 / n for n in counts.values() if n)
    return {f: ((1.0 / counts[f]) / total if counts.get(f) else None) for f in flags_by_priority}


def first_set_flag(flags_by_priority: list[str]) -> F.Column:
    """Name of the first flag equal to 1 in priority order, else null."""
    out = F.lit(None).cast("string")
    for f in reversed(flags_by_priority):
        out = F.when(F.col(f) == 1, F.lit(f)).otherwise(out)
    return out


def weight_of_first_flag(flags_by_priority: list[str], weights: dict[str, float | None], default: float) -> F.Column:
    """The weight of the row's first set flag, ``default`` when no flag is set."""
    out = F.lit(default)
    for f in reversed(flags_by_priority):
        w = weights.get(f)
        out = F.when(F.col(f) == 1, F.lit(w).cast("double")).otherwise(out)
    return out


def flags_in_priority(spark: SparkSession, tables_dir: str) -> list[str]:
    """Flag column names ordered by the catalog's priority (a fixed, 20-row table)."""
    catalog = read_table(spark, tables_dir, "flag_catalog").select("flag_name", "priority").collect()
    return [row["flag_name"] for row in sorted(catalog, key=lambda row: row["priority"])]


def flag_inverse_weights(spark: SparkSession, tables_dir: str, default_weight: float = 0.001, scale: int = 1000) -> DataFrame:
    """Each reading's first set flag (priority order), that flag's inverse-frequency weight and its integer form.

    The weights are a table with one row per flag column (a size fixed by the
    schema), computed from the same readings and broadcast into a join on the
    first set flag, so the whole job is one plan in which the readings'
    deduplication shuffle is shared by the counts and the per-reading rows.
    """
    r = readings_r(spark, tables_dir)
    flags = flags_in_priority(spark, tables_dir)
    counts = flag_counts(r, flags)
    inverse = F.when(F.col("n_set") > 0, 1.0 / F.col("n_set").cast("double"))
    weights = counts.select(
        F.col("flag_name").alias("first_flag"),
        (inverse / F.sum(inverse).over(Window.partitionBy())).alias("_w"),
    )
    rows = r.select("reading_id", first_set_flag(flags).alias("first_flag"))
    weight = F.coalesce(F.col("_w"), F.lit(default_weight))
    return rows.join(F.broadcast(weights), "first_flag", "left").select(
        "reading_id",
        "first_flag",
        weight.alias("weight"),
        F.bround(weight * scale).cast("int").alias("row_weight"),
    )


FLAG_WEIGHTS_SQL = f"""
WITH {READINGS_SQL},
l AS (UNPIVOT (SELECT reading_id, COLUMNS('flag_.*') FROM r) ON COLUMNS('flag_.*') INTO NAME flag_name VALUE v),
n AS (SELECT flag_name, count(*) FILTER (WHERE v = 1) AS n FROM l GROUP BY 1),
w AS (SELECT flag_name, CASE WHEN n > 0 THEN (1.0 / n) / (SELECT sum(1.0 / n) FROM n WHERE n > 0) END AS w FROM n),
first AS (SELECT reading_id, arg_min(l.flag_name, k.priority) AS first_flag
          FROM l JOIN flag_catalog k USING (flag_name) WHERE v = 1 GROUP BY 1)
SELECT r.reading_id, first_flag, coalesce(w.w, 0.001) AS weight,
       CAST(round_even(coalesce(w.w, 0.001) * 1000, 0) AS INT) AS row_weight
FROM r LEFT JOIN first USING (reading_id) LEFT JOIN w ON w.flag_name = first.first_flag
"""


def readings_with_device(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each reading with its device's model, firmware and normalised clinic code (null when unregistered)."""
    r = readings_r(spark, tables_dir).select("reading_id", DEVICE, "ts", "g")
    devices = read_table(spark, tables_dir, "devices").select(
        DEVICE, "model", "firmware", F.upper(F.trim("clinic_code")).alias("clinic")
    )
    return r.join(devices, DEVICE, "left").select("reading_id", DEVICE, "ts", "g", "model", "firmware", "clinic")


READINGS_WITH_DEVICE_SQL = f"""
WITH {READINGS_SQL}
SELECT r.reading_id, r.device_id, r.ts, r.g, d.model, d.firmware, upper(trim(d.clinic_code)) AS clinic
FROM r LEFT JOIN devices d USING (device_id)
"""


def reading_column_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Type, non-null count, null share and exact distinct count of every raw readings column."""
    return column_profile(raw_readings(spark, tables_dir))


READING_COLUMN_PROFILE_SQL = """
WITH nn AS (UNPIVOT (SELECT count(COLUMNS(*)) FROM sensor_readings) ON COLUMNS(*) INTO NAME column_name VALUE n_non_null),
nd AS (UNPIVOT (SELECT count(DISTINCT COLUMNS(*)) FROM sensor_readings) ON COLUMNS(*) INTO NAME column_name VALUE n_distinct),
tot AS (SELECT count(*) AS n FROM sensor_readings),
ty AS (SELECT column_name, ordinal_position, data_type FROM information_schema.columns WHERE table_name = 'sensor_readings')
SELECT CAST(ordinal_position AS INT) AS position, column_name,
  CASE data_type WHEN 'BIGINT' THEN 'bigint' WHEN 'INTEGER' THEN 'int' WHEN 'DOUBLE' THEN 'double'
    WHEN 'VARCHAR' THEN 'string' WHEN 'TIMESTAMP' THEN 'timestamp_ntz' ELSE lower(data_type) END AS data_type,
  CAST(n AS BIGINT) AS n_rows, CAST(n_non_null AS BIGINT) AS n_non_null, (n - n_non_null) / n AS null_share,
  CAST(n_distinct AS BIGINT) AS n_distinct
FROM ty JOIN nn USING (column_name) JOIN nd USING (column_name), tot
"""
