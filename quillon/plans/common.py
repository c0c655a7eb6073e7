"""Shared building blocks of the reading jobs."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quillon.operators.sequence import sequence
from quillon.sources.readings import flag_columns, readings

DEVICE = "device_id"
ORDER = ["ts", "reading_id"]

# The typed readings R in SQL: one row per reading_id with a parsed ts (day
# first, '-' or '/' separators) and NaN glucose as null; unreadable rows dropped.
READINGS_SQL = r"""
r AS (
  SELECT DISTINCT ON (reading_id) * FROM (
    SELECT * EXCLUDE (device_timestamp, historic_glucose_mmol_l, scan_glucose_mmol_l),
      CASE WHEN regexp_full_match(trim(device_timestamp), '\d{1,2}-\d{1,2}-\d{4} \d{1,2}:\d{2}')
             OR regexp_full_match(trim(device_timestamp), '\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{2}')
           THEN try_strptime(replace(trim(device_timestamp), '/', '-'), '%d-%m-%Y %H:%M') END AS ts,
      CASE WHEN NOT isnan(historic_glucose_mmol_l) THEN historic_glucose_mmol_l END AS g,
      CASE WHEN NOT isnan(scan_glucose_mmol_l) THEN scan_glucose_mmol_l END AS g_scan
    FROM sensor_readings) s
  WHERE ts IS NOT NULL)
"""


def readings_r(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed readings, one row per reading_id."""
    return readings(spark, tables_dir)


def all_present(columns: Iterable[str]) -> Column:
    """Whether none of ``columns`` is null."""
    return reduce(and_, (F.col(c).isNotNull() for c in columns))


def complete_rows(df: DataFrame) -> DataFrame:
    """Rows with glucose and every flag present."""
    return df.where(all_present(["g", *flag_columns(df)]))


def device_series(df: DataFrame, **kwargs) -> DataFrame:
    """:func:`sequence` over each device's readings in ``(ts, reading_id)`` order."""
    return sequence(df, [DEVICE], ORDER, **kwargs)
