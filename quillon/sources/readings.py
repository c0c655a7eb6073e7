"""Sensor reading exports.

The raw export holds one row per uploaded reading.  A re-sent upload repeats a
whole row (same ``reading_id``), the reading time is day-first text, and
glucose can be NaN as well as null.  :func:`readings` turns it into the typed
table every series job starts from: one row per ``reading_id`` with a parsed
``ts`` and ``g`` (historic glucose, NaN as null); rows whose time cannot be
read are dropped.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quillon.functions.numeric import nan_to_null
from quillon.functions.timeparse import parse_day_first
from quillon.sources.tables import read_table

READINGS_TABLE = "sensor_readings"
FLAG_PREFIX = "flag_"
# Above this many rows, tasks deduplicate about as many as the second number says.
LARGE_EXPORT, TASK_ROWS = 2_000_000, 300_000


def flag_columns(df: DataFrame) -> list[str]:
    """The event flag columns of a readings frame, in table order."""
    return [c for c in df.columns if c.startswith(FLAG_PREFIX)]


def raw_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The export as stored, repeats included."""
    return read_table(spark, tables_dir, READINGS_TABLE)


def typed_readings(raw: DataFrame, parts: int | None = None) -> DataFrame:
    """Typed, deduplicated readings (see module doc) from a raw export frame.

    With ``parts`` the readings are first dealt by id over that many partitions.  The
    deduplication holds all rows of a partition, which Spark would size by compressed
    bytes; flags take almost none of those, but much memory.

    Copies of a reading are whole-row equal, so keeping any one of them is
    exact; the deduplication is a hash aggregate, in which a reading re-sent many
    times takes the memory of one.  Unreadable rows are
    removed after the deduplication: a filter below it would evaluate the
    timestamp parse twice per row (once in the filter, once in the
    projection), and such rows are rare.  Columns a job does not select are
    pruned through the aggregate.
    """
    flags = flag_columns(raw)
    typed = raw.select(
        "reading_id",
        "device_id",
        parse_day_first("device_timestamp").alias("ts"),
        "record_type",
        nan_to_null("historic_glucose_mmol_l").alias("g"),
        nan_to_null("scan_glucose_mmol_l").alias("g_scan"),
        *flags,
        "notes",
        "uploaded_at",
    )
    if parts:
        typed = typed.repartition(parts, "reading_id")
    return typed.dropDuplicates(["reading_id"]).where(F.col("ts").isNotNull())


def readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed readings R of the export under ``tables_dir``."""
    raw = raw_readings(spark, tables_dir)
    rows = raw.count()
    return typed_readings(raw, math.ceil(rows / TASK_ROWS) if rows > LARGE_EXPORT else None)
