"""Ingest jobs: typed readings with a quarantine, snapshots, and passenger CSV files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quillon.functions.numeric import nan_to_null
from quillon.functions.timeparse import parse_day_first
from quillon.session import run_folder
from quillon.sources.csv_io import read_csv_typed
from quillon.sources.readings import FLAG_PREFIX, raw_readings
from quillon.sources.snapshot import read_snapshot, write_snapshot
from quillon.sources.tables import read_table

# The flag columns of the export, in table order: flag_ plus the snake_case label.
FLAG_NAMES = [
    "oatmeal", "banana", "lentil_soup", "green_tea", "walnuts", "yogurt", "rice_cake", "hummus",
    "dark_chocolate", "espresso", "apple", "salmon", "tofu_curry", "barley", "sweet_potato",
    "rye_cracker", "med_tablet", "cycling", "walk", "none",
]

RAW_READINGS_SCHEMA = T.StructType(
    [
        T.StructField("reading_id", T.LongType()),
        T.StructField("device_id", T.LongType()),
        T.StructField("device_timestamp", T.StringType()),
        T.StructField("record_type", T.IntegerType()),
        T.StructField("historic_glucose_mmol_l", T.DoubleType()),
        T.StructField("scan_glucose_mmol_l", T.DoubleType()),
        *[T.StructField(FLAG_PREFIX + name, T.IntegerType()) for name in FLAG_NAMES],
        T.StructField("notes", T.StringType()),
        T.StructField("uploaded_at", T.TimestampNTZType()),
    ]
)


def _reject_reason() -> F.Column:
    t = F.col("device_timestamp")
    trimmed = F.trim(t)
    return (
        F.when(t.isNull(), "timestamp missing")
        .when(trimmed == "", "timestamp empty")
        .when(trimmed == "NA", "timestamp NA")
        .when(~trimmed.rlike(r"^(\d{1,2})([-/])(\d{1,2})\2(\d{4}) (\d{1,2}):(\d{2})\z"), "timestamp not day-first d-M-yyyy H:mm")
        .otherwise("timestamp not a real calendar minute")
    )


def sensor_export_ingest(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Typed, deduplicated readings partitioned by reading date, with unreadable rows quarantined.

    Writes ``readings`` (partitioned by ``reading_date``) and ``quarantine``
    (raw rows plus a reason) under ``output_dir``; both are overwritten, so a
    rerun yields the same tables.  Returns the written readings table.
    """
    folder = output_dir or run_folder(spark, "sensor_export_ingest")
    raw = spark.read.schema(RAW_READINGS_SCHEMA).parquet(f"{tables_dir.rstrip('/')}/sensor_readings.parquet")
    parsed = raw.withColumn("ts", parse_day_first("device_timestamp"))
    bad = parsed.where(F.col("ts").isNull()).dropDuplicates(["reading_id"]).drop("ts").withColumn("reason", _reject_reason())
    bad.write.mode("overwrite").parquet(folder + "/quarantine")
    typed = parsed.where(F.col("ts").isNotNull()).dropDuplicates(["reading_id"]).select(
        "reading_id", "device_id", "ts", "record_type",
        nan_to_null("historic_glucose_mmol_l").alias("glucose_historic"),
        nan_to_null("scan_glucose_mmol_l").alias("glucose_scan"),
        *[F.col(FLAG_PREFIX + name).alias(name) for name in FLAG_NAMES],
        "notes", "uploaded_at", F.to_date("ts").alias("reading_date"),
    )
    # Gather each date in few tasks, or every task would write a file for every date.
    typed.hint("rebalance", "reading_date").write.mode("overwrite").partitionBy("reading_date").parquet(folder + "/readings")
    return spark.read.parquet(folder + "/readings").drop("reading_date")


SENSOR_INGEST_SQL = r"""
WITH p AS (SELECT *, CASE WHEN regexp_full_match(trim(device_timestamp), '\d{1,2}-\d{1,2}-\d{4} \d{1,2}:\d{2}')
                   OR regexp_full_match(trim(device_timestamp), '\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{2}')
                 THEN try_strptime(replace(trim(device_timestamp), '/', '-'), '%d-%m-%Y %H:%M') END AS ts FROM sensor_readings)
SELECT DISTINCT ON (reading_id) reading_id, device_id, ts, record_type,
  CASE WHEN NOT isnan(historic_glucose_mmol_l) THEN historic_glucose_mmol_l END AS glucose_historic,
  CASE WHEN NOT isnan(scan_glucose_mmol_l) THEN scan_glucose_mmol_l END AS glucose_scan,
  COLUMNS('flag_(.*)') AS '\1', notes, uploaded_at
FROM p WHERE ts IS NOT NULL
"""


def readings_snapshot_roundtrip(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write the raw readings table to a Parquet snapshot and read it back (every column, repeats included)."""
    path = (output_dir or run_folder(spark, "readings_snapshot_roundtrip")) + "/snapshot"
    write_snapshot(raw_readings(spark, tables_dir), path)
    return read_snapshot(spark, path)


SNAPSHOT_SQL = "SELECT * FROM sensor_readings"

PASSENGER_SCHEMA = T.StructType(
    [
        T.StructField("passenger_id", T.LongType()),
        T.StructField("survived", T.IntegerType()),
        T.StructField("pclass", T.IntegerType()),
        T.StructField("name", T.StringType()),
        T.StructField("sex", T.StringType()),
        T.StructField("age", T.DoubleType()),
        T.StructField("sibsp", T.IntegerType()),
        T.StructField("parch", T.IntegerType()),
        T.StructField("ticket", T.StringType()),
        T.StructField("fare", T.DoubleType()),
        T.StructField("cabin", T.StringType()),
        T.StructField("embarked", T.StringType()),
    ]
)
UNLABELLED_SCHEMA = T.StructType([f for f in PASSENGER_SCHEMA.fields if f.name != "survived"])


def read_passenger_csvs(
    spark: SparkSession, labelled_path: str, unlabelled_path: str, quarantine_path: str | None = None
) -> DataFrame:
    """Both passenger CSV files under their declared schemas; rows failing their types are quarantined."""
    lab, lab_bad = read_csv_typed(spark, labelled_path, PASSENGER_SCHEMA)
    unl, unl_bad = read_csv_typed(spark, unlabelled_path, UNLABELLED_SCHEMA)
    if quarantine_path:
        lab_bad.unionByName(unl_bad, allowMissingColumns=True).write.mode("overwrite").parquet(quarantine_path)
    return lab.unionByName(unl, allowMissingColumns=True).select(*[f.name for f in PASSENGER_SCHEMA.fields])


PASSENGER_TABLES_SQL = """
SELECT passenger_id, survived, pclass, name, sex, age, sibsp, parch, ticket, fare, cabin, embarked FROM passengers
UNION ALL
SELECT passenger_id, NULL, pclass, name, sex, age, sibsp, parch, ticket, fare, cabin, embarked FROM passengers_unlabelled
"""


def passenger_tables(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, tables_dir, "passengers"), read_table(spark, tables_dir, "passengers_unlabelled")
