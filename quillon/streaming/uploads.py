"""Reading uploads as a stream: an exactly-once readings table and hourly device aggregates.

Both jobs read the upload files with Structured Streaming (a file source with a
declared schema), keep their progress in a checkpoint folder and can be stopped
and restarted at any point:

* :func:`merge_uploads` keeps one row per ``reading_id``.  The table is partitioned by
  the month of the reading.  Copies of a reading carry the same time, so a micro-batch
  is checked only against the stored readings of its own months, and old months are not
  read again.  Each batch is written under its own ``batch_id=N``; a replayed batch
  overwrites that, so a restart after a crash never stores a reading twice.  Late
  uploads are never dropped: no watermark limits how far back a reading may be.
* :func:`hourly_device_stream` counts each reading once (streaming
  deduplication state keyed by ``reading_id``) and keeps count, mean, min and
  max of glucose per device and hour in streaming aggregation state, emitting
  updated groups every batch.  Late uploads update old hours.  Each batch's
  updates are written as partition ``batch_id=N``; now and then they are compacted
  into one table of the latest row of every group, and readers start from there.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quillon.functions.numeric import nan_to_null
from quillon.functions.timeparse import parse_day_first
from quillon.plans.ingest import RAW_READINGS_SCHEMA
from quillon.session import hadoop_path, run_folder

UPLOAD_COLUMNS = ["reading_id", "device_id", "device_timestamp", "historic_glucose_mmol_l", "scan_glucose_mmol_l", "uploaded_at"]


def upload_stream(spark: SparkSession, folder: str, pattern: str = "*.parquet", files_per_batch: int | None = None) -> DataFrame:
    """Streaming read of the upload files in ``folder`` matching ``pattern``, under the raw export schema."""
    reader = spark.readStream.schema(RAW_READINGS_SCHEMA).option("pathGlobFilter", pattern)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def table_stream(spark: SparkSession, tables_dir: str, name: str = "sensor_readings") -> DataFrame:
    """Streaming read of the table ``name``, stored as one file or as a folder of part files."""
    fs, table = hadoop_path(spark, f"{tables_dir.rstrip('/')}/{name}.parquet")
    if fs.getFileStatus(table).isDirectory():
        return upload_stream(spark, table.toString())
    return upload_stream(spark, tables_dir, table.getName())


def _write_partition(df: DataFrame, target: str, batch_id: int, *by: str) -> None:
    (
        df.withColumn("batch_id", F.lit(batch_id))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch_id", *by)
        .parquet(target)
    )


def _month(timestamp: str) -> Column:
    """Year and month of a reading as a number such as 202411; 0 if its time can't be read."""
    ts = parse_day_first(timestamp)
    return F.coalesce(F.year(ts) * 100 + F.month(ts), F.lit(0))


def known_readings(spark: SparkSession, target: str, months: list[int], batch_id: int) -> DataFrame:
    """Ids that batches before ``batch_id`` stored for the given months; no other partition is read."""
    stored = spark.read.parquet(target)
    return stored.where((F.col("batch_id") < batch_id) & F.col("month").isin(months)).select("reading_id")


def merge_uploads(stream: DataFrame, target: str, checkpoint: str) -> None:
    """Run the upload stream until drained, merging readings by ``reading_id`` into ``target``."""
    spark = stream.sparkSession

    def merge(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select(
            "reading_id", "device_id", "device_timestamp",
            nan_to_null("historic_glucose_mmol_l").alias("historic_glucose_mmol_l"),
            nan_to_null("scan_glucose_mmol_l").alias("scan_glucose_mmol_l"),
            "uploaded_at", _month("device_timestamp").alias("month"),
        ).dropDuplicates(["reading_id"])
        fs, table = hadoop_path(spark, target)
        if fs.exists(table):
            months = [r.month for r in batch.select(_month("device_timestamp").alias("month")).distinct().collect()]
            rows = rows.join(known_readings(spark, target, months, batch_id), "reading_id", "left_anti")
        # Files of a fair size for each month, however many readings one month has.
        _write_partition(rows.hint("rebalance", "month"), target, batch_id, "month")

    query = stream.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


def read_merged(spark: SparkSession, target: str) -> DataFrame:
    return spark.read.parquet(target).drop("batch_id", "month")


def reading_upload_stream(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Readings table kept from the upload stream: each reading once, late and re-sent uploads included."""
    folder = output_dir or run_folder(spark, "reading_upload_stream")
    stream = table_stream(spark, tables_dir)
    merge_uploads(stream, folder + "/readings", folder + "/checkpoint")
    return read_merged(spark, folder + "/readings").select(*UPLOAD_COLUMNS)


UPLOADED_READINGS_SQL = """
SELECT DISTINCT ON (reading_id) reading_id, device_id, device_timestamp,
  CASE WHEN NOT isnan(historic_glucose_mmol_l) THEN historic_glucose_mmol_l END AS historic_glucose_mmol_l,
  CASE WHEN NOT isnan(scan_glucose_mmol_l) THEN scan_glucose_mmol_l END AS scan_glucose_mmol_l, uploaded_at
FROM sensor_readings
"""


COMPACT_EVERY = 50


def hourly_device_stream(stream: DataFrame, target: str, checkpoint: str, compact_every: int = COMPACT_EVERY) -> None:
    """Run the hourly aggregate stream until drained, writing each batch's updated groups under ``target``.

    After every ``compact_every`` batches the latest row of each group is written as one
    table.  Files that it replaces stay, as a reader may still use them.
    """
    readings = stream.select(
        "reading_id", "device_id", parse_day_first("device_timestamp").alias("ts"),
        nan_to_null("historic_glucose_mmol_l").alias("g"),
    )
    # Copies of a reading are whole-row equal, so unreadable rows can be
    # dropped after the deduplication; a filter directly on the file source
    # is pushed into the scan and evaluates the parse there a second time.
    hourly = (
        readings.dropDuplicates(["reading_id"])
        .where(F.col("ts").isNotNull())
        .groupBy("device_id", F.date_trunc("hour", "ts").cast("timestamp_ntz").alias("hour_start"))
        .agg(
            F.count(F.lit(1)).alias("n"), F.count("g").alias("n_glucose"), F.sum("g").alias("sum_g"),
            F.min("g").alias("min_g"), F.max("g").alias("max_g"),
        )
    )

    def store(batch: DataFrame, batch_id: int) -> None:
        _write_partition(batch, target + "/updates", batch_id)
        if (batch_id + 1) % compact_every == 0:
            latest_updates(stream.sparkSession, target, batch_id).write.mode("overwrite").parquet(f"{target}/compacted/{batch_id}")

    query = (
        hourly.writeStream.outputMode("update").foreachBatch(store).option("checkpointLocation", checkpoint)
        .trigger(availableNow=True).start()
    )
    query.awaitTermination()


def last_compacted(spark: SparkSession, target: str, before: int | None = None) -> int | None:
    """The last batch that a complete compacted table covers, of those before ``before`` if that is given."""
    fs, folder = hadoop_path(spark, target + "/compacted")
    written = [f.getPath() for f in fs.listStatus(folder)] if fs.exists(folder) else []
    done = [int(p.getName()) for p in written if fs.exists(hadoop_path(spark, p.toString() + "/_SUCCESS")[1])]
    return max((b for b in done if before is None or b < before), default=None)


def latest_updates(spark: SparkSession, target: str, upto: int | None = None) -> DataFrame:
    """The latest row of every device and hour, from the last compacted table and the batches after it."""
    rows = spark.read.parquet(target + "/updates")
    if upto is not None:
        rows = rows.where(F.col("batch_id") <= upto)
    covered = last_compacted(spark, target, upto)
    if covered is not None:
        rows = rows.where(F.col("batch_id") > covered).unionByName(spark.read.parquet(f"{target}/compacted/{covered}"))
    values = F.struct("n", "n_glucose", "sum_g", "min_g", "max_g", "batch_id")
    return rows.groupBy("device_id", "hour_start").agg(F.max_by(values, "batch_id").alias("_r")).select("device_id", "hour_start", "_r.*")


def current_hourly(spark: SparkSession, target: str) -> DataFrame:
    """Hourly glucose per device as of the last batch."""
    return latest_updates(spark, target).select(
        "device_id", "hour_start", "n", "n_glucose",
        F.when(F.col("n_glucose") > 0, F.col("sum_g") / F.col("n_glucose")).alias("mean_g"), "min_g", "max_g",
    )


def device_hourly_stream(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Hourly glucose count, mean, min and max per device, maintained from the upload stream."""
    folder = output_dir or run_folder(spark, "device_hourly_stream")
    stream = table_stream(spark, tables_dir)
    hourly_device_stream(stream, folder + "/hourly", folder + "/checkpoint")
    return current_hourly(spark, folder + "/hourly")


HOURLY_DEVICE_SQL = r"""
WITH r AS (
  SELECT DISTINCT ON (reading_id) reading_id, device_id,
    CASE WHEN regexp_full_match(trim(device_timestamp), '\d{1,2}-\d{1,2}-\d{4} \d{1,2}:\d{2}')
           OR regexp_full_match(trim(device_timestamp), '\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{2}')
         THEN try_strptime(replace(trim(device_timestamp), '/', '-'), '%d-%m-%Y %H:%M') END AS ts,
    CASE WHEN NOT isnan(historic_glucose_mmol_l) THEN historic_glucose_mmol_l END AS g
  FROM sensor_readings)
SELECT device_id, date_trunc('hour', ts) AS hour_start, count(*) AS n, count(g) AS n_glucose, avg(g) AS mean_g,
       min(g) AS min_g, max(g) AS max_g
FROM r WHERE ts IS NOT NULL GROUP BY ALL
"""
