from __future__ import annotations

import shutil

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from quillon.streaming import uploads
from tests.conftest import assert_matches_sql


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_stream_jobs_match_sql(spark, request, which):
    d = request.getfixturevalue(which)
    assert_matches_sql(uploads.reading_upload_stream(spark, d), d, uploads.UPLOADED_READINGS_SQL)
    assert_matches_sql(uploads.device_hourly_stream(spark, d), d, uploads.HOURLY_DEVICE_SQL)


def test_restart_and_late_uploads_count_once(spark, odd_dir, tmp_path):
    raw = spark.read.parquet(odd_dir + "/sensor_readings.parquet")
    # split the export into upload files by arrival time; re-sent copies land in different files
    parts = raw.withColumn("_f", F.ntile(4).over(Window.orderBy("uploaded_at", "reading_id")))
    inbox = tmp_path / "inbox"
    for i in range(1, 5):
        parts.where(F.col("_f") == i).drop("_f").coalesce(1).write.parquet(str(inbox / f"upload_{i}"))
    staged = tmp_path / "staged"
    staged.mkdir()
    def deliver(i):
        src = next((inbox / f"upload_{i}").glob("part-*.parquet"))
        shutil.copy(src, staged / f"upload_{i}.parquet")

    target, ckpt = str(tmp_path / "readings"), str(tmp_path / "ckpt")
    hourly, hckpt = str(tmp_path / "hourly"), str(tmp_path / "hckpt")
    for i in (1, 2):
        deliver(i)
    uploads.merge_uploads(uploads.upload_stream(spark, str(staged), files_per_batch=1), target, ckpt)
    uploads.hourly_device_stream(uploads.upload_stream(spark, str(staged), files_per_batch=1), hourly, hckpt, compact_every=2)
    for i in (3, 4):
        deliver(i)
    # restart from the same checkpoints: only the new files are processed
    uploads.merge_uploads(uploads.upload_stream(spark, str(staged), files_per_batch=1), target, ckpt)
    uploads.hourly_device_stream(uploads.upload_stream(spark, str(staged), files_per_batch=1), hourly, hckpt, compact_every=2)
    uploads.merge_uploads(uploads.upload_stream(spark, str(staged), files_per_batch=1), target, ckpt)
    merged = uploads.read_merged(spark, target)
    assert merged.count() == merged.select("reading_id").distinct().count() == raw.select("reading_id").distinct().count()
    assert_matches_sql(uploads.current_hourly(spark, hourly), odd_dir, uploads.HOURLY_DEVICE_SQL)
    # The first compacted table holds the first two batches; readers start from the last one.
    assert uploads.last_compacted(spark, hourly, before=3) == 1 and uploads.last_compacted(spark, hourly) >= 3
    compacted = spark.read.parquet(f"{hourly}/compacted/1")
    assert compacted.count() == compacted.select("device_id", "hour_start").distinct().count() > 0
    # A batch is compared with the files of its own months only.
    months = sorted(r.month for r in spark.read.parquet(target).select("month").distinct().collect())
    assert len(months) > 1
    plan = uploads.known_readings(spark, target, months[-1:], 99)._jdf.queryExecution().executedPlan().toString()
    assert "month" in plan[plan.index("PartitionFilters") :].split("]")[0]


def test_stream_jobs_read_a_folder_of_part_files(spark, odd_dir, tmp_path):
    raw = spark.read.parquet(odd_dir + "/sensor_readings.parquet")
    raw.repartition(5).write.parquet(str(tmp_path / "sensor_readings.parquet"))
    assert_matches_sql(uploads.reading_upload_stream(spark, str(tmp_path)), odd_dir, uploads.UPLOADED_READINGS_SQL)
    assert_matches_sql(uploads.device_hourly_stream(spark, str(tmp_path)), odd_dir, uploads.HOURLY_DEVICE_SQL)
