from __future__ import annotations

import pytest

from quillon.plans import ingest
from quillon.sources.csv_io import read_csv_typed, write_csv
from tests.conftest import assert_matches_sql


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_sensor_export_ingest_matches_sql(spark, request, which, tmp_path):
    d = request.getfixturevalue(which)
    out = ingest.sensor_export_ingest(spark, d, output_dir=str(tmp_path / "run"))
    assert_matches_sql(out, d, ingest.SENSOR_INGEST_SQL)
    first = sorted(map(tuple, out.collect()), key=repr)
    again = ingest.sensor_export_ingest(spark, d, output_dir=str(tmp_path / "run"))
    assert sorted(map(tuple, again.collect()), key=repr) == first
    quarantine = spark.read.parquet(str(tmp_path / "run" / "quarantine"))
    assert quarantine.where("reason IS NULL").count() == 0


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_snapshot_roundtrip_is_exact(spark, request, which):
    d = request.getfixturevalue(which)
    back = ingest.readings_snapshot_roundtrip(spark, d)
    source = ingest.raw_readings(spark, d)
    assert back.schema == source.schema
    assert back.exceptAll(source).count() == 0 and source.exceptAll(back).count() == 0
    assert_matches_sql(back, d, ingest.SNAPSHOT_SQL)


def test_csv_quarantines_type_failures(spark, tmp_path):
    # made-up rows for the test: one valid, one with text in a numeric column
    path = tmp_path / "people.csv"
    path.write_text('passenger_id,survived,pclass,name,sex,age,sibsp,parch,ticket,fare,cabin,embarked\n'
                    '1,1,3,"Doe, Mr. ""Jo"" (x)",male,NA,0,0,A/5 1,7.25,,S\n'
                    '2,0,first,"Roe, Ms. Ann",female,30,0,0,B 2,8.0,C1 C2,Q\n')
    good, bad = read_csv_typed(spark, str(path), ingest.PASSENGER_SCHEMA)
    rows = good.collect()
    assert len(rows) == 1 and rows[0]["name"] == 'Doe, Mr. "Jo" (x)' and rows[0]["age"] is None and rows[0]["cabin"] is None
    assert [r["reason"] for r in bad.collect()] == ["type mismatch: pclass"]


def test_csv_without_line_breaks_is_read_in_splits(spark, tmp_path):
    rows = [(i, f'name {i}, "quoted"') for i in range(5000)]
    frame = spark.createDataFrame(rows, "id int, name string").coalesce(1)
    write_csv(frame, str(tmp_path / "csv"))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "40k")
    try:
        good, _ = read_csv_typed(spark, str(tmp_path / "csv"), frame.schema)
        assert good.rdd.getNumPartitions() > 1
        assert sorted(map(tuple, good.collect())) == rows
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_csv_keeps_blanks_and_line_breaks(spark, tmp_path):
    rows = [(1, " padded "), (2, "two\nlines, \"quoted\"")]
    frame = spark.createDataFrame(rows, "id int, name string")
    write_csv(frame, str(tmp_path / "csv"))
    good, bad = read_csv_typed(spark, str(tmp_path / "csv"), frame.schema)
    assert sorted(map(tuple, good.collect())) == rows and bad.count() == 0
