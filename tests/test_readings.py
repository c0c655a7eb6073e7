from __future__ import annotations

from pyspark.sql import functions as F

from quillon.sources import readings as source


def test_large_exports_are_deduplicated_in_parts_of_few_rows(spark, small_dir, monkeypatch):
    """However small its file, an export above the limit goes to tasks by its rows, and gives the same readings."""
    whole = source.readings(spark, small_dir)
    monkeypatch.setattr(source, "LARGE_EXPORT", 1000)
    monkeypatch.setattr(source, "TASK_ROWS", 500)
    cut = source.readings(spark, small_dir)
    assert cut.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0] < 1000
    assert sorted(map(repr, cut.collect())) == sorted(map(repr, whole.collect()))
