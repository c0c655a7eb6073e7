"""Columnar snapshots: save a typed table to Parquet and load it back unchanged."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def write_snapshot(df: DataFrame, path: str) -> None:
    """Write ``df`` as Parquet; names, order, types, nulls and NaN are preserved."""
    df.write.mode("overwrite").parquet(path)


def read_snapshot(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)
