from __future__ import annotations

from pyspark.sql import functions as F

from quillon.operators.profile import column_profile


def test_distinct_counts_of_dense_sparse_and_negative_numbers(spark, tmp_path):
    rows = [(i % 7 - 3, i * 10**15 - 5 * 10**17, 10**18 + i % 900, None, str(i % 5), i % 2) for i in range(1000)] * 2
    schema = "small int, sparse long, high long, nothing long, name string, flag tinyint"
    spark.createDataFrame(rows + [(None,) * 6], schema).write.parquet(str(tmp_path / "t"))
    table = spark.read.parquet(str(tmp_path / "t"))
    got = {r.column_name: (r.n_rows, r.n_non_null, r.n_distinct) for r in column_profile(table).collect()}
    assert got == {
        "small": (2001, 2000, 7), "sparse": (2001, 2000, 1000), "high": (2001, 2000, 900), "nothing": (2001, 0, 0),
        "name": (2001, 2000, 5), "flag": (2001, 2000, 2),
    }
    empty = column_profile(table.where(F.lit(False))).collect()
    assert [(r.n_rows, r.n_distinct, r.null_share) for r in empty] == [(0, 0, None)] * 6
