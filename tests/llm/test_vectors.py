from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from quillon.llm.vectors import build_index, nearest, quantise, search


def vectors(spark, rows):
    return spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int").withColumn("v", F.lit("clash"))


@pytest.mark.parametrize("block_rows", [10_000, 40])
def test_top_k_matches_brute_force(spark, block_rows):
    pick = random.Random(block_rows)
    rows = [(i, [pick.gauss(0, 0.2) for _ in range(6)], i) for i in range(150)]
    rows += [(200 + i, [0.5] * 6, 0) for i in range(20)]  # ties
    rows += [(300, None, 0), (301, [], 0), (302, [None] * 6, 0), (303, [math.nan] * 6, 0), (304, [math.inf] * 6, 0), (305, [1.0], 0), (306, [0.0] * 6, 1), (307, [-90.0] * 6, 1)]
    known = quantise(vectors(spark, rows))
    got = search(build_index(known, block_rows), known.filter("vec_id % 3 = 0"), k=5, queries_at_once=30).collect()
    clean = {i: np.floor(256 * np.array(v, np.float32).astype(float)).astype(int) for i, v, _ in rows if v and None not in v and np.isfinite(v).all()}
    want = []
    for q in clean:
        if q % 3 == 0:
            scores = sorted((-int(clean[q] @ v), i) for i, v in clean.items() if i != q and len(v) == len(clean[q]))
            want += [(q, rank, i, -s) for rank, (s, i) in enumerate(scores[:5], 1)]
    assert sorted(map(tuple, got)) == sorted(want)


def test_very_large_components_take_part(spark):
    pick = random.Random(3)
    rows = [(i, [pick.gauss(0, 0.2) for _ in range(4)], i) for i in range(40)]
    rows += [(100 + i, [pick.gauss(0, 1) * 10.0**e for _ in range(4)], 0) for i, e in enumerate([5, 7, 7, 9, 12, 20, 38, 37])]
    rows += [(200, [math.inf, 1.0, 1.0, 1.0], 0), (201, [math.nan] * 4, 0), (202, None, 0), (203, [None, 1e9, 1.0, 1.0], 0), (204, [3e9], 0)]
    got = nearest(vectors(spark, rows), F.col("vec_id") % 3 != 1, k=5, queries_at_once=20).collect()
    clean = {i: [math.floor(256 * float(x)) for x in np.array(v, np.float32)] for i, v, _ in rows if v and None not in v and np.isfinite(v).all()}
    want = []
    for q in clean:
        if q % 3 != 1:
            scores = sorted((-sum(a * b for a, b in zip(clean[q], v)), i) for i, v in clean.items() if i != q and len(v) == len(clean[q]))
            want += [(q, rank, i, -s if -(2**63) <= -s < 2**63 else None) for rank, (s, i) in enumerate(scores[:5], 1)]
    assert sorted(map(tuple, got)) == sorted(want)


def test_empty_table(spark):
    none = quantise(vectors(spark, [(1, None, 0)]))
    assert search(build_index(none), none).count() == 0
