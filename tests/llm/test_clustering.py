from __future__ import annotations

import hashlib
import math
import random

from pyspark.sql import functions as F

from quillon.llm.clustering import cluster_vectors

HASH = lambda text: hashlib.sha256(text.encode()).hexdigest()


def brute_force(rows, dims, clusters, rounds):
    """K-means in Python integers."""
    kept = [(i, [math.floor(256 * x) for x in v]) for i, v in rows if v and len(v) == dims and all(x is not None and math.isfinite(x) for x in v)]
    points = [v for _, v in sorted(kept, key=lambda r: HASH(f"2:{r[0]}"))[:clusters]]
    for n in range(rounds + 1):
        found = [min((sum((a - b) ** 2 for a, b in zip(v, p)), k) for k, p in enumerate(points)) for _, v in kept]
        for k in range(len(points) if n < rounds else 0):
            members = [v for (_, v), (_, c) in zip(kept, found) if c == k]
            points[k] = [sum(x) // len(members) for x in zip(*members)] or points[k] if members else points[k]
    own = {k: sum(d for d, c in found if c == k) for k in range(len(points))}
    fits = lambda n: n if n < 2**63 else None
    hashes = [HASH(",".join(map(str, p))) for p in points]
    return sorted((i, k, fits(d), fits(own[k]), fits(sum(own.values())), hashes[k]) for (i, _), (d, k) in zip(kept, found))


def table(spark, rows):
    return spark.createDataFrame(rows, "vec_id long, embedding array<double>").withColumns({"x": F.lit("clash"), "near": F.lit(1), "cluster": F.lit(2)})


def test_clusters_match_brute_force(spark):
    pick = random.Random(4)
    centres = [[pick.gauss(0, 0.3) for _ in range(12)] for _ in range(6)]
    rows = [(i, [c + pick.gauss(0, 0.1) for c in centres[i % 6]]) for i in range(400)]
    rows += [(1000 + i, [0.25] * 12) for i in range(150)]  # copies, which tie
    rows += [(2000, None), (2001, []), (2002, [None] * 12), (2003, [math.nan] * 12), (2004, [math.inf] * 12), (2005, [1.0]), (2006, [0.1] * 11 + [None])]
    got = cluster_vectors(table(spark, rows), dims=12, clusters=9, rounds=4)
    assert sorted(map(tuple, got.collect())) == brute_force(rows, 12, 9, 4)


def test_very_large_components_take_part(spark):
    pick = random.Random(8)
    rows = [(i, [pick.gauss(0, 1) * 10.0 ** (i % 13 * 3) for _ in range(10)]) for i in range(60)]
    got = cluster_vectors(table(spark, rows), dims=10, clusters=7, rounds=3)
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(brute_force(rows, 10, 7, 3), key=repr)


def test_few_or_no_vectors(spark):
    rows = [(1, [0.5, 0.5]), (2, [0.5, 0.5]), (3, [0.1, -0.2])]
    assert sorted(map(tuple, cluster_vectors(table(spark, rows), dims=2).collect())) == brute_force(rows, 2, 40, 5)
    none = cluster_vectors(table(spark, rows), dims=3)
    assert none.count() == 0 and none.columns[:3] == ["vec_id", "cluster", "distance"]
