"""Cluster vectors around centroids in whole numbers, most centroids ruled out in rotated coordinates."""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quillon.llm.batches import prepare
from quillon.llm.matrices import as_longs, finite_vectors, scaled, whole_sums
from quillon.session import stage_table
from quillon.sources.tables import read_table

SCALE = 256
LEADING = 8
CHUNK_ROWS = 2048
# Far above the rounding error of a bound, as a share of the squared norms that went into it.
SLACK = 1e-9
_RESULT = "vec_id long, cluster int, distance long, cluster_inertia long, inertia long, centroid_sha256 string"


def _matrix(column: pa.Array, dims: int) -> np.ndarray:
    return column.flatten().to_numpy().reshape(-1, dims)


def _principal_axes(rows: DataFrame, dims: int) -> tuple[np.ndarray, np.ndarray]:
    """Mean of all vectors, and their principal axes as columns, those with most variance first.

    The axes only steer the filter, so sums of doubles will do.
    """

    def moments(batches):
        total = np.zeros((dims + 1, dims + 1))
        for b in batches:
            x = np.column_stack((np.ones(b.num_rows), np.floor(SCALE * _matrix(b.column("x"), dims))))
            total += x.T @ x
        yield pa.RecordBatch.from_arrays([pa.array(range(total.size), pa.int32()), pa.array(total.ravel())], ["place", "value"])

    sums = rows.mapInArrow(moments, "place int, value double").groupBy("place").agg(F.sum("value").alias("value")).orderBy("place").collect()
    total = np.array([r.value for r in sums]).reshape(dims + 1, dims + 1)
    mean = total[0, 1:] / total[0, 0]
    covariance = total[1:, 1:] / total[0, 0] - np.outer(mean, mean)
    if not np.isfinite(covariance).all():
        return mean * 0, np.eye(dims)
    return mean, np.linalg.eigh(covariance)[1][:, ::-1]


def _near(x: np.ndarray, mean: np.ndarray, axes: np.ndarray) -> np.ndarray:
    """Leading rotated coordinates, and the norm of all the others."""
    turned = (x - mean) @ axes
    return np.column_stack((turned[:, :LEADING], np.linalg.norm(turned[:, LEADING:], axis=1)))


def _rotate(dims: int, mean: np.ndarray, axes: np.ndarray):
    def rotate(batches):
        for b in batches:
            near = _near(np.floor(SCALE * _matrix(b.column("x"), dims)), mean, axes)
            lists = pa.ListArray.from_arrays(np.arange(len(near) + 1, dtype=np.int32) * near.shape[1], near.ravel())
            yield pa.RecordBatch.from_arrays([b.column("vec_id"), b.column("x"), lists], ["vec_id", "x", "near"])

    return rotate


class Centroids:
    """Whole-number centroids, and where they lie in rotated coordinates."""

    def __init__(self, points: list[list[int]], mean: np.ndarray, axes: np.ndarray):
        largest = max(abs(c) for p in points for c in p)
        self.points = np.array(points, np.int64 if largest < 2**30 / np.sqrt(len(mean)) else object)
        self.near = _near(self.points.astype(float), mean, axes)

    def nearest(self, v: np.ndarray, near: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number of and squared distance to the nearest centroid of every row; ties go to the smaller number.

        In rotated coordinates, the distance over the leading ones plus the squared
        difference of the norms of the rest is never above the full squared distance.
        Centroids whose bound lies beyond the distance to the most promising one are
        out; the others are compared in whole numbers.
        """
        bounds = sum((near[:, i, None] - self.near[:, i]) ** 2 for i in range(near.shape[1]))
        reach = ((v - self.points[bounds.argmin(1)]) ** 2).sum(1).astype(float)
        slack = SLACK * (1 + reach + (near**2).sum(1) + (self.near**2).sum(1).max())
        # A bound that overflowed isn't a number and rules nothing out.
        rows, numbers = np.nonzero(~(bounds > (reach + slack)[:, None]))
        distances = ((v[rows] - self.points[numbers]) ** 2).sum(1)
        least = np.minimum.reduceat(distances, np.searchsorted(rows, np.arange(len(v))))
        hits = np.flatnonzero(distances == least[rows])
        return numbers[hits[np.unique(rows[hits], return_index=True)[1]]], least

    def assign(self, batch: pa.RecordBatch):
        """``(first row, vectors, clusters, squared distances)`` for one slice of a batch after the other."""
        for start in range(0, batch.num_rows, CHUNK_ROWS):
            part = batch.slice(start, CHUNK_ROWS)
            v = scaled(_matrix(part.column("x"), self.points.shape[1]), SCALE)
            yield start, v, *self.nearest(v, _matrix(part.column("near"), self.near.shape[1]))


def _cluster_sums(centroids: Centroids):
    """For each cluster its vectors' sum, with their number as a last component."""

    def sums_of(batch):
        for _, v, clusters, _ in centroids.assign(batch):
            order = np.argsort(clusters, kind="stable")
            present, starts = np.unique(clusters[order], return_index=True)
            counted = np.column_stack((v, np.ones(len(v), v.dtype)))
            yield from zip(present.tolist(), np.add.reduceat(counted[order], starts))

    return sums_of


def _assigned(centroids: Centroids):
    def assigned(batches):
        for b in batches:
            for start, _, clusters, distances in centroids.assign(b):
                columns = [b.column("vec_id").slice(start, CHUNK_ROWS), pa.array(clusters, pa.int32()), as_longs(distances)]
                yield pa.RecordBatch.from_arrays(columns, ["vec_id", "cluster", "distance"])

    return assigned


def cluster_vectors(vectors: DataFrame, dims: int, clusters: int = 40, rounds: int = 5, seed: int = 2) -> DataFrame:
    """Cluster the ``embedding`` column by ``rounds`` rounds of k-means in whole numbers.

    Vectors take part if they have ``dims`` components, none null or non-finite; each
    component ``x`` counts as ``floor(256 * x)``.  The first centroids are the vectors whose
    ``<seed>:<vec_id>`` has the smallest SHA-256.  A round assigns every vector to the nearest
    centroid and moves each centroid to its vectors' mean, rounded down; one without vectors
    stays.  The result has one row for each vector, with its squared distance, that distance
    summed over its cluster and over all, and a hash of its final centroid.  A sum or distance
    that no long can hold is null.  The result is the same with any partitioning.

    The centroids and the ``dims`` principal axes are all that the driver and each task hold.
    """
    spark = vectors.sparkSession
    prepare(spark)
    kept = finite_vectors(vectors).filter(F.size("x") == dims)
    lot = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = kept.orderBy(lot.asc_nulls_last(), "x").limit(clusters).collect()
    if not first:
        return spark.createDataFrame([], _RESULT)
    mean, axes = _principal_axes(kept, dims)
    rows = stage_table(kept.mapInArrow(_rotate(dims, mean, axes), "vec_id long, x array<double>, near array<double>"), "rotated-vectors")
    points = scaled(np.array([r.x for r in first]), SCALE).tolist()
    for _ in range(rounds):
        for number, total in whole_sums(rows, _cluster_sums(Centroids(points, mean, axes))).items():
            points[number] = [s // total[-1] for s in total[:-1]]

    found = stage_table(rows.mapInArrow(_assigned(Centroids(points, mean, axes)), "vec_id long, cluster int, distance long"), "clustered-vectors")
    # Sums of longs as decimals can't overflow; one unknown distance makes its sums unknown.
    sums = found.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(20,0)")).alias("inertia"), F.bool_and(F.col("distance").isNotNull()).alias("known"))
    inertia = {r.cluster: int(r.inertia) if r.known else 2**63 for r in sums.collect()}
    every = sum(inertia.values())
    fits = lambda n: n if n < 2**63 else None
    hashes = [hashlib.sha256(",".join(map(str, p)).encode()).hexdigest() for p in points]
    about = [(number, fits(own), fits(every), hashes[number]) for number, own in inertia.items()]
    return found.join(F.broadcast(spark.createDataFrame(about, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )


def embedding_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The embeddings with 64 components in 40 clusters, after five rounds."""
    return cluster_vectors(read_table(spark, tables_dir, "embeddings"), dims=64)
