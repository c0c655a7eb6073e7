"""Whiten embeddings along the principal components of their covariance."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quillon.llm.batches import prepare
from quillon.llm.matrices import as_longs, finite_vectors, scaled, stacked, whole_sums
from quillon.sources.tables import read_table

SCALE = 64
COMPONENTS = 32
EPS = float(np.finfo(float).eps)
_RESULT = ["vec_id", "component", "n", "deviation", "whitened", "explained"]


def polar_factor(a: np.ndarray) -> np.ndarray:
    """Orthogonal polar factor of a symmetric matrix, by the QR-based dynamically weighted Halley iteration.

    ``low`` bounds the smallest singular value from below; the weights that follow from it
    bring singular values of any size to 1 in about six steps (Nakatsukasa, Bai, Gygi, 2010).
    """
    size = len(a)
    x, low = a / np.linalg.norm(a), EPS
    for _ in range(12):
        square = low * low
        d = np.cbrt(4 * (1 - square) / square**2)
        first = np.sqrt(1 + d)
        wa = first + np.sqrt(8 - 4 * d + 8 * (2 - square) / (square * first)) / 2
        wb = (wa - 1) ** 2 / 4
        wc = wa + wb - 1
        q = np.linalg.qr(np.vstack((np.sqrt(wc) * x, np.eye(size))))[0]
        moved = wb / wc * x + (wa - wb / wc) / np.sqrt(wc) * q[:size] @ q[size:].T
        moved = (moved + moved.T) / 2
        change, x = np.linalg.norm(moved - x), moved
        low = min(1.0, low * (wa + wb * square) / (1 + wc * square))
        if change < 1e-8 and 1 - low < 1e-8:
            break
    return x


def _split(a: np.ndarray, shift: float) -> tuple[np.ndarray, int]:
    """Orthogonal basis whose first ``k`` vectors span the eigenvectors of ``a`` above ``shift``, and ``k``."""
    size = len(a)
    above = (polar_factor(a - shift * np.eye(size)) + np.eye(size)) / 2
    k = round(float(np.trace(above)))
    basis = np.random.default_rng(size).standard_normal((size, size))
    for _ in range(3):
        basis = np.linalg.qr(np.hstack((above @ basis[:, :k], basis[:, k:] - above @ basis[:, k:])))[0]
    return basis, k


def principal_components(covariance: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues in falling order and unit eigenvectors, as columns, of a symmetric matrix.

    The polar factor of the matrix less a shift is 1 on eigenvectors above the shift and -1
    on those below, which gives projectors on both.  In a basis of these two subspaces the
    matrix falls into two blocks; each is split again, down to single components.
    """
    negligible = 8 * EPS * np.linalg.norm(covariance)
    vectors = np.zeros(covariance.shape)
    parts = [(covariance, np.eye(len(covariance)), 0)]
    while parts:
        a, basis, at = parts.pop()
        size = len(a)
        spread = np.linalg.norm(a - np.trace(a) / size * np.eye(size))
        if size == 1 or spread <= negligible:
            vectors[:, at : at + size] = basis
            continue
        # The mean of the eigenvalues always separates some; the median of the diagonal splits more evenly.
        tried = []
        for shift in (np.median(np.diag(a)), np.trace(a) / size, np.trace(a) / size + spread / (8 * size)):
            turn, k = _split(a, shift)
            if 0 < k < size:
                tried.append((np.linalg.norm(turn[:, k:].T @ a @ turn[:, :k]), turn, k))
                if tried[-1][0] <= negligible:
                    break
        if not tried:
            vectors[:, at : at + size] = basis
            continue
        _, turn, k = min(tried, key=lambda t: t[0])
        for part, start in ((turn[:, :k], 0), (turn[:, k:], k)):
            block = part.T @ a @ part
            parts.append(((block + block.T) / 2, basis @ part, at + start))
    vectors *= np.where(vectors[np.abs(vectors).argmax(0), np.arange(len(vectors))] < 0, -1, 1)
    values = np.einsum("ij,ij->j", vectors, covariance @ vectors)
    order = np.argsort(-values, kind="stable")
    return values[order], vectors[:, order]


class Whitening:
    """What one length of vectors is whitened with."""

    def __init__(self, n: int, centre: np.ndarray, rest: np.ndarray, squares: np.ndarray, components: int):
        """``centre`` is the mean rounded to whole numbers, ``rest`` what the sum exceeds ``n`` times that by."""
        self.n, self.centre, self.rest = n, centre, rest
        # Whole numbers up to the division, which rounds once.
        covariance = ((squares * n - np.outer(rest, rest)) / (n * n)).astype(float)
        values, vectors = principal_components(covariance)
        total = max(float(np.trace(covariance)), 0.0)
        self.explained = values[:components] / total if total else np.zeros(len(values[:components]))
        varied = self.explained > 1e-12
        self.scales = np.where(varied, vectors[:, :components] / np.sqrt(np.where(varied, values[:components], 1)), np.nan)
        self.offset = (rest / n).astype(float)

    def whitened(self, v: np.ndarray) -> np.ndarray:
        return ((v - self.centre).astype(float) - self.offset) @ self.scales

    def deviation(self, v: np.ndarray) -> np.ndarray:
        centred = v - self.centre
        largest = self.n * (float(np.abs(centred).max()) + 1)
        if centred.dtype != object and largest**2 * v.shape[1] >= 2**62:
            centred = centred.astype(object)
        rest = self.rest if centred.dtype == object else self.rest.astype(np.int64)
        return ((self.n * centred - rest) ** 2).sum(1)


def _sums(batch):
    """Sums of the vectors, and as a last value their number."""
    for _, x in stacked(batch):
        v = scaled(x, SCALE)
        yield v.shape[1], np.append(v.sum(0), len(v))


def _centred_squares(centres: dict[int, np.ndarray]):
    def sums_of(batch):
        for _, x in stacked(batch):
            v = scaled(x, SCALE) - centres[x.shape[1]]
            # Doubles multiply faster, and sums of products below 2**53 are exact.
            small = v.dtype != object and float(np.abs(v).max()) ** 2 * len(v) < 2**53
            v = v.astype(float) if small else v.astype(object)
            squares = v.T @ v
            yield v.shape[1], squares.astype(np.int64) if small else squares

    return sums_of


def _whitened_squares(fits: dict[int, Whitening]):
    """Products of every two whitened components, summed over a task's vectors."""

    def products(batches):
        totals = {}
        for b in batches:
            for _, x in stacked(b):
                w = fits[x.shape[1]].whitened(scaled(x, SCALE))
                totals[x.shape[1]] = totals.get(x.shape[1], 0) + w.T @ w
        for dims, total in totals.items():
            columns = np.full(total.size, dims, np.int32), np.arange(total.size, dtype=np.int32), total.ravel()
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["dims", "place", "value"])

    return products


def _identity_error(rows: DataFrame, fits: dict[int, Whitening]) -> float | None:
    """Largest difference between the covariance of the whitened vectors and the identity."""
    sums = rows.mapInArrow(_whitened_squares(fits), "dims int, place int, value double").groupBy("dims", "place").agg(F.sum("value").alias("value"))
    errors = []
    for r in sums.collect():
        fit = fits[r.dims]
        row, column = divmod(r.place, fit.scales.shape[1])
        errors.append(abs(r.value / fit.n - (row == column)))
    return max((e for e in errors if e == e), default=None)


def _whiten(fits: dict[int, Whitening]):
    def whiten(batches):
        for b in batches:
            ids = b.column("vec_id")
            for rows, x in stacked(b):
                fit, v = fits[x.shape[1]], scaled(x, SCALE)
                w = fit.whitened(v)
                each = pa.array(np.repeat(np.arange(len(v)), w.shape[1]))
                columns = [
                    ids.take(pa.array(rows)).take(each),
                    pa.array(np.tile(np.arange(1, w.shape[1] + 1, dtype=np.int32), len(v))),
                    pa.array(np.full(w.size, fit.n)),
                    as_longs(fit.deviation(v)).take(each),
                    pa.array(w.ravel(), from_pandas=True),
                    pa.array(np.tile(fit.explained, len(v))),
                ]
                yield pa.RecordBatch.from_arrays(columns, _RESULT)

    return whiten


def whiten_vectors(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """Project the ``embedding`` column on its principal components, scaled to unit variance.

    One row for each vector and component: ``vec_id, component`` (from 1), ``n`` (vectors in the
    fit), ``deviation``, ``whitened``, ``explained`` (the component's share of the variance) and
    ``identity_error``, which measures how far the whitened vectors' covariance is from the identity.

    Vectors that are null, empty or hold a null or non-finite component are left out.  The
    others are all in the fit, each component as ``floor(64 * c)``.  Vectors of different lengths
    are whitened apart.  ``deviation`` is the squared distance from the mean times ``n**2``, a
    whole number; it is null if no long can hold it.  A component without variance is null.

    The sums and centred products behind the covariance are whole numbers and exact.  The driver
    and each task hold ``dims`` by ``dims`` matrices; every pass reads the table once.
    """
    prepare(vectors.sparkSession)
    rows = finite_vectors(vectors)
    sums = {dims: (total[:-1], int(total[-1])) for dims, total in whole_sums(rows, _sums).items()}
    centres = {dims: np.array([(2 * s + n) // (2 * n) for s in total], object) for dims, (total, n) in sums.items()}
    rests = {dims: total - n * centres[dims] for dims, (total, n) in sums.items()}
    small = {dims: c.astype(np.int64) if max(map(abs, c)) < 2**30 else c for dims, c in centres.items()}
    squares = whole_sums(rows, _centred_squares(small))
    fits = {}
    for dims, (_, n) in sums.items():
        # Without any variance there are no digits to add up.
        products = np.zeros(dims * dims, object)
        known = squares.get(dims, products)
        products[: len(known)] = known
        fits[dims] = Whitening(n, small[dims], rests[dims], products.reshape(dims, dims), components)
    error = _identity_error(rows, fits)
    found = rows.mapInArrow(_whiten(fits), "vec_id long, component int, n long, deviation long, whitened double, explained double")
    return found.withColumn("identity_error", F.lit(error).cast("double"))


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All embeddings on their 32 leading components, each with unit variance."""
    return whiten_vectors(read_table(spark, tables_dir, "embeddings"))
