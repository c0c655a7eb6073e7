"""Whole-number arithmetic on vectors of any size, in Arrow batches and across tasks."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DIGIT_BITS = 32
# Squares of components up to this, and sums of them, are finite doubles.
LARGEST = 1e150
_DIGITS = "dims int, place int, digit int, value long"


def finite_vectors(vectors: DataFrame) -> DataFrame:
    """``vec_id`` and ``x``, the vector as doubles, where it has components and all are finite.

    Components beyond ``LARGEST``, which only columns of doubles can hold, count as infinite.
    """
    finite = F.forall("x", lambda c: F.coalesce(F.abs(c) <= LARGEST, F.lit(False)))
    rows = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>").alias("x"))
    return rows.filter((F.size("x") > 0) & finite)


def stacked(batch: pa.RecordBatch, column: str = "x") -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row numbers and vectors of a batch, one matrix for each length of vector."""
    lists = batch.column(column)
    sizes, flat, starts = lists.value_lengths().to_numpy(), lists.flatten().to_numpy(), None
    for dims in np.unique(sizes):
        rows = np.flatnonzero(sizes == dims)
        if len(rows) == len(sizes):
            yield rows, flat.reshape(-1, dims)
        else:
            starts = np.cumsum(sizes) - sizes if starts is None else starts
            yield rows, flat[starts[rows][:, None] + np.arange(dims)]


def scaled(x: np.ndarray, scale: int) -> np.ndarray:
    """``floor(scale * x)`` as longs, or as Python integers where squared distances could outgrow a long."""
    limit = 2.0**30 / np.sqrt(max(x.shape[1], 1))
    if not x.size or np.abs(x).max() * scale < limit:
        return np.floor(scale * x).astype(np.int64)
    whole = [scale * a // b for a, b in map(float.as_integer_ratio, x.ravel().tolist())]
    return np.array(whole, object).reshape(x.shape)


def whole_sums(rows: DataFrame, sums_of: Callable[[pa.RecordBatch], Iterable[tuple[int, np.ndarray]]]) -> dict[int, np.ndarray]:
    """Exact sums of the arrays that ``sums_of`` gives for the batches of ``rows``, by their first value.

    Each task adds up its batches.  The tasks' sums are then added in Spark digit by
    digit, which no size of number or of table can overflow.
    """

    def task_sums(batches):
        totals = {}
        for b in batches:
            for dims, values in sums_of(b):
                totals[dims] = totals.get(dims, 0) + values.astype(object).ravel()
        for dims, left in totals.items():
            sign, left, digit = np.sign(left), np.abs(left), 0
            while left.any():
                at = np.flatnonzero(left)
                value = (sign[at] * (left[at] & (2**DIGIT_BITS - 1))).astype(np.int64)
                columns = np.full(len(at), dims, np.int32), at.astype(np.int32), np.full(len(at), digit, np.int32), value
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["dims", "place", "digit", "value"])
                left, digit = left >> DIGIT_BITS, digit + 1

    added = rows.mapInArrow(task_sums, _DIGITS).groupBy("dims", "place", "digit").agg(F.sum("value").alias("value")).collect()
    sums = defaultdict(lambda: defaultdict(int))
    for r in added:
        sums[r.dims][r.place] += r.value << (DIGIT_BITS * r.digit)
    return {dims: np.array([places[i] for i in range(max(places) + 1)], object) for dims, places in sums.items()}


def as_longs(values: np.ndarray) -> pa.Array:
    """Whole numbers as a column of longs, null where no long can hold one."""
    if values.dtype != object:
        return pa.array(values, pa.int64())
    return pa.array([int(v) if -(2**63) <= v < 2**63 else None for v in values], pa.int64())
