"""Ordinary and weighted least squares from one distributed aggregation.

The normal equations need only the cross products of the design columns.  Each
task multiplies its Arrow batches into one matrix, and one aggregation adds the
tasks' matrices cell by cell; that ``(p + 2) x (p + 2)`` matrix is all that reaches
the driver.  Fits for every group of a large number, such as devices, sum the
products with ``groupBy().agg`` and solve one small row per group in ``mapInPandas``.

Aliased predictors (exactly collinear with earlier ones, such as a flag that is
always 0 on the training rows) are detected left to right from the Gram
matrix and reported with null estimates, as statistical packages do, instead
of producing huge standard errors.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quillon.operators.stats import t_two_sided_p
from quillon.session import ship_package

ALIAS_TOLERANCE = 1e-9


def _design(xs: Sequence[str]) -> list[Column]:
    return [F.lit(1.0)] + [F.col(x).cast("double") for x in xs]


def gram_aggregates(xs: Sequence[str], y: str) -> list[Column]:
    """Aggregates whose values form the Gram matrix of ``[1, xs, y]`` (upper triangle, row major)."""
    z = _design(xs) + [F.col(y).cast("double")]
    out = [F.count(F.lit(1)).alias("_n")]
    for i in range(len(z)):
        for j in range(i, len(z)):
            out.append(F.sum(z[i] * z[j]).alias(f"_g_{i}_{j}"))
    return out


def _unpack(values: Sequence[float], k: int) -> np.ndarray:
    g = np.zeros((k, k))
    it = iter(values)
    for i in range(k):
        for j in range(i, k):
            g[i, j] = g[j, i] = float(next(it) or 0.0)
    return g


@dataclass
class LinearFit:
    """Coefficients (intercept first) and fit statistics of a least-squares fit."""

    terms: list[str]
    estimate: list[float | None]
    std_error: list[float | None] = field(default_factory=list)
    n: int = 0
    df_resid: int = 0
    sse: float | None = None
    sst: float | None = None

    @property
    def r2(self) -> float | None:
        return None if not self.sst else 1.0 - self.sse / self.sst

    @property
    def sigma(self) -> float | None:
        return math.sqrt(self.sse / self.df_resid) if self.df_resid > 0 and self.sse is not None else None

    def t_values(self) -> list[float | None]:
        return [b / s if b is not None and s else None for b, s in zip(self.estimate, self.std_error)]

    def p_values(self) -> list[float | None]:
        return [t_two_sided_p(t, self.df_resid) if t is not None else None for t in self.t_values()]

    def prediction(self) -> Column:
        """The fitted linear predictor as a column expression (aliased terms contribute nothing)."""
        expr = F.lit(self.estimate[0] or 0.0)
        for term, b in zip(self.terms[1:], self.estimate[1:]):
            if b is not None:
                expr = expr + F.lit(b) * F.col(term).cast("double")
        return expr

    def coefficient_rows(self) -> list[tuple]:
        return list(zip(self.terms, self.estimate, self.std_error, self.t_values(), self.p_values()))


def solve_gram(g: np.ndarray, n: int, terms: list[str], *, tolerance: float = ALIAS_TOLERANCE) -> LinearFit:
    """Solve the normal equations held in the Gram matrix of ``[1, x..., y]``."""
    k = g.shape[0] - 1
    xtx, xty, yty = g[:k, :k], g[:k, k], g[k, k]
    kept: list[int] = []
    for j in range(k):
        if kept:
            s = xtx[np.ix_(kept, kept)]
            c = xtx[np.ix_(kept, [j])]
            resid = xtx[j, j] - float((c.T @ np.linalg.solve(s, c))[0, 0])
        else:
            resid = xtx[j, j]
        if resid > tolerance * max(xtx[j, j], 1e-300):
            kept.append(j)
    estimate: list[float | None] = [None] * k
    std_error: list[float | None] = [None] * k
    if not kept:
        return LinearFit(["intercept", *terms], estimate, std_error, n, n)
    s = xtx[np.ix_(kept, kept)]
    inv = np.linalg.inv(s)
    beta = inv @ xty[kept]
    sse = max(float(yty - beta @ xty[kept]), 0.0)
    sw = xtx[0, 0]
    sst = float(yty - xty[0] ** 2 / sw) if sw > 0 else None
    df_resid = n - len(kept)
    sigma2 = sse / df_resid if df_resid > 0 else float("nan")
    for pos, j in enumerate(kept):
        estimate[j] = float(beta[pos])
        var = sigma2 * inv[pos, pos]
        std_error[j] = math.sqrt(var) if var >= 0 and not math.isnan(var) else None
    return LinearFit(["intercept", *terms], estimate, std_error, n, df_resid, sse, sst)


def gram_matrices(df: DataFrame, y: str, xs: Sequence[str], *, weight: str | None = None, key: str | None = None) -> list[tuple]:
    """``(key, rows, Gram matrix of [1, xs, y])`` for each value of ``key``, in its order; without a key, for all rows.

    Rows with a null among the columns named are left out.  The matrices come
    to the driver, so ``key`` must have few values, such as calendar weeks.
    """
    ship_package(df.sparkSession)
    k = len(xs) + 2
    inputs = [F.col(c).cast("double").alias(f"c{i}") for i, c in enumerate([*xs, y, *([weight] if weight else [])])]
    rows = df.select((F.col(key) if key else F.lit(0)).alias("group"), *inputs).dropna()

    def products(batches):
        totals = {}
        for batch in batches:
            groups = batch.column("group").dictionary_encode()
            codes = groups.indices.to_numpy(zero_copy_only=False)
            columns = [c.to_numpy(zero_copy_only=False) for c in batch.columns[1:]]
            z = np.column_stack([np.ones(batch.num_rows), *columns[: k - 1]])
            weighed = z * columns[-1][:, None] if weight else z
            for code, group in enumerate(groups.dictionary):
                at = slice(None) if len(groups.dictionary) == 1 else codes == code
                totals[group] = totals.get(group, 0) + np.append(weighed[at].T @ z[at], len(z[at]))
        for group, cells in totals.items():
            columns = [pa.array([group.as_py()] * len(cells), group.type), pa.array(np.arange(len(cells), dtype=np.int32)), pa.array(cells)]
            yield pa.RecordBatch.from_arrays(columns, ["group", "cell", "value"])

    schema = T.StructType([rows.schema["group"], T.StructField("cell", T.IntegerType()), T.StructField("value", T.DoubleType())])
    sums = rows.mapInArrow(products, schema).groupBy("group", "cell").agg(F.sum("value").alias("value")).collect()
    found = defaultdict(lambda: np.zeros(k * k + 1))
    for r in sums:
        found[r["group"]][r["cell"]] = r["value"]
    return [(name, round(cells[-1]), cells[:-1].reshape(k, k)) for name, cells in sorted(found.items())]


def fit_ols(df: DataFrame, y: str, xs: Sequence[str], *, weight: str | None = None) -> LinearFit:
    """Least squares of ``y`` on ``xs`` with intercept (``weight`` gives weighted least squares)."""
    xs = list(xs)
    fitted = gram_matrices(df, y, xs, weight=weight)
    _, n, gram = fitted[0] if fitted else (0, 0, np.zeros((len(xs) + 2,) * 2))
    return solve_gram(gram, n, xs)


def fit_ols_by_group(
    df: DataFrame, keys: Sequence[str], y: str, xs: Sequence[str], *, min_rows: int = 1
) -> DataFrame:
    """One least-squares fit per group: ``keys`` plus ``coef`` (array, intercept first, null if aliased).

    Groups are reduced to their Gram matrices with a partial aggregation (no
    group's rows are gathered in one place), then each small matrix is solved
    in ``mapInPandas``.  Groups with fewer than ``min_rows`` rows get null.
    """
    keys, xs = list(keys), list(xs)
    k = len(xs) + 2
    names = [f"_g_{i}_{j}" for i in range(k) for j in range(i, k)]
    ship_package(df.sparkSession)
    grams = df.groupBy(*keys).agg(*gram_aggregates(xs, y)).select(*keys, "_n", F.array(*names).alias("_g"))
    key_schema = ", ".join(f"`{c}` {df.schema[c].dataType.simpleString()}" for c in keys)

    def solve(batches):
        import pandas as pd

        for pdf in batches:
            coefs = []
            for n, values in zip(pdf["_n"], pdf["_g"]):
                if n < min_rows:
                    coefs.append(None)
                    continue
                fit = solve_gram(_unpack(list(values), k), int(n), xs)
                coefs.append([b if b is not None else None for b in fit.estimate])
            yield pd.DataFrame({**{c: pdf[c] for c in keys}, "coef": coefs})

    return grams.mapInPandas(solve, f"{key_schema}, coef array<double>")


def group_prediction(xs: Sequence[str], coef: str = "coef") -> Column:
    """Linear predictor from a per-row coefficient array (intercept first; null coefficients skipped)."""
    expr = F.coalesce(F.col(coef)[0], F.lit(0.0))
    for i, x in enumerate(xs, start=1):
        expr = expr + F.coalesce(F.col(coef)[i] * F.col(x).cast("double"), F.lit(0.0))
    return F.when(F.col(coef).isNotNull(), expr)
