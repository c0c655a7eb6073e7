"""Indicator encoding: quantile bins for continuous columns, levels for categories.

Fitting collects only small state to the driver: the quantile edges of each
continuous column and, per categorical column, the levels holding at least
``min_share`` of rows (at most ``1 / min_share`` of them).  The transform is a
lazy projection, so the fitted state replays unchanged on other data.

Quantiles use Spark's exact ``percentile`` (linear interpolation), whose state
is one counter per distinct value, which suits sensor readings with a fixed
resolution; ``approx=True`` switches to ``percentile_approx`` for columns with
unbounded distinct values.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OTHER_LEVEL = "-OTHER"


def quantiles(df: DataFrame, column: str, probs: Sequence[float], *, approx: bool = False) -> list[float]:
    """Quantiles of the non-null values of ``column`` (linear interpolation when exact)."""
    c = F.col(column).cast("double")
    agg = F.percentile_approx(c, list(probs), 100_000) if approx else F.percentile(c, F.array(*[F.lit(p) for p in probs]))
    row = df.where(c.isNotNull()).agg(agg.alias("q")).first()
    return [float(v) for v in row["q"]] if row and row["q"] is not None else []


def bin_number(value: Column, edges: Sequence[float]) -> Column:
    """1-based bin of ``value`` for inner ``edges``; bin b holds edge[b-1] < value <= edge[b]."""
    b = F.lit(1)
    for e in edges:
        b = b + F.when(value > F.lit(float(e)), 1).otherwise(0)
    return b


@dataclass
class BinarizerModel:
    """Fitted state of :func:`fit_binarizer`."""

    edges: dict[str, list[float]] = field(default_factory=dict)
    levels: dict[str, list[str]] = field(default_factory=dict)

    def indicator_structs(self, bin_prefix: str = "") -> list[Column]:
        """One ``(feature, level, lo, hi)`` struct per feature for the row."""
        out = []
        for name, edges in self.edges.items():
            bounds = [float("-inf"), *edges, float("inf")]
            b = bin_number(F.col(name), edges)
            lo = F.element_at(F.array(*[F.lit(v) for v in bounds[:-1]]), b)
            hi = F.element_at(F.array(*[F.lit(v) for v in bounds[1:]]), b)
            out.append(
                F.struct(
                    F.lit(name).alias("feature"),
                    F.concat(F.lit(bin_prefix), b.cast("string")).alias("level"),
                    lo.alias("lo"),
                    hi.alias("hi"),
                )
            )
        for name, kept in self.levels.items():
            text = F.col(name).cast("string")
            level = F.when(text.isin(kept), text).otherwise(F.lit(OTHER_LEVEL)) if kept else F.lit(OTHER_LEVEL)
            out.append(
                F.struct(
                    F.lit(name).alias("feature"),
                    level.alias("level"),
                    F.lit(None).cast("double").alias("lo"),
                    F.lit(None).cast("double").alias("hi"),
                )
            )
        return out

    def transform_long(self, df: DataFrame, keep: Sequence[str], bin_prefix: str = "") -> DataFrame:
        """One row per input row and feature: ``keep`` columns, feature, level, lo, hi."""
        structs = self.indicator_structs(bin_prefix)
        return df.select(*keep, F.explode(F.array(*structs)).alias("_i")).select(*keep, "_i.*")


def fit_binarizer(
    df: DataFrame,
    continuous: Sequence[str],
    categorical: Sequence[str],
    *,
    n_bins: int = 4,
    min_share: float = 0.01,
    approx: bool = False,
) -> BinarizerModel:
    """Fit quantile edges (repeated edges collapse) and frequent levels."""
    probs = [i / n_bins for i in range(1, n_bins)]
    model = BinarizerModel()
    for c in continuous:
        model.edges[c] = sorted(set(quantiles(df, c, probs, approx=approx)))
    if categorical:
        long = df.select(
            F.explode(
                F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).cast("string").alias("level")) for c in categorical])
            ).alias("_l")
        ).select("_l.*")
        counts = long.groupBy("feature", "level").agg(F.count(F.lit(1)).alias("n"))
        total = df.count()
        frequent = counts.where(F.col("n") >= F.lit(min_share * total)).orderBy("feature", "level").collect()
        for c in categorical:
            model.levels[c] = [r["level"] for r in frequent if r["feature"] == c and r["level"] is not None]
    return model
