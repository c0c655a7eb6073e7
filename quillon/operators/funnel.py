"""Correlation funnel: how strongly each indicator goes with a binary target.

Input is long: one row per observation and feature with the observation's
level of that feature and its 0/1 target.  One aggregation by
``(feature, level)`` (partial sums on the map side, a tiny result) gives every
indicator's count and target count; totals per feature follow from the same
small table because each observation has exactly one level per feature.  phi is
the Pearson correlation of two 0/1 variables:

    phi = (N n11 - n1 nt) / sqrt(n1 (N - n1) nt (N - nt))

null when the indicator or the target is constant.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def correlation_funnel(long: DataFrame, *, feature: str = "feature", level: str = "level", target: str = "t", weight: str | None = None) -> DataFrame:
    """``(feature, level, n_rows, phi)`` ordered by ``|phi|`` descending.

    With ``weight``, a row stands for that many observations.
    """
    times = F.col(weight) if weight else F.lit(1)
    counts = long.groupBy(feature, level).agg(
        F.sum(times).alias("n_rows"),
        F.sum(F.col(target).cast("bigint") * times).alias("_n11"),
    )
    per_feature = Window.partitionBy(feature)
    n = F.sum("n_rows").over(per_feature).cast("double")
    nt = F.sum("_n11").over(per_feature).cast("double")
    n1 = F.col("n_rows").cast("double")
    n11 = F.col("_n11").cast("double")
    denom = F.sqrt(n1 * (n - n1) * nt * (n - nt))
    phi = F.when(denom > 0, (n * n11 - n1 * nt) / denom)
    return (
        counts.select(feature, level, "n_rows", phi.alias("phi"))
        .orderBy(F.abs("phi").desc_nulls_last(), feature, level)
    )
