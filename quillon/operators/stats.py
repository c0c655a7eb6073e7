"""Student t distribution for test statistics, from the Commons Math library that ships with Spark.

Only fitted summaries (a handful of numbers) pass through these functions.
"""

from __future__ import annotations

import math

from pyspark.sql import SparkSession


def _distribution(df: float):
    return SparkSession.active()._jvm.org.apache.commons.math3.distribution.TDistribution(float(df))


def t_two_sided_p(t: float | None, df: float) -> float | None:
    """Two-sided p-value of a t statistic with ``df`` degrees of freedom."""
    if t is None or df <= 0 or math.isnan(t):
        return None
    return 2.0 * _distribution(df).cumulativeProbability(-abs(float(t)))


def t_quantile(p: float, df: float) -> float:
    """Quantile of the t distribution (``0 < p < 1``)."""
    return _distribution(df).inverseCumulativeProbability(float(p))
