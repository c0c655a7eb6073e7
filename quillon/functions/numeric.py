"""Numeric helpers."""

from __future__ import annotations

from math import comb

from pyspark.sql import Column
from pyspark.sql import functions as F


def nan_to_null(c: Column | str) -> Column:
    """NaN becomes null; other values pass through."""
    x = F.col(c) if isinstance(c, str) else c
    return F.when(~F.isnan(x), x)


def bernstein_terms(u: Column, degree: int = 6) -> list[Column]:
    """Degree-``degree`` Bernstein basis without the constant term.

    With no inner knots a B-spline basis of that degree is exactly these
    polynomials: ``C(d, k) u^k (1 - u)^(d - k)`` for ``k = 1..d``.
    """
    return [
        (F.lit(float(comb(degree, k))) * F.pow(u, k) * F.pow(1 - u, degree - k)).alias(f"b{k}")
        for k in range(1, degree + 1)
    ]
