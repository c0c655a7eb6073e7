"""Column expressions that stay inside Spark's generated code (no Python UDFs)."""
from quillon.functions.numeric import bernstein_terms, nan_to_null
from quillon.functions.timeparse import parse_day_first

__all__ = [
    "bernstein_terms",
    "nan_to_null",
    "parse_day_first",
]
