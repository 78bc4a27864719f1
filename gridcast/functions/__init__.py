"""Column builders: scoring rules, tier ladders and missing-value handling.

Each function returns a ``Column`` built from ``pyspark.sql.functions`` so the
whole expression runs inside whole-stage code generation.
"""

from gridcast.functions.columns import (
    integral,
    ladder,
    nan_to_null,
    sum_treating_missing_as_zero,
    weighted_sum,
)

__all__ = ["integral", "ladder", "nan_to_null", "sum_treating_missing_as_zero", "weighted_sum"]
