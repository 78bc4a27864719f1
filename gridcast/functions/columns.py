"""Scalar column expressions shared by the scoring and ingest operators."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: str | Column) -> Column:
    """NaN becomes NULL, so means and counts skip it as they skip NULL."""
    return F.nanvl(_col(c), F.lit(None).cast("double"))


def weighted_sum(rules: Mapping[str, float], columns: Mapping[str, Column] | None = None) -> Column:
    """Sum of stat x weight over a rule set, folded left to right in rule order.

    The result is NULL when any weighted stat is NULL (one missing stat makes
    the score unknown); an empty rule set scores 0.0.  ``columns`` may map a
    rule name to the expression that supplies it.
    """
    columns = columns or {}
    total = F.lit(0.0)
    for stat, weight in rules.items():
        value = columns.get(stat, F.col(stat))
        total = total + value * F.lit(float(weight))
    return total


def sum_treating_missing_as_zero(parts: Iterable[str | Column]) -> Column:
    """Sum of the parts where a NULL or NaN part counts as 0, so the sum is never NULL."""
    total = None
    for part in parts:
        term = F.coalesce(nan_to_null(_col(part).cast("double")), F.lit(0.0))
        total = term if total is None else total + term
    return F.lit(0.0) if total is None else total


def ladder(c: str | Column, tiers: Sequence[tuple[int, int | None, float]]) -> Column:
    """Points of a tier ladder: ``(low, high, points)`` inclusive ranges, ``high=None`` open-ended.

    A NULL value or a value outside every tier (such as a negative count)
    scores NULL.
    """
    value = _col(c)
    expr = None
    for low, high, points in tiers:
        cond = value >= F.lit(low) if high is None else value.between(F.lit(low), F.lit(high))
        expr = F.when(cond, F.lit(float(points))) if expr is None else expr.when(cond, F.lit(float(points)))
    return expr.otherwise(F.lit(None).cast("double"))


def integral(c: str | Column, name: str) -> Column:
    """A whole-number BIGINT read from text or numbers; ``'7.0'`` and ``7.0`` give 7.

    Fails the job on a NULL, an unparsable value or a fraction, naming the
    column, because integer contract columns cannot be missing.
    """
    raw = _col(c)
    as_long = raw.try_cast("bigint")
    as_double = raw.try_cast("double")
    whole = F.when(as_double == F.floor(as_double), as_double.cast("bigint"))
    value = F.when(whole.isNotNull(), F.coalesce(as_long, whole))
    return (
        F.when(raw.isNull(), F.raise_error(F.lit(f"{name} holds NULL, which an integer column cannot")))
        .when(value.isNull(), F.raise_error(F.concat(F.lit(f"{name} holds a non-integral value: "), raw.cast("string"))))
        .otherwise(value)
    )


def number(c: str | Column, name: str) -> Column:
    """A DOUBLE read from text or numbers; NULL and NaN give NULL.

    Fails the job on text that is not a number, naming the column.
    """
    raw = _col(c)
    value = raw.try_cast("double")
    unreadable = raw.isNotNull() & value.isNull()
    return F.when(
        unreadable, F.raise_error(F.concat(F.lit(f"{name} holds a value that is not a number: "), raw.cast("string"))).cast("double")
    ).otherwise(nan_to_null(value))
