"""Latest version per key of a feed that re-sends corrected rows.

Feeds re-send a line with a later ``updated_at`` when a stat is corrected,
send some rows twice, and occasionally publish two different rows at the
same instant.  ``resolve_versions`` keeps, per key, the row with the greatest
version; identical copies count once; a key whose greatest version holds two
different rows is a conflict and is left out (the caller reports it).

It is one grouped aggregation: per key the lexicographic maximum of
``(version, row)`` and the minimum of ``(-version, row)``.  Both pick a row
at the greatest version; they are equal exactly when every row at that
version is the same.  Spark computes them partially before the shuffle, so a
key holding a third of the feed costs one row per task, not a hot reducer.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _version_rank(df: DataFrame, version_col: str | None) -> Column:
    if version_col is None:
        return F.lit(0).cast("bigint")
    kind = dict(df.dtypes)[version_col]
    if kind.startswith("timestamp"):
        return F.unix_micros(F.col(version_col).cast("timestamp"))
    return F.col(version_col).cast("bigint")


def resolve_versions(df: DataFrame, key: Sequence[str], version_col: str | None = "updated_at") -> DataFrame:
    """Per key: the greatest-version row's columns plus ``_conflict`` and ``_version_rows``.

    ``version_col=None`` treats every row as the same version, so any two
    different rows of a key conflict.  NULL and NaN compare equal to
    themselves, so exact copies never conflict.
    """
    key = list(key)
    payload = [c for c in df.columns if c not in key]
    rank = _version_rank(df, version_col)
    top = F.max(F.struct(rank.alias("_v"), *[F.col(c) for c in payload])).alias("_top")
    bottom = F.min(F.struct((-rank).alias("_v"), *[F.col(c) for c in payload])).alias("_bottom")
    grouped = df.groupBy(*key).agg(top, bottom)
    same = F.struct(*[F.col("_top")[c] for c in payload]).eqNullSafe(
        F.struct(*[F.col("_bottom")[c] for c in payload])
    )
    return grouped.select(
        *[F.col(k) for k in key],
        *[F.col("_top")[c].alias(c) for c in payload],
        (~same).alias("_conflict"),
    ).select(*df.columns, "_conflict")


def current_versions(resolved: DataFrame) -> DataFrame:
    """Rows of ``resolve_versions`` whose key has one greatest version."""
    return resolved.where(~F.col("_conflict")).drop("_conflict")


def conflicting_keys(resolved: DataFrame, key: Sequence[str], version_col: str | None = "updated_at") -> DataFrame:
    """Keys whose greatest version holds different rows, with that version (the quarantine)."""
    cols = [F.col(k) for k in key]
    if version_col is not None:
        cols.append(F.col(version_col).alias("conflict_version"))
    return resolved.where(F.col("_conflict")).select(*cols)


def latest_versions(df: DataFrame, key: Sequence[str], version_col: str | None = "updated_at") -> DataFrame:
    """The current version of every key, conflicting keys left out."""
    return current_versions(resolve_versions(df, key, version_col))
