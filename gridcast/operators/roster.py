"""Season rosters: projection, null ids, first listed row per player-season, bye weeks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROSTER_RENAMES = {"gsis_id": "player_id", "full_name": "name"}


def rename_project(roster: DataFrame) -> DataFrame:
    """Contract names for the roster: ``player_id, name, position, team, season``."""
    return roster.select(
        F.col("gsis_id").alias("player_id"),
        F.col("full_name").alias("name"),
        "position",
        "team",
        "season",
    )


def drop_null_keys(df: DataFrame, key: str = "gsis_id") -> DataFrame:
    """Rows whose ``key`` is not NULL; blank strings stay."""
    return df.where(F.col(key).isNotNull())


def first_per_key(df: DataFrame, key: Sequence[str], order: str, columns: Sequence[str]) -> DataFrame:
    """Per key, the row with the lowest ``order`` value (NULL keys form their own group).

    Computed as ``min(struct(order, columns...))`` in one grouped aggregation,
    so rows are reduced on the map side before the shuffle and a key with a
    huge number of rows never lands whole on one task.
    """
    key = list(key)
    rest = [c for c in columns if c not in key and c != order]
    first = F.min(F.struct(F.col(order), *[F.col(c) for c in rest])).alias("_first")
    return df.groupBy(*key).agg(first).select(
        *key, F.col(f"_first.{order}").alias(order), *[F.col(f"_first.{c}").alias(c) for c in rest]
    )


def dedup_keep_first(roster: DataFrame) -> DataFrame:
    """The first listed roster row (lowest ``source_order``) per ``(gsis_id, season)``."""
    kept = first_per_key(
        roster, ["gsis_id", "season"], "source_order", ["team", "position", "full_name"]
    )
    return kept.select(
        "gsis_id",
        F.col("season").cast("bigint").alias("season"),
        "team",
        "position",
        "full_name",
        "source_order",
    )


def attach_bye_week(roster: DataFrame, byes: DataFrame) -> DataFrame:
    """Each roster row with its team's bye weeks: one row per matching bye, or NULL."""
    return roster.select(
        "source_order", "gsis_id", F.col("season").cast("bigint").alias("season"), "team"
    ).join(byes.select("season", "team", "bye_week"), ["season", "team"], "left").select(
        "source_order", "gsis_id", "season", "team", "bye_week"
    )


def bye_per_team(byes: DataFrame) -> DataFrame:
    """One row per ``(season, team)``: how many byes it has and the bye when there is one."""
    return byes.groupBy("season", "team").agg(
        F.count(F.lit(1)).alias("bye_count"), F.min("bye_week").alias("bye_week")
    )
