"""Weekly stat lines: component sums, contract names, latest corrections."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcast.football import (
    FUMBLE_PARTS,
    INGEST_POSITIONS,
    STAT_RENAMES,
    TWO_POINT_PARTS,
    WEEKLY_STATS_CONTRACT,
)
from gridcast.functions.columns import nan_to_null, sum_treating_missing_as_zero
from gridcast.operators.versions import conflicting_keys, current_versions, resolve_versions

PLAYER_WEEK_KEY = ["player_id", "season", "week"]
STAT_LINE_KEY = ["player_id", "recent_team", "season", "week"]

# Feed columns the weekly_stats ingest reads.
REQUIRED_FEED_COLUMNS = sorted(
    set(PLAYER_WEEK_KEY)
    | {"position", "updated_at", "receptions"}
    | set(STAT_RENAMES)
    | set(FUMBLE_PARTS)
    | set(TWO_POINT_PARTS)
)


def filter_positions(df: DataFrame, positions: Sequence[str], column: str = "position") -> DataFrame:
    """Rows whose ``column`` equals one of ``positions`` exactly (NULL is dropped)."""
    return df.where(F.col(column).isin(list(positions)))


def sum_components(feed: DataFrame) -> DataFrame:
    """``fumbles_lost`` and ``two_pt_conversions`` from their three parts, missing parts as 0."""
    return feed.select(
        "player_id",
        "recent_team",
        "season",
        "week",
        "updated_at",
        sum_treating_missing_as_zero(FUMBLE_PARTS).alias("fumbles_lost"),
        sum_treating_missing_as_zero(TWO_POINT_PARTS).alias("two_pt_conversions"),
    )


def nan_as_null(df: DataFrame) -> DataFrame:
    """Every DOUBLE column with NaN turned into NULL."""
    return df.select(
        [nan_to_null(c).alias(c) if t == "double" else F.col(c) for c, t in df.dtypes]
    )


def to_weekly_stats(lines: DataFrame) -> DataFrame:
    """Contract names and types for current stat lines (one per player-week)."""
    renamed = {contract: F.col(raw) for raw, contract in STAT_RENAMES.items()}
    renamed["receptions"] = F.col("receptions")
    renamed["fumbles_lost"] = sum_treating_missing_as_zero(FUMBLE_PARTS)
    renamed["two_pt_conversions"] = sum_treating_missing_as_zero(TWO_POINT_PARTS)
    cols = [
        F.col("player_id"),
        F.col("season").cast("bigint").alias("season"),
        F.col("week").cast("bigint").alias("week"),
    ]
    for name, kind in WEEKLY_STATS_CONTRACT[3:]:
        cols.append(renamed[name].cast(kind).alias(name))
    return lines.select(*cols)


def resolve_player_weeks(feed: DataFrame, positions: Sequence[str] = INGEST_POSITIONS) -> DataFrame:
    """Fantasy-position stat lines resolved to one version per player-week (with ``_conflict``)."""
    kept = nan_as_null(filter_positions(feed, positions))
    return resolve_versions(kept, PLAYER_WEEK_KEY, "updated_at")


def weekly_stats_from_resolved(resolved: DataFrame) -> DataFrame:
    """Typed weekly_stats rows from resolved player-weeks, conflicting keys left out."""
    return to_weekly_stats(current_versions(resolved))


def kept_columns(resolved: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``player_id, season, week`` and further feed ``columns`` of resolved player-weeks, conflicting keys left out."""
    key = [F.col("player_id"), F.col("season").cast("bigint").alias("season"), F.col("week").cast("bigint").alias("week")]
    return current_versions(resolved).select(*key, *columns)


def player_week_conflicts(resolved: DataFrame) -> DataFrame:
    """Quarantined player-weeks whose latest versions disagree."""
    return conflicting_keys(resolved, PLAYER_WEEK_KEY, "updated_at").select(
        "player_id",
        F.col("season").cast("bigint").alias("season"),
        F.col("week").cast("bigint").alias("week"),
        "conflict_version",
    )


def weekly_stats(feed: DataFrame, positions: Sequence[str] = INGEST_POSITIONS) -> DataFrame:
    """The weekly_stats table from a raw stat feed (conflicting keys left out)."""
    return weekly_stats_from_resolved(resolve_player_weeks(feed, positions))
