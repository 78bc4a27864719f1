"""Scoring under rule sets: offence (per player-week), kickers and team defences."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcast.football import (
    DEFENSE_EVENT_RULES,
    DEFENSE_RENAMES,
    FULL_PPR,
    KICK_RENAMES,
    KICKER_RULES,
    POINTS_ALLOWED_LADDER,
    SHORT_FIELD_GOAL_PARTS,
    YARDS_ALLOWED_LADDER,
)
from gridcast.functions.columns import ladder, sum_treating_missing_as_zero, weighted_sum
from gridcast.operators.stats import nan_as_null
from gridcast.operators.versions import latest_versions

KICK_KEY = ["player_id", "season", "week"]
DEFENSE_KEY = ["team", "season", "week"]


def fantasy_points(df: DataFrame, rules: Mapping[str, float] = FULL_PPR, name: str = "fantasy_points") -> DataFrame:
    """``df`` with ``name`` = weighted sum of its stats under ``rules`` (NULL if a stat is NULL)."""
    return df.withColumn(name, weighted_sum(rules))


def kicker_points(kicking: DataFrame, rules: Mapping[str, float] = KICKER_RULES) -> DataFrame:
    """Kicker points per player-week from a kicking feed.

    Exact copies count once; a player-week with two different rows is left
    out.  Distance buckets read NULL as none made; extra points and misses
    stay NULL, so a missing count makes the score NULL.
    """
    resolved = latest_versions(nan_as_null(kicking), KICK_KEY, version_col=None)
    buckets = {
        "fg_made_0_39": sum_treating_missing_as_zero(SHORT_FIELD_GOAL_PARTS),
        "fg_made_40_49": F.coalesce(F.col("fg_made_40_49"), F.lit(0.0)),
        "fg_made_50_59": F.coalesce(F.col("fg_made_50_59"), F.lit(0.0)),
    }
    for raw, rule in KICK_RENAMES.items():
        buckets[rule] = F.coalesce(F.col(raw), F.lit(0.0))
    return resolved.select(
        "player_id",
        F.col("season").cast("bigint").alias("season"),
        F.col("week").cast("bigint").alias("week"),
        "team",
        buckets["fg_made_0_39"].alias("fg_made_0_39"),
        weighted_sum(rules, buckets).alias("kicker_points"),
    )


def defense_points(
    defense: DataFrame,
    rules: Mapping[str, float] = DEFENSE_EVENT_RULES,
    points_ladder=POINTS_ALLOWED_LADDER,
    yards_ladder=YARDS_ALLOWED_LADDER,
) -> DataFrame:
    """Team defence points per team-week: weighted events plus both tier ladders.

    Uses the latest version of every team-week (differing ties left out).
    The total is NULL when any of its three parts is NULL.
    """
    current = latest_versions(defense, DEFENSE_KEY, "updated_at")
    return score_defense(current, rules, points_ladder, yards_ladder)


def score_defense(
    current: DataFrame,
    rules: Mapping[str, float] = DEFENSE_EVENT_RULES,
    points_ladder=POINTS_ALLOWED_LADDER,
    yards_ladder=YARDS_ALLOWED_LADDER,
) -> DataFrame:
    """Defence points of team-week rows that are already one per key."""
    events = {rule: F.col(raw) for raw, rule in DEFENSE_RENAMES.items()}
    event_points = _grouped_event_points(rules, events)
    pa = ladder(F.col("points_allowed"), points_ladder)
    ya = ladder(F.col("yards_allowed"), yards_ladder)
    return current.select(
        "team",
        F.col("season").cast("bigint").alias("season"),
        F.col("week").cast("bigint").alias("week"),
        event_points.alias("event_points"),
        pa.alias("points_allowed_points"),
        ya.alias("yards_allowed_points"),
    ).withColumn(
        "defense_points",
        F.col("event_points") + F.col("points_allowed_points") + F.col("yards_allowed_points"),
    )


def _grouped_event_points(rules: Mapping[str, float], events) -> F.Column:
    """Events summed by weight group, then weighted: sacks + 2 (...) + 6 (...) for the preset."""
    groups: dict[float, list[str]] = {}
    for rule, weight in rules.items():
        groups.setdefault(float(weight), []).append(rule)
    total = None
    for weight, names in groups.items():
        inner = None
        for n in names:
            inner = events[n] if inner is None else inner + events[n]
        term = inner * F.lit(weight)
        total = term if total is None else total + term
    return F.lit(0.0) if total is None else total
