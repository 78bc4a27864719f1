"""Bye weeks from a schedule: which regular-season weeks each team sat out.

The chain is filter -> stack -> distinct keys -> team x week grid -> anti join
with games played -> anti join with known exceptions.  Only weeks observed in
a season are used; no week range is generated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcast.football import REGULAR_SEASON


def filter_regular_season(schedule: DataFrame, game_type: str = REGULAR_SEASON) -> DataFrame:
    """Schedule rows whose ``game_type`` is exactly ``game_type`` (NULL is dropped)."""
    return schedule.where(F.col("game_type") == F.lit(game_type))


def stack_home_away(games: DataFrame) -> DataFrame:
    """Two ``(season, week, team)`` rows per game, home then away; copies stay copies.

    One scan: each game row is exploded into its two teams.
    """
    return games.select(
        "season", "week", F.explode(F.array("home_team", "away_team")).alias("team")
    )


def season_weeks(stacked: DataFrame) -> DataFrame:
    """Distinct ``(season, week)`` pairs with at least one game."""
    return stacked.select(F.col("season").cast("bigint"), F.col("week").cast("bigint")).distinct()


def season_teams(stacked: DataFrame) -> DataFrame:
    """Distinct ``(season, team)`` pairs that played at least one game."""
    return stacked.select(F.col("season").cast("bigint"), "team").distinct()


def distinct_keys(stacked: DataFrame) -> DataFrame:
    """Week pairs (kind 'week', team NULL) and team pairs (kind 'team', week NULL)."""
    weeks = season_weeks(stacked).select(
        F.lit("week").alias("kind"), "season", "week", F.lit(None).cast("string").alias("team")
    )
    teams = season_teams(stacked).select(
        F.lit("team").alias("kind"), "season", F.lit(None).cast("bigint").alias("week"), "team"
    )
    return weeks.unionByName(teams)


def team_week_grid(keys: DataFrame) -> DataFrame:
    """Every team of a season paired with every week seen in that season.

    Both sides are distinct keys of the schedule; adaptive execution
    broadcasts one of them while it is small.
    """
    teams = keys.where(F.col("kind") == "team").select("season", "team")
    weeks = keys.where(F.col("kind") == "week").select("season", "week")
    return teams.join(weeks, "season").select("season", "team", "week")


def missing_weeks(grid: DataFrame, stacked: DataFrame) -> DataFrame:
    """Grid cells in which the team played no game (before exceptions are removed)."""
    played = stacked.select(
        F.col("season").cast("bigint").alias("season"), "team", F.col("week").cast("bigint").alias("week")
    ).distinct()
    return grid.join(played, ["season", "team", "week"], "left_anti")


def exclude_known_gaps(missing: DataFrame, exceptions: DataFrame) -> DataFrame:
    """Idle weeks minus listed exceptions (such as cancelled games), renamed ``bye_week``."""
    listed = exceptions.select(
        F.col("season").cast("bigint").alias("season"), "team", F.col("week").cast("bigint").alias("week")
    ).distinct()
    return missing.join(listed, ["season", "team", "week"], "left_anti").select(
        "season", "team", F.col("week").alias("bye_week")
    )


def derive_bye_weeks(schedule: DataFrame, exceptions: DataFrame) -> DataFrame:
    """Every team's idle regular-season weeks, minus the listed exceptions.

    A team normally gets one row per season; a second idle week that is not
    an exception, or none at all, is returned as it is for the caller to judge.
    """
    stacked = stack_home_away(filter_regular_season(schedule))
    grid = team_week_grid(distinct_keys(stacked))
    return exclude_known_gaps(missing_weeks(grid, stacked), exceptions)
