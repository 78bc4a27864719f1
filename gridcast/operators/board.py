"""Projections of a week that has not been played yet."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def week_games(schedule: DataFrame, season: int, week: int, game_type: str) -> DataFrame:
    """``game_id, league, team, opponent`` for both teams of every game of the week; copies of a game count once."""
    games = schedule.where((F.col("season") == season) & (F.col("week") == week) & (F.col("game_type") == game_type))
    sides = F.array(
        F.struct(F.col("home_team").alias("team"), F.col("away_team").alias("opponent")),
        F.struct(F.col("away_team").alias("team"), F.col("home_team").alias("opponent")),
    )
    return games.dropDuplicates(["game_id"]).select("game_id", "league", F.explode(sides).alias("_side")).select("game_id", "league", "_side.*")


def current_form(scores: DataFrame, season: int, week: int, games: int = 3) -> DataFrame:
    """``kind, entity_id, form`` of every entity with a score before the week.

    ``scores`` has ``kind, entity_id, season, week, score``.  The form is the
    mean score of the entity's latest ``games`` earlier rows, else that of the
    season before, else NULL.  A row without a score takes its place among the latest.
    """
    before = scores.where((F.col("season") < season) | ((F.col("season") == season) & (F.col("week") < week)))
    latest = Window.partitionBy("kind", "entity_id").orderBy(F.desc("season"), F.desc("week"))
    recent = F.avg(F.when(F.col("_place") <= games, F.col("score")))
    last_season = F.avg(F.when(F.col("season") == season - 1, F.col("score")))
    return (
        before.withColumn("_place", F.row_number().over(latest))
        .groupBy("kind", "entity_id")
        .agg(F.coalesce(recent, last_season).alias("form"), F.count("score").alias("_scores"))
        .where("_scores > 0")
        .drop("_scores")
    )


def project_week(candidates: DataFrame, games: DataFrame, form: DataFrame, usual: DataFrame) -> DataFrame:
    """One ranked row per candidate and game of its team.

    ``candidates`` has ``kind, entity_id, position, team``; ``usual`` has
    ``position, usual``, the projection of those without form.  The rank is 1
    plus the rows of the same league and position with a higher projection;
    projections equal at 6 decimals share it.
    """
    best_first = Window.partitionBy("league", "position").orderBy(F.desc(F.round("projection", 6)))
    return (
        candidates.join(form, ["kind", "entity_id"])
        .join(games, "team")
        .join(usual, "position", "left")
        .withColumn("projection", F.coalesce("form", "usual"))
        .select(
            "entity_id", "game_id", "league", "position", "team", "opponent", "projection",
            F.rank().over(best_first).cast("bigint").alias("position_rank"),
        )
    )


def mean_scores(scores: DataFrame, seasons: Sequence[int]) -> DataFrame:
    """``position, usual``: the mean score of each position over ``seasons``."""
    return scores.where(F.col("season").isin(list(seasons))).groupBy("position").agg(F.avg("score").alias("usual"))
