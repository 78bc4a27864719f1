"""How many of the team's games each player has missed, as of each week."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SEASON_KEY = ["player_id", "season"]


def availability(rows: DataFrame, players: DataFrame, appearances: DataFrame, team_weeks: DataFrame) -> DataFrame:
    """``player_id, season, week, team_games, games_missed, missed_in_a_row, prior_season_missed`` for every key in ``rows``.

    ``players`` has one ``team`` per player and season, ``appearances`` the
    weeks in which a player has any stat line, ``team_weeks`` the weeks in
    which a team plays.  A team game without an appearance is missed.  Only
    earlier weeks count.  ``prior_season_missed`` is NULL for players who were
    on no team in the season before.

    All marks of a player are brought together once; windows hold the weeks
    of one player.
    """
    games = players.select(*SEASON_KEY, "team").join(team_weeks.select("season", "team", "week").distinct(), ["season", "team"])
    kinds = ("game", "played", "asked", "listed")
    marks = lambda df, mark, week=F.col("week"): df.select(*SEASON_KEY, week.alias("week"), *[F.lit(m == mark).alias(m) for m in kinds])
    weeks = (
        marks(games, "game").union(marks(appearances, "played")).union(marks(rows, "asked"))
        .union(marks(players, "listed", F.lit(None).cast("bigint")))
        .repartition("player_id")
        .groupBy(*SEASON_KEY, "week")
        .agg(*[F.max(m).alias(m) for m in kinds])
        .withColumn("missed", (F.col("game") & ~F.col("played")).cast("bigint"))
    )
    by_week = Window.partitionBy(*SEASON_KEY).orderBy("week")
    earlier = by_week.rowsBetween(Window.unboundedPreceding, -1)
    season_before = Window.partitionBy("player_id").orderBy("season").rangeBetween(-1, -1)
    before = lambda c: F.coalesce(F.sum(c).over(earlier), F.lit(0)).cast("bigint")
    return (
        weeks.withColumn("so_far", F.sum("missed").over(by_week.rowsBetween(Window.unboundedPreceding, 0)))
        .withColumn("at_last_played", F.coalesce(F.max(F.when(F.col("played"), F.col("so_far"))).over(earlier), F.lit(0)))
        .select(
            *SEASON_KEY, "week", "asked",
            before(F.col("game").cast("bigint")).alias("team_games"), before("missed").alias("games_missed"),
            (before("missed") - F.col("at_last_played")).alias("missed_in_a_row"),
            F.when(F.max("listed").over(season_before), F.sum("missed").over(season_before)).alias("prior_season_missed"),
        )
        .where("asked")
        .drop("asked")
    )
