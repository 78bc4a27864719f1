"""Projections of kickers and team defences, and the value of draft picks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridcast import football
from gridcast.operators import board, features, recent_form, roster
from gridcast.plans.common import feed, workspace_for
from gridcast.plans.ingest import PLAYER_WEEK_SQL_CTES, ingest_players, ingest_weekly_stats, player_week_from, with_ctes
from gridcast.plans.scoring import DEFENSE_POINTS_SQL, KICKER_POINTS_SQL, build_draft_adp, defense_points, kicker_points
from gridcast.sources.tables import EVERY_SEASON, Workspace

DRAFT_POSITIONS = ["QB", "RB", "WR", "TE", "K"]


def _projection_report(ws: Workspace, scores: DataFrame, entity: str, value: str, table: str) -> DataFrame:
    """Write every game's projection and the error over all entities; return the errors per entity."""
    season = football.TEST_SEASON
    projected = ws.write(
        recent_form.project_recent_form(scores, entity, value, football.TRAIN_SEASONS, upcoming=season + 1),
        table, ("season",), EVERY_SEASON,
    )
    ws.write(recent_form.holdout_report(projected, value, season).drop("next_projection"), f"{table}_total_error")
    return recent_form.holdout_report(projected, value, season, entity)


def kicker_projection(spark: SparkSession, feed_dir: str, workspace: Workspace | None = None) -> DataFrame:
    """Recent-form projection of every kicker: its error in the test season and the next game's value.

    Every game's projection is written as ``kicker_projections``, the error
    over all kickers as ``kicker_projections_total_error``.
    """
    ws = workspace_for(spark, feed_dir, workspace)
    return _projection_report(ws, kicker_points(spark, feed_dir, ws), "player_id", "kicker_points", "kicker_projections")


def defense_projection(spark: SparkSession, feed_dir: str, workspace: Workspace | None = None) -> DataFrame:
    """Recent-form projection of every team defence: its error in the test season and the next game's value.

    Every game's projection is written as ``defense_projections``, the error
    over all teams as ``defense_projections_total_error``.
    """
    ws = workspace_for(spark, feed_dir, workspace)
    return _projection_report(ws, defense_points(spark, feed_dir, ws), "team", "defense_points", "defense_projections")


def rank_draft_value(players: DataFrame, totals: DataFrame, kicks: DataFrame, draft: DataFrame) -> DataFrame:
    """Each player's rank by points within league, season and position, next to the draft rank.

    ``players`` has a league per player and season.  A player without points
    counts 0; one who was not drafted has no draft rank and no value.
    """
    key = ["player_id", "season"]
    kicked = kicks.groupBy(*key).agg(F.sum("kicker_points").alias("_kicked"))
    points = F.round(F.coalesce("total_fantasy_points", F.lit(0.0)) + F.coalesce("_kicked", F.lit(0.0)), 3)
    scored = (
        players.withColumn("position", F.when(F.col("position") == "FB", "RB").otherwise(F.col("position")))
        .where(F.col("position").isin(DRAFT_POSITIONS))
        .join(totals.select(*key, "total_fantasy_points"), key, "left")
        .join(kicked, key, "left")
        .withColumn("total_points", points)
    )
    # A league's players of one season and position: some hundreds of rows.
    place = Window.partitionBy("league", "season", "position").orderBy(F.col("total_points").desc())
    return (
        scored.withColumn("points_rank", F.rank().over(place).cast("bigint"))
        .join(draft.select(*key, "adp", "adp_position_rank"), key, "left")
        .select(
            *key, "league", "position", "total_points", "points_rank", "adp", "adp_position_rank",
            (F.col("adp_position_rank") - F.col("points_rank")).alias("draft_value"),
        )
    )


def with_league(spark: SparkSession, feed_dir: str, players: DataFrame) -> DataFrame:
    """``players`` with the league of the roster row that was kept for each."""
    listed = roster.first_per_key(
        roster.drop_null_keys(feed(spark, feed_dir, "roster_feed")), ["gsis_id", "season"], "source_order",
        ["team", "position", "full_name", "league"],
    ).select(F.col("gsis_id").alias("player_id"), F.col("season").cast("bigint").alias("season"), "league")
    return players.join(listed, ["player_id", "season"], "left")


def draft_value_report(spark: SparkSession, feed_dir: str, workspace: Workspace | None = None) -> DataFrame:
    """How far each player finished above or below the rank at which the player was drafted.

    Drafted players who are in no roster are written as ``drafted_unknown_players``.
    """
    ws = workspace_for(spark, feed_dir, workspace)
    players = ingest_players(spark, feed_dir, ws)
    totals = features.season_totals(player_week_from(ws, ingest_weekly_stats(spark, feed_dir, ws), players))
    draft = build_draft_adp(spark, feed_dir, ws)
    ws.write(draft.join(players, ["player_id", "season"], "left_anti"), "drafted_unknown_players")
    return rank_draft_value(with_league(spark, feed_dir, players), totals, kicker_points(spark, feed_dir, ws), draft)


def all_scores(player_week: DataFrame, kicks: DataFrame, defenses: DataFrame) -> DataFrame:
    """``kind, entity_id, season, week, position, score`` of players, kickers and team defences."""
    rows = lambda df, kind, entity, position, score: df.select(
        F.lit(kind).alias("kind"), F.col(entity).alias("entity_id"), "season", "week", position.alias("position"), F.col(score).alias("score")
    )
    return (
        rows(player_week, "player", "player_id", F.when(F.col("position").isin(football.MODEL_POSITIONS), F.col("position")), "fantasy_points")
        .union(rows(kicks, "kicker", "player_id", F.lit("K"), "kicker_points"))
        .union(rows(defenses, "defense", "team", F.lit("DST"), "defense_points"))
    )


def upcoming_week_projections(
    spark: SparkSession, feed_dir: str, workspace: Workspace | None = None, season: int = 2024, week: int = 10
) -> DataFrame:
    """Every player, kicker and team defence with a game in the coming week, ranked within league and position.

    Only scores before that week count.  The board is stored per season and
    week as ``week_board``: a rerun replaces that week's rows and no others.
    """
    ws = workspace_for(spark, feed_dir, workspace)
    players = ingest_players(spark, feed_dir, ws)
    defenses = defense_points(spark, feed_dir, ws)
    pw = player_week_from(ws, ingest_weekly_stats(spark, feed_dir, ws), players)
    scores = all_scores(pw, kicker_points(spark, feed_dir, ws), defenses)
    kind = F.when(F.col("position") == "K", "kicker").when(F.col("position").isin(football.MODEL_POSITIONS), "player")
    candidates = (
        players.where(F.col("season") == season)
        .select(kind.alias("kind"), F.col("player_id").alias("entity_id"), "position", "team")
        .where("kind IS NOT NULL")
        .union(defenses.select(F.lit("defense"), "team", F.lit("DST"), "team").distinct())
    )
    games = board.week_games(feed(spark, feed_dir, "schedule_feed"), season, week, football.REGULAR_SEASON)
    projected = board.project_week(
        candidates, games, board.current_form(scores, season, week), board.mean_scores(scores, football.TRAIN_SEASONS)
    )
    path = ws.table_path("week_board")
    stored = projected.withColumns({"season": F.lit(season), "week": F.lit(week)})
    stored.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("season", "week").parquet(path)
    return read_board(spark, path, season, week)


def read_board(spark: SparkSession, path: str, season: int, week: int) -> DataFrame:
    """The stored projections of one week."""
    schema = (
        "entity_id string, game_id string, league string, position string, team string, opponent string, "
        "projection double, position_rank bigint, season int, week int"
    )
    return spark.read.schema(schema).parquet(path).where((F.col("season") == season) & (F.col("week") == week)).drop("season", "week")


# Reference SQL (DuckDB) over the feed tables.
UPCOMING_WEEK_PROJECTIONS_SQL = with_ctes(
    PLAYER_WEEK_SQL_CTES + f""",
kicks_scored AS ({KICKER_POINTS_SQL}), defenses_scored AS ({DEFENSE_POINTS_SQL}),
scores AS (SELECT 'player' AS kind, player_id AS entity_id, season, week, position, fantasy_points AS score FROM player_week
    UNION ALL SELECT 'kicker', player_id, season, week, 'K', kicker_points FROM kicks_scored
    UNION ALL SELECT 'defense', team, season, week, 'DST', defense_points FROM defenses_scored),
earlier AS (SELECT *, row_number() OVER (PARTITION BY kind, entity_id ORDER BY season DESC, week DESC) AS place
    FROM scores WHERE season < 2024 OR (season = 2024 AND week < 10)),
form AS (SELECT kind, entity_id, coalesce(avg(score) FILTER (WHERE place <= 3), avg(score) FILTER (WHERE season = 2023)) AS form
    FROM earlier GROUP BY ALL HAVING count(score) > 0),
usual AS (SELECT kind, position, avg(score) AS usual FROM scores WHERE season BETWEEN 2019 AND 2022 GROUP BY ALL),
candidates AS (SELECT CASE WHEN position = 'K' THEN 'kicker' ELSE 'player' END AS kind, player_id AS entity_id, position, team
    FROM players WHERE season = 2024 AND position IN ('QB', 'RB', 'WR', 'TE', 'K')
    UNION ALL SELECT DISTINCT 'defense', team, 'DST', team FROM defenses_scored),
games AS (SELECT DISTINCT ON (game_id) * FROM schedule_feed WHERE game_type = 'REG' AND season = 2024 AND week = 10),
sides AS (SELECT game_id, league, home_team AS team, away_team AS opponent FROM games
    UNION ALL SELECT game_id, league, away_team, home_team FROM games)""",
    """SELECT entity_id, game_id, league, position, team, opponent, coalesce(form, usual) AS projection,
    CAST(rank() OVER (PARTITION BY league, position ORDER BY round(coalesce(form, usual), 6) DESC) AS BIGINT) AS position_rank
    FROM candidates JOIN form USING (kind, entity_id) JOIN sides USING (team) LEFT JOIN usual USING (kind, position)""",
)
