"""Feature jobs: point-in-time features of the scored player-week table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.football import NUMERIC_FEATURES
from gridcast.operators import contracts, features, player_week, profiling, scoring
from gridcast.plans.common import workspace_for
from gridcast.plans.ingest import (
    PLAYER_WEEK_SQL_CTES,
    WEEKLY_STATS_SQL_CTES,
    ingest_weekly_stats,
    normalize_player_week,
    points_sql,
    with_ctes,
)
from gridcast.sources.tables import EVERY_SEASON, Workspace

PLAYER_WEEK_KEY = ["player_id", "season", "week"]
FEATURE_TABLE_COLUMNS = ["player_id", "season", "week", "position", "team", "fantasy_points", *NUMERIC_FEATURES]


def features_from(ws: Workspace, pw: DataFrame) -> DataFrame:
    """Write the ``features`` table of a player-week table, by season.

    Fails when the player-week key repeats, because a repeated week would
    let a row see its own score.
    """
    contracts.check_no_rows(
        contracts.duplicate_keys(pw, PLAYER_WEEK_KEY), "player_week repeats (player_id, season, week) keys"
    )
    return ws.write(features.build_features(pw).select(*FEATURE_TABLE_COLUMNS), "features", ("season",), EVERY_SEASON)


def build_features(spark: SparkSession, feed_dir: str, workspace: Workspace | None = None) -> DataFrame:
    """The six point-in-time features on every player-week row, from the feeds."""
    ws = workspace_for(spark, feed_dir, workspace)
    return features_from(ws, normalize_player_week(spark, feed_dir, ws))


def _player_week(spark: SparkSession, feed_dir: str, workspace: Workspace | None) -> tuple[Workspace, DataFrame]:
    ws = workspace_for(spark, feed_dir, workspace)
    return ws, normalize_player_week(spark, feed_dir, ws)


def trailing_form(spark: SparkSession, feed_dir: str, workspace: Workspace | None = None) -> DataFrame:
    """Mean points of each player's previous 3 and 5 games, across seasons, per player-week."""
    _, pw = _player_week(spark, feed_dir, workspace)
    return features.trailing_form(pw).select(*PLAYER_WEEK_KEY, "trailing_3g_avg", "trailing_5g_avg")


def season_to_date(spark: SparkSession, feed_dir: str, workspace: Workspace | None = None) -> DataFrame:
    """Mean points of each player's earlier games in the same season, per player-week."""
    _, pw = _player_week(spark, feed_dir, workspace)
    return features.season_to_date(pw).select(*PLAYER_WEEK_KEY, "season_to_date_avg")


def prior_season_features(spark: SparkSession, feed_dir: str, workspace: Workspace | None = None) -> DataFrame:
    """Each player's total, games and mean points of exactly the previous season, per player-week."""
    _, pw = _player_week(spark, feed_dir, workspace)
    return features.prior_season_features(pw).select(
        *PLAYER_WEEK_KEY, "prior_season_total_points", "prior_season_games_played", "prior_season_avg_points"
    )


def season_totals(spark: SparkSession, feed_dir: str, workspace: Workspace | None = None) -> DataFrame:
    """The season_totals table: games with a score, total and mean points per player-season."""
    ws, pw = _player_week(spark, feed_dir, workspace)
    return ws.write(features.season_totals(pw), "season_totals", ("season",), EVERY_SEASON)


def fantasy_points(spark: SparkSession, feed_dir: str, workspace: Workspace | None = None) -> DataFrame:
    """Full PPR points of every weekly_stats row."""
    ws = workspace_for(spark, feed_dir, workspace)
    weekly = ingest_weekly_stats(spark, feed_dir, ws)
    return scoring.fantasy_points(weekly).select(*PLAYER_WEEK_KEY, "fantasy_points")


def sort_player_week(spark: SparkSession, feed_dir: str, workspace: Workspace | None = None) -> DataFrame:
    """Player-week rows numbered in (season, week, player_id) order."""
    _, pw = _player_week(spark, feed_dir, workspace)
    return player_week.sort_player_week(pw.select(*PLAYER_WEEK_KEY, "fantasy_points")).select(
        *PLAYER_WEEK_KEY, "fantasy_points", "sort_position"
    )


def value_counts(spark: SparkSession, feed_dir: str, workspace: Workspace | None = None) -> DataFrame:
    """Player-week rows per season, ordered by season."""
    _, pw = _player_week(spark, feed_dir, workspace)
    return profiling.value_counts(pw, "season").select("season", F.col("row_count").cast("bigint"))


def position_profile(spark: SparkSession, feed_dir: str, workspace: Workspace | None = None) -> DataFrame:
    """Scored rows and mean points per roster position."""
    _, pw = _player_week(spark, feed_dir, workspace)
    return profiling.position_profile(pw).select(
        "position", F.col("points_count").cast("bigint"), "points_mean"
    )


def _features(spark: SparkSession, feed_dir: str, workspace: Workspace | None) -> DataFrame:
    return build_features(spark, feed_dir, workspace)


def describe_features(spark: SparkSession, feed_dir: str, workspace: Workspace | None = None) -> DataFrame:
    """Count, mean, deviation, min, exact quartiles and max of each numeric feature."""
    return profiling.describe_columns(_features(spark, feed_dir, workspace), NUMERIC_FEATURES)


def describe_features_approx(spark: SparkSession, feed_dir: str, workspace: Workspace | None = None) -> DataFrame:
    """The feature summary with approximate quartiles (rank error 0.01 %), for very large tables."""
    return profiling.describe_columns(_features(spark, feed_dir, workspace), NUMERIC_FEATURES, approximate=True)


def game_log_head(
    spark: SparkSession, feed_dir: str, workspace: Workspace | None = None, season: int = 2023, n: int = 5
) -> DataFrame:
    """First ``n`` games of ``season`` for the player with the most rows that season."""
    feats = _features(spark, feed_dir, workspace)
    who = profiling.busiest_entity(feats.where(F.col("season") == season))
    return profiling.game_log_head(
        feats, who, season, n,
        ["player_id", "season", "week", "fantasy_points", "trailing_3g_avg", "season_to_date_avg", "prior_season_avg_points"],
    )


def game_log_tail(spark: SparkSession, feed_dir: str, workspace: Workspace | None = None, n: int = 12) -> DataFrame:
    """Last ``n`` games, oldest first, of the player with the most rows overall."""
    feats = _features(spark, feed_dir, workspace)
    who = profiling.busiest_entity(feats)
    return profiling.game_log_tail(
        feats, who, n, ["player_id", "season", "week", "fantasy_points", "trailing_3g_avg", "trailing_5g_avg"]
    )


# Reference SQL (DuckDB) over the feed tables.
FEATURES_SQL_CTES = PLAYER_WEEK_SQL_CTES + """,
featured AS (SELECT player_id, season, week, position, team, fantasy_points,
    avg(fantasy_points) OVER (PARTITION BY player_id ORDER BY season, week
        ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING) AS trailing_3g_avg,
    avg(fantasy_points) OVER (PARTITION BY player_id ORDER BY season, week
        ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING) AS trailing_5g_avg,
    avg(fantasy_points) OVER (PARTITION BY player_id, season ORDER BY week
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS season_to_date_avg
    FROM player_week),
prior AS (SELECT player_id, season + 1 AS season, count(fantasy_points) AS games, sum(fantasy_points) AS total
    FROM player_week GROUP BY player_id, season),
features AS (SELECT f.*,
    CASE WHEN p.player_id IS NOT NULL THEN coalesce(p.total, 0.0) END AS prior_season_total_points,
    CAST(p.games AS BIGINT) AS prior_season_games_played,
    CASE WHEN p.games > 0 THEN coalesce(p.total, 0.0) / p.games END AS prior_season_avg_points
    FROM featured f LEFT JOIN prior p ON p.player_id = f.player_id AND p.season = f.season)"""

BUILD_FEATURES_SQL = with_ctes(FEATURES_SQL_CTES, "SELECT * FROM features")
TRAILING_FORM_SQL = with_ctes(
    FEATURES_SQL_CTES, "SELECT player_id, season, week, trailing_3g_avg, trailing_5g_avg FROM features"
)
SEASON_TO_DATE_SQL = with_ctes(FEATURES_SQL_CTES, "SELECT player_id, season, week, season_to_date_avg FROM features")
PRIOR_SEASON_FEATURES_SQL = with_ctes(
    FEATURES_SQL_CTES,
    "SELECT player_id, season, week, prior_season_total_points, prior_season_games_played, "
    "prior_season_avg_points FROM features",
)
SEASON_TOTALS_SQL = with_ctes(
    PLAYER_WEEK_SQL_CTES,
    "SELECT player_id, season, CAST(count(fantasy_points) AS BIGINT) AS games_played, "
    "coalesce(sum(fantasy_points), 0.0) AS total_fantasy_points, "
    "CASE WHEN count(fantasy_points) > 0 THEN sum(fantasy_points) / count(fantasy_points) END AS avg_fantasy_points "
    "FROM player_week GROUP BY player_id, season",
)
FANTASY_POINTS_SQL = with_ctes(
    WEEKLY_STATS_SQL_CTES, f"SELECT player_id, season, week, {points_sql()} AS fantasy_points FROM weekly_stats"
)
SORT_PLAYER_WEEK_SQL = with_ctes(
    PLAYER_WEEK_SQL_CTES,
    "SELECT player_id, season, week, fantasy_points, CAST(row_number() OVER (ORDER BY season NULLS LAST, "
    "week NULLS LAST, player_id NULLS LAST) AS BIGINT) AS sort_position FROM player_week",
)
VALUE_COUNTS_SQL = with_ctes(
    PLAYER_WEEK_SQL_CTES,
    "SELECT season, CAST(count(*) AS BIGINT) AS row_count FROM player_week WHERE season IS NOT NULL "
    "GROUP BY season ORDER BY season",
)
POSITION_PROFILE_SQL = with_ctes(
    PLAYER_WEEK_SQL_CTES,
    "SELECT position, CAST(count(fantasy_points) AS BIGINT) AS points_count, avg(fantasy_points) AS points_mean "
    "FROM player_week GROUP BY position",
)
DESCRIBE_FEATURES_SQL = with_ctes(
    FEATURES_SQL_CTES + """,
long AS (""" + " UNION ALL ".join(
        f"SELECT '{c}' AS feature, CAST({c} AS DOUBLE) AS value FROM features WHERE {c} IS NOT NULL"
        for c in NUMERIC_FEATURES
    ) + ")",
    "SELECT feature, CAST(count(value) AS BIGINT) AS count, avg(value) AS mean, stddev_samp(value) AS std, "
    "min(value) AS min, quantile_cont(value, 0.25) AS q25, quantile_cont(value, 0.5) AS q50, "
    "quantile_cont(value, 0.75) AS q75, max(value) AS max FROM long GROUP BY feature",
)
GAME_LOG_HEAD_SQL = with_ctes(
    FEATURES_SQL_CTES + """,
busiest AS (SELECT player_id FROM features WHERE season = 2023 GROUP BY player_id
    ORDER BY count(*) DESC, player_id LIMIT 1)""",
    "SELECT player_id, season, week, fantasy_points, trailing_3g_avg, season_to_date_avg, prior_season_avg_points "
    "FROM features WHERE season = 2023 AND player_id IN (SELECT player_id FROM busiest) ORDER BY week LIMIT 5",
)
GAME_LOG_TAIL_SQL = with_ctes(
    FEATURES_SQL_CTES + """,
busiest AS (SELECT player_id FROM features GROUP BY player_id ORDER BY count(*) DESC, player_id LIMIT 1),
last_games AS (SELECT * FROM features WHERE player_id IN (SELECT player_id FROM busiest)
    ORDER BY season DESC, week DESC LIMIT 12)""",
    "SELECT player_id, season, week, fantasy_points, trailing_3g_avg, trailing_5g_avg FROM last_games "
    "ORDER BY season, week",
)
