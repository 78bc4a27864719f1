"""Integrity-check jobs: schema contracts, repeated keys, orphans, score reconciliation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.errors import ContractError
from gridcast.operators import contracts, player_week
from gridcast.plans.common import feed, workspace_for
from gridcast.plans.ingest import (
    PLAYER_WEEK_SQL_CTES,
    PLAYERS_SQL_CTES,
    WEEKLY_STATS_SQL_CTES,
    ingest_players,
    ingest_weekly_stats,
    normalize_player_week,
    with_ctes,
)
from gridcast.sources.tables import Workspace

# The stat-feed contract checked by ``conform_schema``.
STAT_FEED_CHECK_CONTRACT = [
    ("player_id", "string"),
    ("season", "bigint"),
    ("week", "bigint"),
    ("receptions", "double"),
    ("fantasy_points_ppr", "double"),
]


def conform_schema(spark: SparkSession, feed_dir: str) -> DataFrame:
    """The stat feed conformed to a small contract, keeping the extra ``updated_at`` column."""
    raw = feed(spark, feed_dir, "player_stat_feed")
    conformed = contracts.conform_schema(raw, STAT_FEED_CHECK_CONTRACT, "player_stat_feed")
    return conformed.select(*[c for c, _ in STAT_FEED_CHECK_CONTRACT], "updated_at")


def duplicate_keys(spark: SparkSession, feed_dir: str, strict: bool = False) -> DataFrame:
    """Roster keys (player id, season) listed more than once, before deduplication.

    With ``strict`` the job raises when any key repeats.
    """
    roster = feed(spark, feed_dir, "roster_feed")
    dim = roster.where(F.col("gsis_id").isNotNull()).select(
        F.col("gsis_id").alias("player_id"), F.col("season").cast("bigint").alias("season")
    )
    repeated = contracts.duplicate_keys(dim, player_week.PLAYER_KEY).select(
        "player_id", "season", F.col("row_count").cast("bigint")
    )
    if strict:
        contracts.check_no_rows(repeated, "players repeats (player_id, season) keys")
    return repeated


def orphan_keys(spark: SparkSession, feed_dir: str, workspace: Workspace | None = None, strict: bool = False) -> DataFrame:
    """Distinct weekly-stat keys (player id, season) with no named player that season."""
    ws = workspace_for(spark, feed_dir, workspace)
    players = ingest_players(spark, feed_dir, ws)
    weekly = ingest_weekly_stats(spark, feed_dir, ws)
    orphans = contracts.orphan_keys(weekly, players, player_week.PLAYER_KEY)
    if strict:
        contracts.check_no_rows(orphans, "weekly_stats has (player_id, season) keys with no named player")
    return orphans


def enrich_many_to_one(spark: SparkSession, feed_dir: str, workspace: Workspace | None = None) -> DataFrame:
    """Every weekly-stat row with that season's name, position, team and bye week (or NULLs)."""
    ws = workspace_for(spark, feed_dir, workspace)
    players = ingest_players(spark, feed_dir, ws)
    weekly = ingest_weekly_stats(spark, feed_dir, ws)
    contracts.check_no_rows(
        contracts.duplicate_keys(players, player_week.PLAYER_KEY), "players repeats (player_id, season) keys"
    )
    return player_week.enrich_many_to_one(weekly.select("player_id", "season", "week"), players)


def reconcile_points(spark: SparkSession, feed_dir: str, workspace: Workspace | None = None, strict: bool = False) -> DataFrame:
    """Computed points against the feed's own published score: rows, largest gap, failures.

    The feed's score is taken from the same latest version the ingest kept.
    With ``strict`` the job raises after reporting when the check fails.
    """
    ws = workspace_for(spark, feed_dir, workspace)
    pw = normalize_player_week(spark, feed_dir, ws, beside={"published_points": ["fantasy_points_ppr"]})
    joined = pw.select("player_id", "season", "week", "fantasy_points").join(
        ws.read_run("published_points"), ["player_id", "season", "week"]
    )
    gap = F.abs(F.col("fantasy_points") - F.col("fantasy_points_ppr"))
    report = joined.agg(
        F.count(F.lit(1)).alias("rows_compared"),
        F.max(gap).alias("max_abs_diff"),
        F.count_if(gap.isNull() | (gap >= F.lit(0.01))).alias("bad_rows"),
    ).withColumn("passed", (F.col("rows_compared") > 0) & (F.col("bad_rows") == 0))
    if strict:
        row = report.first()
        if not row["passed"]:
            raise ContractError(
                f"points disagree with the published score: {row['bad_rows']} of {row['rows_compared']} rows, "
                f"largest gap {row['max_abs_diff']}"
            )
    return report



# Reference SQL (DuckDB) over the feed tables.
CONFORM_SCHEMA_SQL = """SELECT player_id, CAST(season AS BIGINT) AS season, CAST(week AS BIGINT) AS week,
    CASE WHEN isfinite(receptions) OR isinf(receptions) THEN receptions END AS receptions,
    CASE WHEN isfinite(fantasy_points_ppr) OR isinf(fantasy_points_ppr) THEN fantasy_points_ppr END AS fantasy_points_ppr,
    updated_at FROM player_stat_feed"""
DUPLICATE_KEYS_SQL = """SELECT gsis_id AS player_id, CAST(season AS BIGINT) AS season,
    CAST(count(*) AS BIGINT) AS row_count
    FROM roster_feed WHERE gsis_id IS NOT NULL GROUP BY gsis_id, season HAVING count(*) > 1"""
ORPHAN_KEYS_SQL = with_ctes(
    PLAYERS_SQL_CTES + "," + WEEKLY_STATS_SQL_CTES,
    "SELECT DISTINCT w.player_id, w.season FROM weekly_stats w WHERE NOT EXISTS ("
    "SELECT 1 FROM players p WHERE p.player_id = w.player_id AND p.season = w.season AND p.name IS NOT NULL)",
)
ENRICH_MANY_TO_ONE_SQL = with_ctes(
    PLAYERS_SQL_CTES + "," + WEEKLY_STATS_SQL_CTES,
    "SELECT w.player_id, w.season, w.week, p.name, p.position, p.team, p.bye_week FROM weekly_stats w "
    "LEFT JOIN players p ON p.player_id = w.player_id AND p.season = w.season",
)
RECONCILE_POINTS_SQL = with_ctes(
    PLAYER_WEEK_SQL_CTES + """,
compared AS (SELECT abs(pw.fantasy_points - s.fantasy_points_ppr) AS gap FROM player_week pw
    JOIN single_newest s ON s.player_id = pw.player_id AND CAST(s.season AS BIGINT) = pw.season
    AND CAST(s.week AS BIGINT) = pw.week)""",
    "SELECT CAST(count(*) AS BIGINT) AS rows_compared, max(gap) AS max_abs_diff, "
    "CAST(count(*) FILTER (WHERE gap IS NULL OR gap >= 0.01) AS BIGINT) AS bad_rows, "
    "(count(*) > 0 AND count(*) FILTER (WHERE gap IS NULL OR gap >= 0.01) = 0) AS passed FROM compared",
)
