"""Scoring jobs for kickers and team defences, and the draft-position table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridcast.football import POINTS_ALLOWED_LADDER, YARDS_ALLOWED_LADDER
from gridcast.operators import contracts, draft, scoring
from gridcast.plans.common import feed, workspace_for
from gridcast.sources.tables import EVERY_SEASON, Workspace

KICKING_COLUMNS = [
    "player_id", "season", "week", "team", "fg_made_0_19", "fg_made_20_29", "fg_made_30_39",
    "fg_made_40_49", "fg_made_50_59", "fg_made_60_", "fg_missed", "pat_made", "pat_missed",
]
DEFENSE_COLUMNS = [
    "team", "season", "week", "updated_at", "def_sacks", "def_interceptions", "def_fumble_recoveries",
    "def_safeties", "def_blocked_kicks", "def_int_return_tds", "def_fumble_return_tds",
    "kickoff_return_tds", "punt_return_tds", "blocked_kick_return_tds", "def_two_pt_returns",
    "points_allowed", "yards_allowed",
]
DRAFT_COLUMNS = ["league", "season", "scoring_format", "collected_at", "player_id", "position", "adp"]


def kicker_points(spark: SparkSession, feed_dir: str, workspace: Workspace | None = None) -> DataFrame:
    """Kicker points per player-week from the kicking feed; written as ``kicker_points`` by season."""
    ws = workspace_for(spark, feed_dir, workspace)
    kicking = feed(spark, feed_dir, "kicking_feed")
    contracts.require_columns(kicking, KICKING_COLUMNS, "kicking_feed")
    return ws.write(scoring.kicker_points(kicking), "kicker_points", ("season",), EVERY_SEASON)


def defense_points(spark: SparkSession, feed_dir: str, workspace: Workspace | None = None) -> DataFrame:
    """Team defence points per team-week; written as ``defense_points`` by season."""
    ws = workspace_for(spark, feed_dir, workspace)
    defense = feed(spark, feed_dir, "team_defense_feed")
    contracts.require_columns(defense, DEFENSE_COLUMNS, "team_defense_feed")
    return ws.write(scoring.defense_points(defense), "defense_points", ("season",), EVERY_SEASON)


def build_draft_adp(spark: SparkSession, feed_dir: str, workspace: Workspace | None = None) -> DataFrame:
    """The draft_adp table: latest full-PPR ADP per player-season and its rank in the position."""
    ws = workspace_for(spark, feed_dir, workspace)
    adp = feed(spark, feed_dir, "draft_position_feed")
    contracts.require_columns(adp, DRAFT_COLUMNS, "draft_position_feed")
    return ws.write(draft.build_draft_adp(adp), "draft_adp", ("season",), EVERY_SEASON)


# Reference SQL (DuckDB) over the feed tables.
def _ladder_sql(column: str, tiers) -> str:
    cases = " ".join(
        f"WHEN {column} >= {low} THEN CAST({points!r} AS DOUBLE)"
        if high is None
        else f"WHEN {column} BETWEEN {low} AND {high} THEN CAST({points!r} AS DOUBLE)"
        for low, high, points in tiers
    )
    return f"CASE {cases} END"


_KICK_DOUBLES = [
    "fg_made_0_19", "fg_made_20_29", "fg_made_30_39", "fg_made_40_49", "fg_made_50_59", "fg_made_60_",
    "fg_missed", "fg_blocked", "fg_long", "pat_made", "pat_missed",
]

KICKER_POINTS_SQL = f"""WITH kicks AS (SELECT DISTINCT * REPLACE ({", ".join(
    f"CASE WHEN isfinite({c}) OR isinf({c}) THEN {c} END AS {c}" for c in _KICK_DOUBLES)}) FROM kicking_feed),
single AS (SELECT * FROM kicks QUALIFY count(*) OVER (PARTITION BY player_id, season, week) = 1),
bucketed AS (SELECT player_id, CAST(season AS BIGINT) AS season, CAST(week AS BIGINT) AS week, team,
    coalesce(fg_made_0_19, 0.0) + coalesce(fg_made_20_29, 0.0) + coalesce(fg_made_30_39, 0.0) AS fg_made_0_39,
    coalesce(fg_made_40_49, 0.0) AS fg_made_40_49, coalesce(fg_made_50_59, 0.0) AS fg_made_50_59,
    coalesce(fg_made_60_, 0.0) AS fg_made_60_plus, pat_made, pat_missed, fg_missed FROM single)
SELECT player_id, season, week, team, fg_made_0_39,
    (((((((CAST(0.0 AS DOUBLE) + pat_made * 1.0) + pat_missed * 0.0) + fg_made_0_39 * 3.0) + fg_made_40_49 * 4.0)
    + fg_made_50_59 * 5.0) + fg_made_60_plus * 6.0) + fg_missed * -1.0) AS kicker_points FROM bucketed"""

DEFENSE_POINTS_SQL = f"""WITH lines AS (SELECT DISTINCT * FROM team_defense_feed),
newest AS (SELECT * FROM lines QUALIFY updated_at = max(updated_at) OVER (PARTITION BY team, season, week)),
single AS (SELECT * FROM newest QUALIFY count(*) OVER (PARTITION BY team, season, week) = 1),
scored AS (SELECT team, CAST(season AS BIGINT) AS season, CAST(week AS BIGINT) AS week,
    (def_sacks * 1.0
     + (def_interceptions + def_fumble_recoveries + def_safeties + def_blocked_kicks + def_two_pt_returns) * 2.0)
     + (def_int_return_tds + def_fumble_return_tds + kickoff_return_tds + punt_return_tds
        + blocked_kick_return_tds) * 6.0 AS event_points,
    {_ladder_sql("points_allowed", POINTS_ALLOWED_LADDER)} AS points_allowed_points,
    {_ladder_sql("yards_allowed", YARDS_ALLOWED_LADDER)} AS yards_allowed_points
    FROM single)
SELECT *, event_points + points_allowed_points + yards_allowed_points AS defense_points FROM scored"""

BUILD_DRAFT_ADP_SQL = """WITH ppr AS (SELECT * FROM draft_position_feed WHERE scoring_format = 'ppr'),
latest AS (SELECT * FROM ppr QUALIFY collected_at = max(collected_at) OVER (PARTITION BY league, season)),
best AS (SELECT * FROM latest WHERE player_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY player_id, season ORDER BY adp, league, position) = 1)
SELECT player_id, CAST(season AS BIGINT) AS season, league, adp,
    CAST(rank() OVER (PARTITION BY league, season, position ORDER BY adp) AS BIGINT) AS adp_position_rank
FROM best"""
