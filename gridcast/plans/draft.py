"""Draft jobs: players behind unidentified names, the draft board, and its test on past seasons."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast import football
from gridcast.operators import contracts, draft
from gridcast.plans.common import feed, workspace_for
from gridcast.plans.ingest import PLAYER_WEEK_SQL_CTES, ingest_players, ingest_weekly_stats, player_week_from, with_ctes
from gridcast.plans.projection import rank_draft_value, with_league
from gridcast.plans.scoring import DRAFT_COLUMNS, KICKER_POINTS_SQL, kicker_points
from gridcast.sources.tables import EVERY_SEASON, Workspace


def match_draft_players(spark: SparkSession, feed_dir: str, workspace: Workspace | None = None) -> DataFrame:
    """The player behind each name that the draft feed lists without an id, by the season's rosters.

    The feed with the found ids is written as ``draft_positions_matched``;
    names with no player or several as ``draft_names_unmatched``.
    """
    ws = workspace_for(spark, feed_dir, workspace)
    positions = feed(spark, feed_dir, "draft_position_feed")
    contracts.require_columns(positions, [*DRAFT_COLUMNS, "player_name"], "draft_position_feed")
    matches = ws.write(draft.match_players(positions, feed(spark, feed_dir, "roster_feed")), "draft_name_matches")
    ws.write(draft.fill_players(positions, matches), "draft_positions_matched", ("season",), EVERY_SEASON)
    ws.write(matches.where("player_id IS NULL"), "draft_names_unmatched")
    return matches


def _projected(
    spark: SparkSession, feed_dir: str, ws: Workspace, seasons: Sequence[int], formats: Mapping[str, float]
) -> DataFrame:
    """Every player of ``seasons`` under each format: league, position, total, projection from the season before, ADP."""
    wanted = F.col("season").isin(sorted({s - back for s in seasons for back in (0, 1)}))
    players = ingest_players(spark, feed_dir, ws)
    scored = player_week_from(ws, ingest_weekly_stats(spark, feed_dir, ws), players)
    kicks = kicker_points(spark, feed_dir, ws).where(wanted)
    totals = ws.write(draft.totals_by_format(scored.where(wanted), football.FULL_PPR, formats), "season_totals_by_format")
    listed = with_league(spark, feed_dir, players.where(wanted))
    positions = feed(spark, feed_dir, "draft_position_feed")
    points = [
        rank_draft_value(listed, totals.where(F.col("scoring_format") == name), kicks, draft.build_draft_adp(positions, name))
        .select(F.lit(name).alias("scoring_format"), "player_id", "season", "league", "position", "total_points", "adp")
        for name in formats
    ]
    stored = ws.write(reduce(DataFrame.union, points), "season_points_by_format")
    return draft.project_from_last_season(stored).where(F.col("season").isin(list(seasons)))


def draft_board(
    spark: SparkSession,
    feed_dir: str,
    workspace: Workspace | None = None,
    season: int = football.TEST_SEASON,
    formats: Mapping[str, float] = football.RECEPTION_POINTS,
) -> DataFrame:
    """Every player of ``season`` ranked by projected value above a replacement, next to the market's draft position.

    ``formats`` gives the points per reception of each scoring format.  Only
    scores of the season before count.  The board is written as
    ``draft_board``; a rerun replaces that season's rows and no others.
    """
    ws = workspace_for(spark, feed_dir, workspace)
    projected = _projected(spark, feed_dir, ws, [season], formats)
    ranked = draft.rank_board(projected, football.STARTING_PLACES, football.FLEX_POSITIONS, football.FLEX_PLACES)
    columns = ["scoring_format", "player_id", "league", "position", "projected_points", "replacement_points", "value", "board_rank", "adp"]
    return ws.write(ranked.select(*columns, "season"), "draft_board", ("season",), [season]).drop("season")


def draft_board_backtest(
    spark: SparkSession,
    feed_dir: str,
    workspace: Workspace | None = None,
    seasons: Sequence[int] = (2020, 2021, 2022, 2023, 2024),
    scoring_format: str = "ppr",
) -> DataFrame:
    """Whether the board's order of the drafted players came closer to the final order than the market's.

    The places of every compared player are written as ``draft_places``.
    """
    ws = workspace_for(spark, feed_dir, workspace)
    formats = {scoring_format: football.RECEPTION_POINTS[scoring_format]}
    drafted = _projected(spark, feed_dir, ws, seasons, formats).where("adp IS NOT NULL")
    places, errors = draft.compare_orders(drafted)
    ws.write(places, "draft_places", ("season",), seasons)
    return errors


# Reference SQL (DuckDB) over the feed tables.
MATCH_DRAFT_PLAYERS_SQL = r"""WITH wanted AS (SELECT league, CAST(season AS BIGINT) AS season, replace(position, 'FB', 'RB') AS position,
    trim(regexp_replace(lower(player_name), ' +', ' ', 'g'), ' ') AS name_key, count(*) AS draft_rows
    FROM draft_position_feed WHERE player_id IS NULL GROUP BY ALL),
listed AS (SELECT league, CAST(season AS BIGINT) AS season, replace(position, 'FB', 'RB') AS position,
    trim(regexp_replace(lower(full_name), ' +', ' ', 'g'), ' ') AS name_key, count(DISTINCT gsis_id) AS found, min(gsis_id) AS player
    FROM roster_feed WHERE gsis_id IS NOT NULL GROUP BY ALL)
SELECT league, season, position, name_key, draft_rows, coalesce(found, 0) AS candidates, CASE WHEN found = 1 THEN player END AS player_id
FROM wanted LEFT JOIN listed USING (league, season, position, name_key)"""

_PROJECTED_SQL_CTES = PLAYER_WEEK_SQL_CTES + f""",
formats AS (SELECT * FROM (VALUES ('ppr', 0.0::DOUBLE), ('half_ppr', -0.5), ('standard', -1.0)) f(scoring_format, per_catch)),
totals AS (SELECT scoring_format, player_id, season, sum(fantasy_points + per_catch * receptions) AS total
    FROM player_week CROSS JOIN formats GROUP BY ALL),
kicked AS (SELECT player_id, season, sum(kicker_points) AS kicked FROM ({KICKER_POINTS_SQL}) GROUP BY ALL),
listed AS (SELECT gsis_id AS player_id, CAST(season AS BIGINT) AS season, league, replace(position, 'FB', 'RB') AS position
    FROM roster_first WHERE position IN ('QB', 'RB', 'FB', 'WR', 'TE', 'K')),
points AS (SELECT scoring_format, player_id, season, league, position, round(coalesce(total, 0) + coalesce(kicked, 0), 3) AS total_points
    FROM listed CROSS JOIN formats LEFT JOIN totals USING (scoring_format, player_id, season) LEFT JOIN kicked USING (player_id, season)),
usual AS (SELECT scoring_format, position, season, avg(total_points) AS usual FROM points GROUP BY ALL),
snapshots AS (SELECT * FROM draft_position_feed QUALIFY collected_at = max(collected_at) OVER (PARTITION BY scoring_format, league, season)),
market AS (SELECT scoring_format, player_id, season, min(adp) AS adp FROM snapshots WHERE player_id IS NOT NULL GROUP BY ALL),
projected AS (SELECT p.*, adp, round(coalesce(b.total_points, usual), 3) AS projected_points FROM points p
    LEFT JOIN points b ON b.scoring_format = p.scoring_format AND b.player_id = p.player_id AND b.season = p.season - 1
    LEFT JOIN usual u ON u.scoring_format = p.scoring_format AND u.position = p.position AND u.season = p.season - 1
    LEFT JOIN market m ON m.scoring_format = p.scoring_format AND m.player_id = p.player_id AND m.season = p.season)"""

DRAFT_BOARD_SQL = with_ctes(
    _PROJECTED_SQL_CTES + """,
numbered AS (SELECT *, row_number() OVER (PARTITION BY scoring_format, league, position ORDER BY projected_points DESC, player_id)
    <= CASE WHEN position IN ('RB', 'WR') THEN 24 ELSE 12 END AS first_choice FROM projected WHERE season = 2024),
flexible AS (SELECT scoring_format, player_id FROM numbered WHERE NOT first_choice AND position IN ('RB', 'WR', 'TE')
    QUALIFY row_number() OVER (PARTITION BY scoring_format, league ORDER BY projected_points DESC, player_id) <= 12),
bench AS (SELECT scoring_format, league, position, max(projected_points) AS best FROM numbered ANTI JOIN flexible USING (scoring_format, player_id)
    WHERE NOT first_choice GROUP BY ALL),
valued AS (SELECT n.*, coalesce(best, 0) AS replacement_points, round(projected_points - coalesce(best, 0), 3) AS value
    FROM numbered n LEFT JOIN bench USING (scoring_format, league, position))""",
    """SELECT scoring_format, player_id, league, position, projected_points, replacement_points, value,
    rank() OVER (PARTITION BY scoring_format, league ORDER BY value DESC) AS board_rank, adp FROM valued""",
)

DRAFT_BOARD_BACKTEST_SQL = with_ctes(
    _PROJECTED_SQL_CTES + """,
drafted AS (SELECT * FROM projected WHERE scoring_format = 'ppr' AND season BETWEEN 2020 AND 2024 AND adp IS NOT NULL),
pairs AS (SELECT a.season, a.position, a.league, a.player_id,
    sum(CASE WHEN b.projected_points > a.projected_points THEN 1 WHEN b.projected_points = a.projected_points THEN 0.5 ELSE 0 END) AS board,
    sum(CASE WHEN b.adp < a.adp THEN 1 WHEN b.adp = a.adp THEN 0.5 ELSE 0 END) AS market,
    sum(CASE WHEN b.total_points > a.total_points THEN 1 WHEN b.total_points = a.total_points THEN 0.5 ELSE 0 END) AS final
    FROM drafted a JOIN drafted b USING (league, season, position) GROUP BY ALL),
errors AS (SELECT season, position, count(*) AS players, avg(abs(board - final)) AS board_error, avg(abs(market - final)) AS adp_error
    FROM pairs GROUP BY ALL)""",
    "SELECT *, CASE WHEN adp_error <> 0 THEN 100 * (adp_error - board_error) / adp_error END AS improvement_pct FROM errors",
)
