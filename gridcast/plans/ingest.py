"""Ingest jobs: byes, players, weekly stats and the scored player-week table."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.football import FULL_PPR, PLAYERS_CONTRACT, WEEKLY_STATS_CONTRACT
from gridcast.functions.columns import weighted_sum
from gridcast.operators import contracts, player_week, roster, schedule, stats, versions
from gridcast.plans.common import feed, workspace_for
from gridcast.sources import feeds
from gridcast.sources.tables import EVERY_SEASON, Workspace

ROSTER_COLUMNS = ["gsis_id", "full_name", "position", "team", "season", "source_order"]
SCHEDULE_COLUMNS = ["season", "week", "game_type", "home_team", "away_team"]
EXCEPTION_COLUMNS = ["season", "team", "week"]


def bye_weeks_from_feeds(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Byes derived from the schedule feed minus the exception list (lazy)."""
    sched = feed(spark, feed_dir, "schedule_feed")
    exceptions = feed(spark, feed_dir, "schedule_exceptions")
    contracts.require_columns(sched, SCHEDULE_COLUMNS, "schedule_feed")
    contracts.require_columns(exceptions, EXCEPTION_COLUMNS, "schedule_exceptions")
    return schedule.derive_bye_weeks(sched, exceptions)


def derive_bye_weeks(spark: SparkSession, feed_dir: str, workspace: Workspace | None = None) -> DataFrame:
    """Every team's idle regular-season weeks, minus listed exceptions; written as ``byes``."""
    ws = workspace_for(spark, feed_dir, workspace)
    return ws.write(bye_weeks_from_feeds(spark, feed_dir), "byes")


def players_from_roster(roster_feed: DataFrame, byes: DataFrame) -> DataFrame:
    """Players table rows: first listed row per tracked player-season, with its team's bye.

    A kept row whose team has no bye or several byes fails the job: the
    check is part of the ``bye_week`` value, so it runs inside the same scan
    that writes the table.
    """
    contracts.require_columns(roster_feed, ROSTER_COLUMNS, "roster_feed")
    kept = roster.first_per_key(
        roster.drop_null_keys(roster_feed),
        ["gsis_id", "season"],
        "source_order",
        ["team", "position", "full_name"],
    )
    joined = kept.withColumn("season", F.col("season").cast("bigint")).join(
        roster.bye_per_team(byes), ["season", "team"], "left"
    )
    problem = F.concat(
        F.lit("player "), F.col("gsis_id"), F.lit(" season "), F.col("season").cast("string"),
        F.lit(" team "), F.coalesce(F.col("team"), F.lit("NULL")), F.lit(" has "),
        F.coalesce(F.col("bye_count"), F.lit(0)).cast("string"), F.lit(" bye weeks, expected exactly one"),
    )
    bye = F.when(F.coalesce(F.col("bye_count"), F.lit(0)) != 1, F.raise_error(problem)).otherwise(
        F.col("bye_week")
    )
    return joined.select(
        F.col("gsis_id").alias("player_id"),
        F.col("full_name").alias("name"),
        "position",
        "team",
        bye.cast("bigint").alias("bye_week"),
        F.col("season").cast("bigint").alias("season"),
    )


def ingest_players(
    spark: SparkSession, feed_dir: str, workspace: Workspace | None = None, byes: DataFrame | None = None
) -> DataFrame:
    """The season-versioned players table from the roster and schedule feeds; written as ``players``."""
    ws = workspace_for(spark, feed_dir, workspace)
    byes = bye_weeks_from_feeds(spark, feed_dir) if byes is None else byes
    players = players_from_roster(feed(spark, feed_dir, "roster_feed"), byes)
    return ws.write(players, "players", ("season",), EVERY_SEASON)


def ingest_weekly_stats(
    spark: SparkSession,
    feed_dir: str,
    workspace: Workspace | None = None,
    seasons: Iterable[int] | None = None,
    beside: Mapping[str, Sequence[str]] = {},
) -> DataFrame:
    """The typed weekly_stats table from the stat feed; written as ``weekly_stats``.

    Fantasy positions only, latest correction per player-week, components
    summed, contract names and types.  Player-weeks whose latest versions
    disagree are written to ``weekly_stats_conflicts`` and left out.  With
    ``seasons`` only those seasons are read and written; the current table
    then takes them from this run and every other season from earlier runs.

    ``beside`` names tables to write with further feed columns of the kept
    versions, so that a job that needs them reads the feed only once.
    """
    ws = workspace_for(spark, feed_dir, workspace)
    raw = feed(spark, feed_dir, "player_stat_feed")
    contracts.require_columns(raw, [*stats.REQUIRED_FEED_COLUMNS, *(c for columns in beside.values() for c in columns)], "player_stat_feed")
    covers = EVERY_SEASON if seasons is None else sorted({int(s) for s in seasons})
    if seasons is not None:
        raw = raw.where(F.col("season").isin(covers))
    resolved = stats.resolve_player_weeks(raw).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        ws.write(stats.player_week_conflicts(resolved), "weekly_stats_conflicts")
        weekly = ws.write(stats.weekly_stats_from_resolved(resolved), "weekly_stats", ("season",), covers)
        for table, columns in beside.items():
            ws.write(stats.kept_columns(resolved, columns), table, ("season",), covers)
    finally:
        resolved.unpersist()
    return weekly


def normalize(
    weekly: DataFrame, players: DataFrame, rules=FULL_PPR
) -> DataFrame:
    """Checked and scored join of weekly stats to players, with ``_orphan`` marking unmatched rows.

    Both inputs are conformed to their contracts (missing columns fail,
    naming them sorted); a repeated player key fails the job.
    """
    weekly = contracts.conform_schema(weekly, WEEKLY_STATS_CONTRACT, "weekly_stats").select(
        [c for c, _ in WEEKLY_STATS_CONTRACT]
    )
    players = contracts.conform_schema(players, PLAYERS_CONTRACT, "players").select(
        [c for c, _ in PLAYERS_CONTRACT]
    )
    contracts.check_no_rows(
        contracts.duplicate_keys(players, player_week.PLAYER_KEY).select(*player_week.PLAYER_KEY, "row_count"),
        "players repeats (player_id, season) keys",
    )
    enriched = player_week.enrich_many_to_one(weekly, players)
    return player_week.mark_orphans(enriched).withColumn("fantasy_points", weighted_sum(rules))


def normalize_player_week(
    spark: SparkSession, feed_dir: str, workspace: Workspace | None = None, beside: Mapping[str, Sequence[str]] = {}
) -> DataFrame:
    """Scored player-week table from the feeds; written as ``player_week``.

    Runs ``ingest_players`` and ``ingest_weekly_stats`` (with ``beside``) in the same run,
    quarantines orphan keys (no named player that season) with their row
    count in ``orphan_keys``, and writes the remaining rows by season.
    """
    ws = workspace_for(spark, feed_dir, workspace)
    players = ingest_players(spark, feed_dir, ws)
    weekly = ingest_weekly_stats(spark, feed_dir, ws, beside=beside)
    return player_week_from(ws, weekly, players)


def player_week_from(ws: Workspace, weekly: DataFrame, players: DataFrame) -> DataFrame:
    """Write ``orphan_keys`` and ``player_week`` of ``weekly`` joined to ``players``."""
    marked = normalize(weekly, players).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        ws.write(player_week.orphan_report(marked), "orphan_keys")
        scored = marked.where(~F.col("_orphan")).drop("_orphan")
        return ws.write(scored, "player_week", ("season",), EVERY_SEASON)
    finally:
        marked.unpersist()


# Step jobs: each stage of the ingest, runnable on its own for inspection.


def _schedule(spark: SparkSession, feed_dir: str) -> DataFrame:
    sched = feed(spark, feed_dir, "schedule_feed")
    contracts.require_columns(sched, SCHEDULE_COLUMNS, "schedule_feed")
    return sched


def _stacked(spark: SparkSession, feed_dir: str) -> DataFrame:
    return schedule.stack_home_away(schedule.filter_regular_season(_schedule(spark, feed_dir)))


def filter_regular_season(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Schedule rows of regular-season games, every column unchanged."""
    return schedule.filter_regular_season(_schedule(spark, feed_dir))


def stack_home_away(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Two team rows per regular-season game: ``season, week, team``."""
    return _stacked(spark, feed_dir)


def distinct_keys(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Distinct season-week and season-team pairs of the regular-season schedule."""
    return schedule.distinct_keys(_stacked(spark, feed_dir))


def team_week_grid(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Every team paired with every regular-season week seen in its season."""
    return schedule.team_week_grid(schedule.distinct_keys(_stacked(spark, feed_dir)))


def missing_weeks(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Team-weeks without a regular-season game, before exceptions are removed."""
    stacked = _stacked(spark, feed_dir)
    return schedule.missing_weeks(schedule.team_week_grid(schedule.distinct_keys(stacked)), stacked)


def exclude_known_gaps(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Idle team-weeks minus the exception list: the true byes."""
    stacked = _stacked(spark, feed_dir)
    missing = schedule.missing_weeks(schedule.team_week_grid(schedule.distinct_keys(stacked)), stacked)
    exceptions = feed(spark, feed_dir, "schedule_exceptions")
    contracts.require_columns(exceptions, EXCEPTION_COLUMNS, "schedule_exceptions")
    return schedule.exclude_known_gaps(missing, exceptions)


def attach_bye_week(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Every roster row with its team's bye week(s) for that season."""
    return roster.attach_bye_week(feed(spark, feed_dir, "roster_feed"), bye_weeks_from_feeds(spark, feed_dir))


def rename_project(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Roster rows with contract names: ``player_id, name, position, team, season``."""
    return roster.rename_project(feed(spark, feed_dir, "roster_feed"))


def drop_null_keys(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Roster rows that carry a player id, all columns unchanged."""
    return roster.drop_null_keys(feed(spark, feed_dir, "roster_feed"))


def dedup_keep_first(spark: SparkSession, feed_dir: str) -> DataFrame:
    """The first listed roster row per player and season (untracked rows grouped per season)."""
    return roster.dedup_keep_first(feed(spark, feed_dir, "roster_feed"))


def sum_components(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Fumbles lost and two-point conversions summed from their parts on every stat-feed row."""
    return stats.sum_components(feed(spark, feed_dir, "player_stat_feed"))


def apply_stat_corrections(spark: SparkSession, feed_dir: str, workspace: Workspace | None = None) -> DataFrame:
    """The current version of every stat line (player, team, season, week), all feed columns.

    Tied different versions are written to ``stat_line_conflicts`` and left
    out; the current-version table is written as ``stat_lines_current``.
    """
    ws = workspace_for(spark, feed_dir, workspace)
    raw = feed(spark, feed_dir, "player_stat_feed")
    contracts.require_columns(raw, [*stats.STAT_LINE_KEY, "updated_at"], "player_stat_feed")
    resolved = versions.resolve_versions(raw, stats.STAT_LINE_KEY, "updated_at").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        ws.write(versions.conflicting_keys(resolved, stats.STAT_LINE_KEY), "stat_line_conflicts")
        return ws.write(versions.current_versions(resolved), "stat_lines_current", ("season",), EVERY_SEASON)
    finally:
        resolved.unpersist()


def scan_seasons(spark: SparkSession, feed_dir: str, seasons: Iterable[int] = (2020, 2023)) -> DataFrame:
    """Rows per feed and season of a scan that reads only the requested seasons."""
    return feeds.scan_seasons(spark, feed_dir, seasons)


# Reference SQL (DuckDB) over the feed tables, registered as views named after the feeds.
# Each fragment is a list of common table expressions; queries compose them.

_FEED_DOUBLES = [
    "completions", "attempts", "passing_yards", "passing_tds", "passing_interceptions", "sacks_suffered",
    "sack_fumbles_lost", "passing_2pt_conversions", "carries", "rushing_yards", "rushing_tds",
    "rushing_fumbles_lost", "rushing_2pt_conversions", "targets", "receptions", "receiving_yards",
    "receiving_tds", "receiving_fumbles_lost", "receiving_2pt_conversions", "special_teams_tds",
    "fantasy_points_ppr",
]
_FEED_TEXT = ["player_id", "player_name", "player_display_name", "position", "recent_team", "opponent_team"]


def _nan_null(c: str) -> str:
    return f"CASE WHEN isfinite({c}) OR isinf({c}) THEN {c} END"


def _nan_free(c: str) -> str:
    return f"{_nan_null(c)} AS {c}"


def _zero_sum(parts) -> str:
    return " + ".join(f"coalesce({p}, 0.0)" for p in parts)


def points_sql(rules=FULL_PPR) -> str:
    """SQL of the weighted score, folded left to right like ``weighted_sum``."""
    expr = "CAST(0.0 AS DOUBLE)"
    for stat, weight in rules.items():
        expr = f"({expr} + {stat} * CAST({float(weight)!r} AS DOUBLE))"
    return expr


BYES_SQL_CTES = """
reg AS (SELECT * FROM schedule_feed WHERE game_type = 'REG'),
stacked AS (SELECT season, week, home_team AS team FROM reg UNION ALL SELECT season, week, away_team AS team FROM reg),
week_pairs AS (SELECT DISTINCT CAST(season AS BIGINT) AS season, CAST(week AS BIGINT) AS week FROM stacked),
team_pairs AS (SELECT DISTINCT CAST(season AS BIGINT) AS season, team FROM stacked),
grid AS (SELECT t.season, t.team, w.week FROM team_pairs t JOIN week_pairs w ON t.season = w.season),
missing AS (SELECT g.* FROM grid g WHERE NOT EXISTS (
    SELECT 1 FROM stacked s WHERE s.season = g.season AND s.team = g.team AND s.week = g.week)),
byes AS (SELECT m.season, m.team, m.week AS bye_week FROM missing m WHERE NOT EXISTS (
    SELECT 1 FROM schedule_exceptions e WHERE e.season = m.season AND e.team = m.team AND e.week = m.week))"""

PLAYERS_SQL_CTES = BYES_SQL_CTES + """,
roster_first AS (SELECT * FROM roster_feed WHERE gsis_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY gsis_id, season ORDER BY source_order) = 1),
bye_counts AS (SELECT season, team, count(*) AS n, min(bye_week) AS bye_week FROM byes GROUP BY season, team),
players AS (SELECT r.gsis_id AS player_id, r.full_name AS name, r.position, r.team, b.bye_week,
    CAST(r.season AS BIGINT) AS season
    FROM roster_first r LEFT JOIN bye_counts b ON b.season = r.season AND b.team = r.team)"""

WEEKLY_STATS_SQL_CTES = f"""
fantasy_lines AS (SELECT DISTINCT {", ".join(_FEED_TEXT)}, season, week, season_type,
    {", ".join(_nan_free(c) for c in _FEED_DOUBLES)}, updated_at
    FROM player_stat_feed WHERE position IN ('QB', 'RB', 'WR', 'TE', 'K')),
newest AS (SELECT * FROM fantasy_lines
    QUALIFY updated_at = max(updated_at) OVER (PARTITION BY player_id, season, week)),
single_newest AS (SELECT * FROM newest QUALIFY count(*) OVER (PARTITION BY player_id, season, week) = 1),
weekly_stats AS (SELECT player_id, CAST(season AS BIGINT) AS season, CAST(week AS BIGINT) AS week,
    passing_yards AS pass_yds, passing_tds AS pass_td, passing_interceptions AS pass_int,
    rushing_yards AS rush_yds, rushing_tds AS rush_td, receptions, receiving_yards AS rec_yds,
    receiving_tds AS rec_td, special_teams_tds AS special_teams_td,
    {_zero_sum(["sack_fumbles_lost", "rushing_fumbles_lost", "receiving_fumbles_lost"])} AS fumbles_lost,
    {_zero_sum(["passing_2pt_conversions", "rushing_2pt_conversions", "receiving_2pt_conversions"])} AS two_pt_conversions
    FROM single_newest)"""

PLAYER_WEEK_SQL_CTES = PLAYERS_SQL_CTES + "," + WEEKLY_STATS_SQL_CTES + f""",
player_week AS (SELECT w.*, p.name, p.position, p.team, p.bye_week, {points_sql()} AS fantasy_points
    FROM weekly_stats w JOIN players p ON p.player_id = w.player_id AND p.season = w.season
    WHERE p.name IS NOT NULL)"""


def with_ctes(ctes: str, body: str) -> str:
    return f"WITH {ctes.strip()}\n{body}"


FILTER_REGULAR_SEASON_SQL = "SELECT * FROM schedule_feed WHERE game_type = 'REG'"
STACK_HOME_AWAY_SQL = with_ctes(BYES_SQL_CTES, "SELECT season, week, team FROM stacked")
DISTINCT_KEYS_SQL = with_ctes(
    BYES_SQL_CTES,
    "SELECT 'week' AS kind, season, week, CAST(NULL AS VARCHAR) AS team FROM week_pairs "
    "UNION ALL SELECT 'team' AS kind, season, CAST(NULL AS BIGINT) AS week, team FROM team_pairs",
)
TEAM_WEEK_GRID_SQL = with_ctes(BYES_SQL_CTES, "SELECT season, team, week FROM grid")
MISSING_WEEKS_SQL = with_ctes(BYES_SQL_CTES, "SELECT season, team, week FROM missing")
BYE_WEEKS_SQL = with_ctes(BYES_SQL_CTES, "SELECT season, team, bye_week FROM byes")
ATTACH_BYE_WEEK_SQL = with_ctes(
    BYES_SQL_CTES,
    "SELECT r.source_order, r.gsis_id, CAST(r.season AS BIGINT) AS season, r.team, b.bye_week "
    "FROM roster_feed r LEFT JOIN byes b ON b.season = r.season AND b.team = r.team",
)
RENAME_PROJECT_SQL = (
    "SELECT gsis_id AS player_id, full_name AS name, position, team, season FROM roster_feed"
)
DROP_NULL_KEYS_SQL = "SELECT * FROM roster_feed WHERE gsis_id IS NOT NULL"
DEDUP_KEEP_FIRST_SQL = (
    "SELECT gsis_id, CAST(season AS BIGINT) AS season, team, position, full_name, source_order FROM roster_feed "
    "QUALIFY row_number() OVER (PARTITION BY gsis_id, season ORDER BY source_order) = 1"
)
SUM_COMPONENTS_SQL = f"""SELECT player_id, recent_team, season, week, updated_at,
    {_zero_sum(_nan_null(c) for c in ["sack_fumbles_lost", "rushing_fumbles_lost", "receiving_fumbles_lost"])} AS fumbles_lost,
    {_zero_sum(_nan_null(c) for c in ["passing_2pt_conversions", "rushing_2pt_conversions", "receiving_2pt_conversions"])} AS two_pt_conversions
    FROM player_stat_feed"""
STAT_LINES_CURRENT_SQL = """WITH lines AS (SELECT DISTINCT * FROM player_stat_feed),
newest AS (SELECT * FROM lines QUALIFY updated_at = max(updated_at) OVER (PARTITION BY player_id, recent_team, season, week))
SELECT * FROM newest QUALIFY count(*) OVER (PARTITION BY player_id, recent_team, season, week) = 1"""
SCAN_SEASONS_SQL = """WITH cells AS (
    SELECT feed, season FROM (VALUES ('roster_feed'), ('schedule_feed'), ('player_stat_feed')) f(feed),
    (VALUES (CAST(2020 AS BIGINT)), (CAST(2023 AS BIGINT))) s(season)),
counted AS (
    SELECT 'roster_feed' AS feed, CAST(season AS BIGINT) AS season, count(*) AS n FROM roster_feed GROUP BY season
    UNION ALL SELECT 'schedule_feed', CAST(season AS BIGINT), count(*) FROM schedule_feed GROUP BY season
    UNION ALL SELECT 'player_stat_feed', CAST(season AS BIGINT), count(*) FROM player_stat_feed GROUP BY season)
SELECT c.feed, c.season, CAST(coalesce(n, 0) AS BIGINT) AS row_count
FROM cells c LEFT JOIN counted USING (feed, season)"""
PLAYERS_SQL = with_ctes(PLAYERS_SQL_CTES, "SELECT player_id, name, position, team, bye_week, season FROM players")
WEEKLY_STATS_SQL = with_ctes(WEEKLY_STATS_SQL_CTES, "SELECT * FROM weekly_stats")
PLAYER_WEEK_SQL = with_ctes(PLAYER_WEEK_SQL_CTES, "SELECT * FROM player_week")
