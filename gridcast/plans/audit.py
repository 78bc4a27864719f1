"""The audit of the published tables, made before anyone uses them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from gridcast import football
from gridcast.errors import ContractError
from gridcast.operators import contracts, features
from gridcast.plans.common import workspace_for
from gridcast.plans.ingest import PLAYER_WEEK_SQL_CTES, ingest_players, ingest_weekly_stats, player_week_from, with_ctes
from gridcast.plans.scoring import BUILD_DRAFT_ADP_SQL, build_draft_adp
from gridcast.sources.tables import EVERY_SEASON, Workspace

SEASON_KEY = ["player_id", "season"]


def audit_tables(tables: dict[str, tuple[DataFrame, contracts.Contract, list[str]]], players: DataFrame) -> DataFrame:
    """One row per table (rows, contract, key): see ``contracts.audit_table``."""
    reports = [contracts.audit_table(df, contract, name, key, players) for name, (df, contract, key) in tables.items()]
    return reduce(DataFrame.union, reports)


def require_passed(report: DataFrame) -> DataFrame:
    """``report``, or an error that names the tables that did not pass."""
    failed = report.where("NOT passed").orderBy("table_name").collect()
    if failed:
        listed = "; ".join(f"{r['table_name']} has {r['repeated_keys']} repeated keys and {r['required_nulls']} missing required values" for r in failed)
        raise ContractError(f"published tables break their contracts: {listed}")
    return report


def audit_published_tables(spark: SparkSession, feed_dir: str, workspace: Workspace | None = None) -> DataFrame:
    """Build the players, weekly_stats, season_totals and draft_adp tables and check each against its contract.

    The report is written as ``table_audit`` first; then the job fails if a
    table has repeated keys or lacks required values.
    """
    ws = workspace_for(spark, feed_dir, workspace)
    players = ingest_players(spark, feed_dir, ws)
    weekly = ingest_weekly_stats(spark, feed_dir, ws)
    totals = ws.write(features.season_totals(player_week_from(ws, weekly, players)), "season_totals", ("season",), EVERY_SEASON)
    tables = {
        "players": (players, football.PLAYERS_CONTRACT, SEASON_KEY),
        "weekly_stats": (weekly, football.WEEKLY_STATS_CONTRACT, [*SEASON_KEY, "week"]),
        "season_totals": (totals, football.SEASON_TOTALS_CONTRACT, SEASON_KEY),
        "draft_adp": (build_draft_adp(spark, feed_dir, ws), football.DRAFT_ADP_CONTRACT, SEASON_KEY),
    }
    return require_passed(ws.write(audit_tables(tables, players), "table_audit"))


# Reference SQL (DuckDB) over the feed tables.
def _audit_sql(table: str, contract: contracts.Contract, key: list[str]) -> str:
    required = [c for c, kind in contract if kind == "bigint" or c == "player_id"]
    nulls = lambda names: " + ".join([f"count(*) FILTER (WHERE {c} IS NULL)" for c in names] or ["0"])
    return f"""SELECT '{table}' AS table_name, count(*) AS row_count,
    (SELECT count(*) FROM (SELECT 1 FROM {table} GROUP BY {", ".join(key)} HAVING count(*) > 1)) AS repeated_keys,
    CAST({nulls(required)} AS BIGINT) AS required_nulls,
    CAST({nulls([c for c, _ in contract if c not in required])} AS BIGINT) AS missing_values,
    (SELECT count(*) FROM (SELECT DISTINCT player_id, season FROM {table}) t WHERE NOT EXISTS (
        SELECT 1 FROM players p WHERE p.player_id = t.player_id AND p.season = t.season)) AS orphan_keys FROM {table}"""


AUDIT_PUBLISHED_TABLES_SQL = with_ctes(
    PLAYER_WEEK_SQL_CTES + f""",
season_totals AS (SELECT player_id, season, count(fantasy_points) AS games_played,
    coalesce(sum(fantasy_points), 0.0) AS total_fantasy_points FROM player_week GROUP BY player_id, season),
draft_adp AS ({BUILD_DRAFT_ADP_SQL}),
audit AS ({" UNION ALL ".join(
        _audit_sql(name, contract, key)
        for name, contract, key in (
            ("players", football.PLAYERS_CONTRACT, SEASON_KEY),
            ("weekly_stats", football.WEEKLY_STATS_CONTRACT, [*SEASON_KEY, "week"]),
            ("season_totals", football.SEASON_TOTALS_CONTRACT, SEASON_KEY),
            ("draft_adp", football.DRAFT_ADP_CONTRACT, SEASON_KEY),
        )
    )})""",
    "SELECT *, repeated_keys = 0 AND required_nulls = 0 AS passed FROM audit",
)
