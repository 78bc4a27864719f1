"""Incremental upkeep of the player-week table as the stat feed publishes corrections."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.operators import player_week, stats
from gridcast.plans.common import feed, workspace_for
from gridcast.plans.ingest import ingest_players, normalize, player_week_from
from gridcast.sources.tables import Workspace

KEY = ["player_id", "season", "week"]


def merge_published(
    ws: Workspace,
    table: str,
    feed_rows: DataFrame,
    batch: DataFrame,
    players: DataFrame,
) -> DataFrame:
    """Merge a batch of newly published stat-feed rows into the stored ``table`` by key.

    Every player-week the batch touches is recomputed from all of its feed
    versions up to the end of the batch (``feed_rows`` holds the history):
    positions, latest version, tie quarantine, orphan quarantine and scoring
    follow the full ingest, so the merged table always equals a rebuild from
    the whole feed.  Only the seasons the batch touches are read and
    rewritten, as a new run of the table; untouched seasons stay in their
    earlier runs, and a touched season left without rows becomes empty.
    Applying the same batch again recomputes the same rows, and a merge that
    this run already committed is not done again.
    """
    if ws.is_complete(table):
        return ws.read_current(table)
    touched = batch.select(
        "player_id", F.col("season").cast("bigint").alias("season"), F.col("week").cast("bigint").alias("week")
    ).distinct().persist(StorageLevel.MEMORY_AND_DISK)
    try:
        # One value per season, to prune the scans of the feed and the stored table.
        seasons = [row[0] for row in touched.select("season").distinct().collect()]
        feed_rows = feed_rows.where(F.col("season").isin(seasons))
        batch_end = batch.agg(F.max("updated_at")).first()[0]
        history = feed_rows.where(F.col("updated_at") <= F.lit(batch_end)) if batch_end is not None else feed_rows
        keys = touched.select(
            F.col("player_id").alias("_player_id"), F.col("season").alias("_season"), F.col("week").alias("_week")
        )
        candidates = history.join(
            keys,
            (history["player_id"] == keys["_player_id"])
            & (history["season"].cast("bigint") == keys["_season"])
            & (history["week"].cast("bigint") == keys["_week"]),
            "left_semi",
        )
        resolved = stats.resolve_player_weeks(candidates)
        fresh = stats.weekly_stats_from_resolved(resolved)
        marked = normalize(fresh, players)
        ws.write(player_week.orphan_report(marked), f"{table}_orphans")
        rescored = marked.where(~F.col("_orphan")).drop("_orphan")
        stored = ws.read_current(table)
        kept = stored.where(F.col("season").isin(seasons)).join(touched, KEY, "left_anti")
        merged = kept.select(*rescored.columns).unionByName(rescored)
        ws.write(merged, table, ("season",), seasons)
    finally:
        touched.unpersist()
    return ws.read_current(table, merged.schema)


def upsert_player_week(
    spark: SparkSession,
    feed_dir: str,
    workspace: Workspace | None = None,
    cutoff: str = "2022-01-01 00:00:00",
) -> DataFrame:
    """Build player_week from the feed rows published before ``cutoff``, then merge the rest.

    This is the daily pattern: the stored table exists, and the rows the
    feed published since the last refresh are merged in.  The returned
    table equals ``normalize_player_week`` over the whole feed.
    """
    ws = workspace_for(spark, feed_dir, workspace)
    players = ingest_players(spark, feed_dir, ws)
    raw = feed(spark, feed_dir, "player_stat_feed")
    limit = F.to_timestamp(F.lit(cutoff))
    before = raw.where(F.col("updated_at") < limit)
    batch = raw.where(F.col("updated_at") >= limit)
    # The stored table lives in its own store, so only its own runs make up its current state.
    # Both runs are named after this job's run, so a restarted job resumes them.
    store = Workspace(spark, f"{ws.root}/stores/{ws.run_id}", f"{ws.run_id}-1")
    stored = player_week_from(store, stats.weekly_stats(before), players)
    merge_run = Workspace(spark, store.root, f"{ws.run_id}-2")
    return merge_published(merge_run, "player_week", raw, batch, players).select(*stored.columns)
