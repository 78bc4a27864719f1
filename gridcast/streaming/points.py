"""Streaming scores: player-week fantasy points and team-defence points.

The feed is read as a file stream.  Versions are resolved in Spark's state
store with the same one-pass rule as the batch ingest - per key the greatest
``(version, row)`` and the least ``(-version, row)`` - so the result does not
depend on arrival order, and no watermark is set: a correction that arrives
days late still replaces the earlier version instead of being dropped.  The
state, one entry per key ever seen, is kept on disk in RocksDB.  Each
micro-batch carries only the keys it changed; ``foreachBatch`` finishes the
scoring with ordinary batch operators (the join to players, the quarantines)
and upserts the keyed result table.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from gridcast.football import INGEST_POSITIONS
from gridcast.operators import stats
from gridcast.operators.scoring import DEFENSE_KEY, score_defense
from gridcast.operators.versions import current_versions, resolve_versions
from gridcast.plans.ingest import normalize
from gridcast.streaming.keyed_table import read_keyed_table, write_changes

PLAYER_WEEK_KEY = ["player_id", "season", "week"]
PLAYER_POINTS_COLUMNS = ["player_id", "season", "week", "position", "team", "fantasy_points"]
DEFENSE_COLUMNS = [
    "team", "season", "week", "event_points", "points_allowed_points", "yards_allowed_points", "defense_points",
]


STATE_STORE = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
}


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Streams started inside keep their state on disk, within a fixed share of each executor's memory."""
    before = {name: spark.conf.get(name, None) for name in STATE_STORE}
    for name, value in STATE_STORE.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def start_player_week_points(
    spark: SparkSession,
    landing_dir: str,
    feed_schema: StructType,
    players: DataFrame,
    table_path: str,
    checkpoint_path: str,
    files_per_batch: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the stream that keeps the player-week points table at ``table_path`` current."""
    reader = spark.readStream.schema(feed_schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    lines = reader.parquet(landing_dir)
    kept = stats.nan_as_null(stats.filter_positions(lines, INGEST_POSITIONS))
    resolved = resolve_versions(kept, PLAYER_WEEK_KEY, "updated_at")

    def upsert(changed: DataFrame, batch_id: int) -> None:
        weekly = stats.to_weekly_stats(current_versions(changed))
        marked = normalize(weekly, players)
        scored = marked.where(~F.col("_orphan")).select(*PLAYER_POINTS_COLUMNS).withColumn("_deleted", F.lit(False))
        gone = changed.where(F.col("_conflict")).select(
            "player_id", F.col("season").cast("bigint").alias("season"), F.col("week").cast("bigint").alias("week")
        ).unionByName(marked.where(F.col("_orphan")).select(*PLAYER_WEEK_KEY))
        markers = gone.select(
            "player_id", "season", "week",
            F.lit(None).cast("string").alias("position"), F.lit(None).cast("string").alias("team"),
            F.lit(None).cast("double").alias("fantasy_points"), F.lit(True).alias("_deleted"),
        )
        write_changes(scored.unionByName(markers), table_path, batch_id)

    writer = resolved.writeStream.outputMode("update").foreachBatch(upsert).option(
        "checkpointLocation", checkpoint_path
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    with state_on_disk(spark):
        return writer.start()


def read_player_week_points(spark: SparkSession, table_path: str) -> DataFrame:
    """The current player-week points table kept by the stream."""
    return read_keyed_table(spark, table_path, PLAYER_WEEK_KEY, PLAYER_POINTS_COLUMNS)


def start_team_defense_points(
    spark: SparkSession,
    landing_dir: str,
    feed_schema: StructType,
    table_path: str,
    checkpoint_path: str,
    files_per_batch: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the stream that keeps the team-defence points table at ``table_path`` current."""
    reader = spark.readStream.schema(feed_schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    resolved = resolve_versions(reader.parquet(landing_dir), DEFENSE_KEY, "updated_at")

    def upsert(changed: DataFrame, batch_id: int) -> None:
        scored = score_defense(current_versions(changed)).withColumn("_deleted", F.lit(False))
        gone = changed.where(F.col("_conflict")).select(
            "team", F.col("season").cast("bigint").alias("season"), F.col("week").cast("bigint").alias("week")
        )
        markers = gone.select(
            "team", "season", "week",
            *[F.lit(None).cast("double").alias(c) for c in DEFENSE_COLUMNS[3:]],
            F.lit(True).alias("_deleted"),
        )
        write_changes(scored.unionByName(markers), table_path, batch_id)

    writer = resolved.writeStream.outputMode("update").foreachBatch(upsert).option(
        "checkpointLocation", checkpoint_path
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    with state_on_disk(spark):
        return writer.start()


def read_team_defense_points(spark: SparkSession, table_path: str) -> DataFrame:
    """The current team-defence points table kept by the stream."""
    return read_keyed_table(spark, table_path, DEFENSE_KEY, DEFENSE_COLUMNS)

