"""Scans of the raw weekly feeds.

A feed is a Parquet dataset ``<feed_dir>/<name>.parquet`` (a file or a folder,
possibly partitioned by season).  Season filters are written as plain
predicates so that Spark prunes season partitions and pushes the filter into
the Parquet scan; only the requested seasons are read.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

FEEDS = (
    "schedule_feed",
    "schedule_exceptions",
    "roster_feed",
    "player_stat_feed",
    "kicking_feed",
    "team_defense_feed",
    "draft_position_feed",
)


def read_feed(spark: SparkSession, feed_dir: str, name: str) -> DataFrame:
    """The whole feed ``name`` under ``feed_dir``."""
    return spark.read.parquet(f"{feed_dir.rstrip('/')}/{name}.parquet")


def read_feed_seasons(
    spark: SparkSession, feed_dir: str, name: str, seasons: Iterable[int]
) -> DataFrame:
    """The rows of feed ``name`` whose season is in ``seasons`` (pushed down to the scan)."""
    wanted = sorted({int(s) for s in seasons})
    return read_feed(spark, feed_dir, name).where(F.col("season").isin(wanted))


def scan_seasons(
    spark: SparkSession,
    feed_dir: str,
    seasons: Iterable[int],
    feeds: Iterable[str] = ("roster_feed", "schedule_feed", "player_stat_feed"),
) -> DataFrame:
    """Rows per (feed, season) of a season-restricted scan; a season with no rows counts 0.

    Each feed is read with the season filter pushed into the scan, reduced
    to its season column, and counted with a partial aggregation, so only
    one small row per (task, season) is shuffled.
    """
    wanted = sorted({int(s) for s in seasons})
    feeds = list(feeds)
    counted = None
    for name in feeds:
        part = read_feed_seasons(spark, feed_dir, name, wanted).select(
            F.lit(name).alias("feed"), F.col("season").cast("bigint").alias("season")
        )
        counted = part if counted is None else counted.unionByName(part)
    counts = counted.groupBy("feed", "season").agg(F.count(F.lit(1)).alias("row_count"))
    # The requested (feed, season) cells: a parameter-sized table, so zero counts appear.
    cells = spark.createDataFrame(
        [(name, season) for name in feeds for season in wanted], "feed string, season bigint"
    )
    return (
        cells.join(counts, ["feed", "season"], "left")
        .select("feed", "season", F.coalesce("row_count", F.lit(0)).cast("bigint").alias("row_count"))
    )
