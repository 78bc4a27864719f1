"""Point-in-time features per entity, ordered by (season, week), never using the row's own value.

All features are window aggregates over one partitioning by entity, so the
player-week table is shuffled and sorted once and every feature is read off
the same sorted partitions.  ``shift(1)``-style exclusion of the current row
is the frame's upper bound (``-1``), so no separate ``lag`` is needed.

A player's window holds at most one row per (season, week) - the key is
checked unique before features are built - so no window partition can grow
beyond seasons x weeks rows, however large the table is.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridcast.football import TRAILING_WINDOWS


def trailing_form(
    df: DataFrame,
    windows: Sequence[int] = TRAILING_WINDOWS,
    entity: str = "player_id",
    value: str = "fantasy_points",
) -> DataFrame:
    """``trailing_<n>g_avg``: mean of the non-NULL values of the entity's ``n`` previous rows.

    Rows, not weeks, are counted, across season boundaries; a NULL value
    still takes its place in the frame.  NULL when the frame has no value.
    """
    ordered = Window.partitionBy(entity).orderBy("season", "week")
    for n in windows:
        df = df.withColumn(f"trailing_{n}g_avg", F.avg(value).over(ordered.rowsBetween(-n, -1)))
    return df


def season_to_date(df: DataFrame, entity: str = "player_id", value: str = "fantasy_points") -> DataFrame:
    """``season_to_date_avg``: mean of the entity's earlier non-NULL values in the same season."""
    ordered = (
        Window.partitionBy(entity, "season")
        .orderBy("week")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return df.withColumn("season_to_date_avg", F.avg(value).over(ordered))


def prior_season_features(df: DataFrame, entity: str = "player_id", value: str = "fantasy_points") -> DataFrame:
    """Total, game count and mean of the entity's values in exactly season - 1.

    All three are NULL when the entity has no row in season - 1 (a skipped
    season is not bridged).  With rows but no non-NULL value the total is 0,
    the count 0 and the mean NULL.  A RANGE frame over the season number
    reads the previous season off the same sorted partition as the other
    features, with no aggregate-and-join.
    """
    previous = Window.partitionBy(entity).orderBy("season").rangeBetween(-1, -1)
    rows = F.count(F.lit(1)).over(previous)
    games = F.count(value).over(previous)
    total = F.sum(value).over(previous)
    return (
        df.withColumn("_prior_rows", rows)
        .withColumn("_prior_games", games)
        .withColumn("_prior_total", total)
        .withColumn(
            "prior_season_total_points",
            F.when(F.col("_prior_rows") > 0, F.coalesce(F.col("_prior_total"), F.lit(0.0))),
        )
        .withColumn(
            "prior_season_games_played",
            F.when(F.col("_prior_rows") > 0, F.col("_prior_games")).cast("bigint"),
        )
        .withColumn(
            "prior_season_avg_points",
            F.try_divide(F.col("prior_season_total_points"), F.col("prior_season_games_played").cast("double")),
        )
        .drop("_prior_rows", "_prior_games", "_prior_total")
    )


def build_features(df: DataFrame, entity: str = "player_id", value: str = "fantasy_points") -> DataFrame:
    """All six point-in-time features on every row (the row count never changes)."""
    return (
        df.transform(trailing_form, entity=entity, value=value)
        .transform(prior_season_features, entity=entity, value=value)
        .transform(season_to_date, entity=entity, value=value)
    )


def season_totals(df: DataFrame, entity: str = "player_id", value: str = "fantasy_points") -> DataFrame:
    """Per entity and season: games with a value, their total (0 when none) and mean."""
    return (
        df.groupBy(entity, "season")
        .agg(F.count(value).alias("games_played"), F.sum(value).alias("_total"))
        .select(
            entity,
            F.col("season").cast("bigint").alias("season"),
            F.col("games_played").cast("bigint").alias("games_played"),
            F.coalesce(F.col("_total"), F.lit(0.0)).alias("total_fantasy_points"),
            F.try_divide(F.col("_total"), F.col("games_played").cast("double")).alias("avg_fantasy_points"),
        )
    )
