"""Draft positions from preseason snapshots, and the board that ranks players before a draft."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridcast.functions.columns import weighted_sum

NAME_KEY = ["league", "season", "position", "name_key"]


def build_draft_adp(feed: DataFrame, scoring_format: str = "ppr") -> DataFrame:
    """Latest snapshot's ADP per player-season and its rank within league, season and position.

    Only ``scoring_format`` rows count; per (league, season) only the latest
    ``collected_at`` snapshot; rows without a player id are dropped; a player
    listed twice keeps the smallest ADP.  The rank is ``1 +`` the number of
    kept rows of the same league, season and position with a strictly smaller
    ADP, so ties share a rank.  Windows partition by league, season and
    position - each a few hundred players at most.
    """
    rows = feed.where(F.col("scoring_format") == F.lit(scoring_format))
    latest = rows.groupBy("league", "season").agg(F.max("collected_at").alias("collected_at"))
    snap = rows.join(latest, ["league", "season", "collected_at"], "left_semi").where(
        F.col("player_id").isNotNull()
    )
    best = snap.groupBy("player_id", "season").agg(
        F.min(F.struct("adp", "league", "position")).alias("_best")
    ).select(
        "player_id",
        "season",
        F.col("_best.league").alias("league"),
        F.col("_best.adp").alias("adp"),
        F.col("_best.position").alias("position"),
    )
    ranked = best.withColumn(
        "adp_position_rank",
        F.rank().over(Window.partitionBy("league", "season", "position").orderBy("adp")),
    )
    return ranked.select(
        "player_id",
        F.col("season").cast("bigint").alias("season"),
        "league",
        "adp",
        F.col("adp_position_rank").cast("bigint"),
    )


def name_key(name: str) -> Column:
    """A name in lower case, with single blanks between its words and none around them."""
    return F.trim(F.regexp_replace(F.lower(name), " +", " "))


def as_drafted(position: str) -> Column:
    """The position under which a player is drafted: full backs are drafted as running backs."""
    return F.when(F.col(position) == "FB", "RB").otherwise(F.col(position))


def _named(df: DataFrame, name: str) -> DataFrame:
    return df.withColumns({"name_key": name_key(name), "position": as_drafted("position"), "season": F.col("season").cast("bigint")})


def match_players(feed: DataFrame, rosters: DataFrame) -> DataFrame:
    """The player behind every name that the draft feed lists without an id.

    One row per league, season, position and name: how many feed rows have
    the name, how many players of that season's rosters share it, and the
    player's id if there is exactly one.  Teams are not compared, because
    players are traded.
    """
    wanted = _named(feed.where("player_id IS NULL"), "player_name").groupBy(*NAME_KEY).agg(F.count(F.lit(1)).alias("draft_rows"))
    listed = (
        _named(rosters.where("gsis_id IS NOT NULL"), "full_name")
        .select(*NAME_KEY, "gsis_id").distinct()
        .groupBy(*NAME_KEY).agg(F.count(F.lit(1)).alias("found"), F.min("gsis_id").alias("only"))
    )
    return wanted.join(listed, NAME_KEY, "left").select(
        *NAME_KEY, "draft_rows", F.coalesce("found", F.lit(0)).cast("bigint").alias("candidates"),
        F.when(F.col("found") == 1, F.col("only")).alias("player_id"),
    )


def fill_players(feed: DataFrame, matches: DataFrame) -> DataFrame:
    """``feed`` with the ids that :func:`match_players` found; all other values stay."""
    found = matches.where("player_id IS NOT NULL").select(*[F.col(c).alias(f"_{c}") for c in NAME_KEY], F.col("player_id").alias("_found"))
    same = (
        F.col("player_id").isNull() & (F.col("league") == F.col("_league")) & (F.col("season") == F.col("_season"))
        & (as_drafted("position") == F.col("_position")) & (name_key("player_name") == F.col("_name_key"))
    )
    return feed.join(found, same, "left").withColumn("player_id", F.coalesce("player_id", "_found")).select(*feed.columns)


def totals_by_format(player_week: DataFrame, rules: Mapping[str, float], formats: Mapping[str, float]) -> DataFrame:
    """``scoring_format, player_id, season, total_fantasy_points``, from one pass over the player-weeks.

    ``formats`` gives each format's points per reception; everything else
    scores under ``rules``.
    """
    sums = [F.sum(weighted_sum({**rules, "receptions": points})).alias(name) for name, points in formats.items()]
    each = F.array(*[F.struct(F.lit(name).alias("scoring_format"), F.col(name).alias("total_fantasy_points")) for name in formats])
    return player_week.groupBy("player_id", "season").agg(*sums).select("player_id", "season", F.inline(each)).select(
        "scoring_format", "player_id", "season", "total_fantasy_points"
    )


def project_from_last_season(points: DataFrame) -> DataFrame:
    """``points`` with ``projected_points``: the total of the season before.

    ``points`` has ``scoring_format, player_id, season, position,
    total_points``.  A player without a row in that season gets the mean
    total of its position.
    """
    following = (F.col("season") + 1).alias("season")
    last = points.select("scoring_format", "player_id", following, F.col("total_points").alias("_last"))
    usual = points.groupBy("scoring_format", "position", following).agg(F.avg("total_points").alias("_usual"))
    return (
        points.join(last, ["scoring_format", "player_id", "season"], "left")
        .join(usual, ["scoring_format", "position", "season"], "left")
        .withColumn("projected_points", F.round(F.coalesce("_last", "_usual"), 3))
        .drop("_last", "_usual")
    )


def rank_board(projected: DataFrame, places: Mapping[str, int], flex: Sequence[str], flex_places: int) -> DataFrame:
    """``projected`` with ``replacement_points``, ``value`` and ``board_rank``, per scoring format and league.

    A league starts its best ``places`` players of each position, then the
    ``flex_places`` best of those left whose position is in ``flex``.  The
    best player of a position who does not start is its replacement (0 points
    if there is none), and value is what a player is projected to score above
    that.  Windows hold one league's players of a season.
    """
    best = [F.desc("projected_points"), F.asc("player_id")]
    league = ["scoring_format", "league"]
    slots = F.coalesce(F.create_map(*[F.lit(x) for pair in places.items() for x in pair])[F.col("position")], F.lit(0))
    placed = projected.withColumn("_starts", F.row_number().over(Window.partitionBy(*league, "position").orderBy(*best)) <= slots)
    spare = ~F.col("_starts") & F.col("position").isin(list(flex))
    placed = placed.withColumn("_spare", spare).withColumn(
        "_starts", F.col("_starts") | (F.col("_spare") & (F.row_number().over(Window.partitionBy(*league, "_spare").orderBy(*best)) <= flex_places))
    )
    replacement = F.max(F.when(~F.col("_starts"), F.col("projected_points"))).over(Window.partitionBy(*league, "position"))
    return (
        placed.withColumn("replacement_points", F.coalesce(replacement, F.lit(0.0)))
        .withColumn("value", F.round(F.col("projected_points") - F.col("replacement_points"), 3))
        .withColumn("board_rank", F.rank().over(Window.partitionBy(*league).orderBy(F.desc("value"))).cast("bigint"))
        .drop("_starts", "_spare")
    )


def shared_place(within: Sequence[str], value: str, highest_first: bool) -> Column:
    """The place of ``value`` among the rows of ``within``, from 1; equal values share the mean of their places."""
    order = F.desc(value) if highest_first else F.asc(value)
    ties = F.count(F.lit(1)).over(Window.partitionBy(*within, value))
    return F.rank().over(Window.partitionBy(*within).orderBy(order)) + (ties - 1) / 2


def compare_orders(drafted: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Each drafted player's three places, and how far the board and the market were off per season and position.

    ``drafted`` has ``league, season, position, player_id, projected_points,
    total_points, adp``.  Players are placed within league, season and
    position by each of the last three.
    """
    within = ["league", "season", "position"]
    places = drafted.select(
        *within, "player_id",
        shared_place(within, "projected_points", True).alias("board_place"),
        shared_place(within, "adp", False).alias("adp_place"),
        shared_place(within, "total_points", True).alias("final_place"),
    )
    off = lambda place: F.avg(F.abs(F.col(place) - F.col("final_place")))
    gain = F.when(F.col("adp_error") != 0, 100 * (F.col("adp_error") - F.col("board_error")) / F.col("adp_error"))
    errors = places.groupBy("season", "position").agg(
        F.count(F.lit(1)).alias("players"), off("board_place").alias("board_error"), off("adp_place").alias("adp_error")
    )
    return places, errors.withColumn("improvement_pct", gain)
