"""Recent-form projection of a scored entity, and its error in a held-out season."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcast.operators.features import prior_season_features, trailing_form


def project_recent_form(
    scores: DataFrame, entity: str, value: str, train: Sequence[int], games: int = 3, upcoming: int | None = None
) -> DataFrame:
    """``scores`` with ``projection``: what each game could expect before it was played.

    The mean of the entity's scores in its ``games`` previous rows, else in
    exactly the season before, else of every entity in the ``train`` seasons.
    With ``upcoming`` each entity also gets a row without a score for its
    first game (week 0) of that season.
    """
    rows = scores.select(entity, "season", "week", value)
    overall = rows.where(F.col("season").isin(list(train))).agg(F.avg(value)).first()[0]
    if upcoming is not None:
        known = rows.select(entity).where(F.col("season") < upcoming).distinct()
        first = known.select(
            entity, F.lit(upcoming).cast("bigint").alias("season"), F.lit(0).cast("bigint").alias("week"),
            F.lit(None).cast("double").alias(value),
        )
        rows = rows.where(F.col("season") < upcoming).unionByName(first)
    form = rows.transform(trailing_form, [games], entity, value).transform(prior_season_features, entity, value)
    return form.select(
        entity, "season", "week", value,
        F.coalesce(f"trailing_{games}g_avg", "prior_season_avg_points", F.lit(overall).cast("double")).alias("projection"),
    )


def holdout_report(projected: DataFrame, value: str, season: int, *by: str) -> DataFrame:
    """Per ``by``: games with and without a score in ``season``, their MAE and RMSE, and the next projection.

    ``next_projection`` is that of the row made for the season after (see
    ``project_recent_form``).  Groups without a game in ``season`` have no row.
    """
    held_out = F.col("season") == season
    error = F.when(held_out, F.col("projection") - F.col(value))
    return (
        projected.where(F.col("season").isin(season, season + 1))
        .groupBy(*by)
        .agg(
            F.count_if(held_out & F.col(value).isNotNull()).alias("n"),
            F.count_if(held_out & F.col(value).isNull()).alias("skipped"),
            F.avg(F.abs(error)).alias("mae"),
            F.sqrt(F.avg(error * error)).alias("rmse"),
            F.max(F.when(~held_out, F.col("projection"))).alias("next_projection"),
        )
        .where(F.col("n") + F.col("skipped") > 0)
    )
