"""Profiles of the scored and feature tables: counts, means, summaries, game logs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def value_counts(df: DataFrame, column: str) -> DataFrame:
    """Rows per non-NULL value of ``column``, ordered by value."""
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("row_count"))
        .orderBy(column)
    )


def position_profile(df: DataFrame, group: str = "position", value: str = "fantasy_points") -> DataFrame:
    """Per group: count of non-NULL values and their mean (unrounded)."""
    return df.groupBy(group).agg(
        F.count(value).alias("points_count"), F.avg(value).alias("points_mean")
    )


def _long_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """(feature, value) rows of the non-NULL values of ``columns``: one scan, no union."""
    return df.select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("value"))
                    for c in columns
                ]
            )
        ).alias("_fv")
    ).select("_fv.feature", "_fv.value").where(F.col("value").isNotNull())


def exact_quantiles(df: DataFrame, columns: Sequence[str], probabilities: Sequence[float], accuracy: int = 100_000) -> DataFrame:
    """``feature, p, q``: linearly interpolated quantiles of each column's non-NULL values, by selection.

    A sketch brackets each quantile between two values.  One pass counts the
    values below the bracket and keeps its nearest neighbours outside; only
    the few values inside are then sorted, each distinct one once.  The
    driver holds some numbers for each column and quantile.
    """
    margin = 3 / accuracy
    ends = [min(max(p + side * margin, 0.0), 1.0) for p in probabilities for side in (-1, 1)]
    values = {c: F.col(c).cast("double") for c in columns}
    sketch = df.agg(*[f(v).alias(f"{name}_{c}") for c, v in values.items() for name, f in (("n", F.count), ("q", lambda v: F.percentile_approx(v, ends, accuracy)))]).first()
    brackets = {(c, p): sketch[f"q_{c}"][2 * k : 2 * k + 2] for c in columns if sketch[f"n_{c}"] for k, p in enumerate(probabilities)}
    schema = "feature string, p double, value double, n bigint"
    if not brackets:
        return df.sparkSession.createDataFrame([], "feature string, p double, q double")
    around = df.agg(
        *[
            F.struct(F.count_if(values[c] < low), F.max(F.when(values[c] < low, values[c])), F.min(F.when(values[c] > high, values[c]))).alias(f"b{k}")
            for k, ((c, _), (low, high)) in enumerate(brackets.items())
        ]
    ).first()
    cells = F.array(
        *[
            F.when((values[c] >= low) & (values[c] <= high), F.struct(F.lit(c).alias("feature"), F.lit(p).alias("p"), values[c].alias("value")))
            for (c, p), (low, high) in brackets.items()
        ]
    )
    inside = df.select(F.explode(F.array_compact(cells)).alias("cell")).groupBy("cell.feature", "cell.p", "cell.value").agg(F.count(F.lit(1)).alias("n"))
    places, neighbours = [], []
    for (c, p), (below, before, after) in zip(brackets, around):
        place = p * (sketch[f"n_{c}"] - 1)
        places.append((c, p, place, below - (before is not None)))
        neighbours += [(c, p, value, 1) for value in (before, after) if value is not None]
    rows = inside.select("feature", "p", "value", "n").union(df.sparkSession.createDataFrame(neighbours, schema))
    wanted = df.sparkSession.createDataFrame(places, "feature string, p double, place double, first bigint")
    upto = Window.partitionBy("feature", "p").orderBy("value").rowsBetween(Window.unboundedPreceding, 0)
    ranked = rows.join(F.broadcast(wanted), ["feature", "p"]).withColumn("stop", F.col("first") + F.sum("n").over(upto))
    at = lambda rank: F.max(F.when((rank < F.col("stop")) & (rank >= F.col("stop") - F.col("n")), F.col("value")))
    low, high = at(F.floor("place")), at(F.ceil("place"))
    part = F.first(F.col("place") - F.floor("place"))
    return ranked.groupBy("feature", "p").agg(F.when(part == 0, low).otherwise((1 - part) * low + part * high).alias("q"))


def describe_columns(df: DataFrame, columns: Sequence[str], approximate: bool = False, accuracy: int = 10000) -> DataFrame:
    """Count, mean, sample deviation, min, quartiles and max of each column's non-NULL values.

    Every column has a row; one without values has a count of 0.

    The table is unpivoted to (feature, value) in one scan, and count, mean,
    deviation, min and max are one grouped aggregation.  Exact quartiles
    interpolate linearly between neighbouring ranks found by selection (see
    ``exact_quantiles``); ``approximate=True`` uses
    ``percentile_approx`` with rank error ``1 / accuracy`` instead, in one
    pass and bounded memory.
    """
    long = _long_values(df, columns)
    stats = long.groupBy("feature").agg(
        F.count("value").alias("count"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
        *([F.percentile_approx("value", [0.25, 0.5, 0.75], accuracy).alias("_q")] if approximate else []),
    )
    if approximate:
        quartiles = stats.select(
            "feature",
            F.col("_q")[0].cast("double").alias("q25"),
            F.col("_q")[1].cast("double").alias("q50"),
            F.col("_q")[2].cast("double").alias("q75"),
        )
        stats = stats.drop("_q")
    else:
        q = exact_quantiles(df, columns, [0.25, 0.5, 0.75])
        quartiles = q.groupBy("feature").agg(
            F.max(F.when(F.col("p") == 0.25, F.col("q"))).alias("q25"),
            F.max(F.when(F.col("p") == 0.5, F.col("q"))).alias("q50"),
            F.max(F.when(F.col("p") == 0.75, F.col("q"))).alias("q75"),
        )
    features = df.sparkSession.createDataFrame([(c,) for c in columns], "feature string")
    return features.join(stats, "feature", "left").join(quartiles, "feature", "left").select(
        "feature",
        F.coalesce("count", F.lit(0)).cast("bigint").alias("count"),
        "mean",
        "std",
        "min",
        "q25",
        "q50",
        "q75",
        "max",
    )


def split_profile(df: DataFrame) -> DataFrame:
    """Per (split, position): rows and the distinct seasons, ascending, comma-joined."""
    return df.groupBy("split", "position").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.array_join(
            F.transform(F.sort_array(F.collect_set(F.col("season"))), lambda s: s.cast("string")), ","
        ).alias("seasons"),
    )


def busiest_entity(df: DataFrame, entity: str = "player_id") -> DataFrame:
    """The entity with the most rows (ties: smallest id), as a one-row DataFrame."""
    counts = df.groupBy(entity).agg(F.count(F.lit(1)).alias("_n"))
    return counts.orderBy(F.col("_n").desc(), F.col(entity).asc()).limit(1).select(entity)


def game_log_head(df: DataFrame, entity_rows: DataFrame, season: int, n: int, columns: Sequence[str]) -> DataFrame:
    """The first ``n`` rows by week of the chosen entity's ``season``."""
    picked = df.where(F.col("season") == season).join(entity_rows, "player_id", "left_semi")
    return picked.orderBy("week").limit(n).select(*columns)


def game_log_tail(df: DataFrame, entity_rows: DataFrame, n: int, columns: Sequence[str]) -> DataFrame:
    """The chosen entity's last ``n`` rows by (season, week), returned oldest first."""
    picked = df.join(entity_rows, "player_id", "left_semi")
    last = picked.orderBy(F.col("season").desc(), F.col("week").desc()).limit(n)
    return last.orderBy("season", "week").select(*columns)
