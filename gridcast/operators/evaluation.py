"""Hold-out evaluation: baseline fit and prediction, per-group errors, model comparison."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcast.errors import ContractError

SPLIT_NAMES = ("train", "validation", "test")


def check_season_split(train: Sequence[int], validation: Sequence[int], test: Sequence[int]) -> None:
    """Fail on overlapping sets or out-of-order seasons (train < validation < test)."""
    train, validation, test = set(train), set(validation), set(test)
    if not train or not validation or not test:
        raise ContractError("every split needs at least one season")
    if train & validation or train & test or validation & test:
        raise ContractError(f"season splits overlap: train={sorted(train)} validation={sorted(validation)} test={sorted(test)}")
    if max(train) >= min(validation) or max(validation) >= min(test):
        raise ContractError(
            f"season splits are out of order: train={sorted(train)} validation={sorted(validation)} test={sorted(test)}"
        )


def split_by_season(
    df: DataFrame,
    train: Sequence[int],
    validation: Sequence[int] | int,
    test: Sequence[int] | int,
) -> DataFrame:
    """Rows of the three season sets with ``split`` = train / validation / test; others dropped."""
    validation = [validation] if isinstance(validation, int) else list(validation)
    test = [test] if isinstance(test, int) else list(test)
    check_season_split(train, validation, test)
    label = (
        F.when(F.col("season").isin(list(train)), F.lit("train"))
        .when(F.col("season").isin(validation), F.lit("validation"))
        .when(F.col("season").isin(test), F.lit("test"))
    )
    return df.withColumn("split", label).where(F.col("split").isNotNull())


def fit_baseline(train: DataFrame, group: str = "position", value: str = "fantasy_points") -> DataFrame:
    """Mean of the non-NULL ``value`` per ``group`` over training rows (``position_mean``)."""
    return train.groupBy(group).agg(F.avg(value).alias("position_mean"))


def baseline_predict(
    df: DataFrame,
    means: DataFrame,
    chain: Sequence[str] = ("trailing_3g_avg", "prior_season_avg_points"),
    group: str = "position",
    name: str = "baseline_prediction",
) -> DataFrame:
    """The first non-NULL of the ``chain`` columns, else the group's training mean.

    The means table has one row per group; adaptive execution broadcasts it
    while it is small.  An unseen group gets NULL.
    """
    joined = df.join(means.select(group, "position_mean"), group, "left")
    pred = F.coalesce(*[F.col(c) for c in chain], F.col("position_mean"))
    return joined.withColumn(name, pred).drop("position_mean")


def evaluate_by_group(
    df: DataFrame,
    actual: str = "fantasy_points",
    predicted: str = "baseline_prediction",
    group: str = "position",
) -> DataFrame:
    """Per group: ``n`` rows used, ``skipped`` rows with a NULL side, ``mae`` and ``rmse``.

    One grouped aggregation; a group without usable rows gives no row.
    """
    err = F.col(predicted) - F.col(actual)
    usable = F.col(predicted).isNotNull() & F.col(actual).isNotNull()
    return (
        df.groupBy(group)
        .agg(
            F.count_if(usable).alias("n"),
            F.count_if(~usable).alias("skipped"),
            F.avg(F.when(usable, F.abs(err))).alias("mae"),
            F.sqrt(F.avg(F.when(usable, err * err))).alias("rmse"),
        )
        .where(F.col("n") > 0)
        .select(group, F.col("n").cast("bigint"), F.col("skipped").cast("bigint"), "mae", "rmse")
    )


def compare_models(
    baseline: DataFrame, model: DataFrame, group: str = "position", model_suffix: str = "model"
) -> DataFrame:
    """Two per-group metric tables side by side, with the MAE improvement of the second in percent."""
    b = baseline.select(group, F.col("mae").alias("mae_baseline"), F.col("rmse").alias("rmse_baseline"))
    m = model.select(
        group, F.col("mae").alias(f"mae_{model_suffix}"), F.col("rmse").alias(f"rmse_{model_suffix}")
    )
    improvement = F.try_divide(
        F.col("mae_baseline") - F.col(f"mae_{model_suffix}"), F.col("mae_baseline")
    ) * F.lit(100.0)
    return b.join(m, group, "left").withColumn("mae_improvement_pct", improvement)


def projected_vs_actual(df: DataFrame, projection: str, actual: str = "fantasy_points") -> DataFrame:
    """Actual and projected points per row, with ``axis_max``: the largest non-NULL actual.

    The bound is one global aggregate (partial per task, one value to the
    driver) attached to every row as a literal.
    """
    bound = df.agg(F.max(actual)).first()[0]
    return df.select(
        "player_id",
        "season",
        "week",
        "position",
        F.col(actual).alias("actual"),
        F.col(projection).alias("projected"),
        F.lit(bound).cast("double").alias("axis_max"),
    )
