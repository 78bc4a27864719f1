"""Hold-out jobs: season split, recent-form baseline and its per-position errors."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast import football
from gridcast.errors import ContractError
from gridcast.operators import contracts, evaluation, profiling, stats
from gridcast.plans.common import workspace_for
from gridcast.plans.features import FEATURES_SQL_CTES, build_features
from gridcast.plans.ingest import PLAYER_WEEK_SQL_CTES, normalize_player_week, with_ctes
from gridcast.sources.tables import Workspace


def modelling_rows(
    features_df: DataFrame,
    positions: Sequence[str] = football.MODEL_POSITIONS,
    train: Sequence[int] = football.TRAIN_SEASONS,
    validation: int = football.VALIDATION_SEASON,
    test: int = football.TEST_SEASON,
) -> DataFrame:
    """Feature rows of the modelled positions (roster position), labelled by season split."""
    return evaluation.split_by_season(stats.filter_positions(features_df, positions), train, validation, test)


def baseline_rows(rows: DataFrame, chain: Sequence[str] = ("trailing_3g_avg", "prior_season_avg_points")) -> DataFrame:
    """Validation and test rows with ``baseline_prediction`` and ``_seen`` (position seen in train).

    The fallback means come from training rows only.
    """
    means = evaluation.fit_baseline(rows.where(F.col("split") == "train")).withColumn("_seen", F.lit(True))
    scored = rows.where(F.col("split").isin("validation", "test")).join(
        means, "position", "left"
    )
    pred = F.coalesce(*[F.col(c) for c in chain], F.col("position_mean"))
    return scored.withColumn("baseline_prediction", pred).withColumn(
        "_seen", F.coalesce(F.col("_seen"), F.lit(False))
    ).drop("position_mean")


def require_predictions(df: DataFrame, column: str = "baseline_prediction") -> DataFrame:
    """Fails the job on a row with a NULL prediction whose position was seen in training."""
    message = F.concat(
        F.lit(f"{column} is NULL for "), F.col("player_id"), F.lit(" season "), F.col("season").cast("string"),
        F.lit(" week "), F.col("week").cast("string"), F.lit(" although its position was seen in training"),
    )
    return df.withColumn(
        column, F.when(F.col(column).isNull() & F.col("_seen"), F.raise_error(message)).otherwise(F.col(column))
    )


def recent_form_holdout(spark: SparkSession, feed_dir: str, workspace: Workspace | None = None) -> DataFrame:
    """How far off the recent-form baseline is, per position, in the held-out test season.

    Ingest, validate, score and build features from the raw feeds, keep the
    modelled positions, split by season, fit the position means on training
    seasons, predict the test season (3-game form, else prior-season mean,
    else position mean) and report ``n``, ``skipped``, MAE and RMSE.
    """
    ws = workspace_for(spark, feed_dir, workspace)
    rows = modelling_rows(build_features(spark, feed_dir, ws))
    test = require_predictions(baseline_rows(rows).where(F.col("split") == "test"))
    return evaluation.evaluate_by_group(test)


def _rows(spark: SparkSession, feed_dir: str, workspace: Workspace | None) -> DataFrame:
    ws = workspace_for(spark, feed_dir, workspace)
    return modelling_rows(build_features(spark, feed_dir, ws))


def filter_positions(spark: SparkSession, feed_dir: str, workspace: Workspace | None = None) -> DataFrame:
    """Player-week rows of the modelled positions (by roster position)."""
    ws = workspace_for(spark, feed_dir, workspace)
    pw = normalize_player_week(spark, feed_dir, ws)
    return stats.filter_positions(pw, football.MODEL_POSITIONS).select(
        "player_id", "season", "week", "position", "fantasy_points"
    )


def split_by_season(spark: SparkSession, feed_dir: str, workspace: Workspace | None = None) -> DataFrame:
    """Modelled rows labelled train (2019-2022), validation (2023) or test (2024)."""
    return _rows(spark, feed_dir, workspace).select("player_id", "season", "week", "position", "split")


def split_profile(spark: SparkSession, feed_dir: str, workspace: Workspace | None = None) -> DataFrame:
    """Rows, seasons and position mix of each split."""
    return profiling.split_profile(_rows(spark, feed_dir, workspace)).select(
        "split", "position", F.col("row_count").cast("bigint"), "seasons"
    )


def fit_baseline(spark: SparkSession, feed_dir: str, workspace: Workspace | None = None) -> DataFrame:
    """Mean points per position over training rows only."""
    rows = _rows(spark, feed_dir, workspace)
    return evaluation.fit_baseline(rows.where(F.col("split") == "train"))


def baseline_predict(spark: SparkSession, feed_dir: str, workspace: Workspace | None = None) -> DataFrame:
    """Baseline projection of every validation and test row."""
    rows = _rows(spark, feed_dir, workspace)
    return baseline_rows(rows).select(
        "player_id", "season", "week", "position", "split", "fantasy_points", "baseline_prediction"
    )


def evaluate_by_position(spark: SparkSession, feed_dir: str, workspace: Workspace | None = None) -> DataFrame:
    """Rows used, rows skipped, MAE and RMSE of the baseline per position on the validation season."""
    rows = _rows(spark, feed_dir, workspace)
    return evaluation.evaluate_by_group(baseline_rows(rows).where(F.col("split") == "validation"))


def null_audit(spark: SparkSession, feed_dir: str, workspace: Workspace | None = None) -> DataFrame:
    """Validation rows and how many lack a baseline prediction; fails unless none do."""
    rows = _rows(spark, feed_dir, workspace)
    audit = contracts.null_audit(
        baseline_rows(rows).where(F.col("split") == "validation"), "baseline_prediction"
    )
    row = audit.first()
    if row["null_predictions"]:
        raise ContractError(f"{row['null_predictions']} of {row['rows']} validation rows have no baseline prediction")
    return audit


def compare_models(spark: SparkSession, feed_dir: str, workspace: Workspace | None = None) -> DataFrame:
    """3-game-form baseline against the 5-game-form variant on the test season, side by side."""
    rows = _rows(spark, feed_dir, workspace)
    test_base = baseline_rows(rows).where(F.col("split") == "test")
    test_alt = baseline_rows(rows, chain=("trailing_5g_avg", "prior_season_avg_points")).where(F.col("split") == "test")
    return evaluation.compare_models(
        evaluation.evaluate_by_group(test_base), evaluation.evaluate_by_group(test_alt)
    )


def projected_vs_actual(spark: SparkSession, feed_dir: str, workspace: Workspace | None = None) -> DataFrame:
    """Actual and baseline-projected points of every test row, with the shared axis bound."""
    rows = _rows(spark, feed_dir, workspace)
    test = baseline_rows(rows).where(F.col("split") == "test")
    return evaluation.projected_vs_actual(test, "baseline_prediction")


# Reference SQL (DuckDB) over the feed tables.
MODELLING_SQL_CTES = FEATURES_SQL_CTES + """,
modelled AS (SELECT *, CASE WHEN season IN (2019, 2020, 2021, 2022) THEN 'train' WHEN season = 2023 THEN 'validation'
    WHEN season = 2024 THEN 'test' END AS split FROM features WHERE position IN ('QB', 'RB', 'WR', 'TE')),
split_rows AS (SELECT * FROM modelled WHERE split IS NOT NULL),
position_means AS (SELECT position, avg(fantasy_points) AS position_mean FROM split_rows
    WHERE split = 'train' GROUP BY position),
predicted AS (SELECT s.*, coalesce(s.trailing_3g_avg, s.prior_season_avg_points, m.position_mean) AS baseline_prediction,
    coalesce(s.trailing_5g_avg, s.prior_season_avg_points, m.position_mean) AS form5_prediction
    FROM split_rows s LEFT JOIN position_means m ON m.position = s.position WHERE s.split IN ('validation', 'test'))"""


def _metrics_sql(prediction: str, split: str) -> str:
    usable = f"{prediction} IS NOT NULL AND fantasy_points IS NOT NULL"
    return (
        f"SELECT position, CAST(count(*) FILTER (WHERE {usable}) AS BIGINT) AS n, "
        f"CAST(count(*) FILTER (WHERE NOT ({usable})) AS BIGINT) AS skipped, "
        f"avg(abs({prediction} - fantasy_points)) AS mae, "
        f"sqrt(avg(({prediction} - fantasy_points) * ({prediction} - fantasy_points))) AS rmse "
        f"FROM predicted WHERE split = '{split}' GROUP BY position HAVING count(*) FILTER (WHERE {usable}) > 0"
    )


FILTER_POSITIONS_SQL = with_ctes(
    PLAYER_WEEK_SQL_CTES,
    "SELECT player_id, season, week, position, fantasy_points FROM player_week "
    "WHERE position IN ('QB', 'RB', 'WR', 'TE')",
)
SPLIT_BY_SEASON_SQL = with_ctes(MODELLING_SQL_CTES, "SELECT player_id, season, week, position, split FROM split_rows")
SPLIT_PROFILE_SQL = with_ctes(
    MODELLING_SQL_CTES,
    "SELECT split, position, CAST(count(*) AS BIGINT) AS row_count, "
    "array_to_string(list_sort(list_distinct(list(season))), ',') AS seasons FROM split_rows GROUP BY split, position",
)
FIT_BASELINE_SQL = with_ctes(MODELLING_SQL_CTES, "SELECT position, position_mean FROM position_means")
BASELINE_PREDICT_SQL = with_ctes(
    MODELLING_SQL_CTES,
    "SELECT player_id, season, week, position, split, fantasy_points, baseline_prediction FROM predicted",
)
EVALUATE_BY_POSITION_SQL = with_ctes(MODELLING_SQL_CTES, _metrics_sql("baseline_prediction", "validation"))
NULL_AUDIT_SQL = with_ctes(
    MODELLING_SQL_CTES,
    "SELECT CAST(count(*) AS BIGINT) AS rows, "
    "CAST(count(*) FILTER (WHERE baseline_prediction IS NULL) AS BIGINT) AS null_predictions "
    "FROM predicted WHERE split = 'validation'",
)
RECENT_FORM_HOLDOUT_SQL = with_ctes(MODELLING_SQL_CTES, _metrics_sql("baseline_prediction", "test"))
COMPARE_MODELS_SQL = with_ctes(
    MODELLING_SQL_CTES
    + f""",
base AS ({_metrics_sql("baseline_prediction", "test")}),
alt AS ({_metrics_sql("form5_prediction", "test")})""",
    "SELECT b.position, b.mae AS mae_baseline, b.rmse AS rmse_baseline, a.mae AS mae_model, a.rmse AS rmse_model, "
    "CASE WHEN b.mae <> 0 THEN (b.mae - a.mae) / b.mae * 100.0 END AS mae_improvement_pct "
    "FROM base b LEFT JOIN alt a ON a.position = b.position",
)
PROJECTED_VS_ACTUAL_SQL = with_ctes(
    MODELLING_SQL_CTES,
    "SELECT player_id, season, week, position, fantasy_points AS actual, baseline_prediction AS projected, "
    "max(fantasy_points) OVER () AS axis_max FROM predicted WHERE split = 'test'",
)
ENCODE_CATEGORICALS_SQL = with_ctes(
    MODELLING_SQL_CTES
    + """,
train_values AS (SELECT 'position' AS feature, position AS value FROM split_rows WHERE split = 'train' AND position IS NOT NULL
    UNION SELECT 'team', team FROM split_rows WHERE split = 'train' AND team IS NOT NULL),
codes AS (SELECT feature, value, row_number() OVER (PARTITION BY feature ORDER BY value) - 1 AS code FROM train_values),
sizes AS (SELECT feature, count(*) AS k FROM train_values GROUP BY feature),
all_values AS (SELECT 'position' AS feature, position AS value FROM split_rows WHERE position IS NOT NULL
    UNION SELECT 'team', team FROM split_rows WHERE team IS NOT NULL)""",
    "SELECT a.feature, a.value, CAST(coalesce(c.code, s.k) AS BIGINT) AS code FROM all_values a "
    "LEFT JOIN codes c ON c.feature = a.feature AND c.value = a.value LEFT JOIN sizes s ON s.feature = a.feature",
)
