import pytest
from pyspark.sql import functions as F

from gridcast.operators import features

SCHEMA = "player_id string, season bigint, week bigint, fantasy_points double"

# The window fixture: a season boundary, a missing score, missed weeks, a skipped season, an all-missing season.
ROWS = [
    ("a", 2021, 16, 10.0), ("a", 2021, 17, 20.0), ("a", 2022, 1, 30.0), ("a", 2022, 2, None),
    ("a", 2022, 9, 50.0), ("a", 2022, 10, 0.0), ("a", 2024, 1, 8.0),
    ("b", 2021, 1, None), ("b", 2022, 1, 4.0),
]
# trailing 3, trailing 5, season to date, prior total, prior games, prior mean
EXPECTED = {
    ("a", 2021, 16): (None, None, None, None, None, None),
    ("a", 2021, 17): (10, 10, 10, None, None, None),
    ("a", 2022, 1): (15, 15, None, 30, 2, 15),
    ("a", 2022, 2): (20, 20, 30, 30, 2, 15),
    ("a", 2022, 9): (25, 20, 30, 30, 2, 15),
    ("a", 2022, 10): (40, 27.5, 40, 30, 2, 15),
    ("a", 2024, 1): (25, 25, None, None, None, None),
    ("b", 2021, 1): (None, None, None, None, None, None),
    ("b", 2022, 1): (None, None, None, 0, 0, None),
}
COLUMNS = [
    "trailing_3g_avg", "trailing_5g_avg", "season_to_date_avg",
    "prior_season_total_points", "prior_season_games_played", "prior_season_avg_points",
]


def _approx(v):
    return None if v is None else pytest.approx(v)


def test_window_fixture(spark):
    df = spark.createDataFrame(ROWS, SCHEMA)
    got = {(r["player_id"], r["season"], r["week"]): tuple(r[c] for c in COLUMNS) for r in features.build_features(df).collect()}
    assert set(got) == set(EXPECTED)
    for key, want in EXPECTED.items():
        assert got[key] == tuple(_approx(v) for v in want), key


def test_changing_a_score_never_changes_that_row_or_earlier_rows(spark):
    base = spark.createDataFrame(ROWS, SCHEMA)
    changed = base.withColumn(
        "fantasy_points",
        F.when((F.col("player_id") == "a") & (F.col("season") == 2022) & (F.col("week") == 9), F.lit(-99.0)).otherwise(F.col("fantasy_points")),
    )
    keep = ["player_id", "season", "week", *COLUMNS]
    before = {tuple(r[:3]): tuple(r[3:]) for r in features.build_features(base).select(keep).collect()}
    after = {tuple(r[:3]): tuple(r[3:]) for r in features.build_features(changed).select(keep).collect()}
    for key in before:
        if key[0] == "a" and (key[1], key[2]) <= (2022, 9):
            assert before[key] == after[key], key


def test_features_keep_every_row_whatever_the_partitioning(spark):
    df = spark.createDataFrame(ROWS, SCHEMA)
    one = sorted(features.build_features(df.repartition(1)).collect())
    many = sorted(features.build_features(df.repartition(7)).collect())
    assert one == many and len(one) == len(ROWS)


def test_all_features_share_one_exchange(spark):
    df = spark.createDataFrame(ROWS, SCHEMA)
    plan = features.build_features(df)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_season_totals(spark):
    df = spark.createDataFrame(ROWS, SCHEMA)
    got = {(r["player_id"], r["season"]): (r["games_played"], r["total_fantasy_points"], r["avg_fantasy_points"]) for r in features.season_totals(df).collect()}
    assert got[("a", 2022)] == (3, 80.0, pytest.approx(80 / 3))
    assert got[("b", 2021)] == (0, 0.0, None)
