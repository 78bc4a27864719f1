import pytest

from gridcast.errors import ContractError
from gridcast.operators import evaluation


def test_error_patterns(spark):
    rows = [("A", 0.0, 2.0)] * 5 + [("B", 0.0, 0.0)] * 4 + [("B", 0.0, 10.0), ("B", None, 1.0)]
    df = spark.createDataFrame(rows, "position string, fantasy_points double, baseline_prediction double")
    got = {r["position"]: r for r in evaluation.evaluate_by_group(df).collect()}
    assert (got["A"]["n"], got["A"]["mae"], got["A"]["rmse"]) == (5, 2.0, 2.0)
    assert (got["B"]["n"], got["B"]["skipped"]) == (5, 1)
    assert got["B"]["mae"] == pytest.approx(2.0)
    assert got["B"]["rmse"] == pytest.approx(4.472136, abs=1e-6)


def test_fallback_chain(spark):
    rows = [("1", "RB", 5.0, 7.0), ("2", "RB", None, 7.0), ("3", "RB", None, None), ("4", "K", None, None)]
    df = spark.createDataFrame(rows, "player_id string, position string, trailing_3g_avg double, prior_season_avg_points double")
    means = spark.createDataFrame([("RB", 9.0)], "position string, position_mean double")
    got = {r["player_id"]: r["baseline_prediction"] for r in evaluation.baseline_predict(df, means).collect()}
    assert got == {"1": 5.0, "2": 7.0, "3": 9.0, "4": None}


def test_compare_models(spark):
    base = spark.createDataFrame([("QB", 4.0, 5.0), ("K", 0.0, 0.0), ("TE", 2.0, 3.0)], "position string, mae double, rmse double")
    model = spark.createDataFrame([("QB", 3.0, 4.0), ("K", 1.0, 1.0)], "position string, mae double, rmse double")
    got = {r["position"]: r for r in evaluation.compare_models(base, model).collect()}
    assert got["QB"]["mae_improvement_pct"] == pytest.approx(25.0)
    assert got["K"]["mae_improvement_pct"] is None
    assert got["TE"]["mae_model"] is None and got["TE"]["mae_improvement_pct"] is None


@pytest.mark.parametrize(
    "train, validation, test",
    [([2019, 2023], [2023], [2024]), ([2019, 2020], [2023], [2022]), ([2024], [2023], [2025])],
)
def test_bad_season_splits_fail(train, validation, test):
    with pytest.raises(ContractError):
        evaluation.check_season_split(train, validation, test)


def test_split_drops_other_seasons(spark):
    df = spark.createDataFrame([(s,) for s in range(2018, 2026)], "season bigint")
    got = {r["season"]: r["split"] for r in evaluation.split_by_season(df, [2019, 2020, 2021, 2022], 2023, 2024).collect()}
    assert got == {2019: "train", 2020: "train", 2021: "train", 2022: "train", 2023: "validation", 2024: "test"}


def test_projected_vs_actual_axis_bound(spark):
    df = spark.createDataFrame(
        [("1", 2024, 1, "QB", 10.0, 8.0), ("2", 2024, 1, "RB", None, 3.0), ("3", 2024, 2, "WR", 31.5, 9.0)],
        "player_id string, season bigint, week bigint, position string, fantasy_points double, p double",
    )
    rows = evaluation.projected_vs_actual(df, "p").collect()
    assert {r["axis_max"] for r in rows} == {31.5} and len(rows) == 3
