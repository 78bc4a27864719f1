import pytest

from gridcast.operators.recent_form import holdout_report, project_recent_form
from gridcast.plans import ingest, projection
from gridcast.plans.scoring import build_draft_adp, defense_points, kicker_points
from gridcast.sources.tables import Workspace, new_run_id
from tests.conftest import data_dir

SCORES = "player_id string, season bigint, week bigint, kicker_points double"


def test_projection_uses_recent_games_then_last_season_then_everyone(spark):
    rows = [
        ("a", 2022, 1, 6.0), ("a", 2022, 2, 9.0), ("a", 2022, 3, 12.0), ("a", 2024, 1, 10.0), ("a", 2024, 2, None),
        ("b", 2023, 1, 4.0), ("b", 2023, 2, None), ("b", 2023, 3, None), ("b", 2023, 4, None), ("b", 2024, 1, 7.0),
        ("c", 2024, 1, None),
        ("gone", 2022, 1, 1.0),
    ]
    projected = project_recent_form(
        spark.createDataFrame(rows, SCORES), "player_id", "kicker_points", [2022], upcoming=2025
    ).cache()
    got = {(r["player_id"], r["season"], r["week"]): r["projection"] for r in projected.collect()}
    assert got["a", 2024, 1] == 9.0
    assert got["a", 2024, 2] == pytest.approx(31 / 3)
    assert got["b", 2024, 1] == 4.0
    assert got["c", 2024, 1] == 7.0 == got["a", 2022, 1]
    report = {r["player_id"]: r for r in holdout_report(projected, "kicker_points", 2024, "player_id").collect()}
    assert set(report) == {"a", "b", "c"}
    assert (report["a"]["n"], report["a"]["skipped"], report["a"]["mae"]) == (1, 1, 1.0)
    assert report["a"]["next_projection"] == 11.0
    assert (report["b"]["mae"], report["b"]["rmse"], report["b"]["next_projection"]) == (3.0, 3.0, 7.0)
    assert (report["c"]["n"], report["c"]["mae"], report["c"]["next_projection"]) == (0, None, 7.0)
    total = holdout_report(projected, "kicker_points", 2024).first()
    assert (total["n"], total["skipped"], total["mae"]) == (2, 2, 2.0)


def test_draft_value_compares_finish_with_draft_rank(spark):
    players = spark.createDataFrame(
        [("w1", 2024, "L", "WR"), ("w2", 2024, "L", "WR"), ("w3", 2024, "L", "WR"), ("f", 2024, "L", "FB"),
         ("r", 2024, "L", "RB"), ("k", 2024, "L", "K"), ("t", 2024, "L", "T")],
        "player_id string, season bigint, league string, position string",
    )
    totals = spark.createDataFrame(
        [("w1", 2024, 50.0), ("w2", 2024, 50.0), ("r", 2024, 3.0)],
        "player_id string, season bigint, total_fantasy_points double",
    )
    kicks = spark.createDataFrame([("k", 2024, 1, 7.0), ("k", 2024, 2, None)], SCORES)
    draft = spark.createDataFrame(
        [("w1", 2024, 30.5, 10), ("w3", 2024, 2.0, 1)],
        "player_id string, season bigint, adp double, adp_position_rank bigint",
    )
    got = {
        r["player_id"]: (r["position"], r["total_points"], r["points_rank"], r["draft_value"])
        for r in projection.rank_draft_value(players, totals, kicks, draft).collect()
    }
    assert got == {
        "w1": ("WR", 50.0, 1, 9), "w2": ("WR", 50.0, 1, None), "w3": ("WR", 0.0, 3, -2),
        "r": ("RB", 3.0, 1, None), "f": ("RB", 0.0, 2, None), "k": ("K", 7.0, 1, None),
    }


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_reports_have_a_row_for_every_held_out_kicker_team_and_player(spark, scratch, scale):
    folder = data_dir(scale)
    ws = Workspace(spark, f"{scratch.root}/{scale}", new_run_id())
    for report, scores, entity in (
        (projection.kicker_projection, kicker_points, "player_id"),
        (projection.defense_projection, defense_points, "team"),
    ):
        expected = {r[0] for r in scores(spark, folder, ws).where("season = 2024").select(entity).distinct().collect()}
        assert sorted(r[0] for r in report(spark, folder, ws).collect()) == sorted(expected)
    values = projection.draft_value_report(spark, folder, ws).cache()
    players = ingest.ingest_players(spark, folder, ws).where("position IN ('QB', 'RB', 'FB', 'WR', 'TE', 'K')")
    assert values.count() == players.count() == values.select("player_id", "season").distinct().count()
    drafted = build_draft_adp(spark, folder, ws).join(players, ["player_id", "season"], "left_semi").count()
    assert values.where("draft_value IS NOT NULL").count() == drafted
    assert values.where("league IS NULL").count() == 0
