"""Draft names, the draft board and its comparison with the market, on players made up for the tests."""

import pytest

from gridcast.operators import draft

POINTS = "scoring_format string, player_id string, season bigint, league string, position string, total_points double"


def test_names_match_only_one_player(spark):
    feed = spark.createDataFrame(
        [("L", 2024, "RB", "  Al  Bo ", None), ("L", 2024, "RB", "AL BO", None), ("L", 2024, "RB", "Al Bo", "known"),
         ("L", 2024, "WR", "Cy Di", None), ("L", 2023, "RB", "Al Bo", None), ("L", 2024, "QB", "Éd Fo", None)],
        "league string, season int, position string, player_name string, player_id string",
    )
    rosters = spark.createDataFrame(
        [("L", 2024, "FB", "al bo", "a"), ("L", 2024, "RB", "Al Bo", "a"), ("L", 2024, "RB", "Al Bo", None),
         ("L", 2024, "WR", "Cy Di", "c1"), ("L", 2024, "WR", "cy di", "c2"), ("M", 2023, "RB", "Al Bo", "a"), ("L", 2024, "QB", "Ed Fo", "e")],
        "league string, season int, position string, full_name string, gsis_id string",
    )
    matches = draft.match_players(feed, rosters)
    assert {tuple(r) for r in matches.collect()} == {
        ("L", 2024, "RB", "al bo", 2, 1, "a"), ("L", 2024, "WR", "cy di", 1, 2, None),
        ("L", 2023, "RB", "al bo", 1, 0, None), ("L", 2024, "QB", "éd fo", 1, 0, None),
    }
    filled = draft.fill_players(feed, matches)
    assert filled.columns == feed.columns
    assert sorted(r["player_id"] or "" for r in filled.collect()) == ["", "", "", "a", "a", "known"]


def test_projection_is_last_season_else_the_position(spark):
    rows = [("ppr", "a", 2023, "L", "QB", 10.0), ("ppr", "b", 2023, "L", "QB", 5.0), ("ppr", "a", 2024, "L", "QB", 99.0),
            ("ppr", "new", 2024, "L", "QB", 98.0), ("ppr", "moved", 2023, "L", "WR", 3.0), ("ppr", "moved", 2024, "L", "QB", 0.0)]
    found = draft.project_from_last_season(spark.createDataFrame(rows, POINTS)).where("season = 2024")
    assert {r["player_id"]: r["projected_points"] for r in found.collect()} == {"a": 10.0, "new": 7.5, "moved": 3.0}


def test_value_is_counted_from_the_best_player_who_does_not_start(spark):
    rows = [("ppr", "q1", "L", "QB", 30.0), ("ppr", "q2", "L", "QB", 25.0), ("ppr", "r1", "L", "RB", 20.0), ("ppr", "r2", "L", "RB", 12.0),
            ("ppr", "r3", "L", "RB", 9.0), ("ppr", "w1", "L", "WR", 15.0), ("ppr", "w2", "L", "WR", 12.0), ("ppr", "q3", "M", "QB", 1.0)]
    projected = spark.createDataFrame(rows, "scoring_format string, player_id string, league string, position string, projected_points double")
    board = draft.rank_board(projected, {"QB": 1, "RB": 1, "WR": 1}, ["RB", "WR"], 1)
    got = {r["player_id"]: (r["replacement_points"], r["value"], r["board_rank"]) for r in board.collect()}
    # r2 and w2 tie for the free place, which the lower id takes.
    assert got == {
        "q1": (25.0, 5.0, 2), "q2": (25.0, 0.0, 5), "r1": (9.0, 11.0, 1), "r2": (9.0, 3.0, 3), "r3": (9.0, 0.0, 5),
        "w1": (12.0, 3.0, 3), "w2": (12.0, 0.0, 5), "q3": (0.0, 1.0, 1),
    }


def test_orders_are_compared_with_shared_places(spark):
    rows = [("L", 2024, "QB", "a", 9.0, 1.0, 3.0), ("L", 2024, "QB", "b", 5.0, 8.0, 1.0), ("L", 2024, "QB", "c", 5.0, 4.0, 2.0), ("M", 2024, "K", "k", 1.0, 1.0, 1.0)]
    drafted = spark.createDataFrame(
        rows, "league string, season bigint, position string, player_id string, projected_points double, total_points double, adp double"
    )
    places, errors = draft.compare_orders(drafted)
    assert {r["player_id"]: (r["board_place"], r["adp_place"], r["final_place"]) for r in places.collect()} == {
        "a": (1.0, 3.0, 3.0), "b": (2.5, 1.0, 1.0), "c": (2.5, 2.0, 2.0), "k": (1.0, 1.0, 1.0),
    }
    found = {r["position"]: r for r in errors.collect()}
    assert (found["QB"]["players"], found["QB"]["board_error"], found["QB"]["adp_error"]) == (3, pytest.approx(4 / 3), 0.0)
    assert found["QB"]["improvement_pct"] is None and found["K"]["improvement_pct"] is None


def test_formats_differ_by_receptions_only(spark):
    weeks = spark.createDataFrame([("a", 2023, 10.0, 3.0), ("a", 2023, 20.0, None), ("b", 2023, 5.0, 0.0)], "player_id string, season bigint, rec_yds double, receptions double")
    found = draft.totals_by_format(weeks, {"rec_yds": 0.1, "receptions": 1.0}, {"ppr": 1.0, "standard": 0.0})
    assert {(r["scoring_format"], r["player_id"]): r["total_fantasy_points"] for r in found.collect()} == {
        ("ppr", "a"): 4.0, ("standard", "a"): 1.0, ("ppr", "b"): 0.5, ("standard", "b"): 0.5,
    }
