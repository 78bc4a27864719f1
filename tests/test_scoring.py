import datetime as dt

import pytest

from gridcast.operators.draft import build_draft_adp
from gridcast.operators.scoring import defense_points, kicker_points

KICK = (
    "player_id string, player_name string, team string, opponent_team string, season int, week int, season_type string, "
    "fg_made_0_19 double, fg_made_20_29 double, fg_made_30_39 double, fg_made_40_49 double, fg_made_50_59 double, "
    "fg_made_60_ double, fg_missed double, fg_blocked double, fg_long double, pat_made double, pat_missed double, "
    "updated_at timestamp"
)
T = dt.datetime(2024, 9, 9, 12)


def test_kicker_example_scores_twenty(spark):
    rows = [
        ("k1", "K", "AAA", "BBB", 2024, 1, "REG", 1.0, None, None, 1.0, 1.0, 1.0, 1.0, 0.0, 61.0, 3.0, 1.0, T),
        ("k2", "K", "AAA", "BBB", 2024, 1, "REG", 1.0, 0.0, 0.0, 0.0, 0.0, None, 0.0, 0.0, 18.0, None, 0.0, T),
        ("k3", "K", "AAA", "BBB", 2024, 1, "REG", 1.0, 0.0, 0.0, 0.0, 0.0, None, 0.0, 0.0, 18.0, 1.0, 0.0, T),
        ("k3", "K", "AAA", "BBB", 2024, 1, "REG", 2.0, 0.0, 0.0, 0.0, 0.0, None, 0.0, 0.0, 18.0, 1.0, 0.0, T),
        ("k4", "K", "AAA", "BBB", 2024, 1, "REG", 1.0, 0.0, 0.0, 0.0, 0.0, None, 0.0, 0.0, 18.0, 1.0, 0.0, T),
        ("k4", "K", "AAA", "BBB", 2024, 1, "REG", 1.0, 0.0, 0.0, 0.0, 0.0, None, 0.0, 0.0, 18.0, 1.0, 0.0, T),
    ]
    got = {r["player_id"]: r["kicker_points"] for r in kicker_points(spark.createDataFrame(rows, KICK)).collect()}
    assert got == {"k1": 20.0, "k2": None, "k4": 4.0}


DEF = (
    "team string, opponent_team string, season int, week int, season_type string, def_sacks double, "
    "def_interceptions double, def_fumble_recoveries double, def_safeties double, def_blocked_kicks double, "
    "def_int_return_tds double, def_fumble_return_tds double, kickoff_return_tds double, punt_return_tds double, "
    "blocked_kick_return_tds double, def_two_pt_returns double, points_allowed int, yards_allowed int, updated_at timestamp"
)


def _defense(team, sacks, ints, pa, ya, when=T):
    return (team, "X", 2024, 1, "REG", sacks, ints, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, pa, ya, when)


def test_defense_example_and_corrections(spark):
    later = T + dt.timedelta(days=3)
    rows = [
        _defense("A", 2.0, 1.0, 0, 250),
        _defense("B", 1.0, 0.0, 50, 600), _defense("B", 3.0, 0.0, 50, 600, later),
        _defense("C", 1.0, 0.0, None, 100),
        _defense("D", 1.0, 0.0, 7, 100, later), _defense("D", 2.0, 0.0, 7, 100, later),
    ]
    got = {r["team"]: r for r in defense_points(spark.createDataFrame(rows, DEF)).collect()}
    assert got["A"]["defense_points"] == 11.0
    assert (got["B"]["event_points"], got["B"]["points_allowed_points"], got["B"]["yards_allowed_points"]) == (3.0, -5.0, -7.0)
    assert got["C"]["points_allowed_points"] is None and got["C"]["defense_points"] is None
    assert "D" not in got


def test_draft_adp_latest_snapshot_and_shared_ranks(spark):
    early, late = dt.datetime(2024, 8, 1), dt.datetime(2024, 8, 20)
    rows = [
        ("L1", 2024, "ppr", early, "p1", "A", "RB", "T", 1.0),
        ("L1", 2024, "ppr", late, "p1", "A", "RB", "T", 3.0),
        ("L1", 2024, "ppr", late, "p2", "B", "RB", "T", 3.0),
        ("L1", 2024, "ppr", late, "p3", "C", "RB", "T", 5.0),
        ("L1", 2024, "ppr", late, None, "D", "RB", "T", 0.5),
        ("L1", 2024, "standard", late, "p4", "E", "RB", "T", 0.1),
    ]
    schema = "league string, season int, scoring_format string, collected_at timestamp, player_id string, player_name string, position string, team string, adp double"
    got = {r["player_id"]: (r["adp"], r["adp_position_rank"]) for r in build_draft_adp(spark.createDataFrame(rows, schema)).collect()}
    assert got == {"p1": (3.0, 1), "p2": (3.0, 1), "p3": (5.0, 3)}
    assert got["p1"][0] == pytest.approx(3.0)
