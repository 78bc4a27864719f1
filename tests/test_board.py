import datetime

from gridcast.operators import board
from gridcast.plans import projection
from gridcast.sources.tables import Workspace, new_run_id
from tests.conftest import data_dir

SCORES = "kind string, entity_id string, season bigint, week bigint, position string, score double"


def test_form_is_recent_else_last_season_else_usual(spark):
    rows = [
        ("player", "a", 2024, 1, "QB", 6.0), ("player", "a", 2023, 9, "QB", 3.0), ("player", "a", 2023, 2, "QB", 99.0), ("player", "a", 2024, 2, "QB", None),
        ("player", "b", 2023, 1, "QB", 8.0), *[("player", "b", 2023, w, "QB", None) for w in (2, 3, 4)],
        ("player", "c", 2021, 1, "QB", 2.0), *[("player", "c", 2022, w, "QB", None) for w in (1, 2, 3)],
        ("player", "new", 2024, 3, "QB", 50.0), ("kicker", "a", 2024, 1, "K", 1.0),
    ]
    scores = spark.createDataFrame(rows, SCORES)
    form = {(r["kind"], r["entity_id"]): r["form"] for r in board.current_form(scores, 2024, 3).collect()}
    assert form == {("player", "a"): 4.5, ("player", "b"): 8.0, ("player", "c"): None, ("kicker", "a"): 1.0}
    games = spark.createDataFrame(
        [("g", "L", 2024, 3, "REG", "X", "Y"), ("g", "L", 2024, 3, "REG", "X", "Y"), ("h", "L", 2024, 4, "REG", "X", "Z")],
        "game_id string, league string, season int, week int, game_type string, home_team string, away_team string",
    )
    candidates = spark.createDataFrame(
        [("player", "a", "QB", "X"), ("player", "b", "QB", "Y"), ("player", "c", "QB", "Y"), ("player", "new", "QB", "Y"), ("kicker", "a", "K", "Z")],
        "kind string, entity_id string, position string, team string",
    )
    found = board.project_week(candidates, board.week_games(games, 2024, 3, "REG"), board.current_form(scores, 2024, 3), board.mean_scores(scores, [2021, 2022]))
    assert {(r["entity_id"], r["opponent"], r["projection"], r["position_rank"]) for r in found.collect()} == {("a", "Y", 4.5, 2), ("b", "X", 8.0, 1), ("c", "X", 2.0, 3)}


def test_a_rerun_replaces_its_week_only(spark, scratch):
    folder = data_dir("sf0.001")
    job = lambda week: projection.upcoming_week_projections(spark, folder, Workspace(spark, scratch.root, new_run_id()), 2024, week)
    first, second = sorted(job(9).collect()), sorted(job(10).collect())
    path = f"{scratch.root}/week_board"
    modified = lambda: {f: t for f, t in files(spark, path) if "week=9" in f}
    before = modified()
    assert sorted(job(10).collect()) == second != first
    assert modified() == before and before
    assert sorted(projection.read_board(spark, path, 2024, 9).collect()) == first


def files(spark, path) -> list[tuple[str, datetime.datetime]]:
    found = spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", "*.parquet").load(path)
    return [tuple(r) for r in found.select("path", "modificationTime").collect()]
