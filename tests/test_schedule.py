from gridcast.operators import schedule

GAMES = "season int, week int, game_type string, home_team string, away_team string"


def test_byes_from_a_round_robin_ignore_playoffs(spark):
    games = spark.createDataFrame(
        [(2024, 1, "REG", "A", "B"), (2024, 2, "REG", "A", "C"), (2024, 3, "REG", "B", "C"), (2024, 4, "WC", "A", "B")],
        GAMES,
    )
    none = spark.createDataFrame([], "season int, team string, week int")
    byes = sorted((r["team"], r["bye_week"]) for r in schedule.derive_bye_weeks(games, none).collect())
    assert byes == [("A", 3), ("B", 2), ("C", 1)]


def test_a_cancelled_game_needs_an_exception_and_repeats_change_nothing(spark):
    games = spark.createDataFrame(
        [
            (2024, 1, "REG", "A", "B"), (2024, 1, "REG", "A", "B"), (2024, 1, "REG", "C", "D"),
            (2024, 2, "REG", "A", "C"),
            (2024, 3, "REG", "B", "D"),
        ],
        GAMES,
    )
    none = spark.createDataFrame([], "season int, team string, week int")
    idle = sorted((r["team"], r["bye_week"]) for r in schedule.derive_bye_weeks(games, none).collect())
    assert idle == [("A", 3), ("B", 2), ("C", 3), ("D", 2)]
    listed = spark.createDataFrame([(2024, "C", 3), (2024, "D", 2), (2024, "Z", 9)], "season int, team string, week int")
    left = sorted((r["team"], r["bye_week"]) for r in schedule.derive_bye_weeks(games, listed).collect())
    assert left == [("A", 3), ("B", 2)]


def test_stack_keeps_copies(spark):
    games = spark.createDataFrame([(2024, 1, "REG", "A", "B"), (2024, 1, "REG", "A", "B")], GAMES)
    assert schedule.stack_home_away(games).count() == 4


def test_grid_uses_only_weeks_seen_in_the_season(spark):
    games = spark.createDataFrame([(2024, 1, "REG", "A", "B"), (2024, 5, "REG", "A", "C"), (2023, 2, "REG", "A", "B")], GAMES)
    grid = schedule.team_week_grid(schedule.distinct_keys(schedule.stack_home_away(games)))
    got = sorted((r["season"], r["team"], r["week"]) for r in grid.collect())
    assert got == [(2023, "A", 2), (2023, "B", 2), (2024, "A", 1), (2024, "A", 5), (2024, "B", 1), (2024, "B", 5), (2024, "C", 1), (2024, "C", 5)]
