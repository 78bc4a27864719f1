from gridcast.operators.availability import availability


def test_missed_games_count_up_to_the_week_before(spark):
    weeks = lambda player, season, played: [(player, season, w) for w in played]
    key = "player_id string, season bigint, week bigint"
    played = spark.createDataFrame([*weeks("a", 2024, [1, 2, 5, 5]), *weeks("a", 2023, [3]), *weeks("b", 2024, [4])], key)
    players = spark.createDataFrame([("a", 2024, "X"), ("a", 2023, "X"), ("b", 2024, "X")], "player_id string, season bigint, team string")
    games = spark.createDataFrame([(s, "X", w) for s in (2023, 2024) for w in range(1, 6)] * 2, "season bigint, team string, week bigint")
    rows = played.distinct()
    found = {tuple(r)[:3]: tuple(r)[3:] for r in availability(rows, players, played, games).select("player_id", "season", "week", "team_games", "games_missed", "missed_in_a_row", "prior_season_missed").collect()}
    assert found == {
        ("a", 2024, 1): (0, 0, 0, 4), ("a", 2024, 2): (1, 0, 0, 4), ("a", 2024, 5): (4, 2, 2, 4),
        ("a", 2023, 3): (2, 2, 2, None), ("b", 2024, 4): (3, 3, 3, None),
    }


def test_marks_of_a_player_are_shuffled_once(spark):
    rows = spark.createDataFrame([("a", 2020, 2)], "player_id string, season bigint, week bigint")
    players = spark.createDataFrame([("a", 2020, "X")], "player_id string, season bigint, team string")
    team_weeks = spark.createDataFrame([(2020, 1, "X")], "season bigint, week bigint, team string")
    plan = availability(rows, players, rows, team_weeks)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("hashpartitioning(player_id") == 1
