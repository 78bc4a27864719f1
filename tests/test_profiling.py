import math

import pytest

from gridcast.operators import profiling


def test_exact_quartiles_interpolate(spark):
    df = spark.createDataFrame([(1.0, None), (2.0, 5.0), (3.0, None), (4.0, None)], "x double, y double")
    got = {r["feature"]: r for r in profiling.describe_columns(df, ["x", "y"]).collect()}
    x = got["x"]
    assert (x["count"], x["min"], x["q25"], x["q50"], x["q75"], x["max"]) == (4, 1.0, 1.75, 2.5, 3.25, 4.0)
    assert x["mean"] == 2.5 and x["std"] == pytest.approx(math.sqrt(5 / 3))
    assert got["y"]["count"] == 1 and got["y"]["std"] is None


def test_exact_quartiles_of_a_feature_spread_over_many_tasks(spark):
    import numpy as np

    values = [((i * 37) % 1009) / 7.0 for i in range(5000)] + [3.0] * 700
    df = spark.createDataFrame([(v, v * 2 if i % 3 else None) for i, v in enumerate(values)], "a double, b double").repartition(11)
    got = {r["feature"]: r for r in profiling.describe_columns(df, ["a", "b"]).collect()}
    b_values = [v * 2 for i, v in enumerate(values) if i % 3]
    for name, vals in [("a", values), ("b", b_values)]:
        want = np.percentile(np.array(vals), [25, 50, 75])
        assert [got[name]["q25"], got[name]["q50"], got[name]["q75"]] == pytest.approx(list(want), abs=1e-9)
        assert got[name]["count"] == len(vals)


def test_exact_quartiles_when_the_sketch_only_comes_near(spark):
    import numpy as np

    df = spark.range(300_000).selectExpr("(id * 7919) % 300007 / 3.0 as x", "cast(id % 3 as double) as y", "cast(null as double) as z")
    values = np.arange(300_000) * 7919 % 300_007 / 3.0
    found = {(r["feature"], r["p"]): r["q"] for r in profiling.exact_quantiles(df, ["x", "y", "z"], [0.0, 0.25, 0.5, 0.999, 1.0], accuracy=50).collect()}
    assert found == pytest.approx({(c, p): np.quantile(v, p) for c, v in (("x", values), ("y", np.arange(300_000) % 3.0)) for p in (0.0, 0.25, 0.5, 0.999, 1.0)})


def test_approximate_quartiles_stay_within_the_rank_bound(spark):
    n = 20011
    df = spark.range(n).selectExpr("cast((id * 7919) % 20011 as double) as x")
    row = profiling.describe_columns(df, ["x"], approximate=True).first()
    values = list(range(n))
    for p, q in [(0.25, row["q25"]), (0.5, row["q50"]), (0.75, row["q75"])]:
        lo = max(0, math.floor((p - 0.001) * n))
        hi = min(n - 1, math.ceil((p + 0.001) * n))
        assert values[lo] <= q <= values[hi]


def test_split_profile_lists_seasons_ascending(spark):
    rows = [("train", "QB", s) for s in (2021, 2019, 2020, 2019)] + [("test", "QB", 2024)]
    df = spark.createDataFrame(rows, "split string, position string, season bigint")
    got = {(r["split"], r["position"]): (r["row_count"], r["seasons"]) for r in profiling.split_profile(df).collect()}
    assert got == {("train", "QB"): (4, "2019,2020,2021"), ("test", "QB"): (1, "2024")}


def test_value_counts_skip_nulls_and_order(spark):
    df = spark.createDataFrame([(2020,), (2019,), (None,), (2020,)], "season bigint")
    assert [tuple(r) for r in profiling.value_counts(df, "season").collect()] == [(2019, 1), (2020, 2)]


def test_game_logs(spark):
    rows = [("a", 2023, w) for w in (3, 1, 2)] + [("a", 2024, 1), ("b", 2023, 1)]
    df = spark.createDataFrame(rows, "player_id string, season bigint, week bigint")
    who = profiling.busiest_entity(df)
    head = [tuple(r) for r in profiling.game_log_head(df, who, 2023, 2, ["player_id", "season", "week"]).collect()]
    assert head == [("a", 2023, 1), ("a", 2023, 2)]
    tail = [tuple(r) for r in profiling.game_log_tail(df, who, 2, ["player_id", "season", "week"]).collect()]
    assert tail == [("a", 2023, 3), ("a", 2024, 1)]
