import math

import pytest
from pyspark.sql import functions as F

from gridcast.football import FULL_PPR, POINTS_ALLOWED_LADDER, YARDS_ALLOWED_LADDER
from gridcast.functions.columns import integral, ladder, nan_to_null, sum_treating_missing_as_zero, weighted_sum
from gridcast.operators.scoring import fantasy_points


def _stats_row(**values):
    row = {stat: 0.0 for stat in FULL_PPR}
    row.update(values)
    return row


def test_sample_players_score_full_ppr(spark):
    thrower = _stats_row(pass_yds=250.0, pass_td=2.0, pass_int=1.0, rush_yds=-10.0, fumbles_lost=1.0, two_pt_conversions=1.0)
    returner = _stats_row(receptions=4.0, rec_yds=37.0, special_teams_td=1.0)
    df = spark.createDataFrame([dict(player_id="thrower", **thrower), dict(player_id="returner", **returner)])
    got = {r["player_id"]: r["fantasy_points"] for r in fantasy_points(df).collect()}
    assert got == pytest.approx({"thrower": 15.0, "returner": 13.7})


def test_one_missing_stat_makes_the_score_missing_and_empty_rules_score_zero(spark):
    df = spark.createDataFrame([_stats_row(pass_yds=None)], ",".join(f"{s} double" for s in FULL_PPR))
    row = df.select(weighted_sum(FULL_PPR).alias("p"), weighted_sum({}).alias("z")).first()
    assert row["p"] is None
    assert row["z"] == 0.0


def test_component_sum_reads_missing_parts_as_zero(spark):
    df = spark.createDataFrame([(None, 1.0, None), (float("nan"), None, 2.0), (None, None, None)], "a double, b double, c double")
    got = [r[0] for r in df.select(sum_treating_missing_as_zero(["a", "b", "c"])).collect()]
    assert got == [1.0, 2.0, 0.0]


def test_nan_becomes_null(spark):
    df = spark.createDataFrame([(float("nan"),), (1.5,), (None,)], "v double")
    assert [r[0] for r in df.select(nan_to_null("v")).collect()] == [None, 1.5, None]


@pytest.mark.parametrize(
    "tiers",
    [POINTS_ALLOWED_LADDER, YARDS_ALLOWED_LADDER],
)
def test_ladders_score_both_ends_of_every_tier(spark, tiers):
    cases = []
    for low, high, points in tiers:
        cases.append((low, points))
        cases.append((high if high is not None else low + 1000, points))
    cases += [(-1, None), (None, None)]
    df = spark.createDataFrame(cases, "v int, want double")
    for row in df.select(ladder("v", tiers).alias("got"), "want").collect():
        assert row["got"] == row["want"]


def test_integral_accepts_zero_fractions_and_rejects_the_rest(spark):
    df = spark.createDataFrame([("7",), ("7.0",), ("2021.0",)], "v string")
    assert [r[0] for r in df.select(integral(F.col("v"), "v")).collect()] == [7, 7, 2021]
    for bad in ["7.5", None, "x"]:
        frame = spark.createDataFrame([(bad,)], "v string")
        with pytest.raises(Exception):
            frame.select(integral(F.col("v"), "v")).collect()


def test_weighted_sum_is_left_to_right(spark):
    df = spark.createDataFrame([(1.0, 2.0)], "a double, b double")
    got = df.select(weighted_sum({"a": 0.1, "b": 0.2})).first()[0]
    assert got == (0.0 + 1.0 * 0.1) + 2.0 * 0.2
    assert not math.isnan(got)
