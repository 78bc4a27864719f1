import pytest
from pyspark.sql import functions as F

from gridcast.errors import ContractError
from gridcast.football import PLAYERS_CONTRACT
from gridcast.operators import contracts
from gridcast.operators.player_week import enrich_many_to_one

PLAYERS = "player_id string, name string, position string, team string, bye_week bigint, season bigint"


def test_missing_contract_columns_are_named_sorted(spark):
    df = spark.createDataFrame([("1", "RB", 7, 2024)], "player_id string, position string, bye_week bigint, season bigint")
    with pytest.raises(ContractError, match=r"\['name', 'team'\]"):
        contracts.conform_schema(df, PLAYERS_CONTRACT, "players")


def test_extra_columns_pass_through_and_null_integers_fail(spark):
    df = spark.createDataFrame([("1", "A", "RB", "AAA", "7", "2024.0", "x")], "player_id string, name string, position string, team string, bye_week string, season string, note string")
    row = contracts.conform_schema(df, PLAYERS_CONTRACT, "players").first()
    assert (row["bye_week"], row["season"], row["note"]) == (7, 2024, "x")
    bad = spark.createDataFrame([("1", "A", "RB", "AAA", None, 2024)], PLAYERS)
    with pytest.raises(Exception, match="bye_week"):
        contracts.conform_schema(bad, PLAYERS_CONTRACT, "players").collect()


def test_repeated_keys_and_orphans(spark):
    players = spark.createDataFrame(
        [("1", "A", "RB", "AAA", 7, 2024), ("1", "A2", "RB", "BBB", 8, 2024), ("2", None, "WR", "AAA", 7, 2024), ("3", "C", "TE", "AAA", 7, 2023)],
        PLAYERS,
    )
    dupes = contracts.duplicate_keys(players, ["player_id", "season"]).collect()
    assert [(r["player_id"], r["season"], r["row_count"]) for r in dupes] == [("1", 2024, 2)]
    facts = spark.createDataFrame(
        [("1", 2024, 1), ("2", 2024, 1), ("3", 2024, 1), ("3", 2023, 1), (None, 2024, 2), (None, 2024, 3)],
        "player_id string, season bigint, week bigint",
    )
    orphans = sorted(contracts.orphan_keys(facts, players, ["player_id", "season"]).collect(), key=str)
    assert [(r["player_id"], r["season"]) for r in orphans] == [("2", 2024), ("3", 2024), (None, 2024)]
    with pytest.raises(ContractError):
        contracts.check_no_rows(contracts.orphan_keys(facts, players, ["player_id", "season"]), "orphans")


def test_enrich_gives_each_season_its_own_team(spark):
    players = spark.createDataFrame([("1", "A", "RB", "AAA", 7, 2023), ("1", "A", "RB", "BBB", 9, 2024)], PLAYERS)
    facts = spark.createDataFrame([("1", 2023, 1), ("1", 2024, 1), ("9", 2024, 1)], "player_id string, season bigint, week bigint")
    got = {(r["player_id"], r["season"]): r["team"] for r in enrich_many_to_one(facts, players).collect()}
    assert got == {("1", 2023): "AAA", ("1", 2024): "BBB", ("9", 2024): None}


def test_null_audit_counts(spark):
    df = spark.createDataFrame([(1.0,), (None,), (None,)], "p double")
    row = contracts.null_audit(df, "p").first()
    assert (row["rows"], row["null_predictions"]) == (3, 2)
    assert contracts.null_audit(df.where(F.lit(False)), "p").first()["rows"] == 0


@pytest.mark.parametrize("value, kind, held", [("7.5D", "bigint", "non-integral"), ("'abc'", "double", "not a number")])
def test_bad_values_fail_instead_of_changing(spark, value, kind, held):
    with pytest.raises(Exception, match=held):
        contracts.conform_schema(spark.sql(f"SELECT {value} AS x"), (("x", kind),), "t").collect()
